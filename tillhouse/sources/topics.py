"""Read message topics as typed streams, with the same columns for every source format.

``parquet``   files with the topic's declared columns
``json``      files with one JSON message per line; a job that needs ``seq`` fails on a message that lacks it
``kafka``     a topic given as ``kafka://host:port,host:port/topic``; requires Spark's Kafka connector on the classpath

Raw app log lines carry no ``seq``. In a file stream, their ``seq`` is a struct that sorts by file modification time,
path and line position, until :func:`assign_sequence_numbers` converts it to a number in each micro-batch.
Reading a page topic as ``page_log`` returns each view once; ``revised_page_log`` also includes flag revisions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillhouse.session import materialize
from tillhouse.sinks.files import Location
from tillhouse.sources.schemas import (
    COMMON_SCHEMA,
    REVISED_PAGE_LOG_SCHEMA,
    REVISION_COLUMN,
    SCHEMAS,
    TEXT,
    get_field_types,
    build_struct,
)

FORMATS = ("parquet", "json", "kafka")
KAFKA_PREFIX = "kafka://"

_TOPIC_SCHEMAS = SCHEMAS | {"revised_page_log": REVISED_PAGE_LOG_SCHEMA}
_MAX_KAFKA_PARTITIONS = 4096
_FILE_POSITION_COLUMNS = ["arrived_at", "file_path", "file_block_start", "place"]
_MISSING_SEQ_ERROR_EXPR = "raise_error('this job follows arrival order, so every JSON message has to state its seq')"


def read_topic(
    spark: SparkSession,
    location: str,
    topic: str,
    topic_format: str = "parquet",
    batch_limit: int | None = None,
) -> DataFrame:
    """Stream a topic from the beginning. ``batch_limit`` caps the files or Kafka messages per micro-batch."""
    reader = spark.readStream
    if topic_format == "kafka":
        return _load_topic(
            reader.options(**build_kafka_options(location, batch_limit)),
            location,
            topic,
            topic_format,
        )
    if batch_limit:
        reader = reader.option("maxFilesPerTrigger", batch_limit)
    if Location(spark, location).is_file():
        # The file source only accepts directories and globs, so express a single file as a glob.
        parent_dir, _, file_name = location.rpartition("/")
        location = f"{parent_dir or '.'}/{{{file_name}}}"
    return _load_topic(reader, location, topic, topic_format)


def read_backlog(
    spark: SparkSession, location: str, topic: str, topic_format: str = "parquet"
) -> DataFrame:
    """Read the current contents of a topic as a batch DataFrame."""
    df = _load_topic(spark.read, location, topic, topic_format)
    return (
        assign_sequence_numbers(materialize(df, "lines"))
        if needs_sequence_numbers(df)
        else df
    )


def _load_topic(
    reader: DataFrameReader | DataStreamReader,
    location: str,
    topic: str,
    topic_format: str,
) -> DataFrame:
    if topic_format not in FORMATS:
        raise ValueError(
            f"unknown topic format {topic_format!r}; choose from {FORMATS}"
        )
    if topic == "page_log":
        return (
            _load_topic(reader, location, "revised_page_log", topic_format)
            .filter(f"{REVISION_COLUMN} IS NULL")
            .drop(REVISION_COLUMN)
        )
    if topic_format == "kafka":
        return decode(
            from_kafka(
                reader.format("kafka").options(**build_kafka_options(location)).load()
            ),
            topic,
        )
    reader = reader.option("recursiveFileLookup", True)
    if topic_format == "parquet":
        return reader.schema(_TOPIC_SCHEMAS[topic]).parquet(location)
    arrived_at = "_metadata.file_modification_time AS arrived_at"
    if topic == "app_log":
        split_columns = ("_metadata.file_path", "_metadata.file_block_start")
        return _with_file_position(
            reader.text(location).selectExpr(
                "value AS line", arrived_at, *split_columns
            )
        )
    return decode(
        reader.text(location).selectExpr(
            "NULL AS seq", arrived_at, "STRING(NULL) AS key", "value"
        ),
        topic,
    )


def _with_file_position(lines: DataFrame) -> DataFrame:
    """Set ``seq`` to each line's file position, counted per task as streams can't use ``monotonically_increasing_id``."""

    def index_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        offset = 0
        for batch in batches:
            yield pa.array(range(offset, offset + len(batch)), pa.int64())
            offset += len(batch)

    indexed = lines.withColumn(
        "place",
        F.arrow_udf(index_lines, "long").asNondeterministic()("file_block_start"),
    )
    return indexed.select(
        F.struct(*_FILE_POSITION_COLUMNS).alias("seq"), "arrived_at", "line"
    )


def needs_sequence_numbers(df: DataFrame) -> bool:
    """Return whether ``seq`` is still a file position struct rather than a number."""
    seq_type = get_field_types(df.schema).get("seq")
    return isinstance(seq_type, StructType) and seq_type.names == _FILE_POSITION_COLUMNS


def assign_sequence_numbers(df: DataFrame, start_seq: int = 0) -> DataFrame:
    """Replace the file positions in ``seq`` with consecutive numbers starting at ``start_seq``.

    ``df`` must be materialized or cached. Each file split is numbered independently; only the per-split row counts
    are shuffled to a single task.
    """
    with_split = df.withColumn("_split", F.col("seq").dropFields("place"))
    preceding_count = F.sum("count").over(Window.orderBy("_split")) - F.col("count")
    split_offsets = (
        with_split.groupBy("_split")
        .count()
        .select("_split", (preceding_count + start_seq).alias("_start"))
    )
    row_index = (
        F.row_number().over(Window.partitionBy("_split").orderBy("seq.place")) - 1
    )
    return (
        with_split.join(split_offsets, "_split")
        .withColumn("seq", F.col("_start") + row_index)
        .select(df.columns)
    )


def parse_kafka_address(location: str) -> tuple[str, str]:
    """The brokers and the topic of ``kafka://host:port,host:port/topic``."""
    brokers, _, topic = location.removeprefix(KAFKA_PREFIX).rpartition("/")
    if not brokers or not topic:
        raise ValueError(
            f"a Kafka location looks like {KAFKA_PREFIX}host:port/topic, not {location!r}"
        )
    return brokers, topic


def build_kafka_options(
    location: str, batch_limit: int | None = None
) -> dict[str, str]:
    """Build the options for reading a Kafka topic from the earliest offsets."""
    brokers, topic = parse_kafka_address(location)
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return options | ({"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else {})


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``seq`` is unique and preserves arrival order per key."""
    return records.selectExpr(
        f"`offset` * {_MAX_KAFKA_PARTITIONS} + `partition` AS seq",
        "`timestamp` AS arrived_at",
        "CAST(key AS STRING) AS key",
        "CAST(value AS STRING) AS value",
    )


def decode(messages: DataFrame, topic: str) -> DataFrame:
    """Parse each message's JSON ``value`` into the topic's declared columns.

    App log lines pass through unparsed, since malformed ones are quarantined downstream. In every other topic a
    malformed message fails the job. ``seq`` and ``arrived_at`` values in the payload take precedence.
    """
    if topic == "app_log":
        return messages.selectExpr("seq", "arrived_at", "value AS line")
    field_types = get_field_types(_TOPIC_SCHEMAS[topic])
    arrival_exprs = {
        "seq": f"coalesce(body.seq, seq, {_MISSING_SEQ_ERROR_EXPR})",
        "arrived_at": "coalesce(body.arrived_at, arrived_at)",
    }
    column_exprs = {name: f"body.{name}" for name in field_types} | arrival_exprs
    if "common" in field_types:
        field_types["common"] = build_struct(**get_field_types(COMMON_SCHEMA), mid=TEXT)
        column_exprs["mid"] = "coalesce(body.mid, body.common.mid)"
        column_exprs["common"] = "struct({})".format(
            ", ".join(f"body.common.{name}" for name in COMMON_SCHEMA.names)
        )
    if topic == "order_feed":
        column_exprs["id"] = "coalesce(body.id, get_json_object(key, '$.id'), key)"
    else:
        messages = messages.filter("value IS NOT NULL")
    body = F.from_json(
        "value",
        build_struct(**field_types),
        {"mode": "FAILFAST", "allowSingleQuotes": "false"},
    )
    return messages.withColumn("body", evaluate_once(body)).selectExpr(
        *[f"{expr} AS {name}" for name, expr in column_exprs.items()]
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator, so that predicate pushdown doesn't duplicate it into filters."""
    return F.explode(F.array(expr))

"""Forward a job's output to Kafka or an analytics store for consumers that don't read files.

Jobs first write each batch to storage exactly once. Delivery to the downstream consumer is at-least-once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.picks import latest_per_key
from tillhouse.sinks.folders import BATCH_COLUMN, BatchFolder
from tillhouse.sinks.tables import DELETED_COLUMN
from tillhouse.sources.tables import with_camel_case
from tillhouse.sources.topics import parse_kafka_address
from tillhouse.streaming.run import StreamJob, StreamRun


def to_kafka_records(
    df: DataFrame, key: Sequence[str] = (), topic_column: str | None = None
) -> DataFrame:
    """Convert stored rows to Kafka records with a JSON ``value`` and, optionally, a JSON ``key`` and a ``topic``.

    Rows read as text use the original line as the value. Passing a key enables upsert semantics: only the row from
    the latest batch is sent for each key, and deleted rows become tombstones.
    """
    metadata_columns = [
        name for name in (BATCH_COLUMN, topic_column) if name in df.columns
    ]
    payload_columns = df.drop(DELETED_COLUMN, *metadata_columns).columns
    if payload_columns == ["value"]:
        value = F.col("value")
        key_fields = [
            F.get_json_object("value", f"$.{name}").alias(name) for name in key
        ]
    else:
        value = F.to_json(F.struct(*payload_columns))
        key_fields = key
    if DELETED_COLUMN in df.columns:
        value = F.when(~F.col(DELETED_COLUMN), value)

    columns = {"value": value}
    if key:
        columns["key"] = F.to_json(F.struct(*key_fields))
    if topic_column:
        columns["topic"] = F.col(topic_column)
    records = df.withColumns(columns)
    if key and BATCH_COLUMN in metadata_columns:
        records = latest_per_key(
            records.select(*columns, BATCH_COLUMN),
            [name for name in columns if name != "value"],
            [BATCH_COLUMN],
        )
    return records.select(*columns)


def stream_to_kafka(
    spark: SparkSession,
    run: StreamRun,
    key: Sequence[str] = (),
    topic_column: str | None = None,
    connector: str = "kafka",
    options: Mapping[str, str] | None = None,
) -> StreamJob:
    """Send what another job stores, as Parquet or JSON lines, to the output ``kafka://host:port/topic``.

    ``topic_column`` routes each row to the topic that it names instead. ``options`` go to the connector. The job
    that fills the input must have stored its first batch.
    """
    brokers, topic = parse_kafka_address(run.output)
    writer_options = (
        {"kafka.bootstrap.servers": brokers}
        | ({} if topic_column else {"topic": topic})
        | dict(options or {})
    )
    file_format = "parquet" if run.input_format == "parquet" else "text"
    static_df = spark.read.format(file_format).load(run.input)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        to_kafka_records(batch_df, key, topic_column).write.format(connector).options(
            **writer_options
        ).mode("append").save()

    stream_df = (
        spark.readStream.format(file_format).schema(static_df.schema).load(run.input)
    )
    return StreamJob(
        run.for_each_batch(stream_df, process_batch),
        lambda: spark.read.format(file_format).load(run.input),
    )


def stream_to_store(
    spark: SparkSession,
    run: StreamRun,
    connector: str,
    key: Sequence[str] = (),
    rename: bool = True,
    options: Mapping[str, str] | None = None,
) -> StreamJob:
    """Load an upstream job's batches into an analytics store as typed rows, using a Spark ``connector``.

    The connector receives ``run.output`` as its path, along with ``options``. Each load is deduplicated to the latest
    row per ``key``, so the target table must upsert on that key. Deleted rows keep their soft-delete flag. Column
    names are converted to camelCase unless ``rename`` is false.
    """
    source = BatchFolder(spark, run.input, run.input_format)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        latest_df = (
            latest_per_key(batch_df, key, [BATCH_COLUMN]) if key else batch_df
        ).drop(BATCH_COLUMN)
        output_df = with_camel_case(latest_df) if rename else latest_df
        output_df.write.save(run.output, connector, "append", **(options or {}))

    return StreamJob(
        run.for_each_batch(source.read_stream(), process_batch), source.read
    )

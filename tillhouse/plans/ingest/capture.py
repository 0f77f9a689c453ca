"""Change data capture (CDC) from periodic database snapshots into a changelog topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, TimestampType

from tillhouse.functions.times import DAY_MS, epoch_day_to_date, to_epoch_day
from tillhouse.session import create_scratch_folder
from tillhouse.sinks.folders import BatchFolder
from tillhouse.sources.changelog import SHOP_DATABASE, get_row_image
from tillhouse.sources.schemas import SCHEMAS, get_field_types
from tillhouse.sources.tables import read_with_schema, get_table_path

ENVELOPE_FIELDS = ("before", "after", "source", "op", "ts_ms", "seq")


def serialize_envelopes(changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Serialize each change event as a JSON string in the ``value`` column."""
    return changes.select(
        F.to_json(
            F.struct(*ENVELOPE_FIELDS, *extra_columns), {"ignoreNullFields": "false"}
        ).alias("value")
    )


def _read_envelopes(topic: BatchFolder) -> DataFrame:
    return topic.read().select(
        F.inline(
            F.array(F.from_json("value", SCHEMAS["db_changes"], {"mode": "FAILFAST"}))
        )
    )


def _encode_value(value: Column, data_type: DataType) -> Column:
    """Encode decimals as strings, dates as epoch days and timestamps as epoch milliseconds (fractional only if needed)."""
    if isinstance(data_type, TimestampType):
        return (F.unix_micros(value).cast("decimal(19,0)") / 1000).cast("variant")
    if isinstance(data_type, DateType):
        return F.unix_date(value)
    return value.cast("string") if isinstance(data_type, DecimalType) else value


def _decode_value(encoded: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType):
        return F.timestamp_micros((encoded.cast("decimal(19,3)") * 1000).cast("bigint"))
    return (
        F.date_from_unix_date(encoded.cast("int"))
        if isinstance(data_type, DateType)
        else encoded.cast(data_type)
    )


def _encode_images(changes: DataFrame) -> DataFrame:
    def encode_image(image: str) -> Column:
        field_types = get_field_types(changes.schema[image].dataType)
        fields = [
            _encode_value(F.col(image)[name], data_type).alias(name)
            for name, data_type in field_types.items()
        ]
        return F.when(F.col(image).isNotNull(), F.struct(*fields))

    return changes.withColumns(
        {image: encode_image(image) for image in ("before", "after")}
    )


def _build_source_metadata(database: str, table: str) -> Column:
    is_snapshot = F.expr("CAST(op = 'r' AS STRING)")
    return F.create_map(
        F.lit("db"),
        F.lit(database),
        F.lit("table"),
        F.lit(table),
        F.lit("snapshot"),
        is_snapshot,
    )


def diff_snapshots(
    snapshots: DataFrame, key: Sequence[str], date_column: str, days: Sequence[int]
) -> DataFrame:
    """Return ``before``, ``after`` and ``day`` for each row that changed since the previous snapshot.

    ``days`` lists the snapshot dates as epoch days. Each row is emitted as the after image for its own snapshot and
    the before image for the next. A single aggregation then pairs the images for all snapshots and deduplicates rows.
    """
    next_day_cases = " ".join(
        f"WHEN {day} THEN {next_day}"
        for day, next_day in zip(days, [*days[1:], "INT(NULL)"])
    )
    row = F.struct(*snapshots.drop(date_column).columns)
    keyed_rows = snapshots.select(
        F.struct(*key).alias("key"),
        F.unix_date(date_column).alias("day"),
        row.alias("row"),
    )
    images_expr = f"stack(2, day, NULL, row, CASE day {next_day_cases} END, row, NULL) AS (day, before, after)"
    grouped_images = (
        keyed_rows.selectExpr("key", images_expr)
        .filter("day IS NOT NULL")
        .groupBy("key", "day")
    )
    image_pairs = grouped_images.agg(
        F.max("before").alias("before"), F.max("after").alias("after")
    )
    return image_pairs.filter("before IS DISTINCT FROM after").drop("key")


def capture_exports(
    spark: SparkSession,
    data_dir: str,
    output: str,
    table: str = "cart_snapshots",
    key: Sequence[str] = ("id",),
    date_column: str = "snap_date",
    database: str = SHOP_DATABASE,
) -> DataFrame:
    """Append the changes between a table's full snapshots to a topic folder and return all events in the topic.

    The first snapshot is emitted as snapshot read events. Each run uses the day of its last snapshot as the batch ID,
    and the next run resumes from that day.
    """
    topic = BatchFolder(spark, output, "text")
    path = get_table_path(data_dir, table)
    snapshots = (
        read_with_schema(spark, path, table)
        if table in SCHEMAS
        else spark.read.parquet(path)
    )
    last_captured_day = max(topic.batches(), default=None)
    if last_captured_day is not None:
        snapshots = snapshots.filter(
            F.col(date_column) >= F.date_from_unix_date(F.lit(last_captured_day))
        )
    days = sorted(
        row[0]
        for row in snapshots.select(F.unix_date(date_column))
        .dropna()
        .distinct()
        .collect()
    )
    if not days:
        return (
            spark.createDataFrame([], SCHEMAS["db_changes"])
            if last_captured_day is None
            else _read_envelopes(topic)
        )
    if last_captured_day not in (None, days[0]):
        raise ValueError(
            f"the last captured export of {table} is gone, so the next one can't be compared with it"
        )

    differences = diff_snapshots(snapshots, key, date_column, days)
    if last_captured_day is not None:
        differences = differences.filter(F.col("day") > last_captured_day)
    op = f"CASE WHEN day = {days[0]} THEN 'r' WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END"
    changes = _encode_images(differences).selectExpr(
        "before", "after", f"{op} AS op", f"day * {DAY_MS}L AS ts_ms"
    )
    # Each key changes at most once per day, so sequence order within a day does not matter.
    seq = F.shiftleft(to_epoch_day("ts_ms"), 47) + F.monotonically_increasing_id()
    topic.append(
        serialize_envelopes(
            changes.withColumns(
                {"source": _build_source_metadata(database, table), "seq": seq}
            )
        ),
        days[-1],
    )
    return _read_envelopes(topic)


def snapshot_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the cart snapshots into a topic and return the decoded snapshot reads, inserts, updates and deletes."""
    changes = capture_exports(spark, data_dir, create_scratch_folder(spark, "capture"))
    field_types = get_field_types(SCHEMAS["cart_snapshots"])
    value_columns = [
        _decode_value(F.expr(f"{image}['{name}']"), data_type).alias(f"{image}_{name}")
        for image in ("before", "after")
        for name, data_type in field_types.items()
        if name not in ("id", "snap_date")
    ]
    key = _decode_value(get_row_image()["id"], field_types["id"]).alias("id")
    return changes.select(
        key,
        epoch_day_to_date(to_epoch_day("ts_ms")).alias("snap_date"),
        "op",
        *value_columns,
    )

"""Parsing and aggregation of wallet transfers with blockchain-encoded amounts, payloads and timestamps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.operators.wide_integers import shift_decimal_point, sum_wide_integers
from tillhouse.sources.changelog import get_latest_images, filter_by_table
from tillhouse.sources.tables import read_table

TRANSFER_TABLE = "wallet_transfer"
UNIT_DECIMALS = 18
WORD_HEX_LENGTH = 64

# Maps each epoch time unit to (milliseconds per unit, maximum digits in a plausible timestamp).
TIME_UNITS = {"seconds": (1000, 12), "milliseconds": (1, 15)}


def sum_by_address(transfers: DataFrame) -> DataFrame:
    """Return the exact sum of ``value`` per lowercased ``address``, in both base units and whole units."""
    totals = sum_wide_integers(
        transfers.withColumn("address", F.lower("address")), ["address"], "value"
    )
    return totals.withColumn(
        "total_units", shift_decimal_point("total", UNIT_DECIMALS)
    ).selectExpr(
        "address",
        "row_count AS transfer_count",
        "bad_count",
        "total AS total_raw",
        "total_units",
    )


def hex_amount_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact totals of hexadecimal or decimal transfer amounts per address."""
    return sum_by_address(
        get_latest_images(
            read_table(spark, data_dir, "db_changes"),
            TRANSFER_TABLE,
            "address",
            "value",
        )
    )


def explode_payload_words(changes: DataFrame) -> DataFrame:
    """Explode each transfer's payload into one row per complete word, skipping the two-character prefix."""
    words_expr = f"regexp_extract_all(substring(after['data'], 3), '(?s).{{{WORD_HEX_LENGTH}}}', 0)"
    words = filter_by_table(changes, TRANSFER_TABLE).selectExpr(
        "seq", "after['id'] AS id", f"posexplode({words_expr}) AS (pos, piece)"
    )
    return words.selectExpr("seq", "pos", "id", "concat('0x', piece) AS word")


def payload_word_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split hexadecimal payloads into 64-character words."""
    return explode_payload_words(read_table(spark, data_dir, "db_changes"))


def with_event_time(
    df: DataFrame, fields: Sequence[str], unit: str = "seconds", image: str = "after"
) -> DataFrame:
    """Add ``time_field``, the first of ``fields`` that is non-null in the ``image`` map, and its timestamp ``event_ms``.

    If ``image`` is an array of maps, its first element is used. Missing or unparseable timestamps default to 0, so
    they never advance a watermark. Supports both batch and streaming DataFrames.
    """
    if unit not in TIME_UNITS:
        raise ValueError(f"unknown unit {unit!r}; choose from {list(TIME_UNITS)}")
    ms_per_unit, max_digits = TIME_UNITS[unit]
    image_map = (
        F.get(image, 0)
        if isinstance(df.schema[image].dataType, ArrayType)
        else F.col(image)
    )
    candidates = {field: image_map[field] for field in fields}
    raw_time = F.coalesce(*candidates.values())
    time_field = F.coalesce(
        *[F.when(value.isNotNull(), field) for field, value in candidates.items()],
        F.lit("none"),
    )
    event_ms = F.when(
        raw_time.rlike(rf"^[0-9]{{1,{max_digits}}}\z"),
        raw_time.try_cast("bigint") * ms_per_unit,
    ).otherwise(0)
    return df.withColumns({"time_field": time_field, "event_ms": event_ms})


def event_time_extract(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = ("block_timestamp", "timestamp"),
    unit: str = "seconds",
) -> DataFrame:
    """Return each transfer's event time, from the first available time field, and the change message's lag behind it."""
    transfers = with_event_time(
        filter_by_table(read_table(spark, data_dir, "db_changes"), TRANSFER_TABLE),
        fields,
        unit,
    )
    return transfers.selectExpr(
        "seq", "time_field", "event_ms", "ts_ms - nullif(event_ms, 0) AS lag_ms"
    )

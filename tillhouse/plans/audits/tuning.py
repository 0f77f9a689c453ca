"""Metrics for tuning the traffic jobs: late data per watermark delay, and device skew across hash buckets."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import hash_bucket
from tillhouse.functions.times import (
    UTC_ZONE,
    format_epoch_day,
    to_epoch_day,
    window_start,
)
from tillhouse.operators.sequences import KeyOrder
from tillhouse.sources.tables import read_table

# Maps the fallback id shared by many devices to its dedicated bucket.
PINNED_DEVICES = MappingProxyType({"mid_0": "9001"})


def compute_late_data_stats(
    df: DataFrame, delays_ms: Sequence[int], window_ms: int, zone: str = UTC_ZONE
) -> DataFrame:
    """Count the rows that would be late or dropped per delay and day, if the watermark advanced after every row.

    The high-water mark is a running maximum over the whole topic, computed in blocks rather than in a single task.
    """
    event_times_df = df.select("seq", "ts")
    high_mark_df = KeyOrder(event_times_df, [], ["seq"]).running(
        event_times_df, maxima={"high_mark": F.col("ts")}, inclusive=False
    )
    windowed_df = high_mark_df.withColumns(
        {
            "day": to_epoch_day("ts", zone),
            "window_end": window_start("ts", window_ms) + window_ms,
        }
    )
    counts_df = (
        windowed_df.withColumn("delay_ms", F.explode(F.lit(sorted(set(delays_ms)))))
        .groupBy("delay_ms", "day")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(ts < high_mark - delay_ms) AS behind_count"),
            F.expr("count_if(window_end <= high_mark - delay_ms) AS dropped_count"),
        )
    )
    return counts_df.select(
        "delay_ms",
        format_epoch_day("day").alias("cur_date"),
        "row_count",
        "behind_count",
        "dropped_count",
    )


def late_row_audit(
    spark: SparkSession,
    data_dir: str,
    delays_ms: Sequence[int] = (0, 1000, 3000),
    window_ms: int = 10_000,
    zone: str = UTC_ZONE,
) -> DataFrame:
    """Report how many page views each watermark delay would drop."""
    return compute_late_data_stats(
        read_table(spark, data_dir, "page_log"), delays_ms, window_ms, zone
    )


def compute_bucket_skew(
    df: DataFrame, key: str, buckets: int, pinned: Mapping[str, str]
) -> DataFrame:
    """Return each hash bucket's row count, key count, largest key size and row share. Each key is hashed only once."""
    bucket_stats_df = (
        df.groupBy(key)
        .count()
        .groupBy(hash_bucket(key, buckets, pinned).alias("bucket"))
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("count(*) AS key_count"),
            F.expr("max(count) AS top_key_rows"),
        )
    )
    return bucket_stats_df.withColumn(
        "row_share", F.col("row_count") / df.selectExpr("count(*)").scalar()
    )


def bucket_skew_report(
    spark: SparkSession,
    data_dir: str,
    buckets: int = 128,
    pinned: Mapping[str, str] = PINNED_DEVICES,
) -> DataFrame:
    """Report the load on each device hash bucket, with known hot devices pinned to dedicated buckets."""
    return compute_bucket_skew(
        read_table(spark, data_dir, "page_log"), "mid", buckets, pinned
    )

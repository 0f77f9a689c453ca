"""Approximate traffic metrics from mergeable sketches, for when an exact result isn't worth a full shuffle."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import UTC_ZONE, epoch_day_to_date, to_epoch_day
from tillhouse.operators.frequent import find_frequent_values
from tillhouse.session import create_scratch_folder
from tillhouse.sinks.folders import BatchFolder
from tillhouse.sources.tables import read_table

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
_HLL_PRECISION = 14


def build_visitor_sketches(pages: DataFrame, zone: str = UTC_ZONE) -> DataFrame:
    """Compute exact view counts and mergeable HLL sketches of devices and users per ``day`` and channel."""
    return pages.groupBy(
        epoch_day_to_date(to_epoch_day("ts", zone)).alias("day"), "common.ch"
    ).agg(
        F.count("*").alias("pv_ct"),
        F.hll_sketch_agg(F.xxhash64("mid"), _HLL_PRECISION).alias("devices"),
        F.hll_sketch_agg(
            F.expr("IF(common.uid <> '', xxhash64(common.uid), NULL)"), _HLL_PRECISION
        ).alias("users"),
    )


def store_visitor_sketches(
    spark: SparkSession, data_dir: str, output: str, zone: str = UTC_ZONE
) -> DataFrame:
    """Store a new version of the daily visitor sketches, so any date range can be estimated without the raw log."""
    return BatchFolder(spark, output).publish(
        build_visitor_sketches(read_table(spark, data_dir, "page_log"), zone)
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def estimate_visitors_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct devices and users per channel over an inclusive date range."""
    by_channel = sketches.filter(F.col("day").between(start_date, end_date)).groupBy(
        "ch"
    )
    return by_channel.agg(
        F.sum("pv_ct").alias("pv_ct"),
        *[_estimate_distinct_count(name).alias(name) for name in ("devices", "users")],
    )


def estimate_rolling_visitors(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct devices and users per channel for each day and the ``window_days`` days ending on it."""
    exploded = sketches.selectExpr(
        "*", f"explode(sequence(0, {window_days - 1})) AS age"
    )
    estimates = exploded.groupBy(
        F.expr("CAST(date_add(day, age) AS STRING) AS cur_date"), "ch"
    ).agg(
        F.expr("max(IF(age = 0, pv_ct, NULL)) AS pv_ct"),
        *[
            F.expr(f"max(IF(age = 0, hll_sketch_estimate({name}), NULL)) AS {name}")
            for name in ("devices", "users")
        ],
        *[
            _estimate_distinct_count(name).alias(f"{name}_{window_days}d")
            for name in ("devices", "users")
        ],
    )
    return estimates.filter("pv_ct IS NOT NULL")


def approx_unique_visitors(
    spark: SparkSession, data_dir: str, zone: str = UTC_ZONE
) -> DataFrame:
    """Estimate daily and rolling seven-day unique devices and users per channel."""
    return estimate_rolling_visitors(
        store_visitor_sketches(
            spark, data_dir, create_scratch_folder(spark, "sketches"), zone
        )
    )


def estimate_dwell_quantiles(pages: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 dwell time per page and app version, each within ``rank_error``."""
    grouped = pages.filter("page.during_time >= 0").groupBy("page.page_id", "common.vc")
    quantiles = F.percentile_approx(
        "page.during_time", [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    return grouped.agg(
        F.count("*").alias("view_count"), quantiles.alias("q")
    ).selectExpr(
        "page_id", "vc", "view_count", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 dwell time per page and app version."""
    return estimate_dwell_quantiles(read_table(spark, data_dir, "page_log"))


def find_hot_keys(
    pages: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find devices, users, SKUs and search terms that account for at least ``min_share`` of views with that key type."""
    keys = pages.selectExpr(
        "nullif(mid, '') AS mid",
        "nullif(common.uid, '') AS uid",
        *[
            f"IF(page.item_type = '{item_type}', nullif(page.item, ''), NULL) AS {item_type}"
            for item_type in ("sku_id", "keyword")
        ],
    )
    return find_frequent_values(keys, min_share, max_error).selectExpr(
        "kind AS key_kind", "value AS key_value", "estimate AS est_count", "kind_total"
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate heavy hitters among devices, users, SKUs and search terms."""
    return find_hot_keys(read_table(spark, data_dir, "page_log"))

"""Reports computed directly from the raw log. Lines are deduplicated by hash to avoid shuffling the raw text."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import sha256_digest
from tillhouse.functions.times import UTC_ZONE, format_epoch_day, to_epoch_day
from tillhouse.operators.joins import skew_aware_join
from tillhouse.session import materialize
from tillhouse.sources.applog import read_lines, parse_valid_records


def compute_daily_traffic(lines: DataFrame, zone: str = UTC_ZONE) -> DataFrame:
    """Count devices, new devices, launches, page views, errors and sessions per day, channel and app version."""
    count_conditions = {
        "start_count": "start IS NOT NULL",
        "page_count": "start IS NULL",
        "error_count": "err IS NOT NULL",
        "session_count": "start IS NULL AND coalesce(page.last_page_id, '') = ''",
    }
    records = (
        parse_valid_records(lines, "page", "start", "err")
        .withColumn("line", sha256_digest("line"))
        .selectExpr(
            "seq",
            "line",
            "mid",
            "ts",
            "common.ch",
            "common.vc",
            "common.is_new",
            *[f"{condition} AS {name}" for name, condition in count_conditions.items()],
        )
    )
    deduplicated = records.groupBy(*records.drop("seq").columns).agg(
        F.min("seq").alias("seq")
    )
    device_metrics = deduplicated.groupBy(
        to_epoch_day("ts", zone).alias("day"), "ch", "vc", "mid"
    ).agg(
        F.expr("min(struct(ts, seq, is_new)) AS first"),
        *[F.count_if(name).alias(name) for name in count_conditions],
    )
    # Skew is not a concern for this window: each device now has only one row per day, channel and version.
    device_metrics = device_metrics.withColumn(
        "first", F.min("first").over(Window.partitionBy("mid"))
    )
    is_new = F.expr("first.is_new = '1'") & (
        to_epoch_day("first.ts", zone) == F.col("day")
    )
    daily_metrics = device_metrics.groupBy("day", "ch", "vc").agg(
        F.expr("count(*) AS device_count"),
        F.count_if(is_new).alias("new_device_count"),
        *[F.sum(name).alias(name) for name in count_conditions],
    )
    return daily_metrics.select(
        format_epoch_day("day").alias("cur_date"), *daily_metrics.columns[1:]
    )


def traffic_daily_from_raw(
    spark: SparkSession, data_dir: str, zone: str = UTC_ZONE
) -> DataFrame:
    """Report daily devices, new devices, launches, page views and errors per channel and app version."""
    return compute_daily_traffic(read_lines(spark, data_dir), zone)


def compute_click_through(lines: DataFrame, window_ms: int = 1_800_000) -> DataFrame:
    """Compute click-through rate per display slot, attributing clicks to impressions by session, product and slot.

    Timestamps are bucketed by the attribution window, ``window_ms``. An impression counts as clicked if and only if
    the last click in its bucket follows it, or the first click in the next bucket falls within the window. Each
    impression therefore joins to one pre-aggregated row rather than to individual clicks.
    """
    click_expr = (
        "struct(page.item, page.from_pos_id AS pos_id, page.from_pos_seq AS pos_seq)"
    )
    records = (
        parse_valid_records(lines, "page", "start", "displays")
        .filter("start IS NULL")
        .select(
            "common.sid",
            "ts",
            "displays",
            F.when(F.expr("array_size(displays) > 0"), sha256_digest("line")).alias(
                "line"
            ),
            F.expr(
                f"IF(page.page_id = 'good_detail' AND page.from_pos_id IS NOT NULL, {click_expr}, NULL) AS tap"
            ),
        )
    )
    records = materialize(
        records.filter("line IS NOT NULL OR tap IS NOT NULL"), "records"
    )
    bucket_expr = f"ts DIV {window_ms}"
    join_keys = ["sid", "item", "pos_id", "pos_seq", "span"]

    pages = (
        records.filter("line IS NOT NULL")
        .select("line", "sid", "ts", "displays")
        .distinct()
    )
    impressions = pages.selectExpr(
        "sid", "ts", f"{bucket_expr} AS span", "inline(displays)"
    )
    click_buckets_expr = f"stack(2, {bucket_expr}, ts, NULL, {bucket_expr} - 1, NULL, ts) AS (span, in_own, in_next)"
    clicks = (
        records.select("sid", "ts", "tap.*")
        .dropna()
        .selectExpr("*", click_buckets_expr)
    )
    click_bounds = clicks.groupBy(*join_keys).agg(
        F.max("in_own").alias("last_own"), F.min("in_next").alias("first_next")
    )
    slot_counts = (
        skew_aware_join(impressions, click_bounds, join_keys, "left")
        .groupBy("pos_id", "pos_seq")
        .agg(
            F.expr("count(*) AS shown_count"),
            F.expr(
                f"count_if(last_own > ts OR first_next <= ts + {window_ms}) AS tapped_count"
            ),
        )
    )
    return slot_counts.selectExpr("*", "tapped_count / shown_count AS tap_rate")


def display_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the product click-through rate for each display slot."""
    return compute_click_through(read_lines(spark, data_dir))

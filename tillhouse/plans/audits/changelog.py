"""Change log integrity checks for missing, duplicate and out-of-order messages, and for days without data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import sha256_digest
from tillhouse.functions.times import UTC_ZONE, format_epoch_day_compact, to_epoch_day
from tillhouse.operators.sequences import KeyOrder
from tillhouse.session import materialize
from tillhouse.sources.changelog import (
    CHANGE_ORDER,
    get_row_image,
    filter_row_changes,
    source_table,
)
from tillhouse.sources.tables import read_table


def _hash_image(image_col: str) -> Column:
    """Hash the non-null entries of a row image, ignoring their order."""
    non_null_entries = (
        f"filter(map_entries({image_col}), entry -> entry.value IS NOT NULL)"
    )
    return sha256_digest(
        F.expr(f"coalesce(to_json(sort_array({non_null_entries})), '[]')")
    ).alias(image_col)


def build_integrity_report(changes_df: DataFrame) -> DataFrame:
    """Count duplicate, orphaned and out-of-order messages and before-image mismatches per source table."""
    key_cols = ["source_table", "row_id"]
    messages_df = filter_row_changes(changes_df).select(
        source_table().alias("source_table"),
        get_row_image()["id"].alias("row_id"),
        "op",
        *CHANGE_ORDER,
        _hash_image("before"),
        _hash_image("after"),
    )
    grouped_messages = messages_df.dropna(subset=key_cols).groupBy(
        *key_cols, "op", "ts_ms", "before", "after"
    )
    deduped_df = materialize(
        grouped_messages.agg(F.min("seq").alias("seq"), F.count("*").alias("copies")),
        "messages",
    )
    with_previous_df = KeyOrder(deduped_df, key_cols, CHANGE_ORDER).previous(
        deduped_df, "last", "op", "seq", "after"
    )
    return with_previous_df.groupBy("source_table").agg(
        F.expr("sum(copies) AS message_count"),
        F.expr("sum(copies - 1) AS repeat_count"),
        F.expr(
            "count_if(op IN ('u', 'd') AND coalesce(last.op, 'd') = 'd') AS orphan_count"
        ),
        F.expr(
            "count_if(op IN ('u', 'd') AND last.op <> 'd' AND before <> last.after) AS mismatch_count"
        ),
        F.expr("count_if(seq < last.seq) AS overtaken_count"),
    )


def changelog_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, missing and out-of-order change log messages for each source table."""
    return build_integrity_report(read_table(spark, data_dir, "db_changes"))


def compute_daily_coverage(changes_df: DataFrame, zone: str = UTC_ZONE) -> DataFrame:
    """Count messages per source table and day over the log's full date range, filling missing days with 0."""
    counts_df = changes_df.groupBy(
        source_table().alias("source_table"), to_epoch_day("ts_ms", zone).alias("day")
    ).count()
    counts_df = materialize(counts_df, "counts")
    day_range = counts_df.selectExpr("sequence(min(day), max(day))").scalar()
    tables_df = (
        counts_df.select("source_table")
        .dropna()
        .distinct()
        .withColumn("days", day_range)
    )
    calendar_df = tables_df.selectExpr("source_table", "explode(days) AS day")
    calendar_df = calendar_df.withColumn(
        "day_id", format_epoch_day_compact("day").cast("int")
    )
    return calendar_df.join(counts_df, ["source_table", "day"], "left").selectExpr(
        "source_table",
        "day_id",
        "coalesce(count, 0) AS message_count",
        "count IS NULL AS is_gap",
    )


def partition_gap_report(
    spark: SparkSession, data_dir: str, zone: str = UTC_ZONE
) -> DataFrame:
    """Report daily change log coverage for each source table, flagging days without data."""
    return compute_daily_coverage(read_table(spark, data_dir, "db_changes"), zone)

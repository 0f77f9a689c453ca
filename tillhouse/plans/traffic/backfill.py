"""Incremental loads of the daily traffic table, backfilling partitions that receive late-arriving data."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import DAY_MS, UTC_ZONE, format_epoch_day, to_epoch_day
from tillhouse.session import create_scratch_folder
from tillhouse.sinks.folders import BATCH_COLUMN, PartitionedBatchFolder
from tillhouse.sources.tables import read_table

INITIAL_LOAD_CUTOFF = datetime(2025, 3, 11, tzinfo=UTC)


def compute_daily_metrics(pages: DataFrame, zone: str = UTC_ZONE) -> DataFrame:
    metrics = pages.groupBy(to_epoch_day("ts", zone).alias("day"), "common.ch").agg(
        F.expr("count(*) AS pv_ct"),
        F.expr("count(DISTINCT mid) AS uv_ct"),
        F.expr("sum(coalesce(page.during_time, 0)) AS dur_sum"),
    )
    return metrics.withColumn("cur_date", format_epoch_day("day")).drop("day")


def overwrite_daily_partitions(
    pages: DataFrame,
    table: PartitionedBatchFolder,
    load_no: int,
    since: datetime | None,
    until: datetime | None,
    zone: str = UTC_ZONE,
) -> None:
    """Overwrite each daily partition that has rows arriving in ``[since, until)``.

    Distinct device counts are not additive, so each affected day is recomputed from all rows that arrived before
    ``until``. Only files in the affected time range are read, and only affected partitions are written.
    """
    available_rows = (
        pages if until is None else pages.filter(F.col("arrived_at") < until)
    )
    new_rows = (
        available_rows
        if since is None
        else available_rows.filter(F.col("arrived_at") >= since)
    )
    affected_days = [
        row[0] for row in new_rows.select(to_epoch_day("ts", zone)).distinct().collect()
    ]
    in_range = F.col("ts").between(
        (min(affected_days, default=0) - 1) * DAY_MS,
        (max(affected_days, default=0) + 2) * DAY_MS,
    )
    table.append(
        compute_daily_metrics(
            available_rows.filter(
                in_range & to_epoch_day("ts", zone).isin(affected_days)
            ),
            zone,
        ),
        load_no,
    )
    for day in affected_days:
        table.part(str(date(1970, 1, 1) + timedelta(day))).keep_newest()


def read_daily_partitions(table: PartitionedBatchFolder) -> DataFrame:
    """Read the latest load of each daily partition."""
    metrics = table.read()
    return metrics.selectExpr(
        "cur_date",
        "ch",
        "pv_ct",
        "uv_ct",
        "dur_sum",
        f"CAST({BATCH_COLUMN} AS INT) AS load_no",
    )


def load_daily_traffic(
    spark: SparkSession,
    data_dir: str,
    output: str,
    load_no: int,
    since: datetime | None = None,
    until: datetime | None = None,
    zone: str = UTC_ZONE,
) -> DataFrame:
    """Apply load ``load_no`` to the date-partitioned traffic table. Loads are idempotent."""
    table = PartitionedBatchFolder(spark, output, "cur_date")
    overwrite_daily_partitions(
        read_table(spark, data_dir, "page_log"), table, load_no, since, until, zone
    )
    return read_daily_partitions(table)


def traffic_day_backfill(
    spark: SparkSession, data_dir: str, cutoff: datetime = INITIAL_LOAD_CUTOFF
) -> DataFrame:
    """Load rows that arrived before ``cutoff``, backfill the rest and return the daily traffic table."""
    pages = read_table(spark, data_dir, "page_log")
    table = PartitionedBatchFolder(
        spark, create_scratch_folder(spark, "daily-traffic"), "cur_date"
    )
    overwrite_daily_partitions(pages, table, 1, since=None, until=cutoff)
    overwrite_daily_partitions(pages, table, 2, since=cutoff, until=None)
    return read_daily_partitions(table)

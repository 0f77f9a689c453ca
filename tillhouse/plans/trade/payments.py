"""Streaming payment jobs: an interval join of payments to order lines, and windowed counts of unique payers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.intervals import IntervalJoin
from tillhouse.plans.trade.facts import (
    PAYMENT_WINDOW_MS,
    PAYMENT_SUCCEEDED,
    RECORDING_LAG_MS,
)
from tillhouse.sources.changelog import entries, filter_by_table, is_status_transition
from tillhouse.streaming.firsts import DailyDistinctCounter
from tillhouse.streaming.pairs import stream_interval_join
from tillhouse.streaming.run import StreamJob, StreamRun
from tillhouse.streaming.totals import WindowAggregation

_PAYMENT_INTERVAL_JOIN = IntervalJoin(
    "order_id",
    "paid_ms",
    "ordered_ms",
    before_ms=PAYMENT_WINDOW_MS,
    after_ms=RECORDING_LAG_MS,
)


def _filter_successful_payments(changes: DataFrame) -> DataFrame:
    return filter_by_table(changes, "payment_info").filter(
        is_status_transition("payment_status", PAYMENT_SUCCEEDED)
    )


def _extract_payments_and_lines(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    payments = _filter_successful_payments(changes).selectExpr(
        "seq AS payment_seq", "ts_ms AS paid_ms", *entries("order_id", "payment_type")
    )
    lines = (
        filter_by_table(changes, "order_detail")
        .filter("op = 'c'")
        .selectExpr(
            "seq AS line_seq",
            "ts_ms AS ordered_ms",
            "after['id'] AS order_detail_id",
            *entries("order_id", "sku_id", "split_total_amount"),
        )
    )
    return payments, lines


def stream_settled_lines(
    spark: SparkSession,
    run: StreamRun,
    delay_ms: int = 3000,
    hot_orders: Sequence[str] = (),
) -> StreamJob:
    """Publish each successful payment joined to the lines of its order that were created within the payment window.

    A live run evicts rows that can no longer match. ``hot_orders`` are spread across tasks up front to prevent skew.
    """
    settled_lines = stream_interval_join(
        spark,
        run,
        _extract_payments_and_lines,
        _PAYMENT_INTERVAL_JOIN,
        delay_ms,
        hot_orders,
    ).selectExpr(
        "payment_seq",
        "line_seq",
        "order_id",
        "order_detail_id",
        "sku_id",
        "split_total_amount",
        "payment_type",
        "paid_ms - ordered_ms AS wait_ms",
    )
    return run.append_files(settled_lines)


def payment_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful payments joined to the order lines created in the preceding 30 minutes."""
    return stream_settled_lines(
        spark, StreamRun.replay(spark, data_dir, "db_changes")
    ).finish()


def _count_payers(firsts: DataFrame) -> DataFrame:
    """Flag daily and first-time payers. The input has one row per user per day, so window partitions stay small."""
    is_new_payer = F.col("day") == F.min("day").over(Window.partitionBy("user_id"))
    return firsts.select(
        "ts_ms",
        F.lit(1).alias("payer_ct"),
        is_new_payer.cast("int").alias("new_payer_ct"),
    )


PAYERS = DailyDistinctCounter(
    WindowAggregation.plain("ts_ms", 10_000, [], ["payer_ct", "new_payer_ct"]),
    entity=["user_id"],
    select=lambda changes: _filter_successful_payments(changes)
    .selectExpr(*entries("user_id"), "ts_ms")
    .filter("user_id <> ''"),
    count_firsts=_count_payers,
    across_days=True,
)


def stream_payers(
    spark: SparkSession, run: StreamRun, delay_ms: int = 3000
) -> StreamJob:
    """Publish counts of users making their first payment of the day, and their first ever, per ten-second window."""
    return PAYERS.over_stream(run, run.read(spark, "db_changes"), delay_ms)


def payment_user_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily unique and first-time payers in ten-second windows."""
    return stream_payers(
        spark, StreamRun.replay(spark, data_dir, "db_changes")
    ).finish()

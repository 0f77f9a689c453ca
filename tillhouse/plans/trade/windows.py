"""Order totals per province and per SKU in ten-second windows, with retractions for superseded order line versions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import window_start
from tillhouse.plans.dimensions.names import with_province_name
from tillhouse.plans.dimensions.products import (
    SKU_ATTRIBUTES,
    read_catalogue,
    with_sku_attributes,
)
from tillhouse.plans.trade.feed import (
    AMOUNT_COLUMNS,
    Ledger,
    get_latest_version_table,
    select_line_versions,
)
from tillhouse.session import run_concurrently
from tillhouse.sinks.tables import SIGN_COLUMN
from tillhouse.sources.tables import read_table
from tillhouse.streaming.run import StreamJob, StreamRun
from tillhouse.streaming.totals import WindowAggregation, stream_totals

WINDOW_MS = 10_000

# Processing-time sources: the broker's arrival timestamp or the micro-batch start time.
TIME_EXPRESSIONS = {"arrival": "arrived_at", "wall": "current_timestamp()"}


def _make_amount_delta_fn(
    spark: SparkSession, run: StreamRun, dimension: str, measures: Mapping[str, str]
) -> Callable[[DataFrame, int], DataFrame]:
    """Return a function that computes signed deltas so that totals include only each order line's latest version.

    A superseded version still produces a row for its window.
    """
    latest_versions = get_latest_version_table(spark, run)

    def compute_deltas(batch_df: DataFrame, batch_id: int) -> DataFrame:
        latest_versions.upsert(batch_df, batch_id)
        delta_exprs = [
            f"IF({SIGN_COLUMN} > 0, {amount_col}, -{amount_col}) AS {measure}"
            for measure, amount_col in measures.items()
        ]
        deltas = latest_versions.changes(batch_id).selectExpr(
            "ts_ms", dimension, *delta_exprs
        )
        return deltas.unionByName(
            batch_df.select("ts_ms", dimension), allowMissingColumns=True
        )

    return compute_deltas


def stream_province_orders(
    spark: SparkSession, run: StreamRun, data_dir: str, delay_ms: int = 0
) -> StreamJob:
    """Publish order counts and amounts per province in ten-second windows."""
    compute_amount_deltas = _make_amount_delta_fn(
        spark, run, "province_id", {"order_amount": "total_amount"}
    )
    keys = ["ts_ms", "province_id", "order_id"]
    seen_orders = run.state_table(spark, "orders_seen", keys, lambda df: df.distinct())

    def compute_count_deltas(batch_df: DataFrame, batch_id: int) -> DataFrame:
        orders = batch_df.filter("order_id IS NOT NULL").withColumn(
            "ts_ms", window_start("ts_ms", WINDOW_MS)
        )
        seen_orders.upsert(orders.select(*keys), batch_id)
        return seen_orders.changes(batch_id).selectExpr(
            "ts_ms", "province_id", f"{SIGN_COLUMN} AS order_count"
        )

    def compute_deltas(batch_df: DataFrame, batch_id: int) -> DataFrame:
        amount_deltas, count_deltas = run_concurrently(
            spark,
            partial(compute_amount_deltas, batch_df.drop("order_id"), batch_id),
            partial(compute_count_deltas, batch_df, batch_id),
        )
        return amount_deltas.unionByName(count_deltas, allowMissingColumns=True)

    def format_output(totals: DataFrame) -> DataFrame:
        enriched = with_province_name(totals, read_table(spark, data_dir, "dim_base"))
        return enriched.select(
            "stt",
            "province_id",
            "edt",
            "cur_date",
            "province_name",
            "order_count",
            "order_amount",
        )

    stream = select_line_versions(run.read(spark, "order_feed"), keys, ["total_amount"])
    aggregation = WindowAggregation("ts_ms", WINDOW_MS, ["province_id"], format_output)
    return stream_totals(run, stream, aggregation, compute_deltas, run.delay(delay_ms))


def province_order_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and amounts per province in ten-second windows."""
    return stream_province_orders(
        spark, StreamRun.replay(spark, data_dir, "order_feed"), data_dir
    ).finish()


def stream_sku_orders(
    spark: SparkSession,
    run: StreamRun,
    data_dir: str,
    delay_ms: int = 0,
    synced: str | None = None,
) -> StreamJob:
    """Publish order amounts per SKU in ten-second windows.

    Product attributes are joined after aggregation to minimize the join input. If ``synced`` points to the dimension
    job's output, each micro-batch uses the latest attributes written by that job.
    """
    measures = dict(
        zip(
            (
                "original_amount",
                "activity_reduce_amount",
                "coupon_reduce_amount",
                "order_amount",
            ),
            AMOUNT_COLUMNS,
        )
    )

    def format_output(totals: DataFrame) -> DataFrame:
        enriched = with_sku_attributes(
            totals, *read_catalogue(spark, data_dir, synced, totals.select("sku_id"))
        )
        return enriched.select(
            "stt", "sku_id", "edt", "cur_date", *SKU_ATTRIBUTES, *measures
        )

    stream = select_line_versions(
        run.read(spark, "order_feed"), ["ts_ms", "sku_id"], AMOUNT_COLUMNS
    )
    aggregation = WindowAggregation("ts_ms", WINDOW_MS, ["sku_id"], format_output)
    return stream_totals(
        run,
        stream,
        aggregation,
        _make_amount_delta_fn(spark, run, "sku_id", measures),
        run.delay(delay_ms),
    )


def sku_order_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four order amounts per SKU in ten-second windows, enriched with SPU, trademark and categories."""
    return stream_sku_orders(
        spark, StreamRun.replay(spark, data_dir, "order_feed"), data_dir
    ).finish()


def stream_sku_bookings(
    spark: SparkSession, run: StreamRun, clock: str = "arrival"
) -> StreamJob:
    """Publish order amounts per SKU in processing-time windows, using the ``arrival`` or ``wall`` clock.

    Corrections apply to the window in which they arrive, so past windows never change.
    """
    if clock not in TIME_EXPRESSIONS:
        raise ValueError(
            f"unknown clock {clock!r}; choose from {list(TIME_EXPRESSIONS)}"
        )
    ledger = Ledger(spark, run)

    def compute_deltas(batch_df: DataFrame, batch_id: int) -> DataFrame:
        deltas = ledger.book(batch_df, batch_id, stamps=["clock_ms"]).withColumn(
            "booking_count", F.lit(1)
        )
        return deltas.selectExpr(
            "clock_ms", "sku_id", "booking_count", "total_amount AS order_amount"
        )

    def format_output(totals: DataFrame) -> DataFrame:
        return totals.select("stt", "sku_id", "edt", "booking_count", "order_amount")

    columns = [f"unix_millis({TIME_EXPRESSIONS[clock]}) AS clock_ms", "sku_id"]
    stream = select_line_versions(
        run.read(spark, "order_feed"), columns, ["total_amount"]
    )
    aggregation = WindowAggregation("clock_ms", WINDOW_MS, ["sku_id"], format_output)
    return stream_totals(run, stream, aggregation, compute_deltas, delay_ms=None)


def sku_clock_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order amounts per SKU in ten-second arrival-time windows, applying corrections as they arrive."""
    return stream_sku_bookings(
        spark, StreamRun.replay(spark, data_dir, "order_feed")
    ).finish()

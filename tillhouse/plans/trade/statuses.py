"""Status transitions of orders, payments and refunds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import UTC_ZONE, format_date
from tillhouse.operators.sequences import KeyOrder
from tillhouse.plans.dimensions.names import select_code_names
from tillhouse.plans.trade.facts import (
    ORDER_CANCELLED,
    ORDER_PAID,
    ORDER_REFUNDED,
    ORDER_UNPAID,
    STATUS_FIELDS,
)
from tillhouse.session import materialize
from tillhouse.sources.changelog import CHANGE_ORDER, filter_by_table, source_table
from tillhouse.sources.tables import read_table

_MILESTONES = {
    "created_ms": ORDER_UNPAID,
    "paid_ms": ORDER_PAID,
    "cancelled_ms": ORDER_CANCELLED,
    "refunded_ms": ORDER_REFUNDED,
}


def _extract_status(image_col: str) -> Column:
    cases = " ".join(
        f"WHEN '{table}' THEN {image_col}['{field}']"
        for table, field in STATUS_FIELDS.items()
    )
    return F.expr(f"CASE source['table'] {cases} END")


def count_daily_transitions(
    changes: DataFrame, code_lookup: DataFrame, zone: str = UTC_ZONE
) -> DataFrame:
    """Count update messages and distinct updated rows per source table, day and status transition."""
    updates = changes.filter("op = 'u'").select(
        source_table().alias("source_table"),
        format_date("ts_ms", zone).alias("cur_date"),
        _extract_status("before").alias("from_status"),
        _extract_status("after").alias("to_status"),
        F.expr("after['id'] AS id"),
    )
    group_keys = ["source_table", "cur_date", "from_status", "to_status"]
    transitions = updates.filter("from_status <> to_status").groupBy(*group_keys)
    counts = transitions.agg(
        F.expr("count(*) AS message_count"), F.expr("count(DISTINCT id) AS row_count")
    )
    enriched = counts.join(
        select_code_names(code_lookup, "to_status", "to_name"), "to_status", "left"
    )
    return enriched.select(*group_keys, "to_name", "message_count", "row_count")


def status_transitions(
    spark: SparkSession, data_dir: str, zone: str = UTC_ZONE
) -> DataFrame:
    """Return daily status transition counts for orders, payments and refunds."""
    return count_daily_transitions(
        read_table(spark, data_dir, "db_changes"),
        read_table(spark, data_dir, "base_dic"),
        zone,
    )


def build_status_histories(changes: DataFrame) -> DataFrame:
    """Build each order's status history in changelog order.

    Consecutive duplicates are dropped first, so ``collect_list`` only buffers actual status changes.
    """
    orders = filter_by_table(changes, "order_info")
    messages = orders.selectExpr(
        "after['id'] AS order_id", "after['order_status'] AS status", *CHANGE_ORDER
    )
    messages = materialize(messages.dropna(), "statuses")
    with_previous = KeyOrder(messages, ["order_id"], CHANGE_ORDER).previous(
        messages, "before", "status"
    )
    histories = (
        with_previous.filter("status IS DISTINCT FROM before.status")
        .groupBy("order_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(ts_ms, seq, status))).status AS statuses"
            ),
            *[
                F.expr(f"min(IF(status = '{status}', ts_ms, NULL)) AS {name}")
                for name, status in _MILESTONES.items()
            ],
        )
    )
    return histories.selectExpr("*", "paid_ms - created_ms AS pay_delay_ms")


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status history and milestone timestamps."""
    return build_status_histories(read_table(spark, data_dir, "db_changes"))

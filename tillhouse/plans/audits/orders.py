"""Reconciliation of order totals against order lines and payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import parse_amount, total
from tillhouse.plans.trade.facts import PAYMENT_SUCCEEDED
from tillhouse.sources.changelog import (
    ExtractSpec,
    extract_messages,
    get_latest_messages,
)
from tillhouse.sources.tables import read_table

_EXTRACTS = [
    ExtractSpec("order", "order_info", ("total_amount",)),
    ExtractSpec("line", "order_detail", ("order_id", "split_total_amount")),
    ExtractSpec(
        "payment", "payment_info", ("order_id", "payment_status", "total_amount")
    ),
]

# Failure conditions in priority order. Only the first match is reported for each order.
_RECONCILIATION_CHECKS = {
    "no_order": "NOT has_order",
    "no_total": "total_amount IS NULL",
    "no_lines": "line_count = 0",
    "lines_differ": "line_amount <> total_amount",
    "paid_twice": "payment_count > 1",
    "payment_differs": "payment_count = 1 AND paid_amount <> total_amount",
}


def find_unbalanced_orders(changes_df: DataFrame) -> DataFrame:
    """Return orders whose latest images don't reconcile, with their ``problem``. One aggregation covers all tables."""
    latest_df = get_latest_messages(extract_messages(changes_df, _EXTRACTS))
    is_order = F.expr("extract = 'order'")
    is_line = F.expr("extract = 'line'")
    is_successful_payment = F.expr(
        f"extract = 'payment' AND payment_status = '{PAYMENT_SUCCEEDED}'"
    )
    keyed_df = latest_df.withColumn(
        "order_id", F.expr("IF(extract = 'order', id, order_id)")
    ).filter("order_id IS NOT NULL")
    order_totals_df = (
        keyed_df.filter(is_order | is_line | is_successful_payment)
        .groupBy("order_id")
        .agg(
            F.bool_or(is_order).alias("has_order"),
            F.max(F.when(is_order, parse_amount("total_amount"))).alias("total_amount"),
            F.count_if(is_line).alias("line_count"),
            total(parse_amount("split_total_amount")).alias("line_amount"),
            F.count_if(is_successful_payment).alias("payment_count"),
            total(F.when(is_successful_payment, parse_amount("total_amount"))).alias(
                "paid_amount"
            ),
        )
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in _RECONCILIATION_CHECKS.items()
    )
    checked_df = order_totals_df.selectExpr(
        "order_id", f"CASE {when_clauses} END AS problem", *order_totals_df.columns[2:]
    )
    return checked_df.filter("problem IS NOT NULL")


def order_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total, lines and successful payments don't reconcile."""
    return find_unbalanced_orders(read_table(spark, data_dir, "db_changes"))

"""Checks that fail a job that depends on arrival order when its micro-batches are out of order.

Rows are sorted within a batch, but can't be reordered across batches because earlier output is already published.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUT_OF_ORDER_MESSAGE = (
    "a row comes in a later batch than rows that arrived after it; "
    "replay without a batch limit, or let the files land in arrival order"
)


def with_order_check(condition: Column, is_out_of_order: Column) -> Column:
    """Wrap ``condition`` so that it fails the job on any row where ``is_out_of_order`` is true."""
    return F.when(is_out_of_order, F.raise_error(OUT_OF_ORDER_MESSAGE)).otherwise(
        condition
    )


def fail_if_out_of_order(out_of_order_df: DataFrame) -> None:
    """Raise if ``out_of_order_df`` contains any rows."""
    if not out_of_order_df.isEmpty():
        raise ValueError(OUT_OF_ORDER_MESSAGE)

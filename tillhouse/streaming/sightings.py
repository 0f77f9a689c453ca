"""Streaming deduplication: emit each distinct key once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.streaming.order import with_order_check


def deduplicate_stream(
    stream: DataFrame,
    keys: Sequence[str],
    agg_expr: Column,
    arrival_order: Column | None = None,
) -> DataFrame:
    """Emit each key with ``agg_expr`` in the micro-batch where it first appears. Run the result in update mode.

    ``dropDuplicates`` would shuffle every duplicate to one task and keep an arbitrary one. An aggregation combines
    them before the shuffle and controls which is kept. A key is new while all its rows share one batch timestamp.
    If ``arrival_order`` is given, the job fails when a later batch contains an earlier row for a key.
    """
    batch_time = F.col("_batch_time")
    is_out_of_order = F.lit(False)
    if arrival_order is not None:
        is_out_of_order = (F.min_by(batch_time, arrival_order) > F.min(batch_time)) & (
            F.min(arrival_order) < F.min_by(arrival_order, batch_time)
        )
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(*keys)
    is_new = with_order_check(F.min(batch_time) == F.max(batch_time), is_out_of_order)
    return (
        grouped.agg(agg_expr, is_new.alias("_is_new")).filter("_is_new").drop("_is_new")
    )

"""Interval joins between two types of CDC message, using Spark's stream-stream join."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.intervals import IntervalJoin
from tillhouse.operators.sequences import get_max_blocks
from tillhouse.sinks.folders import BatchFolder
from tillhouse.streaming.run import StreamRun

JoinSidesFn = Callable[[DataFrame], tuple[DataFrame, DataFrame]]

_MIN_SLOT = -(2**62)


def stream_interval_join(
    spark: SparkSession,
    run: StreamRun,
    get_sides: JoinSidesFn,
    join: IntervalJoin,
    delay_ms: int,
    hot_keys: Sequence[str] = (),
) -> DataFrame:
    """Interval-join the two streams that ``get_sides`` derives from the CDC log.

    Spark can't rebalance a skewed streaming join at runtime, since rows must stay in their state partitions. So each
    start saves ``hot_keys``, and any skewed keys found in the backlog, with the checkpoint. A key added on a restart
    is salted starting from the first time slot that has no rows yet.
    """
    skew_store = BatchFolder(spark, run.state("crowded_keys"))
    backlog = get_sides(run.backlog(spark, "db_changes"))
    skewed_keys = skew_store.read_newest()
    new_keys = join.crowded_keys(*backlog)
    if hot_keys:
        num_salts = math.isqrt(get_max_blocks(spark))
        configured_keys = spark.createDataFrame(
            [(key, num_salts, num_salts) for key in set(hot_keys)], new_keys.schema
        )
        new_keys = configured_keys.union(
            new_keys.filter(~F.col(join.key).isin(*hot_keys))
        )
    if skewed_keys is None:
        skewed_keys = skew_store.publish(
            new_keys.withColumn("from_slot", F.lit(_MIN_SLOT))
        )
    elif not (new_keys := new_keys.join(skewed_keys, join.key, "left_anti")).isEmpty():
        skewed_keys = skew_store.publish(
            skewed_keys.union(
                new_keys.withColumn("from_slot", F.lit(join.first_free_slot(*backlog)))
            )
        )
    left, right = get_sides(run.read(spark, "db_changes"))
    return join.pairs(
        left, right, run.delay(delay_ms), None if skewed_keys.isEmpty() else skewed_keys
    )

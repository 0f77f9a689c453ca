"""Find the most frequent values (heavy hitters) of several columns in a single scan with bounded memory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-task sketches are first merged into this many buckets, so that no single task receives them all.
_LANES = 256


def find_frequent_values(df: DataFrame, min_share: float, error: float) -> DataFrame:
    """For each string column (``kind``), find the values that make up at least ``min_share`` of its non-null rows.

    ``kind_total`` is exact. ``estimate`` never undercounts and overcounts by at most ``error * kind_total``, so values
    within that margin of the threshold may also be returned. Only Spark's frequent-items sketches are shuffled.
    """
    if not 0 < error < min_share:
        raise ValueError("the error must lie between 0 and the smallest share")
    # Sketch error is below 4 / sketch_size of the row count, leaving half the error budget for the threshold.
    sketch_size = math.ceil(8 / error)
    threshold = min_share - error / 2

    values = df.unpivot([], df.columns, "kind", "value").filter("value IS NOT NULL")
    partial_sketches = values.groupBy("kind", F.spark_partition_id() % _LANES).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"approx_top_k_accumulate(value, {sketch_size}) AS sketch"),
    )
    sketches = partial_sketches.groupBy("kind").agg(
        F.expr("sum(row_count) AS kind_total"),
        F.expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
    )
    max_items = math.ceil(1 / (min_share - error))
    top_k = f"inline(approx_top_k_estimate(sketch, {min(max_items, sketch_size)})) AS (value, estimate)"
    return sketches.selectExpr("kind", top_k, "kind_total").filter(
        F.col("estimate") >= threshold * F.col("kind_total")
    )

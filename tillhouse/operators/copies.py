"""Deduplicate rows as part of sorting them, avoiding a separate shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.sequences import get_min_block_rows, get_max_blocks

_SAMPLES_PER_BLOCK = 64


def deduplicate_sorted(df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Deduplicate on ``columns``, treating nulls as equal. Each output partition is sorted by those columns.

    Unlike ``distinct`` followed by a sort, this needs no hash table alongside the sort. However, it does no map-side
    deduplication before the shuffle, so apply :func:`deduplicate_hot_rows` first.
    """
    row_number = F.row_number().over(Window.partitionBy(*columns).orderBy(columns[0]))
    return df.withColumn("_copy_no", row_number).filter("_copy_no = 1").drop("_copy_no")


def deduplicate_hot_rows(df: DataFrame) -> DataFrame:
    """Deduplicate only the rows with too many duplicates for one task, with minimal shuffling.

    Hot rows are detected by sampling; any that are missed keep their duplicates. To bound the broadcast, only the
    most frequent rows are selected (a few per task), since no other row can overload a task.
    """
    spark = df.sparkSession
    block_rows = get_min_block_rows(spark)
    block_samples = min(_SAMPLES_PER_BLOCK, block_rows)
    counts = (
        df.sample(block_samples / block_rows, seed=0)
        .groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
    )
    top_counts = (
        counts.filter(F.col("_copies") > block_samples)
        .orderBy(F.desc("_copies"))
        .limit(get_max_blocks(spark))
    )
    hot_rows_arrow = top_counts.drop("_copies").toArrow()
    if hot_rows_arrow.num_rows == 0:
        return df
    hot_rows = spark.createDataFrame(hot_rows_arrow, df.schema)
    return null_safe_join(df, F.broadcast(hot_rows), df.columns, "left_anti").union(
        hot_rows
    )

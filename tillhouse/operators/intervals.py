"""Keyed time-interval joins for batch and streaming DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sequences import get_min_block_rows, get_max_blocks

_SIDES = ("left", "right")
_SAMPLES_PER_PART = 64


@dataclass(frozen=True)
class IntervalJoin:
    """Joins rows on ``key`` where the right time is between ``before_ms`` before and ``after_ms`` after the left time.

    The join key includes a time slot as wide as the interval, so a hot key is spread across tasks and its rows are
    only compared with those close in time. If a single slot is still too large for a task, both sides of the key are
    salted into parts, and each combination of a left and a right part (a cell) is joined in its own task.
    """

    key: str
    left_ms: str
    right_ms: str
    before_ms: int
    after_ms: int

    def crowded_keys(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Find the hot keys of two tables whose largest slot needs salting, with ``left_parts`` and ``right_parts``.

        Part counts don't affect the join result, so slot sizes are estimated from a sample with minimal shuffling.
        To bound the broadcast, only the hottest keys are returned (a few per task), since no other can overload a task.
        """
        rows_per_part = get_min_block_rows(left.sparkSession)
        max_parts = get_max_blocks(left.sparkSession)
        samples_per_part = min(_SAMPLES_PER_PART, rows_per_part)
        slots = [
            df.select(
                self.key,
                self._slot(F.col(time_col)).alias("slot"),
                F.lit(side).alias("side"),
            )
            for side, df, time_col in zip(
                _SIDES, (left, right), (self.left_ms, self.right_ms)
            )
        ]
        sample = (
            slots[0]
            .union(slots[1])
            .dropna()
            .sample(samples_per_part / rows_per_part, seed=0)
        )
        num_parts = F.least(F.ceil(F.count("*") / samples_per_part), F.lit(max_parts))
        parts_per_slot = sample.groupBy(self.key, "side", "slot").agg(
            num_parts.alias("parts")
        )
        agg_exprs = [
            F.expr(f"INT(max(IF(side = '{side}', parts, 1))) AS {side}_parts")
            for side in _SIDES
        ]
        hot_keys = parts_per_slot.filter("parts > 1").groupBy(self.key).agg(*agg_exprs)
        return hot_keys.orderBy(F.expr("left_parts + right_parts").desc()).limit(
            max_parts
        )

    def first_free_slot(self, left: DataFrame, right: DataFrame) -> int:
        """Return the slot after the last one used by either table."""
        times = (
            left.select(F.col(self.left_ms) + self.after_ms)
            .union(right.select(self.right_ms))
            .toDF("ms")
        )
        return (times.agg(F.max(self._slot(F.col("ms")))).first()[0] or 0) + 1

    def pairs(
        self,
        left: DataFrame,
        right: DataFrame,
        delay_ms: int | None = None,
        crowded: DataFrame | None = None,
    ) -> DataFrame:
        """Return the joined rows. ``crowded`` lists the hot keys from :meth:`crowded_keys` and only affects
        partitioning. If it has a ``from_slot`` column, each key is salted from that slot onwards.

        With ``delay_ms``, streams are watermarked so that Spark can evict state for rows that can no longer match.
        """
        left = left.withColumn("_left_time", F.timestamp_millis(self.left_ms))
        right = right.withColumn("_right_time", F.timestamp_millis(self.right_ms))
        if delay_ms is not None:
            left = left.withWatermark("_left_time", f"{delay_ms} milliseconds")
            right = right.withWatermark("_right_time", f"{delay_ms} milliseconds")

        slot_bounds = [
            self._slot(F.col(self.left_ms) + offset)
            for offset in (-self.before_ms, self.after_ms)
        ]
        left = left.withColumn("_left_slot", F.explode(F.sequence(*slot_bounds)))
        right = right.withColumn("_right_slot", self._slot(F.col(self.right_ms)))
        left = self._with_cells(left, "left", crowded)
        right = self._with_cells(right, "right", crowded)
        condition = F.expr(
            f"`{self.key}` = _right_key AND _left_slot = _right_slot AND _left_cell = _right_cell"
            f" AND _right_time >= _left_time - INTERVAL {self.before_ms} MILLISECONDS"
            f" AND _right_time <= _left_time + INTERVAL {self.after_ms} MILLISECONDS"
        )
        temp_cols = [
            f"_{side}_{suffix}"
            for side in _SIDES
            for suffix in ("time", "slot", "cell")
        ]
        return left.join(
            right.withColumnRenamed(self.key, "_right_key"), condition
        ).drop("_right_key", *temp_cols)

    def _slot(self, time_ms: Column) -> Column:
        return F.floor(time_ms / (self.before_ms + self.after_ms + 1))

    def _with_cells(
        self, df: DataFrame, side: str, hot_keys: DataFrame | None
    ) -> DataFrame:
        """Salt hot keys: hash each row to one part of its side and replicate it for every part of the other side."""
        if hot_keys is None:
            return df.withColumn(f"_{side}_cell", F.lit(0).cast("bigint"))
        is_salted = (
            F.col(f"_{side}_slot") >= F.col("from_slot")
            if "from_slot" in hot_keys.columns
            else F.lit(True)
        )
        num_parts = {
            name: F.coalesce(F.when(is_salted, F.col(f"{name}_parts")), F.lit(1))
            for name in _SIDES
        }
        (other_side,) = set(_SIDES) - {side}
        salts = {
            side: F.pmod(F.hash(*df.columns), num_parts[side]),
            other_side: F.col("_other_part"),
        }
        replicated = df.join(F.broadcast(hot_keys), self.key, "left").withColumn(
            "_other_part", F.explode(F.sequence(F.lit(0), num_parts[other_side] - 1))
        )
        cell = salts["left"].cast("bigint") * num_parts["right"] + salts["right"]
        # The cell column must be non-nullable, as in the unsalted case, to match the streaming state schema.
        return replicated.select(
            *df.columns, F.coalesce(cell, F.lit(0)).alias(f"_{side}_cell")
        )

"""Skew-tolerant lag, lead and running aggregates over the ordered rows of each key.

A window function sends all rows of a key to one task, so :class:`KeyOrder` first checks for skewed keys. If there are
none, it uses a plain window. Otherwise it range-partitions the skewed keys into blocks of consecutive rows,
pre-aggregates each block, and seeds every block with the running aggregate of the preceding blocks. The result is the
same either way, and the rows are shuffled once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MIN_BLOCK_ROWS = "spark.tillhouse.minBlockRows"

_DEFAULT_MIN_BLOCK_ROWS = 50_000
_BLOCKS_PER_PARTITION = 8
_MAX_BLOCKS = 65_536
_SAMPLES_PER_BLOCK = 16

ColumnMap = Mapping[str, Column]
_AggregateFn = Callable[[str], Column]


def get_min_block_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is worth splitting across tasks."""
    return int(spark.conf.get(MIN_BLOCK_ROWS, str(_DEFAULT_MIN_BLOCK_ROWS)))


def get_max_blocks(spark: SparkSession) -> int:
    """Return the maximum number of blocks: several per shuffle partition, so hashing distributes them evenly."""
    return min(
        _MAX_BLOCKS,
        _BLOCKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _last(name: str) -> Column:
    return F.last(name, ignorenulls=True)


class KeyOrder:
    """A per-key row ordering for window operations on ``rows`` or any subset of it.

    ``order`` must be unique within each key, and non-null if it is a single column. If ``keys`` is empty, all rows
    form one sequence. ``rows`` is evaluated more than once, so it should be a scan or a materialized table.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order)
        order_sql = ", ".join(f"`{name}`" for name in order)
        self._position = order_sql if len(order) == 1 else f"struct({order_sql})"
        self._cuts, self._most_cuts = self._find_cuts(rows)

    def previous(self, rows: DataFrame, name: str, *columns: str) -> DataFrame:
        """Add a struct of ``columns`` from the previous row (lag); null on a key's first row."""
        return self._scan(
            rows, {name: (_last, F.struct(*columns))}, inclusive=False, backwards=False
        )

    def following(self, rows: DataFrame, name: str, *columns: str) -> DataFrame:
        """Add a struct of ``columns`` from the next row (lead); null on a key's last row."""
        return self._scan(
            rows, {name: (_last, F.struct(*columns))}, inclusive=False, backwards=True
        )

    def running(
        self,
        rows: DataFrame,
        sums: ColumnMap | None = None,
        maxima: ColumnMap | None = None,
        lasts: ColumnMap | None = None,
        inclusive: bool = True,
        backwards: bool = False,
    ) -> DataFrame:
        """Add running sums, maxima and last non-null values per key; null until the first non-null value."""
        agg_inputs = ((F.sum, sums), (F.max, maxima), (_last, lasts))
        aggs = {
            name: (agg_fn, value)
            for agg_fn, columns in agg_inputs
            for name, value in (columns or {}).items()
        }
        return self._scan(rows, aggs, inclusive, backwards)

    def _scan(
        self,
        rows: DataFrame,
        aggs: Mapping[str, tuple[_AggregateFn, Column]],
        inclusive: bool,
        backwards: bool,
    ) -> DataFrame:
        direction = F.desc if backwards else F.asc
        sort_cols = [direction(name) for name in self.order]

        def apply_window(
            df: DataFrame,
            partition_cols: list[str],
            order: list[Column],
            include_current: bool,
        ) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy(*order)
            window = window.rowsBetween(
                Window.unboundedPreceding, 0 if include_current else -1
            )
            return df.withColumns(
                {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
            )

        rows = rows.withColumns({name: value for name, (_, value) in aggs.items()})
        if self._cuts is None:
            return apply_window(rows, self.keys, sort_cols, inclusive)

        def get_last_in_block(name: str) -> Column:
            select_by = F.min_by if backwards else F.max_by
            return select_by(
                name, F.when(F.col(name).isNotNull(), F.expr(self._position))
            )

        with_block_df = self._with_block(rows)
        block_keys = [*self.keys, "_block"]
        block_aggs = [
            (get_last_in_block if agg_fn is _last else agg_fn)(name).alias(name)
            for name, (agg_fn, _) in aggs.items()
        ]
        block_totals_df = (
            with_block_df.filter("_cuts IS NOT NULL")
            .groupBy(*block_keys)
            .agg(*block_aggs)
        )
        seed_df = apply_window(
            block_totals_df, self.keys, [direction("_block")], False
        ).withColumn("_carried", F.lit(True))
        combined_df = with_block_df.drop("_cuts").unionByName(
            seed_df, allowMissingColumns=True
        )
        result_df = apply_window(
            combined_df,
            block_keys,
            [F.asc_nulls_last("_carried"), *sort_cols],
            inclusive,
        )
        return result_df.filter("_carried IS NULL").drop("_block", "_carried")

    def _key_hash(self) -> Column:
        """Hash the key columns. Colliding keys share block boundaries, which does not affect the result."""
        return F.xxhash64(*self.keys) if self.keys else F.lit(0)

    def _find_cuts(self, rows: DataFrame) -> tuple[DataFrame | None, int]:
        """Return the block boundaries of skewed keys and the maximum number of boundaries for any one key.

        Boundaries come from a sample whose size depends only on the block count, not the row count. There is about
        one boundary per block across all keys, which bounds the amount of data collected and broadcast.
        """
        spark = rows.sparkSession
        split_threshold = get_min_block_rows(spark) if self.keys else 1
        row_count = rows.count()
        if row_count <= split_threshold:
            return None, 0
        rows_per_block = math.ceil(row_count / get_max_blocks(spark))
        step = min(_SAMPLES_PER_BLOCK, rows_per_block)
        positions_df = rows.select(
            self._key_hash().alias("_key_hash"),
            F.expr(self._position).alias("position"),
        )
        sorted_positions = F.sort_array(F.collect_list("position"))
        boundaries = F.filter(
            sorted_positions, lambda _, index: (index > 0) & (index % step == 0)
        )
        sample_df = positions_df.sample(step / rows_per_block, seed=0)
        boundaries_df = sample_df.groupBy("_key_hash").agg(boundaries.alias("_cuts"))
        boundaries_df = boundaries_df.filter(
            F.size("_cuts") >= max(1, split_threshold // rows_per_block)
        )
        arrow_table = boundaries_df.toArrow()
        if arrow_table.num_rows == 0:
            return None, 0
        return spark.createDataFrame(arrow_table, boundaries_df.schema), max(
            map(len, arrow_table["_cuts"])
        )

    def _with_block(self, rows: DataFrame) -> DataFrame:
        """Assign each row a block index by binary search over its key's boundaries; null for keys that aren't split."""
        if self.keys:
            rows = rows.join(
                F.broadcast(self._cuts), self._key_hash() == F.col("_key_hash"), "left"
            )
        else:
            rows = rows.withColumn("_cuts", self._cuts.select("_cuts").scalar())
        rows = rows.withColumn("_block", F.expr("IF(_cuts IS NULL, NULL, 0)"))
        for power in reversed(range(self._most_cuts.bit_length())):
            stride = 2**power
            reached_boundary = f"get(_cuts, _block + {stride - 1}) <= {self._position}"
            rows = rows.withColumn(
                "_block", F.expr(f"IF({reached_boundary}, _block + {stride}, _block)")
            )
        return rows.drop("_key_hash")

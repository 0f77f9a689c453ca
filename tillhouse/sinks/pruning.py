"""Data skipping for Parquet: cluster rows by key on write, and push key predicates down to the scan on read."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse.operators.copies import deduplicate_sorted
from tillhouse.operators.joins import null_safe_join

# Write option for tables that serve key lookups. A scan reads at least one page per key, so keep pages small.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "100"}

_ONE_FILE_BYTES = 8 * 2**20
_MAX_PUSHDOWN_KEYS = 1000
_MAX_PUSHDOWN_RANGES = 200
# Spark pushes longer IN lists down to Parquet only as a min/max range.
_MAX_IN_LIST_SIZE = 10


def cluster_by_keys(
    rows: DataFrame,
    keys: Sequence[Column | str],
    at_most: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Range-partition and sort rows by ``keys``, so that each key is written to one page of one file.

    Small inputs go to a single file, which avoids range sampling. Spark can't estimate the size of a join, so
    ``at_most`` can supply a DataFrame with at least as many rows as an upper bound. With ``distinct``, the same
    shuffle and sort also deduplicate by key.
    """
    size_bytes = (
        (rows if at_most is None else at_most)
        ._jdf.queryExecution()
        .optimizedPlan()
        .stats()
        .sizeInBytes()
    )
    # Without a shuffle, the single write task would also run every partition's sorts and joins and hold their memory.
    partitioned_df = (
        rows.repartition(1)
        if int(str(size_bytes)) <= _ONE_FILE_BYTES
        else rows.repartitionByRange(*keys)
    )
    return (
        deduplicate_sorted(partitioned_df, keys) if distinct else partitioned_df
    ).sortWithinPartitions(*keys)


def prune_to_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter stored rows to those matching the distinct keys in ``keys_df``, using null-safe equality.

    Small key sets are pushed down as individual values. Larger ones are pushed down as a bounded number of ranges on
    the first column, so an old outlier key adds one range instead of widening the scan to everything in between.
    """
    key_rows = keys_df.limit(_MAX_PUSHDOWN_KEYS + 1).collect()
    if len(key_rows) > _MAX_PUSHDOWN_KEYS:
        return null_safe_join(
            rows.filter(_build_range_predicate(keys_df, keys_df.columns[0])),
            keys_df,
            keys_df.columns,
            "left_semi",
        )
    filtered_df = rows.filter(
        reduce(
            and_,
            [
                _build_in_predicate(name, {row[name] for row in key_rows})
                for name in keys_df.columns
            ],
        )
    )
    return (
        filtered_df
        if len(keys_df.columns) == 1
        else null_safe_join(
            filtered_df, F.broadcast(keys_df), keys_df.columns, "left_semi"
        )
    )


def _build_in_predicate(name: str, values: set) -> Column:
    non_null = sorted(values - {None})
    predicates = [
        F.col(name).isin(non_null[i : i + _MAX_IN_LIST_SIZE])
        for i in range(0, len(non_null), _MAX_IN_LIST_SIZE)
    ]
    return _combine_with_or(
        [*predicates, F.col(name).isNull() if None in values else F.lit(False)]
    )


def _build_range_predicate(keys_df: DataFrame, name: str) -> Column:
    """Build a predicate with one range per key prefix, using the longest string or bit prefix within the range limit."""
    if isinstance(keys_df.schema[name].dataType, StringType):
        prefixes = [F.substring(name, 1, length) for length in reversed(range(16))]
    else:
        prefixes = [
            F.shiftright(F.col(name).cast("bigint"), bits) for bits in range(0, 64, 4)
        ]
    distinct_counts = keys_df.agg(*map(F.approx_count_distinct, prefixes)).first()
    longest_prefix = next(
        prefix
        for prefix, count in zip(prefixes, distinct_counts)
        if count <= _MAX_PUSHDOWN_RANGES
    )
    ranges = keys_df.groupBy(longest_prefix).agg(F.min(name), F.max(name)).collect()
    return _combine_with_or(
        [
            F.col(name).isNull() if low is None else F.col(name).between(low, high)
            for _, low, high in ranges
        ]
    )


def _combine_with_or(predicates: list[Column]) -> Column:
    """Combine predicates with OR as a balanced tree to keep the expression shallow."""
    midpoint = len(predicates) // 2
    return (
        _combine_with_or(predicates[:midpoint])
        | _combine_with_or(predicates[midpoint:])
        if midpoint
        else predicates[0]
    )

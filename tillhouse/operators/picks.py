"""Reduce each key to a single row. These use aggregations, so hot keys are combined map-side before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_picked")
    )
    return selected.selectExpr(
        *[f"`{name}`" if name in keys else f"_picked.`{name}`" for name in df.columns]
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key according to ``order_by``."""
    return _select_row_per_key(df, keys, order_by, F.max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key according to ``order_by``."""
    return _select_row_per_key(df, keys, order_by, F.min_by)


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns by key, treating null as 0. Sums use the widest type, so re-aggregating preserves it."""

    def build_sum_expr(field: StructField) -> Column:
        sql_type = (
            f"DECIMAL(38, {field.dataType.scale})"
            if isinstance(field.dataType, DecimalType)
            else "BIGINT"
        )
        return F.expr(
            f"CAST(coalesce(sum(`{field.name}`), 0) AS {sql_type}) AS `{field.name}`"
        )

    return df.groupBy(*keys).agg(
        *[build_sum_expr(field) for field in df.schema if field.name not in keys]
    )

"""Join helpers with no direct equivalent in the Spark API."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sequences import KeyOrder
from tillhouse.session import materialize


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality. Only the left side's key columns are kept."""
    aliases = {name: f"_right_{name}" for name in on}
    condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, allowing adaptive query execution (AQE) to split hot keys.

    AQE only splits a skewed join if it reads two plain shuffles and nothing depends on its output partitioning. An
    upstream or downstream aggregation or join on the same key would prevent that, so the join key is wrapped in a
    no-op expression that hides its partitioning from the planner.
    """
    opaque_keys = {name: F.greatest(name, name) for name in on}
    return df.join(lookup.withColumns(opaque_keys), list(on), how).withColumns(
        opaque_keys
    )


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` whose ``key`` also occurs in ``right``. Handles skew on either side."""
    return skew_aware_join(left, right.select(key).distinct(), [key], "left_semi")


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    row_id: str,
    version_order: str | None = None,
) -> DataFrame:
    """Add the value columns of the key's latest version at or before each row's time, or nulls if there is none.

    Rows and versions are unioned into one timeline and the current version is forward-filled, so no row ever
    matches more than one version. ``row_id`` distinguishes rows with the same key and time, and ``version_order``
    breaks ties between versions with the same key and time.
    """
    value_cols = [
        name for name in versions.columns if name not in (key, time_col, version_order)
    ]
    version_events = versions.select(
        key,
        time_col,
        F.col(version_order or time_col).alias("_rank"),
        F.struct(*value_cols).alias("_version"),
    )
    events = df.unionByName(version_events, allowMissingColumns=True).withColumn(
        "_is_row", F.col("_version").isNull()
    )
    timeline = materialize(events, "timeline")
    order = KeyOrder(timeline, [key], [time_col, "_is_row", "_rank", row_id])
    filled = order.running(timeline, lasts={"_in_force": F.col("_version")})
    return filled.filter("_is_row").select(*df.columns, "_in_force.*")

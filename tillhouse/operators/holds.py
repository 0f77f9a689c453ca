"""Assign rows to holds: fixed-length time windows, each opened by a key's first row after the previous hold ends.

Unlike a tumbling window, a hold isn't aligned to the clock, and unlike a session window it isn't extended by later
rows. Each hold's start therefore depends on all preceding holds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.sequences import KeyOrder
from tillhouse.session import materialize

HOLD_START = "hold_start"


def with_hold_start(
    df: DataFrame, key: str, time_col: str, duration: int, hot_key_threshold: int = 1000
) -> DataFrame:
    """Add ``hold_start``, the start time of each row's hold. Keys and times must not be null.

    Keys with at most ``hot_key_threshold`` rows are collected into an array and scanned sequentially. Larger keys are
    handled with joins, so no single task receives all rows of a hot key.
    """
    hot_keys = materialize(
        df.groupBy(key).count().filter(F.col("count") > hot_key_threshold).select(key),
        "crowded",
    )
    if hot_keys.isEmpty():
        return _hold_starts_by_scan(df, key, time_col, duration)
    regular_df, hot_df = (
        df.join(hot_keys, key, how) for how in ("left_anti", "left_semi")
    )
    return _hold_starts_by_scan(regular_df, key, time_col, duration).unionByName(
        _hold_starts_by_pointer_jumping(hot_df, key, time_col, duration)
    )


def _hold_starts_by_scan(
    df: DataFrame, key: str, time_col: str, duration: int
) -> DataFrame:
    value_cols = [name for name in df.columns if name != key]
    grouped = df.groupBy(key).agg(
        F.collect_list(F.struct(*value_cols)).alias("members")
    )
    starts = F.aggregate(
        F.sort_array(f"members.{time_col}"),
        F.array().cast("array<bigint>"),
        lambda acc, ts: F.when(
            ts < F.try_element_at(acc, F.lit(-1)) + duration, acc
        ).otherwise(F.array_append(acc, ts)),
    )
    exploded = grouped.withColumn("starts", starts).select(
        key, "starts", F.inline("members")
    )
    hold_start = F.array_max(F.filter("starts", lambda start: start <= F.col(time_col)))
    return exploded.select(*df.columns, hold_start.alias(HOLD_START))


def _hold_starts_by_pointer_jumping(
    df: DataFrame, key: str, time_col: str, duration: int
) -> DataFrame:
    """Link each timestamp to the first one at least ``duration`` later, then double the jump distance each iteration.

    A timestamp after a gap of at least ``duration`` always starts a hold, so chains never need to cross such a gap.
    """
    timestamps = df.select(key, F.col(time_col).alias("at")).distinct()
    # Emit two timeline events per timestamp: the timestamp itself and the end of the hold it would start.
    events_expr = f"stack(2, 2 * at + 1, true, 2 * (at + {duration}), false) AS (position, is_time)"
    timeline = materialize(timestamps.selectExpr(key, "at", events_expr), "timeline")
    order = KeyOrder(timeline, [key], ["position"])
    running_counts = materialize(
        order.running(timeline, sums={"recent": F.expr("IF(is_time, 1, -1)")}),
        "timeline",
    )
    next_time = F.expr("IF(is_time, struct(IF(recent = 1, NULL, at) AS target), NULL)")
    links = (
        order.running(running_counts, lasts={"next": next_time}, backwards=True)
        .groupBy(key, "at")
        .agg(
            F.expr("bool_or(is_time AND recent = 1) AS is_start"),
            F.expr("max(IF(is_time, NULL, next.target)) AS target"),
        )
    )

    pointers = materialize(links, "jumps")
    while not (
        active_starts := pointers.filter("is_start AND target IS NOT NULL")
    ).isEmpty():
        next_hops = pointers.selectExpr(key, "at AS target", "target AS further")
        reached = active_starts.selectExpr(key, "target AS at", "true AS is_reached")
        # Join a timestamp with no target to itself: its target stays null, and this avoids skew on null join keys.
        two_hops = pointers.withColumn("target", F.coalesce("target", "at")).join(
            next_hops, [key, "target"]
        )
        updated = two_hops.join(reached, [key, "at"], "left")
        is_start = "is_start OR is_reached IS NOT NULL AS is_start"
        pointers = materialize(
            updated.selectExpr(key, "at", is_start, "further AS target"), "jumps"
        )

    positioned = pointers.withColumn("position", F.expr("2 * at + 1"))
    hold_starts = order.running(
        positioned, maxima={HOLD_START: F.expr("IF(is_start, at, NULL)")}
    )
    return skew_aware_join(
        df,
        hold_starts.select(key, F.col("at").alias(time_col), HOLD_START),
        [key, time_col],
    )

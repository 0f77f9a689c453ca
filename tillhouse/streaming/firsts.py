"""Windowed distinct counts: each device or user is counted once per day, at its first occurrence by event time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import UTC_ZONE, to_epoch_day
from tillhouse.operators.picks import earliest_per_key
from tillhouse.sinks.tables import SIGN_COLUMN
from tillhouse.streaming.run import StreamJob, StreamRun
from tillhouse.streaming.totals import (
    EventTimeTracker,
    WindowAggregation,
    stream_totals,
)

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class DailyDistinctCounter:
    """A daily distinct count that runs in both batch and streaming mode.

    ``select`` filters and projects the input. ``count_firsts`` maps the first event of each ``entity`` per day to
    window contributions; it may compare an entity's events across days only if ``across_days`` is set.
    ``count_all`` adds contributions from every selected row.
    """

    windows: WindowAggregation
    entity: Sequence[str]
    select: Transform
    count_firsts: Transform
    count_all: Transform | None = None
    across_days: bool = False

    def over_table(self, df: DataFrame, zone: str = UTC_ZONE) -> DataFrame:
        events = self.select(df)
        return self.windows.total(
            self._with_all(
                self.count_firsts(self._firsts(self._dated(events, zone))), events
            ),
            zone,
        )

    def over_stream(
        self, run: StreamRun, stream: DataFrame, delay_ms: int
    ) -> StreamJob:
        """Start the streaming count, keeping each entity's first event per day in a state table.

        If a late event precedes the stored one, its count moves to the earlier window. In a live run, state for days
        closed by the watermark expires, unless ``across_days`` is set.
        """
        spark = stream.sparkSession
        keys = ["day", *self.entity]
        first_events = run.state_table(
            spark,
            "daily_firsts",
            keys,
            self._firsts,
            self.entity if self.across_days else keys,
        )
        time_tracker = EventTimeTracker(spark, run, self.windows, delay_ms)

        def compute_contributions(events: DataFrame, batch_id: int) -> DataFrame:
            open_from = (
                time_tracker.open_from(batch_id)
                if run.live and not self.across_days
                else None
            )
            is_day_open = (
                None
                if open_from is None
                else F.col("day") >= to_epoch_day(F.lit(open_from), run.zone)
            )
            first_events.upsert(
                self._dated(events, run.zone), batch_id, still_needed=is_day_open
            )
            changes = first_events.changes(batch_id, self.count_firsts)
            measures = set(changes.columns) - {
                SIGN_COLUMN,
                self.windows.time,
                *self.windows.dimensions,
            }
            deltas = changes.withColumns(
                {name: F.expr(f"{name} * {SIGN_COLUMN}") for name in measures}
            )
            return self._with_all(deltas.drop(SIGN_COLUMN), events)

        return stream_totals(
            run,
            self.select(stream),
            self.windows,
            compute_contributions,
            run.delay(delay_ms),
        )

    def _dated(self, events: DataFrame, zone: str) -> DataFrame:
        tie_breaker = ["seq"] if self.windows.dimensions else []
        day = to_epoch_day(self.windows.time, zone).alias("day")
        return events.select(
            day, *self.entity, self.windows.time, *tie_breaker, *self.windows.dimensions
        )

    def _firsts(self, events: DataFrame) -> DataFrame:
        time_column = self.windows.time
        if self.windows.dimensions:
            return earliest_per_key(events, ["day", *self.entity], [time_column, "seq"])
        return events.groupBy("day", *self.entity).agg(
            F.min(time_column).alias(time_column)
        )

    def _with_all(self, contributions: DataFrame, events: DataFrame) -> DataFrame:
        if self.count_all is None:
            return contributions
        return contributions.unionByName(
            self.count_all(events), allowMissingColumns=True
        )

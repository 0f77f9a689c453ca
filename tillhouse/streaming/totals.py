"""Tumbling-window aggregations that support retractions.

A late page view can turn out to be a device's real first visit, and a new version of an order line replaces an
amount that was already counted. Spark's streaming aggregations don't support retractions, so these jobs merge signed
deltas into a state table of sums instead. Each micro-batch publishes the windows that it changed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import UTC_ZONE, window_labels, window_start
from tillhouse.operators.picks import sum_by_key
from tillhouse.sinks.folders import BatchFolder
from tillhouse.sinks.tables import KeyedTable, union_with_stored
from tillhouse.streaming.run import StreamJob, StreamRun


@dataclass(frozen=True)
class WindowAggregation:
    """Definition of a tumbling-window aggregation.

    ``time`` names the event-time column, in epoch milliseconds. ``present`` turns the sums, labelled with ``stt``,
    ``edt`` and ``cur_date``, into output rows. If retractions can empty a window, ``is_filled`` is the SQL predicate
    that selects the output rows of non-empty windows.
    """

    time: str
    length_ms: int
    dimensions: Sequence[str]
    present: Callable[[DataFrame], DataFrame]
    is_filled: str = "true"

    @classmethod
    def plain(
        cls,
        time_col: str,
        length_ms: int,
        dimensions: Sequence[str],
        measures: Sequence[str],
    ) -> WindowAggregation:
        """Create an aggregation that outputs its sums unchanged and treats all-zero windows as empty."""
        columns = ["stt", *dimensions, "edt", "cur_date", *measures]
        non_empty_predicate = " OR ".join(f"{name} <> 0" for name in measures)
        return cls(
            time_col,
            length_ms,
            dimensions,
            lambda sums_df: sums_df.selectExpr(*columns),
            non_empty_predicate,
        )

    @property
    def keys(self) -> list[str]:
        return ["window_ms", *self.dimensions]

    def place(self, deltas_df: DataFrame) -> DataFrame:
        """Assign each delta to a window, replacing its event time with the window start."""
        return deltas_df.withColumn(
            "window_ms", window_start(self.time, self.length_ms)
        ).drop(self.time)

    def rows(self, sums_df: DataFrame, zone: str) -> DataFrame:
        return self.present(
            sums_df.withColumns(window_labels("window_ms", self.length_ms, zone))
        )

    def total(self, deltas_df: DataFrame, zone: str = UTC_ZONE) -> DataFrame:
        """Aggregate a complete table of deltas into windowed output rows."""
        return self.rows(sum_by_key(self.place(deltas_df), self.keys), zone)


class EventTimeTracker:
    """Track a stream's maximum event time, persisted per batch so that a retry drops the same late rows."""

    def __init__(
        self,
        spark: SparkSession,
        run: StreamRun,
        aggregation: WindowAggregation,
        delay_ms: int,
    ):
        self._times = BatchFolder(spark, run.state("newest_time"))
        self._time = aggregation.time
        self._length_ms = aggregation.length_ms
        self._delay_ms = delay_ms

    def open_from(self, batch_id: int) -> int | None:
        """Return the start of the earliest window still open for a batch, or None if there is no watermark yet."""
        previous_df = self._times.read_newest(before=batch_id)
        max_time_ms = None if previous_df is None else previous_df.first()[0]
        return (
            None
            if max_time_ms is None
            else (max_time_ms - self._delay_ms) // self._length_ms * self._length_ms
        )

    def in_open_windows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Update the maximum event time and return the batch's rows that fall in open windows."""
        event_times_df = union_with_stored(
            batch_df.select(self._time), self._times.read_newest(before=batch_id)
        )
        self._times.append(
            event_times_df.agg(F.max(self._time).alias(self._time)), batch_id
        )
        for expired_batch in self._times.batches()[:-2]:
            self._times.retire(expired_batch)
        cutoff_ms = self.open_from(batch_id)
        return (
            batch_df
            if cutoff_ms is None
            else batch_df.filter(F.col(self._time) >= cutoff_ms)
        )


def stream_totals(
    run: StreamRun,
    stream_df: DataFrame,
    aggregation: WindowAggregation,
    compute_deltas: Callable[[DataFrame, int], DataFrame],
    delay_ms: int | None,
) -> StreamJob:
    """Maintain windowed totals of each batch's ``compute_deltas`` output, and publish them as JSON lines.

    A delta has the aggregation's event-time and dimension columns; its other columns are summed. A window is published
    whenever it changes, with zeros once it is empty, so consumers should keep the record from the latest batch. With
    ``delay_ms``, rows are dropped if their window ended at or before the watermark: the maximum event time of earlier
    batches minus ``delay_ms``.
    """
    spark = stream_df.sparkSession
    sums_table = run.state_table(
        spark,
        "window_sums",
        aggregation.keys,
        lambda df: sum_by_key(df, aggregation.keys),
    )
    output_table = KeyedTable(
        spark, run.output, ["stt", *aggregation.dimensions], file_format="json"
    )
    time_tracker = (
        None
        if delay_ms is None
        else EventTimeTracker(spark, run, aggregation, delay_ms)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if time_tracker is not None:
            batch_df = time_tracker.in_open_windows(batch_df, batch_id)
        sums_table.upsert(
            aggregation.place(compute_deltas(batch_df, batch_id)), batch_id
        )
        _, updated_df = sums_table.before_and_after(batch_id)
        output_table.upsert(aggregation.rows(updated_df, run.zone), batch_id)

    return StreamJob(
        run.for_each_batch(stream_df, process_batch),
        lambda: output_table.read().filter(aggregation.is_filled),
    )

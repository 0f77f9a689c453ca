"""Jobs for the order feed, an upsert topic that may contain many versions of an order line, separated by tombstones.

Aggregating the raw feed would count a line once per version. These jobs address that by keeping only the latest
version, retracting each version when the next arrives, or briefly buffering a line to deduplicate its versions. All
but the first depend on arrival order and fail if batches arrive out of order.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.numbers import (
    AMOUNT_TYPE,
    PRICE_TYPE,
    TOTAL_TYPE,
    parse_amount_or_zero,
    total,
)
from tillhouse.operators.holds import HOLD_START, with_hold_start
from tillhouse.operators.picks import latest_per_key
from tillhouse.operators.sequences import KeyOrder
from tillhouse.session import run_concurrently
from tillhouse.sinks.folders import BatchFolder, PartitionedBatchFolder
from tillhouse.sinks.tables import DELETED_COLUMN, KeyedTable, union_with_stored
from tillhouse.sources.schemas import ORDER_LINE_FIELDS
from tillhouse.streaming.order import fail_if_out_of_order, with_order_check
from tillhouse.streaming.run import StreamJob, StreamRun

AMOUNT_COLUMNS = ("original_amount", "activity_amount", "coupon_amount", "total_amount")


def select_line_versions(
    feed: DataFrame,
    columns: Sequence[str],
    amount_columns: Sequence[str] = (),
    amount_type: str = AMOUNT_TYPE,
) -> DataFrame:
    """Drop tombstones and select ``id``, ``seq``, the given columns, and the amounts parsed as ``amount_type``."""
    parsed_amounts = {
        name: parse_amount_or_zero(f"split_{name}", amount_type)
        for name in amount_columns
    }
    return (
        feed.filter("ts_ms IS NOT NULL")
        .withColumns(parsed_amounts)
        .selectExpr("id", "seq", *columns, *amount_columns)
    )


def last_versions(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["id"], ["seq"])


def stream_current_lines(spark: SparkSession, run: StreamRun) -> StreamJob:
    """Upsert each line's latest message into a table. A tombstone deletes the line; a later version reinserts it."""
    line_table = KeyedTable(spark, run.output, ["id"], last_versions)
    value_columns = [name for name in ORDER_LINE_FIELDS if name != "id"]
    messages = run.read(spark, "order_feed").selectExpr(
        "id", "seq", *value_columns, "ts_ms", f"ts_ms IS NULL AS {DELETED_COLUMN}"
    )
    return StreamJob(run.for_each_batch(messages, line_table.upsert), line_table.read)


def build_ledger_entries(
    new_versions: DataFrame,
    previous_versions: DataFrame | None = None,
    stamps: Sequence[str] = (),
) -> DataFrame:
    """Return a row with ``sign`` 1 per new version, plus a retraction (-1, negated amounts) of the one it replaces.

    ``previous_versions`` holds each line's latest version from earlier batches. Both rows take their ``seq`` and
    ``stamps`` columns from the new version.
    """
    value_columns = [
        name for name in new_versions.columns if name not in ("id", "seq", *stamps)
    ]
    versions = union_with_stored(
        new_versions.withColumn("is_new", F.lit(True)), previous_versions
    )
    with_previous = KeyOrder(versions, ["id"], ["seq"]).previous(
        versions, "replaced", *value_columns
    )
    with_previous = with_previous.filter(
        with_order_check(
            F.col("is_new"), F.expr("is_new IS NULL AND replaced IS NOT NULL")
        )
    )
    signed_rows = with_previous.withColumn(
        "sign", F.expr("explode(IF(replaced IS NULL, array(1), array(-1, 1)))")
    )
    value_exprs = [
        f"IF(sign = 1, {name}, {'-' if name in AMOUNT_COLUMNS else ''}replaced.{name}) AS {name}"
        for name in value_columns
    ]
    return signed_rows.selectExpr("seq", "sign", "id", *stamps, *value_exprs)


def get_latest_version_table(spark: SparkSession, run: StreamRun) -> KeyedTable:
    """Return the state table that stores each line's latest version across batches."""
    return run.state_table(spark, "last_versions", ["id"], last_versions)


class Ledger:
    """Converts batches of versions to signed ledger entries, keeping each line's latest version as state."""

    def __init__(self, spark: SparkSession, run: StreamRun):
        self._last = get_latest_version_table(spark, run)

    def book(
        self, new_versions: DataFrame, batch_id: int, stamps: Sequence[str] = ()
    ) -> DataFrame:
        self._last.upsert(new_versions, batch_id)
        return build_ledger_entries(
            new_versions,
            self._last.lookup(self._last.written(batch_id), batch_id),
            stamps,
        )


def stream_bookings(spark: SparkSession, run: StreamRun) -> StreamJob:
    """Publish each version of an order line together with a retraction of the previous version."""
    ledger = Ledger(spark, run)
    topic = BatchFolder(spark, run.output)
    stream = select_line_versions(
        run.read(spark, "order_feed"),
        ["order_id", "sku_id", "province_id", "ts_ms"],
        AMOUNT_COLUMNS,
        PRICE_TYPE,
    )
    query = run.for_each_batch(
        stream,
        lambda new_versions, batch_id: topic.append(
            ledger.book(new_versions, batch_id), batch_id
        ),
    )
    return StreamJob(query, topic.read)


def order_retraction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order line versions as additions and retractions, so they can be summed without double counting."""
    return stream_bookings(
        spark, StreamRun.replay(spark, data_dir, "order_feed")
    ).finish()


def _aggregate_accounts(rows: DataFrame) -> DataFrame:
    line_totals = rows.groupBy("id").agg(
        F.expr("sum(version_count) AS version_count"),
        F.expr("sum(withdrawn_count) AS withdrawn_count"),
        total("booked_amount").alias("booked_amount"),
        F.expr("max(last) AS last"),
    )
    return line_totals.withColumn(
        "overcount", F.expr(f"CAST(booked_amount - last.total_amount AS {TOTAL_TYPE})")
    )


def stream_expiring_bookings(
    spark: SparkSession, run: StreamRun, lifetime_ms: int = 10_000
) -> StreamJob:
    """Maintain each line's booked amount when versions can only be retracted within a TTL of ``lifetime_ms``.

    Only unexpired versions are carried over to the next batch, and they are the only state used for retractions.
    """
    totals_table = KeyedTable(spark, run.output, ["id"], lookup_by=["id"])
    version_state = BatchFolder(spark, run.state("live_versions"))
    ttl_us = lifetime_ms * 1000
    arrival_order = ["arrived_us", "seq"]

    def process_batch(new_versions: DataFrame, batch_id: int) -> None:
        versions = union_with_stored(
            new_versions.withColumn("is_new", F.lit(True)),
            version_state.read_newest(before=batch_id),
        )
        with_previous = (
            KeyOrder(versions, ["id"], arrival_order)
            .previous(versions, "before", "arrived_us", "total_amount")
            .filter("is_new")
        )
        retracts_previous = f"arrived_us - before.arrived_us < {ttl_us}"
        entries = with_previous.selectExpr(
            "id",
            "1 AS version_count",
            f"IF({retracts_previous}, 1, 0) AS withdrawn_count",
            f"total_amount - IF({retracts_previous}, before.total_amount, 0) AS booked_amount",
            "struct(arrived_us, seq, total_amount) AS last",
        )
        if (stored_totals := totals_table.lookup(new_versions, batch_id)) is not None:
            is_out_of_order = F.expr(
                "struct(arrived_us, seq) < struct(last.arrived_us, last.seq)"
            )
            was_evicted_early = F.expr(
                f"before IS NULL AND arrived_us - last.arrived_us < {ttl_us}"
            )
            fail_if_out_of_order(
                with_previous.join(stored_totals, "id").filter(
                    is_out_of_order | (was_evicted_early & F.lit(run.has_one_order))
                )
            )
        updated_totals = _aggregate_accounts(union_with_stored(entries, stored_totals))
        unexpired_versions = versions.filter(
            F.col("arrived_us") > versions.agg(F.max("arrived_us")).scalar() - ttl_us
        )
        run_concurrently(
            spark,
            lambda: totals_table.upsert(updated_totals, batch_id),
            lambda: version_state.append(
                latest_per_key(
                    unexpired_versions.drop("is_new"), ["id"], arrival_order
                ),
                batch_id,
            ),
        )

    stream = select_line_versions(
        run.read(spark, "order_feed"),
        ["unix_micros(arrived_at) AS arrived_us"],
        ["total_amount"],
    )
    return StreamJob(
        run.for_each_batch(stream, process_batch),
        lambda: totals_table.read().drop("last"),
    )


def order_retraction_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's booked amount and overcount when the retraction state has a ten-second TTL."""
    return stream_expiring_bookings(
        spark, StreamRun.replay(spark, data_dir, "order_feed")
    ).finish()


class _HoldStore:
    """Stores holds (per-line buffering windows): emitted ones in ``hold=passed`` and open ones in ``hold=open``.

    Micro-batch ``n`` is stored as ``2n``, which reserves ``2n + 1`` for flushing the holds it leaves open.
    """

    def __init__(self, spark: SparkSession, run: StreamRun, hold_ms: int):
        self._output = PartitionedBatchFolder(spark, run.output, "hold")
        self._open = self._output.part("open")
        self._checks_order = run.has_one_order
        self._hold_us = hold_ms * 1000
        self._lock = threading.RLock()
        self._last_batch_at = time.monotonic()

    def add(self, new_versions: DataFrame, batch_id: int) -> None:
        with self._lock:
            previous_batch_ids = [
                stored_id
                for stored_id in self._output.batches()
                if stored_id < 2 * batch_id
            ]
            open_holds = (
                self._open.read_batch(previous_batch_ids[-1])
                if previous_batch_ids
                else None
            )
            if open_holds is not None and self._checks_order:
                fail_if_out_of_order(
                    new_versions.filter(
                        F.col("opened_us") < open_holds.agg(F.max("last_us")).scalar()
                    )
                )
            rows = union_with_stored(new_versions, open_holds)
            holds = (
                with_hold_start(rows, "id", "opened_us", self._hold_us)
                .groupBy("id", HOLD_START)
                .agg(
                    F.expr(
                        "min_by(first_seq, struct(opened_us, first_seq)) AS first_seq"
                    ),
                    F.expr("sum(held_count) AS held_count"),
                    F.expr("max(newest) AS newest"),
                    F.expr("max(last_us) AS last_us"),
                    F.expr("every(is_passed) AS is_passed"),
                )
            )
            is_expired = (
                F.col(HOLD_START) + self._hold_us <= rows.agg(F.max("last_us")).scalar()
            )
            with_status = holds.withColumn(
                "hold", F.when(is_expired, "passed").otherwise("open")
            )
            holds_to_write = with_status.filter(
                "hold = 'open' OR NOT is_passed"
            ).withColumnRenamed(HOLD_START, "opened_us")
            self._output.append(holds_to_write, 2 * batch_id, always=["passed", "open"])
            self._last_batch_at = time.monotonic()

    def pass_all(self) -> None:
        """Flush the open holds. A hold that later receives another version is re-emitted, superseding its earlier row."""
        with self._lock:
            latest_batch_id = max(self._output.batches(), default=1)
            if latest_batch_id % 2 == 0 and not self._open.has(latest_batch_id + 2):
                partitions = F.expr(
                    "explode(IF(is_passed, array('open'), array('open', 'passed')))"
                )
                holds = (
                    self._open.read_batch(latest_batch_id)
                    .withColumn("hold", partitions)
                    .withColumn("is_passed", F.lit(True))
                )
                self._output.append(
                    holds, latest_batch_id + 1, always=["passed", "open"]
                )

    def pass_in_silences(self, query: StreamingQuery) -> None:
        """While the query is active, flush all holds whenever no batch has arrived for the hold duration."""
        hold_s = self._hold_us / 1e6
        flushed_batch_at = None
        while query.isActive:
            with self._lock:
                if (
                    flushed_batch_at != self._last_batch_at
                    and time.monotonic() - self._last_batch_at >= hold_s
                ):
                    self.pass_all()
                    flushed_batch_at = self._last_batch_at
            time.sleep(hold_s / 5)

    def read(self) -> DataFrame:
        emitted_holds = self._output.part("passed").read_numbered(
            self._output.batches()
        )
        version_columns = [
            f"newest.{name}"
            for name in (
                "seq",
                "activity_id",
                "coupon_id",
                "split_total_amount",
                "ts_ms",
            )
        ]
        return latest_per_key(
            emitted_holds, ["id", "opened_us"], ["held_count"]
        ).select("first_seq", "id", "held_count", *version_columns)


def stream_held_lines(
    spark: SparkSession, run: StreamRun, hold_ms: int = 5000
) -> StreamJob:
    """Buffer each order line for ``hold_ms`` after it arrives, then emit only the latest buffered version.

    A hold is written to ``hold=passed`` when a later message shows that it has expired, when the topic has been idle
    for ``hold_ms``, or when a replay ends.
    """
    # Represent each version as a single-row hold so it can be merged with the open holds from earlier batches.
    hold_exprs = [
        "unix_micros(arrived_at) AS opened_us",
        "unix_micros(arrived_at) AS last_us",
        "false AS is_passed",
        "1L AS held_count",
        "struct(ts_ms, seq, activity_id, coupon_id, split_total_amount) AS newest",
    ]
    stream = select_line_versions(
        run.read(spark, "order_feed"), hold_exprs
    ).withColumnRenamed("seq", "first_seq")
    hold_store = _HoldStore(spark, run, hold_ms)
    query = run.for_each_batch(stream, hold_store.add)
    if run.live:
        threading.Thread(
            target=hold_store.pass_in_silences, args=[query], daemon=True
        ).start()
    return StreamJob(query, hold_store.read, hold_store.pass_all)


def order_hold_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order line per five-second buffering window."""
    return stream_held_lines(
        spark, StreamRun.replay(spark, data_dir, "order_feed")
    ).finish()

"""The order line fact as an upsert topic that doesn't wait for a line's activity or coupon.

A line is published as soon as it and its order have arrived. Each later message that changes the joined row produces
a tombstone and the corrected row. The topic has the columns of the order feed, so the feed's jobs can read it.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import as_of_join
from tillhouse.operators.sequences import KeyOrder
from tillhouse.plans.trade.facts import (
    ACTIVITIES,
    COUPONS,
    LINE_STAR,
    LINES,
    ORDERS,
    to_line_facts,
)
from tillhouse.session import materialize, materialize_partitioned, run_concurrently
from tillhouse.sinks.folders import BatchFolder
from tillhouse.sources.changelog import CHANGE_ORDER, ExtractSpec, split_by_extract
from tillhouse.sources.schemas import ORDER_LINE_FIELDS
from tillhouse.streaming.joins import Inputs, StarJoinState
from tillhouse.streaming.order import fail_if_out_of_order
from tillhouse.streaming.run import StreamJob, StreamRun

_DISCOUNT_EXTRACTS = (ACTIVITIES, COUPONS)
_VALUE_COLUMNS = [*[name for name in ORDER_LINE_FIELDS if name != "id"], "ts_ms"]


def _get_payload_columns(extract: ExtractSpec) -> list[str]:
    return [name for name in extract.entries if name != "order_detail_id"]


def _build_image_struct(extract: ExtractSpec) -> Column:
    """Build a row image struct that sorts in change order, so ``max`` returns the latest image."""
    return F.struct(*CHANGE_ORDER, *_get_payload_columns(extract)).alias(extract.name)


def _detect_buyer_changes(orders: DataFrame) -> DataFrame:
    """Return the events that first set or later change an order's buyer or province."""
    key_order = KeyOrder(orders, ["id"], ["seq"])
    with_previous = key_order.running(
        orders, maxima={"known": _build_image_struct(ORDERS)}, inclusive=False
    )
    has_changed = " OR ".join(
        f"{name} IS DISTINCT FROM known.{name}" for name in ORDERS.entries
    )
    changes = with_previous.filter(
        f"known IS NULL OR (ts_ms >= known.ts_ms AND ({has_changed}))"
    )
    return materialize(
        changes.selectExpr("id AS order_id", "seq", *ORDERS.entries), "buyers"
    )


def _build_discount_intervals(messages: DataFrame, kind: ExtractSpec) -> DataFrame:
    """Return discount row images keyed by line ``id``. ``until`` is the ``seq`` of the next reassignment, if any."""
    key_order = KeyOrder(messages, ["id"], ["seq"])
    with_previous = key_order.running(
        messages,
        maxima={"known": F.struct(*CHANGE_ORDER, "order_detail_id")},
        inclusive=False,
    )
    in_order_changes = with_previous.filter("known IS NULL OR ts_ms >= known.ts_ms")
    reassignment_seq = F.expr(
        "IF(known.order_detail_id IS DISTINCT FROM order_detail_id, seq, NULL)"
    )
    intervals = key_order.running(
        in_order_changes,
        lasts={"until": reassignment_seq},
        inclusive=False,
        backwards=True,
    )
    line_intervals = intervals.select(
        F.col("order_detail_id").alias("id"), "seq", "until", _build_image_struct(kind)
    )
    return materialize(line_intervals.filter("id IS NOT NULL"), kind.name)


def _with_reassigned_discounts(
    states: DataFrame, bounded_intervals: DataFrame, discount_column: str
) -> DataFrame:
    """Merge in discounts that are later reassigned, keeping the latest image valid at each line state's ``seq``."""
    if bounded_intervals.isEmpty():
        return states
    candidates = states.select("id", "seq").join(
        bounded_intervals.withColumnRenamed("seq", "since"), "id"
    )
    latest_discounts = (
        candidates.filter("since <= seq AND seq < until")
        .groupBy("id", "seq")
        .agg(F.max(discount_column).alias("passing"))
    )
    return (
        states.join(latest_discounts, ["id", "seq"], "left")
        .withColumn(discount_column, F.greatest(discount_column, "passing"))
        .drop("passing")
    )


def build_line_versions(messages: Inputs, zone: str) -> DataFrame:
    """Return each version of a joined line with its triggering ``seq``. ``corrects`` is true if it replaces a row."""
    buyer_changes, *discount_intervals = run_concurrently(
        messages[LINES.name].sparkSession,
        partial(_detect_buyer_changes, messages[ORDERS.name]),
        *[
            partial(_build_discount_intervals, messages[extract.name], extract)
            for extract in _DISCOUNT_EXTRACTS
        ],
    )
    bounded_intervals = [
        intervals.filter("until IS NOT NULL") for intervals in discount_intervals
    ]
    # An order change only affects lines that had already referenced the order.
    first_references = (
        messages[LINES.name]
        .groupBy("id", "order_id")
        .agg(F.min("seq").alias("named_seq"))
    )
    event_sources = [
        messages[LINES.name].select("id", "seq", _build_image_struct(LINES)),
        first_references.join(buyer_changes, "order_id")
        .filter("seq > named_seq")
        .select("id", "seq"),
        *[
            intervals.filter("until IS NULL").drop("until")
            for intervals in discount_intervals
        ],
        *[
            intervals.selectExpr("id", "explode(array(seq, until)) AS seq").distinct()
            for intervals in bounded_intervals
        ],
    ]
    events = materialize(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), event_sources),
        "events",
    )

    key_order = KeyOrder(events, ["id"], ["seq"])
    extracts = [LINES, *_DISCOUNT_EXTRACTS]
    states = key_order.running(
        events, maxima={extract.name: F.col(extract.name) for extract in extracts}
    )
    for extract, intervals in zip(_DISCOUNT_EXTRACTS, bounded_intervals):
        states = _with_reassigned_discounts(states, intervals, extract.name)
    columns = [
        f"{extract.name}.{name}"
        for extract in extracts
        for name in _get_payload_columns(extract)
    ]
    lines = states.filter(f"{LINES.name} IS NOT NULL").select(
        "id", "seq", f"{LINES.name}.ts_ms", *columns
    )
    joined = as_of_join(
        lines,
        buyer_changes.withColumn("has_order", F.lit(True)),
        "order_id",
        "seq",
        "id",
    )

    facts = to_line_facts(joined, zone, "seq", "has_order")
    facts = facts.select(
        "id", "seq", F.when(F.col("has_order"), F.struct(*_VALUE_COLUMNS)).alias("row")
    )
    changed = key_order.previous(facts, "before", "row").filter(
        "row IS DISTINCT FROM before.row"
    )
    return changed.selectExpr("id", "seq", "row", "before.row IS NOT NULL AS corrects")


def to_correction_messages(versions: DataFrame) -> DataFrame:
    """Convert versions to topic messages. ``seq`` orders each line's messages; tombstones have an id but no payload."""
    messages = versions.selectExpr(
        "id",
        "seq AS cause_seq",
        "stack(2, 0, corrects, NULL, 1, row IS NOT NULL, row) AS (step, is_sent, body)",
    )
    return messages.filter("is_sent").selectExpr(
        "2 * cause_seq + step AS seq",
        "cause_seq",
        "step = 0 AS is_tombstone",
        "id",
        "body.*",
    )


def stream_line_corrections(spark: SparkSession, run: StreamRun) -> StreamJob:
    """Publish order lines immediately, then a tombstone and a corrected row whenever a line changes."""
    state = StarJoinState(spark, run, LINE_STAR)
    topic = BatchFolder(spark, run.output)

    def publish(batch: DataFrame, batch_id: int) -> None:
        new_messages = split_by_extract(batch, LINE_STAR.extracts)
        if (stored_messages := state.related(new_messages, batch_id)) is None:
            versions = build_line_versions(new_messages, run.zone)
        else:
            if run.has_one_order:
                stored_seqs = reduce(
                    DataFrame.union,
                    [df.select("seq") for df in stored_messages.values()],
                )
                fail_if_out_of_order(
                    stored_seqs.filter(F.col("seq") > batch.agg(F.min("seq")).scalar())
                )
            replayed = build_line_versions(
                {
                    name: df.unionByName(stored_messages[name])
                    for name, df in new_messages.items()
                },
                run.zone,
            )
            versions = replayed.join(batch, "seq", "left_semi")
        topic.append(
            to_correction_messages(versions).withColumn(
                "arrived_at", F.current_timestamp()
            ),
            batch_id,
        )

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        batch = materialize_partitioned(messages, "extract", "messages")
        run_concurrently(
            spark, lambda: publish(batch, batch_id), lambda: state.add(batch, batch_id)
        )

    return StreamJob(
        run.for_each_batch(
            state.messages(run.read(spark, "db_changes")), process_batch
        ),
        topic.read,
    )


def order_join_correction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line as first published, plus a tombstone and a corrected row for every later change."""
    return (
        stream_line_corrections(spark, StreamRun.replay(spark, data_dir, "db_changes"))
        .finish()
        .drop("arrived_at")
    )

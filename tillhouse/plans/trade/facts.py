"""Order fact tables built from the change log: order lines, cancellations, payments and refunds.

Each fact is built by a single function. A full refresh calls it on the whole log, while the streaming job calls it
only on the orders affected by a micro-batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tillhouse.functions.numbers import PRICE_TYPE, parse_amount, parse_integer
from tillhouse.functions.times import UTC_ZONE, format_date
from tillhouse.operators.joins import as_of_join, skew_aware_join, semi_join
from tillhouse.operators.picks import latest_per_key
from tillhouse.plans.dimensions.names import select_code_names
from tillhouse.session import materialize
from tillhouse.sinks.folders import BATCH_COLUMN
from tillhouse.sinks.tables import DELETED_COLUMN, union_with_stored
from tillhouse.sources.changelog import (
    CHANGE_ORDER,
    ExtractSpec,
    read_extracts,
    is_status_transition,
)
from tillhouse.sources.schemas import LONG, ORDER_LINE_FIELDS, build_struct
from tillhouse.sources.tables import read_table
from tillhouse.streaming.joins import (
    BuildFn,
    Inputs,
    JoinSpec,
    StarJoin,
    stream_star_join,
)
from tillhouse.streaming.run import StreamJob, StreamRun

# Status codes of the shop database.
ORDER_UNPAID = "1001"
ORDER_PAID = "1002"
ORDER_CANCELLED = "1003"
ORDER_REFUNDED = "1006"
PAYMENT_SUCCEEDED = "1602"
REFUND_COMPLETED = "0705"

# The status column of each source table.
STATUS_FIELDS = {
    "order_info": "order_status",
    "payment_info": "payment_status",
    "order_refund_info": "refund_status",
    "refund_payment": "refund_status",
}

PAYMENT_TABLES = ("refund_payment", "payment_info")

# An unpaid order expires after 30 minutes, and a change may be recorded up to five seconds after it happened.
PAYMENT_WINDOW_MS = 1_800_000
RECORDING_LAG_MS = 5000
CANCELLATION_WINDOW_MS = PAYMENT_WINDOW_MS + RECORDING_LAG_MS

_DISCOUNT_COLUMNS = ("split_activity_amount", "split_coupon_amount")
_LINE_DIMENSIONS = "order_id user_id sku_id sku_name province_id activity_id activity_rule_id coupon_id".split()
_LINE_MEASURES = ("sku_num", "split_original_amount", *_DISCOUNT_COLUMNS)

LINES = ExtractSpec(
    "lines",
    "order_detail",
    (
        "order_id",
        "sku_id",
        "sku_name",
        "create_time",
        "sku_num",
        "order_price",
        *_DISCOUNT_COLUMNS,
        "split_total_amount",
    ),
)
ORDERS = ExtractSpec("orders", "order_info", ("user_id", "province_id"))
ACTIVITIES = ExtractSpec(
    "activities",
    "order_detail_activity",
    ("order_detail_id", "activity_id", "activity_rule_id"),
)
COUPONS = ExtractSpec(
    "coupons", "order_detail_coupon", ("order_detail_id", "coupon_id")
)
REFUNDS = ExtractSpec(
    "refunds",
    "order_refund_info",
    (
        "user_id",
        "order_id",
        "sku_id",
        "create_time",
        "refund_type",
        "refund_reason_type",
        "refund_reason_txt",
        "refund_num",
        "refund_amount",
    ),
)

# Most order messages only update the status, which affects neither order lines nor refund requests.
ORDER_JOIN = JoinSpec(ORDERS, "id", "order_id", time_matters=False)
LINE_STAR = StarJoin(
    LINES,
    [
        ORDER_JOIN,
        JoinSpec(ACTIVITIES, "order_detail_id", "id"),
        JoinSpec(COUPONS, "order_detail_id", "id"),
    ],
)
REFUND_STAR = StarJoin(REFUNDS, [ORDER_JOIN])

# The stored order line fact, treated as an additional source table in the change log.
LINE_FACTS = ExtractSpec(
    "line_facts", "order_line_fact", (*ORDER_LINE_FIELDS, "line_ms", DELETED_COLUMN)
)


def to_line_facts(joined: DataFrame, zone: str, *extra_columns: str) -> DataFrame:
    """Derive and select the fact columns from lines already joined to their order, activity and coupon."""
    derived_columns = {
        "date_id": format_date(parse_integer("create_time"), zone),
        "split_original_amount": (
            parse_amount("sku_num", PRICE_TYPE)
            * parse_amount("order_price", PRICE_TYPE)
        ).cast("string"),
    }
    return joined.withColumns(derived_columns).select(
        *ORDER_LINE_FIELDS, "ts_ms", *extra_columns
    )


def order_lines(inputs: Inputs, zone: str = UTC_ZONE) -> DataFrame:
    """Enrich each line with its buyer, province, and latest activity and coupon. Lines without an order are dropped."""
    lines = inputs[LINES.name]
    for extract in (ACTIVITIES, COUPONS):
        latest_discounts = latest_per_key(
            inputs[extract.name].select(*extract.entries, *CHANGE_ORDER),
            ["order_detail_id"],
            CHANGE_ORDER,
        )
        lines = lines.join(
            latest_discounts.drop(*CHANGE_ORDER).withColumnRenamed(
                "order_detail_id", "id"
            ),
            "id",
            "left",
        )
    orders = inputs[ORDERS.name].selectExpr("id AS order_id", *ORDERS.entries)
    return to_line_facts(skew_aware_join(lines, orders, ["order_id"]), zone)


def stream_order_lines(spark: SparkSession, run: StreamRun) -> StreamJob:
    """Incrementally update the order line fact from the change log."""
    return stream_star_join(
        run,
        run.read(spark, "db_changes"),
        LINE_STAR,
        {run.output: partial(order_lines, zone=run.zone)},
    )


def order_detail_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line joined to its order, activity and coupon."""
    return stream_order_lines(
        spark, StreamRun.replay(spark, data_dir, "db_changes")
    ).finish()


def build_cancellation_extract(status: str | None = ORDER_CANCELLED) -> ExtractSpec:
    """Build the extract for order changes whose resulting status is ``status``, or for all changes if it is None.

    The key includes the timestamp because any of an order's changes may fall within a line's time window.
    """
    predicate = None if status is None else F.col("after")["order_status"] == status
    return ExtractSpec(
        "cancellations",
        "order_info",
        ("operate_time",),
        key=("id", "ts_ms"),
        where=predicate,
    )


def build_cancellation_facts(
    lines: DataFrame,
    cancellations: DataFrame,
    within_ms: int = CANCELLATION_WINDOW_MS,
    zone: str = UTC_ZONE,
) -> DataFrame:
    """Join each line fact to its order's latest cancellation within ``within_ms`` of it, dropping unmatched lines."""
    cancel_events = cancellations.selectExpr(
        "id AS order_id",
        "ts_ms AS reach_ms",
        "ts_ms AS ts",
        "operate_time AS cancel_time",
    )
    candidates = semi_join(lines, cancel_events, "order_id").withColumn(
        "reach_ms", F.col("ts_ms") + within_ms
    )
    matched = as_of_join(
        candidates, cancel_events, "order_id", "reach_ms", "id"
    ).filter(F.expr("ts_ms - ts") <= within_ms)
    cancel_date = format_date(parse_integer("cancel_time"), zone).alias("date_id")
    return matched.select(
        "id",
        *_LINE_DIMENSIONS,
        cancel_date,
        "cancel_time",
        *_LINE_MEASURES,
        "split_total_amount",
        "ts",
    )


def _stream_derived_facts(
    spark: SparkSession,
    run: StreamRun,
    lines: str | None,
    join_specs: Sequence[JoinSpec],
    builders: Mapping[str, BuildFn],
    key: str = "id",
) -> StreamJob:
    """Incrementally update facts derived from the line facts, which each builder receives as input ``LINE_FACTS``.

    Line facts are streamed from ``lines``, the order line job's output path. If it is None, they are built here.
    """
    changes = run.read(spark, "db_changes")
    if lines is None:
        star_join = reduce(StarJoin.linked_to, join_specs, LINE_STAR)
    else:
        star_join = StarJoin(LINE_FACTS, join_specs)
        changes = union_with_stored(changes, _read_line_fact_changes(spark, lines))

    def prepare_line_facts(inputs: Inputs) -> Inputs:
        if lines is None:
            line_facts = order_lines(inputs, run.zone)
            return {
                LINE_FACTS.name: (
                    materialize(line_facts, "lines")
                    if len(builders) > 1
                    else line_facts
                )
            }
        active_lines = inputs[LINE_FACTS.name].filter(F.col(DELETED_COLUMN) == "false")
        return {
            LINE_FACTS.name: active_lines.selectExpr(
                *ORDER_LINE_FIELDS, "BIGINT(line_ms) AS ts_ms"
            )
        }

    return stream_star_join(run, changes, star_join, builders, key, prepare_line_facts)


def _read_line_fact_changes(spark: SparkSession, lines: str) -> DataFrame:
    """Stream the order line job's output as change events, ordered by the batch that wrote them."""
    schema = build_struct(
        **ORDER_LINE_FIELDS, ts_ms=LONG, **{DELETED_COLUMN: BooleanType()}
    )
    stored_lines = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(lines)
    )
    image_entries = ", ".join(
        f"'{field}', STRING({column})"
        for field, column in zip(LINE_FACTS.entries, schema.names)
    )
    batch_id_expr = (
        f"BIGINT(regexp_extract(_metadata.file_path, '.*/{BATCH_COLUMN}=([0-9]+)/'))"
    )
    source_expr = f"map('table', '{LINE_FACTS.table}') AS source"
    return stored_lines.selectExpr(
        "0L AS seq",
        source_expr,
        "'u' AS op",
        f"{batch_id_expr} AS ts_ms",
        f"map({image_entries}) AS after",
    )


def stream_cancellations(
    spark: SparkSession,
    run: StreamRun,
    status: str | None = ORDER_CANCELLED,
    within_ms: int = CANCELLATION_WINDOW_MS,
    lines: str | None = None,
) -> StreamJob:
    """Incrementally update the cancellation fact from the change log. Without a status, every order change matches.

    Pass the order line job's output path as ``lines`` to reuse it instead of repeating the order line join.
    """
    extract = build_cancellation_extract(status or None)

    def build_facts(inputs: Inputs) -> DataFrame:
        return build_cancellation_facts(
            inputs[LINE_FACTS.name], inputs[extract.name], within_ms, run.zone
        )

    return _stream_derived_facts(
        spark,
        run,
        lines,
        [JoinSpec(extract, "id", "order_id")],
        {run.output: build_facts},
    )


def order_cancel_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of orders that were cancelled within 30 minutes."""
    return stream_cancellations(
        spark, StreamRun.replay(spark, data_dir, "db_changes")
    ).finish()


def build_payment_success_extract(
    table: str, status: str = PAYMENT_SUCCEEDED
) -> ExtractSpec:
    """Build the extract for each order's latest successful payment in ``table``.

    One row is kept per payment type because some types may be missing from the code dictionary.
    """
    predicate = is_status_transition(STATUS_FIELDS[table], status)
    return ExtractSpec(
        table,
        table,
        ("callback_time",),
        key=("order_id", "payment_type"),
        where=predicate,
    )


def build_payment_facts(
    lines: DataFrame,
    successful_payments: DataFrame,
    code_dictionary: DataFrame,
    table: str,
) -> DataFrame:
    """Join each line fact to its order's latest successful payment of a known type, dropping unmatched lines."""
    enriched_payments = successful_payments.withColumnRenamed(
        "payment_type", "payment_type_code"
    ).join(
        select_code_names(code_dictionary, "payment_type_code", "payment_type_name"),
        "payment_type_code",
    )
    paid_lines = skew_aware_join(
        lines.drop("ts_ms"),
        latest_per_key(enriched_payments.drop("row_key"), ["order_id"], CHANGE_ORDER),
        ["order_id"],
    )
    return paid_lines.withColumn("source_table", F.lit(table)).selectExpr(
        "source_table",
        "id AS order_detail_id",
        *_LINE_DIMENSIONS,
        "payment_type_code",
        "payment_type_name",
        "callback_time",
        *_LINE_MEASURES,
        "split_total_amount AS split_payment_amount",
        "ts_ms",
    )


def stream_payments(
    spark: SparkSession,
    run: StreamRun,
    data_dir: str,
    tables: Sequence[str] = PAYMENT_TABLES,
    status: str = PAYMENT_SUCCEEDED,
    lines: str | None = None,
) -> StreamJob:
    """Incrementally update a payment success fact for each payment table, in a folder named after the table.

    Pass the order line job's output path as ``lines`` to reuse it instead of repeating the order line join.
    """

    def build_facts(table: str, inputs: Inputs) -> DataFrame:
        return build_payment_facts(
            inputs[LINE_FACTS.name],
            inputs[table],
            read_table(spark, data_dir, "base_dic"),
            table,
        )

    join_specs = [
        JoinSpec(build_payment_success_extract(table, status), "order_id", "order_id")
        for table in tables
    ]
    builders = {
        f"{run.output}/{table}": partial(build_facts, table) for table in tables
    }
    return _stream_derived_facts(
        spark, run, lines, join_specs, builders, key="order_detail_id"
    )


def payment_success_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines joined to their successful payment or refund payment, including the payment type name."""
    return stream_payments(
        spark, StreamRun.replay(spark, data_dir, "db_changes"), data_dir
    ).finish()


def build_refund_request_facts(
    inputs: Inputs, code_dictionary: DataFrame, zone: str = UTC_ZONE
) -> DataFrame:
    """Enrich refund requests with the order's province and the type and reason names, dropping unmatched requests."""
    refunds = inputs[REFUNDS.name].join(
        inputs[ORDERS.name].selectExpr("id AS order_id", "province_id"), "order_id"
    )
    for field in ("refund_type", "refund_reason_type"):
        code_names = select_code_names(
            code_dictionary, f"{field}_code", f"{field}_name"
        )
        refunds = refunds.withColumnRenamed(field, f"{field}_code").join(
            code_names, f"{field}_code"
        )
    return refunds.withColumn(
        "date_id", format_date(parse_integer("create_time"), zone)
    ).select(
        "id",
        "user_id",
        "order_id",
        "sku_id",
        "province_id",
        "date_id",
        "create_time",
        "refund_type_code",
        "refund_type_name",
        "refund_reason_type_code",
        "refund_reason_type_name",
        "refund_reason_txt",
        "refund_num",
        "refund_amount",
        "ts_ms",
    )


def stream_refund_requests(
    spark: SparkSession, run: StreamRun, data_dir: str
) -> StreamJob:
    """Incrementally update the refund request fact from the change log."""

    def build_facts(inputs: Inputs) -> DataFrame:
        return build_refund_request_facts(
            inputs, read_table(spark, data_dir, "base_dic"), run.zone
        )

    return stream_star_join(
        run, run.read(spark, "db_changes"), REFUND_STAR, {run.output: build_facts}
    )


def order_refund_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refund requests with the order's province and the refund type and reason names."""
    return stream_refund_requests(
        spark, StreamRun.replay(spark, data_dir, "db_changes"), data_dir
    ).finish()


def build_completed_refund_facts(
    changes: DataFrame, code_dictionary: DataFrame
) -> DataFrame:
    """Return successful refund payments whose request is completed and whose order is marked as refunded."""

    def build_transition_extract(
        status: str, table: str, fields: tuple[str, ...], key: tuple[str, ...] = ("id",)
    ) -> ExtractSpec:
        return ExtractSpec(
            table,
            table,
            fields,
            key,
            is_status_transition(STATUS_FIELDS[table], status),
        )

    payment_fields = (
        "order_id",
        "sku_id",
        "payment_type",
        "callback_time",
        "total_amount",
    )
    extracts = [
        build_transition_extract(PAYMENT_SUCCEEDED, "refund_payment", payment_fields),
        build_transition_extract(
            REFUND_COMPLETED,
            "order_refund_info",
            ("refund_num",),
            key=("order_id", "sku_id"),
        ),
        build_transition_extract(ORDER_REFUNDED, "order_info", ORDERS.entries),
    ]
    payments, requests, orders = read_extracts(changes, extracts).values()
    return (
        payments.join(
            select_code_names(code_dictionary, "payment_type", "payment_type_name"),
            "payment_type",
        )
        .join(
            requests.select("order_id", "sku_id", "refund_num"), ["order_id", "sku_id"]
        )
        .join(orders.selectExpr("id AS order_id", *ORDERS.entries), "order_id")
        .selectExpr(
            "id",
            "user_id",
            "order_id",
            "sku_id",
            "province_id",
            "payment_type AS payment_type_code",
            "payment_type_name",
            "callback_time",
            "refund_num",
            "total_amount AS refund_amount",
            "ts_ms",
        )
    )


def refund_success_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed refunds: payment succeeded, request completed and order marked as refunded."""
    return build_completed_refund_facts(
        read_table(spark, data_dir, "db_changes"),
        read_table(spark, data_dir, "base_dic"),
    )

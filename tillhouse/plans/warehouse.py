"""Full refresh of the warehouse tables, built layer by layer from the two raw topics.

Applies the same transformations as the streaming jobs to whole tables, so it keeps no state beyond its output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial, reduce
from inspect import signature

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import UTC_ZONE
from tillhouse.plans.dimensions.sync import synced_cells
from tillhouse.plans.logs.events import to_page_log, bad_lines, page_views, parsed_log
from tillhouse.plans.texts.comments import new_comments
from tillhouse.plans.texts.searches import keyword_counts
from tillhouse.plans.trade import facts
from tillhouse.plans.trade.carts import CART_USERS, cart_additions
from tillhouse.plans.traffic.windows import HOME_AND_DETAIL_VISITORS, LOGINS, PAGE_VIEWS
from tillhouse.session import create_scratch_folder, scratch_scope, run_concurrently
from tillhouse.sinks.folders import BatchFolder
from tillhouse.sources.changelog import ExtractSpec, read_extracts
from tillhouse.sources.tables import validate_schema, read_table
from tillhouse.streaming.joins import Inputs


@dataclass(frozen=True)
class TableSpec:
    """Definition of a warehouse table. ``build`` computes it from ``inputs``, which are sources or upstream tables.

    ``build`` also receives the shop's time zone if it has a ``zone`` parameter. Tables that declare ``extracts``
    receive those instead of the full change log, read in shared scans.
    """

    layer: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    extracts: Callable[[], Sequence[ExtractSpec]] = list


def _build_cancellation_extracts() -> list[ExtractSpec]:
    return [facts.build_cancellation_extract()]


def _build_payment_extracts() -> list[ExtractSpec]:
    return [
        facts.build_payment_success_extract(table) for table in facts.PAYMENT_TABLES
    ]


def _build_order_lines(changes: Inputs, zone: str) -> DataFrame:
    return facts.order_lines(facts.LINE_STAR.read(changes), zone)


def _build_cancellations(lines: DataFrame, changes: Inputs, zone: str) -> DataFrame:
    return facts.build_cancellation_facts(
        lines,
        *read_extracts(changes, _build_cancellation_extracts()).values(),
        zone=zone,
    )


def _build_payments(
    lines: DataFrame, changes: Inputs, dictionary: DataFrame
) -> DataFrame:
    successful_payments = read_extracts(changes, _build_payment_extracts())
    fact_dfs = [
        facts.build_payment_facts(lines, df, dictionary, table)
        for table, df in successful_payments.items()
    ]
    return reduce(DataFrame.union, fact_dfs)


def _build_refunds(changes: Inputs, dictionary: DataFrame, zone: str) -> DataFrame:
    return facts.build_refund_request_facts(
        facts.REFUND_STAR.read(changes), dictionary, zone
    )


def _define_page_view_summary(summarize: Callable[..., DataFrame]) -> TableSpec:
    return TableSpec(
        "dws",
        ("log_page_table",),
        lambda views_df, zone: summarize(to_page_log(views_df), zone=zone),
    )


# Dimensions (dim), detail facts (dwd) and summaries (dws). Each table must be listed after its dependencies.
TABLES = {
    "dim_sync_job": TableSpec("dim", ("db_changes", "route_config"), synced_cells),
    "log_page_table": TableSpec("dwd", ("app_log",), page_views),
    "log_quarantine": TableSpec("dwd", ("app_log",), bad_lines),
    "order_detail_fact": TableSpec(
        "dwd", ("db_changes",), _build_order_lines, lambda: facts.LINE_STAR.extracts
    ),
    "order_cancel_fact": TableSpec(
        "dwd",
        ("order_detail_fact", "db_changes"),
        _build_cancellations,
        _build_cancellation_extracts,
    ),
    "payment_success_fact": TableSpec(
        "dwd",
        ("order_detail_fact", "db_changes", "base_dic"),
        _build_payments,
        _build_payment_extracts,
    ),
    "order_refund_fact": TableSpec(
        "dwd",
        ("db_changes", "base_dic"),
        _build_refunds,
        lambda: facts.REFUND_STAR.extracts,
    ),
    "comment_fact": TableSpec("dwd", ("db_changes", "base_dic"), new_comments),
    "cart_add_fact": TableSpec("dwd", ("db_changes",), cart_additions),
    "cart_user_window": TableSpec("dws", ("cart_add_fact",), CART_USERS.over_table),
    "search_keyword_window": _define_page_view_summary(keyword_counts),
    "traffic_page_view_window": _define_page_view_summary(PAGE_VIEWS.over_table),
    "home_detail_visitor_window": _define_page_view_summary(
        HOME_AND_DETAIL_VISITORS.over_table
    ),
    "user_login_window": _define_page_view_summary(LOGINS.over_table),
}


def _resolve_dependencies(name: str) -> set[str]:
    """Return the names of a table and all its transitive dependencies."""
    return (
        {name}.union(*[_resolve_dependencies(source) for source in TABLES[name].inputs])
        if name in TABLES
        else {name}
    )


def _read_shared_extracts(
    changes: DataFrame, extracts: Iterable[ExtractSpec]
) -> Inputs:
    """Read each extract once, in at most two scans.

    A single scan would pull the other extracts into the large sort for the order lines.
    """
    remaining = {extract.name: extract for extract in extracts}
    line_extracts = [
        remaining.pop(extract.name)
        for extract in facts.LINE_STAR.extracts
        if extract.name in remaining
    ]
    scans = [
        partial(read_extracts, changes, group)
        for group in (line_extracts, list(remaining.values()))
        if group
    ]
    return {
        name: df
        for result in run_concurrently(changes.sparkSession, *scans)
        for name, df in result.items()
    }


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str,
    job: str | None = None,
    refresh_no: int = 0,
    zone: str = UTC_ZONE,
) -> DataFrame:
    """Write all warehouse tables, or only ``job`` and its dependencies, and return the row count of each.

    Tables that already have version ``refresh_no`` are skipped, so repeating a call resumes after a failure, while a
    higher number replaces the existing version. Independent tables are built concurrently.
    """
    if job is not None and job not in TABLES:
        raise ValueError(f"unknown job {job!r}; choose from {list(TABLES)}")
    required = set().union(
        *[_resolve_dependencies(name) for name in ([job] if job else TABLES)]
    )
    for source in sorted(required - TABLES.keys()):
        validate_schema(spark, data_dir, source)
    folders = {
        name: BatchFolder(spark, f"{output}/{TABLES[name].layer}/{name}")
        for name in TABLES
        if name in required
    }
    pending_specs = {
        name: TABLES[name]
        for name, folder in folders.items()
        if not folder.has(refresh_no)
    }
    extracts = [
        extract for spec in pending_specs.values() for extract in spec.extracts()
    ]
    futures: dict[str, Future[DataFrame]] = {}

    def submit_action(action: Callable, *args) -> Future:
        return pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action), *args
        )

    def read_input(spec: TableSpec, name: str) -> DataFrame | Inputs:
        if name == "db_changes" and spec.extracts():
            return extracts_future.result()
        return (
            futures[name].result()
            if name in futures
            else read_table(spark, data_dir, name)
        )

    def refresh_table(name: str) -> DataFrame:
        folder = folders[name]
        if spec := pending_specs.get(name):
            options = (
                {"zone": zone} if "zone" in signature(spec.build).parameters else {}
            )
            with scratch_scope():
                folder.append(
                    spec.build(
                        *[read_input(spec, source) for source in spec.inputs], **options
                    ),
                    refresh_no,
                )
        for old_version in [
            version for version in folder.batches() if version < refresh_no
        ]:
            folder.retire(old_version)
        return folder.read_batch(refresh_no)

    with scratch_scope(), ThreadPoolExecutor(len(required)) as pool:
        if "log_page_table" in pending_specs:
            futures["app_log"] = submit_action(
                parsed_log, read_table(spark, data_dir, "app_log")
            )
        if extracts:
            extracts_future = submit_action(
                _read_shared_extracts,
                read_table(spark, data_dir, "db_changes"),
                extracts,
            )
        for name in folders:
            futures[name] = submit_action(refresh_table, name)
    count_dfs = [
        future.result().selectExpr(
            f"'{name}' AS job",
            f"'{TABLES[name].layer}' AS layer",
            "count(*) AS row_count",
        )
        for name, future in futures.items()
        if name in TABLES
    ]
    return reduce(DataFrame.union, count_dfs)


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh into a scratch folder and return the row count of each warehouse table."""
    return refresh_warehouse(spark, data_dir, create_scratch_folder(spark, "warehouse"))

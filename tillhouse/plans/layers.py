"""Orchestrate the streaming warehouse: dimensions and facts from the two raw topics, and aggregates from the facts.

Jobs exchange data only through storage, so any job can also run standalone from the same checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial, reduce
from inspect import signature
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import TOTAL_TYPE
from tillhouse.plans.dimensions.sync import stream_dimensions
from tillhouse.plans.ingest.routing import stream_routed_facts
from tillhouse.plans.logs.split import stream_log_split
from tillhouse.plans.profiles.labels import (
    stream_base_labels,
    stream_device_search_labels,
)
from tillhouse.plans.texts.comments import stream_comments
from tillhouse.plans.texts.searches import stream_keywords
from tillhouse.plans.trade.carts import stream_cart_additions, stream_cart_users
from tillhouse.plans.trade.corrections import stream_line_corrections
from tillhouse.plans.trade.facts import (
    stream_cancellations,
    stream_order_lines,
    stream_payments,
    stream_refund_requests,
)
from tillhouse.plans.trade.windows import stream_province_orders, stream_sku_orders
from tillhouse.plans.traffic.windows import (
    stream_home_and_detail_visitors,
    stream_logins,
    stream_page_views,
)
from tillhouse.session import create_scratch_folder
from tillhouse.sinks.files import Location
from tillhouse.sources.tables import get_table_path
from tillhouse.streaming.run import StreamJob, StreamRun

SHOP_ZONE = "+08:00"

_RAW_TOPICS = ("app_log", "db_changes")
_DIMENSIONS = "dim/tables"
_LINES = "dwd/order_lines"
_FEED = "dwd/order_feed"
_CARTS = "dwd/cart_additions"
_PAGE_LOG_PATH = "dwd/log/page"

# Candidate columns to group by and sum when summarizing a job's output. The first one present in each tuple is used.
_SUMMARY_GROUP_COLUMNS = ("output", "sink_table", "source_table", "cur_date")
_SUMMARY_METRICS = (
    "uv_ct",
    "home_uv_ct",
    "uu_ct",
    "keyword_count",
    "cart_add_uu_ct",
    "order_amount",
)


class JobSpec(NamedTuple):
    """A job definition: its ``name`` in the summary, the raw topic or folder it ``reads`` and its ``start`` function."""

    name: str
    reads: str
    start: Callable[..., StreamJob]


def _on_raw_topics(data_dir: str) -> dict[str, JobSpec]:
    bind_data_dir = partial(partial, data_dir=data_dir)
    return {
        _DIMENSIONS: JobSpec(
            "dim_sync_job", "db_changes", bind_data_dir(stream_dimensions)
        ),
        "dwd/log": JobSpec("log_split_job", "app_log", stream_log_split),
        "dwd/routed": JobSpec(
            "fact_route_job", "db_changes", bind_data_dir(stream_routed_facts)
        ),
        _LINES: JobSpec("order_detail_fact", "db_changes", stream_order_lines),
        _FEED: JobSpec(
            "order_join_correction_stream", "db_changes", stream_line_corrections
        ),
        "dwd/refund_requests": JobSpec(
            "order_refund_fact", "db_changes", bind_data_dir(stream_refund_requests)
        ),
        "dwd/comments": JobSpec(
            "comment_fact", "db_changes", bind_data_dir(stream_comments)
        ),
        _CARTS: JobSpec("cart_add_fact", "db_changes", stream_cart_additions),
        "labels/base": JobSpec("user_base_label_job", "db_changes", stream_base_labels),
        "labels/device_search": JobSpec(
            "device_search_label_job",
            "app_log",
            bind_data_dir(stream_device_search_labels),
        ),
    }


def _on_facts(data_dir: str, output: str, lexicon: str | None) -> dict[str, JobSpec]:
    bind_data_dir = partial(partial, data_dir=data_dir)
    lines_path = f"{output}/{_LINES}"
    start_sku_orders = bind_data_dir(
        stream_sku_orders, synced=f"{output}/{_DIMENSIONS}"
    )
    return {
        "dwd/cancellations": JobSpec(
            "order_cancel_fact",
            "db_changes",
            partial(stream_cancellations, lines=lines_path),
        ),
        "dwd/payments": JobSpec(
            "payment_success_fact",
            "db_changes",
            bind_data_dir(stream_payments, lines=lines_path),
        ),
        "dws/cart_users": JobSpec(
            "cart_user_window", _CARTS, partial(stream_cart_users, from_facts=True)
        ),
        "dws/province_orders": JobSpec(
            "province_order_window", _FEED, bind_data_dir(stream_province_orders)
        ),
        "dws/sku_orders": JobSpec("sku_order_window", _FEED, start_sku_orders),
        "dws/keywords": JobSpec(
            "search_keyword_window",
            _PAGE_LOG_PATH,
            bind_data_dir(stream_keywords, lexicon=lexicon),
        ),
        "dws/page_views": JobSpec(
            "traffic_page_view_window", _PAGE_LOG_PATH, stream_page_views
        ),
        "dws/home_and_detail_visitors": JobSpec(
            "home_detail_visitor_window",
            _PAGE_LOG_PATH,
            stream_home_and_detail_visitors,
        ),
        "dws/logins": JobSpec("user_login_window", _PAGE_LOG_PATH, stream_logins),
    }


@contextmanager
def running_warehouse(
    spark: SparkSession,
    run: StreamRun,
    data_dir: str | None = None,
    lexicon: str | None = None,
    delays_ms: Mapping[str, str] | None = None,
) -> Iterator[dict[str, StreamJob]]:
    """Start all jobs and yield them keyed by output folder. Jobs still running on exit are stopped.

    In replay mode, jobs that read facts start only after the upstream jobs on the raw topics have finished.
    """
    data_dir, delays_ms = data_dir or run.input, delays_ms or {}
    upstream = _on_raw_topics(data_dir)
    downstream = _on_facts(data_dir, run.output, lexicon)
    delayable_jobs = [
        folder
        for folder, spec in (upstream | downstream).items()
        if "delay_ms" in signature(spec.start).parameters
    ]
    if not delays_ms.keys() <= set(delayable_jobs):
        raise ValueError(
            f"only these jobs have an allowed delay: {', '.join(delayable_jobs)}"
        )

    def start_job(folder: str, spec: JobSpec) -> StreamJob:
        if spec.reads in _RAW_TOPICS:
            job_run = run.below(folder, input=_get_topic_location(run, spec.reads))
        else:
            job_run = run.below(
                folder,
                input=f"{run.output}/{spec.reads}",
                input_format="parquet",
                batch_limit=None,
            )
        return spec.start(
            spark,
            job_run,
            **({"delay_ms": int(delays_ms[folder])} if folder in delays_ms else {}),
        )

    jobs: dict[str, StreamJob] = {}
    try:
        jobs.update(
            (folder, start_job(folder, spec)) for folder, spec in upstream.items()
        )
        if not run.live:
            _await_all(jobs.values())
        for fact_folder in (_LINES, _FEED, _CARTS, _PAGE_LOG_PATH):
            Location(spark, f"{run.output}/{fact_folder}").make_folder()
        jobs.update(
            (folder, start_job(folder, spec)) for folder, spec in downstream.items()
        )
        yield jobs
    finally:
        for job in jobs.values():
            job.query.stop()


def _await_all(jobs: Iterable[StreamJob]) -> None:
    """Wait for all jobs to terminate, polling each in turn so that any failure is raised promptly."""
    active_queries = [job.query for job in jobs]
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(timeout=1)
        ]


def _get_topic_location(run: StreamRun, topic: str) -> str:
    return (
        get_table_path(run.input, topic)
        if run.input_format == "parquet"
        else f"{run.input.rstrip('/')}/{topic}"
    )


def stream_warehouse(
    spark: SparkSession,
    run: StreamRun,
    data_dir: str | None = None,
    lexicon: str | None = "lexicon",
    delays_ms: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the dimension, fact, aggregate and label jobs together and summarize their outputs when they finish.

    The input is either a data folder, or the brokers or folder hosting the app_log and db_changes topics. In the
    latter case, ``data_dir`` provides the rules, dimensions and lexicons. Keywords are tokenized with ``lexicon``, if
    set. ``delays_ms`` sets the allowed lateness per job folder, e.g. dws/logins=5000. If one job fails, the others
    are stopped, and rerunning the same command resumes them all.
    """
    with running_warehouse(spark, run, data_dir, lexicon, delays_ms) as jobs:
        _await_all(jobs.values())
    specs = _on_raw_topics(data_dir) | _on_facts(data_dir, run.output, lexicon)
    return reduce(
        DataFrame.union,
        [
            _summarize_output(specs[folder].name, job.read())
            for folder, job in jobs.items()
        ],
    )


def _summarize_output(name: str, rows: DataFrame) -> DataFrame:
    """Return a job's row count and the total of its primary metric, grouped by output, table or day."""
    if name == "fact_route_job":
        rows = rows.select("sink_table", F.explode("record"))
    group_key = next(
        (F.col(column) for column in _SUMMARY_GROUP_COLUMNS if column in rows.columns),
        F.lit(""),
    )
    total = next(
        (F.sum(column) for column in _SUMMARY_METRICS if column in rows.columns),
        F.lit(None),
    )
    if name == "log_split_job":
        total = F.count_if(F.col("is_new") == "1")
    grouped = rows.groupBy(F.lit(name).alias("job"), group_key.alias("part"))
    return grouped.agg(
        F.count("*").alias("row_count"), total.cast(TOTAL_TYPE).alias("total")
    )


def warehouse_stream_replay(
    spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE
) -> DataFrame:
    """Replay all streaming jobs end to end, by default in the shop's time zone, and summarize their outputs."""
    folder = create_scratch_folder(spark, "warehouse")
    return stream_warehouse(
        spark,
        StreamRun(data_dir, f"{folder}/output", f"{folder}/checkpoint", zone=zone),
    )

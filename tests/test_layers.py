"""Tests for streaming jobs chained through their output directories."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.rows import DAY, HOUR, T0, make_cdc_event, append_input_file, log_line, rule
from tests.tasks import get_task_metrics
from tillhouse.plans import layers
from tillhouse.plans.layers import running_warehouse, stream_warehouse
from tillhouse.plans.logs.split import drop_superseded_events
from tillhouse.plans.texts.searches import keyword_counts
from tillhouse.plans.traffic.windows import HOME_AND_DETAIL_VISITORS, LOGINS, PAGE_VIEWS
from tillhouse.sinks.tables import KeyedTable
from tillhouse.streaming.run import StreamRun

PAGE_VIEW_AGGREGATIONS = {
    "dws/keywords": keyword_counts,
    "dws/page_views": PAGE_VIEWS.over_table,
    "dws/home_and_detail_visitors": HOME_AND_DETAIL_VISITORS.over_table,
    "dws/logins": LOGINS.over_table,
}


@pytest.fixture
def only(monkeypatch):
    """Return a function that restricts the warehouse to the jobs writing to the given directories."""

    def filter_jobs(build_jobs, output_dirs):
        return lambda *args: {
            output_dir: job
            for output_dir, job in build_jobs(*args).items()
            if output_dir in output_dirs
        }

    def select_jobs(*output_dirs):
        for name in ("_on_raw_topics", "_on_facts"):
            monkeypatch.setattr(
                layers, name, filter_jobs(getattr(layers, name), output_dirs)
            )

    return select_jobs


def test_live_raw_log_event_propagates_to_window_aggregate(spark, only, tmp_path):
    only("dwd/log", "dws/logins")
    data_dir = append_input_file(tmp_path, "app_log", [])
    run = StreamRun(
        data_dir,
        f"{tmp_path}/output",
        f"{tmp_path}/checkpoint",
        live=True,
        interval_ms=50,
    )
    with running_warehouse(spark, run) as jobs:
        append_input_file(
            tmp_path,
            "app_log",
            [log_line(1, {"common": {"mid": "m", "uid": "7"}, "ts": T0})],
        )
        for job in jobs.values():
            job.query.processAllAvailable()
    assert collect_sorted_rows(jobs["dws/logins"].read().select("stt", "uu_ct")) == [
        ("2025-03-01 00:00:00", 1)
    ]
    assert not any(job.query.isActive for job in jobs.values())


def test_job_failure_stops_all_jobs_and_restart_resumes_them(spark, only, tmp_path):
    only("dwd/comments", "dwd/cart_additions")
    events = [
        make_cdc_event(1, "cart_info", "c", {"id": "1"}),
        make_cdc_event(2, "comment_info", "c", {"id": "1", "appraise": "1"}),
    ]
    paths = (
        append_input_file(tmp_path, "db_changes", events),
        f"{tmp_path}/output",
        f"{tmp_path}/checkpoint",
    )
    with pytest.raises(StreamingQueryException, match="base_dic"):
        stream_warehouse(spark, StreamRun(*paths, live=True))
    assert spark.streams.active == []

    append_input_file(tmp_path, "base_dic", [{"dic_code": "1"}])
    report_df = stream_warehouse(spark, StreamRun(*paths))
    assert collect_sorted_rows(report_df) == [
        ("cart_add_fact", "", 1, None),
        ("comment_fact", "", 1, None),
    ]


def test_late_first_event_corrects_stored_views_and_windows_in_shop_timezone(
    spark, only, tmp_path
):
    def process_visits(*visits):
        search_page = {
            "last_page_id": "search",
            "item_type": "keyword",
            "item": "苹果手机",
        }
        for seq, offset_ms in visits:
            record = {
                "common": {"mid": "m", "is_new": "1"},
                "page": search_page,
                "ts": T0 + offset_ms,
            }
            append_input_file(tmp_path, "app_log", [log_line(seq, record)])
        run = StreamRun(
            str(tmp_path), f"{tmp_path}/output", f"{tmp_path}/checkpoint", zone="+08:00"
        )
        report = collect_sorted_rows(stream_warehouse(spark, run))
        windows_df = KeyedTable(
            spark, f"{run.output}/dws/page_views", ["stt", "is_new"], file_format="json"
        ).read()
        return report, collect_sorted_rows(
            windows_df.filter("pv_ct <> 0 OR uv_ct <> 0").select(
                "stt", "is_new", "uv_ct", "pv_ct"
            )
        )

    only("dwd/log", "dws/page_views", "dws/keywords")
    append_input_file(
        tmp_path,
        "word_lists",
        [{"word": word, "list_name": "lexicon"} for word in ("手机", "苹果")],
    )
    assert process_visits((1, 16 * HOUR))[1] == [("2025-03-02 00:00:00", "1", 1, 1)]
    report, windows = process_visits((2, 16 * HOUR - 1), (3, DAY))
    assert windows == [
        ("2025-03-01 23:59:50", "1", 1, 1),
        ("2025-03-02 00:00:00", "0", 1, 1),
        ("2025-03-02 08:00:00", "0", 0, 1),
    ]
    pages_df = drop_superseded_events(
        spark.read.parquet(f"{tmp_path}/output/dwd/log/page")
    )
    assert collect_sorted_rows(pages_df.select("seq", "common.is_new")) == [
        (1, "0"),
        (2, "1"),
        (3, "0"),
    ]
    assert report == [
        ("log_split_job", "page", 3, 1),
        ("search_keyword_window", "2025-03-01", 2, 2),
        ("search_keyword_window", "2025-03-02", 4, 4),
        ("traffic_page_view_window", "2025-03-01", 1, 1),
        ("traffic_page_view_window", "2025-03-02", 2, 1),
    ]


def test_allowed_lateness_is_applied_per_job(spark, only, tmp_path):
    only("dwd/cart_additions", "dws/cart_users")
    data_dir = append_input_file(tmp_path, "db_changes", [])
    run = StreamRun(
        data_dir,
        f"{tmp_path}/output",
        f"{tmp_path}/checkpoint",
        live=True,
        interval_ms=50,
    )
    with pytest.raises(ValueError, match="allowed delay: dws/cart_users"):
        stream_warehouse(spark, run, delays_ms={"dwd/cart_additions": "1"})
    with running_warehouse(spark, run, delays_ms={"dws/cart_users": str(HOUR)}) as jobs:
        for seq, offset_ms in enumerate((2 * HOUR, HOUR, 0)):
            append_input_file(
                tmp_path,
                "db_changes",
                [
                    make_cdc_event(
                        seq, "cart_info", "c", {"user_id": str(seq)}, at=offset_ms
                    )
                ],
            )
            for job in jobs.values():
                job.query.processAllAvailable()
    assert [
        row.stt[11:] for row in sorted(jobs["dws/cart_users"].read().collect())
    ] == ["01:00:00", "02:00:00"]


def test_replay_distributes_events_for_one_rule_across_tasks(
    spark, configure, only, tmp_path
):
    only("dim/tables", "dwd/routed")
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rule_fields = dict(
        source_table="t",
        source_type="c",
        sink_table="out",
        sink_columns="id",
        sink_row_key="id",
    )
    events = [make_cdc_event(seq, "t", "c", {"id": str(seq)}) for seq in range(2000)]
    append_input_file(
        tmp_path,
        "route_config",
        [rule(1, "dim", "r", **rule_fields), rule(2, "fact", "r", **rule_fields)],
    )
    run = StreamRun(
        append_input_file(tmp_path, "db_changes", events),
        f"{tmp_path}/output",
        f"{tmp_path}/checkpoint",
    )
    with running_warehouse(spark, run) as jobs:
        assert [job.finish().count() for job in jobs.values()] == [len(events)] * 2
    task_metrics = get_task_metrics(
        spark, *[str(job.query.runId) for job in jobs.values()]
    )
    assert (
        0
        < max(metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics)
        < len(events) / 4
    )


def test_two_incremental_runs_match_full_replay(spark, awkward_shop, tmp_path):
    run = StreamRun(
        str(tmp_path),
        f"{tmp_path}/output",
        f"{tmp_path}/checkpoint",
        zone=layers.SHOP_ZONE,
    )
    for half in (0, 1):
        for topic in ("app_log", "db_changes"):
            events = pq.read_table(f"{awkward_shop}/{topic}.parquet").sort_by("seq")
            midpoint = events.num_rows // 2
            append_input_file(
                tmp_path, topic, events[midpoint:] if half else events[:midpoint]
            )
        report_df = stream_warehouse(spark, run, awkward_shop)
    assert_same_rows(report_df, layers.warehouse_stream_replay(spark, awkward_shop))

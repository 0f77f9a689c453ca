"""Tests for live runs: allowed lateness, output timing, and inputs that change while a job runs."""

import time
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta

from tests.comparing import collect_sorted_rows
from tests.rows import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    T0,
    make_cdc_event,
    append_input_file,
    read_json_lines,
    rule,
    make_stream_run,
    make_order_line_version,
    view,
)
from tillhouse.plans.dimensions.lookups import stream_product_views
from tillhouse.plans.profiles.labels import stream_base_labels
from tillhouse.plans.texts.comments import stream_comments
from tillhouse.plans.texts.searches import stream_keywords
from tillhouse.plans.trade.feed import stream_held_lines
from tillhouse.plans.trade.payments import stream_settled_lines
from tillhouse.plans.trade.windows import stream_province_orders
from tillhouse.plans.traffic.windows import (
    stream_closed_page_counts,
    stream_home_and_detail_visitors,
    stream_page_views,
)

HOME_PAGE = {"page_id": "home"}


@contextmanager
def live(spark, folder, topic, start, *arguments, **options):
    """Start a live job and yield a function that appends rows, waits until they are processed and returns the job."""
    job = start(
        spark,
        make_stream_run(folder, topic, live=True, interval_ms=50),
        *arguments,
        **options,
    )

    def send(*rows):
        append_input_file(folder, topic, list(rows))
        job.query.processAllAvailable()
        return job

    try:
        yield send
    finally:
        job.query.stop()


def test_drops_late_rows_only_for_closed_windows(spark, tmp_path):
    with live(spark, tmp_path, "page_log", stream_page_views) as send:
        send(view(1, at=0), view(2, at=20 * SECOND + 999))
        job = send(view(3, at=9 * SECOND), view(4, at=10 * SECOND))
    assert [
        row[1] for row in collect_sorted_rows(job.read().select("stt", "pv_ct"))
    ] == [1, 1, 1]


def test_live_run_resumes_from_replay_checkpoint(spark, tmp_path):
    append_input_file(tmp_path, "page_log", [view(1, at=0, page=HOME_PAGE)])
    stream_home_and_detail_visitors(
        spark, make_stream_run(tmp_path, "page_log")
    ).finish()
    with live(spark, tmp_path, "page_log", stream_home_and_detail_visitors) as send:
        job = send(
            view(2, at=MINUTE, page=HOME_PAGE),
            view(3, "mid_2", at=MINUTE, page=HOME_PAGE),
        )
    assert collect_sorted_rows(job.read().select("stt", "home_uv_ct")) == [
        ("2025-03-01 00:00:00", 1),
        ("2025-03-01 00:01:00", 1),
    ]


def test_late_first_visit_reassigns_count_and_emits_both_windows(spark, tmp_path):
    append_input_file(
        tmp_path,
        "page_log",
        [
            view(1, at=HOUR, page=HOME_PAGE),
            view(2, "mid_2", at=2 * HOUR, page=HOME_PAGE),
        ],
    )
    append_input_file(
        tmp_path,
        "page_log",
        [view(3, at=0, page=HOME_PAGE), view(4, "mid_2", at=3 * HOUR, page=HOME_PAGE)],
    )
    stream_home_and_detail_visitors(
        spark, make_stream_run(tmp_path, "page_log", batch_limit=1)
    ).finish()
    counts_by_batch = [
        {
            record["stt"][11:]: record["home_uv_ct"]
            for record in read_json_lines(tmp_path / f"output/batch={batch_id}")
        }
        for batch_id in (0, 1)
    ]
    assert counts_by_batch == [
        {"01:00:00": 1, "02:00:00": 1},
        {"00:00:00": 1, "01:00:00": 0},
    ]


def test_newer_order_line_version_emits_corrected_total(spark, tmp_path):
    append_input_file(
        tmp_path, "dim_base", [{"kind": "province", "id": "1", "name": "North"}]
    )
    order_fields = {"order_id": "9", "province_id": "1"}
    with live(
        spark, tmp_path, "order_feed", stream_province_orders, str(tmp_path)
    ) as send:
        send(
            make_order_line_version(1, "a", split_total_amount="10.10", **order_fields),
            make_order_line_version(2, "b", split_total_amount="5", **order_fields),
        )
        send(
            make_order_line_version(3, "a", at=None),
            make_order_line_version(4, "a", split_total_amount="7.25", **order_fields),
        )
    totals = [
        (record["province_name"], record["order_count"], record["order_amount"])
        for record in read_json_lines(tmp_path / "output")
    ]
    assert totals == [("North", 1, 15.1), ("North", 1, 12.25)]


def test_closed_window_is_appended_once_and_never_updated(spark, tmp_path):
    with live(
        spark, tmp_path, "page_log", stream_closed_page_counts, delay_ms=0
    ) as send:
        assert send(view(1, at=0), view(2, at=9999)).read().count() == 0
        closed_windows = collect_sorted_rows(send(view(3, at=10 * SECOND)).read())
        assert closed_windows == [
            ("2025-03-01 00:00:00", None, "2025-03-01 00:00:10", 2, 0)
        ]
        assert (
            collect_sorted_rows(send(view(4, at=1), view(5, at=11 * SECOND)).read())
            == closed_windows
        )


def test_drops_late_searches_and_evicts_closed_window_state(spark, tmp_path):
    search_page = {"last_page_id": "search", "item_type": "keyword", "item": "tea"}
    with live(spark, tmp_path, "page_log", stream_keywords) as send:
        send(view(1, at=0, page=search_page), view(2, at=MINUTE, page=search_page))
        job = send(
            view(3, at=1, page=search_page), view(4, at=MINUTE + 1, page=search_page)
        )
        assert job.query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert [row[-1] for row in collect_sorted_rows(job.read())] == [1, 2]


def test_payment_join_evicts_expired_state(spark, tmp_path):
    def make_order_line(seq, order_id, offset_ms):
        return make_cdc_event(
            seq, "order_detail", "c", {"order_id": order_id}, at=offset_ms
        )

    def make_payment(seq, order_id, offset_ms):
        return make_cdc_event(
            seq,
            "payment_info",
            "u",
            {"order_id": order_id, "payment_status": "1602"},
            {"payment_status": "1601"},
            offset_ms,
        )

    with live(spark, tmp_path, "db_changes", stream_settled_lines) as send:
        send(*[make_order_line(seq, "old", 0) for seq in range(10, 30)])
        send(make_payment(40, "old", 30 * MINUTE))
        send(make_order_line(50, "new", 5 * HOUR), make_payment(51, "new", 5 * HOUR))
        job = send(make_payment(60, "old", MINUTE))
        assert job.query.lastProgress.stateOperators[0].numRowsTotal <= 3
    assert collect_sorted_rows(job.read().groupBy("payment_seq").count()) == [
        (40, 20),
        (51, 1),
    ]


def test_live_payment_join_resumes_from_replay_checkpoint(spark, tmp_path):
    append_input_file(
        tmp_path,
        "db_changes",
        [make_cdc_event(1, "order_detail", "c", {"order_id": "1"})],
    )
    stream_settled_lines(spark, make_stream_run(tmp_path, "db_changes")).finish()
    paid = {"order_id": "1", "payment_status": "1602"}
    unpaid = {"payment_status": "1601"}
    with live(spark, tmp_path, "db_changes", stream_settled_lines) as send:
        job = send(make_cdc_event(2, "payment_info", "u", paid, unpaid, at=MINUTE))
    assert collect_sorted_rows(
        job.read().select("payment_seq", "line_seq", "wait_ms")
    ) == [(2, 1, MINUTE)]


def test_buffered_order_line_is_emitted_while_topic_is_idle(spark, tmp_path):
    with live(spark, tmp_path, "order_feed", stream_held_lines, hold_ms=200) as send:
        job = send(make_order_line_version(1, "a"))
        deadline = time.monotonic() + 60
        while job.read().isEmpty() and time.monotonic() < deadline:
            time.sleep(0.1)
        assert collect_sorted_rows(job.read().select("id", "held_count")) == [("a", 1)]


def test_first_visit_state_expires_for_closed_days(spark, tmp_path):
    for day in range(16):
        append_input_file(
            tmp_path, "page_log", [view(day, at=day * DAY + HOUR, page=HOME_PAGE)]
        )
    run = make_stream_run(tmp_path, "page_log", live=True, interval_ms=1, batch_limit=1)
    job = stream_home_and_detail_visitors(spark, run)
    try:
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert job.read().count() == 16
    state_df = run.state_table(spark, "daily_firsts", ["day", "mid", "page_id"]).read()
    assert [row.day - T0 // DAY for row in sorted(state_df.collect())] == [14, 15]


def test_live_run_computes_age_as_of_current_date(spark, tmp_path):
    birth_date = datetime.now(UTC).date() - timedelta(days=20 * 366)
    user = {"id": "1", "birthday": str((birth_date - date(1970, 1, 1)).days)}
    with live(spark, tmp_path, "db_changes", stream_base_labels) as send:
        job = send(
            make_cdc_event(1, "user_info", "c", user),
            make_cdc_event(2, "user_info_sup_msg", "c", {"uid": "1"}),
        )
    assert collect_sorted_rows(job.read().select("age")) == [(20,)]


def test_lookups_pick_up_dimension_changes_without_restart(spark, tmp_path):
    data_dir = append_input_file(tmp_path, "dim_sku_info", [{"id": "1"}])
    product_page = {"item_type": "sku_id", "item": "2"}
    with live(spark, data_dir, "page_log", stream_product_views, data_dir) as send:
        send(view(1, page=product_page))
        append_input_file(data_dir, "dim_sku_info", [{"id": "2", "sku_name": "kettle"}])
        job = send(view(2, page=product_page))
    assert collect_sorted_rows(job.read().select("seq", "found", "sku_name")) == [
        (1, False, None),
        (2, True, "kettle"),
    ]


def test_comments_pick_up_lookup_table_changes_without_restart(spark, tmp_path):
    data_dir = append_input_file(tmp_path, "base_dic", [])
    with live(spark, data_dir, "db_changes", stream_comments, data_dir) as send:
        send(make_cdc_event(1, "comment_info", "c", {"id": "1", "appraise": "1201"}))
        append_input_file(
            data_dir, "base_dic", [{"dic_code": "1201", "info": {"dic_name": "good"}}]
        )
        job = send(
            make_cdc_event(2, "comment_info", "c", {"id": "2", "appraise": "1201"})
        )
    assert collect_sorted_rows(job.read().select("id", "appraise_name")) == [
        ("2", "good")
    ]

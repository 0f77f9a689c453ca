from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.comparing import (
    assert_same_rows,
    get_executed_plan,
    run_sql,
    collect_sorted_rows,
)
from tests.rows import (
    MINUTE,
    SECOND,
    T0,
    make_cdc_event,
    append_input_file,
    read_json_lines,
    read_rows,
    make_stream_run,
    make_order_line_version,
)
from tillhouse.operators.sequences import MIN_BLOCK_ROWS
from tillhouse.plans.definitions import read_sql_definition
from tillhouse.plans.trade.carts import stream_cart_additions
from tillhouse.plans.trade.corrections import (
    order_join_correction_stream,
    stream_line_corrections,
)
from tillhouse.plans.trade.facts import (
    stream_cancellations,
    stream_order_lines,
    stream_payments,
)
from tillhouse.plans.trade.feed import (
    last_versions,
    stream_current_lines,
    stream_expiring_bookings,
    stream_held_lines,
)
from tillhouse.plans.trade.payments import stream_settled_lines
from tillhouse.plans.trade.reports import category_sales_ranking, export_province_totals
from tillhouse.plans.trade.windows import stream_sku_bookings
from tillhouse.sinks.folders import BatchFolder
from tillhouse.sources.tables import read_table
from tillhouse.streaming.run import StreamRun


def _make_order_detail_event(seq, line_id, order_id, at=0, **fields):
    return make_cdc_event(
        seq, "order_detail", "c", {"id": line_id, "order_id": order_id, **fields}, at=at
    )


def _make_order_info_event(seq, order_id, at=0, **fields):
    return make_cdc_event(seq, "order_info", "u", {"id": order_id, **fields}, at=at)


def test_order_line_fact_derives_date_and_four_decimal_original_amount(spark, tmp_path):
    line = _make_order_detail_event(
        1, "a", "1", sku_num="3", order_price="2333.004", create_time=str(T0 - 1)
    )
    append_input_file(
        tmp_path, "db_changes", [line, _make_order_info_event(2, "1", user_id="u")]
    )
    fact = (
        stream_order_lines(spark, make_stream_run(tmp_path, "db_changes"))
        .finish()
        .first()
    )
    assert (fact.user_id, fact.date_id, fact.split_original_amount) == (
        "u",
        "2025-02-28",
        "6999.0000",
    )


def test_batch_rewrites_only_affected_order_lines(spark, tmp_path):
    def make_coupon_event(seq, line_id):
        return make_cdc_event(
            seq,
            "order_detail_coupon",
            "u",
            {"id": "c", "order_detail_id": line_id, "coupon_id": "7"},
        )

    lines = [
        _make_order_detail_event(seq, line_id, "1")
        for seq, line_id in enumerate("abcd")
    ]
    append_input_file(
        tmp_path,
        "db_changes",
        [*lines, _make_order_info_event(5, "1"), make_coupon_event(6, "a")],
    )
    append_input_file(
        tmp_path,
        "db_changes",
        [make_coupon_event(7, "b"), _make_order_detail_event(8, "c", "no such order")],
    )
    run = make_stream_run(tmp_path, "db_changes", batch_limit=1)
    assert collect_sorted_rows(
        stream_order_lines(spark, run).finish().select("id", "coupon_id")
    ) == [("a", None), ("b", "7"), ("d", None)]
    rewritten_df = (
        BatchFolder(spark, run.output).read_batch(1).select("id", "is_deleted")
    )
    assert collect_sorted_rows(rewritten_df) == [
        ("a", False),
        ("b", False),
        ("c", True),
    ]


def test_order_update_rewrites_only_changed_order_lines(spark, tmp_path):
    orders = [
        _make_order_info_event(3, "1", province_id="north"),
        _make_order_info_event(4, "2"),
    ]
    append_input_file(
        tmp_path,
        "db_changes",
        [
            _make_order_detail_event(1, "a", "1"),
            _make_order_detail_event(2, "b", "2"),
            *orders,
        ],
    )
    append_input_file(
        tmp_path,
        "db_changes",
        [
            _make_order_info_event(5, "1", province_id="south"),
            _make_order_info_event(6, "2", order_status="1002"),
        ],
    )
    run = make_stream_run(tmp_path, "db_changes", batch_limit=1)
    lines_df = stream_order_lines(spark, run).finish()
    assert collect_sorted_rows(lines_df.select("id", "province_id")) == [
        ("a", "south"),
        ("b", None),
    ]
    assert collect_sorted_rows(
        BatchFolder(spark, run.output).read_batch(1).select("id")
    ) == [("a",)]


def test_cancellations_without_status_filter_match_any_order_update_in_join_interval(
    spark, tmp_path
):
    orders = [
        _make_order_info_event(2, "1", at=MINUTE, order_status="1002"),
        _make_order_info_event(3, "1", at=31 * MINUTE, order_status="1003"),
    ]
    append_input_file(
        tmp_path, "db_changes", [_make_order_detail_event(1, "a", "1"), *orders]
    )
    cancelled_df = stream_cancellations(
        spark, make_stream_run(tmp_path, "db_changes"), status=None
    ).finish()
    assert collect_sorted_rows(cancelled_df.select("id", "ts")) == [("a", T0 + MINUTE)]


def test_payments_support_single_source_table_and_custom_status(
    spark, awkward_shop, tmp_path
):
    failed_payment = {"order_id": "1", "payment_type": "1101", "payment_status": "1603"}
    payment_event = make_cdc_event(
        3, "payment_info", "u", failed_payment, {"payment_status": "1601"}
    )
    append_input_file(
        tmp_path,
        "db_changes",
        [
            _make_order_detail_event(1, "a", "1"),
            _make_order_info_event(2, "1"),
            payment_event,
        ],
    )
    payments_df = stream_payments(
        spark,
        make_stream_run(tmp_path, "db_changes"),
        awkward_shop,
        ["payment_info"],
        "1603",
    ).finish()
    assert collect_sorted_rows(
        payments_df.select("source_table", "order_detail_id")
    ) == [("payment_info", "a")]
    assert [path.name for path in (tmp_path / "output").iterdir()] == ["payment_info"]


def test_emits_corrections_for_each_event_that_changes_an_order_line(spark, tmp_path):
    def make_activity_event(seq, activity_id, at):
        after_image = {
            "id": str(seq),
            "order_detail_id": "a",
            "activity_id": activity_id,
        }
        return make_cdc_event(seq, "order_detail_activity", "c", after_image, at=at)

    events = [
        _make_order_detail_event(1, "a", "1"),
        _make_order_info_event(2, "1", at=5, province_id="north"),
        make_activity_event(3, "sale", at=5),
        make_activity_event(4, "older sale that came late", at=4),
        _make_order_info_event(5, "1", at=6, province_id="north", order_status="1002"),
        _make_order_info_event(
            6, "1", at=1, province_id="older province that came late"
        ),
        _make_order_info_event(7, "1", at=7, province_id="south"),
        _make_order_detail_event(8, "a", "1"),
        _make_order_detail_event(9, "a", "no such order", at=8),
    ]
    corrections_df = order_join_correction_stream(
        spark, append_input_file(tmp_path, "db_changes", events)
    )
    sorted_rows = collect_sorted_rows(
        corrections_df.select(
            "seq", "cause_seq", "is_tombstone", "province_id", "activity_id"
        )
    )
    assert [row[1:] for row in sorted_rows] == [
        (2, False, "north", None),
        *[(3, True, None, None), (3, False, "north", "sale")],
        *[(7, True, None, None), (7, False, "south", "sale")],
        (9, True, None, None),
    ]


def test_applying_corrections_reproduces_order_line_fact(spark, shop, tmp_path):
    producer_run = StreamRun.replay(spark, shop, "db_changes")
    corrections_df = stream_line_corrections(spark, producer_run).finish()
    assert set(corrections_df.dtypes) >= set(
        read_table(spark, shop, "order_feed").dtypes
    )
    assert corrections_df.filter("is_tombstone").count() > 0
    consumer_job = stream_current_lines(
        spark,
        StreamRun(producer_run.output, f"{tmp_path}/lines", f"{tmp_path}/checkpoint"),
    )
    assert_same_rows(
        consumer_job.finish().drop("seq"),
        run_sql(read_sql_definition("order_detail_fact"), shop),
    )


@pytest.mark.parametrize("batch_limit", [None, 1])
def test_reassigned_coupon_corrects_old_and_new_order_lines(
    with_other_cases, tmp_path, batch_limit
):
    def make_coupon_event(seq, row_id, line_id, at):
        after_image = {"id": row_id, "order_detail_id": line_id, "coupon_id": row_id}
        return make_cdc_event(seq, "order_detail_coupon", "u", after_image, at=at)

    def check_corrections(spark, batch_limit):
        case_dir = tmp_path / str(batch_limit)
        append_input_file(
            case_dir,
            "db_changes",
            [
                _make_order_info_event(1, "1"),
                _make_order_detail_event(2, "a", "1"),
                _make_order_detail_event(3, "b", "1"),
                make_coupon_event(4, "x", "a", 1),
            ],
        )
        append_input_file(
            case_dir,
            "db_changes",
            [make_coupon_event(5, "y", "a", 2), make_coupon_event(6, "y", "b", 4)],
        )
        append_input_file(
            case_dir,
            "db_changes",
            [
                make_coupon_event(7, "y", "a", 3),
                make_coupon_event(8, "x", "no such line", 5),
            ],
        )
        corrections_df = stream_line_corrections(
            spark, make_stream_run(case_dir, "db_changes", batch_limit=batch_limit)
        ).finish()
        assert collect_sorted_rows(
            corrections_df.filter("NOT is_tombstone").select(
                "cause_seq", "id", "coupon_id"
            )
        ) == [
            (2, "a", None),
            (3, "b", None),
            (4, "a", "x"),
            (5, "a", "y"),
            (6, "a", "x"),
            (6, "b", "y"),
            (8, "a", None),
        ]
        expected = run_sql(read_sql_definition("order_detail_fact"), case_dir)
        assert_same_rows(
            last_versions(corrections_df).select(expected.schema.names), expected
        )

    with_other_cases(check_corrections)


def test_cancellations_track_stored_lines_and_delete_only_existing_rows(
    spark, tmp_path
):
    def process_events(*events):
        run = make_stream_run(
            append_input_file(tmp_path, "db_changes", list(events)), "db_changes"
        )
        stream_order_lines(spark, run.below("lines")).finish()
        cancelled_df = stream_cancellations(
            spark, run.below("cancelled"), lines=f"{run.output}/lines"
        ).finish()
        return collect_sorted_rows(cancelled_df.select("id", "sku_num"))

    orders = [
        _make_order_info_event(1, "1", order_status="1003"),
        _make_order_info_event(2, "2"),
    ]
    assert process_events(
        *orders,
        _make_order_detail_event(3, "a", "1"),
        _make_order_detail_event(4, "b", "1"),
        _make_order_detail_event(5, "c", "2"),
    ) == [("a", None), ("b", None)]
    assert process_events(
        _make_order_detail_event(6, "a", "1", sku_num="2"),
        _make_order_detail_event(7, "b", "gone"),
        _make_order_detail_event(8, "c", "2", at=1),
    ) == [("a", "2")]
    written_df = spark.read.parquet(f"{tmp_path}/output/cancelled/batch=1")
    assert collect_sorted_rows(written_df.select("id", "is_deleted")) == [
        ("a", False),
        ("b", True),
    ]


def test_hot_order_lines_spread_across_tasks_and_join_every_payment_after_restart(
    spark, configure, tmp_path
):
    def make_payment_event(seq):
        return make_cdc_event(
            seq,
            "payment_info",
            "u",
            {"order_id": "1", "payment_status": "1602"},
            {"payment_status": "1601"},
        )

    def run_join():
        settled_df = stream_settled_lines(
            spark, make_stream_run(tmp_path, "db_changes")
        ).finish()
        return collect_sorted_rows(settled_df.select("payment_seq", "line_seq"))

    configure({MIN_BLOCK_ROWS: "10"})
    append_input_file(
        tmp_path,
        "db_changes",
        [
            make_payment_event(0),
            *[_make_order_detail_event(seq, "a", "1") for seq in range(1, 801)],
        ],
    )
    assert run_join() == [(0, seq) for seq in range(1, 801)]
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "output").glob("part-*")
        )
        < 200
    )

    configure({MIN_BLOCK_ROWS: "1000"})
    append_input_file(tmp_path, "db_changes", [make_payment_event(900)])
    assert run_join() == [
        (payment_seq, seq) for payment_seq in (0, 900) for seq in range(1, 801)
    ]


@pytest.mark.parametrize("is_named", [True, False])
def test_order_that_becomes_a_hot_key_is_split_without_losing_matches(
    spark, configure, tmp_path, is_named
):
    def make_payment_event(seq, at):
        after_image = {"order_id": "1", "payment_status": "1602"}
        return make_cdc_event(
            seq, "payment_info", "u", after_image, {"payment_status": "1601"}, at=at
        )

    def join_and_count(events, **options):
        run = make_stream_run(
            append_input_file(tmp_path, "db_changes", events), "db_changes"
        )
        return collect_sorted_rows(
            stream_settled_lines(spark, run, **options)
            .finish()
            .groupBy("payment_seq")
            .count()
        )

    configure({MIN_BLOCK_ROWS: "1000" if is_named else "5"})
    assert join_and_count([_make_order_detail_event(0, "a", "1")]) == []
    burst_events = [
        make_payment_event(1, at=MINUTE),
        *[_make_order_detail_event(seq, "a", "1") for seq in range(2, 101)],
    ]
    assert join_and_count(burst_events, hot_orders=["1"] * is_named) == [(1, 100)]
    later_events = [
        make_payment_event(200, at=180 * MINUTE),
        *[
            _make_order_detail_event(seq, "a", "1", at=179 * MINUTE)
            for seq in range(201, 1001)
        ],
    ]
    assert join_and_count([make_payment_event(150, at=MINUTE), *later_events]) == [
        (1, 100),
        (150, 100),
        (200, 800),
    ]
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "output").glob("part-*")
        )
        < 500
    )


def test_cart_topic_is_keyed_by_id(spark, tmp_path):
    append_input_file(
        tmp_path,
        "db_changes",
        [
            make_cdc_event(
                1, "cart_info", "u", {"id": "7", "sku_num": "1"}, {"sku_num": "4"}
            )
        ],
    )
    stream_cart_additions(spark, make_stream_run(tmp_path, "db_changes")).finish()
    assert read_json_lines(tmp_path / "output") == [
        {"key": "7", "value": {"seq": 1, "id": "7", "sku_num": "-3", "ts": T0}}
    ]


def test_current_lines_handle_restarts_duplicates_and_out_of_order_events(
    spark, awkward_shop, tmp_path
):
    feed = pq.read_table(f"{awkward_shop}/order_feed.parquet")
    for chunk in (feed[:250], feed[250:], feed[:250]):
        append_input_file(tmp_path, "order_feed", chunk)
        current_df = stream_current_lines(
            spark, make_stream_run(tmp_path, "order_feed")
        ).finish()
    latest_by_id = {
        row["id"]: row
        for row in sorted(
            read_rows(awkward_shop, "order_feed"), key=lambda row: row["seq"]
        )
    }
    expected = [
        tuple(row[name] for name in current_df.columns)
        for row in latest_by_id.values()
        if row["ts_ms"] is not None
    ]
    assert collect_sorted_rows(current_df) == sorted(expected)


def test_expired_versions_are_evicted_from_state(spark, tmp_path):
    batches = [
        [("a", 0, "1"), ("b", 0, "1"), ("c", 1500, "1"), ("d", 2000, "1")],
        [("a", 2000, "5"), ("c", 3499, "5")],
    ]
    for batch_id, rows in enumerate(batches):
        events = [
            make_order_line_version(
                10 * batch_id + i, line_id, arrived=at, split_total_amount=amount
            )
            for i, (line_id, at, amount) in enumerate(rows)
        ]
        append_input_file(tmp_path, "order_feed", events)
    run = make_stream_run(tmp_path, "order_feed", batch_limit=1)
    booking_totals_df = stream_expiring_bookings(spark, run, lifetime_ms=2000).finish()
    assert collect_sorted_rows(booking_totals_df.filter("version_count = 2")) == [
        ("a", 2, 0, 6, 1),
        ("c", 2, 1, 5, 0),
    ]
    assert collect_sorted_rows(
        BatchFolder(spark, run.state("live_versions")).read_batch(0).select("id")
    ) == [("c",), ("d",)]


def test_buffered_lines_persist_across_batches_and_are_evicted_once_emitted(
    spark, tmp_path
):
    append_input_file(tmp_path, "order_feed", [make_order_line_version(1, "a", at=9)])
    append_input_file(
        tmp_path,
        "order_feed",
        [
            make_order_line_version(2, "a", at=1, arrived=4999),
            make_order_line_version(3, "b", arrived=5 * SECOND),
        ],
    )
    run = make_stream_run(tmp_path, "order_feed", batch_limit=1)
    result_df = stream_held_lines(spark, run).finish()
    assert collect_sorted_rows(result_df.select("first_seq", "held_count", "seq")) == [
        (1, 2, 1),
        (3, 1, 3),
    ]
    assert collect_sorted_rows(
        BatchFolder(spark, f"{run.output}/hold=open").read_newest().select("id")
    ) == [("b",)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{run.output}/hold=passed").select("id")
    ) == [("a",), ("b",)]


def test_wall_clock_assigns_bookings_to_processing_time_window(spark, tmp_path):
    append_input_file(
        tmp_path,
        "order_feed",
        [
            make_order_line_version(1, "a", split_total_amount="9"),
            make_order_line_version(2, "a", split_total_amount="2.5"),
        ],
    )
    (window,) = (
        stream_sku_bookings(
            spark, make_stream_run(tmp_path, "order_feed"), clock="wall"
        )
        .finish()
        .collect()
    )
    assert (window.booking_count, window.order_amount) == (3, Decimal("2.50"))
    assert (
        timedelta(0)
        < datetime.now(UTC) - datetime.fromisoformat(f"{window.stt}Z")
        < timedelta(minutes=5)
    )
    with pytest.raises(ValueError, match="unknown clock"):
        stream_sku_bookings(
            spark, make_stream_run(tmp_path, "order_feed"), clock="sundial"
        )


def test_province_export_is_idempotent(spark, tmp_path):
    large_amount = "123456789012345678901234567890.99"
    append_input_file(tmp_path, "dim_base", [])
    append_input_file(
        tmp_path,
        "order_feed",
        [
            make_order_line_version(
                1, "a", order_id="1", split_total_amount=large_amount
            )
        ],
    )
    for _ in range(2):
        exported_df = export_province_totals(spark, str(tmp_path), f"{tmp_path}/export")
    assert [list(record) for record in read_json_lines(tmp_path / "export")] == [
        ["curDate", "orderCount", "orderAmount"]
    ]
    assert exported_df.first().order_amount == Decimal(large_amount)


def test_ranking_applies_partial_top_n_before_shuffle(spark, shop):
    assert "row_number(), 10, Partial" in get_executed_plan(
        category_sales_ranking(spark, shop)
    )

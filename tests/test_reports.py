"""Test reports against hand-computed results on small datasets."""

from decimal import Decimal

from tests.comparing import collect_sorted_rows
from tests.rows import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    T0,
    make_cdc_event,
    append_input_file,
    log_line,
    view,
)
from tillhouse import catalog


def _write_changelog(folder, *events):
    """Write (table, op, image) tuples as CDC events in the given order. Deletes store their image in ``before``."""
    rows = [
        make_cdc_event(
            seq, table, op, *((None, image) if op == "d" else (image, None)), at=seq
        )
        for seq, (table, op, image) in enumerate(events)
    ]
    return append_input_file(folder, "db_changes", rows)


def test_cart_abandonment_uses_latest_event_per_cart_row(spark, tmp_path):
    def make_cart_event(op, cart_id, sku="1", quantity="2", ordered="0"):
        return (
            "cart_info",
            op,
            {"id": cart_id, "sku_id": sku, "sku_num": quantity, "is_ordered": ordered},
        )

    append_input_file(tmp_path, "dim_sku_info", [{"id": "1", "sku_name": "kettle"}])
    ordered = [make_cart_event("c", "a"), make_cart_event("d", "a", ordered="1")]
    removed = [make_cart_event("c", "b"), make_cart_event("d", "b")]
    pending = [
        make_cart_event("d", "c"),
        make_cart_event("c", "c", quantity="5"),
        make_cart_event("c", "d", quantity="N/A"),
        make_cart_event("c", "e", sku="2"),
    ]
    assert collect_sorted_rows(
        catalog.cart_abandonment_by_sku(
            spark, _write_changelog(tmp_path, *ordered, *removed, *pending)
        )
    ) == [("1", "kettle", 4, 1, 1, 2, 5, 0.75), ("2", None, 1, 0, 0, 1, 2, 1.0)]


def test_refund_rates_count_only_completed_refunds(spark, tmp_path):
    def make_refund_event(refund_id, status, sku="1"):
        image = {
            "id": refund_id,
            "sku_id": sku,
            "refund_status": status,
            "refund_num": "1",
            "refund_amount": "10",
        }
        return "order_refund_info", "c", image

    append_input_file(tmp_path, "dim_sku_info", [{"id": "1", "tm_id": "7"}])
    append_input_file(tmp_path, "dim_spu_info", [])
    append_input_file(
        tmp_path, "dim_base", [{"kind": "trademark", "id": "7", "name": "Mark"}]
    )
    sale = (
        "order_detail",
        "c",
        {"id": "a", "sku_id": "1", "sku_num": "4", "split_total_amount": "39.995"},
    )
    refunds = [
        make_refund_event("x", "0701"),
        make_refund_event("x", "0705"),
        make_refund_event("y", "0701"),
        make_refund_event("z", "0705", sku="unsold"),
    ]
    assert collect_sorted_rows(
        catalog.category_refund_rates(
            spark, _write_changelog(tmp_path, sale, sale, *refunds)
        )
    ) == [
        (None, None, None, None, 0, 0, 1, 10, None),
        (None, None, "7", "Mark", 4, 40, 1, 10, 0.25),
    ]


def test_order_line_is_attributed_to_latest_activity_and_coupon(spark, tmp_path):
    def make_line_event(line_id, order_id="1"):
        amounts = {
            "sku_num": "2",
            "order_price": "25",
            "split_activity_amount": "5",
            "split_coupon_amount": "1",
        }
        return "order_detail", "c", {"id": line_id, "order_id": order_id, **amounts}

    def make_discount_event(kind, line_id, promotion_id):
        return (
            f"order_detail_{kind}",
            "c",
            {
                "id": line_id + promotion_id,
                "order_detail_id": line_id,
                f"{kind}_id": promotion_id,
            },
        )

    order_events = [
        ("order_info", "c", {"id": "1"}),
        make_line_event("a"),
        make_line_event("b"),
        make_line_event("orphan", order_id="2"),
    ]
    activities = [
        make_discount_event("activity", "a", "old"),
        *(
            make_discount_event("activity", line_id, "new")
            for line_id in ("a", "b", "orphan")
        ),
    ]
    activity_info = "activity_info", "c", {"id": "new", "activity_name": "spring"}
    data_dir = _write_changelog(
        tmp_path,
        *order_events,
        *activities,
        make_discount_event("coupon", "a", "new"),
        activity_info,
    )
    assert collect_sorted_rows(catalog.promotion_discount_report(spark, data_dir)) == [
        ("activity", "new", "spring", 2, 1, 100, 10, 0.1),
        ("coupon", "new", None, 1, 1, 50, 1, 0.02),
    ]


def test_coupon_counts_as_redeemed_when_used_time_is_parseable(spark, tmp_path):
    def make_claim_event(claim_id, user_id, used_time=None):
        image = {
            "id": claim_id,
            "coupon_id": "9",
            "user_id": user_id,
            "get_time": "1000",
            "used_time": used_time,
        }
        return "coupon_use", "u", image

    claims = [
        make_claim_event("a", "1"),
        make_claim_event("a", "1", "1500"),
        make_claim_event("b", "1", "4500"),
        make_claim_event("c", "2", ""),
        make_claim_event("d", None),
    ]
    assert collect_sorted_rows(
        catalog.coupon_redemption_report(spark, _write_changelog(tmp_path, *claims))
    ) == [("9", None, 4, 2, 2, 2000.0, 0.5)]


def test_reconciliation_reports_first_failed_check_per_order(spark, tmp_path):
    def generate_order_events(order_id, total, line_amounts, payment_amounts):
        yield from (
            [("order_info", "c", {"id": order_id, "total_amount": total})]
            if total is not None
            else []
        )
        for n, amount in enumerate(line_amounts):
            yield "order_detail", "c", {
                "id": f"{order_id}{n}",
                "order_id": order_id,
                "split_total_amount": amount,
            }
        for n, amount in enumerate(payment_amounts):
            image = {
                "id": f"{order_id}{n}",
                "order_id": order_id,
                "payment_status": "1602",
                "total_amount": amount,
            }
            yield "payment_info", "u", image

    orders = {
        "right": ("3", ["1.10", "1.90"], ["3.00"]),
        "unpaid": ("3", ["3"], []),
        "a": (None, ["3"], []),
        "b": ("N/A", [], []),
        "c": ("3", [], ["1"]),
        "d": ("3", ["2.99"], ["3", "3"]),
        "e": ("3", ["3"], ["1", "2"]),
        "f": ("3", ["3"], ["3.01"]),
    }
    data_dir = _write_changelog(
        tmp_path,
        *(
            event
            for order_id, amounts in orders.items()
            for event in generate_order_events(order_id, *amounts)
        ),
    )
    assert collect_sorted_rows(
        catalog.order_amount_reconciliation(spark, data_dir)
    ) == [
        ("a", "no_order", None, 1, 3, 0, 0),
        ("b", "no_total", None, 0, 0, 0, 0),
        ("c", "no_lines", 3, 0, 0, 1, 1),
        ("d", "lines_differ", 3, 1, Decimal("2.99"), 2, 6),
        ("e", "paid_twice", 3, 1, 3, 2, 3),
        ("f", "payment_differs", 3, 1, 3, 1, Decimal("3.01")),
    ]


def test_payer_is_counted_once_per_day_and_new_only_on_first_day(spark, tmp_path):
    def make_payment_event(seq, user_id, offset_ms):
        after_image = {"user_id": user_id, "payment_status": "1602"}
        return make_cdc_event(
            seq,
            "payment_info",
            "u",
            after_image,
            {"payment_status": "1601"},
            at=offset_ms,
        )

    payments = [
        make_payment_event(1, "1", DAY),
        make_payment_event(2, "1", DAY - 1),
        make_payment_event(3, "1", 9999),
        make_payment_event(4, "", 0),
    ]
    windows_df = catalog.payment_user_window(
        spark,
        append_input_file(
            tmp_path, "db_changes", [*payments, make_payment_event(5, "2", DAY)]
        ),
    )
    assert collect_sorted_rows(
        windows_df.select("stt", "payer_ct", "new_payer_ct")
    ) == [("2025-03-01 00:00:00", 1, 1), ("2025-03-02 00:00:00", 2, 1)]


def test_page_transition_share_is_computed_per_day_and_source_page(spark, tmp_path):
    transitions = [
        ("a", "", "home", 0),
        ("a", None, "home", 1),
        ("b", None, "home", DAY - 1),
        ("b", "", "cart", 2),
    ]
    transitions += [("b", "home", "cart", DAY), ("b", "home", None, DAY)]
    views = [
        view(n, mid, offset_ms, {"last_page_id": from_page, "page_id": to_page})
        for n, (mid, from_page, to_page, offset_ms) in enumerate(transitions)
    ]
    assert collect_sorted_rows(
        catalog.page_flow_daily(spark, append_input_file(tmp_path, "page_log", views))
    ) == [
        ("2025-03-01", None, "cart", 1, 1, 0.25),
        ("2025-03-01", None, "home", 3, 2, 0.75),
        ("2025-03-02", "home", "cart", 1, 1, 1.0),
    ]


def test_funnel_steps_require_strictly_increasing_timestamps(spark, tmp_path):
    sessions = {
        "complete": {
            "good_detail": DAY - 1,
            "cart": DAY,
            "order": DAY + 1,
            "payment": DAY + 2,
        },
        "tied": {"good_detail": 5, "cart": 5, "order": 6},
        "paid early": {"good_detail": 0, "cart": 1, "payment": 2, "order": 10},
        "bounce": {"home": 0},
        "": {"good_detail": 0},
    }
    steps = [
        (sid, page, offset_ms)
        for sid, pages in sessions.items()
        for page, offset_ms in pages.items()
    ] + [("bounce", "home", 0)]
    views = [
        view(n, at=offset_ms, page={"page_id": page}, sid=sid, ch="web")
        for n, (sid, page, offset_ms) in enumerate(steps)
    ]
    assert collect_sorted_rows(
        catalog.session_funnel_daily(
            spark, append_input_file(tmp_path, "page_log", views)
        )
    ) == [("2025-03-01", "web", 4, 1, 14, 3, 2, 2, 1)]


def test_click_is_attributed_within_30_minutes_after_impression(spark, tmp_path):
    records = []
    for sid, delay_ms in enumerate((0, 1, 30 * MINUTE, 30 * MINUTE + 1)):
        common = {"mid": "m", "sid": str(sid)}
        click = {
            "page_id": "good_detail",
            "item": "7",
            "from_pos_id": 1,
            "from_pos_seq": 1,
        }
        impressions = [
            {"item": "7", "pos_id": 1, "pos_seq": position} for position in (1, 2)
        ]
        records += [{"common": common, "ts": T0, "displays": impressions}] * 2
        records.append({"common": common, "ts": T0 + delay_ms, "page": click})
    data_dir = append_input_file(
        tmp_path,
        "app_log",
        [log_line(seq, record) for seq, record in enumerate(records)],
    )
    assert collect_sorted_rows(catalog.display_click_through(spark, data_dir)) == [
        (1, 1, 4, 2, 0.5),
        (1, 2, 4, 0, 0.0),
    ]


def test_late_row_counts_as_dropped_when_watermark_reaches_window_end(spark, tmp_path):
    views = [
        view(seq, at=offset_ms)
        for seq, offset_ms in enumerate(
            (11 * SECOND, 10 * SECOND, 9999, 8 * SECOND, 7999)
        )
    ]
    assert collect_sorted_rows(
        catalog.late_row_audit(spark, append_input_file(tmp_path, "page_log", views))
    ) == [
        (0, "2025-03-01", 5, 4, 3),
        (1000, "2025-03-01", 5, 3, 3),
        (3000, "2025-03-01", 5, 1, 0),
    ]


def test_audit_distinguishes_duplicate_orphan_mismatched_and_out_of_order_events(
    spark, tmp_path
):
    def make_image(row_id, value):
        return {"id": row_id, "value": value}

    events = [
        make_cdc_event(1, "t", "u", make_image("a", "2"), make_image("a", "1"), at=2),
        make_cdc_event(2, "t", "c", make_image("a", "1") | {"unset": None}, at=1),
        make_cdc_event(3, "t", "c", make_image("a", "1"), at=1),
        make_cdc_event(4, "t", "d", before=make_image("a", "lost update"), at=3),
        make_cdc_event(5, "t", "u", make_image("a", "4"), make_image("a", "3"), at=4),
        make_cdc_event(6, "t", "d", before=make_image("never inserted", "1")),
        make_cdc_event(7, "t", "c", make_image("elsewhere", "1"), db="shop_test"),
    ]
    assert collect_sorted_rows(
        catalog.changelog_integrity_audit(
            spark, append_input_file(tmp_path, "db_changes", events)
        )
    ) == [("t", 6, 1, 2, 1, 1)]


def test_day_boundaries_follow_shop_time_zone_across_dst(spark, tmp_path):
    # New York is five hours behind UTC until 9 March 2025, and four from then on.
    offsets_ms = [5 * HOUR - 1, 5 * HOUR, 10 * DAY + 4 * HOUR - 1, 10 * DAY + 4 * HOUR]
    data_dir = append_input_file(
        tmp_path,
        "page_log",
        [
            view(n, at=offset_ms, page={"page_id": "home"})
            for n, offset_ms in enumerate(offsets_ms)
        ],
    )
    page_flow_df = catalog.page_flow_daily(spark, data_dir, zone="America/New_York")
    traffic_df = catalog.load_daily_traffic(
        spark, data_dir, f"{tmp_path}/daily", 1, zone="America/New_York"
    )
    for report_df in (page_flow_df, traffic_df):
        assert [row[0] for row in collect_sorted_rows(report_df)] == [
            "2025-02-28",
            "2025-03-01",
            "2025-03-10",
            "2025-03-11",
        ]


def test_audits_and_profiles_count_days_in_shop_time_zone(spark, tmp_path):
    around_midnight = list(enumerate((16 * HOUR - 1, 16 * HOUR)))
    append_input_file(
        tmp_path,
        "db_changes",
        [
            make_cdc_event(n, "user_info", "c", {"id": "7"}, at=offset_ms)
            for n, offset_ms in around_midnight
        ],
    )
    data_dir = append_input_file(
        tmp_path,
        "page_log",
        [view(n, at=offset_ms, uid="7") for n, offset_ms in around_midnight],
    )
    assert collect_sorted_rows(
        catalog.partition_gap_report(spark, data_dir, zone="+08:00")
    ) == [("user_info", 20250301, 1, False), ("user_info", 20250302, 1, False)]
    audit_df = catalog.late_row_audit(spark, data_dir, zone="+08:00")
    assert {row.cur_date for row in audit_df.collect()} == {"2025-03-01", "2025-03-02"}
    for profile_query in (catalog.user_wide_profile, catalog.user_behaviour_segments):
        assert profile_query(spark, data_dir, zone="+08:00").first().active_days == 2


def test_refresh_corrects_is_new_flags_and_labels_windows_in_shop_time_zone(
    spark, tmp_path
):
    new_visitor_records = [
        {"common": {"mid": "m", "is_new": "1"}, "ts": T0 + 16 * HOUR + offset_ms}
        for offset_ms in (-1, 0)
    ]
    data_dir = append_input_file(
        tmp_path, "app_log", list(map(log_line, (1, 2), new_visitor_records))
    )
    job = "traffic_page_view_window"
    for run_number, zone in enumerate(("UTC", "+08:00")):
        catalog.refresh_warehouse(
            spark, data_dir, f"{tmp_path}/tables", job, run_number, zone
        )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/tables/dws/{job}").select(
            "stt", "is_new", "uv_ct"
        )
    ) == [("2025-03-01 23:59:50", "1", 1), ("2025-03-02 00:00:00", "0", 1)]


def test_record_with_leading_or_trailing_text_is_quarantined_and_archived_as_error(
    spark, tmp_path
):
    # Synthetic, deliberately corrupted lines.
    valid_row = log_line(0, {"common": {"mid": "m"}, "ts": T0})
    lines = [
        valid_row,
        log_line(1, valid_row["line"] + ',"x":1'),
        log_line(2, '1,"record":' + valid_row["line"]),
    ]
    data_dir = append_input_file(tmp_path, "app_log", lines)
    quarantined_df = catalog.log_quarantine(spark, data_dir).select("seq", "reason")
    assert collect_sorted_rows(quarantined_df) == [(1, "malformed"), (2, "malformed")]
    archived = [
        row[:2] for row in collect_sorted_rows(catalog.log_day_archive(spark, data_dir))
    ]
    assert archived == [("day=20250301", 1), ("error_bucket", 2)]

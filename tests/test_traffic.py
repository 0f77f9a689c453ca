from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.rows import DAY, T0, append_input_file, ms_to_datetime, read_rows, view
from tillhouse.plans.traffic.backfill import load_daily_traffic
from tillhouse.plans.traffic.estimates import (
    approx_dwell_quantiles,
    approx_hot_keys,
    approx_unique_visitors,
    store_visitor_sketches,
    estimate_visitors_between,
)
from tillhouse.plans.traffic.journeys import sku_browse_rank


@pytest.fixture(params=["shop", "awkward_shop"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def views(data_dir):
    """Return flattened page log rows in which missing fields default to None."""
    rows = read_rows(data_dir, "page_log")
    return [
        defaultdict(lambda: None, row | (row["common"] or {}) | (row["page"] or {}))
        for row in rows
    ]


def test_visitor_estimates_are_within_five_percent(spark, data_dir, views):
    groups = defaultdict(list)
    for row in views:
        groups[row["ts"] // DAY, row["ch"]].append(row)
    estimates = approx_unique_visitors(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        epoch_day = (date.fromisoformat(row.cur_date) - date(1970, 1, 1)).days
        assert row.pv_ct == len(groups[epoch_day, row.ch])
        for window_days, suffix in ((1, ""), (7, "_7d")):
            events = [
                event
                for lag in range(window_days)
                for event in groups.get((epoch_day - lag, row.ch), [])
            ]
            exact_ids = {
                "devices": {event["mid"] for event in events},
                "users": {event["uid"] for event in events} - {None, ""},
            }
            for metric, distinct_ids in exact_ids.items():
                assert abs(row[metric + suffix] - len(distinct_ids)) <= max(
                    2, 0.05 * len(distinct_ids)
                )


def test_estimates_visitors_for_date_range_from_stored_sketches(spark, tmp_path):
    append_input_file(
        tmp_path,
        "page_log",
        [view(day, f"mid_{day % 3}", at=day * DAY, uid=str(day)) for day in range(9)],
    )
    sketches_df = store_visitor_sketches(spark, str(tmp_path), f"{tmp_path}/sketches")
    assert collect_sorted_rows(
        estimate_visitors_between(sketches_df, date(2025, 3, 2), date(2025, 3, 6))
    ) == [(None, 5, 3, 5)]


def test_dwell_quantiles_are_within_rank_error_tolerance(spark, data_dir, views):
    groups = defaultdict(list)
    for row in views:
        if row["during_time"] is not None and row["during_time"] >= 0:
            groups[row["page_id"], row["vc"]].append(row["during_time"])
    estimates = approx_dwell_quantiles(spark, data_dir).collect()
    assert {(row.page_id, row.vc): row.view_count for row in estimates} == {
        key: len(durations) for key, durations in groups.items()
    }
    for row in estimates:
        durations, n = sorted(groups[row.page_id, row.vc]), row.view_count
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in [
                duration
                for rank, duration in enumerate(durations, 1)
                if abs(rank - quantile * n) <= 0.005 * n + 1
            ]


def test_detects_all_hot_keys_with_counts_within_tolerance(spark, data_dir, views):
    hot_keys = approx_hot_keys(spark, data_dir).collect()
    for key_kind in ("mid", "uid", "sku_id", "keyword"):
        counts = Counter(
            filter(
                None,
                (
                    row["item"] if row["item_type"] == key_kind else row[key_kind]
                    for row in views
                ),
            )
        )
        reported = {row.key_value: row for row in hot_keys if row.key_kind == key_kind}
        assert {
            key for key, count in counts.items() if count >= 0.005 * counts.total()
        } <= set(reported)
        for key, row in reported.items():
            assert (
                row.kind_total == counts.total()
                and counts[key] >= 0.003 * counts.total()
            )
            assert abs(row.est_count - counts[key]) <= 0.002 * counts.total()


def test_browse_rank_matches_twenty_pagerank_iterations(spark, data_dir, views):
    detail_views = [
        row
        for row in views
        if row["page_id"] == "good_detail" and row["item"] is not None and row["sid"]
    ]
    detail_views.sort(key=lambda row: (row["sid"], row["ts"], row["seq"]))
    skus = sorted({row["item"] for row in detail_views})
    transition_counts = np.zeros((len(skus), len(skus)))
    for prev_view, next_view in pairwise(detail_views):
        if (
            prev_view["sid"] == next_view["sid"]
            and prev_view["item"] != next_view["item"]
        ):
            transition_counts[
                skus.index(prev_view["item"]), skus.index(next_view["item"])
            ] += 1
    weights = np.where(
        transition_counts.sum(axis=1, keepdims=True) == 0, 1, transition_counts
    )
    scores = np.full(len(skus), 1 / len(skus))
    for _ in range(20):
        scores = 0.15 / len(skus) + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    actual_skus, actual_scores, inbound_counts = zip(
        *collect_sorted_rows(sku_browse_rank(spark, data_dir))
    )
    assert (list(actual_skus), list(inbound_counts)) == (
        skus,
        list(transition_counts.sum(axis=0)),
    )
    assert actual_scores == pytest.approx(scores, abs=1e-11)


def test_daily_load_is_idempotent_and_writes_only_affected_partitions(spark, tmp_path):
    def run_load(batch_id, **time_range):
        return collect_sorted_rows(
            load_daily_traffic(
                spark, str(tmp_path), f"{tmp_path}/daily", batch_id, **time_range
            ).drop("ch", "dur_sum")
        )

    append_input_file(
        tmp_path,
        "page_log",
        [
            view(1, at=0),
            view(2, at=DAY),
            view(3, at=2 * DAY),
            view(9, at=1),
            view(10, at=2 * DAY),
        ],
    )
    cutoff = ms_to_datetime(T0 + 9)
    assert run_load(1, until=cutoff) == [
        (f"2025-03-0{day}", 1, 1, 1) for day in (1, 2, 3)
    ]
    assert (
        run_load(2, since=cutoff)
        == run_load(2, since=cutoff)
        == [("2025-03-01", 2, 1, 2), ("2025-03-02", 1, 1, 1), ("2025-03-03", 2, 1, 2)]
    )
    assert [
        path.name for path in (tmp_path / "daily/cur_date=2025-03-02").iterdir()
    ] == ["batch=1"]

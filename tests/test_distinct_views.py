"""Tests for page view deduplication: output rows, shuffle volume and on-disk sort order."""

from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.rows import append_input_file, make_stream_run, view
from tests.tasks import get_task_metrics
from tillhouse.operators.sequences import MIN_BLOCK_ROWS
from tillhouse.plans.definitions import read_sql_definition
from tillhouse.plans.traffic.visits import stream_distinct_views
from tillhouse.sinks import pruning


@pytest.fixture
def many_files(configure, monkeypatch):
    """Force small batches through the multi-file write path used for large batches."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr(pruning, "_ONE_FILE_BYTES", -1)


def _replay(spark, data_dir, views):
    job = stream_distinct_views(
        spark,
        make_stream_run(append_input_file(data_dir, "page_log", views), "page_log"),
    )
    return job.finish(), get_task_metrics(spark, str(job.query.runId))


def test_views_are_shuffled_once_into_sorted_files_without_overlap(
    spark, many_files, tmp_path
):
    views = [view(seq, at=seq * 7 % 2000) for seq in range(2100)]
    output_df, task_metrics = _replay(spark, tmp_path, views)
    assert output_df.count() == 2000
    assert sum(
        metrics.shuffleWriteMetrics().recordsWritten() for metrics in task_metrics
    ) < 1.1 * len(views)

    timestamps_per_file = sorted(
        pq.read_table(path)["ts"].to_pylist()
        for path in (tmp_path / "output/batch=0").glob("part-*")
    )
    assert len(timestamps_per_file) > 1
    assert all(
        earlier < later
        for earlier, later in pairwise(
            ts for timestamps in timestamps_per_file for ts in timestamps
        )
    )


@pytest.mark.parametrize("are_copies", [True, False])
def test_hot_timestamp_does_not_skew_shuffle(
    spark, configure, many_files, tmp_path, are_copies
):
    configure({MIN_BLOCK_ROWS: 100})
    skewed_views = [
        view(seq, mid="m" if are_copies else str(seq)) for seq in range(1000)
    ]
    output_df, task_metrics = _replay(
        spark, tmp_path, skewed_views + [view(seq, at=seq) for seq in range(1000, 2000)]
    )
    assert output_df.count() == (1001 if are_copies else 2000)
    assert (
        max(metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics)
        < len(skewed_views) / 2
    )


def test_deduplication_matches_sql_for_nulls_empty_strings_and_empty_batches(
    spark, many_files, tmp_path
):
    edge_case_views = [
        view(0),
        view(1, page={}),
        view(2) | {"common": None},
        view(3, uid=""),
        view(4, None),
    ]
    edge_case_views.append(view(5) | {"ts": None})
    for views in (
        [],
        edge_case_views + edge_case_views,
        [],
        edge_case_views + [view(6, uid="7")] * 2,
    ):
        output_df, _ = _replay(spark, tmp_path, views)
        assert_same_rows(
            output_df, run_sql(read_sql_definition("page_log_dedup_stream"), tmp_path)
        )
    assert output_df.count() == 5

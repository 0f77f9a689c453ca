"""Test that jobs avoid redundant scans and recomputation."""

import pytest

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.rows import (
    make_cdc_event,
    append_input_file,
    create_df,
    rule,
    make_stream_run,
    view,
)
from tests.tasks import job_group, count_scanned_rows, get_task_metrics
from tillhouse.plans.texts.searches import stream_keywords
from tillhouse.plans.trade.corrections import stream_line_corrections
from tillhouse.session import materialize_partitioned
from tillhouse.sources.tables import read_table


@pytest.mark.parametrize(
    "values", [[], [("a", 1), (None, 2), ("007", None), ("a", 1), (None, None)]]
)
def test_materialize_partitioned_preserves_nulls_and_duplicates_without_sorting(
    spark, values
):
    input_df = create_df(spark, "kind string, n int", values)
    with job_group(spark) as group_id:
        materialized_df = materialize_partitioned(input_df, "kind", "kinds")
    assert_same_rows(materialized_df, input_df)
    assert not any(
        task.peakExecutionMemory() for task in get_task_metrics(spark, group_id)
    )


def test_each_correction_step_scans_only_its_own_input(spark, tmp_path):
    tables = (
        "order_info",
        "order_detail_activity",
        "order_detail_coupon",
        "order_detail",
    )
    images = [
        dict.fromkeys(("id", "order_id", "order_detail_id"), str(row_id))
        for row_id in range(100)
    ]
    events = [
        make_cdc_event(seq, tables[seq % 4], "c", images[seq // 4])
        for seq in range(400)
    ]
    job = stream_line_corrections(
        spark,
        make_stream_run(
            append_input_file(tmp_path, "db_changes", events), "db_changes"
        ),
    )
    assert job.finish().count() == len(images)
    assert count_scanned_rows(spark, str(job.query.runId)) < 12 * len(events)


def test_corrections_continue_after_batch_with_no_valid_events(spark, tmp_path):
    def process_batch(*events):
        run = make_stream_run(
            append_input_file(tmp_path, "db_changes", list(events)), "db_changes"
        )
        return collect_sorted_rows(
            stream_line_corrections(spark, run)
            .finish()
            .select("cause_seq", "id", "user_id")
        )

    order_line = {"id": "1", "order_id": "7"}
    assert (
        process_batch(
            make_cdc_event(0, "order_detail", "c", {"id": None}),
            make_cdc_event(1, "order_info", "c"),
        )
        == []
    )
    assert (
        process_batch(
            make_cdc_event(2, "order_detail", "c", order_line),
            make_cdc_event(3, "order_detail", "c", order_line),
        )
        == []
    )
    assert process_batch(make_cdc_event(4, "order_info", "c", {"id": "7"})) == [
        (4, "1", None)
    ]


def test_keyword_job_with_lexicon_scans_page_views_once(spark, tmp_path):
    search_page = {"last_page_id": "search", "item_type": "keyword"}
    pages = [search_page | {"item": term} for term in ("tea", "tea", "", None)] + [
        None
    ] * 500
    append_input_file(
        tmp_path, "word_lists", [{"word": "手机", "list_name": "lexicon"}]
    )
    data_dir = append_input_file(
        tmp_path, "page_log", [view(seq, page=page) for seq, page in enumerate(pages)]
    )
    job = stream_keywords(
        spark,
        make_stream_run(data_dir, "page_log"),
        lexicon="lexicon",
        data_dir=data_dir,
    )
    assert collect_sorted_rows(job.finish().select("keyword", "keyword_count")) == [
        ("tea", 2)
    ]
    assert count_scanned_rows(spark, str(job.query.runId)) < 1.5 * len(pages)

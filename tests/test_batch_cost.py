"""A short batch reads about as many rows after a long history as after a short one."""

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.rows import append_input_file, make_stream_run
from tillhouse import catalog
from tillhouse.sinks.tables import KeyedTable


def count_rows_read(spark, job_group: str) -> int:
    """The records that the scans of a group of Spark jobs have returned."""
    context = spark.sparkContext
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


@pytest.mark.parametrize(
    ("topic", "job"),
    [
        ("db_changes", catalog.stream_order_lines),
        ("db_changes", catalog.stream_cancellations),
        ("order_feed", catalog.stream_bookings),
        ("page_log", catalog.stream_page_views),
        ("page_log", catalog.stream_distinct_views),
        ("page_log", catalog.stream_first_visits),
    ],
)
def test_ten_times_the_history_costs_less_than_twice_the_rows(
    with_other_cases, sample_data, tmp_path, topic, job
):
    def check(spark, topic, job):
        messages = pq.read_table(sample_data / f"sf0.1/{topic}.parquet").sort_by("seq")

        def cost(history_size):
            for part in (messages[-history_size:-100], messages[-100:]):
                started = job(
                    spark,
                    make_stream_run(
                        append_input_file(
                            tmp_path / f"{job.__name__}-{history_size}", topic, part
                        ),
                        topic,
                    ),
                )
                started.wait()
            return count_rows_read(spark, str(started.query.runId))

        assert 0 < cost(len(messages)) < 2 * cost(len(messages) // 10)

    with_other_cases(check)


@pytest.mark.parametrize("key", ["id", "lpad(id, 7, '0')"])
def test_many_recent_keys_and_a_stray_old_one_read_little(spark, tmp_path, key):
    table = KeyedTable(spark, str(tmp_path), ["key"], lookup_by=["key"])
    rows = spark.range(200_000).selectExpr("id", f"IF(id = 77, NULL, {key}) AS key")
    table.upsert(rows.repartition(8), 0, at_most=spark.range(10**9))
    probe = spark.createDataFrame(
        rows.filter("id IN (5, 77) OR id >= 197000").toArrow()
    )
    spark.sparkContext.setJobGroup(str(tmp_path), "lookup")
    try:
        found = table.lookup(probe, before=1).toArrow()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(probe, found)
    assert count_rows_read(spark, str(tmp_path)) < 5000

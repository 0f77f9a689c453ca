"""Test that streaming jobs produce the same rows regardless of micro-batch boundaries and failure points."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows, run_sql
from tests.rows import append_input_file, make_stream_run
from tillhouse import catalog
from tillhouse.plans.definitions import read_sql_definition, has_sql_definition
from tillhouse.sinks.files import Location
from tillhouse.streaming.run import StreamRun

STREAMING_QUERIES = {
    "db_changes": [
        catalog.dim_sync_job,
        catalog.dim_hashed_key_job,
        catalog.dim_live_lifecycle_job,
        catalog.fact_route_job,
        catalog.order_detail_fact,
        catalog.order_cancel_fact,
        catalog.payment_success_fact,
        catalog.order_refund_fact,
        catalog.order_join_correction_stream,
        catalog.comment_fact,
        catalog.cart_add_fact,
        catalog.cart_user_window,
        catalog.payment_interval_join,
        catalog.payment_user_window,
        catalog.user_base_label_job,
    ],
    "app_log": [
        catalog.log_split_job,
        catalog.log_day_archive,
        catalog.device_search_records,
        catalog.device_search_label_job,
    ],
    "page_log": [
        catalog.traffic_page_view_window,
        catalog.home_detail_visitor_window,
        catalog.user_login_window,
        catalog.search_keyword_window,
        catalog.first_visit_of_day_stream,
        catalog.page_log_dedup_stream,
        catalog.sku_point_lookup,
        catalog.user_profile_current,
        catalog.user_running_profile,
    ],
    "order_feed": [
        catalog.province_order_window,
        catalog.sku_order_window,
        catalog.sku_clock_window,
        catalog.order_retraction_rows,
        catalog.order_retraction_expiring,
        catalog.order_hold_latest,
    ],
}

CASES = [
    (topic, query) for topic, queries in STREAMING_QUERIES.items() for query in queries
]

ORDER_DEPENDENT_QUERIES = {
    catalog.order_join_correction_stream,
    catalog.device_search_records,
    catalog.device_search_label_job,
    catalog.user_running_profile,
    catalog.sku_clock_window,
    catalog.order_retraction_rows,
    catalog.order_retraction_expiring,
    catalog.order_hold_latest,
}

# These queries write only through Spark's built-in file sink, so there is no custom write to inject a failure after.
FILE_SINK_QUERIES = {
    catalog.cart_add_fact,
    catalog.payment_interval_join,
    catalog.user_base_label_job,
}


@pytest.fixture(scope="module")
def rig():
    """Pin each session's replay paths and inject a failure after every write under the ``failing`` directories."""
    harness = SimpleNamespace(folders={}, failing=set())
    original_replay = StreamRun.replay
    original_rename = Location.rename

    def replay_with_fixed_paths(spark, data_dir, topic):
        return (
            make_stream_run(harness.folders[spark], topic)
            if spark in harness.folders
            else original_replay(spark, data_dir, topic)
        )

    def rename_then_fail(source, target):
        original_rename(source, target)
        if not harness.failing.isdisjoint(Path(target.path).parents):
            raise RuntimeError("failure made up for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamRun, "replay", replay_with_fixed_paths)
        patch.setattr(Location, "rename", rename_then_fail)
        yield harness


@pytest.mark.parametrize(("topic", "query"), CASES)
def test_incremental_runs_recover_from_failure_after_every_write(
    with_other_cases, rig, awkward_shop, tmp_path, topic, query
):
    def check(spark, topic, query):
        name = query.__name__
        folder = tmp_path / query.__name__
        expected = (
            run_sql(read_sql_definition(name), awkward_shop)
            if has_sql_definition(name)
            else query(spark, awkward_shop)
        )
        messages = pq.read_table(f"{awkward_shop}/{topic}.parquet").sort_by("seq")
        chunk_size = messages.num_rows // 3
        rig.folders[spark] = folder

        append_input_file(folder, topic, messages[:chunk_size])
        query(spark, awkward_shop)

        append_input_file(folder, topic, messages[chunk_size : 2 * chunk_size])
        rig.failing.add(folder)
        failure_count = _restart_until_complete(lambda: query(spark, awkward_shop))
        rig.failing.remove(folder)
        assert failure_count > 0 or query in FILE_SINK_QUERIES

        append_input_file(folder, topic, messages[2 * chunk_size :])
        assert_same_rows(query(spark, awkward_shop), expected)

    with_other_cases(check)


def _restart_until_complete(run_job) -> int:
    """Restart a job after each injected write failure until it completes, and return the number of failures."""
    for failure_count in range(30):
        try:
            run_job()
            return failure_count
        except (StreamingQueryException, RuntimeError) as error:
            assert "failure made up for the test" in str(error)
    raise AssertionError("the job makes no progress between failures")

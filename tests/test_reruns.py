"""After a second run on changed input, a plain reader of a job's output finds the new rows and nothing else."""

import shutil

import pytest

from tests.comparing import assert_same_rows
from tests.rows import (
    DAY,
    make_cdc_event,
    append_input_file,
    log_line,
    rule,
    make_order_line_version,
    view,
)
from tillhouse import catalog

INPUT_CHANGES = {
    "app_log": [log_line(10**6, "broken")],
    "page_log": [view(10**6)],
    "order_feed": [
        make_order_line_version(10**6, "new line", order_id="1", split_total_amount="1")
    ],
    "db_changes": [
        make_cdc_event(10**6, "sku_info", "c", {"id": "new sku"}, at=40 * DAY)
    ],
    "route_config": [rule(10**6, "dim", "d", at=40 * DAY, source_table="sku_info")],
}


@pytest.mark.parametrize(
    ("job", "file_format"),
    [
        (catalog.export_province_totals, "json"),
        (catalog.route_by_rule_history, "json"),
        (catalog.rebuild_dimension_tables, "parquet"),
        (catalog.quarantine_lines, "parquet"),
        (catalog.merge_skus, "parquet"),
        (catalog.load_daily_traffic, "parquet"),
    ],
)
def test_a_rerun_leaves_what_a_first_run_would(
    with_other_cases, awkward_shop, tmp_path, job, file_format
):
    def check(spark, job, file_format):
        data_dir = shutil.copytree(awkward_shop, f"{tmp_path}/{job.__name__}")

        def stored_by(run_number, output):
            job(
                spark,
                data_dir,
                f"{data_dir}/{output}",
                *[run_number] * (job is catalog.load_daily_traffic),
            )
            return spark.read.load(f"{data_dir}/{output}", file_format).drop("batch")

        stored_by(1, "rerun")
        for name, rows in INPUT_CHANGES.items():
            append_input_file(data_dir, name, rows)
        assert_same_rows(stored_by(2, "rerun"), stored_by(2, "fresh"))

    with_other_cases(check)

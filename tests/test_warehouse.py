from dataclasses import replace
from unittest.mock import Mock

import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, run_sql, collect_sorted_rows
from tests.rows import T0, make_cdc_event, append_input_file, log_line
from tests.tasks import job_group, count_scanned_rows
from tillhouse.plans.definitions import read_sql_definition
from tillhouse.plans.logs.events import log_quarantine
from tillhouse.plans.warehouse import TABLES, refresh_warehouse
from tillhouse.sources import applog


def _inject_failure(*_):
    raise RuntimeError("failure made up for the test")


def _write_shop_dataset(data_dir, **inputs):
    for name in ("app_log", "db_changes", "route_config", "base_dic"):
        append_input_file(data_dir, name, inputs.get(name, []))
    return str(data_dir)


def _stored(spark, output_dir, table_name):
    return spark.read.parquet(
        f"{output_dir}/{TABLES[table_name].layer}/{table_name}/batch=0"
    )


def test_failed_refresh_resumes_and_matches_sql_definitions(
    spark, awkward_shop, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made up"):
        patch.setitem(
            TABLES,
            "order_cancel_fact",
            replace(TABLES["order_cancel_fact"], build=_inject_failure),
        )
        refresh_warehouse(spark, awkward_shop, str(tmp_path))
    for completed_table in TABLES.keys() - {"order_cancel_fact"}:
        monkeypatch.setitem(
            TABLES,
            completed_table,
            replace(TABLES[completed_table], build=_inject_failure),
        )

    report_df = refresh_warehouse(spark, awkward_shop, str(tmp_path))
    assert_same_rows(
        report_df, run_sql(read_sql_definition("warehouse_full_refresh"), awkward_shop)
    )
    for name, table in TABLES.items():
        if "log_page_table" not in table.inputs:
            stored_df = spark.read.parquet(f"{tmp_path}/{table.layer}/{name}/batch=0")
            assert_same_rows(
                stored_df, run_sql(read_sql_definition(name), awkward_shop)
            )


def test_selected_job_runs_with_only_its_dependencies(spark, awkward_shop, tmp_path):
    report_df = refresh_warehouse(
        spark, awkward_shop, str(tmp_path), job="user_login_window"
    )
    assert collect_sorted_rows(report_df.select("job", "layer")) == [
        ("log_page_table", "dwd"),
        ("user_login_window", "dws"),
    ]
    with pytest.raises(ValueError, match="unknown job"):
        refresh_warehouse(spark, awkward_shop, str(tmp_path), job="absent")


def test_input_schema_mismatch_fails_before_any_write(spark, tmp_path):
    append_input_file(tmp_path, "app_log", pa.table({"seq": ["1"], "line": ["{}"]}))
    expected_error = "seq should be bigint but is string; arrived_at should be timestamp but is missing"
    with pytest.raises(ValueError, match=expected_error):
        refresh_warehouse(
            spark, str(tmp_path), f"{tmp_path}/warehouse", job="log_quarantine"
        )
    assert not (tmp_path / "warehouse").exists()


def test_refresh_shares_changelog_scans_and_skips_completed_tables(spark, tmp_path):
    events = [
        make_cdc_event(seq, "favor_info", "c", {"id": str(seq)}) for seq in range(1000)
    ]
    data_dir = _write_shop_dataset(tmp_path, db_changes=events)

    def refresh_and_count_scans():
        with job_group(spark) as group:
            refresh_warehouse(spark, data_dir, f"{tmp_path}/warehouse")
        return count_scanned_rows(spark, group) // len(events)

    assert 0 < refresh_and_count_scans() <= 5
    assert refresh_and_count_scans() == 0


@pytest.mark.parametrize("job", ["order_refund_fact", "cart_user_window"])
def test_selected_job_handles_null_keys_and_duplicate_events(spark, tmp_path, job):
    refund = {"id": "1", "order_id": "7", "refund_type": "a", "refund_reason_type": "a"}
    images_by_table = {
        "order_info": [{"id": "7"}, {"id": None}, None],
        "order_refund_info": [
            refund,
            refund | {"id": None},
            refund | {"id": "2", "order_id": None},
        ],
        "cart_info": [
            {"user_id": "1", "sku_num": "many"},
            {"user_id": ""},
            {"user_id": None},
            None,
        ],
    }
    rows = [
        (table, image) for table in images_by_table for image in images_by_table[table]
    ]
    events = [
        make_cdc_event(seq, table, "u", image)
        for seq, (table, image) in enumerate(2 * rows)
    ]
    data_dir = _write_shop_dataset(
        tmp_path, db_changes=events, base_dic=[{"dic_code": "a"}]
    )
    refresh_warehouse(spark, data_dir, f"{tmp_path}/warehouse", job)
    expected = run_sql(read_sql_definition(job), data_dir)
    assert expected.num_rows == 1
    assert_same_rows(_stored(spark, f"{tmp_path}/warehouse", job), expected)


def test_log_is_parsed_once_for_page_views_and_quarantine(spark, tmp_path, monkeypatch):
    # Synthetic log lines, including deliberately malformed ones.
    valid_event = {"common": {"mid": "m"}, "ts": T0}
    payloads = [
        valid_event,
        valid_event | {"page": 5},
        valid_event | {"start": {}},
        valid_event | {"ts": 1},
        {"ts": T0},
        '{"page": {',
        "",
        None,
    ]
    data_dir = _write_shop_dataset(
        tmp_path,
        app_log=[log_line(seq, payload) for seq, payload in enumerate(payloads)] * 2,
    )
    parser_spy = Mock(wraps=applog.with_json_object)
    monkeypatch.setattr(applog, "with_json_object", parser_spy)

    refresh_warehouse(spark, data_dir, f"{tmp_path}/warehouse")
    assert parser_spy.call_count == 1
    views_df, quarantine_df = (
        _stored(spark, f"{tmp_path}/warehouse", name)
        for name in ("log_page_table", "log_quarantine")
    )
    assert collect_sorted_rows(views_df.select("seq")) == [(0,), (0,), (1,), (1,)]
    assert quarantine_df.count() == 10
    assert_same_rows(quarantine_df, log_quarantine(spark, data_dir))

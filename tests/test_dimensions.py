import pytest

from tests.comparing import assert_same_rows, get_executed_plan, collect_sorted_rows
from tests.rows import rule
from tillhouse.plans.dimensions.lookups import dim_scan_first_rows, filter_by_keys
from tillhouse.plans.dimensions.products import merge_skus
from tillhouse.sources.tables import read_table


def _make_dim_rule(seq, op, table_name, offset_ms=0):
    fields = {
        "source_table": table_name,
        "sink_table": f"dim_{table_name}",
        "sink_columns": "a,b",
        "sink_row_key": "id",
    }
    return rule(seq, "dim", op, offset_ms, **fields)


def test_merge_skus_is_idempotent(spark, awkward_shop, tmp_path):
    first_result = merge_skus(spark, awkward_shop, str(tmp_path)).toArrow()
    assert_same_rows(merge_skus(spark, awkward_shop, str(tmp_path)), first_result)


def test_key_filters_are_pushed_down_to_scan(spark, awkward_shop):
    skus_df = read_table(spark, awkward_shop, "dim_sku_info").select("id")
    assert collect_sorted_rows(filter_by_keys(skus_df, ["10", "2", "absent"])) == [
        ("10",),
        ("2",),
    ]
    assert collect_sorted_rows(filter_by_keys(skus_df, [])) == []
    assert "EqualTo(id,12)" in get_executed_plan(filter_by_keys(skus_df, "12"))


def test_scans_any_table_in_lexicographic_key_order(spark, awkward_shop):
    first_rows_df = dim_scan_first_rows(
        spark, awkward_shop, "documents", limit=3, key="doc_id"
    )
    assert collect_sorted_rows(first_rows_df.select("scan_position", "row_key")) == [
        (1, "0"),
        (2, "1"),
        (3, "10"),
    ]
    with pytest.raises(FileNotFoundError, match="no table 'absent'"):
        dim_scan_first_rows(spark, awkward_shop, "absent")

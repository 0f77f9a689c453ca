"""Test that each query matches its SQL definition, if it has one, and that all queries handle empty tables."""

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.rows import append_input_file
from tillhouse.catalog import QUERIES
from tillhouse.operators.sequences import MIN_BLOCK_ROWS
from tillhouse.operators.words import MAX_BROADCAST_CHARACTERS
from tillhouse.plans.definitions import read_sql_definition, has_sql_definition
from tillhouse.sources.schemas import SCHEMAS

parametrize_queries = pytest.mark.parametrize(
    "query", [query for query in QUERIES if has_sql_definition(query.__name__)]
)

# Force large-scale code paths on small inputs: disable broadcasts and cross joins, and split hot keys into blocks.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.crossJoin.enabled": "false",
    MIN_BLOCK_ROWS: "1",
    MAX_BROADCAST_CHARACTERS: "0",
}


@parametrize_queries
def test_query_matches_sql_on_sample_data(with_other_cases, shop, query):
    def check(spark, query):
        original_conf = spark.conf.getAll
        assert_same_rows(
            query(spark, shop), run_sql(read_sql_definition(query.__name__), shop)
        )
        assert spark.conf.getAll == original_conf

    with_other_cases(check)


@parametrize_queries
def test_query_matches_sql_on_edge_cases_with_large_scale_conf(
    with_other_cases, awkward_shop, query
):
    def check(spark, query):
        for key, value in LARGE_SCALE_CONF.items():
            spark.conf.set(key, value)
        expected = run_sql(read_sql_definition(query.__name__), awkward_shop)
        assert expected.num_rows > 0
        assert_same_rows(query(spark, awkward_shop), expected)

    with_other_cases(check)


@pytest.fixture(scope="module")
def empty_shop(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        append_input_file(data_dir, table_name, [])
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_query_handles_empty_tables(with_other_cases, empty_shop, query):
    def check(spark, query):
        result_df = query(spark, empty_shop)
        assert (
            result_df.filter("row_count > 0")
            if query.__name__ == "warehouse_full_refresh"
            else result_df
        ).collect() == []

    with_other_cases(check)

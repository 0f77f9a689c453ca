"""Helpers for comparing Spark results with the results of a DuckDB SQL query."""

from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/**/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}', hive_partitioning = false)"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 12)
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_value(field_value)) for name, field_value in value.items()
        )
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return a Counter of the rows as normalized tuples."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(
        map(_normalize_value, zip(*[column.to_pylist() for column in table.columns]))
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    assert actual.columns == expected.schema.names
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert (
        not extra and not missing
    ), f"{extra.total()} unexpected, such as {list(extra)[:2]}; {missing.total()} missing, such as {list(missing)[:2]}"


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first. Arrays are also converted to tuples."""
    return sorted(
        to_multiset(df).elements(),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]

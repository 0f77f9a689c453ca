"""Batch readers for warehouse inputs in a data directory and for database tables."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.schemas import SCHEMAS, get_field_types


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory, ``<data_dir>/<name>.parquet``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data currently at ``path`` with the declared schema of the input ``name``."""
    return (
        spark.read.schema(SCHEMAS[name])
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_with_schema(spark, get_table_path(data_dir, name), name)


def read_word_list(
    spark: SparkSession, data_dir: str, list_name: str, table: str = "word_lists"
) -> DataFrame:
    """Read the raw ``word`` column of one word list, including duplicates, nulls and surrounding whitespace."""
    word_lists = read_table(spark, data_dir, table)
    return word_lists.filter(word_lists["list_name"] == list_name).select("word")


def validate_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise if a declared column is missing or has the wrong type. A missing column would otherwise read as null."""
    stored_fields = get_field_types(
        spark.read.parquet(get_table_path(data_dir, name)).schema
    )
    actual_types = {
        column: data_type.simpleString() for column, data_type in stored_fields.items()
    }
    mismatches = [
        f"{column} should be {expected_type.simpleString()} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in get_field_types(SCHEMAS[name]).items()
        if actual_types.get(column) != expected_type.simpleString()
    ]
    if mismatches:
        raise ValueError(
            f"{name} doesn't have its declared schema: {'; '.join(mismatches)}"
        )


def count_input_splits(df: DataFrame) -> int:
    """Return the number of partitions of a scan, with a minimum of 1."""
    return max(1, df.rdd.getNumPartitions())


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan only if it has fewer partitions than cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if count_input_splits(df) < parallelism else df


def to_camel_case(name: str) -> str:
    return re.sub(r"_+(.?)", lambda match: match[1].upper(), name)


def with_camel_case(df: DataFrame) -> DataFrame:
    """Rename all columns from snake_case to camelCase."""
    names = [to_camel_case(name) for name in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"column names would collide in camelCase: {df.columns}")
    return df.toDF(*names)


def load_table(
    spark: SparkSession,
    path: str | None = None,
    source_format: str = "parquet",
    rename: bool = True,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a table from any Spark data source, converting column names to camelCase unless ``rename`` is False.

    For a database table, use the ``jdbc`` format with Spark's JDBC options (url, dbtable, partitionColumn).
    """
    df = spark.read.format(source_format).options(**(options or {})).load(path)
    return with_camel_case(df) if rename else df

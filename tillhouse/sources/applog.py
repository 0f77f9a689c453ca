"""Read and parse the raw app log: newline-delimited JSON that may contain malformed records."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructType, VariantType

from tillhouse.sources.schemas import (
    COMMON_SCHEMA,
    STRING_MAP,
    LOG_FIELDS,
    LONG,
    TEXT,
    get_field_types,
    build_struct,
)
from tillhouse.sources.tables import read_table, ensure_min_parallelism
from tillhouse.sources.topics import evaluate_once

_END_MARKER = f"end{uuid.uuid4().hex[-16:]}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "troubled",
}


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw app log from ``data_dir`` with enough partitions to parse it in parallel."""
    return ensure_min_parallelism(read_table(spark, data_dir, "app_log"))


def with_json_object(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line`` with ``schema`` into a ``record`` column, which is null unless the line is exactly one JSON object.

    A field of the wrong type becomes null without affecting the others. Spark's parser stops after the first value,
    so the line is wrapped in an array and followed by a sentinel element. The array and the sentinel both use a random
    field name, so a truncated line or one with trailing content can't forge a valid wrapper.
    """
    element_schema = build_struct(
        **get_field_types(schema), **{_END_MARKER: BooleanType()}
    )
    wrapper_schema = build_struct(
        **{_END_MARKER: ArrayType(element_schema)}, troubled=TEXT
    )
    wrapped_json = F.concat(
        F.lit(f'{{"{_END_MARKER}":['), "line", F.lit(f',{{"{_END_MARKER}":true}}]}}')
    )
    parsed_df = lines.withColumn(
        "parsed",
        evaluate_once(F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)),
    )
    elements = F.col("parsed")[_END_MARKER]
    is_valid_json = F.expr(
        "parsed.troubled IS NULL OR json_object_keys(parsed.troubled) IS NOT NULL"
    )
    return parsed_df.withColumn(
        "record", F.when(F.get(elements, 1)[_END_MARKER] & is_valid_json, elements[0])
    ).drop("parsed")


def parse_lines(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse log lines, adding ``mid``, ``ts``, ``common``, the requested fields and a rejection ``reason``.

    A valid record is a JSON object with a non-empty string ``common.mid`` and a 13-digit integer ``ts``; its
    ``reason`` is null. The parser skips fields that weren't requested. Input that already has ``reason`` and the
    requested fields is returned unchanged.
    """
    if {"reason", *fields} <= set(lines.columns):
        return lines
    schema = build_struct(
        common=build_struct(**get_field_types(COMMON_SCHEMA), mid=VariantType()),
        ts=LONG,
        **{name: LOG_FIELDS[name] for name in fields},
    )
    mid_sql = "IF(schema_of_variant(record.common.mid) = 'STRING', CAST(record.common.mid AS STRING), NULL)"
    reason_sql = f"""CASE WHEN line IS NULL OR line = '' THEN 'empty'
                      WHEN record IS NULL THEN 'malformed'
                      WHEN coalesce({mid_sql}, '') = '' THEN 'no_device'
                      WHEN coalesce(record.ts, 0) NOT BETWEEN 1000000000000 AND 9999999999999 THEN 'bad_time' END"""
    return with_json_object(lines, schema).selectExpr(
        *lines.columns,
        f"{reason_sql} AS reason",
        f"{mid_sql} AS mid",
        "record.ts",
        "struct({}) AS common".format(
            ", ".join(f"record.common.{name}" for name in COMMON_SCHEMA.names)
        ),
        *[f"record.{name}" for name in fields],
    )


def extract_undeclared_fields() -> Column:
    """Return a string map of the top-level fields of a fully parsed record that aren't declared in the schema.

    Listing JSON keys is cheap, so a line is reparsed only if it has more keys than parsed fields.
    """
    declared_fields = ("common", "ts", *LOG_FIELDS)
    parsed_count = sum(F.col(name).isNotNull().cast("int") for name in declared_fields)
    undeclared_fields = F.map_filter(
        F.from_json("line", STRING_MAP), lambda name, _: ~name.isin(*declared_fields)
    )
    return F.when(
        F.size(F.json_object_keys("line")) > parsed_count, undeclared_fields
    ).otherwise(F.create_map())


def parse_valid_records(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse raw lines with :func:`parse_lines` and return only the valid records."""
    return parse_lines(lines, *fields).filter("reason IS NULL").drop("reason")


def parse_records_with_field(
    lines: DataFrame, field: str, *extra_fields: str
) -> DataFrame:
    """Return the valid records where ``field`` is not null. Lines that can't contain it are dropped before parsing."""
    return parse_valid_records(
        lines.filter(_may_contain_field(field)), field, *extra_fields
    ).filter(F.col(field).isNotNull())


def _may_contain_field(field: str) -> Column:
    """Match lines that contain the ASCII field name literally, or a Unicode escape that could encode part of it."""
    return F.col("line").contains(f'"{field}"') | F.col("line").contains("\\u00")

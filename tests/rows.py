"""Helpers for building small test inputs. All data is synthetic."""

import json
import os
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.schemas import SCHEMAS
from tillhouse.streaming.run import StreamRun

# 2025-03-01 00:00:00 UTC
T0 = 1_740_787_200_000
SECOND = 1000
MINUTE = 60_000
HOUR = 3_600_000
DAY = 86_400_000


def ms_to_datetime(epoch_ms: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=epoch_ms)


def make_cdc_event(
    seq, table_name, op, after=None, before=None, at=0, db="shop"
) -> dict:
    source = {"db": db, "table": table_name}
    return dict(
        seq=seq,
        arrived_at=ms_to_datetime(T0 + seq),
        source=source,
        op=op,
        ts_ms=T0 + at,
        before=before,
        after=after,
    )


def view(seq, mid="mid_1", at=0, page=None, **common) -> dict:
    return dict(
        seq=seq,
        arrived_at=ms_to_datetime(T0 + seq),
        mid=mid,
        common=common,
        page=page,
        ts=T0 + at,
    )


def make_order_line_version(seq, line_id, at=0, arrived=0, **columns) -> dict:
    return dict(
        seq=seq,
        arrived_at=ms_to_datetime(T0 + arrived),
        id=line_id,
        ts_ms=None if at is None else T0 + at,
        **columns,
    )


def log_line(seq, content) -> dict:
    line = json.dumps(content) if isinstance(content, dict) else content
    return dict(seq=seq, arrived_at=ms_to_datetime(T0 + seq), line=line)


def rule(seq, kind, op, at=0, **fields) -> dict:
    return {
        "seq": seq,
        "kind": kind,
        "op": op,
        "ts_ms": T0 + at,
        "before" if op == "d" else "after": fields,
    }


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named warehouse source table."""
    return spark.createDataFrame(to_arrow_table(table_name, rows), SCHEMAS[table_name])


def create_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema, using Arrow so no Python workers are needed."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def append_input_file(
    data_dir: Path | str, table_name: str, rows: list[dict] | pa.Table
) -> str:
    """Append a Parquet file to a table or topic. Files get increasing modification times so streams read them in order."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_path = table_dir / f".part-{file_index}"
    pq.write_table(
        to_arrow_table(table_name, rows) if isinstance(rows, list) else rows, temp_path
    )
    os.utime(temp_path, (time.time() + file_index,) * 2)
    temp_path.rename(table_dir / f"part-{file_index:03}.parquet")
    return str(data_dir)


def read_rows(data_dir: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def make_stream_run(data_dir: Path | str, topic: str, **options) -> StreamRun:
    """Create a StreamRun for a topic, with its input, output and checkpoint under ``data_dir``."""
    (Path(data_dir) / f"{topic}.parquet").mkdir(parents=True, exist_ok=True)
    return StreamRun(
        f"{data_dir}/{topic}.parquet",
        f"{data_dir}/output",
        f"{data_dir}/checkpoint",
        **options,
    )


def read_json_lines(directory: Path | str) -> list[dict]:
    """Read the JSON Lines part files under a directory in batch order, skipping underscore-prefixed paths."""
    files = [
        path
        for path in Path(directory).rglob("part-*")
        if "/_" not in f"/{path.relative_to(directory)}"
    ]
    return [
        json.loads(line)
        for path in sorted(files)
        for line in path.read_text(encoding="utf-8").split("\n")
        if line
    ]

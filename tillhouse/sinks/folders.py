"""Output folders with exactly-once writes per batch ID.

Each batch is written to a hidden staging folder and committed by renaming it to ``batch=<id>``. Readers, including
plain ``spark.read``, never see a partial batch, and retrying a committed batch is a no-op. Nothing is overwritten or
deleted: superseded data is archived in the hidden ``_retired`` folder, where it can be inspected or restored. Like a
streaming checkpoint, this requires storage with atomic renames.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tillhouse.sinks.files import NO_SUCCESS_MARKER, Location

BATCH_COLUMN = "batch"

_SCHEMA_FILE = "_schema.json"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FORMAT_OPTIONS = {
    "parquet": {},
    "text": {"lineSep": "\n"},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
}


def _format_partition_name(column: str, value: str) -> str:
    """Return the partition folder name for a value, escaped to prevent path traversal."""
    escaped = re.sub(
        r"[^\w.\-\x80-\U0010ffff]", lambda match: f"%{ord(match[0]):02X}", value
    )
    return f"{column}={escaped or _HIVE_DEFAULT_PARTITION}"


def _list_partitions(folder: Location, column: str) -> dict[str, str]:
    """Return a mapping from partition value to partition folder name."""
    prefix = f"{column}="
    partitions = {
        unquote(name.removeprefix(prefix)): name
        for name in folder.names()
        if name.startswith(prefix)
    }
    return {
        "" if value == _HIVE_DEFAULT_PARTITION else value: name
        for value, name in partitions.items()
    }


def _restore_empty_partition_value(rows: DataFrame, column: str) -> DataFrame:
    """Restore empty partition values, which Spark reads back as null. Safe because partition columns are never null."""
    return rows.withColumn(column, F.coalesce(column, F.lit("")))


def _archive_folder(parent: Location, name: str) -> None:
    (parent / name).rename(parent / f"_retired/{name}-{uuid.uuid4().hex[:8]}")


class BatchFolder:
    """An append-only sink laid out as ``path/batch=<id>``. Each batch stores its schema, so it may be empty."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.location = Location(spark, path)
        self.file_format = file_format

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            int(batch_id) for batch_id in _list_partitions(self.location, BATCH_COLUMN)
        )

    def folder_of(self, batch_id: int) -> Location:
        return self.location / f"{BATCH_COLUMN}={batch_id}"

    def path_of(self, batch_id: int) -> str:
        return f"{self.location.path}/{BATCH_COLUMN}={batch_id}"

    def has(self, batch_id: int) -> bool:
        return self.folder_of(batch_id).exists()

    def stage(
        self,
        rows: DataFrame,
        partition_by: str | None,
        always: Collection[str],
        **options,
    ) -> Location:
        """Write rows to a new hidden staging folder. Partitions listed in ``always`` are created even if empty."""
        staging_folder = self.location / f"_staged-{uuid.uuid4().hex}"
        options = _FORMAT_OPTIONS[self.file_format] | NO_SUCCESS_MARKER | options
        rows.write.save(
            staging_folder.path, self.file_format, partitionBy=partition_by, **options
        )
        (staging_folder / _SCHEMA_FILE).write_text(rows.schema.json())
        if always:
            for value in (
                set(always) - _list_partitions(staging_folder, partition_by).keys()
            ):
                (
                    staging_folder / _format_partition_name(partition_by, value)
                ).make_folder()
        return staging_folder

    def append(
        self,
        rows: DataFrame,
        batch_id: int,
        partition_by: str | None = None,
        always: Collection[str] = (),
        **options,
    ) -> None:
        """Write a batch unless it is already committed."""
        if not self.has(batch_id):
            self.stage(rows, partition_by, always, **options).rename(
                self.folder_of(batch_id)
            )

    def publish(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        always: Collection[str] = (),
    ) -> DataFrame:
        """Write rows as the table's next full snapshot, archive earlier versions, and read the snapshot back."""
        version = max(self.batches(), default=-1) + 1
        self.append(rows, version, partition_by, always)
        self.keep_newest()
        snapshot_df = self.read_batch(version)
        return (
            _restore_empty_partition_value(snapshot_df, partition_by)
            if partition_by
            else snapshot_df
        )

    def retire(self, batch_id: int) -> None:
        """Archive a batch, hiding it from all readers."""
        _archive_folder(self.location, f"{BATCH_COLUMN}={batch_id}")

    def keep_newest(self) -> None:
        """Archive all batches except the latest."""
        for batch_id in self.batches()[:-1]:
            self.retire(batch_id)

    def schema(self, batch_id: int) -> StructType:
        return StructType.fromJson(
            json.loads((self.folder_of(batch_id) / _SCHEMA_FILE).read_text())
        )

    def reader(self, schema: StructType) -> DataFrameReader:
        return (
            self.spark.read.format(self.file_format)
            .options(**_FORMAT_OPTIONS[self.file_format])
            .schema(schema)
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.reader(self.schema(batch_id)).load(self.path_of(batch_id))

    def read_newest(self, before: int | None = None) -> DataFrame | None:
        """Read the latest batch, limited to IDs below ``before`` if given. Return None if there is no such batch."""
        batch_ids = [
            batch_id
            for batch_id in self.batches()
            if before is None or batch_id < before
        ]
        return self.read_batch(batch_ids[-1]) if batch_ids else None

    def read_numbered(self, batch_ids: Collection[int]) -> DataFrame:
        """Read the given batches, including the batch ID column."""
        reader = self.reader(self._numbered_schema(batch_ids)).option(
            "basePath", self.location.path
        )
        return reader.load([self.path_of(batch_id) for batch_id in batch_ids])

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_numbered(self.batches()).drop(BATCH_COLUMN)

    def read_stream(self) -> DataFrame:
        """Read all existing and future batches as a stream, including the batch ID column."""
        schema = self._numbered_schema(self.batches())
        options = _FORMAT_OPTIONS[self.file_format]
        return self.spark.readStream.load(
            self.location.path, self.file_format, schema, **options
        )

    def _numbered_schema(self, batch_ids: Collection[int]) -> StructType:
        if not batch_ids:
            raise FileNotFoundError(f"nothing has been stored in {self.location.path}")
        return self.schema(max(batch_ids)).add(BATCH_COLUMN, LongType())


class PartitionedBatchFolder:
    """One :class:`BatchFolder` per partition at ``path/<column>=<value>``, all populated by a single write."""

    def __init__(
        self, spark: SparkSession, path: str, column: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.column = column
        self.file_format = file_format
        self._finished = BatchFolder(
            spark, f"{self.location.path}/_finished", file_format
        )

    def batches(self) -> list[int]:
        """Return the IDs of the batches committed to all their partitions, in ascending order."""
        return self._finished.batches()

    def path_of(self, value: str) -> str:
        return f"{self.location.path}/{_format_partition_name(self.column, value)}"

    def values(self) -> list[str]:
        """Return the sorted partition values."""
        return sorted(_list_partitions(self.location, self.column))

    def part(self, value: str) -> BatchFolder:
        return BatchFolder(self.spark, self.path_of(value), self.file_format)

    def append(
        self, rows: DataFrame, batch_id: int, always: Collection[str] = (), **options
    ) -> None:
        """Write a batch to its partitions. A retry after a failure commits only the partitions still missing it."""
        if self._finished.has(batch_id):
            return
        staging_folder = self._finished.stage(rows, self.column, always, **options)
        data_schema_json = self._without_column(rows.schema).json()
        for value, name in _list_partitions(staging_folder, self.column).items():
            target = (
                self.location
                / f"{_format_partition_name(self.column, value)}/{BATCH_COLUMN}={batch_id}"
            )
            if not target.exists():
                (staging_folder / f"{name}/{_SCHEMA_FILE}").write_text(data_schema_json)
                (staging_folder / name).rename(target)
        staging_folder.rename(self._finished.folder_of(batch_id))

    def retire(self, value: str) -> None:
        """Archive an entire partition, hiding it from all readers."""
        _archive_folder(self.location, _format_partition_name(self.column, value))

    def read(self) -> DataFrame:
        """Read all partitions, including the batch ID column."""
        committed_ids = self.batches()
        if not committed_ids:
            raise FileNotFoundError(f"nothing has been stored in {self.location.path}")
        schema = self._without_column(self._finished.schema(committed_ids[-1]))
        schema = schema.add(self.column, StringType()).add(BATCH_COLUMN, LongType())
        if not self.values():
            return self.spark.createDataFrame([], schema)
        stored_df = (
            self._finished.reader(schema)
            .option("basePath", self.location.path)
            .load(self.location.path)
        )
        return _restore_empty_partition_value(stored_df, self.column)

    def _without_column(self, schema: StructType) -> StructType:
        return StructType([field for field in schema if field.name != self.column])

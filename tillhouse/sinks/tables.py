"""Merge-on-read keyed tables that support streaming upserts without rewriting existing data.

Each batch only appends its own rows, and rows with the same key are merged at read time. To keep reads fast, every
16 batches are compacted into one folder, every 256 are compacted again, and so on.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.picks import latest_per_key
from tillhouse.sinks.folders import BATCH_COLUMN, BatchFolder
from tillhouse.sinks.pruning import SMALL_PAGE_OPTIONS, cluster_by_keys, prune_to_keys

DELETED_COLUMN = "is_deleted"
SIGN_COLUMN = "sign"

MergeFn = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A merge-on-read table with one row per key.

    ``merge`` reduces rows to one per key. Its result must not depend on how the rows were split into batches, as with
    a sum or the latest row by timestamp. By default, the row from the latest batch is kept. A row whose ``is_deleted``
    column is true is a tombstone: it takes part in the merge and is then filtered out.

    Data is clustered by ``lookup_by``, so a lookup on those columns reads about one page per key regardless of table
    size. A ``private`` table has no downstream consumer of its batches, so compacted batches are archived to keep file
    listing cheap.

    In a ``distinct`` table every column is part of the key, starting with ``lookup_by``. Each batch is deduplicated as
    it is sorted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge: MergeFn | None = None,
        file_format: str = "parquet",
        lookup_by: Sequence[str] = (),
        private: bool = False,
        fan_in: int = 16,
        distinct: bool = False,
    ):
        self.keys = list(keys)
        self._merge = merge
        self._lookup_by = list(lookup_by)
        self._private = private
        self._fan_in = fan_in
        self._distinct = distinct
        self._batches = BatchFolder(spark, path, file_format)
        self._compacted = BatchFolder(spark, f"{path}/_compacted")

    def upsert(
        self,
        batch_df: DataFrame,
        batch_id: int,
        still_needed: Column | None = None,
        at_most: DataFrame | None = None,
    ) -> None:
        """Upsert a batch idempotently. Without a ``merge`` function, keys must be unique within the batch.

        See :meth:`compact` for ``still_needed`` and :func:`cluster_by_keys` for ``at_most``.
        """
        self._store(
            self._batches,
            self._merge(batch_df) if self._merge else batch_df,
            batch_id,
            at_most,
        )
        self.compact(batch_id, still_needed)

    def compact(self, batch_id: int, still_needed: Column | None = None) -> None:
        """If ``batch_id`` completes a run of batches, compact that run into one folder.

        Rows that don't satisfy the ``still_needed`` retention predicate are dropped during compaction.
        """
        start_id = self._run_start(batch_id)
        if start_id == batch_id:
            return
        stored_df, num_segments = self._stored(batch_id + 1, since=start_id)
        if num_segments > 1:
            retained_df = (
                stored_df if still_needed is None else stored_df.filter(still_needed)
            )
            self._store(
                self._compacted, self._merged(retained_df, num_segments), batch_id
            )
        for folder, superseded_id in self._superseded() if self._private else []:
            folder.retire(superseded_id)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table, excluding tombstones."""
        stored_df, num_segments = self._stored(None)
        if stored_df is None:
            raise FileNotFoundError(
                f"nothing has been stored in {self._batches.location.path}"
            )
        merged_df = self._merged(stored_df, num_segments)
        return (
            merged_df.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
            if DELETED_COLUMN in merged_df.columns
            else merged_df
        )

    def written(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._batches.read_batch(batch_id)

    def lookup(self, probe_df: DataFrame, before: int) -> DataFrame | None:
        """Return the rows that match ``probe_df`` on ``lookup_by``, from the table state prior to batch ``before``.

        Match on the table's keys if ``lookup_by`` is empty. Return None if no earlier batch exists.
        """
        stored_df, num_segments = self._stored(before)
        if stored_df is None:
            return None
        return self._merged(
            prune_to_keys(
                stored_df, probe_df.select(self._lookup_by or self.keys).distinct()
            ),
            num_segments,
        )

    def before_and_after(self, batch_id: int) -> tuple[DataFrame | None, DataFrame]:
        """Return the rows matching a batch's lookup keys, before and after the batch was applied."""
        batch_df = self.written(batch_id)
        before_df = self.lookup(batch_df, batch_id)
        if before_df is None:
            return None, batch_df
        combined_df = before_df.withColumn(BATCH_COLUMN, F.lit(0)).unionByName(
            batch_df.withColumn(BATCH_COLUMN, F.lit(1))
        )
        return before_df, self._merged(combined_df, 2)

    def changes(self, batch_id: int, view: MergeFn = lambda df: df) -> DataFrame:
        """Return a batch's changes to ``view(table)``, with ``sign`` 1 for added rows and -1 for retracted rows.

        ``view`` must process each ``lookup_by`` value independently.
        """
        before_df, after_df = self.before_and_after(batch_id)
        added_df = view(after_df).withColumn(SIGN_COLUMN, F.lit(1).cast("bigint"))
        if before_df is None:
            return added_df
        signed_df = added_df.unionByName(
            view(before_df).withColumn(SIGN_COLUMN, F.lit(-1))
        )
        return (
            signed_df.groupBy(*added_df.columns[:-1])
            .agg(F.sum(SIGN_COLUMN).alias(SIGN_COLUMN))
            .filter(F.col(SIGN_COLUMN) != 0)
        )

    def superseded(self) -> list[str]:
        """Return the paths no longer needed for reads or a retry of the last batch. A retention job may delete them."""
        return [folder.path_of(batch_id) for folder, batch_id in self._superseded()]

    def _store(
        self,
        folder: BatchFolder,
        df: DataFrame,
        batch_id: int,
        at_most: DataFrame | None = None,
    ) -> None:
        if self._lookup_by:
            sort_keys = self.keys if self._distinct else self._lookup_by
            folder.append(
                cluster_by_keys(df, sort_keys, at_most, self._distinct),
                batch_id,
                **SMALL_PAGE_OPTIONS,
            )
        else:
            folder.append(df, batch_id)

    def _superseded(self) -> list[tuple[BatchFolder, int]]:
        latest_id = max(self._batches.batches(), default=0)
        live_segments = {
            (self._batches, latest_id),
            *self._pieces(latest_id),
            *self._pieces(latest_id + 1),
        }
        segments = [
            (folder, batch_id)
            for folder in (self._batches, self._compacted)
            for batch_id in folder.batches()
        ]
        return [segment for segment in segments if segment not in live_segments]

    def _run_start(self, batch_id: int) -> int:
        """Return the first batch ID of the longest aligned run of ``fan_in ** k`` batches ending at ``batch_id``."""
        run_length = 1
        while (batch_id + 1) % (run_length * self._fan_in) == 0:
            run_length *= self._fan_in
        return batch_id + 1 - run_length

    def _pieces(
        self, before: int | None, since: int = 0
    ) -> list[tuple[BatchFolder, int]]:
        """Return the fewest segments (batch or compacted folders) that cover ``[since, before)`` without overlap."""
        compacted_ids = set(self._compacted.batches())
        segments = []
        for batch_id in sorted(
            compacted_ids.union(self._batches.batches()), reverse=True
        ):
            if batch_id >= since and (before is None or batch_id < before):
                segments.append(
                    (
                        self._compacted if batch_id in compacted_ids else self._batches,
                        batch_id,
                    )
                )
                before = (
                    self._run_start(batch_id) if batch_id in compacted_ids else batch_id
                )
        return segments

    def _stored(
        self, before: int | None, since: int = 0
    ) -> tuple[DataFrame | None, int]:
        segments = self._pieces(before, since)
        stored_df = None
        for folder in (self._batches, self._compacted):
            if batch_ids := [
                batch_id
                for segment_folder, batch_id in segments
                if segment_folder is folder
            ]:
                folder_df = folder.read_numbered(batch_ids)
                stored_df = (
                    folder_df if stored_df is None else stored_df.unionByName(folder_df)
                )
        return stored_df, len(segments)

    def _merged(self, df: DataFrame, num_segments: int) -> DataFrame:
        if num_segments == 1:
            return df.drop(BATCH_COLUMN)
        return (
            self._merge(df.drop(BATCH_COLUMN))
            if self._merge
            else latest_per_key(df, self.keys, [BATCH_COLUMN]).drop(BATCH_COLUMN)
        )


def union_with_stored(batch_df: DataFrame, stored_df: DataFrame | None) -> DataFrame:
    """Union a batch with the stored rows from a lookup, or return the batch unchanged if ``stored_df`` is None."""
    return (
        batch_df
        if stored_df is None
        else batch_df.unionByName(stored_df, allowMissingColumns=True)
    )

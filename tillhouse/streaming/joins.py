"""Incremental joins over the CDC log, where rows may arrive out of order, arbitrarily far apart, and be updated later.

Spark's stream-stream join is append-only and requires a time bound for outer joins. Instead, this module keeps each
input's latest message per key in a state table, and each micro-batch recomputes only the affected results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.picks import latest_per_key
from tillhouse.session import materialize, run_concurrently
from tillhouse.sinks.folders import PartitionedBatchFolder
from tillhouse.sinks.pruning import SMALL_PAGE_OPTIONS, cluster_by_keys
from tillhouse.sinks.tables import DELETED_COLUMN, KeyedTable, union_with_stored
from tillhouse.sources.changelog import (
    CHANGE_ORDER,
    ExtractSpec,
    extract_messages,
    get_latest_messages,
    read_extracts,
)
from tillhouse.streaming.run import StreamJob, StreamRun

Inputs = dict[str, DataFrame]
BuildFn = Callable[[Inputs], DataFrame]


@dataclass(frozen=True)
class JoinSpec:
    """An input joined to the root input on ``column`` = ``root_column``.

    If ``time_matters`` is False, a message that leaves the extracted fields unchanged triggers no recomputation.
    """

    extract: ExtractSpec
    column: str
    root_column: str
    time_matters: bool = True

    @property
    def can_move(self) -> bool:
        """Whether the join key is mutable, so that an update can reassign a row to another root row."""
        return self.column not in self.extract.key


@dataclass(frozen=True)
class StarJoin:
    """A root input and the inputs joined to it."""

    root: ExtractSpec
    links: Sequence[JoinSpec]

    @property
    def extracts(self) -> list[ExtractSpec]:
        return [self.root, *[join.extract for join in self.links]]

    @property
    def indexes(self) -> dict[tuple[str, str], ExtractSpec]:
        """Secondary indexes by (input name, column), for join columns that aren't the input's leading key column."""
        lookups = [
            pair
            for join in self.links
            for pair in ((join.extract, join.column), (self.root, join.root_column))
        ]
        return {
            (extract.name, column): replace(
                extract,
                name=f"{extract.name}_by_{column}",
                entries=(),
                key=(column, *extract.key),
            )
            for extract, column in lookups
            if column != extract.key[0]
        }

    def linked_to(self, join: JoinSpec) -> StarJoin:
        return StarJoin(self.root, [*self.links, join])

    def read(self, changes: DataFrame | Inputs) -> Inputs:
        """Read the join inputs from a complete CDC log, or select them from previously read extracts."""
        return read_extracts(changes, self.extracts)


class StarJoinState:
    """The latest messages of a star join's inputs and indexes, in state tables clustered by leading key column."""

    def __init__(self, spark: SparkSession, run: StreamRun, star: StarJoin):
        self.star = star
        self._indexes = star.indexes
        self._stored = [*star.extracts, *self._indexes.values()]
        self._folder = PartitionedBatchFolder(spark, run.state("inputs"), "extract")
        self._tables = {
            spec.name: run.state_table(
                spark,
                f"inputs/extract={spec.name}",
                ["row_key"],
                last_per_key,
                spec.key[:1],
            )
            for spec in self._stored
        }

    def messages(self, changes: DataFrame) -> DataFrame:
        """Extract the CDC messages that :meth:`add` expects."""
        return extract_messages(changes, self._stored)

    def add(self, messages: DataFrame, batch_id: int) -> Inputs:
        """Write a batch of messages to the state tables, and return its latest message per key for each input."""
        leading_key = F.coalesce(
            *[
                F.expr(f"IF(extract = '{spec.name}', {spec.key[0]}, NULL)")
                for spec in self._stored
            ]
        )
        clustered = cluster_by_keys(
            get_latest_messages(messages), ["extract", leading_key]
        )
        self._folder.append(
            clustered, batch_id, always=self._tables, **SMALL_PAGE_OPTIONS
        )
        for table in self._tables.values():
            table.compact(batch_id)
        return {
            spec.name: spec.own_columns(self._tables[spec.name].written(batch_id))
            for spec in self.star.extracts
        }

    def related(self, updates: Inputs, batch_id: int) -> Inputs | None:
        """Look up the stored root rows affected by ``updates``, and all rows joined to them or to the new root rows.

        Returns the state as it was before this batch, or None for the first batch.
        """
        if batch_id == 0:
            return None
        root, joins = self.star.root, self.star.links

        def map_joins(
            func: Callable[..., DataFrame], *arg_lists: Sequence[DataFrame]
        ) -> list[DataFrame]:
            return run_concurrently(
                self._folder.spark,
                *[partial(func, *args) for args in zip(joins, *arg_lists)],
            )

        def get_previous_rows(join: JoinSpec) -> DataFrame:
            updates_df = updates[join.extract.name]
            needs_previous = join.can_move or not join.time_matters
            return (
                self._find(join.extract, updates_df, batch_id)
                if needs_previous
                else updates_df.limit(0)
            )

        def get_affected_root_keys(join: JoinSpec, previous_df: DataFrame) -> DataFrame:
            join_keys = _get_affected_join_keys(
                join, updates[join.extract.name], previous_df
            )
            return self._keys_of(root, join_keys.toDF(join.root_column), batch_id)

        def get_matching_rows(join: JoinSpec, previous_df: DataFrame) -> DataFrame:
            keys = self._keys_of(
                join.extract,
                all_roots.select(join.root_column).toDF(join.column),
                batch_id,
            )
            matched_df = self._find(join.extract, keys, batch_id)
            return (
                last_per_key(matched_df.unionByName(previous_df))
                if join.can_move
                else matched_df
            )

        previous_dfs = map_joins(get_previous_rows)
        root_keys = reduce(
            DataFrame.union,
            map_joins(get_affected_root_keys, previous_dfs),
            updates[root.name].select(root.key[0]),
        )
        stored_roots = materialize(self._find(root, root_keys, batch_id), "roots")
        all_roots = stored_roots.unionByName(updates[root.name])
        return dict(
            zip(
                [spec.name for spec in self.star.extracts],
                [stored_roots, *map_joins(get_matching_rows, previous_dfs)],
            )
        )

    def _find(self, extract: ExtractSpec, keys: DataFrame, batch_id: int) -> DataFrame:
        return extract.own_columns(self._tables[extract.name].lookup(keys, batch_id))

    def _keys_of(
        self, extract: ExtractSpec, values: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the leading key column of the rows that match, or previously matched, the single-column ``values``."""
        index = self._indexes.get((extract.name, values.columns[0]))
        return (
            values
            if index is None
            else self._find(index, values, batch_id).select(extract.key[0])
        )


def _get_affected_join_keys(
    join: JoinSpec, updates_df: DataFrame, previous_df: DataFrame
) -> DataFrame:
    """Return the current and previous join key values of an input's changed rows."""
    changed_df = (
        updates_df
        if join.time_matters
        else null_safe_join(
            updates_df, previous_df, ["row_key", *join.extract.entries], "left_anti"
        )
    )
    return (
        changed_df.unionByName(previous_df) if join.can_move else changed_df
    ).select(join.column)


def last_per_key(messages: DataFrame) -> DataFrame:
    return latest_per_key(messages, ["row_key"], CHANGE_ORDER)


def stream_star_join(
    run: StreamRun,
    changes: DataFrame,
    star: StarJoin,
    builders: Mapping[str, BuildFn],
    key: str = "id",
    derive_shared_inputs: Callable[[Inputs], Inputs] = lambda inputs: {},
) -> StreamJob:
    """Incrementally maintain the table at each path in ``builders`` as its builder's result over all ``changes`` so far.

    A builder receives the star join's inputs plus those that ``derive_shared_inputs`` computes once per batch. It must
    return at most one row per root row, with the root key in column ``key``. Rows it no longer returns are deleted.
    """
    spark = changes.sparkSession
    state = StarJoinState(spark, run, star)
    table_builders = {
        KeyedTable(spark, path, [key], lookup_by=[key]): builder
        for path, builder in builders.items()
    }

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        inputs = state.add(messages, batch_id)
        stored_inputs = state.related(inputs, batch_id)
        if stored_inputs is not None:
            inputs = {
                name: last_per_key(df.unionByName(stored_inputs[name]))
                for name, df in inputs.items()
            }
        inputs |= derive_shared_inputs(inputs)

        def upsert_results(table: KeyedTable) -> None:
            results = table_builders[table](inputs).withColumn(
                DELETED_COLUMN, F.lit(False)
            )
            if stored_inputs is not None:
                results = materialize(results, "rows")
                missing_keys = (
                    stored_inputs[star.root.name]
                    .select(F.col("row_key").alias(key))
                    .join(results, key, "left_anti")
                )
                to_delete = table.lookup(missing_keys, batch_id).filter(
                    ~F.col(DELETED_COLUMN)
                )
                results = union_with_stored(
                    results, to_delete.select(key, F.lit(True).alias(DELETED_COLUMN))
                )
            table.upsert(results, batch_id, at_most=inputs[star.root.name])

        run_concurrently(
            spark, *[partial(upsert_results, table) for table in table_builders]
        )

    query = run.for_each_batch(state.messages(changes), process_batch)
    return StreamJob(
        query,
        lambda: reduce(
            DataFrame.unionByName, [table.read() for table in table_builders]
        ),
    )

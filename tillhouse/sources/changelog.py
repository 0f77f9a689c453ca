"""CDC log of the shop database: envelopes with the ``before`` and ``after`` row images of each change."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.picks import latest_per_key
from tillhouse.session import create_scratch_folder
from tillhouse.sinks.folders import PartitionedBatchFolder

CHANGE_ORDER = ("ts_ms", "seq")
SHOP_DATABASE = "shop"

# Snapshot read, insert, update and delete.
ROW_OPS = ("r", "c", "u", "d")


def source_table() -> Column:
    return F.expr("source['table']")


def get_row_image() -> Column:
    """Return the image that identifies the changed row: ``before`` for deletes, otherwise ``after``."""
    return F.expr("IF(op = 'd', before, after)")


def entries(*names: str) -> list[str]:
    """Build select expressions that project fields of the ``after`` image as columns."""
    return [f"after['{name}'] AS `{name}`" for name in names]


def filter_by_table(changes: DataFrame, table: str) -> DataFrame:
    return changes.filter(source_table() == table)


def filter_row_changes(changes: DataFrame, database: str = SHOP_DATABASE) -> DataFrame:
    """Keep only the row-level changes of the given database."""
    return changes.filter(
        (F.expr("source['db']") == database) & F.col("op").isin(*ROW_OPS)
    )


def exclude_bootstrap(changes: DataFrame) -> DataFrame:
    """Filter out bootstrap (bulk load) messages, which replay existing rows."""
    return changes.filter("NOT startswith(op, 'bootstrap-')")


def validate_envelopes(changes: DataFrame) -> DataFrame:
    """Add a check that fails the job on a null ``op``, ``source`` or ``ts_ms``, so the message isn't silently dropped."""
    error_expr = "raise_error(concat('malformed change envelope: ', to_json(struct(seq, op, source, ts_ms))))"
    return changes.withColumn(
        "op",
        F.expr(f"IF(op IS NULL OR source IS NULL OR ts_ms IS NULL, {error_expr}, op)"),
    )


def is_status_transition(field: str, status: str) -> Column:
    """Return whether a message updates ``field`` from any non-null value to ``status``."""
    return (
        F.expr("op = 'u'")
        & F.col("before")[field].isNotNull()
        & (F.col("after")[field] == status)
    )


def select_image_fields(image: Column | str, field_names: Column | str) -> Column:
    """Keep the image fields whose names exactly match an item of the comma-separated ``field_names``."""
    allowed_fields = F.coalesce(F.split(field_names, ","), F.array())
    return F.map_filter(image, lambda name, _: F.array_contains(allowed_fields, name))


@dataclass(frozen=True, eq=False)
class ExtractSpec:
    """The fields (``entries``) to extract from the latest message per ``key`` of one source table.

    Deletes, messages that fail ``where`` and messages with a null key field are ignored. The key consists of image
    fields and may also include ``ts_ms``.
    """

    name: str
    table: str
    entries: tuple[str, ...]
    key: tuple[str, ...] = ("id",)
    where: Column | None = None

    @property
    def columns(self) -> list[str]:
        return list(dict.fromkeys([*self.key, *self.entries, *CHANGE_ORDER]))

    def own_columns(self, messages: DataFrame) -> DataFrame:
        return messages.selectExpr("row_key", *self.columns)

    def row_key(self) -> Column:
        """Encode the key as a string, or null for messages outside this extract. Requires a ``source_table`` column."""
        matches_table = F.expr(f"source_table = '{self.table}'")
        parts = [
            "CAST(ts_ms AS STRING)" if name == "ts_ms" else f"after['{name}']"
            for name in self.key
        ]
        # Length-prefix every part except the last, so that distinct composite keys never collide.
        key_expr = " || ".join(
            [*[f"length({part}) || ':' || {part}" for part in parts[:-1]], parts[-1]]
        )
        return F.when(
            matches_table if self.where is None else matches_table & self.where,
            F.expr(key_expr),
        )


def extract_messages(changes: DataFrame, extracts: Sequence[ExtractSpec]) -> DataFrame:
    """Select the messages of several extracts in a single scan, tagged with ``extract`` and ``row_key``.

    The result has a column for every field of every extract, but each row only populates those of its own extract.
    """
    extracts_by_column: dict[str, list[str]] = {}
    for extract in extracts:
        for name in extract.columns:
            extracts_by_column.setdefault(name, []).append(f"'{extract.name}'")
    field_exprs = [
        f"IF(extract IN ({', '.join(extract_names)}), after['{name}'], NULL) AS `{name}`"
        for name, extract_names in extracts_by_column.items()
        if name not in CHANGE_ORDER
    ]
    stack_args = [
        column
        for extract in extracts
        for column in (F.lit(extract.name), extract.row_key())
    ]

    upserts = changes.filter("op <> 'd'").withColumn("source_table", source_table())
    relevant = upserts.filter(
        F.col("source_table").isin([extract.table for extract in extracts])
    )
    tagged = relevant.select(
        "*", F.stack(F.lit(len(extracts)), *stack_args).alias("extract", "row_key")
    )
    return tagged.filter("row_key IS NOT NULL").selectExpr(
        "extract", "row_key", *field_exprs, *CHANGE_ORDER
    )


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`extract_messages`, keeping the latest message per extract and key."""
    return latest_per_key(messages, ["extract", "row_key"], CHANGE_ORDER)


def split_by_extract(
    messages: DataFrame, extracts: Sequence[ExtractSpec]
) -> dict[str, DataFrame]:
    """Split the output of :func:`extract_messages` into one DataFrame per extract."""
    return {
        extract.name: extract.own_columns(
            messages.filter(f"extract = '{extract.name}'")
        )
        for extract in extracts
    }


def read_extracts(
    changes: DataFrame | dict[str, DataFrame], extracts: Sequence[ExtractSpec]
) -> dict[str, DataFrame]:
    """Read several extracts with a single scan and shuffle, and return them by name.

    To share that cost across jobs, read all their extracts in one call and pass the result as ``changes``.
    """
    if isinstance(changes, dict):
        return {extract.name: changes[extract.name] for extract in extracts}
    spark = changes.sparkSession
    folder = PartitionedBatchFolder(
        spark, create_scratch_folder(spark, "extracts"), "extract"
    )
    folder.append(
        get_latest_messages(extract_messages(changes, extracts)),
        0,
        always=[extract.name for extract in extracts],
    )
    return {
        extract.name: extract.own_columns(folder.part(extract.name).read_batch(0))
        for extract in extracts
    }


def get_latest_images(changes: DataFrame, table: str, *field_names: str) -> DataFrame:
    """Return the id and the given fields of each row's latest ``after`` image. Deletes are ignored."""
    upserts = filter_by_table(changes, table).filter(
        "op <> 'd' AND after['id'] IS NOT NULL"
    )
    return latest_per_key(
        upserts.selectExpr(*entries("id", *field_names), *CHANGE_ORDER),
        ["id"],
        CHANGE_ORDER,
    )

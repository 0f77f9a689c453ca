"""Helpers for reading corpus tables and building the key columns that identify their rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.tables import get_table_path

MAX_BROADCAST_KEYS = "spark.tillhouse.maxBroadcastKeys"

_DEFAULT_MAX_BROADCAST_KEYS = 1_000_000


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table_name))


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_texts(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the sanitized ``text`` and any extra columns."""
    aliased_cols = [column.alias(name) for name, column in extra_cols.items()]
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), *aliased_cols
    )


def text_digest() -> Column:
    """Return the SHA-256 digest of the sanitized text, for use as a join key that matches only exact duplicates."""
    return F.unhex(F.sha2(sanitize_text(), 256))


def row_key(docs: DataFrame) -> Column:
    """Build a non-null key that is equal for duplicate rows but differs for rows that only share a ``doc_id``."""
    non_text_cols = [
        F.col("`" + name.replace("`", "``") + "`")
        for name in docs.columns
        if name != "text"
    ]
    content_hash = F.xxhash64(F.to_json(F.struct(*non_text_cols)), "text")
    # Match the key's materialized type so that joins need no implicit cast, which would cause a second shuffle.
    return F.struct("doc_id", content_hash).cast("struct<doc_id: long, content: long>")


def fits_broadcast(keys_df: DataFrame) -> bool:
    """Return whether a materialized table of fixed-width keys is small enough to broadcast."""
    return keys_df.count() <= int(
        keys_df.sparkSession.conf.get(
            MAX_BROADCAST_KEYS, str(_DEFAULT_MAX_BROADCAST_KEYS)
        )
    )


def sample_by_id(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample up to ``sample_size`` rows by a hash of ``doc_id``, so the result is independent of partitioning."""
    return df.orderBy(F.xxhash64("doc_id", F.lit(seed)), *df.columns).limit(sample_size)

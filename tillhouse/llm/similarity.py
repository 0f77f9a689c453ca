"""Near-duplicate detection and removal using a Jaccard similarity self-join on word shingles."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_slices
from tillhouse.llm.chosen_paths import ChosenPathSearch, compute_min_hash_tokens
from tillhouse.llm.corpus import read_corpus_table, row_key, text_digest, select_texts
from tillhouse.llm.tiles import BruteForceMatcher
from tillhouse.llm.words import compute_shingles
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import skew_aware_join
from tillhouse.session import materialize


def cluster_near_duplicates(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    width: int = 5,
    stripe_texts: int = 512,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id`` and ``n_links`` for each row.

    Two rows are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``search.threshold``. Each cluster is a connected component, and its ``class_id`` is its minimum ``doc_id``. Links
    are verified exactly and counted in place without materializing pairs. Exact duplicates are processed as one text.
    In a cell with more than ``stripe_texts`` candidates, those close to the common core are provably linked and skip
    pairwise comparison with each other. The rest are partitioned into stripes, and each task compares two stripes.

    A text with fewer than ``width`` words is a single shingle, so all texts without words are duplicates of each other.
    Duplicate rows are linked, but sharing an id alone does not link rows. Rows with a null id are linked normally, and
    a cluster containing only such rows has a null ``class_id``.
    """
    doc_digests = docs.select(
        F.col("doc_id").cast("long"), text_digest().alias("digest")
    )
    clusters = _cluster_distinct_texts(
        docs, search, width, stripe_texts, BruteForceMatcher.all_links
    )
    return skew_aware_join(doc_digests, clusters, ["digest"]).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    width: int = 5,
    stripe_texts: int = 512,
) -> DataFrame:
    """Keep one row, with all its columns, per cluster as defined by :func:`cluster_near_duplicates`.

    The row with the smallest id is kept, with nulls ordered last and ties broken by a hash. Link counts aren't needed
    here, so comparisons between texts already known to be connected are skipped.
    """
    clusters = _cluster_distinct_texts(
        docs, search, width, stripe_texts, BruteForceMatcher.connecting_links
    )
    representatives = clusters.filter("leads_class").select("digest")
    sort_key = F.struct(F.col("doc_id").isNull(), row_key(docs))
    keyed_docs = docs.select(
        text_digest().alias("digest"),
        sort_key.alias("rank"),
        F.struct("*").alias("row"),
    )
    distinct_docs = keyed_docs.groupBy("digest").agg(
        F.min_by("row", "rank").alias("row")
    )
    return distinct_docs.join(representatives, "digest").select("row.*")


def _cluster_distinct_texts(
    docs: DataFrame,
    search: ChosenPathSearch,
    width: int,
    stripe_texts: int,
    find_links: Callable[[BruteForceMatcher], DataFrame],
) -> DataFrame:
    """Return ``class_id``, ``n_links`` and ``leads_class`` (cluster representative flag) per distinct ``digest``."""
    rows = select_texts(docs, digest=text_digest())
    texts = _embed_distinct_texts(rows, width)
    candidates = materialize(
        texts.drop("tokens", "first_id").join(search.cells(texts), "key"), "candidates"
    )
    links = find_links(
        BruteForceMatcher(rows, candidates, search.threshold, width, stripe_texts)
    )
    components = connected_components(links.select("node", "root")).withColumn(
        "links", F.lit(0)
    )
    linked_nodes = (
        links.unionByName(components)
        .groupBy("node")
        .agg(F.min("root").alias("root"), F.sum("links").alias("links"))
    )

    sort_key = F.struct(F.col("first_id").isNull(), "first_id", "digest")
    texts = texts.select("node", "digest", "first_id", "copies").join(
        linked_nodes, "node", "left"
    )
    texts = materialize(texts.withColumn("root", F.coalesce("root", "node")), "classes")
    representatives = (
        texts.filter("links IS NOT NULL")
        .groupBy("root")
        .agg(F.min(sort_key).alias("leader"))
    )
    representative = F.coalesce("leader", sort_key)
    return skew_aware_join(texts, representatives, ["root"], "left").select(
        "digest",
        representative["first_id"].alias("class_id"),
        F.expr("coalesce(links, 0) + copies - 1 AS n_links"),
        (representative["digest"] == F.col("digest")).alias("leads_class"),
    )


def _embed_distinct_texts(rows: DataFrame, width: int) -> DataFrame:
    """Compute the MinHash signature, byte size, row count and minimum id of each distinct text.

    Each text also gets a unique ``node`` id and a hash ``key``. The search uses only the key, so results are
    deterministic across runs. A key collision only causes the affected texts to share candidates.
    """

    def compute_signatures(batch: pa.RecordBatch) -> dict:
        passthrough_columns = {
            name: batch[name] for name in ("doc_id", "digest", "bytes")
        }
        return passthrough_columns | {
            "tokens": compute_min_hash_tokens(*compute_shingles(batch["text"], width))
        }

    rows_with_size = rows.withColumn("bytes", F.octet_length("text"))
    signatures = map_slices(
        rows_with_size,
        compute_signatures,
        "doc_id long, digest binary, bytes int, tokens binary",
    )
    by_text = signatures.groupBy("digest", "bytes", "tokens")
    texts = by_text.agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    id_columns = {"key": F.xxhash64("digest"), "node": F.monotonically_increasing_id()}
    return materialize(texts.withColumns(id_columns), "texts")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents directly similar to it."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))

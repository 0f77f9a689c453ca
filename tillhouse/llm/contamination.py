"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

An item embedded in a long document has near-zero Jaccard similarity with it. Following LSH Ensemble (Zhu et al.,
2016), items are therefore partitioned by size and each partition is tuned independently. For a partition of items with
up to ``u`` shingles, documents are split into passages of ``u`` shingles. If a document contains a fraction ``t`` of an
item's ``q`` shingles, at any positions, a given MinHash of the item matches that of some passage with probability at
least ``t q / (q + u)``. This bound determines the number of MinHashes per partition.

Items shorter than one shingle are matched exactly against document windows of the same length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_slices, map_texts
from tillhouse.llm.corpus import read_corpus_table, select_texts, sanitize_text
from tillhouse.llm.vectors import (
    expand_groups,
    is_first_occurrence,
    sizes_to_offsets,
    make_permutation_multipliers,
    factorize_within_groups,
)
from tillhouse.llm.words import TokenizedTexts
from tillhouse.session import materialize

# Per-item MinHash overhead used to estimate index size, in equivalent bytes of text.
_ITEM_OVERHEAD_BYTES = 256


@dataclass(frozen=True)
class ContainmentSearch:
    """Search settings. An item matches a document that contains at least ``min_containment`` of its shingles.

    A shingle is ``width`` words, ignoring case and punctuation. ``miss_probability`` bounds the false negative rate.
    A benchmark larger than ``index_bytes`` is searched in chunks, with one pass over the documents per chunk.
    """

    min_containment: float = 0.8
    width: int = 5
    miss_probability: float = 1e-6
    index_bytes: int = 16 * 2**20

    def __post_init__(self):
        if not (0 < self.min_containment <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "min_containment must be above 0 and at most 1, and miss_probability between 0 and 1"
            )


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Return matching ``doc_id`` and ``item_id`` pairs with their exact ``containment``.

    Each document row is searched independently, regardless of its id. Benchmark rows are deduplicated and null
    ``item_id`` values are preserved. An item shorter than one shingle matches when all its words appear consecutively.
    Items with no words never match.
    """
    match_dfs = []
    schema = "doc_id long, item_id long, containment double"
    for items in _split_benchmark(benchmark, config.index_bytes):
        index = _BroadcastIndex(docs.sparkSession, _Index(items, config))
        match_dfs.append(
            materialize(
                map_slices(select_texts(docs), index.pairs, schema), "benchmark-items"
            )
        )
        index.release()
    return reduce(DataFrame.union, match_dfs)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Drop rows in which :func:`find_benchmark_items` finds a match, preserving all columns.

    Rows are filtered as they are read, so documents are never shuffled, regardless of how many match.
    """
    index = None
    for items in _split_benchmark(benchmark, config.index_bytes):
        if index is not None:
            # Materialize the previous pass so that only one index is in memory at a time.
            docs = materialize(docs, "decontaminated")
            index.release()
        index = _BroadcastIndex(docs.sparkSession, _Index(items, config))
        docs = docs.filter(map_texts("text", index.is_clean, "boolean"))
    return docs


def _split_benchmark(benchmark: DataFrame, index_bytes: int) -> Iterator[pa.Table]:
    """Split the items into one or more chunks, each within ``index_bytes`` when its largest item is excluded."""
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    item_bytes = F.octet_length("text") + _ITEM_OVERHEAD_BYTES
    items = materialize(
        items.withColumns({"size": item_bytes, "hash": F.xxhash64("item_id", "text")}),
        "items",
    )
    num_chunks = 1
    while True:
        chunk_id = F.pmod("hash", F.lit(num_chunks))
        chunk_sizes = items.groupBy(chunk_id).agg(
            (F.sum("size") - F.max("size")).alias("size")
        )
        max_chunk_bytes = chunk_sizes.agg(F.max("size")).first()[0] or 0
        if max_chunk_bytes <= index_bytes:
            return (
                items.filter(chunk_id == i).select("item_id", "text").toArrow()
                for i in range(num_chunks)
            )
        num_chunks = math.ceil(num_chunks * max_chunk_bytes / index_bytes)


def _shingles(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each shingle."""
    window_starts, hashes = words.windows(width)
    return words.owner[window_starts], hashes


class _BroadcastIndex:
    """A broadcast index that is deserialized once per task."""

    def __init__(self, spark: SparkSession, index: "_Index"):
        # Unlike the default broadcast pickler, cloudpickle also ships the index's code.
        self._packed = spark.sparkContext.broadcast(cloudpickle.dumps(index))
        self._index = None

    def pairs(self, batch: pa.RecordBatch) -> dict:
        text_idx, item_ids, containment = self._search(batch["text"])
        return {
            "doc_id": batch["doc_id"].take(text_idx),
            "item_id": item_ids,
            "containment": containment,
        }

    def is_clean(self, texts: pa.Array) -> pa.Array:
        return pa.array(np.bincount(self._search(texts)[0], minlength=len(texts)) == 0)

    def release(self) -> None:
        self._packed.destroy()

    def _search(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        if self._index is None:
            self._index = cloudpickle.loads(self._packed.value)
        return self._index.search(texts)


class _Index:
    """An index of benchmark items, storing their shingle sets and their MinHashes partitioned by item size."""

    def __init__(self, items: pa.Table, config: ContainmentSearch):
        self._min_containment = config.min_containment
        self._width = config.width
        self._item_ids = items["item_id"].combine_chunks()
        words = TokenizedTexts(items["text"].combine_chunks(), folded=True)
        self._short = [
            _ShortItemIndex(words, length)
            for length in np.unique(words.counts)
            if 0 < length < config.width
        ]
        item_idx, shingles = _shingles(words, config.width)
        is_first = is_first_occurrence(factorize_within_groups(item_idx, shingles))
        item_idx = item_idx[is_first]
        self._shingles = shingles[is_first]
        self._sizes = np.bincount(item_idx, minlength=items.num_rows)
        self._offsets = sizes_to_offsets(self._sizes)

        self._partitions = []
        size_bounds = 2 ** np.ceil(np.log2(self._sizes[item_idx])).astype(np.int64)
        for max_size in np.unique(size_bounds):
            mask = size_bounds == max_size
            min_size = self._sizes[item_idx[mask]].min()
            collision_prob = config.min_containment * min_size / (min_size + max_size)
            num_hashes = math.ceil(
                math.log(config.miss_probability) / math.log1p(-collision_prob)
            )
            self._partitions.append(
                _MinHashPartition(
                    item_idx[mask], self._shingles[mask], max_size, num_hashes
                )
            )

    def search(self, documents: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return the text index, item id and containment of each match."""
        words = TokenizedTexts(documents, folded=True)
        shingle_text_idx, shingles = _shingles(words, self._width)
        offsets = np.searchsorted(shingle_text_idx, np.arange(len(documents) + 1))
        text_idx, item_idx, scores = [], [], []
        for partition in self._partitions:
            for i, candidates in partition.candidates(shingles, offsets):
                containment = self._containment(
                    candidates, shingles[offsets[i] : offsets[i + 1]]
                )
                is_contained = containment >= self._min_containment
                text_idx += [i] * is_contained.sum()
                item_idx += list(candidates[is_contained])
                scores += list(containment[is_contained])
        for short_index in self._short:
            matched_texts, matched_items = short_index.matches(words)
            text_idx += list(matched_texts)
            item_idx += list(matched_items)
            scores += [1.0] * len(matched_items)
        return (
            np.array(text_idx, np.int64),
            self._item_ids.take(np.array(item_idx, np.int64)),
            np.array(scores, np.float64),
        )

    def _containment(
        self, item_idx: np.ndarray, doc_shingles: np.ndarray
    ) -> np.ndarray:
        """Return the exact fraction of each item's shingles that appear in the document."""
        candidate_idx, position = expand_groups(self._sizes[item_idx])
        in_document = np.isin(
            self._shingles[self._offsets[item_idx][candidate_idx] + position],
            doc_shingles,
        )
        return np.bincount(candidate_idx, in_document) / self._sizes[item_idx]


class _ShortItemIndex:
    """An exact-match index of items with ``length`` words (less than one shingle), sorted by whole-item hash."""

    def __init__(self, words: TokenizedTexts, length: int):
        item_idx, hashes = _shingles(words, length)
        whole_item_windows = np.flatnonzero(words.counts[item_idx] == length)
        order = whole_item_windows[np.argsort(hashes[whole_item_windows])]
        self._length = length
        self._hashes = hashes[order]
        self._items = item_idx[order]

    def matches(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and item indices of each distinct matching pair."""
        window_text_idx, hashes = _shingles(words, self._length)
        left = np.searchsorted(self._hashes, hashes)
        is_match = self._hashes.take(left, mode="clip") == hashes
        text_idx, left = np.divmod(
            np.unique(window_text_idx[is_match] * len(self._items) + left[is_match]),
            len(self._items),
        )
        match_idx, position = expand_groups(
            np.searchsorted(self._hashes, self._hashes[left], side="right") - left
        )
        return text_idx[match_idx], self._items[left[match_idx] + position]


class _MinHashPartition:
    """MinHashes of items with up to ``max_size`` shingles, stored as sorted (permutation index, value) keys."""

    def __init__(
        self, item_idx: np.ndarray, shingles: np.ndarray, max_size: int, num_hashes: int
    ):
        self._upper = max_size
        self._permutations = make_permutation_multipliers(num_hashes)
        items, starts = np.unique(item_idx, return_index=True)
        values = shingles.astype(np.uint32)
        minhashes = np.array(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in self._permutations
            ]
        )
        keys = (minhashes | np.arange(num_hashes)[:, None] << 32).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = np.tile(items.astype(np.int32), num_hashes)[order]
        # Prefilter on the low bits of each MinHash so that most passages skip the binary search.
        self._mask = 2 ** max(20, (8 * len(keys)).bit_length()) - 1
        self._may_be_key = np.zeros(self._mask + 1, bool)
        self._may_be_key[minhashes & self._mask] = True

    def candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (text index, candidate items) for each text with a passage that shares a MinHash with an item."""
        passage_text_idx, position = expand_groups(-(-np.diff(offsets) // self._upper))
        shingle_idx = (
            offsets[passage_text_idx]
            + position * self._upper
            + np.arange(min(self._upper, np.diff(offsets).max()))[:, None]
        )
        if shingle_idx.size == 0:
            return
        passages = shingles.astype(np.uint32)[
            np.minimum(shingle_idx, offsets[passage_text_idx + 1] - 1)
        ]
        text_idx, keys = [], []
        for permutation_idx, multiplier in enumerate(self._permutations):
            minhashes = (passages * multiplier).min(axis=0)
            prefilter_hits = np.flatnonzero(
                self._may_be_key.take(minhashes & self._mask)
            )
            text_idx.append(passage_text_idx[prefilter_hits])
            keys.append(
                minhashes[prefilter_hits].astype(np.int64) | permutation_idx << 32
            )
        text_idx = np.concatenate(text_idx)
        keys = np.concatenate(keys)
        left = np.searchsorted(self._keys, keys)
        right = np.searchsorted(self._keys, keys, side="right")
        text_idx, left, right = (
            text_idx[right > left],
            left[right > left],
            right[right > left],
        )
        for i in np.unique(text_idx):
            match_idx, position = expand_groups((right - left)[text_idx == i])
            yield i, np.unique(self._items[left[text_idx == i][match_idx] + position])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each contaminated document with the benchmark items it matches and their containment."""
    docs = read_corpus_table(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_items(docs, benchmark)

"""Cross-document passage deduplication, using a count-min sketch to prefilter n-grams before exact matching."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import to_binary
from tillhouse.llm.blocks import BLOCK_BYTES, BlockStore, LookupFn, assign_hash_shards
from tillhouse.llm.corpus import read_corpus_table, select_texts
from tillhouse.llm.vectors import (
    distinct,
    is_first_occurrence,
    sizes_to_offsets,
    make_permutation_multipliers,
)
from tillhouse.llm.words import TokenizedTexts

_SKETCH_DEPTH = 3
_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 13,
    ngrams_per_shard: int = 2**20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove all words covered by a ``width``-word n-gram that also occurs in a document with a smaller ``doc_id``.

    Returns ``doc_id``, the remaining ``text``, ``n_words`` and ``n_removed`` for each row. N-grams are matched against
    the original input, and whitespace around a removed passage is preserved.

    The first pass merges per-block count-min sketches, which never underestimate, so there are no false negatives. The
    sketch has one shard per ``ngrams_per_shard`` words, which keeps its error rate constant as the corpus grows. Only
    n-grams with an estimated count of at least two are then grouped by a 128-bit fingerprint.

    Rows with the same id are not deduplicated against each other. Rows with a null id keep all their words and never
    cause removals in other rows.
    """
    blocks = BlockStore(select_texts(docs), block_bytes)
    detector = _RepeatDetector(
        width,
        blocks.shard_count(ngrams_per_shard),
        (8 * ngrams_per_shard - 1).bit_length(),
    )
    sketch_flags = blocks.ask(
        detector.sketch,
        {"address": np.uint32, "count": np.uint8},
        detector.merge,
        np.bool_,
    ).stored()
    fingerprint_dtypes = {"high": np.uint64, "low": np.uint64, "doc_id": np.int64}
    duplicate_flags = blocks.ask(
        detector.suspects,
        fingerprint_dtypes,
        _is_in_earlier_document,
        np.bool_,
        [sketch_flags],
    )
    return blocks.map(
        detector.cut,
        "doc_id long, text string, n_words long, n_removed long",
        [sketch_flags, duplicate_flags],
    )


@dataclass(frozen=True)
class _RepeatDetector:
    """Per-block and per-shard deduplication steps. Each sketch shard has ``2 ** cell_bits`` counters per row."""

    width: int
    shard_count: int
    cell_bits: int

    def sketch(self, rows: pa.RecordBatch) -> tuple[np.ndarray, dict]:
        """Build a sparse sketch for one block. Each address maps to one counter in every row of its shard."""
        hashes, inverse = distinct(TokenizedTexts(rows["text"]).windows(self.width)[1])
        return assign_hash_shards(hashes, self.shard_count), {
            "address": hashes,
            "count": np.minimum(np.bincount(inverse), 2),
        }

    def merge(self, address: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Sum the block sketches and flag each address whose counters are all at least two."""
        is_repeated = np.ones(len(address), bool)
        for multiplier in make_permutation_multipliers(_SKETCH_DEPTH):
            buckets = (address * multiplier) >> (32 - self.cell_bits)
            counters = np.zeros(2**self.cell_bits, np.uint32)
            np.add.at(counters, buckets, count.astype(np.uint32))
            is_repeated &= counters[buckets] >= 2
        return is_repeated

    def suspects(
        self, rows: pa.RecordBatch, sketch_lookup: LookupFn
    ) -> tuple[np.ndarray, dict]:
        candidates = _CandidateWindows(self, rows, sketch_lookup)
        return candidates.shards, {
            "high": candidates.high,
            "low": candidates.low,
            "doc_id": candidates.first_id,
        }

    def cut(
        self, rows: pa.RecordBatch, sketch_lookup: LookupFn, duplicate_lookup: LookupFn
    ) -> dict:
        candidates = _CandidateWindows(self, rows, sketch_lookup)
        is_duplicate = duplicate_lookup(candidates.shards)[candidates.group] | (
            candidates.first_id[candidates.group] < candidates.doc_id
        )
        words = candidates.words
        is_removed = words.covered(candidates.first_words[is_duplicate], self.width)
        counts = {"n_words": words.counts, "n_removed": words.count_words(is_removed)}
        return {
            "doc_id": rows["doc_id"],
            "text": _remove_words(words, is_removed),
            **counts,
        }


class _CandidateWindows:
    """A block's n-grams that pass the sketch prefilter, grouped by fingerprint, with the minimum id per group."""

    def __init__(
        self, detector: _RepeatDetector, rows: pa.RecordBatch, sketch_lookup: LookupFn
    ):
        self.words = TokenizedTexts(rows["text"])
        ngram_starts, high = self.words.windows(detector.width)
        hashes, inverse = distinct(high)
        row_indices = self.words.owner[ngram_starts]
        has_id = rows["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        is_candidate = (
            sketch_lookup(assign_hash_shards(hashes, detector.shard_count))[inverse]
            & has_id[row_indices]
        )
        high = high[is_candidate]
        low = self.words.windows(detector.width, seed=1)[1][is_candidate]

        self.first_words = ngram_starts[is_candidate]
        self.doc_id = rows["doc_id"].fill_null(0).to_numpy()[row_indices[is_candidate]]
        self.group, self.first_id = _min_ids_by_fingerprint(high, low, self.doc_id)
        is_first_in_group = is_first_occurrence(self.group)
        self.high = high[is_first_in_group]
        self.low = low[is_first_in_group]
        self.shards = assign_hash_shards(self.high, detector.shard_count)


def _min_ids_by_fingerprint(
    high: np.ndarray, low: np.ndarray, doc_id: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group index of each fingerprint and the minimum ``doc_id`` of each group."""
    group_keys, group_indices = distinct(
        distinct(high)[1] * len(low) + distinct(low)[1]
    )
    min_ids = np.full(len(group_keys), _MAX_DOC_ID)
    np.minimum.at(min_ids, group_indices, doc_id)
    return group_indices, min_ids


def _is_in_earlier_document(
    high: np.ndarray, low: np.ndarray, doc_id: np.ndarray
) -> np.ndarray:
    group_indices, min_ids = _min_ids_by_fingerprint(high, low, doc_id)
    return min_ids[group_indices] < doc_id


def _remove_words(words: TokenizedTexts, is_removed: np.ndarray) -> pa.Array:
    """Return the texts with each contiguous run of flagged words removed."""
    run_boundaries = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    byte_offsets = np.column_stack(
        [words.starts[run_boundaries[0::2]], words.ends[run_boundaries[1::2] - 1]]
    ).ravel()
    span_lengths = np.diff(byte_offsets, prepend=0, append=len(words.data))
    drop_mask = np.repeat(np.arange(len(span_lengths)) % 2 == 1, span_lengths)
    drop_mask[words.text_starts[1:] - 1] = True
    sizes = np.diff(words.text_starts) - words.count_bytes(drop_mask)
    return to_binary(words.data[~drop_mask], sizes_to_offsets(sizes)).view(pa.string())


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, with a SHA-256 digest of its remaining words."""
    deduplicated_docs = remove_repeated_passages(read_corpus_table(spark, data_dir))
    normalized_text = F.trim(
        F.regexp_replace(
            "text", r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*", " "
        )
    )
    return deduplicated_docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )

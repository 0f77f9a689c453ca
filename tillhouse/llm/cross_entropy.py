"""Score documents for similarity to a target corpus by cross-entropy difference (Moore and Lewis, 2010)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.blocks import (
    BLOCK_BYTES,
    Answers,
    BlockStore,
    LookupFn,
    assign_range_shards,
)
from tillhouse.llm.corpus import fits_broadcast, read_corpus_table, select_texts
from tillhouse.llm.vectors import distinct, expand_groups, is_first_occurrence, mix64
from tillhouse.llm.words import TokenizedTexts
from tillhouse.session import materialize

# Special token ids. In-vocabulary words use their hash as the token id.
_BOUNDARY, _UNKNOWN = np.uint64(1), np.uint64(2)
_MIN_WORD_COUNT = 2
# Vocabulary lookup results. One block per known word gets _KNOWN_AND_FIRST, so its count is the vocabulary size.
_RARE, _KNOWN, _KNOWN_AND_FIRST = 0, 1, 2
_COUNT_PAIR_DTYPE = np.dtype((np.int64, 2))


def compute_cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    order: int = 2,
    smoothing: float = 200.0,
    ngrams_per_shard: int = 2**20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute each row's mean loss in bits per token under target and background models, and their ``difference``.

    A lower difference means the text is more similar to the rows where ``is_target`` is true. The background is the
    whole corpus. Both models count all n-grams up to ``order`` and differ only in their training data:

    - They share an uncapped vocabulary of all words that occur at least twice in the target. Other words map to one
      unknown token, and a boundary token ends each text. Words and n-grams are identified by 64-bit hashes.
    - Background counts are scaled down to the size of the target.
    - Each order is smoothed towards the next lower one with ``smoothing`` pseudo-counts; unigrams use add-one smoothing.

    Scoring is leave-one-out: a row's own n-grams are excluded from the counts, so target rows gain no advantage.

    Each row is counted and scored independently, regardless of its id. A null ``is_target`` is treated as false. If
    there are no target rows, the models are identical and every difference is 0.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    blocks = BlockStore(
        select_texts(docs, is_target=F.coalesce(is_target, F.lit(False))), block_bytes
    )
    word_shards = blocks.shard_count(ngrams_per_shard)
    vocabulary, vocabulary_size = _build_vocabulary(blocks, word_shards)
    models = _NgramModels(
        vocabulary_size,
        *_sizes(blocks),
        order,
        smoothing,
        word_shards,
        max(1, order - 1) * word_shards
    )
    request_dtypes = {"code": np.uint64, "target": np.uint32, "background": np.uint32}
    counts = blocks.ask(
        models.count,
        request_dtypes,
        _sum_counts_by_key,
        _COUNT_PAIR_DTYPE,
        [vocabulary],
        ascending=["code"],
    )
    schema = "doc_id long, n_tokens long, target_loss double, background_loss double"
    losses = blocks.map(models.score, schema, [vocabulary, counts])
    return losses.withColumn(
        "difference", F.col("target_loss") - F.col("background_loss")
    )


def _build_vocabulary(blocks: BlockStore, num_shards: int) -> tuple[Answers, int]:
    """Return vocabulary membership for each block's distinct words, and the vocabulary size.

    The vocabulary is sharded, so no single machine holds all of it.
    """

    def count_block_words(batch: pa.RecordBatch) -> tuple[np.ndarray, dict]:
        words = TokenizedTexts(batch["text"])
        word_counts = _HashCounts(words.hashes(), _get_target_mask(batch)[words.owner])
        target = np.minimum(word_counts.target, _MIN_WORD_COUNT)
        return assign_range_shards(word_counts.hashes, num_shards), {
            "word": word_counts.hashes,
            "target": target,
        }

    def classify_words(word: np.ndarray, target: np.ndarray) -> np.ndarray:
        inverse = distinct(word)[1]
        is_rare = np.bincount(inverse, target)[inverse] < _MIN_WORD_COUNT
        return np.select(
            [is_rare, is_first_occurrence(inverse)], [_RARE, _KNOWN_AND_FIRST], _KNOWN
        ).astype(np.uint8)

    request_dtypes = {"word": np.uint64, "target": np.uint8}
    vocabulary = blocks.ask(
        count_block_words, request_dtypes, classify_words, np.uint8, ascending=["word"]
    ).stored()
    first_occurrences = F.regexp_count(
        F.col("answer").cast("string"), F.lit(chr(_KNOWN_AND_FIRST))
    )
    return vocabulary, vocabulary.rows.agg(F.sum(first_occurrences)).first()[0] or 0


def _sizes(blocks: BlockStore) -> tuple[np.ndarray, np.ndarray]:
    """Return the text counts and token counts, each as a (target, background) pair."""

    def compute_block_sizes(batch: pa.RecordBatch) -> dict:
        words = TokenizedTexts(batch["text"].filter(batch["is_target"]))
        return {
            "texts": [batch.num_rows],
            "target_texts": [words.text_count],
            "target_words": [len(words.starts)],
        }

    totals = (
        blocks.map(
            compute_block_sizes, "texts long, target_texts long, target_words long"
        )
        .groupBy()
        .sum()
        .first()
    )
    num_texts, num_target_texts, num_target_words = (total or 0 for total in totals)
    text_counts = np.array([num_target_texts, num_texts])
    return text_counts, text_counts + [num_target_words, blocks.word_count]


class _HashCounts:
    """A block's distinct ``hashes``, their counts in both models, and each input's index into them (``places``).

    Hashes are ordered to reduce shuffle size. Non-target singletons come first, then target singletons, then the rest,
    so equal counts are adjacent. Within each group, hashes are sorted in ascending order to keep deltas small.
    """

    def __init__(self, hashes: np.ndarray, in_target: np.ndarray):
        unique_hashes, inverse = distinct(hashes)
        target = np.bincount(inverse[in_target], minlength=len(unique_hashes))
        background = np.bincount(inverse)
        count_group = np.where(background == 1, target, 2).astype(np.uint8)
        hash_order = np.argsort(unique_hashes)
        order = hash_order[np.argsort(count_group[hash_order], kind="stable")]
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        self.hashes = unique_hashes[order]
        self.target = target[order]
        self.background = background[order]
        self.places = rank[inverse]


@dataclass(frozen=True)
class _NgramModels:
    """Per-block n-gram counting and scoring. Counts and losses are (target, background) pairs."""

    vocabulary_size: int
    text_counts: np.ndarray
    token_counts: np.ndarray
    order: int
    smoothing: float
    word_shards: int
    ngram_shards: int

    def count(
        self, batch: pa.RecordBatch, lookup_vocabulary: LookupFn
    ) -> tuple[np.ndarray, dict]:
        _, _, ngrams = self._ngrams(batch, lookup_vocabulary)
        counts = {
            "code": ngrams.hashes,
            "target": ngrams.target,
            "background": ngrams.background,
        }
        return assign_range_shards(ngrams.hashes, self.ngram_shards), counts

    def score(
        self,
        batch: pa.RecordBatch,
        lookup_vocabulary: LookupFn,
        lookup_counts: LookupFn,
    ) -> dict:
        text_idx, position, ngrams = self._ngrams(batch, lookup_vocabulary)
        ngram_idx = ngrams.places.reshape(self.order, -1)
        counts = lookup_counts(assign_range_shards(ngrams.hashes, self.ngram_shards))
        lengths = np.bincount(text_idx)
        own_counts = [
            _count_occurrences(idx * batch.num_rows + text_idx) for idx in ngram_idx
        ]
        is_target = _get_target_mask(batch)
        target_size = (self.token_counts[0] - is_target * lengths)[text_idx]
        num_token_types = self.vocabulary_size + len((_BOUNDARY, _UNKNOWN))

        def compute_loss(model_idx: int, is_member: np.ndarray) -> np.ndarray:
            scale = target_size / np.maximum(
                self.token_counts[model_idx] - is_member * lengths[text_idx], 1
            )
            counts_by_order = (
                scale * (counts[idx, model_idx] - is_member * own)
                for idx, own in zip(ngram_idx, own_counts)
            )
            lower_counts = next(counts_by_order)
            probability = (lower_counts + 1) / (target_size + num_token_types)
            for higher_counts in counts_by_order:
                context_counts = np.where(
                    position > 0,
                    np.roll(lower_counts, 1),
                    scale * (self.text_counts[model_idx] - is_member),
                )
                probability = (higher_counts + self.smoothing * probability) / (
                    context_counts + self.smoothing
                )
                lower_counts = higher_counts
            return np.bincount(text_idx, -np.log2(probability)) / lengths

        losses = {
            "target_loss": compute_loss(0, is_target[text_idx]),
            "background_loss": compute_loss(1, np.ones(len(text_idx), bool)),
        }
        return {"doc_id": batch["doc_id"], "n_tokens": lengths, **losses}

    def _ngrams(
        self, batch: pa.RecordBatch, lookup_vocabulary: LookupFn
    ) -> tuple[np.ndarray, np.ndarray, _HashCounts]:
        """Return each token's text index and position, and the n-grams ending at each token, concatenated by order."""
        words = TokenizedTexts(batch["text"])
        word_counts = _HashCounts(words.hashes(), _get_target_mask(batch)[words.owner])
        is_rare = (
            lookup_vocabulary(assign_range_shards(word_counts.hashes, self.word_shards))
            == _RARE
        )
        word_tokens = np.where(is_rare, _UNKNOWN, word_counts.hashes)[
            word_counts.places
        ]
        tokens = np.insert(word_tokens, words.firsts[1:], _BOUNDARY)
        text_idx, position = expand_groups(words.counts + 1)
        ngram_hashes = [mix64(tokens)]
        for lag in range(1, self.order):
            lagged_tokens = np.where(position >= lag, np.roll(tokens, lag), _BOUNDARY)
            ngram_hashes.append(mix64(ngram_hashes[-1] + lagged_tokens))
        return (
            text_idx,
            position,
            _HashCounts(
                np.concatenate(ngram_hashes),
                np.tile(_get_target_mask(batch)[text_idx], self.order),
            ),
        )


def _get_target_mask(batch: pa.RecordBatch) -> np.ndarray:
    return batch["is_target"].to_numpy(zero_copy_only=False)


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    inverse = distinct(values)[1]
    return np.bincount(inverse)[inverse]


def _sum_counts_by_key(
    code: np.ndarray, target: np.ndarray, background: np.ndarray
) -> np.ndarray:
    inverse = distinct(code)[1]
    return np.column_stack(
        [np.bincount(inverse, target), np.bincount(inverse, background)]
    ).astype(np.int64)[inverse]


def likeness_to_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's cross-entropy difference, using documents labelled ``quality = 1`` as the target."""
    labels = read_corpus_table(spark, data_dir, "labels")
    good_ids = materialize(
        labels.filter("quality = 1").selectExpr("doc_id", "true AS is_good").distinct(),
        "good",
    )
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    flagged_docs = docs.join(
        F.broadcast(good_ids) if fits_broadcast(good_ids) else good_ids,
        "doc_id",
        "left",
    )
    return compute_cross_entropy_difference(flagged_docs, F.col("is_good"))

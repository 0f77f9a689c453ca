"""Document quality filtering with two heuristic rules and gradient-boosted trees over text statistics."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import to_binary, from_binary, map_texts
from tillhouse.llm.boosting import GradientBoostedTrees, fit_boosted_trees
from tillhouse.llm.corpus import read_corpus_table, sample_by_id, select_texts
from tillhouse.llm.vectors import is_first_occurrence, factorize_within_groups
from tillhouse.llm.words import TokenizedTexts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_BYTE_CLASS_MEMBERS = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!?",
    "n_stops": b".,;:",
    "n_continuations": bytes(range(0x80, 0xC0)),
}
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASS_MEMBERS.values(), 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)

# Ratio features as (numerator, denominator, monotonic constraint on the score); 0 means unconstrained.
_FEATURES = (
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_stops", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
)
_REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_VERDICT_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _REPORTED_STATISTICS),
        "base_failed boolean",
        "kept boolean",
        "score double",
    ]
)


@dataclass(frozen=True)
class QualityModel:
    forest: GradientBoostedTrees

    def verdict(self, text: Column | str = "text", min_score: float = 0.5) -> Column:
        """Return a struct column with text statistics, a quality ``score`` from 0 to 1 and a ``kept`` flag.

        The statistics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
        lines that duplicate an earlier line) and ``n_repeat_words`` (words in trigrams that occur more than once).
        Texts that are null, empty, too short or too repetitive are flagged as ``base_failed`` and never kept. The
        result depends only on the text.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            stats = _compute_text_statistics(texts)
            score = self.forest.probability(_build_features(stats))
            too_repetitive = (
                100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
            )
            base_failed = (stats["n_words"] < MIN_WORDS) | too_repetitive
            verdicts = {
                "base_failed": base_failed,
                "kept": ~base_failed & (score >= min_score),
                "score": score,
            }
            return pa.record_batch(
                {name: stats[name] for name in _REPORTED_STATISTICS} | verdicts
            ).to_struct_array()

        return map_texts(text, score_texts, _VERDICT_SCHEMA)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000, seed: int = 0
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (1 is good) on at most ``max_examples`` sampled documents.

    Labels with a null id or value are ignored, and conflicting labels for an id resolve to the lowest. Duplicate rows
    count as one example. With no training examples, the model keeps every text that passes the heuristic rules.
    """

    def serialize_features(texts: pa.Array) -> pa.Array:
        return to_binary(
            _build_features(_compute_text_statistics(texts)), np.arange(len(texts) + 1)
        )

    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    labelled_docs = select_texts(docs).join(
        F.broadcast(sample_by_id(doc_labels, max_examples, seed)), "doc_id"
    )
    examples = labelled_docs.select(
        "doc_id",
        "quality",
        map_texts("text", serialize_features, "binary").alias("features"),
    )
    sample = sample_by_id(examples.distinct(), max_examples, seed).toArrow()
    features = from_binary(sample["features"], np.float64).reshape(-1, len(_FEATURES))
    monotonic_constraints = [constraint for *_, constraint in _FEATURES]
    return QualityModel(
        fit_boosted_trees(
            features, sample["quality"].to_numpy() == 1, monotonic_constraints
        )
    )


def _compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedTexts(texts)
    byte_classes = np.frombuffer(
        words.data.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8
    )
    byte_counts = {
        name: words.count_bytes(byte_classes == class_id)
        for class_id, name in enumerate(_BYTE_CLASS_MEMBERS, 1)
    }
    word_lengths = words.ends - words.starts
    word_bytes = np.bincount(words.owner, word_lengths, words.text_count).astype(
        np.int64
    )

    trigram_starts, trigram_hashes = words.windows(3)
    trigram_ids = factorize_within_groups(words.owner[trigram_starts], trigram_hashes)
    is_repeated = words.covered(
        trigram_starts[np.bincount(trigram_ids)[trigram_ids] > 1], 3
    )

    line_ends = np.flatnonzero(words.data == ord("\n"))
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    first_word_indices = np.searchsorted(words.starts, line_starts)
    has_word = np.diff(first_word_indices, append=len(words.starts)) > 0
    first_word_indices = first_word_indices[has_word]
    line_hashes = words.span_hashes(line_starts[has_word], line_ends[has_word])
    is_first_seen = is_first_occurrence(
        factorize_within_groups(words.owner[first_word_indices], line_hashes)
    )

    return byte_counts | {
        "n_words": words.counts,
        "word_chars": word_bytes - byte_counts["n_continuations"],
        "n_short_words": words.count_words(word_lengths <= 3),
        "n_repeat_words": words.count_words(is_repeated),
        "n_lines": words.count_words(first_word_indices),
        "n_dup_lines": words.count_words(first_word_indices[~is_first_seen]),
    }


def _build_features(stats: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            stats[numerator] / np.maximum(stats[denominator], 1)
            for numerator, denominator, _ in _FEATURES
        ]
    )


def corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the corpus's documents and labels."""
    return fit_quality_model(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text statistics, quality score and filter flags for each document."""
    verdict = corpus_quality_model(spark, data_dir).verdict()
    return (
        read_corpus_table(spark, data_dir)
        .select("doc_id", verdict.alias("verdict"))
        .select("doc_id", "verdict.*")
    )

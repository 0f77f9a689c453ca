"""Toxicity scoring with a positive-unlabelled (PU) classifier trained on confirmed toxic and unlabelled texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_slices, map_texts
from tillhouse.llm.corpus import read_corpus_table, sample_by_id, select_texts
from tillhouse.llm.positive_unlabelled import TrainingExamples, fit_weights
from tillhouse.llm.vectors import (
    distinct,
    expand_groups,
    is_first_occurrence,
    factorize_within_groups,
    sigmoid,
)
from tillhouse.llm.words import TokenizedTexts
from tillhouse.session import materialize

# A term is a whole word or a byte prefix of one. Prefixes act as stems, covering word forms not seen in training.
_STEM_BYTES = (5, 7)
# Minimum lift (frequency in toxic texts relative to all texts) and minimum G statistic for a term to be selected.
_MIN_LIFT, _MIN_EVIDENCE = 4, 8
# The G statistic at which a term gets half weight, and the word count above which length normalization applies.
_HALF_EVIDENCE, _SHORT_TEXT_WORDS = 30, 100
_LABEL_COLUMNS = ("is_positive", "is_unlabelled")


@dataclass(frozen=True)
class Vocabulary:
    """A model's term hashes and the confidence weight of each term."""

    hashes: np.ndarray
    trust: np.ndarray

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features as arrays of text indices, term indices and values, ordered by text.

        Values grow with term frequency, but have a floor so that a term contributes even in a very long text.
        """
        tokens = TokenizedTexts(texts, folded=True)
        text_idx, hashes = _extract_terms(tokens)
        term_idx = (
            pc.index_in(hashes.view(np.int64), value_set=pa.array(self.hashes))
            .fill_null(-1)
            .to_numpy()
        )
        vocab_size = max(1, len(self.hashes))
        pair_codes, counts = np.unique(
            (text_idx * vocab_size + term_idx)[term_idx >= 0], return_counts=True
        )
        text_idx, term_idx = np.divmod(pair_codes, vocab_size)
        length_norm = np.sqrt(
            _SHORT_TEXT_WORDS / np.maximum(tokens.counts[text_idx], _SHORT_TEXT_WORDS)
        )
        return (
            text_idx,
            term_idx,
            np.sqrt(counts) * (0.25 + length_norm) * self.trust[term_idx],
        )


@dataclass(frozen=True)
class ToxicityModel:
    terms: Vocabulary
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Score toxicity from 0 to 1 using only the text. Null or empty text gets the lowest, bias-only score."""

        def score_slice(texts: pa.Array) -> pa.Array:
            text_idx, term_idx, values = self.terms.features(texts)
            return pa.array(
                sigmoid(
                    self.bias
                    + np.bincount(text_idx, values * self.weights[term_idx], len(texts))
                )
            )

        return map_texts(text, score_slice, "double")


def fit_toxicity_model(
    docs: DataFrame,
    positives: DataFrame,
    prior: float,
    max_positives: int = 10_000,
    max_unlabelled: int = 30_000,
    max_terms: int = 4096,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model from the confirmed toxic ``doc_id`` values in ``positives`` and the overall toxic rate ``prior``.

    No negative labels are required. Training samples at most ``max_positives`` positives and ``max_unlabelled``
    documents from the whole corpus, and uses the ``max_terms`` most discriminative terms.

    Rows with a null id are excluded, and duplicate ids keep the text that sorts first. If there are no positives,
    every text scores ``prior``.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must be between 0 and 1")

    def sample_ids(df: DataFrame, size: int, is_positive: bool) -> DataFrame:
        ids = sample_by_id(
            df.select(F.col("doc_id").cast("long")).dropna().distinct(), size, seed
        )
        return ids.withColumn("is_positive", F.lit(is_positive))

    labels = (
        sample_ids(positives, max_positives, True)
        .union(sample_ids(docs, max_unlabelled, False))
        .groupBy("doc_id")
    )
    labels = labels.agg(
        F.max("is_positive").alias("is_positive"),
        (~F.min("is_positive")).alias("is_unlabelled"),
    )
    sample = (
        select_texts(docs)
        .join(F.broadcast(labels), "doc_id")
        .groupBy(*labels.columns)
        .agg(F.min("text").alias("text"))
    )
    sample = materialize(sample, "examples")
    vocab = _select_discriminative_terms(sample, max_terms)
    return ToxicityModel(
        vocab, *fit_weights(_build_training_examples(sample, vocab), prior)
    )


def _extract_terms(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each term occurrence."""
    text_indices = [tokens.owner]
    hashes = [tokens.hashes()]
    for stem_length in _STEM_BYTES:
        is_long_enough = tokens.ends - tokens.starts >= stem_length
        starts = tokens.starts[is_long_enough]
        text_indices.append(tokens.owner[is_long_enough])
        hashes.append(
            tokens.span_hashes(starts, starts + stem_length, seed=stem_length)
        )
    return np.concatenate(text_indices), np.concatenate(hashes)


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> Vocabulary:
    """Select terms that are overrepresented in positive texts relative to unlabelled ones, by document frequency."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> dict:
        text_idx, hashes = _extract_terms(TokenizedTexts(batch["text"], folded=True))
        is_first = is_first_occurrence(factorize_within_groups(text_idx, hashes))
        terms, codes = distinct(hashes[is_first])
        masks = {
            label: batch[label].to_numpy(zero_copy_only=False)[text_idx[is_first]]
            for label in _LABEL_COLUMNS
        }
        counts = {
            label: np.bincount(codes[masks[label]], minlength=len(terms))
            for label in _LABEL_COLUMNS
        }
        return {"term": terms.view(np.int64), **counts}

    num_positives, num_unlabelled = sample.agg(*map(F.count_if, _LABEL_COLUMNS)).first()
    counts = map_slices(
        sample, count_doc_frequencies, "term long, is_positive long, is_unlabelled long"
    ).groupBy("term")
    observed = F.sum("is_positive")
    expected = F.greatest(F.sum("is_unlabelled"), F.lit(1)) * (
        num_positives / max(1, num_unlabelled)
    )
    g_stat = F.when(
        observed > _MIN_LIFT * expected,
        2 * (observed * F.log(observed / expected) - observed + expected),
    )
    significant_terms = counts.agg(g_stat.alias("evidence")).filter(
        F.col("evidence") >= _MIN_EVIDENCE
    )
    top_terms = (
        significant_terms.orderBy(F.desc("evidence"), "term").limit(max_terms).toArrow()
    )
    g_values = top_terms["evidence"].to_numpy()
    return Vocabulary(
        top_terms["term"].to_numpy(), g_values / (g_values + _HALF_EVIDENCE)
    )


def _build_training_examples(sample: DataFrame, vocab: Vocabulary) -> TrainingExamples:
    def featurize_batch(batch: pa.RecordBatch) -> dict:
        text_idx, term_idx, values = vocab.features(batch["text"])
        offsets = np.searchsorted(text_idx, np.arange(batch.num_rows + 1))
        flat_arrays = {
            "numbers": term_idx.astype(np.int32),
            "values": values.astype(np.float32),
        }
        list_arrays = {
            name: pa.ListArray.from_arrays(offsets, array)
            for name, array in flat_arrays.items()
        }
        return {name: batch[name] for name in ("doc_id", *_LABEL_COLUMNS)} | list_arrays

    schema = "doc_id long, is_positive boolean, is_unlabelled boolean, numbers array<int>, values array<float>"
    table = map_slices(sample, featurize_batch, schema).toArrow().sort_by("doc_id")
    text_idx = expand_groups(pc.list_value_length(table["numbers"]).to_numpy())[0]
    term_idx, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("numbers", "values")
    )
    return TrainingExamples(
        text_idx,
        term_idx,
        values,
        len(vocab.hashes),
        *(table[label].to_numpy() for label in _LABEL_COLUMNS),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A fifth of the ids are ``held_out``, with their labels excluded from training.

    Of the remaining labels, toxic ones are the positive examples and clean ones are only used to estimate the prior.
    """
    docs = read_corpus_table(spark, data_dir)
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .dropna()
        .filter(~held_out)
    )
    prior = labels.selectExpr("(count_if(toxic = 1) + 0.1D) / (count(*) + 1)").first()[
        0
    ]
    score = fit_toxicity_model(docs, labels.filter("toxic = 1"), prior).score()
    scores = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

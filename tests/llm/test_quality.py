import random
from collections import Counter

import numpy as np

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    make_ngrams,
    split_words,
)
from tillhouse.llm.boosting import fit_boosted_trees
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.quality import fit_quality_model, quality_verdicts

LABELS_SCHEMA = "doc_id long, quality int"


def compute_expected_statistics(text):
    words = split_words(text)
    trigrams = make_ngrams(words, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_verdict_uses_only_statistics_without_labels(spark):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices(["a", "é#", " ", " ", "\n", "\r", "<|>"], k=length))
        for length in range(300)
    ]
    texts += [
        generate_text(1, 49),
        generate_text(1, 50),
        *("la " * count + generate_text(2, 30, "ku ri sa vu") for count in (30, 31)),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs_df = create_documents_df(spark, rows)
    verdicts = docs_df.select(
        "doc_id",
        fit_quality_model(docs_df, spark.createDataFrame([], LABELS_SCHEMA)).verdict(),
    ).collect()
    expected = Counter(
        (doc_id, compute_expected_statistics(text)) for doc_id, text in rows
    )
    assert Counter((doc_id, verdict[:6]) for doc_id, verdict in verdicts) == expected
    assert all(verdict.kept != verdict.base_failed for _, verdict in verdicts)


def test_handles_edge_case_labels_and_empty_corpus(spark):
    labels_df = spark.createDataFrame(
        [(907, 1), (907, 0), (None, 1), (900, None), (906, 1), (5, 0)], LABELS_SCHEMA
    )
    model = fit_quality_model(create_documents_df(spark, EDGE_CASE_ROWS), labels_df)
    assert model.forest.base == np.log(2 / 3)
    empty_df = create_documents_df(spark, [])
    assert (
        empty_df.select(fit_quality_model(empty_df, labels_df).verdict()).collect()
        == []
    )


def test_held_out_verdicts_match_sample_corpus_labels(spark, shop):
    docs_df = read_corpus_table(spark, shop)
    labels_df = read_corpus_table(spark, shop, "labels")
    model = fit_quality_model(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_examples=150
    )
    held_out = (
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .select("quality", model.verdict())
        .collect()
    )
    is_correct = [
        verdict.kept == (quality == 1)
        for quality, verdict in held_out
        if not verdict.base_failed
    ]
    assert np.mean(is_correct) > 0.98
    verdicts = quality_verdicts(spark, shop).collect()
    assert len(verdicts) == docs_df.count() and not any(
        row.kept and row.base_failed for row in verdicts
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    forest = fit_boosted_trees(features[:2000], labels[:2000], [0, 0, 0])
    assert np.mean((forest.probability(features[2000:]) > 0.5) == labels[2000:]) > 0.97


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(1)
    features = rng.random((2000, 3))
    labels = (
        np.sin(9 * features[:, 0])
        + np.cos(7 * features[:, 1])
        + features[:, 2]
        + rng.normal(size=2000)
        > 0
    )
    forest = fit_boosted_trees(features, labels, [1, -1, 0], depth=4)
    for feature_index, direction in ((0, 1), (1, -1)):
        increased_features = features + np.eye(3)[feature_index] * rng.random((2000, 1))
        change = direction * (
            forest.probability(increased_features) - forest.probability(features)
        )
        assert change.min() >= -1e-12 and change.max() > 0

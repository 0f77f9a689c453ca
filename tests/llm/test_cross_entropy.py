import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.tasks import job_group, get_task_metrics
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.cross_entropy import (
    compute_cross_entropy_difference,
    likeness_to_good_documents,
)

IS_TARGET = "source = 'target'"


def brute_force_cross_entropy(rows, order, smoothing):
    """Yield each row's token count and leave-one-out losses under the target and background models."""
    target_word_counts = Counter(
        word
        for _, text, source in rows
        if source == "target"
        for word in split_words(text)
    )
    vocabulary = {word for word, count in target_word_counts.items() if count >= 2}

    def extract_ngrams(text):
        tokens = (
            [" "] * (order - 1)
            + [word if word in vocabulary else "" for word in split_words(text)]
            + [" "]
        )
        return [
            tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)
        ]

    doc_counts = [
        Counter(
            ngram[start:] for ngram in extract_ngrams(text) for start in range(order)
        )
        for _, text, _ in rows
    ]
    background_counts = sum(doc_counts, Counter())
    target_counts = sum(
        (counts for counts, row in zip(doc_counts, rows) if row[2] == "target"),
        Counter(),
    )

    def compute_loss(text, counts, target_size):
        context_counts = Counter()
        for ngram, count in counts.items():
            context_counts[ngram[:-1]] += count
        scale = target_size / max(context_counts[()], 1)
        token_losses = []
        for ngram in extract_ngrams(text):
            prob = (scale * counts[ngram[-1:]] + 1) / (
                target_size + len(vocabulary) + 2
            )
            for suffix in (ngram[-length:] for length in range(2, order + 1)):
                prob = (scale * counts[suffix] + smoothing * prob) / (
                    scale * context_counts[suffix[:-1]] + smoothing
                )
            token_losses.append(-math.log2(prob))
        return sum(token_losses) / len(token_losses)

    for (_, text, source), counts in zip(rows, doc_counts):
        other_target_counts = (
            target_counts - counts if source == "target" else target_counts
        )
        target_size = sum(
            count for ngram, count in other_target_counts.items() if len(ngram) == 1
        )
        yield len(extract_ngrams(text)), compute_loss(
            text, other_target_counts, target_size
        ), compute_loss(text, background_counts - counts, target_size)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_leave_one_out_models(with_other_cases, order):
    def check(spark, order):
        rows = [
            (doc_id, generate_text(doc_id, 80, "ba de"), "target")
            for doc_id in range(8)
        ]
        rows += [
            (doc_id, generate_text(doc_id, 80, "de fi"), None)
            for doc_id in range(8, 20)
        ]
        rows += [(20, None, "target"), *((*row, "web") for row in EDGE_CASE_ROWS)]
        options = {"smoothing": 3.0, "ngrams_per_shard": 5000, "block_bytes": 2000}
        scores = compute_cross_entropy_difference(
            create_documents_df(spark, rows), F.expr(IS_TARGET), order, **options
        ).collect()
        assert Counter(row.doc_id for row in scores) == Counter(row[0] for row in rows)
        actual = [row[1:4] for row in scores]
        expected = list(brute_force_cross_entropy(rows, order, 3.0))
        assert np.allclose(
            sorted(np.round(actual, 8).tolist()), sorted(np.round(expected, 8).tolist())
        )
        differences = {row.doc_id: row.difference for row in scores}
        assert max(differences[doc_id] for doc_id in range(8)) < min(
            differences[doc_id] for doc_id in range(8, 20)
        )

    with_other_cases(check)


def test_large_target_vocabulary_includes_every_word_seen_twice(spark):
    num_texts = 2200
    num_words = 1000
    smoothing = 200.0
    words_expr = f"transform(sequence(1, {num_words}), place -> concat('w', id % {num_texts} * {num_words} + place))"
    duplicated_df = spark.range(2 * num_texts).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    scores = compute_cross_entropy_difference(
        duplicated_df, F.lit(True), smoothing=smoothing
    ).collect()

    num_other_docs = 2 * num_texts - 1

    def compute_token_loss(token_count, context_count):
        """Return the loss in bits. With the row held out, its words and bigrams each occur once, in its duplicate."""
        unigram_prob = (token_count + 1) / (
            num_other_docs * (num_words + 1) + num_texts * num_words + 2
        )
        return -math.log2((1 + smoothing * unigram_prob) / (context_count + smoothing))

    expected = (
        compute_token_loss(1, num_other_docs)
        + (num_words - 1) * compute_token_loss(1, 1)
        + compute_token_loss(num_other_docs, 1)
    ) / (num_words + 1)
    assert len(scores) == 2 * num_texts
    assert np.allclose(
        [row.target_loss for row in scores], expected, rtol=1e-10, atol=0
    )


def test_shuffle_writes_fewer_bytes_than_raw_word_and_ngram_hashes(spark):
    num_texts, num_words = 300, 1000
    words_expr = f"transform(sequence(1, {num_words}), place -> concat('w', id % {num_texts} * {num_words} + place))"
    duplicated_df = spark.range(2 * num_texts, numPartitions=2).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    with job_group(spark) as group:
        assert (
            len(compute_cross_entropy_difference(duplicated_df, F.lit(True)).collect())
            == 2 * num_texts
        )
    # Each word is looked up three times: in the vocabulary, as a unigram and as the last token of a bigram.
    hash_bytes = 3 * 8 * 2 * num_texts * num_words
    assert (
        0
        < sum(
            task.shuffleWriteMetrics().bytesWritten()
            for task in get_task_metrics(spark, group)
        )
        < 0.9 * hash_bytes
    )


def test_scores_blocks_with_no_words(spark):
    rows = [(0, None, "target"), (1, " ", "target"), (2, "", "web")]
    scores = sorted(
        compute_cross_entropy_difference(
            create_documents_df(spark, rows), F.expr(IS_TARGET)
        ).collect()
    )
    assert np.allclose(
        [row[1:4] for row in scores], list(brute_force_cross_entropy(rows, 2, 200.0))
    )


def test_difference_is_zero_without_target_documents(spark):
    scores_df = compute_cross_entropy_difference(
        create_documents_df(spark, EDGE_CASE_ROWS), F.expr(IS_TARGET)
    )
    assert [row.difference for row in scores_df.collect()] == [0] * len(EDGE_CASE_ROWS)
    assert (
        compute_cross_entropy_difference(
            create_documents_df(spark, []), F.expr(IS_TARGET)
        ).collect()
        == []
    )


def test_low_quality_sample_documents_have_higher_cross_entropy_difference(spark, shop):
    scores = (
        likeness_to_good_documents(spark, shop)
        .join(read_corpus_table(spark, shop, "labels"), "doc_id")
        .collect()
    )
    low_quality, high_quality = (
        np.array([row.difference for row in scores if row.quality == label])
        for label in (0, 1)
    )
    assert (low_quality[:, None] > high_quality).mean() > 0.75

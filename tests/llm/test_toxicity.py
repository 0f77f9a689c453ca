import random
import zlib

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.positive_unlabelled import TrainingExamples, compute_risk_gradients
from tillhouse.llm.toxicity import fit_toxicity_model, toxicity_scores

# Nonsense words that stand in for insults.
INSULTS = ["zorg", "blorth", "quaxil", "snerk"]


def ids(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


def test_detects_unlabelled_toxic_documents(spark):
    rng = random.Random(9)
    rows = [
        (
            n,
            generate_text(n, 80)
            + " "
            + " ".join(rng.sample(INSULTS, 2 if n % 5 == 0 else 0)),
        )
        for n in range(1000)
    ]
    docs_df = create_documents_df(spark, rows + EDGE_CASE_ROWS)
    model = fit_toxicity_model(
        docs_df, ids(spark, [*range(0, 400, 5), 0, None, 5000]), prior=0.2
    )
    unseen_rows = [
        (-1, generate_text(1, 20_000) + " ZORG! Blorth, quaxil snerk." * 3),
        (-2, generate_text(1, 20_000)),
        (-3, None),
    ]
    scores = dict(
        create_documents_df(spark, rows + unseen_rows)
        .select("doc_id", model.score())
        .collect()
    )
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == {
        -1,
        *range(0, 1000, 5),
    }
    assert 0 <= scores[-3] == min(scores.values())


def test_scores_equal_prior_without_positive_labels(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    empty_df = create_documents_df(spark, [])
    scores = docs_df.select(
        fit_toxicity_model(docs_df, ids(spark, []), prior=0.1).score()
    ).collect()
    assert [row[0] for row in scores] == pytest.approx([0.1] * len(EDGE_CASE_ROWS))
    assert (
        empty_df.select(
            fit_toxicity_model(empty_df, ids(spark, [1]), prior=0.1).score()
        ).collect()
        == []
    )


def test_gradient_follows_corrected_risk_unless_negative_class_risk_is_below_zero():
    empty_array = np.array([], int)
    is_positive = np.array([True, False, False])
    examples = TrainingExamples(
        empty_array, empty_array, empty_array, 0, is_positive, ~is_positive
    )

    def compute_negative_risk(margins):
        return np.logaddexp(0, margins[1:]).mean() - 0.3 * np.logaddexp(0, margins[0])

    def compute_numerical_gradient(risk_fn, margins):
        return [
            (risk_fn(margins + step) - risk_fn(margins - step)) / 2e-6
            for step in 1e-6 * np.eye(3)
        ]

    moderate_margins = np.array([1.0, 0.5, -2])
    overfit_margins = np.array([9.0, -4, -5])
    total_risk_gradient = compute_numerical_gradient(
        lambda margins: 0.3 * np.logaddexp(0, -margins[0])
        + compute_negative_risk(margins),
        moderate_margins,
    )
    assert compute_risk_gradients(moderate_margins, examples, 0.3) == pytest.approx(
        total_risk_gradient, abs=1e-6
    )
    assert -compute_risk_gradients(overfit_margins, examples, 0.3) == pytest.approx(
        compute_numerical_gradient(compute_negative_risk, overfit_margins), abs=1e-6
    )


def test_held_out_predictions_match_sample_corpus_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scores = (
        toxicity_scores(spark, data_dir)
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    clean_predictions, toxic_predictions = (
        [row.predicted for row in scores if row.held_out and row.toxic == label]
        for label in (0, 1)
    )
    assert np.mean(toxic_predictions) > 0.9 and np.mean(clean_predictions) < 0.02

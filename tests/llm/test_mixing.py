import random
from collections import Counter

import numpy as np
import pytest

from tests.comparing import get_executed_plan
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, split_words
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.cube import run_flight_phase, run_landing_phase
from tillhouse.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    plan_mix,
    source_mix_report,
)
from tillhouse.session import materialize


def compute_expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)
    }
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        sources_over_cap = [
            source
            for source in uncapped_weights
            if allocations[source] > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return targets | allocations
        for source in sources_over_cap:
            targets[source] = 2 * sizes[source]
            del uncapped_weights[source]


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    sizes = np.array([900.0, 400, 300, 120, 80, 80, 80, 30, 10, 0])
    inclusion_probs = np.linspace(0.1, 0.8, 10)
    balancing_vars = np.column_stack([np.ones(10), sizes])
    results = np.array(
        [
            run_flight_phase(
                inclusion_probs, balancing_vars, np.random.default_rng(seed)
            )
            for seed in range(1500)
        ]
    )
    assert np.allclose(results @ balancing_vars, inclusion_probs @ balancing_vars)
    assert (np.count_nonzero(results % 1, axis=1) <= 2).all()
    assert np.abs(results.mean(axis=0) - inclusion_probs).max() < 0.04


def test_flight_phase_with_equal_sizes_leaves_at_most_one_fractional_unit():
    result = run_flight_phase(
        np.full(9, 0.5), np.ones((9, 2)), np.random.default_rng(0)
    )
    assert sorted(result) == pytest.approx([0] * 4 + [0.5] + [1] * 4)


def test_landing_phase_selects_rounding_closest_to_total():
    assert run_landing_phase(
        np.array([1, 0.3, 0.6, 0]), np.array([5, 100, 40, 7])
    ).tolist() == [1, 0, 1, 0]


def test_sample_corpus_mix_meets_redistributed_targets(spark, shop):
    docs_by_id = {row.doc_id: row for row in read_corpus_table(spark, shop).collect()}
    sizes, sampled_sizes = Counter(), Counter()
    for doc in docs_by_id.values():
        sizes[doc.source] += len(split_words(doc.text))
    targets = compute_expected_targets(sizes)
    report = source_mix_report(spark, shop).collect()
    assert sorted(row.doc_id for row in report) == sorted(docs_by_id)
    for row in report:
        assert (row["size"], row.source_size) == (
            len(split_words(docs_by_id[row.doc_id].text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row["size"], 2 * row["size"])
        sampled_sizes[row.source] += row.taken
    max_doc_sizes = {
        source: max(row["size"] for row in report if row.source == source)
        for source in targets
    }
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )
    assert (
        np.median(
            [
                abs(sampled_sizes[source] / target - 1)
                for source, target in targets.items()
            ]
        )
        < 0.005
    )


def test_pooled_flight_phases_balance_skewed_source_regardless_of_order_and_partitioning(
    spark,
):
    rng = random.Random(1)
    rows = [
        (doc_id, "w " * rng.randint(1, 60), "hot" if doc_id % 3 else None)
        for doc_id in range(600)
    ]
    weights_df = spark.createDataFrame(
        [("hot", 1), (None, 2), ("absent", 9)], "source string, weight int"
    )
    plans = [
        plan_mix(
            create_documents_df(spark, input_rows, partitions),
            weights_df,
            total_share=0.7,
            block_units=16,
        ).collect()
        for input_rows, partitions in ((rows, 1), (rows[::-1], 5))
    ]
    assert sorted(plans[0]) == sorted(plans[1])
    for source in ("hot", None):
        source_rows = [row for row in plans[0] if row.source == source]
        assert (
            abs(
                sum(row.copies * row["size"] for row in source_rows)
                - source_rows[0].target
            )
            <= 30
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - len(source_rows) * source_rows[0].target / source_rows[0].source_size
            )
            < 2
        )


def test_mix_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(5, "a b c", None)] * 40,
        (6, "", "empty"),
        (7, "x y", "Zeta"),
        (8, "x y z", "é"),
    ]
    docs = create_documents_df(spark, rows)
    weights_df = assign_cyclic_weights(docs)
    assert dict(weights_df.collect()) == {
        "Zeta": 5,
        "empty": 2,
        "web": 1,
        "é": 5,
        None: 2,
    }
    plan_df = plan_mix(docs, weights_df)
    assert sum(row.rows for row in plan_df.collect()) == len(rows)
    mix_df = apply_mix(docs, plan_df)
    assert mix_df.columns == [*docs.columns, "copy"]
    copies = Counter(row.doc_id for row in mix_df.collect())
    assert [copies[doc_id] for doc_id in (5, 6, 7, 8)] == [80, 0, 2, 2]


def test_apply_mix_shuffles_documents_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = create_documents_df(spark, [(1, "a"), (2, "b c")])
    plan_df = materialize(plan_mix(docs, assign_cyclic_weights(docs)), "plan")
    assert get_executed_plan(apply_mix(docs, plan_df)).count(
        "Exchange hashpartitioning("
    ) == len([plan_df, docs])


def test_empty_input_returns_empty_mix(spark):
    docs = create_documents_df(spark, [])
    assert apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs))).collect() == []

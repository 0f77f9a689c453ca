from collections import Counter
from itertools import combinations

import pytest

from tests.comparing import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    make_ngrams,
    split_words,
)
from tillhouse.llm.chosen_paths import ChosenPathSearch
from tillhouse.llm.corpus import MAX_BROADCAST_KEYS, read_corpus_table
from tillhouse.llm.similarity import (
    drop_near_duplicates,
    near_duplicate_classes,
    cluster_near_duplicates,
)


def brute_force_clusters(rows, threshold=0.8):
    shingle_sets = [
        set(make_ngrams(split_words(text), 5)) or {tuple(split_words(text))}
        for _, text in rows
    ]
    clusters = [{index} for index in range(len(rows))]
    link_counts = Counter()
    for i, j in combinations(range(len(rows)), 2):
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        if (
            intersection_size
            / (len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size)
            >= threshold
        ):
            link_counts.update((i, j))
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    member_doc_ids = [
        [rows[member][0] for member in members if rows[member][0] is not None]
        for members in clusters
    ]
    return Counter(
        (row[0], min(member_doc_ids[index], default=None), link_counts[index])
        for index, row in enumerate(rows)
    )


def make_near_duplicate_corpus():
    """Yield a large near-duplicate cluster, a transitive chain, exact duplicates, and texts that only share a passage."""
    yield from (
        replace_random_words(generate_text(1, 150), seed, 1 + seed % 3)
        for seed in range(120)
    )
    chain_words = generate_text(2, 400).split()
    yield from (
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)
    )
    yield from [generate_text(3, 40)] * 30 + [
        generate_text(3, 40).replace(" ", "\n"),
        generate_text(3, 44),
        "a b",
        "a  b",
        "b a",
    ]
    yield from (
        f"{generate_text(4, 60)} {generate_text(seed, 30)}" for seed in range(500, 560)
    )


@pytest.mark.parametrize(
    "threshold, stripe_texts, max_keys",
    [(0.8, 512, "1000"), (0.8, 25, "0"), (0.5, 512, "1000")],
)
def test_clusters_and_link_counts_match_brute_force(
    with_other_cases, threshold, stripe_texts, max_keys
):
    def check(spark, threshold, stripe_texts, max_keys):
        spark.conf.set(MAX_BROADCAST_KEYS, max_keys)
        rows = (
            [
                ((index * 37) % 401, text)
                for index, text in enumerate(make_near_duplicate_corpus())
            ]
            + EDGE_CASE_ROWS
            + [(None, "alone")]
        )
        clusters_df = cluster_near_duplicates(
            create_documents_df(spark, rows),
            ChosenPathSearch(threshold),
            stripe_texts=stripe_texts,
        )
        expected = brute_force_clusters(rows, threshold)
        assert to_multiset(clusters_df) == expected
        deduplicated_rows = drop_near_duplicates(
            create_documents_df(spark, rows),
            ChosenPathSearch(threshold),
            stripe_texts=stripe_texts,
        ).collect()
        # Two unrelated documents share doc_id 907.
        assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
            [*{cluster_id for _, cluster_id, _ in expected}, 907]
        )

    with_other_cases(check)


@pytest.mark.parametrize("recall", [0.9, 0.9999])
def test_meets_target_recall_for_pairs_at_threshold(with_other_cases, recall):
    def check(spark, recall):
        rows = [
            (2 * seed + side, generate_text(seed, 84 + 20 * side))
            for seed in range(1000)
            for side in (0, 1)
        ]
        clusters_df = cluster_near_duplicates(
            create_documents_df(spark, rows), ChosenPathSearch(recall=recall)
        )
        assert clusters_df.filter("n_links = 1").count() >= recall * len(rows)

    with_other_cases(check)


def test_higher_recall_requires_more_runs():
    assert (
        ChosenPathSearch(threshold=1).runs()
        == 1
        < ChosenPathSearch(recall=0.9).runs()
        < ChosenPathSearch().runs()
    )


def test_sample_corpus_clusters_match_brute_force(spark, shop):
    rows = read_corpus_table(spark, shop).select("doc_id", "text").collect()
    assert to_multiset(near_duplicate_classes(spark, shop)) == brute_force_clusters(
        rows
    )


def test_keeps_one_row_per_cluster(spark):
    docs_df = create_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (3, generate_text(908, 72)),
            (None, "no id"),
            (None, "no id"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [900, 903, 904, 905, 906, 907, 3, -(2**63), None]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []

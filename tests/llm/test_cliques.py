from itertools import combinations

import pytest

from tests.llm.corpora import (
    replace_random_words,
    generate_text,
    make_ngrams,
    split_words,
)
from tillhouse.llm.cliques import find_cliques, count_clique_links

DENSE_CELLS_SCHEMA = (
    "cell long, cut_into long, stripe long, node long, copies long, text string"
)


def make_dense_cell_rows(cell, texts, stripes=(0, 1, 2)):
    return [
        (cell, 4, stripes[n % len(stripes)], 1000 * cell + n, 1 + n % 2, text)
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_all_clique_pairs_meet_jaccard_threshold(spark, threshold):
    texts = [
        replace_random_words(generate_text(1, 300), seed, seed % 12)
        + f" {generate_text(seed, seed % 5 * 9)}"
        for seed in range(90)
    ]
    texts += [
        "",
        "one",
        generate_text(1, 200),
        f"{generate_text(1, 300)} {generate_text(1, 300)}",
    ]
    members = [
        row.node
        for row in find_cliques(
            spark.createDataFrame(make_dense_cell_rows(0, texts), DENSE_CELLS_SCHEMA),
            threshold,
            5,
        ).collect()
    ]
    shingle_sets = [set(make_ngrams(split_words(texts[node]), 5)) for node in members]
    assert 10 < len(members) < len(texts)
    assert all(
        len(left & right) / len(left | right) >= threshold
        for left, right in combinations(shingle_sets, 2)
    )


def test_near_duplicates_form_one_clique_and_unrelated_texts_form_none(spark):
    near_duplicates = [
        replace_random_words(generate_text(1, 120), seed, 1) for seed in range(40)
    ]
    rows = make_dense_cell_rows(0, near_duplicates) + make_dense_cell_rows(
        1, [generate_text(seed, 120) for seed in range(9)]
    )
    # A cell whose first stripe is empty has no core, so it yields no clique.
    rows += make_dense_cell_rows(2, near_duplicates, stripes=(1, 2))
    links_df = count_clique_links(
        find_cliques(spark.createDataFrame(rows, DENSE_CELLS_SCHEMA), 0.8, 5)
    )
    assert sorted(links_df.collect()) == [
        (node, 0, 59 - node % 2) for node in range(40)
    ]

import re
import string
from collections import Counter

import pytest

from tests.comparing import to_multiset, get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    make_ngrams,
    split_words,
)
from tillhouse.llm.contamination import (
    ContainmentSearch,
    benchmark_leaks,
    decontaminate,
    find_benchmark_items,
)
from tillhouse.llm.corpus import read_corpus_table

BENCHMARK_ITEMS = [
    (item_id, generate_text(100 + item_id, length))
    for item_id, length in enumerate((5, 6, 9, 14, 21, 37, 54, 130, 700))
]
EDGE_CASE_ITEMS = [
    BENCHMARK_ITEMS[3],
    (None, generate_text(907, 60)),
    (20, None),
    (21, ""),
    (22, "one"),
    (23, BENCHMARK_ITEMS[4][1]),
]


def split_normalized_words(text):
    normalized = re.sub(
        f"[{re.escape(string.punctuation)} -‿]", " ", (text or "").lower()
    )
    return split_words(normalized)


def brute_force_containment(rows, items, threshold=0.8):
    items = [
        (item_id, words, min(5, len(words)))
        for item_id, text in set(items)
        if (words := split_normalized_words(text))
    ]
    scores = []
    for width in {width for _, _, width in items}:
        item_shingles = [
            (item_id, set(make_ngrams(words, width)))
            for item_id, words, item_width in items
            if item_width == width
        ]
        doc_shingles = [
            (doc_id, set(make_ngrams(split_normalized_words(text), width)))
            for doc_id, text in rows
        ]
        scores += [
            (doc_id, item_id, len(item & doc) / len(item))
            for doc_id, doc in doc_shingles
            for item_id, item in item_shingles
        ]
    return Counter(
        (doc_id, item_id, round(score, 12))
        for doc_id, item_id, score in scores
        if score >= threshold
    )


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def generate_contaminated_texts():
    for item_id, item in BENCHMARK_ITEMS:
        words = item.split()
        filler = generate_text(item_id, 3000)
        yield f"{filler} {item}"
        yield f"{item.upper().replace(' ', ', ')}. {filler}"
        yield f"{filler} {replace_random_words(item, item_id, 1)} {filler}"
        yield " ".join([*words[: len(words) // 2], filler, *words[len(words) // 2 :]])
        yield " ".join(words[: 4 + (len(words) - 4) * 4 // 5])
    yield f" {generate_text(0, 70)} ".join(
        map(" ".join, make_ngrams(BENCHMARK_ITEMS[6][1].split(), 5))
    )


@pytest.mark.parametrize("threshold, index_bytes", [(0.8, 2**20), (0.4, 2000)])
def test_containment_search_matches_brute_force(spark, threshold, index_bytes):
    rows = [*enumerate(generate_contaminated_texts()), *EDGE_CASE_ROWS]
    items = BENCHMARK_ITEMS + EDGE_CASE_ITEMS
    search = ContainmentSearch(threshold, index_bytes=index_bytes)
    matches_df = find_benchmark_items(
        create_documents_df(spark, rows), create_benchmark_df(spark, items), search
    )
    assert to_multiset(matches_df) == brute_force_containment(rows, items, threshold)


def test_items_shorter_than_a_shingle_require_full_phrase_match(spark):
    short_items = ["kumé", "ba de", "Ba, DE!", "fi go la", "no pu ri sa", "?!"]
    texts = [
        "KUMÉ",
        f"{generate_text(1, 50, 'vu we')} ba de; ba de fi go la",
        "no pu ri sa",
        "de ba kuméba no pu ri",
        "sa fi",
    ]
    docs = create_documents_df(spark, enumerate(texts), partitions=1)
    benchmark_df = create_benchmark_df(spark, list(enumerate(short_items)))
    expected = [(0, 0, 1.0), (1, 1, 1.0), (1, 2, 1.0), (1, 3, 1.0), (2, 4, 1.0)]
    assert to_multiset(find_benchmark_items(docs, benchmark_df)) == Counter(expected)
    assert sorted(
        row.doc_id for row in decontaminate(docs, benchmark_df).collect()
    ) == [3, 4]


def test_sample_corpus_leaks_match_brute_force(spark, shop):
    rows = read_corpus_table(spark, shop).select("doc_id", "text").collect()
    expected = brute_force_containment(
        rows, read_corpus_table(spark, shop, "benchmark").collect()
    )
    assert expected and to_multiset(benchmark_leaks(spark, shop)) == expected


@pytest.mark.parametrize("index_bytes", [2**20, 1500])
def test_decontaminate_filters_by_text_without_shuffle(spark, index_bytes):
    docs = create_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, BENCHMARK_ITEMS[3][1]), (2, BENCHMARK_ITEMS[4][1])]
    )
    clean_df = decontaminate(
        docs,
        create_benchmark_df(spark, EDGE_CASE_ITEMS),
        ContainmentSearch(index_bytes=index_bytes),
    )
    assert clean_df.columns == docs.columns
    leaked_texts = (generate_text(907, 60), "one")
    assert to_multiset(clean_df.select("doc_id", "text")) == Counter(
        row for row in EDGE_CASE_ROWS if row[1] not in leaked_texts
    )
    assert "Exchange" not in get_executed_plan(clean_df)


def test_empty_tables_have_no_leaks(spark):
    assert (
        find_benchmark_items(
            create_documents_df(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert decontaminate(
        create_documents_df(spark, EDGE_CASE_ROWS), create_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)

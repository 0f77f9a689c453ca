import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    make_ngrams,
    split_words,
)
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.repeats import (
    _RepeatDetector,
    remove_repeated_passages,
    repeated_passage_report,
)


def brute_force_remove_repeats(rows, ngram_size=13):
    min_doc_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in (
            make_ngrams(split_words(text), ngram_size) if doc_id is not None else []
        ):
            min_doc_id_by_ngram[ngram] = min(
                doc_id, min_doc_id_by_ngram.get(ngram, doc_id)
            )
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(make_ngrams(words, ngram_size)):
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + ngram_size))
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduplicated_text


@pytest.mark.parametrize(
    "windows_per_shard, block_bytes", [(2**20, 2**20), (500, 1500)]
)
def test_passage_removal_matches_brute_force(spark, windows_per_shard, block_bytes):
    rng = random.Random(6)
    passages = [
        generate_text(seed, length)
        for seed, length in enumerate((3, 12, 13, 14, 20, 60))
    ] + ["la " * 30]
    texts = [
        "\n".join(
            rng.choices(
                [*passages, generate_text(50 + n, 25), generate_text(200 + n, 5)], k=3
            )
        )
        for n in range(80)
    ]
    rows = [
        *zip(rng.sample(range(-40, 40), 80), texts),
        *EDGE_CASE_ROWS,
        (1000, generate_text(906, 30_000)[-400:]),
    ]
    deduplicated_rows = remove_repeated_passages(
        create_documents_df(spark, rows), 13, windows_per_shard, block_bytes
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in deduplicated_rows
    )
    assert actual == Counter(brute_force_remove_repeats(rows))


def test_preserves_whitespace_and_repeats_within_a_document(spark):
    rows = [(1, "a b c a b c"), (2, "x\ta  b\nc\ny"), (3, "a b c"), (4, "a b c z")]
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, rows, partitions=1), width=3
    )
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == {
        1: "a b c a b c",
        2: "x\t\ny",
        3: "",
        4: " z",
    }


def test_sketch_flags_all_repeats_with_few_false_positives():
    detector = _RepeatDetector(13, shard_count=1, cell_bits=19)
    blocks = [
        pa.record_batch({"text": [generate_text(0, 112), generate_text(seed, 30_000)]})
        for seed in (1, 2)
    ]
    sketches = [detector.sketch(block)[1] for block in blocks]
    addresses, counts = (
        np.concatenate([sketch[name] for sketch in sketches])
        for name in ("address", "count")
    )
    is_repeated = detector.merge(addresses.astype(np.uint32), counts).reshape(2, -1)
    assert is_repeated[:, :100].all() and is_repeated[:, 100:].mean() < 0.01


def test_sample_corpus_report_matches_brute_force(spark, shop):
    rows = read_corpus_table(spark, shop).select("doc_id", "text").collect()
    expected = Counter(
        (*fields, hashlib.sha256(text.encode()).hexdigest())
        for *fields, text in brute_force_remove_repeats(rows)
    )
    assert to_multiset(repeated_passage_report(spark, shop)) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []

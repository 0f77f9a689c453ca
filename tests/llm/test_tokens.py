import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparing import to_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.tokens import count_tokens, token_lengths

# Synthetic texts whose tokens are hard to align across chunk boundaries.
EDGE_CASE_TEXTS = [
    "b" + "a" * 3001 + " " + generate_text(1, 300),
    " " * 2501 + "end",
    "=-" * 1500,
    "🀄😀" * 700,
    "没有空格的很长的句子" * 200,
    "<|endoftext|></s><s>x " * 150,
    "1234567" * 400,
    "it's\n\n\t  they'll  ▁x é " * 150,
]


def get_tokenizer_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def make_reference_token_counter(path):
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_token_counts_match_full_text_counts(with_other_cases, name):
    def check(spark, name):
        rows = [
            *EDGE_CASE_ROWS,
            *enumerate(EDGE_CASE_TEXTS),
            *((size, generate_text(2, 200)[:size]) for size in (301, 365, 366, 667)),
        ]
        count_reference_tokens = make_reference_token_counter(get_tokenizer_path(name))
        expected = Counter(
            (doc_id, len((text or "").encode()), count_reference_tokens(text or ""))
            for doc_id, text in rows
        )
        assert (
            to_multiset(
                count_tokens(
                    create_documents_df(spark, rows),
                    get_tokenizer_path(name),
                    chunk_size=301,
                    overlap=64,
                )
            )
            == expected
        )

    with_other_cases(check)


def test_sample_corpus_counts_match_reference_tokenizer(spark, shop):
    count_reference_tokens = make_reference_token_counter(
        get_tokenizer_path("piece_bpe_32k.model")
    )
    expected = {
        row.doc_id: count_reference_tokens(row.text)
        for row in read_corpus_table(spark, shop).collect()
    }
    actual = token_lengths(spark, shop).collect()
    assert {row.doc_id: row.n_tokens for row in actual} == expected
    assert {row.doc_id for row in actual if row.over_limit} == {
        doc_id for doc_id in expected if expected[doc_id] > 4096
    }


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(
            create_documents_df(spark, []), get_tokenizer_path("piece_bpe_32k.model")
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="tokenizer file"):
        count_tokens(
            create_documents_df(spark, []), get_tokenizer_path("byte_bpe_50k.tiktoken")
        )

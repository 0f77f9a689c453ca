import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import make_ngrams, split_words
from tillhouse.llm.batches import slice_batches
from tillhouse.llm.words import TokenizedTexts

TEXTS_STRATEGY = st.lists(st.text("ab é😀\x00\n\t\x1c", max_size=40), max_size=6)


def has_same_grouping(values, hashes):
    return len(values) == len(hashes) and len(set(values)) == len(set(hashes)) == len(
        set(zip(values, hashes))
    )


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_word_and_ngram_hashes_match_iff_values_are_equal(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts])[1:])
    expected = [split_words(text) for text in texts]
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    assert has_same_grouping(sum(expected, []), tokenized.hashes().tolist())
    ngrams = [ngram for words in expected for ngram in make_ngrams(words, 3)]
    assert has_same_grouping(ngrams, tokenized.windows(3)[1].tolist())


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    variants = ["a" * position + "b" + "a" * (39 - position) for position in range(40)]
    assert len(set(TokenizedTexts(pa.array(variants)).hashes().tolist())) == 40


def test_normalization_ignores_case_and_punctuation():
    plain, noisy = (
        TokenizedTexts(pa.array([text]), folded=True)
        for text in ("été is here", "“ÉTÉ”—is, here!")
    )
    assert np.array_equal(plain.hashes(), noisy.hashes())


def test_batch_slices_preserve_rows_and_stay_near_target_size():
    texts = ["x" * size for size in (10, 500, 0, 0, 90, 90, 90, 10)]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], 200)
    ]
    assert sum(slices, []) == texts
    assert all(sum(map(len, slice_texts[1:])) < 200 for slice_texts in slices)

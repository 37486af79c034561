import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tapewick.llm.arrays import slice_by_weight
from tapewick.llm.words import TokenizedTexts
from tests.llm.corpora import make_ngrams, split_on_whitespace

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\x00\x1c é😀", max_size=60), max_size=8
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 7))
def test_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:])
    hashes, counts = tokenized.ngrams(tokenized.hashes(), ngram_size)
    expected = [make_ngrams(split_on_whitespace(text), ngram_size) for text in texts]
    assert counts.tolist() == [len(doc_ngrams) for doc_ngrams in expected]
    ngrams = [ngram for doc_ngrams in expected for ngram in doc_ngrams]
    assert (
        len(set(ngrams))
        == len(set(hashes.tolist()))
        == len(set(zip(ngrams, hashes.tolist(), strict=True)))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * pos + "b" + "a" * (40 - pos) for pos in range(41)]
    assert len(set(TokenizedTexts(pa.array(variants)).hashes())) == 41


@settings(deadline=None)
@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_slice_by_weight_covers_input_and_splits_at_limit(weights, limit):
    batches = [
        weights[batch_slice]
        for batch_slice in slice_by_weight(np.array(weights, int), limit)
    ]
    assert sum(batches, []) == weights
    assert all(batch and sum(batch[:-1]) < limit for batch in batches)

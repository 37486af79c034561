import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapewick.llm.substring_dedup import remove_repeated_passages
from tapewick.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    collect_by_id,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_words,
    make_ngrams,
    deduplicate_by_id,
    split_on_whitespace,
    positions_to_spans,
)

LETTERS_STRATEGY = st.text("abc", min_size=1, max_size=25)


def find_duplicate_word_positions(texts_by_id, window):
    seen = set()
    for doc_id, text in sorted(texts_by_id.items()):
        ngrams = make_ngrams(split_on_whitespace(text), window)
        yield doc_id, {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)


@settings(deadline=None)
@given(
    st.lists(LETTERS_STRATEGY, min_size=1, max_size=5),
    st.text("abcd", min_size=1, max_size=40),
    st.integers(0, 5),
)
def test_matching_statistics_use_only_earlier_documents(reference, text, doc_id):
    automaton = SuffixAutomaton.build(
        np.arange(len(reference)), pa.array([list(doc) for doc in reference])
    )
    earlier_text = " ".join(reference[:doc_id])
    expected = [
        max(n for n in range(end + 1) if text[end - n : end] in earlier_text)
        for end in range(1, len(text) + 1)
    ]
    assert (
        automaton.matching_statistics(
            automaton.symbols(pa.array(list(text))).tolist(), doc_id
        )
        == expected
    )


@pytest.mark.parametrize(
    ("window", "passage_windows", "broadcast_bytes"),
    [(50, 512, 2**22), (50, 16, 0), (9, 5, 0)],
)
def test_removes_only_ngrams_seen_in_earlier_documents(
    spark, window, passage_windows, broadcast_bytes
):
    base = generate_words(1, 1500)
    common = generate_words(2, 70)
    word_lists = [apply_random_edits(base, seed, seed) for seed in range(12)]
    word_lists += [
        generate_words(seed, seed % 9)
        + common[seed % 4 :]
        + generate_words(-seed, seed % 5, 2)
        for seed in range(100, 180)
    ]
    word_lists += [generate_words(seed, 120, vocabulary=2) for seed in range(20)] + [
        generate_words(3, 60) * 2,
        ["la"] * 80,
        ["la"] * 300,
    ]
    word_lists += [
        base[500:549],
        base[500:550],
        [word.upper() for word in common],
        base[:30] + base[900:930],
    ]
    rows = [
        *((i * 37 % 1009, " ".join(words)) for i, words in enumerate(word_lists)),
        *make_edge_case_rows(),
    ]
    actual = collect_by_id(
        remove_repeated_passages(
            documents(spark, rows), window, passage_windows, broadcast_bytes
        )
    )
    input_texts = deduplicate_by_id(rows)
    assert actual.keys() == input_texts.keys()
    for doc_id, removed in find_duplicate_word_positions(input_texts, window):
        row, words = actual[doc_id], split_on_whitespace(input_texts[doc_id])
        assert (row["n_words"], row["n_removed"], row["spans"]) == (
            len(words),
            len(removed),
            positions_to_spans(removed),
        )
        assert split_on_whitespace(row["text"]) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert removed or row["text"] == input_texts[doc_id]


def test_removes_all_duplicates_when_original_is_in_another_partition(spark):
    common = generate_words(1, 60)
    docs_df = documents(spark, [(1, " ".join(common))])
    docs_df = docs_df.union(
        documents(
            spark,
            [
                (
                    2,
                    " ".join(
                        common
                        + generate_words(2, 600)
                        + common
                        + generate_words(3, 600)
                        + common
                    ),
                )
            ],
        )
    )
    assert collect_by_id(remove_repeated_passages(docs_df))[2]["n_removed"] == 180


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " é\n\na  b\tc y\r\nz "), (3, "a b c")]
    actual = collect_by_id(remove_repeated_passages(documents(spark, rows), window=3))
    assert [actual[doc_id]["text"] for doc_id in (1, 2, 3)] == [
        "a b c",
        " é\n\ny\r\nz ",
        "",
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_corpus_without_ngrams_is_unchanged(spark, rows):
    actual = collect_by_id(remove_repeated_passages(documents(spark, rows)))
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == dict(rows)

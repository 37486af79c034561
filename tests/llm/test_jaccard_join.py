from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tapewick.llm import jaccard_join as join
from tapewick.llm import tiles
from tapewick.llm.arrays import lengths_to_offsets
from tapewick.llm.jaccard_join import jaccard_join
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    lowercase_ascii,
    make_edge_case_rows,
    generate_words,
    make_ngrams,
    deduplicate_by_id,
    split_on_whitespace,
)


def brute_force_jaccard_clusters(rows, threshold, width):
    words_by_id = {
        doc_id: split_on_whitespace(lowercase_ascii(text))
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    shingles = {
        doc_id: set(make_ngrams(words, min(width, len(words)))) if words else set()
        for doc_id, words in words_by_id.items()
    }
    components, degrees = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= threshold * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            merged = (components[left], components[right])
            components = {
                doc_id: min(merged) if label in merged else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingles
    ]


@pytest.mark.parametrize("cells_at_once", [2**21, 500])
def test_sparse_product_matches_dense_product(monkeypatch, cells_at_once):
    monkeypatch.setattr(tiles, "_CELLS_AT_ONCE", cells_at_once)
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((num_rows, 900)) < np.linspace(0, 1, 900) ** 8
        for num_rows in (150, 90)
    )
    actual = tiles.count_overlaps(
        *[
            (matrix.nonzero()[1], lengths_to_offsets(matrix.sum(axis=1)))
            for matrix in (left, right)
        ]
    )
    assert np.array_equal(actual, left.astype(int) @ right.T)


@pytest.mark.parametrize(
    ("threshold", "width", "tile_rows"),
    [("0.75", 5, 1024), ("0.75", 5, 7), ("0.4", 2, 30)],
)
def test_degrees_and_components_match_brute_force(spark, threshold, width, tile_rows):
    base = generate_words(1, 120)
    long_text = generate_words(2, 400)
    boilerplate = generate_words(3, 60)
    texts = [apply_random_edits(base, seed, seed % 5) for seed in range(60)] + [
        base
    ] * 20
    texts += [long_text[start : start + 100] for start in range(300, -1, -10)]
    texts += [boilerplate + generate_words(seed, seed % 25) for seed in range(100, 140)]
    texts += [generate_words(seed, 40, vocabulary=2) for seed in range(30)]
    short_texts = [
        "a",
        "A",
        "a b c",
        "a\tB\n c",
        "a b b c",
        "c b a",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "a a a a a a a",
    ]
    rows = [*enumerate([*map(" ".join, texts), *short_texts]), *make_edge_case_rows()]
    result_df = jaccard_join(documents(spark, rows), float(threshold), width, tile_rows)
    assert_same_rows(
        result_df, brute_force_jaccard_clusters(rows, Fraction(threshold), width)
    )


@pytest.mark.parametrize("loose", [0, 25])
def test_near_duplicate_clique_is_compared_only_with_less_similar_texts(
    spark, monkeypatch, loose
):
    base = generate_words(1, 200)
    compared_cliques = set()
    original_multiply = join._multiply
    texts = [apply_random_edits(base, seed, 1) for seed in range(150)] + [
        apply_random_edits(base, seed, 3 + seed % 4) for seed in range(loose)
    ]

    def multiply_spy(sets, slices_df, threshold):
        compared_cliques.update(
            slices_df.filter("exists(blocks, place -> place.faces > 0)")
            .select("clique")
            .collect()
        )
        return original_multiply(sets, slices_df, threshold)

    monkeypatch.setattr(join, "_multiply", multiply_spy)
    rows = [(i * 89 % 211, " ".join(words)) for i, words in enumerate(texts)]
    assert_same_rows(
        jaccard_join(documents(spark, rows), tile_rows=16),
        brute_force_jaccard_clusters(rows, Fraction(3, 4), 5),
    )
    assert len(compared_cliques) <= (loose + 1 if loose else 0)


def test_similarity_threshold_is_inclusive(spark):
    words_a = generate_words(1, 104)
    words_b = generate_words(2, 104)
    rows = enumerate(map(" ".join, [words_a, words_a[:79], words_b, words_b[:78]]))
    expected = [(0, 100, 0, 1), (1, 75, 0, 1), (2, 100, 2, 0), (3, 74, 3, 0)]
    assert_same_rows(jaccard_join(documents(spark, rows)), expected)


def test_null_and_empty_texts_have_no_matches(spark):
    assert_same_rows(
        jaccard_join(documents(spark, [(1, None), (2, "")])),
        [(1, 0, 1, 0), (2, 0, 2, 0)],
    )

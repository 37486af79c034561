import re

import pytest

from tapewick.llm.decontamination import find_contamination
from tests.llm.corpora import (
    collect_by_id,
    documents,
    lowercase_ascii,
    make_edge_case_rows,
    generate_words,
    make_ngrams,
    deduplicate_by_id,
    positions_to_spans,
    table,
)

ITEM_SCHEMA = "item_id bigint, text string"


def extract_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def brute_force_contamination(rows, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        if words := extract_words(text):
            for ngram in make_ngrams(words, min(13, len(words))):
                item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    for doc_id, text in deduplicate_by_id(rows).items():
        words = extract_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(make_ngrams(words, width)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_hit": len(matched_positions),
            "spans": positions_to_spans(matched_positions),
            "item_ids": sorted(matched_item_ids),
            "contaminated": bool(matched_positions)
            and 20 * len(matched_positions) >= len(words),
        }


@pytest.mark.parametrize("broadcast_fingerprints", [10**6, 0])
def test_ngram_overlap_matches_brute_force(spark, broadcast_fingerprints):
    passages = [generate_words(length, length) for length in (*range(1, 16), 40)]
    items = [
        *enumerate(map(" ".join, passages)),
        (20, None),
        (21, " ?! "),
        (None, "Unnamed Item"),
        (22, "la " * 20),
    ]
    items += [
        items[14],
        (23, items[14][1]),
        (24, "École Σ"),
        (25, " ".join(generate_words(7, 300, vocabulary=2))),
    ]
    texts = [
        " ".join(generate_words(99, n % 7) + words + generate_words(98, n % 2))
        for n, words in enumerate(passages)
    ]
    texts += [" ".join(words[:-1]) for words in passages]
    texts += [
        ", ".join(passages[-1][start : start + width]).upper()
        for start in range(28)
        for width in (12, 13)
    ]
    texts += [" ".join(generate_words(seed, 200, vocabulary=2)) for seed in range(5)]
    texts += [
        "la " * 12,
        "la " * 500,
        "an unnamed-item",
        "école Σ",
        "ÉCOLE Σ.",
        " ".join(passages[12] * 3),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = find_contamination(
        documents(spark, rows),
        table(spark, items, ITEM_SCHEMA),
        13,
        5,
        broadcast_fingerprints,
    )
    assert collect_by_id(result_df) == {
        row["doc_id"]: row for row in brute_force_contamination(rows, items)
    }


def test_flags_contamination_at_five_percent_overlap(spark):
    item = generate_words(1, 13)
    rows = [
        (length, " ".join(item + ["other"] * (length - 13))) for length in (260, 261)
    ]
    actual = collect_by_id(
        find_contamination(
            documents(spark, rows), table(spark, [(1, " ".join(item))], ITEM_SCHEMA)
        )
    )
    assert [actual[260]["contaminated"], actual[261]["contaminated"]] == [True, False]


def test_handles_repeated_ngram_shared_by_thousands_of_items(spark):
    prefix = " ".join(generate_words(1, 14))
    num_repeats = 20_000
    num_items = 20_000
    items_df = table(
        spark, [(n, f"{prefix} q{n}") for n in range(num_items)], ITEM_SCHEMA
    )
    [actual] = collect_by_id(
        find_contamination(
            documents(spark, [(1, f"{prefix} " * num_repeats + "q7 end")]), items_df
        )
    ).values()
    assert actual["spans"] == [{"first": 0, "last": 14 * num_repeats}]
    assert actual["item_ids"] == list(range(num_items))


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        documents(spark, [(1, "some words")]), table(spark, [], ITEM_SCHEMA)
    )
    assert collect_by_id(result_df) == {
        1: next(brute_force_contamination([(1, "some words")], []))
    }

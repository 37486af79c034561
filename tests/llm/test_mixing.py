from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapewick.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    compute_shard_quotas,
)
from tapewick.llm.queries import repeating_weights
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    collect_by_id,
    make_edge_case_rows,
    records,
    deduplicate_by_id,
    split_on_whitespace,
    table,
    with_conflicting_columns,
)

SOURCES = ["big"] * 6 + ["Zed", "é", "é", None]
ROWS = [(n, "word " * (n % 41), SOURCES[n % 10]) for n in range(600)]
ROWS += [(*row, "big") for row in make_edge_case_rows()] + [
    (700, "three small words", "tiny"),
    (701, "", "wordless"),
]
SOURCE_BY_DOC_ID = {doc_id: source for doc_id, _, source in ROWS}


def corpus(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string, source string")
    )


def reshared(sizes, weights, total):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = total - sum(capped.values())
        targets = {
            source: Fraction(remaining * weight, sum(uncapped.values()))
            for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if targets[source] > 3 * sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped


@settings(deadline=None)
@given(st.lists(st.integers(0, 1000), max_size=9), st.integers(0, 9000))
def test_redistributes_excess_until_no_source_exceeds_cap(word_counts, total):
    sizes = {str(i): size for i, size in enumerate(word_counts)}
    weights = repeating_weights(list(sizes))
    assert compute_capped_targets(sizes, weights, total, 3) == reshared(
        sizes, weights, total
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 10**7), min_size=1, max_size=5),
    st.integers(1, 20),
    st.integers(0, 9),
)
def test_shard_quotas_are_balanced_and_sum_to_block_sizes(
    block_sizes, num_shards, seed
):
    allocated = np.zeros(len(block_sizes), int)
    for shard in range(num_shards):
        offsets, quotas = compute_shard_quotas(
            np.array(block_sizes), num_shards, shard, seed
        )
        assert (
            np.array_equal(offsets, allocated)
            and quotas.min() >= 0
            and abs(quotas.sum() - sum(block_sizes) / num_shards) < 1
        )
        allocated += quotas
    assert allocated.tolist() == block_sizes


def test_shard_quota_mean_and_variance_match_full_shuffle():
    counts = [
        compute_shard_quotas(np.array([300, 700]), 5, 3, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(counts) == pytest.approx(60, abs=0.5)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


@pytest.mark.parametrize("whole_documents", [False, True])
def test_sources_meet_target_word_counts(spark, whole_documents):
    mix = mix_sources(
        corpus(spark, ROWS),
        repeating_weights,
        whole_documents=whole_documents,
        shards=7,
        block_size=50,
    )
    sizes = {
        doc_id: len(split_on_whitespace(text))
        for doc_id, text in deduplicate_by_id(ROWS).items()
    }
    source_sizes = dict.fromkeys(["Zed", "big", "tiny", "wordless", "é", None], 0)
    for doc_id, size in sizes.items():
        source_sizes[SOURCE_BY_DOC_ID[doc_id]] += size
    targets = reshared(
        source_sizes, repeating_weights(list(source_sizes)), sum(sizes.values())
    )
    expected = [
        (
            n,
            size,
            source_sizes[SOURCE_BY_DOC_ID[n]],
            float(targets[SOURCE_BY_DOC_ID[n]]),
        )
        for n, size in sizes.items()
    ]
    assert_same_rows(mix.documents, expected)

    draws = records(mix.draws)
    sampled_words = Counter()
    positions_by_shard = defaultdict(list)
    for draw in draws:
        sampled_words[SOURCE_BY_DOC_ID[draw["doc_id"]]] += draw["taken"]
        positions_by_shard[draw["shard"]].append(draw["position"])
    assert len(
        {(draw["doc_id"], draw["epoch"]) for draw in draws if draw["epoch"] < 3}
    ) == len(draws)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    truncated_counts = Counter(
        SOURCE_BY_DOC_ID[draw["doc_id"]]
        for draw in draws
        if draw["taken"] != sizes[draw["doc_id"]]
    )
    for source, target in targets.items():
        max_doc_size = max(
            size for doc_id, size in sizes.items() if SOURCE_BY_DOC_ID[doc_id] == source
        )
        assert (
            abs(sampled_words[source] - target)
            <= (max_doc_size + 1 if whole_documents else 1) / 2
        )
        assert truncated_counts[source] <= (0 if whole_documents else 1)


def test_shard_assignment_is_deterministic_and_matches_quotas(spark):
    corpus_df = corpus(spark, [(n, "two words", "ab"[n % 2]) for n in range(400)])
    mix = mix_sources(corpus_df, {"a": 3, "b": 1}, shards=5, block_size=2, seed=4)
    actual = Counter((draw["shard"], draw["doc_id"] % 2) for draw in records(mix.draws))
    quotas = [
        compute_shard_quotas(np.array([300, 100]), 5, shard, 4)[1] for shard in range(5)
    ]
    assert actual == {
        (shard, source): quotas[shard][source]
        for shard in range(5)
        for source in range(2)
    }
    repartitioned_mix = mix_sources(
        corpus_df.repartition(3, "source"),
        {"a": 3, "b": 1},
        shards=5,
        block_size=2,
        seed=4,
    )
    assert_same_rows(repartitioned_mix.draws, mix.draws)
    mixed_df = mix.apply(corpus_df)
    assert mixed_df.columns == corpus_df.columns
    assert_same_rows(mixed_df.select("doc_id"), mix.draws.select("doc_id"))


def test_corpus_without_words_produces_no_samples(spark):
    mix = mix_sources(corpus(spark, [(1, None, None), (2, "", "a")]), repeating_weights)
    assert mix.draws.isEmpty() and collect_by_id(mix.documents).keys() == {1, 2}

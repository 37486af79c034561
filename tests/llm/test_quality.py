"""Test the quality classifier. Low-quality examples are generated by corrupting synthetic text."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tapewick.llm.quality import QualityModel, TrainingConfig, featurize, train
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_words,
    records,
    table,
)

LABEL_SCHEMA = "doc_id bigint, label int"


def example(seed):
    words = generate_words(seed, 20 + seed % 80)
    corrupted_texts = {
        0: " | ".join(words),
        1: "!! ".join(words).upper(),
        2: " ".join(words[:1] * len(words)),
    }
    return corrupted_texts.get(seed % 10, " ".join(words)), int(
        seed % 10 not in corrupted_texts
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [*((n, example(n)[0]) for n in range(300)), *make_edge_case_rows()]
    )
    labels = [
        *((n, example(n)[1]) for n in range(300)),
        (9000, 1),
        (9006, 1),
        (9001, None),
        (9002, 7),
        (None, 0),
    ]
    return train(
        docs_df, table(spark, labels, LABEL_SCHEMA), TrainingConfig(shard_bytes=100_000)
    )


def test_classifies_unseen_documents(spark, model):
    scored = collect_by_id(
        model.score(documents(spark, [(n, example(n)[0]) for n in range(300, 600)]))
    )
    assert (
        np.mean([(row["score"] >= 0.3) == example(n)[1] for n, row in scored.items()])
        >= 0.98
    )


def test_scores_every_row_using_only_its_full_text(spark, model):
    clean_text = example(5)[0] + " "
    rows = [
        *make_edge_case_rows(),
        (1, clean_text),
        (2, clean_text),
        (3, clean_text * 100),
        (4, clean_text * 100 + example(1)[0] * 5000),
    ]
    scored = records(model.score(documents(spark, rows)))
    assert len(scored) == len(rows) and all(
        0 <= row["score"] <= 1 and row["size"] == "mine" for row in scored
    )
    scores = {row["doc_id"]: row["score"] for row in scored}
    assert (
        scores[1] == scores[2]
        and scores[9000] == scores[9002]
        and scores[4] < 0.3 < scores[3]
    )


def test_weight_updates_match_ftrl_proximal(spark):
    config, text = TrainingConfig(epochs=3), "a b a c"
    _, features, values = featurize(pa.array([text]))
    z = dict.fromkeys(features, 0.0)
    n = dict.fromkeys(features, 0.0)

    def compute_weight(i):
        if abs(z[i]) <= config.l1:
            return 0.0
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return -(z[i] - math.copysign(config.l1, z[i])) / denominator

    for _ in range(config.epochs):
        predicted = 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(i) * x for i, x in zip(features, values, strict=True)
                )
            )
        )
        for i, gradient in zip(features, (predicted - 1) * values, strict=True):
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / config.alpha * compute_weight(i)
            n[i] += gradient**2
    actual = train(
        documents(spark, [(1, text)]), table(spark, [(1, 1)], LABEL_SCHEMA), config
    ).weights
    assert actual[features] == pytest.approx(
        [compute_weight(i) for i in features], rel=1e-5
    )
    assert np.count_nonzero(actual) == len(features)


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    assert np.array_equal(
        QualityModel.load(spark, str(tmp_path / "model")).weights, model.weights
    )


def test_empty_training_set_gives_neutral_scores(spark):
    docs_df = documents(spark, [(1, "words"), (2, None)])
    assert [
        row["score"]
        for row in records(
            train(docs_df, table(spark, [], LABEL_SCHEMA)).score(docs_df)
        )
    ] == [0.5, 0.5]

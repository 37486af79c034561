"""Quality classifier using logistic regression over hashed word n-grams, trained with FTRL.

Each shard of the examples runs FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", KDD 2013) in its own task, and the weights are averaged across shards. Features also
include word-shape n-grams, which generalise to words not seen in training.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, xxhash64

from tapewick.llm.arrays import byte_lengths, row_indices, slice_by_weight
from tapewick.llm.frames import hash_block_id, total_text_bytes
from tapewick.llm.words import TokenizedTexts, mix64

FEATURE_BITS = 20
NGRAM_WIDTHS = (1, 2)

_BIAS_INDEX = 2**FEATURE_BITS
# Each sparse matrix entry is packed into one sort key: row in the high bits, feature or bias index in the low bits.
_ROW_SHIFT = FEATURE_BITS + 1
_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    `alpha` and `beta` control the per-feature learning rate; `l1` and `l2` are regularisation strengths.
    Labels are capped at `max_examples`, chosen by lowest id hash, so that they can be broadcast. Each
    shard holds about `shard_bytes` of text and is trained for `epochs` passes.
    """

    max_examples: int = 200_000
    shard_bytes: int = 8 * 2**20
    epochs: int = 4
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    seed: int = 0


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Model with one weight per hashed feature, followed by the bias. Takes 4 MB regardless of corpus size."""

    weights: np.ndarray

    def score(self, documents: DataFrame, column: str = "score") -> DataFrame:
        """Add or replace `column` with the probability of label 1, computed only from the full `text`.

        All rows are scored, including duplicates, and other columns are preserved. Null or empty text
        is scored from the bias alone.
        """
        return documents.withColumn(column, self._probability(documents.sparkSession))

    def accepted(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least `threshold`, leaving their columns unchanged."""
        return documents.filter(self._probability(documents.sparkSession) >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the non-zero weights to a new Parquet table."""
        feature_ids = np.flatnonzero(self.weights)
        spark.createDataFrame(
            pa.table({"feature": feature_ids, "weight": self.weights[feature_ids]})
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by `save`."""
        return cls(_to_dense_vector(spark.read.parquet(path).toArrow(), "weight"))

    def _probability(self, spark: SparkSession) -> Column:
        broadcast_weights = spark.sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            margins = np.zeros(len(texts))
            for batch_slice in slice_by_weight(byte_lengths(texts), _BATCH_BYTES):
                row_ids, feature_ids, values = featurize(texts[batch_slice])
                margins[batch_slice] = np.bincount(
                    row_ids, broadcast_weights.value[feature_ids] * values
                )
            return pa.array(_sigmoid(margins))

        return predict_quality(col("text").cast("string"))


def train(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig | None = None
) -> QualityModel:
    """Train a model to predict `labels` (`doc_id`, `label`) from the full text of `documents` (`doc_id`, `text`).

    Labels other than 0 and 1, labels with no matching document, and other columns are ignored.
    Duplicate rows count as separate examples. With no examples, the model scores every text 0.5.
    """
    config = config or TrainingConfig()
    valid_labels = labels.select("doc_id", col("label").cast("double")).filter(
        col("label").isin(0, 1)
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "label").limit(
        config.max_examples
    )
    examples = documents.select("doc_id", col("text").cast("string")).join(
        broadcast(sampled_labels), "doc_id"
    )
    num_shards = max(1, math.ceil(total_text_bytes(examples) / config.shard_bytes))
    shard_groups = examples.withColumn(
        "shard", hash_block_id(num_shards, "doc_id")
    ).groupBy("shard")
    shard_weights = shard_groups.applyInArrow(
        lambda shard: _fit_shard(shard, config), "feature bigint, weight double"
    )
    sums = (
        shard_weights.groupBy("feature")
        .agg(F.sum("weight").alias("weight"), count("*").alias("shards"))
        .toArrow()
    )
    # Every non-empty shard emits the bias, so its count is the number of shards to average over.
    return QualityModel(
        _to_dense_vector(sums, "weight")
        / max(1, _to_dense_vector(sums, "shards")[_BIAS_INDEX])
    )


def featurize(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix as (row, feature, value) arrays in COO format, sorted by row.

    Each value is the square root of the feature's relative frequency among the text's n-grams, so
    the vectors have unit L2 norm and no text dominates. Every row also includes the bias term.
    """
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    packed_keys = [(np.arange(len(texts)) << _ROW_SHIFT) | _BIAS_INDEX]
    ngram_totals = np.zeros(len(texts))
    for tokens in (hashes, _word_shape_hashes(words, hashes)):
        for width in NGRAM_WIDTHS:
            ngrams, counts = words.ngrams(tokens, width)
            packed_keys.append(
                (row_indices(counts) << _ROW_SHIFT)
                | (ngrams >> (64 - FEATURE_BITS)).view(np.int64)
            )
            ngram_totals += counts
    unique_keys, key_counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    row_ids = unique_keys >> _ROW_SHIFT
    feature_ids = (unique_keys & (2**_ROW_SHIFT - 1)).astype(np.int32)
    return (
        row_ids,
        feature_ids,
        np.sqrt(
            key_counts / np.where(feature_ids == _BIAS_INDEX, 1, ngram_totals[row_ids])
        ),
    )


def _word_shape_hashes(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Hash the character classes of each word's first byte and last two bytes, and whether it repeats the previous word."""
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in (b"az", b"AZ", b"09", b"\x80\xff"):
        char_classes[first : last + 1] = first
    is_repeat = np.zeros(len(hashes) + 1, np.uint64)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[words.bounds] = 0
    shapes = is_repeat[:-1]
    for position in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = (shapes << 8) | char_classes[words.data[position]]
    return mix64(shapes)


def _to_dense_vector(feature_table: pa.Table, column: str) -> np.ndarray:
    values = np.zeros(_BIAS_INDEX + 1, np.float32)
    values[feature_table["feature"].to_numpy()] = feature_table[column].to_numpy()
    return values


def _sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _fit_shard(examples: pa.Table, config: TrainingConfig) -> pa.Table:
    examples = examples.sort_by(
        [(name, "ascending") for name in ("doc_id", "label", "text")]
    )
    labels = examples["label"].to_pylist()
    vectors = []
    for batch_slice in slice_by_weight(byte_lengths(examples["text"]), _BATCH_BYTES):
        row_ids, feature_ids, values = featurize(examples["text"][batch_slice])
        row_splits = np.flatnonzero(np.diff(row_ids)) + 1
        vectors += zip(
            np.split(feature_ids, row_splits), np.split(values, row_splits), strict=True
        )

    def compute_weights(z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        """Compute the closed-form FTRL-Proximal weights with L1 and L2 regularisation."""
        soft_thresholded = z - z.clip(-config.l1, config.l1)
        return -soft_thresholded / (
            (config.beta + grad_norm) / config.alpha + config.l2
        )

    # Per-feature state: the adjusted gradient sum (z in the paper) and the L2 norm of past gradients (sqrt(n)).
    z_sums = np.zeros(_BIAS_INDEX + 1)
    grad_norms = np.zeros(_BIAS_INDEX + 1)
    rng = np.random.default_rng(config.seed)
    for _ in range(config.epochs):
        for example_idx in rng.permutation(len(labels)):
            feature_ids, values = vectors[example_idx]
            z, grad_norm = z_sums[feature_ids], grad_norms[feature_ids]
            weight = compute_weights(z, grad_norm)
            gradient = (_sigmoid(weight @ values) - labels[example_idx]) * values
            new_norm = np.sqrt(grad_norm * grad_norm + gradient * gradient)
            z_sums[feature_ids], grad_norms[feature_ids] = (
                z + gradient - (new_norm - grad_norm) / config.alpha * weight,
                new_norm,
            )
    weights = compute_weights(z_sums, grad_norms)
    active_features = np.append(np.flatnonzero(weights[:_BIAS_INDEX]), _BIAS_INDEX)
    return pa.table({"feature": active_features, "weight": weights[active_features]})

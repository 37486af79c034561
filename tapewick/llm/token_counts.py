"""Exact token statistics from a single pass over the corpus.

Documents are counted by token length. Suffix sums over that histogram give the number of tokens and
complete documents retained at any context limit, without tokenizing again.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
)

from tapewick.llm.arrays import split_batches_by_bytes
from tapewick.llm.encoding import BATCH_BYTES, broadcast_encoder
from tapewick.llm.staging import materialize
from tapewick.operators.ordered import with_running_aggregates, total


def length_histogram(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Build a histogram of `text` token lengths, with one row per distinct `n_tokens`.

    - `documents`: number of documents with this length.
    - `share_up_to`: fraction of documents with this length or less.
    - `documents_from`, `tokens_from`: totals over documents with this length or more.
    - `truncated_tokens`: tokens remaining if every document is truncated to this length.
    - `total_documents`, `total_tokens`: corpus totals, identical in every row.

    All input rows are counted, including duplicates. Null and empty texts have 0 tokens. Other
    columns are ignored. Empty input produces empty output.
    """
    encode = broadcast_encoder(documents.sparkSession, tokenizer_file)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            yield pa.record_batch({"n_tokens": np.diff(encode(batch["text"])[1])})

    doc_lengths = documents.select(col("text").cast("string")).mapInArrow(
        count_tokens, "n_tokens bigint"
    )
    counts = materialize(
        doc_lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    )
    length = col("n_tokens")
    count = col("documents")
    totals = counts.agg(F.sum(count), F.sum(count * length)).first()
    total_documents, total_tokens = (lit(value).cast("long") for value in totals)
    suffix_sums = {"documents_from": total(count), "tokens_from": total(count * length)}
    cumulative = with_running_aggregates(
        counts.withColumn("falling", -length),
        [],
        ["falling"],
        [shiftright("falling", 8)],
        suffix_sums,
    )
    return cumulative.drop("falling").withColumns(
        {
            "share_up_to": try_divide(
                total_documents - col("documents_from") + count, total_documents
            ),
            "truncated_tokens": total_tokens
            - col("tokens_from")
            + length * col("documents_from"),
            "total_documents": total_documents,
            "total_tokens": total_tokens,
        }
    )


def truncation_report(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Report the truncated document count (`documents_cut`), `tokens_kept` and `tokens_lost` per `context_limit`."""

    def summarize_limit(limit: int) -> Column:
        # Suffix sums decrease with length, so the maximum belongs to the first length above the limit.
        n_documents, n_tokens = (
            coalesce(F.max(when(col("n_tokens") > limit, col(name))), lit(0))
            for name in ("documents_from", "tokens_from")
        )
        tokens_lost = n_tokens - limit * n_documents
        return struct(
            lit(limit).cast("long").alias("context_limit"),
            n_documents.alias("documents_cut"),
            (coalesce(F.max("total_tokens"), lit(0)) - tokens_lost).alias(
                "tokens_kept"
            ),
            tokens_lost.alias("tokens_lost"),
        )

    return histogram.agg(array(*map(summarize_limit, limits)).alias("rows")).select(
        inline("rows")
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest `n_tokens` covering at least each fraction (`share`) of documents, or null if there are none."""
    cumulative_count = col("total_documents") - col("documents_from") + col("documents")

    def compute_quantile(probability: float) -> Column:
        fraction = Fraction(probability).limit_denominator(10**6)
        reaches_quantile = (
            cumulative_count * fraction.denominator
            >= col("total_documents") * fraction.numerator
        )
        quantile = F.min(when(reaches_quantile, col("n_tokens")))
        return struct(
            lit(float(probability)).alias("share"), quantile.alias("n_tokens")
        )

    return histogram.agg(
        array(*map(compute_quantile, probabilities)).alias("rows")
    ).select(inline("rows"))

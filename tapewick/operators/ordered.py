"""Running aggregates and lag over sequences too large for a single task.

A window partitioned by symbol or log partition sends a hot key's entire history to one task.
To avoid this skew, the sequence is split into bounded chunks. Each chunk is scanned independently,
seeded with one extra row that aggregates all preceding chunks. The seed rows are computed recursively.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, shiftright, struct

from tapewick.functions.times import SECONDS_PER_DAY, slot_number

# A slot this long holds at most five million distinct timestamps, regardless of volume.
SLOT_SECONDS = 5
# Where timestamps can tie, chunks with more rows than this are split across tasks.
ROWS_PER_TASK = 200_000

Aggregate = Callable[[Column | str], Column]


@dataclass(frozen=True)
class RunningAggregate:
    """An input column, an aggregate that can merge its own partial results, and a default for empty input."""

    value: Column
    aggregate: Aggregate
    over_nothing: int | None = None


def total(value: Column) -> RunningAggregate:
    """Define a running sum, which is 0 for empty input."""
    return RunningAggregate(value, F.sum, over_nothing=0)


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum, which is null for empty input."""
    return RunningAggregate(value, F.max)


def number_chunks(number: Column) -> list[Column]:
    """Return chunk keys for a sequence ordered by a 64-bit integer, whether dense or sparse.

    A task processes at most 2^16 distinct values, or 2^24 chunk summaries.
    """
    return [shiftright(number, 40), shiftright(number, 16)]


def time_chunks(timestamp: Column) -> list[Column]:
    """Return chunk keys for a sequence ordered by local timestamp: the day and the `SLOT_SECONDS` slot."""
    return [
        slot_number(timestamp, SECONDS_PER_DAY),
        slot_number(timestamp, SLOT_SECONDS),
    ]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunks: Sequence[Column],
    aggregates: Mapping[str, RunningAggregate],
    inclusive: bool = True,
) -> DataFrame:
    """Add one column per running aggregate, partitioned by `keys` and ordered by `order_by`.

    With `inclusive`, the frame includes the current row and its ties; otherwise `order_by` must have no ties.
    `chunks` go from coarse to fine and must be non-decreasing in `order_by`. Collapse duplicates first:
    tied rows cannot be split across chunks.

    The plan reads `df` twice, the second time only to summarize the chunks. Spark reuses the work up
    to the last shuffle if both reads need the same columns; otherwise, materialize expensive input first.
    """
    levels = {f"_chunk_{level}": chunk for level, chunk in enumerate(chunks)}
    values = {f"_{name}": spec.value for name, spec in aggregates.items()}
    aggregate_fns = {f"_{name}": spec.aggregate for name, spec in aggregates.items()}
    scanned = _scan(
        df.withColumns(levels | values),
        list(keys),
        list(order_by),
        list(levels),
        aggregate_fns,
        inclusive,
    )
    results = {
        name: coalesce(f"_{name}", lit(spec.over_nothing))
        for name, spec in aggregates.items()
    }
    return scanned.withColumns(results).drop(*levels, *values)


def _scan(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    levels: list[str],
    aggregate_fns: Mapping[str, Aggregate],
    inclusive: bool,
) -> DataFrame:
    """Replace each column named in `aggregate_fns` with its running aggregate."""
    # Spark sorts fastest when the leading column has high cardinality.
    chunk_keys = [*reversed(levels), *keys]
    if levels:
        summaries = df.groupBy(*chunk_keys).agg(
            *[aggregate(name).alias(name) for name, aggregate in aggregate_fns.items()]
        )
        seed_rows = _scan(
            summaries, keys, levels[-1:], levels[:-1], aggregate_fns, inclusive=False
        )
        df = df.withColumn("_is_own", lit(True)).unionByName(
            seed_rows, allowMissingColumns=True
        )
        order_by = ["_is_own", *order_by]
    window = Window.partitionBy(*chunk_keys).orderBy(*order_by)
    if not inclusive:
        window = window.rowsBetween(Window.unboundedPreceding, -1)
    scanned = df.withColumns(
        {
            name: aggregate(name).over(window)
            for name, aggregate in aggregate_fns.items()
        }
    )
    return scanned.filter("_is_own").drop("_is_own") if levels else scanned


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    chunks: Sequence[Column],
    columns: Sequence[str],
) -> DataFrame:
    """Add `previous`: a struct of `order_by` and `columns` from the preceding row, or null for the first row."""
    previous = running_max(struct(order_by, *columns))
    return with_running_aggregates(
        df, keys, [order_by], chunks, {"previous": previous}, inclusive=False
    )

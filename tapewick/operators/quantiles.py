"""Exact percentiles for arbitrarily large groups.

Spark's built-in exact percentile buffers a group's values in a single task's memory. This module uses
a histogram to locate the bin containing each target rank, and shuffles only the values in those bins.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, log, when, zeroifnull

from tapewick.operators import ordered
from tapewick.sources.scratch import with_size_stats

# Bins are 0.1% wide, so a group has at most about three million bins regardless of its value range.
_BINS_PER_LOG_UNIT = 1024
# An entire group can fall into one bin, so each bin is sorted in slices.
_SLICES_PER_BIN = 4096
# Exceeds the magnitude of any double's natural logarithm, keeping negative bins below positive ones.
_LOG_SHIFT = 750


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact percentiles of `column` per group, without interpolation.

    Each result is the smallest value with at least the given percentage of rows at or below it.
    Keys must be non-null and values must be finite. Scans `df` twice.
    """
    value = col(column)
    bin_columns = [*keys, "bin", "below", "group_size"]
    binned = df.select(*keys, value, _bin_index(value, _BINS_PER_LOG_UNIT).alias("bin"))
    target_bins = with_size_stats(
        _find_percentile_bins(binned, keys, percentiles.values())
    )
    candidates = (
        binned.join(target_bins, [*keys, "bin"]).groupBy(*bin_columns, value).count()
    )
    slice_keys = [_bin_index(value, _BINS_PER_LOG_UNIT * _SLICES_PER_BIN)]
    ranked = ordered.with_running_aggregates(
        candidates,
        bin_columns,
        [column],
        slice_keys,
        {"inside": ordered.total(col("count"))},
    )
    cumulative_count = col("below") + col("inside")
    return ranked.groupBy(*keys).agg(
        *[
            F.min(when(_reaches_percentile(cumulative_count, percentile), value)).alias(
                name
            )
            for name, percentile in percentiles.items()
        ]
    )


def _bin_index(value: Column, bins_per_log_unit: int) -> Column:
    """Return a log-scale bin index that is monotonically non-decreasing in `value`."""
    magnitude = zeroifnull(floor((log(F.abs(value)) + _LOG_SHIFT) * bins_per_log_unit))
    return when(value < 0, -magnitude).otherwise(magnitude)


def _reaches_percentile(rank: Column, percentile: int) -> Column:
    return rank * 100 >= col("group_size") * percentile


def _find_percentile_bins(
    binned: DataFrame, keys: Sequence[str], percentiles: Iterable[int]
) -> DataFrame:
    """Return the bins containing a percentile, with `group_size` and the row count of lower bins (`below`)."""
    group_window = Window.partitionBy(*keys)
    bin_count = col("count")
    count_below = col("below")
    contains_percentile = [
        _reaches_percentile(count_below + bin_count, percentile)
        & ~_reaches_percentile(count_below, percentile)
        for percentile in percentiles
    ]
    return (
        binned.groupBy(*keys, "bin")
        .count()
        .withColumns(
            {
                "group_size": F.sum(bin_count).over(group_window),
                "below": F.sum(bin_count).over(group_window.orderBy("bin")) - bin_count,
            }
        )
        .filter(greatest(lit(False), *contains_percentile))
        .drop("count")
    )

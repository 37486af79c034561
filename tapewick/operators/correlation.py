"""Pairwise correlation of hourly returns, and clusters of correlated symbols.

A self-join on the hour would produce a row per symbol pair per hour, so the correlation matrix is
computed in tiles instead. Symbols are hash-partitioned into bands. Each task receives the return
series of two bands, computes their tile with dense arrays, and emits only the final results.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tapewick.functions.times import HOUR
from tapewick.operators.components import connected_components
from tapewick.operators.returns import log_returns
from tapewick.sources.scratch import materialize

# Size limits per band, in symbols and in symbol-hours (32 MB of doubles).
SYMBOLS_PER_BAND = 512
CELLS_PER_BAND = 4_000_000

_PAIRS_SCHEMA = (
    "symbol_a string, symbol_b string, shared_hours bigint, correlation double"
)


def return_correlations(
    trades: DataFrame,
    min_shared_hours: int = 3,
    symbols_per_band: int = SYMBOLS_PER_BAND,
) -> DataFrame:
    """Compute the Pearson correlation of each symbol pair over the hours in which both have a return."""
    return _correlated_pairs(
        materialize(log_returns(trades, HOUR)), min_shared_hours, None, symbols_per_band
    )


def correlated_groups(
    trades: DataFrame,
    min_correlation: float = 0.7,
    min_shared_hours: int = 10,
    symbols_per_band: int = SYMBOLS_PER_BAND,
) -> DataFrame:
    """Group symbols into connected components of highly correlated pairs, each labelled by its minimum symbol."""
    returns = materialize(log_returns(trades, HOUR))
    edges = _correlated_pairs(
        returns, min_shared_hours, min_correlation, symbols_per_band
    )
    components = connected_components(edges.select("symbol_a", "symbol_b")).toDF(
        "symbol", "leader"
    )
    members = (
        returns.select("symbol")
        .distinct()
        .join(components, "symbol", "left")
        .select("symbol", coalesce("leader", "symbol").alias("group_symbol"))
    )
    group_sizes = members.groupBy("group_symbol").agg(count("*").alias("group_size"))
    return members.join(group_sizes, "group_symbol").select(
        "symbol", "group_symbol", "group_size"
    )


def _correlated_pairs(
    returns: DataFrame,
    min_shared_hours: int,
    min_correlation: float | None,
    symbols_per_band: int,
) -> DataFrame:
    valid_returns = returns.where(col("log_return").isNotNull())
    # Drop symbols with too few returns to reach `min_shared_hours` early, as there can be many of them.
    eligible_symbols = (
        valid_returns.groupBy("symbol").count().where(col("count") >= min_shared_hours)
    )
    valid_returns = valid_returns.join(eligible_symbols, "symbol", "left_semi")
    num_symbols, num_hours = valid_returns.agg(
        approx_count_distinct("symbol"), approx_count_distinct("bucket_start")
    ).first()
    num_bands = max(
        1,
        math.ceil(num_symbols / symbols_per_band),
        math.ceil(num_symbols * num_hours / CELLS_PER_BAND),
    )
    return (
        valid_returns.withColumn(
            "band", pmod(xxhash64("symbol"), lit(num_bands)).cast("int")
        )
        .withColumn("facing", explode(sequence(lit(0), lit(num_bands - 1))))
        .withColumns(
            {
                "tile_row": least("band", "facing"),
                "tile_column": greatest("band", "facing"),
            }
        )
        .groupBy("tile_row", "tile_column")
        .applyInArrow(
            _make_tile_correlator(min_shared_hours, min_correlation), _PAIRS_SCHEMA
        )
    )


def _make_tile_correlator(
    min_shared_hours: int, min_correlation: float | None
) -> Callable[[pa.Table], pa.Table]:
    """Build the `applyInArrow` function that computes the correlations for one tile.

    The closure references nothing from this package, so executors do not need it installed.
    """

    def compute_pearson(
        raw_x: np.ndarray, raw_y: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise-complete row count and correlation for each pair of `raw_x` and `raw_y` columns."""
        has_x = (~np.isnan(raw_x)).astype(float)
        has_y = (~np.isnan(raw_y)).astype(float)
        x, y = np.nan_to_num(raw_x), np.nan_to_num(raw_y)
        counts = has_x.T @ has_y
        sum_x = x.T @ has_y
        sum_y = has_x.T @ y
        sum_sq_x = (x * x).T @ has_y
        sum_sq_y = has_x.T @ (y * y)
        with np.errstate(all="ignore"):
            sum_sq_dev_x = sum_sq_x - sum_x**2 / counts
            sum_sq_dev_y = sum_sq_y - sum_y**2 / counts
            correlation = (x.T @ y - sum_x * sum_y / counts) / np.sqrt(
                sum_sq_dev_x * sum_sq_dev_y
            )
        # Near-constant series cause catastrophic cancellation, so recompute those few pairs individually.
        for i, j in np.argwhere(
            (sum_sq_dev_x < sum_sq_x / 100) | (sum_sq_dev_y < sum_sq_y / 100)
        ):
            paired = np.column_stack([raw_x[:, i], raw_y[:, j]])[
                has_x[:, i] * has_y[:, j] > 0
            ]
            correlation[i, j] = (
                np.corrcoef(paired.T)[0, 1] if np.ptp(paired, axis=0).all() else np.nan
            )
        return counts.astype("int64"), correlation.clip(-1, 1)

    def correlate_tile(tile: pa.Table) -> pa.Table:
        encoded = tile["symbol"].combine_chunks().dictionary_encode()
        symbols = np.array(encoded.dictionary.to_pylist(), dtype=object)
        column_indices = encoded.indices.to_numpy()
        hours, row_indices = np.unique(
            tile["bucket_start"].to_numpy(), return_inverse=True
        )
        returns_matrix = np.full((len(hours), len(symbols)), np.nan)
        returns_matrix[row_indices, column_indices] = tile["log_return"].to_numpy()
        bands = np.zeros(len(symbols), dtype=int)
        bands[column_indices] = tile["band"].to_numpy()
        left, right = (
            np.flatnonzero(bands == tile[key][0].as_py())
            for key in ("tile_row", "tile_column")
        )
        shared_hours, correlation = compute_pearson(
            returns_matrix[:, left], returns_matrix[:, right]
        )

        mask = shared_hours >= min_shared_hours
        if tile["tile_row"][0] == tile["tile_column"][0]:
            mask &= left[:, None] < right
        if min_correlation is not None:
            mask &= correlation >= min_correlation
        i, j = np.nonzero(mask)
        left_symbols = symbols[left[i]]
        right_symbols = symbols[right[j]]
        return pa.table(
            {
                "symbol_a": pa.array(
                    np.minimum(left_symbols, right_symbols), pa.string()
                ),
                "symbol_b": pa.array(
                    np.maximum(left_symbols, right_symbols), pa.string()
                ),
                "shared_hours": shared_hours[i, j],
                "correlation": pa.array(correlation[i, j], from_pandas=True),
            }
        )

    return correlate_tile

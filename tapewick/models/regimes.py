"""Market regime detection: k-means clustering of candles by return, range and trade count."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from tapewick.operators import candles, filters
from tapewick.sources.scratch import materialize


def build_candle_features(trades: DataFrame, width_seconds: int = 300) -> DataFrame:
    """Compute the log return, log range, trade count, volume and close of each candle from valid trades."""
    return candles.candles(filters.filter_valid_trades(trades), width_seconds).select(
        *candles.CANDLE_KEY,
        log(col("close") / col("open")).alias("log_return"),
        log(col("high") / col("low")).alias("log_range"),
        "trades",
        "volume",
        "close",
    )


def cluster_regimes(
    trades: DataFrame, num_regimes: int = 4, width_seconds: int = 300, seed: int = 7
) -> DataFrame:
    """Assign each candle a `regime` by running k-means on its standardized features."""
    candle_features = materialize(
        build_candle_features(trades, width_seconds).drop("volume", "close")
    )
    features = [col("log_return"), col("log_range"), log("trades")]
    feature_stats = candle_features.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return candle_features.withColumn("regime", lit(0))

    def standardize(feature: Column, stats: tuple[float, float]) -> Column:
        mean, stddev = stats
        return (feature - mean) / stddev if stddev else lit(0.0)

    points = candle_features.withColumn(
        "point", array(*map(standardize, features, feature_stats))
    )
    kmeans = KMeans(k=num_regimes, seed=seed, maxIter=50, tol=0.01)
    centres = kmeans.fit(
        points.withColumn("features", array_to_vector("point"))
    ).clusterCenters()
    nearest = _nearest_centre(
        _fill_empty_clusters(
            points, [centre.tolist() for centre in centres], num_regimes
        )
    )
    return points.withColumn("regime", nearest["regime"]).drop("point")


def _nearest_centre(centres: list[list[float]]) -> Column:
    """Return a struct of the squared `distance` to the nearest cluster centre and its index as `regime`."""

    def squared_distance(centre: list[float]) -> Column:
        return sum(
            (col("point")[axis] - value) ** 2 for axis, value in enumerate(centre)
        ).alias("distance")

    candidates = [
        struct(squared_distance(centre), lit(i).alias("regime"))
        for i, centre in enumerate(centres)
    ]
    return array_min(array(*candidates))


def _fill_empty_clusters(
    points: DataFrame, centres: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Drop empty clusters and reseed from the farthest point until there are `num_clusters`, if possible.

    K-means samples its initial centres, so it can return fewer clusters than requested.
    """
    while True:
        assignments = points.select(
            "point", _nearest_centre(centres).alias("nearest")
        ).select("point", "nearest.*")
        farthest = F.max(struct("distance", "point"))
        has_distinct_points = F.min("point") != F.max("point")
        clusters = (
            assignments.groupBy("regime")
            .agg(when(has_distinct_points, farthest).alias("outermost"))
            .collect()
        )
        centres = [
            centres[regime] for regime in sorted(cluster.regime for cluster in clusters)
        ]
        candidates = [cluster.outermost for cluster in clusters if cluster.outermost]
        if (
            len(centres) == num_clusters
            or not candidates
            or not max(candidates).distance > 0
        ):
            return centres
        centres.append(max(candidates).point)

"""K-means clustering of tickers by volatility and liquidity."""

import functools

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    log1p,
    median,
    stddev_pop,
)

from quotefolio import scratch
from quotefolio.functions.money import coalesce_zero
from quotefolio.operators.closes import daily_returns
from quotefolio.session import run_concurrently

MIN_RETURNS = 30
FEATURES = ("typical_move", "liquidity")


def compute_risk_features(quotes: DataFrame) -> DataFrame:
    """Compute each ticker's median absolute return and the logarithm of its mean volume."""
    return_stats = (
        daily_returns(quotes)
        .groupBy("ticker")
        .agg(
            median(F.abs("day_return")).alias("typical_move"),
            F.count("*").alias("returns"),
        )
        .filter(col("returns") >= MIN_RETURNS)
    )
    valid_quotes = quotes.filter(col("volume") >= 0)
    mean_volumes = valid_quotes.groupBy("ticker").agg(avg("volume").alias("mean"))
    return return_stats.join(mean_volumes, "ticker", "left").select(
        "ticker", "typical_move", coalesce_zero(log1p("mean")).alias("liquidity")
    )


def cluster_tickers_by_risk(
    quotes: DataFrame, k: int = 5, num_inits: int = 3
) -> DataFrame:
    """Return the risk features with a ``cluster`` id, numbered by ascending ``typical_move``.

    K-means can converge to a poor local optimum, so the best of ``num_inits`` runs is used.
    """
    features = scratch.checkpoint(compute_risk_features(quotes))
    count, *stddevs = features.agg(F.count("*"), *map(stddev_pop, FEATURES)).first()
    if count == 0:
        return features.withColumn("cluster", lit(0))
    scaled = [
        col(name) / (stddev or 1.0)
        for name, stddev in zip(FEATURES, stddevs, strict=True)
    ]
    points = features.groupBy(array(*scaled).alias("point")).agg(
        F.count("*").alias("tickers")
    )
    centroids = _fit_centroids(scratch.checkpoint(points), k, num_inits)
    distances = array(
        *[_squared_distance(scaled, centroid) for centroid in sorted(centroids)]
    )
    nearest = array_position(distances, array_min(distances)) - 1
    return features.withColumn("cluster", nearest.cast("int"))


def _fit_centroids(points: DataFrame, k: int, num_inits: int) -> list[list[float]]:
    first_rows = points.take(k + 1)
    if len(first_rows) <= k:
        return [row.point for row in first_rows]
    vectors = points.select(array_to_vector(col("point")).alias("features"), "tickers")
    params = {"k": k, "maxIter": 100, "tol": 0.01, "weightCol": "tickers"}
    # Unlike random initialisation, the default k-means|| can pick too few centroids on tiny inputs.
    init_modes = ["random"] + ["k-means||"] * (num_inits - 1)
    fit_jobs = [
        functools.partial(KMeans(initMode=mode, seed=seed, **params).fit, vectors)
        for seed, mode in enumerate(init_modes)
    ]
    best_model = min(
        run_concurrently(points.sparkSession, *fit_jobs),
        key=lambda model: (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        ),
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _squared_distance(point: list[Column], centroid: list[float]) -> Column:
    return sum((x - c) ** 2 for x, c in zip(point, centroid, strict=True))

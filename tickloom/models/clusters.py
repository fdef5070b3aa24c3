"""K-means clustering of tickers by trade count, trade value and volatility."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import interval_start
from tickloom.sources.scratch import materialize

FEATURES = ("log_trades", "log_value", "mean_range")
_MAX_INIT_ATTEMPTS = 20
_MAX_ITERATIONS = 500
# Centroid shifts smaller than this are floating-point noise caused by summation order.
_CONVERGENCE_TOLERANCE = 1e-12


def build_ticker_profiles(trades: DataFrame, min_trades: int = 10) -> DataFrame:
    """Compute each ticker's log trade count, mean log trade value, and mean hourly log price range."""
    return (
        trades.groupBy("ticker", interval_start("timestamp", "1 hour"))
        .agg(
            F.count("*").alias("trades"),
            F.sum(F.log("price") + F.log("size")).alias("log_values"),
            F.log(F.max("price") / F.min("price")).alias("range"),
        )
        .groupBy("ticker")
        .agg(
            F.sum("trades").alias("trades"),
            (F.sum("log_values") / F.sum("trades")).alias("log_value"),
            F.avg("range").alias("mean_range"),
        )
        .filter(F.col("trades") >= min_trades)
        .select(
            "ticker", F.log("trades").alias("log_trades"), "log_value", "mean_range"
        )
    )


def cluster_tickers(
    trades: DataFrame, num_clusters: int = 4, min_trades: int = 10, seed: int = 0
) -> DataFrame:
    """Assign a ``cluster`` to each ticker's profile using k-means on the standardized features.

    K-means runs until the assignments converge. If a cluster ends up empty despite there being
    enough distinct profiles, the fit is retried with a different seed.
    """
    profiles = materialize(build_ticker_profiles(trades, min_trades))
    distinct_count, *moments = profiles.agg(
        F.count_distinct(*FEATURES),
        *(agg_func(name) for name in FEATURES for agg_func in (F.avg, F.stddev_pop)),
    ).first()
    if distinct_count < 2:
        return profiles.withColumn("cluster", F.lit(0))

    standardized = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(FEATURES, moments[::2], moments[1::2])
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )
    k = min(num_clusters, distinct_count)
    kmeans = KMeans(
        k=k,
        predictionCol="cluster",
        tol=_CONVERGENCE_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    )
    for attempt in range(_MAX_INIT_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(features_df).drop("features")
    raise RuntimeError(
        f"k-means did not find {k} clusters in {_MAX_INIT_ATTEMPTS} starts"
    )

"""Approximate statistics computed from mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import interval_start, utc_day
from tickloom.operators.skew import skew_join
from tickloom.sources.scratch import materialize

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# 2^14 registers give distinct counts a standard error of 0.8%.
_DISTINCT_COUNT_BITS = 14
_SKETCH_MERGE_PARTITIONS = 256


def estimate_latency_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate percentiles of the latency from event time to arrival, per exchange and arrival day."""
    latency_us = F.unix_micros("received_at") - F.unix_micros("timestamp")
    percentiles = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    quantiles = F.percentile_approx(
        latency_us, list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return (
        ticks.filter(F.isnotnull("timestamp"))
        .groupBy("exchange", utc_day("received_at").alias("day"))
        .agg(
            F.count("*").alias("trades"),
            quantiles.alias("quantiles"),
            F.max(latency_us).alias("max_us"),
        )
        .select(
            "exchange",
            "day",
            "trades",
            *(
                F.least(F.col("quantiles")[index], "max_us").alias(name)
                for index, name in enumerate(percentiles)
            ),
            "max_us",
        )
    )


def estimate_price_bounds(trades: DataFrame, tail_fraction: float = 0.005) -> DataFrame:
    """Estimate each ticker's price bounds, excluding about ``tail_fraction`` per side, with an exact outlier count."""
    quantile_cols = ["lower_bound", "median_price", "upper_bound"]
    bounds = materialize(
        trades.groupBy("ticker")
        .agg(
            F.percentile_approx(
                "price", [tail_fraction, 0.5, 1 - tail_fraction], _QUANTILE_ACCURACY
            ).alias("quantiles")
        )
        .select(
            "ticker",
            *(
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(quantile_cols)
            ),
        )
    )
    is_outlier = ~F.col("price").between(F.col("lower_bound"), F.col("upper_bound"))
    return (
        skew_join(trades, bounds, ["ticker"], "seq")
        .groupBy("ticker", *quantile_cols)
        .agg(F.count("*").alias("trades"), F.count_if(is_outlier).alias("outside"))
        .select("ticker", "trades", *quantile_cols, "outside")
    )


def build_daily_price_sketches(trades: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of distinct prices per ticker and day."""
    return trades.groupBy(
        "ticker", interval_start("timestamp", "1 day").alias("day_start")
    ).agg(
        F.count("*").alias("trades"),
        F.hll_sketch_agg(F.xxhash64("price"), _DISTINCT_COUNT_BITS).alias("sketch"),
    )


def estimate_distinct_prices(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct price counts per ticker using only the daily sketches."""
    running_window = (
        Window.partitionBy("ticker")
        .orderBy("day_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sketches.select(
        "ticker",
        utc_day("day_start").alias("day"),
        "trades",
        F.hll_sketch_estimate("sketch").alias("levels"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(running_window)).alias(
            "levels_to_date"
        ),
    )


def find_frequent_sizes(trades: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find the (ticker, order size) pairs that account for at least ``min_support`` of all trades.

    The frequent-items sketch is accurate to within ``min_support / 8`` and the reporting threshold is
    ``0.75 * min_support``, so no pair above ``min_support`` is missed and none below half of it is reported.
    """
    max_items_tracked = round(32 / min_support)
    top_k = round(2 / min_support)
    # Merge sketches in two stages so that no task receives one from every input split.
    partial_sketches = (
        trades.withColumn("pair", F.concat_ws(":", "size", "ticker"))
        .withColumn(
            "merger", F.pmod(F.spark_partition_id(), F.lit(_SKETCH_MERGE_PARTITIONS))
        )
        .groupBy("merger")
        .agg(
            F.count("*").alias("trades"),
            F.expr(f"approx_top_k_accumulate(pair, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    size = F.substring_index("item", ":", 1)
    return (
        partial_sketches.groupBy(F.lit(0).alias("all"))
        .agg(
            F.sum("trades").alias("total"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .select("total", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(F.col("count") >= 0.75 * min_support * F.col("total"))
        .select(
            F.substr("item", F.length(size) + 2).alias("ticker"),
            size.cast("bigint").alias("size"),
            F.col("count").alias("trades"),
            "total",
        )
    )

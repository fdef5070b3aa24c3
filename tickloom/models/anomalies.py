"""Per-ticker anomaly scoring for trades, to catch outliers that pass the rule-based checks.

Each trade is scored on price, size, venue and timing. Each component is a negative log-likelihood
in nats, relative to the ticker's most typical trade. Location and scale are estimated from
quantiles, so they are robust to the outliers being detected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import interval_index
from tickloom.operators.skew import skew_join
from tickloom.sources.scratch import ScratchDir

SCORE_COMPONENTS = ("price", "size", "venue", "timing")
ANOMALY_THRESHOLD = 16.0

_PERCENTILE_ACCURACY = 500
# Hours with fewer trades than this fall back to the daily price level.
_MIN_LEVEL_TRADES = 5
# Lower bound on each measure's spread, so small deviations are not flagged for zero-variance tickers.
_MIN_SPREAD = {"price": 0.0005, "size": 0.25, "delay": 0.5}
# The range from the 10th to the 90th percentile of a normal distribution, in standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.563
# Degrees of freedom of the Student-t distribution used to score each deviation. Price
# moves and delays have heavy tails, while log sizes are close to normal.
_DEGREES_OF_FREEDOM = {"price": 4, "size": 30, "delay": 4}


def score_anomalies(
    trades: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score every trade, report its highest-scoring component, and flag scores above ``threshold``."""
    scratch = ScratchDir(trades.sparkSession)
    hour = interval_index("timestamp", "1 hour")
    # Unlike the exchange, the venue is never null, so it is safe to use as a join key.
    venue = F.coalesce(F.concat(F.lit("@"), "exchange"), F.lit(""))
    keyed_trades = trades.withColumns(
        {"hour": hour, "hour_of_day": F.pmod(hour, F.lit(24)), "venue": venue}
    )
    delay_seconds = (F.unix_micros("received_at") - F.unix_micros("timestamp")) / 1e6
    measures = {
        "price_measure": F.log(F.col("price") / F.col("level")),
        "size_measure": F.log("size"),
        "delay_measure": F.asinh(delay_seconds),
    }
    price_levels = scratch.materialize(_compute_price_levels(keyed_trades))
    ticker_stats = _compute_ticker_stats(
        skew_join(keyed_trades, price_levels, ["ticker", "hour"], "seq").withColumns(
            measures
        )
    )
    # Combine all baselines per ticker, hour and venue first, so the trades need only one more join.
    baselines = price_levels.withColumn("hour_of_day", F.pmod("hour", F.lit(24))).join(
        ticker_stats, "ticker"
    )
    baselines = scratch.materialize(
        baselines.join(
            _compute_rarity_scores(keyed_trades), ["ticker", "hour_of_day"]
        ).drop("hour_of_day")
    )

    scored = (
        skew_join(keyed_trades, baselines, ["ticker", "hour", "venue"], "seq")
        .withColumns(measures)
        .select(
            "seq",
            "timestamp",
            "ticker",
            "price",
            "size",
            "exchange",
            _negative_log_likelihood("price").alias("price_score"),
            _negative_log_likelihood("size").alias("size_score"),
            F.col("venue_rarity").alias("venue_score"),
            (_negative_log_likelihood("delay") + F.col("hour_rarity")).alias(
                "timing_score"
            ),
        )
    )
    total_score = sum((F.col(f"{name}_score") for name in SCORE_COMPONENTS), F.lit(0.0))
    components = [
        F.struct(F.col(f"{name}_score").alias("score"), F.lit(name).alias("part"))
        for name in SCORE_COMPONENTS
    ]
    return scored.withColumns(
        {
            "score": total_score,
            "main_reason": F.greatest(*components)["part"],
            "is_anomaly": total_score > threshold,
        }
    )


def _compute_price_levels(trades: DataFrame) -> DataFrame:
    """Compute the median price ``level`` for each ticker and hour with trades."""
    hourly_stats = trades.groupBy(
        "ticker", "hour", (F.col("hour") - F.col("hour_of_day")).alias("day")
    ).agg(
        F.count("*").alias("trades"),
        F.percentile_approx("price", 0.5, _PERCENTILE_ACCURACY).alias("median"),
    )
    daily_median = F.percentile("median", 0.5, F.col("trades")).over(
        Window.partitionBy("ticker", "day")
    )
    level = F.when(F.col("trades") >= _MIN_LEVEL_TRADES, F.col("median")).otherwise(
        daily_median
    )
    return hourly_stats.select("ticker", "hour", level.alias("level"))


def _compute_ticker_stats(trade_measures: DataFrame) -> DataFrame:
    """Compute the median and a robust spread of each measure per ticker."""
    aggregates = []
    for name, min_spread in _MIN_SPREAD.items():
        deciles = F.percentile_approx(
            f"{name}_measure", [0.1, 0.5, 0.9], _PERCENTILE_ACCURACY
        )
        spread = F.greatest(
            (deciles[2] - deciles[0]) / _INTERDECILE_RANGE_SIGMAS, F.lit(min_spread)
        )
        aggregates += [
            deciles[1].alias(f"{name}_centre"),
            spread.alias(f"{name}_spread"),
        ]
    return trade_measures.groupBy("ticker").agg(*aggregates)


def _compute_rarity_scores(trades: DataFrame) -> DataFrame:
    """Score each venue and hour of day by its log inverse frequency, relative to the ticker's most common one."""

    def rarity_score(dimension: str) -> Column:
        return F.log(
            F.max(f"{dimension}_trades").over(Window.partitionBy("ticker"))
            / F.col(f"{dimension}_trades")
        )

    dimensions = ("venue", "hour_of_day")
    return (
        trades.groupBy("ticker", *dimensions)
        .count()
        .withColumns(
            {
                f"{dim}_trades": F.sum("count").over(Window.partitionBy("ticker", dim))
                for dim in dimensions
            }
        )
        .select(
            "ticker",
            *dimensions,
            rarity_score("venue").alias("venue_rarity"),
            rarity_score("hour_of_day").alias("hour_rarity"),
        )
    )


def _negative_log_likelihood(measure: str) -> Column:
    z_score = (F.col(f"{measure}_measure") - F.col(f"{measure}_centre")) / F.col(
        f"{measure}_spread"
    )
    return (
        (_DEGREES_OF_FREEDOM[measure] + 1)
        / 2
        * F.log1p(z_score**2 / _DEGREES_OF_FREEDOM[measure])
    )

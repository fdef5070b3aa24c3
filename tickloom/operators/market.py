"""Market reports on valid trades: daily totals, top movers, cross-exchange spreads, price outliers and benchmarks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import interval_start, utc_day
from tickloom.functions.columns import salt
from tickloom.operators.bars import build_time_bars
from tickloom.operators.series import compute_median_bounds
from tickloom.operators.skew import skew_join
from tickloom.operators.trailing import TrailingSums
from tickloom.sources.scratch import ScratchDir, materialize

# A price is flagged as an outlier or a jump when its ratio to the reference price is outside this range.
PRICE_BAND = (0.95, 1.05)


def is_outside_band(ratio: Column, band: tuple[float, float]) -> Column:
    return (ratio < band[0]) | (ratio > band[1])


def compute_daily_summary(trades: DataFrame) -> DataFrame:
    """Aggregate trade count, volume and turnover by day, ticker and exchange, with ticker and day subtotals."""
    keys = ["day", "ticker", "exchange"]
    metric_cols = ["trades", "volume", "turnover"]
    level = F.get(
        F.lit(["exchange", "ticker", "day"]),
        F.grouping("ticker") + F.grouping("exchange"),
    )
    return (
        trades.groupBy(utc_day("timestamp").alias("day"), "ticker", "exchange")
        .agg(
            F.count("*").alias("trades"),
            F.sum("size").alias("volume"),
            F.sum(F.col("price") * F.col("size")).alias("turnover"),
        )
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in metric_cols))
        .select("level", *keys, *metric_cols)
        .withColumn(
            "vwap", F.when(F.col("level") != "day", F.col("turnover") / F.col("volume"))
        )
    )


def top_movers(trades: DataFrame, instruments: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's ``top_n`` gainers and losers among the active instruments."""
    ratio = F.col("ratio")
    is_gainer = F.col("close") > F.col("open")
    rank_window = Window.partitionBy("day", "side").orderBy(
        F.when(is_gainer, -ratio).otherwise(ratio), "ticker"
    )
    return (
        build_time_bars(trades, "1 day")
        .join(instruments.filter("is_active"), "ticker", "left_semi")
        .filter("close != open")
        .withColumns(
            {
                "day": utc_day("bar_start"),
                "side": F.when(is_gainer, "gainer").otherwise("loser"),
                "ratio": F.col("close") / F.col("open"),
            }
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("day", "side", "place", "ticker", "open", "close", "ratio", "volume")
    )


def cross_exchange_spread(trades: DataFrame) -> DataFrame:
    """Compute the spread between the lowest and highest close for each ticker and minute with multiple exchanges."""
    low = F.col("low_price")
    high = F.col("high_price")
    return (
        build_time_bars(
            trades.filter(F.isnotnull("exchange")), "1 minute", by=["exchange"]
        )
        .groupBy("ticker", "bar_start")
        .agg(
            F.count("*").alias("venues"),
            F.min(F.struct("close", "exchange"))["exchange"].alias("low_exchange"),
            F.min("close").alias("low_price"),
            F.min(F.struct(-F.col("close"), "exchange"))["exchange"].alias(
                "high_exchange"
            ),
            F.max("close").alias("high_price"),
        )
        .filter("venues >= 2")
        .withColumn("spread_bps", 10_000 * (high - low) / low)
        .withColumnRenamed("bar_start", "minute_start")
    )


def compute_hourly_medians(trades: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Compute the exact median price and trade count per ticker and ``hour_start``."""
    keys = ["ticker", "hour_start"]
    trades_with_hour = trades.withColumn(
        "hour_start", interval_start("timestamp", "1 hour")
    )
    median = (F.col("lower") / 2 + F.col("upper") / 2).alias("median_price")
    return compute_median_bounds(trades_with_hour, keys, "price", scratch).select(
        *keys, F.col("rows").alias("trades"), median
    )


def find_price_outliers(
    trades: DataFrame, band: tuple[float, float] = PRICE_BAND, min_trades: int = 5
) -> DataFrame:
    """Return trades whose ratio of price to the ticker's hourly median is outside ``band``."""
    with ScratchDir(trades.sparkSession) as scratch:
        medians = materialize(
            compute_hourly_medians(trades, scratch).filter(
                F.col("trades") >= min_trades
            )
        )
    trades_with_hour = trades.withColumn(
        "hour_start", interval_start("timestamp", "1 hour")
    )
    return (
        skew_join(trades_with_hour, medians, ["ticker", "hour_start"], "seq")
        .select("seq", "ticker", "timestamp", "price", "median_price")
        .withColumn("ratio", F.col("price") / F.col("median_price"))
        .filter(is_outside_band(F.col("ratio"), band))
    )


def compute_rolling_vwap(trades: DataFrame, span: str = "5 minutes") -> DataFrame:
    """Compare each trade's price with its ticker's VWAP over the trailing ``span``, inclusive of both ends.

    Trades are pre-aggregated by timestamp, so the row count is bounded by the time range, and the result is
    joined back to the trades. The join is salted to avoid skew on timestamps with very many trades.
    """
    trailing_sums = TrailingSums(span, ["volume", "turnover"])
    keys = ["ticker", "timestamp"]
    price, size = F.col("price"), F.col("size")
    salted = trades.withColumn("salt", salt("seq"))
    partial_sums = salted.groupBy(*keys, "salt").agg(
        F.sum(size).alias("volume"), F.sum(price * size).alias("turnover")
    )
    joined = salted.select("seq", *keys, "salt", price).join(
        trailing_sums.apply(partial_sums), [*keys, "salt"]
    )
    vwap = F.col("turnover") / F.col("volume")
    return joined.select(
        "seq",
        *keys,
        F.col("volume").alias("span_volume"),
        vwap.alias("vwap"),
        (price / vwap).alias("price_ratio"),
    )

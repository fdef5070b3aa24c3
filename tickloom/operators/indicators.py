"""Technical indicators on each ticker's closing prices. Intervals without trades are skipped, not filled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import floor_div, micros, utc_day
from tickloom.operators.bars import get_closing_prices
from tickloom.operators.series import (
    bar_window,
    trailing_bars_window,
    with_ema,
    get_ema_block_interval,
    with_lookback_bars,
    with_preceding_aggregates,
)
from tickloom.sources.scratch import materialize

CROSSOVER_PAIRS = ((3, 12), (5, 20), (12, 48))
HOURLY_BLOCK = "32 days"

# The fast average must exceed the slow one by more than rounding error, or flat prices would trigger false signals.
_SIGNAL_MARGIN = 1.000000001


def moving_bands(
    trades: DataFrame,
    length: int = 20,
    num_std: float = 2.0,
    interval: str = "1 minute",
) -> DataFrame:
    """Compute Bollinger Bands: the moving average of ``length`` closes, plus and minus ``num_std`` standard deviations."""
    window = trailing_bars_window(length)
    average = F.when(
        F.row_number().over(bar_window()) >= length, F.avg("close").over(window)
    )
    band_offset = num_std * F.col("deviation")
    return (
        with_lookback_bars(get_closing_prices(trades, interval), length)
        .withColumns(
            {"average": average, "deviation": F.stddev_pop("close").over(window)}
        )
        .filter("own")
        .select(
            "ticker",
            "bar_start",
            "close",
            "average",
            (F.col("average") + band_offset).alias("upper_band"),
            (F.col("average") - band_offset).alias("lower_band"),
        )
    )


def macd(
    trades: DataFrame,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    interval: str = "1 minute",
) -> DataFrame:
    """Compute the fast and slow EMAs of the closes, their difference (MACD) and its signal line."""
    fast_alpha, slow_alpha, signal_alpha = alphas = [
        2 / (span + 1) for span in (fast, slow, signal)
    ]
    bars = materialize(
        get_closing_prices(
            trades, interval, get_ema_block_interval(max(alphas), micros(interval))
        )
    )
    emas = with_ema(
        bars, ema_fast=("close", fast_alpha), ema_slow=("close", slow_alpha)
    )
    macd_line = emas.withColumn("macd", F.col("ema_fast") - F.col("ema_slow"))
    return with_ema(macd_line, signal=("macd", signal_alpha)).drop("block")


def compute_rsi(
    trades: DataFrame, length: int = 14, interval: str = "1 minute"
) -> DataFrame:
    """Compute the relative strength index (RSI): smoothed gains as a percentage of smoothed gains plus losses.

    The averages are seeded with the simple mean of the first ``length`` price changes; until then the RSI is null.
    """
    alpha, min_bars = 1 / length, length + 1
    bars = with_lookback_bars(
        materialize(
            get_closing_prices(
                trades, interval, get_ema_block_interval(alpha, micros(interval))
            )
        ),
        min_bars,
    )
    row_num = F.row_number().over(bar_window())
    # Scale up the initial price changes to cancel the EMA decay, so the seed equals their simple mean.
    scale = F.pow(1 - alpha, F.least(row_num - min_bars, F.lit(0)))
    price_change = scale * (F.col("close") - F.lag("close").over(bar_window()))
    changes = (
        bars.withColumns({"rated": row_num >= min_bars, "move": price_change})
        .filter("own")
        .select(
            "ticker",
            "block",
            "bar_start",
            "close",
            "rated",
            F.greatest("move", F.lit(0.0)).alias("gain"),
            F.greatest(-F.col("move"), F.lit(0.0)).alias("loss"),
        )
    )
    gain_ratio = F.try_divide("mean_gain", F.col("mean_gain") + F.col("mean_loss"))
    return with_ema(
        changes, from_zero=True, mean_gain=("gain", alpha), mean_loss=("loss", alpha)
    ).select(
        "ticker",
        "bar_start",
        "close",
        F.when(F.col("rated"), 100 * F.coalesce(gain_ratio, F.lit(0.5))).alias("rsi"),
    )


def realized_volatility(trades: DataFrame, interval: str = "5 minutes") -> DataFrame:
    """Compute the square root of the sum of squared intraday log returns, per ticker and day."""
    return (
        get_closing_prices(trades, interval, block="1 day")
        .withColumn("move", F.log(F.col("close") / F.lag("close").over(bar_window())))
        .groupBy("ticker", "block")
        .agg(
            F.count("move").alias("return_count"),
            F.sqrt(F.sum(F.col("move") * F.col("move"))).alias("volatility"),
            F.max(F.abs("move")).alias("largest_move"),
        )
        .select(
            "ticker",
            utc_day("block").alias("day"),
            "return_count",
            "volatility",
            "largest_move",
        )
    )


def value_at_risk(
    trades: DataFrame,
    confidences: Sequence[int] = (95, 99),
    history_days: int = 3,
    min_history: int = 20,
    interval: str = "5 minutes",
) -> DataFrame:
    """Compute historical per-bar value at risk and expected shortfall, and count breaches, per ticker and day.

    Both use the worst ``100 - confidence`` percent of the preceding days' losses, with the count rounded up. Each day's
    losses are collected into one array, whose size is bounded by the bars per day regardless of trade volume.
    """
    is_current_day = F.col("ahead") == 0
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(history_days)))
    daily_losses = (
        with_lookback_bars(get_closing_prices(trades, interval), 1)
        .withColumn("loss", 1 - F.col("close") / F.lag("close").over(bar_window()))
        .filter("own AND loss IS NOT NULL")
        .groupBy("ticker", "block")
        .agg(F.collect_list("loss").alias("losses"))
        .withColumn("ahead", day_offset)
        .groupBy("ticker", F.date_add(utc_day("block"), "ahead").alias("day"))
        .agg(
            F.flatten(F.collect_list(F.when(is_current_day, F.col("losses")))).alias(
                "losses"
            ),
            F.sort_array(
                F.flatten(F.collect_list(F.when(~is_current_day, F.col("losses")))),
                asc=False,
            ).alias("history"),
        )
    )
    history_count = F.size("history").cast("bigint")
    tail_losses = F.slice(
        "history",
        1,
        floor_div(history_count * (100 - F.col("confidence")) + 99, 100).cast("int"),
    )
    return (
        daily_losses.filter((F.size("losses") > 0) & (history_count >= min_history))
        .withColumn("confidence", F.explode(F.lit(list(confidences))))
        .withColumn("worst", tail_losses)
        .withColumn("value_at_risk", F.array_min("worst"))
        .select(
            "ticker",
            "day",
            "confidence",
            history_count.alias("history_count"),
            "value_at_risk",
            F.try_divide(
                F.aggregate("worst", F.lit(0.0), lambda acc, x: acc + x),
                F.size("worst"),
            ).alias("shortfall"),
            F.size("losses").cast("bigint").alias("observations"),
            F.size(F.filter("losses", lambda loss: loss > F.col("value_at_risk")))
            .cast("bigint")
            .alias("breaches"),
        )
    )


def max_drawdown(trades: DataFrame, interval: str = "1 minute") -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery times.

    A drawdown ends when a close reaches or exceeds the previous peak. Bars are therefore grouped
    by their preceding peak, so each group contains both its trough and its recovery.
    """
    close = F.col("close")
    bar_start_us = F.unix_micros("bar_start")
    peaks = with_preceding_aggregates(
        get_closing_prices(trades, interval),
        ["ticker"],
        ["bar_start"],
        earliest=(F.max, F.struct(close, (-bar_start_us).alias("minus_time"))),
        latest=(F.max, F.struct(close, bar_start_us.alias("time"))),
    )
    peak = F.col("latest.close")
    drawdowns = peaks.groupBy(
        "ticker", F.col("latest.time"), F.col("earliest.minus_time")
    ).agg(
        F.min(
            F.when(close < peak, F.struct((close / peak).alias("ratio"), "bar_start"))
        ).alias("trough"),
        F.min(F.when(close >= peak, F.col("bar_start"))).alias("recovered_at"),
    )
    drawdown = F.struct(
        "trough.ratio", "trough.bar_start", "minus_time", "recovered_at"
    )
    return (
        drawdowns.groupBy("ticker")
        .agg(F.min(F.when(F.isnotnull("trough"), drawdown)).alias("worst"))
        .select(
            "ticker",
            F.coalesce(1 - F.col("worst.ratio"), F.lit(0.0)).alias("drawdown"),
            F.timestamp_micros(-F.col("worst.minus_time")).alias("peak_at"),
            F.col("worst.bar_start").alias("trough_at"),
            "worst.recovered_at",
        )
    )


def crossover_backtest(
    trades: DataFrame, pairs: Sequence[tuple[int, int]] = CROSSOVER_PAIRS
) -> DataFrame:
    """Backtest a moving average crossover: go long for the next hourly bar when the fast average is above the slow one.

    ``growth`` is the strategy's growth factor before fees. ``hold_growth`` is the buy-and-hold
    benchmark, starting at the first possible signal.
    """
    close, row_num = F.col("close"), F.col("number")
    lengths = sorted({length for pair in pairs for length in pair})
    bars = with_lookback_bars(
        get_closing_prices(trades, "1 hour", HOURLY_BLOCK), lengths[-1] + 1
    ).withColumns(
        {
            "number": F.row_number().over(bar_window()),
            "previous": F.lag("close").over(bar_window()),
            **{
                f"mean_{length}": F.avg("close").over(trailing_bars_window(length))
                for length in lengths
            },
        }
    )

    def build_position(fast: int, slow: int) -> Column:
        long_signal = (row_num >= slow) & (
            F.col(f"mean_{fast}") > _SIGNAL_MARGIN * F.col(f"mean_{slow}")
        )
        is_held, was_held = (
            F.lag(long_signal, offset, False).over(bar_window()) for offset in (1, 2)
        )
        pair_cols = F.lit(fast).alias("fast"), F.lit(slow).alias("slow")
        return F.struct(
            *pair_cols, is_held.alias("held"), (is_held & ~was_held).alias("entered")
        )

    first_close = F.max(F.when(row_num == F.col("slow") + 1, F.col("previous")))
    return (
        bars.withColumn(
            "positions", F.array(*(build_position(*pair) for pair in pairs))
        )
        .filter("own")
        .select("*", F.inline("positions"))
        .filter(row_num > F.col("slow"))
        .groupBy("ticker", "fast", "slow")
        .agg(
            F.count_if("held").alias("bars_held"),
            F.count_if("entered").alias("entries"),
            F.product(
                F.when(F.col("held"), close / F.col("previous")).otherwise(1.0)
            ).alias("growth"),
            (F.max_by(close, "bar_start") / first_close).alias("hold_growth"),
        )
    )

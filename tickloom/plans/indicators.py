"""Named queries for technical indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import indicators
from tickloom.plans import sql_parts as sql
from tickloom.plans.inputs import read_usable_ticks

_BAR_WINDOW_SPEC = "PARTITION BY ticker ORDER BY bar_us"


def moving_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands (20-bar moving average, two standard deviations) on one-minute closes."""
    return indicators.moving_bands(read_usable_ticks(spark, data_dir))


MOVING_BANDS_SQL = f"""
WITH {sql.bars_cte(sql.MINUTE)}
SELECT ticker, make_timestamp(bar_us) AS bar_start, "close",
    CASE WHEN count(*) OVER recent = 20 THEN avg("close") OVER recent END AS average,
    average + 2 * stddev_pop("close") OVER recent AS upper_band,
    average - 2 * stddev_pop("close") OVER recent AS lower_band
FROM bars WINDOW recent AS ({_BAR_WINDOW_SPEC} ROWS 19 PRECEDING)
"""


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and MACD over each ticker's full history of one-minute closes."""
    return indicators.macd(read_usable_ticks(spark, data_dir))


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) of one-minute closes."""
    return indicators.compute_rsi(read_usable_ticks(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility per ticker from five-minute closes."""
    return indicators.realized_volatility(read_usable_ticks(spark, data_dir))


REALIZED_VOLATILITY_SQL = f"""
WITH {sql.bars_cte(5 * sql.MINUTE)}, moves AS (
    SELECT ticker, {sql.day_of("bar_us")} AS day,
        ln("close" / lag("close") OVER (PARTITION BY ticker, {sql.day_of("bar_us")} ORDER BY bar_us)) AS change
    FROM bars
)
SELECT ticker, day, count(change) AS return_count, sqrt(sum(change * change)) AS volatility,
    max(abs(change)) AS largest_move
FROM moves GROUP BY ALL
"""


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five-minute VaR and expected shortfall per ticker on a three-day lookback; count next-day breaches."""
    return indicators.value_at_risk(read_usable_ticks(spark, data_dir))


VALUE_AT_RISK_BACKTEST_SQL = f"""
WITH {sql.bars_cte(5 * sql.MINUTE)}, losses AS (
    SELECT ticker, {sql.day_of("bar_us")} AS day,
        1 - "close" / lag("close") OVER (PARTITION BY ticker ORDER BY bar_us) AS loss
    FROM bars QUALIFY loss IS NOT NULL
), history AS (
    SELECT days.ticker, days.day, loss, count(*) OVER past AS history_count,
        row_number() OVER (past ORDER BY loss DESC) AS place
    FROM (SELECT DISTINCT ticker, day FROM losses) days
        JOIN losses ON losses.ticker = days.ticker AND days.day - losses.day BETWEEN 1 AND 3
    WINDOW past AS (PARTITION BY days.ticker, days.day)
), estimates AS (
    SELECT ticker, day, confidence, history_count, min(loss) AS value_at_risk, avg(loss) AS shortfall
    FROM (SELECT *, unnest([95, 99]) AS confidence FROM history)
    WHERE history_count >= 20 AND 100 * (place - 1) < history_count * (100 - confidence)
    GROUP BY ALL
)
SELECT estimates.*, count(*) AS observations, count(*) FILTER (loss > value_at_risk) AS breaches
FROM estimates JOIN losses USING (ticker, day) GROUP BY ALL
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown on one-minute closes, with its peak, trough and recovery times."""
    return indicators.max_drawdown(read_usable_ticks(spark, data_dir))


MAX_DRAWDOWN_SQL = f"""
WITH {sql.bars_cte(sql.MINUTE)}, peaks AS (SELECT *, max("close") OVER ({_BAR_WINDOW_SPEC}) AS peak FROM bars), troughs AS (
    SELECT ticker, peak, 1 - "close" / peak AS drawdown, CASE WHEN "close" < peak THEN bar_us END AS trough_us
    FROM peaks
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY "close" / peak, bar_us) = 1
)
SELECT ticker, drawdown, make_timestamp(min(bar_us) FILTER ("close" = peak AND trough_us IS NOT NULL)) AS peak_at,
    make_timestamp(trough_us) AS trough_at,
    make_timestamp(min(bar_us) FILTER ("close" >= peak AND bar_us > trough_us)) AS recovered_at
FROM troughs JOIN bars USING (ticker) GROUP BY ticker, drawdown, trough_us
"""


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a long-only moving-average crossover on hourly closes against a buy-and-hold benchmark."""
    return indicators.crossover_backtest(read_usable_ticks(spark, data_dir))


CROSSOVER_BACKTEST_SQL = f"""
WITH {sql.bars_cte(sql.HOUR)}, series AS (
    SELECT ticker, list("close" ORDER BY bar_us) AS closes, unnest([3, 5, 12]) AS fast, unnest([12, 20, 48]) AS slow
    FROM bars GROUP BY ticker
), steps AS (
    SELECT *, list_avg(closes[n - fast + 1:n]) > 1.000000001 * list_avg(closes[n - slow + 1:n]) AS signals
    FROM (SELECT *, unnest(range(slow, length(closes))) AS n FROM series)
), marked AS (
    SELECT *, signals AND NOT lag(signals, 1, false) OVER (PARTITION BY ticker, fast, slow ORDER BY n) AS enters
    FROM steps
)
SELECT ticker, fast, slow, count(*) FILTER (signals) AS bars_held, count(*) FILTER (enters) AS entries,
    product(if(signals, closes[n + 1] / closes[n], 1)) AS growth, any_value(closes[-1] / closes[slow]) AS hold_growth
FROM marked GROUP BY ALL
"""

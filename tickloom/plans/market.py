"""Named queries on prices, volumes and news."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import comovement, market, news
from tickloom.plans import sql_parts as sql
from tickloom.plans.inputs import read_usable_ticks
from tickloom.sources import datasets


def daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily trade count, volume and turnover per ticker and exchange, with rollup subtotals."""
    return market.compute_daily_summary(read_usable_ticks(spark, data_dir))


DAILY_MARKET_SUMMARY_SQL = f"""
WITH {sql.USABLE_CTE}
SELECT CASE grouping(ticker, exchange) WHEN 0 THEN 'exchange' WHEN 1 THEN 'ticker' ELSE 'day' END AS level,
    day, ticker, exchange, count(*) AS trades, CAST(sum(size) AS BIGINT) AS volume, sum(price * size) AS turnover,
    CASE WHEN grouping(ticker) = 0 THEN sum(price * size) / sum(size) END AS vwap
FROM (SELECT *, {sql.day_of("us")} AS day FROM usable)
GROUP BY day, ROLLUP (ticker, exchange)
"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five gainers and losers among active instruments."""
    return market.top_movers(
        read_usable_ticks(spark, data_dir),
        datasets.read(spark, data_dir, "instruments"),
    )


TOP_MOVERS_SQL = f"""
WITH {sql.bars_cte(sql.DAY)}, moves AS (
    SELECT *, if("close" > "open", 'gainer', 'loser') AS side, "close" / "open" AS ratio
    FROM bars WHERE "close" <> "open" AND ticker IN (SELECT ticker FROM instruments WHERE is_active)
)
SELECT {sql.day_of("bar_us")} AS day, side,
    CAST(row_number() OVER (PARTITION BY bar_us, side ORDER BY if(side = 'gainer', -ratio, ratio), ticker) AS INT)
        AS place,
    ticker, "open", "close", ratio, volume
FROM moves QUALIFY place <= 5
"""


def cross_exchange_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price spread across exchanges per ticker and minute."""
    return market.cross_exchange_spread(read_usable_ticks(spark, data_dir))


CROSS_EXCHANGE_SPREAD_SQL = f"""
WITH {sql.USABLE_CTE}, quotes AS (
    SELECT ticker, {sql.floor_to("us", sql.MINUTE)} AS minute_us, exchange, last(price ORDER BY us, seq) AS quote
    FROM usable WHERE exchange IS NOT NULL GROUP BY ALL
)
SELECT ticker, make_timestamp(minute_us) AS minute_start, count(*) AS venues,
    first(exchange ORDER BY quote, exchange) AS low_exchange, min(quote) AS low_price,
    first(exchange ORDER BY quote DESC, exchange) AS high_exchange, max(quote) AS high_price,
    10000 * (max(quote) - min(quote)) / min(quote) AS spread_bps
FROM quotes GROUP BY ALL HAVING count(*) >= 2
"""


def bad_tick_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades that deviate more than 5% from their ticker's hourly median price."""
    return market.find_price_outliers(read_usable_ticks(spark, data_dir))


BAD_TICK_FLAGS_SQL = f"""
WITH {sql.USABLE_CTE}
SELECT seq, ticker, make_timestamp(us) AS "timestamp", price, median(price) OVER peers AS median_price,
    price / median_price AS ratio
FROM usable WINDOW peers AS (PARTITION BY ticker, {sql.floor_to("us", sql.HOUR)})
QUALIFY count(*) OVER peers >= 5 AND (ratio > 1.05 OR ratio < 0.95)
"""


def rolling_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade's price with its ticker's trailing five-minute volume-weighted average price (VWAP)."""
    return market.compute_rolling_vwap(read_usable_ticks(spark, data_dir))


ROLLING_VWAP_SQL = f"""
WITH {sql.USABLE_CTE}
SELECT seq, ticker, make_timestamp(us) AS "timestamp", CAST(sum(size) OVER span AS BIGINT) AS span_volume,
    sum(price * size) OVER span / span_volume AS vwap, price / vwap AS price_ratio
FROM usable WINDOW span AS (PARTITION BY ticker ORDER BY us RANGE BETWEEN {5 * sql.MINUTE} PRECEDING AND CURRENT ROW)
"""


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of hourly returns for every pair of instruments."""
    return comovement.compute_correlations(
        read_usable_ticks(spark, data_dir),
        datasets.read(spark, data_dir, "instruments"),
    )


_PAIRS_CTE = f"""{sql.HOURLY_RETURNS_CTE}, listed AS (
    SELECT * FROM hourly_returns SEMI JOIN instruments USING (ticker)
), pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS hours,
        CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
            THEN corr(a.log_return, b.log_return) END AS correlation
    FROM listed a JOIN listed b ON a.bar_us = b.bar_us AND a.ticker < b.ticker GROUP BY ALL
)"""

RETURN_CORRELATIONS_SQL = f"WITH {_PAIRS_CTE} SELECT * FROM pairs WHERE hours >= 10"


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group instruments into the connected components of the graph of correlated pairs."""
    return comovement.find_correlation_groups(
        read_usable_ticks(spark, data_dir),
        datasets.read(spark, data_dir, "instruments"),
    )


CORRELATION_GROUPS_SQL = f"""
WITH RECURSIVE {_PAIRS_CTE}, linked AS (
    SELECT unnest([ticker_a, ticker_b]) AS one, unnest([ticker_b, ticker_a]) AS other
    FROM pairs WHERE hours >= 24 AND correlation >= 0.6
), reached(ticker, reaches) AS (
    SELECT ticker, ticker FROM instruments
    UNION
    SELECT ticker, other FROM reached JOIN linked ON reaches = one
)
SELECT ticker, min(reaches) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM linked WHERE one = ticker) AS links
FROM reached GROUP BY ticker
"""


def news_ticker_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate headline count, source count and sentiment per instrument and day."""
    headlines, instruments = (
        datasets.read(spark, data_dir, name)
        for name in ("news_headlines", "instruments")
    )
    return news.compute_daily_sentiment(headlines, instruments)


NEWS_TICKER_SENTIMENT_SQL = f"""
WITH {sql.MENTIONS_CTE}
SELECT ticker, {sql.day_of("created_us")} AS day, count(*) AS headlines, count(DISTINCT source) AS sources,
    count(score) AS scored, count(*) FILTER (score < 0) AS negative, avg(score) AS mean_score
FROM mentions GROUP BY ALL
"""


def news_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price change and volume in the 15 minutes after each headline that mentions an instrument."""
    headlines, instruments = (
        datasets.read(spark, data_dir, name)
        for name in ("news_headlines", "instruments")
    )
    return news.compute_price_reaction(
        headlines, instruments, read_usable_ticks(spark, data_dir)
    )


NEWS_PRICE_REACTION_SQL = f"""
WITH {sql.USABLE_CTE}, {sql.MENTIONS_CTE}, instants AS (
    SELECT ticker, us, last(price ORDER BY seq) AS price FROM usable GROUP BY ALL
), spans AS (
    SELECT news_id, m.ticker, sentiment_score, created_us, last(price ORDER BY us, seq) AS price_after,
        CAST(coalesce(sum(size), 0) AS BIGINT) AS volume_after
    FROM mentions m LEFT JOIN usable t
        ON t.ticker = m.ticker AND us > created_us AND us <= created_us + {15 * sql.MINUTE}
    GROUP BY ALL
)
SELECT news_id, spans.ticker, sentiment_score, price AS price_before, price_after, volume_after,
    price_after / price AS ratio
FROM spans ASOF LEFT JOIN instants ON spans.ticker = instants.ticker AND created_us >= us
"""

"""Named queries that monitor feed latency and trade distributions, mostly using sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import lateness, sketches
from tickloom.plans import sql_parts as sql
from tickloom.plans.inputs import read_usable_ticks
from tickloom.sources import datasets
from tickloom.sources.warehouse import Warehouse


def watermark_delay_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many late trades each candidate watermark delay would drop from their candles."""
    return lateness.estimate_watermark_loss(
        datasets.read(spark, data_dir, "trade_ticks")
    )


WATERMARK_DELAY_LOSS_SQL = f"""
WITH {sql.TICKS_CTE}, arrivals AS (
    SELECT us, max(us) OVER (
        ORDER BY {sql.floor_to("received_us", 10 * sql.SECOND)}
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM ticks WHERE us IS NOT NULL
), losses AS (
    SELECT delay_seconds, us, length(list_filter(range(1, 7), lambda ahead:
        {sql.floor_to("us", 10 * sql.SECOND)} + ahead * {10 * sql.SECOND}
            <= seen - CAST(delay_seconds AS BIGINT) * {sql.SECOND})) AS missed
    FROM (SELECT unnest([0, 10, 30, 120, 600, 3600]) AS delay_seconds) LEFT JOIN arrivals ON true
)
SELECT delay_seconds, count(us) AS trades, count(*) FILTER (missed = 6) AS fully_lost,
    count(*) FILTER (missed BETWEEN 1 AND 5) AS partly_lost, CAST(sum(missed) AS BIGINT) AS missed_windows
FROM losses GROUP BY ALL
"""


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade arrival latency percentiles per exchange and day."""
    return sketches.estimate_latency_quantiles(
        datasets.read(spark, data_dir, "trade_ticks")
    )


def approx_price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest per-ticker bounds for the price validation rule."""
    return sketches.estimate_price_bounds(read_usable_ticks(spark, data_dir))


def approx_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily price sketches, then estimate daily and cumulative distinct price counts per ticker."""
    sketch_table = Warehouse.scratch(spark).price_level_sketches.create()
    sketch_table.replace_partitions(
        sketches.build_daily_price_sketches(read_usable_ticks(spark, data_dir))
    )
    return sketches.estimate_distinct_prices(sketch_table.rows())


def approx_frequent_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent (ticker, order size) pairs, an indicator of automated trading."""
    return sketches.find_frequent_sizes(read_usable_ticks(spark, data_dir))

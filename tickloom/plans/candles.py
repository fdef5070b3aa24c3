"""Named batch queries on candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.maintenance.candles import backfill_candles, merge_candles
from tickloom.operators import candles, records
from tickloom.plans import sql_parts as sql
from tickloom.plans.inputs import read_usable_ticks
from tickloom.sources import datasets
from tickloom.sources.warehouse import Warehouse


def candles_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all usable ticks into one-minute candles with a ten-second slide."""
    return candles.build_sliding_candles(read_usable_ticks(spark, data_dir))


def candles_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the candle table from the ticks and return its rows."""
    table = Warehouse.scratch(spark).candles
    backfill_candles(datasets.read(spark, data_dir, "trade_ticks"), table)
    return table.rows()


SLIDING_CANDLES_SQL = f"""
WITH {sql.USABLE_CTE}
SELECT {sql.WINDOW_BOUNDS}, ticker, {sql.ohlcv()} FROM {sql.explode_windows("usable")} GROUP BY ALL
"""


def candle_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert candles built from the ticks into the stored candles and return each row with its merge ``action``."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse.candles.create()
    table.append(datasets.read(spark, data_dir, "stored_candles"))
    actions = merge_candles(
        candles_sliding(spark, data_dir), table, warehouse.journal("candles")
    )
    return (
        table.rows().join(actions, list(table.key), "left").fillna({"action": "kept"})
    )


CANDLE_TABLE_MERGE_SQL = f"""
WITH fresh AS ({SLIDING_CANDLES_SQL}), stored AS (
    SELECT * REPLACE (make_timestamp(epoch_us(window_start)) AS window_start,
        make_timestamp(epoch_us(window_end)) AS window_end)
    FROM stored_candles
)
SELECT *, 'kept' AS action FROM stored ANTI JOIN fresh USING (window_start, window_end, ticker)
UNION ALL
SELECT *, 'updated' FROM fresh SEMI JOIN stored USING (window_start, window_end, ticker)
UNION ALL
SELECT *, 'inserted' FROM fresh ANTI JOIN stored USING (window_start, window_end, ticker)
"""


def candle_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid values, misaligned windows and duplicate keys in the stored candles per day."""
    return candles.audit_candles(datasets.read(spark, data_dir, "stored_candles"))


_STORED_CTE = """stored AS (
    SELECT epoch_us(window_start) AS start_us, epoch_us(window_end) AS end_us, ticker, "open", high, low, "close",
        volume,
        ticker IS NOT NULL AND list_count(["open", high, low, "close", volume]) = 5 AS complete
    FROM stored_candles
)"""

CANDLE_TABLE_AUDIT_SQL = f"""
WITH {_STORED_CTE}, judged AS (
    SELECT *, list_bool_or(list_transform(["open", high, low, "close"], lambda p: NOT isfinite(p) OR p <= 0))
        AS unpriced,
        count(DISTINCT (end_us, "open", high, low, "close", volume))
            OVER (PARTITION BY ticker, start_us, complete) AS versions
    FROM stored
)
SELECT {sql.day_of("start_us")} AS day, count(*) AS candles, count(*) FILTER (NOT complete) AS with_null,
    count(*) FILTER (complete
        AND (start_us % {10 * sql.SECOND} <> 0 OR end_us <> start_us + {sql.MINUTE})) AS bad_window,
    count(*) FILTER (complete AND unpriced) AS bad_price,
    count(*) FILTER (complete AND NOT unpriced
        AND NOT ("open" BETWEEN low AND high AND "close" BETWEEN low AND high)) AS bad_range,
    count(*) FILTER (complete AND volume < 0) AS bad_volume,
    count(*) FILTER (complete) - count(DISTINCT (ticker, start_us)) FILTER (complete) AS extra_copies,
    count(DISTINCT (ticker, start_us)) FILTER (complete AND versions > 1) AS conflicts
FROM judged GROUP BY ALL
"""


def candle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored sliding candles into hourly and daily candles without double-counting trades."""
    return candles.roll_up_candles(datasets.read(spark, data_dir, "stored_candles"))


CANDLE_ROLLUP_SQL = f"""
WITH {_STORED_CTE}, counted AS (
    SELECT * FROM stored WHERE complete AND start_us % {sql.MINUTE} = 0 AND end_us = start_us + {sql.MINUTE}
    QUALIFY row_number() OVER (
        PARTITION BY ticker, start_us ORDER BY volume DESC, high DESC, low DESC, "open" DESC, "close" DESC) = 1
)
SELECT resolution, ticker, make_timestamp({sql.floor_to("start_us", "width")}) AS bar_start,
    first("open" ORDER BY start_us) AS "open", max(high) AS high, min(low) AS low,
    last("close" ORDER BY start_us) AS "close",
    CAST(sum(volume) AS BIGINT) AS volume, count(*) AS minutes
FROM (SELECT *, unnest(['1h', '1d']) AS resolution, unnest([{sql.HOUR}, {sql.DAY}]) AS width FROM counted)
GROUP BY ALL
"""


def candles_multi_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute, five-minute, hourly and daily candles with VWAP."""
    return candles.build_multi_resolution_bars(read_usable_ticks(spark, data_dir))


CANDLES_MULTI_RESOLUTION_SQL = f"""
WITH {sql.USABLE_CTE}
SELECT resolution, ticker, make_timestamp({sql.floor_to("us", "width")}) AS bar_start, {sql.ohlcv()},
    count(*) AS trades, sum(price * size) / sum(size) AS vwap
FROM (
    SELECT *, unnest(['1m', '5m', '1h', '1d']) AS resolution,
        unnest([{sql.MINUTE}, {5 * sql.MINUTE}, {sql.HOUR}, {sql.DAY}]) AS width
    FROM usable
)
GROUP BY ALL
"""


def candles_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute candles per exchange, with each exchange's share of the volume."""
    return candles.build_exchange_bars(read_usable_ticks(spark, data_dir))


CANDLES_BY_EXCHANGE_SQL = f"""
WITH {sql.USABLE_CTE}, bars AS (
    SELECT ticker, exchange, make_timestamp({sql.floor_to("us", sql.MINUTE)}) AS bar_start, {sql.ohlcv()}
    FROM usable GROUP BY ALL
)
SELECT *, volume / sum(volume) OVER (PARTITION BY ticker, bar_start) AS volume_share FROM bars
"""


def candles_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute candles per ticker and day, forward-filling gaps with the previous close."""
    return candles.build_gap_filled_bars(read_usable_ticks(spark, data_dir))


CANDLES_GAP_FILLED_SQL = f"""
WITH {sql.bars_cte(5 * sql.MINUTE)}, grid AS (
    SELECT ticker, unnest(generate_series(min(bar_us), max(bar_us), {5 * sql.MINUTE})) AS slot_us
    FROM bars GROUP BY ticker, {sql.day_of("bar_us")}
), matched AS (
    SELECT bars.*, slot_us, slot_us <> bar_us AS filled
    FROM grid ASOF JOIN bars ON grid.ticker = bars.ticker AND slot_us >= bar_us
)
SELECT ticker, make_timestamp(slot_us) AS bar_start, if(filled, "close", "open") AS "open",
    if(filled, "close", high) AS high,
    if(filled, "close", low) AS low, "close", if(filled, 0, volume) AS volume, filled
FROM matched
"""


def candles_raw_vs_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candles built from the trade topic with and without the sanity filter."""
    trades = records.extract_valid_trades(
        datasets.read(spark, data_dir, "trade_records")
    )
    return candles.compare_raw_and_clean(trades, schemas.LOG_POSITION_FIELDS)


CANDLES_RAW_VS_CLEAN_SQL = f"""
WITH {sql.DECODED_CTE}, raw AS (
    SELECT ticker, start_us, {sql.ohlcv(sql.LOG_ORDER)} FROM {sql.explode_windows("decoded")} GROUP BY ALL
), clean AS (
    SELECT ticker, start_us, {sql.ohlcv(sql.LOG_ORDER)} FROM {sql.explode_windows("decoded")} WHERE {sql.PASSES_SANITY_FILTER} GROUP BY ALL
)
SELECT ticker, {sql.day_of("start_us")} AS day, count(*) AS raw_candles,
    count(*) FILTER (clean.volume IS NULL) AS vanished,
    count(*) FILTER (raw.open <> clean.open OR raw.high <> clean.high OR raw.low <> clean.low
        OR raw.close <> clean.close)
        AS price_changed,
    count(*) FILTER (raw.volume <> clean.volume) AS volume_changed
FROM raw LEFT JOIN clean USING (ticker, start_us) GROUP BY ALL
"""


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build volume bars of about 1,000 traded units each."""
    return candles.build_volume_bars(read_usable_ticks(spark, data_dir))


VOLUME_BARS_SQL = f"""
WITH {sql.USABLE_CTE}, numbered AS (
    SELECT *, CAST((sum(size) OVER (PARTITION BY ticker ORDER BY us, seq) - size) // 1000 AS BIGINT) AS bar_no
    FROM usable
)
SELECT ticker, bar_no, make_timestamp(min(us)) AS first_at, make_timestamp(max(us)) AS last_at, {sql.ohlcv()},
    count(*) AS trades
FROM numbered GROUP BY ALL
"""

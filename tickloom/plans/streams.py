"""Named queries that run a streaming job over stored data and return the contents of its sink table."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.clock import micros
from tickloom.maintenance.late_trades import repair_candles
from tickloom.operators import records
from tickloom.operators.candles import find_candle_drift, build_sliding_candles
from tickloom.plans import sql_parts as sql
from tickloom.plans.inputs import (
    replay_records_by_day,
    replay_records_split_by_time,
    replay_records_split_by_offset,
    replay_ticks_by_arrival,
)
from tickloom.sources import datasets
from tickloom.sources.scratch import ScratchDir, materialize
from tickloom.sources.tables import Table
from tickloom.sources.topics import FolderTopic
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import candle_state, candles, drills, trades
from tickloom.streaming.runner import (
    IMMEDIATE_TRIGGER,
    AVAILABLE_NOW,
    DEFAULT_WATERMARK_DELAY,
)

RESTART_AT = datetime(2025, 3, 6, tzinfo=UTC)


def stream_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalized candles written when the entire trade topic is available at job startup."""
    topic_records = datasets.read_stream(spark, data_dir, "trade_records")
    return _run_streaming_job(
        candles.start_candles, topic_records, Warehouse.scratch(spark).candles
    )


def _final_candles_sql(delivery_expr: str) -> str:
    """Build SQL for finalized candles, batching records by ``delivery_expr`` and dropping them from closed windows."""
    return f"""
WITH {sql.DECODED_CTE}, delivered AS (SELECT *, {delivery_expr} AS delivery FROM decoded), marks AS (
    SELECT delivery,
        max(max(us)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - {2 * sql.MINUTE} AS mark
    FROM delivered GROUP BY delivery
)
SELECT {sql.WINDOW_BOUNDS}, ticker, {sql.ohlcv(sql.LOG_ORDER)}
FROM {sql.explode_windows("delivered")} JOIN marks USING (delivery)
WHERE (mark IS NULL OR start_us + {sql.MINUTE} > mark)
    AND start_us + {sql.MINUTE} <= (SELECT max(us) FROM decoded) - {2 * sql.MINUTE}
GROUP BY ALL
"""


STREAM_CANDLES_SQL = _final_candles_sql("0")


def stream_candles_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalized candles when the topic is replayed day by day, so some trades arrive behind the watermark."""
    replay = replay_records_by_day(spark, data_dir)
    start_job = partial(candles.start_candles, count_state=False)
    return _run_streaming_job(
        start_job,
        replay.stream(),
        Warehouse.scratch(spark).candles,
        replay,
        restart=False,
    )


STREAM_CANDLES_LATE_SQL = _final_candles_sql(sql.day_of("appended_us"))


def candle_stream_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare streamed candles with a backfill and return finalized windows left stale or missing by late trades."""
    valid_trades = materialize(
        records.extract_valid_trades(datasets.read(spark, data_dir, "trade_records"))
    )
    max_event_us = valid_trades.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    backfill = build_sliding_candles(
        valid_trades, tie_break=schemas.LOG_POSITION_FIELDS
    )
    finalized = backfill.filter(
        F.unix_micros("window_end") + micros(DEFAULT_WATERMARK_DELAY)
        <= F.lit(max_event_us)
    )
    return find_candle_drift(stream_candles_late(spark, data_dir), finalized)


_OHLCV_COLUMNS = ('"open"', "high", "low", '"close"', "volume")
CANDLE_STREAM_DRIFT_SQL = f"""
SELECT window_start, ticker, if(s.volume IS NULL, 'missing', 'stale') AS status,
    {", ".join(f"{side[0]}.{name} AS {side}_{name.strip('"')}" for side in ("stream", "backfill") for name in _OHLCV_COLUMNS)}
FROM ({STREAM_CANDLES_SQL}) b LEFT JOIN ({STREAM_CANDLES_LATE_SQL}) s USING (window_start, ticker)
WHERE {" OR ".join(f"s.{name} IS DISTINCT FROM b.{name}" for name in _OHLCV_COLUMNS)}
"""


def stream_candles_restart(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Return the finalized candles when the job is stopped at ``restart_at`` and resumed from its checkpoint."""
    replay = replay_records_split_by_time(spark, data_dir, restart_at)
    return _run_streaming_job(
        candles.start_candles, replay.stream(), Warehouse.scratch(spark).candles, replay
    )


STREAM_CANDLES_RESTART_SQL = _final_candles_sql(
    f"appended_us >= {sql.to_epoch_micros(RESTART_AT)}"
)


def stream_candles_rescale(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Return the finalized candles when the job is restarted at ``restart_at`` with twice as many state partitions."""
    warehouse = Warehouse.scratch(spark)
    replay = replay_records_split_by_offset(spark, data_dir, restart_at)
    topic = FolderTopic(spark, replay.path)
    old_checkpoint = warehouse.checkpoint("narrow")
    new_checkpoint = warehouse.checkpoint("wide")
    replay.release(0)
    query = candles.start_candles(
        topic.subscribe(old_checkpoint, "earliest"),
        warehouse.candles,
        old_checkpoint,
        trigger=AVAILABLE_NOW,
    )
    query.awaitTermination()
    replay.release(1)
    # A query that has processed no records has no state to migrate.
    state_operators = [
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    resumed_stream = (
        candle_state.migrate_checkpoint(topic, old_checkpoint, new_checkpoint)
        if state_operators
        else topic.subscribe(new_checkpoint, "earliest")
    )
    num_partitions = (
        2 * state_operators[-1].numShufflePartitions if state_operators else None
    )
    query = candles.start_candles(
        resumed_stream,
        warehouse.candles,
        new_checkpoint,
        state_partitions=num_partitions,
        trigger=AVAILABLE_NOW,
    )
    query.awaitTermination()
    return warehouse.candles.rows()


STREAM_CANDLES_RESCALE_SQL = _final_candles_sql(f"""coalesce(log_offset >= (
    SELECT min(r.log_offset) FROM records r
    WHERE r.partition_id = decoded.partition_id AND r.appended_us >= {sql.to_epoch_micros(RESTART_AT)}
), false)""")


def candle_late_repair(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Run the candle job with a clock skew guard over two batches, then repair finalized candles missing late trades."""
    warehouse = Warehouse.scratch(spark)
    replay = replay_records_split_by_time(spark, data_dir, restart_at)
    guard = candles.ClockSkewGuard(warehouse.mistimed_trades)
    _run_streaming_job(
        partial(candles.start_candles, guard=guard),
        replay.stream(),
        warehouse.candles,
        replay,
    )
    topic_records = datasets.read(spark, data_dir, "trade_records")
    repair_candles(topic_records, warehouse.candles, guard, warehouse.journal("repair"))
    return warehouse.candles.rows()


CANDLE_LATE_REPAIR_SQL = f"""
WITH {sql.DECODED_CTE}, timely AS (SELECT * FROM decoded WHERE us <= appended_us + {2 * sql.SECOND})
SELECT {sql.WINDOW_BOUNDS}, ticker, {sql.ohlcv(sql.LOG_ORDER)}
FROM {sql.explode_windows("timely")}
WHERE start_us + {sql.MINUTE} <= (SELECT max(us) FROM timely) - {2 * sql.MINUTE}
GROUP BY ALL
"""


def stream_time_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the future-dated and late trades quarantined by the clock skew guard during a day-by-day replay.

    Halfway through, the job crashes between a write and its checkpoint commit, and is restarted.
    """
    warehouse = Warehouse.scratch(spark)
    replay = replay_records_by_day(spark, data_dir)
    guard = candles.ClockSkewGuard(warehouse.mistimed_trades)
    days = replay.waiting or [0]

    def start_job(table: Table, trigger: str | None) -> StreamingQuery:
        checkpoint = warehouse.checkpoint("candles")
        return candles.start_candles(
            replay.stream(),
            table,
            checkpoint,
            guard=guard,
            count_state=False,
            trigger=trigger,
        )

    midpoint = len(days) // 2
    replay.feed(start_job(warehouse.candles, IMMEDIATE_TRIGGER), days[:midpoint])
    replay.release(days[midpoint])
    drills.await_crash(
        start_job(drills.with_crash_after_write(warehouse.candles), AVAILABLE_NOW)
    )
    replay.feed(start_job(warehouse.candles, IMMEDIATE_TRIGGER), days[midpoint:])
    return guard.side_table.rows().drop("appended_at")


STREAM_TIME_QUARANTINE_SQL = f"""
WITH {sql.DECODED_CTE}, delivered AS (
    SELECT * REPLACE (CAST(us AS HUGEINT) AS us), {sql.day_of("appended_us")} AS delivery,
        us > appended_us + {2 * sql.SECOND} AS future
    FROM decoded
), marks AS (
    SELECT delivery,
        max(max(us) FILTER (NOT future)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - {2 * sql.MINUTE} AS mark
    FROM delivered GROUP BY delivery
)
SELECT partition_id, log_offset, if(future, 'future', 'late') AS reason, CAST(count(*) AS INT) AS missed_windows,
    CAST(us AS BIGINT) AS timestamp_us, ticker, price, size, exchange
FROM {sql.explode_windows("delivered")} JOIN marks USING (delivery)
WHERE future OR start_us + {sql.MINUTE} <= mark
GROUP BY ALL
"""


def candle_checkpoint_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open candles in the candle job's checkpointed state after each daily batch."""
    warehouse = Warehouse.scratch(spark)
    replay = replay_records_by_day(spark, data_dir)
    checkpoint = warehouse.checkpoint("candles")
    snapshot_dir = ScratchDir(spark, "inspections")
    snapshots = spark.createDataFrame([], f"delivery_day date, {schemas.CANDLE_SCHEMA}")
    query = candles.start_candles(
        replay.stream(), warehouse.candles, checkpoint, trigger=IMMEDIATE_TRIGGER
    )
    try:
        for day in replay.waiting:
            replay.deliver(query, day)
            day_col = F.date_from_unix_date(F.lit(day)).alias("delivery_day")
            snapshots = snapshots.union(
                snapshot_dir.materialize(
                    candles.read_open_candles(spark, checkpoint).select(day_col, "*")
                )
            )
    finally:
        query.stop()
    return snapshots


CANDLE_CHECKPOINT_INSPECT_SQL = f"""
WITH {sql.DECODED_CTE}, marks AS (
    SELECT {sql.day_of("appended_us")} AS delivery_day,
        max(max(us) FILTER (decodes)) OVER (ORDER BY delivery_day) - {2 * sql.MINUTE} AS mark
    FROM records GROUP BY delivery_day
)
SELECT delivery_day, {sql.WINDOW_BOUNDS}, ticker, {sql.ohlcv(sql.LOG_ORDER)}
FROM {sql.explode_windows("decoded")}
    JOIN marks ON {sql.day_of("appended_us")} <= delivery_day AND start_us + {sql.MINUTE} > mark
GROUP BY ALL
"""


def stream_live_candles(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Return all candles, open or finalized, after upserting from the topic in two batches."""
    replay = replay_records_split_by_time(spark, data_dir, restart_at)
    live_candles = _run_streaming_job(
        candles.start_live_candles,
        replay.stream(),
        Warehouse.scratch(spark).live_candles,
        replay,
    )
    return live_candles.select(*schemas.CANDLE_FIELDS, "trades")


STREAM_LIVE_CANDLES_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT {sql.WINDOW_BOUNDS}, ticker, {sql.ohlcv(sql.LOG_ORDER)}, count(*) AS trades
FROM {sql.explode_windows("decoded")} GROUP BY ALL
"""


def stream_candle_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up finalized one-minute candles into finalized hourly candles within a single job."""
    ticks = datasets.read_stream(spark, data_dir, "trade_ticks")
    return _run_streaming_job(
        candles.start_hourly_candles, ticks, Warehouse.scratch(spark).hourly_candles
    )


STREAM_CANDLE_CASCADE_SQL = f"""
WITH {sql.bars_cte(sql.HOUR)}, per_minute AS (
    SELECT ticker, {sql.floor_to("us", sql.HOUR)} AS bar_us, {sql.floor_to("us", sql.MINUTE)},
        sum(size) AS minute_volume
    FROM usable GROUP BY ALL
)
SELECT ticker, make_timestamp(bar_us) AS bar_start, "open", high, low, "close", volume,
    count(*) AS minutes, CAST(max(minute_volume) AS BIGINT) AS peak_minute_volume
FROM bars JOIN per_minute USING (ticker, bar_us)
WHERE bar_us + {sql.HOUR} <= (SELECT max(us) FROM usable) - {2 * sql.MINUTE}
GROUP BY ALL
"""


def stream_news_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the trade and news streams to compute hourly price, volume and sentiment per ticker."""
    warehouse = Warehouse.scratch(spark)
    candles.start_news_candles(
        datasets.read_stream(spark, data_dir, "trade_ticks"),
        datasets.read_stream(spark, data_dir, "news_headlines"),
        datasets.read(spark, data_dir, "instruments"),
        warehouse.news_candles,
        warehouse.checkpoint("news_candles"),
        trigger=AVAILABLE_NOW,
    ).awaitTermination()
    return warehouse.news_candles.rows()


STREAM_NEWS_CANDLES_SQL = f"""
WITH {sql.bars_cte(sql.HOUR)}, {sql.MENTIONS_CTE}
SELECT bars.ticker, make_timestamp(bar_us) AS hour_start, "open", "close", volume, count(*) AS headlines,
    avg(score) AS mean_score
FROM bars JOIN mentions ON bars.ticker = mentions.ticker AND bar_us = {sql.floor_to("created_us", sql.HOUR)}
WHERE bar_us + {sql.HOUR + 2 * sql.MINUTE}
    <= least((SELECT max(us) FROM usable), (SELECT max(epoch_us(created_at)) FROM news_headlines))
GROUP BY ALL
"""


def stream_trade_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trade topic to remove producer retries."""
    topic_records = datasets.read_stream(spark, data_dir, "trade_records")
    return _run_streaming_job(
        trades.start_deduplication,
        topic_records,
        Warehouse.scratch(spark).distinct_trades,
    )


STREAM_TRADE_DEDUP_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT DISTINCT make_timestamp(us) AS "timestamp", ticker, price, size, exchange FROM decoded
"""


def stream_last_price(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Return the latest trade per ticker and exchange, upserted after each batch of ticks."""
    replay = replay_ticks_by_arrival(spark, data_dir, deliveries)
    return _run_streaming_job(
        trades.start_last_prices,
        replay.stream(),
        Warehouse.scratch(spark).last_prices,
        replay,
    )


STREAM_LAST_PRICE_SQL = f"""
WITH {sql.USABLE_CTE}
SELECT ticker, exchange, seq, make_timestamp(us) AS "timestamp", price, size, count(*) OVER venue AS trades
FROM usable WINDOW venue AS (PARTITION BY ticker, exchange)
QUALIFY row_number() OVER (venue ORDER BY us DESC, seq DESC) = 1
"""


def stream_price_jump_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return trades whose price differs by more than 5% from their ticker's previous trade in arrival order."""
    replay = replay_ticks_by_arrival(spark, data_dir, deliveries)
    return _run_streaming_job(
        trades.start_price_alerts,
        replay.stream(),
        Warehouse.scratch(spark).price_alerts,
        replay,
    )


STREAM_PRICE_JUMP_ALERTS_SQL = f"""
WITH {sql.USABLE_CTE}, fresh AS (
    SELECT * FROM usable QUALIFY us = max(us) OVER (PARTITION BY ticker ORDER BY received_us, seq)
)
SELECT seq, ticker, make_timestamp(us) AS "timestamp", price,
    lag(price) OVER (PARTITION BY ticker ORDER BY received_us, seq) AS previous_price, price / previous_price AS ratio
FROM fresh QUALIFY ratio > 1.05 OR ratio < 0.95
"""


def stream_trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's closed trading sessions, split on inactivity gaps longer than five minutes."""
    ticks = datasets.read_stream(spark, data_dir, "trade_ticks")
    return _run_streaming_job(
        trades.start_sessions, ticks, Warehouse.scratch(spark).trading_sessions
    )


STREAM_TRADING_SESSIONS_SQL = f"""
WITH {sql.USABLE_CTE}, paused AS (
    SELECT *, us - lag(us) OVER (PARTITION BY ticker ORDER BY us, seq) > {5 * sql.MINUTE} AS after_pause FROM usable
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY ticker ORDER BY us, seq) AS session_no FROM paused
)
SELECT ticker, make_timestamp(min(us)) AS first_at, make_timestamp(max(us)) AS last_at, count(*) AS trades,
    CAST(sum(size) AS BIGINT) AS volume, max(price) AS high, min(price) AS low
FROM numbered GROUP BY ticker, session_no
HAVING max(us) + {5 * sql.MINUTE} <= (SELECT {sql.floor_to("max(us)", 1000)} FROM usable) - {2 * sql.MINUTE}
"""


def _run_streaming_job(
    start_job: Callable[..., StreamingQuery],
    stream: DataFrame,
    table: Table,
    deliveries: Iterable = (0,),
    restart: bool = True,
) -> DataFrame:
    """Run a streaming job to completion after each delivered batch, reusing the same checkpoint.

    With ``restart=False`` the query keeps running between batches, which avoids rebuilding state from the changelog.
    """
    checkpoint = ScratchDir(table.spark, "checkpoint").path()
    table.create()
    if restart:
        for _ in deliveries:
            start_job(
                stream, table, checkpoint, trigger=AVAILABLE_NOW
            ).awaitTermination()
    else:
        _process_deliveries(
            start_job(stream, table, checkpoint, trigger=IMMEDIATE_TRIGGER), deliveries
        )
    return table.rows()


def _process_deliveries(query: StreamingQuery, deliveries: Iterable) -> None:
    """Wait for a running query to process each delivered batch, then stop it."""
    try:
        for _ in deliveries:
            # The first call may return early if a trigger polled the source before the batch arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()

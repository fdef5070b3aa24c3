"""Streaming jobs that build final, live and hourly candles."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.clock import micros
from tickloom.operators import news, records
from tickloom.operators.bars import merge_ohlcv_aggs, merge_partial_bar_aggs, ohlcv_aggs
from tickloom.operators.candles import SLIDE, WINDOW, build_mergeable_candles
from tickloom.operators.quality import filter_usable_trades
from tickloom.operators.slices import (
    candle_columns,
    preaggregate_trades,
    merge_slice_aggs,
)
from tickloom.sources import checkpoints
from tickloom.sources.tables import Table
from tickloom.streaming import runner, windows
from tickloom.streaming.candle_state import (
    InitialState,
    read_open_windows,
    pin_window_config,
)

MAX_LEAD = "2 seconds"

# By default Spark filters late rows using the previous batch's watermark, so lateness would depend on timing.
_ONE_WATERMARK = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
# Tracking the state row count costs a lookup for every row that Spark writes, deletes or replays on restart.
_UNCOUNTED_STATE = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}


@dataclass(frozen=True)
class ClockSkewGuard:
    """Keeps future-dated trades from advancing the watermark, and routes them and late trades to ``side_table``.

    A trade is ``future`` if its event time is more than ``max_lead`` after it was appended to the topic. It is
    excluded from all windows. Any other trade is ``late`` if some of its windows were already final when it
    arrived, and is still included in the remaining ones.
    """

    side_table: Table
    max_lead: str = MAX_LEAD

    def is_future(self) -> Column:
        max_event_time_us = F.try_add(
            F.unix_micros("appended_at"), F.lit(micros(self.max_lead))
        )
        return F.coalesce(F.unix_micros("timestamp") > max_event_time_us, F.lit(False))


def start_candles(
    topic_records: DataFrame,
    table: Table,
    checkpoint: str,
    *,
    schema: str = schemas.TRADE_AVRO_SCHEMA,
    window: str = WINDOW,
    slide: str = SLIDE,
    delay: str = runner.DEFAULT_WATERMARK_DELAY,
    guard: ClockSkewGuard | None = None,
    state_partitions: int | None = None,
    count_state: bool = True,
    strict: bool = False,
    trigger: str | None = runner.DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Aggregate the raw trade topic into sliding candles and append each one exactly once, when it is final.

    A window is final once the latest event time across all tickers is ``delay`` past its end. A late trade
    is still included in any of its windows that are open. Without a ``guard``, a single far-future trade
    closes every earlier window. Trades are not filtered; undecodable records are skipped, or fail the job
    with ``strict``. No other record can fail it: a volume that overflows a long becomes null.

    The state has one row per open window and ticker; see ``read_open_candles``. The window config and
    ``state_partitions`` are fixed at first start; use ``candle_state.migrate_checkpoint`` to change the latter.
    Disabling ``count_state`` omits the state row count from progress reports, saving a lookup per state change.
    """
    window_config = windows.SlidingWindows(window, slide)
    trades = records.extract_valid_trades(topic_records, schema, strict)
    spark = topic_records.sparkSession
    settings = _ONE_WATERMARK | (
        {runner.SHUFFLE_PARTITIONS_KEY: str(state_partitions)}
        if state_partitions
        else {}
    )
    if not count_state:
        settings |= _UNCOUNTED_STATE
    start_query = partial(
        runner.start,
        checkpoint=checkpoint,
        trigger=trigger,
        large_state=True,
        settings=settings,
    )
    initial_state = InitialState.of(spark, checkpoint)
    candles_df = _aggregate_final_candles(
        trades.filter(~guard.is_future()) if guard else trades,
        window_config,
        delay,
        initial_state,
    )
    pin_window_config(spark, checkpoint, window_config)
    table.create()
    if not guard:
        return start_query(candles_df, lambda batch: batch.append(table, batch.rows))

    def write_candles_and_side_output(batch: runner.MicroBatch) -> None:
        event_time = F.col("timestamp_us")
        is_future = F.col("reason") == "future"
        watermark = max(
            batch.watermark, initial_state.watermark if initial_state else 0
        )
        missed_windows = F.when(is_future, window_config.count(event_time)).otherwise(
            window_config.count(event_time, closed_by=watermark)
        )
        output_df = (
            batch.rows.withColumn("missed_windows", missed_windows)
            .filter("reason IS NULL OR missed_windows > 0")
            .persist()
        )
        try:
            output_batch = replace(batch, rows=output_df)
            output_batch.split(
                F.isnull("reason"),
                lambda candles: batch.append(table, candles),
                guard.side_table,
            )
        finally:
            output_df.unpersist()

    # The watermark is only known inside the micro-batch, so union in every trade as a side output candidate.
    reason = F.when(guard.is_future(), "future").otherwise("late")
    candidates_df = trades.withColumns(
        {"reason": reason, "timestamp_us": F.unix_micros("timestamp")}
    ).drop("timestamp")
    guard.side_table.create()
    return start_query(
        candles_df.unionByName(candidates_df, allowMissingColumns=True),
        write_candles_and_side_output,
    )


def read_open_candles(
    spark: SparkSession, checkpoint: str, batch_id: int | None = None
) -> DataFrame:
    """Read the open candles from the ``start_candles`` state store as of a micro-batch, by default the last committed.

    The checkpoint is not modified, so the job may be running. Spark retains the state of the last 100 batches.
    """
    last_batch_id = checkpoints.get_last_committed_batch_id(spark, checkpoint)
    if last_batch_id is None:
        return spark.createDataFrame([], schemas.CANDLE_SCHEMA)
    return _windows_to_candles(
        read_open_windows(
            spark, checkpoint, last_batch_id if batch_id is None else batch_id
        )
    )


def _aggregate_final_candles(
    trades: DataFrame,
    window_config: windows.SlidingWindows,
    delay: str,
    initial_state: InitialState | None = None,
) -> DataFrame:
    # All trades in a slice share the same windows, so the last trade's time also serves for the watermark.
    slices = preaggregate_trades(trades, window_config.slice_micros).observe(
        "candles", F.sum("trades").alias("trades")
    )
    if initial_state:
        slices = slices.unionByName(initial_state.windows, allowMissingColumns=True)
    watermarked_df = windows.watermarked(slices, F.col("last_trade.us"), delay)
    window = window_config.of_clock()
    if initial_state:
        watermarked_df = watermarked_df.select("*", window).filter(
            initial_state.belongs_in_window()
        )
        window = F.col("window")
    return _windows_to_candles(
        watermarked_df.groupBy(window, "ticker").agg(*merge_slice_aggs())
    )


def _windows_to_candles(held: DataFrame) -> DataFrame:
    """Convert window aggregates to candles, dropping windows whose bounds overflow the timestamp range."""
    return held.select(
        *(
            windows.true_time(f"window.{bound}").alias(f"window_{bound}")
            for bound in ("start", "end")
        ),
        "ticker",
        *candle_columns(),
    ).dropna(subset=["window_start", "window_end"])


def start_live_candles(
    topic_records: DataFrame,
    table: Table,
    checkpoint: str,
    *,
    schema: str = schemas.TRADE_AVRO_SCHEMA,
    window: str = WINDOW,
    slide: str = SLIDE,
    strict: bool = False,
    trigger: str | None = runner.DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Upsert sliding candles after each micro-batch, no matter how late their trades arrive.

    Each micro-batch overwrites the partitions it affects. The standard table is partitioned by hour.
    """

    def build_partial_candles(trades: DataFrame) -> DataFrame:
        return build_mergeable_candles(
            trades, window, slide, schemas.LOG_POSITION_FIELDS
        )

    # Exclude event times near the limits of a long, whose window bounds would overflow a timestamp.
    limit_us = 2**63 - 1 - 2 * micros(window)
    trades = records.extract_valid_trades(topic_records, schema, strict).filter(
        F.unix_micros("timestamp").between(-limit_us, limit_us)
    )
    return runner.merge_into(
        table,
        trades,
        build_partial_candles,
        _merge_partial_candles,
        checkpoint,
        trigger,
    )


def start_hourly_candles(
    ticks: DataFrame,
    table: Table,
    checkpoint: str,
    *,
    delay: str = runner.DEFAULT_WATERMARK_DELAY,
    trigger: str | None = runner.DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Append final hourly candles, built from final one-minute candles in the same query."""
    clock = runner.EventClock()
    minute_candles = (
        clock.watermarked(filter_usable_trades(ticks), "timestamp", delay)
        .groupBy(F.window("timestamp", "1 minute"), "ticker")
        .agg(*ohlcv_aggs(F.struct("timestamp", "seq")))
        .withColumn("bar_start", F.col("window.start"))
    )
    hourly_candles = (
        minute_candles.groupBy(F.window("window", "1 hour").alias("hour"), "ticker")
        .agg(
            *merge_ohlcv_aggs(),
            F.count("*").alias("minutes"),
            F.max("volume").alias("peak_minute_volume"),
        )
        .withColumn("bar_start", clock.true_time("hour.start"))
    )
    return runner.append_to(table, hourly_candles, checkpoint, trigger)


def start_news_candles(
    ticks: DataFrame,
    headlines: DataFrame,
    instruments: DataFrame,
    table: Table,
    checkpoint: str,
    *,
    delay: str = runner.DEFAULT_WATERMARK_DELAY,
    trigger: str | None = runner.DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Append price, volume and sentiment for each ticker and hour with both trades and headlines.

    An hour is final once both streams are ``delay`` past it. After a restart, Spark advances the
    watermark only once both streams have delivered new data. The streams are unioned and aggregated
    rather than joined, so the state is one row per ticker and open hour.
    """
    clock = runner.EventClock()
    trades = clock.watermarked(filter_usable_trades(ticks), "timestamp", delay)
    mentions = news.extract_ticker_mentions(
        clock.watermarked(headlines, "created_at", delay), instruments
    ).select(
        F.col("created_at").alias("timestamp"),
        "ticker",
        "news_id",
        news.valid_sentiment_score().alias("score"),
    )
    trade_order = F.when(F.isnotnull("seq"), F.struct("timestamp", "seq"))
    hourly_candles = (
        trades.unionByName(mentions, allowMissingColumns=True)
        .groupBy(F.window("timestamp", "1 hour"), "ticker")
        .agg(
            *ohlcv_aggs(trade_order),
            F.count("news_id").alias("headlines"),
            F.avg("score").alias("mean_score"),
        )
        .filter("volume > 0 AND headlines > 0")
        .withColumn("hour_start", clock.true_time("window.start"))
    )
    return runner.append_to(table, hourly_candles, checkpoint, trigger)


def _merge_partial_candles(parts: DataFrame) -> DataFrame:
    return parts.groupBy("window_start", "window_end", "ticker").agg(
        *merge_partial_bar_aggs()
    )

"""Repair finalized candles that are missing late trades.

With a clock skew guard, the candle job records each late trade and how many of its windows were already final.
Only those windows are recomputed. They are rebuilt from the topic because a stored candle lacks the timestamps
of its open and close. This also makes repairs idempotent: stored values are replaced, never incremented.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.clock import floor_div, instant, micros
from tickloom.maintenance.candles import merge_candles
from tickloom.operators import records
from tickloom.operators.candles import SLIDE, WINDOW
from tickloom.operators.slices import (
    candle_columns,
    preaggregate_trades,
    merge_slice_aggs,
)
from tickloom.sources.journal import Journal
from tickloom.sources.scratch import ScratchDir
from tickloom.sources.tables import Table
from tickloom.streaming.candles import ClockSkewGuard
from tickloom.streaming.windows import SlidingWindows


def repair_candles(
    topic_records: DataFrame,
    table: Table,
    guard: ClockSkewGuard,
    journal: Journal,
    *,
    schema: str = schemas.TRADE_AVRO_SCHEMA,
    window: str = WINDOW,
    slide: str = SLIDE,
    since: datetime | None = None,
) -> DataFrame:
    """Recompute and upsert the candles missed by late trades, optionally only for trades that arrived ``since`` a time.

    ``guard``, ``window`` and ``slide`` must match the candle job, which may be running. ``topic_records`` must
    still contain all trades in the affected windows. Future-dated trades and open windows are excluded.
    Returns each candle's key and ``action``, like ``merge_candles``.
    """
    window_spec = SlidingWindows(window, slide)
    with ScratchDir(table.spark, "repair") as scratch:
        with guard.side_table.create().snapshot(since) as snapshot:
            stale_windows = scratch.materialize(
                find_stale_windows(snapshot.between(since), window_spec)
            )
        min_start_us = stale_windows.agg(F.min("start_us")).first()[0]
        # A trade that arrived before this would be future-dated in every stale window, so the scan can skip it.
        min_arrival_us = (
            None
            if min_start_us is None
            else max(min_start_us - micros(guard.max_lead), -(2**63))
        )
        trades = records.extract_valid_trades(
            topic_records.filter(F.col("appended_at") >= instant(min_arrival_us)),
            schema,
        )
        return merge_candles(
            _rebuild_candles(
                stale_windows, trades.filter(~guard.is_future()), window_spec
            ),
            table,
            journal,
        )


def find_stale_windows(
    flagged_trades: DataFrame, window_spec: SlidingWindows
) -> DataFrame:
    """Return the ``ticker`` and ``start_us`` of the windows missed by each late trade, which are always its earliest."""
    length = micros(window_spec.length)
    slide = micros(window_spec.slide)
    late_trades = flagged_trades.filter(
        (F.col("reason") == "late")
        & _is_overflow_safe(F.col("timestamp_us"), length + slide)
    )
    first_index = (floor_div(F.col("timestamp_us") - length, slide) + 1).alias("first")
    ranges = late_trades.groupBy("ticker", first_index).agg(
        F.max("missed_windows").alias("missed")
    )
    indices = ranges.select(
        "ticker",
        F.explode(F.sequence("first", F.col("first") + F.col("missed") - 1)).alias("n"),
    )
    return indices.select("ticker", (F.col("n") * slide).alias("start_us")).distinct()


def _rebuild_candles(
    windows: DataFrame, trades: DataFrame, window_spec: SlidingWindows
) -> DataFrame:
    """Rebuild candles for ``windows``, pre-aggregating trades into time slices to avoid join skew from hot tickers."""
    start = F.col("start_us")
    end = F.col("start_us") + micros(window_spec.length)
    step = window_spec.slice_micros
    window_slices = windows.withColumn(
        "slice", F.explode(F.sequence(floor_div(start, step), floor_div(end, step) - 1))
    )
    trade_us = F.col("last_trade.us")
    slices = preaggregate_trades(trades, step).withColumn(
        "slice", F.when(_is_overflow_safe(trade_us, step), floor_div(trade_us, step))
    )
    merged = (
        slices.join(window_slices, ["ticker", "slice"])
        .groupBy("start_us", "ticker")
        .agg(*merge_slice_aggs())
    )
    bounds = F.timestamp_micros(start).alias("window_start"), F.timestamp_micros(
        end
    ).alias("window_end")
    return merged.select(*bounds, "ticker", *candle_columns())


def _is_overflow_safe(epoch_us: Column, margin_us: int) -> Column:
    """Return whether ``margin_us`` can be added to or subtracted from ``epoch_us`` without overflowing a long."""
    return epoch_us.between(margin_us - 2**63, 2**63 - 1 - margin_us)

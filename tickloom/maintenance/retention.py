"""Retention for trade tables: downsample expired days to one-minute candles and delete their raw rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.bars import (
    merge_ohlcv_aggs,
    merge_partial_bar_aggs,
    build_time_bars,
)
from tickloom.operators.candles import PRICE_COLUMNS, roll_up_minute_bars
from tickloom.operators.quality import filter_usable_trades
from tickloom.sources.journal import Journal
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import Table, collect_distinct_days, joint_upkeep

_EXPIRY_OPERATION = "expiry"
_PRICE_HASH_BITS = 24


def expire(ticks: Table, history: Table, journal: Journal, cutoff: date) -> DataFrame:
    """Expire the days before ``cutoff`` into ``history`` and return the ``removed`` row count per day and ticker.

    Appends to those days block until the run finishes, and a later run merges their trades into the candles.
    Rows with a null timestamp never expire. Before any trade is deleted, the candles and their source file names
    are written to ``journal``. A run that finds a pending entry merges in any other files and completes the expiry.
    """
    with joint_upkeep(ticks.create(), history.create(), journal, _EXPIRY_OPERATION):
        pending_entries = journal.open_entries(_EXPIRY_OPERATION)
        pending_days = (
            history.days_of(pending_entries[0].rows()) if pending_entries else set()
        )
        days = pending_days | collect_distinct_days(
            ticks.read().filter(F.col("day") < cutoff)
        )
        with ticks.holding(days), history.holding(days):
            expired = (
                ticks.read()
                .filter(F.col("day").isin(days))
                .withColumn("file", F.input_file_name())
            )
            removed_counts = materialize(
                expired.groupBy("day", "ticker").agg(F.count("*").alias("removed"))
            )
            if not days and not pending_entries:
                return removed_counts
            unprocessed, existing_bars = expired, history.read().filter(
                F.col("day").isin(days - pending_days)
            ).drop("day")
            if pending_entries:
                unprocessed = expired.join(
                    pending_entries[0].rows("files"), "file", "left_anti"
                )
                existing_bars = existing_bars.unionByName(pending_entries[0].rows())
            new_bars = _build_minute_bars(unprocessed).select(*history.columns)
            merged = (
                new_bars.unionByName(existing_bars)
                .groupBy(*history.key)
                .agg(*merge_partial_bar_aggs())
            )
            entry = journal.write(
                _EXPIRY_OPERATION, merged, files=expired.select("file").distinct()
            ).seal()
            for superseded in pending_entries:
                superseded.close()
            history.replace_partitions(entry.rows())
            for day in days:
                ticks.clear_day(day)
            entry.close()
            return removed_counts


def roll_up_history(
    history: Table, ticks: Table, resolutions: Sequence[str] = ("1h", "1d")
) -> DataFrame:
    """Roll up all historical and live data into coarser candles, with their ``origin`` and count of traded ``minutes``.

    Days present in ``history`` are read only from there, without scanning their trades. This avoids double-counting
    a day that an interrupted expiry left in both tables. Trades appended to such days appear after the next expiry.
    """
    history_bars = history.read()
    live_bars = _build_minute_bars(
        ticks.read().filter(~F.col("day").isin(collect_distinct_days(history_bars)))
    )
    minute_bars = [
        bars.select(
            "ticker",
            "bar_start",
            *PRICE_COLUMNS,
            "volume",
            F.lit(origin).alias("origin"),
        )
        for origin, bars in (("history", history_bars), ("live", live_bars))
    ]
    return roll_up_minute_bars(
        minute_bars[0].union(minute_bars[1]),
        resolutions,
        F.min("origin").alias("origin"),
    )


def report(ticks: Table, history: Table, removed_counts: DataFrame) -> DataFrame:
    """Return removed and remaining row counts per day and ticker, with the candle count and OHLCV from ``history``."""
    remaining_counts = (
        ticks.read().groupBy("day", "ticker").agg(F.count("*").alias("remaining"))
    )
    history_stats = (
        history.read()
        .groupBy("day", "ticker")
        .agg(F.count("*").alias("candles"), *merge_ohlcv_aggs())
    )
    combined = removed_counts.unionByName(
        remaining_counts, allowMissingColumns=True
    ).unionByName(history_stats, allowMissingColumns=True)
    count_aggs = [
        F.coalesce(F.max(name), F.lit(0)).alias(name)
        for name in ("removed", "remaining", "candles")
    ]
    ohlcv_aggs = [
        F.max(name).alias(name) for name in ("open", "high", "low", "close", "volume")
    ]
    return combined.groupBy("day", "ticker").agg(*count_aggs, *ohlcv_aggs)


def _build_minute_bars(trades: DataFrame) -> DataFrame:
    """Build one-minute bars, breaking timestamp ties by ``seq`` or, if absent, by processing second and price hash."""
    if "seq" not in trades.columns:
        high_bits = F.shiftleft(F.unix_seconds("processed_at"), _PRICE_HASH_BITS)
        trades = trades.withColumn(
            "seq", high_bits + F.pmod(F.hash("price"), F.lit(1 << _PRICE_HASH_BITS))
        )
    return build_time_bars(filter_usable_trades(trades), "1 minute")

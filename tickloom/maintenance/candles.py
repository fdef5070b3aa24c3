"""Batch writes to the candle table: backfilling whole days and upserting individual windows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import micros, utc_day
from tickloom.operators.candles import SLIDE, WINDOW, build_sliding_candles
from tickloom.operators.quality import filter_usable_trades
from tickloom.sources.journal import Journal
from tickloom.sources.scratch import ScratchDir, materialize
from tickloom.sources.tables import Table, joint_upkeep

_EPOCH = date(1970, 1, 1)
_MERGE = "merge"


def backfill_candles(
    trades: DataFrame,
    table: Table,
    *,
    window: str = WINDOW,
    slide: str = SLIDE,
    days: tuple[date, date] | None = None,
    tie_break: Sequence[str] = ("seq",),
) -> None:
    """Rebuild candles from stored trades, including late ones, and overwrite each day that gets a candle.

    Windows can span midnight, so a day's first trades also produce candles on the previous day. For a
    partial backfill, pass all trades and an inclusive date range as ``days``: only the required
    trades are read, and adjacent days are left unchanged. Appends to those days, or to any day
    if ``days`` is omitted, block until the backfill finishes.
    """
    trades = filter_usable_trades(trades)
    if days:
        start, last_day_start = ((day - _EPOCH).days * micros("1 day") for day in days)
        end = last_day_start + micros("1 day") + micros(window)
        trades = trades.filter(
            F.col("timestamp").between(
                *(F.timestamp_micros(F.lit(bound)) for bound in (start, end))
            )
        )
    candles = build_sliding_candles(trades, window, slide, tie_break)
    if days:
        candles = candles.filter(utc_day("window_start").between(*days))
    backfill_days = days and [
        days[0] + timedelta(days=n) for n in range((days[1] - days[0]).days + 1)
    ]
    with table.create().upkeep(), table.holding(backfill_days):
        table.replace_days(candles)


def backfill_from_table(
    trades: Table,
    table: Table,
    *,
    window: str = WINDOW,
    slide: str = SLIDE,
    days: tuple[date, date] | None = None,
) -> None:
    """Run ``backfill_candles`` on a trade table, listing only the required day partitions.

    Stored trades have no sequence number, so timestamp ties are broken by processing time and
    then by a hash of the price, which makes the candles deterministic. Compaction and expiry of the trade
    table are locked out during the backfill, since a day that is being overwritten would read as empty.
    """
    stored_trades = trades.create().read().withColumn("price_hash", F.hash("price"))
    if days:
        lookahead = timedelta(days=1, microseconds=micros(window))
        stored_trades = stored_trades.filter(
            F.col("day").between(days[0], days[1] + lookahead)
        )
    with joint_upkeep(trades, table.create()):
        backfill_candles(
            stored_trades,
            table,
            window=window,
            slide=slide,
            days=days,
            tie_break=("processed_at", "price_hash"),
        )


def merge_candles(candles: DataFrame, table: Table, journal: Journal) -> DataFrame:
    """Upsert candles: each replaces all existing rows for its ticker and window, or is inserted.

    Only the affected partitions are rewritten. Their new content is first written to ``journal``,
    so other rows in those partitions survive a mid-write failure. Appends to the affected days block
    during the merge. Returns each candle's key and its ``action``, either ``updated`` or ``inserted``.
    """
    key_columns = list(table.key)
    with table.create().upkeep(journal, _MERGE), ScratchDir(table.spark) as scratch:
        for pending in journal.open_entries(_MERGE):
            with table.holding(table.days_of(pending.rows())):
                _upsert_candles(
                    pending.rows(),
                    _read_affected_partitions(pending.rows(), table),
                    table,
                    journal,
                )
                pending.close()

        candles = scratch.materialize(candles.select(*table.columns))
        with table.holding(table.days_of(candles)):
            existing = scratch.materialize(_read_affected_partitions(candles, table))
            _upsert_candles(candles, existing, table, journal)
        matched = (
            existing.select(*key_columns)
            .distinct()
            .withColumn("action", F.lit("updated"))
        )
        return materialize(
            candles.select(*key_columns)
            .join(matched, key_columns, "left")
            .fillna({"action": "inserted"})
        )


def _read_affected_partitions(candles: DataFrame, table: Table) -> DataFrame:
    """Read the partitions that ``candles`` belong to, including those created through another catalog."""
    table.create()
    partitions = (
        table.with_partitions(candles).select(*table.partition_columns).distinct()
    )
    return (
        table.near(candles)
        .join(partitions, table.partition_columns, "left_semi")
        .select(*table.columns)
    )


def _upsert_candles(
    candles: DataFrame, existing: DataFrame, table: Table, journal: Journal
) -> None:
    join_condition = [
        F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in table.key
    ]
    unchanged = existing.alias("old").join(
        candles.alias("new"), join_condition, "left_anti"
    )
    entry = journal.write(_MERGE, candles.unionByName(unchanged)).seal()
    table.replace_partitions(entry.rows())
    entry.close()

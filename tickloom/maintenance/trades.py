"""Batch writes to the trade tables: bulk loads, row-level validation and dead-letter replays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.columns import ascii_upper
from tickloom.operators import quality
from tickloom.sources.scratch import ScratchDir
from tickloom.sources.tables import Table


def load_trades(trades: DataFrame, table: Table) -> None:
    """Append the trades that pass the sanity filter to a trade table, with a ``processed_at`` timestamp.

    Rows already in the table are skipped, and nothing is overwritten. The load is therefore idempotent
    and can be resumed after a failure, even on days that the ingest job has also written.
    """
    timestamped = quality.filter_sane_trades(trades).withColumn(
        "processed_at", F.current_timestamp()
    )
    table.create().append_missing(timestamped, compare=schemas.TRADE_FIELDS)


def quarantine_invalid_ticks(
    ticks: DataFrame, rules: Sequence[quality.Rule], accepted: Table, quarantine: Table
) -> None:
    """Validate each tick that passes the sanity filter and write it to ``accepted`` or, with ``reasons``, to ``quarantine``."""
    validated = quality.filter_sane_trades(ticks).withColumn(
        "reasons", quality.violated_rule_names(rules)
    )
    accepted.create().append_missing(validated.filter("reasons = ''"))
    quarantine.create().append_missing(validated.filter("reasons != ''"))


def normalize_ticker(ticker: Column | str = "ticker") -> Column:
    """Uppercase a ticker and remove the spaces and separators that some producers add."""
    return ascii_upper(F.translate(ticker, " /-", ""))


def replay_dead_letters(
    dead_letters: DataFrame,
    rules: Sequence[quality.Rule],
    trades: Table,
    rejected: Table,
) -> DataFrame:
    """Normalize tickers, revalidate each dead letter and insert the deduplicated recovered trades.

    Returns each distinct normalized trade with its number of ``copies`` and its ``outcome``:
    ``rejected``, already ``present`` or ``inserted``. Rejected records are written to ``rejected`` with
    their original ticker. The replay is idempotent for both tables.
    """
    fields = list(schemas.TRADE_FIELDS)
    scratch = ScratchDir(dead_letters.sparkSession)
    is_rejected = ~F.coalesce(
        quality.passes_sanity_filter(), F.lit(False)
    ) | quality.violates_any_rule(rules)
    normalized = dead_letters.withColumns(
        {"written_as": F.col("ticker"), "ticker": normalize_ticker()}
    )
    normalized = normalized.withColumn("is_rejected", is_rejected)

    candidates = scratch.materialize(
        normalized.groupBy(*fields, "is_rejected").agg(F.count("*").alias("copies"))
    )
    valid_trades = candidates.filter("NOT is_rejected")
    outcome = (
        F.when(F.col("is_rejected"), "rejected")
        .when(F.col("is_present"), "present")
        .otherwise("inserted")
    )
    with trades.create().holding(trades.days_of(valid_trades)):
        # Deduplicate before the join. Spark pushes the join down if it can broadcast the dead letters.
        existing = (
            trades.near(valid_trades)
            .select(*fields)
            .distinct()
            .join(valid_trades, fields, "left_semi")
        )
        outcomes = scratch.materialize(
            candidates.join(
                existing.withColumn("is_present", F.lit(True)), fields, "left"
            ).select(*fields, "copies", outcome.alias("outcome"))
        )
        trades.append(
            outcomes.filter("outcome = 'inserted'").withColumn(
                "processed_at", F.current_timestamp()
            )
        )
    rejected.create().append_missing(
        normalized.filter("is_rejected").withColumn("ticker", F.col("written_as"))
    )
    return outcomes

"""Data quality checks: the sanity filter and audit rules, enforced per batch or per row."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.clock import interval_start, utc_day
from tickloom.functions.columns import is_finite_positive, sum_where
from tickloom.operators.records import is_ok

BATCH_SLOT = "10 seconds"
CANDIDATE_SLOTS = (1, 5, 10, 30, 60, 600)


class Rule(Protocol):
    """Interface for a data quality rule: a name and a violation predicate."""

    name: str

    def violated(self) -> Column:
        """Return a non-null boolean column that is true for rows that violate the rule."""


@dataclass(frozen=True)
class RangeRule:
    """Require a column to be within inclusive bounds. NaN is a violation; nulls are ignored."""

    name: str
    column: str
    low: float
    high: float

    def violated(self) -> Column:
        value = F.col(self.column)
        return value.isNotNull() & (
            F.isnan(value) | ~value.between(self.low, self.high)
        )


@dataclass(frozen=True)
class MembershipRule:
    """Require a column to match an allowed value exactly. Nulls are ignored.

    ``allowed`` is a list of values, or a single-column DataFrame that Spark joins against.
    """

    name: str
    column: str
    allowed: Sequence[str] | DataFrame

    def violated(self) -> Column:
        value = F.col(self.column)
        allowed = (
            self.allowed if isinstance(self.allowed, DataFrame) else list(self.allowed)
        )
        return value.isNotNull() & ~F.coalesce(value.isin(allowed), F.lit(False))


# Default audit rules: a plausible price range, and only the two symbols the feed subscribes to.
PRICE_RANGE = RangeRule("price_range", "price", 0.00001, 1_000_000)
TICKER_ALLOWED = MembershipRule("ticker_allowed", "ticker", ("BTCUSDT", "ETHUSDT"))
DEFAULT_RULES = (PRICE_RANGE, TICKER_ALLOWED)


def build_instrument_rules(instruments: DataFrame) -> tuple[Rule, ...]:
    """Return the default rules with the active instruments as the ticker allow-list."""
    active_tickers = instruments.filter("is_active").select("ticker")
    return PRICE_RANGE, MembershipRule(TICKER_ALLOWED.name, "ticker", active_tickers)


def passes_sanity_filter() -> Column:
    """Return a predicate requiring a non-null ticker, a positive price and a positive size.

    A NaN price passes, since Spark orders NaN above every number; the range rule catches it later.
    The NaN check is explicit because Parquet statistics exclude NaN.
    """
    return (
        F.isnotnull("ticker")
        & ((F.col("price") > 0) | F.isnan("price"))
        & (F.col("size") > 0)
    )


def filter_sane_trades(trades: DataFrame) -> DataFrame:
    return trades.filter(passes_sanity_filter())


def filter_usable_trades(trades: DataFrame) -> DataFrame:
    """Keep trades that pass the sanity filter and also have an event time and a finite price."""
    return trades.filter(
        F.isnotnull("ticker")
        & F.isnotnull("timestamp")
        & is_finite_positive(F.col("price"))
        & (F.col("size") > 0)
    )


def violates_any_rule(rules: Sequence[Rule]) -> Column:
    return reduce(or_, (rule.violated() for rule in rules), F.lit(False))


def violated_rule_names(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the rules a row violates, or an empty string if none."""
    return F.concat_ws(",", *(F.when(rule.violated(), rule.name) for rule in rules))


def with_batch_start(records: DataFrame, slot: str = BATCH_SLOT) -> DataFrame:
    """Assign each record to an audit batch by truncating its topic append time to the ``slot`` interval."""
    return records.withColumn("batch_start", interval_start("appended_at", slot))


def audit_batches(
    trades: DataFrame,
    rules: Sequence[Rule],
    batch_keys: Sequence[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Evaluate all rules in one aggregation and return one pass/fail verdict per ``batch_keys`` group.

    Only trades that pass the sanity filter are ``checked``; the rest count in ``rows`` and never fail a batch.
    ``violations`` holds the count per rule, and ``offenders`` counts trades that violate any rule.
    A batch with no rules or no trades passes. ``extra_aggs`` adds aggregates to the same pass.
    """
    is_sane = passes_sanity_filter()
    violations = F.array(
        *(
            F.struct(F.lit(rule.name), F.count_if(is_sane & rule.violated()))
            for rule in rules
        )
    ).cast("array<struct<rule: string, violations: bigint>>")
    return (
        trades.groupBy(*batch_keys)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_sane).alias("checked"),
            F.count_if(is_sane & violates_any_rule(rules)).alias("offenders"),
            violations.alias("violations"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .withColumn("passed", F.col("offenders") == 0)
    )


def route_by_verdict(
    trades: DataFrame, verdicts: DataFrame, batch_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Apply the sanity filter and split trades into (passed, failed) by batch. Batches are routed whole."""
    sane_trades = filter_sane_trades(trades)
    failed_batches = verdicts.filter("NOT passed").select(*batch_keys)
    return sane_trades.join(
        failed_batches, list(batch_keys), "left_anti"
    ), sane_trades.join(failed_batches, list(batch_keys), "left_semi")


def build_audit_report(
    trades: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, slot: str = BATCH_SLOT
) -> DataFrame:
    """Return one row per rule and non-empty batch of decoded trades."""
    return (
        audit_batches(with_batch_start(trades, slot), rules, ["batch_start"])
        .filter("checked > 0")
        .select("batch_start", "checked", "passed", F.inline("violations"))
        .select(
            "batch_start",
            "rule",
            "checked",
            "violations",
            (F.col("violations") == 0).alias("rule_passed"),
            F.col("passed").alias("batch_passed"),
        )
    )


def build_reconciliation_report(
    decoded: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, slot: str = BATCH_SLOT
) -> DataFrame:
    """Count records per hour by ingest outcome, including valid trades dead-lettered with a failed batch."""
    batches = audit_batches(
        with_batch_start(decoded, slot),
        rules,
        ["batch_start"],
        undecodable=F.count_if(~is_ok()),
    )
    passed = F.col("passed")
    checked = F.col("checked")
    return batches.groupBy(
        interval_start("batch_start", "1 hour").alias("hour_start")
    ).agg(
        F.sum("rows").alias("records"),
        F.sum("undecodable").alias("undecodable"),
        F.sum(F.col("rows") - F.col("undecodable") - checked).alias("dropped"),
        sum_where(passed, checked).alias("accepted"),
        sum_where(~passed, checked).alias("dead_lettered"),
        sum_where(~passed, checked - F.col("offenders")).alias("sound_diverted"),
        F.count_if(~passed).alias("failed_batches"),
    )


def estimate_slot_loss(
    trades: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    slots_seconds: Sequence[int] = CANDIDATE_SLOTS,
) -> DataFrame:
    """For each candidate batch interval, count the batches that would fail and the valid trades in them."""
    base_batches = audit_batches(
        with_batch_start(trades, f"{math.gcd(*slots_seconds)} seconds"),
        rules,
        ["batch_start"],
    )
    start_seconds = F.unix_seconds("batch_start")
    slot = F.col("slot_seconds")
    checked = F.col("checked")
    offenders = F.col("offenders")
    return (
        base_batches.filter(checked > 0)
        .withColumn("slot_seconds", F.explode(F.lit(list(slots_seconds))))
        .groupBy(slot, start_seconds - F.pmod(start_seconds, slot))
        .agg(F.sum(checked).alias("checked"), F.sum(offenders).alias("offenders"))
        .groupBy(slot)
        .agg(
            F.count("*").alias("batches"),
            F.count_if(offenders > 0).alias("failed_batches"),
            F.sum(checked).alias("trades"),
            sum_where(offenders > 0, checked).alias("dead_lettered"),
            sum_where(offenders > 0, checked - offenders).alias("sound_diverted"),
        )
    )


def build_sanity_filter_report(ticks: DataFrame) -> DataFrame:
    """Count trades per arrival day, exchange and sanity filter outcome (kept, or the drop reason)."""
    outcome = (
        F.when(F.isnull("ticker"), "null_ticker")
        .when(F.isnull("price"), "null_price")
        .when(F.col("price") <= 0, "price_not_positive")
        .when(F.isnull("size"), "null_size")
        .when(F.col("size") <= 0, "size_not_positive")
        .otherwise("kept")
    )
    return (
        ticks.groupBy(
            utc_day("received_at").alias("day"), "exchange", outcome.alias("outcome")
        )
        .agg(F.count("*").alias("trades"))
        .withColumn(
            "share",
            F.col("trades")
            / F.sum("trades").over(Window.partitionBy("day", "exchange")),
        )
    )


def triage_dead_letters(
    dead_letters: DataFrame,
    price_rule: Rule = PRICE_RANGE,
    ticker_rule: Rule = TICKER_ALLOWED,
) -> DataFrame:
    """Summarize each dead-lettered batch: violations per rule, top offending ticker and duplicate rows."""
    copies = F.col("copies")
    per_ticker = (
        dead_letters.groupBy("processed_at", *schemas.TRADE_FIELDS)
        .agg(F.count("*").alias("copies"))
        .groupBy("processed_at", "ticker")
        .agg(
            F.sum("copies").alias("trades"),
            F.count("*").alias("distinct_trades"),
            sum_where(price_rule.violated(), copies).alias("price_violations"),
            sum_where(ticker_rule.violated(), copies).alias("ticker_violations"),
            sum_where(violates_any_rule([price_rule, ticker_rule]), copies).alias(
                "offenders"
            ),
        )
    )
    offenders = F.col("offenders")
    return per_ticker.groupBy("processed_at").agg(
        F.sum("trades").alias("trades"),
        F.sum("price_violations").alias("price_violations"),
        F.sum("ticker_violations").alias("ticker_violations"),
        F.sum(F.col("trades") - offenders).alias("sound"),
        F.min(F.when(offenders > 0, F.struct(-offenders, "ticker")))["ticker"].alias(
            "top_offender"
        ),
        F.sum(F.col("trades") - F.col("distinct_trades")).alias("extra_copies"),
    )


def deduplicate(ticks: DataFrame) -> DataFrame:
    """Keep the earliest-received row of each distinct trade, with its occurrence count in ``copies``."""
    # Grouping normalizes -0.0 to 0.0, so keep the original price in the struct.
    first_arrival = F.min(F.struct("received_at", "seq", "price")).alias("first")
    return (
        ticks.groupBy(*schemas.TRADE_FIELDS)
        .agg(first_arrival, F.count("*").alias("copies"))
        .select(
            "first.seq",
            "timestamp",
            "ticker",
            "first.price",
            "size",
            "exchange",
            "first.received_at",
            "copies",
        )
    )

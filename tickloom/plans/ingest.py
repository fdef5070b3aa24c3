"""Named queries on trade ingest: the streaming job, data quality audits and table maintenance."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.clock import (
    interval_index,
    interval_start,
    micros,
    add_micros,
    utc_day,
)
from tickloom.maintenance import retention, trades
from tickloom.operators import quality, records
from tickloom.plans import sql_parts as sql
from tickloom.plans.inputs import replay_records_split_by_time
from tickloom.sources import datasets
from tickloom.sources.replay import StreamReplay
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import Table
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import drills
from tickloom.streaming.ingest import IngestTables, start_ingest
from tickloom.streaming.runner import IMMEDIATE_TRIGGER, AVAILABLE_NOW

CRASH_AT = datetime(2025, 3, 6, tzinfo=UTC)
HOURLY_FROM = datetime(2025, 3, 9, tzinfo=UTC)
RETAINED_FROM = date(2025, 3, 7)
# Offset daily micro-batches from midnight so that their boundaries fall in the middle of an audit slot.
DELIVERY_LAG_MICROS = micros("5 seconds")
# Sample time-range reads, as (start, end, ticker).
READ_REQUESTS = {
    "overnight": (
        datetime(2025, 3, 3, 18, 30, tzinfo=UTC),
        datetime(2025, 3, 4, 6, tzinfo=UTC),
        None,
    ),
    "fortnight": (
        datetime(2025, 2, 20, tzinfo=UTC),
        datetime(2025, 3, 6, tzinfo=UTC),
        "BTCUSDT",
    ),
    "since": (datetime(2025, 3, 5, 12, tzinfo=UTC), None, "BTC/USDT"),
    "until": (None, datetime(2025, 2, 15, 12, tzinfo=UTC), None),
}


def gated_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and return the trade and dead-letter tables, labelled by ``destination``."""
    return _run_ingest(spark, data_dir, quality.DEFAULT_RULES).drop("day")


# Excludes processed_at, which is non-deterministic.
GATED_INGEST_SQL = f"""
WITH {sql.DECODED_CTE}, {sql.routed("decoded", "appended_us")}
SELECT destination, make_timestamp(us) AS "timestamp", ticker, price, size, exchange FROM routed
"""


def ingest_micro_batch_audit(
    spark: SparkSession, data_dir: str, hourly_from: datetime = HOURLY_FROM
) -> DataFrame:
    """Run the ingest job with one pass/fail audit per micro-batch and return the trade and dead-letter tables.

    The topic is replayed in daily batches and then, after a restart from the checkpoint, in hourly batches.
    """
    hour, day = (
        interval_index("appended_at", duration) for duration in ("1 hour", "1 day")
    )
    hour = F.when(F.col("appended_at") >= F.lit(hourly_from), hour).otherwise(24 * day)
    warehouse = Warehouse.scratch(spark)
    replay = StreamReplay(datasets.read(spark, data_dir, "trade_records"), hour)
    tables = IngestTables.of(warehouse)
    first_hour = hourly_from.timestamp() // 3600
    for _, batch_ids in groupby(
        replay.waiting or [0], lambda batch_id: batch_id >= first_hour
    ):
        query = start_ingest(
            replay.stream(),
            tables,
            warehouse.checkpoint("ingest"),
            batch_slot=None,
            trigger=IMMEDIATE_TRIGGER,
        )
        replay.feed(query, batch_ids)
    return _union_ingest_tables(tables).drop("day")


# Excludes processed_at, which is non-deterministic.
INGEST_MICRO_BATCH_AUDIT_SQL = f"""
WITH {sql.DECODED_CTE}, delivered AS (
    SELECT *, if(appended_us < {sql.to_epoch_micros(HOURLY_FROM)}, {sql.floor_to("appended_us", sql.DAY)},
        {sql.floor_to("appended_us", sql.HOUR)}) AS delivery_us
    FROM decoded
), {sql.routed("delivered", "delivery_us")}
SELECT destination, make_timestamp(us) AS "timestamp", ticker, price, size, exchange FROM routed
"""


def ingest_without_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job without rules, accepting all trades that pass the sanity filter, and summarize the tables."""
    return _summarize_by_day_and_ticker(
        _run_ingest(spark, data_dir, rules=()), F.max("price").alias("max_price")
    )


INGEST_WITHOUT_RULES_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT 'market_trades' AS destination, {sql.day_of("us")} AS day, ticker, count(*) AS trades,
    CAST(sum(size) AS BIGINT) AS total_size, max(price) AS max_price
FROM decoded WHERE {sql.PASSES_SANITY_FILTER} GROUP BY ALL
"""


def gated_ingest_restart(
    spark: SparkSession, data_dir: str, crash_at: datetime = CRASH_AT
) -> DataFrame:
    """Simulate an ingest job crash between a write and its checkpoint commit, and summarize the tables.

    The job crashes while writing the records appended before ``crash_at`` and restarts with the rest available.
    A second restart is a no-op.
    """
    warehouse = Warehouse.scratch(spark)
    replay = replay_records_split_by_time(spark, data_dir, crash_at)
    tables = IngestTables.of(warehouse)
    checkpoint = warehouse.checkpoint("ingest")
    crashing_tables = replace(
        tables,
        trades=drills.with_crash_after_write(tables.trades),
        dead_letters=drills.with_crash_after_write(tables.dead_letters),
    )
    replay.release(0)
    drills.await_crash(
        start_ingest(
            replay.stream(), crashing_tables, checkpoint, trigger=AVAILABLE_NOW
        )
    )
    replay.release(1)
    for _ in range(2):
        start_ingest(
            replay.stream(), tables, checkpoint, trigger=AVAILABLE_NOW
        ).awaitTermination()
    return _summarize_by_day_and_ticker(_union_ingest_tables(tables))


GATED_INGEST_RESTART_SQL = f"""
WITH {sql.DECODED_CTE}, {sql.routed("decoded", "appended_us")}
SELECT destination, {sql.day_of("us")} AS day, ticker, count(*) AS trades, CAST(sum(size) AS BIGINT) AS total_size
FROM routed GROUP BY ALL
"""


def ingest_delivery_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingest job's ledger for daily micro-batches whose boundaries each split an audit slot.

    The job is stopped halfway. The second run crashes after writing a ledger row, and the third processes the rest.
    """
    day = interval_index(add_micros("appended_at", -DELIVERY_LAG_MICROS), "1 day")
    warehouse = Warehouse.scratch(spark)
    replay = StreamReplay(datasets.read(spark, data_dir, "trade_records"), day)
    tables = IngestTables.of(warehouse)
    checkpoint = warehouse.checkpoint("ingest")
    days = replay.waiting or [0]

    def start_query(ledger: Table, trigger: str | None) -> StreamingQuery:
        return start_ingest(
            replay.stream(),
            tables,
            checkpoint,
            whole_slots=True,
            ledger=ledger,
            trigger=trigger,
        )

    ledger = warehouse.ingest_ledger
    midpoint = len(days) // 2
    replay.feed(start_query(ledger, IMMEDIATE_TRIGGER), days[:midpoint])
    replay.release(days[midpoint])
    drills.await_crash(
        start_query(drills.with_crash_after_write(ledger), AVAILABLE_NOW)
    )
    replay.feed(start_query(ledger, IMMEDIATE_TRIGGER), days[midpoint:])
    batch_start = add_micros(
        interval_start(add_micros("first_appended_at", -DELIVERY_LAG_MICROS), "1 day"),
        DELIVERY_LAG_MICROS,
    )
    count_cols = (
        "records",
        "undecodable",
        "dropped",
        "accepted",
        "dead_lettered",
        "held",
    )
    return ledger.rows().select(batch_start.alias("delivery_start"), *count_cols)


_DELIVERY_START_EXPR = f"{sql.floor_to(f'(appended_us - {DELIVERY_LAG_MICROS})', sql.DAY)} + {DELIVERY_LAG_MICROS}"
INGEST_DELIVERY_LEDGER_SQL = f"""
WITH {sql.DECODED_CTE}, {sql.routed("decoded", "appended_us")}, deliveries AS (
    SELECT {_DELIVERY_START_EXPR} AS delivery_us, max(appended_us) AS newest_us, count(*) AS records,
        count(*) FILTER (NOT decodes) AS undecodable, count(*) FILTER (decodes AND NOT {sql.PASSES_SANITY_FILTER}) AS dropped
    FROM records GROUP BY ALL
), fates AS (
    SELECT destination = 'market_trades' AS passed, {_DELIVERY_START_EXPR} AS came_us,
        (SELECT min(delivery_us) FROM deliveries WHERE newest_us >= batch_us + {10 * sql.SECOND}) AS judged_us
    FROM routed
)
SELECT make_timestamp(delivery_us) AS delivery_start, records, undecodable, dropped,
    count(*) FILTER (judged_us = delivery_us AND passed) AS accepted,
    count(*) FILTER (judged_us = delivery_us AND NOT passed) AS dead_lettered,
    count(came_us) FILTER (coalesce(judged_us > delivery_us, true)) AS held
FROM deliveries LEFT JOIN fates ON came_us <= delivery_us
GROUP BY ALL
"""


def batch_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violation counts per rule and ingest batch, and whether each batch passed."""
    return quality.build_audit_report(
        records.extract_valid_trades(datasets.read(spark, data_dir, "trade_records"))
    )


BATCH_AUDIT_REPORT_SQL = f"""
WITH {sql.DECODED_CTE}, {sql.routed("decoded", "appended_us")}, judged AS (
    SELECT batch_us, destination, 'price_range' AS rule, {sql.IS_INVALID_PRICE} AS broken FROM routed
    UNION ALL
    SELECT batch_us, destination, 'ticker_allowed', {sql.IS_INVALID_TICKER} FROM routed
)
SELECT make_timestamp(batch_us) AS batch_start, rule, count(*) AS checked, count(*) FILTER (broken) AS violations,
    NOT bool_or(broken) AS rule_passed, destination = 'market_trades' AS batch_passed
FROM judged GROUP BY ALL
"""


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the trade topic's hourly record counts against their ingest outcomes."""
    return quality.build_reconciliation_report(
        records.decode_trades(datasets.read(spark, data_dir, "trade_records"))
    )


INGEST_RECONCILIATION_SQL = f"""
WITH {sql.DECODED_CTE}, {sql.routed("decoded", "appended_us")}, fates AS (
    SELECT records.*, batch_us, destination = 'market_trades' AS passed
    FROM records LEFT JOIN routed USING (partition_id, log_offset)
)
SELECT make_timestamp({sql.floor_to("appended_us", sql.HOUR)}) AS hour_start, count(*) AS records,
    count(*) FILTER (NOT decodes) AS undecodable, count(*) FILTER (decodes AND passed IS NULL) AS dropped,
    count(*) FILTER (passed) AS accepted, count(*) FILTER (NOT passed) AS dead_lettered,
    count(*) FILTER (NOT passed AND NOT {sql.IS_INVALID_PRICE} AND NOT {sql.IS_INVALID_TICKER}) AS sound_diverted,
    count(DISTINCT batch_us) FILTER (NOT passed) AS failed_batches
FROM fates GROUP BY ALL
"""


def audit_slot_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid trades that would be dead-lettered for each candidate audit slot duration."""
    return quality.estimate_slot_loss(
        records.extract_valid_trades(datasets.read(spark, data_dir, "trade_records"))
    )


AUDIT_SLOT_LOSS_SQL = f"""
WITH {sql.DECODED_CTE}, batches AS (
    SELECT slot_seconds, count(*) AS size, count(*) FILTER ({sql.IS_INVALID_PRICE} OR {sql.IS_INVALID_TICKER}) AS offenders
    FROM (SELECT *, unnest([1, 5, 10, 30, 60, 600]) AS slot_seconds FROM decoded WHERE {sql.PASSES_SANITY_FILTER})
    GROUP BY slot_seconds, {sql.floor_to("appended_us", f"(slot_seconds * {sql.SECOND})")}
)
SELECT slot_seconds, count(*) AS batches, count(*) FILTER (offenders > 0) AS failed_batches,
    CAST(sum(size) AS BIGINT) AS trades, CAST(sum(if(offenders > 0, size, 0)) AS BIGINT) AS dead_lettered,
    CAST(sum(if(offenders > 0, size - offenders, 0)) AS BIGINT) AS sound_diverted
FROM batches GROUP BY ALL
"""


def sanity_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows that the sanity filter silently drops, by day, exchange and reason."""
    return quality.build_sanity_filter_report(
        datasets.read(spark, data_dir, "trade_ticks")
    )


SANITY_FILTER_REPORT_SQL = f"""
WITH {sql.TICKS_CTE}, counted AS (
    SELECT {sql.day_of("received_us")} AS day, exchange,
        CASE WHEN ticker IS NULL THEN 'null_ticker' WHEN price IS NULL THEN 'null_price'
            WHEN price <= 0 THEN 'price_not_positive' WHEN size IS NULL THEN 'null_size'
            WHEN size <= 0 THEN 'size_not_positive' ELSE 'kept' END AS outcome,
        count(*) AS trades
    FROM ticks GROUP BY ALL
)
SELECT *, trades / sum(trades) OVER (PARTITION BY day, exchange) AS share FROM counted
"""


def row_level_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each tick against the active instruments and return the accepted and quarantined rows."""
    warehouse = Warehouse.scratch(spark)
    rules = quality.build_instrument_rules(
        datasets.read(spark, data_dir, "instruments")
    )
    accepted = warehouse.accepted_ticks
    quarantine = warehouse.quarantined_ticks
    trades.quarantine_invalid_ticks(
        datasets.read(spark, data_dir, "trade_ticks"), rules, accepted, quarantine
    )
    return (
        accepted.read()
        .withColumn("destination", F.lit("accepted"))
        .unionByName(
            quarantine.read().withColumn("destination", F.lit("quarantine")),
            allowMissingColumns=True,
        )
        .select("seq", "destination", "reasons", "ticker", "price")
    )


ROW_LEVEL_QUARANTINE_SQL = f"""
SELECT seq, if(reasons IS NULL, 'accepted', 'quarantine') AS destination, reasons, ticker, price
FROM (
    SELECT *, nullif(concat_ws(',', CASE WHEN {sql.IS_INVALID_PRICE} THEN 'price_range' END,
        CASE WHEN ticker NOT IN (SELECT ticker FROM instruments WHERE is_active) THEN 'ticker_allowed' END
    ), '') AS reasons
    FROM trade_ticks WHERE {sql.PASSES_SANITY_FILTER}
)
"""


def trade_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ticks into the trade table and summarize it per day."""
    table = Warehouse.scratch(spark).trades
    trades.load_trades(datasets.read(spark, data_dir, "trade_ticks"), table)
    return (
        table.read()
        .groupBy("day")
        .agg(
            F.count("*").alias("trades"),
            F.count_distinct("ticker").alias("tickers"),
            F.sum("size").alias("total_size"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
    )


TRADE_TABLE_LOAD_SQL = f"""
WITH {sql.TICKS_CTE}
SELECT {sql.day_of("us")} AS day, count(*) AS trades, count(DISTINCT ticker) AS tickers,
    CAST(sum(size) AS BIGINT) AS total_size, make_timestamp(min(us)) AS first_at, make_timestamp(max(us)) AS last_at
FROM ticks WHERE {sql.PASSES_SANITY_FILTER} GROUP BY ALL
"""


def trade_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate ticks caused by retries and replays."""
    return quality.deduplicate(datasets.read(spark, data_dir, "trade_ticks"))


TRADE_DEDUP_SQL = f"""
WITH {sql.TICKS_CTE}
SELECT seq, make_timestamp(us) AS "timestamp", ticker, price, size, exchange,
    make_timestamp(received_us) AS received_at,
    count(*) OVER same AS copies
FROM ticks WINDOW same AS (PARTITION BY us, ticker, price, size, exchange)
QUALIFY row_number() OVER (same ORDER BY received_us, seq) = 1
"""


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the failure reasons for each dead-lettered batch, since the table does not store them."""
    return quality.triage_dead_letters(datasets.read(spark, data_dir, "dead_letters"))


DEAD_LETTER_TRIAGE_SQL = f"""
WITH blamed AS (
    SELECT processed_at, ticker FROM dead_letters WHERE {sql.IS_INVALID_PRICE} OR {sql.IS_INVALID_TICKER}
    GROUP BY processed_at, ticker
    QUALIFY row_number() OVER (PARTITION BY processed_at ORDER BY count(*) DESC, ticker) = 1
)
SELECT make_timestamp(epoch_us(letters.processed_at)) AS processed_at, count(*) AS trades,
    count(*) FILTER ({sql.IS_INVALID_PRICE}) AS price_violations, count(*) FILTER ({sql.IS_INVALID_TICKER}) AS ticker_violations,
    count(*) FILTER (NOT {sql.IS_INVALID_PRICE} AND NOT {sql.IS_INVALID_TICKER}) AS sound, top_offender,
    count(*) - count(DISTINCT ("timestamp", ticker, price, size, exchange)) AS extra_copies
FROM dead_letters letters
LEFT JOIN (SELECT processed_at, ticker AS top_offender FROM blamed) blame ON letters.processed_at = blame.processed_at
GROUP BY ALL
"""


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay dead letters into a trade table preloaded with the ticks and return each trade's outcome."""
    warehouse = Warehouse.scratch(spark)
    ticks = datasets.read(spark, data_dir, "trade_ticks")
    warehouse.trades.create().append(
        ticks.select(*schemas.TRADE_FIELDS, F.col("received_at").alias("processed_at"))
    )
    rules = quality.build_instrument_rules(
        datasets.read(spark, data_dir, "instruments")
    )
    dead_letters = datasets.read(spark, data_dir, "dead_letters")
    return trades.replay_dead_letters(
        dead_letters, rules, warehouse.trades, warehouse.rejected_trades
    )


DEAD_LETTER_REPLAY_SQL = f"""
WITH {sql.TICKS_CTE}, repaired AS (
    SELECT epoch_us("timestamp") AS us,
        translate(regexp_replace(ticker, '[ /-]', '', 'g'), {sql.ASCII_UPPERCASE_ARGS}) AS ticker,
        price, size, exchange, count(*) AS copies
    FROM dead_letters GROUP BY 1, 2, 3, 4, 5
)
SELECT make_timestamp(us) AS "timestamp", ticker, price, size, exchange, copies,
    CASE WHEN size <= 0 OR {sql.IS_INVALID_PRICE} OR ticker NOT IN (SELECT ticker FROM instruments WHERE is_active)
        THEN 'rejected'
        WHEN EXISTS (
            SELECT 1 FROM ticks t
            WHERE t.us = r.us AND t.ticker = r.ticker AND t.price = r.price AND t.size = r.size
                AND t.exchange = r.exchange
        ) THEN 'present' ELSE 'inserted' END AS outcome
FROM repaired r
"""


def trade_table_retention(
    spark: SparkSession, data_dir: str, cutoff: date = RETAINED_FROM
) -> DataFrame:
    """Downsample and expire ticks before ``cutoff``; summarize the ticks and one-minute candles per day and ticker."""
    warehouse = Warehouse.scratch(spark)
    ticks = warehouse.ticks.create()
    history = warehouse.trade_history
    ticks.append(datasets.read(spark, data_dir, "trade_ticks"))
    return retention.report(
        ticks,
        history,
        retention.expire(ticks, history, warehouse.journal("retention"), cutoff),
    )


TRADE_TABLE_RETENTION_SQL = f"""
WITH {sql.USABLE_CTE}, counted AS (
    SELECT {sql.day_of("us")} AS day, ticker, count(*) FILTER ({sql.day_of("us")} < '{RETAINED_FROM}') AS removed,
        count(*) AS total
    FROM ticks GROUP BY ALL
), kept AS (
    SELECT {sql.day_of("us")} AS day, ticker, count(DISTINCT {sql.floor_to("us", sql.MINUTE)}) AS candles, {sql.ohlcv()}
    FROM usable WHERE day < '{RETAINED_FROM}' GROUP BY ALL
)
SELECT day, ticker, removed, total - removed AS remaining, coalesce(candles, 0) AS candles,
    "open", high, low, "close", volume
FROM counted LEFT JOIN kept USING (day, ticker)
"""


def trade_table_late_expiry(
    spark: SparkSession, data_dir: str, cutoff: date = RETAINED_FROM
) -> DataFrame:
    """Merge late-arriving ticks into the one-minute candles of already expired days and return those candles.

    The second expiry run crashes between writing the candles and deleting the ticks, and is retried.
    """
    warehouse, (early_ticks, later_ticks) = Warehouse.scratch(spark), _split_ticks_at(
        spark, data_dir, cutoff
    )
    ticks = warehouse.ticks.create()
    history = warehouse.trade_history
    journal = warehouse.journal("retention")
    ticks.append(early_ticks)
    retention.expire(ticks, history, journal, cutoff)
    ticks.append(later_ticks)
    with suppress(drills.RehearsedCrash):
        retention.expire(ticks, drills.with_crash_after_write(history), journal, cutoff)
    retention.expire(ticks, history, journal, cutoff)
    return history.rows().drop("first_trade", "last_trade")


TRADE_TABLE_LATE_EXPIRY_SQL = f"""
WITH {sql.USABLE_CTE}
SELECT ticker, make_timestamp({sql.floor_to("us", sql.MINUTE)}) AS bar_start, {sql.ohlcv()}, count(*) AS trades
FROM usable WHERE {sql.day_of("us")} < '{RETAINED_FROM}' GROUP BY ALL
"""


def trade_table_snapshot_read(
    spark: SparkSession, data_dir: str, cutoff: date = RETAINED_FROM
) -> DataFrame:
    """Summarize the ticks per day and ticker in snapshots taken ``before`` and ``after`` an append and an expiry.

    The first snapshot is read only after the append completes and the expiry is submitted, and is isolated from both.
    """
    warehouse, (early_ticks, later_ticks) = Warehouse.scratch(spark), _split_ticks_at(
        spark, data_dir, cutoff
    )
    ticks = warehouse.ticks.create()
    history = warehouse.trade_history
    journal = warehouse.journal("retention")

    def summarize_snapshot(reader: str, table: Table) -> DataFrame:
        aggs = (
            F.count("*").alias("trades"),
            F.sum("size").alias("total_size"),
            F.max("seq").alias("last_seq"),
        )
        return materialize(
            table.read()
            .groupBy(F.lit(reader).alias("reader"), "day", "ticker")
            .agg(*aggs)
        )

    ticks.append(early_ticks)
    # Copy before the snapshot so the expiry inherits this thread's scratch directory owner but not its leases.
    context = copy_context()
    with ThreadPoolExecutor(1) as executor, ticks.snapshot() as before_snapshot:
        ticks.append(later_ticks)
        expiry_future = executor.submit(
            context.run, retention.expire, ticks, history, journal, cutoff
        )
        before_summary = summarize_snapshot("before", before_snapshot)
    expiry_future.result()
    with ticks.snapshot() as after_snapshot:
        return before_summary.union(summarize_snapshot("after", after_snapshot))


TRADE_TABLE_SNAPSHOT_READ_SQL = f"""
WITH dated AS (SELECT *, {sql.day_of('epoch_us("timestamp")')} AS day FROM trade_ticks)
SELECT reader, day, ticker, count(*) AS trades, CAST(sum(size) AS BIGINT) AS total_size, max(seq) AS last_seq
FROM (
    SELECT 'before' AS reader, * FROM dated WHERE {sql.day_of("epoch_us(received_at)")} < '{RETAINED_FROM}'
    UNION ALL SELECT 'after', * FROM dated WHERE day IS NULL OR day >= '{RETAINED_FROM}'
)
GROUP BY ALL
"""


def candle_history_rollup(
    spark: SparkSession, data_dir: str, cutoff: date = RETAINED_FROM
) -> DataFrame:
    """Build hourly and daily candles over the full history from expired days' candles and the retained ticks."""
    warehouse = Warehouse.scratch(spark)
    ticks = warehouse.ticks.create()
    history = warehouse.trade_history
    ticks.append(datasets.read(spark, data_dir, "trade_ticks"))
    retention.expire(ticks, history, warehouse.journal("retention"), cutoff)
    return retention.roll_up_history(history, ticks, ("1h", "1d"))


CANDLE_HISTORY_ROLLUP_SQL = f"""
WITH {sql.USABLE_CTE}
SELECT resolution, ticker, make_timestamp({sql.floor_to("us", "width")}) AS bar_start,
    if({sql.day_of("us")} < '{RETAINED_FROM}', 'history', 'live') AS origin, {sql.ohlcv()},
    count(DISTINCT {sql.floor_to("us", sql.MINUTE)}) AS minutes
FROM (SELECT *, unnest(['1h', '1d']) AS resolution, unnest([{sql.HOUR}, {sql.DAY}]) AS width FROM usable)
GROUP BY ALL
"""


def time_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored trades and candles over four event-time ranges and summarize each result."""
    warehouse = Warehouse.scratch(spark)
    result_dfs = []
    stored_trades = warehouse.table(
        warehouse.raw, warehouse.trades.short_name, schemas.TICK_SCHEMA, "timestamp"
    )
    table_specs = (stored_trades, "trade_ticks", "size"), (
        warehouse.candles,
        "stored_candles",
        "volume",
    )
    for table, dataset, size_col in table_specs:
        table.create().append(datasets.read(spark, data_dir, dataset))
        for name, request in READ_REQUESTS.items():
            range_df = table.between(*request).select(
                F.lit(name), F.lit(table.short_name), table.day_of, "ticker", size_col
            )
            result_dfs.append(
                range_df.toDF("request", "table_name", "time", "ticker", "size")
            )
    return (
        reduce(lambda acc, df: acc.union(df), result_dfs)
        .groupBy("request", "table_name", utc_day("time").alias("day"), "ticker")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("size").alias("total_size"),
            F.min("time").alias("first_at"),
            F.max("time").alias("last_at"),
        )
    )


def _build_request_sql(
    name: str, start: datetime | None, end: datetime | None, ticker: str | None
) -> str:
    bounds = (
        start and f"us >= {sql.to_epoch_micros(start)}",
        end and f"us < {sql.to_epoch_micros(end)}",
    )
    conditions = filter(None, [*bounds, ticker and f"ticker = '{ticker}'"])
    return f"SELECT '{name}' AS request, * FROM stored WHERE {' AND '.join(conditions)}"


TIME_RANGE_READ_SQL = f"""
WITH {sql.TICKS_CTE}, stored AS (
    SELECT 'market_trades' AS table_name, us, ticker, size FROM ticks
    UNION ALL SELECT 'market_candles', epoch_us(window_start), ticker, volume FROM stored_candles
)
SELECT request, table_name, {sql.day_of("us")} AS day, ticker, count(*) AS row_count,
    CAST(sum(size) AS BIGINT) AS total_size, make_timestamp(min(us)) AS first_at, make_timestamp(max(us)) AS last_at
FROM ({" UNION ALL ".join(_build_request_sql(name, *request) for name, request in READ_REQUESTS.items())})
GROUP BY ALL
"""


def _split_ticks_at(
    spark: SparkSession, data_dir: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split the ticks into those received before ``cutoff`` and the rest."""
    ticks = datasets.read(spark, data_dir, "trade_ticks")
    is_early = (utc_day("received_at") < cutoff).eqNullSafe(True)
    return ticks.filter(is_early), ticks.filter(~is_early)


def _run_ingest(
    spark: SparkSession, data_dir: str, rules: Sequence[quality.Rule]
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    tables = IngestTables.of(warehouse)
    topic_records = datasets.read_stream(spark, data_dir, "trade_records")
    checkpoint = warehouse.checkpoint("ingest")
    start_ingest(
        topic_records, tables, checkpoint, rules=rules, trigger=AVAILABLE_NOW
    ).awaitTermination()
    return _union_ingest_tables(tables)


def _union_ingest_tables(tables: IngestTables) -> DataFrame:
    accepted, dead_letters = (
        table.read().select(F.lit(table.short_name).alias("destination"), "*")
        for table in (tables.trades, tables.dead_letters)
    )
    return accepted.unionByName(dead_letters)


def _summarize_by_day_and_ticker(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    base_aggs = F.count("*").alias("trades"), F.sum("size").alias("total_size")
    return df.groupBy("destination", "day", "ticker").agg(*base_aggs, *extra_aggs)

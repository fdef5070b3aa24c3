"""Trade-level streaming jobs: deduplication, latest prices, price alerts and sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.clock import micros
from tickloom.operators import records
from tickloom.operators.market import PRICE_BAND, is_outside_band
from tickloom.operators.quality import filter_usable_trades
from tickloom.operators.series import assign_range_blocks, with_preceding_aggregates
from tickloom.operators.slices import preaggregate_trades
from tickloom.session import scoped_settings
from tickloom.sources.scratch import ScratchDir
from tickloom.sources.tables import Table
from tickloom.streaming import runner, windows

_SESSION_WINDOW_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Older checkpoints store `trades` as a count. A sum has the same state layout,
    # but fails the state schema check because it is nullable.
    "spark.sql.streaming.stateStore.stateSchemaCheck": "false",
}
# A gap specified in days shrinks when daylight saving time starts, but always exceeds this duration.
_MAX_SLICE_DURATION = "1 hour"
_TOTAL_COLUMNS = ("trades", "volume")


def start_deduplication(
    topic_records: DataFrame,
    table: Table,
    checkpoint: str,
    *,
    schema: str = schemas.TRADE_AVRO_SCHEMA,
    delay: str = runner.DEFAULT_WATERMARK_DELAY,
    trigger: str | None = runner.DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Deduplicate trades, appending each one as soon as it first arrives.

    Trades more than ``delay`` behind the latest event time are evicted from state, and dropped if they arrive late.
    ``dropDuplicates`` would shuffle every duplicate of a trade to one task. An aggregation combines them
    before the shuffle, and emits only trades seen at a single processing timestamp. Since two
    micro-batches can share that timestamp, the write also skips rows already in the table.
    """
    trades = records.extract_valid_trades(topic_records, schema)
    new_trades = (
        windows.watermarked(
            trades.withColumn("seen_at", F.current_timestamp()),
            F.unix_micros("timestamp"),
            delay,
        )
        .groupBy("clock", *schemas.TRADE_FIELDS)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
    )
    table.create()
    return runner.start(
        new_trades,
        lambda batch: table.append_missing(batch.rows),
        checkpoint,
        trigger,
        "update",
        cache=True,
    )


def start_last_prices(
    ticks: DataFrame,
    table: Table,
    checkpoint: str,
    *,
    trigger: str | None = runner.DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Upsert the latest trade per ticker and exchange by event time, regardless of arrival order."""

    def aggregate_latest_trades(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("ticker", "exchange")
            .agg(
                F.max(F.struct("timestamp", "seq", "price", "size")).alias("last"),
                F.sum("trades").alias("trades"),
            )
            .select("ticker", "exchange", "last.*", "trades")
        )

    trades = filter_usable_trades(ticks).withColumn("trades", F.lit(1))
    return runner.merge_into(
        table,
        trades,
        aggregate_latest_trades,
        aggregate_latest_trades,
        checkpoint,
        trigger,
    )


def start_price_alerts(
    ticks: DataFrame,
    table: Table,
    checkpoint: str,
    *,
    band: tuple[float, float] = PRICE_BAND,
    trigger: str | None = runner.DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Append an alert for each trade whose ratio to its ticker's previous price is outside ``band``.

    Trades are processed in arrival order, ignoring any that are out of order by event time.
    Per-key state would cause skew by sending all of a hot ticker's rows in a micro-batch to one task.
    Instead, the previous trade is found with a running maximum over range blocks, and each ticker's
    latest trade is journaled between batches.
    """
    table.create()
    journal = runner.BatchJournal(table.spark, checkpoint)
    arrival_order_cols = ["received_at", "seq"]
    # The running maximum of this struct is the most recent trade that did not arrive out of order.
    trade_struct = F.struct("timestamp", *arrival_order_cols, "price")

    def write_alerts(batch: runner.MicroBatch) -> None:
        with ScratchDir(batch.rows.sparkSession) as scratch:
            trades = assign_range_blocks(
                batch.rows, ["ticker"], arrival_order_cols, scratch
            )
            previous_state = journal.find(batch.id - 1)
            if previous_state:
                trades = trades.unionByName(
                    previous_state.rows().withColumn("block", F.lit(-1))
                )
            alerts = (
                with_preceding_aggregates(
                    trades,
                    ["ticker"],
                    arrival_order_cols,
                    previous=(F.max, trade_struct),
                )
                .withColumn("previous_price", F.col("previous.price"))
                .withColumn("ratio", F.col("price") / F.col("previous_price"))
                .filter(
                    (F.col("timestamp") >= F.col("previous.timestamp"))
                    & is_outside_band(F.col("ratio"), band)
                )
            )
            batch.append(table, alerts)
            journal.write(
                batch.id,
                trades.groupBy("ticker")
                .agg(F.max(trade_struct).alias("last"))
                .select("ticker", "last.*"),
            )

    trades = filter_usable_trades(ticks).select(
        "ticker", "timestamp", *arrival_order_cols, "price"
    )
    return runner.start(trades, write_alerts, checkpoint, trigger)


def start_sessions(
    ticks: DataFrame,
    table: Table,
    checkpoint: str,
    *,
    gap: str = "5 minutes",
    delay: str = runner.DEFAULT_WATERMARK_DELAY,
    trigger: str | None = runner.DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Sessionize trades per ticker with an inactivity ``gap``, appending each session once it closes."""
    clock = runner.EventClock()
    sessions = (
        clock.watermarked(
            _aggregate_slice_bounds(filter_usable_trades(ticks), gap),
            "timestamp",
            delay,
        )
        .groupBy("ticker", F.session_window("timestamp", gap))
        .agg(
            clock.true_time(F.max("timestamp")).alias("last_at"),
            F.sum("trades").alias("trades"),
            F.sum("volume").alias("volume"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
        )
        .withColumn("first_at", clock.true_time("session_window.start"))
    )
    with scoped_settings(ticks.sparkSession, _SESSION_WINDOW_SETTINGS):
        return runner.append_to(table, sessions, checkpoint, trigger)


def _aggregate_slice_bounds(trades: DataFrame, gap: str) -> DataFrame:
    """Return rows for the first and last ``timestamp`` per ticker and time slice, with totals on the first row.

    Spark sorts all rows in a task to merge session windows. Trades within a slice are at most ``gap`` apart,
    so these rows produce the same sessions as the raw trades, with at most two rows per ticker and slice
    regardless of trade volume.
    """
    try:
        slice_micros = min(micros(gap), micros(_MAX_SLICE_DURATION))
    except ValueError:
        # Spark accepts more duration formats than `micros`. One-microsecond slices are safe for any gap.
        slice_micros = 1
    placeholder_position_cols = (
        F.lit(0).alias(name) for name in schemas.LOG_POSITION_FIELDS
    )
    trades = trades.select(
        "ticker",
        "timestamp",
        F.col("price").cast("double"),
        F.col("size").cast("long"),
        *placeholder_position_cols,
    )
    exploded_bounds = F.posexplode(
        F.array_distinct(F.array("first_trade.us", "last_trade.us"))
    ).alias("end", "us")
    slice_bounds = preaggregate_trades(trades, slice_micros).select(
        "*", exploded_bounds
    )
    total_cols = (
        F.when(F.col("end") == 0, F.col(name).cast("long")).otherwise(0).alias(name)
        for name in _TOTAL_COLUMNS
    )
    return slice_bounds.select(
        "ticker",
        F.timestamp_micros("us").alias("timestamp"),
        *total_cols,
        "high",
        "low",
    )

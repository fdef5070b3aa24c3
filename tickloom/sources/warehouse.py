"""Standard table definitions: a raw zone for ingested data and a cleaned zone for derived data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tickloom import schemas
from tickloom.sources import files
from tickloom.sources.journal import Journal
from tickloom.sources.scratch import ScratchDir
from tickloom.sources.tables import FILE_FORMATS, Table

_TRADE_SORT_KEY_TYPE = (
    "struct<timestamp: timestamp, partition_id: bigint, log_offset: bigint>"
)


@dataclass(frozen=True)
class Warehouse:
    """Names, schemas, partitioning and locations of the tables under ``root``. Jobs create the ones they use.

    ``raw`` and ``cleaned`` are namespaces, optionally qualified with a catalog name. For table formats
    such as Iceberg, the catalog manages table locations.
    """

    spark: SparkSession
    root: str
    raw: str = "raw_zone"
    cleaned: str = "cleaned_zone"
    format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return an empty warehouse with unique namespaces, located in the shared scratch directory."""
        scratch_dir = ScratchDir(spark, "warehouse")
        return cls(
            spark,
            scratch_dir.path(),
            f"raw_zone_{scratch_dir.id}",
            f"cleaned_zone_{scratch_dir.id}",
        )

    def path(self, *parts: object) -> str:
        # Qualify the root, or the catalog would resolve a relative location against its own directory.
        return files.join(files.qualify_path(self.spark, self.root), *parts)

    def checkpoint(self, job: str) -> str:
        return self.path("checkpoints", job)

    def journal(self, job: str) -> Journal:
        return Journal(self.spark, self.path("journals", job))

    def table(
        self,
        namespace: str,
        name: str,
        schema: str,
        day_of: str | None = None,
        **kwargs,
    ) -> Table:
        location = self.path(namespace, name) if self.format in FILE_FORMATS else None
        return Table(
            self.spark,
            f"{namespace}.{name}",
            schema,
            day_of,
            location=location,
            format=self.format,
            **kwargs,
        )

    @property
    def trades(self) -> Table:
        """Trades from batches that passed the audit."""
        return self.table(
            self.raw, "market_trades", schemas.STORED_TRADE_SCHEMA, "timestamp"
        )

    @property
    def dead_letters(self) -> Table:
        """All trades from batches that failed the audit, including valid ones."""
        return self.table(
            self.raw, "dead_letter_trades", schemas.STORED_TRADE_SCHEMA, "timestamp"
        )

    @property
    def rejected_trades(self) -> Table:
        """Dead-lettered trades that failed again when revalidated individually."""
        return self.table(
            self.raw, "rejected_dead_letters", schemas.STORED_TRADE_SCHEMA, "timestamp"
        )

    @property
    def diverted_batches(self) -> Table:
        """One row per failed batch, with violation counts by rule."""
        schema = (
            "processed_at timestamp, batch_start timestamp, checked bigint, "
            "violations array<struct<rule: string, violations: bigint>>"
        )
        return self.table(
            self.raw,
            "diverted_batches",
            schema,
            "processed_at",
            key=("processed_at", "batch_start"),
        )

    @property
    def ingest_ledger(self) -> Table:
        """Record counts by outcome for each micro-batch of the ingest job."""
        schema = (
            "job_id string, batch_id bigint, processed_at timestamp, first_appended_at timestamp, "
            "last_appended_at timestamp, records bigint, undecodable bigint, dropped bigint, accepted bigint, "
            "dead_lettered bigint, held bigint"
        )
        return self.table(
            self.raw,
            "ingest_ledger",
            schema,
            "processed_at",
            key=("job_id", "batch_id"),
        )

    @property
    def job_progress(self) -> Table:
        """Streaming job metrics per micro-batch: input rows, duration, state size and counters."""
        schema = (
            "job string, job_id string, batch_id bigint, started_at timestamp, duration_ms bigint, "
            "input_rows bigint, state_rows bigint, counts map<string, bigint>"
        )
        return self.table(
            self.raw, "job_progress", schema, "started_at", key=("job_id", "batch_id")
        )

    @property
    def mistimed_trades(self) -> Table:
        """Trades that arrived too late for some of their candle windows, or have a future timestamp."""
        schema = (
            f"{schemas.POSITION_SCHEMA}, reason string, missed_windows int, timestamp_us bigint, ticker string, "
            "price double, size bigint, exchange string, appended_at timestamp"
        )
        key = (*schemas.LOG_POSITION_FIELDS, "appended_at")
        return self.table(self.raw, "mistimed_trades", schema, "appended_at", key=key)

    @property
    def undecodable_trades(self) -> Table:
        """Records from the trade topic that could not be decoded."""
        return self._undecodable("undecodable_trades")

    @property
    def undecodable_news(self) -> Table:
        """Records from the news topic that could not be decoded."""
        return self._undecodable("undecodable_news")

    @property
    def rejected_messages(self) -> Table:
        """Feed messages that could not be parsed into trades."""
        schema = f"{schemas.FEED_MESSAGE_SCHEMA}, status string"
        return self.table(
            self.raw,
            "rejected_messages",
            schema,
            "received_at",
            key=("msg_id", "received_at"),
        )

    @property
    def landed_trades(self) -> Table:
        """All decoded trades, unfiltered, with their partition and offset."""
        return self.table(
            self.raw,
            "landed_trades",
            f"{schemas.POSITION_SCHEMA}, {schemas.TRADE_SCHEMA}",
            "timestamp",
        )

    @property
    def versioned_trades(self) -> Table:
        """All trades with a known schema, along with its ID. The table evolves as newer schemas add fields."""
        schema = f"{schemas.POSITION_SCHEMA}, schema_id bigint, {schemas.TRADE_SCHEMA}"
        return self.table(
            self.raw,
            "versioned_trades",
            schema,
            "timestamp",
            key=(*schemas.LOG_POSITION_FIELDS, "timestamp"),
        )

    @property
    def news(self) -> Table:
        """All decoded news items, with their partition and offset."""
        return self.table(
            self.raw,
            "news_items",
            f"{schemas.POSITION_SCHEMA}, {schemas.NEWS_SCHEMA}",
            "created_at",
        )

    @property
    def ticks(self) -> Table:
        """Raw, unfiltered ticks."""
        return self.table(
            self.raw, "trade_ticks", schemas.TICK_SCHEMA, "timestamp", key=("seq",)
        )

    @property
    def accepted_ticks(self) -> Table:
        """Ticks that passed row-level validation."""
        return self.table(
            self.raw, "accepted_ticks", schemas.TICK_SCHEMA, "timestamp", key=("seq",)
        )

    @property
    def quarantined_ticks(self) -> Table:
        """Ticks that failed row-level validation, with the rules they violated."""
        return self.table(
            self.raw,
            "quarantined_ticks",
            f"{schemas.TICK_SCHEMA}, reasons string",
            "timestamp",
            key=("seq",),
        )

    @property
    def candles(self) -> Table:
        """Finalized sliding-window candles."""
        key = ("window_start", "window_end", "ticker")
        return self.table(
            self.cleaned,
            "market_candles",
            schemas.CANDLE_SCHEMA,
            "window_start",
            by_ticker=True,
            key=key,
        )

    @property
    def live_candles(self) -> Table:
        """Current state of the sliding-window candles, with the sort keys of their first and last trades."""
        schema = f"{schemas.CANDLE_SCHEMA}, trades bigint, first_trade {_TRADE_SORT_KEY_TYPE}, last_trade {_TRADE_SORT_KEY_TYPE}"
        return self.table(
            self.cleaned, "live_candles", schema, "window_start", by_hour=True
        )

    @property
    def trade_history(self) -> Table:
        """One-minute candles for days whose trades are past the retention period."""
        sort_key_type = "struct<timestamp: timestamp, seq: bigint>"
        schema = (
            "ticker string, bar_start timestamp, open double, high double, low double, close double, "
            f"volume bigint, trades bigint, first_trade {sort_key_type}, last_trade {sort_key_type}"
        )
        return self.table(
            self.cleaned,
            "trade_history",
            schema,
            "bar_start",
            key=("ticker", "bar_start"),
        )

    @property
    def hourly_candles(self) -> Table:
        """Finalized one-hour candles, aligned to the hour."""
        schema = (
            "ticker string, bar_start timestamp, open double, high double, low double, close double, "
            "volume bigint, minutes bigint, peak_minute_volume bigint"
        )
        return self.table(
            self.cleaned,
            "hourly_candles",
            schema,
            "bar_start",
            key=("ticker", "bar_start"),
        )

    @property
    def news_candles(self) -> Table:
        """Hourly price, volume and sentiment."""
        schema = (
            "ticker string, hour_start timestamp, open double, close double, volume bigint, "
            "headlines bigint, mean_score double"
        )
        return self.table(
            self.cleaned,
            "news_candles",
            schema,
            "hour_start",
            key=("ticker", "hour_start"),
        )

    @property
    def distinct_trades(self) -> Table:
        """Trades deduplicated to remove producer retries."""
        return self.table(
            self.cleaned, "distinct_trades", schemas.TRADE_SCHEMA, "timestamp"
        )

    @property
    def last_prices(self) -> Table:
        """The latest trade per ticker and exchange."""
        schema = "ticker string, exchange string, seq bigint, timestamp timestamp, price double, size bigint, trades bigint"
        return self.table(self.cleaned, "last_prices", schema)

    @property
    def price_alerts(self) -> Table:
        """Trades whose price moved sharply from the previous trade's price."""
        schema = "seq bigint, ticker string, timestamp timestamp, price double, previous_price double, ratio double"
        return self.table(
            self.cleaned, "price_alerts", schema, "timestamp", key=("seq", "timestamp")
        )

    @property
    def trading_sessions(self) -> Table:
        """Closed sessions of continuous trading activity."""
        schema = (
            "ticker string, first_at timestamp, last_at timestamp, trades bigint, volume bigint, "
            "high double, low double"
        )
        return self.table(
            self.cleaned,
            "trading_sessions",
            schema,
            "first_at",
            key=("ticker", "first_at"),
        )

    @property
    def price_level_sketches(self) -> Table:
        """One sketch of the distinct prices per ticker and day."""
        schema = "ticker string, day_start timestamp, trades bigint, sketch binary"
        return self.table(self.cleaned, "price_level_sketches", schema, "day_start")

    def _undecodable(self, name: str) -> Table:
        key = (*schemas.LOG_POSITION_FIELDS, "appended_at")
        return self.table(
            self.raw,
            name,
            f"{schemas.RECORD_SCHEMA}, status string",
            "appended_at",
            key=key,
        )

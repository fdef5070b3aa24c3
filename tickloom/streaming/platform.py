"""Run the feed, ingest and candle jobs together on a shared topic."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators import feed, quality
from tickloom.sources.topics import Topic
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import runner
from tickloom.streaming.candles import start_candles
from tickloom.streaming.feed import start_feed
from tickloom.streaming.ingest import IngestTables, start_ingest

_POLL_SECONDS = 1


def run_platform(
    messages: DataFrame,
    topic: Topic,
    warehouse: Warehouse,
    *,
    rules: Sequence[quality.Rule] = quality.DEFAULT_RULES,
    exchange: str = feed.DEFAULT_EXCHANGE,
    trigger: str | None = runner.DEFAULT_TRIGGER,
) -> None:
    """Stream exchange messages through ``topic`` into the trade and candle tables.

    Each job has its own checkpoint, and consumers start from the earliest offset. Without a trigger, this
    returns once all available messages have been written to the tables; with one, when any job stops.
    """
    feed_checkpoint, ingest_checkpoint, candles_checkpoint = map(
        warehouse.checkpoint, ("feed", "ingest", "candles")
    )
    queries = [
        start_feed(
            messages,
            topic,
            warehouse.rejected_messages,
            feed_checkpoint,
            exchange=exchange,
            trigger=trigger,
        )
    ]
    try:
        if not trigger:
            queries[0].awaitTermination()
        ingest_stream, candles_stream = (
            topic.subscribe(checkpoint, "earliest")
            for checkpoint in (ingest_checkpoint, candles_checkpoint)
        )
        tables = IngestTables.of(warehouse)
        ledger = warehouse.ingest_ledger
        queries.append(
            start_ingest(
                ingest_stream,
                tables,
                ingest_checkpoint,
                rules=rules,
                ledger=ledger,
                trigger=trigger,
            )
        )
        queries.append(
            start_candles(
                candles_stream, warehouse.candles, candles_checkpoint, trigger=trigger
            )
        )
        _await_jobs(queries, any if trigger else all)
    finally:
        for query in queries:
            query.stop()


def _await_jobs(
    queries: list[StreamingQuery], stop_condition: Callable[[list[bool]], bool]
) -> None:
    """Poll until the queries' termination flags satisfy ``stop_condition``. A query failure is raised immediately."""
    terminated = [False]
    while not stop_condition(terminated):
        terminated = [query.awaitTermination(_POLL_SECONDS) for query in queries]

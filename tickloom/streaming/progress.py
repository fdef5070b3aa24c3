"""Record streaming job metrics from Spark's query progress events.

The jobs count rows with ``observe``, so recording needs no extra pass over the data. These metrics are for
monitoring only: a killed driver loses unflushed rows, and a retried task may be counted twice.
Use the ingest ledger for exact ingest counts.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from uuid import UUID

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import listener

from tickloom.sources.tables import Table

FLUSH_INTERVAL_SECONDS = 60
_FINAL_REPORT_TIMEOUT_SECONDS = 60


@contextmanager
def recording_progress(
    table: Table, every_seconds: float = FLUSH_INTERVAL_SECONDS
) -> Iterator[None]:
    """Append a row to ``table`` for each micro-batch of the jobs that the session starts within this context."""
    recorder = _ProgressRecorder(table.create(), every_seconds)
    table.spark.streams.addListener(recorder)
    try:
        yield
    finally:
        recorder.await_ended_jobs()
        table.spark.streams.removeListener(recorder)
        recorder.store()


def totals(table: Table) -> DataFrame:
    """Sum each ``job``'s counts across its micro-batches, returning a ``total`` per ``metric``."""
    metrics_df = table.rows().select(
        "job", F.explode("counts").alias("metric", "count")
    )
    return metrics_df.groupBy("job", "metric").agg(F.sum("count").alias("total"))


class _ProgressRecorder(listener.StreamingQueryListener):
    def __init__(self, table: Table, every_seconds: float):
        self._table = table
        self._every_seconds = every_seconds
        self._rows: list[tuple] = []
        self._jobs: dict[UUID, str | None] = {}
        self._stored_at = time.monotonic()
        self._changed = threading.Condition()
        self._storing = threading.Lock()

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        with self._changed:
            self._jobs[event.runId] = event.name

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        with self._changed:
            # A trigger with no input runs no batch, but may still emit a progress event.
            if progress.runId in self._jobs and "addBatch" in progress.durationMs:
                job_name = self._jobs[progress.runId] = next(
                    iter(progress.observedMetrics), self._jobs[progress.runId]
                )
                metric_rows = (
                    progress.observedMetrics.values() if progress.numInputRows else ()
                )
                counts = {
                    name: count or 0
                    for row in metric_rows
                    for name, count in row.asDict().items()
                }
                timing = (
                    datetime.fromisoformat(progress.timestamp),
                    progress.batchDuration,
                )
                row_counts = progress.numInputRows, sum(
                    operator.numRowsTotal for operator in progress.stateOperators
                )
                self._rows.append(
                    (
                        job_name,
                        str(progress.id),
                        progress.batchId,
                        *timing,
                        *row_counts,
                        counts,
                    )
                )
        self._store_if_due()

    def onQueryIdle(self, event: listener.QueryIdleEvent) -> None:
        self._store_if_due()

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        with self._changed:
            self._jobs.pop(event.runId, None)
            self._changed.notify_all()

    def await_ended_jobs(self) -> None:
        """Wait for the termination events of stopped queries.

        Events are delivered asynchronously but in order, so a query's last progress event arrives first.
        """
        active_run_ids = {
            UUID(query.runId) for query in self._table.spark.streams.active
        }
        with self._changed:
            self._changed.wait_for(
                lambda: active_run_ids.issuperset(self._jobs),
                _FINAL_REPORT_TIMEOUT_SECONDS,
            )

    def store(self) -> None:
        with self._storing:
            with self._changed:
                rows, self._rows, self._stored_at = self._rows, [], time.monotonic()
            if rows:
                progress_df = self._table.spark.createDataFrame(
                    rows, self._table.schema
                )
                self._table.append(progress_df.coalesce(1), rebalance=False)

    def _store_if_due(self) -> None:
        if time.monotonic() - self._stored_at >= self._every_seconds:
            self.store()

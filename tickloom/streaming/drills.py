"""Fault injection: crash a job between a write and its commit to verify that it recovers on restart."""

from __future__ import annotations

from dataclasses import fields

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.sources.tables import Table
from tickloom.sources.topics import Batch, FolderTopic


class RehearsedCrash(RuntimeError):
    """Raised to simulate a job crash."""


class _CrashingTable(Table):
    def _insert(self, df: DataFrame, rebalance: bool, overwrite: bool) -> None:
        super()._insert(df, rebalance, overwrite)
        raise RehearsedCrash(f"wrote to {self.name} and died before recording it")


class _CrashingTopic(FolderTopic):
    def publish(self, records: DataFrame, batch: Batch | None = None) -> None:
        super().publish(records, batch)
        raise RehearsedCrash(f"published to {self.path} and died before recording it")


def with_crash_after_publish(topic: FolderTopic) -> FolderTopic:
    """Return a copy of ``topic`` that raises ``RehearsedCrash`` after each successful publish."""
    return _CrashingTopic(
        **{field.name: getattr(topic, field.name) for field in fields(topic)}
    )


def with_crash_after_write(table: Table) -> Table:
    """Return a copy of ``table`` that raises ``RehearsedCrash`` after each successful write."""
    return _CrashingTable(
        **{field.name: getattr(table, field.name) for field in fields(table)}
    )


def await_crash(query: StreamingQuery) -> bool:
    """Wait for a query to terminate and return whether an injected crash caused it. Other failures are re-raised."""
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        if RehearsedCrash.__name__ not in str(exc):
            raise
        return True
    return False

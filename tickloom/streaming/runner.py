"""Run streaming jobs with exactly-once semantics for each micro-batch."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import instant, micros, add_micros
from tickloom.session import scoped_settings
from tickloom.sources import files
from tickloom.sources.journal import JournalEntry, Journal
from tickloom.sources.tables import Table
from tickloom.sources.topics import Batch, Topic

DEFAULT_TRIGGER = "10 seconds"
# Trigger that processes all currently available data, then stops.
AVAILABLE_NOW = None
# Trigger that starts each micro-batch as soon as input is available.
IMMEDIATE_TRIGGER = "0 seconds"
DEFAULT_WATERMARK_DELAY = "2 minutes"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_EXCLUDED_RULES_KEY = "spark.sql.adaptive.optimizer.excludedRules"
# This AQE rule prunes stages that output no rows, which would also discard their observed metrics.
_EMPTY_RELATION_RULE = (
    "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
)
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Keep state off-heap with spill to disk, and upload only the changelog on each trigger.
_ROCKSDB_SETTINGS = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Longer than the interval from year 1 to the Unix epoch.
_CLOCK_OFFSET_MICROS = micros("720000 days")
# About 146,000 years after the epoch, which leaves headroom for the clock offset and any window length.
_MAX_CLOCK_MICROS = 2**62
# Prevents a query from picking up the session settings of one being started on another thread.
_QUERY_START_LOCK = threading.Lock()


class EventClock:
    """Shifts event time forward by whole days, with microsecond precision. Times past the maximum are clamped to it.

    Spark's initial watermark is the epoch, so without the shift it would drop windows that end at or before it.
    """

    def watermarked(self, stream: DataFrame, time_col: str, delay: str) -> DataFrame:
        """Shift ``time_col`` forward and set a watermark on it with the given ``delay``."""
        max_time = instant(_MAX_CLOCK_MICROS)
        clamped_time = F.when(F.col(time_col) > max_time, max_time).otherwise(
            F.col(time_col)
        )
        return stream.withColumn(
            time_col, add_micros(clamped_time, _CLOCK_OFFSET_MICROS)
        ).withWatermark(time_col, delay)

    def true_time(self, shifted_time: Column | str) -> Column:
        return add_micros(shifted_time, -_CLOCK_OFFSET_MICROS)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent writes. If ``replayed``, an earlier run started it and may have written part."""

    rows: DataFrame
    id: int
    replayed: bool
    checkpoint: str

    @property
    def job_id(self) -> str:
        """The query ID, which is unique to this checkpoint and stable across restarts."""
        return json.loads(self._logged("metadata"))["id"]

    @property
    def watermark(self) -> int:
        """This batch's watermark from the offset log, in microseconds. It is unchanged on replay."""
        return (
            1000
            * json.loads(self._logged("offsets", self.id).splitlines()[1])[
                "batchWatermarkMs"
            ]
        )

    def append(self, table: Table, df: DataFrame) -> None:
        if self.replayed:
            table.append_missing(df)
        else:
            table.append(df)

    def publish(self, topic: Topic, records: DataFrame) -> None:
        producer_batch = Batch(self.job_id, self.id)
        if not (
            self.replayed
            and topic.last_batch(producer_batch.producer) == producer_batch
        ):
            topic.publish(records, producer_batch)

    def split(
        self,
        is_valid: Column,
        write_valid: Callable[[DataFrame], None],
        quarantine_table: Table,
    ) -> None:
        """Pass the rows matching ``is_valid`` to ``write_valid``, and append invalid rows to ``quarantine_table``.

        Invalid rows are counted with ``observe`` during the first write, so a fully valid batch needs only one pass.
        """
        observation = Observation()
        write_valid(
            (
                self.rows
                if self.replayed
                else self.rows.observe(observation, F.count_if(~is_valid).alias("bad"))
            ).filter(is_valid)
        )
        if self.replayed or observation.get["bad"]:
            self.append(quarantine_table, self.rows.filter(~is_valid))

    def _logged(self, *path_parts: object) -> str:
        return files.read_text(
            self.rows.sparkSession, files.join(self.checkpoint, *path_parts)
        )


def start(
    stream: DataFrame,
    handle: Callable[[MicroBatch], None],
    checkpoint: str,
    trigger: str | None,
    output_mode: str = "append",
    cache: bool = False,
    large_state: bool = False,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handle`` on each micro-batch. Set ``cache`` if it reads the rows more than once.

    With ``large_state``, state is stored in RocksDB unless the session already configures a state store provider.
    """
    # Spark logs a batch's offsets before running it, and replays the last batch if it was not committed.
    started_batch_ids = set(
        files.list_names(stream.sparkSession, files.join(checkpoint, "offsets"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        replayed = str(batch_id) in started_batch_ids
        if cache or replayed:
            batch_df.persist()
        try:
            handle(MicroBatch(batch_df, batch_id, replayed, checkpoint))
        finally:
            batch_df.unpersist()

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    writer = (
        writer.trigger(processingTime=trigger)
        if trigger
        else writer.trigger(availableNow=True)
    )
    spark = stream.sparkSession
    # A query keeps the settings that it was started with.
    with _QUERY_START_LOCK, scoped_settings(
        spark, {**_build_job_settings(spark, large_state), **(settings or {})}
    ):
        return writer.start()


def _build_job_settings(spark: SparkSession, large_state: bool) -> dict[str, str]:
    excluded_rules = filter(
        None, [spark.conf.get(_EXCLUDED_RULES_KEY, None), _EMPTY_RELATION_RULE]
    )
    state_settings = (
        _ROCKSDB_SETTINGS
        if large_state and not spark.conf.get(_STATE_PROVIDER_KEY, None)
        else {}
    )
    return {
        SHUFFLE_PARTITIONS_KEY: _get_shuffle_partitions(spark),
        _EXCLUDED_RULES_KEY: ",".join(excluded_rules),
        **state_settings,
    }


def _get_shuffle_partitions(spark: SparkSession) -> str:
    """Return the configured shuffle partition count. If unset, use the core count in local mode, else Spark's default.

    Every partition of a stateful query commits its own state store on each trigger, even if empty.
    """
    sc = spark.sparkContext
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None and sc.master.startswith(
        "local"
    ):
        return str(sc.defaultParallelism)
    return spark.conf.get(SHUFFLE_PARTITIONS_KEY)


def append_to(
    table: Table,
    stream: DataFrame,
    checkpoint: str,
    trigger: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Append a stream's output to a table, creating the table if it is missing.

    Spark's file sink would hide files that other jobs write to the same table, so rows are written with
    batch inserts instead.
    """
    table.create()
    return start(
        stream,
        lambda batch: batch.append(table, batch.rows),
        checkpoint,
        trigger,
        output_mode,
    )


def merge_into(
    table: Table,
    stream: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    trigger: str | None,
) -> StreamingQuery:
    """Incrementally upsert an aggregate into a table, which also serves as its only state.

    ``aggregate`` reduces a micro-batch to rows in the table's schema, and ``combine`` merges rows with
    the same key. Only affected partitions are overwritten. Their new contents are journaled first, so a
    replayed batch rewrites the same data instead of being counted twice.
    """
    table.create()
    journal = BatchJournal(table.spark, checkpoint)

    def merge_batch(batch: MicroBatch) -> None:
        entry = journal.find(batch.id) if batch.replayed else None
        if not entry:
            updates_df = aggregate(batch.rows).select(*table.columns).persist()
            try:
                existing_df = table.near(updates_df).select(*table.columns)
                entry = journal.write(
                    batch.id, combine(updates_df.unionByName(existing_df))
                )
            finally:
                updates_df.unpersist()
        table.replace_partitions(entry.rows())

    def merge_batch_with_lock(batch: MicroBatch) -> None:
        with table.upkeep(), table.holding():
            merge_batch(batch)

    return start(stream, merge_batch_with_lock, checkpoint, trigger)


class BatchJournal:
    """Persists rows per micro-batch in a job's checkpoint. Each run retains only its two latest entries."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._journal = Journal(spark, files.join(checkpoint, "journal"))
        self._written: list[JournalEntry] = []

    def find(self, batch_id: int) -> JournalEntry | None:
        return next(iter(self._journal.open_entries(batch_id)), None)

    def write(self, batch_id: int, df: DataFrame) -> JournalEntry:
        self._written.append(self._journal.write(batch_id, df).seal())
        if len(self._written) > 2:
            self._written.pop(0).close()
        return self._written[-1]

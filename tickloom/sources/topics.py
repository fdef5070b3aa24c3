"""Topics of unkeyed binary records, backed by Kafka or by a directory of Parquet files that emulates it.

Both expose records with the columns ``partition_id``, ``log_offset``, ``appended_at`` and ``value``.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.clock import to_epoch_micros, instant
from tickloom.session import scoped_settings
from tickloom.sources import checkpoints, files, leases
from tickloom.sources.datasets import stream_files
from tickloom.sources.offsets import HighWaterMark, with_gapless_offsets
from tickloom.sources.scratch import PARQUET_SETTINGS, ScratchDir

START_POSITIONS = ("latest", "earliest")
# One of START_POSITIONS, the earliest append time to read, or a starting offset per partition.
StartPosition = str | datetime | Mapping[int, int]

_MANIFEST_FILE = "_receipt.json"
_SUBSCRIPTION_FILE = "subscription.json"


class Batch(NamedTuple):
    """Identifies a published batch. ``number`` increases per ``producer``; ``note`` is its opaque resume state."""

    producer: str
    number: int
    note: str | None = None


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, to which ``options`` are passed unchanged."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, checkpoint: str, start: StartPosition = "latest") -> DataFrame:
        """Return a streaming DataFrame of records. ``start`` applies only when the checkpoint is new.

        Explicit starting offsets must cover every partition.
        """
        options = self._options(subscribe=self.name, **self._starting(start))
        return kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, records_df: DataFrame, batch: Batch | None = None) -> None:
        """Write the ``value`` column to Kafka. The broker assigns offsets, so a retry produces duplicates."""
        records_df.select("value").write.format("kafka").options(
            **self._options(topic=self.name)
        ).save()

    def last_batch(self, producer: str) -> None:
        """Return None, since the Kafka connector does not track producer batches."""

    def _starting(self, start: StartPosition) -> dict[str, str]:
        if isinstance(start, datetime):
            start_ms = -(-to_epoch_micros(start) // 1000)
            return {
                "startingTimestamp": str(start_ms),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        if isinstance(start, Mapping):
            return {"startingOffsets": json.dumps({self.name: dict(start)})}
        return {"startingOffsets": _validate_start_position(start)}

    def _options(self, **options: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **options, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files.

    Each publish is committed atomically as the next numbered batch directory. A manifest in that directory
    records each producer's last batch and each partition's next offset, so publishing reads one small file
    regardless of topic size. Files that external tools add to the topic directory are also read as records.

    If ``partitions`` is set, the topic assigns offsets itself, like a broker. Otherwise records keep their
    producer's offsets, which avoids a shuffle but requires a distinct ``partition_id`` for each producer.
    """

    spark: SparkSession
    path: str
    partition_id: int = 0
    max_files_per_batch: int | None = None
    partitions: int | None = None

    def __post_init__(self) -> None:
        if self.partitions is not None and self.partitions < 1:
            raise ValueError(
                f"a topic needs at least one partition, got {self.partitions}"
            )

    def read(self, with_sources: bool = False) -> DataFrame:
        """Read all published records. ``with_sources`` adds the original partition and offset of reassigned ones."""
        schema = (
            f"{schemas.RECORD_SCHEMA}, {schemas.SOURCE_POSITION_SCHEMA}"
            if with_sources
            else schemas.RECORD_SCHEMA
        )
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(self._existing_path())
        )

    def subscribe(self, checkpoint: str, start: StartPosition = "latest") -> DataFrame:
        """Return a streaming DataFrame of records. ``start`` applies only when the checkpoint is new.

        For ``"latest"``, the end of the topic is saved in the checkpoint as the batch count and the high-water
        mark of files outside batches. Both are pushed down as scan filters. Earlier batches are never opened,
        and a record outside a batch is included only if its offset is above the high-water mark.

        A timestamp or explicit offsets are saved and pushed down in the same way. A naive datetime is treated
        as UTC, and a partition with no starting offset is read from the beginning.
        """
        records_df = stream_files(
            self.spark,
            self._existing_path(),
            schemas.RECORD_SCHEMA,
            self.max_files_per_batch,
        )
        start = _validate_start_position(start)
        state_path = files.join(checkpoint, _SUBSCRIPTION_FILE)
        is_new = not any(
            files.exists(self.spark, path)
            for path in (state_path, files.join(checkpoint, "offsets"))
        )
        if is_new and (position := self._position(start)):
            files.write_text(self.spark, state_path, json.dumps(position))
        return records_df.filter(self._subscribed(checkpoint))

    def lag(self, checkpoint: str) -> DataFrame:
        """Return the consumer lag per partition for the job using ``checkpoint``, whether running or stopped.

        Reports ``end_offset`` (last offset plus one), ``resume_offset`` (first uncommitted offset), the
        ``unread`` record count and ``oldest_unread_at``. Records in an uncommitted micro-batch count as unread;
        records before the job's start position do not. The ``value`` column is never read.
        """

        def when_subscribed(name: str) -> Column:
            return F.when(is_subscribed, F.col(name))

        def when_unread(name: str) -> Column:
            return F.when(F.isnull("finished"), F.col(name))

        is_subscribed = self._subscribed(checkpoint)
        file_key = checkpoints.file_key("_metadata.file_path")
        file_stats_df = (
            self.read()
            .groupBy("partition_id", file_key.alias("file"))
            .agg(
                F.max("log_offset").alias("last"),
                F.min(when_subscribed("log_offset")).alias("first"),
                F.min(when_subscribed("appended_at")).alias("oldest"),
                F.count_if(is_subscribed).alias("records"),
            )
        )
        committed_df = checkpoints.read_committed_files(
            self.spark, checkpoint
        ).withColumn("finished", F.lit(True))
        end_offset = F.max("last") + 1
        return (
            file_stats_df.join(committed_df, "file", "left")
            .groupBy("partition_id")
            .agg(
                end_offset.alias("end_offset"),
                F.coalesce(F.min(when_unread("first")), end_offset).alias(
                    "resume_offset"
                ),
                F.coalesce(F.sum(when_unread("records")), F.lit(0)).alias("unread"),
                F.min(when_unread("oldest")).alias("oldest_unread_at"),
            )
        )

    def resume_offsets(self, checkpoint: str) -> dict[int, int]:
        """Return the offsets from which another job can take over from ``checkpoint`` without skipping records."""
        return dict(
            self.lag(checkpoint)
            .select("partition_id", "resume_offset")
            .dropna()
            .collect()
        )

    def exact_resume_offsets(self, checkpoint: str) -> dict[int, int]:
        """Return ``resume_offsets``, verifying that resuming from them will not reprocess any record.

        Raises ``ValueError`` if files arrived out of order, leaving committed records at higher offsets than
        unread ones.
        """
        offsets = self.resume_offsets(checkpoint)
        is_above_mark = HighWaterMark(
            {partition: offset - 1 for partition, offset in offsets.items()}
        ).is_passed()
        file_key = checkpoints.file_key("_metadata.file_path").alias("file")
        is_subscribed = self._subscribed(checkpoint)
        remaining_df = (
            self.read()
            .filter(is_above_mark)
            .select(file_key, is_subscribed.alias("subscribed"))
            .distinct()
        )
        committed_df = checkpoints.read_committed_files(
            self.spark, checkpoint
        ).withColumn("finished", F.lit(True))
        if (
            not remaining_df.join(committed_df, "file", "left")
            .filter("finished OR subscribed IS NOT TRUE")
            .isEmpty()
        ):
            raise ValueError(
                f"no offsets divide what {checkpoint} has read from the rest; let its job catch up"
            )
        return offsets

    def publish(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append records with the columns ``log_offset``, ``appended_at``, ``value`` and optionally ``partition_id``.

        A ``batch`` whose number does not exceed its producer's last committed one is skipped. If ``partitions``
        is set, each record is routed by its ``partition_id`` (or its offset, if that column is absent) modulo
        ``partitions``. New records then get contiguous offsets from the end of each partition, ordered by
        append time, source partition and source offset.
        """
        has_partition = "partition_id" in df.columns
        partition = F.col("partition_id") if has_partition else F.lit(self.partition_id)
        position_cols = partition.cast("bigint").alias("partition_id"), F.col(
            "log_offset"
        ).cast("bigint")
        df = df.select(*position_cols, "appended_at", "value")
        end_offsets = None
        with ScratchDir(
            self.spark, ".staged", parent=self.path
        ) as staging_dir, ExitStack() as stack:
            if self.partitions:
                stack.enter_context(self._turn())
                df, end_offsets = self._renumbered(
                    df, has_partition, stack.enter_context(ScratchDir(self.spark))
                )
            with scoped_settings(df.sparkSession, PARQUET_SETTINGS):
                df.write.parquet(staging_dir.path())
            with self._turn():
                self._commit(staging_dir, batch, end_offsets)

    def last_batch(self, producer: str) -> Batch | None:
        entry = self._receipt(self._batches())["producers"].get(producer)
        return entry and Batch(*entry)

    def _position(self, start: StartPosition) -> dict:
        """Resolve ``start`` against the current topic into the position saved in the checkpoint."""
        if isinstance(start, datetime):
            return {"from_us": to_epoch_micros(start)}
        if isinstance(start, Mapping):
            return {
                "mark": HighWaterMark(
                    {partition: offset - 1 for partition, offset in start.items()}
                ).to_json()
            }
        if start == "earliest":
            return {}
        high_water_mark = HighWaterMark().raised_by(
            self.read().filter(_batch_number().isNull())
        )
        return {"batches": self._batches(), "mark": high_water_mark.to_json()}

    def _subscribed(self, checkpoint: str) -> Column:
        """Build a predicate matching records at or after the start position saved in ``checkpoint``."""
        position = json.loads(
            files.read_text(self.spark, files.join(checkpoint, _SUBSCRIPTION_FILE))
            or "{}"
        )
        predicate = (
            HighWaterMark.from_json(position["mark"]).is_passed()
            if "mark" in position
            else F.lit(True)
        )
        if "batches" in position:
            predicate &= F.coalesce(_batch_number() >= position["batches"], F.lit(True))
        if "from_us" in position:
            predicate &= F.col("appended_at") >= instant(position["from_us"])
        return predicate

    def _renumbered(
        self, df: DataFrame, has_partition: bool, scratch: ScratchDir
    ) -> tuple[DataFrame, list[int]]:
        source_df = df.withColumnsRenamed(
            {"partition_id": "source_partition", "log_offset": "source_offset"}
        )
        partition = F.pmod(
            "source_partition" if has_partition else "source_offset",
            F.lit(self.partitions),
        )
        order_by = ["appended_at", "source_partition", "source_offset"]
        end_offsets = self._receipt(self._batches())["ends"]
        return with_gapless_offsets(
            source_df.withColumn("partition_id", partition),
            order_by,
            end_offsets,
            scratch,
        )

    def _commit(
        self,
        staging_dir: ScratchDir,
        batch: Batch | None,
        end_offsets: list[int] | None,
    ) -> None:
        batch_number = self._batches()
        manifest = self._receipt(batch_number)
        last_committed = batch and manifest["producers"].get(batch.producer)
        if last_committed and Batch(*last_committed).number >= batch.number:
            return
        producers = manifest["producers"] | ({batch.producer: batch} if batch else {})
        files.write_text(
            self.spark,
            staging_dir.path(_MANIFEST_FILE),
            json.dumps({"producers": producers, "ends": end_offsets or []}),
        )
        leases.check_held_leases()
        files.move(self.spark, staging_dir.path(), self._folder(batch_number))

    def _batches(self) -> int:
        """Count the committed batches by exponential search, since their directories are numbered contiguously."""

        def is_missing(batch_number: int) -> bool:
            return not files.exists(
                self.spark, files.join(self._folder(batch_number), _MANIFEST_FILE)
            )

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=is_missing
        )

    def _receipt(self, batch_count: int) -> dict:
        """Read the manifest of batch ``batch_count - 1``, or return an empty manifest if there are no batches."""
        if not batch_count:
            return {"producers": {}, "ends": [0] * (self.partitions or 0)}
        manifest = json.loads(
            files.read_text(
                self.spark, files.join(self._folder(batch_count - 1), _MANIFEST_FILE)
            )
        )
        if len(manifest["ends"]) != (self.partitions or 0):
            raise ValueError(
                f"{self.path} was begun with partitions={len(manifest['ends']) or None}"
            )
        return manifest

    def _turn(self) -> AbstractContextManager[None]:
        return leases.hold(self.spark, files.join(self.path, ".leases"))

    def _folder(self, batch_number: int) -> str:
        return files.join(self.path, f"batch-{batch_number:012d}")

    def _existing_path(self) -> str:
        if not files.exists(self.spark, self.path):
            files.make_folder(self.spark, self.path)
        return self.path


Topic = KafkaTopic | FolderTopic


def kafka_records(df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the record schema."""
    return df.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("appended_at"),
        "value",
    )


def _batch_number() -> Column:
    """Extract the batch number from a record's file path, or null if it has none. Filtering on it opens no files."""
    return F.regexp_extract(
        "_metadata.file_path", r"/batch-(\d{12})/[^/]*$", 1
    ).try_cast("bigint")


def _validate_start_position(start: StartPosition) -> StartPosition:
    if not isinstance(start, datetime | Mapping) and start not in START_POSITIONS:
        raise ValueError(
            f"start must be one of {START_POSITIONS}, a time or offsets, got {start!r}"
        )
    return start

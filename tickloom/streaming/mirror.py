"""The mirror job: replicate a topic, without decoding it, to one with a different partition count."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.sources.topics import FolderTopic, Topic
from tickloom.streaming import runner


def start_mirror(
    topic_records: DataFrame,
    destination: Topic,
    checkpoint: str,
    *,
    trigger: str | None = runner.DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Publish every record in a stream to ``destination``, including corrupt and null values.

    A folder topic with ``partitions`` assigns contiguous offsets in arrival order, retains each record's source
    partition and offset, and deduplicates replayed micro-batches.
    """
    observed_df = topic_records.observe("mirror", F.count("*").alias("records"))
    return runner.start(
        observed_df,
        lambda batch: batch.publish(destination, batch.rows),
        checkpoint,
        trigger,
        cache=True,
    )


def migrate_consumer(
    source: FolderTopic, checkpoint: str, mirror: FolderTopic, new_checkpoint: str
) -> DataFrame:
    """Subscribe to ``mirror`` where the stopped job with ``checkpoint`` left off in ``source``.

    Delivery is at-least-once: records are redelivered if the mirror lags the job or orders them after an unread one.
    Later runs subscribe to the mirror with ``new_checkpoint`` as usual, and no longer need the source.
    """
    return mirror.subscribe(
        new_checkpoint, translate_offsets(mirror, source.resume_offsets(checkpoint))
    )


def translate_offsets(
    mirror: FolderTopic, source_offsets: Mapping[int, int]
) -> dict[int, int]:
    """Translate a consumer's exclusive end offsets in the source partitions to resume offsets in the mirror.

    Resuming from them skips no records, but may redeliver some where source partitions were merged.
    """
    map_args = [
        F.lit(value).cast("bigint") for pair in source_offsets.items() for value in pair
    ]
    next_source_offset = F.try_element_at(
        F.create_map(*map_args).cast("map<bigint, bigint>"), "source_partition"
    )
    is_unread = next_source_offset.isNull() | (
        F.col("source_offset") >= next_source_offset
    )
    resume_offset = F.coalesce(
        F.min(F.when(is_unread, F.col("log_offset"))), F.max("log_offset") + 1
    )
    return dict(
        mirror.read(with_sources=True)
        .groupBy("partition_id")
        .agg(resume_offset)
        .collect()
    )

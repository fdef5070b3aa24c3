"""Read-only access to a streaming query's committed progress, from its checkpoint logs."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources import files


def get_last_committed_batch_id(spark: SparkSession, checkpoint: str) -> int | None:
    """Return the id of the last committed micro-batch, or None if nothing has been committed."""
    names = files.list_names(spark, files.join(checkpoint, "commits"))
    return max((int(name) for name in names if name.isdigit()), default=None)


def get_next_watermark(spark: SparkSession, checkpoint: str, batch_id: int) -> int:
    """Return the watermark that a committed micro-batch recorded for the next batch, in microseconds."""
    commit = files.read_text(spark, files.join(checkpoint, "commits", batch_id))
    return 1000 * json.loads(commit.splitlines()[1])["nextBatchWatermarkMs"]


def read_committed_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the ``file_key`` of every input file in a committed micro-batch, in a ``file`` column.

    The query's first source must be a file stream. The file source log is read on the executors, so it is
    never loaded onto the driver, regardless of its size.
    """
    batch_id = get_last_committed_batch_id(spark, checkpoint)
    if batch_id is None:
        return spark.createDataFrame([], "file string")
    # An offset log file has a version line, a batch metadata line, then one line per source.
    committed_offset = json.loads(
        files.read_text(
            spark, files.join(checkpoint, "offsets", batch_id)
        ).splitlines()[2]
    )["logOffset"]
    # A running query deletes old log entries, but only after compacting them into a later file.
    reader = spark.read.schema("path string, batchId bigint").option(
        "ignoreMissingFiles", "true"
    )
    source_log_df = reader.json(files.as_glob(files.join(checkpoint, "sources", 0)))
    return (
        source_log_df.filter(F.col("batchId") <= committed_offset)
        .select(file_key("path").alias("file"))
        .distinct()
    )


def file_key(uri: Column | str) -> Column:
    """Normalize a file URI by stripping its scheme, since Spark writes both ``scheme:/`` and ``scheme:///``."""
    return F.regexp_replace(uri, r"\A[\w+.-]+:/+", "")

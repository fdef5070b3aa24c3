"""Read the open windows in the candle job's checkpoint and migrate them to a new checkpoint.

Spark fixes a job's state partition count and state store provider at its first start. To change them, the
job resumes from a new checkpoint initialized with the open windows, the watermark and the topic offsets.
Committed records are not decoded again, and no candle is lost or duplicated.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import micros
from tickloom.operators.slices import TRADE_POSITION_SCHEMA
from tickloom.sources import checkpoints, files
from tickloom.sources.datasets import stream_files
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.windows import SlidingWindows

# Window aggregates in state store field order. Spark stores an extra isEmpty flag next to a decimal sum.
_AGGREGATE_SCHEMA = f"first_trade {TRADE_POSITION_SCHEMA}, high double, low double, last_trade {TRADE_POSITION_SCHEMA}, volume decimal(38, 0)"
_WINDOW_STATE_TYPE = f"struct<{_AGGREGATE_SCHEMA}, no_sizes boolean>"
_SHAPE = "window_shape"
_INHERITED_WINDOWS = "inherited_windows"
_INHERITED_WATERMARK = "inherited_watermark"


@dataclass(frozen=True)
class InitialState:
    """State migrated into a checkpoint: a stream that emits the open windows once, and the watermark at migration."""

    windows: DataFrame
    watermark: int

    @classmethod
    def of(cls, spark: SparkSession, checkpoint: str) -> InitialState | None:
        windows_path = files.join(checkpoint, _INHERITED_WINDOWS)
        if not files.exists(spark, windows_path):
            return None
        watermark = files.read_text(spark, files.join(checkpoint, _INHERITED_WATERMARK))
        if watermark is None:
            raise ValueError(
                f"the handover to {checkpoint} was interrupted; repeat it with another new checkpoint"
            )
        return cls(
            stream_files(
                spark,
                windows_path,
                f"own_start bigint, ticker string, {_AGGREGATE_SCHEMA}",
            ),
            int(watermark),
        )

    def belongs_in_window(self) -> Column:
        """Match migrated rows only to their original ``window``, and new trades to windows not final at migration."""
        is_original_window = F.unix_micros("window.start") == F.col("own_start")
        return F.coalesce(
            is_original_window, F.unix_micros("window.end") > self.watermark
        )


def read_open_windows(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """Read the state after a micro-batch: each ``window`` (in shifted event time), its ``ticker`` and aggregates."""
    state_df = (
        spark.read.format("statestore").option("batchId", batch_id).load(checkpoint)
    )
    windows_df = state_df.select(
        "key.*", F.col("value").cast(_WINDOW_STATE_TYPE)
    ).select("*", "value.*")
    return windows_df.withColumn(
        "volume", F.when(~F.col("no_sizes"), F.col("volume"))
    ).drop("value", "no_sizes")


def pin_window_config(
    spark: SparkSession, checkpoint: str, window_config: SlidingWindows
) -> None:
    """Save the window config in the checkpoint and reject later changes, which would leave open windows incomplete."""
    path = files.join(checkpoint, _SHAPE)
    pinned = read_window_config(spark, checkpoint)
    if pinned is None:
        files.write_text(
            spark,
            path,
            json.dumps({"length": window_config.length, "slide": window_config.slide}),
        )
    elif (micros(pinned.length), micros(pinned.slide)) != (
        micros(window_config.length),
        micros(window_config.slide),
    ):
        raise ValueError(
            f"{checkpoint} holds windows of {pinned.length} that slide by {pinned.slide}"
        )


def read_window_config(spark: SparkSession, checkpoint: str) -> SlidingWindows | None:
    config_json = files.read_text(spark, files.join(checkpoint, _SHAPE))
    return SlidingWindows(**json.loads(config_json)) if config_json else None


def migrate_checkpoint(
    topic: FolderTopic, checkpoint: str, new_checkpoint: str
) -> DataFrame:
    """Initialize ``new_checkpoint`` to resume where the stopped candle job left off, and return its input stream.

    The old checkpoint is not modified, and must not be reused once the new one has run. A job that crashed
    during a micro-batch may have written some of its candles, so it must commit that batch before migration.
    """
    spark = topic.spark
    batch_id = checkpoints.get_last_committed_batch_id(topic.spark, checkpoint)
    if batch_id is None or files.exists(
        spark, files.join(checkpoint, "offsets", batch_id + 1)
    ):
        raise ValueError(
            f"{checkpoint} does not end on a finished micro-batch; run its job until it has caught up"
        )
    if files.list_names(spark, new_checkpoint):
        raise ValueError(f"{new_checkpoint} is not new")
    offsets = topic.exact_resume_offsets(checkpoint)
    prior_state = InitialState.of(spark, checkpoint)
    watermark = max(
        checkpoints.get_next_watermark(spark, checkpoint, batch_id),
        prior_state.watermark if prior_state else 0,
    )

    windows_df = read_open_windows(spark, checkpoint, batch_id).withColumn(
        "own_start", F.unix_micros("window.start")
    )
    windows_df.drop("window").write.parquet(
        files.join(new_checkpoint, _INHERITED_WINDOWS)
    )
    if window_config := read_window_config(spark, checkpoint):
        pin_window_config(spark, new_checkpoint, window_config)
    records = topic.subscribe(new_checkpoint, offsets)
    if files.exists(spark, files.join(checkpoint, "offsets", batch_id + 1)):
        raise ValueError(f"the job of {checkpoint} is still running")
    files.write_text(
        spark, files.join(new_checkpoint, _INHERITED_WATERMARK), str(watermark)
    )
    return records

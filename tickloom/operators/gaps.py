"""Gap detection for consecutive sequences, such as log offsets and trade numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_BITS = 20


def find_sequence_gaps(
    df: DataFrame, key: str, seq_col: str, time_col: str, block_bits: int = _BLOCK_BITS
) -> DataFrame:
    """Return one row per range of ``seq_col`` values missing between two rows with the same ``key``.

    Sequence numbers must be unique within a key. Adjacent rows are compared within blocks of
    ``2 ** block_bits`` numbers, and then across block boundaries, so that no task has to
    sort all rows of a key.
    """
    partitioned = df.select(
        key,
        F.shiftright(seq_col, block_bits).alias("block"),
        F.col(seq_col).alias("number"),
        F.col(time_col).alias("time"),
    ).repartition(key, "block")

    block_window = Window.partitionBy(key, "block").orderBy("number")
    within_block_pairs = partitioned.select(
        key,
        F.lag("number").over(block_window).alias("before"),
        F.col("number").alias("after"),
        F.lag("time").over(block_window).alias("before_at"),
        F.col("time").alias("after_at"),
    )

    block_bounds = partitioned.groupBy(key, "block").agg(
        F.min("number").alias("first"),
        F.max("number").alias("last"),
        F.min_by("time", "number").alias("first_at"),
        F.max_by("time", "number").alias("last_at"),
    )
    key_window = Window.partitionBy(key).orderBy("block")
    cross_block_pairs = block_bounds.select(
        key,
        F.lag("last").over(key_window).alias("before"),
        F.col("first").alias("after"),
        F.lag("last_at").over(key_window).alias("before_at"),
        F.col("first_at").alias("after_at"),
    )

    before, after = F.col("before"), F.col("after")
    return (
        within_block_pairs.unionByName(cross_block_pairs)
        .filter(before + 1 < after)
        .select(
            key,
            (before + 1).alias("first_missing"),
            (after - 1).alias("last_missing"),
            (after - before - 1).alias("missing"),
            "before_at",
            "after_at",
        )
    )

"""Salted join and ranking operators that spread skewed keys across many tasks.

Both salt each key's rows into buckets. Only one row per bucket is shuffled by the unsalted key, so
a task handles at most one bucket of a key, or one row per bucket. Both scan ``df`` twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

JOIN_BUCKETS = 256
RANK_BUCKETS = 1024


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    unique_col: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join of ``df`` to ``lookup``, which should have few rows per key.

    ``unique_col`` identifies rows within a key. Lookup rows are replicated only to non-empty buckets.
    """
    salted_keys = [*keys, "_cell"]
    salted_df = df.withColumn(
        "_cell", F.pmod(F.xxhash64(unique_col), F.lit(JOIN_BUCKETS))
    )
    replicated_lookup = (
        salted_df.select(*salted_keys).distinct().join(lookup, list(keys))
    )
    return salted_df.join(replicated_lookup, salted_keys, how).drop("_cell")


def with_rank(
    df: DataFrame, keys: Sequence[str], unique_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a contiguous, zero-based row number per key, in an order determined only by ``unique_cols``."""
    salted_keys = [*keys, "_cell"]
    salted_df = df.withColumn(
        "_cell", F.pmod(F.xxhash64(*unique_cols), F.lit(RANK_BUCKETS))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_cell")
    ) - F.col("count")
    bucket_offsets = (
        salted_df.groupBy(*salted_keys)
        .count()
        .select(*salted_keys, preceding_count.alias("_start"))
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy(*salted_keys).orderBy(*unique_cols)) - 1
    )
    return (
        salted_df.join(bucket_offsets, salted_keys)
        .withColumn(output_col, F.col("_start") + rank_in_bucket)
        .drop("_cell", "_start")
    )

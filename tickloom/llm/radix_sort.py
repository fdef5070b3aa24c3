"""A distributed least-significant-digit (LSD) radix sort that ranks rows without comparisons or sampling.

The key columns are bit-packed into one unsigned composite key, each using only the bits its range needs.
Each pass is a stable counting sort on one digit of that key. Rows are grouped into blocks of consecutive
positions, and a row's new position is the number of rows with a smaller digit, plus those with the same
digit in earlier blocks, plus those with the same digit earlier in its own block. Blocks are partitioned
by position rather than by key, so duplicate keys cannot cause task skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm import arrays, frames
from tickloom.operators.series import with_preceding_aggregates
from tickloom.sources.scratch import ScratchDir

DIGIT_BITS = 16
BLOCK_ROWS = 1 << 20
# Use several blocks per shuffle partition so that hash partitioning distributes them evenly.
BLOCKS_PER_PARTITION = 8
BLOCKS_PER_SCAN_GROUP = 64


def with_position(
    df: DataFrame,
    keys: Sequence[Column],
    output_col: str = "position",
    digit_bits: int = DIGIT_BITS,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Add each row's zero-based position in ascending order of the integer ``keys``, most significant key first.

    To sort a key in descending order, pass its ``bitwise_not``. Ties keep their input order, an existing
    ``output_col`` is replaced, and a null key raises ``ValueError``. Keep rows narrow, since every pass shuffles them.
    """
    if not 1 <= digit_bits <= 16:
        raise ValueError(f"a digit has 1 to 16 bits, got {digit_bits}")
    key_cols = {f"key_{i}": key.cast("long") for i, key in enumerate(keys)}
    payload = F.struct(
        *(df[f"`{column}`"] for column in df.columns if column != output_col)
    ).alias("row")
    keyed_df = df.select(payload, *(key.alias(name) for name, key in key_cols.items()))
    with ScratchDir(df.sparkSession, "radix") as work_dir:
        pass_dir = ScratchDir(df.sparkSession, parent=work_dir.path())
        current_df = frames.store(
            keyed_df.withColumn("position", F.monotonically_increasing_id()), pass_dir
        )
        row_count, digits = _extract_digits(current_df, list(key_cols), digit_bits)
        block_rows = max(
            1,
            min(
                BLOCK_ROWS,
                row_count // (BLOCKS_PER_PARTITION * frames.get_shuffle_partitions(df)),
            ),
        )
        for digit in digits[:-1]:
            previous_dir, pass_dir = pass_dir, ScratchDir(
                df.sparkSession, parent=work_dir.path()
            )
            current_df = frames.store(
                _counting_sort_pass(current_df, digit, block_rows), pass_dir
            )
            previous_dir.remove()
        ranked_df = _counting_sort_pass(current_df, digits[-1], block_rows)
        return frames.store(
            ranked_df.select("row.*", F.col("position").alias(output_col)), scratch
        )


def _extract_digits(
    df: DataFrame, keys: Sequence[str], digit_bits: int
) -> tuple[int, list[Column]]:
    """Return the row count and the digit expressions of the composite key, least significant first."""
    key_stats = [F.array(F.min(key), F.max(key), F.count(key)) for key in keys]
    row_count, *key_stats = df.agg(F.count("*"), *key_stats).first()
    fields, total_bits = [], 0
    for key, (min_key, max_key, non_null_count) in reversed(list(zip(keys, key_stats))):
        if non_null_count < row_count:
            raise ValueError("a sort key is null")
        width = (max_key - min_key).bit_length() if row_count else 0
        # Subtracting the minimum would overflow a long for a 64-bit range; flipping the sign bit gives the same order.
        fields.append(
            (
                F.col(key) - min_key if width < 64 else F.col(key).bitwiseXOR(-(2**63)),
                total_bits,
                width,
            )
        )
        total_bits += width
    num_passes = max(1, -(-total_bits // digit_bits))
    bits_per_pass = -(-total_bits // num_passes)

    def extract_digit(low_bit: int) -> Column:
        parts = [
            (
                F.shiftrightunsigned(value, low_bit - start)
                if low_bit >= start
                else F.shiftleft(value, start - low_bit)
            )
            for value, start, width in fields
            if width and start < low_bit + bits_per_pass and low_bit < start + width
        ]
        return (
            reduce(lambda a, b: a.bitwiseOR(b), parts, F.lit(0))
            .bitwiseAND((1 << bits_per_pass) - 1)
            .cast("int")
        )

    return row_count, [extract_digit(i * bits_per_pass) for i in range(num_passes)]


def _counting_sort_pass(df: DataFrame, digit: Column, block_rows: int) -> DataFrame:
    def with_block_and_digit() -> DataFrame:
        return df.withColumns(
            {"block": F.expr(f"position div {block_rows}"), "digit": digit}
        )

    def assign_positions(block: pa.Table, offsets: pa.Table) -> pa.Table:
        slots = np.full(block_rows, -1)
        slots[block["position"].to_numpy() % block_rows] = np.arange(len(block))
        by_position = slots[slots >= 0]
        # NumPy's stable sort uses counting sort for 16-bit integers.
        by_digit = by_position[
            np.argsort(
                block["digit"].to_numpy()[by_position].astype(np.uint16), kind="stable"
            )
        ]
        order = np.argsort(offsets["digit"].to_numpy().astype(np.uint16), kind="stable")
        new_positions = arrays.concat_ranges(
            offsets["offset"].to_numpy()[order], offsets["count"].to_numpy()[order]
        )
        sorted_block = block.drop_columns(["position", "block", "digit"]).take(by_digit)
        return sorted_block.append_column("position", pa.array(new_positions))

    offsets_df = _with_global_offsets(
        with_block_and_digit().groupBy("block", "digit").count()
    )
    return (
        with_block_and_digit()
        .groupBy("block")
        .cogroup(offsets_df.groupBy("block"))
        .applyInArrow(assign_positions, df.schema)
    )


def _with_global_offsets(counts_df: DataFrame) -> DataFrame:
    """Add the global starting ``offset`` of each (block, digit) pair."""
    # A frequent digit has one row per block, so compute its prefix sum in groups of blocks to avoid skew.
    grouped_df = counts_df.withColumns(
        {
            "number": F.col("block"),
            "block": F.expr(f"block div {BLOCKS_PER_SCAN_GROUP}"),
        }
    )
    prefix_sums_df = with_preceding_aggregates(
        grouped_df, ["digit"], ["number"], earlier=(F.sum, F.col("count"))
    )
    # There are at most 65,536 distinct digits, so a single-partition window and a broadcast are safe.
    totals_df = counts_df.groupBy("digit").agg(F.sum("count").alias("total"))
    digit_start = F.sum("total").over(
        Window.partitionBy(F.lit(0)).orderBy("digit")
    ) - F.col("total")
    starts_df = F.broadcast(totals_df.select("digit", digit_start.alias("smaller")))
    offset = (F.col("smaller") + F.coalesce("earlier", F.lit(0))).alias("offset")
    return prefix_sums_df.join(starts_df, "digit").select(
        F.col("number").alias("block"), "digit", "count", offset
    )

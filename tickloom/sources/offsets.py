"""Topic offsets: per-partition high-water marks and gapless offset assignment for new records."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import instant
from tickloom.sources.scratch import ScratchDir

_OFFSET_SHIFT_SCHEMA = pa.schema(
    [("partition_id", pa.int64()), ("_block", pa.int32()), ("_shift", pa.int64())]
)


@dataclass(frozen=True)
class HighWaterMark:
    """The maximum offset per partition and the latest append time for a set of records.

    Its size depends on the number of partitions, not the number of records.
    """

    offsets: Mapping[int, int] = field(default_factory=dict)
    appended_us: int | None = None

    def raised_by(self, records_df: DataFrame) -> HighWaterMark:
        """Return the high-water mark advanced to include ``records_df``. The ``value`` column is not read."""
        valid_df = records_df.dropna(subset=["partition_id", "log_offset"])
        maxima = (
            valid_df.groupBy("partition_id")
            .agg(F.max("log_offset"), F.max(F.unix_micros("appended_at")))
            .collect()
        )
        offsets = {
            partition: max(offset, self.offsets.get(partition, offset))
            for partition, offset, _ in maxima
        }
        append_times = [
            time
            for time in (self.appended_us, *(row[2] for row in maxima))
            if time is not None
        ]
        return HighWaterMark(
            {**self.offsets, **offsets}, max(append_times, default=None)
        )

    def is_passed(self) -> Column:
        """Return a predicate for records above the high-water mark by offset or time, or in an unseen partition.

        It uses only simple comparisons, so predicate pushdown can skip Parquet row groups with no matches.
        """
        if not self.offsets:
            return F.lit(True)
        partitions = sorted(self.offsets)
        predicates = [
            f"partition_id < {partitions[0]}L OR partition_id > {partitions[-1]}L"
        ]
        predicates += [
            f"partition_id > {a}L AND partition_id < {b}L"
            for a, b in pairwise(partitions)
            if b > a + 1
        ]
        predicates += [
            f"partition_id = {partition}L AND log_offset > {self.offsets[partition]}L"
            for partition in partitions
        ]
        return (F.col("appended_at") > instant(self.appended_us)) | F.expr(
            " OR ".join(predicates)
        )

    def to_json(self) -> str:
        return json.dumps(
            {"offsets": sorted(self.offsets.items()), "appended_us": self.appended_us}
        )

    @classmethod
    def from_json(cls, text: str) -> HighWaterMark:
        state = json.loads(text)
        return cls(dict(state["offsets"]), state["appended_us"])


def with_gapless_offsets(
    records_df: DataFrame,
    order_by: Sequence[str],
    end_offsets: Sequence[int],
    scratch: ScratchDir,
) -> tuple[DataFrame, list[int]]:
    """Assign consecutive ``log_offset`` values per ``partition_id`` in ``order_by`` order, from ``end_offsets``.

    Also returns the new end offsets. Range partitioning distributes even a single topic partition across all
    tasks. The numbered rows are materialized so that a task retry cannot change them, then each task's row
    ids are shifted to their final offsets.
    """
    sort_keys = ["partition_id", *order_by]
    sorted_df = records_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    numbered_df = sorted_df.withColumns(
        {"_block": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
    )
    numbered_df = scratch.materialize(numbered_df)
    # Both grouping keys are non-decreasing in sort order, so this collects fewer than (tasks + partitions) rows.
    row_ranges = (
        numbered_df.groupBy("partition_id", "_block")
        .agg(F.min("_row"), F.count("*"))
        .collect()
    )
    next_offset = Counter(dict(enumerate(end_offsets)))
    shifts = []
    for partition, block, first_row, count in sorted(row_ranges):
        shifts.append(
            dict(
                zip(
                    _OFFSET_SHIFT_SCHEMA.names,
                    (partition, block, next_offset[partition] - first_row),
                )
            )
        )
        next_offset[partition] += count
    shifts = F.broadcast(
        records_df.sparkSession.createDataFrame(
            pa.Table.from_pylist(shifts, _OFFSET_SHIFT_SCHEMA)
        )
    )
    result_df = numbered_df.join(shifts, ["partition_id", "_block"]).withColumn(
        "log_offset", F.col("_row") + F.col("_shift")
    )
    return result_df.drop("_block", "_row", "_shift"), [
        next_offset[partition] for partition in range(len(end_offsets))
    ]

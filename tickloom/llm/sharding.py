"""Best-fit-decreasing bin packing of indivisible groups into fixed-capacity shards.

Groups of equal size are interchangeable, so the packing is planned from a histogram of group sizes.
Sizes are rounded up to 11 significant bits, which bounds the histogram for any corpus and wastes
less than 0.1%. Each group is then assigned to a shard by its rank among groups of the same size.
"""

from __future__ import annotations

import random
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import frames
from tickloom.operators.skew import skew_join, with_rank
from tickloom.sources.scratch import ScratchDir

ROW_OVERHEAD = 8
SIZE_BITS = 11
# Ranks per bucket in the range join of groups to the plan. Bounds the fan-out per group for any number of shards.
CELL_RANKS = 256


@dataclass(slots=True)
class _TreapNode:
    key: tuple[int, int]
    priority: float = field(default_factory=random.random)
    left: _TreapNode | None = None
    right: _TreapNode | None = None


class ShardCapacityTree:
    """A treap of open shards keyed by (free space, shard id). The random priorities do not affect results."""

    def __init__(self) -> None:
        self.root: _TreapNode | None = None

    def add(self, free_space: int, shard: int) -> None:
        left, right = self._split(self.root, (free_space, shard))
        self.root = self._join(self._join(left, _TreapNode((free_space, shard))), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (free space, shard id) for the fullest shard that fits ``size``, or None if none does."""
        node, best_fit = self.root, None
        while node:
            node, best_fit = (
                (node.left, node.key) if node.key[0] >= size else (node.right, best_fit)
            )
        return best_fit and self._take(best_fit)

    def take_roomiest(self) -> tuple[int, int]:
        node = self.root
        while node.right:
            node = node.right
        return self._take(node.key)

    def _take(self, key: tuple[int, int]) -> tuple[int, int]:
        left, rest = self._split(self.root, key)
        self.root = self._join(left, self._split(rest, (key[0], key[1] + 1))[1])
        return key

    def _split(
        self, node: _TreapNode | None, key: tuple[int, int]
    ) -> tuple[_TreapNode | None, _TreapNode | None]:
        if node is None:
            return None, None
        if node.key < key:
            node.right, right = self._split(node.right, key)
            return node, right
        left, node.left = self._split(node.left, key)
        return left, node

    def _join(
        self, left: _TreapNode | None, right: _TreapNode | None
    ) -> _TreapNode | None:
        if left is None or right is None:
            return left or right
        if left.priority > right.priority:
            left.right = self._join(left.right, right)
            return left
        right.left = self._join(left, right.left)
        return right


def best_fit_decreasing(
    size_counts: Mapping[int, int], capacity: int, shards: int | None = None
) -> list[tuple[int, int, int, int]]:
    """Return a packing plan of (size, first rank, last rank, shard) rows, given the number of groups of each size.

    A group larger than ``capacity`` gets its own shard. If ``shards`` is set and that many are already open,
    a group that fits in none of them goes to the shard with the most free space, exceeding its capacity.
    """
    tree, plan, num_open = ShardCapacityTree(), [], 0
    for size in sorted(size_counts, reverse=True):
        num_assigned = 0
        while num_assigned < size_counts[size]:
            best_fit = tree.take_tightest(size)
            if not best_fit and num_open != shards:
                best_fit = (capacity, num_open)
                num_open = num_open + 1
            free_space, shard = best_fit or tree.take_roomiest()
            num_groups = min(
                size_counts[size] - num_assigned, max(free_space // size, 1)
            )
            plan.append((size, num_assigned, num_assigned + num_groups - 1, shard))
            num_assigned += num_groups
            tree.add(free_space - num_groups * size, shard)
    return plan


def compute_balanced_capacity(size_counts: Mapping[int, int], shards: int) -> int:
    """Return the average bytes per shard, after giving each group larger than that average its own shard."""
    total_bytes = sum(size * n for size, n in size_counts.items())
    shards_left = shards
    for size in sorted(size_counts, reverse=True):
        if size * shards_left <= total_bytes or size_counts[size] >= shards_left:
            break
        total_bytes = total_bytes - size * size_counts[size]
        shards_left = shards_left - size_counts[size]
    return max(-(-total_bytes // shards_left), 1)


def measure(docs_df: DataFrame, group_col: Column | None = None) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32`` and ``group`` for each row, grouping by text by default.

    ``size`` is the UTF-8 byte length of the text plus ``ROW_OVERHEAD``. Null text is treated as empty, and
    null group keys form one group.
    """
    group_key = F.col("text") if group_col is None else F.col("label")
    texts_df = frames.texts(
        docs_df,
        *([] if group_col is None else [group_col.cast("string").alias("label")]),
    )
    size = (F.length("text").cast("long") + ROW_OVERHEAD).alias("size")
    digest = F.coalesce(F.unhex(F.sha2(group_key, 256)), F.lit(b"")).alias("group")
    return texts_df.select("doc_id", size, F.crc32("text").alias("text_crc32"), digest)


def assign_shards(
    items_df: DataFrame,
    capacity: int | None = None,
    shards: int | None = None,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Replace ``group`` in the output of ``measure`` with a ``shard`` and a ``slot``, both zero-based and contiguous.

    Pass either ``capacity`` in bytes to heuristically minimize the number of shards, or ``shards`` to balance a
    fixed number of shards as evenly as the groups allow. Groups of equal size are assigned in digest order.
    Duplicate rows and rows with a null id each get their own slot.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    spark = items_df.sparkSession
    with ScratchDir(spark, "groups") as work_dir:
        items_df = frames.store(
            items_df.select("doc_id", "size", "text_crc32", "group"), work_dir
        )
        step = f"shiftleft(1L, greatest(length(bin(sum(size))) - {SIZE_BITS}, 0))"
        groups_df = items_df.groupBy("group").agg(
            F.expr(f"(sum(size) + {step} - 1) div {step} * {step}").alias("rounded")
        )
        groups_df = frames.store(groups_df, work_dir)
        size_counts = dict(groups_df.groupBy("rounded").count().collect())
        plan = best_fit_decreasing(
            size_counts,
            capacity or compute_balanced_capacity(size_counts, shards),
            shards,
        )
        plan = pa.table(
            list(np.array(plan, np.int64).reshape(-1, 4).T),
            ["rounded", "first", "last", "shard"],
        )
        rank_buckets = F.expr(
            f"explode(sequence(first div {CELL_RANKS}, last div {CELL_RANKS}))"
        )
        plan_df = spark.createDataFrame(plan).withColumns(
            {"cell": rank_buckets, "shard": F.col("shard").cast("int")}
        )
        ranked_df = with_rank(groups_df, ["rounded"], ["group"], "rank").withColumn(
            "cell", F.expr(f"rank div {CELL_RANKS}")
        )
        assigned_df = ranked_df.join(
            frames.store(plan_df, work_dir), ["rounded", "cell"]
        )
        assigned_df = assigned_df.filter(
            F.col("rank").between(F.col("first"), F.col("last"))
        ).select("group", "shard")
        sharded_df = frames.store(
            skew_join(items_df, assigned_df, ["group"], "doc_id").drop("group"), scratch
        )
    return with_rank(sharded_df, ["shard"], ["doc_id", "text_crc32"], "slot").select(
        *sharded_df.columns, "slot"
    )


def write(
    docs_df: DataFrame,
    assignments_df: DataFrame,
    path: str,
    rows_per_file: int = 100_000,
) -> None:
    """Write ``docs_df`` to a new path, partitioned by shard, in files of consecutive slots. Ids must be unique."""
    sharded_df = docs_df.drop("shard", "slot").join(
        assignments_df.select("doc_id", "shard", "slot"), "doc_id"
    )
    output_df = sharded_df.repartition(
        "shard", F.floor(F.col("slot") / rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    output_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)

"""Exact deduplication using an extendible hash index in shared storage.

Tasks first combine duplicates map-side and log one entry per distinct text, so a text with millions
of duplicates reaches the index only once per batch. The directory maps the leading bits of an entry's
key to a bucket, and doubles whenever an overfull bucket's local depth equals the global depth (Fagin
et al., 1979). Reduce tasks then each process a set of key ranges, resolve hash collisions by chaining
entries and comparing their bytes, and write the bucket pages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays, frames
from tickloom.llm.words import WHITE_SPACE
from tickloom.operators.skew import skew_join
from tickloom.sources.scratch import ScratchDir

KEY_BITS = 63
# The directory is capped at 2**MAX_DEPTH slots. At that depth, overfull buckets grow instead of splitting.
MAX_DEPTH = 22
LEVELS_PER_PASS = 8
COMBINED_BYTES = 16 << 20
PAGE_ROWS = 2048

ENTRY_SCHEMA = "key long, size long, body binary, sha256 string, chars long, best_id long, members array<long>"
PAGE_SCHEMA = "bucket int, key long, body binary, keep_id long, group_size long, winner long, entry long"


@dataclass(frozen=True)
class HashDirectory:
    """Extendible hash directory. ``slots`` maps key prefixes to buckets; ``depths`` holds their local depths."""

    slots: np.ndarray
    depths: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.slots).bit_length() - 1

    def buckets(self, keys: np.ndarray) -> np.ndarray:
        return self.slots[keys >> KEY_BITS - self.depth]

    def bucket_column(self) -> Column:
        """Return a ``bucket`` column computed from the ``key`` column."""
        return F.arrow_udf(lambda keys: pa.array(self.buckets(keys.to_numpy())), "int")(
            "key"
        ).alias("bucket")

    def split(self, overfull: np.ndarray) -> HashDirectory:
        """Split each ``overfull`` bucket's key range in half, doubling the directory if any has only one slot."""
        slots = (
            np.repeat(self.slots, 2)
            if (self.depths[overfull] == self.depth).any()
            else self.slots
        )
        depths = np.repeat(self.depths + overfull, 1 + overfull)
        return HashDirectory(
            np.repeat(np.arange(len(depths), dtype=np.int32), len(slots) >> depths),
            depths,
        )


def grow_directory(entries: DataFrame, capacity: int) -> HashDirectory:
    """Split buckets until each holds a single key or at most ``capacity`` bytes, counting each key once."""
    key_sizes = entries.groupBy("key").agg(F.max("size").alias("size"))
    directory = HashDirectory(np.zeros(1, np.int32), np.zeros(1, np.int64))
    depth = 0
    while True:
        depth = min(depth + LEVELS_PER_PASS, MAX_DEPTH)
        prefix = F.shiftright("key", KEY_BITS - depth).alias("prefix")
        prefix_stats = (
            key_sizes.groupBy(prefix).agg(F.sum("size"), F.count("*")).toArrow()
        )
        prefixes, sizes, counts = (column.to_numpy() for column in prefix_stats.columns)
        while True:
            buckets = directory.buckets(prefixes << KEY_BITS - depth)
            sum_by_bucket = partial(
                np.bincount, buckets, minlength=len(directory.depths)
            )
            overfull = (sum_by_bucket(sizes) > capacity) & (sum_by_bucket(counts) > 1)
            if not (splittable := overfull & (directory.depths < depth)).any():
                break
            directory = directory.split(splittable)
        if not overfull.any() or depth == MAX_DEPTH:
            return directory


@dataclass(frozen=True)
class HashIndex:
    """Hash index of a corpus: the entry ``log`` and the ``pages`` built from it, sorted by key within each bucket."""

    directory: HashDirectory
    log: DataFrame
    pages: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        scratch: ScratchDir,
        bucket_bytes: int = 16 << 20,
        key_bits: int = KEY_BITS,
    ) -> HashIndex:
        """Index ``docs`` in ``scratch``. Fewer ``key_bits`` cause more collisions but do not change the results."""
        rows = frames.texts(
            frames.filter_non_null_ids(docs),
            F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
        )
        log = rows.mapInArrow(
            partial(_build_log_entries, key_bits=key_bits), ENTRY_SCHEMA
        )
        log = frames.store(
            log.withColumn("entry", F.monotonically_increasing_id()), scratch
        )
        # Use smaller buckets for small corpora so that every shuffle partition gets some.
        target_bytes = (log.agg(F.sum("size")).first()[0] or 0) // (
            4 * frames.get_shuffle_partitions(docs)
        )
        directory = grow_directory(log, min(bucket_bytes, target_bytes))
        member_count = F.size("members").alias("n")
        entries = log.select(
            directory.bucket_column(),
            "key",
            "body",
            "chars",
            "best_id",
            member_count,
            "entry",
        )
        pages = (
            entries.repartition("bucket")
            .sortWithinPartitions("key")
            .mapInArrow(_build_bucket_pages, PAGE_SCHEMA)
        )
        return cls(directory, log, frames.store(pages, scratch))

    def groups(self) -> DataFrame:
        """Return the duplicate group of each indexed row. See ``find_exact_duplicates``."""
        resolved = self.log.select("entry", "sha256", "members").join(
            self.pages.drop("body"), "entry"
        )
        rows = resolved.select("*", F.posexplode("members").alias("place", "doc_id"))
        kept = (F.col("entry") == F.col("winner")) & (F.col("place") == 0)
        return rows.select(
            "doc_id",
            "keep_id",
            "group_size",
            kept.alias("kept"),
            F.col("sha256").alias("text_sha256"),
        )

    def lookup(self, docs: DataFrame, key_bits: int = KEY_BITS) -> DataFrame:
        """Return ``doc_id`` and ``keep_id`` for the rows of another table whose text is in the index.

        The directory identifies the candidate buckets, so the page scan can prune all others.
        """
        rows = frames.texts(frames.filter_non_null_ids(docs), F.lit(0).alias("chars"))
        probes = frames.store(
            rows.mapInArrow(
                partial(_build_log_entries, key_bits=key_bits), ENTRY_SCHEMA
            ),
            None,
        )
        bucket_ids = (
            probes.select(self.directory.bucket_column())
            .distinct()
            .toArrow()[0]
            .to_pylist()
        )
        candidate_pages = self.pages.filter(
            f"bucket IN ({', '.join(map(str, [-1, *bucket_ids]))})"
        )
        indexed_texts = candidate_pages.filter(F.isnotnull("body")).select(
            "key", "body", "keep_id"
        )
        matches = skew_join(probes, indexed_texts, ["key", "body"], "best_id")
        return matches.select(F.explode("members").alias("doc_id"), "keep_id")


def find_exact_duplicates(
    docs: DataFrame, scratch: ScratchDir | None = None, **index_options: int
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are compared with ASCII whitespace removed, so null, empty and blank texts form one group. The row
    with the most characters is kept, with ties broken by the smallest id. Rows with a null id are dropped.
    Identical rows all count toward ``group_size``, and only one of them is marked ``kept``.
    """
    with ScratchDir(docs.sparkSession, "hash-index") as index_dir:
        return frames.store(
            HashIndex.build(docs, index_dir, **index_options).groups(), scratch
        )


def _build_log_entries(
    batches: Iterator[pa.RecordBatch], key_bits: int
) -> Iterator[pa.RecordBatch]:
    """Emit one entry per distinct text in each batch, with the top-ranked row first in ``members``."""
    compress = zstandard.ZstdCompressor(1).compress
    for batch in arrays.slice_batches(batches, "text", COMBINED_BYTES):
        normalized = pa.array(
            (text.as_py().translate(None, WHITE_SPACE) for text in batch["text"]),
            pa.binary(),
        )
        codes, distinct = arrays.factorize(normalized)
        ids = batch["doc_id"].to_numpy()
        chars = batch["chars"].to_numpy().astype(np.int64)
        order = np.lexsort((ids, -chars, codes))
        bounds = arrays.run_offsets(codes[order])
        best_rows, bodies = order[bounds[:-1]], distinct.to_pylist()
        compressed = [compress(body) for body in bodies]
        yield pa.record_batch(
            {
                "key": [
                    xxhash.xxh3_64_intdigest(body)
                    >> 64 - key_bits
                    << KEY_BITS - key_bits
                    for body in bodies
                ],
                "size": list(map(len, compressed)),
                "body": compressed,
                "sha256": [hashlib.sha256(body).hexdigest() for body in bodies],
                "chars": chars[best_rows],
                "best_id": ids[best_rows],
                "members": arrays.lists(ids[order], bounds),
            }
        )


@dataclass
class _ChainNode:
    """A distinct text in a collision chain, with its log entries. ``best`` is the sort key of the row to keep."""

    body: bytes
    best: tuple[int, int, int]
    size: int = 0
    entries: list[int] = field(default_factory=list)


def _build_bucket_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve a partition's entries, sorted by key, to duplicate groups. Each text's bytes are written only once."""

    def resolve_entries() -> Iterator[tuple]:
        rows = (
            row
            for batch in arrays.slice_batches(batches, "body")
            for row in zip(*batch.to_pydict().values())
        )
        for (bucket, key), colliding_rows in groupby(rows, lambda row: row[:2]):
            chain: list[_ChainNode] = []
            for _, _, body, chars, best_id, member_count, entry in colliding_rows:
                rank = (-chars, best_id, entry)
                node = next(
                    (node for node in chain if _texts_equal(node.body, body)), None
                )
                if node is None:
                    chain.append(node := _ChainNode(body, rank))
                node.best, node.size = min(node.best, rank), node.size + member_count
                node.entries.append(entry)
            for node in chain:
                _, keep_id, winner = node.best
                for entry in node.entries:
                    yield bucket, key, (
                        node.body if entry == winner else None
                    ), keep_id, node.size, winner, entry

    types = [pa.int32(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
    names = [column.split()[0] for column in PAGE_SCHEMA.split(",")]
    rows = resolve_entries()
    while page := list(islice(rows, PAGE_ROWS)):
        yield pa.record_batch(
            [pa.array(column, dtype) for column, dtype in zip(zip(*page), types)], names
        )


def _texts_equal(left: bytes, right: bytes) -> bool:
    return left == right or zstandard.decompress(left) == zstandard.decompress(right)

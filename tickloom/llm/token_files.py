"""Read and write binary token id files compressed with patched frame-of-reference (PFOR) encoding.

An output folder contains ``data``, whose files store documents in ascending ``doc_id`` order, and ``parts``, a
manifest with one row per write task. ``parts`` is written last, so a folder without it is incomplete. Each file
is a sequence of independently decodable segments, each followed by the folder's random sync ``marker``::

    header | doc_ids i64[] | document offsets i64[] | block offsets i64[] | blocks

Sync markers make the files splittable, so Spark can read a file of any size one segment at a time.
Writes use Spark's output committer, so they work on any storage backend and failed tasks leave no files behind.
"""

from __future__ import annotations

import secrets
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import arrays, frames, patched_blocks
from tickloom.llm.byte_tokens import TextEncoder
from tickloom.session import scoped_settings
from tickloom.sources import files

MAGIC = b"PFOR"
# Header fields: magic, CRC-32 of the rest of the segment, body size, partition id, token offset within
# the partition, and the numbers of doc_ids, documents and blocks.
CHECK, COUNTS = "<4sI", "<6Q"
HEADER_BYTES = struct.calcsize(CHECK) + struct.calcsize(COUNTS)
MARKER_BYTES = 33
SEGMENT_IDS = 1 << 16
SEGMENTS_PER_FILE = 4096
PART_SCHEMA = (
    "part int, documents long, n_tokens long, first_doc_id long, last_doc_id long"
)
_LONG_RANGE = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class Segment:
    """A batch of consecutive encoded documents. Those with a null id come last and have no entry in ``doc_ids``."""

    part: int
    start: int
    doc_ids: np.ndarray
    offsets: np.ndarray
    index: np.ndarray
    blocks: np.ndarray

    def ids(self, first: int, stop: int) -> np.ndarray:
        """Return the token ids of the documents in ``[first, stop)``, decoding only the required blocks."""
        return patched_blocks.decode(
            self.blocks, self.index, int(self.offsets[first]), int(self.offsets[stop])
        )

    def to_bytes(self) -> bytes:
        metadata = self.doc_ids, self.offsets, self.index
        body = b"".join(
            [
                *(values.astype("<i8").tobytes() for values in metadata),
                self.blocks.tobytes(),
            ]
        )
        sizes = len(self.doc_ids), len(self.offsets) - 1, len(self.index) - 1
        counts = struct.pack(COUNTS, len(body), self.part, self.start, *sizes)
        return (
            struct.pack(CHECK, MAGIC, zlib.crc32(body, zlib.crc32(counts)))
            + counts
            + body
        )

    @classmethod
    def from_bytes(cls, content: memoryview | pa.Buffer) -> Segment:
        """Deserialize a buffer containing exactly one segment, without copying."""
        content = memoryview(content)
        body_size, part, start, num_doc_ids, num_docs, num_blocks = _read_header_counts(
            content
        )
        if struct.unpack_from(CHECK, content) != (
            MAGIC,
            zlib.crc32(content[struct.calcsize(CHECK) :]),
        ):
            raise ValueError("a token file is damaged")
        metadata = np.frombuffer(
            content, "<i8", num_doc_ids + num_docs + num_blocks + 2, HEADER_BYTES
        )
        data = np.frombuffer(
            content,
            np.uint8,
            body_size - metadata.nbytes,
            HEADER_BYTES + metadata.nbytes,
        )
        return cls(
            part,
            start,
            *np.split(metadata, [num_doc_ids, num_doc_ids + num_docs + 1]),
            data,
        )


def segments(content: bytes | pa.Buffer) -> Iterator[Segment]:
    """Yield a file's segments without copying. Raises ``ValueError`` if the file is truncated or corrupt."""
    remaining = memoryview(content)
    while len(remaining):
        end = HEADER_BYTES + _read_header_counts(remaining)[0]
        yield Segment.from_bytes(remaining[:end])
        remaining = remaining[end + MARKER_BYTES :]


def write(
    docs: DataFrame,
    folder: str,
    vocabulary: bytes,
    end_id: int = 0,
    percentile: float = patched_blocks.PERCENTILE,
    segments_per_file: int = SEGMENTS_PER_FILE,
    segment_ids: int = SEGMENT_IDS,
) -> None:
    """Tokenize each row using a ``tokenizers`` file, append ``end_id`` and write the token ids to a new ``folder``.

    Null text is treated as empty and produces only ``end_id``. Invalid UTF-8 is replaced with U+FFFD. Rows with
    duplicate ids are all written, ordered by text hash, and rows with a null id come last. A segment holds up to
    ``segment_ids`` tokens, or a single longer document. Empty input produces a folder with no tokens.
    """
    # The marker's first byte appears nowhere else in it, so marker matches cannot overlap.
    encoder = TextEncoder(vocabulary)
    marker = "\n" + secrets.token_hex(MARKER_BYTES // 2)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder.open()
        partition_id = TaskContext.get().partitionId()
        num_docs, num_tokens, doc_id_range = 0, 0, []
        for batch in arrays.slice_batches(batches, "text"):
            token_ids, offsets = encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            for low, high in arrays.chunk_row_ranges(offsets, segment_ids):
                blocks, index = patched_blocks.encode(
                    token_ids[offsets[low] : offsets[high]], percentile
                )
                doc_ids = batch["doc_id"][low:high].drop_null().to_numpy()
                doc_offsets = offsets[low : high + 1] - offsets[low]
                yield _row(
                    Segment(
                        partition_id, num_tokens, doc_ids, doc_offsets, index, blocks
                    ).to_bytes(),
                    None,
                )
                num_docs = num_docs + high - low
                num_tokens = num_tokens + int(doc_offsets[-1])
                if len(doc_ids):
                    doc_id_range = [
                        *(doc_id_range[:1] or [int(doc_ids[0])]),
                        int(doc_ids[-1]),
                    ]
        yield _row(
            None, [partition_id, num_docs, num_tokens, *(doc_id_range or [None, None])]
        )

    sort_keys = F.asc_nulls_last("doc_id"), F.asc("tie")
    partitioned = (
        frames.sanitize_texts(docs)
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
    )
    encoded = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        encode_partition, "segment binary, totals array<long>"
    )
    # Each task emits its totals once, so the observation collects only one short list per shuffle partition.
    observation = Observation()
    segments_df = encoded.observe(
        observation, F.collect_set("totals").alias("parts")
    ).filter("segment IS NOT NULL")
    with scoped_settings(docs.sparkSession, frames.STORE_SETTINGS):
        writer = segments_df.select(F.col("segment").cast("string")).write.option(
            "maxRecordsPerFile", segments_per_file
        )
        writer.text(files.join(folder, "data"), compression="none", lineSep=marker)
    files.write_text(docs.sparkSession, files.join(folder, "marker"), marker)
    part_totals = sorted(observation.get["parts"], key=lambda totals: totals[0])
    part_offsets = accumulate((totals[2] for totals in part_totals), initial=0)
    manifest_rows = [
        (*totals, start) for totals, start in zip(part_totals, part_offsets)
    ]
    manifest = docs.sparkSession.createDataFrame(
        manifest_rows, f"{PART_SCHEMA}, start long"
    )
    manifest.coalesce(1).write.parquet(files.join(folder, "parts"))


def read(
    spark: SparkSession,
    folder: str,
    first_doc_id: int | None = None,
    last_doc_id: int | None = None,
) -> DataFrame:
    """Read each ``doc_id`` with its token ``ids`` (little-endian 32-bit integers) and global token offset ``start``.

    If inclusive ``doc_id`` bounds are given, partitions outside the range are pruned and only the blocks
    containing the requested documents are decoded.
    """
    manifest = spark.read.parquet(files.join(folder, "parts"))
    segments_df = spark.read.text(
        files.join(folder, "data"),
        lineSep=files.read_text(spark, files.join(folder, "marker")),
    )
    is_full_scan = first_doc_id is None and last_doc_id is None
    low, high = (
        default if bound is None else bound
        for bound, default in zip((first_doc_id, last_doc_id), _LONG_RANGE)
    )
    if not is_full_scan:
        manifest = manifest.filter(
            (F.col("last_doc_id") >= low) & (F.col("first_doc_id") <= high)
        )
    part_offsets = dict(manifest.select("part", "start").collect())
    partition_id = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast(
        "int"
    )

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (
            Segment.from_bytes(row.as_buffer())
            for batch in batches
            for row in batch["value"]
        ):
            first, stop = 0, len(segment.offsets) - 1
            doc_ids = pa.concat_arrays(
                [
                    pa.array(segment.doc_ids),
                    pa.nulls(stop - len(segment.doc_ids), pa.int64()),
                ]
            )
            if not is_full_scan:
                first = np.searchsorted(segment.doc_ids, low)
                stop = np.searchsorted(segment.doc_ids, high, "right")
            if first < stop:
                offsets = segment.offsets[first : stop + 1]
                token_ids = arrays.binary(
                    segment.ids(first, stop), offsets - offsets[0]
                )
                global_offsets = (
                    part_offsets[segment.part] + segment.start + offsets[:-1]
                )
                yield pa.record_batch(
                    [doc_ids[first:stop], global_offsets, token_ids],
                    ["doc_id", "start", "ids"],
                )

    pruned = segments_df.filter(
        partition_id.between(
            min(part_offsets, default=0), max(part_offsets, default=-1)
        )
    )
    return pruned.select(F.col("value").cast("binary")).mapInArrow(
        decode_segments, "doc_id long, start long, ids binary"
    )


def _read_header_counts(content: memoryview) -> tuple[int, ...]:
    if len(content) < HEADER_BYTES:
        raise ValueError("a token file is cut off")
    return struct.unpack_from(COUNTS, content, struct.calcsize(CHECK))


def _row(segment: bytes | None, totals: list | None) -> pa.RecordBatch:
    columns = pa.array([segment], pa.binary()), pa.array([totals], pa.list_(pa.int64()))
    return pa.record_batch(list(columns), ["segment", "totals"])

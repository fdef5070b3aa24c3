"""Exact substring deduplication across documents using run-length indexes.

An index of the whole corpus does not fit in one task, so the corpus is partitioned in a way that preserves
every match. A window's minimizer is the smallest hash of its half-length k-mers, so equal windows have the
same minimizer. A segment is a run of consecutive windows with the same minimizer.

1. Store the documents in compressed blocks.
2. Count the minimizers. One that occurs only once cannot be part of a duplicate, so its text is never shuffled.
3. Shuffle the remaining segments to their minimizer's bucket. Identical segments are reduced to at most two
   representatives: one for the earliest document and one for all later ones. Windows with a hot minimizer are
   sent individually, keyed by their own hash, to avoid skew from the many passages around a common phrase.
4. In each bucket, index the segments of earlier documents, query the index with those of later ones, and
   record the positions whose matching statistics are at least the window length.
5. Return the match ranges to their blocks, propagate them to all duplicates, and remove the matched bytes.

Hashes are used only for partitioning. Every match is determined by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tickloom.llm import arrays, combining, frames
from tickloom.llm.run_index import RunIndex
from tickloom.sources.scratch import ScratchDir

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20
INDEX_BYTES = 1 << 18
HASH_BATCH_SIZE = 1 << 15
MAX_COUNT = np.iinfo(np.uint16).max

COUNT_SCHEMA = pa.schema({"key": pa.int64(), "count": pa.uint16()})
PASSAGE_SCHEMA = pa.schema(
    {"key": pa.int64(), "holder": pa.int64(), "text": pa.binary()}
)
# Minimizer frequency classes. A passage response instead packs its match start and end, in MATCH_OFFSET_BITS each.
UNIQUE, SHARED, CROWDED = range(3)
MATCH_OFFSET_BITS = 16


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    carry: Sequence[str] = (),
    crowd: int = 4096,
    fan_out: int = combining.FAN_OUT,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` as maximal byte ranges with ``start`` and ``end``,
    the ``kept`` bytes, their decoded ``text`` without any partially removed characters, and the ``carry``
    columns in a ``carried`` struct. Matching uses the original input, and repeats within a document are kept.
    A minimizer is treated as a hot key if it occurs more than ``crowd`` times, and each task writes to at most
    ``fan_out`` others. Neither setting affects the result.

    Null text is treated as empty, and rows with a null id are dropped. Rows with the same id each produce
    an output row and are not deduplicated against each other.
    """
    if not 2 <= length <= 4096 or not 1 <= crowd < MAX_COUNT or fan_out < 2:
        raise ValueError(
            f"length must be from 2 to 4096, crowd from 1 to below {MAX_COUNT} and fan_out above 1"
        )
    scratch = scratch or ScratchDir(docs.sparkSession, "repeats")
    rows = frames.texts(
        frames.filter_non_null_ids(docs),
        F.struct(*carry or [F.lit(0)]).alias("carried"),
    )
    carried_field = rows.schema.toNullable()["carried"]
    block_schema = DataType.fromDDL(
        "doc_ids array<long>, ends array<long>, n_bytes long, body binary"
    )
    blocks = rows.mapInArrow(
        _to_blocks, block_schema.add("carried", ArrayType(carried_field.dataType))
    )
    blocks = frames.store(
        blocks.withColumn("block", F.monotonically_increasing_id()), scratch
    )

    total_bytes = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    network = combining.CombiningNetwork.reaching(
        max(2 * frames.get_shuffle_partitions(docs), total_bytes // BUCKET_BYTES),
        fan_out,
    )
    processor = BlockProcessor(length, network)
    text_blocks = blocks.drop("carried", "n_bytes")
    count_request = combining.RequestType(
        COUNT_SCHEMA, _merge_counts, partial(_classify_counts, crowd=crowd)
    )
    match_request = combining.RequestType(
        PASSAGE_SCHEMA, _merge_passages, partial(_encode_match_ranges, length=length)
    )
    with ScratchDir(docs.sparkSession, "parcels") as work_dir:
        count_responses = frames.store(
            network.ask(
                text_blocks.mapInArrow(processor.tally, combining.MESSAGE_DDL),
                count_request,
                work_dir,
            ),
            scratch,
        )
    with ScratchDir(docs.sparkSession, "parcels") as work_dir:
        messages = _cogroup_by_block(text_blocks, count_responses).applyInArrow(
            lambda block, responses: processor.send(block, responses),
            combining.MESSAGE_DDL,
        )
        match_responses = frames.store(
            network.ask(messages, match_request, work_dir), scratch
        )

    all_responses = count_responses.withColumn("is_mark", F.lit(False)).union(
        match_responses.withColumn("is_mark", F.lit(True))
    )
    output_schema = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary, text string"
    output_schema = DataType.fromDDL(output_schema).add(carried_field)
    deduplicated = _cogroup_by_block(blocks, all_responses).applyInArrow(
        lambda block, responses: processor.cut(block, responses), output_schema
    )
    return deduplicated if carry else deduplicated.drop("carried")


def _cogroup_by_block(blocks: DataFrame, responses: DataFrame):
    """Cogroup blocks with their responses.

    Blocks expand when decompressed, so the partition count is fixed to prevent coalescing into fewer tasks.
    """
    num_partitions, responses = frames.get_shuffle_partitions(
        blocks
    ), responses.withColumnRenamed("node", "block")
    left, right = (
        df.repartition(num_partitions, "block").groupBy("block")
        for df in (blocks, responses)
    )
    return left.cogroup(right)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "text", BLOCK_BYTES):
        data, offsets = arrays.flatten(batch["text"])
        to_single_list = partial(arrays.lists, offsets=np.array([0, len(batch)]))
        body = zstandard.compress(data.tobytes(), 1)
        columns = [
            to_single_list(batch["doc_id"]),
            to_single_list(offsets[1:]),
            [len(data)],
            [body],
            to_single_list(batch["carried"]),
        ]
        yield pa.record_batch(
            columns, ["doc_ids", "ends", "n_bytes", "body", "carried"]
        )


def _unpack_block(
    blocks: pa.Table | pa.RecordBatch, row: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decompress a block and return its document ids, bytes and document offsets."""
    data = np.frombuffer(zstandard.decompress(blocks["body"][row].as_py()), np.uint8)
    return (
        blocks["doc_ids"][row].values.to_numpy(),
        data,
        np.append(0, blocks["ends"][row].values.to_numpy()),
    )


def _hash_substrings(
    uint64_windows: np.ndarray, size: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Hash the ``size``-byte substrings at ``starts``, or at every valid position if ``starts`` is omitted."""
    hashes = np.uint64(0)
    for offset in sorted({*range(0, size - 7, 8), max(size - 8, 0)}):
        words = (
            uint64_windows[offset : offset + len(uint64_windows) - size]
            if starts is None
            else uint64_windows[starts + offset]
        )
        hashes = (
            hashes ^ (words if size >= 8 else words << np.uint64(64 - 8 * size))
        ) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


class Passages(NamedTuple):
    """Byte ranges within a block, each with its shuffle key and document id (``holders``)."""

    keys: np.ndarray
    holders: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def take(self, rows: np.ndarray) -> Passages:
        return Passages(*(column[rows] for column in self))

    def texts(self, data: np.ndarray) -> pa.Array:
        return arrays.binary(
            data[arrays.concat_ranges(self.starts, self.sizes)],
            arrays.lengths_to_offsets(self.sizes),
        )

    def without_copies(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply ``_select_representatives`` in key order, materializing only one block's worth of text at a time."""
        order = np.argsort(self.keys, kind="stable")
        representatives = [np.zeros(0, np.int64)]
        inverse = np.empty_like(order)
        for low, high in arrays.chunk_row_ranges(
            arrays.lengths_to_offsets(self.sizes[order]), BLOCK_BYTES
        ):
            rows = order[low:high]
            chunk_representatives, chunk_inverse = _select_representatives(
                self.take(rows).texts(data), self.holders[rows]
            )
            inverse[rows] = chunk_inverse + sum(map(len, representatives))
            representatives.append(rows[chunk_representatives])
        return np.concatenate(representatives), inverse


@dataclass(frozen=True)
class BlockProcessor:
    """Stateless per-block processing steps. Each step recomputes the earlier requests instead of storing them."""

    length: int
    network: combining.CombiningNetwork

    def segments(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's start, window count and key. Segments are split so all windows overlap the first."""
        kmer_size = self.length // 2
        kmers_per_window = self.length - kmer_size + 1
        num_windows = max(len(data) - self.length + 1, 0)
        eligible_docs = np.flatnonzero(np.diff(offsets) >= self.length)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[
            offsets[eligible_docs + 1] - self.length + 1
        ] = True
        starts, minimizers, prev_minimizer = (
            [np.zeros(0, np.int64)],
            [np.zeros(0, np.uint64)],
            None,
        )
        for low in range(0, num_windows, HASH_BATCH_SIZE):
            high = min(low + HASH_BATCH_SIZE, num_windows)
            min_hashes = _hash_substrings(
                arrays.uint64_windows(data[low : high + self.length - 1]).copy(),
                kmer_size,
            )
            span = 1
            while span < kmers_per_window:
                step = min(span, kmers_per_window - span)
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                span = span + step
            is_run_start = arrays.run_starts(min_hashes)
            is_run_start[0], prev_minimizer = (
                min_hashes[0] != prev_minimizer,
                min_hashes[-1],
            )
            positions = np.flatnonzero(is_run_start | is_boundary[low:high])
            starts.append(low + positions)
            minimizers.append(min_hashes[positions])
        starts, minimizers = np.concatenate(starts), np.concatenate(minimizers)
        fits_in_doc = (
            starts + self.length <= offsets[np.searchsorted(offsets, starts, "right")]
        )
        counts = np.diff(starts, append=num_windows) * fits_in_doc
        num_splits = -(-counts // kmers_per_window)
        split_offsets = (
            arrays.concat_ranges(np.zeros_like(num_splits), num_splits)
            * kmers_per_window
        )
        starts, counts, keys = (
            np.repeat(column, num_splits)
            for column in (starts, counts, self.network.keys(minimizers))
        )
        return (
            starts + split_offsets,
            np.minimum(counts - split_offsets, kmers_per_window),
            keys,
        )

    def tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block_id in enumerate(batch["block"].to_pylist()):
                keys, counts = np.unique(
                    self.segments(*_unpack_block(batch, row)[1:])[2], return_counts=True
                )
                key_counts = pa.record_batch(
                    [keys, np.minimum(counts, MAX_COUNT)], schema=COUNT_SCHEMA
                )
                yield from self.network.send(block_id, key_counts).to_batches()

    def send(self, block: pa.Table, count_responses: pa.Table) -> pa.Table:
        doc_ids, data, offsets = _unpack_block(block)
        requests, _ = self._questions(doc_ids, data, offsets, count_responses)
        chunks = (
            requests.take(slice(*bounds))
            for bounds in arrays.chunk_row_ranges(
                arrays.lengths_to_offsets(requests.sizes), BLOCK_BYTES
            )
        )
        texts = pa.concat_arrays(
            [pa.array([], pa.binary()), *(chunk.texts(data) for chunk in chunks)]
        )
        return self.network.send(
            block["block"][0].as_py(),
            pa.record_batch([*requests[:2], texts], schema=PASSAGE_SCHEMA),
        )

    def cut(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        doc_ids, data, offsets = _unpack_block(block)
        starts = ends = np.zeros(0, np.int64)
        if len(responses):
            requests, decode_spans = self._questions(
                doc_ids,
                data,
                offsets,
                responses.filter(pc.invert(responses["is_mark"])),
            )
            starts, ends = decode_spans(
                combining.unpack_responses(
                    responses.filter(responses["is_mark"]), len(requests.keys)
                )
            )
        return _remove_spans(doc_ids, data, offsets, starts, ends).append_column(
            "carried", block["carried"][0].values
        )

    def _questions(
        self,
        doc_ids: np.ndarray,
        data: np.ndarray,
        offsets: np.ndarray,
        count_responses: pa.Table,
    ) -> tuple[Passages, Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]]:
        """Return a block's match requests and a function that decodes their responses into byte ranges to remove."""
        starts, window_counts, keys = self.segments(data, offsets)
        distinct_keys, key_inverse = np.unique(keys, return_inverse=True)
        freq_class = combining.unpack_responses(count_responses, len(distinct_keys))[
            key_inverse
        ]
        starts, window_counts, keys, freq_class = (
            column[freq_class != UNIQUE]
            for column in (starts, window_counts, keys, freq_class)
        )
        candidates = Passages(
            keys,
            doc_ids[np.searchsorted(offsets, starts, "right") - 1],
            starts,
            window_counts + self.length - 1,
        )
        representatives, segment_inverse = candidates.without_copies(data)

        # Send one request per representative segment, or one per window if its minimizer is a hot key.
        is_hot = freq_class[representatives] == CROWDED
        counts = np.where(is_hot, window_counts[representatives], 1)
        window_offsets = arrays.concat_ranges(np.zeros_like(counts), counts)
        hot_rows = np.flatnonzero(np.repeat(is_hot, counts))
        passages = candidates.take(np.repeat(representatives, counts))
        passage_inverse = np.arange(len(window_offsets))
        passages.starts[hot_rows] += window_offsets[hot_rows]
        hashes = _hash_substrings(
            arrays.uint64_windows(data), self.length, passages.starts[hot_rows]
        )
        passages.keys[hot_rows], passages.sizes[hot_rows] = (
            self.network.keys(hashes),
            self.length,
        )
        hot_representatives, hot_inverse = passages.take(hot_rows).without_copies(data)
        passage_inverse[hot_rows] = hot_rows[hot_representatives][hot_inverse]
        request_rows = np.flatnonzero(
            passage_inverse == np.arange(len(passage_inverse))
        )
        request_rows = request_rows[
            np.argsort(passages.keys[request_rows], kind="stable")
        ]

        def decode_spans(responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            packed_ranges = np.zeros(len(passage_inverse), np.int64)
            packed_ranges[request_rows] = responses
            match_starts, match_ends = np.divmod(
                packed_ranges[passage_inverse], 1 << MATCH_OFFSET_BITS
            )
            is_match = match_ends > 0
            low = np.full(len(representatives), 1 << MATCH_OFFSET_BITS)
            high = np.zeros(len(representatives), np.int64)
            # All windows in a segment overlap, so their matches merge into a single range.
            segment_indices = np.repeat(np.arange(len(representatives)), counts)[
                is_match
            ]
            np.minimum.at(
                low, segment_indices, (window_offsets + match_starts)[is_match]
            )
            np.maximum.at(
                high, segment_indices, (window_offsets + match_ends)[is_match]
            )
            has_span = high[segment_inverse] > 0
            return (starts + low[segment_inverse])[has_span], (
                starts + high[segment_inverse]
            )[has_span]

        return passages.take(request_rows), decode_spans


def _merge_counts(tallies: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    keys, inverse = np.unique(tallies["key"].to_numpy(), return_inverse=True)
    counts = np.minimum(
        np.bincount(inverse, tallies["count"].to_numpy()), MAX_COUNT
    ).astype(np.uint16)
    return pa.record_batch([keys, counts], schema=COUNT_SCHEMA), inverse


def _classify_counts(tallies: pa.RecordBatch, crowd: int) -> np.ndarray:
    counts = tallies["count"].to_numpy()
    return np.select([counts > crowd, counts > 1], [CROWDED, SHARED], UNIQUE)


def _merge_passages(passages: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    representatives, inverse = _select_representatives(
        passages["text"], passages["holder"].to_numpy()
    )
    order = np.argsort(passages["key"].to_numpy()[representatives], kind="stable")
    return passages.take(representatives[order]), np.argsort(order)[inverse]


def _select_representatives(
    strings: pa.Array, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the representative rows and an inverse index mapping each row to its representative.

    Each distinct string keeps one row for its earliest document and one for all later documents, if any.
    """
    codes, uniques = arrays.factorize(strings)
    min_doc_ids = np.full(len(uniques), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return np.unique(
        2 * codes + (doc_ids > min_doc_ids[codes]),
        return_index=True,
        return_inverse=True,
    )[1:]


def _encode_match_ranges(passages: pa.RecordBatch, length: int) -> np.ndarray:
    starts, ends = find_earlier_matches(
        passages["text"],
        passages["key"].to_numpy(),
        passages["holder"].to_numpy(),
        length,
    )
    return np.where(ends > 0, starts << MATCH_OFFSET_BITS | ends, 0)


def find_earlier_matches(
    strings: pa.Array, groups: np.ndarray, doc_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range spanning each string's ``length``-byte matches in same-group strings with a smaller doc id.

    Documents are dense-ranked within each group. At each level, the ranks are split into pairs of halves and the
    later half queries an index of the earlier half, so each string is compared with every earlier one exactly once.
    """
    order = np.lexsort((doc_ids, groups))
    is_group_start = arrays.run_starts(groups[order])
    global_rank = np.cumsum(is_group_start | arrays.run_starts(doc_ids[order]))
    group_offsets = arrays.run_offsets(groups[order])
    base_rank = np.repeat(global_rank[group_offsets[:-1]], np.diff(group_offsets))
    rank = global_rank - base_rank
    max_rank = (
        np.repeat(global_rank[group_offsets[1:] - 1], np.diff(group_offsets))
        - base_rank
    )
    sizes = np.diff(arrays.flatten(strings)[1])
    match_starts = sizes.copy()
    match_ends = np.zeros_like(sizes)
    for level in range(int(max_rank.max(initial=0)).bit_length()):
        paired = np.flatnonzero((rank >> level | 1) << level <= max_rank)
        rows = order[paired]
        is_later_half = (rank[paired] >> level & 1).astype(bool)
        pair_offsets = arrays.run_offsets(
            base_rank[paired] + (rank[paired] >> level + 1)
        )
        for low, high in arrays.chunk_row_ranges(
            arrays.lengths_to_offsets(sizes[rows])[pair_offsets], 2 * INDEX_BYTES
        ):
            chunk = slice(pair_offsets[low], pair_offsets[high])
            pair_ids = arrays.row_indices(pair_offsets[low : high + 1])
            chunk_rows = rows[chunk]
            is_query = is_later_half[chunk]
            index = RunIndex(
                *arrays.flatten(strings.take(chunk_rows[~is_query])),
                pair_ids[~is_query],
            )
            data, offsets = arrays.flatten(strings.take(chunk_rows[is_query]))
            hits = np.flatnonzero(
                index.matching_statistics(data, offsets, pair_ids[is_query]) >= length
            )
            query_indices = np.searchsorted(offsets, hits, "right") - 1
            np.minimum.at(
                match_starts,
                chunk_rows[is_query][query_indices],
                hits - offsets[query_indices],
            )
            np.maximum.at(
                match_ends,
                chunk_rows[is_query][query_indices],
                hits - offsets[query_indices] + length,
            )
    return match_starts, match_ends


def _remove_spans(
    doc_ids: np.ndarray,
    data: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Table:
    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate(ends[order])
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    is_span_start = arrays.run_starts(doc_indices)
    is_span_start[1:] |= starts[1:] > max_ends[:-1]
    starts, ends, doc_indices = (
        starts[is_span_start],
        max_ends[np.roll(is_span_start, -1)],
        doc_indices[is_span_start],
    )
    span_offsets = np.searchsorted(doc_indices, np.arange(len(doc_ids) + 1))

    body, kept_bytes, texts = data.tobytes(), [], []
    for row, (low, high) in enumerate(pairwise(span_offsets)):
        fragments = [
            body[start:end]
            for start, end in zip(
                [offsets[row], *ends[low:high]], [*starts[low:high], offsets[row + 1]]
            )
        ]
        kept_bytes.append(b"".join(fragments))
        texts.append(
            "".join(fragment.decode(errors="ignore") for fragment in fragments)
        )
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], ends - offsets[doc_indices]], ["start", "end"]
    )
    columns = [
        doc_ids,
        np.diff(offsets),
        arrays.lists(spans, span_offsets),
        kept_bytes,
        texts,
    ]
    return pa.table(columns, ["doc_id", "n_bytes", "spans", "kept", "text"])

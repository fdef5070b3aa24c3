"""Best-two-fit bin packing of tokenized documents into training sequences (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so bins are planned for the whole corpus from a length
histogram with at most ``capacity`` rows. Each piece is then assigned to a slot in the plan by its rank
among pieces of the same length. The pieces themselves are never collected to the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays, frames
from tickloom.llm.words import WordCache, Words, make_batch_encoder, make_word_encoder
from tickloom.operators.skew import with_rank
from tickloom.sources.scratch import ScratchDir

PLAN_SCHEMA = (
    "length long, _first long, _last long, _per_bin long, _bin long, _offset long"
)


def tokenize(
    docs: DataFrame,
    vocabulary: bytes,
    capacity: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split the result into pieces of ``capacity`` tokens plus a remainder.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit integers).
    ``vocabulary`` is a serialized ``tokenizers`` file. ``by_word`` tokenizes each distinct word only once, which
    gives the same ids if the tokenizer drops whitespace and splits on it and between letters and punctuation.
    Null text is treated as empty and yields only ``end_id``. Duplicate rows and null ids get no special handling.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = (
            WordCache(make_word_encoder(vocabulary))
            if by_word
            else make_batch_encoder(vocabulary)
        )
        for batch in arrays.slice_batches(batches, "text"):
            if by_word:
                words = Words(batch["text"], stops_apart=True)
                ids, offsets = words.expand(*encode(words.distinct))
            else:
                ids, offsets = encode(
                    [
                        text.decode(errors="replace")
                        for text in batch["text"].to_pylist()
                    ]
                )
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            row_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(token_counts[row_idx] - piece_idx * capacity, capacity)
            columns = [
                piece_idx.astype(np.int32),
                piece_idx * capacity,
                lengths,
                arrays.binary(ids, arrays.lengths_to_offsets(lengths)),
            ]
            yield pa.record_batch(
                [batch["doc_id"].take(row_idx), *columns],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return frames.texts(docs).mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def best_two_fit(
    length_counts: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Pack a histogram of item lengths into bins, returning ``(lengths in the bin, number of such bins)`` pairs.

    Each bin is filled greedily with the longest items that fit. If it then holds several items and is not full,
    its shortest item is replaced by the best-fitting pair of unpacked items, provided that leaves less free space.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(length_counts)] = list(length_counts.values())
    bins = []
    while remaining.any():
        pattern, free_space = Counter(), capacity
        while len(fitting_lengths := np.flatnonzero(remaining[: free_space + 1])):
            length = int(fitting_lengths[-1])
            pattern[length] = min(int(remaining[length]), free_space // length)
            remaining[length] -= pattern[length]
            free_space -= length * pattern[length]
        shortest = min(pattern)
        pair = (
            _find_best_pair(remaining, free_space + shortest)
            if free_space and pattern.total() > 1
            else ()
        )
        remaining[list(pattern)] += list(pattern.values())
        if sum(pair) > shortest:
            pattern = pattern - Counter([shortest]) + Counter(pair)
        num_bins = min(int(remaining[length]) // n for length, n in pattern.items())
        remaining[list(pattern)] -= [n * num_bins for n in pattern.values()]
        bins.append((pattern, num_bins))
    return bins


def _find_best_pair(remaining: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two available lengths with the largest sum up to ``free_space``, or ``()`` if no pair fits."""
    lengths = np.repeat(
        np.arange(free_space + 1), np.minimum(remaining[: free_space + 1], 2)
    )
    partner_idx = (
        np.minimum(
            np.searchsorted(lengths, free_space - lengths, "right"),
            np.arange(len(lengths)),
        )
        - 1
    )
    sums = np.where(partner_idx >= 0, lengths + lengths[partner_idx], 0)
    if not sums.any():
        return ()
    best_idx = len(sums) - 1 - np.argmax(sums[::-1])
    return int(lengths[best_idx]), int(lengths[partner_idx[best_idx]])


def pack(
    pieces: DataFrame, capacity: int = 2048, scratch: ScratchDir | None = None
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``doc_id``, ``piece`` and ``length`` up to ``capacity``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are assigned
    in a deterministic order based on their ids. Duplicate pieces and pieces with a null id each get a slot.
    Other columns are passed through, and existing ``sequence_id`` or ``offset`` columns are overwritten.
    """
    pieces = pieces.drop("sequence_id", "offset")
    materialized = frames.store(
        pieces.select("doc_id", "piece", "length", F.struct("*").alias("row")), scratch
    )
    length_counts = dict(
        materialized.groupBy("length").count().limit(capacity + 1).collect()
    )
    if not all(
        length is not None and 1 <= length <= capacity for length in length_counts
    ):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    plan, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_bins in best_two_fit(length_counts, capacity):
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            plan.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + n * num_bins - 1,
                    n,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += n * num_bins
            offset += n * length
        sequence_id += num_bins

    # Safe to broadcast: each bin pattern leaves fewer items of some length than it uses, so capacity bounds the plan.
    plan_df = F.broadcast(pieces.sparkSession.createDataFrame(plan, PLAN_SCHEMA))
    ranked = with_rank(materialized, ["length"], ["doc_id", "piece"], "rank")
    assigned = ranked.join(plan_df, "length").filter(
        F.col("rank").between(F.col("_first"), F.col("_last"))
    )
    return assigned.select(
        "row.*",
        F.expr("_bin + (rank - _first) div _per_bin").alias("sequence_id"),
        F.expr("_offset + (rank - _first) % _per_bin * length").alias("offset"),
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids``, with its pieces' ``doc_ids`` and ``offsets`` for attention masking."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )

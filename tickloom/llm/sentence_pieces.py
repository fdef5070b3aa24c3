"""Vectorized SentencePiece BPE encoding and decoding.

The distinct words of a batch are flattened into one symbol array. Each round selects the best-ranked
pair in every word (leftmost on ties), merges all selected pairs at once, and drops the words that have
no mergeable pair left. The ``sentencepiece`` package is used only to read the model file.

A word needs one round per merge, so long words are split into overlapping windows. The result is still
exact: a piece sequence is the encoding of its text if and only if every adjacent pair is the encoding of its
own text, so two encodings can be spliced wherever they have the same piece at the same position.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays, frames
from tickloom.llm.words import is_utf8_char_start

SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "
CODE_POINTS = 0x110000
NO_PAIR = 1 << 30
SLOT_BITS = 19
WINDOW, OVERLAP = 128, 40
CACHED_WINDOWS = 1024


class PieceModel:
    """Lookup tables for a BPE model with byte fallback whose only normalization is adding a leading space."""

    def __init__(self, model_proto: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        all_ids = range(processor.get_piece_size())
        pieces = [
            piece.replace(SPACE_MARK, " ")
            for piece in processor.id_to_piece(list(all_ids))
        ]
        self.begin = processor.bos_id()
        self.end = processor.eos_id()
        self.is_control = np.array([processor.is_control(n) for n in all_ids])
        self.byte_ids = np.array([n for n in all_ids if processor.is_byte(n)])
        special_ids = {
            processor.unk_id(),
            *self.byte_ids.tolist(),
            *np.flatnonzero(self.is_control).tolist(),
        }
        vocab = {piece: n for n, piece in enumerate(pieces) if n not in special_ids}
        is_supported = (
            processor.normalize("  Ａ\tb ") == "▁▁▁Ａ\tb▁" and len(self.byte_ids) == 256
        )
        if not is_supported or any(
            " " in piece.lstrip(" ") or not vocab.keys() >= set(piece)
            for piece in vocab
        ):
            raise ValueError(
                "the model must have byte fallback, no normalization and no pieces across words"
            )

        # Out-of-vocabulary characters get symbol ids past the end of the vocabulary and never merge.
        self.size = len(pieces)
        self.characters = {
            ord(piece): n for piece, n in vocab.items() if len(piece) == 1
        }
        ranks = np.unique(
            [-processor.get_score(n) for n in all_ids], return_inverse=True
        )[1]
        splits = (
            (piece[:i], piece[i:], n)
            for piece, n in vocab.items()
            for i in range(1, len(piece))
        )
        pairs = sorted(
            (self._key(vocab[a], vocab[b]), ranks[n], n)
            for a, b, n in splits
            if a in vocab and b in vocab
        )
        self.pair_keys, self.pair_ranks, self.pair_ids = np.array(
            [*pairs, (1 << 62, NO_PAIR, 0)]
        ).T.copy()
        # Hash table of indices into the sorted pairs. Slots with a collision hold -1.
        pair_slots = self._slot(self.pair_keys)
        self.slots = np.zeros(1 << SLOT_BITS, np.int32)
        self.slots[pair_slots] = np.where(
            np.bincount(pair_slots)[pair_slots] > 1, -1, np.arange(len(pair_slots))
        )
        self.neighbours = np.unique(
            [
                self._key(vocab[a], vocab[b])
                for piece in vocab
                for a, b in pairwise(piece)
            ]
        )

        surfaces = [
            b"" if is_control else piece.encode()
            for piece, is_control in zip(pieces, self.is_control)
        ]
        surfaces[processor.unk_id()] = UNKNOWN_SURFACE.encode()
        for byte_value, n in enumerate(self.byte_ids):
            surfaces[n] = bytes([byte_value])
        # The second half of the table holds each piece's start-of-text form, without the space added by encoding.
        initial_surfaces = [
            text.removeprefix(b" ") if n not in special_ids else text
            for n, text in enumerate(surfaces)
        ]
        self.surfaces = pa.array(surfaces + initial_surfaces)

    def _key(self, left, right):
        return left * (self.size + CODE_POINTS) + right

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return keys * 0x61C8864680B583EB >> 64 - SLOT_BITS & (1 << SLOT_BITS) - 1

    def _pairs(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's merge rank (``NO_PAIR`` if it cannot be merged) and merged piece id."""
        keys = self._key(left, right)
        indices = self.slots.take(self._slot(keys))
        collisions = np.flatnonzero(indices < 0)
        indices[collisions] = np.searchsorted(self.pair_keys, keys[collisions])
        return np.where(
            self.pair_keys.take(indices) == keys, self.pair_ranks.take(indices), NO_PAIR
        ), self.pair_ids.take(indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts into flat token ids and per-text offsets, without BOS and EOS tokens."""
        data, offsets = arrays.flatten(pc.replace_substring(texts, SPACE_MARK, " "))
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + arrays.lengths_to_offsets(non_empty)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        word_bounds = np.flatnonzero(is_boundary)
        codes, distinct_words = arrays.factorize(arrays.binary(data, word_bounds))
        tokens = self.encode_words(distinct_words).take(codes)
        return tokens.values.to_numpy(), tokens.offsets.to_numpy()[
            np.searchsorted(word_bounds, offsets)
        ].astype(np.int64)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be valid UTF-8 and are encoded as is, with leading spaces."""
        data, offsets = arrays.flatten(words)
        offsets = arrays.lengths_to_offsets(is_utf8_char_start(data))[offsets]
        codes, code_points = arrays.factorize(
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        )
        symbols = np.array(
            [self.characters.get(cp, self.size + cp) for cp in code_points.to_pylist()],
            np.int64,
        )
        symbols = symbols[codes]
        # Two characters that are not adjacent in any piece can never merge, so split the word between them.
        keys = self._key(symbols[:-1], symbols[1:])
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self.neighbours[np.searchsorted(self.neighbours[:-1], keys)] != keys
        )
        is_boundary[offsets] = True
        merged = self._merge(symbols, np.flatnonzero(is_boundary))

        oov_positions = np.flatnonzero(merged >= self.size)
        fallback_bytes = [
            chr(symbol - self.size).encode()
            for symbol in merged[oov_positions].tolist()
        ]
        counts = (merged >= 0).astype(np.int64)
        counts[oov_positions] = list(map(len, fallback_bytes))
        ids = np.repeat(merged, counts)
        ids[ids >= self.size] = self.byte_ids[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        return arrays.lists(
            ids.astype(np.uint32), arrays.lengths_to_offsets(counts)[offsets]
        )

    def _merge(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Apply all merges, returning each final piece id at the position of its first character and -1 elsewhere."""
        stride = WINDOW - OVERLAP
        counts = np.maximum(-(-(np.diff(bounds) - OVERLAP) // stride), 1)
        word_starts = np.repeat(bounds[:-1], counts)
        window_starts = arrays.concat_ranges(np.zeros_like(counts), counts) * stride
        lengths = np.minimum(np.repeat(np.diff(bounds), counts) - window_starts, WINDOW)
        positions = arrays.concat_ranges(word_starts + window_starts, lengths)
        offsets = arrays.lengths_to_offsets(lengths)
        windows = self._rounds(symbols[positions], lengths)
        in_first_window = np.repeat(window_starts == 0, lengths)
        merged = np.empty_like(symbols)
        merged[positions[in_first_window]] = windows[in_first_window]

        @lru_cache(CACHED_WINDOWS)
        def merge_window(window_bytes: bytes) -> np.ndarray:
            window = np.frombuffer(window_bytes, symbols.dtype)
            return self._rounds(window, np.array([len(window)]))

        for i in np.flatnonzero(window_starts):
            word, window = (
                slice(word_starts[i], None),
                windows[offsets[i] : offsets[i + 1]],
            )
            _merge_next_window(
                merged[word], symbols[word], int(window_starts[i]), window, merge_window
            )
        return merged

    def _rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run BPE on concatenated words of the given ``lengths``, merging each word's best pair per round."""
        merged = symbols.copy()
        positions = np.flatnonzero(np.repeat(lengths > 1, lengths))
        lengths = lengths[lengths > 1]
        while len(positions):
            symbols = merged[positions]
            offsets = arrays.lengths_to_offsets(lengths)
            ranks, pair_ids = self._pairs(symbols, np.roll(symbols, -1))
            ranks[offsets[1:] - 1] = NO_PAIR
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(positions)), offsets[:-1]
            )
            can_merge = best >> 32 != NO_PAIR
            left = best[can_merge] & 0xFFFFFFFF
            merged[positions[left]], merged[positions[left + 1]] = pair_ids[left], -1
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[left + 1] = False
            positions = positions[keep_mask]
            lengths = lengths[can_merge] - 1
        return merged

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each row of token ids to text. Each byte piece that is not part of valid UTF-8 becomes U+FFFD."""
        if len(ids) and ids.max() >= self.size:
            raise ValueError(f"id {ids.max()} is not in the vocabulary")
        is_control = self.is_control[ids]
        surface_ids = ids.astype(np.int64)
        content_positions = np.append(np.flatnonzero(~is_control), len(ids))
        first_content = content_positions[
            np.searchsorted(content_positions, offsets[:-1])
        ]
        surface_ids[first_content[first_content < offsets[1:]]] += self.size
        data, byte_offsets = arrays.flatten(self.surfaces.take(surface_ids))
        # Split at control tokens, since bytes on opposite sides of one must not combine into a character.
        bounds = np.union1d(offsets, np.flatnonzero(is_control))
        data = data.tobytes()
        parts = [
            _decode_utf8_lossy(data[start:end])
            for start, end in pairwise(byte_offsets[bounds].tolist())
        ]
        return [
            "".join(parts[start:end])
            for start, end in pairwise(np.searchsorted(bounds, offsets).tolist())
        ]


def _merge_next_window(
    merged: np.ndarray,
    symbols: np.ndarray,
    start: int,
    window: np.ndarray,
    merge_fn: Callable[[bytes], np.ndarray],
) -> None:
    """Splice the ``window`` beginning at ``start`` into ``merged``, which is filled up to ``start + OVERLAP``.

    In periodic text the two encodings may be misaligned and share no piece. In that case the window is
    re-encoded from progressively earlier piece boundaries.
    """
    overlap_end = start + OVERLAP
    end = start + len(window)
    backoff = 0
    while start:
        overlap = merged[start:overlap_end]
        matches = np.flatnonzero((overlap == window[: len(overlap)]) & (overlap >= 0))
        if len(matches):
            start = start + matches[0]
            window = window[matches[0] :]
            break
        start = max(start - backoff, 0)
        backoff = 2 * backoff + 1
        while merged[start] < 0:
            start -= 1
        window = merge_fn(symbols[start:end].tobytes())
    merged[start:end] = window


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


def encode(docs_df: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``: little-endian 32-bit token ids between BOS and EOS.

    Null text is treated as empty and yields only BOS and EOS. Malformed UTF-8 is replaced first. Duplicate
    rows and rows with a null id are encoded like any other.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "text"):
            ids, offsets = model.encode(batch["text"])
            with_bos_eos = np.insert(
                ids,
                np.repeat(offsets, 2)[1:-1],
                np.tile([model.begin, model.end], len(batch)),
            )
            packed = arrays.binary(
                with_bos_eos.astype("<u4", copy=False),
                offsets + 2 * np.arange(len(offsets)),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed})

    sanitized_df = docs_df.select(
        "doc_id", F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    )
    return frames.texts(sanitized_df).mapInArrow(
        encode_batches, "doc_id long, ids binary"
    )


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Replace the ``ids`` column produced by ``encode`` with the decoded ``text``. Null ids decode to empty text.

    Other columns are passed through, except that an existing ``text`` column is replaced.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "ids"):
            data, offsets = arrays.flatten(batch["ids"])
            texts = pa.array(model.decode(data.view("<u4"), offsets // 4), pa.string())
            yield batch.drop_columns("ids").append_column("text", texts)

    input_df = encoded_df.drop("text").withColumn("ids", F.coalesce("ids", F.lit(b"")))
    return input_df.mapInArrow(
        decode_batches, input_df.drop("ids").schema.toNullable().add("text", "string")
    )

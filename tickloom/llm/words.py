"""Split and tokenize batches of texts by word. A word is a maximal run of bytes other than ASCII whitespace."""

from __future__ import annotations

import hashlib
import os
import threading
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickloom.llm import arrays

WHITE_SPACE = b" \t\n\v\f\r"
MAX_CACHE_BYTES = 16 << 20
WORDS_PER_CALL = 256
WORD_SEPARATOR = " ~"
EMPTY_IDS = pa.array([], pa.list_(pa.uint32()))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


class Words:
    """Dictionary-encoded words of a batch of texts, so per-word work runs once per entry in ``distinct``.

    If ``stops_apart`` is set, a period or comma after an ASCII letter starts a new word.
    """

    def __init__(self, texts: pa.Array, stops_apart: bool = False):
        self.data, self.byte_offsets = arrays.flatten(texts)
        self.solid = ~is_space(self.data)
        is_boundary = np.zeros(len(self.data) + 1, bool)
        if stops_apart:
            is_letter = (self.data | 0x20) - np.uint8(ord("a")) < 26
            is_boundary[1:-1] = is_letter[:-1] & (
                (self.data[1:] == ord(".")) | (self.data[1:] == ord(","))
            )
        is_boundary[self.byte_offsets] = True
        prev_in_word = np.append(False, self.solid)
        next_in_word = np.append(self.solid, False)
        starts = np.flatnonzero(next_in_word & (~prev_in_word | is_boundary))
        ends = np.flatnonzero(prev_in_word & (~next_in_word | is_boundary))
        self.offsets = np.searchsorted(starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)
        joined = np.frombuffer(
            self.data.tobytes().translate(None, WHITE_SPACE), np.uint8
        )
        self.codes, self.distinct = arrays.factorize(
            arrays.binary(joined, arrays.lengths_to_offsets(ends - starts))
        )

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes of each text that are set in ``mask``."""
        return arrays.row_sums(mask.view(np.uint8), self.byte_offsets)

    def characters(self) -> np.ndarray:
        """Count the code points in each text, excluding ASCII whitespace."""
        return self.count_bytes(self.solid & is_utf8_char_start(self.data))

    def expand(self, values_per_word: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word with its list in ``values_per_word`` and return the flat values and per-text offsets."""
        expanded = values_per_word.take(self.codes)
        return expanded.values.to_numpy(), expanded.offsets.to_numpy()[
            self.offsets
        ].astype(np.int64)

    def repeated(self, ngram_size: int = 3) -> np.ndarray:
        """Count the words of each text that are part of an n-gram occurring more than once in that text."""
        text_idx = arrays.row_indices(self.offsets)
        starts = np.flatnonzero(
            np.arange(len(text_idx)) + ngram_size <= self.offsets[text_idx + 1]
        )
        keys = text_idx[starts]
        for step in range(ngram_size):
            keys, _ = arrays.factorize(
                keys * len(self.distinct) + self.codes[starts + step]
            )
            is_duplicate = np.bincount(keys)[keys] > 1
            keys = keys[is_duplicate]
            starts = starts[is_duplicate]
        covered = np.zeros(len(text_idx), np.uint8)
        for step in range(ngram_size):
            covered[starts + step] = 1
        return arrays.row_sums(covered, self.offsets)


def count_repeated_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines of each text that duplicate an earlier line of that text."""
    non_blank_lines = (
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.to_pylist()
    )
    return np.array(
        [len(lines) - len(set(lines)) for lines in non_blank_lines], np.int64
    )


def _load_tokenizer(vocabulary: bytes) -> Tokenizer:
    """Load a tokenizer once per vocabulary and worker, since every new instance leaks its internal cache."""
    # Each task gets its own copy of this module, so cache on the worker thread, which outlives the task.
    cache = vars(threading.current_thread()).setdefault("tickloom_tokenizers", {})
    key = hashlib.sha256(vocabulary).digest()
    if key not in cache:
        cache[key] = Tokenizer.from_buffer(vocabulary)
    return cache[key]


def make_batch_encoder(
    vocabulary: bytes,
) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Build a single-threaded encoder from texts to flat token IDs and offsets, without special tokens.

    ``vocabulary`` is the content of a ``tokenizers`` file.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = _load_tokenizer(vocabulary)

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        token_ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        offsets = arrays.lengths_to_offsets(list(map(len, token_ids)))
        return (
            np.fromiter(chain.from_iterable(token_ids), np.uint32, offsets[-1]),
            offsets,
        )

    return encode


def make_word_encoder(vocabulary: bytes) -> Callable[[pa.Array], pa.ListArray]:
    """Build an encoder from words to token IDs, encoding each word with a leading space.

    ``vocabulary`` is the content of a ``tokenizers`` file that must not merge tokens across a space.
    """
    encode = make_batch_encoder(vocabulary)
    (separator_id,), _ = encode([WORD_SEPARATOR])

    def encode_chunk(words: np.ndarray) -> pa.ListArray:
        # Encoding one delimited string is twice as fast as encoding each word separately.
        # Fall back to per-word encoding if a word contains the separator token.
        ids, _ = encode(
            [
                " "
                + f"{WORD_SEPARATOR} ".encode().join(words).decode(errors="replace")
                + WORD_SEPARATOR
            ]
        )
        ends = np.flatnonzero(ids == separator_id)
        if len(ends) != len(words):
            return arrays.lists(
                *encode([" " + word.decode(errors="replace") for word in words])
            )
        return arrays.lists(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def encode_words(words: pa.Array) -> pa.ListArray:
        words = words.to_numpy(zero_copy_only=False)
        chunks = (
            encode_chunk(words[i : i + WORDS_PER_CALL])
            for i in range(0, len(words), WORDS_PER_CALL)
        )
        return pa.concat_arrays([EMPTY_IDS, *chunks])

    return encode_words


class WordCache:
    """Cache the token IDs of distinct words for several encoders, encoding only the cache misses.

    Holds the first ``MAX_CACHE_BYTES`` of words seen, which include the frequent ones, and never evicts.
    """

    def __init__(self, *encoders: Callable[[pa.Array], pa.ListArray]):
        self.encoders = encoders
        self.words = pa.array([], pa.binary())
        self.ids = [EMPTY_IDS] * len(encoders)

    def __call__(self, distinct_words: pa.Array) -> list[pa.ListArray]:
        input_idx = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self.words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        all_ids = [
            pa.concat_arrays([ids, encode(new_words)])
            for ids, encode in zip(self.ids, self.encoders)
        ]
        if self.words.nbytes + new_words.nbytes <= MAX_CACHE_BYTES:
            self.words, self.ids = pa.concat_arrays([self.words, new_words]), all_ids
        return [ids.take(cache_idx) for ids in all_ids]

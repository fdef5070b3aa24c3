"""Encode text with a ``tokenizers`` file, caching token ids so each distinct segment is tokenized only once.

Byte-level BPE pre-tokenizes text with a fixed pattern. Two kinds of position are split points in any
context: before the last whitespace character preceding a word, and between a letter and a period or
comma. A segment between these split points has the same token ids wherever it occurs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tickloom.llm import arrays
from tickloom.llm.words import WORDS_PER_CALL, WordCache, make_batch_encoder

# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class TextEncoder:
    """Encoder built once from a tokenizer file's bytes. Encodes whole texts unless it is a plain byte-level BPE."""

    def __init__(self, vocabulary: bytes):
        self.vocabulary = vocabulary
        self.token_bytes = None
        config = json.loads(vocabulary)
        if not _is_plain_byte_level_bpe(config):
            return
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        # The tokenizer file stores each byte of a regular token as one character.
        tokens = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        } | added_tokens
        self.token_bytes = np.zeros(max(tokens) + 1, np.int32)
        self.token_bytes[list(tokens)] = list(map(len, tokens.values()))
        self.opens_word = np.arange(256) > 0x20
        self.opens_word[
            [*UNICODE_SPACE_LEAD_BYTES, *(token[0] for token in added_tokens.values())]
        ] = False

    def open(self) -> Encoder:
        """Return a per-task function that encodes texts (valid UTF-8 bytes) to flat token ids and offsets."""
        encode = make_batch_encoder(self.vocabulary)
        if self.token_bytes is None:
            return lambda texts: encode(texts.cast(pa.string()).to_pylist())
        cache = WordCache(lambda segments: self._ids_of(segments, encode))

        def encode_by_segment(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            data, offsets = arrays.flatten(texts)
            is_split = self._before_words(data, offsets)
            is_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
            is_split[1:-1] |= is_letter & (
                (data[1:] == ord(".")) | (data[1:] == ord(","))
            )
            is_split[offsets] = True
            bounds = np.flatnonzero(is_split)
            codes, distinct = arrays.factorize(arrays.binary(data, bounds))
            ids = cache(distinct)[0].take(codes)
            return ids.values.to_numpy(), ids.offsets.to_numpy()[
                np.searchsorted(bounds, offsets)
            ].astype(np.int64)

        return encode_by_segment

    def _before_words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of spaces and newlines followed by a word in the same row, with an extra slot for the end."""
        mask = np.zeros(len(data) + 1, bool)
        mask[:-2] = (
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        ) & self.opens_word[data[1:]]
        mask[offsets[1:] - 1] = False
        return mask

    def _ids_of(self, segments: pa.Array, encode: Callable) -> pa.ListArray:
        """Encode segments, concatenating those that start at a split point because longer inputs tokenize faster."""
        data, offsets = arrays.flatten(segments)
        joins_previous = self._before_words(data, offsets)[offsets[:-1]]
        joins_previous[::WORDS_PER_CALL] = False
        texts = (
            arrays.binary(data, offsets[np.append(~joins_previous, True)])
            .cast(pa.string())
            .to_pylist()
        )
        ids = np.concatenate(
            [np.zeros(0, np.uint32), *(encode([text])[0] for text in texts)]
        )
        return arrays.lists(
            ids,
            np.searchsorted(arrays.lengths_to_offsets(self.token_bytes[ids]), offsets),
        )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    pretokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        (
            pretokenizer.get("type"),
            pretokenizer.get("add_prefix_space"),
            model.get("type"),
        )
        == ("ByteLevel", False, "BPE")
        and pretokenizer.get("use_regex", True)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(map(config.get, ("normalizer", "truncation", "padding")))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        )
    )

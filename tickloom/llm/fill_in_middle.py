"""Fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), applied to UTF-8 bytes without decoding.

Split points are sampled in code points and applied as byte offsets. A sparse index converts between the two.
It stores only multibyte characters, so a split costs one binary search and ASCII text adds no overhead.
Every random value is a hash of the seed and the ``doc_id``, so task retries produce the same output.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays, frames

UNITS = ("code_points", "bytes")
SCHEMA = (
    "doc_id long, n long, form string, prefix_chars long, middle_chars long, prefix_bytes long, middle_bytes long, "
    "text string"
)


class SentinelTokens(NamedTuple):
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def checked(self) -> SentinelTokens:
        """Reject markers that could match accidentally at a boundary with the text or another marker."""
        nested = any(left in right for left, right in permutations(self, 2))
        overlaps = any(
            left.endswith(right[:n])
            for left, right in product(self, self)
            for n in range(1, len(right))
        )
        if nested or overlaps:
            raise ValueError(
                f"markers must not contain or overlap one another or themselves, got {self}"
            )
        return self


class MultibyteIndex:
    """Index of the multibyte characters in valid UTF-8: byte offsets, code point offsets and cumulative extra bytes."""

    def __init__(self, data: np.ndarray):
        self.byte_places = np.flatnonzero(data >= 0xC0)
        lead_bytes = data[self.byte_places]
        self.excess_before = arrays.lengths_to_offsets(
            1 + (lead_bytes >= 0xE0).astype(np.int64) + (lead_bytes >= 0xF0)
        )
        self.char_places = self.byte_places - self.excess_before[:-1]

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        """Convert code point offsets to byte offsets."""
        return (
            char_offsets
            + self.excess_before[np.searchsorted(self.char_places, char_offsets)]
        )

    def to_chars(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets, rounding down to a character boundary."""
        n_multibyte = np.searchsorted(self.byte_places, byte_offsets)
        # Clamp, because an offset inside a character would also subtract the continuation bytes after it.
        return np.maximum(
            byte_offsets - self.excess_before[n_multibyte],
            np.append(0, self.char_places)[n_multibyte],
        )


def transform(
    docs: DataFrame,
    seed: int = 1,
    percent: int = 90,
    spm_percent: int = 20,
    markers: SentinelTokens = SentinelTokens(),
    unit: str = "code_points",
) -> DataFrame:
    """Split about ``percent`` percent of the texts at two points and move the middle to the end, adding markers.

    ``form`` is ``spm`` for ``spm_percent`` percent of the split texts, ``psm`` (prefix, suffix, middle) for the
    rest, and ``plain`` for unsplit texts. The output also includes ``n``, the text length in code points, and
    the prefix and middle lengths, which are null for plain texts. Split points are sampled uniformly over
    ``unit``; one that falls inside a character is moved back to the start of that character.

    A text stays plain if it is null or empty, contains a marker or has a null ``doc_id``. Invalid UTF-8 is
    replaced with U+FFFD. Duplicate rows produce identical output, and equal split points give an empty middle.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}, got {unit!r}")
    prefix_marker, suffix_marker, middle_marker = (
        marker.encode() for marker in markers.checked()
    )

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "text"):
            data, offsets = arrays.flatten(batch["text"])
            index = MultibyteIndex(data)
            char_offsets = index.to_chars(offsets)
            unit_offsets = offsets if unit == "bytes" else char_offsets
            random_values = np.stack(
                [batch["one"].to_numpy(), batch["other"].to_numpy()]
            )
            splits = unit_offsets[:-1] + np.sort(
                random_values % (np.diff(unit_offsets) + 1), axis=0
            )
            char_starts = np.vstack(
                [
                    char_offsets[:-1],
                    index.to_chars(splits) if unit == "bytes" else splits,
                ]
            )
            byte_starts = index.to_bytes(char_starts)

            segments = arrays.binary(data, np.append(byte_starts.T, len(data)))
            prefix, middle, suffix = (
                segments.take(np.arange(i, len(segments), 3)) for i in range(3)
            )
            prefix = _concat_binary(prefix_marker, prefix)
            suffix = _concat_binary(suffix_marker, suffix)
            is_plain = pc.equal(batch["form"], "plain")
            is_spm = pc.equal(batch["form"], "spm")
            fim_text = _concat_binary(
                pc.if_else(is_spm, suffix, prefix),
                pc.if_else(is_spm, prefix, suffix),
                middle_marker,
                middle,
            )
            text = pc.if_else(is_plain, batch["text"], fim_text).view(pa.string())
            null_mask = is_plain.to_numpy(zero_copy_only=False)
            lengths = [
                pa.array(row, mask=null_mask)
                for row in (
                    *np.diff(char_starts, axis=0),
                    *np.diff(byte_starts, axis=0),
                )
            ]
            columns = [
                batch["doc_id"],
                np.diff(char_offsets),
                batch["form"],
                *lengths,
                text,
            ]
            yield pa.record_batch(
                columns, [field.split()[0] for field in SCHEMA.split(",")]
            )

    split_rand1, split_rand2, fim_rand, form_rand = (
        frames.seeded_random_uint32(seed, i) for i in range(4)
    )
    text = F.col("text").cast("string")
    has_marker = (
        text.contains(markers.prefix)
        | text.contains(markers.suffix)
        | text.contains(markers.middle)
    )
    should_split = (fim_rand % 100 < percent) & (text != "") & ~has_marker
    form = F.when(
        should_split, F.when(form_rand % 100 < spm_percent, "spm").otherwise("psm")
    ).otherwise("plain")
    prepared = frames.sanitize_texts(docs).withColumns(
        {"form": form, "one": split_rand1, "other": split_rand2}
    )
    return prepared.fillna(0, ["one", "other"]).mapInArrow(transform_batches, SCHEMA)


def restore(
    text: Column | str = "text",
    form: Column | str = "form",
    markers: SentinelTokens = SentinelTokens(),
) -> Column:
    """Invert ``transform``, reconstructing the original text from only the transformed text and its form."""
    text, form = (
        F.col(column) if isinstance(column, str) else column for column in (text, form)
    )
    is_psm = form == "psm"
    first_marker = F.when(is_psm, markers.prefix).otherwise(markers.suffix)
    second_marker = F.when(is_psm, markers.suffix).otherwise(markers.prefix)

    def substring_before(column: Column, marker: Column) -> Column:
        return F.call_function("substring_index", column, marker, F.lit(1))

    def substring_after(column: Column, marker: Column) -> Column:
        return F.call_function("substring_index", column, marker, F.lit(-1))

    leading = substring_after(substring_before(text, second_marker), first_marker)
    rest = substring_after(text, second_marker)
    trailing = substring_before(rest, F.lit(markers.middle))
    middle = substring_after(text, F.lit(markers.middle))
    restored = F.when(is_psm, F.concat(leading, middle, trailing)).otherwise(
        F.concat(trailing, middle, leading)
    )
    return F.when(form == "plain", text).otherwise(restored)


def _concat_binary(*parts: bytes | pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")

"""A run-length compressed index (r-index) over short strings, with matching statistics queries.

The index stores the run-length encoded Burrows-Wheeler transform (BWT) of the strings and samples
the suffix array only at run boundaries (Gagie, Navarro and Prezza, 2018). Patterns are matched
from right to left, vectorized across all patterns (Boucher et al., 2021).

Every string and pattern has a scope id that is encoded in its symbols. A pattern therefore matches
only strings in the same scope, which lets one index serve many small collections at once.
"""

from __future__ import annotations

import numpy as np

from tickloom.llm import arrays

SYMBOL_BITS = 9


def suffix_array(
    symbols: np.ndarray, scopes: np.ndarray, suffix_lengths: np.ndarray
) -> np.ndarray:
    """Build a suffix array by prefix doubling, ordered by scope, then symbols up to the 0 terminator, then position.

    ``suffix_lengths`` holds the distance from each position to its terminator.
    """
    size = len(symbols)
    position_bits = size.bit_length()
    prefix_length = (63 - position_bits - int(scopes.max()).bit_length()) // SYMBOL_BITS
    padded = np.append(symbols, np.zeros(prefix_length, symbols.dtype))
    keys = scopes
    for i in range(prefix_length):
        keys = keys << SYMBOL_BITS | padded[i : i + size] * (suffix_lengths > i)
    keys = np.sort(keys << position_bits | np.arange(size))
    suffixes = keys & ((1 << position_bits) - 1)
    rows = np.arange(size)
    is_group_start = arrays.run_starts(keys >> position_bits) | (
        suffix_lengths[suffixes] < prefix_length
    )
    rank = np.empty(size, np.int64)
    while True:
        rank[suffixes[rows]] = np.maximum.accumulate(rows * is_group_start)
        rows = rows[~(is_group_start & np.append(is_group_start[1:], True))]
        if not len(rows):
            return suffixes
        tied = suffixes[rows]
        keys = rank[tied] * size + rank[tied + prefix_length]
        by_key = np.argsort(keys)
        suffixes[rows] = tied[by_key]
        is_group_start = arrays.run_starts(keys[by_key])
        prefix_length *= 2


class RunIndex:
    """An r-index over a non-empty set of strings, given as ``data`` and ``offsets``, each with a small scope id."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, scopes: np.ndarray):
        lengths = np.diff(offsets) + 1
        symbols = np.insert(data.astype(np.int16) + 1, offsets[1:], 0)
        self.size = len(symbols)
        symbol_scopes = np.repeat(scopes, lengths)
        self.remaining = np.repeat(np.cumsum(lengths) - 1, lengths) - np.arange(
            self.size
        )
        self.text = arrays.uint64_windows(symbols.astype(np.uint8))

        suffixes = suffix_array(symbols, symbol_scopes, self.remaining)
        bwt = symbol_scopes[suffixes] << SYMBOL_BITS | symbols[suffixes - 1]
        run_bounds = arrays.run_offsets(bwt)
        # Sort runs by (symbol, row), with a sentinel run at each end.
        self.row_bits = self.size.bit_length()
        keys = np.sort(bwt[run_bounds[:-1]] << self.row_bits | run_bounds[:-1])
        run_starts = keys & ((1 << self.row_bits) - 1)
        run_lengths = np.zeros(self.size, np.int64)
        run_lengths[run_bounds[:-1]] = np.diff(run_bounds)
        run_lengths = run_lengths[run_starts]
        self.keys = np.concatenate([[-1], keys, [np.iinfo(np.int64).max]])
        self.length = np.pad(run_lengths, 1)
        self.mapped = arrays.lengths_to_offsets(self.length)
        self.head_sample = np.pad(suffixes[run_starts], 1)
        self.tail_sample = np.pad(suffixes[run_starts + run_lengths - 1], 1)

    def matching_statistics(
        self, data: np.ndarray, offsets: np.ndarray, scopes: np.ndarray
    ) -> np.ndarray:
        """Return, for each pattern byte, the length of the longest indexed substring that starts there."""
        match_lengths = np.zeros(len(data), np.int64)
        cursor, stop, scope = offsets[1:], offsets[:-1], scopes << SYMBOL_BITS
        row, text_pos, match_len = (np.zeros(len(cursor), np.int64) for _ in range(3))
        while True:
            active = cursor > stop
            if not active.all():
                cursor, stop, scope, row, text_pos, match_len = (
                    arr[active]
                    for arr in (cursor, stop, scope, row, text_pos, match_len)
                )
            if not len(cursor):
                return match_lengths
            cursor = cursor - 1
            symbol = scope + data[cursor] + 1
            key = symbol << self.row_bits | row
            run = np.searchsorted(self.keys, key, "right") - 1
            run_offset = key - self.keys[run]
            misses = np.flatnonzero((run_offset >= self.length[run]) | (match_len == 0))
            jump_state = (
                self._jump(
                    symbol[misses], run[misses], text_pos[misses], match_len[misses]
                )
                if len(misses)
                else None
            )
            row, text_pos, match_len = (
                self.mapped[run] + run_offset,
                text_pos - 1,
                match_len + 1,
            )
            if jump_state:
                row[misses], text_pos[misses], match_len[misses] = jump_state
            match_lengths[cursor] = match_len

    def _jump(self, symbol, run, text_pos, match_len):
        """Resume from the nearest run boundary of ``symbol`` above or below, whichever keeps the longer match."""
        lcp_above = self._shared(text_pos, self.tail_sample[run], match_len)
        lcp_below = self._shared(text_pos, self.head_sample[run + 1], match_len)
        lcp_above[self.keys[run] >> self.row_bits != symbol] = -1
        lcp_below[self.keys[run + 1] >> self.row_bits != symbol] = -1
        use_above = lcp_above >= lcp_below
        match_len = np.maximum(lcp_above, lcp_below) + 1
        sample = np.where(use_above, self.tail_sample[run], self.head_sample[run + 1])
        return (
            (self.mapped[run + 1] - use_above) * (match_len > 0),
            (sample - 1) * (match_len > 0),
            match_len,
        )

    def _shared(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of text positions, capped at ``limit``."""
        limit = np.minimum(limit, self.remaining[right])
        lcp = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limit)
        while len(active):
            diff_bits = (
                self.text[left[active] + lcp[active]]
                ^ self.text[right[active] + lcp[active]]
            )
            lcp[active] += (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            )
            active = active[(diff_bits == 0) & (lcp[active] < limit[active])]
        return np.minimum(lcp, limit)

"""Importance resampling toward a target text distribution, using hashed n-grams (Xie et al., 2023).

The first pass counts corpus and target features per hash bucket and computes the log ratio of their
relative frequencies. The second pass weights each document by the sum of its features' log ratios.
Adding Gumbel noise and taking the top scores yields a sample without replacement.
Log ratios and scores are fixed-point integers (thousandths), so sums are exact and can be radix sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays, frames, radix_sort
from tickloom.sources.scratch import ScratchDir

NUM_BUCKETS = 10_000
MAX_NGRAM = 3
SCALE = 1000
# Small enough that the intermediate arrays for one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 20
# A word is a run of ASCII alphanumeric or non-ASCII characters.
IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
SEPARATOR_BYTES = bytes(np.flatnonzero(~IS_WORD_BYTE).tolist())


class HashedNgrams:
    """N-grams of up to ``longest`` words in a batch of texts, each hashed by the CRC-32 of its space-joined words.

    The n-gram strings are never materialized. The CRC of a concatenation is the suffix's CRC XOR a linear
    function of the prefix's CRC. That function depends only on the suffix length and takes four table lookups.
    """

    def __init__(self, texts: pa.Array, num_buckets: int, longest: int):
        data, byte_offsets = arrays.flatten(texts)
        is_word = IS_WORD_BYTE[data]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[byte_offsets] = True
        word_before = np.append(False, is_word)
        word_after = np.append(is_word, False)
        starts = np.flatnonzero(word_after & (~word_before | is_boundary))
        ends = np.flatnonzero(word_before & (~word_after | is_boundary))
        word_bytes = np.frombuffer(
            data.tobytes().lower().translate(None, SEPARATOR_BYTES), np.uint8
        )
        self._codes, distinct_words = arrays.factorize(
            arrays.binary(word_bytes, arrays.lengths_to_offsets(ends - starts))
        )
        self._words = distinct_words.to_numpy(zero_copy_only=False)
        self._buckets = num_buckets
        self._longest = longest
        self.offsets = np.searchsorted(starts, byte_offsets)

    def __iter__(self) -> Iterator[np.ndarray]:
        """For each n, yield the bucket of the n-gram ending at each word, or ``num_buckets`` if there is none."""
        word_crcs = np.array([zlib.crc32(word) for word in self._words], np.uint32)
        suffix_crcs = np.array(
            [zlib.crc32(word, zlib.crc32(b" ")) for word in self._words], np.uint32
        )[self._codes]
        lengths, length_indices = np.unique(
            np.array([len(word) + 1 for word in self._words], int), return_inverse=True
        )
        tables = _build_crc_shift_tables(lengths)
        table_offsets = (length_indices * 256)[self._codes]
        crc = word_crcs[self._codes]
        is_incomplete = np.zeros(len(self._codes) + self._longest, bool)
        for prefix_words in range(self._longest):
            if prefix_words:
                prefix_crc = np.roll(crc, 1).astype("<u4").view(np.uint8).reshape(-1, 4)
                crc = suffix_crcs.copy()
                for byte, table in enumerate(tables):
                    crc ^= table[table_offsets + prefix_crc[:, byte]]
            yield np.where(
                is_incomplete[: len(crc)],
                np.uint32(self._buckets),
                crc % np.uint32(self._buckets),
            )
            is_incomplete[self.offsets + prefix_words] = True


def _build_crc_shift_tables(lengths: np.ndarray) -> np.ndarray:
    """Build one table per CRC byte, mapping suffix length and byte value to its contribution to the combined CRC."""
    zero_runs = [(zeros, zlib.crc32(zeros)) for zeros in map(bytes, lengths.tolist())]
    basis = [
        [zlib.crc32(zeros, 1 << bit) ^ zeros_crc for bit in range(32)]
        for zeros, zeros_crc in zero_runs
    ]
    basis = np.array(basis, np.uint32).reshape(-1, 4, 8)
    tables = np.zeros((len(lengths), 4, 1), np.uint32)
    for bit in range(8):
        tables = np.concatenate([tables, tables ^ basis[:, :, bit, None]], axis=2)
    return tables.transpose(1, 0, 2).reshape(4, -1)


def count_features(
    texts: DataFrame, num_buckets: int = NUM_BUCKETS, longest: int = MAX_NGRAM
) -> np.ndarray:
    """Count the n-grams in ``text`` per bucket. Each task pre-aggregates, and only the totals are collected."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets + 1, np.int64)
        for batch in arrays.slice_batches(batches, "text", SLICE_BYTES):
            for bucket_ids in HashedNgrams(batch["text"], num_buckets, longest):
                counts += np.bincount(bucket_ids, minlength=num_buckets + 1)
        nonempty_buckets = np.flatnonzero(counts[:num_buckets])
        yield pa.record_batch(
            [nonempty_buckets, counts[nonempty_buckets]], ["bucket", "features"]
        )

    text_df = frames.texts(texts.select(F.lit(None).alias("doc_id"), "text")).select(
        "text"
    )
    totals = (
        text_df.mapInArrow(count_partition, "bucket long, features long")
        .groupBy("bucket")
        .sum("features")
        .toArrow()
    )
    counts = np.zeros(num_buckets, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def compute_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's scaled log ratio of target to source relative frequency, with add-one smoothing."""
    source_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (source, target)
    )
    return np.floor(
        SCALE * np.log((target + 1.0) * source_total / ((source + 1.0) * target_total))
    ).astype(np.int64)


def compute_weights(
    docs: DataFrame, log_ratios: np.ndarray, longest: int = MAX_NGRAM
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of its features' log ratios."""
    lookup = np.append(log_ratios, 0)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "text", SLICE_BYTES):
            ngrams = HashedNgrams(batch["text"], len(log_ratios), longest)
            weights = arrays.row_sums(
                sum(lookup[bucket_ids] for bucket_ids in ngrams), ngrams.offsets
            )
            n_words = np.diff(ngrams.offsets)
            n_features = sum(
                np.maximum(n_words - prefix_words, 0) for prefix_words in range(longest)
            )
            yield pa.record_batch(
                [batch["doc_id"], n_words, n_features, weights],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    return frames.texts(docs).mapInArrow(
        score_partition, "doc_id long, n_words long, n_features long, weight long"
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: float = 5,
    seed: int = 42,
    min_words: int = 20,
    num_buckets: int = NUM_BUCKETS,
    longest: int = MAX_NGRAM,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Sample ``percent`` (rounded down) of the documents with at least ``min_words`` words to resemble ``target``.

    Returns every row of ``compute_weights`` with a ``score`` and a 1-based ``rank``, which is null for unsampled
    rows. Ties are broken by ascending ``doc_id``, and duplicate rows get consecutive ranks. Null or empty text
    has weight 0. Rows with a null id contribute to the corpus feature counts, but have no score and are never
    sampled. ``target`` needs a ``text`` column; an empty target is treated as uniform over the buckets.
    """
    log_ratios = compute_log_ratios(
        count_features(docs, num_buckets, longest),
        count_features(target, num_buckets, longest),
    )
    gumbel_noise = F.floor(
        -SCALE * F.log(-F.log((frames.seeded_random_uint32(seed) + 0.5) / 2.0**32))
    )
    with ScratchDir(docs.sparkSession, "importance") as work_dir:
        scored = frames.store(
            compute_weights(docs, log_ratios, longest).withColumn(
                "score", F.col("weight") + gumbel_noise
            ),
            work_dir,
        )
        is_eligible = (F.col("n_words") >= min_words) & F.isnotnull("doc_id")
        candidates = scored.filter(is_eligible)
        sample_size = candidates.count() * Fraction(str(percent)) // 100
        positioned = radix_sort.with_position(
            candidates, [F.bitwise_not("score"), F.col("doc_id")], scratch=work_dir
        )
        ranked = positioned.withColumn(
            "rank", F.when(F.col("position") < sample_size, F.col("position") + 1)
        ).drop("position")
        return frames.store(
            ranked.unionByName(scored.filter(~is_eligible), allowMissingColumns=True),
            scratch,
        )


def select_sampled_documents(docs: DataFrame, resampled: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` was sampled, keeping all columns."""
    return docs.join(
        resampled.filter("rank IS NOT NULL").select("doc_id").distinct(),
        "doc_id",
        "left_semi",
    )

"""SimHash near-duplicate detection, using the anchor points of a covering code as join keys.

The anchors are the 2**36 codewords of four concatenated perfect codes, which span all 64 bits. Each segment
of a fingerprint is within that code's covering radius of the fingerprint's home anchor. Each distinct
fingerprint therefore probes every anchor within those radii plus the distance threshold (165 on average for
two bits) and is compared with the fingerprints indexed there (Afrati et al., 2012).

A large cluster of near-duplicates turns a few anchors into hot keys. The fingerprints that probe them are
joined in the same way using a finer code, whose anchors each index at most 128 fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays, frames
from tickloom.operators import components
from tickloom.operators.skew import skew_join
from tickloom.sources.scratch import ScratchDir

SEED = 42
PROBE_SALTS = 8
SHINGLES_PER_BATCH = 1 << 16
PROBES_PER_BATCH = 1 << 18


class PerfectCode(NamedTuple):
    """A perfect cyclic code: every word of its length is within the covering radius of exactly one codeword."""

    length: int
    radius: int
    generator: int

    def syndromes(self, words: np.ndarray) -> np.ndarray:
        """Return each word modulo the generator polynomial. Words that differ by a codeword share a syndrome."""
        degree = self.generator.bit_length() - 1
        for bit in range(self.length - 1, degree - 1, -1):
            words = words ^ (words >> bit & 1) * (self.generator << bit - degree)
        return words


# The binary Golay code and three Hamming codes, with their generator polynomials.
GOLAY = PerfectCode(23, 3, 0b110001110101)
HAMMING_3 = PerfectCode(3, 1, 0b111)
HAMMING_15 = PerfectCode(15, 1, 0b10011)
HAMMING_63 = PerfectCode(63, 1, 0b1000011)
COARSE = (GOLAY, GOLAY, HAMMING_15, HAMMING_3)
FINE = (HAMMING_63,)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the XXH64 hashes of the text's shingles.

    ASCII letters are lowercased and repeated shingles count once per occurrence. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(0, np.int32)
        )
    return int(
        np.packbits(
            2 * bit_counts > len(words) - shingle_size + 1, bitorder="little"
        ).view("<i8")[0]
    )


def compute_fingerprints(docs_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``doc_id`` and SimHash ``fingerprint`` of each row."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "text"):
            fingerprints = [
                fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    return frames.texts(docs_df).mapInArrow(hash_texts, "doc_id long, fingerprint long")


def find_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    crowd: int = 1024,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the row's connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null, empty and blank
    texts have fingerprint 0, which is matched like any other. Rows with a null id are dropped, and rows
    with duplicate ids each get an output row.
    """
    with ScratchDir(docs_df.sparkSession, "simhash") as work_dir:
        fingerprints_df = frames.store(
            compute_fingerprints(frames.filter_non_null_ids(docs_df), shingle_words),
            work_dir,
        )
        distinct_df = frames.store(
            fingerprints_df.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id")
            ),
            work_dir,
        )
        roots_df = components.find_component_roots(
            find_near_pairs(distinct_df, max_distance, crowd, work_dir), work_dir
        ).toDF("fingerprint", "root")
        # Force sort-merge joins: these tables grow with the corpus, and a broadcast takes many times their size on disk.
        with_root_df = distinct_df.hint("merge").join(roots_df, "fingerprint", "left")
        with_root_df = frames.store(
            with_root_df.withColumn("root", F.coalesce("root", "fingerprint")), work_dir
        )
        min_ids_df = with_root_df.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        components_df = skew_join(
            with_root_df.hint("merge"), min_ids_df, ["root"], "fingerprint"
        ).select("fingerprint", "component_id")
        result_df = skew_join(
            fingerprints_df.hint("merge"), components_df, ["fingerprint"], "doc_id"
        )
        return frames.store(
            result_df.select("doc_id", "fingerprint", "component_id"), scratch
        )


def find_near_pairs(
    distinct_df: DataFrame, max_distance: int, crowd: int, scratch: ScratchDir
) -> DataFrame:
    """Return all pairs ``low`` < ``high`` of the distinct ``fingerprint`` values within ``max_distance`` bits.

    The output may contain duplicate pairs. An anchor that indexes more than ``crowd`` fingerprints is treated
    as a hot key; this threshold does not affect which pairs are found.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4")
    index_df, probes_df = _assign_anchors(distinct_df, COARSE, max_distance)
    index_df = frames.store(index_df, scratch)
    hot_anchors_df = (
        index_df.groupBy("anchor")
        .count()
        .filter(F.col("count") > crowd)
        .select("anchor")
    )
    # Replace each hot anchor's rows with one null-fingerprint placeholder, so the join records its probes.
    pruned_index_df = index_df.join(hot_anchors_df, "anchor", "left_anti").unionByName(
        hot_anchors_df, allowMissingColumns=True
    )
    matches_df = frames.store(
        _compare_candidates(pruned_index_df, probes_df, max_distance), scratch
    )
    hot_probes_df = (
        matches_df.filter(F.isnull("low"))
        .select(F.col("high").alias("fingerprint"))
        .distinct()
    )
    return matches_df.dropna().unionByName(
        _compare_candidates(
            *_assign_anchors(hot_probes_df, FINE, max_distance), max_distance
        )
    )


def _assign_anchors(
    distinct_df: DataFrame, codes: Sequence[PerfectCode], max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the index (each fingerprint as ``low`` at its home ``anchor``) and probes (as ``high`` at each one probed)."""

    def emit_anchors(
        batches: Iterator[pa.RecordBatch], distance: int, output_col: str
    ) -> Iterator[pa.RecordBatch]:
        covering_code = CoveringCode(codes, distance)
        for batch in filter(len, batches):
            fingerprints = batch[0].to_numpy()
            chunk_size = 1 + PROBES_PER_BATCH // len(
                covering_code.anchors(fingerprints[:1])[0]
            )
            for chunk in np.split(
                fingerprints, range(chunk_size, len(fingerprints), chunk_size)
            ):
                anchors, indices = covering_code.anchors(chunk)
                yield pa.record_batch({"anchor": anchors, output_col: chunk[indices]})

    fingerprints_df = distinct_df.select("fingerprint").repartition(
        frames.get_shuffle_partitions(distinct_df), "fingerprint"
    )
    index_df = fingerprints_df.mapInArrow(
        lambda batches: emit_anchors(batches, 0, "low"), "anchor long, low long"
    )
    return index_df, fingerprints_df.mapInArrow(
        lambda batches: emit_anchors(batches, max_distance, "high"),
        "anchor long, high long",
    )


def _compare_candidates(
    index_df: DataFrame, probes_df: DataFrame, max_distance: int
) -> DataFrame:
    """Join on anchor and keep near pairs and placeholder matches. Salting spreads an anchor's probes across tasks."""
    index_df = index_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(PROBE_SALTS - 1)))
    )
    probes_df = probes_df.withColumn("salt", F.pmod(F.hash("high"), F.lit(PROBE_SALTS)))
    is_near = (F.col("low") < F.col("high")) & (
        F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_distance
    )
    # Force a sort-merge join: Spark's size estimates ignore the fan-out on both sides, so it would broadcast one.
    candidates_df = probes_df.join(index_df.hint("merge"), ["anchor", "salt"])
    return candidates_df.filter(F.isnull("low") | is_near).select("low", "high")


class CoveringCode:
    """Enumerates the possible home anchors of fingerprints within ``distance`` bits of a given fingerprint.

    The codes cover consecutive segments of a fingerprint, starting at the least significant bit. An anchor id
    is the concatenated data bits of its codewords. Each code has a lookup table of error patterns, sorted by
    syndrome and then by the number of bits in excess of the covering radius.
    """

    def __init__(self, codes: Sequence[PerfectCode], distance: int):
        self.codes, self.distance = codes, distance
        self.tables = {code: self._error_patterns(code) for code in set(codes)}

    def anchors(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all candidate anchors and each one's fingerprint index. Distance 0 yields only the home anchors."""
        indices = np.arange(len(fingerprints))
        anchor_ids = np.zeros(len(fingerprints), np.int64)
        error_budget = np.full(len(fingerprints), self.distance)
        for code, shift in zip(
            self.codes, accumulate((code.length for code in self.codes), initial=0)
        ):
            errors, excess, bounds = self.tables[code]
            words = fingerprints >> shift & (1 << code.length) - 1
            degree = code.generator.bit_length() - 1
            buckets = (code.syndromes(words) * (self.distance + 1))[indices]
            counts = bounds[buckets + error_budget + 1] - bounds[buckets]
            error_indices = arrays.concat_ranges(bounds[buckets], counts)
            indices = np.repeat(indices, counts)
            error_budget = np.repeat(error_budget, counts) - excess[error_indices]
            anchor_ids = (
                np.repeat(anchor_ids, counts) << code.length - degree
                | (words[indices] ^ errors[error_indices]) >> degree
            )
        return anchor_ids, indices

    def _error_patterns(
        self, code: PerfectCode
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        by_weight = [np.zeros(1, np.int64)]
        for _ in range(code.radius + self.distance):
            by_weight.append(
                np.concatenate(
                    [
                        by_weight[-1][by_weight[-1] < 1 << bit] | 1 << bit
                        for bit in range(code.length)
                    ]
                )
            )
        errors = np.concatenate(by_weight)
        excess = np.maximum(np.bitwise_count(errors).astype(np.int64) - code.radius, 0)
        buckets = code.syndromes(errors) * (self.distance + 1) + excess
        order = np.argsort(buckets)
        bounds = np.searchsorted(
            buckets[order],
            np.arange((self.distance + 1 << code.generator.bit_length() - 1) + 1),
        )
        return errors[order], excess[order], bounds

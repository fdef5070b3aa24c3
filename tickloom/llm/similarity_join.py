"""Exact Jaccard similarity self-join in Spark SQL for finding near duplicates of earlier lines.

With tokens sorted by ascending global frequency, two similar lines share a prefix token (prefix filter), have
similar sizes (length filter), and have enough tokens after their first shared one (positional filter; Xiao et al.,
2008). Their token parity bitmaps also have a small Hamming distance (bitmap filter; Sandes et al., 2017).
Candidate pairs that pass these filters are verified on their shingles and are never materialized.

The length and positional filters depend only on sizes and positions, so they are applied to (token, size, position)
shapes before any lines are joined. A line needs only one earlier match, so it is first compared with a single
candidate for its rarest token, which resolves most near duplicates. It then probes increasingly large portions
of the posting lists until it finds a match or runs out of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import evaluate_once
from tickloom.llm import frames
from tickloom.operators.skew import skew_join
from tickloom.sources.scratch import ScratchDir

# Maximum number of token counts to broadcast. Any other token has at most BLOCK_HOLDERS occurrences,
# or at most 1 / COMMON_TOKENS of the total.
COMMON_TOKENS = 1 << 16
BLOCK_HOLDERS = 1 << 12
# Factor by which the probed portion of a posting list grows with each pass.
GROWTH = 64
STEPS_PER_DOUBLING = 3

SHAPE = ["token", "size", "position"]
OTHER_SHAPE = ["token", "other_size", "other_position"]
BITMAP = [f"bits_{i}" for i in range(4)]


@dataclass(frozen=True)
class JaccardThreshold:
    """Minimum Jaccard similarity over ``width``-word shingles of a single-space-delimited ``line`` column."""

    threshold: Fraction
    width: int

    def tokens(
        self, lines: DataFrame, *keep_cols: str, share: Fraction = Fraction(1)
    ) -> DataFrame:
        """Explode each line into one row per ``token``, including duplicates, with the token count as ``length``.

        ``share`` is the fraction of shingles to sample. Sampling hashes their first two words, so it is consistent
        across lines. Exploding keeps the hashing in generated code, whereas an array lambda would be interpreted.
        """
        words = lines.select(
            *keep_cols, evaluate_once(F.split("line", " ")).alias("words")
        )
        words = words.withColumn("length", self._length(F.col("words")))
        starts = words.withColumn(
            "at", F.explode_outer(F.sequence(F.lit(0), F.col("length") - 1))
        )
        shingle = [F.get("words", F.col("at") + offset) for offset in range(self.width)]
        if share < 1:
            starts = starts.filter(_hashed(*shingle[:2]) < int(share * 2**64) - 2**63)
        return starts.select(*keep_cols, "length", _hashed(*shingle).alias("token"))

    def shingles(self, words_col: str) -> Column:
        starts = F.sequence(F.lit(1), self._length(F.col(words_col)))
        return F.array_distinct(
            F.transform(
                starts,
                lambda start: F.concat_ws(" ", F.slice(words_col, start, self.width)),
            )
        )

    def slack(self, size: Column) -> Column:
        """Return the maximum number of a line's tokens that can be missing from a similar line."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return F.call_function(
            "div", size.cast("long") * (denominator - numerator), F.lit(denominator)
        ).cast("int")

    def is_enough(self, shared: Column, size: Column, other_size: Column) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            shared.cast("long") * (numerator + denominator)
            >= (size.cast("long") + other_size) * numerator
        )

    def _length(self, words: Column) -> Column:
        return F.greatest(F.size(words) - self.width + 1, F.lit(1))


def find_near_duplicate_lines(
    lines: DataFrame, similarity: JaccardThreshold, scratch: ScratchDir
) -> DataFrame:
    """Return the ``id`` of each ``line`` that is similar to one with a smaller id. Scans ``lines`` several times."""
    prefix_index = build_prefix_index(lines, similarity, scratch)
    probes = frames.store(_expand_candidate_shapes(prefix_index, similarity), scratch)
    other_cols = (
        F.col(name).alias(f"other_{name}") for name in ("id", "size", "position")
    )
    probed_shapes = probes.select(*OTHER_SHAPE).distinct()
    postings = frames.store(
        skew_join(
            prefix_index.select("token", "count", *other_cols),
            probed_shapes,
            OTHER_SHAPE,
            "other_id",
        ),
        scratch,
    )
    candidate_ids = probes.select("id").union(postings.select("other_id")).distinct()
    texts = frames.store(
        _with_bitmaps(lines.join(candidate_ids, "id", "left_semi"), similarity), scratch
    )

    best_candidates = probes.groupBy("id").agg(
        F.min(F.struct("position", "earliest"))["earliest"].alias("other_id")
    )
    matched_ids = frames.store(_verified(best_candidates, texts, similarity), scratch)
    matches_by_pass = _search_in_passes(
        probes.join(matched_ids, "id", "left_anti"),
        postings,
        texts,
        similarity,
        scratch,
    )
    return reduce(lambda acc, df: acc.union(df), matches_by_pass, matched_ids)


def build_prefix_index(
    lines: DataFrame, similarity: JaccardThreshold, scratch: ScratchDir
) -> DataFrame:
    """Return one row per prefix token of each line, excluding tokens that occur only once.

    The prefix consists of a line's rarest tokens, at least one of which any similar line must contain. Each row has
    the line's ``id`` and ``size``, the token's ``position``, and its ``count`` across all ``lines``. Counts are exact
    up to 6, then rounded up on a log scale with three steps per doubling so that they fit in the token's high byte.
    """
    tokens = similarity.tokens(lines, "id")
    count_bucket = F.least(F.ceil(STEPS_PER_DOUBLING * F.log2("count")), F.lit(127))
    ranked_token = F.shiftleft(count_bucket, 56).bitwiseOR(
        F.shiftrightunsigned("token", 8)
    )
    with ScratchDir(lines.sparkSession, "counts") as counts_dir:
        repeated_tokens = _join_token_counts(
            tokens,
            frames.store(
                tokens.groupBy("token").count().filter("count > 1"), counts_dir
            ),
        )
        by_line = (
            repeated_tokens.select("id", "length", ranked_token.alias("token"))
            .repartition("id")
            .groupBy("id", "length")
        )
        token_sets = by_line.agg(
            (F.col("length") - F.count("*")).alias("unique"),
            F.collect_set("token").alias("repeated"),
        )
        with_size = token_sets.withColumn(
            "size", (F.col("unique") + F.size("repeated")).cast("int")
        )
        # Unique tokens sort first and may fill the entire prefix.
        remaining_slots = F.greatest(
            similarity.slack(F.col("size")) + 1 - F.col("unique"), F.lit(0)
        )
        prefix_tokens = with_size.select(
            "*",
            F.posexplode(F.slice(F.sort_array("repeated"), 1, remaining_slots)).alias(
                "at", "token"
            ),
        )
        count = F.floor(F.pow(2, F.shiftright("token", 56) / STEPS_PER_DOUBLING))
        prefix_index = prefix_tokens.withColumns(
            {"position": F.col("unique") + F.col("at"), "count": count}
        )
        return frames.store(prefix_index.select("id", "count", *SHAPE), scratch)


def _join_token_counts(tokens: DataFrame, counts: DataFrame) -> DataFrame:
    """Inner join on ``token``, salting frequent tokens by ``id`` to avoid skew."""
    frequent_tokens = (
        counts.filter(F.col("count") > BLOCK_HOLDERS)
        .orderBy(F.desc("count"), "token")
        .limit(COMMON_TOKENS)
    )
    with_frequent_counts = tokens.join(
        F.broadcast(frequent_tokens.toDF("token", "common_count")), "token", "left"
    )
    salted = with_frequent_counts.withColumn(
        "cell", F.when(F.isnull("common_count"), -1).otherwise(F.col("id"))
    )
    joined = salted.join(
        counts.withColumn("cell", evaluate_once(F.lit(-1).cast("long"))),
        ["token", "cell"],
        "left",
    )
    return joined.select(
        *tokens.columns, F.coalesce("common_count", "count").alias("count")
    ).dropna(subset="count")


def _expand_candidate_shapes(
    prefix_index: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Pair each index entry with the shapes of earlier lines that pass the length and positional filters.

    The positional filter assumes that the entry's token is the first one the two lines share.
    """
    size = F.col("size")
    other_size = F.col("other_size")
    length_filter = similarity.is_enough(F.least(size, other_size), size, other_size)
    max_overlap = F.least(
        size - F.col("position"), other_size - F.col("other_position")
    )
    shapes = prefix_index.groupBy(*SHAPE).agg(F.max("id").alias("latest"))
    other_shapes = prefix_index.groupBy(*SHAPE).min("id").toDF(*OTHER_SHAPE, "earliest")
    shape_pairs = shapes.join(other_shapes, "token").filter(
        F.col("earliest") < F.col("latest")
    )
    shape_pairs = shape_pairs.filter(
        length_filter & similarity.is_enough(max_overlap, size, other_size)
    )
    return skew_join(prefix_index, shape_pairs.drop("latest"), SHAPE, "id").filter(
        F.col("earliest") < F.col("id")
    )


def _with_bitmaps(lines: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Add a token parity bitmap to each line.

    Each distinct token flips one bit, so the Hamming distance is a lower bound on the number of differing tokens.
    """
    tokens = (
        similarity.tokens(lines, "id")
        .repartition("id")
        .select("id", "token")
        .distinct()
    )
    word_index = F.pmod(F.shiftright("token", 6), F.lit(len(BITMAP)))
    bit_mask = F.expr("shiftleft(1L, int(token & 63))")
    parities = (
        F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0)).alias(name)
        for i, name in enumerate(BITMAP)
    )
    return lines.select("id", "line").join(tokens.groupBy("id").agg(*parities), "id")


def _search_in_passes(
    probes: DataFrame,
    members: DataFrame,
    texts: DataFrame,
    similarity: JaccardThreshold,
    scratch: ScratchDir,
) -> Iterator[DataFrame]:
    """Yield the ids of the lines matched in each pass.

    Each posting in ``members`` is hashed to a ``turn`` below its token's count, which determines its pass.
    """
    bitmap_cols = ["id", *BITMAP]
    other_bitmap_cols = [f"other_{name}" for name in ("id", *BITMAP)]
    turn = F.floor(
        F.shiftrightunsigned(F.xxhash64("other_id"), 32) / 2.0**32 * F.col("count")
    )
    members = members.withColumns({"turn": turn, "block": _block(turn)}).drop("count")
    members = members.join(
        texts.select(*bitmap_cols).toDF(*other_bitmap_cols), "other_id"
    )
    probes = probes.join(texts.select(*bitmap_cols), "id")
    hamming_distance = sum(
        F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}"))) for name in BITMAP
    )
    size = F.col("size")
    other_size = F.col("other_size")
    bitmap_filter = similarity.is_enough(
        F.shiftright(size.cast("long") + other_size - hamming_distance, 1),
        size,
        other_size,
    )

    low, high = 0, GROWTH
    while not (probes := frames.store(probes, scratch)).isEmpty():
        blocks = F.sequence(
            _block(F.lit(low)), _block(F.least("count", F.lit(high)) - 1)
        )
        pass_postings = members.filter(F.col("turn").between(low, high - 1))
        candidates = skew_join(
            probes.withColumn("block", F.explode(blocks)),
            pass_postings,
            [*OTHER_SHAPE, "block"],
            "id",
        )
        pairs = (
            candidates.filter((F.col("other_id") < F.col("id")) & bitmap_filter)
            .select("id", "other_id")
            .distinct()
        )
        matched_ids = frames.store(_verified(pairs, texts, similarity), scratch)
        yield matched_ids
        probes = probes.filter(F.col("count") > high).join(
            matched_ids, "id", "left_anti"
        )
        low, high = high, high * GROWTH


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return each ``id`` whose exact shingle similarity to a paired ``other_id`` meets the threshold."""
    texts = texts.select("id", "line")
    paired = skew_join(
        pairs, texts.toDF("other_id", "other_line"), ["other_id"], "id"
    ).join(texts, "id")
    for col_name in ("line", "other_line"):
        paired = paired.withColumn(col_name, evaluate_once(F.split(col_name, " ")))
        paired = paired.withColumn(
            col_name, evaluate_once(similarity.shingles(col_name))
        )
    overlap = F.size(F.array_intersect("line", "other_line"))
    return (
        paired.filter(
            similarity.is_enough(overlap, F.size("line"), F.size("other_line"))
        )
        .select("id")
        .distinct()
    )


def _hashed(*words: Column) -> Column:
    return F.xxhash64(*words)


def _block(turn: Column) -> Column:
    return F.call_function("div", turn, F.lit(BLOCK_HOLDERS))

"""Near-duplicate line removal using an exact set-similarity join in Spark SQL.

Each line is represented as a set of tokens, the 64-bit hashes of its word shingles. Most lines in a corpus
have no near-duplicate, and ranking their tokens would shuffle all of them. A single prefilter pass therefore
counts only the tokens in a fraction of the hash range. A line with more unique tokens in that range than a
similar line could be missing has an unshared prefix, so it is pruned from the candidates. The remaining lines
are deduplicated exactly and passed to ``similarity_join``, so the fraction affects cost but never the result.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import evaluate_once
from tickloom.llm import frames
from tickloom.llm.similarity_join import JaccardThreshold, find_near_duplicate_lines
from tickloom.session import scoped_settings
from tickloom.sources.scratch import ScratchDir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The prefilter covers the fraction of a line that may differ (1 - threshold) plus this much of the hash range.
MARGIN = Fraction(1, 8)


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Remove each line whose Jaccard similarity to an earlier line, removed or not, is at least ``threshold``.

    Returns ``doc_id``, the remaining ``text``, ``n_lines`` and ``removed_lines`` (0-based line numbers).
    Lines are split on ``\\n`` and ordered by ``doc_id``, then position. Shingles are case-sensitive. A line
    shorter than ``shingle_words`` forms a single shingle, and blank lines are always kept. Null text is treated
    as one empty line. Rows with a null id are dropped. Rows that share an id each produce an output row, and a
    line number kept in any of them is kept in all of them.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle must have a word"
        )
    similarity = JaccardThreshold(
        Fraction(threshold).limit_denominator(10_000), shingle_words
    )
    texts = frames.filter_non_null_ids(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    # Let AQE use a shuffled hash join, skipping the sort, when all partitions of one side fit the advisory size.
    advisory_size = docs.sparkSession.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m"
    )
    hash_join_conf = {
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size
    }
    with ScratchDir(docs.sparkSession, "lines") as work_dir, scoped_settings(
        docs.sparkSession, hash_join_conf
    ):
        unique_lines = frames.store(_find_unique_lines(texts, similarity), work_dir)
        candidates = frames.store(
            _distinct_candidate_lines(texts, unique_lines), work_dir
        )
        first_occurrences = candidates.join(
            find_near_duplicate_lines(candidates, similarity, work_dir),
            "id",
            "left_anti",
        )
        retained_lines = unique_lines.unionByName(
            first_occurrences.select("doc_id", F.array("number").alias("stay"))
        )
        retained_by_doc = retained_lines.groupBy("doc_id").agg(
            F.flatten(F.collect_list("stay")).alias("stay")
        )
        retained_by_doc = frames.store(retained_by_doc, scratch)

    removed_line_numbers = F.filter(
        _candidate_line_numbers(),
        lambda number: F.get("lines", number).rlike(WORD_PATTERN),
    )
    joined = _with_lines(texts, retained_by_doc).select(
        "doc_id", "lines", evaluate_once(removed_line_numbers).alias("removed_lines")
    )
    remaining_lines = F.transform(
        F.array_except(_all_line_numbers(), "removed_lines"),
        lambda number: F.get("lines", number),
    )
    return joined.select(
        "doc_id",
        F.array_join(remaining_lines, "\n").alias("text"),
        F.size("lines").alias("n_lines"),
        "removed_lines",
    )


def _find_unique_lines(texts: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Return, per ``doc_id``, the line numbers (``stay``) that cannot be similar to any earlier or later line."""
    lines = texts.select(
        "doc_id", F.posexplode_outer(F.split("text", "\n")).alias("number", "line")
    )
    lines = lines.withColumn(
        "line", evaluate_once(_normalize_whitespace(F.col("line")))
    ).filter(F.col("line") != "")
    tokens = similarity.tokens(
        lines, "doc_id", "number", share=1 - similarity.threshold + MARGIN
    )
    # Pack the line number and slack into one long, since these rows dominate the operator's shuffle volume.
    packed = F.shiftleft(F.col("number").cast("long"), 32) + similarity.slack(
        F.col("length")
    )
    postings = tokens.select("token", "doc_id", packed.alias("line"))
    token_counts = postings.groupBy("token").agg(
        *(F.max(name).alias(name) for name in ("doc_id", "line")), F.count("*")
    )
    unique_tokens = (
        token_counts.toDF("token", "doc_id", "line", "holders")
        .filter("holders = 1")
        .select("doc_id", "line")
    )
    unique_token_counts = (
        unique_tokens.repartition("doc_id").groupBy("doc_id", "line").count()
    )
    unique_lines = unique_token_counts.filter(
        F.col("count") > F.col("line").bitwiseAND(2**32 - 1)
    )
    unique_by_doc = unique_lines.groupBy("doc_id").agg(
        F.collect_list(F.shiftright("line", 32).cast("int")).alias("stay")
    )
    # Exclude duplicate ids, for which a line number does not identify a single line.
    return unique_by_doc.join(
        texts.groupBy("doc_id").count().filter("count > 1"), "doc_id", "left_anti"
    )


def _distinct_candidate_lines(texts: DataFrame, unique_lines: DataFrame) -> DataFrame:
    """Return each distinct unpruned ``line`` with its first position and an ``id`` that increases with that position."""
    exploded = _with_lines(texts, unique_lines).select(
        "doc_id", "lines", F.explode_outer(_candidate_line_numbers()).alias("number")
    )
    lines = exploded.select(
        "doc_id",
        "number",
        evaluate_once(_normalize_whitespace(F.get("lines", "number"))).alias("line"),
    )
    # Encode the position as a decimal, since a struct would force a sort-based aggregation.
    position_key = F.col("doc_id").cast("decimal(19,0)") * 2**31 + F.col("number")
    first_occurrences = (
        lines.filter(F.col("line") != "")
        .groupBy("line")
        .agg(F.min(position_key).alias("place"))
    )
    first_occurrences = first_occurrences.withColumn(
        "number", F.pmod("place", F.lit(2**31)).cast("int")
    )
    candidates = first_occurrences.select(
        F.expr(f"(place - number) div {2**31}").alias("doc_id"), "number", "line"
    )
    return candidates.orderBy("doc_id", "number", F.xxhash64("line")).withColumn(
        "id", F.monotonically_increasing_id()
    )


def _normalize_whitespace(line: Column) -> Column:
    needs_normalizing = reduce(
        or_,
        (line.contains(whitespace) for whitespace in ("  ", "\t", "\v", "\f", "\r")),
    )
    return F.trim(
        F.when(
            needs_normalizing, F.regexp_replace(line, r"[\x20\x09\x0B-\x0D]+", " ")
        ).otherwise(line)
    )


def _with_lines(texts: DataFrame, retained_by_doc: DataFrame) -> DataFrame:
    return texts.join(retained_by_doc, "doc_id", "left").select(
        "doc_id", "stay", F.split("text", "\n").alias("lines")
    )


def _all_line_numbers() -> Column:
    return F.sequence(F.lit(0), F.size("lines") - 1)


def _candidate_line_numbers() -> Column:
    return F.array_except(
        _all_line_numbers(), F.coalesce("stay", F.array().cast("array<int>"))
    )

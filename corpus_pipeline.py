"""Turn raw documents into packed training sequences: filter by quality, deduplicate, then pack.

Every stage takes a session, the previous stage's output and the data directory. All but the last
return the columns of ``documents``; any other columns are dropped. The first stage drops rows with a
null ``doc_id`` or no words, the second collapses duplicate rows, and a null ``lang``, ``source`` or
``n_chars`` is passed through. An empty table passes through all stages.
Texts are never truncated, and ties between documents are resolved by keeping the smallest ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import exact_dedup, frames, queries, simhash, substring_dedup
from tickloom.sources.scratch import ScratchDir, owning_scratch

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents accepted by a quality classifier trained on the ``labels`` table in ``sf_dir``."""
    accepted_df = queries.score_document_quality(
        docs, queries.read(spark, sf_dir, "labels")
    ).filter("kept")
    return docs.select(*COLUMNS).join(
        accepted_df.select("doc_id"), "doc_id", "left_semi"
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return frames.select_unique_documents(
        docs.select(*COLUMNS), exact_dedup.find_exact_duplicates(docs).filter("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of SimHash near-duplicates."""
    clusters_df = simhash.find_near_duplicates(docs, shingle_words=3, max_distance=2)
    return frames.select_unique_documents(
        docs.select(*COLUMNS), clusters_df.filter("doc_id = component_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more that also appear in an earlier document.

    Documents whose entire text is removed are dropped. A null text is kept as an empty string.
    """
    deduped_df = substring_dedup.remove_duplicate_substrings(
        docs, length=50, carry=["lang", "source", "n_chars"]
    )
    is_unchanged = F.size("spans") == 0
    n_chars = (
        F.when(is_unchanged, F.col("carried.n_chars"))
        .otherwise(F.length("text"))
        .alias("n_chars")
    )
    remaining_df = deduped_df.filter(is_unchanged | (F.col("text") != ""))
    return remaining_df.select(
        "doc_id", "text", "carried.lang", "carried.source", n_chars
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to an offset in a 2,048-token sequence."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, keeping only the final output in shared scratch storage."""
    docs = queries.read(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = ScratchDir(spark, name)
        with owning_scratch(spark):
            docs = frames.store(stage(spark, docs, sf_dir), stage_dir)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs

"""DataFrame helpers shared by the operators."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.session import scoped_settings
from tickloom.sources.scratch import ScratchDir

# Shuffle files are no longer needed once a result is materialized, and a single row may be several megabytes.
STORE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.page.size.row.check.min": "1",
}


def store(rows: DataFrame, scratch: ScratchDir | None) -> DataFrame:
    """Write ``rows`` to ``scratch`` or a new directory, clean up their shuffle files and read them back."""
    with scoped_settings(rows.sparkSession, STORE_SETTINGS):
        return (scratch or ScratchDir(rows.sparkSession, "corpus")).materialize(rows)


def texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` as UTF-8 bytes and any extra columns. Null texts become empty."""
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_bytes.alias("text"),
        *extra_columns,
    )


def sanitize_texts(docs: DataFrame) -> DataFrame:
    """Like ``texts``, but replace invalid UTF-8 bytes with U+FFFD."""
    return texts(
        docs.select(
            "doc_id", F.make_valid_utf8(F.col("text").cast("string")).alias("text")
        )
    )


def seeded_random_uint32(seed: int, index: int = 0) -> Column:
    """Return a deterministic uint32 per ``doc_id``: word ``index`` (0-7) of the SHA-256 of ``seed:doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    return F.conv(F.substring(digest, 8 * index + 1, 8), 16, 10).cast("long")


def filter_non_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, since they cannot be ordered or referenced."""
    return docs.filter(F.col("doc_id").isNotNull())


def select_unique_documents(docs: DataFrame, kept_ids: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``doc_id`` in ``kept_ids``, choosing the one whose text sorts last."""
    window = Window.partitionBy("doc_id").orderBy(F.desc("text"))
    rows = docs.join(kept_ids.select("doc_id"), "doc_id", "left_semi")
    return (
        rows.select(F.struct("*").alias("row"), F.row_number().over(window).alias("n"))
        .filter("n = 1")
        .select("row.*")
    )


def bounded_sample(ids: DataFrame, limit: int) -> DataFrame:
    """Sample the ``limit`` rows with the lowest ``doc_id`` hashes. The result is independent of partitioning."""
    return ids.orderBy(F.xxhash64("doc_id"), *ids.columns).limit(limit)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from ``folder`` (default: ``TOKENIZER_DIR``). Tasks receive its bytes, not its path."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()

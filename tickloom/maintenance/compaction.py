"""Compact the small files in a table's partitions into fewer, larger files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Row, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import floor_div
from tickloom.session import scoped_settings
from tickloom.sources.journal import JournalEntry, Journal
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024
MAX_BATCH_BYTES = 1024 * TARGET_FILE_BYTES
_COMPACTION_OPERATION = "compaction"
# Approximate cost of opening an output file, expressed in bytes written.
_FILE_OPEN_COST_BYTES = 1024 * 1024
# By default a task reads at most 32 files regardless of size, so the staged copy would also consist of small files.
_SMALL_FILE_READ_CONF = {"spark.sql.files.openCostInBytes": "256k"}


class CompactionError(RuntimeError):
    """The staged copy does not match its source partitions, so their files were left unchanged."""


def count_partition_files(table: Table) -> DataFrame:
    """Return the number of ``files`` and total ``bytes`` per partition from a listing, without opening any file."""
    listing = (
        table.spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(table.location)
    )
    column_types = dict(table.read().dtypes)
    partition_values = [
        F.regexp_extract("path", rf".*/{name}=([^/]*)/", 1)
        .try_cast(column_types[name])
        .alias(name)
        for name in table.partition_columns
    ]
    return listing.groupBy(*partition_values).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(
    table: Table,
    journal: Journal,
    target_file_bytes: int = TARGET_FILE_BYTES,
    bytes_at_once: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Rewrite the partitions that have more files than their size requires, in batches of whole days.

    Partitions are staged in ``journal`` and verified against the copy before their files are replaced. The
    source checksum is computed during the copy, so the small files are reread only after a concurrent append.
    If the job fails while replacing files, the next run restores the missing rows and resumes.
    Appends can proceed during the copy, but those to the same days block from verification until the
    files are replaced. Returns the ``count_partition_files`` result from before compaction.
    """
    if not table.day_of or not table.location:
        raise ValueError(f"{table.name} is not a folder of files partitioned by day")
    with table.create().upkeep(journal, _COMPACTION_OPERATION), table.listing_in_bulk():
        with scoped_settings(table.spark, _SMALL_FILE_READ_CONF):
            return _compact_partitions(table, journal, target_file_bytes, bytes_at_once)


def _compact_partitions(
    table: Table, journal: Journal, target_file_bytes: int, bytes_at_once: int
) -> DataFrame:
    for pending in journal.open_entries(_COMPACTION_OPERATION):
        table.append_missing(
            pending.rows().select(*table.columns), compare=table.columns
        )
        pending.close()

    counts_before = materialize(count_partition_files(table))
    to_compact = counts_before.withColumn(
        "_wanted", F.ceil(F.col("bytes") / target_file_bytes)
    ).filter("files > _wanted")
    to_compact = _assign_writers(to_compact, table, target_file_bytes)
    num_writers = F.max(F.col("_first") + F.greatest("_wanted", F.lit(1))).alias(
        "writers"
    )
    day_stats = (
        to_compact.groupBy("day")
        .agg(F.sum("bytes").alias("size"), num_writers)
        .orderBy("day")
        .collect()
    )
    for batch in _batches(day_stats, bytes_at_once):
        _rewrite_partitions(table, journal, to_compact, batch)
    return counts_before


def _assign_writers(
    to_compact: DataFrame, table: Table, target_file_bytes: int
) -> DataFrame:
    """Add ``_first``, each partition's first writer index within its day, so no writer exceeds the target size.

    An output file of at least half the target size gets a dedicated writer. Smaller files are bin-packed after
    those: each writer takes the files whose cumulative offset falls in the same half-target-size bin.
    """
    bin_bytes = max(target_file_bytes // 2, 1)
    cost = F.least(F.col("bytes") + _FILE_OPEN_COST_BYTES, F.col("_wanted") * bin_bytes)
    cumulative_cost = F.sum(cost).over(
        Window.partitionBy("day").orderBy(cost.desc(), *table.partition_columns)
    )
    return to_compact.withColumn("_first", floor_div(cumulative_cost - cost, bin_bytes))


def with_file_counts(
    summary: DataFrame, table: Table, counts_before: DataFrame
) -> DataFrame:
    """Add ``files_before`` and ``files_after`` to ``summary``, joining on the table's partition columns."""
    for name, counts in (
        ("files_before", counts_before),
        ("files_after", count_partition_files(table)),
    ):
        summary = _join_on_partition(
            summary, counts.drop("bytes").withColumnRenamed("files", name), table
        )
    return summary


def summarize_tick_table(table: Table, counts_before: DataFrame) -> DataFrame:
    """Summarize a tick table per day, with its file counts before and after compaction."""
    summary = (
        table.read()
        .groupBy("day")
        .agg(
            F.count("*").alias("trades"),
            F.count_distinct("ticker").alias("tickers"),
            F.sum("size").alias("total_size"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    return with_file_counts(summary, table, counts_before)


def summarize_candle_table(table: Table, counts_before: DataFrame) -> DataFrame:
    """Summarize a candle table per day and ticker, with its file counts before and after compaction."""
    summary = (
        table.read()
        .groupBy("day", "ticker", "ticker_key")
        .agg(
            F.count("*").alias("candles"),
            F.sum("volume").alias("total_volume"),
            F.max("high").alias("max_high"),
            F.min("window_start").alias("first_start"),
            F.max("window_start").alias("last_start"),
        )
    )
    with table.listing_in_bulk(), scoped_settings(table.spark, _SMALL_FILE_READ_CONF):
        return materialize(
            with_file_counts(summary, table, counts_before).drop("ticker_key")
        )


def _batches(day_stats: Sequence[Row], max_bytes: int) -> Iterator[list[Row]]:
    batch, batch_bytes = [], 0
    for day in day_stats:
        if batch and batch_bytes + day.size > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(day)
        batch_bytes += day.size
    if batch:
        yield batch


def _rewrite_partitions(
    table: Table, journal: Journal, to_compact: DataFrame, batch: Sequence[Row]
) -> None:
    days = [row.day for row in batch]
    non_null_day_filter = F.col("day").isin([day for day in days if day])
    day_filter = (
        non_null_day_filter | F.isnull("day") if None in days else non_null_day_filter
    )
    # Each day gets its own range of writer IDs, starting where the previous day's range ends.
    *starts, num_writers = accumulate((row.writers for row in batch), initial=0)
    start_by_day = F.create_map(
        *(
            F.lit(part)
            for day, start in zip(days, starts)
            for part in (str(day or ""), start)
        )
    )
    first_writer = start_by_day[
        F.coalesce(F.col("day").cast("string"), F.lit(""))
    ] + F.col("_first")
    plan = to_compact.filter(day_filter).select(
        *table.partition_columns, "_wanted", first_writer.alias("_first")
    )

    def read_source() -> DataFrame:
        return _join_on_partition(table.read().filter(day_filter), plan, table).drop(
            *table.partition_columns
        )

    extent_before = table.extent(days)
    entry, checksum = _copy(read_source(), journal)
    with table.holding(days):
        is_unchanged = table.extent(days) == extent_before
        if not checksums_match(
            read_source(), entry.rows(), checksum if is_unchanged else None
        ):
            # Rows were appended during the copy. The lock now blocks appends, so a second copy will be complete.
            entry.close()
            entry, checksum = _copy(read_source(), journal)
            if not checksums_match(read_source(), entry.rows(), checksum):
                entry.close()
                raise CompactionError(f"a copy of {table.name} differs from it")
        entry.seal()
        writer_id = F.col("_first") + F.monotonically_increasing_id() % F.col("_wanted")
        repartitioned = (
            entry.rows()
            .withColumn("_writer", writer_id.cast("int"))
            .repartitionById(num_writers, "_writer")
        )
        table.replace_partitions(repartitioned, rebalance=False)
        entry.close()


def _copy(df: DataFrame, journal: Journal) -> tuple[JournalEntry, dict]:
    """Write ``df`` to ``journal`` and compute its checksum in the same pass."""
    observation = Observation()
    entry = journal.write(
        _COMPACTION_OPERATION, df.observe(observation, *_checksum_aggs(df.columns))
    )
    return entry, observation.get


def _join_on_partition(
    df: DataFrame, partition_info: DataFrame, table: Table
) -> DataFrame:
    """Inner-join ``df`` to ``partition_info`` on the partition columns. Null partition values also match."""
    # Partition pruning needs a plain equality join, so use a struct key, within which nulls compare equal.
    join_key = F.struct(*table.partition_columns)
    keyed_info = partition_info.withColumn("_partition", join_key).drop(
        *table.partition_columns
    )
    return (
        df.withColumn("_partition", join_key)
        .join(keyed_info, "_partition")
        .drop("_partition")
    )


def checksums_match(
    left: DataFrame, right: DataFrame, left_checksum: dict | None = None
) -> bool:
    """Return whether two DataFrames have the same row count and sum of row hashes.

    ``left`` is not scanned if both values are supplied in ``left_checksum``.
    """

    def compute_checksum(df: DataFrame) -> dict:
        return df.agg(*_checksum_aggs(left.columns)).first().asDict()

    return (left_checksum or compute_checksum(left)) == compute_checksum(right)


def _checksum_aggs(columns: Sequence[str]) -> list[Column]:
    row_hash = F.xxhash64(*columns, *(F.isnull(name) for name in columns)).cast(
        "decimal(38, 0)"
    )
    return [F.count("*").alias("rows"), F.sum(row_hash).alias("hashes")]

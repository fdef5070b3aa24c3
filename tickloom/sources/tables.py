"""Catalog tables partitioned by event date, with their read and write operations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext
from dataclasses import dataclass, field, fields
from datetime import UTC, date, datetime
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from tickloom.functions.clock import (
    to_epoch_micros,
    instant,
    interval_index,
    utc_day,
    clamp_timestamp,
)
from tickloom.functions.columns import ticker_key
from tickloom.session import scoped_settings
from tickloom.sources import files, leases
from tickloom.sources.journal import Journal, register_journal
from tickloom.sources.scratch import PARQUET_SETTINGS, ScratchDir

# Formats that store a table as a plain directory of files, with no transaction log.
FILE_FORMATS = ("parquet", "orc")

_PARTITION_TYPES = {"day": "date", "hour": "int", "ticker_key": "string"}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
# Stateful streaming queries disable AQE, but rebalancing needs it to split a skewed day partition.
_WRITE_SETTINGS = {**PARQUET_SETTINGS, "spark.sql.adaptive.enabled": "true"}
_WRITERS_PER_DAY = 8
_MAX_COPIES_PER_CHUNK = 100_000


@dataclass(frozen=True)
class Table:
    """A table in the Spark catalog.

    ``day_of`` names the timestamp column whose UTC date becomes the ``day`` partition column. ``by_hour``
    and ``by_ticker`` add the ``hour`` and ``ticker_key`` partition columns. All three are derived on write.
    ``key`` lists the columns that uniquely identify a row, if a subset of the columns is enough.
    Timestamps outside the years 1 to 9999 are partitioned under the first or last day of that range.

    Plain file formats have no transactions, so writers coordinate through per-day leases. An append stages
    its files and locks the affected days only while moving them into place. A job that rewrites rows must
    lock their days with ``holding`` from its last read until the overwrite completes. A regular read may
    fail or miss rows during a rewrite; use ``snapshot`` for a consistent read.
    """

    spark: SparkSession
    name: str
    schema: str
    day_of: str | None = None
    by_hour: bool = False
    by_ticker: bool = False
    key: tuple[str, ...] = ()
    location: str | None = None
    format: str = "parquet"

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    @property
    def short_name(self) -> str:
        return self.name.rpartition(".")[2]

    @property
    def partition_columns(self) -> list[str]:
        return (
            ["day"] * bool(self.day_of)
            + ["hour"] * self.by_hour
            + ["ticker_key"] * self.by_ticker
        )

    def create(self) -> Table:
        """Create the namespace and the table if they do not exist."""
        if self.location and self.spark.catalog.tableExists(self.name):
            self._check_location()
        namespace = self.name.rpartition(".")[0]
        if namespace:
            namespace_dir = (
                self.location and self.location.rstrip("/").rpartition("/")[0]
            )
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} {_location_clause(namespace_dir)}"
            )
        is_new = self.location and not files.exists(self.spark, self.location)
        if is_new:
            files.make_folder(self.spark, self.location)
        partition_ddl = ", ".join(
            f"{name} {_PARTITION_TYPES[name]}" for name in self.partition_columns
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema}) USING {self.format} "
            f"{f'PARTITIONED BY ({partition_ddl})' if partition_ddl else ''} {_location_clause(self.location)}"
        )
        if partition_ddl and self.format in FILE_FORMATS and not is_new:
            # Files may predate this catalog, or a writer may have crashed before registering their partitions.
            with scoped_settings(
                self.spark, {"spark.sql.hive.gatherFastStats": "false"}
            ):
                self.spark.catalog.recoverPartitions(self.name)
        return self

    def widen(self) -> Table:
        """Create the table, or evolve its schema by adding missing trailing columns (null in existing rows)."""
        existing_columns = self.create().read().columns
        new_fields = [
            column
            for column in StructType.fromDDL(self.schema)
            if column.name not in existing_columns
        ]
        if new_fields:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
        if self.read().columns != [*self.columns, *self.partition_columns]:
            raise ValueError(
                f"the columns of {self.name} are not the first of {self.columns}"
            )
        return self

    def read(self) -> DataFrame:
        """Refresh and read the table, including the partition columns. Filters on those prune partitions."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def rows(self) -> DataFrame:
        """Return all current rows, without the partition columns."""
        df = self.read().select(*self.columns)
        if len(self.partition_columns) > 1:
            with self.listing_in_bulk():
                df.isEmpty()
        return df

    def listing_in_bulk(self) -> AbstractContextManager[None]:
        """Limit file listing to one task per core within the context. By default, Spark runs one per directory."""
        return scoped_settings(
            self.spark,
            {_LISTING_PARALLELISM_KEY: str(self.spark.sparkContext.defaultParallelism)},
        )

    def between(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        ticker: str | None = None,
    ) -> DataFrame:
        """Return the rows with an event time in ``[start, end)``, optionally filtered by ``ticker``.

        Partitions that cannot match are pruned. Naive datetimes are treated as UTC, an omitted bound leaves
        that side unbounded, and rows with a null event time are always excluded.
        """
        if not self.day_of:
            raise ValueError(f"{self.name} has no event time")
        event_time = F.col(self.day_of)
        df = self.read().filter(F.isnotnull("day"))
        if start:
            lower_bound = instant(to_epoch_micros(start))
            df = df.filter(
                (event_time >= lower_bound)
                & (F.col("day") >= _day_partition_value(lower_bound))
            )
            df = df.filter(self._stored_period() >= self._period(lower_bound))
        if end:
            upper_bound = instant(to_epoch_micros(end) - 1)
            df = df.filter(
                (event_time <= upper_bound)
                & (F.col("day") <= _day_partition_value(upper_bound))
            )
            df = df.filter(self._stored_period() <= self._period(upper_bound))
        if ticker is not None:
            df = df.filter(F.col("ticker") == ticker)
            if self.by_ticker:
                df = df.filter(F.col("ticker_key") == ticker_key(F.lit(ticker)))
        return df.drop(*self.partition_columns)

    @contextmanager
    def snapshot(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> Iterator[Table]:
        """Yield a read-only, point-in-time view of the table, limited to the days the optional bounds cover.

        Reads are repeatable, appends appear atomically, and no data is copied. Appends are blocked only
        during file listing, and other readers are never blocked. Maintenance and snapshots block each other.
        After an interrupted rewrite, this raises ``IncompleteMaintenanceError`` rather than expose incorrect
        rows. A table that does not use leases is yielded unchanged.
        """
        if not self._takes_leases:
            yield self
            return
        with self._lease("upkeep", [leases.ALL_RESOURCES], shared=True):
            register_journal(
                self.spark, files.join(self._folder, ".journals"), None, ""
            )
            with self._lease("days", [leases.ALL_RESOURCES], shared=True):
                snapshot_df = self._listed(start, end)
                leases.check_held_leases()
            yield _Snapshot(
                **{f.name: getattr(self, f.name) for f in fields(Table)},
                listed=snapshot_df,
            )
            leases.check_held_leases()

    def is_empty(self) -> bool:
        if self.partition_columns and self.format in FILE_FORMATS:
            return self.spark.sql(f"SHOW PARTITIONS {self.name}").isEmpty()
        return self.read().isEmpty()

    def with_partitions(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` in schema order, followed by the derived partition columns."""
        partition_exprs = (
            [_day_partition_value(self.day_of).alias("day")] if self.day_of else []
        )
        if self.by_hour:
            partition_exprs.append(
                F.pmod(self._period(self.day_of), F.lit(24)).cast("int").alias("hour")
            )
        if self.by_ticker:
            partition_exprs.append(ticker_key("ticker").alias("ticker_key"))
        return df.select(*self.columns, *partition_exprs)

    def days_of(self, df: DataFrame) -> set[date | None]:
        """Return the day partitions that ``df`` would be written to, with None for null event times."""
        if not self.day_of:
            return set()
        return {
            day
            for (day,) in df.select(_day_partition_value(self.day_of))
            .distinct()
            .collect()
        }

    def extent(self, days: Iterable[date | None]) -> list[tuple[int, int]]:
        """Return the file count and size in bytes of each day partition. Any append to a day increases both."""
        return [
            files.extent(
                self.spark, files.join(self._folder, _format_day_partition(day))
            )
            for day in days
        ]

    def holding(
        self, days: Iterable[date | None] | None = None
    ) -> AbstractContextManager[None]:
        """Lock ``days`` (default: all) against other writers within the context, blocking until they are free."""
        resources = (
            [leases.ALL_RESOURCES]
            if days is None
            else [_format_day_partition(day) for day in days]
        )
        return self._lease("days", resources)

    @contextmanager
    def upkeep(
        self, journal: Journal | None = None, label: str = "", patient: bool = True
    ) -> Iterator[None]:
        """Hold the maintenance lease, so that no other job can rewrite or delete rows. Appends are not blocked.

        ``journal`` and ``label`` identify the state a rerun would resume from. Until that work completes, the
        table may have missing or duplicate rows, so any other job gets ``IncompleteMaintenanceError``.
        """
        with self._lease("upkeep", [leases.ALL_RESOURCES], patient=patient):
            if self._takes_leases:
                register_journal(
                    self.spark, files.join(self._folder, ".journals"), journal, label
                )
            yield

    def near(self, df: DataFrame, time_columns: Sequence[str] = ()) -> DataFrame:
        """Return stored rows in the day or hour partitions of ``df`` and within its range on ``time_columns``.

        Only the partition list and the min/max bounds are collected to the driver. They are pushed down
        as literal filters, so the scan prunes partitions and skips row groups.
        """
        existing_df = self.read()
        if not self.day_of:
            return existing_df
        bounds = [
            agg_fn(F.unix_micros(name))
            for name in time_columns
            for agg_fn in (F.min, F.max)
        ]
        period = self._period(self.day_of)
        periods, null_count, *bounds = df.agg(
            F.collect_set(period), F.count_if(F.isnull(self.day_of)), *bounds
        ).first()
        partition_filter = self._stored_period().isin(periods)
        existing_df = existing_df.filter(
            partition_filter | F.isnull("day") if null_count else partition_filter
        )
        for name, min_us, max_us in zip(time_columns, bounds[::2], bounds[1::2]):
            existing_df = existing_df.filter(
                F.isnull(name) | F.col(name).between(instant(min_us), instant(max_us))
            )
        return existing_df

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append ``df``, rebalancing by default to avoid small files. Safe for concurrent writers."""
        self._insert(df, rebalance, overwrite=False)

    def append_missing(self, df: DataFrame, compare: Sequence[str] = ()) -> None:
        """Idempotently append the rows that are not stored yet, preserving duplicate counts.

        Rows are matched on the ``compare`` columns, which default to the key. ``df`` is evaluated more than once.
        """
        compare = list(compare or self.key or self.columns)
        with self.holding(self.days_of(df)):
            if not self.is_empty():
                time_columns = [
                    name
                    for name in compare
                    if isinstance(df.schema[name].dataType, TimestampType)
                ]
                existing_df = self.near(df, time_columns)
                if not existing_df.isEmpty():
                    df = find_missing_rows(
                        df.select(*self.columns), existing_df, compare
                    )
            self.append(df)

    def replace_partitions(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the partitions present in ``df``. The caller must lock their days with ``holding``."""
        self._insert(df, rebalance, overwrite=True)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the days present in ``df``, leaving other days unchanged.

        A day with stored partitions that are absent from ``df`` is cleared first, so an interrupted call
        must be rerun.
        """
        if self.partition_columns == ["day"] or self.is_empty():
            self.replace_partitions(df)
            return
        with ScratchDir(self.spark) as scratch:
            df = scratch.materialize(df)
            new_partitions_df = (
                self.with_partitions(df).select(*self.partition_columns).distinct()
            )
            existing_df = self.read().filter(
                F.col("day").isin(collect_distinct_days(new_partitions_df))
            )
            for day in collect_distinct_days(
                existing_df.select(*self.partition_columns).subtract(new_partitions_df)
            ):
                self.clear_day(day)
            self.replace_partitions(df)

    def clear_day(self, day: date) -> None:
        """Delete all rows for ``day`` in a single statement, regardless of how many partitions it has."""
        subpartitions = self.partition_columns[1:]
        nulls = ", ".join(["NULL"] * (len(self.columns) + len(subpartitions)))
        leases.check_held_leases()
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} WITH (partitionOverwriteMode = 'static') "
            f"PARTITION ({', '.join([f'day = {day.isoformat()!r}', *subpartitions])}) SELECT {nulls} WHERE false"
        )

    def _period(self, timestamp: Column | str) -> Column:
        """Return the index of the day partition for ``timestamp``, or of the hour partition in an hourly table."""
        return interval_index(
            clamp_timestamp(timestamp), "1 hour" if self.by_hour else "1 day"
        )

    def _stored_period(self) -> Column:
        return (
            F.unix_date("day") * 24 + F.col("hour")
            if self.by_hour
            else F.unix_date("day")
        )

    @property
    def _takes_leases(self) -> bool:
        return self.format in FILE_FORMATS and bool(self.day_of)

    def _listed(self, start: datetime | None, end: datetime | None) -> DataFrame:
        """Read the current files of the days in range by path, which, unlike a catalog read, lists them only once."""
        day_dirs = [
            name
            for name in files.list_names(self.spark, self._folder)
            if name.startswith("day=")
        ]
        if start or end:
            first = _day_partition_for_time(start or datetime.min)
            last = _day_partition_for_time(end or datetime.max)
            day_dirs = [name for name in day_dirs if first <= name <= last]
        schema = self.read().schema
        if not day_dirs:
            return self.spark.createDataFrame([], schema)
        reader = (
            self.spark.read.format(self.format)
            .schema(schema)
            .option("basePath", self._folder)
        )
        return reader.load(
            [files.as_glob(files.join(self._folder, name)) for name in day_dirs]
        )

    def _lease(
        self, kind: str, resources: Sequence[str], **options: bool
    ) -> AbstractContextManager[None]:
        if not self._takes_leases:
            return nullcontext()
        return leases.hold(
            self.spark, files.join(self._folder, ".leases", kind), resources, **options
        )

    @cached_property
    def _folder(self) -> str:
        return self.location or self._registered_location()

    def _registered_location(self) -> str:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return unquote(
            next(
                row.data_type for row in reversed(details) if row.col_name == "Location"
            )
        )

    def _check_location(self) -> None:
        actual_path = self._registered_location()
        if files.qualify_path(self.spark, actual_path) != files.qualify_path(
            self.spark, unquote(self.location)
        ):
            raise ValueError(
                f"{self.name} already exists at {actual_path}, not at {self.location}"
            )

    def _insert(self, df: DataFrame, rebalance: bool, overwrite: bool) -> None:
        spark = df.sparkSession
        df = self.with_partitions(df)
        # With many small partitions, cost scales with file count, not bytes, so even small writes should use all cores.
        nested = len(self.partition_columns) > 1
        with scoped_settings(
            spark,
            (
                {**_WRITE_SETTINGS, _MIN_PARTITION_SIZE_KEY: "32k"}
                if nested
                else _WRITE_SETTINGS
            ),
        ):
            if rebalance:
                df = self._rebalanced(df)
            if self.format in FILE_FORMATS:
                (self._replace_files if overwrite else self._add_files)(df)
            elif overwrite:
                df.writeTo(self.name).overwritePartitions()
            else:
                df.writeTo(self.name).append()

    def _replace_files(self, df: DataFrame) -> None:
        leases.check_held_leases()
        # Set the overwrite mode in the statement, so that no session setting can cause the table to be truncated.
        target = f"{self.name} WITH (partitionOverwriteMode = 'dynamic')"
        df.sparkSession.sql(
            f"INSERT OVERWRITE {target} SELECT * FROM {{rows}}", rows=df
        )

    def _add_files(self, df: DataFrame) -> None:
        # Stage the files: concurrent Spark inserts share a temporary directory, which the first to finish deletes.
        typed_df = df.withColumns(
            {
                f.name: F.col(f.name).cast(f.dataType)
                for f in StructType.fromDDL(self.schema)
            }
        )
        with ScratchDir(self.spark, ".staged", parent=self._folder) as staging_dir:
            typed_df.write.format(self.format).partitionBy(
                *self.partition_columns
            ).save(staging_dir.path())
            partitions = [()]
            for _ in self.partition_columns:
                listings = (
                    (parent, files.list_names(self.spark, staging_dir.path(*parent)))
                    for parent in partitions
                )
                partitions = [
                    (*parent, name)
                    for parent, names in listings
                    for name in names
                    if "=" in name
                ]
            with self._lease("days", [folders[0] for folders in partitions if folders]):
                leases.check_held_leases()
                files.move_content(self.spark, staging_dir.path(), self._folder)
                if any(partitions):
                    clauses = " ".join(map(_partition_clause, partitions))
                    self.spark.sql(
                        f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}"
                    )

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Shuffle each partition's rows to a few write tasks. AQE coalesces small tasks and splits skewed ones."""
        if self.partition_columns != ["day"]:
            return df.hint("rebalance", *self.partition_columns)
        salt = F.pmod(F.spark_partition_id(), F.lit(_WRITERS_PER_DAY))
        return (
            df.withColumn("_writer", salt)
            .hint("rebalance", "day", "_writer")
            .drop("_writer")
        )


@dataclass(frozen=True)
class _Snapshot(Table):
    listed: DataFrame = field(kw_only=True, compare=False)

    def read(self) -> DataFrame:
        return self.listed

    def is_empty(self) -> bool:
        return self.listed.isEmpty()

    def clear_day(self, day: date) -> None:
        raise ValueError(f"a snapshot of {self.name} cannot be changed")

    def _insert(self, df: DataFrame, rebalance: bool, overwrite: bool) -> None:
        raise ValueError(f"a snapshot of {self.name} cannot be changed")


@contextmanager
def joint_upkeep(
    one: Table, other: Table, journal: Journal | None = None, label: str = ""
) -> Iterator[None]:
    """Hold the maintenance leases of two tables.

    Neither lease is held while waiting for the other, so readers can acquire them in any order without deadlock.
    """
    while True:
        with one.upkeep(journal, label), ExitStack() as stack:
            try:
                stack.enter_context(other.upkeep(journal, label, patient=False))
            except leases.LeaseConflictError:
                one, other = other, one
            else:
                yield
                return


def collect_distinct_days(df: DataFrame) -> set[date]:
    """Collect the distinct non-null ``day`` values. The number of calendar dates bounds the result size."""
    return {day for (day,) in df.select("day").distinct().collect() if day}


def find_missing_rows(
    df: DataFrame, existing_df: DataFrame, compare: Sequence[str]
) -> DataFrame:
    """Return the multiset difference of ``df`` and ``existing_df``, matching on the ``compare`` columns.

    Like ``exceptAll``, but duplicates are expanded in chunks, so a row that is repeated
    billions of times is not generated by a single task.
    """
    value_aggs = [F.max(name).alias(name) for name in df.columns if name not in compare]
    signed_df = df.withColumn("_copies", F.lit(1)).unionByName(
        existing_df.select(*compare, F.lit(-1).alias("_copies")),
        allowMissingColumns=True,
    )
    net_counts_df = signed_df.groupBy(*compare).agg(
        F.sum("_copies").alias("_copies"), *value_aggs
    )
    chunks_df = net_counts_df.filter("_copies > 0").withColumn(
        "_left",
        F.explode(F.sequence("_copies", F.lit(1), F.lit(-_MAX_COPIES_PER_CHUNK))),
    )
    copies = F.array_repeat(
        F.lit(0), F.least("_left", F.lit(_MAX_COPIES_PER_CHUNK)).cast("int")
    )
    return (
        chunks_df.hint("rebalance")
        .withColumn("_copy", F.explode(copies))
        .select(*df.columns)
    )


def _day_partition_value(timestamp: Column | str) -> Column:
    return utc_day(clamp_timestamp(timestamp))


def _format_day_partition(day: date | None) -> str:
    return f"day={day or _NULL_PARTITION}"


def _day_partition_for_time(timestamp: datetime) -> str:
    return (
        f"day={(timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp).date()}"
    )


def _partition_clause(folders: Sequence[str]) -> str:
    pairs = (folder.split("=") for folder in folders)
    specs = (
        f"{name} = {'NULL' if value == _NULL_PARTITION else repr(value)}"
        for name, value in pairs
    )
    return f"PARTITION ({', '.join(specs)})"


def _location_clause(path: str | None) -> str:
    return (
        "LOCATION '{}'".format(path.replace("\\", "\\\\").replace("'", "\\'"))
        if path
        else ""
    )

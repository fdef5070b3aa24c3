"""Scratch directories on shared storage that all executors can access and that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import scoped_settings
from tickloom.sources import files

# Unlike Spark's default (INT96), this timestamp type has column statistics, so time filters can skip row groups.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_CURRENT_OWNER: ContextVar[str | None] = ContextVar("owner", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


class ScratchDir:
    """A new, uniquely named scratch directory, under the shared directory by default.

    When used as a context manager, it is deleted on exit. Otherwise it is kept until the enclosing
    ``owning_scratch`` block exits, since a lazily evaluated DataFrame may still read from it.
    """

    def __init__(
        self, spark: SparkSession, label: str = "work", parent: str | None = None
    ):
        self.spark = spark
        self.id = uuid.uuid4().hex[:16]
        self._folder = files.join(
            parent or _CURRENT_OWNER.get() or get_shared_dir(spark),
            f"{label}-{self.id}",
        )

    def path(self, *names: object) -> str:
        return files.join(self._folder, *names)

    def materialize(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Write ``df`` to this directory as Parquet and read it back.

        This truncates its lineage, freezes any nondeterministic results and gives the planner
        accurate size statistics, so the data is broadcast only when it is small.
        """
        path = self.path(name or uuid.uuid4().hex)
        with scoped_settings(df.sparkSession, PARQUET_SETTINGS):
            df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        fs, hadoop_path = files.resolve_hadoop_path(self.spark, self._folder)
        fs.delete(hadoop_path, True)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new scratch directory and read it back."""
    return ScratchDir(df.sparkSession).materialize(df)


@contextmanager
def owning_scratch(spark: SparkSession) -> Iterator[ScratchDir]:
    """Scope the scratch directories that this thread creates to the block, and delete them on exit.

    DataFrames returned by operators read from these directories, so consume or write them inside the block.
    """
    with ScratchDir(spark, "owned") as scratch_root:
        token = _CURRENT_OWNER.set(scratch_root.path())
        try:
            yield scratch_root
        finally:
            _CURRENT_OWNER.reset(token)

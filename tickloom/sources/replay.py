"""Replay stored rows to a streaming query in successive batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.session import scoped_settings
from tickloom.sources import files
from tickloom.sources.datasets import stream_files
from tickloom.sources.scratch import PARQUET_SETTINGS, ScratchDir


class StreamReplay:
    """Splits ``rows`` into batches by the integer ``batch_id_col`` and releases them in that order.

    The input is read once. A query reading ``stream()`` sees a batch only after it is released.
    """

    def __init__(self, rows: DataFrame, batch_id_col: Column):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = ScratchDir(self._spark, "replay")
        self.path = self._folder.path("delivered")
        files.make_folder(self._spark, self.path)
        with scoped_settings(self._spark, PARQUET_SETTINGS):
            batched_df = rows.withColumn("delivery", batch_id_col.cast("bigint"))
            batched_df.write.partitionBy("delivery").parquet(
                self._folder.path("waiting")
            )
        names = files.list_names(self._spark, self._folder.path("waiting"))
        self._waiting = sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith("delivery=")
        )

    @property
    def waiting(self) -> list[int]:
        """The ids of the pending batches, in ascending order."""
        return list(self._waiting)

    def stream(self) -> DataFrame:
        return stream_files(self._spark, self.path, self._schema)

    def release(self, batch_id: int) -> None:
        """Make one batch visible to the stream. This is a no-op if the batch has no pending rows."""
        if batch_id in self._waiting:
            self._waiting.remove(batch_id)
            pending_path = self._folder.path("waiting", f"delivery={batch_id}")
            files.move(self._spark, pending_path, files.join(self.path, batch_id))

    def deliver(self, query: StreamingQuery, batch_id: int) -> None:
        """Release one batch to a running query as a single micro-batch and wait until it is processed."""
        self.release(batch_id)
        # The first call may return early if a trigger listed the source files before the release.
        query.processAllAvailable()
        query.processAllAvailable()

    def feed(self, query: StreamingQuery, batch_ids: Iterable[int]) -> None:
        """Deliver the given batches to a running query, then stop it."""
        try:
            for batch_id in batch_ids:
                self.deliver(query, batch_id)
        finally:
            query.stop()

    def __iter__(self) -> Iterator[int]:
        """Release the remaining batches, one per iteration."""
        for batch_id in list(self._waiting):
            self.release(batch_id)
            yield batch_id

"""Write-ahead journal for recovering from a job that fails partway through a write.

Overwriting partitions of a file-based table is not atomic, so a job first writes its output to a
journal. After a failure, the next run completes the write from the journal.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources import files
from tickloom.sources.scratch import ScratchDir

_SEALED_MARKER = "sealed"
_CLOSED_MARKER = "closed"


class IncompleteMaintenanceError(RuntimeError):
    """Another job failed partway through rewriting a table and must be rerun first."""


@dataclass(frozen=True)
class JournalEntry:
    """The data for one journaled write. An entry is open from the time it is sealed until it is closed."""

    spark: SparkSession
    folder: str
    own: ScratchDir | None = None

    def rows(self, name: str = "rows") -> DataFrame:
        return self.spark.read.parquet(files.join(self.folder, name))

    def seal(self) -> JournalEntry:
        files.touch(self.spark, files.join(self.folder, _SEALED_MARKER))
        return self

    def close(self) -> None:
        """Mark the entry as closed. Its files are deleted only if this run wrote them."""
        files.touch(self.spark, files.join(self.folder, _CLOSED_MARKER))
        if self.own:
            self.own.remove()


@dataclass(frozen=True)
class Journal:
    spark: SparkSession
    folder: str

    def write(
        self, label: object, df: DataFrame, **extra_dfs: DataFrame
    ) -> JournalEntry:
        """Write ``df`` and any named ``extra_dfs`` to a new entry. The caller seals it after validation."""
        scratch = ScratchDir(self.spark, str(label), parent=self.folder)
        for name, entry_df in {"rows": df, **extra_dfs}.items():
            scratch.materialize(entry_df, name)
        return JournalEntry(self.spark, scratch.path(), scratch)

    def open_entries(self, label: object) -> list[JournalEntry]:
        """Return the entries for ``label`` that are sealed but not closed."""
        names = [
            name
            for name in files.list_names(self.spark, self.folder)
            if name.rpartition("-")[0] == str(label)
        ]
        entries = [
            JournalEntry(self.spark, files.join(self.folder, name)) for name in names
        ]
        return [entry for entry in entries if self._is_open(entry)]

    def _is_open(self, entry: JournalEntry) -> bool:
        file_names = files.list_names(self.spark, entry.folder)
        return _SEALED_MARKER in file_names and _CLOSED_MARKER not in file_names


def register_journal(
    spark: SparkSession, registry_dir: str, journal: Journal | None, label: str
) -> None:
    """Register a job's journal in ``registry_dir``, raising if another registered journal has open entries."""
    journal_id = journal and f"{label}-{zlib.crc32(journal.folder.encode()):08x}"
    registered_ids = [
        name for name in files.list_names(spark, registry_dir) if "." not in name
    ]
    for name in registered_ids:
        other_label = name.rpartition("-")[0]
        journal_dir = files.read_text(spark, files.join(registry_dir, name))
        if name != journal_id and Journal(spark, journal_dir).open_entries(other_label):
            raise IncompleteMaintenanceError(
                f"first rerun the {other_label} that was interrupted; its journal is {journal_dir}"
            )
    if journal_id and journal_id not in registered_ids:
        files.write_text(spark, files.join(registry_dir, journal_id), journal.folder)

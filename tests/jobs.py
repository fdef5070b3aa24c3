"""Helpers for running a streaming job to completion and inspecting its output."""

from __future__ import annotations

from pathlib import Path

from tickloom.streaming.runner import AVAILABLE_NOW


def run(start_job, *args, **kwargs):
    query = start_job(*args, trigger=AVAILABLE_NOW, **kwargs)
    query.awaitTermination()
    return query


def stored(table, *columns):
    return sorted(tuple(row) for row in table.rows().selectExpr(*columns).collect())


def snapshot(directory) -> dict[Path, bytes]:
    return {
        path: path.read_bytes()
        for path in local(directory).rglob("*")
        if path.is_file()
    }


def local(location) -> Path:
    return Path(str(location).removeprefix("file:"))


def corrupt_files(paths) -> None:
    """Overwrite data files with invalid bytes so that any read that opens one fails."""
    paths = list(paths)
    assert paths
    for path in paths:
        path.write_bytes(b"made-up garbage")

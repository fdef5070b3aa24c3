"""Spark sessions and settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "tickloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Cluster size, catalogs and credentials are left to ``spark-submit``.

    The library also works with an externally created session, regardless of its time zone.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of a block, then restore the previous values.

    The settings are visible to other threads in the session, so use this only for tuning, never for
    settings that affect query results.
    """
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if previous_values[key] != settings[key]]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if previous_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_values[key])

"""Publish a table to a topic to load or replay historical data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators import records
from tickloom.sources.topics import Topic

logger = logging.getLogger(__name__)


def publish_table(
    df: DataFrame, topic: Topic, schema: str, schema_id: int, id_column: str
) -> DataFrame:
    """Publish each row that conforms to ``schema`` as an unkeyed record, and return the rejected rows.

    The result contains ``id_column`` and ``missing_fields``. A directory-backed topic also uses
    ``id_column`` as the offset.
    """
    encoded = records.encode(df, schema, schema_id).filter(F.isnotnull("value"))
    topic.publish(
        encoded.withColumns(
            {"log_offset": F.col(id_column), "appended_at": F.current_timestamp()}
        )
    )
    rejected = records.find_unencodable_rows(df, schema).select(
        id_column, "missing_fields"
    )
    if count := rejected.count():
        logger.warning("%d rows lack a required field and were not published", count)
    return rejected

"""Tests comparing each named query with its reference SQL on sample and edge-case data."""

import sys
from unittest.mock import patch

import pytest

from tests import builders
from tests.comparison import assert_matches_sql, assert_same_table
from tickloom.plans import get_named_queries
from tickloom.session import scoped_settings
from tickloom.streaming import candles

QUERIES = get_named_queries()
SHARED_STATEMENTS = {
    "candles_sliding": "SLIDING_CANDLES_SQL",
    "candles_backfill": "SLIDING_CANDLES_SQL",
}
# These return a processing timestamp, which the reference SQL cannot reproduce.
TIMESTAMPED_QUERIES = {"gated_ingest", "ingest_micro_batch_audit"}
# These write one partition directory per day and ticker, which is slow on a local disk.
MANY_PARTITION_QUERIES = {
    "candle_checkpoint_inspect",
    "candle_late_repair",
    "candle_stream_drift",
    "candle_table_merge",
    "candles_backfill",
    "feed_to_tables",
    "stream_candles",
    "stream_candles_late",
    "stream_candles_rescale",
    "stream_candles_restart",
    "stream_job_metrics",
    "stream_time_quarantine",
}
# These either do not take usable trades as their input or may be sensitive to input order.
NON_COMPARABLE_QUERIES = {
    "approx_latency_quantiles",
    "approx_price_bounds",
    "headline_sentiment_model",
    "ticker_clusters",
    "trade_anomaly_scores",
}


def get_reference_sql(query_name):
    module = sys.modules[QUERIES[query_name].__module__]
    return getattr(
        module, SHARED_STATEMENTS.get(query_name, f"{query_name.upper()}_SQL"), None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def check(spark, query_name, data_dir):
    result_df = QUERIES[query_name](spark, str(data_dir))
    if query_name in TIMESTAMPED_QUERIES:
        assert result_df.filter("processed_at IS NULL").isEmpty()
        result_df = result_df.drop("processed_at")
    assert_matches_sql(result_df, get_reference_sql(query_name), data_dir)


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    builders.write_datasets(spark, data_dir, builders.generate_edge_case_datasets())
    return data_dir


@pytest.fixture(scope="module")
def cleaned(spark, tmp_path_factory):
    """Write the edge-case datasets without the unusable ticks that analyses should ignore."""
    data_dir = tmp_path_factory.mktemp("cleaned")
    datasets = builders.generate_edge_case_datasets()
    datasets["trade_ticks"] = [
        row
        for row in datasets["trade_ticks"]
        if None not in row[1:5] and 0 < row[3] < builders.INF and row[4] > 0
    ]
    builders.write_datasets(spark, data_dir, datasets)
    return data_dir


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    builders.write_datasets(spark, data_dir, {})
    return data_dir


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_sample_data(spark, data_root, name):
    check(
        spark,
        name,
        data_root / ("sf0.001" if name in MANY_PARTITION_QUERIES else "sf0.01"),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_cases_in_non_utc_time_zone(spark, awkward, name):
    with scoped_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        check(spark, name, awkward)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_unusable_trades_do_not_change_the_result(spark, awkward, cleaned, name):
    result = QUERIES[name](spark, str(awkward)).toArrow()
    assert result.num_rows > 0
    if name not in NON_COMPARABLE_QUERIES:
        assert_same_table(
            result, QUERIES[name](spark, str(cleaned)).toArrow(), atol=1e-6
        )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_datasets_return_empty_result(spark, empty, name):
    # The watermark report always has one row per candidate delay, even for empty input.
    assert QUERIES[name](spark, str(empty)).count() == (
        6 if name == "watermark_delay_loss" else 0
    )


def test_late_candles_query_starts_one_stream_and_leaves_none_active(spark, awkward):
    with patch.object(
        candles, "start_candles", wraps=candles.start_candles
    ) as start_spy:
        check(spark, "stream_candles_late", awkward)
    assert start_spy.call_count == 1 and not spark.streams.active


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())

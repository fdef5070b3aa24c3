"""Tests for physical plan properties that determine whether a query scales."""

import re

import pytest

from tickloom.plans import get_named_queries
from tickloom.sources.scratch import ScratchDir

QUERIES = get_named_queries()


@pytest.fixture
def final_plan(spark, data_root, capsys):
    def get_final_plan(name):
        result = QUERIES[name](spark, str(data_root / "sf0.001"))
        result.collect()
        result.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    "name",
    [
        "candles_multi_resolution",
        "candles_raw_vs_clean",
        "crossover_backtest",
        "feed_trade_id_gaps",
        "max_drawdown",
        "moving_bands",
        "topic_offset_gaps",
    ],
)
def test_plan_scans_input_once_and_avoids_unscalable_operators(final_plan, name):
    plan = final_plan(name)
    assert plan.count("FileScan") == 1
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plan
    )


@pytest.mark.parametrize("name", ["ema_macd", "relative_strength_index"])
def test_indicators_scan_ticks_only_to_materialize_closes(
    spark, data_root, monkeypatch, name
):
    scan_counts = []
    original_materialize = ScratchDir.materialize

    def materialize_spy(scratch, df, *args):
        scan_counts.append(
            df._jdf.queryExecution().optimizedPlan().collectLeaves().size()
        )
        return original_materialize(scratch, df, *args)

    monkeypatch.setattr(ScratchDir, "materialize", materialize_spy)
    result = QUERIES[name](spark, str(data_root / "sf0.001"))
    assert scan_counts == [1] and not any(
        "trade_ticks" in path for path in result.inputFiles()
    )


def test_candles_use_predicate_pushdown_and_partial_hash_aggregation(final_plan):
    lines = final_plan("candles_sliding").splitlines()
    scan_index = next(i for i, line in enumerate(lines) if "FileScan" in line)
    assert (
        "PushedFilters: [IsNotNull" in lines[scan_index]
        and "exchange" not in lines[scan_index]
    )
    first_aggregate = next(
        line for line in reversed(lines[:scan_index]) if "Aggregate" in line
    )
    assert "HashAggregate" in first_aggregate and "partial_min_by" in first_aggregate


@pytest.mark.parametrize(
    "name, step, times",
    [
        ("batch_audit_report", "ArrowEvalPython", 1),
        ("feed_truncation_loss", "from_json", 1),
        ("order_flow", "from_json", 2),
    ],
)
def test_filter_does_not_duplicate_parsing(final_plan, name, step, times):
    # order_flow needs a second from_json because the trade side is parsed separately from the message.
    assert final_plan(name).count(step) == times

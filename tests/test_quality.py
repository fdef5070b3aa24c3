from dataclasses import replace

from tests.builders import NAN
from tickloom.operators import quality

# Each row is a trade with its batch ID and its expected outcome under the default rules.
CASES = [
    (0, "BTCUSDT", 42000.5, 3, "accepted"),
    (0, "ETHUSDT", 0.00001, 1, "accepted"),
    (0, "BTCUSDT", 1000000.0, 1, "accepted"),
    (0, "BTCUSDT", 0.0, 1, "dropped"),
    (0, "AAPL", 190.0, 0, "dropped"),
    (0, None, 10.0, 1, "dropped"),
    (0, "ETHUSDT", None, 1, "dropped"),
    (1, "BTCUSDT", 100.0, 1, "diverted"),
    (1, "BTCUSDT", 1000000.01, 1, "diverted"),
    (2, "ETHUSDT", 0.000001, 1, "diverted"),
    (3, "ETHUSDT", NAN, 1, "diverted"),
    (4, "BTC/USDT", 100.0, 1, "diverted"),
    (5, "BTCUSDT", -5.0, 1, "dropped"),
]


def trades(spark):
    return spark.createDataFrame(
        CASES, "batch int, ticker string, price double, size bigint, fate string"
    )


def get_rule_outcomes(spark, rules):
    trades_df = trades(spark)
    routed_dfs = quality.route_by_verdict(
        trades_df, quality.audit_batches(trades_df, rules, ["batch"]), ["batch"]
    )
    return [sorted(row.fate for row in df.collect()) for df in routed_dfs]


def test_batch_is_accepted_or_diverted_as_a_whole(spark):
    assert get_rule_outcomes(spark, quality.DEFAULT_RULES) == [
        ["accepted"] * 3,
        ["diverted"] * 5,
    ]


def test_empty_rule_list_accepts_all_trades_passing_sanity_filter(spark):
    assert get_rule_outcomes(spark, []) == [["accepted"] * 3 + ["diverted"] * 5, []]


def test_price_bounds_and_allow_list_are_configurable(spark):
    rules = [
        replace(quality.PRICE_RANGE, low=0.0, high=2e6),
        replace(quality.TICKER_ALLOWED, allowed=["BTCUSDT"]),
    ]
    audit_results = quality.audit_batches(trades(spark), rules, ["batch"]).collect()
    assert sorted(row.batch for row in audit_results if row.passed) == [1, 5]


def test_audit_counts_violations_per_rule(spark):
    audit = quality.audit_batches(trades(spark), quality.DEFAULT_RULES).first()
    assert (audit.rows, audit.checked, audit.offenders, audit.passed) == (
        13,
        8,
        4,
        False,
    )
    assert dict(audit.violations) == {"price_range": 3, "ticker_allowed": 1}


def test_empty_input_passes_audit(spark):
    assert (
        quality.audit_batches(trades(spark).limit(0), quality.DEFAULT_RULES)
        .first()
        .passed
    )


def test_allow_list_dataframe_ignores_nulls_and_duplicates(spark):
    allowed_df = spark.createDataFrame(
        [("BTCUSDT",), ("BTCUSDT",), ("ETHUSDT",), (None,)], "ticker string"
    )
    rule = replace(quality.TICKER_ALLOWED, allowed=allowed_df)
    assert sorted(
        row.ticker for row in trades(spark).filter(rule.violated()).collect()
    ) == ["AAPL", "BTC/USDT"]


def test_sanity_filter_keeps_nan_in_parquet_file_with_only_nan_and_negative_prices(
    spark, tmp_path
):
    trades(spark).filter("batch IN (3, 5)").coalesce(1).write.parquet(
        str(tmp_path / "trades")
    )
    assert (
        quality.filter_sane_trades(spark.read.parquet(str(tmp_path / "trades"))).count()
        == 1
    )

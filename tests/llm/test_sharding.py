import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import corpus
from tickloom.llm import queries, sharding


def get_shard_sizes(assignments):
    """Return the size of each shard in bytes, after asserting that its slots are contiguous."""
    shards = defaultdict(list)
    for row in assignments:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return [sum(row["size"] for row in shards[shard]) for shard in range(len(shards))]


def plan_balanced_shards(size_counts, num_shards):
    plan = defaultdict(list)
    capacity = sharding.compute_balanced_capacity(size_counts, num_shards)
    for size, first, last, shard in sharding.best_fit_decreasing(
        size_counts, capacity, num_shards
    ):
        plan[shard] += [size] * (last - first + 1)
    return plan


@given(st.lists(st.integers(1, 60)), st.integers(1, 50))
def test_plan_matches_naive_best_fit_decreasing(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [items for items in bins if sum(items) + size <= capacity]
        (
            max(candidate_bins, key=sum).append(size)
            if candidate_bins
            else bins.append([size])
        )
    plan = [[] for _ in bins]
    for size, first, last, shard in sharding.best_fit_decreasing(
        Counter(sizes), capacity, len(sizes)
    ):
        plan[shard] += [size] * (last - first + 1)
    assert plan == bins


@given(st.dictionaries(st.integers(1, 10**6), st.integers(1, 30)), st.integers(1, 30))
def test_balanced_capacity_respects_shard_count_and_overflows_by_at_most_one_group(
    size_counts, num_shards
):
    plan = plan_balanced_shards(size_counts, num_shards)
    assert (
        plan.keys() <= set(range(num_shards))
        and Counter(sum(plan.values(), [])) == size_counts
    )
    assert all(
        sum(sizes[:-1]) <= sharding.compute_balanced_capacity(size_counts, num_shards)
        for sizes in plan.values()
    )


@pytest.mark.parametrize("texts", [1, 23, 24, 25, 100, 250, 1000])
def test_equal_size_texts_are_distributed_evenly_across_shards(texts):
    texts_per_shard = [
        len(sizes) for sizes in plan_balanced_shards({108: texts}, 24).values()
    ]
    assert (
        len(texts_per_shard) == min(texts, 24)
        and max(texts_per_shard) - min(texts_per_shard) <= 1
    )


def test_scales_to_200k_shards(spark):
    docs_df = spark.range(400_000).selectExpr(
        "id AS doc_id", "lpad(string(id), 6, '0') AS text"
    )
    counts_df = (
        sharding.assign_shards(sharding.measure(docs_df), capacity=30)
        .groupBy("shard")
        .count()
    )
    assert tuple(
        counts_df.agg(F.count("*"), F.max("shard"), F.max("count")).first()
    ) == (200_000, 199_999, 2)


def test_handles_edge_case_rows_and_group_larger_than_shard(spark):
    rows = corpus.awkward() + [
        (100 + n, corpus.generate_text(n if n % 3 else 0, 80)) for n in range(600)
    ]
    assignments = sharding.assign_shards(
        sharding.measure(corpus.documents(spark, rows)), shards=8
    ).collect()
    expected = [
        (doc_id, len(data := (text or "").encode()) + 8, zlib.crc32(data))
        for doc_id, text in rows
    ]
    assert corpus.sorted_rows(row[:3] for row in assignments) == corpus.sorted_rows(
        expected
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {row.text_crc32 for row in assignments}
    )
    long_doc_size, duplicates_size, *other_sizes = get_shard_sizes(assignments)
    assert (
        long_doc_size > duplicates_size > max(other_sizes)
        and len(other_sizes) == 6
        and max(other_sizes) < 1.05 * min(other_sizes)
    )


def test_fixed_capacity_with_custom_group_key(spark, tmp_path):
    docs_df = corpus.documents(spark, [(n, "x" * 2) for n in range(10)])
    assignments_df = sharding.assign_shards(
        sharding.measure(docs_df, F.nullif(F.col("doc_id") % 4, F.lit(0))), capacity=50
    )
    assert get_shard_sizes(assignments_df.collect()) == [50, 50]
    sharding.write(docs_df, assignments_df, str(tmp_path / "shards"), rows_per_file=3)
    assert (
        spark.read.parquet(str(tmp_path / "shards")).count() == 10
        and len(list(tmp_path.rglob("*.parquet"))) == 4
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        sharding.assign_shards(
            sharding.measure(corpus.documents(spark, [])), shards=24
        ).collect()
        == []
    )


def test_even_shards_query_balances_shard_sizes(spark, data_root):
    sizes = get_shard_sizes(
        queries.even_shards(spark, str(data_root / "sf0.01")).collect()
    )
    assert len(sizes) == 24 and max(sizes) < 1.01 * min(sizes)

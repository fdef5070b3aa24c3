"""Test importance resampling and its radix sort against pure-Python references. All text is synthetic."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import awkward, documents, generate_text, sorted_rows
from tickloom.llm import importance, queries, radix_sort


def reference_importance_weights(
    rows, targets, percent=5, min_words=20, num_buckets=10_000, longest=3
):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(words):
        ngrams = (
            words[i : i + n]
            for n in range(1, longest + 1)
            for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]

    doc_features = [hash_ngrams(tokenize(text)) for _, text in rows]
    source_counts = Counter(bucket for row in doc_features for bucket in row)
    target_counts = Counter(
        bucket for text in targets for bucket in hash_ngrams(tokenize(text))
    )
    source_total = source_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in range(num_buckets)
    ]
    scored = []
    for (doc_id, text), row in zip(rows, doc_features):
        draw = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(log_ratios[b] for b in row)
        score = (
            None
            if doc_id is None
            else weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        )
        scored.append([doc_id, len(tokenize(text)), len(row), weight, score, None])
    eligible = sorted(
        (row for row in scored if row[0] is not None and row[1] >= min_words),
        key=lambda r: (-r[4], r[0]),
    )
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[5] = rank
    return scored


@pytest.mark.parametrize(
    "targets, options",
    [
        ([generate_text(1, 40), None, "", "ÉA_b9 c"], {"percent": 70}),
        ([], {"percent": 100, "min_words": 0, "longest": 5}),
    ],
)
def test_edge_case_weights_and_ranks_match_reference(spark, targets, options):
    rows = [
        *awkward(),
        (60, "Éa B9,c[d]`e{f}@G/0:\x7fz"),
        (61, f"one {'w' * 70_000} two three"),
    ]
    target_df = spark.createDataFrame([(text,) for text in targets], "text string")
    result = importance.resample(documents(spark, rows), target_df, **options)
    assert sorted_rows(result.collect()) == sorted_rows(
        reference_importance_weights(rows, targets, **options)
    )


def test_samples_documents_similar_to_target(spark):
    target_text = "the rate of interest on bonds and the price of gold " * 3
    docs = documents(
        spark,
        [(n, target_text if n % 10 == 3 else generate_text(n, 33)) for n in range(100)],
    )
    sampled_df = importance.select_sampled_documents(
        docs, importance.resample(docs, documents(spark, [(0, target_text * 900)]), 10)
    )
    assert sampled_df.columns == docs.columns and sorted(
        row.doc_id for row in sampled_df.collect()
    ) == list(range(3, 100, 10))


def test_empty_input_returns_no_rows(spark):
    assert (
        importance.resample(
            documents(spark, []), documents(spark, [(1, "a b")])
        ).collect()
        == []
    )


def test_query_matches_reference_on_sample_documents(spark, data_root):
    docs, target = (
        pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        for name in ("documents", "benchmark")
    )
    rows = list(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))
    expected = [
        (row[0], *row[2:])
        for row in reference_importance_weights(rows, target["text"].to_pylist())
    ]
    result = queries.importance_sample(spark, str(data_root / "sf0.001"))
    assert {dtype for _, dtype in result.dtypes} == {"bigint"} and sorted_rows(
        result.collect()
    ) == sorted_rows(expected)


@pytest.mark.parametrize(
    "values, digit_bits",
    [([-(2**63), -1, 0, 2**40, 2**63 - 1], 16), ([5] * 9 + [-7, 0, 6], 3)],
)
def test_radix_sort_is_stable_across_full_long_range(spark, values, digit_bits):
    rng = random.Random(3)
    rows = [(n, rng.choice(values), rng.randint(-3, 3)) for n in range(2000)]
    df = spark.createDataFrame(rows, "n long, digit long, block int").withColumn(
        "position", F.lit("replaced")
    )
    result = radix_sort.with_position(
        df, [F.col("digit"), F.bitwise_not("block")], digit_bits=digit_bits
    )
    expected_order = sorted(rows, key=lambda row: (row[1], -row[2]))
    assert sorted_rows(result.collect()) == sorted_rows(
        (*row, position) for position, row in enumerate(expected_order)
    )


def test_radix_sort_keeps_order_of_equal_keys_and_rejects_null_keys(spark):
    result = radix_sort.with_position(spark.range(300, numPartitions=4), [F.lit(7)])
    assert sorted(map(tuple, result.collect())) == [(n, n) for n in range(300)]
    with pytest.raises(ValueError, match="null"):
        radix_sort.with_position(spark.range(3), [F.nullif("id", F.lit(1))])

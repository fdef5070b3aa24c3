import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tickloom.llm import arrays, queries, toxicity


def test_class_prior_corrects_for_unlabelled_positives():
    # Treating unlabelled documents as negatives would cap the probability of those with the feature at 0.5.
    unlabelled = (np.arange(1000) < 200).astype(np.float32)[:, None]
    weights, bias = toxicity.fit(np.ones((200, 1), np.float32), unlabelled, prior=0.2)
    assert arrays.sigmoid(weights[0] + bias) > 0.9 and arrays.sigmoid(bias) < 0.1


def test_detects_unlabelled_toxic_documents_among_edge_case_rows(spark):
    # The insult is made up for the test.
    synthetic_rows = [
        (
            100 + n,
            corpus.generate_text(n, 120) + " You Grobnik, grobniks!" * (n % 8 == 0),
        )
        for n in range(400)
    ]
    rows = corpus.awkward() + synthetic_rows
    docs_df = corpus.documents(spark, rows)
    positives_df = spark.createDataFrame(
        [(100 + n,) for n in range(0, 200, 8)] * 2 + [(None,), (9999,)], "doc_id long"
    )
    scored_rows = toxicity.score(
        docs_df, toxicity.train(docs_df, positives_df, prior=0.12, max_unlabelled=300)
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.predicted} == set(
        range(100, 500, 8)
    )


@pytest.mark.parametrize("scale, overfitted", [(0.1, False), (4.0, True)])
def test_risk_gradient_matches_finite_differences_with_non_negative_correction(
    scale, overfitted
):
    rng, prior = np.random.default_rng(0), 0.4
    dense = rng.random((9, 5)) * (rng.random((9, 5)) < 0.8), rng.random((30, 5)) * (
        rng.random((30, 5)) < 0.1
    )
    theta = np.append(scale * rng.random(5), -1.0)

    def losses(theta):
        toxic_probs, unlabelled_probs = (
            1 / (1 + np.exp(-(features @ theta[:-1] + theta[-1]))) for features in dense
        )
        return (
            -prior * np.log(toxic_probs).mean(),
            prior * np.log(1 - toxic_probs).mean()
            - np.log(1 - unlabelled_probs).mean(),
        )

    def objective(theta):
        return -losses(theta)[1] if overfitted else sum(losses(theta))

    sparse = [
        toxicity.CsrMatrix(
            x.nonzero()[1], x[x > 0], arrays.lengths_to_offsets((x > 0).sum(1)), 5
        )
        for x in dense
    ]
    numerical_gradient = [
        (objective(theta + step) - objective(theta - step)) / 2e-6
        for step in 1e-6 * np.eye(6)
    ]
    assert (losses(theta)[1] < 0) == overfitted
    assert toxicity.risk_gradient(*sparse, prior, theta) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_learns_all_predictive_terms_without_a_feature_limit(spark):
    # Eighty synthetic abuse categories, each with ten unique words.
    toxic_texts = [
        " ".join(f"{category * 10 + word:03d}zork" for word in range(10))
        for category in range(80)
    ]
    rows = [(n, toxic_texts[n % 80] if n < 800 else "plain words") for n in range(8000)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.train(docs_df, docs_df.filter("doc_id < 800"), prior=0.1)
    assert len(model.features) == 800 * 6
    assert {
        row.doc_id
        for row in toxicity.score(docs_df, model).filter("predicted = 1").collect()
    } == set(range(800))


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    queries.read(spark, data_dir).write.parquet(str(tmp_path / "documents.parquet"))
    flipped_label = F.when(queries.held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    queries.read(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    original_scores, flipped_scores = (
        sorted(queries.toxicity_scores(spark, path).collect())
        for path in (data_dir, str(tmp_path))
    )
    assert original_scores == flipped_scores


def test_scores_equal_prior_without_training_data(spark):
    empty_df = corpus.documents(spark, [])
    model = toxicity.train(empty_df, empty_df, prior=0.25)
    assert toxicity.score(empty_df, model).collect() == []
    assert {
        round(row.score, 9)
        for row in toxicity.score(
            corpus.documents(spark, corpus.awkward()), model
        ).collect()
    } == {0.25}


def test_toxicity_scores_query_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_df.collect()
    )
    positive_rate_by_label = dict(
        scored_df.filter("held_out").groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.005

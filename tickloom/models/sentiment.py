"""Headline sentiment model, trained on publisher-provided scores."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.models.evaluation import (
    EvaluationResult,
    compute_rmse_report,
    build_evaluation_result,
    is_before,
)
from tickloom.operators.news import valid_sentiment_score
from tickloom.sources.scratch import materialize

# Tokenize into lowercase unigrams, bigrams (to capture negations), and a constant term that
# keeps every headline's feature vector non-zero.
_TERMS_SQL = r"""
SELECT *, concat(
    array(''),
    words,
    zip_with(words, slice(words, 2, size(words)), (word, following) -> concat_ws(' ', word, following, ''))
) AS terms
FROM (SELECT *, regexp_extract_all(lower(coalesce(headline, '')), '\\p{L}+', 0) AS words FROM __THIS__)
"""
# Feature hashing means no terms are dropped, regardless of vocabulary size.
_NUM_FEATURES = 1 << 18
_RIDGE_PENALTY = 0.1


def train(train_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression of ``score`` on the terms of ``headline``. Requires at least one row."""
    tokenizer = SQLTransformer(statement=_TERMS_SQL)
    examples = tokenizer.transform(train_df).select("terms", "score").persist()
    try:
        return PipelineModel(
            [
                tokenizer,
                *_build_regression_pipeline(examples.count()).fit(examples).stages,
            ]
        )
    finally:
        examples.unpersist()


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, headlines: DataFrame) -> DataFrame:
    """Add ``predicted_score``, clipped to [-1, 1], to any DataFrame with a ``headline`` column."""
    clipped_score = F.greatest(F.lit(-1.0), F.least("prediction", F.lit(1.0)))
    return model.transform(headlines).select(
        *headlines.columns, clipped_score.alias("predicted_score")
    )


def train_and_score(
    headlines: DataFrame, cutoff: datetime, model_path: str
) -> EvaluationResult:
    """Train on valid scores before ``cutoff``, save the model and score every headline.

    Each row gets a ``role``: ``train``, ``test`` or ``unscored``. The baseline always predicts
    the mean training score. If the training set is empty, no model is saved and all predictions are 0.
    """
    role = (
        F.when(F.isnull("score"), "unscored")
        .when(is_before("created_at", cutoff), "train")
        .otherwise("test")
    )
    dataset = headlines.withColumn("score", valid_sentiment_score()).select(
        "news_id", "headline", "score", role.alias("role")
    )
    train_df = dataset.filter("role = 'train'")
    mean_score = train_df.agg(F.avg("score")).first()[0]
    if mean_score is None:
        predictions = dataset.withColumn("predicted_score", F.lit(0.0))
    else:
        model = train(train_df)
        model.save(model_path)
        predictions = score(model, dataset)
    predictions = materialize(predictions.drop("headline"))
    test_df = predictions.filter("role = 'test'")
    report = compute_rmse_report(
        test_df, F.col("score"), F.col("predicted_score"), F.lit(mean_score or 0.0)
    )
    return build_evaluation_result(
        "headline sentiment", predictions.drop("score"), report
    )


def _build_regression_pipeline(num_rows: int) -> Pipeline:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="counts", binary=True, numFeatures=_NUM_FEATURES
    )
    # Normalize to unit length so that a digest of many headlines does not get an inflated score.
    normalizer = Normalizer(inputCol="counts", outputCol="features")
    regression = LinearRegression(
        labelCol="score",
        regParam=_RIDGE_PENALTY / num_rows,
        standardization=False,
        solver="l-bfgs",
        maxIter=40,
        tol=1e-4,
    )
    return Pipeline(stages=[hashing_tf, normalizer, regression])

"""Document quality scoring that combines a text classifier with hierarchical site priors.

A logistic regression model gives each text a likelihood ratio. Its probabilities are aggregated into a
good-document rate per host, shrunk toward the corpus rate, and a rate per path, shrunk toward its host.
The shrinkage strength is estimated from the corpus by the method of moments for a beta-binomial model.
A document's prior is the leave-one-out rate of its path.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays, frames
from tickloom.llm.words import Words, count_repeated_lines
from tickloom.operators.skew import skew_join
from tickloom.sources.scratch import ScratchDir

RIDGE_PENALTY = 3.0
NEWTON_STEPS = 50
# Keep site rates away from 0 and 1, and bound the prior strength (a pseudo-count of documents).
RATE_BOUNDS = (0.001, 0.999)
STRENGTH_BOUNDS = (1.0, 10_000.0)

# Lowercase letters, uppercase letters, digits, spaces and non-ASCII bytes each form a class; so does each other byte.
_CLASS = np.arange(256)
(
    _CLASS[ord("a") : ord("z") + 1],
    _CLASS[ord("A") : ord("Z") + 1],
    _CLASS[ord("0") : ord("9") + 1],
) = b"aA0"
_CLASS[0x80:] = 0x80
_CLASS = np.unique(_CLASS, return_inverse=True)[1]


def features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: word count, mean word length, repetition rates and byte class frequencies."""
    words, n_classes = Words(texts), _CLASS.max() + 1
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(np.diff(words.byte_offsets), 1)
    flat_indices = (
        arrays.row_indices(words.byte_offsets) * n_classes + _CLASS[words.data]
    )
    class_freqs = (
        np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
            -1, n_classes
        )
        / n_bytes[:, None]
    )
    is_consecutive_repeat = ~arrays.run_starts(
        arrays.row_indices(words.offsets) * len(words.distinct) + words.codes
    )
    text_stats = [
        np.log1p(words.counts) / 10,
        np.log1p(words.characters() / n_words) / 3,
        arrays.row_sums(is_consecutive_repeat, words.offsets) / n_words,
        words.repeated() / n_words,
        count_repeated_lines(texts) / (words.count_bytes(words.data == ord("\n")) + 1),
    ]
    return np.column_stack([*text_stats, np.sqrt(class_freqs)])


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model. ``prior`` is the fraction of good documents in its training data."""

    weights: np.ndarray
    bias: float
    prior: float

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        return features(texts) @ self.weights + self.bias


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> QualityModel:
    """Fit a model on at most ``max_rows`` documents whose ``quality`` in ``labels`` is 0 or 1.

    Null labels are ignored, and conflicting labels for the same id are averaged. Unless both classes are
    present, the model predicts the smoothed fraction of good documents for every text.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sample = frames.bounded_sample(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), max_rows
    )

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "text"):
            matrix = features(batch["text"]).astype(np.float32)
            packed = arrays.binary(
                matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "label": batch["label"], "features": packed}
            )

    labelled = frames.texts(docs).join(F.broadcast(sample), "doc_id")
    featurized = labelled.mapInArrow(
        featurize_partition, "doc_id long, label double, features binary"
    )
    table = (
        featurized.groupBy("doc_id", "label")
        .agg(F.max("features").alias("x"))
        .toArrow()
        .sort_by("doc_id")
    )
    n_features = features(pa.array([b""])).shape[1]
    x = (
        np.frombuffer(b"".join(table["x"].to_pylist()), np.float32)
        .reshape(-1, n_features)
        .astype(np.float64)
    )
    return _fit_logistic_regression(x, table["label"].to_numpy())


def _fit_logistic_regression(x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Fit ridge logistic regression by Newton's method on standardized features, with a floor on their scale."""
    prior = (y.sum() + 1) / (len(y) + 2)
    if not 0 < y.sum() < len(y):
        return QualityModel(
            np.zeros(x.shape[1]), float(np.log(prior / (1 - prior))), prior
        )
    mean = x.mean(0)
    scale = np.maximum(x.std(0), 0.05)
    design = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    penalty = np.append(np.full(x.shape[1], RIDGE_PENALTY), 1e-6)
    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        p = arrays.sigmoid(design @ weights)
        hessian = (design.T * (p * (1 - p))) @ design + np.diag(penalty)
        weights -= (
            step := np.linalg.solve(hessian, design.T @ (p - y) + penalty * weights)
        )
        if np.abs(step).max() < 1e-8:
            break
    return QualityModel(
        weights[:-1] / scale, float(weights[-1] - mean / scale @ weights[:-1]), prior
    )


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's lowercase host without ``www.`` and its first path directory, or nulls if it is malformed."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def score(
    docs: DataFrame,
    model: QualityModel,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Compute each row's ``text_score``, ``host_prior``, ``path_prior``, posterior ``score`` and ``kept`` flag.

    The output starts with ``doc_id``, ``host`` and ``path``. ``kept`` is true if the text has at least one word and
    the score is at least ``threshold``, so null and blank texts are rejected. Null hosts and paths are grouped
    under the empty string. Duplicate rows and rows with a null id each contribute to the priors and are scored.
    """
    site_keys = [
        F.coalesce(F.nullif(col, F.lit("")).cast("string"), F.lit(""))
        for col in (host, path)
    ]
    texts = frames.texts(docs, site_keys[0].alias("host"), site_keys[1].alias("path"))

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "text"):
            has_words = [bool(text.strip()) for text in batch["text"].to_pylist()]
            scored_batch = batch.drop_columns("text").append_column(
                "log_odds", pa.array(model.log_odds(batch["text"]))
            )
            yield scored_batch.append_column("worded", pa.array(has_words))

    predictions = texts.mapInArrow(
        predict_partition,
        "doc_id long, host string, path string, log_odds double, worded boolean",
    )
    predictions = frames.store(
        predictions.withColumn("text_score", _sigmoid(F.col("log_odds"))), scratch
    )
    log_likelihood_ratio = F.col("log_odds") - float(
        np.log(model.prior / (1 - model.prior))
    )
    scored = with_site_priors(predictions, scratch).withColumn(
        "score", _sigmoid(log_likelihood_ratio + _logit(F.col("path_prior")))
    )
    is_kept = F.col("worded") & (F.col("score") >= threshold)
    return scored.select(
        "doc_id",
        "host",
        "path",
        "text_score",
        "host_prior",
        "path_prior",
        "score",
        is_kept.alias("kept"),
    )


def with_site_priors(
    predictions: DataFrame, scratch: ScratchDir | None = None
) -> DataFrame:
    """Add ``host_prior`` and ``path_prior`` to rows with ``doc_id``, ``host``, ``path`` and ``text_score``.

    To avoid double counting, the host prior uses the host's other paths and the path prior uses the path's other rows.
    """
    path_stats = predictions.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.sum("text_score").alias("good")
    )
    path_stats = frames.store(path_stats, scratch)
    host_stats = path_stats.groupBy("host").agg(
        F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
    )
    n, score_sum = path_stats.agg(F.sum("n"), F.sum("good")).first()
    corpus_rate = float(np.clip(score_sum / n if n else 0.5, *RATE_BOUNDS))
    host_strength = _estimate_prior_strength(
        host_stats.select("host_n", "host_good", F.lit(corpus_rate))
    )
    other_path_totals = (
        F.col("host_n") - F.col("n"),
        F.col("host_good") - F.col("good"),
    )
    path_stats = skew_join(path_stats, host_stats, ["host"], "path")
    path_stats = path_stats.select(
        "host",
        "path",
        "n",
        "good",
        _smoothed_rate(*other_path_totals, F.lit(corpus_rate), host_strength).alias(
            "host_prior"
        ),
    )
    path_stats = frames.store(path_stats, scratch)
    path_strength = _estimate_prior_strength(
        path_stats.select("n", "good", "host_prior")
    )
    other_row_totals = (F.col("n") - 1, F.col("good") - F.col("text_score"))
    joined = skew_join(predictions, path_stats, ["host", "path"], "doc_id")
    return joined.withColumn(
        "path_prior",
        _smoothed_rate(*other_row_totals, F.col("host_prior"), path_strength),
    ).drop("n", "good")


def _estimate_prior_strength(group_stats: DataFrame) -> float:
    """Estimate the prior strength, as a pseudo-count of documents, from the groups' overdispersion.

    ``group_stats`` holds each group's size, score sum and prior. A group of size ``n`` is expected to have
    ``1 + (n - 1) / (strength + 1)`` times the binomial variance. Large groups get roughly equal weight.
    """
    n, score_sum, prior = (F.col(name) for name in ("n", "good", "prior"))
    excess_variance = (score_sum - n * prior) ** 2 / (n * prior * (1 - prior)) - 1
    excess_variance, max_excess = (
        group_stats.toDF("n", "good", "prior")
        .filter(n > 1)
        .agg(F.sum(excess_variance / n), F.sum((n - 1) / n))
        .first()
    )
    return (
        float(np.clip(max_excess / excess_variance - 1, *STRENGTH_BOUNDS))
        if max_excess and excess_variance > 0
        else STRENGTH_BOUNDS[1]
    )


def _smoothed_rate(
    n: Column, score_sum: Column, prior: Column, strength: float
) -> Column:
    low, high = RATE_BOUNDS
    return F.least(
        F.greatest((score_sum + strength * prior) / (n + strength), F.lit(low)),
        F.lit(high),
    )


def _logit(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))

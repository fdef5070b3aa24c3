"""Toxicity classifier trained with non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017).

No negative labels are required. The unlabelled data contains toxic documents at the rate of the class
prior, so the negative risk is estimated as the loss on the unlabelled sample minus the prior-weighted
loss on the toxic sample. Training keeps this estimate non-negative, since a flexible model would
otherwise overfit the few toxic examples.

Features are hashed words and word prefixes. Spark computes their document frequencies in both samples and
selects all that are significantly more frequent in the toxic one. Each text has few of these features,
so the model is fitted on sparse matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays, frames
from tickloom.llm.words import Words
from tickloom.sources.scratch import ScratchDir

FEATURE_BITS = 30
PREFIX_BYTES = (3, 4, 5, 6, 7)
MIN_EVIDENCE = 4.0
MIN_LIFT = 3.0
# Added to the word count when normalizing term counts, so that a single word cannot dominate a short text.
PADDING_WORDS = 50
STEPS, LEARNING_RATE, DECAY = 400, 0.1, 2e-4

# Lowercases ASCII letters and maps non-alphanumeric ASCII bytes to a space.
_CASE_FOLD_TABLE = np.frombuffer(
    bytes(b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256)).lower(),
    np.uint8,
)


def _extract_terms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the case-folded words and a row of feature hashes per distinct word, with -1 for missing prefixes."""
    data, offsets = arrays.flatten(texts)
    words = Words(arrays.binary(_CASE_FOLD_TABLE[data], offsets))
    data, offsets = arrays.flatten(words.distinct)
    prefixes = arrays.uint64_windows(data)[offsets[:-1]]
    lengths = np.diff(offsets)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.distinct.to_numpy(False)),
        np.uint64,
        len(lengths),
    )
    hashes = np.column_stack(
        [word_hashes, *(prefixes << np.uint64(64 - 8 * size) for size in PREFIX_BYTES)]
    )
    hashes = (arrays.mix64(hashes) >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
    return words, np.where(lengths[:, None] >= [0, *PREFIX_BYTES], hashes, -1)


def _term_occurrences(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and term ID of every term occurrence, skipping -1 entries."""
    terms_per_word = arrays.lists(
        terms[terms >= 0], arrays.lengths_to_offsets((terms >= 0).sum(1))
    )
    term_ids, offsets = words.expand(terms_per_word)
    return arrays.row_indices(offsets), term_ids


@dataclass(frozen=True)
class CsrMatrix:
    """A compressed sparse row (CSR) matrix that supports left and right multiplication by a vector."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray
    width: int

    __array_ufunc__ = None

    @classmethod
    def of(cls, table: pa.Table, width: int) -> CsrMatrix:
        columns, values = (
            table[name].combine_chunks() for name in ("columns", "values")
        )
        offsets = arrays.lengths_to_offsets(columns.value_lengths().to_numpy())
        return cls(
            columns.flatten().to_numpy(), values.flatten().to_numpy(), offsets, width
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return arrays.row_sums(
            self.values * weights[self.columns], self.offsets, np.float64
        )

    def __rmatmul__(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns,
            self.values * np.repeat(row_weights, np.diff(self.offsets)),
            self.width,
        )


def build_design_matrix(texts: pa.Array, features: np.ndarray) -> CsrMatrix:
    """Build a row per text with the square root of each feature's frequency per 100 words. ``features`` must be sorted."""
    words, terms = _extract_terms(texts)
    positions = np.searchsorted(features, terms)
    row_idx, col_idx = _term_occurrences(
        words, np.where(np.append(features, -2)[positions] == terms, positions, -1)
    )
    cells, counts = np.unique(row_idx << 32 | col_idx, return_counts=True)
    values = np.sqrt(
        100 * counts / (words.counts[cells >> 32] + PADDING_WORDS), dtype=np.float32
    )
    offsets = np.searchsorted(cells >> 32, np.arange(len(texts) + 1))
    return CsrMatrix(
        (cells & 0xFFFFFFFF).astype(np.int32), values, offsets, len(features)
    )


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return arrays.sigmoid(
            build_design_matrix(texts, self.features) @ self.weights + self.bias
        )


def risk_gradient(
    toxic: CsrMatrix, unlabelled: CsrMatrix, prior: float, theta: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the logistic-loss risk at ``theta``, which holds the weights followed by the bias.

    If the estimated negative risk is below zero, return its negated gradient instead, so the next step raises it.
    """
    toxic_logits, unlabelled_logits = (
        matrix @ theta[:-1] + theta[-1] for matrix in (toxic, unlabelled)
    )
    negative_risk = (
        np.logaddexp(0, unlabelled_logits).mean()
        - prior * np.logaddexp(0, toxic_logits).mean()
    )
    if negative_risk >= 0:
        toxic_grad = np.full(len(toxic), -prior)
        unlabelled_grad = arrays.sigmoid(unlabelled_logits)
    else:
        toxic_grad = prior * arrays.sigmoid(toxic_logits)
        unlabelled_grad = -arrays.sigmoid(unlabelled_logits)
    logit_grads = (toxic_grad, toxic), (unlabelled_grad, unlabelled)
    return sum(
        np.append(grad @ matrix, grad.sum()) / len(matrix)
        for grad, matrix in logit_grads
    )


def fit(
    toxic: CsrMatrix, unlabelled: CsrMatrix, prior: float
) -> tuple[np.ndarray, float]:
    """Minimize the non-negative risk with Adam and return the weights and bias. Also accepts dense arrays.

    Weights are constrained to be non-negative because the features were selected as indicators of toxicity.
    """
    theta = np.append(np.zeros(len(toxic)) @ toxic, np.log(prior / (1 - prior)))
    moment1 = np.zeros_like(theta)
    moment2 = np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        gradient = risk_gradient(toxic, unlabelled, prior, theta) + np.append(
            DECAY * theta[:-1], 0
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        learning_rate = LEARNING_RATE * (1 - step / STEPS)
        theta -= (
            learning_rate
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        theta[:-1] = np.maximum(theta[:-1], 0)
    return theta[:-1], float(theta[-1])


def train(
    docs: DataFrame,
    confirmed_toxic: DataFrame,
    prior: float,
    max_toxic: int = 5_000,
    max_unlabelled: int = 20_000,
) -> ToxicityModel:
    """Train on samples of up to ``max_toxic`` IDs from ``confirmed_toxic`` and ``max_unlabelled`` from all ``docs``.

    ``prior`` is the fraction of toxic documents in ``docs``. Rows with a null ID are not sampled, and duplicate
    IDs count once. If ``docs`` contains no confirmed ID, the model predicts the prior for every text.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    ids = (
        frames.filter_non_null_ids(docs)
        .select(F.col("doc_id").cast("long").alias("doc_id"))
        .distinct()
    )
    toxic = frames.bounded_sample(
        ids.join(confirmed_toxic.select("doc_id"), "doc_id", "left_semi"), max_toxic
    )
    unlabelled = frames.bounded_sample(ids, max_unlabelled)
    sampled_ids = toxic.withColumn("toxic", F.lit(True)).union(
        unlabelled.withColumn("toxic", F.lit(False))
    )
    sample = frames.texts(docs).join(F.broadcast(sampled_ids), "doc_id")
    with ScratchDir(docs.sparkSession, "toxicity") as scratch:
        sample = sample.repartition(
            frames.get_shuffle_partitions(docs), "doc_id"
        ).dropDuplicates(["doc_id", "toxic"])
        sample = frames.store(sample, scratch)
        sizes = dict(sample.groupBy("toxic").count().collect())
        features = (
            _select_features(sample, sizes[True], sizes[False])
            if True in sizes
            else np.zeros(0, np.int64)
        )
        if not len(features):
            return ToxicityModel(
                features, np.zeros(0), float(np.log(prior / (1 - prior)))
            )
        schema = "doc_id long, toxic boolean, columns array<int>, values array<float>"
        table = sample.mapInArrow(
            partial(_featurize_batches, features=features), schema
        ).toArrow()
    table = table.sort_by([("toxic", "descending"), ("doc_id", "ascending")])
    matrices = (
        CsrMatrix.of(part, len(features))
        for part in (table[: sizes[True]], table[sizes[True] :])
    )
    return ToxicityModel(features, *fit(*matrices, prior))


def _select_features(sample: DataFrame, n_toxic: int, n_unlabelled: int) -> np.ndarray:
    """Select features overrepresented in the toxic sample, by lift and Poisson log-likelihood ratio."""
    counts = sample.mapInArrow(
        _count_document_frequencies, "feature long, toxic long, unlabelled long"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("toxic").alias("seen"), F.sum("unlabelled").alias("elsewhere")
    )
    observed = F.col("seen")
    expected = (F.col("elsewhere") + 1) * (n_toxic / n_unlabelled)
    log_likelihood_ratio = observed * F.log(observed / expected) - observed + expected
    selected = counts.filter(
        (observed >= MIN_LIFT * expected) & (log_likelihood_ratio >= MIN_EVIDENCE)
    )
    return np.sort(selected.select("feature").toArrow()[0].to_numpy())


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "text"):
        text_idx, terms = _term_occurrences(*_extract_terms(batch["text"]))
        pairs = np.sort(terms << 32 | text_idx)
        pairs = pairs[arrays.run_starts(pairs)]
        bounds = arrays.run_offsets(pairs >> 32)
        toxic_counts = arrays.row_sums(
            batch["toxic"].to_numpy(False)[pairs & 0xFFFFFFFF], bounds
        )
        yield pa.record_batch(
            {
                "feature": pairs[bounds[:-1]] >> 32,
                "toxic": toxic_counts,
                "unlabelled": np.diff(bounds) - toxic_counts,
            }
        )


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], features: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "text"):
        matrix = build_design_matrix(batch["text"], features)
        list_columns = {
            name: arrays.lists(getattr(matrix, name), matrix.offsets)
            for name in ("columns", "values")
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "toxic": batch["toxic"], **list_columns}
        )


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the text. Null and empty texts get the model's minimum score. Duplicate rows and
    rows with a null ID are scored like any other.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "text"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.probabilities(batch["text"])}
            )

    scored = frames.texts(docs).mapInArrow(score_batches, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

"""Text quality by a support vector machine on naive Bayes features.

A text is the set of its byte n-grams. Each n-gram's indicator is scaled by the
logarithm of how much more often good texts have it than bad ones (naive Bayes),
and a linear model with hinge loss is fitted to that by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.storage import read_table
from tidemart.llm.words import distinct

GRAM_LENGTHS = range(1, 5)
BUCKET_BITS = 18
GOOD_FROM = 0.3
# Odd constants that spread n-grams over the buckets and keep the lengths apart.
_MIX, _APART = np.uint32(0x9E3779B1), np.uint32(0x01000193)


def gram_buckets(text: bytes | None) -> np.ndarray:
    """Distinct hash buckets of the n-grams of a whole text."""
    first = np.frombuffer(text or b"", np.uint8).astype(np.uint32)
    code, buckets = first, []
    for n in GRAM_LENGTHS:
        if n > 1:
            code = (code[:-1] << np.uint32(8)) | first[n - 1 :]
        if not len(code):
            break
        buckets.append((code + np.uint32(n) * _APART) * _MIX >> np.uint32(32 - BUCKET_BITS))
    return distinct(np.concatenate(buckets)) if buckets else first


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios, weights on the scaled indicators, and the margin's logistic scale."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, buckets: np.ndarray) -> float:
        """Signed distance of a text, whose feature vector has unit length, plus the bias."""
        x = self.ratios[buckets]
        norm = float(np.sqrt(x @ x)) or 1.0
        return float(x @ self.weights[buckets]) / norm + float(self.weights[-1])

    def score(self, text: bytes | None) -> float:
        """Probability that the text is good."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(gram_buckets(text)) + self.offset, -500, 500))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per bucket, the log of its share among good texts' n-grams over that among bad ones'."""
    size = 1 << BUCKET_BITS
    share = []
    for label in (True, False):
        own = [r for r, g in zip(rows, good) if g == label]
        count = 1.0 + np.bincount(np.concatenate(own), minlength=size)
        share.append(count / (len(own) + 2))
    return np.log(share[0] / share[1])


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float = 10.0, epochs: int = 12) -> np.ndarray:
    """Weights (the last is the bias) that minimise squared norm plus ``cost`` times hinge losses.

    One dual variable per text, kept between 0 and ``cost``, is set to its best
    value in turn, in random order.
    """
    weights = np.zeros((1 << BUCKET_BITS) + 1)
    values = []
    for buckets in rows:
        x = ratios[buckets]
        values.append(x / (np.sqrt(x @ x) or 1.0))
    dual, sign = np.zeros(len(rows)), np.where(good, 1.0, -1.0)
    rng = np.random.default_rng(11)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            buckets, x = rows[i], values[i]
            gradient = sign[i] * (x @ weights[buckets] + weights[-1]) - 1
            # The feature vector has unit length and a bias of one beside it.
            new = min(max(dual[i] - gradient / 2, 0.0), cost)
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[buckets] += step * x
                weights[-1] += step
                dual[i] = new
    return weights


def fit_logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Newton's method, lightly regularised)."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    theta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (good - p) - 1e-2 * theta)
        theta += np.clip(step, -5, 5)
    return float(theta[0]), float(theta[1])


def learn_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality") -> QualityModel | float:
    """Fit the model to all rows of ``labelled``, which must fit into the Spark driver.

    A fifth of the rows is kept out of the fit and sets the logistic scale. With
    one class alone nothing can be learned: the result is then the share of good rows (0.5 for no rows).
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = [gram_buckets(t.as_py()).astype(np.int32) for t in batch.column(0).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets, pa.list_(pa.int32())), batch.column(1)], names=["buckets", "good"]
            )

    table = (
        labelled.where(F.col(label_col).isNotNull())
        .select(F.col(text_col), (F.col(label_col) == 1).alias("good"))
        .mapInArrow(features, "buckets array<int>, good boolean")
        .toArrow()
    )
    good = np.array(table["good"].to_pylist(), bool)
    rows = [r.values.to_numpy() for r in table["buckets"]]
    aside = np.arange(len(rows)) % 5 == 0
    if len({*good[aside]}) < 2 or len({*good[~aside]}) < 2:
        return float(good.mean()) if len(good) else 0.5
    fit = [r for r, a in zip(rows, aside) if not a]
    ratios = log_count_ratios(fit, good[~aside])
    weights = fit_hinge(fit, good[~aside], ratios)
    plain = QualityModel(ratios, weights, 1.0, 0.0)
    slope, offset = fit_logistic(np.array([plain.margin(r) for r, a in zip(rows, aside) if a]), good[aside])
    return QualityModel(ratios.astype(np.float32), weights.astype(np.float32), slope, offset)


def score_quality(
    docs: DataFrame, model: QualityModel | float, text_col: str = "text", carry: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """The columns ``carry`` of every row and the ``score`` of its whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            texts = batch.column(0).cast(pa.binary())
            scores = [m if isinstance(m, float) else m.score(t.as_py()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(scores, pa.float64())], names=[*carry, "score"]
            )

    rows = docs.select(F.col(text_col).alias("_text"), *carry)
    schema = rows.select(*carry, F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(score, schema)


def document_quality(spark: SparkSession, source_dir: str, max_rows: int = 8000) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out fifth.

    The model is fitted on about ``max_rows`` labelled documents, picked by hash.
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    labels = read_table(spark, source_dir, "labels").where(F.col("quality").isNotNull() & (fold != 0))
    share = max_rows / max(labels.count(), 1)
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20) < share)
    model = learn_quality(docs.join(F.broadcast(picked.select("doc_id", "quality")), "doc_id"))
    held_out = F.coalesce(fold == 0, F.lit(False)).alias("held_out")
    scored = score_quality(docs.select("doc_id", held_out, "text"), model, carry=("doc_id", "held_out"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))

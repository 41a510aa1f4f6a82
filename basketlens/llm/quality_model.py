"""Quality classifier: regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics. Spark sums the class
moments; the model is one Gaussian per class with a shrunken covariance, and the
score compares the two log densities, computed with Cholesky factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.plans.materialize import reliable
from basketlens.session import ship_package
from basketlens.sources.tables import read_table

#: Share of the covariance that is replaced by its pooled and by its diagonal form.
POOLED, DIAGONAL = 0.05, 0.05
#: Score from which a text is predicted to be good.
MIN_SCORE = 0.3


def _mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_BYTES = np.arange(256)
_CLASSES = np.array(
    [
        _mask("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        _mask("0123456789"),
        _mask("#*$%&<>@=_~^\\/{}[]"),
        _mask("|"),
        _mask("!?"),
        _mask(".,;:"),
        _mask(" \t\r"),
        _mask("\n"),
        _BYTES >= 128,
    ],
    dtype=np.float64,
)


def text_features(text: str) -> list[float]:
    """Statistics of one text, on scales where they are roughly normal."""
    data = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(len(data), 1)
    shares = _CLASSES @ counts / size
    parts = counts[counts > 0] / size
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    pairs = len(set(zip(words, words[1:])))
    return [
        float(np.log1p(len(words))),
        *np.sqrt(shares).tolist(),
        float(-(parts * np.log(parts)).sum()),
        float(np.log1p(len(data) / n)),
        # Distinct words fall with length by a power law; the exponent does not.
        float(np.log(max(len(set(words)), 1)) / np.log(n + 1)),
        float(np.sqrt(1 - pairs / max(len(words) - 1, 1))) if len(words) > 1 else 0.0,
        float(np.sqrt(1 - len(set(lines)) / len(lines))),
    ]


N_FEATURES = len(text_features(""))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_features(text.as_py() or "") for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "features"])


@dataclass(frozen=True)
class QualityModel:
    """Log prior, mean and inverse Cholesky factor of the covariance of classes 0 and 1."""

    priors: tuple[float, float]
    means: np.ndarray
    whitening: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        logs = []
        for prior, mean, white in zip(self.priors, self.means, self.whitening):
            distance = (((features - mean) @ white.T) ** 2).sum(axis=1)
            logs.append(prior + np.log(np.diag(white)).sum() - distance / 2)
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit_quality_model(labelled: DataFrame) -> QualityModel:
    """Fit to all rows of ``labelled`` (features, quality 0 or 1).

    Only the sums of each class reach the driver. A class without rows gets the
    moments of the other, so that every score is the smoothed class share.
    """
    p = N_FEATURES
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    x = lambda i: F.get("features", i)
    moments = [F.sum(x(i)) for i in range(p)] + [F.sum(x(i) * x(j)) for i, j in pairs]
    rows = {r[0]: np.array(r[1:], float) for r in labelled.where("quality IN (0, 1)").groupBy("quality").agg(F.count(F.lit(1)), *moments).collect()}
    zero = np.zeros(1 + p + len(pairs))
    classes = [rows.get(c, zero) for c in (0, 1)]
    total = sum(classes)

    def gaussian(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = max(sums[0], 1.0)
        mean, square = sums[1 : p + 1] / n, np.zeros((p, p))
        for (i, j), value in zip(pairs, sums[p + 1 :]):
            square[i, j] = square[j, i] = value / n
        return mean, square - np.outer(mean, mean)

    pooled = gaussian(total)[1]
    means, whitening = [], []
    for sums in classes:
        mean, covariance = gaussian(sums if sums[0] else total)
        covariance = (1 - POOLED - DIAGONAL) * covariance + POOLED * pooled + DIAGONAL * np.diag(np.diag(covariance))
        factor = np.linalg.cholesky(covariance + 1e-5 * np.eye(p))
        means.append(mean)
        whitening.append(np.linalg.inv(factor))
    priors = tuple(float(np.log((sums[0] + 1) / (total[0] + 2))) for sums in classes)
    return QualityModel(priors, np.array(means), np.array(whitening))


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(features))], ["doc_id", "score"])


def score_quality(docs: DataFrame, labels: DataFrame, is_training: Column) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) with a model fitted to ``labels``.

    ``is_training`` is a condition on doc_id that admits a label to the fit. The
    score uses the text alone. Null texts count as empty and are scored too;
    if labels of one document disagree, the lower one counts.
    """
    ship_package(docs.sparkSession)
    features = reliable(docs.select("doc_id", "text").mapInArrow(_features, "doc_id long, features array<double>"))
    known = labels.where(F.col("quality").isNotNull() & is_training).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    model = fit_quality_model(features.join(known, "doc_id"))
    return features.mapInArrow(lambda batches: _score(batches, model), "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a hash of the id, that the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents of a data folder."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score_quality(docs, labels, ~held_out(F.col("doc_id")))
    predicted = (F.col("score") >= MIN_SCORE).cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))

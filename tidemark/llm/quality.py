"""A quality classifier: regularised quadratic discriminant over document statistics.

Each text becomes a short vector of transformed statistics (log lengths, log odds
of character classes and of repeated words and lines).  Each class has a mean and
a covariance that is shrunk towards the pooled covariance and its diagonal.  The
raw score is the difference of the classes' Gaussian log densities, from
Mahalanobis distances under Cholesky factors computed once; a logistic curve fitted
on the training rows turns it into a probability.

Null texts count as empty.  Labels other than 0 and 1 are ignored, and each row of
a repeated label counts.  With one class only, every text gets the same score, 1 if
there are no bad examples; so an unlabelled corpus is kept whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.llm.files import written
from tidemark.sources.tables import read_table

#: Scores from here on count as good.
GOOD = 0.7
#: Share of the pooled covariance in each class's, and of the diagonal in the pooled one.
TO_POOLED, TO_DIAGONAL = 0.2, 0.1
#: Raw scores are clipped to this size and counted in steps of 1/4 to fit the logistic curve.
CLIP, STEPS = 60, 4

_CLASSES = np.zeros((256, 6))
_CLASSES[ord("A") : ord("Z") + 1, 0] = 1
_CLASSES[ord("0") : ord("9") + 1, 1] = 1
_CLASSES[[ord(c) for c in ".,;:'\"-?"], 2] = 1
_CLASSES[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"-?"], 3] = 1
_CLASSES[128:, 4] = 1
_CLASSES[[9, 10, 11, 12, 13, 32], 5] = 1


def _log_odds(part: np.ndarray | float, whole: np.ndarray | float):
    return np.log((part + 0.5) / (whole - part + 0.5))


def statistics(texts: list[str]) -> np.ndarray:
    """A row of transformed statistics per text."""
    rows = np.zeros((len(texts), 12))
    for k, text in enumerate(texts):
        data = text.encode("utf-8")
        counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        words, lines = data.split(), data.split(b"\n")
        share = counts[counts > 0] / max(1, len(data))
        rows[k, :6] = _log_odds(counts @ _CLASSES, len(data))
        rows[k, 6:] = (
            np.log1p(len(words)),
            np.log((len(data) + 1) / (len(words) + 1)),
            _log_odds(len(words) - len(set(words)), len(words)),
            _log_odds(len(lines) - len(set(lines)), len(lines)),
            -(share * np.log(share)).sum(),
            _log_odds(counts[33:127].max(), len(data)),
        )
    return rows


@dataclass(frozen=True)
class Discriminant:
    """Means, inverse Cholesky factors and log determinants of class 0 and 1, and the logistic curve."""

    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def raw(self, x: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0."""
        distance = [(((x - m) @ f.T) ** 2).sum(1) + d for m, f, d in zip(self.means, self.factors, self.log_dets)]
        return np.clip((distance[0] - distance[1]) / 2, -CLIP, CLIP)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.raw(x) + self.shift, -500, 500)))


@dataclass(frozen=True)
class Constant:
    """The model of a training set that lacks a class."""

    value: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.full(len(x), self.value)


def _moments(rows: DataFrame) -> dict[int, np.ndarray]:
    """Per label, the sum over rows of (1, x)(1, x)': counts, sums and products."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {}
        for batch in batches:
            for label, part in batch.groupby("quality"):
                x = np.stack(part["x"].tolist())
                x = np.hstack([np.ones((len(x), 1)), x])
                total[label] = total.get(label, 0) + x.T @ x
        for label, m in total.items():
            yield pd.DataFrame({"quality": label, "k": range(m.size), "v": m.ravel()})

    sums = rows.mapInPandas(partial, "quality int, k int, v double").groupBy("quality", "k").agg(F.sum("v").alias("v"))
    held = sums.toPandas()
    return {int(label): m.sort_values("k")["v"].to_numpy().reshape(2 * (round(len(m) ** 0.5),)) for label, m in held.groupby("quality")}


def _logistic(raw: np.ndarray, good: np.ndarray, bad: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through weighted scores, by Newton's method."""
    x = np.stack([raw, np.ones_like(raw)], 1)
    w, prior = np.array([0.1, 0.0]), np.diag([1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        n = good + bad
        step = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + prior, x.T @ (good - n * p) - prior @ w)
        w = w + np.clip(step, -1, 1)
    return float(max(w[0], 1e-3)), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> Discriminant | Constant:
    """Learns from all rows of ``labels`` (key, quality) whose document is in ``docs``."""

    @F.pandas_udf("array<double>")
    def x(texts: pd.Series) -> pd.Series:
        return pd.Series(list(statistics(texts.fillna("").tolist())), dtype=object)

    marks = labels.select(F.col(key).alias("key"), F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)")
    rows = written(docs.select(F.col(key).alias("key"), x(F.col(text)).alias("x")).join(marks, "key").select("quality", "x"), "labelled")
    sums = _moments(rows)
    if set(sums) != {0, 1}:
        return Constant(0.0 if set(sums) == {0} else 1.0)
    counts = np.array([sums[c][0, 0] for c in (0, 1)])
    means = np.array([sums[c][0, 1:] / n for c, n in zip((0, 1), counts)])
    spreads = np.array([sums[c][1:, 1:] / n - np.outer(m, m) for c, n, m in zip((0, 1), counts, means)])
    pooled = np.tensordot(counts / counts.sum(), spreads, 1)
    pooled = (1 - TO_DIAGONAL) * pooled + TO_DIAGONAL * np.diag(np.diag(pooled)) + 1e-3 * np.eye(len(pooled))
    lower = [np.linalg.cholesky((1 - TO_POOLED) * s + TO_POOLED * pooled) for s in spreads]
    model = Discriminant(means, np.array([np.linalg.inv(c) for c in lower]), np.array([2 * np.log(np.diag(c)).sum() for c in lower]))

    @F.pandas_udf("int")
    def step(column: pd.Series) -> pd.Series:
        return pd.Series(np.round(model.raw(np.stack(column.tolist())) * STEPS).astype(np.int32))

    seen = rows.groupBy(step("x").alias("step")).agg(F.sum("quality").alias("good"), F.count("*").alias("n")).toPandas()
    slope, shift = _logistic(seen["step"].to_numpy() / STEPS, seen["good"].to_numpy(float), (seen["n"] - seen["good"]).to_numpy(float))
    return Discriminant(model.means, model.factors, model.log_dets, slope, shift)


def score(text: Column, model: Discriminant | Constant) -> Column:
    """The probability, 0 to 1, that ``text`` is good."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(statistics(texts.fillna("").tolist())))

    return scored(text)


def keep_good(docs: DataFrame, model: Discriminant | Constant, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores below GOOD."""
    return docs.where(score(F.col(text), model) >= GOOD)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document; a quarter of the labels, chosen by a hash of the key, is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))

"""Labelled rows to learn from, and a logistic fit over sparse features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier learns from, at most.
SAMPLE_ROWS = 20_000


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept for testing: one in five by the checksum of its id, never one without an id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """(text, label) of at most ``rows`` labelled ids that are not held out, chosen by a hash of the id.

    An id labelled several times has its largest label.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def fit_logistic(
    row: np.ndarray, feature: np.ndarray, value: np.ndarray, label: np.ndarray, features: int, penalty: float = 1.0, rounds: int = 300
) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on the entries (row, feature, value), by accelerated gradient steps."""
    weights, intercept = np.zeros(features), 0.0
    if not len(label):
        return weights, intercept
    ahead, ahead_intercept = weights, intercept
    step = 1 / (0.25 * largest_curvature(row, feature, value, len(label), features) + penalty)
    for turn in range(rounds):
        raw = np.bincount(row, value * ahead[feature], len(label)) + ahead_intercept
        error = 1 / (1 + np.exp(-np.clip(raw, -500, 500))) - label
        new = ahead - step * (np.bincount(feature, value * error[row], features) + penalty * ahead)
        new_intercept = ahead_intercept - step * error.sum()
        pull = turn / (turn + 3)
        ahead, ahead_intercept = new + pull * (new - weights), new_intercept + pull * (new_intercept - intercept)
        weights, intercept = new, new_intercept
    return weights, float(intercept)


def largest_curvature(row: np.ndarray, feature: np.ndarray, value: np.ndarray, rows: int, features: int) -> float:
    """A bound on the largest eigenvalue of the features' Gram matrix, intercept included, by power iteration."""
    vector, size = np.ones(features + 1), 1.0
    for _ in range(30):
        product = np.bincount(row, value * vector[feature], rows) + vector[-1]
        vector = np.append(np.bincount(feature, value * product[row], features), product.sum())
        size = float(np.linalg.norm(vector))
        vector = vector / size
    return 1.1 * size

"""What the two document classifiers share: labelled samples of bounded size and calibrated scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F


def sample_keys(labels: DataFrame, key: str, label: str, most: int) -> tuple[DataFrame, dict[int, float]]:
    """About ``most`` keys of each of the labels 0 and 1, with the label, and the share of each label's keys that they are.

    Labels with fewer keys keep all of them. A key's hash decides, so every run takes
    the same ones. Rows that repeat a key and label count once, which bounds the result.
    """
    once = labels.select(key, label).distinct()
    totals = dict(once.groupBy(label).count().collect())
    shares = {x: min(1.0, most / max(totals.get(x, 0), 1)) for x in (0, 1)}
    place = F.xxhash64(key) / 2.0**64 + 0.5
    return once.where(place <= F.when(F.col(label) == 1, shares[1]).otherwise(shares[0])), shares


def class_weights(labels: np.ndarray, totals: dict[int, float]) -> np.ndarray:
    """Weights that give the classes of a sample the shares that they have among all labelled rows."""
    weights = np.ones(len(labels))
    for x in (0, 1):
        own = labels == x
        if own.any():
            weights[own] = totals.get(x, 0) / own.sum()
    return weights / max(weights.sum(), 1e-9)


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1e-4, steps: int = 50) -> np.ndarray:
    """Coefficients, the constant last, of a logistic regression by damped Newton steps."""
    rows = np.hstack([features, np.ones((len(features), 1))])
    found = np.zeros(rows.shape[1])
    for _ in range(steps):
        p = probability(features, found)
        slope = rows.T @ (weights * (labels - p)) - ridge * found
        bend = (rows * (weights * p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(found))
        step = np.linalg.solve(bend, slope)
        found += step / max(1.0, np.abs(step).max() / 2)
    return found


def probability(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ coefficients[:-1] + coefficients[-1], -40, 40)))

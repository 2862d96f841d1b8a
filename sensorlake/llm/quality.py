"""Document quality with naive Bayes support vectors.

Word n-gram indicators are scaled by the log ratio of their counts in the two
classes, which a large sample of labelled documents decides. A linear hinge-loss
model over the scaled indicators is then fitted on a smaller one by dual coordinate
descent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sensorlake.llm.batches import Remembered, hash64, map_column
from sensorlake.llm.labels import class_weights, fit_logistic, probability, sample_keys

BUCKETS = 1 << 18
SAME_AGAIN = np.uint64(0x5851F42D4C957F2D)
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityModel:
    """``weights`` of the n-gram buckets, already scaled by ``ratios``; ``scale`` turns margins into probabilities."""

    ratios: np.ndarray
    weights: np.ndarray
    scale: np.ndarray


def word_code(word: str) -> int:
    """Half a code for the word's letters and digits in lower case, half for the marks that end it."""
    letters = word.rstrip("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~").lower()
    return (hash64(letters) >> 32) << 32 | hash64("end " + word[len(letters):]) >> 32


@lru_cache(1)
def remembered_words() -> Remembered:
    return Remembered(word_code)


def ngrams(text: str) -> np.ndarray:
    """Buckets of the words, end marks and word pairs that a text has, each once; a word said twice running is one n-gram.

    The last bucket, which every text has, lets the linear model have a constant.
    """
    codes = remembered_words().codes(text.split())
    words, marks = codes >> np.uint64(32), codes & np.uint64(0xFFFFFFFF)
    pairs = np.where(words[1:] == words[:-1], SAME_AGAIN, words[1:] * MIX + words[:-1])
    found = np.concatenate([words, marks ^ MIX, pairs]) * MIX >> np.uint64(64 - (BUCKETS.bit_length() - 1))
    return np.append(np.unique(found), BUCKETS).astype(np.int32)


def count_ngrams(labelled: DataFrame, text: str, label: str) -> tuple[np.ndarray, dict[int, int]]:
    """Documents of each label with each bucket, and documents of each label. The driver gets two rows a bucket at most."""

    def run(batches):
        for batch in batches:
            labels = np.array(batch.column(0).to_pylist())
            found = [ngrams(x) for x in batch.column(1).to_pylist()]
            for value in np.unique(labels):
                own = [x for x, y in zip(found, labels) if y == value]
                n = np.bincount(np.concatenate(own), minlength=BUCKETS + 1)
                at = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), value), pa.int32()), pa.array(at, pa.int32()), pa.array(n[at], pa.int64())], names=["label", "bucket", "n"])

    rows = labelled.select(F.col(label).cast("int"), F.coalesce(text, F.lit("")))
    sums = rows.mapInArrow(run, "label int, bucket int, n bigint").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((2, BUCKETS + 1))
    counts[sums["label"].to_numpy(int), sums["bucket"].to_numpy(int)] = sums["n"].to_numpy(float)
    return counts[:, :BUCKETS], {x: int(counts[x, BUCKETS]) for x in (0, 1)}


def descend(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float = 1.0, rounds: int = 15, seed: int = 1) -> np.ndarray:
    """Weights of the hinge-loss model by dual coordinate descent; every row is scaled to length 1."""
    weights, duals = np.zeros(len(ratios)), np.zeros(len(rows))
    values = [ratios[x] / max(np.linalg.norm(ratios[x]), 1e-9) for x in rows]
    order = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i]) - 1
            dual = min(max(duals[i] - slope, 0.0), cost)
            if dual != duals[i]:
                weights[rows[i]] += (dual - duals[i]) * signs[i] * values[i]
                duals[i] = dual
    return weights


def margin(found: np.ndarray, model: QualityModel) -> float:
    own = model.ratios[found]
    return float(own @ model.weights[found] / max(np.linalg.norm(own), 1e-9))


def learn(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", counted: int = 100_000, most: int = 3000) -> QualityModel:
    """Fits the model to the documents that ``labels`` marks 0 or 1.

    About ``counted`` of each label count for the n-grams' ratios, so their keys can be
    broadcast and no text is shuffled; the linear model and its calibration see about
    ``most`` of each. Rows without a label of 0 or 1 teach nothing. With
    none of a label, every document gets the same score.
    """
    labels = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).alias("__label"))
    texts = documents.select(key, F.col(text).alias("__text"))
    keys, taken = sample_keys(labels, key, "__label", counted)
    counts, found = count_ngrams(texts.join(F.broadcast(keys), key), "__text", "__label")
    totals = {x: n / taken[x] for x, n in found.items()}
    shares = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    ratios = np.append(np.log(shares[1] / shares[0]), 1.0)
    sample = texts.join(F.broadcast(sample_keys(labels, key, "__label", most)[0]), key)
    found = map_column(sample, "__text", [key, "__label"], lambda values: {"found": [ngrams(x or "") for x in values]}, "found array<int>").toPandas().sort_values(key)
    rows, marks = [np.asarray(x, np.int64) for x in found["found"]], found["__label"].to_numpy(float)
    fitted = np.random.default_rng(0).random(len(rows)) < 0.75  # the rest only serves to turn margins into probabilities
    weights = descend([x for x, y in zip(rows, fitted) if y], 2 * marks[fitted] - 1, ratios)
    model = QualityModel(ratios, weights, np.zeros(2))
    margins = np.array([[margin(x, model)] for x in rows]).reshape(-1, 1)[~fitted]
    return QualityModel(ratios, weights, fit_logistic(margins, marks[~fitted], class_weights(marks[~fitted], totals)))


def score(documents: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` and ``score`` of every row's whole text: the probability of label 1. A null text counts as an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(texts: list) -> dict:
        own = shared.value
        margins = np.array([margin(ngrams(x or ""), own) for x in texts])
        return {"score": probability(margins[:, None], own.scale)}

    return map_column(documents, text, [*keep], run, "score double")

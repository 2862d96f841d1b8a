"""Toxic spans with a linear-chain conditional random field.

Every word is clean (0) or toxic (1). How much a word, and the way it begins, speak
for toxic documents is counted over labelled documents; in these the words that
mostly occur in toxic ones become the labelled tokens from which the field learns
its weights and transitions. Forward-backward marginals then give each word's
probability of being toxic: probable words make the offending spans, and the
greatest and summed probabilities make the document's score.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sensorlake.llm.batches import Remembered, hash64, map_column
from sensorlake.llm.labels import class_weights, fit_logistic, probability, sample_keys

BUCKETS = 1 << 20
STEMS = (4, 6)
WINDOW = 64
TELLING = 1.0  # log odds from which a word of a toxic document is labelled toxic
PARAMETERS = 8  # constant, weights of the word and its two stems; transitions from 0 to 1, 1 to 0 and 1 to 1; start in 1


@dataclass(frozen=True)
class ToxicityModel:
    """``evidence`` of the words' buckets, ``field``'s parameters, and ``scale`` from marginals to the document's score."""

    evidence: np.ndarray
    field: np.ndarray
    scale: np.ndarray


def word_code(word: str) -> int:
    """Buckets, of 20 bits each, of the word in lower case without marks around it and of its first 4 and 6 letters."""
    plain = word.lower().strip("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
    short, long = (hash64(f"{n} {plain[:n]}") % BUCKETS for n in STEMS)
    return (hash64(plain) % BUCKETS) << 40 | short << 20 | long


@lru_cache(1)
def remembered_words() -> Remembered:
    return Remembered(word_code)


def buckets(text: str) -> np.ndarray:
    """Three rows: the bucket of each word and those of its two beginnings."""
    codes = remembered_words().codes(text.split()).astype(np.int64)
    return np.stack([codes >> 40, codes >> 20, codes]) & (BUCKETS - 1)


def weigh_words(labelled: DataFrame, text: str, label: str, shares: dict[int, float], prior: float = 3.0) -> tuple[np.ndarray, dict[int, float]]:
    """Log odds that a document with a word in this bucket is toxic, and the documents of each label.

    Both are corrected for the ``shares`` of the labels' documents that ``labelled`` has.
    ``prior`` documents with the usual share of toxic ones are added to each bucket,
    so rare words say little. The driver gets one row a bucket at most.
    """

    def run(batches):
        for batch in batches:
            toxic = np.array(batch.column(0).to_pylist()) == 1
            found = [np.append(np.unique(buckets(x)), BUCKETS) for x in batch.column(1).to_pylist()]
            at, place = np.unique(np.concatenate(found), return_inverse=True)
            n = np.bincount(place), np.bincount(place, np.repeat(toxic, [len(x) for x in found]))
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(n[0], pa.int64()), pa.array(n[1].astype(np.int64))], names=["bucket", "n", "toxic"])

    rows = labelled.select(F.col(label).cast("int"), F.coalesce(text, F.lit("")))
    sums = rows.mapInArrow(run, "bucket int, n bigint, toxic bigint").groupBy("bucket").agg(*(F.sum(x).cast("float").alias(x) for x in ("n", "toxic"))).toArrow()
    every, toxic = np.zeros((2, BUCKETS + 1), np.float32)
    at = sums["bucket"].to_numpy()
    every[at], toxic[at] = sums["n"].to_numpy(), sums["toxic"].to_numpy()
    usual = (toxic[-1] + 1) / (every[-1] + 2)
    odds = (toxic[:-1] + prior * usual) / (every[:-1] - toxic[:-1] + prior * (1 - usual))
    return np.log(odds * np.float32(shares[0] / shares[1])), {0: float(every[-1] - toxic[-1]) / shares[0], 1: float(toxic[-1]) / shares[1]}


def windows(found: np.ndarray, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The evidence of consecutive words in rows of WINDOW words, and how many each row has; a chain spans one row."""
    n = found.shape[1]
    rows = -(-n // WINDOW)
    held = np.zeros((rows * WINDOW, 3), np.float32)
    held[:n] = evidence[found].T
    return held.reshape(rows, WINDOW, 3), np.minimum(n - WINDOW * np.arange(rows), WINDOW)


def potentials(chains: np.ndarray, field: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """exp of each word's score for toxic against clean, of the transitions, and of the start in toxic."""
    words = np.exp(np.clip(field[0] + chains @ field[1:4], -30, 30))
    return words, np.exp([[0.0, field[4]], [field[5], field[6]]]), float(np.exp(field[7]))


def marginals(chains: np.ndarray, lengths: np.ndarray, field: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each word's probability of being toxic, and those of the four transitions into it."""
    words, moves, start = potentials(chains, field)
    n, length = words.shape
    inside = np.arange(length) < lengths[:, None]
    forward = np.empty((length, n, 2))
    backward = np.ones((length, n, 2))
    state = np.stack([np.ones(n), start * words[:, 0]], axis=1)
    forward[0] = state / state.sum(axis=1, keepdims=True)
    for t in range(1, length):
        state = forward[t - 1] @ moves
        state[:, 1] *= words[:, t]
        forward[t] = state / state.sum(axis=1, keepdims=True)
    for t in range(length - 1, 0, -1):
        state = backward[t].copy()
        state[:, 1] *= words[:, t]
        state = state @ moves.T
        backward[t - 1] = np.where(inside[:, t, None], state / state.sum(axis=1, keepdims=True), 1)
    both = forward * backward
    toxic = (both[..., 1] / both.sum(axis=2)).T * inside
    into = forward[:-1, :, :, None] * moves * (backward[1:] * np.stack([np.ones_like(words), words], axis=2).transpose(1, 0, 2)[1:])[:, :, None, :]
    into /= into.sum(axis=(2, 3), keepdims=True)
    return toxic, into * inside.T[1:, :, None, None]


def fit_field(chains: np.ndarray, lengths: np.ndarray, toxic: np.ndarray, steps: int = 150, rate: float = 0.1, ridge: float = 1e-3) -> np.ndarray:
    """Parameters of the greatest likelihood by gradient steps: what the labels count less what the marginals expect."""
    field, first, second = np.array([-2.0, 0.5, 0.5, 0.5, 0.0, 0.0, 0.0, 0.0]), np.zeros(PARAMETERS), np.zeros(PARAMETERS)
    toxic = toxic * (np.arange(toxic.shape[1]) < lengths[:, None])
    both = np.arange(1, toxic.shape[1]) < lengths[:, None]
    seen = np.array([((1 - toxic[:, :-1]) * toxic[:, 1:] * both).sum(), (toxic[:, :-1] * (1 - toxic[:, 1:]) * both).sum(), (toxic[:, :-1] * toxic[:, 1:] * both).sum()])
    for step in range(1, steps + 1):
        expected, into = marginals(chains, lengths, field)
        more = toxic - expected
        moves = seen - into.sum(axis=(0, 1))[[0, 1, 1], [1, 0, 1]]
        slope = np.array([more.sum(), *np.einsum("nt,ntk->k", more, chains), *moves, more[:, 0].sum()]) / max(lengths.sum(), 1) - ridge * field
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        field = field + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return field


def word_probabilities(texts: list[str], model: ToxicityModel) -> list[np.ndarray]:
    """For each text, every word's probability of being toxic."""
    cut = [windows(buckets(x), model.evidence) for x in texts]
    if not sum(len(x) for x, _ in cut):
        return [np.zeros(0) for _ in texts]
    found, _ = marginals(np.concatenate([x for x, _ in cut]), np.concatenate([x for _, x in cut]), model.field)
    ends = np.cumsum([len(x) for x, _ in cut])
    return [found[end - len(x) : end].ravel()[: lengths.sum()] for end, (x, lengths) in zip(ends, cut)]


def summary(found: np.ndarray) -> tuple[float, float]:
    """Log odds of the most probable toxic word, and the log of 1 + the expected toxic words."""
    most = min(max(found.max(initial=0.0), 1e-6), 1 - 1e-6)
    return float(np.log(most / (1 - most))), float(np.log1p(found[found > 0.01].sum()))


def spans(text: str, found: np.ndarray, least: float = 0.5) -> list[int]:
    """Start and end, in characters, of each run of words that are probably toxic."""
    toxic = found >= least
    if not toxic.any():
        return []
    ends: list[int] = []
    for i, word in enumerate(re.finditer(r"\S+", text)):
        if toxic[i]:
            if i and toxic[i - 1]:
                ends[-1] = word.end()
            else:
                ends += word.span()
    return ends


def learn(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", counted: int = 100_000, most: int = 1500) -> ToxicityModel:
    """Fits the field to the documents that ``labels`` marks 0 or 1.

    About ``counted`` of each label count for the evidence of words, so their keys can
    be broadcast and no text is shuffled; the field and the score's scale are fitted on
    about ``most`` of each. Rows without a label of 0 or 1
    teach nothing.
    """
    labels = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).alias("__label"))
    texts = documents.select(key, F.col(text).alias("__text"))
    keys, shares = sample_keys(labels, key, "__label", counted)
    evidence, totals = weigh_words(texts.join(F.broadcast(keys), key), "__text", "__label", shares)
    shared = documents.sparkSession.sparkContext.broadcast(evidence)
    sample = texts.join(F.broadcast(sample_keys(labels, key, "__label", most)[0]), key)

    def cut(values: list) -> dict:
        """The evidence of the words, as 16-bit numbers, for the windows where some word has any, else for the first one."""
        held = []
        for value in values:
            chains, lengths = windows(buckets(value or ""), shared.value)
            telling = np.flatnonzero((chains.max(axis=2, initial=-9) > TELLING).any(axis=1)) if len(chains) else []
            kept = telling if len(telling) else slice(0, 1)
            held.append((chains[kept].astype(np.float16).tobytes(), lengths[kept].tolist()))
        return {"chains": [x for x, _ in held], "lengths": [x for _, x in held]}

    rows = map_column(sample, "__text", [key, "__label"], cut, "chains binary, lengths array<int>").toPandas().sort_values(key)
    marks = rows["__label"].to_numpy(float)
    chains = np.frombuffer(b"".join(rows["chains"]), np.float16).astype(np.float64).reshape(-1, WINDOW, 3)
    lengths = np.array([x for own in rows["lengths"] for x in own], np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(x) for x in rows["lengths"]])
    if not len(chains):
        return ToxicityModel(evidence, np.array([-9.0, *[0.0] * (PARAMETERS - 1)]), np.array([0.0, 0.0, -9.0]))
    toxic = (chains.max(axis=2) > TELLING) & (marks[owner] == 1)[:, None]
    field = fit_field(chains, lengths, toxic.astype(float))
    found, _ = marginals(chains, lengths, field)
    summed = np.array([summary(found[owner == i].ravel()) for i in range(len(rows))])
    return ToxicityModel(evidence, field, fit_logistic(summed, marks, class_weights(marks, totals)))


def score(documents: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep``, ``score`` and ``spans`` of every row's whole text.

    ``score`` is the probability that the document is toxic; ``spans`` lists the start
    and end of each offending run of words, in characters. A null text counts as an
    empty one, which has no span and the score of a text without toxic words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(texts: list) -> dict:
        own, scores, offending = shared.value, [], []
        for start in range(0, len(texts), 256):
            part = [x or "" for x in texts[start : start + 256]]
            found = word_probabilities(part, own)
            scores.append(probability(np.array([summary(x) for x in found]), own.scale))
            offending += [spans(x, y) for x, y in zip(part, found)]
        return {"score": np.concatenate(scores), "spans": offending}

    return map_column(documents, text, [*keep], run, "score double, spans array<int>")

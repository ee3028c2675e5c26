"""Score texts for toxicity with a classifier learned from confirmed toxic examples and unlabelled text.

Unlabelled text is a mix: a known share of it, the class prior, is toxic too.
Non-negative positive-unlabelled learning estimates the risk on clean text as
the risk on unlabelled text less the toxic share's part, and never lets that
estimate fall below zero, which would reward overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.llm.shingles import words_by_text
from memberlens.sources.workspace import store

SLOTS = 1 << 18
#: Besides whole words, their beginnings count, so that unseen endings of known words are recognised.
PREFIXES = (None, 4, 5, 6)
#: Only features found this many standard deviations more often in toxic examples than chance allows get a weight.
SURPRISE = 4.0
THRESHOLD = 0.3
#: Texts handed to Python at once.
TEXTS = 512


@dataclass
class ToxicityModel:
    """Weight per hashed feature and a bias; 1 MB whatever it was trained on."""

    weights: np.ndarray
    bias: float

    def score(self, features: list[np.ndarray]) -> np.ndarray:
        return _sigmoid(np.array([self.weights[x].sum() for x in features], dtype=float) + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def features(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Sorted distinct feature slots of each whole text; none for NULL or empty text."""
    for parts in zip(*(words_by_text(texts, prefix) for prefix in PREFIXES), strict=True):
        salted = [(words ^ np.uint64(at * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(SLOTS) for at, words in enumerate(parts)]
        yield np.unique(np.concatenate(salted)).astype(np.int32)


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 200, rate: float = 0.1) -> ToxicityModel:
    """Minimise the non-negative risk of a logistic model by Adam on full batches."""
    if not positive or not unlabelled:
        return ToxicityModel(np.zeros(SLOTS, dtype=np.float32), -30.0)
    seen, usual = np.zeros(SLOTS), np.zeros(SLOTS)
    for total, rows in ((seen, positive), (usual, unlabelled)):
        for slots in rows:
            total[slots] += 1
    expected = usual * len(positive) / len(unlabelled)
    used = np.flatnonzero(seen - expected > SURPRISE * np.sqrt(expected + 1))
    place = np.full(SLOTS, -1)
    place[used] = np.arange(len(used))

    def matrix(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        columns = [found[found >= 0] for found in (place[slots] for slots in rows)]
        return np.repeat(np.arange(len(rows)), [len(x) for x in columns]), np.concatenate(columns)

    sides = [(*matrix(rows), len(rows)) for rows in (positive, unlabelled)]
    weights = np.zeros(len(used) + 1)  # the last is the bias
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        chance = [_sigmoid(np.bincount(row, weights[column], count) + weights[-1]) for row, column, count in sides]
        # The loss is the chance given to the wrong class. It is bounded, so a prior that is too high does little harm.
        clean_risk = chance[1].mean() - prior * chance[0].mean()
        toward = [s * (1 - s) for s in chance]
        slopes = [-2 * prior * toward[0], toward[1]] if clean_risk >= 0 else [prior * toward[0], -toward[1]]
        gradient = 1e-4 * weights
        for (row, column, count), slope in zip(sides, slopes, strict=True):
            gradient[:-1] += np.bincount(column, slope[row], len(used)) / count
            gradient[-1] += slope.mean()
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    # The bounded loss leaves scores too extreme: shift them so that their mean on unlabelled text is the prior.
    row, column, count = sides[1]
    raw, low, high = np.bincount(row, weights[column], count), -30.0, 30.0
    for _ in range(50):
        bias = (low + high) / 2
        low, high = (bias, high) if _sigmoid(raw + bias).mean() < prior else (low, bias)
    out = np.zeros(SLOTS, dtype=np.float32)
    out[used] = weights[:-1]
    return ToxicityModel(out, bias)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, positives: int = 2000, unlabelled: int = 5000) -> ToxicityModel:
    """Fit on at most ``positives`` toxic and ``unlabelled`` other documents, picked by a hash of their ids.

    ``labels`` holds ``doc_id`` and ``toxic`` (1, 0 or NULL for unknown). The class prior is
    the toxic share of all known labels outside the held-out quarter. Without any toxic
    example the model scores every text 0.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = known.where("toxic = 1").select("doc_id").distinct()
    order = F.xxhash64("doc_id", F.lit(7))
    picked = toxic.orderBy(order).limit(positives).withColumn("positive", F.lit(True))
    others = documents.where(~held_out(F.col("doc_id"))).select("doc_id").distinct()
    others = others.orderBy(order).limit(unlabelled).withColumn("positive", F.lit(False))
    sample = documents.select("doc_id", "text").join(F.broadcast(picked.union(others)), "doc_id")  # bounded by the limits

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = [x.tobytes() for x in features(batch["text"].tolist())]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "positive": batch["positive"], "slots": packed})

    rows = sample.mapInPandas(read, "doc_id long, positive boolean, slots binary").toPandas().sort_values(["doc_id", "positive"])
    slots = lambda which: [np.frombuffer(x, np.int32) for x in rows.loc[rows["positive"] == which, "slots"]]
    return fit(slots(True), slots(False), min(max(prior, 1e-4), 0.9))


def score_documents(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every row; only the text decides the score."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(list(features(texts.tolist()))), dtype=float)

    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_clean(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` without those whose text is predicted toxic."""
    shared = documents.sparkSession.sparkContext.broadcast(train(documents, labels))

    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(list(features(texts.tolist()))) < threshold, dtype=bool)

    return store(documents.where(clean("text")), "clean", python_rows=TEXTS)

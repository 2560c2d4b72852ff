"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Features are the different words, word beginnings, pairs of neighbouring words and pairs of words
with one word between them. Each coordinate has a learning rate of its own, and the L1 penalty
leaves most weights at zero, so the model that is sent to the executors is a short sorted list.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orefleet.functions.tasks import ship_by_value

ship_by_value(__name__)

WORD = re.compile(r"\w+")
#: Leading letters that stand for a word's inflected forms.
STEM = 5
REMEMBERED = 1_000_000


class Hashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        stem = xxhash.xxh32_intdigest(word[:STEM].encode())
        self[word] = value = xxhash.xxh32_intdigest(word.encode()) << 32 | stem
        return value


def features(text: str | None, hashes: Hashes) -> np.ndarray:
    """Sorted distinct 32-bit feature hashes of a whole text."""
    words = WORD.findall((text or "").lower())
    both = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    word, stem = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    wide = word * np.uint64(0x9E3779B97F4A7C15)
    kinds = [word, stem + np.uint64(1 << 32), wide[:-1] + word[1:], wide[:-2] - word[2:]]
    mixed = np.concatenate(kinds) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique((mixed >> np.uint64(32)).astype(np.uint32))


@dataclass
class Model:
    """Sorted feature hashes with a weight, their weights, and the bias."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, found: np.ndarray) -> float:
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
            total = self.weights[at][self.keys[at] == found].sum()
        else:
            total = 0.0
        return float(1 / (1 + np.exp(-np.clip(self.bias + total, -30, 30))))


def fit(
    examples: list[np.ndarray],
    labels: list[int],
    epochs: int = 3,
    alpha: float = 2.0,
    beta: float = 1.0,
    l1: float = 4.0,
    l2: float = 1.0,
) -> Model:
    """Fit the weights by FTRL-proximal updates, one example at a time.

    ``alpha`` and ``beta`` set the rate of a coordinate from its own past gradients; ``l1`` keeps
    coordinates with little evidence at zero. Without examples every score is one half.
    """
    keys, held = np.unique(
        np.concatenate([*examples, np.zeros(0, np.uint32)]), return_counts=True
    )
    # A coordinate moves by one at most whenever it is seen; these would never pass the penalty.
    keys = keys[held * epochs > l1]
    rows = []
    for found in examples:
        at = np.searchsorted(keys, found)
        at[at == len(keys)] = 0
        rows.append(at[keys[at] == found].astype(np.int32) if len(keys) else at[:0])
    # The last coordinate is the bias, which has no penalty.
    z, n = np.zeros(len(keys) + 1), np.zeros(len(keys) + 1)
    penalty = np.append(np.full(len(keys), l1), 0.0)

    def weight(at):
        shrunk = np.sign(z[at]) * penalty[at] - z[at]
        return np.where(np.abs(z[at]) > penalty[at], shrunk, 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(len(examples))
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at = np.append(rows[i], len(keys))
            w = weight(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            rate = (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha
            z[at] += slope - rate * w
            n[at] += slope**2
    w = weight(np.arange(len(keys) + 1))
    used = np.flatnonzero(w[:-1])
    return Model(keys[used], w[used], float(w[-1]))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = Hashes()
    for batch in batches:
        found = [features(t.as_py(), hashes).view(np.int32) for t in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["label"], pa.array(found, pa.list_(pa.int32()))],
            names=["doc_id", "label", "found"],
        )


def train(docs: DataFrame, labels: DataFrame, max_examples: int = 10_000) -> Model:
    """Learn from ``labels`` (``doc_id``, ``label`` 0 or 1) and the texts of those documents.

    At most ``max_examples`` labelled documents are used, chosen by a hash of their id; with more
    labels than that, a uniform sample. Null labels are ignored, and a document that is labelled
    more than once counts as toxic if any of its labels says so.
    """
    chosen = (
        labels.where("label IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    # Bounded by max_examples rows of two numbers.
    found = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .mapInArrow(_hashed, "doc_id long, label int, found array<int>")
        .toArrow()
        .sort_by("doc_id")
    )
    examples = [x.values.to_numpy().view(np.uint32) for x in found["found"]]
    return fit(examples, found["label"].to_pylist())


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """Score the whole text of every document: ``doc_id``, ``score`` (0 to 1) and ``predicted``.

    Null and empty texts get the score of a text without any feature. Only the text is used.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes()
        for batch in batches:
            scores = [model.score(features(t.as_py(), hashes)) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores, pa.float64())], names=["doc_id", "score"]
            )

    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
        .mapInArrow(run, "doc_id long, score double")
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def accepted(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The documents whose score is below ``threshold``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes()
        for batch in batches:
            texts = batch["text"]
            fine = [model.score(features(t.as_py(), hashes)) < threshold for t in texts]
            yield batch.filter(pa.array(fine, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)

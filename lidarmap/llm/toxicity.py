"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other. Each is a logistic model over the
words and word beginnings of a text, and the probabilities of the earlier
categories are further inputs. While training, those probabilities come from
models that have not seen the document (out-of-fold), so a later model learns how
far to trust them.

The models are fitted on a sample of labelled documents whose size is bounded by
``max_rows``; every document is scored.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lidarmap.llm.common import map_batches

_WORD = re.compile(r"[^\W_]+")
BEGINNINGS = (4, 5, 7)
BUCKETS = 1 << 20


def features(text: str) -> set[str]:
    """The distinct words of a text, lower-cased, and the beginnings of the longer ones."""
    words = set(_WORD.findall(text.lower()))
    found = set(words)
    for size in BEGINNINGS:
        found.update([word[:size] + "-" for word in words if len(word) > size])
    return found


@dataclass
class Link:
    """One category's model: weights of features and of the earlier categories' probabilities."""

    bias: float
    weights: dict[str, float]
    earlier: list[float] = field(default_factory=list)

    @cached_property
    def known(self) -> frozenset[str]:
        return frozenset(self.weights)

    def probability(self, found: set[str], before: list[float]) -> float:
        score = self.bias + sum(self.weights[f] for f in found & self.known)
        score += sum(w * p for w, p in zip(self.earlier, before, strict=True))
        return float(1 / (1 + np.exp(-score)))


class Sample:
    """Labelled texts as pairs of a row and a feature's bucket, which take little memory."""

    def __init__(self, texts: list[str]):
        found = [np.array([self.bucket(f) for f in features(text)], np.int32) for text in texts]
        self.size = len(texts)
        self.rows = np.repeat(np.arange(self.size, dtype=np.int32), [len(f) for f in found])
        self.columns = np.concatenate([*found, np.zeros(0, np.int32)])

    @staticmethod
    def bucket(feature: str) -> int:
        return zlib.crc32(feature.encode()) % BUCKETS

    def fit(
        self, labels: np.ndarray, before: np.ndarray, learn: np.ndarray, max_features: int = 2000, steps: int = 300
    ) -> tuple[np.ndarray, np.ndarray]:
        """Weights of all buckets, and those of the earlier categories with the bias at the end.

        Fitted on the rows where ``learn`` is true and on the features that set the
        category apart most; those in fewer than five texts are left out.
        """
        used = learn[self.rows]
        rows, columns = self.rows[used], self.columns[used]
        share = labels[learn].mean()
        counts = np.bincount(columns, minlength=BUCKETS)
        apart = np.abs(np.bincount(columns, labels[rows], BUCKETS) - counts * share)
        apart /= np.sqrt(counts * share * (1 - share) + 1e-9)
        apart[(counts < 5) | (apart <= 3)] = 0
        chosen = np.argsort(-apart, kind="stable")[: min(max_features, np.count_nonzero(apart))]
        place = np.full(BUCKETS, -1)
        place[chosen] = np.arange(len(chosen))
        used = place[columns] >= 0
        rows, columns, width = rows[used], place[columns[used]], len(chosen)
        weights, speed = np.zeros(width + before.shape[1] + 1), np.zeros(width + before.shape[1] + 1)
        squares = np.full(len(weights), 1e-8)
        for _ in range(steps):
            score = np.bincount(rows, weights[columns], self.size) + before @ weights[width:-1] + weights[-1]
            error = np.where(learn, 1 / (1 + np.exp(-score)) - labels, 0) / learn.sum()
            slope = np.concatenate([np.bincount(columns, error[rows], width), error @ before, [error.sum()]])
            slope[:-1] += 1e-4 * weights[:-1]
            squares = 0.99 * squares + 0.01 * slope**2
            speed = 0.9 * speed + 0.1 * slope / np.sqrt(squares)
            weights -= 0.05 * speed
        wide = np.zeros(BUCKETS)
        wide[chosen] = weights[:width]
        return wide, weights[width:]

    def predict(self, wide: np.ndarray, rest: np.ndarray, before: np.ndarray) -> np.ndarray:
        score = np.bincount(self.rows, wide[self.columns], self.size) + before @ rest[:-1] + rest[-1]
        return 1 / (1 + np.exp(-score))


def fit_chain(texts: list[str], labels: np.ndarray, folds: int = 3) -> list[Link]:
    """Fit a chain on texts and a 0/1 column of labels for each category, in order."""
    sample = Sample(texts)
    fold = np.arange(len(texts)) % folds
    before, fitted = np.zeros((len(texts), 0)), []
    for category in labels.T:
        fitted.append(sample.fit(category, before, fold >= 0))
        unseen = np.zeros(len(texts))
        for k in range(folds if len(texts) > folds else 0):
            unseen[fold == k] = sample.predict(*sample.fit(category, before, fold != k), before)[fold == k]
        before = np.column_stack([before, unseen])
    chain = [Link(float(rest[-1]), {}, rest[:-1].tolist()) for _, rest in fitted]
    for text in texts:
        for feature in features(text):
            bucket = sample.bucket(feature)
            for link, (wide, _) in zip(chain, fitted, strict=True):
                if wide[bucket]:
                    link.weights[feature] = float(wide[bucket])
    return chain


def labelled_sample(docs: DataFrame, labels: DataFrame, categories: list[str], max_rows: int) -> tuple[list[str], np.ndarray]:
    """At most ``max_rows`` labelled texts, chosen by a hash of their id, and their labels.

    Rows with a null id, text or label are left out; of repeated ids one label row counts.
    """
    chosen = labels.dropna(subset=["doc_id", *categories]).dropDuplicates(["doc_id"]).select("doc_id", *categories)
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = docs.select("doc_id", "text").dropna().join(chosen, "doc_id").orderBy(F.xxhash64("doc_id"), "text").limit(max_rows).collect()
    return [row["text"] for row in rows], np.array([[row[c] for c in categories] for row in rows], float).reshape(-1, len(categories))


def score(docs: DataFrame, chain: list[Link], categories: list[str]) -> DataFrame:
    """Add the probability of each category, as ``p_<category>``, to every document.

    A null text counts as empty. All rows and columns are kept; existing columns of
    these names are replaced.
    """
    added = [f"p_{c}" for c in categories]
    docs = docs.drop(*added)

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for text in batch.column("text").to_pylist():
            found, before = features(text or ""), []
            for link in chain:
                before.append(link.probability(found, before))
            out.append(before)
        columns = [pa.array(c, pa.float64()) for c in zip(*out, strict=True)]
        return pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    return map_batches(docs, kernel, StructType([*docs.schema.fields, *[StructField(a, DoubleType()) for a in added]]))


def score_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 4000, threshold: float = 0.5) -> DataFrame:
    """Add ``p_unfit``, ``p_toxic`` and ``toxic`` (the latter probability exceeds ``threshold``) to every document.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``, each 0 or 1. The first
    category, unfit, is a quality of 0. Without any labelled document nothing is toxic.
    """
    categories = ["unfit", "toxic"]
    named = labels.select("doc_id", (1 - F.col("quality")).alias("unfit"), "toxic")
    texts, known = labelled_sample(docs, named, categories, max_rows)
    chain = fit_chain(texts, known) if texts else [Link(-20.0, {}), Link(-20.0, {}, [0.0])]
    return score(docs.drop("toxic"), chain, categories).withColumn("toxic", F.col("p_toxic") > threshold)

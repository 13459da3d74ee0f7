"""Toxicity scores from a linear classifier on character n-grams.

A document is the set of its n-grams. Each counts with its naive Bayes
log-count ratio, how much likelier toxic documents hold it than others, and
a logistic regression on these scaled features sets the weights. Texts are
scored whole, in time proportional to their length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbooks.llm.ngrams import ngram_buckets, within
from crewbooks.llm.texts import add_text_columns, slices

SIZES, BITS = (4, 5, 6), 20
FEATURES = 2048  # n-grams that tell the classes apart best
PER_CLASS = 3000  # most documents of each label that a fit takes


@dataclass
class Classifier:
    """``weights`` by n-gram bucket and the ``bias`` of a logistic score."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """The probability of label 1 for each text; the bias alone for null
        and empty ones."""
        total = np.full(len(texts), self.bias)
        for doc, bucket in _features(texts, self.weights != 0):
            total[doc] += self.weights[bucket].sum()
        return 1 / (1 + np.exp(-np.clip(total, -60, 60)))


def _features(texts: list[bytes | None], wanted: np.ndarray | None = None):
    """Each text's index and distinct buckets, ``wanted`` ones only."""
    for lo, hi in slices(texts):
        buckets, starts = ngram_buckets(texts[lo:hi], SIZES, BITS)
        if wanted is None:
            for i in range(hi - lo):
                yield lo + i, np.unique(np.concatenate([b[within(starts, i, n)] for b, n in zip(buckets, SIZES, strict=True)]))
            continue
        ends, pairs = starts[1:], []
        for b, n in zip(buckets, SIZES, strict=True):
            at = np.flatnonzero(wanted[b])
            doc = np.searchsorted(ends, at, "right")
            inside = at + n < ends[doc]
            pairs.append(doc[inside] << BITS | b[at[inside]])
        pairs = np.unique(np.concatenate(pairs))
        cut = np.searchsorted(pairs, np.arange(hi - lo + 1) << BITS)
        for i in range(hi - lo):
            if cut[i] < cut[i + 1]:
                yield lo + i, pairs[cut[i] : cut[i + 1]] & ((1 << BITS) - 1)


def fit(texts: list[bytes | None], labels: np.ndarray, rounds: int = 300, ridge: float = 1e-3) -> Classifier:
    """Fit on labelled texts (1 or 0). With one class only, the score is
    that class's share, smoothed, for every text."""
    labels = np.asarray(labels, np.float64)
    toxic = int(labels.sum())
    clean = len(labels) - toxic
    bias = float(np.log((toxic + 1) / (clean + 1)))
    if not toxic or not clean:
        return Classifier(np.zeros(1 << BITS), bias)
    held = np.zeros((2, 1 << BITS), np.int32)
    for doc, buckets in _features(texts):
        held[int(labels[doc]), buckets] += 1
    often = np.flatnonzero(held.sum(axis=0) >= 3)  # few of all buckets
    held = held[:, often]
    share1, share0 = (held[1] + 1) / (toxic + 2), (held[0] + 1) / (clean + 2)
    both = held.sum(axis=0) / len(labels)
    apart = (held[1] / toxic - held[0] / clean) ** 2 / (both * (1 - both) + 1 / len(labels))
    best = np.argsort(-apart, kind="stable")[:FEATURES]
    best = np.sort(best[apart[best] > 0])
    scale = np.log(share1[best] / share0[best])
    wanted = np.zeros(1 << BITS, bool)
    wanted[often[best]] = True
    place = np.cumsum(wanted, dtype=np.int32) - np.int32(1)
    docs, features = [], []
    for doc, buckets in _features(texts, wanted):
        docs.append(np.full(len(buckets), doc, np.int32))
        features.append(place[buckets])
    if not docs:
        return Classifier(np.zeros(1 << BITS), bias)
    row, col = np.concatenate(docs), np.concatenate(features)
    x = scale[col].astype(np.float32)
    # Both classes weigh the same; steps are scaled by each feature's size.
    weight = np.where(labels == 1, 0.5 / toxic, 0.5 / clean)
    w, b, size = np.zeros(len(scale)), 0.0, np.full(len(scale), 1e-8)
    speed, speed_b, size_b = np.zeros(len(scale)), 0.0, 1e-8
    for k in range(1, rounds + 1):
        p = 1 / (1 + np.exp(-np.clip(b + np.bincount(row, x * w[col], len(labels)), -60, 60)))
        off = (p - labels) * weight
        slope, slope_b = np.bincount(col, x * off[row], len(w)) + ridge * w, off.sum()
        speed, speed_b = 0.9 * speed + 0.1 * slope, 0.9 * speed_b + 0.1 * slope_b
        size, size_b = 0.99 * size + 0.01 * slope**2, 0.99 * size_b + 0.01 * slope_b**2
        fair1, fair2 = 1 - 0.9**k, 1 - 0.99**k
        w -= 0.02 * (speed / fair1) / (np.sqrt(size / fair2) + 1e-8)
        b -= 0.02 * (speed_b / fair1) / (np.sqrt(size_b / fair2) + 1e-8)
    weights = np.zeros(1 << BITS)
    weights[wanted] = w * scale
    return Classifier(weights, float(b))


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Classifier:
    """Fit on the texts of ``docs`` that ``labels`` (doc_id, toxic) marks 0
    or 1, on at most ``per_class`` of each, chosen by a hash of their id."""
    marked = labels.where("toxic in (0, 1)").select("doc_id", "toxic").join(docs.select("doc_id"), "doc_id", "left_semi")
    some = [marked.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    chosen = F.broadcast(some[0].union(some[1]))  # no more than 2 * per_class rows
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic").toArrow()
    texts, marks = sample["text"].cast(pa.binary()).to_pylist(), sample["toxic"].to_numpy()
    del sample
    pa.default_memory_pool().release_unused()
    return fit(texts, marks)


def score_toxicity(docs: DataFrame, model: Classifier, keep: list[str] | None = None) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row of ``docs``. Null and empty
    texts get the score of a document with no known n-gram. ``keep`` names
    the columns to carry along, all by default."""
    at = np.flatnonzero(model.weights)
    values, bias = model.weights[at], model.bias

    def make():
        weights = np.zeros(1 << BITS)
        weights[at] = values
        own = Classifier(weights, bias)
        return lambda texts: [pa.array(own.score(texts))]

    return add_text_columns(docs, make, "toxicity double", keep)

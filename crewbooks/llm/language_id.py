"""Language identification by sparse logistic regression on n-grams.

Character n-grams are weighed by TF-IDF, with document frequencies counted
over all training documents. A multinomial logistic regression is trained by
follow-the-regularised-leader, whose elastic-net penalty leaves most weights
at zero, and a temperature fitted on held-back documents turns its outputs
into probabilities that can be taken at their word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewbooks.llm.ngrams import has_letter, ngram_buckets, within
from crewbooks.llm.texts import add_text_columns, slices

SIZES, BITS = (1, 2, 3), 14
PER_LANGUAGE = 1000  # most documents of each language that a fit takes
UNKNOWN = "und"


def _counts(texts: list[bytes | None]):
    """Lists of up to 64 text indexes and the texts' bucket counts."""
    for lo, hi in slices(texts):
        buckets, starts = ngram_buckets(texts[lo:hi], SIZES, BITS)
        for a in range(0, hi - lo, 64):
            b = min(a + 64, hi - lo)
            yield range(lo + a, lo + b), np.stack([np.bincount(np.concatenate(
                [x[within(starts, i, n)] for x, n in zip(buckets, SIZES, strict=True)]), minlength=1 << BITS) for i in range(a, b)])


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts of ``docs`` each bucket occurs, and how many texts
    there are. Tasks add up their own counts first."""

    def run(batches):
        held, n = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for which, counts in _counts(batch.column(0).cast(pa.binary()).to_pylist()):
                held += (counts > 0).sum(axis=0)
                n += len(which)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, 1 << BITS)), pa.array(np.concatenate(([n], held)))], names=["bucket", "n"])

    rows = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros((1 << BITS) + 1, np.int64)
    out[rows["bucket"].to_numpy() + 1] = rows["n"].to_numpy()
    return out[1:], int(out[0])


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # by bucket and language, with the inverse document frequency multiplied in
    bias: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def outputs(self, texts: list[bytes | None]) -> np.ndarray:
        out = np.zeros((len(texts), len(self.languages)))
        for which, counts in _counts(texts):
            length = np.sqrt(((counts * self.idf) ** 2).sum(axis=1, keepdims=True))
            out[which.start : which.stop] = counts @ self.weights / np.maximum(length, 1e-9) + self.bias
        return out

    def predict(self, texts: list[bytes | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its probability; :data:`UNKNOWN`
        with 0 if the text has no letter or nothing was learnt."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        p = _softmax(self.outputs(texts) / self.temperature)
        known = np.array([has_letter(t) for t in texts])
        return [self.languages[k] if ok else UNKNOWN for k, ok in zip(p.argmax(axis=1).tolist(), known, strict=True)], p.max(axis=1) * known


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(texts: list[bytes | None], names: list[str], frequencies: np.ndarray, n: int, passes: int = 3,
        alpha: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> LanguageModel:
    """Fit on texts and their languages; every fifth text is held back to
    fit the temperature."""
    languages = sorted(set(names))
    idf = np.log((n + 1) / (frequencies + 1)) + 1
    k = len(languages)
    model = LanguageModel(languages, np.zeros((1 << BITS, k)), np.zeros(k), idf)
    if k < 2:
        return model
    target = np.array([languages.index(x) for x in names])
    order = np.random.default_rng(0).permutation(len(texts))
    back, used = order[::5], np.delete(order, np.s_[::5])
    rows = [None] * len(texts)
    for which, counts in _counts(texts):
        for i, c in zip(which, counts, strict=True):
            at = np.flatnonzero(c)
            x = c[at] * idf[at]
            rows[i] = np.append(at, 1 << BITS), np.append(x / max(np.sqrt((x**2).sum()), 1e-9), 1.0)
    pull, steps = np.zeros(((1 << BITS) + 1, k)), np.zeros(((1 << BITS) + 1, k))

    def leader(z, s):
        """The weights that follow from all gradients so far."""
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((1 + np.sqrt(s)) / alpha + l2))

    for _ in range(passes):
        for i in used.tolist():
            at, x = rows[i]
            z, s = pull[at], steps[at]
            w = leader(z, s)
            p = _softmax((x @ w)[None])[0]
            p[target[i]] -= 1
            slope = x[:, None] * p
            grown = s + slope**2
            pull[at] = z + slope - (np.sqrt(grown) - np.sqrt(s)) / alpha * w
            steps[at] = grown
    w = leader(pull, steps)
    model.weights, model.bias = w[:-1] * idf[:, None], w[-1]
    if len(back):
        z = model.outputs([texts[i] for i in back])
        loss = lambda t: -np.log(_softmax(z / t)[np.arange(len(back)), target[back]] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))
    return model


def train(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from every row of ``docs`` with a text and a ``lang``: document
    frequencies from all of them, weights from at most ``per_language``
    documents of each language, chosen by a hash of their id."""
    known = docs.where("text is not null and lang is not null")
    frequencies, n = document_frequencies(known)
    # About twice as many as wanted are drawn before they are ranked, so that
    # no task ranks all documents of a common language.
    totals = F.broadcast(known.groupBy("lang").agg(F.count("*").alias("total")))  # a row for each language of the model
    drawn = known.select("doc_id", "lang", F.xxhash64("doc_id").alias("h")).join(totals, "lang").where(
        F.pmod("h", F.lit(1 << 20)) * F.col("total") < 2 * per_language * (1 << 20))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h", "doc_id"))
    ids = drawn.withColumn("r", rank).where(F.col("r") <= per_language)
    sample = known.select("doc_id", "text", "lang").join(ids.select("doc_id"), "doc_id", "left_semi").toArrow()
    sample = sample.select(["doc_id", "lang", "text"]).sort_by([(c, "ascending") for c in ("doc_id", "lang", "text")])  # fits depend on the order
    return fit(sample["text"].cast(pa.binary()).to_pylist(), sample["lang"].to_pylist(), frequencies, n)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``language`` and ``confidence`` (0 to 1) to every row of ``docs``.

    A text that is null or empty, or has no letter, is :data:`UNKNOWN` with 0.
    Columns of these two names give way to the new ones.
    """
    def make():
        def work(texts):
            names, p = model.predict(texts)
            return [pa.array(names, pa.string()), pa.array(p)]

        return work

    return add_text_columns(docs, make, "language string, confidence double", keep)

"""How likely whole texts are, by a language model learnt from a corpus.

Two models score each text as its words, A-Z lower-cased, and an end:

- the plain one gives a word its share of the corpus, one added to each count;
- the mixed one spells words with :mod:`crewbooks.llm.bit_mixer`. It adapts to
  the text as it goes: the common words so far tell which to expect
  (:mod:`crewbooks.llm.topics`). Passages that the corpus has too are expected
  as often as they occur there.

What is learnt grows with the corpus: the count of every word, from which the
spelling model's code and bit counts are made, and that of every passage. Texts
are cut into passages where their words say so, so that the same words are cut
alike anywhere, and each word is in one. Only the most frequent words and the
spelling model, both of bounded size, go to every task; texts meet the rest in
a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbooks.llm import bit_mixer, topics
from crewbooks.llm.stored import stored
from crewbooks.llm.texts import BYTE_CODES, LOWER, SPACES, join_texts, mix, ranges, span_hashes, span_texts, word_spans

COMMON = 1 << 18  # most frequent words that every task holds
SAMPLE = 1000  # texts along which weights are learnt,
SAMPLE_LENGTH = 20_000  # of at most so many characters
CUT = 16  # a passage ends after one word in so many
BLOCK = 1 << 16  # table entries in one row
SLICE = 2 << 20  # bytes of text that a task works on at once
STAKE = 0.1  # chance given to the next passage being one that the corpus has


@dataclass
class TextModel:
    """``lookup`` has what texts are joined with: the hashes (``key``) of words
    with their count ``n``, and of passages with the number of texts they are in.
    ``passages`` is the sum of the latter."""

    lookup: DataFrame
    passages: int
    tokens: int
    types: int
    texts: int
    common: np.ndarray
    counts: np.ndarray
    mixer: bit_mixer.Mixer
    topics: topics.Topics
    ends: np.ndarray


class Tokens:
    """The words of some texts: place, hash, and text they stand in."""

    def __init__(self, texts: list[bytes | None]):
        data, at = join_texts(texts)
        self.data = LOWER[data]
        self.start, self.end = word_spans(SPACES[data])
        self.hash = span_hashes(BYTE_CODES[self.data], self.start, self.end)
        self.first = np.searchsorted(self.start, at)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each passage begins, and its hash. One ends with each text, and
        wherever the hash of the last three words says so."""
        h = self.hash
        last = mix(h[2:] + mix(h[1:-1] + mix(h[:-2]))) if len(h) > 2 else h[:0]
        cut = np.zeros(len(h) + 1, bool)
        cut[3:] = (last % np.uint64(CUT) == 0) & (self.text[2:] == self.text[:-2])
        cut[self.first] = True
        begin = np.flatnonzero(cut[:-1])
        sizes = np.diff(np.append(begin, len(h)))
        place = np.arange(len(h)) - np.repeat(begin, sizes)
        sums = np.append(np.uint64(0), np.cumsum(mix(h + place.astype(np.uint64))))
        return begin, mix(sums[begin + sizes] - sums[begin] + np.uint64(2))


def sliced(batches, column: int):
    """Each slice of the batches' texts with the batch and its range there."""
    for batch in batches:
        texts = batch.column(column).cast(pa.binary())
        for lo, hi in ranges(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), SLICE):
            yield batch, lo, hi, texts[lo:hi].to_pylist()


# -- Learning --------------------------------------------------------------------


def count_words(docs: DataFrame) -> DataFrame:
    """Every ``word`` and its number ``n`` of occurrences."""

    def run(batches):
        for *_, texts in sliced(batches, 0):
            t = Tokens(texts)
            _, one, n = np.unique(t.hash, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([span_texts(t.data, t.start[one], t.end[one]), pa.array(n)], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def find_passages(docs: DataFrame) -> DataFrame:
    """Every passage by ``key``, with the number ``n`` of texts that have it."""

    def run(batches):
        for *_, texts in sliced(batches, 0):
            t = Tokens(texts)
            begin, key = t.passages()
            _, once = np.unique(mix(key) + BYTE_CODES[0] * t.text[begin].astype(np.uint64), return_index=True)
            key, n = np.unique(key[once], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], names=["key", "n"])

    return docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def count_pairs(words: DataFrame) -> np.ndarray:
    """How often each character follows another in all words (256 by 256)."""

    def run(batches):
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            data, start = join_texts(batch.column(0).cast(pa.binary()).to_pylist())
            spelt = bit_mixer.spelt(data, start[:-1], start[1:] - 1)
            np.add.at(total, spelt.chars[spelt.places - 1].astype(np.int64) * 256 + spelt.chars[spelt.places], batch.column(1).to_numpy()[spelt.word])
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], names=["pair", "n"])

    out = np.zeros(1 << 16)
    pairs = words.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out[pairs.column("pair").to_numpy()] = pairs.column("n").to_numpy()
    return out.reshape(256, 256)


def table_counts(words: DataFrame, spell: bit_mixer.Spelling) -> list[np.ndarray]:
    """The spelling model's bit counts from all words. Tasks send the parts of
    their tables that aren't empty; others add them up, part by part."""

    def run(batches):
        total = None
        for batch in batches:
            data, start = join_texts(batch.column(0).cast(pa.binary()).to_pylist())
            spelt = bit_mixer.spelt(data, start[:-1], start[1:] - 1)
            total = bit_mixer.count_bits(total or bit_mixer.new_tables(), spelt, batch.column(1).to_numpy().astype(float), spell)
        yield from blocks({(k, i): t[i : i + BLOCK] for k, t in enumerate(total or []) for i in range(0, len(t), BLOCK)})

    def merge(batches):
        total: dict = {}
        for batch in batches:
            for k, i, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                part = np.frombuffer(counts, f"u{len(counts) // BLOCK}").astype(float)
                total[k, i] = total[k, i] + part if (k, i) in total else part
        yield from blocks(total)

    def blocks(parts):
        for (k, i), part in parts.items():
            if part.any():
                small = part.astype(np.min_scalar_type(int(part.max())))
                yield pa.RecordBatch.from_pydict({"number": pa.array([k], pa.int32()), "place": pa.array([i], pa.int32()), "counts": [small.tobytes()]})

    fields = "number int, place int, counts binary"
    out = [np.zeros(2 << b, np.float32) for b in bit_mixer.BITS]
    for r in words.mapInArrow(run, fields).repartition("number", "place").mapInArrow(merge, fields).toLocalIterator():
        out[r.number][r.place : r.place + BLOCK] = np.frombuffer(r.counts, f"u{len(r.counts) // BLOCK}")
    return out


def train(docs: DataFrame) -> TextModel:
    """A model of the texts in ``docs``. All are learnt from; only the mixer's
    weights come from a sample of :data:`SAMPLE` different texts, picked by hash.
    Null texts count as empty ones, repeated rows as further texts."""
    words = stored(count_words(docs), "word_counts")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("types")).first()
    texts = docs.count()
    common = words.orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    data, at = join_texts(common.column("word").cast(pa.binary()).to_pylist())
    hashes = span_hashes(BYTE_CODES[data], at[:-1], at[1:] - 1)
    order = np.argsort(hashes)
    counts = common.column("n").to_numpy()

    usable = docs.where(F.length("text") <= SAMPLE_LENGTH).select(F.xxhash64("text").alias("rank"), "text")
    last = usable.select("rank").distinct().orderBy("rank").limit(SAMPLE).agg(F.max("rank")).first()[0]
    sample = sorted(map(tuple, usable.where(F.col("rank") <= F.lit(last)).distinct().collect()))
    t = Tokens([text.encode() for _, text in sample])
    # An end after each text, as an empty word.
    order_of = np.argsort(np.concatenate([t.text, np.arange(len(sample))]), kind="stable")
    ends = np.zeros(len(sample), np.int64)
    spelt = bit_mixer.spelt(t.data, np.append(t.start, ends)[order_of], np.append(t.end, ends)[order_of])
    pairs = count_pairs(words)
    pairs[0, 32] += texts  # their ends
    spell = bit_mixer.spelling(pairs)
    tables = table_counts(words, spell)
    end = bit_mixer.spelt(data, np.zeros(1, np.int64), np.zeros(1, np.int64))
    bit_mixer.count_bits(tables, end, np.array([texts], np.float32), spell)
    mixer = bit_mixer.learn_mixer(spell, tables, spelt)
    kinds = topics.learn_topics(t.hash, t.text, len(sample))
    # What spelling gives to an end and to all words that aren't common.
    _, one = np.unique(t.hash, return_index=True)
    one = one[np.isin(t.hash[one], kinds.words)]
    of_end = bit_mixer.log10_of_words(mixer, end)[0]
    rest = 1 - 10**of_end - (10 ** bit_mixer.log10_of_words(mixer, bit_mixer.spelt(t.data, t.start[one], t.end[one]))).sum()
    ends = np.array([of_end, np.log10(1 - 10**of_end), np.log10(max(rest, 1e-3))])

    def keyed(batches):
        for batch in batches:
            data, at = join_texts(batch.column(0).cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(span_hashes(BYTE_CODES[data], at[:-1], at[1:] - 1).view(np.int64)), batch.column(1)], names=["key", "n"])

    rare = words.where(F.col("n") <= int(counts[-1])).mapInArrow(keyed, "key long, n long") if len(counts) == COMMON else None
    lookup = find_passages(docs).withColumn("passage", F.lit(True))
    if rare is not None:
        lookup = lookup.unionByName(rare.withColumn("passage", F.lit(False)))
    lookup = stored(lookup, "lookup")
    passages = lookup.where("passage").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return TextModel(lookup, passages, total.n + texts, total.types + (texts > 0), texts, hashes[order], counts[order], mixer, kinds, ends)


# -- Scoring ---------------------------------------------------------------------


def score_texts(docs: DataFrame, model: TextModel, learnt=None, key: str = "doc_id") -> DataFrame:
    """For every row: ``key``, its number of tokens ``n_tokens``, how many the
    corpus has (``n_known``), and log10 of the text's probability by the plain
    (``base_score``) and the mixed model (``score``).

    Null and texts without words have only their end. A model of no texts
    knows no token. Repeated rows each have a result; rows that share a key but not
    the text are told apart. Other columns are not carried. ``learnt`` is a
    condition on ``docs`` that holds for texts the model was learnt from:
    they don't count as copies of themselves.
    """
    sc = docs.sparkSession.sparkContext
    held = sc.broadcast((model.common, model.counts, model.mixer, model.topics, model.ends))
    fields = "key {}, learnt boolean, digest long, at long, n_tokens long, n_known long, base double, score double, times long, cost double"
    given = docs.select(F.col(key).alias("key"), F.coalesce(learnt if learnt is not None else F.lit(False), F.lit(False)).alias("learnt"), "text")
    fields = fields.format(given.schema["key"].dataType.simpleString())
    names = [f.split()[0] for f in fields.split(", ")]

    def run(batches):
        common, counts, mixer, groups, (of_end, of_more, of_rest) = held.value
        for batch, lo, hi, texts in sliced(batches, 2):
            t, size = Tokens(texts), hi - lo
            kinds, one, kind = np.unique(t.hash, return_index=True, return_inverse=True)
            group = groups.kinds(kinds)
            spelt = np.zeros(len(kinds))
            rest = group == len(groups.words)
            spelt[rest] = bit_mixer.log10_of_words(mixer, bit_mixer.spelt(t.data, t.start[one[rest]], t.end[one[rest]])) - of_rest
            costs = spelt[kind] + of_more + topics.log10_of_kinds(groups, group[kind], t.first)
            place = np.minimum(np.searchsorted(common, kinds), max(0, len(common) - 1))
            n = np.where(common[place] == kinds, counts[place], 0) if len(common) else np.zeros(len(kinds), np.int64)
            n = n[kind]
            sums = np.append(np.uint64(0), np.cumsum(mix(t.hash + (np.arange(len(t.hash)) - t.first[t.text]).astype(np.uint64))))
            digest = mix(sums[t.first[1:]] - sums[t.first[:-1]] + np.uint64(1))

            def rows(text, at, **columns):
                own = [batch.column(i).slice(lo, size).take(pa.array(text)) for i in (0, 1)]
                own += [pa.array(digest[text].view(np.int64)), pa.array(at.view(np.int64))]
                kinds = dict.fromkeys(("base", "score", "cost"), pa.float64())
                return pa.RecordBatch.from_arrays(own + [pa.array(columns[c]) if c in columns else pa.nulls(len(text), kinds.get(c, pa.int64())) for c in names[4:]], names=names)

            begin, passage = t.passages()
            every = np.arange(size)
            yield rows(every, digest, n_tokens=np.diff(t.first) + 1, n_known=np.bincount(t.text, n > 0, size).astype(np.int64),
                       base=np.bincount(t.text, np.log10(n + 1), size), score=np.bincount(t.text, costs, size) + of_end + np.bincount(t.text[begin], minlength=size) * np.log10(1 - STAKE))
            # Rare words, once per text.
            rare = np.flatnonzero(n == 0)
            _, first, times = np.unique(mix(t.hash[rare]) + BYTE_CODES[0] * t.text[rare].astype(np.uint64), return_index=True, return_counts=True)
            yield rows(t.text[rare[first]], t.hash[rare[first]], times=times)
            yield rows(t.text[begin], passage, cost=-np.add.reduceat(costs, begin) if len(begin) else costs)

    looked_up = model.lookup.select(F.col("key").alias("at"), "n")
    found = given.mapInArrow(run, fields).join(looked_up, "at", "left")
    enough = F.when(F.col("cost").isNotNull() & F.col("learnt"), 2).otherwise(1)
    found = found.where(F.col("n_tokens").isNotNull() | (F.col("n") >= enough))
    passages = max(1, model.passages)

    def weigh(batches):
        for batch in batches:
            column = {c: batch.column(c) for c in batch.schema.names}
            times, n, cost = (column[c].fill_null(0).to_numpy() for c in ("times", "n", "cost"))
            learnt = column["learnt"].to_numpy(zero_copy_only=False).astype(np.int64)
            share = np.maximum(n - learnt, 1) / passages * STAKE / (1 - STAKE)
            more = np.where(column["cost"].is_valid(), np.logaddexp(0, np.log(share) + cost * np.log(10)) / np.log(10), 0)
            yield pa.RecordBatch.from_arrays([
                column["key"], column["digest"], pa.array(column["n_tokens"].is_valid().to_numpy(zero_copy_only=False).astype(np.int64)), column["n_tokens"].fill_null(0),
                pa.array(column["n_known"].fill_null(0).to_numpy() + times), pa.array(column["base"].fill_null(0).to_numpy() + times * np.log10(n + 1)),
                pa.array(column["score"].fill_null(0).to_numpy() + more)], names=["key", "digest", *summed])

    summed = ["copies", "n_tokens", "n_known", "base", "score"]
    weighed = found.mapInArrow(weigh, f"{fields.split(',')[0]}, digest long, copies long, n_tokens long, n_known long, base double, score double")
    sums = weighed.groupBy("key", "digest").agg(*[F.sum(c).alias(c) for c in summed])
    each = sums.select("*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).withColumns({c: F.col(c) / F.col("copies") for c in summed[1:]})
    of_end, size = float(np.log10(model.texts + 1)), float(np.log10(model.tokens + model.types + 1))
    return each.select(F.col("key").alias(key), F.col("n_tokens").cast("long"), (F.col("n_known") + int(model.texts > 0)).cast("long").alias("n_known"),
                       (F.col("base") + of_end - F.col("n_tokens") * size).alias("base_score"), "score")

"""How the words of a language's sources differ from each other.

Each source of a language gives every term of the language a smoothed share.
The divergence of two sources adds up the squared differences of their shares
over all terms. Most terms occur in few sources, so a sum starts from the
value of a term that neither source has; only what differs from it is added:

1. each term is a row of its nonzero counts, ordered by source;
2. rows are inserted into prefix trees, where equal beginnings share nodes and
   nodes count how many rows run through them;
3. a node (a source and its count) meets each of its ancestors once, whatever
   the number of rows it stands for, and adds their pair's correction.

Trees are built by the tasks that hold the rows, each over as many as fit its
memory; their corrections add up to the same sums however rows are dealt out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewbooks.llm.stored import stored
from crewbooks.llm.texts import BYTE_CODES, LOWER, join_texts, mix, slices, span_hashes, span_texts, word_spans

SHARE = 1_000_000_000  # shares are whole numbers of this
LEAST_DOCS = 3
TREE_ITEMS = 1 << 20  # nonzero counts in one tree
#: Bytes outside terms: all ASCII characters but letters.
OUTSIDE = np.arange(256) < 128
OUTSIDE[[*range(65, 91), *range(97, 123)]] = False


# -- Counting terms ----------------------------------------------------------------


def count_terms(texts: list[bytes | None], sources: np.ndarray) -> list:
    """For each source and term in ``texts``: source, term, occurrences, documents."""
    data, at = join_texts(texts)
    data = LOWER[data]
    start, end = word_spans(OUTSIDE[data])
    doc = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, at)))
    key = mix(span_hashes(BYTE_CODES[data], start, end) + BYTE_CODES[0] * sources[doc].astype(np.uint64))
    order = np.argsort(key, kind="stable")  # documents stay in order within a key
    key, doc = key[order], doc[order]
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    first = np.flatnonzero(new)
    new[1:] |= doc[1:] != doc[:-1]
    docs = np.add.reduceat(new, first, dtype=np.int64) if len(first) else first
    one = order[first]
    return [sources[doc[first]], span_texts(data, start[one], end[one]), np.diff(np.append(first, len(key))), docs]


def term_rows(docs: DataFrame, groups: list[tuple[str, str]]) -> DataFrame:
    """``lang`` (its place among the languages), ``term``, its ``total``
    occurrences and ``counts`` by source, in the order of ``groups``."""
    place = {g: i for i, g in enumerate(groups)}
    langs = sorted({lang for lang, _ in groups})
    lang_of = np.array([langs.index(lang) for lang, _ in groups], np.int32)

    def run(batches):
        for batch in batches:
            texts = batch.column(2).cast(pa.binary()).to_pylist()
            sources = np.array([place[x] for x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)], np.int32)
            for lo, hi in slices(texts, 4 << 20):
                source, *rest = count_terms(texts[lo:hi], sources[lo:hi])
                yield pa.RecordBatch.from_arrays([pa.array(lang_of[source]), pa.array(source), *map(pa.array, rest)], names=["lang", "source", "term", "n", "docs"])

    found = docs.select(*named(), "text").mapInArrow(run, "lang int, source int, term string, n long, docs long")
    by_source = found.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    rows = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"))
    return rows.where(F.col("docs") >= LEAST_DOCS).drop("docs")


def named() -> list[Column]:
    return [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]


# -- Shares and differences ----------------------------------------------------------


def shares(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """1 + floor(SHARE * (count + 1) / size), three digits at a time so that
    no step leaves 64 bits."""
    out, rest = np.zeros(len(counts), np.int64), counts + 1
    for _ in range(3):
        out, rest = out * 1000 + rest * 1000 // sizes, rest * 1000 % sizes
    return out + 1


def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def share(count: str, size: str) -> str:
    return f"(1 + (CAST({SHARE} AS DECIMAL(10,0)) * CAST({count} + 1 AS DECIMAL(19,0))) DIV ({size}))"


# -- Prefix trees ----------------------------------------------------------------------


def prefix_tree(lengths: np.ndarray, source: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """The nodes of a tree of rows, each given by its ``lengths`` items: every
    node's parent (-1 for none), source, count and number of rows."""
    items, item = np.unique(np.stack([source, count]), axis=1, return_inverse=True)
    item = item.ravel()
    begin = np.cumsum(lengths) - lengths
    parent_of = np.full(len(lengths), -1)  # the node each row has got to
    parents, kinds, rows, made, depth = [], [], [], 0, 0
    while len(live := np.flatnonzero(lengths > depth)):
        step = (parent_of[live] + 1) * items.shape[1] + item[begin[live] + depth]
        step, to, n = np.unique(step, return_inverse=True, return_counts=True)
        parents.append(step // items.shape[1] - 1)
        kinds.append(step % items.shape[1])
        rows.append(n)
        parent_of[live] = made + to.ravel()
        made, depth = made + len(step), depth + 1
    if not made:
        return (np.zeros(0, np.int64),) * 4
    kinds = np.concatenate(kinds)
    return np.concatenate(parents), items[0][kinds], items[1][kinds], np.concatenate(rows)


def corrections(tree: tuple[np.ndarray, ...], sizes: np.ndarray, mates: list[np.ndarray]) -> dict[tuple[int, int], int]:
    """What the rows of a tree add to the sum of each pair of sources, beyond
    the value of a term that neither has. ``sizes`` has each source's size,
    ``mates`` the other sources of its language."""
    parent, source, count, rows = tree
    p, none = shares(count, sizes[source]), shares(np.zeros(len(sizes), np.int64), sizes)
    places, sums = [], []

    def add(a, b, values):
        key, to = np.unique(a * len(sizes) + b, return_inverse=True)
        total = np.zeros(len(key), np.int64)
        np.add.at(total, to.ravel(), values)
        places.append(key)
        sums.append(total)

    # One of the two has the term: once per source and count.
    single, to = np.unique(np.stack([source, count]), axis=1, return_inverse=True)
    n = np.bincount(to.ravel(), rows, single.shape[1]).astype(np.int64)
    for s in np.unique(single[0]):
        own = single[0] == s
        m, others = n[own], mates[s]
        mine = shares(single[1][own], np.full(own.sum(), sizes[s]))
        for o in others:
            base = none[o]
            add(np.array([s, o]), np.array([o, s]), np.array([
                (m * (apart(mine, base) - apart(none[s], base))).sum(), (m * (apart(base, mine) - apart(base, none[s]))).sum()]))
    # Both have it: once per node and ancestor.
    node, above = np.flatnonzero(parent >= 0), parent[parent >= 0]
    while len(node):
        a, b, pa_, pb, m = source[node], source[above], p[node], p[above], rows[node]
        na, nb = none[a], none[b]
        add(a, b, m * (apart(pa_, pb) - apart(pa_, nb) - apart(na, pb) + apart(na, nb)))
        add(b, a, m * (apart(pb, pa_) - apart(pb, na) - apart(nb, pa_) + apart(nb, na)))
        above = parent[above]
        node, above = node[above >= 0], above[above >= 0]
    out: dict[tuple[int, int], int] = {}
    for k, v in zip(np.concatenate(places or [np.zeros(0, int)]).tolist(), np.concatenate(sums or [np.zeros(0, int)]).tolist(), strict=True):
        pair = divmod(k, len(sizes))
        out[pair] = out.get(pair, 0) + v
    return out


def pair_corrections(rows: DataFrame, sizes: np.ndarray, mates: list[np.ndarray]) -> DataFrame:
    """``a``, ``b`` and the ``extra`` of their sum over all term rows."""

    def trees(batches):
        held, items = [], 0
        for batch in batches:
            held.append(batch.column(0))
            items += len(batch.column(0).flatten())
            if items >= TREE_ITEMS:
                yield pa.chunked_array(held).combine_chunks()
                held, items = [], 0
        if items:
            yield pa.chunked_array(held).combine_chunks()

    def run(batches):
        for column in trees(batches):
            source, count = (column.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
            found = corrections(prefix_tree(column.value_lengths().to_numpy(), source, count), sizes, mates)
            yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in found], pa.int32()), "b": pa.array([b for _, b in found], pa.int32()), "extra": pa.array(list(found.values()), pa.int64())})

    return rows.select("counts").mapInArrow(run, "a int, b int, extra long").groupBy("a", "b").agg(F.sum(F.col("extra").cast("decimal(28,0)")).alias("extra"))


# -- The audit ---------------------------------------------------------------------------


def audit_sources(docs: DataFrame, top: int = 200) -> DataFrame:
    """How each source of a language differs from the others (``part`` pair)
    and by which terms it stands out from its language (``part`` term, the
    first ``top``): ``lang``, ``source``, ``part``, ``item`` (the other source
    or the term), ``value`` and ``rank``, highest first, equal ones by item.

    Terms are runs of letters and other non-ASCII characters in ``text``, A-Z
    lower-cased; those in fewer than three documents of a language are left
    out. Null texts, languages and sources count as empty. A source without
    terms still has pairs; a language without terms has pairs of value 0. A
    repeated row is a further document. An empty table gives no rows; other
    columns are not read.

    The result has a row for each pair of sources in a language, so their
    list is taken to be short enough for every task to hold.
    """
    spark = docs.sparkSession
    groups = [tuple(r) for r in docs.select(*named()).distinct().orderBy("lang", "source").toLocalIterator()]
    rows = stored(term_rows(docs, groups), "term_rows")
    langs = sorted({lang for lang, _ in groups})
    terms = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    flat = rows.select("lang", "term", "total", F.inline("counts"))
    held = {r.source: r.n for r in flat.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    in_lang: dict[str, list[int]] = {}
    for i, (lang, _) in enumerate(groups):
        in_lang.setdefault(lang, []).append(i)
    table = spark.createDataFrame(
        [(i, lang, source, terms.get(v := langs.index(lang), 0), held.get(i, 0) + terms.get(v, 0), sum(held.get(j, 0) for j in in_lang[lang]) + terms.get(v, 0))
         for i, (lang, source) in enumerate(groups)], "id int, lang string, source string, terms long, size long, lang_size long")

    sizes = np.array([max(1, held.get(i, 0) + terms.get(langs.index(lang), 0)) for i, (lang, _) in enumerate(groups)], np.int64)
    mates = [np.array([j for j in in_lang[lang] if j != i], np.int64) for i, (lang, _) in enumerate(groups)]
    extra = pair_corrections(rows, sizes, mates)
    a, b = (table.select(F.col("id").alias(x), "lang", F.col("source").alias(f"source_{x}"), F.col("size").alias(f"size_{x}"), "terms") for x in "ab")
    pairs = a.join(b.drop("terms"), "lang").where("a <> b").join(extra, ["a", "b"], "left")
    pairs = pairs.withColumns({"p": F.expr(f"IF(terms = 0, 1, {share('0L', 'greatest(size_a, 1)')})"), "q": F.expr(f"IF(terms = 0, 1, {share('0L', 'greatest(size_b, 1)')})")})
    value = F.expr("CAST(CAST(terms AS DECIMAL(19,0)) * ((p - q) * (p - q) DIV q) + coalesce(extra, 0) AS LONG)")
    pairs = pairs.select("lang", F.col("source_a").alias("source"), F.lit("pair").alias("part"), F.col("source_b").alias("item"), value.alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    own = flat.drop("lang").join(F.broadcast(table.select(F.col("id").alias("source"), F.col("lang"), F.col("source").alias("name"), "size", "lang_size")), "source")
    own = own.select("lang", F.col("name").alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(share("n", "size")).alias("p"), F.expr(share("total", "lang_size")).alias("q"))
    own = own.where("p > q").select("lang", "source", "part", "item", F.expr("(p - q) * (p - q) DIV q").alias("value"))
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked)

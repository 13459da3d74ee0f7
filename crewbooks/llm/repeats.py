"""Removing long passages that occur earlier in the corpus, to the byte.

A byte goes when it lies in a string of ``length`` bytes that also starts
earlier (in a document with a lower id, or earlier in the same one). The
strings sharing their first ``length`` bytes are neighbours in a suffix
array; sorting every suffix is avoided by sampling and induction:

1. *Sample.* In each ``length``-byte window the 32-byte string with the
   lowest hash is its anchor. Windows that share an anchor in place form a
   segment, a few dozen windows on average, and equal windows always have
   equal anchors. Only segments are sorted, by (anchor, content).
2. *Induce whole segments.* All windows of a segment whose content occurs
   earlier are repeats; windows under an anchor that occurs once are not.
3. *Recurse where names don't decide.* If an anchor has segments of
   different content, the first segment of each content is taken apart: into
   runs of up to eight windows, named by the bytes that all of them share, and
   where such a name occurs again, into the windows themselves.

Each sort is Spark's own, which spills to disk, so a shard may be far larger
than memory. Every group is reduced to its first member before the others
are compared with it; no group is gathered or paired with itself. Contents
are compared by 64-bit hashes under their anchor's 64-bit hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbooks.llm.stored import stored
from crewbooks.llm.texts import BYTE_CODES, mix, ranges, window_hashes

ANCHOR = 32  # bytes of the string that names a window
_U = np.uint64
PIECE = 1 << 17  # bytes looked at together; their hashes fit a processor's cache
RUN = 8  # windows in a run


def segments(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window, number of windows and anchor place of each segment."""
    found = []
    windows = len(text) - length + 1
    for lo in range(0, max(windows, 0), PIECE):
        n = min(PIECE, windows - lo)
        h = mix(window_hashes(BYTE_CODES[np.frombuffer(text, np.uint8, n + length - 1, lo)], ANCHOR))
        # Lowest hash and, among equals, the leftmost: rank above, place below.
        low = (h & _U(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=_U)
        width, step = length - ANCHOR + 1, 1
        while step * 2 <= width:
            low = np.minimum(low[:-step], low[step:])
            step *= 2
        if step < width:
            low = np.minimum(low[: step - width], low[width - step :])
        at = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
        anchor = (low[at] & _U(0xFFFFFFFF)).astype(np.int64)
        found.append((h[anchor], at + lo, np.diff(at, append=n), anchor + lo))
    if not found:
        return np.zeros(0, _U), *[np.zeros(0, np.int64)] * 3
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def segments_of_all(texts: list[bytes | None], length: int) -> tuple[bytes, *tuple[np.ndarray, ...]]:
    """The texts end to end, where each starts, and :func:`segments` of every
    text with the text they belong to. Places count from the first text."""
    data = b"".join([t or b"" for t in texts])
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t or b"") for t in texts], out=offsets[1:])
    anchors, starts, counts, places = segments(data, length)
    own = np.searchsorted(offsets, places, "right") - 1
    # Windows that run over a text's end are none of its own.
    first, last = np.maximum(starts, offsets[own]), np.minimum(starts + counts, offsets[own + 1] - length + 1)
    real = last > first
    return data, offsets, own[real], anchors[real], first[real], (last - first)[real], places[real]


def _by_slice(docs: DataFrame, work, schema: str) -> DataFrame:
    """The columns that ``work`` makes of a slice of texts, after ``doc_id``.
    Its first result says which text each row belongs to."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches):
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).cast(pa.binary())
            for lo, hi in ranges(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), PIECE):
                own, *columns = work(texts[lo:hi].to_pylist())
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(own + lo)), *map(pa.array, columns)], names=["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")


def _anchors_of(docs: DataFrame, length: int) -> DataFrame:
    """The ``anchor`` of every segment."""

    def work(texts):
        _, _, own, anchors, *_ = segments_of_all(texts, length)
        return own, anchors.view(np.int64)

    return _by_slice(docs, work, "anchor long").select("anchor")


def _segments_of(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, anchor, content, start, n, at`` for every segment, ``at``
    being the anchor's place after the segment's start."""

    def work(texts):
        data, offsets, own, anchors, starts, counts, places = segments_of_all(texts, length)
        content = _digests(data, starts, starts + counts + (length - 1))
        return own, anchors.view(np.int64), content, (starts - offsets[own]).astype(np.int32), counts.astype(np.int16), (places - starts).astype(np.int16)

    return _by_slice(docs, work, "anchor long, content long, start int, n short, at short")


def _digests(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``text[start:end]``."""
    digest = xxhash.xxh3_64_digest
    return np.frombuffer(b"".join([digest(text[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]), ">i8").astype(np.int64)


def _runs(text: bytes, opened: dict, length: int) -> list[np.ndarray]:
    """Name, first window and number of windows of each run in the segments.
    Runs are laid out from the anchor, so equal windows have equal names."""
    start, n, at = opened["start"], opened["n"], opened["at"]
    last = at // RUN  # runs count the distance from window to anchor
    first = np.maximum(at - n + 1, 0) // RUN
    sizes = last - first + 1
    own = np.repeat(np.arange(len(n)), sizes)
    run = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[own]
    anchor = (start + at)[own]
    lo = np.maximum(anchor - run * RUN - RUN + 1, start[own])
    hi = np.minimum(anchor - run * RUN, (start + n)[own] - 1)
    return [_digests(text, anchor - run * RUN, anchor - run * RUN + (length - RUN + 1)), lo, hi - lo + 1]


def _windows(text: bytes, opened: dict, length: int) -> list[np.ndarray]:
    """Name and place of each window in the runs, and 1."""
    start, n = opened["start"], opened["n"]
    at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
    return [_digests(text, at, at + length), at, np.ones(len(at), np.int64)]


def _taken_apart(docs: DataFrame, opened: DataFrame, parts, length: int) -> DataFrame:
    """``doc_id, content, start, n`` for the parts of what is ``opened``
    (doc_id, start, n and at) in each document."""
    lists = opened.groupBy("doc_id").agg(F.collect_list(F.struct([c for c in opened.columns if c != "doc_id"])).alias("opened"))

    def batch_of(ids, found):
        content, start, n = (np.concatenate(x) for x in zip(*found, strict=True))
        doc = np.repeat(ids, [len(f[0]) for f in found])
        return pa.RecordBatch.from_arrays(
            [pa.array(doc), pa.array(content), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int16))], names=["doc_id", "content", "start", "n"])

    def run(batches):
        for batch in batches:
            texts, ends = batch.column(1).cast(pa.binary()), np.cumsum(pc.list_value_length(batch.column(2)).to_numpy())
            rows = batch.column(2).flatten()
            rows = {f.name: rows.field(f.name).to_numpy().astype(np.int64) for f in rows.type}
            ids, found, size, lo = [], [], 0, 0
            for i, (doc, hi) in enumerate(zip(batch.column(0).to_pylist(), ends.tolist(), strict=True)):
                ids.append(doc)
                found.append(parts(texts[i].as_py(), {k: v[lo:hi] for k, v in rows.items()}, length))
                size, lo = size + len(found[-1][0]), hi
                if size >= PIECE:
                    yield batch_of(ids, found)
                    ids, found, size = [], [], 0
            if found:
                yield batch_of(ids, found)

    return docs.select("doc_id", "text").join(lists, "doc_id").mapInArrow(run, "doc_id long, content long, start int, n short")


def _later(rows: DataFrame, keys: list[str], firsts: DataFrame) -> DataFrame:
    """``rows`` other than the first of their ``keys``."""
    return rows.join(firsts, keys).where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") != F.col("first.start")))


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id`` and ``found``, the (start, end) byte ranges of repeated
    strings, unmerged, for documents that have any."""
    often = _anchors_of(docs, length).groupBy("anchor").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("anchor")
    rows = stored(_segments_of(docs, length).join(often, "anchor"), "segments")
    firsts = stored(rows.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start", "n", "at")).alias("first")), "firsts")
    whole = _later(rows, ["anchor", "content"], firsts).select("doc_id", "start", (F.col("start") + F.col("n") + (length - 1)).alias("end"))
    unclear = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("anchor")
    runs = stored(_taken_apart(docs, firsts.join(unclear, "anchor").select("first.*"), _runs, length), "runs")
    again = runs.groupBy("content").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("content")
    windows = stored(_taken_apart(docs, runs.join(again, "content").select("doc_id", "start", "n"), _windows, length), "windows")
    twice = windows.groupBy("content").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("c")).where("c > 1").drop("c")
    single = _later(windows, ["content"], twice).select("doc_id", "start", (F.col("start") + length).alias("end"))
    # Ranges of one document, no more than it has bytes.
    return whole.union(single).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("found"))


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges in order, those that touch or overlap as one."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    s, e = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate(([True], s[1:] > e[:-1])))
    return s[new], e[np.append(new[1:], len(s)) - 1]


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``removed``
    (the merged byte ranges taken out) and ``kept`` (the bytes left, which
    may end amid a character).

    Null and empty texts, and those shorter than ``length``, are kept as
    they are. Ids must be unique; columns other than ``doc_id`` and ``text``
    are not read.
    """
    spans = stored(repeated_spans(docs, length), "spans")
    both = docs.select("doc_id", "text").join(spans, "doc_id", "left")

    kind = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def run(batches):
        for batch in batches:
            texts, found = batch.column(1).cast(pa.binary()), batch.column(2)
            cut = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(found), 0).to_numpy())))
            first, last = (found.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
            for lo, hi in ranges(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
                old = [t or b"" for t in texts[lo:hi].to_pylist()]
                kept, removed = [], []
                for i, t in enumerate(old, lo):
                    starts, ends = merged(first[cut[i] : cut[i + 1]], last[cut[i] : cut[i + 1]])
                    edges = [0, *np.stack([starts, ends], 1).ravel().tolist(), len(t)]
                    kept.append(b"".join([t[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]) if len(starts) else t)
                    removed.append((starts, ends))
                offsets = np.cumsum([0, *(len(s) for s, _ in removed)], dtype=np.int32)
                sides = [pa.array(np.concatenate(x).astype(np.int32)) for x in zip(*removed, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array([len(t) for t in old], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(sides, fields=list(kind))), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "removed", "kept"])

    return both.mapInArrow(run, "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")

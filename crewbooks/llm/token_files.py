"""Token ids of a corpus as compact files in document order.

Documents are put in ascending ``doc_id`` order and encoded, each followed
by an end id. Runs of whole documents become frames: rows of a Parquet
dataset that hold the ids as coded by :mod:`crewbooks.llm.id_coder` and the
documents' ids and lengths. Spark's own writer commits the files, so a lost
executor leaves no half-written ones.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewbooks.llm import id_coder
from crewbooks.llm.bpe import encoder, read_spec
from crewbooks.llm.texts import list_array

FRAME_IDS = 4 << 20  # a frame closes at the document that reaches this many ids
ROWS = 2000  # documents handed on at a time when reading
FRAME = ("part int, frame int, n_tokens long, doc_ids array<long>, doc_tokens array<int>, "
         "coded binary, block_bytes array<int>, block_crc32 array<long>")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the ids of every text of ``docs``, with ``end_id`` after each,
    to a new dataset at ``path``. A null or empty text gives only the end id;
    columns other than ``doc_id`` and ``text`` are not read. An empty table
    gives an empty dataset."""
    spec = read_spec(tokenizer)
    end = np.array([end_id], np.int32).tobytes()

    def frame(number: int, docs_in: list[int | None], ids: list[bytes]) -> pa.RecordBatch:
        flat = np.frombuffer(b"".join(ids), np.int32)
        coded, sizes, checks = id_coder.encode(flat)
        row = {"part": TaskContext.get().partitionId(), "frame": number, "n_tokens": len(flat), "doc_ids": docs_in,
               "doc_tokens": [len(i) // 4 for i in ids], "coded": coded, "block_bytes": sizes.tolist(), "block_crc32": checks.tolist()}
        types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], names=list(row))

    def run(batches):
        enc = encoder(spec)
        number, held, names, ids = 0, 0, [], []
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                names.append(doc)
                ids.append((enc.ids(text) if text else b"") + end)
                held += len(ids[-1]) // 4
                if held >= FRAME_IDS:
                    yield frame(number, names, ids)
                    number, held, names, ids = number + 1, 0, [], []
        if names:
            yield frame(number, names, ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, FRAME).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document in the files at ``path``: ``doc_id``, ``start`` (ids
    of all documents before it), ``n_tokens`` with the end id,
    ``ids_crc32`` over its ids as little-endian 32-bit integers and, unless
    switched off, the ``ids``."""
    frames = spark.read.schema(FRAME).parquet(path)
    # The ids before each part: one row a part, then frames within their part.
    parts = frames.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    parts = parts.select("part", (F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")).alias("before"))
    in_part = Window.partitionBy("part").orderBy("frame")
    places = frames.select("part", "frame", "n_tokens").join(parts, "part").select(
        "part", "frame", (F.col("before") + F.sum("n_tokens").over(in_part) - F.col("n_tokens")).alias("start"))

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                r = {c: batch.column(c)[i] for c in batch.schema.names}
                ids = id_coder.decode(r["coded"].as_py(), r["block_bytes"].values.to_numpy(), r["block_crc32"].values.to_numpy(), r["n_tokens"].as_py())
                lengths = r["doc_tokens"].values.to_numpy().astype(np.int64)
                ends = np.cumsum(lengths)
                checks = [zlib.crc32(ids[e - k : e]) for e, k in zip(ends.tolist(), lengths.tolist(), strict=True)]
                for lo in range(0, len(lengths), ROWS):
                    hi = min(lo + ROWS, len(lengths))
                    place = [pa.array([r[c].as_py()] * (hi - lo), pa.int32()) for c in ("part", "frame")]
                    cols = [*place, r["doc_ids"].values[lo:hi], *(pa.array(x[lo:hi], pa.int64()) for x in (ends - lengths, lengths, checks))]
                    if with_ids:
                        cols.append(list_array(ids[ends[lo] - lengths[lo] : ends[hi - 1]].astype(np.int32), lengths[lo:hi]))
                    yield pa.RecordBatch.from_arrays(cols, names=["part", "frame", "doc_id", "offset", "n_tokens", "ids_crc32", *["ids"] * with_ids])

    docs = frames.mapInArrow(run, "part int, frame int, doc_id long, offset long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)
    return docs.join(places, ["part", "frame"]).select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)

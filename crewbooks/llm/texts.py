"""Running vectorised text functions over documents in bounded slices.

Texts reach Python as Arrow batches and are worked on in slices of a few
megabytes, so the memory of a task follows the slice (or the longest single
text), never the partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20


def slices(texts: list[bytes | None], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges holding about ``limit`` bytes of text each."""
    return ranges([len(t or b"") for t in texts], limit)


def ranges(lengths: list[int], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    lo = size = 0
    for i, n in enumerate(lengths):
        size += n + 64
        if size >= limit:
            yield lo, i + 1
            lo, size = i + 1, 0
    if lo < len(lengths):
        yield lo, len(lengths)


def add_text_columns(
    docs: DataFrame,
    make: Callable[[], Callable[[list[bytes | None]], list]],
    fields: str,
    keep: list[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """``docs`` with new columns computed from their texts.

    ``make`` runs once per task and returns the function that turns a list
    of UTF-8 texts (None for null) into one Arrow array or list per new
    column; ``fields`` declares those columns. ``keep`` names the columns
    to carry along (default: all). A carried column whose name clashes with
    a new one gives way to it.
    """
    new = T._parse_datatype_string(fields)
    names = [f.name for f in new.fields]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in names]
    wanted = keep if text in keep else [*keep, text]
    schema = T.StructType([docs.schema[c] for c in keep] + list(new.fields))

    def run(batches):
        work = make()
        for batch in batches:
            texts = batch.column(wanted.index(text)).cast(pa.binary())
            for lo, hi in ranges(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
                old = [batch.column(i).slice(lo, hi - lo) for i in range(len(keep))]
                cols = [c if isinstance(c, pa.Array) else pa.array(c) for c in work(texts[lo:hi].to_pylist())]
                yield pa.RecordBatch.from_arrays([*old, *cols], names=[*keep, *names])
                del old, cols
            # Workers outlive their tasks, and so would what Arrow has set aside.
            pa.default_memory_pool().release_unused()

    return docs.select(*wanted).mapInArrow(run, schema)


def list_array(values: np.ndarray, lengths) -> pa.ListArray:
    """An Arrow list per row from flat ``values`` and each row's length."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


# -- hashing ------------------------------------------------------------------

_RNG = np.random.Generator(np.random.PCG64(20240229))
#: A fixed random 64-bit value per byte value.
BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        size = (n >> 18) + 1 << 18
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if size <= 8 << 20:
            _powers[name] = have
    return have[:n]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``codes[start:end]`` for each span, whatever their
    lengths, from one running sum over the whole array."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.multiply(codes, _power("up", BASE, len(codes)), out=sums[1:])
    np.cumsum(sums, out=sums)
    return mix((sums[ends] - sums[starts]) * _power("down", _INVERSE, len(codes) + 1)[starts])


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` consecutive codes (a power of two)."""
    h, step, base = codes, 1, BASE
    while step < width:
        h = h[:-step] * base + h[step:]
        step, base = step * 2, np.uint64(int(base) ** 2 % 2**64)
    return h


# -- words --------------------------------------------------------------------

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def join_texts(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, each followed by a line end, and the
    offset at which each starts (one more than there are texts)."""
    lengths = np.fromiter((len(t) + 1 if t else 1 for t in texts), np.int64, len(texts))
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(lengths, out=starts[1:])
    return np.frombuffer(b"\n".join([t or b"" for t in texts]) + b"\n", np.uint8), starts


def word_spans(outside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that are not ``outside`` a word.
    The last byte must be outside."""
    edge = np.flatnonzero(outside[1:] != outside[:-1]) + 1
    if len(outside) and not outside[0]:
        edge = np.concatenate(([0], edge))
    return edge[0::2], edge[1::2]


def shingle_sets(texts: list[bytes | None], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of each text as sorted 64-bit
    hashes, flat, and how many each text has.

    Words are runs of characters other than space and the controls 9 to 13,
    with A-Z lower-cased. A text with fewer words has its whole sequence as
    one shingle; one without words has none.
    """
    data, at = join_texts(texts)
    start, end = word_spans(SPACES[data])
    words = span_hashes(BYTE_CODES[LOWER[data]], start, end)
    first = np.searchsorted(start, at)  # each text's first word
    counts = np.diff(first)
    h = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        h = h * BASE + words[k : len(words) - size + 1 + k]
    h = mix(h)
    out, lengths = [], np.zeros(len(texts), np.int64)
    for i, (f, n) in enumerate(zip(first.tolist(), counts.tolist(), strict=False)):
        if n >= size:
            s = np.sort(h[f : f + n - size + 1])
            s = s[np.concatenate(([True], s[1:] != s[:-1]))]
        elif n:
            s = np.array([n], np.uint64)
            for w in words[f : f + n]:
                s = mix(s * BASE + w)
        else:
            continue
        out.append(s)
        lengths[i] = len(s)
    return (np.concatenate(out) if out else np.zeros(0, np.uint64)), lengths


def span_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    """The UTF-8 bytes ``data[start:end]`` of each span as an Arrow string."""
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[places]))

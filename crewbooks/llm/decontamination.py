"""Finding benchmark questions in documents, re-parameterised ones too.

Texts become templates: words are lower-cased, numbers, units and names turn
into typed placeholders. Windows of five template words are joined by hash
between documents and benchmark items. A match counts only if its slots are
consistent: where the item repeats a value, the document must repeat its own.
A document holds an item if it has 75% of the item's windows.

Each window is also hashed as it stands, so that exact copies are found
whatever the item consists of. Windows that are mostly placeholders would fit
anything, so they are compared only in this way. Items shorter than a window
are hashed as a whole.

A capitalised word that begins a sentence may be a name or not. A further
reading takes it for one, unless it is a common opening word, and leaves its
value to the check of the slots.

A bit map of fixed size, made from the benchmark's windows, keeps nearly all
windows of clean documents from leaving their task; the join is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbooks.llm.stored import stored
from crewbooks.llm.texts import BASE, BYTE_CODES, LOWER, add_text_columns, join_texts, list_array, mix, span_hashes, word_spans

WINDOW, LITERALS = 5, 3  # words in a window; fewest of them that are no placeholders
MAP_BITS = 22
READINGS = range(3)  # as it stands, with placeholders, with placeholders for sentence openings too
UNITS = "mm cm m km in ft mi mg g kg lb oz ml l s ms min h hour hours day days week weeks month months year years usd eur dollars euros cents percent mph kmh"
#: Words that begin sentences without being names, in English, German, French and Spanish.
OPENINGS = """
a an the this that these those what which who whom whose when where why how if in on at by for from of to with as and or but so not no
yes is are was were do does did has have had can could would should he she it they we you his her its their our your my there then
each every all some one two after before during while because since
der die das den dem des ein eine einer was wer wie wo wann warum welche welcher welches wenn im am an auf mit von zu und oder aber ist
sind war er sie es wir ihr ich nach vor für bei
le la les l un une du de que qui quoi quel quelle quels quelles comment où quand pourquoi si dans en au aux avec pour par sur et ou
mais est sont il elle ils elles on nous vous je ce cette ces son sa ses
el los las unos unas qué quién cuál cuáles cuándo cuánto cuántos cuántas cómo dónde por para con del al y o pero es son su sus este esta
"""
_OUTSIDE = np.ones(256, bool)
_OUTSIDE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_CODES = BYTE_CODES[LOWER]
_STOPS = np.zeros(256, np.int64)
_STOPS[[*b".!?:;\n\r\"|"]] = 1
_NUMBER, _UNIT, _NAME = (np.uint64(k) for k in (11, 12, 13))


def _word_codes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word."""
    start, end = word_spans(_OUTSIDE[data])
    return start, end, span_hashes(_CODES[data], start, end)


def _among(code: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether each code is one of the sorted ``codes``."""
    return codes[np.minimum(np.searchsorted(codes, code), len(codes) - 1)] == code


_UNIT_CODES, _OPENING_CODES = (np.sort(_word_codes(np.frombuffer((words + " ").encode(), np.uint8))[2]) for words in (UNITS, OPENINGS))


def template_windows(texts: list[bytes | None], widths: list[int] | None, marked: np.ndarray | None = None):
    """For all texts together: the windows' hashes, the text each is in, then
    its word's place there, its width, reading and depth, and a function
    giving the slot values of a window.

    Reading 0 is the window as it stands, in each of the ``widths``, or
    without them in full width or over the whole of a shorter text. Reading 1
    has placeholders, and reading 2 also for names that begin a sentence. Both
    are left out where they add no placeholder or leave too few literal words.
    The depth is the last reading that the window allows.
    ``marked`` tells by the top bits of a hash whether it is wanted.
    """
    data, starts = join_texts(texts)
    start, end, word = _word_codes(data)
    if not len(start):
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, [none] * 4, None
    first = data[start]
    number = (first >= 48) & (first <= 57)
    unit = np.concatenate(([False], number[:-1])) & _among(word, _UNIT_CODES)
    stops = np.concatenate(([0], np.cumsum(_STOPS[data])))
    opens = np.concatenate(([True], stops[start[1:]] > stops[end[:-1]]))  # a sentence begins
    second = data[np.minimum(start + 1, len(data) - 1)]
    capital = (first >= 65) & (first <= 90) & (second >= 97)
    name = capital & ~opens
    opening = capital & opens & ~unit & ~_among(word, _OPENING_CODES)
    text = np.searchsorted(starts, start, "right") - 1
    before = np.searchsorted(start, starts)
    depth = np.zeros(len(word), np.int64)
    found = []

    def add(reading: int, code: np.ndarray, width: int, wanted) -> None:
        n = max(0, len(code) - width + 1)
        h = np.full(n, width, np.uint64)
        for k in range(width):
            h = h * BASE + code[k : n + k]
        h = mix(h)
        good = (text[:n] == text[width - 1 :]) & wanted
        if marked is not None:
            good &= marked[(h >> np.uint64(64 - MAP_BITS)).astype(np.int64)]
        at = np.flatnonzero(good)
        found.append((h[at], at, np.full(len(at), reading), np.full(len(at), width)))

    for width in widths or range(1, WINDOW + 1):
        whole = True if widths or width == WINDOW else np.diff(before)[text[: max(0, len(word) - width + 1)]] == width
        add(0, word, width, whole)
    n = max(0, len(word) - WINDOW + 1)
    slot = number | unit | name
    template = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, word)))
    count = lambda these: sum(these[k : n + k].astype(np.int64) for k in range(WINDOW))
    slots, openings = count(slot), count(opening)
    light, lighter = slots <= WINDOW - LITERALS, slots + openings <= WINDOW - LITERALS
    depth[:n] = light.astype(np.int64) + lighter
    add(1, template, WINDOW, (slots > 0) & light)
    add(2, np.where(opening, _NAME, template), WINDOW, (openings > 0) & lighter)
    h, at, reading, width = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(text[at], kind="stable")
    h, at, reading, width = h[order], at[order], reading[order], width[order]

    def values(i: int) -> list[str]:
        w = int(at[i])
        return [data[start[k] : end[k]].tobytes().decode("utf-8").lower() for k in range(w, w + WINDOW) if slot[k] or (opening[k] and reading[i] == 2)] if reading[i] else []

    return h, text[at], [at - before[text[at]], width, reading, depth[at]], values


def _windows_of(rows: DataFrame, key: str, widths: list[int] | None = None, bits: np.ndarray | None = None) -> DataFrame:
    """``key, h, place, width, reading, depth, slots`` for the windows of each text,
    with ``bits`` only for those whose hash is marked in it."""
    packed = None if bits is None else np.packbits(bits)

    def make():
        marked = None if packed is None else np.unpackbits(packed).view(bool)

        def work(texts):
            h, text, numbers, values = template_windows(texts, widths, marked)
            sizes = np.bincount(text, minlength=len(texts))
            slots = [values(i) for i in range(len(h))]
            offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            return [list_array(h.view(np.int64), sizes), *(list_array(x.astype(np.int32), sizes) for x in numbers),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(slots, pa.list_(pa.string())))]

        return work

    lists = add_text_columns(rows, make, "h array<long>, place array<int>, width array<int>, reading array<int>, depth array<int>, slots array<array<string>>", keep=[key])
    return lists.select(key, F.inline(F.arrays_zip("h", "place", "width", "reading", "depth", "slots")))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, item_id, share`` for each benchmark item found in a
    document, ``share`` being the part of the item's windows that it holds:
    of all of them as they stand, or of those fit for placeholders, whichever
    is more.

    ``benchmark`` has ``item_id`` and ``text``. Null and empty texts on
    either side match nothing. Items shorter than a window are found wherever
    their words stand in a row, so an item of one common word is found in
    many documents. Repeated rows count once. Other columns are not read.
    """
    items = stored(_windows_of(benchmark.where("item_id is not null"), "item_id"), "benchmark_windows")
    marks = items.select(F.shiftrightunsigned("h", 64 - MAP_BITS).alias("b")).distinct().toArrow()["b"].to_numpy()  # no more than the map has bits
    bits = np.zeros(1 << MAP_BITS, bool)
    bits[marks] = True
    widths = [r.width for r in items.select("width").distinct().collect()]  # at most WINDOW
    sizes = items.groupBy("item_id").agg(*(F.countDistinct(F.when(F.col("depth") >= r, F.col("place"))).alias(f"n{r}") for r in READINGS))
    items = items.withColumnsRenamed({"place": "item_place", "slots": "item_slots", "reading": "item_reading"})
    hits = _windows_of(docs, "doc_id", widths, bits).drop("depth", "width").join(items, "h").withColumn("offset", F.col("place") - F.col("item_place"))
    hits = hits.withColumn("reading", F.greatest("reading", "item_reading"))
    # What an item's values stand for must be the same all along an alignment.
    upto = lambda r, value: F.collect_set(F.when(F.col("reading") <= r, value))
    aligned = hits.groupBy("doc_id", "item_id", "offset").agg(
        *(upto(r, F.when(F.col("depth") >= r, F.col("item_place"))).alias(f"places{r}") for r in READINGS),
        *(F.array_distinct(F.flatten(upto(r, F.arrays_zip("item_slots", "slots")))).alias(f"pairs{r}") for r in READINGS))
    consistent = lambda r: F.size(f"pairs{r}") == F.size(F.array_distinct(F.col(f"pairs{r}.item_slots")))
    found = aligned.groupBy("doc_id", "item_id").agg(
        *(F.size(F.array_distinct(F.flatten(F.collect_set(F.when(consistent(r), F.col(f"places{r}")))))).alias(f"k{r}") for r in READINGS))
    share = F.greatest(*(F.when(F.col(f"k{r}") * 100 >= F.col(f"n{r}") * percent, F.try_divide(f"k{r}", f"n{r}")) for r in READINGS))
    return found.join(sizes, "item_id").select("doc_id", "item_id", share.alias("share")).where("share is not null")

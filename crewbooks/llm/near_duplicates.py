"""Near-duplicate documents by SuperMinHash, banding and exact checks.

Two documents are linked when their sets of five-word shingles overlap by at
least 75% of their union. Links are found in five steps:

1. documents with equal sets are folded into the one with the lowest id;
2. every remaining set gets a SuperMinHash signature: each shingle visits the
   signature's places in an order of its own, its n-th visit ranking behind
   all (n-1)-th visits, which makes places correlated and estimates less
   noisy than independent hashes; it stops once no later visit can win;
3. documents that agree in a band of places are candidates, first each with
   the lowest id of its band;
4. candidates are confirmed on their full sets;
5. confirmed links are joined to connected groups. Where a band still holds
   several groups, steps 4 and 5 are repeated with the band's most central
   document and at last with all pairs across groups. Documents with too many
   shingles that no other has are out by then, so even a very large group of
   edited copies leaves few pairs.

A pair at exactly 75% shares at least one of the 31 bands with probability
0.999992; no candidate is dropped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbooks.llm.bloom import with_possible
from crewbooks.llm.components import components
from crewbooks.llm.stored import stored
from crewbooks.llm.texts import BASE, add_text_columns, list_array, mix, shingle_sets

PLACES, ROWS, BANDS = 127, 4, 31  # a prime number of places; 31 bands of 4
_U = np.uint64
SALTS = np.array([0x51ED270B0A1F39C1, 0xA0761D6478BD642F], _U)


def signatures(sets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A row of :data:`PLACES` values for each set; sets of no shingles get
    the highest value everywhere. ``sets`` holds all sets end to end."""
    n = len(lengths)
    best = np.full(n * PLACES, 2**64 - 1, _U)
    owner = np.repeat(np.arange(n), lengths)
    # Visit j of a shingle goes to place (step * j + first) mod PLACES: as
    # PLACES is prime, each shingle visits every place once.
    seed = mix(sets + _U(1))
    step = (seed % _U(PLACES - 1)).astype(np.int64) + 1
    place = (mix(seed) % _U(PLACES)).astype(np.int64)
    for j in range(PLACES):
        seed = mix(seed + BASE)
        np.minimum.at(best, owner * PLACES + place, _U(j << 48) | seed >> _U(16))
        worst = best.reshape(n, PLACES).max(axis=1) >> _U(48)
        going = (worst > _U(j))[owner]
        if not going.any():
            break
        if not going.all():
            owner, seed, step, place = owner[going], seed[going], step[going], place[going]
        place = (place + step) % PLACES
    return best.reshape(n, PLACES)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature, different across bands."""
    rows = signature[:, : BANDS * ROWS].reshape(len(signature), BANDS, ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=_U) * BASE, rows.shape[:2])
    for k in range(ROWS):
        key = mix(key * BASE + rows[:, :, k])
    return key


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_key`` (two 64-bit sums naming the set) and
    ``bands``; a text without words has no bands."""

    def work(texts):
        sets, lengths = shingle_sets(texts)
        ends = np.cumsum(lengths)
        keys = []
        for salt in (0, 1):
            sums = np.concatenate((np.zeros(1, _U), np.cumsum(mix(sets + SALTS[salt]))))
            keys.append((sums[ends] - sums[ends - lengths]).view(np.int64))
        bands = band_keys(signatures(sets, lengths))[lengths > 0].reshape(-1).view(np.int64)
        return [pa.array(lengths), pa.array(keys[0]), pa.array(keys[1]), list_array(bands, (lengths > 0) * BANDS)]

    return add_text_columns(docs, lambda: work, "n_shingles long, key1 long, key2 long, bands array<long>", keep=["doc_id"])


def shingles_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its ``shingles``, the sorted hashes of its set."""

    def work(texts):
        sets, lengths = shingle_sets(texts)
        return [list_array(sets.view(np.int64), lengths)]

    return add_text_columns(docs, lambda: work, "shingles array<long>", keep=["doc_id"])


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets overlap by ``percent`` of their union."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb")).cast("long")
    both = pairs.join(one, "a").join(two, "b").select("a", "b", shared.alias("n"), (F.size("sa") + F.size("sb")).alias("total"))
    return both.where(F.col("n") * 100 >= (F.col("total") - F.col("n")) * percent).select("a", "b")


def _could_link(shared: Column, one: Column, two: Column, percent: int) -> Column:
    """Whether sets of sizes ``one`` and ``two`` with at most ``shared``
    common shingles can overlap enough."""
    return shared * 100 >= (one + two - shared) * percent


def _split(rows: DataFrame, *more: Column) -> DataFrame:
    """The rows of bands that hold several groups."""
    per = rows.groupBy("band").agg(F.min("grp").alias("x"), F.max("grp").alias("y"), *more).where("x < y").drop("x", "y")
    return rows.join(per, "band")


def _grouped(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the group of each document."""
    named = groups.select(F.col("id").alias("head"), F.col("component_id").alias("grp"))
    return rows.drop("grp").join(named, "head", "left").withColumn("grp", F.coalesce("grp", "head"))


def with_common(members: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of bands that hold several groups, with each document's set
    size ``n`` and how many of its shingles another such document has too
    (``common``)."""
    rows = stored(_split(_grouped(members.select("band", "head"), groups)), "open_bands")
    there = sets.join(rows.select(F.col("head").alias("doc_id")).distinct(), "doc_id", "left_semi")
    alone = there.select("doc_id", F.explode("shingles").alias("s")).groupBy("s").agg(F.min("doc_id").alias("head"), F.count(F.lit(1)).alias("c"))
    alone = alone.where("c = 1").groupBy("head").agg(F.count(F.lit(1)).alias("alone"))
    sizes = there.select(F.col("doc_id").alias("head"), F.size("shingles").cast("long").alias("n")).join(alone, "head", "left")
    return rows.join(sizes.select("head", "n", (F.col("n") - F.coalesce("alone", F.lit(0))).alias("common")), "head")


def possible_rows(rows: DataFrame, percent: int) -> DataFrame:
    """Rows of documents that may have a partner left to find in their band. One
    that can't reach the overlap with its ``common`` shingles alone has
    none, whatever the size of the band. Documents that have gone since they
    were counted only make that bound safer."""
    sized = _split(rows, F.min("n").alias("least"))
    fits = _could_link(F.col("common"), F.col("n"), F.greatest("least", "common"), percent)
    return stored(_split(sized.where(fits).drop("least")), "open_bands")


def _leads(rows: DataFrame) -> DataFrame:
    """``rows`` with their band's ``lead``, the document with the fewest
    shingles of its own: the likeliest original of a group of edited copies."""
    lead = rows.groupBy("band").agg(F.min(F.struct(F.col("n") - F.col("common"), "head")).alias("l")).select("band", F.col("l.head").alias("lead"))
    return rows.join(lead, "band")


def central_pairs(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each document with the lead of each of its bands."""
    return _leads(rows).where("head <> lead").select(F.least("lead", "head").alias("a"), F.greatest("lead", "head").alias("b")).distinct()


def _marks(shingles: Column) -> list[Column]:
    """256 bits in four words, with one bit set for each shingle."""
    def word(k: int) -> Column:
        own = F.filter(shingles, lambda x: F.shiftright(x, 6).bitwiseAND(3) == k)
        return F.aggregate(own, F.lit(0).cast("long"), lambda m, x: m.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), x.bitwiseAND(63).cast("int"))))

    return [word(k).alias(f"m{k}") for k in range(4)]


def all_pairs(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every pair across the groups of a band that can still be linked.

    Two documents can share no more than what neither lacks of their band's
    lead, and what each has beyond it that is not its own alone. Marking what
    a document lacks in 256 bits gives a safe bound without its set.
    """
    led = _leads(rows)
    pairs = led.select("head", "lead").distinct()
    one, two = (sets.select(F.col("doc_id").alias(k), F.col("shingles").alias("s" + k)) for k in ("head", "lead"))
    lacks = pairs.join(one, "head").join(two, "lead").select(
        "head", "lead", F.size("slead").alias("size"), F.array_except("slead", "shead").alias("lacks"))
    lacks = lacks.select("head", "lead", "size", (F.col("size") - F.size("lacks")).alias("has"), *_marks(F.col("lacks")))
    led = led.join(lacks, ["head", "lead"]).withColumn("beyond", F.greatest(F.col("common") - F.col("has"), F.lit(0)))  # the lead has nothing beyond itself
    columns = ["head", "grp", "n", "common", "beyond", "m0", "m1", "m2", "m3"]
    left, right = (led.select("band", *(["size"] if k == "1" else []), *(F.col(c).alias(c + k) for c in columns)) for k in "12")
    lacking = sum(F.bit_count(F.col(f"m{k}1").bitwiseOR(F.col(f"m{k}2"))) for k in range(4))
    shared = F.least("common1", "common2", F.col("size") - lacking + F.least("beyond1", "beyond2"))
    found = left.join(right, "band").where((F.col("grp1") < F.col("grp2")) & _could_link(shared, F.col("n1"), F.col("n2"), percent))
    return found.select(F.least("head1", "head2").alias("a"), F.greatest("head1", "head2").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the lowest id among all documents linked directly or
    through others, itself included) and ``kept`` (it is that lowest id).

    Null, empty and blank texts have no shingles and are linked with
    nothing. Only ``doc_id`` and ``text`` are read. ``percent`` is the least
    overlap; bands are laid out for 75 and more. Sketches and candidate
    pairs are written to the session's checkpoint folder.
    """
    sketch = stored(sketch_documents(docs), "sketches")
    # 1. Equal sets: the lowest id stands for all.
    filled = sketch.where("n_shingles > 0")
    heads = filled.groupBy("key1", "key2").agg(F.min(F.struct("doc_id", "bands")).alias("h")).select("key1", "key2", "h.*")
    heads = heads.withColumnRenamed("doc_id", "head")
    # 3. Bands with several documents, each linked to the band's lowest id.
    rows = heads.select("head", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.min("head").alias("lead"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    members = stored(rows.join(shared, "band"), "bands")
    stars = members.where("head <> lead").select(F.col("lead").alias("a"), F.col("head").alias("b")).distinct()
    # A Bloom filter keeps the texts of all other documents out of the shuffle.
    wanted = members.select(F.col("head").alias("doc_id")).distinct()
    texts = with_possible(docs.select("doc_id", "text"), wanted, "doc_id").where("possible").drop("possible").join(wanted, "doc_id", "left_semi")
    sets = stored(shingles_of(texts), "shingles")
    # 4. and 5. Confirm them and join them to groups, then look across groups.
    groups = components(stored(confirmed(stars, sets, percent), "links"))
    open_rows = with_common(members, groups, sets)
    for search in (central_pairs, all_pairs):
        open_rows = possible_rows(_grouped(open_rows, groups), percent)
        pairs = search(open_rows, sets, percent)
        more = stored(confirmed(pairs, sets, percent), "links")
        if more.take(1):
            # What is grouped already is linked as stars, which settle at once.
            groups = components(groups.select(F.col("component_id").alias("a"), F.col("id").alias("b")).union(more))
    named = heads.select("key1", "key2", "head").join(groups.withColumnRenamed("id", "head"), "head", "left").select(
        "key1", "key2", F.coalesce("component_id", "head").alias("component_id"))
    empty = sketch.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    out = filled.join(named, ["key1", "key2"]).select("doc_id", "n_shingles", "component_id").unionByName(empty)
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))

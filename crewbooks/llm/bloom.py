"""A blocked Bloom filter of fixed largest size, in built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of the filter, 256 bits each: 4 MB at most, good for some 3 million
#: keys at 1% false positives. More keys only let more other rows through.
BLOCKS = 1 << 17


def _bits(key: Column) -> list[Column]:
    """One bit for each of a block's four words."""
    h = F.xxhash64(key, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, 6 * k).bitwiseAND(63).cast("int")) for k in range(4)]


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS))


def with_possible(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``possible``: false only if their ``key`` is surely not
    among those of ``keys``. Only the filter is broadcast, at most
    :data:`BLOCKS` rows, and ``rows`` aren't shuffled."""
    marked = keys.select(_block(F.col(key)).alias("in_block"), *(b.alias(f"w{k}") for k, b in enumerate(_bits(F.col(key)))))
    blocks = marked.groupBy("in_block").agg(*(F.expr(f"bit_or(w{k})").alias(f"w{k}") for k in range(4)))
    passes = F.lit(True)
    for k, bit in enumerate(_bits(F.col(key))):
        passes = passes & (F.col(f"w{k}").bitwiseAND(bit) == bit)
    tested = rows.join(F.broadcast(blocks), _block(F.col(key)) == F.col("in_block"), "left")
    return tested.select(*rows.columns, F.coalesce(passes, F.lit(False)).alias("possible"))

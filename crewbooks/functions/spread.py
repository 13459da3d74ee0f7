"""Dealing large tables to tasks by their rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Rows of a table, about, that one task takes.
TASK_ROWS = 1_000_000
# A table of at most so many rows is left to adaptive execution.
SMALL = 4_000_000
# Compressed size up to which partitions are merged: a million rows of ids, about.
MERGED = "16m"
_ADVISORY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def parts_for(df: DataFrame) -> int | None:
    """How many partitions a stored table needs for no task to get too many of
    its rows; None for a small one.

    Adaptive execution merges partitions by their compressed size. Ids compress
    so well that a merged task can get many millions of rows, all of which its
    sorts and joins hold. A number given to ``repartition`` stays as it is, also
    for the tables joined on the same key.
    """
    rows, usual = df.count(), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return None if rows <= SMALL else usual * -(-rows // (usual * TASK_ROWS))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Deal the rows of a large stored table by ``key``."""
    parts = parts_for(df)
    return df.repartition(parts, key) if parts else df


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """What runs inside merges partitions only up to :data:`MERGED`, unless the
    session has a size of its own. With Spark's usual 64 MB, one task can get
    many millions of rows of ids."""
    own = spark.conf.get(_ADVISORY, None)
    if own is None:
        spark.conf.set(_ADVISORY, MERGED)
    try:
        yield
    finally:
        if own is None:
            spark.conf.unset(_ADVISORY)

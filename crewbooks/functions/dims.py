"""Joining small dimensions safely."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast on request. Above it the
# join is left to the planner (sort-merge, or a broadcast chosen by the
# adaptive planner from runtime sizes).
BROADCAST_ROW_LIMIT = 100_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads hardly more."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap when
    the side is large; a large side is returned unmarked.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df

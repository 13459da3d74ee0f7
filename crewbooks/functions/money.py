"""Exact money arithmetic on ``decimal(11,2)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewbooks.sources.schemas import MONEY

# Share of the billed amount that reaches the worker, in percent: the gross
# (billed) amount is the net pay divided by this share, rounded up.
NET_PERCENT = 94


def share(cost: Column, crew_size: Column) -> Column:
    """One worker's share of a price: ``cost / n`` rounded to cents, half
    away from zero. Each share is rounded on its own, so 500.00 over three
    workers is 166.67 each. A NULL cost gives NULL."""
    return F.round(cost / crew_size, 2).cast(MONEY)


def gross_up(net: Column, net_percent: int = NET_PERCENT) -> Column:
    """Amount to bill for a net pay: ``ceil(net * 100 / net_percent)`` to a
    whole unit, kept decimal (doubles get some cent amounts wrong)."""
    return F.ceil(net * F.lit(100) / F.lit(net_percent)).cast(MONEY)

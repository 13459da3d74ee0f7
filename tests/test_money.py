"""Hand-set prices and the log of amounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crewbooks.operators import hand_prices, money_log
from crewbooks.plans.books import Books
from crewbooks.sources.tables import load_tables
from tests.oracle import rows_of_spark


def test_filling_touches_only_gaps(spark, sf0001):
    b, now, old = Books.read(spark, sf0001), dt.datetime(2025, 1, 1), dt.datetime(2020, 1, 1)
    stamp = F.lit(old).cast("timestamp_ntz")
    costs, wages = b.costs.withColumn("updated_at", stamp), b.wages.withColumn("updated_at", stamp)
    by_hand = load_tables(spark, sf0001, ["hand_prices"])["hand_prices"]
    filled = hand_prices.fill(costs, wages, hand_prices.missing_prices(costs, by_hand, b.pairs), now)
    for before, after in zip((costs, wages), filled, strict=True):
        changed = rows_of_spark(after) - rows_of_spark(before)
        assert changed and after.where(F.col("updated_at") == F.lit(now)).count() == changed.total()
        assert before.where(F.col(before.columns[-2]).isNotNull()).exceptAll(after).isEmpty()
    again = hand_prices.fill(*filled, hand_prices.missing_prices(filled[0], by_hand, b.pairs), dt.datetime(2026, 1, 1))
    assert [rows_of_spark(x) for x in again] == [rows_of_spark(x) for x in filled]

"""Steps that several results need are done once, not once for each."""

from __future__ import annotations

from crewbooks.operators import money_log, next_batch
from crewbooks.plans.books import Books
from crewbooks.sources.tables import LOADED_TABLES, load_tables


def test_a_batch_is_read_once(spark, sf0001, counted):
    tables = load_tables(spark, sf0001, LOADED_TABLES)
    jobs, read = counted(tables["jobs"])
    _, refused = next_batch.judge_tables({n: t.where("id % 3 <> 0") for n, t in tables.items()}, {**tables, "jobs": jobs})
    assert refused.count() and read.value == tables["jobs"].count()


def test_price_changes_are_matched_once_for_the_log(spark, sf0001, counted):
    b = Books.read(spark, sf0001)
    changes, read = counted(b["price_changes"])
    money_log.money_log(b.costs, b.wages, changes, b["wage_changes"], b["jobs"], b["workers"]).collect()
    # Once for the addresses they name, once for what they set.
    assert 0 < read.value <= 2 * b["price_changes"].count()

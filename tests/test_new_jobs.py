"""Loading jobs without ids, with their materials and crew."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crewbooks.operators import new_jobs
from crewbooks.sources.tables import load_tables
from tests.seed import seed_rows, write_books

NOW = dt.datetime(2025, 1, 1)
DAY = dt.date(2021, 1, 3)
LINES = [  # made up for the test: line, date, address, comment, types, expected reason
    (-5, DAY, "New site", None, 1, None), (7, DAY, "NEW site", None, 1, "duplicate"), (9, DAY, "new site", "x" * 256, 1, "domain"),
    (10, DAY, "site 1", None, 3, "duplicate"), (11, DAY, "site 1", None, 2, None), (12, None, "site 1", None, 3, None),
    (13, DAY, None, None, 3, None), (14, DAY, None, None, 3, None), (15, DAY, "Far", None, 77, "unknown_parent"),
    (16, DAY, "é" * 101, None, 77, "domain"), (10**12, DAY, "Last", "", 5, None),
]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = write_books(spark, str(tmp_path_factory.mktemp("books")), seed_rows())
    return load_tables(spark, folder)


def load(spark, stored):
    lines = spark.createDataFrame([r[:-1] for r in LINES], "line long, date date, address string, comment string, types long")
    materials = spark.createDataFrame([(-5, 3, 9), (-5, 3, 9), (7, 1, 1), (11, None, 2), (99, 1, 1)], "line long, utp int, camera int")
    crew = spark.createDataFrame([(-5, 1), (-5, 2), (-5, 2), (-5, 3), (7, 1), (12, 2), (99, 1)], "line long, worker long")
    return new_jobs.load_new_jobs(stored, lines, materials, crew, NOW)


def test_ids_follow_the_order_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(new_jobs, "RANGE_ROWS", 7)
    rows = spark.range(-50, 50).select((F.col("id") * F.col("id") * F.signum("id")).cast("long").alias("k")).where("k <> 0")
    got = [(r.k, r.id) for r in new_jobs.assign_ids(rows, "k", 100).collect()]
    assert [i for _, i in sorted(got)] == list(range(101, 101 + len(got)))


def test_stored_rows_are_cut_down_before_they_are_shuffled(spark, stored):
    keys = ["date", "address", "types"]
    plan = new_jobs.with_keys(stored["jobs"], stored["jobs"].limit(3), keys)._jdf.queryExecution().executedPlan().toString()
    before, _, after = plan.partition("BroadcastHashJoin")
    assert "hashpartitioning" in before and "LeftSemi" in after.split("\n")[0]
    assert "hashpartitioning" not in after.split("BroadcastExchange")[0]

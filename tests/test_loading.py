"""Loading partial rows, conversions and month filters."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from crewbooks.functions.calendar import in_month
from crewbooks.plans import reports
from crewbooks.plans.books import Books
from crewbooks.sources.loading import apply_defaults, load_rows
from tests.seed import seed_rows, write_books

NOW = dt.datetime(2021, 3, 1, 12, 0, 0)


def test_omitted_columns_get_defaults_and_nulls_stay(spark):
    rows = spark.createDataFrame([(1, 7, None, 5)], "id long, job_id long, utp int, camera int")
    r = apply_defaults(rows, "expendables", NOW).first()
    assert (r.utp, r.av, r.camera) == (None, 0, 5)
    jobs = spark.createDataFrame([(1, "2021-03-01", "Made-up site")], "id long, date string, address string")
    j = apply_defaults(jobs, "jobs", NOW).first()
    assert j.is_paid is False and j.created_at == NOW and j.date == dt.date(2021, 3, 1) and j.types is None


def test_failed_conversions_are_set_aside(spark):
    rows = spark.createDataFrame([("1", "12", "3"), ("2", "lots", "1"), ("3", "5", "99999")],
                                 "id string, job_id string, utp string")
    ok, fails = load_rows(rows, "expendables", NOW)
    assert sorted(r.id for r in ok.collect()) == [1]
    assert sorted((r.row_id, r.column_name) for r in fails.collect()) == [("2", "job_id"), ("3", "utp")]


def test_month_filter_and_total(spark, tmp_path):
    b = Books.read(spark, write_books(spark, str(tmp_path), seed_rows()))
    jan = b["jobs"].where(in_month("date", 2021, "JANUARY")).count()
    assert jan == 8
    r = reports.worker_month_total(b, 1, 2021, "january").first()
    assert (r.total_wage, r.worker_id) == (Decimal("6500.00"), 1)
    with pytest.raises(ValueError):
        in_month("date", 2021, "Januar")


def test_a_bad_row_removes_only_itself_and_rows_get_ids(spark):
    rows = spark.createDataFrame([("2021-01-03", "1"), ("2021-01-03", "2"), ("2021-01-03", "many"), (None, "1")], "date string, types string")
    ok, fails = load_rows(rows, "jobs", NOW, first_id=50)
    loaded = ok.collect()
    assert sorted(r.types for r in loaded) == [1, 1, 2]
    assert len({r.id for r in loaded}) == 3 and min(r.id for r in loaded) >= 50
    assert [r.column_name for r in fails.collect()] == ["types"]

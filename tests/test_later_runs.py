"""Runs that follow changes to the books."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from crewbooks.plans import jobs
from crewbooks.sources.schemas import SCHEMAS
from crewbooks.streaming.corrections import PriceChangeStream
from tests.seed import seed_rows, write_books

NOW = dt.datetime(2021, 6, 1)


def month_request(spark, number: int, month: str):
    return spark.createDataFrame([(number, NOW, 2021, month, json.dumps(["Ben South"]))], SCHEMAS["month_requests"])


def with_may_job(rows: dict) -> dict:
    """The books after one more demount, done by worker 2 in May."""
    stamp = rows["jobs"][0][-1]
    rows["jobs"].append((16, dt.date(2021, 5, 4), "Site 16", None, 2, False, stamp, stamp))
    rows["expendables"].append((16, 16, 0, 0, 0, 0, 0, 0))
    rows["executants"].append((900, 2, 16))
    return rows


def test_months_close_on_the_books_of_the_day(spark, tmp_path):
    before = write_books(spark, str(tmp_path / "before"), seed_rows())
    after = write_books(spark, str(tmp_path / "after"), with_may_job(seed_rows()))
    out = str(tmp_path / "out")
    jobs.run_close_month(spark, before, out, month_request(spark, 1, "January"), NOW, 0)
    h = jobs.run_close_month(spark, after, out, month_request(spark, 2, "May"), NOW, 1)
    stored = {r.month.lower(): r.wage_month for r in h.monthly_t.read().collect()}
    assert stored["may"] == Decimal("2000.00") and set(stored) == {"january", "may"}


def test_jobs_entered_later_can_be_corrected(spark, tmp_path):
    out = str(tmp_path / "out")
    PriceChangeStream(spark, write_books(spark, str(tmp_path / "before"), seed_rows()), out).init()
    h = PriceChangeStream(spark, write_books(spark, str(tmp_path / "after"), with_may_job(seed_rows())), out)
    h(spark.createDataFrame([(1, NOW, "site 16", Decimal(2500))], SCHEMAS["price_changes"]), 0)
    assert {r.job_id: r.cost for r in h.current().collect()}[16] == Decimal("2500.00")


def test_monthly_pay_reads_back_with_its_schema(spark, tmp_path):
    books = write_books(spark, str(tmp_path / "in"), seed_rows())
    jobs.run_costing(spark, books, str(tmp_path / "out"))
    rows = spark.read.schema(SCHEMAS["monthly_wage"]).parquet(str(tmp_path / "out" / "monthly_wage.parquet")).collect()
    assert {r.month for r in rows} == {"January", "February", "April", "September"}

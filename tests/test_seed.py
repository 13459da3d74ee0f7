"""The seed books against their hand-derived results."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from crewbooks.operators.payroll import close_months
from crewbooks.plans import catalog, reports
from crewbooks.plans.books import Books
from crewbooks.sources.schemas import SCHEMAS
from tests.seed import PRICES, seed_rows, write_books


@pytest.fixture(scope="module")
def seed_dir(spark, tmp_path_factory):
    return write_books(spark, str(tmp_path_factory.mktemp("seed")), seed_rows())


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_prices(spark, seed_dir):
    got = as_dict(catalog.price_jobs(spark, seed_dir), "job_id", "cost")
    assert got == {k: (Decimal(v) if v is not None else None) for k, v in PRICES.items()}


def test_wages(spark, seed_dir):
    rows = catalog.split_wages(spark, seed_dir).collect()
    assert len(rows) == 25
    assert sum(r.wage for r in rows if r.wage is not None) == Decimal(69000 - 0)
    w15 = [r.wage for r in rows if r.job_id == 15]
    assert w15 == [None, None]
    assert {r.wage for r in rows if r.job_id == 14} == {Decimal("6000.00")}


def test_monthly_totals(spark, seed_dir):
    t = {(r.worker_id, r.year, r.month): (r.wage_month, r.wage_for_bill, r.job_count)
         for r in catalog.close_all_months(spark, seed_dir).collect()}
    assert t[(1, 2021, 1)] == (Decimal(6500), Decimal(6915), 3)
    assert t[(2, 2021, 1)] == (Decimal(12500), Decimal(13298), 8)
    assert t[(1, 2021, 2)] == (Decimal(19000), Decimal(20213), 5)
    assert t[(2, 2021, 2)] == (Decimal(19000), Decimal(20213), 5)
    assert t[(1, 2021, 9)] == (None, None, 1)


def test_overview_and_reports(spark, seed_dir):
    assert catalog.job_overview(spark, seed_dir).count() == 15
    assert spark.table("general_view").count() == 15
    per_month = {(r.month_name, r.name): r.job_count
                 for r in catalog.jobs_per_worker_month(spark, seed_dir).collect()}
    assert per_month == {("January", "Ada"): 3, ("January", "Ben"): 8, ("February", "Ada"): 5,
                         ("February", "Ben"): 5, ("April", "Ada"): 1, ("April", "Ben"): 1,
                         ("September", "Ada"): 1, ("September", "Ben"): 1}
    assert catalog.missing_wages(spark, seed_dir).count() == 2
    assert [r.job_id for r in catalog.missing_costs(spark, seed_dir).collect()] == [15]
    b = Books.read(spark, seed_dir)
    r = reports.worker_period_total(b, 1, dt.date(2021, 1, 1), dt.date(2021, 1, 31)).collect()
    assert [tuple(x) for x in r] == [(Decimal("6500.00"), 1)]
    empty = reports.worker_period_total(b, 1, dt.date(2021, 3, 1), dt.date(2021, 3, 31)).collect()
    assert [tuple(x) for x in empty] == [(None, None)]


def test_close_january(spark, seed_dir):
    b = Books.read(spark, seed_dir)
    req = spark.createDataFrame(
        [(1, dt.datetime(2021, 2, 1), 2021, "january", json.dumps(["Ada North", "Ben South"])),
         (2, dt.datetime(2021, 2, 2), 2021, "JANUARY", json.dumps(["Ada North"]))],
        SCHEMAS["month_requests"])
    rows = {(r.request_id, r.position): (r.worker_id, r.month, r.wage_month, r.wage_for_bill, r.status)
            for r in close_months(req, b["workers"], b.totals).collect()}
    assert rows[(1, 0)] == (1, "january", Decimal(6500), Decimal(6915), "ok")
    assert rows[(1, 1)] == (2, "january", Decimal(12500), Decimal(13298), "ok")
    assert rows[(2, 0)] == (1, "JANUARY", None, None, "already_closed")
    closed = close_months(req, b["workers"], b.totals).where("status = 'ok'")
    pay = {r.worker: (r.month_year, r.net_wage, r.gross_wage, r.job_count)
           for r in reports.monthly_payroll(closed, b).collect()}
    assert pay == {"Ada North": ("january 2021", Decimal(6500), Decimal(6915), 3),
                   "Ben South": ("january 2021", Decimal(12500), Decimal(13298), 8)}


def test_corrections_fill_job_15(spark, tmp_path):
    rows = seed_rows()
    rows["price_changes"] = [(1, dt.datetime(2021, 10, 1), "Site 15", Decimal(53500))]
    rows["wage_changes"] = [(1, dt.datetime(2021, 10, 1), "Ben South", "Site 15", Decimal(31000)),
                            (2, dt.datetime(2021, 10, 1), "ada north", "site 15", Decimal(22500))]
    folder = write_books(spark, str(tmp_path), rows)
    prices = as_dict(catalog.apply_price_changes(spark, folder), "job_id", "cost")
    assert prices[15] == Decimal(53500)
    wages = {(r.worker_id, r.job_id): r.wage for r in catalog.apply_wage_changes(spark, folder).collect()}
    assert wages[(2, 15)] == Decimal(31000) and wages[(1, 15)] == Decimal(22500)
    assert wages[(2, 15)] + wages[(1, 15)] == Decimal(53500)


def test_month_log_one_row_per_request(spark, seed_dir):
    b = Books.read(spark, seed_dir)
    req = spark.createDataFrame(
        [(1, dt.datetime(2021, 2, 1), 2021, "january", json.dumps(["Ada North", "Ben South"])),
         (2, dt.datetime(2021, 2, 2), 2021, "january", json.dumps(["Nobody Known"])),
         (3, dt.datetime(2021, 2, 2), 2021, "january", "[]"),
         (4, dt.datetime(2021, 2, 2), 2021, "january", '["Ada North"] x')],
        SCHEMAS["month_requests"])
    from crewbooks.streaming.requests import month_log
    rows = close_months(req, b["workers"], b.totals)
    log = sorted((r.error_code, r.error_text, r.table_id) for r in month_log(req, rows, dt.datetime(2021, 2, 3)).collect())
    assert log == [("22000", "month not closed: bad_list", None), ("23000", "month not closed: unknown_worker", None),
                   ("NO ERROR", "insert OK", 2), ("NO ERROR", "no workers listed", None)]

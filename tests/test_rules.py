"""Edge cases the seed books do not reach: pricing branches, rounding,
request validation, month closing and corrections."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from crewbooks.functions.money import gross_up, share
from crewbooks.operators.payroll import close_months
from crewbooks.plans import catalog
from crewbooks.plans.books import Books
from crewbooks.sources.schemas import SCHEMAS
from tests.seed import seed_rows, write_books

TS = dt.datetime(2021, 3, 1)
# Worker names, addresses and crew lists in these tests are made up for the tests.


def _books(spark, tmp_path, **kw):
    return Books.read(spark, write_books(spark, str(tmp_path), seed_rows(**kw)))


def test_pricing_branches(spark, tmp_path):
    extra = {
        20: ("2021-05-01", 1, [1], 8, (0, 0, 0, 0, 0)),
        21: ("2021-05-02", 1, [1], 9, (0, 0, 0, 0, 0)),
        22: ("2021-05-03", 3, [1], 0, (0, 0, 0, 0, 0)),
        23: ("2021-05-04", 4, [1], 3, (0, 0, 0, 0, 0)),
        24: ("2021-05-05", 6, [1], 2, (0, 0, 0, 0, 0)),
        25: ("2021-05-06", 1, [1], None, (0, 0, 0, 0, 0)),
        26: ("2021-05-07", 2, [1], None, (0, 0, 0, 0, 0)),
        27: ("2021-05-08", 3, [1], None, (0, 0, 0, 0, 0)),
        28: ("2021-05-09", 4, [1], None, (0, 0, 0, 0, 0)),
        29: ("2021-05-10", 2, [1], 0, None),
        30: ("2021-05-11", 2, [], 0, (0, 0, 0, 0, 0)),
    }
    b = _books(spark, tmp_path, extra_jobs=extra)
    p = {r.job_id: r.cost for r in b.costs.collect()}
    assert p[20] == 9000 and p[21] == 10000 and p[22] == 0 and p[23] == 500
    assert p[24] is None and p[25] is None and p[26] == 2000 and p[27] is None and p[28] == 500
    assert 29 not in p                      # no materials row, no price
    wages = {r.job_id for r in b.wages.collect()}
    assert 30 not in wages                  # no crew, no wages
    overview = {r.job_id for r in catalog.reports.job_overview(b).collect()}
    assert 29 not in overview and 30 not in overview
    inc = {r.job_id: (r.has_type, r.has_materials, r.has_crew) for r in catalog.reports.incomplete_jobs(b).collect()}
    assert inc == {29: (True, False, True), 30: (True, True, False)}


def test_share_and_gross_up(spark):
    df = spark.createDataFrame(
        [(Decimal("500.00"), 3), (Decimal("0.05"), 2), (None, 2), (Decimal("-0.05"), 2)],
        "cost decimal(11,2), n bigint")
    got = [r[0] for r in df.select(share(F.col("cost"), F.col("n"))).collect()]
    assert got == [Decimal("166.67"), Decimal("0.03"), None, Decimal("-0.03")]
    g = spark.createDataFrame([(Decimal("94"),), (Decimal("8.46"),), (Decimal("0.01"),), (None,)],
                              "w decimal(11,2)")
    assert [r[0] for r in g.select(gross_up(F.col("w"))).collect()] == [Decimal(100), Decimal(9), Decimal(1), None]


def _requests(spark, rows, crew=("Ben South", "Cy West")):
    out = []
    for i, r in enumerate(rows, start=1):
        base = dict(date=dt.date(2021, 3, 10), address=f"New site {i}", comment=None, type_name="demount",
                    utp=0, av=0, power_cable=0, corrugated=0, cable_channel=0, camera=0,
                    crew=json.dumps(list(crew)))
        base.update(r)
        out.append((base.pop("request_id", i), TS, base["date"], base["address"], base["comment"],
                    base["type_name"], base["utp"], base["av"], base["power_cable"], base["corrugated"],
                    base["cable_channel"], base["camera"], base["crew"]))
    return spark.createDataFrame(out, SCHEMAS["job_requests"])


def test_close_month_statuses(spark, tmp_path):
    b = _books(spark, tmp_path, extra_workers=[(3, "Ada", "North", None)])
    req = spark.createDataFrame([
        (1, TS, 2021, "February", json.dumps(["Ben South", "Nobody", "Ada North"])),
        (2, TS, 2021, "Febuary", json.dumps(["Ben South"])),
        (3, TS, None, "february", json.dumps(["Ben South"])),
        (4, TS, 2021, "FEBRUARY", json.dumps(["Ben South"])),
        (5, TS, 2021, "september", json.dumps(["Ben South"])),
        (6, TS, 2021, "march", "not json"),
        (7, TS, 2021, "march", None),
        (7, TS, 2021, "march", None),
    ], SCHEMAS["month_requests"])
    rows = {(r.request_id, r.position): (r.status, r.wage_month, r.wage_for_bill)
            for r in close_months(req, b["workers"], b.totals).collect()}
    assert rows == {
        (1, 0): ("ok", Decimal(19000), Decimal(20213)), (1, 1): ("unknown_worker", None, None),
        (1, 2): ("ambiguous_worker", None, None), (2, 0): ("bad_month", None, None),
        (3, 0): ("bad_month", None, None), (4, 0): ("already_closed", None, None),
        (5, 0): ("ok", None, None), (6, None): ("bad_list", None, None), (7, None): ("bad_list", None, None),
    }

"""Streams fed in several files, stopped and restarted, must end equal to
the batch jobs over the whole table; a file delivered twice adds nothing."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from crewbooks.operators.payroll import close_months
from crewbooks.plans.books import Books
from crewbooks.sources.tables import read_table
from crewbooks.streaming.costing import run_costing_stream, run_wage_stream
from crewbooks.streaming.requests import run_close_month_stream
from tests.oracle import rows_of_spark

NOW = "2025-01-01 00:00:00"


def land_chunks(spark, df, order_col, n):
    """Write ``df`` as ``n`` files ordered by ``order_col`` in a scratch
    folder (one write per chunk, so file times follow the order)."""
    staging = tempfile.mkdtemp(prefix="crewbooks-chunks-")
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    step = (hi - lo) // n + 1
    files = []
    for k in range(n):
        part = df.where((F.col(order_col) >= lo + k * step) & (F.col(order_col) < lo + (k + 1) * step))
        out = os.path.join(staging, f"w{k}")
        part.coalesce(1).write.parquet(out)
        files.append(glob.glob(os.path.join(out, "part-*.parquet"))[0])
    return files


_clock = [time.time() - 3600]


def deliver(files, landing, names=None):
    """Copy files into the landing folder with strictly increasing file
    times, which is the order a file stream reads them in."""
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(files):
        dest = os.path.join(landing, (names or {}).get(i, os.path.basename(os.path.dirname(f))) + ".parquet")
        shutil.copy(f, dest)
        _clock[0] += 10
        os.utime(dest, (_clock[0], _clock[0]))


@pytest.fixture(scope="module")
def books(spark, sf0001):
    return Books.read(spark, sf0001)


def test_costing_stream_matches_batch(spark, sf0001, books, scratch):
    files = land_chunks(spark, read_table(spark, sf0001, "expendables"), "id", 4)
    landing, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    opts = dict(alerts=True, totals=True, max_files_per_trigger=1)
    deliver(files[:2], landing)
    run_costing_stream(spark, landing, sf0001, out, **opts)
    deliver(files[2:], landing)
    deliver(files[:1], landing, {0: "again"})          # the first file delivered twice
    h = run_costing_stream(spark, landing, sf0001, out, **opts)
    assert rows_of_spark(h.prices_t.read()) == rows_of_spark(books.costs)
    assert rows_of_spark(h.wages_t.read().select("worker_id", "job_id", "wage")) == rows_of_spark(books.wages)
    assert rows_of_spark(h.read_totals()) == rows_of_spark(books.totals)
    alerts = books.priced.where(F.col("cost").isNull()).select("job_id", "date", "address", "type_name")
    assert rows_of_spark(h.alerts_t.read()) == rows_of_spark(alerts)
    mats = read_table(spark, sf0001, "expendables")
    orphans = mats.join(books["jobs"].select(F.col("id").alias("job_id")), "job_id", "left_anti").select(*mats.columns)
    assert rows_of_spark(h.stragglers_t.read()) == rows_of_spark(orphans)
    w = run_wage_stream(spark, h.prices_t, sf0001, os.path.join(scratch, "split"))
    assert rows_of_spark(w.wages_t.read()) == rows_of_spark(books.wages)


def test_close_month_stream_matches_batch(spark, sf0001, books, scratch):
    files = land_chunks(spark, read_table(spark, sf0001, "month_requests"), "request_id", 3)
    landing, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    deliver(files[:1], landing)
    run_close_month_stream(spark, landing, sf0001, out, NOW, max_files_per_trigger=1)
    deliver(files[1:], landing)
    deliver(files[:1], landing, {0: "again"})
    h = run_close_month_stream(spark, landing, sf0001, out, NOW, max_files_per_trigger=1)
    want = close_months(books["month_requests"], books["workers"], books.totals)
    assert rows_of_spark(h.read()) == rows_of_spark(want)

"""Runs that die half way, repeated under the same or a new number, end with
the rows of a clean run."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from crewbooks.plans import jobs
from crewbooks.sources.schemas import SCHEMAS
from tests.seed import seed_rows, write_books

NOW = dt.datetime(2021, 6, 1)


def months(spark):
    # Made up for the test: one request closes a month, one lists nobody.
    return spark.createDataFrame([(1, NOW, 2021, "January", json.dumps(["Ben South"])), (2, NOW, 2021, "May", "[]")], SCHEMAS["month_requests"])


def new_job(spark):
    return spark.createDataFrame([(1, NOW, dt.date(2021, 5, 30), "Site 99", None, "mount", 1, 1, 1, 1, 1, 9, json.dumps(["Ben South"]))], SCHEMAS["job_requests"])


RUNS = {
    "months": lambda s, books, out, n: jobs.run_close_month(s, books, out, months(s), NOW, n),
    "requests": lambda s, books, out, n: jobs.run_ingest(s, books, out, new_job(s), NOW, n),
    "prices": lambda s, books, out, n: jobs.run_incremental(s, books, out, n),
}


def test_a_request_that_lists_nobody_is_logged_once(spark, tmp_path):
    books = write_books(spark, str(tmp_path / "books"), seed_rows())
    for n in range(2):
        h = jobs.run_close_month(spark, books, str(tmp_path / "out"), months(spark), NOW, n)
    assert h.logs_t.read().count() == 2

"""Quality checks and the bulk load against plain pandas versions, on the
small copy of the tables with odd rows, plus planted violations."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pandas as pd
from crewbooks.plans import catalog
from crewbooks.sources.tables import LOADED_TABLES, load_tables
from tests.seed import seed_rows, write_books


def frames(spark, folder):
    return {n: df.toPandas() for n, df in load_tables(spark, folder, LOADED_TABLES).items()}


def test_planted_violations(spark, tmp_path):
    # Rows with planted faults, made up for the test.
    rows = seed_rows()
    t0 = dt.datetime(2021, 1, 1)
    rows["workers"].append((3, "Long", "x" * 101, 9000000001, t0, t0))        # too long, shared phone
    rows["workers"].append((4, None, "Nameless", None, t0, t0))                # required
    rows["jobs"].append((50, dt.date(2021, 1, 3), "SITE 1", None, 3, True, t0, t0))  # duplicate key of job 1
    rows["jobs"].append((51, None, "Site 51", None, 9, True, t0, t0))          # unknown type
    rows["expendables"].append((52, 99, 30000, 30000, 0, 0, 0, 0))              # out of range, orphan
    rows["executants"].append((102, 2, 1))                                     # identical copy
    rows["executants"].append((7777, 2, 1))                                    # same pair, new id
    rows["job_types"].append((-7, "Mount", None, Decimal(1), t0, t0))          # negative id, not in enum
    folder = write_books(spark, str(tmp_path), rows)
    dom = {tuple(r) for r in catalog.check_domain(spark, folder).collect()}
    assert ("workers", 3, "surname", "too_long") in dom
    assert ("expendables", 52, "length_sum", "out_of_range") in dom
    assert ("job_types", -7, "id", "negative_id") in dom and ("job_types", -7, "name", "not_in_enum") in dom
    assert {tuple(r) for r in catalog.check_required(spark, folder).collect()} == {("workers", 4, "name")}
    fk = {tuple(r) for r in catalog.check_foreign_key(spark, folder).collect()}
    assert fk == {("jobs", 51, "types", 9), ("expendables", 52, "job_id", 99)}
    un = Counter(tuple(r) for r in catalog.check_unique(spark, folder).collect())
    assert un == Counter({("workers", "phone", 3, 1): 1, ("jobs", "date_address_types", 50, 1): 1,
                          ("executants", "id", 102, 102): 1, ("executants", "worker_job", 102, 102): 1,
                          ("executants", "worker_job", 7777, 102): 1})

"""The small seed books: two workers, six job types, fifteen jobs.

Names, phone numbers and addresses are made up for the tests; the
numbers (dates, types, crews, cameras, lengths, tariffs) give prices,
wages and monthly totals that were worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from crewbooks.sources.schemas import SCHEMAS

T0 = dt.datetime(2021, 1, 1, 9, 0, 0)

TYPES = [(1, "mount", 9000), (2, "demount", 2000), (3, "camera", 500),
         (4, "registrator", 500), (5, "other_mount", 0), (6, "other_demount", 0)]
WORKERS = [(1, "Ada", "North", 9000000001), (2, "Ben", "South", 9000000002)]
# job id: (date, type, crew, cameras, five lengths)
JOBS = {
    1: ("2021-01-03", 3, [2], 1, (0, 0, 0, 0, 0)),
    2: ("2021-01-04", 3, [2], 2, (0, 0, 0, 0, 0)),
    3: ("2021-01-05", 3, [2], 2, (0, 0, 0, 0, 0)),
    4: ("2021-01-06", 4, [2], 1, (0, 0, 0, 0, 0)),
    5: ("2021-01-18", 2, [1, 2], 0, (0, 0, 0, 0, 0)),
    6: ("2021-01-23", 2, [1, 2], 0, (0, 0, 0, 0, 0)),
    7: ("2021-01-26", 1, [1, 2], 0, (0, 0, 0, 0, 0)),
    8: ("2021-01-29", 3, [2], 6, (0, 0, 0, 0, 0)),
    9: ("2021-02-01", 1, [1, 2], 0, (0, 0, 0, 0, 0)),
    10: ("2021-02-10", 1, [1, 2], 0, (0, 0, 0, 0, 0)),
    11: ("2021-02-11", 2, [1, 2], 0, (0, 0, 0, 0, 0)),
    12: ("2021-02-14", 1, [1, 2], 5, (0, 0, 0, 0, 0)),
    13: ("2021-02-19", 1, [1, 2], 6, (56, 66, 2, 0, 0)),
    14: ("2021-04-21", 1, [1, 2], 11, (73, 146, 0, 0, 0)),
    15: ("2021-09-20", 5, [1, 2], 0, (1546, 0, 3, 0, 256)),
}
PRICES = {1: 500, 2: 1000, 3: 1000, 4: 500, 5: 2000, 6: 2000, 7: 9000, 8: 3000, 9: 9000,
          10: 9000, 11: 2000, 12: 9000, 13: 9000, 14: 12000, 15: None}


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def seed_rows(extra_jobs=None, extra_workers=(), extra_crew=()) -> dict[str, list[tuple]]:
    jobs = dict(JOBS)
    jobs.update(extra_jobs or {})
    rows = {
        "job_types": [(i, n, None, Decimal(c), T0, T0) for i, n, c in TYPES],
        "workers": [(i, n, s, p, T0, T0) for i, n, s, p in list(WORKERS) + list(extra_workers)],
        "jobs": [], "expendables": [], "executants": [],
        "job_requests": [], "month_requests": [], "price_changes": [], "wage_changes": [],
    }
    for jid, (date, typ, crew, cams, lengths) in sorted(jobs.items()):
        rows["jobs"].append((jid, d(date) if date else None, f"Site {jid}", None, typ, True, T0, T0))
        if lengths is not None:
            rows["expendables"].append((jid, jid, *lengths, cams))
        for w in crew:
            rows["executants"].append((jid * 100 + w, w, jid))
    for i, (w, j) in enumerate(extra_crew):
        rows["executants"].append((10_000 + i, w, j))
    return rows


def write_books(spark: SparkSession, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write each table as ``<folder>/<name>.parquet`` with its schema."""
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder

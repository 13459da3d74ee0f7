"""Wages: splitting prices over crews, monthly totals and closing months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbooks.functions.calendar import month_number
from crewbooks.functions.dims import bounded_broadcast
from crewbooks.functions.json_lists import is_bad_list, name_list
from crewbooks.functions.money import NET_PERCENT, gross_up, share
from crewbooks.operators.crew import crew_size, distinct_requests, workers_by_full_name
from crewbooks.operators.pricing import COSTS_CTE_SQL as _COSTS
from crewbooks.sources.schemas import MONEY


def split_wages(costs: DataFrame, pairs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One wage row per crew pair of a priced job: the price divided by the
    crew size, each share rounded to cents on its own (nothing
    redistributes the remainder). A NULL price gives NULL wages; a job with
    no crew gives no rows, and crew of an unpriced job gives none either.

    ``pairs`` are distinct ``(worker, job)`` pairs (see ``crew_pairs``).
    The crew size is a grouped count joined back on ``job`` rather than a
    window, so a job with a huge crew is still combined map-side. Columns
    named in ``carry`` (such as the job date) are passed through from
    ``costs``, which saves later joins back to the jobs table.
    """
    sized = pairs.join(crew_size(pairs), "job")
    return (
        costs.join(sized, costs["job_id"] == sized["job"])
        .select(
            F.col("worker").alias("worker_id"),
            F.col("job_id"),
            share(F.col("cost"), F.col("worker_count")).alias("wage"),
            *carry,
        )
    )


def with_job_month(wages: DataFrame, jobs: DataFrame | None = None) -> DataFrame:
    """Wage rows with the calendar year and month (1..12) of their job,
    from a carried ``date`` column or else by joining ``jobs``."""
    if "date" not in wages.columns:
        wages = wages.join(jobs.select(F.col("id").alias("job_id"), "date"), "job_id")
    return wages.select(
        "worker_id", "job_id", "wage",
        F.year("date").alias("year"), F.month("date").alias("month"),
    )


def monthly_totals(wages: DataFrame, jobs: DataFrame | None = None, net_percent: int = NET_PERCENT) -> DataFrame:
    """Net and gross pay per worker and calendar month of the job date.

    ``wage_month`` sums the non-NULL wages (NULL if all are NULL);
    ``wage_for_bill`` grosses it up; ``job_count`` counts jobs, of which a
    worker has one wage row each.
    Jobs with a NULL date are left out. ``wages`` may carry the job
    ``date``; otherwise it is looked up in ``jobs``.
    """
    m = with_job_month(wages, jobs).where(F.col("year").isNotNull())
    return (
        m.groupBy("worker_id", "year", "month")
        .agg(F.sum("wage").alias("net"), F.count("job_id").alias("job_count"))
        .select(
            "worker_id", "year", "month",
            F.col("net").cast(MONEY).alias("wage_month"),
            gross_up(F.col("net"), net_percent).alias("wage_for_bill"),
            "job_count",
        )
    )


def requested_months(month_requests: DataFrame) -> DataFrame:
    """Distinct ``(year, month)`` pairs (month 1..12) named by month
    requests; requests with a bad year or month name name none."""
    return (
        month_requests.select("year", month_number("month").alias("month"))
        .where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .distinct()
    )


def wages_in_months(dated_wages: DataFrame, months: DataFrame) -> DataFrame:
    """Wage rows (carrying ``date``) of jobs dated in the given months.

    A month request names a few months, so the month list is broadcast
    once its size is checked, and only those wages are totalled.
    """
    m = bounded_broadcast(months.select(F.col("year").alias("_y"), F.col("month").alias("_m")))
    return dated_wages.join(
        m, (F.year("date") == F.col("_y")) & (F.month("date") == F.col("_m")), "left_semi"
    )


def close_months(
    month_requests: DataFrame,
    workers: DataFrame,
    totals: DataFrame,
    closed: DataFrame | None = None,
    net_percent: int = NET_PERCENT,
) -> DataFrame:
    """Close requested months for the listed workers.

    One row per ``(request_id, position)`` of each request's JSON list of
    full names (requests sharing an id count once). A NULL or non-array
    list gives one 'bad_list' row. Otherwise the status is the first of
    'bad_month' (NULL year, or not an English month name in any case),
    'unknown_worker', 'ambiguous_worker', 'already_closed' (the worker and
    month were closed by an earlier row, or are in ``closed``) and 'ok'.
    ``ok`` rows carry the month's net pay (from ``totals``, the output of
    :func:`monthly_totals`) and its gross-up.

    Deciding "earlier" is a grouped minimum over ``(worker, year, month)``
    joined back, not a sort of all requests.
    """
    reqs = distinct_requests(month_requests).select(
        "request_id", "year", "month", "workers", name_list("workers").alias("names"),
    )
    bad = reqs.where(F.col("workers").isNull() | is_bad_list("workers", F.col("names"))).select(
        "request_id", F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("bigint").alias("worker_id"), "year", "month",
        F.lit("bad_list").alias("status"),
    )
    entries = reqs.select(
        "request_id", "year", "month", F.posexplode("names").alias("position", "entry")
    )
    names = workers_by_full_name(workers)
    e = entries.join(names, entries["entry"] == names["key"], "left").select(
        "request_id", F.col("position").cast("int").alias("position"), "year", "month",
        F.coalesce("matches", F.lit(0)).alias("matches"), "worker_id",
        month_number("month").alias("month_no"),
    )
    pre = (
        F.when(F.col("year").isNull() | F.col("month_no").isNull(), "bad_month")
        .when(F.col("matches") == 0, "unknown_worker")
        .when(F.col("matches") > 1, "ambiguous_worker")
    )
    e = e.withColumn("pre", pre)
    key = ["worker_id", "year", "month_no"]
    firsts = (
        e.where(F.col("pre").isNull())
        .groupBy(*key)
        .agg(F.min(F.struct("request_id", "position")).alias("first"))
    )
    e = e.join(firsts, key, "left")
    if closed is not None:
        done = closed.select(
            "worker_id", "year", month_number("month").alias("month_no"), F.lit(True).alias("done")
        ).where(F.col("month_no").isNotNull()).distinct()
        e = e.join(done, key, "left")
    else:
        e = e.withColumn("done", F.lit(None).cast("boolean"))
    is_first = (F.col("first.request_id") == F.col("request_id")) & (
        F.col("first.position") == F.col("position")
    )
    status = F.coalesce(
        F.col("pre"),
        F.when(F.col("done") | ~is_first, "already_closed").otherwise("ok"),
    )
    t = totals.select(
        "worker_id", "year", F.col("month").alias("month_no"), F.col("wage_month").alias("net")
    )
    rows = e.withColumn("status", status).join(t, key, "left")
    ok = F.col("status") == "ok"
    out = rows.select(
        "request_id", "position", "worker_id", "year", "month",
        F.when(ok, F.col("net")).cast(MONEY).alias("wage_month"),
        F.when(ok, gross_up(F.col("net"), net_percent)).alias("wage_for_bill"),
        "status",
    )
    bad = bad.select(
        "request_id", "position", "worker_id", "year", "month",
        F.lit(None).cast(MONEY).alias("wage_month"), F.lit(None).cast(MONEY).alias("wage_for_bill"),
        "status",
    )
    return out.unionByName(bad)


SPLIT_WAGES_SQL = """
WITH pairs AS (
  SELECT DISTINCT worker, job FROM executants
  WHERE worker IN (SELECT id FROM workers)
), sizes AS (SELECT job, count(*) AS n FROM pairs GROUP BY job),
m AS (SELECT job_id, arg_min_null(camera, id) AS camera FROM expendables WHERE job_id IS NOT NULL GROUP BY job_id),
costs AS (
  SELECT j.id AS job_id,
    CAST(CASE WHEN j.types = 1 THEN CASE WHEN m.camera <= 8 THEN t.cost ELSE t.cost + 1000 * (m.camera - 8) END
              WHEN j.types IN (2, 4) THEN t.cost WHEN j.types = 3 THEN t.cost * m.camera END AS DECIMAL(11,2)) AS cost
  FROM jobs j JOIN job_types t ON j.types = t.id JOIN m ON m.job_id = j.id
)
SELECT p.worker AS worker_id, c.job_id,
  CAST(CASE WHEN c.cost IS NULL THEN NULL
            ELSE CAST(sign(CAST(round(c.cost * 100) AS HUGEINT)) *
                 ((2 * abs(CAST(round(c.cost * 100) AS HUGEINT)) + s.n) // (2 * s.n)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS DECIMAL(11,2)) AS wage
FROM costs c JOIN pairs p ON p.job = c.job_id JOIN sizes s ON s.job = c.job_id
"""

# Wage rows of all priced jobs, as DuckDB common table expressions ending in
# ``wages`` (needs ``costs`` from the pricing module before it). Shares are
# integer cents rounded half away from zero.
WAGES_CTE_SQL = """
pairs AS (
  SELECT DISTINCT worker, job FROM executants WHERE worker IN (SELECT id FROM workers)
), sizes AS (SELECT job, count(*) AS n FROM pairs GROUP BY job),
wages AS (
  SELECT p.worker AS worker_id, c.job_id,
    CAST(CAST(sign(CAST(round(c.cost * 100) AS HUGEINT)) *
      ((2 * abs(CAST(round(c.cost * 100) AS HUGEINT)) + s.n) // (2 * s.n)) AS DECIMAL(18,0))
      * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(11,2)) AS wage
  FROM costs c JOIN pairs p ON p.job = c.job_id JOIN sizes s ON s.job = c.job_id
)"""

# Gross-up of a decimal amount ``x`` in DuckDB: whole-unit ceiling of x*100/94.
def gross_up_sql(x: str) -> str:
    c = f"CAST(round({x} * 100) AS HUGEINT)"
    return (f"CAST(CASE WHEN {c} >= 0 THEN ({c} + 93) // 94 ELSE -((-{c}) // 94) END "
            f"AS DECIMAL(11,2))")


# English month names, lower case, with their numbers.
_MONTHS_SQL = ", ".join(f"('{m}', {i})" for i, m in enumerate(
    ("january", "february", "march", "april", "may", "june", "july", "august",
     "september", "october", "november", "december"), start=1))

CLOSE_ALL_MONTHS_SQL = f"""
WITH {_COSTS.strip()}, {WAGES_CTE_SQL.strip()},
g AS (
  SELECT w.worker_id, CAST(year(j.date) AS INT) AS year, CAST(month(j.date) AS INT) AS month,
    sum(w.wage) AS net, count(DISTINCT w.job_id) AS job_count
  FROM wages w JOIN jobs j ON j.id = w.job_id WHERE j.date IS NOT NULL GROUP BY ALL
)
SELECT worker_id, year, month, CAST(net AS DECIMAL(11,2)) AS wage_month,
  {gross_up_sql("net")} AS wage_for_bill, job_count FROM g
"""

CLOSE_MONTH_SQL = f"""
WITH {_COSTS.strip()}, {WAGES_CTE_SQL.strip()},
tot AS (
  SELECT w.worker_id, year(j.date) AS y, month(j.date) AS mo, sum(w.wage) AS net
  FROM wages w JOIN jobs j ON j.id = w.job_id WHERE j.date IS NOT NULL GROUP BY ALL
),
r AS (SELECT DISTINCT request_id, year, month, workers FROM month_requests),
p AS (
  SELECT *, CASE WHEN json_valid(workers) THEN json_type(workers) END AS jt,
    CASE WHEN json_valid(workers) THEN json_type(workers, '$[*]') END AS et,
    CASE WHEN json_valid(workers) THEN json_extract_string(workers, '$[*]') END AS names
  FROM r
),
p2 AS (SELECT *, (jt IS NOT DISTINCT FROM 'ARRAY'
                  AND coalesce(list_bool_and(list_transform(et, lambda x: x = 'VARCHAR')), true)) AS good FROM p),
e AS (SELECT request_id, year, month, unnest(names) AS entry,
        CAST(unnest(range(len(names))) AS INT) AS position FROM p2 WHERE good),
wk AS (SELECT name || ' ' || surname AS fn, count(*) AS n, min(id) AS id FROM workers
       WHERE name IS NOT NULL AND surname IS NOT NULL GROUP BY 1),
mn AS (SELECT * FROM (VALUES {_MONTHS_SQL}) v(n, k)),
s AS (
  SELECT e.request_id, e.position, e.year, e.month, CASE WHEN w.n = 1 THEN w.id END AS worker_id,
    mn.k AS month_no,
    CASE WHEN e.year IS NULL OR mn.k IS NULL THEN 'bad_month'
         WHEN coalesce(w.n, 0) = 0 THEN 'unknown_worker'
         WHEN w.n > 1 THEN 'ambiguous_worker' END AS pre
  FROM e LEFT JOIN wk w ON w.fn = e.entry LEFT JOIN mn ON mn.n = lower(e.month)
),
f AS (
  SELECT *, CASE WHEN pre IS NOT NULL THEN pre
    WHEN row_number() OVER (PARTITION BY worker_id, year, month_no, pre ORDER BY request_id, position) > 1
      THEN 'already_closed' ELSE 'ok' END AS status
  FROM s
)
SELECT f.request_id, f.position, f.worker_id, f.year, f.month,
  CASE WHEN status = 'ok' THEN CAST(t.net AS DECIMAL(11,2)) END AS wage_month,
  CASE WHEN status = 'ok' THEN {gross_up_sql("t.net")} END AS wage_for_bill, status
FROM f LEFT JOIN tot t ON t.worker_id = f.worker_id AND t.y = f.year AND t.mo = f.month_no
UNION ALL
SELECT request_id, NULL, NULL, year, month, NULL, NULL, 'bad_list' FROM p2 WHERE NOT good
"""

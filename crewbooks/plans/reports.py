"""Reports over the books.

Each report is a function of :class:`~crewbooks.plans.books.Books` (and
parameters) returning a lazy DataFrame. Results are unordered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbooks.functions.calendar import in_month, in_range, month_name, month_number
from crewbooks.functions.dims import bounded_broadcast
from crewbooks.functions.text import fold, full_name, site_key
from crewbooks.operators.crew import crew_size
from crewbooks.operators.payroll import CLOSE_ALL_MONTHS_SQL, split_wages
from crewbooks.operators.pricing import LENGTH_COLUMNS, materials_rows
from crewbooks.operators.stats import top_k_per_group
from crewbooks.plans.books import Books
from crewbooks.sources.schemas import MONEY_SUM


def job_overview(b: Books) -> DataFrame:
    """One line per complete job: it has a price row (NULL prices stay) and
    a crew. Jobs lacking either are left out."""
    crew = crew_size(b.pairs).select(F.col("job").alias("job_id"), "worker_count")
    return b.priced.join(crew, "job_id").select(
        "job_id", "date", "address", "comment", "type_name", "length_sum",
        F.col("camera").alias("camera_count"), "cost", "worker_count", "is_paid",
    )


def incomplete_jobs(b: Books) -> DataFrame:
    """Jobs the overview hides, with which part each lacks."""
    jobs = b["jobs"].select(F.col("id").alias("job_id"), "types")
    typed = b["job_types"].select(F.col("id").alias("types"), F.lit(True).alias("has_type"))
    mats = b["expendables"].select("job_id").distinct().withColumn("has_materials", F.lit(True))
    crew = b.pairs.select(F.col("job").alias("job_id")).distinct().withColumn("has_crew", F.lit(True))
    flags = (
        jobs.join(bounded_broadcast(typed), "types", "left")
        .join(mats, "job_id", "left")
        .join(crew, "job_id", "left")
        .select(
            "job_id",
            F.coalesce("has_type", F.lit(False)).alias("has_type"),
            F.coalesce("has_materials", F.lit(False)).alias("has_materials"),
            F.coalesce("has_crew", F.lit(False)).alias("has_crew"),
        )
    )
    return flags.where(~(F.col("has_type") & F.col("has_materials") & F.col("has_crew")))


def missing_costs(b: Books) -> DataFrame:
    """Priced jobs whose price is NULL, to be priced by hand."""
    return b.priced.where(F.col("cost").isNull()).select("job_id", "date", "address", "cost")


def missing_wages(b: Books, worker_id: int | None = None) -> DataFrame:
    """Wage rows with no amount, with job date, site and worker's full name."""
    # Only a missing price gives missing wages.
    unpriced = b.priced.where(F.col("cost").isNull()).select("job_id", "cost", "date", "address")
    w = split_wages(unpriced, b.pairs, carry=("date", "address"))
    if worker_id is not None:
        w = w.where(F.col("worker_id") == F.lit(worker_id))
    workers = b["workers"].select(F.col("id").alias("worker_id"), full_name().alias("worker"))
    return w.join(workers, "worker_id").select(
        "job_id", "worker_id", "date", "address", "worker", "wage"
    )


def _crew_with_jobs(b: Books) -> DataFrame:
    """Known crew pairs with the job date and the worker's first name."""
    jobs = b["jobs"].select(F.col("id").alias("job"), "date")
    workers = b["workers"].select(F.col("id").alias("worker"), "name")
    return b.pairs.join(jobs, "job").join(workers, "worker")


def jobs_per_worker_month(b: Books, worker_id: int | None = None) -> DataFrame:
    """Crew rows per English month name and first name (ignoring case).

    As in the office's monthly count, namesakes are merged and so are the same
    month of different years; ``name`` shows the group's smallest spelling.
    """
    c = _crew_with_jobs(b)
    if worker_id is not None:
        c = c.where(F.col("worker") == F.lit(worker_id))
    return (
        c.groupBy(month_name("date").alias("month_name"), fold("name").alias("key"))
        .agg(F.count("*").alias("job_count"), F.min("name").alias("name"))
        .select("month_name", "job_count", "name")
    )


def jobs_per_worker_month_by_id(b: Books) -> DataFrame:
    """Distinct jobs per worker id and calendar month; NULL dates left out."""
    c = _crew_with_jobs(b).where(F.col("date").isNotNull())
    return c.groupBy(
        F.col("worker").alias("worker_id"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
    ).agg(F.count("*").alias("job_count"))


def _wages_in_range(b: Books, start, end) -> DataFrame:
    """Wage rows of jobs dated in the range (the filter reaches the jobs
    scan through the carried date)."""
    return b.dated_wages.where(in_range("date", start, end))


def worker_period_total(
    b: Books, worker_id: int = 1, start=dt.date(2024, 1, 1), end=dt.date(2024, 1, 31)
) -> DataFrame:
    """One worker's pay over a date range, both ends included. Always one
    row; ``(NULL, NULL)`` when nothing matches."""
    w = _wages_in_range(b, start, end).where(F.col("worker_id") == F.lit(worker_id))
    return w.agg(
        F.sum("wage").cast(MONEY_SUM).alias("total_wage"),
        F.max("worker_id").alias("worker_id"),
    )


def worker_month_total(b: Books, worker_id: int, year: int, month: str) -> DataFrame:
    """One worker's pay in a named month (any case); always one row."""
    w = b.dated_wages.where(in_month("date", year, month) & (F.col("worker_id") == F.lit(worker_id)))
    return w.agg(F.sum("wage").cast(MONEY_SUM).alias("total_wage"), F.max("worker_id").alias("worker_id"))


def worker_period_total_all(b: Books, start=dt.date(2024, 1, 1), end=dt.date(2024, 3, 31)) -> DataFrame:
    """Every worker's pay and job count over a pay period."""
    return _wages_in_range(b, start, end).groupBy("worker_id").agg(
        F.sum("wage").cast(MONEY_SUM).alias("total_wage"),
        F.count("*").alias("job_count"),
    )


def top_earners_per_month(b: Books, k: int = 10) -> DataFrame:
    """The ``k`` best-paid workers of each calendar month."""
    t = b.totals.where(F.col("wage_month").isNotNull()).select("year", "month", "worker_id", "wage_month")
    ranked = top_k_per_group(
        t, ["year", "month"], [F.col("wage_month").desc(), F.col("worker_id").asc()], k,
        salt_col="worker_id",
    )
    return ranked.select("year", "month", "rank", "worker_id", "wage_month")


def worker_pay_by_type(b: Books) -> DataFrame:
    """Pay and jobs per worker, job type and year."""
    return (
        b.dated_wages.where(F.col("date").isNotNull())
        .groupBy("worker_id", F.year("date").alias("year"), "type_name")
        .agg(
            F.sum("wage").cast(MONEY_SUM).alias("total_wage"),
            F.count("*").alias("job_count"),
            F.count_if(F.col("wage").isNull()).alias("unpriced_count"),
        )
    )


def unpaid_jobs_receivable(b: Books) -> DataFrame:
    """Per month: jobs not yet paid and the prices still owed."""
    jobs = b["jobs"].where(F.col("is_paid") == F.lit(False)).select(F.col("id").alias("job_id"), "date")
    return (
        jobs.join(b.costs, "job_id", "left")
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            F.count("*").alias("unpaid_jobs"),
            F.sum("cost").cast(MONEY_SUM).alias("unpaid_amount"),
            F.count_if(F.col("cost").isNull()).alias("unpriced_jobs"),
        )
    )


def revenue_by_month_and_type(b: Books) -> DataFrame:
    """Job prices per calendar month and job type."""
    return (
        b.priced.groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "type_name")
        .agg(
            F.sum("cost").cast(MONEY_SUM).alias("revenue"),
            F.count("cost").alias("priced_jobs"),
            F.count_if(F.col("cost").isNull()).alias("unpriced_jobs"),
        )
    )


def material_usage_by_month(b: Books) -> DataFrame:
    """Cable of each kind and cameras used per calendar month."""
    jobs = b["jobs"].select(F.col("id").alias("job_id"), "date")
    m = materials_rows(b["expendables"]).join(jobs, "job_id")
    sums = [F.sum(F.col(c).cast("bigint")).alias(c) for c in LENGTH_COLUMNS]
    return m.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        *sums, F.sum(F.col("camera").cast("bigint")).alias("cameras"), F.count("*").alias("jobs")
    )


def site_history(b: Books) -> DataFrame:
    """Per site (address variants merged): visits, first and last visit,
    distinct job types and total price."""
    jobs = b["jobs"].select(F.col("id").alias("job_id"), "date", "types", site_key("address").alias("site"))
    jobs = jobs.where(F.col("site").isNotNull())
    return (
        jobs.join(b.costs, "job_id", "left")
        .groupBy("site")
        .agg(
            F.count("*").alias("visits"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("types").alias("type_count"),
            F.sum("cost").cast(MONEY_SUM).alias("total_cost"),
        )
    )


def late_job_entries(b: Books, days: int = 30) -> DataFrame:
    """Jobs entered more than ``days`` after the visit."""
    late = F.datediff(F.to_date("created_at"), F.col("date"))
    return (
        b["jobs"].where(F.col("date").isNotNull())
        .select(F.col("id").alias("job_id"), "date", "created_at", late.cast("int").alias("days_late"))
        .where(F.col("days_late") > days)
    )


def ambiguous_worker_names(b: Books) -> DataFrame:
    """Full names (exact, case and spaces count) held by several workers."""
    w = b["workers"].select("id", full_name().alias("full_name")).where(F.col("full_name").isNotNull())
    return (
        w.groupBy("full_name")
        .agg(F.count("*").alias("worker_count"), F.array_sort(F.collect_list("id")).alias("worker_ids"))
        .where(F.col("worker_count") >= 2)
    )


def wage_split_remainders(b: Books) -> DataFrame:
    """Per priced job with crew: the price, the sum of its separately
    rounded shares and the difference left by rounding, which nothing
    redistributes (500.00 over three is 166.67 each, 0.01 over the price)."""
    w = b.wages.groupBy("job_id").agg(F.sum("wage").alias("wage_total"), F.count("*").alias("worker_count"))
    return b.costs.where(F.col("cost").isNotNull()).join(w, "job_id").select(
        "job_id", "cost", F.col("wage_total").cast(MONEY_SUM).alias("wage_total"), "worker_count",
        (F.col("wage_total") - F.col("cost")).cast(MONEY_SUM).alias("remainder"),
    ).where(F.col("remainder") != 0)


def payroll_by_month(b: Books) -> DataFrame:
    """Per calendar month: workers paid, total net pay and total to bill."""
    return b.totals.groupBy("year", "month").agg(
        F.count("*").alias("workers"),
        F.sum("wage_month").cast(MONEY_SUM).alias("net_total"),
        F.sum("wage_for_bill").cast(MONEY_SUM).alias("gross_total"),
    )


def monthly_payroll(closed: DataFrame, b: Books) -> DataFrame:
    """Closed months with name, net and gross pay and a job count merged
    over namesakes (month and first name matched ignoring case).

    ``closed`` holds stored monthly rows: ``worker_id, year, month`` (name
    as passed), ``wage_month, wage_for_bill``.
    """
    c = _crew_with_jobs(b)
    counts = c.groupBy(
        F.lower(month_name("date")).alias("m"), F.year("date").alias("year"), fold("name").alias("n")
    ).agg(F.count("*").alias("job_count"))
    workers = b["workers"].select(F.col("id").alias("worker_id"), "name", "surname")
    rows = closed.join(workers, "worker_id").select(
        F.concat(F.col("month"), F.lit(" "), F.col("year").cast("string")).alias("month_year"),
        full_name().alias("worker"),
        F.col("wage_month").alias("net_wage"),
        F.col("wage_for_bill").alias("gross_wage"),
        F.lower("month").alias("m"), "year", fold("name").alias("n"),
    )
    return rows.join(counts, ["m", "year", "n"]).select(
        "month_year", "worker", "net_wage", "gross_wage", "job_count"
    )


def monthly_payroll_by_worker_id(closed: DataFrame, b: Books) -> DataFrame:
    """Closed months with the worker's own distinct job count (0 if none)."""
    c = _crew_with_jobs(b).where(F.col("date").isNotNull())
    counts = c.groupBy(
        F.col("worker").alias("worker_id"), F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.count("*").alias("job_count"))
    rows = closed.select(
        "worker_id", "year", month_number("month").alias("month"),
        F.col("wage_month").alias("net_wage"), F.col("wage_for_bill").alias("gross_wage"),
    )
    return rows.join(counts, ["worker_id", "year", "month"], "left").select(
        "worker_id", "year", "month", "net_wage", "gross_wage",
        F.coalesce("job_count", F.lit(0).cast("bigint")).alias("job_count"),
    )


JOB_OVERVIEW_SQL = """
WITH m AS (
  SELECT job_id, arg_min_null(camera, id) AS camera,
    arg_min_null(CAST(utp AS INT) + av + power_cable + corrugated + cable_channel, id) AS length_sum
  FROM expendables WHERE job_id IS NOT NULL GROUP BY job_id
), crew AS (
  SELECT e.job, count(DISTINCT e.worker) AS worker_count FROM executants e
  WHERE e.worker IN (SELECT id FROM workers) AND e.job IN (SELECT id FROM jobs) GROUP BY e.job
)
SELECT j.id AS job_id, j.date, j.address, j.comment, t.name AS type_name, m.length_sum,
  m.camera AS camera_count,
  CAST(CASE WHEN j.types = 1 THEN CASE WHEN m.camera <= 8 THEN t.cost ELSE t.cost + 1000 * (m.camera - 8) END
            WHEN j.types IN (2, 4) THEN t.cost WHEN j.types = 3 THEN t.cost * m.camera END AS DECIMAL(11,2)) AS cost,
  c.worker_count, j.is_paid
FROM jobs j JOIN job_types t ON j.types = t.id JOIN m ON m.job_id = j.id JOIN crew c ON c.job = j.id
"""

JOBS_PER_WORKER_MONTH_SQL = """
WITH pairs AS (
  SELECT DISTINCT worker, job FROM executants
  WHERE worker IN (SELECT id FROM workers) AND job IN (SELECT id FROM jobs)
)
SELECT strftime(j.date, '%B') AS month_name, count(*) AS job_count, min(w.name COLLATE "binary") AS name
FROM pairs p JOIN jobs j ON j.id = p.job JOIN workers w ON w.id = p.worker
GROUP BY strftime(j.date, '%B'), lower(w.name)
"""

LATE_JOB_ENTRIES_SQL = """
SELECT id AS job_id, date, created_at, CAST(date_diff('day', date, CAST(created_at AS DATE)) AS INT) AS days_late
FROM jobs WHERE date IS NOT NULL AND date_diff('day', date, CAST(created_at AS DATE)) > 30
"""

WAGE_SPLIT_REMAINDERS_SQL = """
WITH {costs}, {wages},
w AS (SELECT job_id, sum(wage) AS wage_total, count(*) AS worker_count FROM wages GROUP BY job_id)
SELECT c.job_id, c.cost, CAST(w.wage_total AS DECIMAL(21,2)) AS wage_total, w.worker_count,
  CAST(w.wage_total - c.cost AS DECIMAL(21,2)) AS remainder
FROM costs c JOIN w ON w.job_id = c.job_id WHERE c.cost IS NOT NULL AND w.wage_total <> c.cost
"""

SITE_HISTORY_SQL = """
WITH {costs},
s AS (SELECT id, date, types,
        lower(regexp_replace(regexp_replace(address, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS site
      FROM jobs WHERE address IS NOT NULL)
SELECT site, count(*) AS visits, min(date) AS first_date, max(date) AS last_date,
  count(DISTINCT types) AS type_count, CAST(sum(c.cost) AS DECIMAL(21,2)) AS total_cost
FROM s LEFT JOIN costs c ON c.job_id = s.id GROUP BY site
"""

TOP_EARNERS_PER_MONTH_SQL = """
WITH {costs}, {wages},
t AS (SELECT w.worker_id, CAST(year(j.date) AS INT) AS year, CAST(month(j.date) AS INT) AS month,
        CAST(sum(w.wage) AS DECIMAL(11,2)) AS wage_month
      FROM wages w JOIN jobs j ON j.id = w.job_id WHERE j.date IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY wage_month DESC, worker_id) AS INT) AS rank
      FROM t WHERE wage_month IS NOT NULL)
SELECT year, month, rank, worker_id, wage_month FROM r WHERE rank <= 10
"""

MONTHLY_PAYROLL_SQL = """
WITH closed AS ({close_month}),
pairs2 AS (SELECT DISTINCT worker, job FROM executants
           WHERE worker IN (SELECT id FROM workers) AND job IN (SELECT id FROM jobs)),
cnt AS (SELECT lower(strftime(j.date, '%B')) AS m, year(j.date) AS y, lower(w.name) AS n, count(*) AS job_count
        FROM pairs2 p JOIN jobs j ON j.id = p.job JOIN workers w ON w.id = p.worker GROUP BY ALL)
SELECT c.month || ' ' || CAST(c.year AS VARCHAR) AS month_year, w.name || ' ' || w.surname AS worker,
  c.wage_month AS net_wage, c.wage_for_bill AS gross_wage, cnt.job_count
FROM closed c JOIN workers w ON w.id = c.worker_id
JOIN cnt ON cnt.m = lower(c.month) AND cnt.y = c.year AND cnt.n = lower(w.name)
WHERE c.status = 'ok'
"""

_KNOWN_CREW_SQL = """kpairs AS (SELECT DISTINCT worker, job FROM executants
  WHERE worker IN (SELECT id FROM workers) AND job IN (SELECT id FROM jobs))"""

INCOMPLETE_JOBS_SQL = """
SELECT j.id AS job_id, j.types IN (SELECT id FROM job_types) AS has_type,
  j.id IN (SELECT job_id FROM expendables WHERE job_id IS NOT NULL) AS has_materials,
  j.id IN (SELECT job FROM executants WHERE worker IN (SELECT id FROM workers)) AS has_crew
FROM jobs j
WHERE NOT (j.types IN (SELECT id FROM job_types)
       AND j.id IN (SELECT job_id FROM expendables WHERE job_id IS NOT NULL)
       AND j.id IN (SELECT job FROM executants WHERE worker IN (SELECT id FROM workers)))
"""

MISSING_COSTS_SQL = """
WITH {costs}
SELECT c.job_id, j.date, j.address, c.cost FROM costs c JOIN jobs j ON j.id = c.job_id WHERE c.cost IS NULL
"""

MISSING_WAGES_SQL = """
WITH {costs}, {wages}
SELECT w.job_id, w.worker_id, j.date, j.address, wk.name || ' ' || wk.surname AS worker, w.wage
FROM wages w JOIN jobs j ON j.id = w.job_id JOIN workers wk ON wk.id = w.worker_id WHERE w.wage IS NULL
"""

JOBS_PER_WORKER_MONTH_BY_ID_SQL = """
WITH """ + _KNOWN_CREW_SQL + """
SELECT p.worker AS worker_id, CAST(year(j.date) AS INT) AS year, CAST(month(j.date) AS INT) AS month,
  count(DISTINCT p.job) AS job_count
FROM kpairs p JOIN jobs j ON j.id = p.job WHERE j.date IS NOT NULL GROUP BY ALL
"""

WORKER_PERIOD_TOTAL_SQL = """
WITH {costs}, {wages}
SELECT CAST(sum(w.wage) AS DECIMAL(21,2)) AS total_wage, max(w.worker_id) AS worker_id
FROM wages w JOIN jobs j ON j.id = w.job_id
WHERE w.worker_id = 1 AND j.date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
"""

WORKER_PERIOD_TOTAL_ALL_SQL = """
WITH {costs}, {wages}
SELECT w.worker_id, CAST(sum(w.wage) AS DECIMAL(21,2)) AS total_wage, count(*) AS job_count
FROM wages w JOIN jobs j ON j.id = w.job_id
WHERE j.date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' GROUP BY w.worker_id
"""

WORKER_PAY_BY_TYPE_SQL = """
WITH {costs}, {wages}
SELECT w.worker_id, CAST(year(j.date) AS INT) AS year, t.name AS type_name,
  CAST(sum(w.wage) AS DECIMAL(21,2)) AS total_wage, count(*) AS job_count,
  count(*) FILTER (WHERE w.wage IS NULL) AS unpriced_count
FROM wages w JOIN jobs j ON j.id = w.job_id JOIN job_types t ON t.id = j.types
WHERE j.date IS NOT NULL GROUP BY ALL
"""

UNPAID_JOBS_RECEIVABLE_SQL = """
WITH {costs}
SELECT CAST(year(j.date) AS INT) AS year, CAST(month(j.date) AS INT) AS month, count(*) AS unpaid_jobs,
  CAST(sum(c.cost) AS DECIMAL(21,2)) AS unpaid_amount, count(*) FILTER (WHERE c.cost IS NULL) AS unpriced_jobs
FROM jobs j LEFT JOIN costs c ON c.job_id = j.id WHERE j.is_paid = false GROUP BY ALL
"""

REVENUE_BY_MONTH_AND_TYPE_SQL = """
WITH {costs}
SELECT CAST(year(j.date) AS INT) AS year, CAST(month(j.date) AS INT) AS month, t.name AS type_name,
  CAST(sum(c.cost) AS DECIMAL(21,2)) AS revenue, count(c.cost) AS priced_jobs,
  count(*) FILTER (WHERE c.cost IS NULL) AS unpriced_jobs
FROM costs c JOIN jobs j ON j.id = c.job_id JOIN job_types t ON t.id = j.types GROUP BY ALL
"""

MATERIAL_USAGE_BY_MONTH_SQL = """
WITH mr AS (
  SELECT job_id, arg_min_null(utp, id) AS utp, arg_min_null(av, id) AS av,
    arg_min_null(power_cable, id) AS power_cable, arg_min_null(corrugated, id) AS corrugated,
    arg_min_null(cable_channel, id) AS cable_channel, arg_min_null(camera, id) AS camera
  FROM expendables WHERE job_id IS NOT NULL GROUP BY job_id
)
SELECT CAST(year(j.date) AS INT) AS year, CAST(month(j.date) AS INT) AS month,
  CAST(sum(utp) AS BIGINT) AS utp, CAST(sum(av) AS BIGINT) AS av, CAST(sum(power_cable) AS BIGINT) AS power_cable,
  CAST(sum(corrugated) AS BIGINT) AS corrugated, CAST(sum(cable_channel) AS BIGINT) AS cable_channel,
  CAST(sum(camera) AS BIGINT) AS cameras, count(*) AS jobs
FROM mr JOIN jobs j ON j.id = mr.job_id GROUP BY ALL
"""

AMBIGUOUS_WORKER_NAMES_SQL = """
SELECT name || ' ' || surname AS full_name, count(*) AS worker_count, list_sort(list(id)) AS worker_ids
FROM workers WHERE name IS NOT NULL AND surname IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

MONTHLY_PAYROLL_BY_WORKER_ID_SQL = """
WITH closed AS ({close_month}), """ + _KNOWN_CREW_SQL + """,
mn AS (SELECT * FROM (VALUES ('january', 1), ('february', 2), ('march', 3), ('april', 4), ('may', 5),
  ('june', 6), ('july', 7), ('august', 8), ('september', 9), ('october', 10), ('november', 11),
  ('december', 12)) v(n, k)),
cnt AS (SELECT p.worker, year(j.date) AS y, month(j.date) AS m, count(DISTINCT p.job) AS job_count
        FROM kpairs p JOIN jobs j ON j.id = p.job WHERE j.date IS NOT NULL GROUP BY ALL)
SELECT c.worker_id, c.year, CAST(mn.k AS INT) AS month, c.wage_month AS net_wage, c.wage_for_bill AS gross_wage,
  coalesce(cnt.job_count, 0) AS job_count
FROM closed c JOIN mn ON mn.n = lower(c.month)
LEFT JOIN cnt ON cnt.worker = c.worker_id AND cnt.y = c.year AND cnt.m = mn.k
WHERE c.status = 'ok'
"""


def _fill(sql: str) -> str:
    from crewbooks.operators.payroll import CLOSE_MONTH_SQL, WAGES_CTE_SQL
    from crewbooks.operators.pricing import COSTS_CTE_SQL
    return (sql.replace("{costs}", COSTS_CTE_SQL.strip()).replace("{wages}", WAGES_CTE_SQL.strip())
            .replace("{close_month}", CLOSE_MONTH_SQL))


SITE_HISTORY_SQL = _fill(SITE_HISTORY_SQL)
WAGE_SPLIT_REMAINDERS_SQL = _fill(WAGE_SPLIT_REMAINDERS_SQL)
TOP_EARNERS_PER_MONTH_SQL = _fill(TOP_EARNERS_PER_MONTH_SQL)
MONTHLY_PAYROLL_SQL = _fill(MONTHLY_PAYROLL_SQL)
MISSING_COSTS_SQL = _fill(MISSING_COSTS_SQL)
MISSING_WAGES_SQL = _fill(MISSING_WAGES_SQL)
WORKER_PERIOD_TOTAL_SQL = _fill(WORKER_PERIOD_TOTAL_SQL)
WORKER_PERIOD_TOTAL_ALL_SQL = _fill(WORKER_PERIOD_TOTAL_ALL_SQL)
WORKER_PAY_BY_TYPE_SQL = _fill(WORKER_PAY_BY_TYPE_SQL)
UNPAID_JOBS_RECEIVABLE_SQL = _fill(UNPAID_JOBS_RECEIVABLE_SQL)
REVENUE_BY_MONTH_AND_TYPE_SQL = _fill(REVENUE_BY_MONTH_AND_TYPE_SQL)
MONTHLY_PAYROLL_BY_WORKER_ID_SQL = _fill(MONTHLY_PAYROLL_BY_WORKER_ID_SQL)

PAYROLL_BY_MONTH_SQL = f"""
SELECT year, month, count(*) AS workers, sum(wage_month) AS net_total, sum(wage_for_bill) AS gross_total
FROM ({CLOSE_ALL_MONTHS_SQL}) GROUP BY year, month
"""

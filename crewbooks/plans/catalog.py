"""Named queries over a data folder.

Every function here takes ``(spark, data_dir)``, reads the stored tables
of that folder with their declared schemas, and returns a lazy DataFrame
with the query's documented columns. Parameters keep the defaults shown.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbooks.operators import cascades, corrections, ingest, payroll, quality, repricing, stats
from crewbooks.operators.crew import crew_size_per_job as _crew_size_per_job
from crewbooks.operators.crew import resolve_crew as _resolve_crew
from crewbooks.operators.payroll import close_months, monthly_totals
from crewbooks.operators.pricing import material_length as _material_length
from crewbooks.plans import reports, stages, views
from crewbooks.plans.books import Books
from crewbooks.sources.tables import LOADED_TABLES, load_tables

DEFAULT_NOW = dt.datetime(2025, 1, 1)


def _books(spark: SparkSession, data_dir: str) -> Books:
    return Books.read(spark, data_dir)


# Costing and payroll -------------------------------------------------------

def price_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price of every job with a known type and a materials row."""
    return _books(spark, data_dir).costs


def reprice_updated_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old and new price of jobs whose materials were entered again."""
    b = _books(spark, data_dir)
    return repricing.reprice_updated_jobs(b["jobs"], b["expendables"], b["job_types"], b.pairs)


def split_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each priced job's price split equally over its crew."""
    return _books(spark, data_dir).wages


def material_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cable total of each materials row and whether it fits a smallint."""
    return _material_length(load_tables(spark, data_dir, ["expendables"])["expendables"])


def crew_size_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct known workers on each known job."""
    t = load_tables(spark, data_dir, ["executants", "workers", "jobs"])
    return _crew_size_per_job(t["executants"], t["workers"], t["jobs"])


def close_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net and gross pay of every worker and calendar month with wages."""
    return _books(spark, data_dir).totals


def _requested_totals(b: Books) -> DataFrame:
    """Monthly totals of just the months that month requests name."""
    wages = payroll.wages_in_months(b.dated_wages, payroll.requested_months(b["month_requests"]))
    return monthly_totals(wages, net_percent=b.net_percent)


def close_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the requested months for the listed workers."""
    b = _books(spark, data_dir)
    return close_months(b["month_requests"], b["workers"], _requested_totals(b))


def close_month_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit log of one month-closing run: one row per month request,
    'NO ERROR' with the last worker closed, or the first failure."""
    from crewbooks.streaming.requests import month_log
    b = _books(spark, data_dir)
    rows = close_months(b["month_requests"], b["workers"], _requested_totals(b))
    return month_log(b["month_requests"], rows, DEFAULT_NOW)


def _closed_rows(b: Books) -> DataFrame:
    closed = close_months(b["month_requests"], b["workers"], _requested_totals(b))
    return closed.where(F.col("status") == "ok")


def monthly_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payroll view over the closed months (namesakes merged)."""
    b = _books(spark, data_dir)
    return views.register_view(reports.monthly_payroll(_closed_rows(b), b), views.PAYROLL_VIEW)


def monthly_payroll_by_worker_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed months with each worker's own job count."""
    b = _books(spark, data_dir)
    return reports.monthly_payroll_by_worker_id(_closed_rows(b), b)


# Reports -------------------------------------------------------------------

def job_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overview view: one line per complete job."""
    return views.register_view(reports.job_overview(_books(spark, data_dir)), views.OVERVIEW_VIEW)


def incomplete_jobs(spark, data_dir):
    """Jobs the overview hides, with the part each lacks."""
    return reports.incomplete_jobs(_books(spark, data_dir))


def missing_costs(spark, data_dir):
    """Priced jobs with a NULL price."""
    return reports.missing_costs(_books(spark, data_dir))


def missing_wages(spark, data_dir):
    """Wage rows with no amount."""
    return reports.missing_wages(_books(spark, data_dir))


def jobs_per_worker_month(spark, data_dir):
    """Crew rows per month name and first name."""
    return reports.jobs_per_worker_month(_books(spark, data_dir))


def jobs_per_worker_month_by_id(spark, data_dir):
    """Distinct jobs per worker id and calendar month."""
    return reports.jobs_per_worker_month_by_id(_books(spark, data_dir))


def worker_period_total(spark, data_dir):
    """Worker 1's pay in January 2024."""
    return reports.worker_period_total(_books(spark, data_dir))


def worker_period_total_all(spark, data_dir):
    """Every worker's pay in the first quarter of 2024."""
    return reports.worker_period_total_all(_books(spark, data_dir))


def top_earners_per_month(spark, data_dir):
    """The ten best-paid workers of each month."""
    return reports.top_earners_per_month(_books(spark, data_dir))


def worker_pay_by_type(spark, data_dir):
    """Pay and jobs per worker, job type and year."""
    return reports.worker_pay_by_type(_books(spark, data_dir))


def unpaid_jobs_receivable(spark, data_dir):
    """Unpaid jobs and amounts owed per month."""
    return reports.unpaid_jobs_receivable(_books(spark, data_dir))


def revenue_by_month_and_type(spark, data_dir):
    """Job prices per month and job type."""
    return reports.revenue_by_month_and_type(_books(spark, data_dir))


def material_usage_by_month(spark, data_dir):
    """Cable and cameras used per month."""
    return reports.material_usage_by_month(_books(spark, data_dir))


def site_history(spark, data_dir):
    """Visits, dates, job types and total price per site."""
    return reports.site_history(_books(spark, data_dir))


def late_job_entries(spark, data_dir):
    """Jobs entered more than 30 days after the visit."""
    return reports.late_job_entries(_books(spark, data_dir))


def ambiguous_worker_names(spark, data_dir):
    """Full names held by several workers."""
    return reports.ambiguous_worker_names(_books(spark, data_dir))


def wage_split_remainders(spark, data_dir):
    """Jobs whose rounded shares do not add up exactly to the price."""
    return reports.wage_split_remainders(_books(spark, data_dir))


def payroll_by_month(spark, data_dir):
    """Workers paid, net and gross totals per calendar month."""
    return reports.payroll_by_month(_books(spark, data_dir))


# Data quality --------------------------------------------------------------

def _loaded(spark, data_dir):
    return load_tables(spark, data_dir, LOADED_TABLES)


def check_required(spark, data_dir):
    """NULLs in required columns."""
    return quality.check_required(_loaded(spark, data_dir))


def check_domain(spark, data_dir):
    """Values outside their declared length, sign, enumeration or range."""
    return quality.check_domain(_loaded(spark, data_dir))


def check_unique(spark, data_dir):
    """Rows repeating a primary or unique key."""
    return quality.check_unique(_loaded(spark, data_dir))


def check_foreign_key(spark, data_dir):
    """References naming no parent row."""
    return quality.check_foreign_key(_loaded(spark, data_dir))


def data_quality_summary(spark, data_dir):
    """Failing row occurrences per table and check."""
    return quality.data_quality_summary(_loaded(spark, data_dir))


def bulk_load_tables(spark, data_dir):
    """Rejected row occurrences of a bulk load, with their reason."""
    return quality.screen_tables(spark, _loaded(spark, data_dir))[1]


# Requests ------------------------------------------------------------------

def resolve_crew(spark, data_dir):
    """Each job request's crew list resolved to worker ids."""
    t = load_tables(spark, data_dir, ["job_requests", "workers"])
    return _resolve_crew(t["job_requests"], t["workers"])


def reject_requests(spark, data_dir):
    """Job requests that fail whole, with the first failing check."""
    t = load_tables(spark, data_dir, ["job_requests", "workers", "job_types", "jobs"])
    return ingest.reject_requests(t["job_requests"], t["workers"], t["job_types"], t["jobs"])


def _ingest(spark, data_dir):
    t = load_tables(spark, data_dir, ["job_requests", "workers", "job_types", "jobs", "expendables", "executants"])
    checked, crew = ingest.validate_requests(t["job_requests"], t["workers"], t["job_types"], t["jobs"])
    checked = checked.cache()
    bases = ingest.id_bases(t, checked, crew)
    rows = ingest.ingest(checked, crew, t["job_types"], bases, DEFAULT_NOW)
    return checked, rows


def ingest_job_requests(spark, data_dir):
    """Outcome of every job request: accepted with its new job id, or
    rejected with a code and reason."""
    checked, rows = _ingest(spark, data_dir)
    return ingest.outcomes(checked, rows["job_ids"])


def audit_log_entries(spark, data_dir):
    """The audit log rows of one ingest run."""
    checked, rows = _ingest(spark, data_dir)
    out = ingest.outcomes(checked, rows["job_ids"])
    return ingest.audit_log(out, ingest.rejections(checked), DEFAULT_NOW)


# Corrections ---------------------------------------------------------------

def apply_price_changes(spark, data_dir):
    """Prices after the manual price changes."""
    b = _books(spark, data_dir)
    return corrections.apply_price_changes(b.costs, b["price_changes"], b["jobs"])


def price_change_outcomes(spark, data_dir):
    """What happened to each manual price change."""
    b = _books(spark, data_dir)
    return corrections.price_change_outcomes(b["price_changes"], b["jobs"], b.costs)


def apply_wage_changes(spark, data_dir):
    """Wages after the manual wage changes."""
    b = _books(spark, data_dir)
    return corrections.apply_wage_changes(b.wages, b["wage_changes"], b["jobs"], b["workers"])


def wage_change_outcomes(spark, data_dir):
    """What happened to each manual wage change."""
    b = _books(spark, data_dir)
    return corrections.wage_change_outcomes(b["wage_changes"], b["jobs"], b["workers"], b.wages)


def closed_month_drift(spark, data_dir):
    """Monthly totals that no longer match the corrected wages."""
    b = _books(spark, data_dir)
    fixed = corrections.apply_wage_changes(b.wages, b["wage_changes"], b["jobs"], b["workers"])
    return corrections.totals_drift(b.totals, monthly_totals(fixed, b["jobs"]))


def wage_total_vs_price(spark, data_dir):
    """Jobs whose corrected wages exceed the corrected price."""
    b = _books(spark, data_dir)
    prices = corrections.apply_price_changes(b.costs, b["price_changes"], b["jobs"])
    wages = corrections.apply_wage_changes(b.wages, b["wage_changes"], b["jobs"], b["workers"])
    return corrections.wage_excess(prices, wages)


# Deletes and key changes ---------------------------------------------------

def _derived(b: Books) -> dict[str, DataFrame]:
    t = dict(b.tables)
    t["costs"] = b.costs
    t["wages"] = b.wages
    t["monthly_wage"] = b.totals
    return t


def cascade_delete_jobs(spark, data_dir, before=dt.date(2020, 1, 1)):
    """Delete jobs dated before ``before`` with all their child rows;
    monthly totals stay. Returns rows deleted and left per table."""
    b = _books(spark, data_dir)
    ids = b["jobs"].where(F.col("date") < F.lit(before)).select("id")
    t = _derived(b)
    children = dict(cascades.JOB_CHILDREN)
    _, rep = cascades.delete_cascade(t, "jobs", children, ids)
    return rep.unionByName(cascades.untouched_report("monthly_wage", t["monthly_wage"]))


def cascade_delete_workers(spark, data_dir):
    """Delete workers with no surname, with their crew, wage and monthly
    rows. Returns rows deleted and left per table."""
    b = _books(spark, data_dir)
    ids = b["workers"].where(F.col("surname").isNull()).select("id")
    _, rep = cascades.delete_cascade(_derived(b), "workers", cascades.WORKER_CHILDREN, ids)
    return rep


def restrict_delete_types(spark, data_dir, type_ids=(5, 6, 7)):
    """Delete unused job types among ``type_ids``; refuse used ones."""
    t = load_tables(spark, data_dir, ["job_types", "jobs"])
    ids = spark.createDataFrame([(int(i),) for i in type_ids], "id bigint")
    return cascades.delete_types(t["job_types"], t["jobs"], ids)[1]


def merge_duplicate_workers(spark, data_dir):
    """The crew after merging workers that share a phone number."""
    t = load_tables(spark, data_dir, ["workers", "executants"])
    merged = cascades.merge_workers(t, cascades.phone_merge_map(t["workers"]))
    return merged["executants"].select("worker", "job")


# Approximate statistics ----------------------------------------------------

def approx_busiest_workers(spark, data_dir):
    """Workers holding at least 1% of all crew rows."""
    return stats.busiest_workers(_books(spark, data_dir).known_pairs)


def approx_distinct_sites_per_month(spark, data_dir):
    """Estimated distinct sites visited per month."""
    return stats.distinct_sites_per_month(load_tables(spark, data_dir, ["jobs"])["jobs"])


def approx_price_quantiles_by_type(spark, data_dir):
    """Median, 90th and 99th percentile price per job type."""
    b = _books(spark, data_dir)
    return stats.price_quantiles_by_type(b.priced.select("type_name", "cost"))


def suggest_prices_for_unpriced_jobs(spark, data_dir):
    """Suggested prices for jobs that neither the tariff nor the office has
    priced, learnt from those that the office has priced by hand."""
    from crewbooks.operators import suggest
    b = _books(spark, data_dir)
    by_hand = load_tables(spark, data_dir, ["hand_prices"])["hand_prices"]
    featured = suggest.with_features(b.priced, b.pairs)
    model = suggest.learn(suggest.examples(featured, by_hand))
    changed = corrections.apply_price_changes(b.costs, b["price_changes"], b["jobs"])
    missing = changed.where(F.col("cost").isNull()).join(by_hand.where("cost >= 0"), "job_id", "left_anti")
    return suggest.suggest(featured.join(missing.select("job_id"), "job_id", "left_semi"), model)


def settle_corrected_jobs(spark, data_dir):
    """Pay of every crew after price and wage corrections, with manual wages
    only where the job's price covers them."""
    return stages.settle_corrections(spark, data_dir, _stream_dir(spark, "settled"))["wages"]


def fill_missing_prices(spark, data_dir):
    """Jobs that the tariff can't price, with their last hand-set price and the
    share of each of their crew."""
    return stages.fill_missing_prices(spark, data_dir, _stream_dir(spark, "filled"), DEFAULT_NOW)["missing"]


def money_change_log(spark, data_dir):
    """Every amount that each price and wage has held, version by version."""
    return stages.log_money(spark, data_dir, _stream_dir(spark, "money"))


def rebuild_payroll(spark, data_dir):
    """Every worker's pay per month, from the raw tables to the corrections."""
    return stages.rebuild_payroll(spark, data_dir, _stream_dir(spark, "payroll"), DEFAULT_NOW)["monthly_wage"]


# Streams -------------------------------------------------------------------
# Each stream reads the table's file from the data folder as a file stream,
# runs until everything available is processed, and returns the final table
# read back from its output under the session's checkpoint folder.

def _stream_dir(spark, name):
    from crewbooks.session import work_dir
    return work_dir(spark, name)


def stream_price_jobs(spark, data_dir):
    """Prices built by the materials stream."""
    from crewbooks.streaming.costing import run_costing_stream
    h = run_costing_stream(spark, data_dir, data_dir, _stream_dir(spark, "prices"),
                           file_glob="expendables.parquet")
    return h.prices_t.read()


def stream_unpriced_job_alerts(spark, data_dir):
    """Alerts raised by the materials stream for jobs with a NULL price."""
    from crewbooks.streaming.costing import run_costing_stream
    h = run_costing_stream(spark, data_dir, data_dir, _stream_dir(spark, "alerts"),
                           file_glob="expendables.parquet", alerts=True)
    return h.alerts_t.read()


def stream_monthly_totals(spark, data_dir):
    """Monthly totals kept up to date by the materials stream."""
    from crewbooks.streaming.costing import run_costing_stream
    h = run_costing_stream(spark, data_dir, data_dir, _stream_dir(spark, "totals"),
                           file_glob="expendables.parquet", totals=True)
    return h.read_totals()


def stream_split_wages(spark, data_dir):
    """Wages split from prices arriving on a stream."""
    from crewbooks.streaming.costing import run_costing_stream, run_wage_stream
    root = _stream_dir(spark, "wages")
    h = run_costing_stream(spark, data_dir, data_dir, root + "/pricing", file_glob="expendables.parquet")
    w = run_wage_stream(spark, h.prices_t, data_dir, root + "/split")
    return w.wages_t.read()


def stream_price_changes(spark, data_dir):
    """The prices table after a stream of manual price changes."""
    from crewbooks.streaming.corrections import run_price_change_stream
    h = run_price_change_stream(spark, data_dir, data_dir, _stream_dir(spark, "price-changes"),
                                file_glob="price_changes.parquet")
    return h.current()


def stream_ingest_job_requests(spark, data_dir):
    """Outcomes of job requests ingested as a stream."""
    from crewbooks.streaming.requests import run_ingest_stream
    h = run_ingest_stream(spark, data_dir, data_dir, _stream_dir(spark, "ingest"), DEFAULT_NOW,
                          file_glob="job_requests.parquet")
    return h.read("outcomes")


def stream_close_month(spark, data_dir):
    """Month requests closed as a stream."""
    from crewbooks.streaming.requests import run_close_month_stream
    h = run_close_month_stream(spark, data_dir, data_dir, _stream_dir(spark, "close-month"), DEFAULT_NOW,
                               file_glob="month_requests.parquet")
    return h.read()

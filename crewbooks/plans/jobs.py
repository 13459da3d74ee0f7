"""Pipelines that write tables: the batch jobs a data team schedules.

Every job reads the stored tables of ``tables_dir`` and writes its results
under ``out_dir`` as Parquet (never over its own input, which Spark
refuses). What a run appends to stored tables counts all at once or not at
all, so a failed run can be repeated, under its own number or a new one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbooks.functions.calendar import MONTH_NAMES
from crewbooks.operators import cascades, corrections, quality
from crewbooks.operators.incremental import new_costs_and_wages
from crewbooks.plans import reports, views
from crewbooks.plans.books import Books
from crewbooks.sources.schemas import SCHEMAS
from crewbooks.sources.tables import LOADED_TABLES, load_tables, write_table
from crewbooks.streaming.requests import CloseMonthStream, IngestStream
from crewbooks.streaming.store import BatchTable, Runs, part


def _out(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, f"{name}.parquet")


def run_costing(spark: SparkSession, tables_dir: str, out_dir: str) -> Books:
    """Price every job, split the prices over crews and total monthly pay;
    write ``costs``, ``wages`` and ``monthly_wage`` and register the
    overview view."""
    b = Books.read(spark, tables_dir)
    write_table(b.costs, _out(out_dir, "costs"))
    write_table(b.wages, _out(out_dir, "wages"))
    month = F.element_at(F.array(*map(F.lit, MONTH_NAMES)), F.col("month"))
    totals = b.totals.withColumns({"month": month, "created_at": F.localtimestamp()})
    write_table(totals.select(*SCHEMAS["monthly_wage"].names), _out(out_dir, "monthly_wage"))
    views.register_view(reports.job_overview(b), views.OVERVIEW_VIEW)
    return b


def run_bulk_load(spark: SparkSession, raw_dir: str, out_dir: str) -> dict[str, str]:
    """Load the five raw tables with their declared schemas, write accepted
    rows as typed tables (materials with their cable total) and rejected
    occurrences to ``quarantine`` with a reason. Rerunning over the same
    input writes the same tables."""
    raw = load_tables(spark, raw_dir, LOADED_TABLES)
    accepted, rejected = quality.screen_tables(spark, raw)
    paths = {}
    for name in LOADED_TABLES:
        df = accepted[name]
        if name == "expendables":
            df = quality.with_length_sum(df)
        paths[name] = _out(out_dir, name)
        write_table(df, paths[name])
    paths["quarantine"] = _out(out_dir, "quarantine")
    write_table(rejected, paths["quarantine"])
    return paths


def run_ingest(
    spark: SparkSession, tables_dir: str, out_dir: str, requests: DataFrame, now, run_id: int
) -> IngestStream:
    """Ingest a batch of job requests as run ``run_id``: new jobs,
    materials, crew, prices and wages appended under ``out_dir``, rejected
    requests with code and message, and the audit log."""
    h = IngestStream(spark, tables_dir, out_dir, now)
    h(requests, run_id)
    return h


def run_close_month(
    spark: SparkSession, tables_dir: str, out_dir: str, requests: DataFrame, now, run_id: int
) -> CloseMonthStream:
    """Close the requested months as run ``run_id``; months closed by an
    earlier run are refused."""
    h = CloseMonthStream(spark, tables_dir, out_dir, now)
    h(requests, run_id)
    return h


def run_corrections(
    spark: SparkSession, tables_dir: str, out_dir: str, built_at, now
) -> dict[str, str]:
    """Apply the stored price and wage changes. Writes new ``costs`` and
    ``wages`` tables whose ``updated_at`` is ``now`` only where the amount
    changed (``built_at`` elsewhere), and the rejected changes. The derived
    prices and wages are read several times, so they are materialized."""
    b = Books.read(spark, tables_dir).materialize()
    prices = corrections.apply_price_changes(b.costs, b["price_changes"], b["jobs"])
    wages = corrections.apply_wage_changes(b.wages, b["wage_changes"], b["jobs"], b["workers"])
    stamp = F.lit(built_at).cast("timestamp_ntz")
    new_costs = corrections.stamp_changes(
        b.costs.withColumn("updated_at", stamp), prices, ["job_id"], "cost", now
    ).join(prices.select("job_id", "last_change_id"), "job_id")
    new_wages = corrections.stamp_changes(
        b.wages.withColumn("updated_at", stamp), wages, ["worker_id", "job_id"], "wage", now
    ).join(wages.select("worker_id", "job_id", "last_change_id"), ["worker_id", "job_id"])
    rejected = corrections.rejected_changes(
        corrections.price_change_outcomes(b["price_changes"], b["jobs"], b.costs)
    ).withColumn("kind", F.lit("price")).unionByName(
        corrections.rejected_changes(
            corrections.wage_change_outcomes(b["wage_changes"], b["jobs"], b["workers"], b.wages)
        ).withColumn("kind", F.lit("wage"))
    )
    paths = {"costs": _out(out_dir, "costs"), "wages": _out(out_dir, "wages"),
             "rejected_changes": _out(out_dir, "rejected_changes")}
    write_table(new_costs, paths["costs"])
    write_table(new_wages, paths["wages"])
    write_table(rejected, paths["rejected_changes"])
    return paths


def _derived_tables(b: Books) -> dict[str, DataFrame]:
    t = dict(b.tables)
    t["costs"], t["wages"], t["monthly_wage"] = b.costs, b.wages, b.totals
    return t


def _write_all(tables: dict[str, DataFrame], names, out_dir: str) -> dict[str, str]:
    paths = {}
    for n in names:
        paths[n] = _out(out_dir, n)
        write_table(tables[n], paths[n])
    return paths


def run_delete_jobs(spark: SparkSession, tables_dir: str, out_dir: str, job_ids: DataFrame) -> DataFrame:
    """Delete jobs with their materials, crew, prices and wages (monthly
    totals stay); write the remaining tables; return the report."""
    t = _derived_tables(Books.read(spark, tables_dir))
    kept, rep = cascades.delete_cascade(t, "jobs", cascades.JOB_CHILDREN, job_ids)
    _write_all(kept, ["jobs"] + list(cascades.JOB_CHILDREN) + ["monthly_wage"], out_dir)
    return rep


def run_delete_workers(spark: SparkSession, tables_dir: str, out_dir: str, worker_ids: DataFrame) -> DataFrame:
    """Delete workers with their crew, wage and monthly rows; write the
    remaining tables; return the report."""
    t = _derived_tables(Books.read(spark, tables_dir))
    kept, rep = cascades.delete_cascade(t, "workers", cascades.WORKER_CHILDREN, worker_ids)
    _write_all(kept, ["workers"] + list(cascades.WORKER_CHILDREN), out_dir)
    return rep


def run_delete_types(spark: SparkSession, tables_dir: str, out_dir: str, type_ids: DataFrame) -> DataFrame:
    """Delete unused job types, refuse used ones; write ``job_types``."""
    t = load_tables(spark, tables_dir, ["job_types", "jobs"])
    left, rep = cascades.delete_types(t["job_types"], t["jobs"], type_ids)
    write_table(left, _out(out_dir, "job_types"))
    return rep


def run_rekey_jobs(spark: SparkSession, tables_dir: str, out_dir: str, mapping: DataFrame) -> bool:
    """Change job ids by ``mapping`` in jobs, materials, crew, prices and
    wages; write them. Returns False (and writes nothing) if refused."""
    t = _derived_tables(Books.read(spark, tables_dir))
    out, ok = cascades.rekey_jobs(t, mapping)
    if ok:
        _write_all(out, ["jobs"] + list(cascades.JOB_CHILDREN), out_dir)
    return ok


def run_rekey_workers_and_types(
    spark: SparkSession, tables_dir: str, out_dir: str, workers: DataFrame, types: DataFrame
) -> dict[str, bool]:
    """Change worker and job type ids, each by its own mapping, in every
    table that names them, and write those tables. A refused mapping changes
    nothing; the result tells for each whether it was applied."""
    t = _derived_tables(Books.read(spark, tables_dir))
    t, workers_ok = cascades.rekey(t, "workers", cascades.WORKER_CHILDREN, workers)
    t, types_ok = cascades.rekey(t, "job_types", cascades.TYPE_CHILDREN, types)
    _write_all(t, ["workers", "job_types", *cascades.TYPE_CHILDREN, *cascades.WORKER_CHILDREN], out_dir)
    return {"workers": workers_ok, "job_types": types_ok}


def run_merge_workers(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Merge workers sharing a phone into the lowest id: write workers,
    crew, wages and monthly rows under the kept ids."""
    b = Books.read(spark, tables_dir)
    t = _derived_tables(b)
    merged = cascades.merge_workers(t, cascades.phone_merge_map(b["workers"]))
    return _write_all(merged, ["workers", "executants", "wages", "monthly_wage"], out_dir)


def run_incremental(spark: SparkSession, tables_dir: str, store_dir: str, run_id: int) -> tuple[int, int]:
    """Append prices and wages for jobs that have no stored price row yet,
    leaving stored (possibly corrected) rows untouched. Returns the numbers
    of price and wage rows added; a second run adds none."""
    b = Books.read(spark, tables_dir)
    runs = Runs(spark, store_dir)
    costs_t, wages_t = (BatchTable(runs, os.path.join(store_dir, n), SCHEMAS[n]) for n in ("costs", "wages"))
    with runs.run(run_id) as new:
        if new:
            new_costs, new_wages = new_costs_and_wages(b.costs, b.pairs, costs_t.read(before=run_id))
            costs_t.write(new_costs, run_id)
            wages_t.write(new_wages, run_id)
    added = [part(run_id, runs.finished()[run_id])]
    return costs_t.read_parts(added).count(), wages_t.read_parts(added).count()

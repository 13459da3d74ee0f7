"""Pricing, wages, alerts and monthly totals as materials rows arrive.

The jobs, job types, crews and workers are tables present before their
materials rows arrive; they are read again on every batch, so rows added
to them between runs are seen. Materials rows are expected in id order:
the first row to arrive for a job prices it and later rows change nothing,
as in the batch job. Rows naming an absent job are reported as
stragglers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crewbooks.functions.dims import bounded_broadcast
from crewbooks.functions.money import NET_PERCENT, gross_up
from crewbooks.operators.crew import crew_pairs
from crewbooks.operators.payroll import split_wages
from crewbooks.operators.pricing import priced_jobs
from crewbooks.sources.schemas import MONEY, SCHEMAS
from crewbooks.sources.tables import read_table
from crewbooks.streaming.store import BatchTable, Runs, run_available, source_stream

PRICE_SCHEMA = SCHEMAS["costs"]
WAGE_SCHEMA = T.StructType(list(SCHEMAS["wages"].fields) + [
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])
ALERT_SCHEMA = T.StructType([
    T.StructField("job_id", T.LongType()), T.StructField("date", T.DateType()),
    T.StructField("address", T.StringType()), T.StructField("type_name", T.StringType())])
#: What one batch adds to a worker's month.
ADDED_SCHEMA = T.StructType([
    T.StructField("worker_id", T.LongType()), T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("net", T.DecimalType(21, 2)), T.StructField("job_count", T.LongType())])


class CostingStream:
    """``foreachBatch`` handler pricing each batch of materials rows.

    Writes under ``out_dir``: ``prices``, ``stragglers`` and, if asked,
    ``alerts`` (jobs whose new price is NULL), ``wages`` and ``totals``: what
    the batch adds to each worker's month, so past wages are never read again.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str,
                 alerts: bool = False, wages: bool = False, totals: bool = False,
                 net_percent: int = NET_PERCENT):
        self.spark, self.tables_dir, self.out_dir = spark, tables_dir, out_dir
        self.alerts, self.wages, self.totals = alerts, wages or totals, totals
        self.net_percent = net_percent
        self.runs = Runs(spark, out_dir)
        self.prices_t = BatchTable(self.runs, os.path.join(out_dir, "prices"), PRICE_SCHEMA)
        self.stragglers_t = BatchTable(self.runs, os.path.join(out_dir, "stragglers"), SCHEMAS["expendables"])
        self.alerts_t = BatchTable(self.runs, os.path.join(out_dir, "alerts"), ALERT_SCHEMA)
        self.wages_t = BatchTable(self.runs, os.path.join(out_dir, "wages"), WAGE_SCHEMA)
        self.totals_t = BatchTable(self.runs, os.path.join(out_dir, "totals"), ADDED_SCHEMA)

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with self.runs.run(batch_id) as new:
            if new:
                self._process(batch, batch_id)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        jobs, types = self._table("jobs"), self._table("job_types")
        known = jobs.select(F.col("id").alias("job_id"))
        reported = self.stragglers_t.read(before=batch_id).select("id")
        self.stragglers_t.write(batch.join(known, "job_id", "left_anti").join(reported, "id", "left_anti"), batch_id)
        done = self.prices_t.read(before=batch_id).select("job_id")
        priced = priced_jobs(jobs, batch.join(done, "job_id", "left_anti"), types).cache()
        self.prices_t.write(priced.select("job_id", "cost"), batch_id)
        if self.alerts:
            self.alerts_t.write(
                priced.where(F.col("cost").isNull()).select("job_id", "date", "address", "type_name"), batch_id
            )
        if self.wages:
            pairs = crew_of(priced, self._table("executants"), self._table("workers"))
            dated = priced.select("job_id", "cost", F.year("date").alias("year"), F.month("date").alias("month"))
            wages = split_wages(dated, pairs, carry=("year", "month"))
            self.wages_t.write(wages, batch_id)
            if self.totals:
                # A job has all its wage rows in one batch, so each counts once.
                added = wages.where(F.col("year").isNotNull()).groupBy("worker_id", "year", "month").agg(
                    F.sum("wage").alias("net"), F.count("*").alias("job_count"))
                self.totals_t.write(added, batch_id)
        priced.unpersist()

    def read_totals(self) -> DataFrame:
        """Current totals: everything that batches added to a month."""
        sums = self.totals_t.read().groupBy("worker_id", "year", "month").agg(
            F.sum("net").alias("net"), F.sum("job_count").alias("job_count"))
        return sums.select("worker_id", "year", "month", F.col("net").cast(MONEY).alias("wage_month"),
                           gross_up(F.col("net"), self.net_percent).alias("wage_for_bill"), "job_count")


def crew_of(jobs: DataFrame, executants: DataFrame, workers: DataFrame) -> DataFrame:
    """Crew pairs of the given jobs (``job_id``); the crew of all others is
    left out before anything is shuffled, if the jobs are few enough to
    be sent to every task."""
    ids = bounded_broadcast(jobs.select(F.col("job_id").alias("job")).distinct())
    return crew_pairs(executants.join(ids, "job", "left_semi"), workers)


def run_costing_stream(
    spark: SparkSession, source_dir: str, tables_dir: str, out_dir: str,
    file_glob: str | None = None, max_files_per_trigger: int | None = None, **options,
) -> CostingStream:
    """Run the costing stream over materials files in ``source_dir`` until
    all available files are processed. Calling it again with the same
    ``out_dir`` resumes from its checkpoint."""
    handler = CostingStream(spark, tables_dir, out_dir, **options)
    stream = source_stream(spark, source_dir, SCHEMAS["expendables"], file_glob, max_files_per_trigger)
    run_available(stream, handler, os.path.join(out_dir, "_checkpoint"))
    return handler


class WageSplitStream:
    """``foreachBatch`` handler splitting prices over the crews as batches of
    them are finished. A batch of the stream has the folders of such price
    batches; jobs that already have wages are skipped."""

    def __init__(self, spark: SparkSession, prices: BatchTable, tables_dir: str, out_dir: str):
        self.spark, self.prices, self.tables_dir = spark, prices, tables_dir
        self.runs = Runs(spark, out_dir)
        self.wages_t = BatchTable(self.runs, os.path.join(out_dir, "wages"), SCHEMAS["wages"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with self.runs.run(batch_id) as new:
            if new:
                done = self.wages_t.read(before=batch_id).select("job_id").distinct()
                arrived = self.prices.read_parts([r.value for r in batch.collect()])
                prices = arrived.dropDuplicates(["job_id"]).join(done, "job_id", "left_anti")
                crew, workers = (read_table(self.spark, self.tables_dir, n) for n in ("executants", "workers"))
                self.wages_t.write(split_wages(prices, crew_of(prices, crew, workers)), batch_id)


def run_wage_stream(spark: SparkSession, prices: BatchTable, tables_dir: str, out_dir: str) -> WageSplitStream:
    """Split the prices that a costing stream has stored in ``prices`` since
    the last call into wages under ``out_dir``."""
    handler = WageSplitStream(spark, prices, tables_dir, out_dir)
    run_available(spark.readStream.text(prices.runs.folder), handler, os.path.join(out_dir, "_checkpoint"))
    return handler

"""Job requests and month requests handled as they arrive.

Each batch is validated against the stored tables plus everything earlier
batches accepted, so a duplicate check sees jobs accepted before and a
month closed earlier is refused. Requests seen in an earlier batch are
dropped, so one delivered twice adds nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crewbooks.operators import ingest
from crewbooks.operators.payroll import close_months, monthly_totals, requested_months, wages_in_months
from crewbooks.plans.books import Books
from crewbooks.sources.schemas import MONEY, SCHEMAS
from crewbooks.sources.tables import read_table
from crewbooks.streaming.store import BatchTable, Runs, run_available, source_stream

OUTCOME_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("job_id", T.LongType()), T.StructField("code", T.StringType()),
    T.StructField("reason", T.StringType())])
REJECT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("code", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("message", T.StringType())])
MATERIALS_SCHEMA = T.StructType(list(SCHEMAS["expendables"].fields) + [
    T.StructField("length_sum", T.ShortType())])
CLOSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("worker_id", T.LongType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.StringType()), T.StructField("wage_month", MONEY),
    T.StructField("wage_for_bill", MONEY), T.StructField("status", T.StringType())])


class IngestStream:
    """``foreachBatch`` handler ingesting each batch of job requests.

    Appends per batch: ``jobs``, ``expendables``, ``executants``,
    ``costs``, ``wages``, ``outcomes``, ``rejected`` and ``logs``.
    """

    TABLES = {
        "jobs": SCHEMAS["jobs"], "expendables": MATERIALS_SCHEMA, "executants": SCHEMAS["executants"],
        "costs": SCHEMAS["costs"], "wages": SCHEMAS["wages"], "outcomes": OUTCOME_SCHEMA,
        "rejected": REJECT_SCHEMA, "logs": SCHEMAS["logs"],
    }

    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str, now):
        self.spark, self.tables_dir, self.now = spark, tables_dir, now
        self.runs = Runs(spark, out_dir)
        self.t = {n: BatchTable(self.runs, os.path.join(out_dir, n), s) for n, s in self.TABLES.items()}

    def _stored(self, name: str, batch_id: int) -> DataFrame:
        """Stored rows of a table plus rows appended by earlier batches."""
        base = read_table(self.spark, self.tables_dir, name)
        added = self.t[name].read(before=batch_id).select(*base.columns)
        return base.unionByName(added)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with self.runs.run(batch_id) as new:
            if new:
                self._process(batch, batch_id)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        seen = self.t["outcomes"].read(before=batch_id).select("request_id")
        reqs = batch.join(seen, "request_id", "left_anti")
        tables = {n: self._stored(n, batch_id) for n in ("jobs", "expendables", "executants")}
        workers = read_table(self.spark, self.tables_dir, "workers")
        types = read_table(self.spark, self.tables_dir, "job_types")
        checked, crew = ingest.validate_requests(reqs, workers, types, tables["jobs"])
        checked = checked.cache()
        rows = ingest.ingest(checked, crew, types, ingest.id_bases(tables, checked, crew), self.now)
        for name in ("jobs", "expendables", "executants", "costs", "wages"):
            self.t[name].write(rows[name], batch_id)
        out = ingest.outcomes(checked, rows["job_ids"])
        rejected = ingest.rejections(checked)
        self.t["outcomes"].write(out, batch_id)
        self.t["rejected"].write(rejected, batch_id)
        self.t["logs"].write(ingest.audit_log(out, rejected, self.now), batch_id)
        checked.unpersist()

    def read(self, name: str) -> DataFrame:
        return self.t[name].read()


def run_ingest_stream(
    spark: SparkSession, source_dir: str, tables_dir: str, out_dir: str, now,
    file_glob: str | None = None, max_files_per_trigger: int | None = None,
) -> IngestStream:
    handler = IngestStream(spark, tables_dir, out_dir, now)
    stream = source_stream(spark, source_dir, SCHEMAS["job_requests"], file_glob, max_files_per_trigger)
    run_available(stream, handler, os.path.join(out_dir, "_checkpoint"))
    return handler


class CloseMonthStream:
    """``foreachBatch`` handler closing months for each batch of month
    requests. Writes every request row's outcome (``rows``), the closed
    months (``monthly_wage``, ok rows only), one log row per request (``logs``)
    and which requests it ``handled``, whether they closed anything or not;
    monthly rows of earlier batches count as closed."""

    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str, now):
        self.spark, self.tables_dir, self.now = spark, tables_dir, now
        self.runs = Runs(spark, out_dir)
        self.handled_t = BatchTable(self.runs, os.path.join(out_dir, "handled"), T.StructType([T.StructField("request_id", T.LongType())]))
        self.rows_t = BatchTable(self.runs, os.path.join(out_dir, "rows"), CLOSE_SCHEMA)
        self.monthly_t = BatchTable(self.runs, os.path.join(out_dir, "monthly_wage"), SCHEMAS["monthly_wage"])
        self.logs_t = BatchTable(self.runs, os.path.join(out_dir, "logs"), SCHEMAS["logs"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with self.runs.run(batch_id) as new:
            if new:
                self._process(batch, batch_id)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        reqs = batch.join(self.handled_t.read(before=batch_id), "request_id", "left_anti")
        self.handled_t.write(reqs.select("request_id").distinct(), batch_id)
        closed = self.monthly_t.read(before=batch_id)
        # Only the requested months are totalled, from the books as they are now.
        books = Books.read(self.spark, self.tables_dir)
        totals = monthly_totals(wages_in_months(books.dated_wages, requested_months(reqs)))
        rows = close_months(reqs, books["workers"], totals, closed).cache()
        self.rows_t.write(rows, batch_id)
        self.monthly_t.write(
            rows.where(F.col("status") == "ok").select(
                "worker_id", "year", "month", "wage_month", "wage_for_bill",
                F.lit(self.now).cast("timestamp_ntz").alias("created_at")),
            batch_id)
        self.logs_t.write(month_log(reqs, rows, self.now), batch_id)
        rows.unpersist()

    def read(self) -> DataFrame:
        return self.rows_t.read()


def month_log(requests: DataFrame, rows: DataFrame, now) -> DataFrame:
    """One audit row per month request: 'NO ERROR' if any of its ``rows``
    closed, with the last worker closed, else the first failure. Bad values
    are logged as 22000, ambiguous names as 21000 and what clashes with
    stored rows as 23000. A request that lists nobody closes nothing, without
    error."""
    g = rows.groupBy("request_id").agg(
        F.max(F.when(F.col("status") == "ok", F.struct("position", "worker_id"))).alias("last_ok"),
        F.min(F.when(F.col("status") != "ok", F.struct(F.coalesce("position", F.lit(-1)), "status"))).alias("fail"),
    )
    g = requests.select("request_id").distinct().join(g, "request_id", "left")
    ok, failure = F.col("last_ok").isNotNull(), F.col("fail.status")
    code = F.when(failure.isin("bad_list", "bad_month"), "22000").when(failure == "ambiguous_worker", "21000").otherwise("23000")
    return g.select(
        F.lit(now).cast("timestamp_ntz").alias("date_and_time"),
        F.when(ok | failure.isNull(), "NO ERROR").otherwise(code).alias("error_code"),
        F.when(ok, "insert OK").when(failure.isNull(), "no workers listed").otherwise(F.concat(F.lit("month not closed: "), F.col("fail.status"))).alias("error_text"),
        F.lit("monthly_wage").alias("table_name"),
        F.when(ok, F.col("last_ok.worker_id")).alias("table_id"),
    )


def run_close_month_stream(
    spark: SparkSession, source_dir: str, tables_dir: str, out_dir: str, now,
    file_glob: str | None = None, max_files_per_trigger: int | None = None,
) -> CloseMonthStream:
    handler = CloseMonthStream(spark, tables_dir, out_dir, now)
    stream = source_stream(spark, source_dir, SCHEMAS["month_requests"], file_glob, max_files_per_trigger)
    run_available(stream, handler, os.path.join(out_dir, "_checkpoint"))
    return handler

"""Manual price changes applied as a stream of upserts.

Plain Parquet has no ``MERGE``, so the prices table is kept merge-on-read:
a base (the computed prices) plus, per micro-batch, the winning change of
each job in that batch. The current table is the base with, per job, the
change of highest ``change_id`` over all batches, so applying a change
twice, or replaying a batch after a restart, leaves it unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crewbooks.operators.corrections import match_price_changes
from crewbooks.operators.pricing import price_jobs
from crewbooks.sources.schemas import MONEY, SCHEMAS
from crewbooks.sources.tables import read_table
from crewbooks.streaming.store import BatchTable, Runs, run_available, source_stream

CHANGE_SCHEMA = T.StructType([
    T.StructField("job_id", T.LongType()), T.StructField("cost", MONEY),
    T.StructField("last_change_id", T.LongType())])


class PriceChangeStream:
    """``foreachBatch`` handler matching each batch of price changes to
    jobs and logging the winning change per job."""

    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str):
        self.spark, self.tables_dir = spark, tables_dir
        self.runs, self.started = Runs(spark, out_dir), Runs(spark, os.path.join(out_dir, "start"))
        self.log_t = BatchTable(self.runs, os.path.join(out_dir, "changes"), CHANGE_SCHEMA)
        self.base_t = BatchTable(self.started, os.path.join(out_dir, "base"), CHANGE_SCHEMA)

    def init(self) -> "PriceChangeStream":
        """Store the prices that changes start from, unless they are stored."""
        with self.started.run(0) as new:
            if new:
                self.base_t.write(self._prices(), 0)
        return self

    def base(self) -> DataFrame:
        """The stored prices and those of jobs entered since."""
        stored = self.base_t.read()
        new = self._prices().join(stored.select("job_id"), "job_id", "left_anti")
        return stored.unionByName(new)

    def _prices(self) -> DataFrame:
        t = {n: read_table(self.spark, self.tables_dir, n) for n in ("jobs", "expendables", "job_types")}
        return price_jobs(t["jobs"], t["expendables"], t["job_types"]).withColumn("last_change_id", F.lit(None).cast("bigint"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with self.runs.run(batch_id) as new:
            if new:
                self.log_t.write(self._winners(batch), batch_id)

    def _winners(self, batch: DataFrame) -> DataFrame:
        """The last change of each job in the batch."""
        jobs = read_table(self.spark, self.tables_dir, "jobs")
        m = match_price_changes(batch.dropDuplicates(["change_id"]), jobs, self.base())
        return (
            m.where(F.col("status") == "applicable")
            .groupBy("job_id")
            .agg(F.max(F.struct("change_id", "cost")).alias("w"))
            .select("job_id", F.col("w.cost").alias("cost"), F.col("w.change_id").alias("last_change_id"))
        )

    def current(self) -> DataFrame:
        """The prices table now: ``job_id, cost, last_change_id``."""
        latest = (
            self.log_t.read().groupBy("job_id")
            .agg(F.max(F.struct("last_change_id", "cost")).alias("w"))
            .select("job_id", F.col("w.cost").alias("_c"), F.col("w.last_change_id").alias("_id"))
        )
        b = self.base()
        newer = F.col("_id").isNotNull() & (F.col("last_change_id").isNull() | (F.col("_id") > F.col("last_change_id")))
        return b.join(latest, "job_id", "left").select(
            "job_id",
            F.when(newer, F.col("_c")).otherwise(F.col("cost")).alias("cost"),
            F.when(newer, F.col("_id")).otherwise(F.col("last_change_id")).alias("last_change_id"),
        )


def run_price_change_stream(
    spark: SparkSession, source_dir: str, tables_dir: str, out_dir: str,
    file_glob: str | None = None, max_files_per_trigger: int | None = None,
) -> PriceChangeStream:
    handler = PriceChangeStream(spark, tables_dir, out_dir).init()
    stream = source_stream(spark, source_dir, SCHEMAS["price_changes"], file_glob, max_files_per_trigger)
    run_available(stream, handler, os.path.join(out_dir, "_checkpoint"))
    return handler

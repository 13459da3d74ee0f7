"""New prices for jobs whose materials were entered again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbooks.functions.dims import bounded_broadcast
from crewbooks.functions.money import share
from crewbooks.operators.crew import crew_size
from crewbooks.operators.pricing import price_rule


def reprice_updated_jobs(jobs: DataFrame, expendables: DataFrame, job_types: DataFrame, pairs: DataFrame) -> DataFrame:
    """Old and new price of every job with two or more materials rows.

    The first row (lowest id) set the price; the last one is what was used
    in the end. Returns ``job_id, old_cost, new_cost, worker_count,
    new_wage, changed``. A camera count missing from the last row is
    unknown, not taken from earlier rows. ``pairs`` are distinct crew pairs.
    Only jobs entered again reach the joins.
    """
    again = expendables.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.min_by("camera", "id").alias("first"), F.max_by("camera", "id").alias("last"), F.count("*").alias("n")
    ).where(F.col("n") > 1)
    tariffs = bounded_broadcast(job_types.select(F.col("id").alias("types"), F.col("cost").alias("tariff")))
    priced = jobs.select(F.col("id").alias("job_id"), "types").join(again, "job_id").join(tariffs, "types").select(
        "job_id", *(price_rule(F.col("types"), F.col("tariff"), F.col(c)).alias(f"{name}_cost")
                    for name, c in (("old", "first"), ("new", "last"))))
    crews = crew_size(pairs.join(again.select(F.col("job_id").alias("job")), "job", "left_semi"))
    return priced.join(crews.withColumnRenamed("job", "job_id"), "job_id", "left").select(
        "job_id", "old_cost", "new_cost",
        F.coalesce("worker_count", F.lit(0)).cast("bigint").alias("worker_count"),
        share(F.col("new_cost"), F.col("worker_count")).alias("new_wage"),
        (~F.col("old_cost").eqNullSafe(F.col("new_cost"))).alias("changed"),
    )


def apply_new_prices(costs: DataFrame, wages: DataFrame, repriced: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``costs`` and ``wages`` with the new amounts of changed jobs; all
    other rows stay as they are, manual corrections included."""
    new = repriced.where("changed").select("job_id", "new_cost", "new_wage", "changed")

    def put(df: DataFrame, col: str, value: str) -> DataFrame:
        amount = F.when(F.col("changed"), F.col(value)).otherwise(F.col(col)).alias(col)
        return df.join(new, "job_id", "left").select(*(amount if c == col else c for c in df.columns))

    return put(costs, "cost", "new_cost"), put(wages, "wage", "new_wage")


REPRICE_UPDATED_JOBS_SQL = """
WITH again AS (
  SELECT job_id, arg_min_null(camera, id) AS first, arg_max_null(camera, id) AS last
  FROM expendables WHERE job_id IS NOT NULL GROUP BY job_id HAVING count(*) > 1
), entries AS (
  SELECT job_id, 'old' AS kind, first AS camera FROM again
  UNION ALL SELECT job_id, 'new', last FROM again
), prices AS (
  SELECT e.job_id, e.kind, CASE
    WHEN j.types = 1 THEN t.cost + 1000 * greatest(e.camera - 8, CASE WHEN e.camera IS NOT NULL THEN 0 END)
      * CASE WHEN e.camera IS NOT NULL THEN 1 END
    WHEN j.types IN (2, 4) THEN t.cost
    WHEN j.types = 3 THEN t.cost * e.camera END AS cost
  FROM entries e JOIN jobs j ON j.id = e.job_id JOIN job_types t ON t.id = j.types
), both_prices AS (
  SELECT job_id, CAST(max(cost) FILTER (kind = 'old') AS DECIMAL(11,2)) AS old_cost,
    CAST(max(cost) FILTER (kind = 'new') AS DECIMAL(11,2)) AS new_cost
  FROM prices GROUP BY job_id
), crews AS (
  SELECT job, count(DISTINCT worker) AS n FROM executants
  WHERE worker IN (SELECT id FROM workers) GROUP BY job
)
SELECT job_id, old_cost, new_cost, coalesce(n, 0) AS worker_count,
  CAST(round(CAST(new_cost AS DECIMAL(20,6)) / n, 2) AS DECIMAL(11,2)) AS new_wage,
  old_cost IS DISTINCT FROM new_cost AS changed
FROM both_prices LEFT JOIN crews ON job = job_id
"""

"""Filling prices that the tariff can't set with those the office sets by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbooks.functions.money import share
from crewbooks.operators.crew import crew_size
from crewbooks.operators.pricing import COSTS_CTE_SQL


def missing_prices(costs: DataFrame, by_hand: DataFrame, pairs: DataFrame) -> DataFrame:
    """``job_id, cost, price_id, worker_count, wage`` for each price row of
    ``costs`` that is NULL.

    A job takes its last hand price (highest ``price_id``) that isn't NULL;
    without one, ``cost`` and ``price_id`` stay NULL. ``wage`` is the share of
    each of its crew; NULL without crew or price. Only the open jobs' hand
    prices and crews are grouped.
    """
    open_jobs = costs.where("cost IS NULL").select("job_id")
    last = (
        by_hand.where("cost IS NOT NULL").join(open_jobs, "job_id", "left_semi")
        .groupBy("job_id").agg(F.max_by("cost", "price_id").alias("cost"), F.max("price_id").alias("price_id"))
    )
    crew = pairs.join(open_jobs.withColumnRenamed("job_id", "job"), "job", "left_semi")
    size = crew_size(crew).withColumnRenamed("job", "job_id")
    return open_jobs.join(last, "job_id", "left").join(size, "job_id", "left").select(
        "job_id", "cost", "price_id", F.coalesce("worker_count", F.lit(0)).cast("bigint").alias("worker_count"),
        share(F.col("cost"), F.col("worker_count")).alias("wage"))


def fill(costs: DataFrame, wages: DataFrame, missing: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """``costs`` and ``wages`` with the gaps filled from :func:`missing_prices`.
    Both have ``updated_at``, which becomes ``now`` on filled rows alone, so
    filling them again changes nothing."""
    found = missing.where("cost IS NOT NULL").select("job_id", F.col("cost").alias("_cost"), F.col("wage").alias("_wage"))
    stamp = F.when(F.col("_cost").isNull(), F.col("updated_at")).otherwise(F.lit(now).cast("timestamp_ntz")).alias("updated_at")
    new_costs = costs.join(found, "job_id", "left").select("job_id", F.coalesce("cost", "_cost").alias("cost"), stamp)
    new_wages = wages.join(found, "job_id", "left").select("worker_id", "job_id", F.coalesce("wage", "_wage").alias("wage"), stamp)
    return new_costs, new_wages


MISSING_PRICES_SQL = f"""
WITH {COSTS_CTE_SQL},
crews AS (SELECT job, count(DISTINCT worker) AS n FROM executants WHERE worker IN (SELECT id FROM workers) GROUP BY job),
last AS (SELECT job_id, cost, price_id FROM hand_prices WHERE cost IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY price_id DESC) = 1)
SELECT c.job_id, l.cost, l.price_id, coalesce(n, 0) AS worker_count, CAST(round(l.cost / n, 2) AS DECIMAL(11,2)) AS wage
FROM costs c LEFT JOIN last l ON l.job_id = c.job_id LEFT JOIN crews ON job = c.job_id WHERE c.cost IS NULL
"""

"""Deriving prices and wages only for jobs that have none yet.

Stored prices and wages may have been corrected by hand, and derived rows
are snapshots, so a rerun must never touch them: it prices only jobs
without a stored price row and splits only those new prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbooks.operators.payroll import split_wages


def new_costs_and_wages(
    costs: DataFrame, pairs: DataFrame, stored_costs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Price rows (from ``costs``, all computed prices) for jobs with no row
    in ``stored_costs``, and their wage rows over crew ``pairs``."""
    fresh = costs.join(stored_costs.select("job_id"), "job_id", "left_anti")
    return fresh, split_wages(fresh, pairs)


def costs_and_wages_ledger(
    stored_costs: DataFrame, stored_wages: DataFrame, new_costs: DataFrame, new_wages: DataFrame
) -> DataFrame:
    """Stored and new rows together: ``kind, job_id, worker_id, amount,
    is_new`` ('cost' rows have a NULL worker)."""
    def costs_of(df, new):
        return df.select(F.lit("cost").alias("kind"), "job_id", F.lit(None).cast("bigint").alias("worker_id"),
                         F.col("cost").alias("amount"), F.lit(new).alias("is_new"))

    def wages_of(df, new):
        return df.select(F.lit("wage").alias("kind"), "job_id", "worker_id",
                         F.col("wage").alias("amount"), F.lit(new).alias("is_new"))

    return (costs_of(stored_costs, False).unionByName(costs_of(new_costs, True))
            .unionByName(wages_of(stored_wages, False)).unionByName(wages_of(new_wages, True)))

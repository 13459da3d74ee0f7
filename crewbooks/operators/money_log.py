"""A log of every amount that prices and wages have held.

The log only ever grows: each manual change that applies adds a version, also
one that is superseded later. The prices and wages tables can be restored
from it alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewbooks.operators.corrections import match_price_changes, match_wage_changes
from crewbooks.session import stored

KEYS = ("kind", "job_id", "worker_id")


def money_log(costs: DataFrame, wages: DataFrame, price_changes: DataFrame, wage_changes: DataFrame, jobs: DataFrame, workers: DataFrame) -> DataFrame:
    """``kind`` ('cost' or 'wage'), ``job_id, worker_id`` (NULL for a price),
    ``version, old_amount, amount, change_id, changed_at``.

    Version 0 is the amount in ``costs`` or ``wages``. Each change that finds its
    row adds the next one, in order of ``change_id``, even if the amount stays
    the same. Only rows with changes are sorted, by price or wage row. The
    changes that apply are found once and stored.
    """
    none = F.lit(None).cast("bigint").alias("worker_id")
    first = costs.select(F.lit("cost").alias("kind"), "job_id", none, F.col("cost").alias("amount"))
    first = first.unionByName(wages.select(F.lit("wage").alias("kind"), "job_id", "worker_id", F.col("wage").alias("amount")))
    by_price = match_price_changes(price_changes, jobs, costs).where("status = 'applicable'")
    by_wage = match_wage_changes(wage_changes, jobs, workers, wages).where("status = 'applicable'")
    changes = by_price.select(F.lit("cost").alias("kind"), "job_id", none, F.col("cost").alias("amount"), "change_id", "changed_at").unionByName(
        by_wage.select(F.lit("wage").alias("kind"), "job_id", "worker_id", F.col("wage").alias("amount"), "change_id", "changed_at"))
    changes = stored(changes, "changes")

    same = [F.col(f"f.{k}").eqNullSafe(F.col(f"c.{k}")) for k in KEYS]
    start = first.alias("f").join(changes.select(*KEYS).distinct().alias("c"), same, "left_semi")
    in_order = Window.partitionBy(*KEYS).orderBy(F.col("change_id").asc_nulls_first())
    unset = {"change_id": F.lit(None).cast("bigint"), "changed_at": F.lit(None).cast("timestamp_ntz")}
    changed = start.withColumns(unset).unionByName(changes).select(
        *KEYS, (F.row_number().over(in_order) - 1).alias("version"), F.lag("amount").over(in_order).alias("old_amount"),
        "amount", "change_id", "changed_at")
    still = first.alias("f").join(changes.select(*KEYS).distinct().alias("c"), same, "left_anti")
    return changed.unionByName(still.withColumns({"version": F.lit(0), "old_amount": F.lit(None).cast("decimal(11,2)"), **unset}))


def restore(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The prices (``job_id, cost, last_change_id``) and wages (``worker_id,
    job_id, wage, last_change_id``) that the highest versions in ``log`` give."""
    last = log.groupBy(*KEYS).agg(F.max_by("amount", "version").alias("amount"), F.max("change_id").alias("last_change_id"))
    return (last.where("kind = 'cost'").select("job_id", F.col("amount").alias("cost"), "last_change_id"),
            last.where("kind = 'wage'").select("worker_id", "job_id", F.col("amount").alias("wage"), "last_change_id"))

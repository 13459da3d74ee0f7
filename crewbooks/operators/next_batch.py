"""Loading a further batch into tables that already hold rows.

The batch may be far smaller than the tables it goes into. Each check of it
against stored rows therefore first cuts the stored table down to the keys
that the batch has, and shuffles only what is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbooks.functions.dims import bounded_broadcast, is_small
from crewbooks.functions.spread import small_tasks
from crewbooks.operators.new_jobs import with_keys
from crewbooks.operators.quality import REFERENCES, UNIQUE_KEYS, domain_reasons, key_columns, required_reasons
from crewbooks.session import stored as keep
from crewbooks.sources.tables import LOADED_TABLES


def _keyed(rows: DataFrame, table: str, key: str) -> tuple[DataFrame, list[str]]:
    """``id`` and the parts of ``key`` of the rows that have all parts."""
    columns = key_columns(table, key)
    names = [f"_k{i}" for i in range(len(columns))]
    return rows.select("id", *columns).dropna(subset=names), names


def stored_holders(stored: DataFrame, batch: DataFrame, table: str) -> DataFrame:
    """``id, held_by`` for the ids in ``batch`` of which a stored row has any
    key: the lowest id among those rows."""
    found = []
    for key in ("id", *UNIQUE_KEYS[table]):
        mine, names = _keyed(batch, table, key)
        theirs, _ = _keyed(stored, table, key)
        wanted = bounded_broadcast(mine.select(*names))
        holders = theirs.join(wanted, names, "left_semi").groupBy(*names).agg(F.min("id").alias("held_by"))
        found.append(mine.join(holders, names).select("id", "held_by"))
    return reduce(DataFrame.unionByName, found).groupBy("id").agg(F.min("held_by").alias("held_by"))


def batch_holders(fit: DataFrame, table: str) -> DataFrame:
    """``id, held_by`` for the ids in ``fit`` whose key a lower id there has."""
    (key,) = UNIQUE_KEYS[table]
    mine, names = _keyed(fit, table, key)
    first = mine.groupBy(*names).agg(F.min("id").alias("held_by"), F.max("id").alias("_last")).where("held_by < _last").drop("_last")
    return mine.join(first, names).where("id > held_by").select("id", "held_by").distinct()


def judge_batch(stored: dict[str, DataFrame], batch: DataFrame, table: str, new_parents: dict[str, DataFrame]) -> DataFrame:
    """Each distinct row of ``batch`` with its number of copies ``_n``, the first
    ``reason`` to refuse it ('required', 'domain', 'unknown_parent' or
    'duplicate'; NULL if it can be stored) and, for duplicates, the id ``held_by``.

    A reference must name a stored row or one of ``new_parents`` (ids accepted
    from the same batch). Keys with a NULL part never collide; an address is
    compared ignoring case. Rows that share an id are taken for copies. Each step
    that several others read is stored first.
    """
    cols = batch.columns
    rows = batch.groupBy(*cols).agg(F.count("*").alias("_n"))
    orphan = F.lit(False)
    for col, parent in REFERENCES.get(table, ()):
        ids = stored[parent].select("id").unionByName(new_parents[parent].select("id")).withColumnRenamed("id", col)
        known = F.broadcast(ids.distinct()) if is_small(ids) else with_keys(ids, batch, [col])
        rows = rows.join(known.select(col, F.lit(True).alias(f"_has_{col}")), col, "left")
        orphan = orphan | F.col(f"_has_{col}").isNull()
    broken = [F.exists(F.array(*r), lambda x: x.isNotNull()) for r in (required_reasons(table), domain_reasons(table))]
    reason = F.when(broken[0], "required").when(broken[1], "domain").when(orphan, "unknown_parent")
    rows = keep(rows.select(*cols, "_n", reason.alias("reason")), "batch_rows")
    fit = rows.where("reason IS NULL").select(*cols)
    old = keep(stored_holders(stored[table], fit, table), "held")
    held = old.unionByName(batch_holders(fit.join(old, "id", "left_anti"), table))
    rows = rows.join(held, "id", "left")
    fails = F.col("reason").isNotNull()
    return rows.select(
        *cols, "_n", F.when(fails, F.col("reason")).when(F.col("held_by").isNotNull(), "duplicate").alias("reason"),
        F.when(~fails, F.col("held_by")).alias("held_by"))


def refused_rows(judged: DataFrame, table: str) -> DataFrame:
    """``table_name, row_id, reason, held_by``, one row per refused occurrence.
    Of a stored row's copies, all after the first are duplicates held by it."""
    stored = F.col("reason").isNull()
    return judged.select(
        F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.coalesce("reason", F.lit("duplicate")).alias("reason"),
        F.when(stored, F.col("id")).otherwise(F.col("held_by")).alias("held_by"),
        F.explode(F.array_repeat(F.lit(0), (F.col("_n") - stored.cast("int")).cast("int"))).alias("_copy")).drop("_copy")


def judge_tables(stored: dict[str, DataFrame], batch: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The rows of ``batch`` to append to each of the five tables, parents
    first, and all refused ones. Stored rows are neither checked nor changed."""
    accepted, refused = {}, []
    for table in LOADED_TABLES:
        with small_tasks(batch[table].sparkSession):
            judged = keep(judge_batch(stored, batch[table], table, accepted), "judged")  # read by the tables that follow
        accepted[table] = judged.where("reason IS NULL").select(*batch[table].columns)
        refused.append(refused_rows(judged, table))
    return accepted, reduce(DataFrame.unionByName, refused)

"""Cascading deletes and key changes across the books.

Parquet tables have no ``DELETE`` or ``UPDATE``, so each operator takes
the tables and the keys to change and returns new DataFrames; callers
write them to a new location. Deletes are anti joins against the key set
(never broadcast unless small, since a purge can name a third of a
table); key changes are a left join to the mapping and ``coalesce``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbooks.sources.schemas import MONEY
from crewbooks.functions.money import gross_up
from crewbooks.session import checkpoint_root

# Child tables of a job and the column naming it.
JOB_CHILDREN = {"expendables": "job_id", "executants": "job", "costs": "job_id", "wages": "job_id"}
# Child tables of a worker and the column naming it.
WORKER_CHILDREN = {"executants": "worker", "wages": "worker_id", "monthly_wage": "worker_id"}
# Child tables of a job type and the column naming it.
TYPE_CHILDREN = {"jobs": "types"}


def _split(df: DataFrame, col: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    k = ids.select(F.col("id").alias("_del")).where(F.col("_del").isNotNull()).distinct()
    cond = F.col(col) == F.col("_del")
    return df.join(k, cond, "left_anti"), df.join(k, cond, "left_semi")


def delete_cascade(
    tables: dict[str, DataFrame], parent: str, children: dict[str, str], ids: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove ``ids`` (a DataFrame with column ``id``) from ``parent`` and
    every row of ``children`` naming them.

    Returns the remaining tables and a report ``table_name, rows_deleted,
    rows_left`` counting row occurrences. Tables not listed are untouched.
    """
    kept: dict[str, DataFrame] = dict(tables)
    reports = []
    for name, col in [(parent, "id")] + list(children.items()):
        if name not in tables:
            continue
        df = tables[name]
        k = ids.select(F.col("id").alias("_del")).where(F.col("_del").isNotNull()).distinct()
        flagged = df.join(k, F.col(col) == F.col("_del"), "left")
        reports.append(flagged.agg(
            F.count_if(F.col("_del").isNotNull()).alias("rows_deleted"),
            F.count_if(F.col("_del").isNull()).alias("rows_left"),
        ).select(F.lit(name).alias("table_name"), "rows_deleted", "rows_left"))
        kept[name] = _split(df, col, ids)[0]
    return kept, reduce(DataFrame.unionByName, reports)


def untouched_report(name: str, df: DataFrame) -> DataFrame:
    """A report row for a table the delete leaves as it is."""
    return df.agg(F.count("*").alias("rows_left")).select(
        F.lit(name).alias("table_name"), F.lit(0).cast("bigint").alias("rows_deleted"), "rows_left"
    )


def delete_types(job_types: DataFrame, jobs: DataFrame, type_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete job types no job uses; refuse those in use.

    ``type_ids`` has column ``id``. Returns the remaining types and a
    report ``type_id, job_count, status`` ('not_found', 'refused' or
    'deleted').
    """
    req = type_ids.select(F.col("id").alias("type_id")).distinct()
    counts = jobs.groupBy(F.col("types").alias("type_id")).agg(F.count("*").alias("job_count"))
    exists = job_types.select(F.col("id").alias("type_id"), F.lit(True).alias("found")).distinct()
    rep = req.join(counts, "type_id", "left").join(exists, "type_id", "left").select(
        "type_id",
        F.coalesce("job_count", F.lit(0)).cast("bigint").alias("job_count"),
        F.when(F.col("found").isNull(), "not_found")
        .when(F.coalesce("job_count", F.lit(0)) > 0, "refused")
        .otherwise("deleted").alias("status"),
    )
    gone = rep.where(F.col("status") == "deleted").select(F.col("type_id").alias("_gone"))
    left = job_types.join(gone, F.col("id") == F.col("_gone"), "left_anti")
    return left, rep


def mapping_conflicts(mapping: DataFrame, parent: DataFrame) -> DataFrame:
    """Mapping rows whose new id is already a parent id that is not itself
    remapped, that share a new id with another old id, or whose old id has
    several new ones."""
    m = mapping.select("old_id", "new_id").distinct()
    olds = m.select(F.col("old_id").alias("_o"))
    taken = parent.select(F.col("id").alias("new_id")).join(olds, F.col("new_id") == F.col("_o"), "left_anti")
    out = m.join(taken, "new_id", "left_semi").select("old_id", "new_id")
    for key in ("new_id", "old_id"):
        shared = m.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") > 1)
        out = out.unionByName(m.join(shared, key, "left_semi").select("old_id", "new_id"))
    return out


def remap(df: DataFrame, col: str, mapping: DataFrame) -> DataFrame:
    """Replace ``col`` by its new id where ``mapping`` (``old_id, new_id``)
    names it; other values, orphans included, stay."""
    m = mapping.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
    cols = [F.coalesce(F.col("_new"), F.col(c)).alias(c) if c == col else F.col(c) for c in df.columns]
    return df.join(m, F.col(col) == F.col("_old"), "left").select(*cols)


def rekey(
    tables: dict[str, DataFrame], parent: str, children: dict[str, str], mapping: DataFrame
) -> tuple[dict[str, DataFrame], bool]:
    """Change the ids of ``parent`` by ``mapping`` (``old_id, new_id``) and
    carry them to every table of ``children`` that is given.

    The whole mapping is refused (tables returned unchanged, ``False``) if
    two rows with different ids would come to share one. References to
    absent parents stay, and row counts never change.
    """
    if mapping_conflicts(mapping, tables[parent]).take(1):
        return dict(tables), False
    out = dict(tables)
    present = mapping.distinct().join(tables[parent].select(F.col("id").alias("old_id")), "old_id", "left_semi")
    for name, col in [(parent, "id"), *children.items()]:
        if name in tables:
            out[name] = remap(tables[name], col, present)
    return out, True


def rekey_jobs(tables: dict[str, DataFrame], mapping: DataFrame) -> tuple[dict[str, DataFrame], bool]:
    """Change job ids in jobs, materials, crew, prices and wages; see :func:`rekey`."""
    return rekey(tables, "jobs", JOB_CHILDREN, mapping)


def rows_per_parent(tables: dict[str, DataFrame], children: dict[str, str]) -> DataFrame:
    """``table_name, parent_id, row_count``: how many rows of each child
    table name each parent. Rows naming none (NULL) are left out."""
    return reduce(DataFrame.unionByName, [
        tables[name].where(F.col(col).isNotNull()).groupBy(F.col(col).cast("bigint").alias("parent_id"))
        .agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "parent_id", "row_count")
        for name, col in children.items()
    ])


def phone_merge_map(workers: DataFrame) -> DataFrame:
    """``old_id, new_id`` for workers sharing a non-NULL phone: each is
    merged into the lowest id of its phone group."""
    w = workers.where(F.col("phone").isNotNull() & F.col("id").isNotNull())
    keep = w.groupBy("phone").agg(F.min("id").alias("new_id"))
    return w.join(keep, "phone").where(F.col("id") != F.col("new_id")).select(
        F.col("id").alias("old_id"), "new_id"
    ).distinct()


def merge_workers(
    tables: dict[str, DataFrame], mapping: DataFrame, net_percent: int = 94
) -> dict[str, DataFrame]:
    """Merge workers by ``mapping`` (``old_id, new_id``).

    Merged-away workers are deleted; crew rows move to the kept id and
    pairs that coincide afterwards appear once, under their lowest id; wage rows and monthly rows
    move too, and rows that then coincide are added up (the same person's
    pay), with the gross amount recomputed from the summed net.
    """
    out = dict(tables)
    olds = mapping.select(F.col("old_id").alias("id"))
    out["workers"] = tables["workers"].join(olds, "id", "left_anti")
    crew = remap(tables["executants"].select("id", "worker", "job"), "worker", mapping)
    out["executants"] = crew.groupBy("worker", "job").agg(F.min("id").alias("id")).select("id", "worker", "job")
    if "wages" in tables:
        w = remap(tables["wages"], "worker_id", mapping)
        out["wages"] = w.groupBy("worker_id", "job_id").agg(F.sum("wage").cast(MONEY).alias("wage"))
    if "monthly_wage" in tables:
        m = remap(tables["monthly_wage"], "worker_id", mapping)
        out["monthly_wage"] = m.groupBy("worker_id", "year", "month").agg(
            F.sum("wage_month").cast(MONEY).alias("wage_month")
        ).withColumn("wage_for_bill", gross_up(F.col("wage_month"), net_percent))
    return out


def resolve_chains(spark: SparkSession, mapping: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Follow chains of id replacements to each old id's final id.

    ``mapping`` has ``old_id, new_id``, each old id once. Uses pointer
    jumping: every round replaces each pointer by its target's pointer and
    adds the hops, so a chain of length L resolves in about log2(L) rounds
    of one join each. A round that resolves nothing new means every
    pointer left runs into a cycle; those ids get ``final_id`` and
    ``hops`` NULL. Returns ``old_id, final_id, hops``.
    """
    if checkpoint:
        checkpoint_root(spark)
    m = mapping.select("old_id", "new_id").where(F.col("old_id").isNotNull())
    olds = m.select(F.col("old_id").alias("_k"))
    state = m.select("old_id", F.col("new_id").alias("ptr"), F.lit(1).alias("hops"))
    unresolved_prev = None
    while True:
        flagged = state.join(olds, F.col("ptr") == F.col("_k"), "left").withColumn(
            "done", F.col("_k").isNull()
        ).drop("_k")
        flagged = flagged.checkpoint() if checkpoint else flagged.cache()
        unresolved = flagged.where(~F.col("done")).count()
        if unresolved == 0 or unresolved == unresolved_prev:
            break
        unresolved_prev = unresolved
        step = flagged.select(F.col("old_id").alias("_src"), F.col("ptr").alias("_next"),
                              F.col("hops").alias("_h"))
        state = flagged.join(step, F.col("ptr") == F.col("_src"), "left").select(
            "old_id",
            F.when(F.col("done"), F.col("ptr")).otherwise(F.col("_next")).alias("ptr"),
            F.when(F.col("done"), F.col("hops")).otherwise(F.col("hops") + F.col("_h")).alias("hops"),
        )
    return flagged.select(
        "old_id",
        F.when(F.col("done"), F.col("ptr")).alias("final_id"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"),
    )

"""Loading new jobs that have no ids yet, with their materials and crew.

Lines of a load file name a job; its materials and crew name the line. Lines
that can't be stored are set aside one by one. All others get an id, which
their materials and crew carry from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewbooks.functions.dims import bounded_broadcast
from crewbooks.functions.text import fold
from crewbooks.operators.crew import crew_size
from crewbooks.session import checkpoint_root
from crewbooks.sources.loading import apply_defaults

#: About so many rows are numbered by one task.
RANGE_ROWS = 1_000_000


def assign_ids(rows: DataFrame, order_by: str, after: int, then_by: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with ids ``after + 1``, ``after + 2``, ... in the order of the
    whole number ``order_by`` (never NULL), then of ``then_by``: the same on
    every run.

    Rows are counted per range of ``order_by``; each range starts where the
    ones below it end, and is numbered on its own. Only the counts, one for
    about a million rows, reach the driver.
    """
    low, high, n = rows.agg(F.min(order_by), F.max(order_by), F.count("*")).first()
    width = max(1, (high - low + 1) // (n // RANGE_ROWS + 1)) if n else 1
    rows = rows.withColumn("_range", F.expr(f"({order_by} - {low or 0}L) DIV {width}L"))
    starts, start = [], after
    for r in rows.groupBy("_range").count().orderBy("_range").toLocalIterator():
        starts.append((r["_range"], start))
        start += r["count"]
    table = bounded_broadcast(rows.sparkSession.createDataFrame(starts, "_range long, _start long"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(order_by, *then_by))
    return rows.join(table, "_range").withColumn("id", F.col("_start") + place).drop("_range", "_start")


def with_keys(stored: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The ``keys`` of stored rows that are among those of ``wanted``. A small
    batch is sent to every task, so the stored table is cut down while it is
    read; it is never shuffled whole for a few rows."""
    return stored.select(*keys).join(bounded_broadcast(wanted.select(*keys).distinct()), keys, "left_semi").distinct()


def judge_lines(lines: DataFrame, jobs: DataFrame, job_types: DataFrame) -> DataFrame:
    """``lines`` with the first ``reason`` why each can't be stored: 'domain'
    (address over 100 or comment over 255 characters), 'unknown_parent' (no such
    job type) or 'duplicate' (date, address ignoring case, and type of a stored
    job or of a lower line that is stored; NULL parts never collide)."""
    known = bounded_broadcast(job_types.select(F.col("id").alias("types"), F.lit(True).alias("_known")).distinct())
    too_long = (F.length("address") > 100) | (F.length("comment") > 255)
    reason = F.when(too_long, "domain").when(F.col("_known").isNull(), "unknown_parent")
    judged = lines.join(known, "types", "left").withColumn("reason", reason).drop("_known").withColumn("_site", fold("address"))
    keys = ["date", "_site", "types"]
    fit = judged.where("reason IS NULL AND date IS NOT NULL AND _site IS NOT NULL")
    held = with_keys(jobs.withColumn("_site", fold("address")), fit, keys)
    first = fit.join(held, keys, "left_anti").groupBy(*keys).agg(F.min("line").alias("_first"))
    clash = F.col("reason").isNull() & F.col("date").isNotNull() & F.col("_site").isNotNull() & ~F.col("line").eqNullSafe(F.col("_first"))
    return judged.join(first, keys, "left").withColumn("reason", F.when(clash, "duplicate").otherwise(F.col("reason"))).drop("_first", "_site")


def load_new_jobs(
    stored: dict[str, DataFrame], lines: DataFrame, materials: DataFrame, crew: DataFrame, now
) -> dict[str, DataFrame]:
    """Rows to append to ``jobs``, ``expendables`` and ``executants``, what was
    set aside, and the ``outcomes``.

    ``lines`` has ``line`` (unique) and columns of ``jobs``, ``materials`` and
    ``crew`` have ``line`` and columns of their tables; what they omit takes the
    tables' defaults. Crew is stored once per worker; entries of unknown workers
    are set aside with their line (``crew_aside``). Materials and crew of a line
    that is set aside, or of none, are not stored.
    """
    top = {n: stored[n].agg(F.coalesce(F.max("id"), F.lit(0))).first()[0] for n in ("jobs", "expendables", "executants")}
    checkpoint_root(lines.sparkSession)
    judged = judge_lines(lines, stored["jobs"], stored["job_types"]).checkpoint()  # read by all that follows
    new = assign_ids(judged.where("reason IS NULL").drop("reason"), "line", top["jobs"])
    ids = new.select("line", F.col("id").alias("_job"))

    mats = materials.join(ids, "line").drop("line", "id").withColumnRenamed("_job", "job_id")
    mats = assign_ids(mats, "job_id", top["expendables"], tuple(sorted(set(mats.columns) - {"job_id"})))
    members = crew.select("line", "worker").distinct().join(ids, "line")
    workers = stored["workers"].select(F.col("id").alias("worker"))
    execs = members.join(workers, "worker", "left_semi").select("worker", F.col("_job").alias("job"))
    execs = assign_ids(execs, "job", top["executants"], ("worker",))
    jobs = apply_defaults(new, "jobs", now)
    size = crew_size(execs).withColumnRenamed("job", "id")
    placed = new.select("line", "id").join(jobs.select("id", "is_paid", "created_at"), "id").join(size, "id", "left")
    outcomes = judged.select("line", "reason").join(placed, "line", "left").select(
        "line", "id", "is_paid", "created_at", F.coalesce("worker_count", F.lit(0)).cast("long").alias("worker_count"), "reason")
    return {
        "jobs": jobs, "expendables": apply_defaults(mats, "expendables", now), "executants": apply_defaults(execs, "executants", now),
        "lines_aside": judged.where("reason IS NOT NULL"), "crew_aside": members.join(workers, "worker", "left_anti").select("line", "worker"),
        "outcomes": outcomes,
    }

"""Crews: who worked on which job, and crew lists typed as full names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewbooks.functions.json_lists import is_bad_list, name_list
from crewbooks.functions.text import full_name


def crew_pairs(executants: DataFrame, workers: DataFrame, jobs: DataFrame | None = None, parts: int | None = None) -> DataFrame:
    """Distinct ``(worker, job)`` pairs whose worker is a known worker
    (and, if ``jobs`` is given, whose job is a known job).

    Repeated rows and pairs repeated under another id count once. The
    pairs are hash-partitioned by ``job`` before removing repeats: a crew
    has a handful of workers, so ``job`` spreads evenly (unlike ``worker``,
    where a foreman holds a large share), and the crew counts and joins on
    ``job`` that follow need no further shuffle. ``parts`` fixes their number.
    """
    pairs = executants.select("worker", "job").where(
        F.col("worker").isNotNull() & F.col("job").isNotNull()
    )
    pairs = pairs.join(workers.select(F.col("id").alias("worker")), "worker", "left_semi")
    if jobs is not None:
        pairs = pairs.join(jobs.select(F.col("id").alias("job")), "job", "left_semi")
    return (pairs.repartition(parts, "job") if parts else pairs.repartition("job")).distinct()


def crew_size(pairs: DataFrame) -> DataFrame:
    """``job, worker_count`` from distinct crew pairs (a partial aggregate,
    safe when one job or worker is very common)."""
    return pairs.groupBy("job").agg(F.count("*").alias("worker_count"))


def crew_size_per_job(executants: DataFrame, workers: DataFrame, jobs: DataFrame) -> DataFrame:
    """Number of distinct known workers on each known job that has crew."""
    return crew_size(crew_pairs(executants, workers, jobs)).select(
        F.col("job").alias("job_id"), "worker_count"
    )


def workers_by_full_name(workers: DataFrame, case_insensitive: bool = False) -> DataFrame:
    """``key, matches, worker_id`` per full name: how many workers hold it
    and, when exactly one does, that worker's id. Full names are matched
    exactly, or ignoring case only when ``case_insensitive``."""
    fn = full_name()
    key = F.lower(fn) if case_insensitive else fn
    return (
        workers.where(fn.isNotNull())
        .groupBy(key.alias("key"))
        .agg(F.count("*").alias("matches"), F.min("id").alias("min_id"))
        .select("key", "matches",
                F.when(F.col("matches") == 1, F.col("min_id")).alias("worker_id"))
    )


def resolve_name_lists(
    requests: DataFrame, id_col: str, list_col: str, workers: DataFrame
) -> DataFrame:
    """Turn JSON lists of full names into worker ids.

    One row per ``(id_col, position)`` with ``entry``, ``worker_id`` and
    ``status``: 'ok' (one exact match), 'unknown' (none), 'ambiguous'
    (several; no id), 'repeated' (its one match already matched at an
    earlier position; id kept). NULL text and ``[]`` give no rows; text
    that is not a JSON array of strings gives one 'bad_json' row with
    NULL position, entry and worker_id.
    """
    parsed = requests.select(id_col, list_col, name_list(list_col).alias("names"))
    bad = parsed.where(is_bad_list(list_col, F.col("names"))).select(
        id_col,
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("entry"),
        F.lit(None).cast("bigint").alias("worker_id"),
        F.lit("bad_json").alias("status"),
    )
    entries = parsed.select(id_col, F.posexplode("names").alias("position", "entry"))
    names = workers_by_full_name(workers)
    matched = entries.join(names, entries["entry"] == names["key"], "left").select(
        id_col, "position", "entry", F.coalesce("matches", F.lit(0)).alias("matches"), "worker_id"
    )
    first_pos = F.min("position").over(Window.partitionBy(id_col, "worker_id"))
    status = (
        F.when(F.col("matches") == 0, "unknown")
        .when(F.col("matches") > 1, "ambiguous")
        .when(F.col("position") > first_pos, "repeated")
        .otherwise("ok")
    )
    good = matched.select(id_col, F.col("position").cast("int"), "entry", "worker_id",
                          status.alias("status"))
    return good.unionByName(bad)


def distinct_requests(requests: DataFrame, id_col: str = "request_id") -> DataFrame:
    """Requests delivered more than once are identical copies: keep one."""
    return requests.dropDuplicates([id_col])


def resolve_crew(job_requests: DataFrame, workers: DataFrame) -> DataFrame:
    """Resolve each job request's crew list (see :func:`resolve_name_lists`)."""
    return resolve_name_lists(distinct_requests(job_requests), "request_id", "crew", workers)


CREW_SIZE_PER_JOB_SQL = """
SELECT e.job AS job_id, count(DISTINCT e.worker) AS worker_count
FROM executants e
WHERE e.worker IN (SELECT id FROM workers) AND e.job IN (SELECT id FROM jobs)
GROUP BY e.job
"""

RESOLVE_CREW_SQL = """
WITH r AS (SELECT DISTINCT request_id, crew FROM job_requests WHERE crew IS NOT NULL),
p AS (
  SELECT request_id, CASE WHEN json_valid(crew) THEN json_type(crew) END AS jt,
    CASE WHEN json_valid(crew) THEN json_type(crew, '$[*]') END AS et,
    CASE WHEN json_valid(crew) THEN json_extract_string(crew, '$[*]') END AS names
  FROM r
),
p2 AS (SELECT *, (jt IS NOT DISTINCT FROM 'ARRAY'
                  AND coalesce(list_bool_and(list_transform(et, lambda x: x = 'VARCHAR')), true)) AS good FROM p),
e AS (SELECT request_id, unnest(names) AS entry, CAST(unnest(range(len(names))) AS INT) AS position
      FROM p2 WHERE good),
w AS (SELECT name || ' ' || surname AS fn, count(*) AS n, min(id) AS id FROM workers
      WHERE name IS NOT NULL AND surname IS NOT NULL GROUP BY 1),
m AS (SELECT e.request_id, e.position, e.entry, coalesce(w.n, 0) AS n,
        CASE WHEN w.n = 1 THEN w.id END AS worker_id FROM e LEFT JOIN w ON w.fn = e.entry)
SELECT request_id, position, entry, worker_id,
  CASE WHEN n = 0 THEN 'unknown' WHEN n > 1 THEN 'ambiguous'
       WHEN position > min(position) OVER (PARTITION BY request_id, worker_id) THEN 'repeated'
       ELSE 'ok' END AS status
FROM m
UNION ALL
SELECT request_id, NULL, NULL, NULL, 'bad_json' FROM p2 WHERE NOT good
"""

"""Materials and job pricing.

A job is priced once it has a materials row. The price depends on the
job type's id, not its name:

* 1 (mount): the tariff, plus ``extra_camera_price`` for each camera
  above ``included_cameras``;
* 2 (demount) and 4 (registrator): the tariff;
* 3 (camera): the tariff times the number of cameras;
* any other type: NULL, left for manual pricing.

A NULL camera count gives a NULL price for types 1 and 3. Cable lengths
never affect the price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbooks.functions.dims import bounded_broadcast
from crewbooks.sources.schemas import MONEY

LENGTH_COLUMNS = ("utp", "av", "power_cable", "corrugated", "cable_channel")
SMALLINT_MIN, SMALLINT_MAX = -32768, 32767
INCLUDED_CAMERAS = 8
EXTRA_CAMERA_PRICE = 1000


def length_sum(prefix: str = "") -> Column:
    """Sum of the five cable lengths as an exact int (widened before adding,
    so two lengths near 32767 cannot overflow); NULL if any is NULL."""
    total = None
    for c in LENGTH_COLUMNS:
        term = F.col(prefix + c).cast("int")
        total = term if total is None else total + term
    return total


def material_length(expendables: DataFrame) -> DataFrame:
    """Each materials row with its cable total and whether the total fits
    the small-integer column it is stored in."""
    s = length_sum()
    return expendables.select(
        "id",
        "job_id",
        s.alias("length_sum"),
        s.between(SMALLINT_MIN, SMALLINT_MAX).alias("in_range"),
    )


def materials_rows(expendables: DataFrame) -> DataFrame:
    """The materials row of each job: its lowest-id expendables row.

    Each column is taken with ``min_by(column, id)``, which keeps NULLs
    and runs as a hash aggregate combined map-side, so it needs neither a
    per-job sort nor a join back to the table.
    """
    cols = list(LENGTH_COLUMNS) + ["camera"]
    return (
        expendables.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.min("id").alias("id"), *[F.min_by(c, "id").alias(c) for c in cols])
    )


def price_rule(
    type_id: Column,
    tariff: Column,
    camera: Column,
    included_cameras: int = INCLUDED_CAMERAS,
    extra_camera_price: int = EXTRA_CAMERA_PRICE,
) -> Column:
    """The tariff rules as one ``CASE`` expression (see module docstring).

    For a NULL camera count the ``<=`` test is unknown, so the mount branch
    falls to the arithmetic branch, which gives NULL, as intended.
    """
    cam = camera.cast("int")
    mount = F.when(cam <= included_cameras, tariff).otherwise(
        tariff + F.lit(extra_camera_price) * (cam - included_cameras)
    )
    return (
        F.when(type_id == 1, mount)
        .when(type_id.isin(2, 4), tariff)
        .when(type_id == 3, tariff * cam)
        .otherwise(F.lit(None))
        .cast(MONEY)
    )


def priced_jobs(
    jobs: DataFrame,
    expendables: DataFrame,
    job_types: DataFrame,
    included_cameras: int = INCLUDED_CAMERAS,
    extra_camera_price: int = EXTRA_CAMERA_PRICE,
) -> DataFrame:
    """Jobs with a known type and a materials row, with the job's columns,
    its type name, materials row, cable total and price, in one pass."""
    types = bounded_broadcast(job_types.select(
        F.col("id").alias("types"), F.col("name").alias("type_name"), F.col("cost").alias("tariff")
    ))
    m = materials_rows(expendables)
    j = jobs.withColumnRenamed("id", "job_id")
    return (
        j.join(types, "types")
        .join(m.drop("id"), "job_id")
        .withColumn("length_sum", length_sum())
        .withColumn(
            "cost",
            price_rule(F.col("types"), F.col("tariff"), F.col("camera"),
                       included_cameras, extra_camera_price),
        )
    )


def price_jobs(
    jobs: DataFrame,
    expendables: DataFrame,
    job_types: DataFrame,
    included_cameras: int = INCLUDED_CAMERAS,
    extra_camera_price: int = EXTRA_CAMERA_PRICE,
) -> DataFrame:
    """Price every job whose type is known and that has a materials row.

    Returns ``job_id bigint, cost decimal(11,2)``, one row per such job.
    """
    return priced_jobs(jobs, expendables, job_types, included_cameras, extra_camera_price).select(
        "job_id", "cost"
    )


PRICE_JOBS_SQL = """
WITH m AS (
  SELECT job_id, arg_min_null(camera, id) AS camera FROM expendables
  WHERE job_id IS NOT NULL GROUP BY job_id
)
SELECT j.id AS job_id,
  CAST(CASE
    WHEN j.types = 1 THEN CASE WHEN m.camera <= 8 THEN t.cost
                               ELSE t.cost + 1000 * (m.camera - 8) END
    WHEN j.types IN (2, 4) THEN t.cost
    WHEN j.types = 3 THEN t.cost * m.camera
    ELSE NULL END AS DECIMAL(11,2)) AS cost
FROM jobs j JOIN job_types t ON j.types = t.id JOIN m ON m.job_id = j.id
"""

MATERIAL_LENGTH_SQL = """
SELECT id, job_id,
  CAST(utp AS INT) + av + power_cable + corrugated + cable_channel AS length_sum,
  (CAST(utp AS INT) + av + power_cable + corrugated + cable_channel) BETWEEN -32768 AND 32767 AS in_range
FROM expendables
"""

# Prices of all jobs, as a DuckDB common table expression named ``costs``.
COSTS_CTE_SQL = """
m AS (
  SELECT job_id, arg_min_null(camera, id) AS camera,
    arg_min_null(CAST(utp AS INT) + av + power_cable + corrugated + cable_channel, id) AS length_sum
  FROM expendables WHERE job_id IS NOT NULL GROUP BY job_id
), costs AS (
  SELECT j.id AS job_id,
    CAST(CASE WHEN j.types = 1 THEN CASE WHEN m.camera <= 8 THEN t.cost ELSE t.cost + 1000 * (m.camera - 8) END
              WHEN j.types IN (2, 4) THEN t.cost WHEN j.types = 3 THEN t.cost * m.camera END AS DECIMAL(11,2)) AS cost
  FROM jobs j JOIN job_types t ON j.types = t.id JOIN m ON m.job_id = j.id
)"""

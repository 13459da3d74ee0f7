"""Large tables keep enough partitions, whatever their compressed size."""

from __future__ import annotations

from pyspark.sql import functions as F

from crewbooks.functions import spread
from crewbooks.plans.books import Books


def test_no_task_gets_too_many_crew_rows(spark, monkeypatch):
    monkeypatch.setattr(spread, "SMALL", 1000)
    monkeypatch.setattr(spread, "TASK_ROWS", 1000)
    crew = spark.range(20_000).select("id", (F.col("id") % 7).alias("worker"), F.col("id").alias("job"))
    pairs = Books({"executants": crew, "workers": spark.range(7)}).pairs
    rows = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(rows) == 20_000 and max(rows) < 2000


ADVISORY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_a_size_set_by_the_session_stays(spark):
    spark.conf.set(ADVISORY, "8m")
    try:
        with spread.small_tasks(spark):
            assert spark.conf.get(ADVISORY) == "8m"
        assert spark.conf.get(ADVISORY) == "8m"
    finally:
        spark.conf.unset(ADVISORY)

"""Reading and writing the books as Parquet tables.

A data folder holds one ``<name>.parquet`` file or folder per table. Every
read uses the declared schema, so a scan reads only the columns a plan
needs and filters reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from crewbooks.sources.schemas import schema_of

# The five tables a bulk load brings in, in load order (parents first).
LOADED_TABLES = ("job_types", "workers", "jobs", "expendables", "executants")
# Every stored input table.
INPUT_TABLES = LOADED_TABLES + (
    "job_requests",
    "month_requests",
    "price_changes",
    "wage_changes",
)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base_dir, name))


def load_tables(
    spark: SparkSession, base_dir: str, names: tuple[str, ...] | list[str] = INPUT_TABLES
) -> dict[str, DataFrame]:
    """Read several tables into a name -> DataFrame mapping (lazily)."""
    return {n: read_table(spark, base_dir, n) for n in names}


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> None:
    """Write ``df`` as Parquet at ``path``; by default a path that already
    exists is an error, so nothing that was there is ever replaced."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)

"""Named views over the books, as the office reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Names under which the two standing views are registered.
OVERVIEW_VIEW = "general_view"
PAYROLL_VIEW = "monthly_wages_names"


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view and read it back by name, so the
    result is what ``SELECT * FROM name`` returns."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Register every table under its own name for SQL use."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)

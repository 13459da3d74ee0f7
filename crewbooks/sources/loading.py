"""Loading batches of rows that name only some columns.

Omitted columns take the table's declared default (0 for material
lengths and cameras, unpaid for jobs, the load time for timestamps); a
column given as NULL stays NULL, as with an ``INSERT`` that names it.
Text given for typed columns is converted with ``try_cast``, and rows
whose non-NULL text does not convert are set aside with the column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbooks.sources.schemas import schema_of

# Declared defaults of omitted columns, per table ("now" means the load time).
DEFAULTS = {
    "jobs": {"is_paid": False, "created_at": "now", "updated_at": "now"},
    "expendables": {"utp": 0, "av": 0, "power_cable": 0, "corrugated": 0, "cable_channel": 0, "camera": 0},
    "job_types": {"created_at": "now", "updated_at": "now"},
    "workers": {"created_at": "now", "updated_at": "now"},
    "wages": {},
    "monthly_wage": {"created_at": "now"},
    "logs": {"date_and_time": "now"},
}


def apply_defaults(rows: DataFrame, table: str, now) -> DataFrame:
    """Give ``rows`` every column of ``table``: omitted columns get their
    default (or NULL), given ones are converted to the declared type."""
    schema = schema_of(table)
    given = set(rows.columns)
    defaults = DEFAULTS.get(table, {})
    cols = []
    for f in schema.fields:
        if f.name in given:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            v = defaults[f.name]
            lit = F.lit(now) if v == "now" else F.lit(v)
            cols.append(lit.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def coercion_failures(rows: DataFrame, table: str, id_col: str = "id") -> DataFrame:
    """Given values that do not convert to their declared type:
    ``row_id, column_name, value``."""
    schema = schema_of(table)
    fails: list[Column] = []
    for f in schema.fields:
        if f.name in rows.columns:
            bad = F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()
            fails.append(F.when(bad, F.struct(F.lit(f.name).alias("column_name"),
                                              F.col(f.name).cast("string").alias("value"))))
    if not fails:
        return rows.sparkSession.createDataFrame([], "row_id string, column_name string, value string")
    rid = F.col(id_col).cast("string") if id_col in rows.columns else F.lit(None).cast("string")
    return rows.select(rid.alias("row_id"), F.explode(F.filter(F.array(*fails), lambda x: x.isNotNull())).alias("f")) \
        .select("row_id", "f.column_name", "f.value")


def load_rows(rows: DataFrame, table: str, now, first_id: int = 1) -> tuple[DataFrame, DataFrame]:
    """Rows ready to append to ``table`` and the conversion failures set
    aside. A row with any failure is not loaded; each row is judged on its
    own. Rows without an id get one from ``first_id`` on: unique and rising,
    with gaps."""
    schema = schema_of(table)
    fits = F.lit(True)
    for f in schema.fields:
        if f.name in rows.columns:
            fits = fits & (F.col(f.name).isNull() | F.col(f.name).try_cast(f.dataType).isNotNull())
    loaded = apply_defaults(rows.where(fits), table, now)
    if "id" in schema.names:
        loaded = loaded.withColumn("id", F.coalesce("id", F.monotonically_increasing_id() + first_id))
    return loaded, coercion_failures(rows, table)


def append(rows: DataFrame, path: str) -> None:
    """Append rows (already shaped by :func:`apply_defaults`) to a table."""
    rows.write.mode("append").parquet(path)

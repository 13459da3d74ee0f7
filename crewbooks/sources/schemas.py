"""Declared schemas of the stored and derived tables.

Money is ``decimal(11,2)``; timestamps carry no time zone. Reading with a
declared schema means no inference and lets the Parquet scan prune
columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(11, 2)
MONEY_SUM = T.DecimalType(21, 2)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "job_types": _struct(
        ("id", T.LongType()),
        ("name", T.StringType()),
        ("comment", T.StringType()),
        ("cost", MONEY),
        ("created_at", TS),
        ("updated_at", TS),
    ),
    "workers": _struct(
        ("id", T.LongType()),
        ("name", T.StringType()),
        ("surname", T.StringType()),
        ("phone", T.LongType()),
        ("created_at", TS),
        ("updated_at", TS),
    ),
    "jobs": _struct(
        ("id", T.LongType()),
        ("date", T.DateType()),
        ("address", T.StringType()),
        ("comment", T.StringType()),
        ("types", T.LongType()),
        ("is_paid", T.BooleanType()),
        ("created_at", TS),
        ("updated_at", TS),
    ),
    "expendables": _struct(
        ("id", T.LongType()),
        ("job_id", T.LongType()),
        ("utp", T.ShortType()),
        ("av", T.ShortType()),
        ("power_cable", T.ShortType()),
        ("corrugated", T.ShortType()),
        ("cable_channel", T.ShortType()),
        ("camera", T.ByteType()),
    ),
    "executants": _struct(
        ("id", T.LongType()),
        ("worker", T.LongType()),
        ("job", T.LongType()),
    ),
    "job_requests": _struct(
        ("request_id", T.LongType()),
        ("received_at", TS),
        ("date", T.DateType()),
        ("address", T.StringType()),
        ("comment", T.StringType()),
        ("type_name", T.StringType()),
        ("utp", T.IntegerType()),
        ("av", T.IntegerType()),
        ("power_cable", T.IntegerType()),
        ("corrugated", T.IntegerType()),
        ("cable_channel", T.IntegerType()),
        ("camera", T.IntegerType()),
        ("crew", T.StringType()),
    ),
    "month_requests": _struct(
        ("request_id", T.LongType()),
        ("received_at", TS),
        ("year", T.IntegerType()),
        ("month", T.StringType()),
        ("workers", T.StringType()),
    ),
    "price_changes": _struct(
        ("change_id", T.LongType()),
        ("changed_at", TS),
        ("address", T.StringType()),
        ("cost", MONEY),
    ),
    "wage_changes": _struct(
        ("change_id", T.LongType()),
        ("changed_at", TS),
        ("full_name", T.StringType()),
        ("address", T.StringType()),
        ("wage", MONEY),
    ),
    "hand_prices": _struct(
        ("price_id", T.LongType()),
        ("priced_at", TS),
        ("job_id", T.LongType()),
        ("cost", MONEY),
    ),
    # Derived tables.
    "costs": _struct(("job_id", T.LongType()), ("cost", MONEY)),
    "wages": _struct(
        ("worker_id", T.LongType()), ("job_id", T.LongType()), ("wage", MONEY)
    ),
    "monthly_wage": _struct(
        ("worker_id", T.LongType()),
        ("year", T.IntegerType()),
        ("month", T.StringType()),
        ("wage_month", MONEY),
        ("wage_for_bill", MONEY),
        ("created_at", TS),
    ),
    "logs": _struct(
        ("date_and_time", TS),
        ("error_code", T.StringType()),
        ("error_text", T.StringType()),
        ("table_name", T.StringType()),
        ("table_id", T.LongType()),
    ),
}


def schema_of(name: str) -> T.StructType:
    """Return the declared schema of table ``name``."""
    try:
        return SCHEMAS[name]
    except KeyError as exc:
        raise ValueError(f"unknown table {name!r}") from exc

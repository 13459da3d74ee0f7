"""Column helpers on odd inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from crewbooks.functions.calendar import month_name, month_number
from crewbooks.functions.text import fold, full_name, site_key


def test_site_key_merges_spacing_and_case(spark):
    # Addresses made up for the test.
    rows = [("  Elm Street 5 ",), ("elm\tstreet  5",), ("ELM STREET 5",), (None,), ("Улица  Ленина\t1",)]
    df = spark.createDataFrame(rows, "a string")
    keys = [r[0] for r in df.select(site_key("a")).collect()]
    assert keys[:3] == ["elm street 5"] * 3
    assert keys[3] is None and keys[4] == "улица ленина 1"


def test_full_name_and_fold(spark):
    df = spark.createDataFrame([("Ada", "North"), ("Ada", None), (" Ada", "NORTH")], "name string, surname string")
    got = [tuple(r) for r in df.select(full_name(), fold(full_name())).collect()]
    assert got == [("Ada North", "ada north"), (None, None), (" Ada NORTH", " ada north")]


def test_month_names_both_ways(spark):
    df = spark.createDataFrame([("2024-01-05",), ("2023-12-31",), (None,)], "d string").select(F.to_date("d").alias("d"))
    assert [r[0] for r in df.select(month_name("d")).collect()] == ["January", "December", None]
    m = spark.createDataFrame([("january",), ("FEBRUARY",), ("Sept",), (" may",), (None,)], "m string")
    assert [r[0] for r in m.select(month_number("m")).collect()] == [1, 2, None, None, None]

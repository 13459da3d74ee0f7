"""Run one named query over a data folder.

    python -m crewbooks job_overview /data/books --show 20
    python -m crewbooks close_month /data/books --out /data/reports/close_month.parquet
"""

from __future__ import annotations

import argparse
import inspect

from crewbooks.plans import catalog
from crewbooks.session import build_session


def query_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(catalog, inspect.isfunction)
        if f.__module__ == catalog.__name__ and not n.startswith("_")
    )


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="crewbooks", description="Run a named crewbooks query.")
    p.add_argument("query", choices=query_names())
    p.add_argument("data_dir", help="folder holding <table>.parquet for each table")
    p.add_argument("--out", help="write the result as Parquet to this new path")
    p.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    p.add_argument("--master", help="Spark master, e.g. local[8] (default: from spark-submit)")
    a = p.parse_args(argv)
    spark = build_session(a.master, app=f"crewbooks-{a.query}")
    df = getattr(catalog, a.query)(spark, a.data_dir)
    if a.out:
        df.write.mode("errorifexists").parquet(a.out)
    else:
        df.show(a.show, truncate=False)


if __name__ == "__main__":
    main()

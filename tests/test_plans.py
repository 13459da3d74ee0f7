"""Plan shape: no Python evaluation, no cartesian product, no window over
a whole fact table, and filters and columns pushed to the Parquet scan."""

from __future__ import annotations

import inspect
import re

import pytest

from crewbooks.plans import catalog

BATCH_QUERIES = [
    name for name, fn in inspect.getmembers(catalog, inspect.isfunction)
    if fn.__module__ == catalog.__name__ and not name.startswith("_") and not name.startswith("stream_")
    and name not in {"restrict_delete_types"}
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_is_jvm_only_and_pair_free(spark, sf0001, name):
    plan = plan_text(getattr(catalog, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    for spec in re.findall(r"Window \[[^\]]*\], \[([^\]]*)\]", plan):
        assert spec.strip(), "window without partition keys"


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    df = catalog.worker_period_total(spark, sf0001)
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date" in plan
    assert "ReadSchema: struct<id:bigint,date:date,types:bigint>" in plan

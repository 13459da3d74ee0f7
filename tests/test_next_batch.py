"""Loading a further batch into tables that hold rows."""

from __future__ import annotations

from collections import Counter

import pytest

from crewbooks.operators import next_batch
from crewbooks.sources.tables import LOADED_TABLES, load_tables

TYPES = ("mount", "demount", "camera", "registrator", "other_mount", "other_demount")
NEEDED = {"job_types": ("id", "name"), "workers": ("id", "name", "surname"), "jobs": ("id", "types"),
          "expendables": ("id", "job_id"), "executants": ("id", "worker", "job")}
LONGEST = {"job_types": {"comment": 255}, "workers": {"name": 100, "surname": 100}, "jobs": {"address": 100, "comment": 255}}
IDS = {"jobs": ("id", "types"), "expendables": ("id", "job_id"), "executants": ("id", "worker", "job")}
PARENTS = {"jobs": {"types": "job_types"}, "expendables": {"job_id": "jobs"}, "executants": {"job": "jobs", "worker": "workers"}}
KEYS = {"job_types": ("name",), "workers": ("phone",), "jobs": ("date", "address", "types"), "expendables": ("job_id",), "executants": ("worker", "job")}
LENGTHS = ("utp", "av", "power_cable", "corrugated", "cable_channel")


def keys(table, r):
    other = tuple(r[c].lower() if c == "address" and r[c] else r[c] for c in KEYS[table])
    return [k for k in ((("id"), r["id"]), other) if None not in k]


def in_domain(table, r):
    if any(r[c] is not None and len(r[c]) > n for c, n in LONGEST.get(table, {}).items()) or any(r[c] < 0 for c in IDS.get(table, ("id",))):
        return False
    if table == "job_types":
        return r["name"] in TYPES
    return table != "expendables" or None in (lengths := [r[c] for c in LENGTHS]) or -32768 <= sum(lengths) <= 32767


def one_by_one(stored, batch):
    """The same load, row by row in order of id."""
    refused, known = Counter(), {t: {r["id"] for r in stored[t]} for t in LOADED_TABLES}
    for t in LOADED_TABLES:
        old, new = {}, {}
        for r in stored[t]:
            for k in keys(t, r):
                old[k] = min(r["id"], old.get(k, r["id"]))
        for r in sorted(batch[t], key=lambda r: (r["id"] is None, r["id"] or 0)):
            held = None
            if any(r[c] is None for c in NEEDED[t]):
                reason = "required"
            elif not in_domain(t, r):
                reason = "domain"
            elif any(r[c] not in known[p] for c, p in PARENTS.get(t, {}).items()):
                reason = "unknown_parent"
            else:
                held = min((h[k] for h in (old,) for k in keys(t, r) if k in h), default=None)
                held = held if held is not None else min((new[k] for k in keys(t, r) if k in new), default=None)
                reason = "duplicate" if held is not None else None
            if reason:
                refused[t, r["id"], reason, held] += 1
            else:
                known[t].add(r["id"])
                new.update(dict.fromkeys(keys(t, r), r["id"]))
    return refused


def test_stored_rows_are_cut_down_before_they_are_shuffled(spark, sf0001):
    jobs = load_tables(spark, sf0001, ["jobs"])["jobs"]
    plan = next_batch.stored_holders(jobs, jobs.limit(3), "jobs")._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("LeftSemi, BuildRight") == 2 and "SortMergeJoin" not in plan.split("LeftSemi")[-1]

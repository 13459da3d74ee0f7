"""Pipelines that write tables: what they write, reruns, and cascades."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from crewbooks.operators import cascades, repricing
from crewbooks.plans import jobs
from crewbooks.plans.books import Books
from crewbooks.sources.schemas import SCHEMAS
from crewbooks.sources.tables import read_table
from tests.oracle import rows_of_spark

NOW = dt.datetime(2025, 1, 1)


def parquet(spark, path, name=None):
    return spark.read.parquet(path if name is None else os.path.join(path, f"{name}.parquet"))


def test_costing_writes_tables(spark, sf0001, scratch):
    b = jobs.run_costing(spark, sf0001, scratch)
    assert rows_of_spark(parquet(spark, scratch, "costs")) == rows_of_spark(b.costs)
    assert rows_of_spark(parquet(spark, scratch, "wages")) == rows_of_spark(b.wages)
    assert parquet(spark, scratch, "monthly_wage").count() == b.totals.count()
    assert spark.table("general_view").count() > 0


def test_bulk_load_is_repeatable(spark, odd, scratch):
    first = jobs.run_bulk_load(spark, odd, os.path.join(scratch, "a"))
    second = jobs.run_bulk_load(spark, odd, os.path.join(scratch, "b"))
    for name in first:
        assert rows_of_spark(parquet(spark, first[name])) == rows_of_spark(parquet(spark, second[name]))
    mats = parquet(spark, first["expendables"])
    assert "length_sum" in mats.columns
    raw = {n: read_table(spark, odd, n).count() for n in ("jobs", "executants")}
    q = parquet(spark, first["quarantine"])
    for n in raw:
        kept = parquet(spark, first[n]).count()
        assert kept + q.where(F.col("table_name") == n).count() == raw[n]
    # No accepted child names a rejected parent.
    ex, jb = parquet(spark, first["executants"]), parquet(spark, first["jobs"])
    assert ex.join(jb.select(F.col("id").alias("job")), "job", "left_anti").count() == 0


def test_ingest_rerun_and_repeat(spark, sf0001, scratch):
    reqs = read_table(spark, sf0001, "job_requests")
    h = jobs.run_ingest(spark, sf0001, scratch, reqs, NOW, run_id=0)
    out = rows_of_spark(h.read("outcomes"))
    n_requests = reqs.select("request_id").distinct().count()
    assert sum(out.values()) == n_requests
    jobs.run_ingest(spark, sf0001, scratch, reqs, NOW, run_id=0)      # the same run again
    assert rows_of_spark(h.read("outcomes")) == out
    jobs.run_ingest(spark, sf0001, scratch, reqs, NOW, run_id=1)      # the same requests again
    assert h.read("outcomes").count() == n_requests
    assert h.read("logs").count() == n_requests
    accepted = h.read("outcomes").where("accepted").count()
    assert h.read("jobs").count() == accepted
    assert h.read("expendables").count() == accepted


def test_close_month_rerun_refuses(spark, sf0001, scratch):
    reqs = read_table(spark, sf0001, "month_requests")
    h = jobs.run_close_month(spark, sf0001, scratch, reqs, NOW, run_id=0)
    ok = h.read().where("status = 'ok'").count()
    assert ok > 0 and h.monthly_t.read().count() == ok
    assert h.logs_t.read().count() == reqs.select("request_id").distinct().count()
    again = reqs.withColumn("request_id", F.col("request_id") + 1_000_000)
    jobs.run_close_month(spark, sf0001, scratch, again, NOW, run_id=1)
    second = h.read().where(F.col("request_id") >= 1_000_000)
    assert second.where("status = 'ok'").count() == 0
    assert second.where("status = 'already_closed'").count() >= ok


def test_incremental_second_run_adds_nothing(spark, sf0001, scratch):
    first = jobs.run_incremental(spark, sf0001, scratch, run_id=0)
    assert first[0] > 0 and first[1] > 0
    assert jobs.run_incremental(spark, sf0001, scratch, run_id=1) == (0, 0)


def test_delete_jobs_leaves_no_orphans(spark, sf0001, scratch):
    b = Books.read(spark, sf0001)
    ids = b["jobs"].where(F.col("date") < F.lit(dt.date(2020, 1, 1))).select("id")
    rep = {r.table_name: (r.rows_deleted, r.rows_left) for r in
           jobs.run_delete_jobs(spark, sf0001, scratch, ids).collect()}
    left = parquet(spark, scratch, "jobs").select(F.col("id").alias("_j"))
    gone = ids.select(F.col("id").alias("_j"))
    for name, col in cascades.JOB_CHILDREN.items():
        child = parquet(spark, scratch, name)
        assert child.join(gone, F.col(col) == F.col("_j"), "left_semi").count() == 0
        assert child.count() == rep[name][1]
    assert rep["jobs"][0] == ids.count() and left.count() == rep["jobs"][1]
    assert parquet(spark, scratch, "monthly_wage").count() == b.totals.count()


def test_rekey_refuses_collisions(spark, sf0001, scratch):
    t = {n: read_table(spark, sf0001, n) for n in ("jobs", "expendables", "executants")}
    top = t["jobs"].agg(F.max("id")).first()[0]
    clash = spark.createDataFrame([(int(top) - 1, int(top))], "old_id bigint, new_id bigint")
    out, ok = cascades.rekey_jobs(t, clash)
    assert not ok and out["executants"] is t["executants"]
    swap = spark.createDataFrame([(int(top), int(top) + 10)], "old_id bigint, new_id bigint")
    out, ok = cascades.rekey_jobs(t, swap)
    assert ok
    for n in t:
        assert out[n].count() == t[n].count()
    assert out["executants"].where(F.col("job") == top).count() == 0


def test_chain_resolution_brute_force(spark):
    mapping = [(5, 4), (4, 3), (3, 1), (9, 8), (20, 21), (21, 22), (22, 20), (30, 20), (40, 41)]
    df = spark.createDataFrame(mapping, "old_id bigint, new_id bigint")
    nxt = dict(mapping)

    def follow(x):
        seen, hops = set(), 0
        while x in nxt:
            if x in seen:
                return None, None
            seen.add(x)
            x, hops = nxt[x], hops + 1
        return x, hops

    want = {o: follow(o) for o, _ in mapping}
    got = {r.old_id: (r.final_id, r.hops) for r in cascades.resolve_chains(spark, df).collect()}
    assert got == want


def test_merge_workers(spark, scratch):
    # Workers and phone numbers made up for the test.
    t0 = dt.datetime(2021, 1, 1)
    workers = spark.createDataFrame(
        [(1, "A", "B", 7, t0, t0), (2, "C", "D", 7, t0, t0), (3, "E", "F", None, t0, t0)], SCHEMAS["workers"])
    crew = spark.createDataFrame([(1, 1, 10), (2, 2, 10), (3, 2, 11), (4, 3, 11), (5, 9, 12)],
                                 SCHEMAS["executants"])
    merged = cascades.merge_workers({"workers": workers, "executants": crew},
                                    cascades.phone_merge_map(workers))
    assert sorted(tuple(r) for r in merged["executants"].collect()) == [(1, 1, 10), (3, 1, 11), (4, 3, 11), (5, 9, 12)]
    assert sorted(r.id for r in merged["workers"].collect()) == [1, 3]


@pytest.mark.parametrize("name", ["restrict"])
def test_delete_types(spark, sf0001, scratch, name):
    ids = spark.createDataFrame([(5,), (6,), (7,)], "id bigint")
    rep = {r.type_id: r.status for r in jobs.run_delete_types(spark, sf0001, scratch, ids).collect()}
    assert rep[7] == "not_found"
    left = {r.id for r in parquet(spark, scratch, "job_types").collect()}
    for i in (5, 6):
        assert (i in left) == (rep[i] == "refused")


def test_corrections_write_stamped_tables(spark, sf001, scratch):
    built = dt.datetime(2024, 12, 31)
    paths = jobs.run_corrections(spark, sf001, scratch, built, NOW)
    b = Books.read(spark, sf001)
    costs = parquet(spark, paths["costs"])
    assert costs.count() == b.costs.count()
    changed = costs.where("changed")
    assert changed.where(F.col("updated_at") != F.lit(NOW)).count() == 0
    assert costs.where("NOT changed").where(F.col("updated_at") != F.lit(built)).count() == 0
    same = costs.alias("n").join(b.costs.alias("o"), "job_id").where(F.col("n.cost").eqNullSafe(F.col("o.cost")))
    assert same.where("n.changed").count() == 0
    rejected = parquet(spark, paths["rejected_changes"])
    assert rejected.where("kind = 'price'").count() > 0
    assert set(rejected.columns) >= {"change_id", "reason", "message", "kind"}
    wages = parquet(spark, paths["wages"])
    assert wages.count() == b.wages.count() and "last_change_id" in wages.columns


def test_ingest_writes_rejections_with_messages(spark, sf0001, scratch):
    reqs = read_table(spark, sf0001, "job_requests")
    h = jobs.run_ingest(spark, sf0001, scratch, reqs, NOW, run_id=0)
    rej = h.read("rejected")
    assert rej.count() == h.read("outcomes").where("NOT accepted").count()
    assert rej.where(F.col("message").isNull() | F.col("code").isNull()).count() == 0
    logs = h.read("logs")
    assert logs.where("error_code = 'NO ERROR' AND error_text = 'insert OK'").count() == \
        h.read("outcomes").where("accepted").count()


def test_delete_workers_leaves_no_orphans(spark, sf0001, scratch):
    b = Books.read(spark, sf0001)
    ids = b["workers"].where(F.col("surname").isNull() | (F.col("id") == 2)).select("id")
    rep = {r.table_name: r for r in jobs.run_delete_workers(spark, sf0001, scratch, ids).collect()}
    gone = ids.select(F.col("id").alias("_w"))
    for name, col in cascades.WORKER_CHILDREN.items():
        child = parquet(spark, scratch, name)
        assert child.join(gone, F.col(col) == F.col("_w"), "left_semi").count() == 0
        assert child.count() == rep[name].rows_left
    assert rep["executants"].rows_deleted > 0


def test_rekey_pipeline_keeps_counts(spark, sf0001, scratch):
    b = Books.read(spark, sf0001)
    mapping = b["jobs"].where(F.year("date") == 2019).select(
        F.col("id").alias("old_id"), (F.col("id") + F.lit(10**12)).alias("new_id"))
    assert jobs.run_rekey_jobs(spark, sf0001, scratch, mapping)
    assert parquet(spark, scratch, "jobs").count() == b["jobs"].count()
    assert parquet(spark, scratch, "wages").count() == b.wages.count()
    moved = parquet(spark, scratch, "costs").where(F.col("job_id") >= 10**12).count()
    assert moved == b.costs.join(mapping.select(F.col("old_id").alias("job_id")), "job_id", "left_semi").count()


def test_worker_and_type_ids_reach_every_table(spark, sf0001, scratch):
    b = Books.read(spark, sf0001)
    up = F.col("id").alias("old_id"), (F.col("id") + 10**12).cast("bigint").alias("new_id")
    taken = spark.range(1, 2).select(F.col("id").alias("old_id"), F.lit(2).cast("bigint").alias("new_id"))
    done = jobs.run_rekey_workers_and_types(spark, sf0001, scratch, b["workers"].select(*up), taken)
    assert done == {"workers": True, "job_types": False}
    ids = b["workers"].select(F.col("id").alias("_id"))
    for name, df in (("executants", b["executants"]), ("wages", b.wages), ("monthly_wage", b.totals)):
        col = cascades.WORKER_CHILDREN[name]
        out = parquet(spark, scratch, name)
        assert out.count() == df.count()
        assert out.where(F.col(col) > 10**12).count() == df.join(ids, F.col(col) == F.col("_id"), "left_semi").count()
        assert out.join(ids, F.col(col) == F.col("_id"), "left_semi").count() == 0
    assert rows_of_spark(parquet(spark, scratch, "jobs")) == rows_of_spark(b["jobs"])


def test_new_materials_change_only_their_job(spark, sf0001):
    b = Books.read(spark, sf0001)
    job = b.costs.join(b["jobs"].where("types = 3").select(F.col("id").alias("job_id")), "job_id").join(
        b.wages.select("job_id"), "job_id", "left_semi").where("cost > 0").orderBy("job_id").first()
    last = b["expendables"].where(F.col("job_id") == job.job_id).limit(1).withColumns(
        {"id": F.lit(10**15).cast("bigint"), "camera": F.lit(100).cast("tinyint")})
    materials = b["expendables"].where("job_id is not null").dropDuplicates(["job_id"]).unionByName(last)
    out = repricing.reprice_updated_jobs(b["jobs"], materials, b["job_types"], b.pairs)
    row = out.first()
    assert out.count() == 1 and row.job_id == job.job_id and row.changed
    costs, wages = repricing.apply_new_prices(b.costs, b.wages, out)
    assert rows_of_spark(costs.exceptAll(b.costs)) == rows_of_spark(out.select("job_id", F.col("new_cost").alias("cost")))
    moved = wages.exceptAll(b.wages).collect()
    assert len(moved) == row.worker_count and {r.wage for r in moved} == {row.new_wage}


def test_merge_pipeline_moves_pay(spark, sf0001, scratch):
    b = Books.read(spark, sf0001)
    mapping = cascades.phone_merge_map(b["workers"])
    paths = jobs.run_merge_workers(spark, sf0001, scratch)
    olds = mapping.select(F.col("old_id").alias("_o"))
    for name, col in (("workers", "id"), ("executants", "worker"), ("wages", "worker_id"), ("monthly_wage", "worker_id")):
        df = parquet(spark, paths[name])
        assert df.join(olds, F.col(col) == F.col("_o"), "left_semi").count() == 0
    before = b.wages.agg(F.sum("wage")).first()[0]
    after = parquet(spark, paths["wages"]).agg(F.sum("wage")).first()[0]
    assert before == after


def test_tables_registered_for_sql(spark, sf0001):
    from crewbooks.plans.views import register_tables
    b = Books.read(spark, sf0001)
    register_tables(spark, {"jobs": b["jobs"], "costs": b.costs})
    n = spark.sql("SELECT count(*) FROM jobs j JOIN costs c ON c.job_id = j.id").first()[0]
    assert n == b.costs.count()

"""Approximate statistics within their stated error, and the price
suggestions against held-out manual prices."""

from __future__ import annotations

from pyspark.sql import functions as F

from crewbooks.operators import suggest
from crewbooks.plans import catalog
from crewbooks.plans.books import Books
from crewbooks.sources.tables import read_table


def test_busiest_workers(spark, sf001):
    b = Books.read(spark, sf001)
    per = b.known_pairs.groupBy("worker").count().collect()
    total = sum(r["count"] for r in per)
    exact = {r.worker: r["count"] / total for r in per}
    got = {r.worker_id: r.share for r in catalog.approx_busiest_workers(spark, sf001).collect()}
    assert all(w in got for w, s in exact.items() if s >= 0.01)
    assert all(exact[w] >= 0.009 and abs(s - exact[w]) <= 0.001 for w, s in got.items())


def test_quantiles_rank_error(spark, sf001):
    b = Books.read(spark, sf001)
    costs = {}
    for r in b.priced.where(F.col("cost").isNotNull()).select("type_name", "cost").collect():
        costs.setdefault(r.type_name, []).append(r.cost)
    for r in catalog.approx_price_quantiles_by_type(spark, sf001).collect():
        vals = sorted(costs[r.type_name])
        n = len(vals)
        assert r.priced_jobs == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_suggestions_beat_the_median_of_the_type(spark, data_root):
    b = Books.read(spark, f"{data_root}/sf0.1")
    by_hand = read_table(spark, f"{data_root}/sf0.1", "hand_prices")
    held = F.pmod(F.xxhash64("job_id", F.lit("test")), F.lit(4)) == 0
    featured = suggest.with_features(b.priced, b.pairs)
    known = suggest.examples(featured, by_hand.where(~held))
    rows = suggest.suggest(featured, suggest.learn(known)).join(by_hand.where(held & (F.col("cost") >= 0)), "job_id")
    medians = {r[0]: r[1] for r in known.groupBy("types").agg(F.median("y")).collect()}
    types = b["jobs"].select(F.col("id").alias("job_id"), "types")
    scored = [(r.types, float(r.cost), float(r.suggested_cost), float(r.typical_error)) for r in rows.join(types, "job_id").collect()]
    for kind in (5, 6):  # the types priced by hand
        some = [r for r in scored if r[0] == kind]
        error = sum(abs(y - x) for _, y, x, _ in some) / len(some)
        assert len(some) > 500 and error < 0.6 * sum(abs(y - medians[kind]) for _, y, *_ in some) / len(some)
        assert 0.7 < error / (sum(e for *_, e in some) / len(some)) < 1.4  # the error stated
    assert all(x >= 0 for _, _, x, _ in scored)


def test_suggestions_without_examples(spark, sf0001):
    b = Books.read(spark, sf0001)
    featured = suggest.with_features(b.priced, b.pairs)
    none = read_table(spark, sf0001, "hand_prices").limit(0)
    out = suggest.suggest(featured, suggest.learn(suggest.examples(featured, none)))
    assert out.count() == b.priced.count() and out.where("samples <> 0 OR suggested_cost IS NOT NULL").count() == 0

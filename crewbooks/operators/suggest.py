"""Suggested prices for jobs whose price is missing.

The tariff can't price some job types, nor jobs with an unknown camera count.
The office prices many of those by hand. From these examples a linear
regression for each job type learns what a job costs by its cable lengths,
cameras and crew, and suggests prices for the rest.

Only sums of products are gathered, a row for each type, so any number of
examples makes the same small model. Large jobs vary by larger amounts, so a
second fit weighs each example by its expected price. A fifth of the examples is
kept out of a trial fit to state the typical error.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbooks.functions.dims import bounded_broadcast
from crewbooks.operators.crew import crew_size
from crewbooks.operators.pricing import LENGTH_COLUMNS, SMALLINT_MAX
from crewbooks.sources.schemas import MONEY

FEATURES = ("one", *LENGTH_COLUMNS, "camera", "crew")
#: So many examples without any influence of the features are added for each
#: type, which keeps the suggestions of rare types near their mean price.
CAUTION = 5


def with_features(priced: DataFrame, pairs: DataFrame) -> DataFrame:
    """``priced`` jobs with their :data:`FEATURES` as ``f_<name>``; what is
    NULL or negative counts as 0, an impossible cable total as none."""
    sized = priced.join(crew_size(pairs).select(F.col("job").alias("job_id"), F.col("worker_count").alias("crew")), "job_id", "left")
    possible = F.coalesce(F.col("length_sum") <= SMALLINT_MAX, F.lit(True))
    values = {"one": F.lit(1.0)}
    for name in FEATURES[1:]:
        value = F.greatest(F.coalesce(F.col(name), F.lit(0)), F.lit(0)).cast("double")
        values[name] = F.when(possible, value).otherwise(0.0) if name in LENGTH_COLUMNS else value
    return sized.withColumns({f"f_{n}": v for n, v in values.items()})


def examples(featured: DataFrame, hand_prices: DataFrame) -> DataFrame:
    """Jobs priced by hand with their last price ``y`` that is an amount;
    ``kept_out`` marks a fifth of them."""
    last = hand_prices.where("cost >= 0").groupBy("job_id").agg(F.max_by("cost", "price_id").cast("double").alias("y"))
    return featured.join(last, "job_id").select("types", "y", (F.pmod(F.xxhash64("job_id"), F.lit(5)) == 0).alias("kept_out"), *[f"f_{n}" for n in FEATURES])


def _expected(rows: DataFrame, fits: dict[int, np.ndarray]) -> DataFrame:
    """``rows`` with the price ``expected`` from the ``fits`` of their types."""
    names = [f"c_{n}" for n in FEATURES]
    table = rows.sparkSession.createDataFrame(
        [(k, *map(float, c)) for k, c in fits.items()], ", ".join(["types long", *(f"{n} double" for n in names)]))
    price: Column = F.lit(0.0)
    for n in FEATURES:
        price = price + F.col(f"f_{n}") * F.col(f"c_{n}")
    return rows.join(bounded_broadcast(table), "types", "left").withColumn("expected", price).drop(*names)


def _fit(rows: DataFrame, weight: Column) -> tuple[dict[int, np.ndarray], dict[int, np.ndarray], dict[int, int]]:
    """Coefficients by type without the examples kept out, those from all
    examples, and the number of examples."""
    f, size = [F.col(f"f_{n}") for n in FEATURES], len(FEATURES)
    w = rows.withColumn("_w", weight)
    sums = [F.sum(F.col("_w") * a * b) for i, a in enumerate(f) for b in f[i:]] + [F.sum(F.col("_w") * a * F.col("y")) for a in f]
    parts: dict[int, list] = {}
    for r in w.groupBy("types", "kept_out").agg(F.count("*"), *sums).collect():
        parts.setdefault(r[0], []).append((r[1], r[2], np.array(r[3:])))

    def solved(found: list) -> np.ndarray:
        n, total = sum(p[1] for p in found), sum(p[2] for p in found)
        a = np.zeros((size, size))
        a[np.triu_indices(size)] = total[:-size]
        a = a + np.triu(a, 1).T
        a[np.arange(1, size), np.arange(1, size)] *= 1 + CAUTION / n
        return np.linalg.lstsq(a, total[-size:], rcond=None)[0]

    trial = {k: solved([p for p in v if not p[0]]) for k, v in parts.items() if not all(p[0] for p in v)}
    return trial, {k: solved(v) for k, v in parts.items()}, {k: sum(p[1] for p in v) for k, v in parts.items()}


def learn(rows: DataFrame) -> tuple[dict[int, np.ndarray], dict[int, float], dict[int, int]]:
    """From :func:`examples`: coefficients, typical relative error (where
    examples could be kept out) and number of examples, by job type."""
    first, all_first, _ = _fit(rows, F.lit(1.0))
    # At least a tenth of what the type costs on average, lest small jobs rule.
    least = F.greatest(F.col("expected"), F.col("_mean") / 10, F.lit(1.0))
    means = bounded_broadcast(rows.groupBy("types").agg(F.avg("y").alias("_mean")))
    weighed = _expected(rows, {**all_first, **first}).join(means, "types")
    trial, final, n = _fit(weighed, 1 / (least * least))
    missed = _expected(rows.where("kept_out"), trial).where("expected > 0").groupBy("types").agg(F.avg(F.abs(F.col("y") - F.col("expected")) / F.col("expected")))
    return final, {r[0]: r[1] for r in missed.collect()}, n


def suggest(featured: DataFrame, model: tuple[dict, dict, dict]) -> DataFrame:
    """Each job with its ``suggested_cost``, the ``typical_error`` of such a
    suggestion and the number of ``samples`` it rests on. A job whose type nobody
    has priced by hand has no suggestion."""
    fits, errors, n = model
    about = featured.sparkSession.createDataFrame([(k, errors.get(k), n[k]) for k in fits], "types long, _error double, samples long")
    out = _expected(featured, fits).join(bounded_broadcast(about), "types", "left")
    price = F.greatest(F.col("expected"), F.when(F.col("expected").isNotNull(), F.lit(0.0)))
    return out.select("job_id", "type_name", "camera", "length_sum", price.cast(MONEY).alias("suggested_cost"),
                      (price * F.col("_error")).cast(MONEY).alias("typical_error"), F.coalesce("samples", F.lit(0)).alias("samples"))

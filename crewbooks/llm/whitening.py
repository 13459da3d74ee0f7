"""Whitening embeddings with components found by contour integration.

Vectors are rounded to whole numbers, so equal ones can be counted once and
sums are exact. Spark adds up the covariance of the distinct vectors; its
leading components come from :func:`components`:

1. counts of eigenvalues above a point (the inertia of the shifted matrix)
   split the spectrum into intervals that hold a few eigenvalues each;
2. for each interval, solves with the shifted covariance at complex points of
   a circle around it, added up by quadrature, leave little but the wanted
   eigenvectors of any starting block;
3. a Rayleigh-Ritz step extracts them. Steps 2 and 3 repeat until the
   residuals are at rounding level;
4. the number found must equal the counted one, else the block is widened.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbooks.llm.stored import stored

#: Vector entries are taken in steps of 1 / STEPS and moved up by SHIFT.
STEPS, SHIFT = 64, 1_000_000
POINTS = 8  # of the quadrature, on a half circle
FEW = 8  # eigenvalues an interval may hold before it is split
ROUNDING = 2.0**-52


# -- Eigenvectors --------------------------------------------------------------


def tridiagonal(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the
    eigenvalues of the symmetric ``v``, by reflections."""
    a = v.copy()
    for k in range(len(a) - 2):
        u = a[k + 1 :, k].copy()
        u[0] += np.copysign(np.linalg.norm(u), u[0])
        size = u @ u
        if size:
            a[k + 1 :] -= np.outer(u, (2 / size) * (u @ a[k + 1 :]))
            a[:, k + 1 :] -= np.outer(a[:, k + 1 :] @ u, (2 / size) * u)
    return np.diag(a).copy(), np.diag(a, 1) ** 2


def count_above(diagonal: np.ndarray, squares: np.ndarray, point: float) -> int:
    """How many eigenvalues are above ``point``: the positive pivots of the
    matrix shifted by it."""
    tiny = np.finfo(float).tiny / ROUNDING
    above, pivot = 0, 1.0
    for d, s in zip(diagonal - point, np.concatenate(([0.0], squares)), strict=True):
        pivot = d - s / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def projected(v: np.ndarray, block: np.ndarray, low: float, high: float) -> np.ndarray:
    """``block`` with all but its eigenvectors between ``low`` and ``high`` damped."""
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    middle, radius = (low + high) / 2, (high - low) / 2
    out = np.zeros_like(block)
    for node, weight in zip(nodes, weights, strict=True):
        turn = radius * np.exp(0.5j * np.pi * (node + 1))
        out += weight / 2 * (turn * np.linalg.solve((middle + turn) * np.eye(len(v)) - v, block)).real
    return out


def ritz(v: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best eigenvalues and eigenvectors of ``v`` within the span of ``block``."""
    basis = np.linalg.qr(block)[0]
    values, turns = np.linalg.eigh(basis.T @ v @ basis)
    return values, basis @ turns


def between(v: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The ``count`` eigenvectors of ``v`` with eigenvalues between ``low`` and ``high``."""
    scale = np.linalg.norm(v)
    width = min(len(v), 2 * count + 4)
    while True:
        vectors = np.random.default_rng(width).standard_normal((len(v), width))
        for _ in range(12):
            values, vectors = ritz(v, projected(v, vectors, low, high))
            found = np.argsort(np.abs(values - (low + high) / 2), kind="stable")[:count]
            errors = np.linalg.norm(v @ vectors[:, found] - vectors[:, found] * values[found], axis=0)
            inside = np.abs(values[found] - (low + high) / 2) <= (high - low) / 2 + 16 * ROUNDING * scale
            if inside.all() and errors.max() <= 16 * ROUNDING * scale:
                return vectors[:, found]
        if width == len(v):  # the block spans everything, so none can be missing
            return vectors[:, found]
        width = min(len(v), 2 * width)


def components(v: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest ``most`` eigenvalues of the covariance ``v``, falling, and
    their unit eigenvectors as columns. Eigenvalues that are zero but for
    rounding have no component."""
    top = np.abs(v).sum(axis=1).max(initial=0.0)
    none = np.zeros(0), np.zeros((len(v), 0))
    if not top:
        return none
    spectrum = tridiagonal(v)
    floor = top * len(v) * ROUNDING
    wanted = min(most, count_above(*spectrum, floor))
    todo, found = [(floor, top * (1 + 1e-9), 0)], []
    while todo and sum(x.shape[1] for x in found) < wanted:
        low, high, over = todo.pop()
        count = count_above(*spectrum, low) - over
        middle = (low + high) / 2
        if count > FEW and high - low > 1e-9 * top:
            todo += [(low, middle, count_above(*spectrum, middle)), (middle, high, over)]
        elif count:
            found.append(between(v, low, high, count))
    if not found:
        return none
    # Once more together, so that all are at right angles across intervals.
    values, vectors = ritz(v, np.concatenate(found, axis=1))
    return values[::-1][:wanted], vectors[:, ::-1][:, :wanted]


# -- Over rows -------------------------------------------------------------------


def added_up(rows: DataFrame, size: int, work, kind: str) -> np.ndarray:
    """The sum over all rows of the ``size`` numbers that ``work`` makes from a
    matrix of whole-numbered vectors. Each task adds up its own first."""

    def run(batches):
        total = np.zeros(size, np.int64 if kind == "long" else np.float64)
        for batch in batches:
            if batch.num_rows:
                total += work(matrix(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], names=["place", "value"])

    out = np.zeros(size, np.int64 if kind == "long" else np.float64)
    for r in rows.mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toLocalIterator():
        out[r.place] = r.value
    return out


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def whole_numbered(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has finite entries only, with it as whole numbers ``x``."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT)
    return rows.where(F.col(vector).isNotNull() & finite & (F.size(vector) > 0)).withColumn("x", x)


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", most: int = 16) -> DataFrame:
    """The whitened values of every row: ``key``, ``component`` (from 1),
    ``n`` distinct vectors, ``deviation`` from their mean (n squared times the
    squared distance), ``whitened``, the share of variance ``explained`` by
    the component, and ``identity_error``, by how much the whitened values'
    covariance misses the identity at most.

    Rows with a null or empty vector, or with null or non-finite entries, have
    no result, nor have vectors of another length than most (of the longer, if
    two lengths are equally frequent). Equal vectors count once in the mean
    and the covariance; each row gets its values all the same, repeated keys
    too. Dimensions or directions without variance have no component, so there
    may be fewer than ``most``, and none for a single distinct vector. An
    empty table gives no rows. Other columns are not carried.
    """
    given = whole_numbered(rows.select(F.col(key).alias("key"), F.col(vector).alias("v")), "v").select("key", "x")
    lengths = given.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    d = lengths.d if lengths else 0
    given = given.where(F.size("x") == d)
    fit = stored(given.select("x").distinct(), "distinct_vectors")

    sums = added_up(fit, d + 1, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    n, sums = int(sums[-1]), sums[:-1]
    # Centred on the nearest whole numbers, products and their sums are exact.
    centre = (sums + n // 2) // max(n, 1)
    rest = (sums - n * centre) / max(n, 1)

    def products(x):
        x = (x - centre).astype(float)
        return (x.T @ x).ravel()

    v = added_up(fit, d * d, products, "double").reshape(d, d) / max(n, 1) - np.outer(rest, rest)
    values, vectors = components(v, most)
    k = len(values)
    turn = vectors / np.sqrt(values)

    def whitened(x):
        return ((x * n - sums) / n) @ turn

    def moments(x):
        w = whitened(x)
        return np.append((w.T @ w).ravel(), w.sum(axis=0))

    got = added_up(fit, k * k + k, moments, "double") / max(n, 1) if k else np.zeros(0)
    means = got[k * k :]
    error = float(np.abs(got[: k * k].reshape(k, k) - np.outer(means, means) - np.eye(k)).max(initial=0.0))
    explained = values / np.trace(v) if k else values

    def run(batches):
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            x = matrix(batch.column(1))
            rows = len(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(rows), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                 pa.array(np.full(rows * k, n)), deviations(x, n, sums).take(pa.array(np.repeat(np.arange(rows), k))),
                 pa.array(whitened(x).ravel()), pa.array(np.tile(explained, rows)), pa.array(np.full(rows * k, error))],
                names=["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    fields = f"key {given.schema['key'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    return given.mapInArrow(run, fields).withColumnRenamed("key", key)


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum over dimensions of (n*x - S)**2 for each row, exact at any size."""
    apart = x * n - sums
    if (apart.astype(float) ** 2).sum(axis=1).max() < 2.0**62:
        return pa.array((apart * apart).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(int(a) ** 2 for a in row)) for row in apart], pa.decimal128(38, 0))

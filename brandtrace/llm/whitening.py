"""Whiten embeddings: turn them so that their main directions have variance one and don't correlate.

Entries are first put on a grid, so sums are exact and reruns agree to the last bit.
Means and covariance are taken over the distinct vectors, in parallel; only matrices
of the embeddings' dimension reach the driver. There a quick single-precision
eigensolver gives a first guess, which a few matrix products in double precision
correct. Directions whose eigenvalues are too close to be told apart are solved
among themselves.

Vectors that are missing or hold missing or infinite entries are left out, as are
those of another length than most. Repeated vectors count once for the covariance and
are all whitened. Directions without variance can't be whitened and are left out.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandtrace.llm import common

GRID = 256  # steps per unit
FURTHEST = 2.0 ** 32  # steps; entries further out count as this, so sums stay exact
COMPONENTS = 4
CLOSE = 1e-8  # eigenvalues nearer than this share of the largest are solved together
MAX_STEPS = 8  # each correction doubles the right digits


@dataclass
class Whitening:
    count: int              # distinct vectors
    sums: np.ndarray        # per dimension
    directions: np.ndarray  # unit eigenvectors in columns, by falling variance
    variances: np.ndarray
    explained: np.ndarray   # each direction's share of all variance
    identity_error: float = 0.0  # how far the whitened covariance is from the identity, at most


def on_grid(vectors: pa.Array, dim: int | None = None, grid: int = GRID) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are whole, finite and of length ``dim``, if given; and their entries in steps of the grid."""
    size = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)
    entries = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # missing entries become NaN
    bad = np.append(0, np.cumsum(~np.isfinite(entries)))
    ends = np.cumsum(np.maximum(size, 0))
    good = (size >= 0 if dim is None else size == dim) & (bad[ends] == bad[ends - np.maximum(size, 0)])
    steps = np.floor(np.where(np.isfinite(entries), entries, 0) * grid).clip(-FURTHEST, FURTHEST).astype(np.int64)
    return good, steps[np.repeat(good, np.maximum(size, 0))]


def _lists(values: np.ndarray, width: int) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(values.size // max(width, 1) + 1, dtype=np.int32) * width, values.ravel())


def grid_points(table: DataFrame, column: str = "embedding") -> DataFrame:
    """The distinct grid points ``x`` of a table's vectors, stored."""
    def run(batches):
        for batch in batches:
            good, steps = on_grid(batch.column(0))
            sizes = pc.list_value_length(batch.column(0)).filter(pa.array(good)).to_numpy(zero_copy_only=False)
            offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, steps)], ["x"])

    points = common.stored(table.select(column).mapInArrow(run, "x array<long>").distinct(), "grid-points")
    usual = points.groupBy(F.size("x").alias("dim")).count().orderBy(F.desc("count"), F.desc("dim")).first()
    return points.where(F.size("x") == (usual.dim if usual else 0))


def _totals(points: DataFrame, dim: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of ``part(batch)``, a matrix."""
    def run(batches):
        total = 0
        for batch in batches:
            total = total + part(batch.column(0).flatten().to_numpy().reshape(-1, dim)).astype(np.float64)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)),
                                              _lists(total, total.shape[1])], ["i", "row"])

    rows = points.mapInArrow(run, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "value"))
    found = rows.groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()  # one row per entry of the matrix
    total = np.zeros((found.i.max() + 1, found.j.max() + 1))
    total[found.i, found.j] = found.value
    return total


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors in columns, to double precision.

    Single-precision eigenvectors are corrected by the iteration of Ogita and Aishima (2018, 2019).
    """
    scale = np.abs(matrix).max() or 1.0
    a, one = matrix / scale, np.eye(len(matrix))
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    size = np.linalg.norm(a, 2)
    for _ in range(MAX_STEPS):
        skew, image = one - x.T @ x, x.T @ a @ x
        image = (image + image.T) / 2
        values = np.diag(image) / (1 - np.diag(skew))
        unsure = max(2 * (np.linalg.norm(image - np.diag(values), 2) + size * np.linalg.norm(skew, 2)), CLOSE * size)
        gap = values - values[:, None]
        close = np.abs(gap) <= unsure
        # Half repairs right angles, the other half turns directions into each other.
        turn = (image + (values + values[:, None]) / 2 * skew) / np.where(close, np.inf, gap)
        change = skew / 2 + turn
        x = x + x @ change
        order = np.argsort(-values)
        x, values = x[:, order], values[order]
        for cluster in np.split(np.arange(len(a)), np.flatnonzero(-np.diff(values) > unsure) + 1):
            if len(cluster) > 1:  # a small problem of its own, shifted so that differences keep their digits
                base = np.linalg.qr(x[:, cluster])[0]
                inner = base.T @ (a - values[cluster].mean() * one) @ base
                x[:, cluster] = base @ np.linalg.eigh((inner + inner.T) / 2)[1][:, ::-1]
        if np.abs(change).max() < 1e-15:
            break
    x /= np.linalg.norm(x, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x) * scale
    order = np.argsort(-values, kind="stable")
    x, values = x[:, order], values[order]
    return values, x * np.where(x[np.abs(x).argmax(axis=0), np.arange(len(x))] < 0, -1, 1)


def fit(points: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The whitening of distinct grid points ``x``, all of one length."""
    first = points.first()
    dim = len(first.x) if first else 0
    if not dim:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    sums, counts = _totals(points, dim, lambda x: np.stack([x.sum(axis=0), np.full(dim, len(x))])).astype(np.int64)
    count = int(counts[0])
    centre = np.array([round(int(s) / count) for s in sums])
    rest = (sums - count * centre) / count  # at most half a step off the mean

    def products(x):
        x = (x - centre).astype(np.float64)
        return x.T @ x

    covariance = _totals(points, dim, products) / count - np.outer(rest, rest)
    values, vectors = eigenvectors(covariance)
    k = int((values[:components] > values[0] * dim * np.finfo(float).eps).sum())
    model = Whitening(count, sums, vectors[:, :k], values[:k], values[:k] / np.trace(covariance) if k else values[:0])
    if k:
        def whitened_products(x):
            z = project(model, x)
            return z.T @ z

        model.identity_error = float(np.abs(_totals(points, dim, whitened_products) / count - np.eye(k)).max())
    return model


def project(model: Whitening, x: np.ndarray) -> np.ndarray:
    """Whitened coordinates of grid points, one row each."""
    centre = np.round(model.sums / model.count)
    rest = (model.sums - model.count * centre.astype(np.int64)) / model.count
    return (x - centre - rest) @ model.directions / np.sqrt(model.variances)


def deviations(model: Whitening, x: np.ndarray) -> pa.Array:
    """Squared distance from the mean times the squared count, exactly; NULL where a long can't hold it."""
    away = model.count * x - model.sums
    rough = ((model.count * x.astype(np.float64) - model.sums) ** 2).sum(axis=1)
    return pa.array((away ** 2).sum(axis=1), mask=rough >= 2.0 ** 63)  # wraps around to the right value below that


def whiten(table: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Each usable row as ``doc``, with its ``whitened`` vector and its ``deviation`` from the mean."""
    dim, k = len(model.sums), len(model.variances)

    def run(batches):
        for batch in batches:
            good, steps = on_grid(batch.column(1), dim)
            x = steps.reshape(-1, dim)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(good)), _lists(project(model, x), k),
                                              deviations(model, x)], ["doc", "whitened", "deviation"])

    rows = table.select(common.row(table), column)
    schema = rows.select("doc", F.array(F.lit(0.0)).alias("whitened"), F.lit(None).cast("long").alias("deviation")).schema
    return (rows if k else rows.limit(0)).mapInArrow(run, schema)


def report_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding along each of the main directions, with the figures of the fit."""
    table = common.read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = fit(grid_points(table))
    rows = whiten(table, model).select("doc.vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened"))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return rows.select("vec_id", (F.col("_at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
                       "deviation", "whitened", F.get(explained, F.col("_at")).alias("explained"),
                       F.lit(model.identity_error).alias("identity_error"))

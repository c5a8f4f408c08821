"""Whitening of embeddings by the refined principal components of their covariance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigtally.llm.work import stored
from sigtally.session import ship_package

STEPS = 12


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues of a symmetric matrix and its unit eigenvectors, as columns.

    Vectors found in single precision are corrected with matrix products in
    extended precision, which doubles the number of right digits in each step.
    A step can't tell apart vectors whose eigenvalues are closer than its error;
    each such cluster gets an eigenproblem of its own within the space it spans."""
    scale = np.abs(matrix).max(initial=0) or 1.0
    a = matrix.astype(np.longdouble) / scale
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    for _ in range(STEPS):
        lost = np.eye(len(a)) - x.T @ x
        inner = x.T @ a @ x
        inner = (inner + inner.T) / 2
        values = np.diag(inner) / (1 - np.diag(lost))
        error = 2 * (np.linalg.norm((inner - np.diag(values)).astype(float)) + np.linalg.norm(lost.astype(float)))
        gap = values - values[:, None]
        near = np.abs(gap) <= error
        step = np.where(near, lost / 2, (inner + values * lost) / np.where(near, 1, gap))
        x = x + x @ step
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        for cluster in np.split(np.arange(len(a)), np.flatnonzero(values[:-1] - values[1:] > error) + 1):
            if len(cluster) > 1:
                own = x[:, cluster]
                inside = own.T @ a @ own - values[cluster].mean() * (own.T @ own)
                x[:, cluster] = own @ np.linalg.eigh((inside / (np.abs(inside).max() or 1)).astype(float))[1][:, ::-1]
        if np.abs(step).max(initial=0) < np.finfo(float).eps / 8:
            break
    values = np.diag(x.T @ a @ x) / np.diag(x.T @ x)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(float), (x / np.sqrt(np.diag(x.T @ x)))[:, order].astype(float)


def grid_points(rows: DataFrame, steps: int, offset: int) -> DataFrame:
    """(vec_id, x) with every entry of ``embedding`` as floor(steps * entry) + offset.

    Rows whose vector is null, empty or holds null or non-finite entries are left out."""
    sound = F.forall("embedding", lambda e: F.coalesce(F.abs(e) < float("inf"), F.lit(False)))
    point = F.transform("embedding", lambda e: F.floor(e.cast("double") * steps) + offset)
    return rows.where(sound & (F.size("embedding") > 0)).select("vec_id", point.alias("x"))


def _vectors(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(-1, size)


def _sum_of_products(points: DataFrame, length: int, centred, size: int) -> np.ndarray:
    """The sum of v v' over the vectors v of ``size`` entries that ``centred`` makes of ``points``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            vectors = centred(_vectors(batch, length))
            total += vectors.T @ vectors
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(size), pa.int32()), "products": list(total)})

    products = points.select("x").mapInArrow(multiply, "i int, products array<double>")
    entries = products.select("i", F.posexplode("products").alias("j", "product")).groupBy("i", "j").agg(F.sum("product"))
    total = np.zeros((size, size))
    for i, j, product in entries.collect():
        total[i, j] = product
    return (total + total.T) / 2


def whiten(rows: DataFrame, components: int = 16, steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Project embeddings on their principal components, each scaled to variance one.

    ``rows`` has vec_id and embedding; see ``grid_points`` for the vectors used and
    left out.  Mean and covariance are taken over the distinct vectors, so that
    copies don't weigh more.  Returns for each row and component, from 1 by
    falling variance: n (distinct vectors), deviation (squared distance from the
    mean times n^2, exact; null beyond a long), whitened, explained (share of all
    variance) and identity_error (how far the covariance of all whitened vectors is
    from the identity, at most).

    Where vectors differ in length, the most frequent length counts, the shortest
    of equally frequent ones, and rows of another length are left out.  A component
    without variance has whitened and explained 0 and doesn't count as an error.
    The covariance matrix, whose size depends on the vector length alone, is
    decomposed on the driver; everything that grows with the rows stays in tasks."""
    ship_package(rows.sparkSession)
    points = grid_points(rows, steps, offset)
    lengths = points.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths["size"] if lengths else 0
    points = points.where(F.size("x") == size)
    fit = stored(points.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    sums = np.zeros(size, np.int64)
    for i, total in fit.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum("x")).collect():
        sums[i] = total
    centre = lambda x: (n * x - sums) / n
    covariance = _sum_of_products(fit, size, centre, size) / max(n, 1)
    values, vectors = refined_eigenvectors(covariance)
    values, vectors = values[:components], vectors[:, :components]
    varied = values > np.finfo(float).eps * size * values.max(initial=0)
    axes = np.where(varied, vectors / np.sqrt(np.where(varied, values, 1)), 0)
    explained = np.where(varied, values, 0) / (np.trace(covariance) or 1)
    identity = _sum_of_products(fit, size, lambda x: centre(x) @ axes, len(values)) / max(n, 1)
    error = float(np.abs(identity - np.diag(varied.astype(float))).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _vectors(batch, size)
            # Sums of squares wrap around, which leaves them exact wherever they fit.
            apart = n * x - sums
            too_far = np.square(apart.astype(float)).sum(axis=1) >= 2.0**63
            deviation = pa.array(np.square(apart).sum(axis=1), mask=too_far)
            each, k = np.repeat(np.arange(len(x)), len(values)), np.tile(np.arange(len(values), dtype=np.int32), len(x))
            columns = {
                "vec_id": batch.column("vec_id").take(pa.array(each)),
                "component": k + np.int32(1),
                "n": np.full(len(k), n),
                "deviation": deviation.take(pa.array(each)),
                "whitened": (centre(x) @ axes).ravel(),
                "explained": explained[k],
                "identity_error": np.full(len(k), error),
            }
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long"
    return points.mapInArrow(project, schema + ", whitened double, explained double, identity_error double")

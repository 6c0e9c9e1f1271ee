"""Whitening embeddings: uncorrelated components of unit variance, strongest first.

The covariance of the different vectors is summed over all partitions, each vector centred before
it is multiplied. Its eigenvectors are first found in single precision, which is cheap for long
vectors, and then corrected in double precision by the iteration of Ogita and Aishima: matrix
products measure how far the vectors are from being orthogonal and from diagonalising the
covariance, and each step squares that error. Eigenvalues too close for the present error form a
cluster; its vectors span the right space, and a small eigenproblem within that space parts them.

Only matrices of the vectors' length reach the process that starts the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from keelson.llm.grid import matrix
from keelson.session import stage_table

COMPONENTS = 16
#: Corrections at most; three or four are usual, as each one squares the error.
MAX_STEPS = 12
#: Components with a smaller share of the largest variance are round-off.
MIN_VARIANCE = 1e-12


def _clusters(values: np.ndarray, limit: float) -> list[np.ndarray]:
    """Positions of the eigenvalues that lie within ``limit`` of a neighbour, by cluster."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > limit) + 1
    return [c for c in np.split(order, cuts) if len(c) > 1]


def refine_eigenvectors(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors of the symmetric matrix ``a``, from estimates ``x``, greatest first."""
    x, norm, identity = x.astype(np.float64), np.linalg.norm(a), np.eye(len(a))
    best, least = x, np.inf
    for _ in range(MAX_STEPS):
        r = identity - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        error = 2 * (np.linalg.norm(s - np.diag(values)) + norm * np.linalg.norm(r))
        if error >= least / 2:
            break
        best, least = x, error
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > 4 * error
        x = x + x @ np.where(apart, (s + values * r) / np.where(apart, gaps, 1), r / 2)
        for _ in range(2):
            # Close eigenvalues make large corrections, after which the vectors are not quite orthogonal.
            x = x + x @ (identity - x.T @ x) / 2
        for cluster in _clusters(values, 4 * error):
            part = x[:, cluster]
            # Without their common value, the small differences keep all their digits.
            inner = part.T @ (a @ part - values[cluster].mean() * part)
            x[:, cluster] = part @ np.linalg.eigh((inner + inner.T) / 2)[1]
    x = best / np.linalg.norm(best, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def _summed_products(points: DataFrame, prepare: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of ``p.T @ p`` over blocks ``p`` of prepared vectors, added up by Spark."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                block = prepare(matrix(batch["x"]))
                total += block.T @ block
        yield pd.DataFrame({"i": np.arange(width), "entries": list(total)})

    parts = points.select("x").mapInPandas(products, "i int, entries array<double>")
    sums = parts.select("i", F.posexplode("entries").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v"))
    result = np.zeros((width, width))
    for i, j, v in sums.collect():
        result[i, j] = v
    return result


@dataclass(frozen=True)
class Whitening:
    """What it takes to whiten a vector: ``n`` different vectors with these sums were fitted."""

    n: int
    sums: np.ndarray
    #: One column per component, divided by the component's deviation.
    axes: np.ndarray
    #: Share of all variance that each component has.
    explained: np.ndarray
    #: Largest absolute entry of the fitted vectors' whitened covariance minus the identity.
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors minus their mean; whole numbers up to the division, so nothing cancels."""
        return (self.n * x - self.sums) / self.n

    def deviations(self, x: np.ndarray) -> pd.Series:
        """Sum of ``(n * x - sums) ** 2`` of each vector; null where a long can't hold it."""
        apart = self.n * x - self.sums
        fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63
        return pd.Series((apart * apart).sum(axis=1), dtype="Int64").where(fits)


def fit_whitening(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit the different vectors ``x`` (whole numbers, equally long) of ``points``; None without rows."""
    fitted = stage_table(points.select("x").distinct(), "different-vectors")
    sums = fitted.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("s"), F.count("*").alias("n"))
    rows = sums.orderBy("i").collect()
    if not rows:
        return None
    n, sums = rows[0]["n"], np.array([r["s"] for r in rows], np.int64)
    start = Whitening(n, sums, np.empty((len(sums), 0)), np.empty(0), 0.0)
    covariance = _summed_products(fitted, start.centred, len(sums)) / n
    total = np.trace(covariance)
    if not total > 0:
        return start
    estimate = np.linalg.eigh((covariance / total).astype(np.float32))[1]
    shares, vectors = refine_eigenvectors(covariance / total, estimate)
    used = np.flatnonzero(shares > MIN_VARIANCE * shares[0])[:components]
    axes = vectors[:, used] / np.sqrt(shares[used] * total)
    identity = _summed_products(fitted, lambda x: start.centred(x) @ axes, len(used)) / n
    return Whitening(n, sums, axes, shares[used], float(np.abs(identity - np.eye(len(used))).max()))


def whiten(points: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per row of ``points`` (``vec_id``, ``x`` from ``grid_points``) and component.

    Output: ``vec_id, component`` (from 1), ``n`` different vectors, ``deviation`` (sum of
    ``(n * x - sums) ** 2``, null beyond a long), ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error``. Repeated rows each keep their rows but are
    fitted once. Components without variance have no rows: a table of one vector gives none, nor
    does an empty one. Of vectors of several lengths, those of the most frequent one take part
    (of equally frequent ones, the longest).
    """
    spark = points.sparkSession
    lengths = points.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    points = points.where(F.size("x") == (lengths["length"] if lengths else 0))
    fitted = fit_whitening(points, components)
    if fitted is None or not len(fitted.explained):
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    result = StructType([StructField("deviation", LongType()), StructField("whitened", ArrayType(DoubleType()))])

    @F.pandas_udf(result)
    def project(x: pd.Series) -> pd.DataFrame:
        block = matrix(x)
        if not len(block):
            return pd.DataFrame({"deviation": [], "whitened": []})
        return pd.DataFrame({"deviation": fitted.deviations(block), "whitened": list(fitted.centred(block) @ fitted.axes)})

    rows = points.select("vec_id", project("x").alias("r"))
    rows = rows.select("vec_id", "r.deviation", F.posexplode("r.whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(fitted.explained.tolist()), "at").alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )

"""Clustering vectors around centroids, with Orchard's search for the nearest centroid.

Each centroid has a list of the others, nearest first. The search for a vector walks down the list
of the nearest centroid known so far. When it meets a closer one, it jumps to that one's list.
Once the next centroid in the list lies strictly beyond twice the present distance, the triangle
inequality rules out that one and all behind it. Centroids met before are marked and not
measured again. Vectors are whole numbers, so distances, ties and means are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.grid import matrix
from keelson.session import stage_table

CENTROIDS, ROUNDS = 16, 3


class Orchard:
    """Centroids with their neighbour lists."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.between = np.stack([((centroids - c) ** 2).sum(axis=1) for c in centroids])
        numbers = np.arange(len(centroids))
        # The list of a centroid starts with itself, whatever its copies are numbered.
        self.lists = np.stack([np.lexsort((numbers, numbers != i, row)) for i, row in enumerate(self.between)])

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the centroid nearest to each row of ``x``; ties go to smaller numbers.

        All rows walk their lists at the same time.
        """
        current = np.zeros(len(x), np.int64)
        distance = ((x - self.centroids[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(x), len(self.centroids)), bool)
        visited[:, 0] = True
        place = np.ones(len(x), np.int64)
        walking = np.arange(len(x))
        while True:
            walking = walking[place[walking] < len(self.centroids)]
            at = current[walking]
            next_ = self.lists[at, place[walking]]
            # Squared distances: beyond twice the distance is beyond four times its square.
            near = self.between[at, next_] <= 4 * distance[walking]
            walking, next_ = walking[near], next_[near]
            if not len(walking):
                return current, distance
            place[walking] += 1
            new = ~visited[walking, next_]
            rows, met = walking[new], next_[new]
            visited[rows, met] = True
            found = ((x[rows] - self.centroids[met]) ** 2).sum(axis=1)
            closer = (found < distance[rows]) | ((found == distance[rows]) & (met < current[rows]))
            rows, met = rows[closer], met[closer]
            current[rows], distance[rows], place[rows] = met, found[closer], 1


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of its vectors' mean; one without vectors stays."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        orchard, counts, totals = Orchard(centroids), np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            if len(batch):
                x = matrix(batch["x"])
                cluster = orchard.nearest(x)[0]
                np.add.at(totals, cluster, x)
                counts += np.bincount(cluster, minlength=len(counts))
        yield pd.DataFrame({"cluster": np.arange(len(counts)), "n": counts, "x": list(totals)})

    parts = points.select("x").mapInPandas(sums, "cluster int, n long, x array<long>")
    entries = parts.select("cluster", "n", F.posexplode("x").alias("i", "v"))
    moved = centroids.copy()
    for cluster, i, total, n in entries.groupBy("cluster", "i").agg(F.sum("v"), F.sum("n")).where("sum(n) > 0").collect():
        moved[cluster, i] = total // n
    return moved


def cluster_vectors(points: DataFrame, order: Column, k: int = CENTROIDS, rounds: int = ROUNDS) -> DataFrame:
    """Assign each row of ``points`` (``vec_id``, ``x`` of whole numbers, equally long) to one of ``k`` clusters.

    The first ``k`` rows by ``order`` (then by vector; nulls last) start as centroids 0, 1, ...; fewer rows
    make fewer clusters, and no rows make none. In each round, vectors go to the nearest centroid
    and centroids move to the floor of their vectors' mean. Output, after a last assignment:
    ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed
    over the cluster and over all rows) and ``centroid_sha256`` (of the centroid's entries,
    joined by commas). Repeated rows each count.
    """
    points = stage_table(points, "grid-points")
    starts = [r["x"] for r in points.orderBy(order.asc_nulls_last(), "x").limit(k).select("x").collect()]
    if not starts:
        schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return points.sparkSession.createDataFrame([], schema)
    centroids = np.array(starts, np.int64)
    for _ in range(rounds):
        centroids = _moved(points, centroids)

    orchard = Orchard(centroids)

    @F.pandas_udf("cluster int, distance long")
    def assign(x: pd.Series) -> pd.DataFrame:
        cluster, distance = orchard.nearest(matrix(x)) if len(x) else ([], [])
        return pd.DataFrame({"cluster": cluster, "distance": distance})

    assigned = stage_table(points.select("vec_id", assign("x").alias("r")).select("vec_id", "r.*"), "assigned-vectors")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return assigned.select(
        "vec_id",
        "cluster",
        "distance",
        F.get(F.lit([inertia.get(i, 0) for i in range(len(centroids))]).cast("array<long>"), "cluster").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.get(F.lit(digests), "cluster").alias("centroid_sha256"),
    )

"""Whitening, clustering and exact copies against brute force. All texts and vectors are made up."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import clusters, exact_copies, grid, whitening

VECTORS = "vec_id long, embedding array<float>, x string, n int"
BIG_ID = (1 << 60) + 1


def made_up_vectors():
    """Clustered vectors with copies, repeated rows, ties and vectors that take no part."""
    rng = np.random.default_rng(1)
    table = rng.standard_normal((300, 6)) * [1, 1, 1, 0.5, 0.5, 0.1] + rng.integers(0, 4, (300, 1))
    rows = [(i, v.tolist(), "clash", 7) for i, v in enumerate(table.astype(np.float32))]
    rows += [(1000 + i, rows[0][1], None, None) for i in range(150)] + [rows[5], (BIG_ID, [0.0] * 6, "a", 1), (None, [1.0] * 6, "a", 1)]
    odd = [None, [], [None] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5]
    return rows, [(2000 + i, v, "odd", 0) for i, v in enumerate(odd)]


def on_grid(rows, offset):
    return np.floor(64 * np.array([r[1] for r in rows], np.float64)).astype(np.int64) + offset


def test_whitened_vectors(spark):
    rows, odd = made_up_vectors()
    table = spark.createDataFrame([*rows, *odd, (3000, [1.0], "short", 0)], VECTORS).repartition(5)
    got = whitening.whiten(grid.grid_points(table, offset=1_000_000), components=4).collect()
    x = on_grid(rows, 1_000_000)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov((fit - sums / n).T, bias=True))
    want = ((x - sums / n) @ vectors / np.sqrt(values))[:, ::-1]
    by_component = defaultdict(dict)
    for r in got:
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[::-1][r["component"] - 1] / values.sum(), rel=1e-9)
        by_component[r["component"]][r["vec_id"]] = (r["whitened"], r["deviation"])
    assert set(by_component) == {1, 2, 3, 4} and len(got) == 4 * len(rows)
    for component, found in by_component.items():
        column = want[:, component - 1]
        sign = np.sign(found[3][0] * column[3])
        for row, value, point in zip(rows, column, x.tolist()):
            assert found[row[0]][0] == pytest.approx(sign * value, abs=1e-9)
            assert found[row[0]][1] == sum((n * a - int(s)) ** 2 for a, s in zip(point, sums))


def test_tables_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "", 0) for i in range(5)], VECTORS)
    for table in (same, same.limit(0)):
        assert whitening.whiten(grid.grid_points(table)).count() == 0


@pytest.mark.parametrize("gap", [1e-1, 1e-6, 1e-10, 0])
def test_close_eigenvalues_are_parted(gap):
    rng = np.random.default_rng(2)
    basis = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    values = np.r_[3 + gap * np.arange(8), 2 + gap * np.arange(8), rng.uniform(0, 1, 24)]
    a = basis * values @ basis.T
    a = (a + a.T) / 2
    got, x = whitening.refine_eigenvectors(a, np.linalg.eigh(a.astype(np.float32))[1])
    assert np.allclose(got, np.sort(values)[::-1], atol=1e-13)
    assert np.abs(x.T @ x - np.eye(40)).max() < 1e-13 and np.abs(a @ x - x * got).max() < 1e-13
    if gap:
        true = basis[:, np.argsort(-values)]
        assert np.abs(np.abs((x * true).sum(axis=0)) - 1).max() < 1e-9


def plain_clusters(x, centroids, rounds):
    for left in range(rounds, -1, -1):
        distances = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster = distances.argmin(axis=1)
        if left:
            centroids = np.array([x[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else old for c, old in enumerate(centroids)])
    return cluster, distances.min(axis=1), centroids


def test_vector_clusters(spark):
    rows, odd = made_up_vectors()
    x = on_grid(rows, 0)
    points = grid.grid_points(spark.createDataFrame([*rows, *odd], VECTORS).repartition(5))
    # Ids in descending order start with copies of one vector, which share the first centroid's place.
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, -(rows[i][0] or 0), x[i].tolist()))
    cluster, distance, centroids = plain_clusters(x, x[order[:9]], 3)
    sums = np.bincount(cluster, distance, minlength=9).astype(int)
    want = Counter(
        (r[0], c, d, sums[c], distance.sum(), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
        for r, c, d in zip(rows, cluster.tolist(), distance.tolist())
    )
    assert Counter(map(tuple, clusters.cluster_vectors(points, -F.col("vec_id"), k=9).collect())) == want
    assert clusters.cluster_vectors(points.limit(0), F.col("vec_id")).count() == 0
    assert clusters.cluster_vectors(points.where("vec_id < 3"), F.col("vec_id")).select("cluster").distinct().count() == 3


def test_nearest_centroid_on_a_line_of_ties():
    centroids = np.array([[4], [0], [2], [2], [9], [0]])
    x = np.arange(-3, 12)[:, None]
    cluster, distance = clusters.Orchard(centroids).nearest(x)
    every = (x - centroids.T) ** 2
    assert cluster.tolist() == every.argmin(axis=1).tolist() and distance.tolist() == every.min(axis=1).tolist()


def test_sorted_codes_round_trip():
    rng = random.Random(3)
    for limit, n in ((1, 1), (1, 0), (2, 2), (1000, 1), (1 << 40, 5000), (5000, 5000)):
        numbers = np.array(sorted(rng.sample(range(limit), n)), np.int64)
        code = exact_copies.encode_sorted(numbers, limit)
        assert exact_copies.decode_sorted(n, *code).tolist() == numbers.tolist()
    assert len(code[1]) + len(code[2]) < 2 * 5000


@pytest.mark.parametrize("block, owner", [(1 << 17, 1 << 20), (16, 30)])
def test_exact_copies(spark, monkeypatch, block, owner):
    monkeypatch.setattr(exact_copies, "BLOCK_ROWS", block)
    monkeypatch.setattr(exact_copies, "OWNER_ROWS", owner)
    rng = random.Random(4)
    texts = [f"text {rng.randrange(120)}" + " " * rng.randrange(3) + "\x0b\r\n" * rng.randrange(2) for _ in range(200)]
    texts += ["the same"] * 100 + [None, "", " \t\n", "\xa0", "　", "te\x00xt", "text\x1c", "text", "é" * 200_000, "é " * 200_000]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    rows += [(None, "the same", None, 0), (None, "nobody's text", None, 0), rows[7], (BIG_ID, "an only text", "", 0)]
    groups = defaultdict(list)
    bare = [(t or "").translate({ord(c): None for c in " \t\n\x0b\x0c\r"}) for _, t, *_ in rows]
    for (i, t, *_), b in zip(rows, bare):
        groups[b].append((-len(t or ""), i is None, i))
    want = Counter()
    for (i, t, *_), b in zip(rows, bare):
        first = min(groups[b])
        want[i, first[2], len(groups[b]), (-len(t or ""), i is None, i) == first, hashlib.sha256(b.encode()).hexdigest()] += 1
    table = spark.createDataFrame(rows, "doc_id long, text string, digest string, n int").repartition(4)
    assert Counter(map(tuple, exact_copies.group_exact_copies(table).collect())) == want
    assert exact_copies.group_exact_copies(table.limit(0)).count() == 0

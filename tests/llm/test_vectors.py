"""Clustering and hard negatives against brute-force versions on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from workforge.llm.centroids import Simplex, cluster_vectors, embedding_clusters, nearest
from workforge.llm.hard_negatives import PackedProducts, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, score string"


def _rows(n: int, width: int) -> list[tuple]:
    """Made-up vectors around a few centres, with copies, ties, nulls and numbers that are not finite."""
    r = random.Random(5)
    centres = [[r.gauss(0, 0.3) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(n):
        vector = [float(np.float32(x + r.gauss(0, 0.1))) for x in r.choice(centres)]
        rows.append((i, vector, r.randrange(3), "old", None))
    rows[3] = (3, None, 1, None, None)
    rows[4] = (4, [*rows[5][1][:-1], None], 1, None, None)
    rows[6] = (6, [*rows[5][1][:-1], math.nan], 1, None, None)
    rows[7] = (7, [*rows[5][1][:-1], math.inf], 1, None, None)
    rows[8] = (8, rows[5][1], None, None, None)
    rows[9] = (9, [], 1, None, None)
    for i in range(20, 30):
        rows[i] = (i, rows[20][1], i % 2, None, None)
    return [*rows, rows[11]]


def _whole(vector) -> list[int] | None:
    return None if vector is None or any(x is None or not math.isfinite(x) for x in vector) else [math.floor(256 * x) for x in vector]


def test_clusters_match_brute_force(spark):
    width, k, rounds = 8, 7, 4
    rows = _rows(150, width)
    kept = [(r[0], _whole(r[1])) for r in rows if _whole(r[1]) and len(r[1]) == width]
    centroids = [v for _, v in sorted(kept, key=lambda x: (hashlib.sha256(f"2:{x[0]}".encode()).hexdigest(), x[1]))[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    assign = lambda: [min((apart(v, c), i) for i, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        own = assign()
        for i in range(len(centroids)):
            members = [v for (_, v), (_, c) in zip(kept, own, strict=True) if c == i]
            centroids[i] = [sum(x) // len(members) for x in zip(*members, strict=True)] if members else centroids[i]
    expected = Counter((name, c, d, tuple(centroids[c])) for (name, _), (d, c) in zip(kept, assign(), strict=True))
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = Counter((r.vec_id, r.cluster, r.distance, tuple(r.centroid)) for r in cluster_vectors(table, k, rounds, width=width).collect())
    assert got == expected
    assert cluster_vectors(table.limit(0), k, rounds).count() == 0
    assert cluster_vectors(table, 999, 1, width=width).count() == len(kept)


@pytest.mark.parametrize("pivots", [1, 3, 16])
def test_nearest_centroid_is_exact_for_any_pivots(pivots):
    r = np.random.default_rng(pivots)
    centroids = np.vstack((r.integers(-300, 300, (30, 16)), np.zeros((3, 16), dtype=np.int64)))
    vectors = np.vstack((r.integers(-300, 300, (3000, 16)), centroids, centroids // 2))
    simplex = Simplex(centroids, pivots)
    tops, apexes = (simplex.apexes(simplex.distances(x)) for x in (centroids, vectors))
    squared = ((vectors[:, None] - centroids) ** 2).sum(2)
    number, distance = nearest(vectors, apexes, centroids, tops)
    assert (number == squared.argmin(1)).all()
    assert (distance == squared.min(1)).all()
    lower = ((apexes[:, None] - tops) ** 2).sum(2)
    assert (lower <= squared * (1 + 1e-6) + 1e-3 * squared.max() ** 0.5).all()


def test_cluster_figures_add_up(spark, tmp_path):
    spark.createDataFrame(_rows(120, 64), SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = embedding_clusters(spark, str(tmp_path)).collect()
    assert {r.inertia for r in rows} == {sum(r.distance for r in rows)}
    for c in {r.cluster for r in rows}:
        own = [r for r in rows if r.cluster == c]
        assert {r.cluster_inertia for r in own} == {sum(r.distance for r in own)}
        assert len({r.centroid_sha256 for r in own}) == 1


def test_packed_products_are_exact():
    r = np.random.default_rng(1)
    for low, high in ((-200, 200), (0, 3), (-70_000, 5), (-900_000, 900_000)):
        anchors, rows = r.integers(low, high + 1, (9, 24)), r.integers(low, high + 1, (31, 24))
        products = PackedProducts(anchors, low, high)
        assert (products.scores(rows, products.pack(rows), slice(2, 7)) == anchors[2:7] @ rows.T).all()
    assert PackedProducts(np.array([[0, 3]]), 0, 3).fields > 5
    with pytest.raises(ValueError, match="too large"):
        PackedProducts(np.array([[1 << 40]]), 0, 1 << 40)


def test_hard_negatives_match_brute_force(spark):
    rows = _rows(160, 8)
    usable = [(i, r[0], _whole(r[1]), r[2]) for i, r in enumerate(rows) if r[2] is not None and _whole(r[1]) is not None]
    product = lambda a, b: sum(x * y for x, y in zip(a, b, strict=False))
    expected = Counter()
    for i, anchor, vector, label in usable:
        if anchor % 5:
            continue
        scored = sorted((-product(vector, v), name, own) for j, name, v, own in usable if j != i)
        for minus, positive, _ in [x for x in scored if x[2] == label][:5]:
            fits = [(name, -s) for s, name, own in scored if own != label and 50 * -minus <= 100 * -s <= 95 * -minus]
            expected.update((anchor, positive, rank, name, -minus, s) for rank, (name, s) in enumerate(fits[:3], 1))
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = Counter(tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect())
    assert got == expected
    assert len(got) > 100
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0

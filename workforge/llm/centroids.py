"""Exact k-means on whole numbers, with centroids filtered by simplex projection.

The distances of a vector to a few fixed pivots determine the apex of a simplex
over those pivots. Apexes are computed once and kept with the vectors. The
Euclidean distance of two apexes is a lower bound of the distance of what they
stand for; with one altitude mirrored it is an upper bound. A centroid whose
lower bound exceeds another's upper bound cannot be the nearest, so exact whole
distances are computed for the others only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.llm.tables import read_table, saved, scratch
from workforge.llm.vectors import as_matrix, is_finite, whole_components

#: Vectors compared at a time.
STEP = 2048


class Simplex:
    """A simplex over the first independent ones of ``points``, at most ``most``."""

    def __init__(self, points: np.ndarray, most: int):
        self.pivots = points[:1].astype(np.float64)
        spread = float(np.sqrt(((points - points[0]) ** 2).sum(1).max()))
        axes = np.zeros((0, points.shape[1]))
        for point in points[1:].astype(np.float64):
            rest = point - self.pivots[0]
            for _ in range(2):  # twice, against rounding
                rest = rest - (rest @ axes.T) @ axes
            length = float(np.sqrt(rest @ rest))
            if len(self.pivots) < most and length > 0.05 * spread:
                self.pivots = np.vstack((self.pivots, point))
                axes = np.vstack((axes, rest / length))
        base = (self.pivots[1:] - self.pivots[0]) @ axes.T  # lower triangular
        self.lengths, self.inverse = (base**2).sum(1), np.linalg.inv(base)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distances to the pivots."""
        return np.stack([((vectors - p) ** 2).sum(1) for p in self.pivots], axis=1)

    def apexes(self, squared: np.ndarray) -> np.ndarray:
        """Apex coordinates from squared distances to the pivots; the last is the altitude."""
        flat = (squared[:, :1] - squared[:, 1:] + self.lengths) / 2 @ self.inverse.T
        return np.column_stack((flat, np.sqrt(np.maximum(squared[:, 0] - (flat**2).sum(1), 0))))


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``number, squared distance`` of each vector's nearest centroid (``tops``: their apexes); ties go to the smaller number."""
    numbers, distances = np.zeros(len(vectors), dtype=np.int32), np.zeros(len(vectors), dtype=np.int64)
    for a in range(0, len(vectors), STEP):
        own, apex = vectors[a : a + STEP], apexes[a : a + STEP]
        squares = (apex**2).sum(1).reshape(-1, 1) + (tops**2).sum(1)
        lower = squares - 2 * apex @ tops.T
        upper = lower + 4 * apex[:, -1:] * tops[:, -1]
        slack = 1 + 1e-5 * squares.max()  # far above rounding errors
        row, number = np.nonzero(lower <= upper.min(1).reshape(-1, 1) + slack)
        exact = ((own[row] - centroids[number]) ** 2).sum(1)
        first = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
        least = np.minimum.reduceat(exact, first)
        hit = np.flatnonzero(exact == least[row])
        _, chosen = np.unique(row[hit], return_index=True)
        numbers[a : a + STEP], distances[a : a + STEP] = number[hit[chosen]], least
    return numbers, distances


def _with_apexes(simplex: Simplex, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apexes = simplex.apexes(simplex.distances(as_matrix(batch.column(1), width)))
                ends = pa.array(np.arange(len(apexes) + 1, dtype=np.int32) * apexes.shape[1])
                yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(apexes.reshape(-1)))], names=["id", "vector", "apex"])

    return run


def _assign(simplex: Simplex, centroids: np.ndarray):
    """A function that gives each batch's vectors, their clusters and distances."""
    tops = simplex.apexes(simplex.distances(centroids))

    def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = as_matrix(batch.column(1), centroids.shape[1])
        return vectors, *nearest(vectors, as_matrix(batch.column(2), tops.shape[1], np.float64), centroids, tops)

    return assign


def _sums(assign, k: int, width: int):
    """A task's ``cluster, place, total, n``: sums of each component and the number of vectors, for each cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((k, width), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors, clusters, _ = assign(batch)
                np.add.at(totals, clusters, vectors)
                counts += np.bincount(clusters, minlength=k)
        cluster, place = np.indices(totals.shape).astype(np.int32).reshape(2, -1)
        yield pa.record_batch([pa.array(cluster), pa.array(place), pa.array(totals.reshape(-1)), pa.array(np.repeat(counts, width))], names=["cluster", "place", "total", "n"])

    return run


def _assigned(assign):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, clusters, distances = assign(batch)
                yield pa.record_batch([batch.column(0), pa.array(clusters), pa.array(distances)], names=["id", "cluster", "distance"])

    return run


def cluster_vectors(
    vectors: DataFrame, k: int, rounds: int, width: int = 64, seed: int = 2, pivots: int = 16, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``id_col, cluster, distance, centroid`` of every vector with ``width`` finite components; others have no row.

    Components count as whole 256ths. The ``k`` vectors whose ids have the
    smallest seeded SHA-256 are the first centroids (fewer vectors, fewer
    centroids). Each round moves every centroid to the rounded-down mean of its
    vectors; one without vectors stays. ``distance`` is squared and exact.
    Repeated rows count each for itself. Only the centroids come to the driver.
    """
    spark = vectors.sparkSession
    kept = vectors.where((F.size(vector_col) == width) & is_finite(F.col(vector_col))).select(F.col(id_col).alias("id"), whole_components(F.col(vector_col)).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r.vector for r in kept.orderBy(order, "vector").limit(k).collect()], dtype=np.int64).reshape(-1, width)
    id_type = kept.schema["id"].dataType.simpleString()
    if not len(centroids):
        return spark.createDataFrame([], f"`{id_col}` {id_type}, cluster int, distance long, centroid array<long>")
    simplex = Simplex(centroids, pivots)
    with scratch(spark) as save:
        table = save(kept.mapInArrow(_with_apexes(simplex, width), f"id {id_type}, vector array<long>, apex array<double>"), "vector-apexes")
        for _ in range(rounds):
            sums = table.mapInArrow(_sums(_assign(simplex, centroids), len(centroids), width), "cluster int, place int, total long, n long")
            moved = centroids.copy()
            for r in sums.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
                moved[r.cluster, r.place] = r.total // r.n
            centroids = moved
        found = saved(table.mapInArrow(_assigned(_assign(simplex, centroids)), f"id {id_type}, cluster int, distance long"), "clusters")
    named = F.broadcast(spark.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>"))
    return found.join(named, "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "centroid")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster among 40 after 5 rounds, with its squared distance and how tight its cluster and the whole are."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"), k=40, rounds=5)
    tight = found.groupBy("cluster", "centroid").agg(F.sum("distance").alias("cluster_inertia")).collect()  # a row per cluster
    rows = [(r.cluster, r.cluster_inertia, sum(x.cluster_inertia for x in tight), hashlib.sha256(",".join(map(str, r.centroid)).encode()).hexdigest()) for r in tight]
    clusters = F.broadcast(spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"))
    return found.join(clusters, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

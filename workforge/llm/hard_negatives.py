"""Hard negatives for contrastive training, by exact products of packed vectors.

An anchor's positives are the rows of its label that are most like it; a hard
negative has another label and is nearly as like it as a positive. Every anchor
is compared with every row. To halve the multiplications or better, the
components of several rows are biased to be positive and packed into separate
fields of one wide integer (Kronecker substitution): one multiplication by an
anchor's component then serves all of them, and the summed fields are the exact
scores. The wide integers stay below 2**53, where doubles hold whole numbers
exactly, so the products run as a matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforge.llm.tables import saved, scratch
from workforge.llm.vectors import as_matrix, is_finite, whole_components

EXACT_BITS = 53
#: Anchors that a pass over the table serves; they are broadcast (about 2 MB of 64 components).
BLOCK = 4096
#: Anchors and rows compared at a time within a task.
ANCHORS, ROWS = 256, 2048
NONE = np.iinfo(np.int64).min


class PackedProducts:
    """Exact inner products of ``anchors`` with rows whose components lie between ``low`` and ``high``."""

    def __init__(self, anchors: np.ndarray, low: int, high: int):
        self.low, self.width = low, anchors.shape[1]
        self.anchor_low = int(anchors.min(initial=0))
        largest = self.width * (int(anchors.max(initial=0)) - self.anchor_low) * (high - low)
        self.bits = max(1, largest.bit_length())
        if self.bits > EXACT_BITS - 2:
            raise ValueError(f"components up to {max(high, -low)} are too large for exact products")
        self.fields = EXACT_BITS // self.bits
        self.factors = (anchors - self.anchor_low).astype(np.float64)
        self.anchor_sums = anchors.sum(1).reshape(-1, 1)

    def pack(self, rows: np.ndarray) -> np.ndarray:
        """Rows as wide integers: row ``i * fields + j`` stands in field ``j`` of the i-th."""
        biased = np.zeros((-(-len(rows) // self.fields) * self.fields, self.width), dtype=np.int64)
        biased[: len(rows)] = rows - self.low
        shifts = (np.arange(self.fields) * self.bits).reshape(1, -1, 1)
        return (biased.reshape(-1, self.fields, self.width) << shifts).sum(1).astype(np.float64)

    def scores(self, rows: np.ndarray, packed: np.ndarray, some: slice) -> np.ndarray:
        """Products of ``some`` anchors with all rows."""
        wide = (self.factors[some] @ packed.T).astype(np.int64)
        fields = (wide[:, :, None] >> (np.arange(self.fields) * self.bits)) & ((1 << self.bits) - 1)
        biased = fields.reshape(len(wide), -1)[:, : len(rows)]
        return biased + self.anchor_low * rows.sum(1) + self.low * self.anchor_sums[some] - self.width * self.anchor_low * self.low


class Best:
    """The ``k`` highest scores of each of ``n`` searches so far, ties by smaller id."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.scores, self.ids = np.full((n, k), NONE), np.full((n, k), np.iinfo(np.int64).max)

    def add(self, first: int, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Offer rows to the searches from ``first`` on; ``ids`` are in ascending order."""
        own = slice(first, first + len(scores))
        # One number for score and place puts ties in order of id.
        places = np.arange(len(ids), dtype=np.int64)
        ranked = np.where(allowed & (scores >= self.scores[own, -1:]), scores * ROWS + (ROWS - 1 - places), NONE)
        busy = np.flatnonzero((ranked != NONE).any(1))
        if not len(busy):
            return
        k = min(self.k, len(ids))
        top = np.argpartition(ranked[busy], len(ids) - k, axis=1)[:, len(ids) - k :]
        taken = np.take_along_axis(ranked[busy], top, axis=1)
        found = np.where(taken == NONE, NONE, np.take_along_axis(scores[busy], top, axis=1))
        where = busy + first
        scores = np.concatenate((self.scores[where], found), axis=1)
        both = np.concatenate((self.ids[where], np.where(taken == NONE, np.iinfo(np.int64).max, ids[top])), axis=1)
        order = np.lexsort((both, -np.maximum(scores, NONE + 1)), axis=1)[:, : self.k]
        self.scores[where], self.ids[where] = np.take_along_axis(scores, order, axis=1), np.take_along_axis(both, order, axis=1)

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``search, id, score`` of what was found."""
        search, place = np.nonzero(self.scores != NONE)
        return search, self.ids[search, place], self.scores[search, place]


def _parts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``row, id, label, vector`` of some rows at a time, in order of id."""
    for batch in batches:
        for a in range(0, batch.num_rows, ROWS):
            part = batch.slice(a, ROWS)
            row, name, label = (part.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            order = np.lexsort((row, name))
            yield row[order], name[order], label[order], as_matrix(part.column(3), width)[order]


def _search(anchors, bounds: tuple[int, int], k: int, windows=None):
    """A task's best rows for each anchor.

    Without ``windows`` these are rows of the anchor's label other than itself;
    with them, for each window (anchor, lowest and highest score) rows of other labels.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels, vectors = anchors.value
        products = PackedProducts(vectors, *bounds)
        if windows is not None:
            owner, low, high = windows.value  # in order of anchor
            edges = np.searchsorted(owner, np.arange(0, len(rows) + ANCHORS, ANCHORS))
        best = Best(len(rows) if windows is None else len(owner), k)
        for row, name, label, own in _parts(batches, vectors.shape[1]):
            packed = products.pack(own)
            for i, a in enumerate(range(0, len(rows), ANCHORS)):
                some = slice(a, a + ANCHORS)
                scores = products.scores(own, packed, some)
                alike = labels[some].reshape(-1, 1) == label
                if windows is None:
                    best.add(a, scores, alike & (rows[some].reshape(-1, 1) != row), name)
                else:
                    part = slice(edges[i], edges[i + 1])
                    local = owner[part] - a
                    wide = scores[local]
                    best.add(part.start, wide, ~alike[local] & (wide >= low[part].reshape(-1, 1)) & (wide <= high[part].reshape(-1, 1)), name)
        search, name, score = best.rows()
        yield pa.record_batch([pa.array(search), pa.array(name), pa.array(score)], names=["search", "id", "score"])

    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The best of all tasks, ranked from 1."""
    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    For each anchor its ``positives`` highest-scoring other rows of the same
    label, and for each of those the ``negatives`` highest-scoring rows of
    other labels whose score lies in ``window``, in percent of the positive's.
    Scores are inner products of components in whole 256ths; ties go to the
    smaller id. Rows without id, label or vector, or with a component that is
    not finite, take no part; missing components count as 0. Repeated rows
    count each for itself. Anchors pass in blocks, each compared with all rows,
    so nothing but one block and its positives is ever held in one place.
    """
    spark = vectors.sparkSession
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & is_finite(F.col(vector_col))
    rows = vectors.where(usable).select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        whole_components(F.col(vector_col)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    mined = []
    with scratch(spark) as save:
        table = save(rows, "vectors")  # written, as row numbers may differ when made again
        facts = table.agg(F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.count_if("anchor")).first()
        width, low, high, n_anchors = facts[0] or 0, min(facts[1] or 0, 0), max(facts[2] or 0, 0), facts[3]
        blocks = -(-n_anchors // BLOCK)
        # As many tasks as can run, so that what they find does not grow with the number of files.
        compared = table.drop("anchor").coalesce(4 * spark.sparkContext.defaultParallelism)
        for block in range(blocks):
            chosen = table.where(F.col("anchor") & (F.pmod(F.xxhash64("row"), F.lit(blocks)) == block)).drop("anchor").toArrow()
            names, labels = chosen["id"].to_numpy(), chosen["label"].to_numpy()
            anchors = spark.sparkContext.broadcast((chosen["row"].to_numpy(), labels, as_matrix(chosen["vector"], width)))
            found = compared.mapInArrow(_search(anchors, (low, high), positives), "search long, id long, score long")
            near = _ranked(found, positives).orderBy("search", "rank").toArrow()  # a few rows for each anchor of the block
            owner, score = near["search"].to_numpy(), near["score"].to_numpy()
            windows = spark.sparkContext.broadcast((owner, -(-window[0] * score // 100), window[1] * score // 100))
            pairs = spark.createDataFrame(
                list(zip(range(len(owner)), names[owner].tolist(), near["id"].to_pylist(), score.tolist(), strict=True)),
                "search long, anchor_id long, positive_id long, positive_score long",
            )
            best = _ranked(compared.mapInArrow(_search(anchors, (low, high), negatives, windows), "search long, id long, score long"), negatives)
            named = best.join(F.broadcast(pairs), "search").select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
            mined.append(saved(named, "hard-negatives"))
    result = spark.createDataFrame([], out)
    for part in mined:
        result = result.union(part)
    return result

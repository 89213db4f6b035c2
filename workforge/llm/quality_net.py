"""Quality classifier: a small byte-level convolutional network in numpy.

Bytes are embedded and learned filters slide over them. Each overlapping chunk
keeps every filter's largest response; a linear layer turns these into the
chunk's score, and the mean over all chunks of the whole text gives one
probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.llm.labelled import id_bucket, training_texts
from workforge.llm.tables import read_table
from workforge.llm.text_hash import slices

WIDTH, DEPTH, FILTERS = 8, 8, 24
#: A chunk is BLOCKS blocks of BLOCK bytes and overlaps the next by one block. PIECE blocks are filtered at a time.
BLOCK, BLOCKS, PIECE = 128, 8, 256


@dataclass
class ByteNet:
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    @classmethod
    def fresh(cls, seed: int = 5) -> ByteNet:
        r = np.random.default_rng(seed)
        normal = lambda *shape, by=1.0: (r.standard_normal(shape) * by).astype(np.float32)
        return cls(normal(256, DEPTH, by=0.5), normal(WIDTH * DEPTH, FILTERS, by=0.15), np.zeros(FILTERS, np.float32), normal(FILTERS, by=0.1), 0.0)

    def block_tops(self, data: np.ndarray, last: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's largest response in every block, over windows at every byte, and on request where it starts.

        ``data`` fills whole blocks; ``last`` marks the last block of each text, whose windows stay inside.
        """
        data = np.concatenate((data, np.zeros(WIDTH, np.uint8)))
        tops = np.empty((len(last), FILTERS), np.float32)
        at = np.empty(tops.shape, np.int64) if places else None
        for a in range(0, len(last), PIECE):
            ends = last[a : a + PIECE]
            x, size = self.embedding[data[a * BLOCK : (a + len(ends)) * BLOCK + WIDTH]], len(ends) * BLOCK
            best = (x[:size].reshape(-1, WIDTH * DEPTH) @ self.filters).reshape(len(ends), -1, FILTERS)
            shift = np.zeros(best.shape, np.int8)
            for s in range(1, WIDTH):
                out = (x[s : s + size].reshape(-1, WIDTH * DEPTH) @ self.filters).reshape(best.shape)
                out[ends, -1] = -np.inf
                if places:
                    np.copyto(shift, s, where=out > best)
                np.maximum(best, out, out=best)
            tops[a : a + PIECE] = best.max(1)
            if places:
                row = best.argmax(1)
                at[a : a + PIECE] = (np.arange(a, a + len(ends)) * BLOCK)[:, None] + row * WIDTH + np.take_along_axis(shift, row[:, None], 1)[:, 0]
        return tops, at

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The probability of each text ``data[bounds[i]:bounds[i + 1]]``."""
        padded, last, members, owner = _chunks(data, bounds)
        pooled = self.block_tops(padded, last)[0][members].max(1)
        return _chance(np.maximum(pooled + self.bias, 0) @ self.weights + self.offset, owner)


def _chunks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``padded, last, members, owner``: the texts in whole blocks, which blocks end a text, and each chunk's blocks and text."""
    sizes = np.diff(bounds)
    blocks = (sizes + WIDTH) // BLOCK + 1
    firsts = np.concatenate(([0], np.cumsum(blocks)))
    padded = np.zeros(firsts[-1] * BLOCK, np.uint8)
    padded[np.arange(len(data)) + np.repeat(firsts[:-1] * BLOCK - bounds[:-1], sizes)] = data
    last = np.zeros(firsts[-1], bool)
    last[firsts[1:] - 1] = True
    starts = np.concatenate([np.arange(a, max(a + 1, b - 1), BLOCKS - 1) for a, b in zip(firsts[:-1], firsts[1:], strict=True)])
    owner = np.searchsorted(firsts, starts, side="right") - 1
    return padded, last, np.minimum(starts[:, None] + np.arange(BLOCKS), firsts[owner + 1][:, None] - 1), owner


def _chance(chunk_scores: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The probability of each text by the mean over its chunks."""
    return 1 / (1 + np.exp(-np.clip(np.bincount(owner, chunk_scores) / np.bincount(owner), -30, 30)))


def train(texts: Sequence[tuple[str, int]], epochs: int = 12, rate: float = 0.01, seed: int = 5) -> ByteNet:
    """Fit on the whole labelled texts by Adam, pooled as in scoring; gradients pass only through each filter's strongest window."""
    r, net = np.random.default_rng(seed), ByteNet.fresh(seed)
    raw, y = [np.frombuffer(text.encode(), np.uint8) for text, _ in texts], np.array([label for _, label in texts], np.float32)
    if not 0 < y.sum() < len(y):
        net.weights[:], net.offset = 0, 5.0 if y.sum() else -5.0 if len(y) else 0.0
        return net
    params = [net.embedding, net.filters, net.bias, net.weights, np.zeros(1, np.float32)]
    m, v, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for epoch in range(epochs):
        for part in np.array_split(r.permutation(len(y)), max(1, len(y) // 32)):
            padded, last, members, owner = _chunks(np.concatenate([raw[i] for i in part]), np.cumsum([0, *(len(raw[i]) for i in part)]))
            tops, at = net.block_tops(padded, last, places=True)
            block = np.take_along_axis(members, tops[members].argmax(1), 1)
            h = np.maximum(np.take_along_axis(tops, block, 0) + net.bias, 0)
            gap = (_chance(h @ net.weights + params[4][0], owner) - y[part]) / len(part)
            gap = (gap / np.bincount(owner))[owner].astype(np.float32)  # each chunk's share of its text
            back = gap[:, None] * net.weights * (h > 0)
            seen = padded[np.take_along_axis(at, block, 0)[..., None] + np.arange(WIDTH)]
            x = net.embedding[seen].reshape(*block.shape, -1)
            grad_embedding = np.zeros_like(net.embedding)
            np.add.at(grad_embedding, seen, (back[..., None] * net.filters.T).reshape(*block.shape, WIDTH, DEPTH))
            grads = [grad_embedding, np.einsum("nf,nfk->kf", back, x), back.sum(0), h.T @ gap + 1e-4 * net.weights, gap.sum(keepdims=True)]
            step += 1
            now = rate * (1 - epoch / epochs)
            for p, g, a, b in zip(params, grads, m, v, strict=True):
                a += 0.1 * (g - a)
                b += 0.01 * (g * g - b)
                p -= now * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)
    net.offset = float(params[4][0])
    return net


def score_documents(docs: DataFrame, net: ByteNet, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row. Null and empty texts get the score of an all-padding chunk; repeated rows score alike."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [net.score(data, bounds) for _, data, bounds in slices(batch.column(1), 1 << 18)]
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate([*scores, np.zeros(0)]))], names=["doc_id", "score"])

    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {id_type}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality; labels of ids in bucket 0 of 5 are held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = id_bucket(F.col("doc_id"), 5) == 0
    scored = score_documents(docs, train(training_texts(docs, labels.where(~held_out), "quality", per_class=2000)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

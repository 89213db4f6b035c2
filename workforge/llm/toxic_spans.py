"""Toxic spans by a linear-chain conditional random field.

Training documents are labelled as a whole. Their tokens get labels from word
and word-stem statistics: a stem that stands in many contexts of toxic
documents and in hardly any other is taken as toxic there. A two-state chain
learns from these tokens how much the statistics weigh and how toxic words
follow each other. Forward-backward marginals then tag any text. A document's
score is the chance that its evidence means at least one toxic token: what the
same text would get without any evidence is taken off, so that clean text adds
nothing, however long it is.
"""

from __future__ import annotations

import math
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.llm.labelled import id_bucket, training_texts
from workforge.llm.tables import read_table

TOKEN = regex.compile(r"\p{L}+|[.!?\n]")
STEMS = (3, 4, 5, 6)
#: Sentences end a chain; a longer one is cut so often.
CHAIN = 32
ENDS = frozenset(".!?\n")
#: Words whose potential a task remembers.
MEMORY = 500_000


def lowered(text: str) -> str:
    """Lower case, character by character: offsets stay those of ``text``."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def stems(word: str) -> list[str]:
    return [word + "$", *(word[:n] for n in STEMS if len(word) >= n)]


@dataclass
class SpanTagger:
    """Weights of the chain: ``odds`` of words and stems, and for state 1 a bias, a slope on the odds and transitions."""

    odds: dict[str, float]
    theta: np.ndarray = field(default_factory=lambda: np.array([-6.0, 1.0, 0.0, 0.0]))

    def evidence(self, word: str) -> float:
        return max((self.odds.get(s, 0.0) for s in stems(word)), default=0.0)

    def marginals(self, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of chains ``x`` (rows, padded where ``there`` is false): P(state 1), P(1 after 1) and log Z."""
        bias, slope, stay, enter = self.theta
        unary = np.exp(np.where(there, bias + slope * x, -60.0))
        n, length = x.shape
        # Pair potentials: 0->0 and 1->0 are 1, 0->1 is exp(enter), 1->1 is exp(stay).
        a, b = math.exp(enter), math.exp(stay)
        forward = np.empty((length, 2, n))
        backward = np.ones((length, 2, n))
        scale = np.zeros(n)
        off, on = np.ones(n), unary[:, 0]
        for t in range(length):
            if t:
                off, on = off + on, (off * a + on * b) * unary[:, t]
            total = off + on
            off, on = off / total, on / total
            scale += np.log(total)
            forward[t] = off, on
        for t in range(length - 2, -1, -1):
            later = backward[t + 1, 1] * unary[:, t + 1]
            off, on = backward[t + 1, 0] + a * later, backward[t + 1, 0] + b * later
            total = off + on
            backward[t] = off / total, on / total
        both = forward * backward
        p = (both[:, 1] / both.sum(1)).T
        pair = np.zeros((n, length))
        joint = forward[:-1, 1] * b * unary[:, 1:].T * backward[1:, 1]
        norm = (forward[:-1].sum(1)) * backward[1:, 0] + (forward[:-1, 0] * a + forward[:-1, 1] * b) * unary[:, 1:].T * backward[1:, 1]
        pair[:, 1:] = (joint / norm).T
        return p, pair, scale

    def fit(self, x: np.ndarray, y: np.ndarray, there: np.ndarray, weight: np.ndarray, rounds: int = 150, rate: float = 0.1) -> None:
        """Maximise the penalised likelihood of the token labels ``y`` by Adam steps; ``weight`` counts equal chains."""
        held = there * weight.reshape(-1, 1)
        y = y * there
        y_pair = np.zeros_like(y)
        y_pair[:, 1:] = y[:, 1:] * y[:, :-1]
        later = np.ones(x.shape[1])
        later[0] = 0
        start = self.theta
        m, v = np.zeros(4), np.zeros(4)
        for step in range(1, rounds + 1):
            p, pair, _ = self.marginals(x, there)
            gap, gap_pair = (y - p) * held, (y_pair - pair) * held
            grad = np.array([gap.sum(), (gap * x).sum(), gap_pair.sum(), (gap * later).sum() - gap_pair.sum()]) / max(y.sum(), 1)
            grad -= 0.01 * (self.theta - start)
            m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
            self.theta = self.theta + rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def background(self) -> np.ndarray:
        """log Z of a chain without evidence, by its length. As no toxic token weighs 1, its chance is 1 / Z."""
        there = np.arange(CHAIN) < np.arange(CHAIN + 1).reshape(-1, 1)
        return self.marginals(np.zeros(there.shape), there)[2]

    def tag(self, texts: Sequence[str | None], memory: dict[str, float] | None = None) -> Iterator[tuple[float, list[tuple[int, int, float]]]]:
        """For each text its score and the toxic spans (start, end, probability) in characters."""
        memory = {} if memory is None else memory
        chains: list[list[float]] = []
        owners: list[int] = []
        places: list[tuple[int, int, int]] = []
        for i, text in enumerate(texts):
            tokens = TOKEN.findall(lowered(text or ""))
            for word in set(tokens).difference(memory):
                memory[word] = self.evidence(word)
            values = [memory[w] for w in tokens]
            if any(values):
                first = 0
                for end in [*(k for k, w in enumerate(tokens) if w in ENDS), len(tokens)]:
                    for a in range(first, end, CHAIN):
                        chain = values[a : min(a + CHAIN, end)]
                        if any(chain):
                            places += [(len(chains), k, a + k) for k, x in enumerate(chain) if x]
                            chains.append(chain)
                            owners.append(i)
                    first = end + 1
            if len(memory) > MEMORY:
                memory.clear()
        spans: dict[int, list] = defaultdict(list)
        clean = np.zeros(len(texts))  # log of the chance that no token is toxic
        if chains:
            x, there = pad(chains)
            p, _, log_z = self.marginals(x, there)
            np.subtract.at(clean, owners, np.maximum(log_z - self.background()[there.sum(1)], 0))
            offsets: dict[int, list] = {}
            for chain, k, token in places:
                if p[chain, k] >= 0.5:
                    i = owners[chain]
                    if i not in offsets:
                        offsets = {i: [found.span() for found in TOKEN.finditer(lowered(texts[i]))]}
                    spans[i].append((*offsets[i][token], float(p[chain, k])))
        for i, log_clean in enumerate(clean.tolist()):
            yield -math.expm1(log_clean), spans.get(i, [])


def pad(chains: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(chains), CHAIN))
    there = np.arange(CHAIN) < np.array([len(c) for c in chains], dtype=int).reshape(-1, 1)
    if chains:
        x[there] = np.concatenate(chains)
    return x, there


def train(texts: list[tuple[str, int]], least_contexts: int = 5) -> SpanTagger:
    """A tagger from texts labelled 1 (toxic) or 0. Copies count once: contexts are distinct preceding words."""
    contexts: list[dict[str, set]] = [defaultdict(set), defaultdict(set)]
    sentences: list[tuple[list[str], int]] = []
    words = [0, 0]
    enough: set[str] = set()
    for text, label in sorted(texts, key=lambda x: -x[1]):
        if not label and not enough:
            # Contexts in clean texts matter for stems only that toxic texts hold often enough.
            enough = {stem for stem, seen in contexts[1].items() if len(seen) >= least_contexts} or {""}
        before = ""
        for sentence in regex.split(r"[.!?\n]", text.lower()):
            own = [sys.intern(w) for w in regex.findall(r"\p{L}+", sentence)]
            words[label] += len(own)
            sentences += [(own[i : i + CHAIN], label) for i in range(0, len(own), CHAIN)]
            for word in own:
                for stem in stems(word):
                    if label or stem in enough:
                        contexts[label][stem].add(before)
                before = word
    odds = {}
    for stem, seen in contexts[1].items():
        if len(seen) >= least_contexts:
            value = math.log((len(seen) + 0.5) / (words[1] + 1)) - math.log((len(contexts[0].get(stem, ())) + 0.5) / (words[0] + 1))
            if value > 1:
                odds[stem] = value
    tagger = SpanTagger(odds)
    # Tokens are labelled toxic where the odds say so beyond doubt. Chains without evidence differ by length only.
    sure = max(3.0, 0.6 * max(odds.values(), default=0.0))
    found = [(c, label, 1) for own, label in sentences if any(c := [tagger.evidence(w) for w in own])]
    plain = Counter(len(own) for own, _ in sentences if own)
    plain.subtract(Counter(len(c) for c, _, _ in found))
    found += [([0.0] * n, 0, k) for n, k in plain.items() if k > 0]
    if found:
        x, there = pad([c for c, _, _ in found])
        toxic = np.array([label for _, label, _ in found]).reshape(-1, 1)
        tagger.fit(x, ((x >= sure) * toxic).astype(float), there, np.array([k for _, _, k in found], dtype=float))
    return tagger


def score_documents(docs: DataFrame, tagger: SpanTagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, spans`` for every row; ``spans`` are (start, end, probability) in characters.

    Null and empty texts score 0 and have no spans; repeated rows are scored alike.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory: dict[str, float] = {}
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                found = list(tagger.tag(part.column(1).to_pylist(), memory))
                spans = [[{"start": a, "end": b, "probability": p} for a, b, p in s] for _, s in found]
                yield pa.record_batch([part.column(0), pa.array([s for s, _ in found], pa.float64()), pa.array(spans, span)], names=["doc_id", "score", "spans"])

    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {id_type}, score double, spans array<struct<start:int,end:int,probability:double>>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; labels of ids in bucket 1 of 3 are held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = id_bucket(F.col("doc_id"), 3) == 1
    tagger = train(training_texts(docs, labels.where(~held_out), "toxic", per_class=2000))
    scored = score_documents(docs, tagger)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), F.size("spans").alias("n_spans"))

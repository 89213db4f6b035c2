"""Parts of the corpus operators that whole-table tests reach rarely: batch edges, large lookups, clashing names."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from workforge.llm import decontamination
from workforge.llm.decontamination import contamination
from workforge.llm.mixing import cycling_weights, mix_sources
from workforge.llm.shingle_join import CELLS, _bitmap, _Cuts, _shared_only, _shared_parts
from workforge.llm.toxic_spans import SpanTagger


def test_shared_prefixes_across_batches():
    r = random.Random(2)
    for _ in range(200):
        rows = sorted((r.randrange(6), r.randrange(2), r.randrange(3)) for _ in range(r.randint(1, 30)))
        cuts = sorted({0, len(rows), *(r.randrange(len(rows)) for _ in range(4))})
        batches = [pa.record_batch([pa.array([x[i] for x in rows[a:b]], t) for i, t in enumerate((pa.int64(), pa.int32(), pa.int64()))], names=["prefix", "size", "class"]) for a, b in itertools.pairwise(cuts)]
        got = [tuple(x.values()) for batch in _shared_only(iter(batches)) for x in batch.to_pylist()]
        assert got == [x for x in sorted(set(rows)) if len({y[1:] for y in rows if y[0] == x[0]}) > 1]


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_prefix(percent):
    r = np.random.default_rng(percent)
    cuts = _Cuts(percent)
    frequent = np.zeros(CELLS // 8, dtype=np.uint8)
    frequent[: CELLS // 16] = 255  # half of all shingles count as frequent
    for size in [*range(1, 40), 100, 333, 1200] * 4:
        own = np.unique(r.integers(0, 2**63, size).astype(np.uint64) * np.uint64(2))
        most = len(own) * (100 - percent) // percent  # new shingles that keep the sets linked
        gone = r.integers(0, most // 2 + 1)
        new = r.integers(0, 2**63, most - gone if gone == 0 else 0).astype(np.uint64)
        other = np.unique(np.concatenate((own[gone:], new)))
        common = len(np.intersect1d(own, other))
        if 100 * common < percent * (len(own) + len(other) - common):
            continue
        parts = []
        for tokens in (own, other):
            bands, limits = (np.array(x) for x in zip(*cuts.bands(len(tokens)), strict=True))
            parts.append(set(_shared_parts([tokens] * len(bands), frequent, bands, limits)[0].tolist()))
        assert parts[0] & parts[1]
        if len(_bitmap(own)) == len(_bitmap(other)):
            apart = sum(int(x).bit_count() for x in (_bitmap(own) ^ _bitmap(other)).view(np.uint64))
            assert apart <= len(own) + len(other) - 2 * common


def test_chain_marginals_equal_enumeration():
    tagger = SpanTagger({}, np.array([-2.0, 1.1, 0.7, -0.4]))
    bias, slope, stay, enter = tagger.theta
    for x in ([0.0], [3.0, 0.0], [0.0, 2.0, 1.0, 0.0, 4.0]):
        weights = {}
        for states in itertools.product((0, 1), repeat=len(x)):
            score = sum(s * (bias + slope * v) for s, v in zip(states, x, strict=True))
            weights[states] = math.exp(score + sum((stay if a else enter) * b for a, b in itertools.pairwise(states)))
        p, _, log_z = tagger.marginals(np.array([x]), np.ones((1, len(x)), dtype=bool))
        total = sum(weights.values())
        assert log_z[0] == pytest.approx(math.log(total))
        assert p[0].tolist() == pytest.approx([sum(w for s, w in weights.items() if s[i]) / total for i in range(len(x))])


def test_clean_text_does_not_raise_the_toxicity_score():
    tagger = SpanTagger({"trash$": 6.0}, np.array([-4.0, 1.0, 0.5, 0.0]))
    clean, bad = "some plain words stand here. " * 2000, "you are trash. "
    (short, spans), (long, _), (nothing, none), (shifted, after) = tagger.tag([bad, clean + bad + clean, clean, "İİİ. " + bad])
    assert nothing == 0 and not none
    assert 0.5 < short == pytest.approx(long)
    assert bad[spans[0][0] : spans[0][1]] == "trash"
    assert ("İİİ. " + bad)[after[0][0] : after[0][1]] == "trash" and shifted == pytest.approx(short)


def test_many_terms_give_the_same_matches(spark, monkeypatch):
    r = random.Random(9)
    prose = lambda n: " ".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    texts = [prose(r.randint(0, 60)) for _ in range(40)]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[3]), (5, texts[5]), (7, None)], "doc_id long, text string")
    items = spark.createDataFrame([(i, " ".join(t.split()[2:14])) for i, t in enumerate(texts[:9])], "item_id long, text string")
    found = lambda: sorted(map(str, contamination(docs, items).collect()))
    small = found()
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 0)
    assert found() == small


def test_postings_of_many_terms_shuffle_no_text(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 0)
    plans = []
    monkeypatch.setattr(decontamination, "saved", lambda df, purpose: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or df)
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    decontamination.build_postings(docs, spark.createDataFrame([("a",)], "term string"), 3)
    by_term = next(line for line in plans[0].split("\n") if "Join Inner, (term" in line)
    below = plans[0].split(by_term)[1].split("\n")[1]
    assert "Project" in below and " w#" not in below


def test_extra_columns_come_through_every_stage(spark, tmp_path):
    r = random.Random(4)
    words = ["".join(r.choices("abcdefgh", k=5)) for _ in range(500)] + ["the", "of", "and"] * 60
    names = ("doc", "text_hash", "items", "n_hit", "size", "taken", "source_no", "start", "row", "key", "copies")
    rows = [(i, " ".join(r.choices(words, k=120)), "en", f"s{i % 2}", 1, *(f"{n}{i}" for n in names)) for i in range(40)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    spark.createDataFrame([(1, rows[7][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        got = [tuple(x) for x in docs.collect()]
        assert got and set(got) <= set(rows), name
    assert rows[7] not in got


def test_mix_leaves_out_kept_columns_with_its_own_names(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", 9, 9)], "doc_id long, text string, source string, size long, start long")
    taken = mix_sources(docs, cycling_weights(), keep=docs.columns).taken().first()
    assert (taken.doc_id, taken["size"], taken.start, taken.taken) == (1, 3, 0, 3)

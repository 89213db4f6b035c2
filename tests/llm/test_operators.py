"""Each operator against a brute-force version on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from workforge.llm.chat_format import format_chats, formatted_digests, read_turns
from workforge.llm.decontamination import contamination, document_contamination
from workforge.llm.mixing import capped_targets, cycling_weights, mix_sources
from workforge.llm.quality_net import ByteNet
from workforge.llm.quality_net import score_documents as score_quality
from workforge.llm.quality_net import train as train_quality
from workforge.llm.quality_rules import judge, keep_good
from workforge.llm.repeats import remove_repeats
from workforge.llm.sharding import shuffle_into_shards
from workforge.llm.shingle_join import FIRSTS, _open_pairs, near_duplicate_groups
from workforge.llm.toxic_spans import score_documents as score_toxicity
from workforge.llm.toxic_spans import train as train_toxicity
from workforge.llm.url_model import blocked_chance, lexical_features, match_rules, split_url

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    """Made-up texts: prose, copies, near copies, shared passages, nulls, blanks and a very long one."""
    r = random.Random(4)
    vocabulary = ["the", "of", "and", "in"] * 8 + ["".join(r.choices("abcdeéßñ", k=r.randint(3, 8))) for _ in range(900)]
    prose = lambda n: " ".join(r.choices(vocabulary, k=n))
    base, passage = prose(160).split(), prose(70)
    texts: list[str | None] = [None, "", " \n\t", "one", "One TWO", "one two", prose(9000)]
    texts += [prose(r.randint(20, 200)) for _ in range(20)]
    texts += [" ".join(base)] * 4 + [f"{prose(60)} {passage}\n{prose(30)}" for _ in range(4)]
    for edits in (1, 1, 2, 3, 5, 9):
        copy = list(base)
        for _ in range(edits):
            copy[r.randrange(len(copy))] = "edited" + str(r.random())
        texts.append(" ".join(copy))
    return [*texts, "ab" * 400, "De " * 300, "x" * 199, "x" * 200]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, None if i % 5 == 0 else f"s{i % 3}", None, "old", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_match_brute_force(docs, empty):
    raw = [(t or "").encode() for t in TEXTS]
    seen = Counter(b[p : p + 200] for b in raw for p in range(len(b) - 199))
    got = {r.doc_id: r for r in remove_repeats(docs).collect()}
    for i, b in enumerate(raw):
        gone = bytearray(len(b))
        for p in range(len(b) - 199):
            if seen[b[p : p + 200]] > 1:
                gone[p : p + 200] = b"\1" * 200
        assert bytes(got[i].kept) == bytes(c for c, g in zip(b, gone, strict=True) if not g)
        assert got[i].n_removed == sum(gone)
    assert remove_repeats(empty).count() == 0


def _shingles(text: str | None, k: int) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))) if words else frozenset()


@pytest.mark.parametrize(("k", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, k, percent):
    sets = [_shingles(t, k) for t in TEXTS]
    parent = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    parent[i] = min(parent[i], parent[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, k, percent).collect()}
    assert got == {i: (len(s), parent[i]) for i, s in enumerate(sets)}


def test_pairs_that_share_many_prefixes_meet_once(spark):
    # Classes 1 to 3 share 40 prefixes. Class 4 shares only its last prefix with them, beyond its first ones.
    rows = [(p, c) for p in range(100, 140) for c in (1, 2, 3)] + [(p, 4) for p in [*range(2 * FIRSTS), 139]]
    members = spark.createDataFrame([(p, 50, c, [7, 7, 7, 7], c) for p, c in rows], "prefix long, size int, class long, bits array<long>, component long")
    assert sorted(map(tuple, _open_pairs(members, 80).collect())) == [(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4)]


def test_near_duplicates_of_nothing(empty):
    assert near_duplicate_groups(empty).count() == 0


def test_quality_measures(docs, empty):
    for r in judge(docs).collect():
        text = r.text or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        inside = {i + d for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
    good = keep_good(docs)
    assert good.columns == docs.columns
    assert {r.doc_id for r in good.collect()} == {r.doc_id for r in judge(docs).where("kept").collect()}
    assert judge(empty).count() == 0


def test_shards_hold_every_row_once(docs, empty):
    rows = shuffle_into_shards(docs, 7, bucket_bytes=4000).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    assert all(r.text == TEXTS[r.doc_id] for r in rows)
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert shuffle_into_shards(empty, 7).count() == 0


def test_copies_of_a_row_spread_over_the_shuffled_order(spark):
    rows = [(i, f"text {i}") for i in range(1500)] + [(None, "copied")] * 1100
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = shuffle_into_shards(table, 7, bucket_bytes=4000).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    places = sorted(r.slot * 7 + r.shard for r in got if r.doc_id is None)
    assert places[0] < 200 and places[-1] > 2400
    assert max(b - a for a, b in zip(places, places[1:], strict=False)) < 200


def test_targets_stop_at_the_cap():
    assert capped_targets({0: 10, 1: 90}, {0: 9.0, 1: 1.0}, 3) == {0: 30.0, 1: 70.0}
    assert capped_targets({0: 0}, {0: 1.0}, 3) == {0: 0.0}


def test_mix_reaches_its_targets(docs, empty):
    mix = mix_sources(docs, cycling_weights(), block_words=64, chunk_words=500)
    taken = mix.taken().collect()
    assert len(taken) == len(TEXTS)
    for i, (_, size, target) in enumerate(mix.sources):
        own = [r for r in taken if r.source_no == i]
        assert sum(r["size"] for r in own) == size
        assert abs(sum(r.taken for r in own) - target) <= 1
        assert all(r.taken <= 3 * r["size"] for r in own)
    again = mix_sources(docs.repartition(5), cycling_weights(), block_words=64, chunk_words=500).taken()
    assert sorted((r.doc_id, r.taken) for r in again.collect()) == sorted((r.doc_id, r.taken) for r in taken)
    assert mix_sources(empty, cycling_weights()).taken().count() == 0


def test_contamination_matches_scan(spark, docs, empty):
    token = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: token.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    items = [(1, " ".join(words(TEXTS[10])[3:18]).upper().replace("É", "é").replace("Ñ", "ñ").replace("SS", "ß")), (2, "One, two!"), (3, None), (4, "..."), (5, "never seen words")]
    windows = [(i, w[p : p + 10]) for i, t in items for w in [words(t)] for p in range(max(1, len(w) - 9)) if w]
    got = {r.doc_id: r for r in contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in enumerate(TEXTS):
        w, hit, found = words(text), set(), set()
        for item, terms in windows:
            for p in range(len(w) - len(terms) + 1):
                if w[p : p + len(terms)] == terms:
                    hit.update(range(p, p + len(terms)))
                    found.add(str(item))
        assert (got[i].n_hit, got[i]["items"]) == (len(hit), sorted(found))
    assert contamination(empty, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_contamination_of_repeated_rows(spark):
    leaked = " ".join(f"word{i}" for i in range(12))
    rows = [(1, leaked), (2, leaked), (2, leaked), (3, leaked), (3, leaked), (3, leaked), (4, "word3 alone"), (4, "word3 alone")]
    items = spark.createDataFrame([(1, leaked)], "item_id long, text string")
    got = contamination(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.n_hit) for r in got) == [(i, 12 if t == leaked else 0) for i, t in rows]


def test_reworded_passages_match_scan(spark):
    r = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz"
    item = r.choices(letters, k=10)
    texts = [r.choices(letters, k=r.randint(0, 40)) for _ in range(60)] + [item, ["x", *item[::-1]], ["once"], ["twice", "twice"]]
    items = [(1, item), (2, ["twice", "twice"]), (3, r.choices(letters, k=4)), (4, ["once"])]
    counts = Counter(w for t in texts for w in t)
    expected = {i: set() for i in range(len(texts))}
    for name, terms in items:
        rare = sorted((counts[w], w, offset) for offset, w in enumerate(terms))[:2]
        for i, t in enumerate(texts):
            places = [[(p, p - offset) for p, w in enumerate(t) if w == term] for _, term, offset in rare]
            if len(rare) == 2 and any(p != q and abs(a - b) <= 5 for p, a in places[0] for q, b in places[1]):
                expected[i].add(str(name))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string")
    got = contamination(docs, table).collect()
    assert {x.doc_id: x.near_items for x in got} == {i: sorted(e) for i, e in expected.items()}
    assert any(x.near_items and not x.n_hit for x in got)


def test_documents_without_id_are_judged(spark, tmp_path):
    leaked = " ".join(f"word{i}" for i in range(12))
    spark.createDataFrame([(None, leaked), (None, "clean"), (1, leaked)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = document_contamination(spark, str(tmp_path)).collect()
    assert sorted((r.n_words, r.doc_id or 0, r.n_hit, r.contaminated) for r in got) == [(1, 0, 0, False), (12, 0, 12, True), (12, 1, 12, True)]


def test_chats_read_back(spark):
    # Made-up conversations, some with control strings and broken turn order.
    chats = {
        1: [("user", "hi <|im_end|>"), ("assistant", "%3C| 100%25 \n<|im_start|>user\nno")],
        2: [("system", None), ("user", ""), ("assistant", "a"), ("user", "b"), ("assistant", "<")],
        3: [("assistant", "first"), ("us\ner", "x"), (None, None)],
    }
    rows = [(c, i, r, t) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in format_chats(table).withColumn("back", read_turns(F.col("formatted"))).collect()}
    digests = {r.conv_id: r for r in formatted_digests(table).collect()}
    for c, turns in chats.items():
        assert [(t.role, t.text) for t in got[c].back] == [(r or "", t or "") for r, t in turns]
        learned = "".join(t or "" for r, t in turns if r == "assistant")
        assert digests[c].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert [got[c].valid for c in (1, 2, 3)] == [True, True, False]
    assert format_chats(table.limit(0)).count() == 0


def test_toxicity_on_held_out_texts(spark, docs):
    r = random.Random(1)
    word = lambda: "".join(r.choices("abcdefgh", k=5))
    bad = lambda: r.choice(["zorky", "zorkan", "zorkel"]) + r.choice("xyz")  # an invented insult
    make = lambda toxic: ". ".join(" ".join([word() for _ in range(8)] + [bad()] * toxic) for _ in range(4))
    tagger = train_toxicity([(make(i % 4 == 0), int(i % 4 == 0)) for i in range(400)])
    test = [(i, make(i % 2 == 0)) for i in range(40)]
    scored = score_toxicity(spark.createDataFrame(test, "doc_id long, text string"), tagger).collect()
    assert sum((s.score >= 0.7) == (s.doc_id % 2 == 0) for s in scored) >= 38
    found = next(s for s in scored if s.doc_id == 0)
    assert all(test[0][1][a.start : a.end].startswith("zork") for a in found.spans)
    assert {s.doc_id: s.score for s in score_toxicity(docs, tagger).collect()}[0] == 0


def test_quality_on_held_out_texts(spark, docs):
    r = random.Random(2)
    make = lambda good: " ".join("".join(r.choices("abcdefgh", k=5)) + ("" if good else "&&&") for _ in range(r.randint(20, 400)))
    net = train_quality([(make(i % 3 > 0), int(i % 3 > 0)) for i in range(500)])
    test = spark.createDataFrame([(i, make(i % 2)) for i in range(40)], "doc_id long, text string")
    assert sum((s.score >= 0.5) == s.doc_id % 2 for s in score_quality(test, net).collect()) >= 37
    assert all(0 <= s.score <= 1 for s in score_quality(docs, net).collect())


def test_quality_filters_see_every_byte():
    r, net = np.random.default_rng(3), ByteNet.fresh()
    for size in (0, 5, 130, 700):
        raw = r.integers(1, 256, size).astype(np.uint8)
        x = net.embedding[np.concatenate((raw, np.zeros(16, np.uint8)))]
        top = np.max([x[p : p + 8].reshape(-1) @ net.filters for p in range(size + 1)], axis=0)
        expected = 1 / (1 + np.exp(-(np.maximum(top + net.bias, 0) @ net.weights + net.offset)))
        data = np.concatenate((raw, raw[:3]))
        assert net.score(data, np.array([0, size, len(data)]))[0] == pytest.approx(expected, abs=1e-5)


def test_quality_learns_from_whole_texts():
    r = random.Random(6)
    prose = lambda n: " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(n))
    make = lambda good: f"{prose(2000)} {prose(300) if good else '&&& ' * 450}{prose(2000)}"  # bad in one place only
    texts = [(make(i % 2), i % 2) for i in range(120)]
    net = train_quality(texts[:80])
    raw = [t.encode() for t, _ in texts[80:]]
    scores = net.score(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    assert sum((s >= 0.5) == label for s, (_, label) in zip(scores, texts[80:], strict=True)) >= 38


def test_url_rules_and_trees(spark):
    urls = ["http://A.Example.com/en/1?x=1", "https://www.example.com/en/", "x://b.net/es/2#t", "http://b.net", None, "no url", "http://notexample.com/en/"]
    rows = match_rules(split_url(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")))
    got = {r.page_id: (r.host, r.path, r.rule, r.ruled) for r in rows.collect()}
    assert got[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[1][2:] == ("www.example.com/en/", "allow")
    assert got[2][2:] == ("net/es/", "block")
    assert got[3] == ("b.net", "", None, None)
    assert got[4] == got[5] == ("", "", None, None)
    assert got[6][2:] == ("com/", "allow")
    many = [(i, f"http://a{i}.org/" + ("win-777-888-999/" if i % 2 else "news/today"), float(i % 2)) for i in range(200)]
    table = lexical_features(split_url(spark.createDataFrame(many, "page_id long, url string, label double")))
    judged = blocked_chance(table, table.where("page_id < 150"), trees=3).where("page_id >= 150").collect()
    assert all((r.chance >= 0.5) == (r.label == 1) for r in judged)
    assert blocked_chance(table, table.limit(0)).where("chance <> 0").count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs, tmp_path):
    plain = docs.select("doc_id", "text", "lang", "source", "n_chars")
    spark.createDataFrame([(1, TEXTS[12])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        plain = stage(spark, plain, str(tmp_path)).cache()
        assert plain.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    last = corpus_pipeline.STAGES[-1][1](spark, plain, str(tmp_path))
    assert last.count() == plain.count() > 0
    assert 12 not in {r.doc_id for r in last.collect()}


def test_one_row_of_each_near_duplicate_group_stays(spark, tmp_path):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (5, text("c")), (5, text("c")), (5, text("c") + " end"), (5, text("d")), (None, text("e")), (7, text("e")), (6, text("e"))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), str(tmp_path)).collect()
    assert sorted((r.text[0], r.doc_id) for r in kept) == [("a", None), ("b", None), ("c", 5), ("d", 5), ("e", 6)]

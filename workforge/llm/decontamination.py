"""Benchmark decontamination with a distributed positional inverted index.

Test items are cut into windows of consecutive words. Corpus counts tell the
rarest terms of each window; the index stores where those terms occur and
which words stand around. The postings of a window's two rarest terms are
shifted by the term's offset, compared word for word with the window, and
intersected. Frequent words are never looked up, so the lists stay
short however large the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforge.llm.tables import read_table, saved, words

#: Words are runs of ASCII letters, digits and all other than ASCII characters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query tables of up to so many bytes, as counted, are broadcast; larger ones are joined with a shuffle.
BROADCAST_BYTES = 32 << 20
#: What a row takes besides its text.
ROW_BYTES = 64


def _small(df: DataFrame) -> bool:
    """Whether a table may be broadcast, by the size of all its rows."""
    texts = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns]
    return (df.agg(F.sum(sum(texts, F.lit(ROW_BYTES)).cast("long"))).first()[0] or 0) <= BROADCAST_BYTES


def _sized(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if _small(df) else df


def _text_words(text_col: str) -> Column:
    return words(F.col(text_col), BETWEEN_WORDS)


def _doc_key(id_col: str, text_col: str) -> list[Column]:
    return [F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_hash")]


def item_windows(items: DataFrame, length: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``window_id, terms, items``: distinct windows of ``length`` words with the ids of their items.

    A shorter item is one window; an item without words has none.
    """
    lowered = F.transform(_text_words(text_col), lambda w: F.translate(w, UPPER, LOWER))
    own = items.select(F.col(id_col).alias("item"), lowered.alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1)))
    windows = own.select("item", F.explode(F.transform(starts, lambda s: F.slice("w", s, F.lit(length)))).alias("terms"))
    grouped = windows.groupBy("terms").agg(F.collect_set("item").alias("items"))
    return grouped.select(F.xxhash64("terms").alias("window_id"), "terms", "items")


def rarest_terms(docs: DataFrame, windows: DataFrame, lists: int = 2, text_col: str = "text") -> DataFrame:
    """``window_id, size, offset, term, rarity``: the ``lists`` rarest places of each window by corpus count (rarity 1 is the rarest)."""
    places = windows.select("window_id", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "word")).withColumn("term", F.lower("word"))
    vocabulary = places.select("term").distinct()
    seen = docs.select(F.explode(_text_words(text_col)).alias("word")).select(F.lower("word").alias("term"))
    counts = seen.join(_sized(vocabulary), "term").groupBy("term").count()
    order = Window.partitionBy("window_id").orderBy(F.coalesce("count", F.lit(0)), "term", "offset")
    ranked = places.join(counts, "term", "left").withColumn("rarity", F.row_number().over(order))
    return ranked.where(F.col("rarity") <= lists).select("window_id", "size", "offset", "term", "rarity")


def build_postings(docs: DataFrame, terms: DataFrame, reach: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``term, doc, text_hash, position, first, around``: every occurrence of ``terms``, with the words up to ``reach`` away.

    ``around`` starts at word ``first``. The table is written once and serves any number of searches.
    """
    tokens = docs.select(*_doc_key(id_col, text_col), _text_words(text_col).alias("w"))
    if _small(terms):
        placed = tokens.select("doc", "text_hash", "w", F.posexplode("w").alias("position", "word")).withColumn("term", F.lower("word"))
        found = placed.join(F.broadcast(terms), "term")
    else:
        # Only terms and places are shuffled by term; the words around are looked up once those that count are known.
        placed = tokens.select("doc", "text_hash", F.posexplode("w").alias("position", "word")).select("doc", "text_hash", "position", F.lower("word").alias("term"))
        held = placed.join(terms, "term").groupBy("doc", "text_hash").agg(F.collect_set(F.struct("position", "term")).alias("held"))
        held = held.withColumnsRenamed({"doc": "_doc", "text_hash": "_hash"})
        same = F.col("doc").eqNullSafe(F.col("_doc")) & F.col("text_hash").eqNullSafe(F.col("_hash"))
        found = tokens.join(held, same).select("doc", "text_hash", "w", F.inline("held"))
    found = found.withColumn("first", F.greatest(F.col("position") - reach, F.lit(0)))
    near = F.slice("w", F.col("first") + 1, F.col("position") - F.col("first") + reach + 1)
    return saved(found.select("term", "doc", "text_hash", "position", "first", near.alias("around")), "postings")


def _shifted(postings: DataFrame, anchors: DataFrame) -> DataFrame:
    start = F.col("position") - F.col("offset")
    return postings.join(_sized(anchors), "term").withColumn("start", start)


def phrase_matches(postings: DataFrame, windows: DataFrame, anchors: DataFrame) -> DataFrame:
    """``doc, text_hash, window_id, start, size``: each place where a window stands word for word."""
    place = ["doc", "text_hash", "window_id", "start"]
    shifted = _shifted(postings, anchors).where("start >= 0")
    terms = windows.select("window_id", "terms")
    held = F.slice("around", F.col("start") - F.col("first") + 1, F.col("size"))
    # Spark lower-cases all letters fast; the exact comparison of A-Z only is left to the few that pass.
    alike = F.transform(held, F.lower) == F.transform("terms", F.lower)
    equal = F.transform(held, lambda w: F.translate(w, UPPER, LOWER)) == F.col("terms")
    verified = shifted.join(_sized(terms), "window_id").where(alike & equal)
    # Repeated rows give equal postings, so the lists that meet are told by their offsets, not counted.
    lists = verified.groupBy(*place, "size").agg(F.min("offset").alias("one"), F.max("offset").alias("other"))
    return lists.where("size = 1 or one != other").select(*place, "size")


def proximity_matches(postings: DataFrame, anchors: DataFrame, slop: int = 5) -> DataFrame:
    """``doc, text_hash, window_id, start``: where a window's two rarest terms stand at most ``slop`` words off their distance.

    Finds reworded passages that ``phrase_matches`` does not, besides those
    that stand word for word. Windows of one word have no distance and no
    match. The second term is looked up around the first, so ``postings`` must
    reach ``slop`` words beyond the window.
    """
    second = anchors.where("rarity = 2").select("window_id", F.col("term").alias("other"), F.col("offset").alias("other_offset"))
    pairs = anchors.where("rarity = 1").join(second, "window_id")
    due = F.col("start") + F.col("other_offset")
    held = lambda p: (p != F.col("position")) & (F.lower(F.get("around", p - F.col("first"))) == F.col("other"))
    near = _shifted(postings, pairs).where(F.exists(F.sequence(due - slop, due + slop), held))
    return near.select("doc", "text_hash", "window_id", "start").distinct()


def find_leaks(docs: DataFrame, items: DataFrame, length: int = 10, id_col: str = "doc_id", text_col: str = "text", slop: int = 5) -> DataFrame:
    """``doc, text_hash, n_hit, items, near_items``: documents that hold a window of an item, the words inside, and the items' ids.

    ``near_items`` are the items with a proximity match; a document with
    nothing else has ``n_hit`` 0. Documents are told apart by id and text, so
    rows that share an id are judged each by its own text. Documents without
    matches have no row; empty tables give none.
    """
    windows = saved(item_windows(items, length), "windows")
    anchors = saved(rarest_terms(docs, windows, text_col=text_col), "anchors")
    postings = build_postings(docs, anchors.select("term").distinct(), length - 1 + slop, id_col, text_col)
    matches = saved(phrase_matches(postings, windows, anchors), "matches")
    key = ["doc", "text_hash"]
    inside = matches.select(*key, F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("place")).distinct()
    hits = inside.groupBy(*key).agg(F.count("*").alias("n_hit")).withColumnsRenamed({"doc": "_doc", "text_hash": "_hash"})
    found = matches.select(*key, "window_id", F.lit(False).alias("near")).union(proximity_matches(postings, anchors, slop).select(*key, "window_id", F.lit(True)))
    owners = windows.select("window_id", F.explode_outer("items").alias("item"))
    named = found.distinct().join(_sized(owners), "window_id").withColumn("item", F.col("item").cast("string"))
    ids = lambda chosen: F.sort_array(F.collect_set(F.when(chosen, F.col("item"))))
    names = named.groupBy(*key).agg(ids(~F.col("near")).alias("items"), ids(F.col("near")).alias("near_items"))
    same = F.col("doc").eqNullSafe(F.col("_doc")) & F.col("text_hash").eqNullSafe(F.col("_hash"))
    return names.join(hits, same, "left").select(*key, F.coalesce("n_hit", F.lit(0)).alias("n_hit"), "items", "near_items")


def contamination(docs: DataFrame, items: DataFrame, length: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``n_hit`` (0 for documents without an exact match), ``items`` and ``near_items``.

    Input columns of these three names are replaced; all others stay.
    """
    leaks = find_leaks(docs, items, length, id_col, text_col).withColumnsRenamed({"doc": "_leak_doc", "text_hash": "_leak_hash"})
    same = F.col(id_col).eqNullSafe(F.col("_leak_doc")) & F.xxhash64(text_col).eqNullSafe(F.col("_leak_hash"))
    joined = docs.drop("n_hit", "items", "near_items").join(leaks, same, "left").drop("_leak_doc", "_leak_hash")
    none = F.array().cast("array<string>")
    return joined.withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)).cast("long"), "items": F.coalesce("items", none), "near_items": F.coalesce("near_items", none)})


def without_leaks(docs: DataFrame, items: DataFrame, length: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no window of an item, with all their columns as they are."""
    leaks = find_leaks(docs.select(id_col, text_col), items, length, id_col, text_col).where("n_hit > 0")
    leaks = leaks.select(F.col("doc").alias("_leak_doc"), F.col("text_hash").alias("_leak_hash"))
    same = F.col(id_col).eqNullSafe(F.col("_leak_doc")) & F.xxhash64(text_col).eqNullSafe(F.col("_leak_hash"))
    return docs.join(leaks, same, "left_anti")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie inside benchmark passages, of which items, and the items with a passage that may be reworded."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    counted = docs.select("doc_id", F.xxhash64("text").alias("hash"), F.size(_text_words("text")).cast("long").alias("n_words"))
    joined = counted.join(leaks, F.col("doc_id").eqNullSafe(F.col("doc")) & (F.col("hash") == F.col("text_hash")), "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    names = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.coalesce("near_items", F.array().cast("array<string>")).alias("near_items"),
    )

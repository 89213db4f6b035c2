"""Exact near-duplicate groups: a grouped prefix join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold, so they differ in a bounded number of shingles. The range of shingle
hashes is cut into more parts than that bound; sets that link then hold the same
shingles in at least one part. With the order of hashes begun at that part, they
have identical prefixes. The join

1. collapses documents with equal sets into one class,
2. collapses classes with an identical prefix and equal size into one group, and
   keeps the prefixes that several classes share,
3. tests the members of each prefix against the most central of them, which
   joins most of a family of copies,
4. filters pairs of groups by size and by components joined so far, expands what
   is left to members, each pair under the first prefix that it shares, and
   verifies those.

A compact bitmap of each set bounds the difference of two sets from below, so
full sets are fetched for pairs that very likely link only. Shingles that stand
in very many documents are left out of the prefixes where enough others remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from workforge.llm.components import connected_components
from workforge.llm.tables import read_table, saved, scratch
from workforge.llm.text_hash import mix, shingle_sets, slices

#: Cells in which shingles are counted to find the very frequent ones: a fixed bound on what is broadcast (4 MB).
CELLS = 1 << 22
BLOCK = 1 << 14
#: A shingle is frequent when its cell holds so many times the average, and at least so many.
FREQUENT, LEAST_FREQUENT = 8, 64
#: Bits of the filter that picks the sets to fetch (4 MB). When full it lets more through, never less.
FILTER_BITS = 1 << 25
#: How often a set that fills too few parts is dealt anew.
DEALS = 6
#: Shingles whose prefixes are made at a time.
HELD = 1 << 19
#: Prefixes kept of each set to tell whether a pair has met before. Fewer let more pairs meet again, and never lose one.
FIRSTS = 16


def _fingerprint(tokens: np.ndarray) -> int:
    total = np.add.reduce(mix(tokens ^ np.uint64(0xA5A5A5A5A5A5A5A5)), dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(tokens))], dtype=np.uint64)).view(np.int64)[0])


def _bitmap(tokens: np.ndarray) -> np.ndarray:
    """Parities of the number of shingles that fall on each bit; as many bits as shingles at least, a power of 2."""
    bits = max(256, 1 << (len(tokens) - 1).bit_length())
    parity = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1
    return np.packbits(parity).view(np.int64)


def _sets(batch: pa.RecordBatch, length: int) -> Iterator[np.ndarray]:
    for _, data, bounds in slices(batch.column(batch.num_columns - 1)):
        yield from shingle_sets(data, bounds, length)


def _describe(length: int, schema: pa.Schema):
    """Of each document its id, set size, class and bitmap; at the end of a task, its counts of shingles by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, dtype=np.uint8)
        for batch in batches:
            sizes, names, maps = [], [], []
            for tokens in _sets(batch, length):
                at = tokens & np.uint64(CELLS - 1)
                seen = cells[at]
                cells[at] = seen + (seen < 255)
                sizes.append(len(tokens))
                names.append(_fingerprint(tokens))
                maps.append(_bitmap(tokens) if len(tokens) else None)
            none = [None] * len(sizes)
            columns = [batch.column(0), sizes, names, maps, none, none]
            yield pa.record_batch([pa.array(c, f.type) if isinstance(c, list) else c for c, f in zip(columns, schema, strict=True)], schema=schema)
        if cells.any():
            rows = [x.tobytes() for x in cells.reshape(-1, BLOCK)]
            none = [None] * len(rows)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip([none, none, none, none, list(range(len(rows))), rows], schema, strict=True)], schema=schema)

    return run


def _add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums the count blocks of all tasks."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            sums.setdefault(block, np.zeros(BLOCK, dtype=np.int64)).__iadd__(np.frombuffer(counts, dtype=np.uint8))
    yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([np.minimum(x, 2**31 - 1).astype(np.int32).tobytes() for x in sums.values()], pa.binary())], names=["block", "counts"])


class _Cuts:
    """Into how many parts a set is cut, by its size.

    Sizes form bands so wide that the sets which a set may link with lie in its
    own band or the next to it. A band's number of parts exceeds the largest
    difference of two linked sets whose smaller one lies in the band.
    """

    def __init__(self, percent: int):
        self.percent, self.starts = percent, [1, 2]

    def bands(self, size: int) -> list[tuple[int, int]]:
        """``band, most``: the set's own band and the one below, with the largest difference in each."""
        while self.starts[-1] <= size:
            self.starts.append(max(self.starts[-1] + 1, 100 * (self.starts[-1] - 1) // self.percent + 1))
        own = int(np.searchsorted(self.starts, size, side="right"))
        return [(b, (self.starts[b] - 1) * (100 - self.percent) // self.percent) for b in (own, own - 1) if b]


def _parts_of(tokens: np.ndarray, owner: np.ndarray, parts: np.ndarray, mark: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``hash, owner`` of each filled part; tokens are sorted within their owner's stretch."""
    if not len(tokens):
        return np.zeros(0, dtype=np.uint64), owner
    part = ((tokens >> np.uint64(32)) * parts[owner]) >> np.uint64(32)
    first = np.flatnonzero(np.concatenate(([True], (part[1:] != part[:-1]) | (owner[1:] != owner[:-1]))))
    whose = owner[first]
    return mix(np.add.reduceat(mix(tokens), first) + mix(part[first] + mark[whose])), whose


def _shared_parts(sets: list[np.ndarray], frequent: np.ndarray, bands: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``hash, owner`` of the parts of many sets. Of one band, two sets that differ in ``most`` shingles at most have one in common.

    Only filled parts count. If two sets agree in none of those, both fill at
    most ``most`` parts; so a set that does is dealt anew with all its
    shingles in another order, and at last with its empty parts too.
    """
    parts = most + 1 + (most + 1) // 8
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    at = (tokens & np.uint64(CELLS - 1)).astype(np.int64)
    light = (frequent[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 0
    mark = bands.astype(np.uint64) << np.uint64(36)
    hashes, owners = _parts_of(tokens[light], owner[light], parts.astype(np.uint64), mark)
    found = [(hashes, owners)]
    for i in np.flatnonzero(np.bincount(owners, minlength=len(sets)) <= most).tolist():
        one, none = parts[i : i + 1].astype(np.uint64), np.zeros(len(sets[i]), dtype=np.int64)
        for deal in range(1, DEALS + 1):
            again = np.sort(mix(sets[i] + np.uint64(deal)))
            hashes, _ = _parts_of(again, none, one, mark[i : i + 1] + np.uint64(deal << 32))
            found.append((hashes, np.full(len(hashes), i)))
            if len(hashes) > most[i]:
                break
        else:
            filled = ((again >> np.uint64(32)) * one) >> np.uint64(32)
            empty = np.setdiff1d(np.arange(parts[i], dtype=np.uint64), filled)
            found.append((mix(mix(empty + mark[i])), np.full(len(empty), i)))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _prefixes(length: int, percent: int, frequent):
    """``prefix, size, class`` of each set that is new to the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        cuts = _Cuts(percent)
        for batch in batches:
            waiting: dict[int, np.ndarray] = {}
            held = 0
            for tokens in _sets(batch, length):
                name = _fingerprint(tokens)
                if len(tokens) and name not in seen:
                    seen.add(name)
                    waiting[name] = tokens
                    held += len(tokens)
                if held > HELD:
                    yield _prefix_rows(waiting, cuts, frequent.value)
                    waiting, held = {}, 0
            if waiting:
                yield _prefix_rows(waiting, cuts, frequent.value)

    return run


def _prefix_rows(sets: dict[int, np.ndarray], cuts: _Cuts, frequent: np.ndarray) -> pa.RecordBatch:
    names, sizes = np.array(list(sets), dtype=np.int64), np.array([len(x) for x in sets.values()])
    both = [(i, band, most) for i, n in enumerate(sizes.tolist()) for band, most in cuts.bands(n)]
    which, bands, most = (np.array(x) for x in zip(*both, strict=True))
    tokens = list(sets.values())
    hashes, owner = _shared_parts([tokens[i] for i in which.tolist()], frequent, bands, most)
    whose = which[owner]
    return pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(sizes[whose].astype(np.int32)), pa.array(names[whose])], names=["prefix", "size", "class"])


def _shared_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by prefix, size and class: those whose prefix several classes have, each once.

    Holds one batch at a time, however many rows a prefix has.
    """
    waiting, kept_before = None, False  # the last row so far, and whether it has been given out
    for batch in batches:
        rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        if waiting is not None:
            rows = [np.concatenate((np.array([w], dtype=c.dtype), c)) for w, c in zip(waiting, rows, strict=True)]
        prefix, size, name = rows
        if not len(prefix):
            continue
        same = prefix[1:] == prefix[:-1]
        new = np.concatenate(([True], ~same | (size[1:] != size[:-1]) | (name[1:] != name[:-1])))
        linked = same & new[1:]
        shared = np.zeros(len(prefix), dtype=bool)
        shared[1:] |= linked
        shared[:-1] |= linked
        # Equal rows stand together; the first of them stands for all.
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        np.logical_or.at(shared, first, shared.copy())
        out = shared & new
        last = int(first[-1])
        given = bool(out[last]) or (last == 0 and kept_before)
        if kept_before:
            out[0] = False
        waiting, kept_before = (prefix[last], size[last], name[last]), given
        if out.any():
            yield pa.record_batch([pa.array(c[out]) for c in rows], names=["prefix", "size", "class"])


def _filter_of(hashes: DataFrame):
    """A broadcast bitmap of the hashes in the only column."""
    position = F.pmod(F.col(hashes.columns[0]), F.lit(FILTER_BITS)) + 1  # bitmap functions count from 1
    placed = hashes.select(position.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("n"))
    bits = np.zeros((FILTER_BITS // 32768, 4096), dtype=np.uint8)
    for row in placed.agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).toLocalIterator():
        bits[row.n - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(bits.reshape(-1))


def _chosen_sets(length: int, chosen):
    """``class, tokens`` of the sets whose class the filter lets through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            out = {}
            for tokens in _sets(batch, length):
                name = _fingerprint(tokens)
                at = name & (FILTER_BITS - 1)
                if len(tokens) and name not in seen and chosen.value[at >> 3] >> (at & 7) & 1:
                    seen.add(name)
                    out[name] = tokens
            if out:
                ends = np.cumsum([0, *(len(x) for x in out.values())]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(list(out.values())).view(np.int64)))
                yield pa.record_batch([pa.array(list(out), pa.int64()), lists], names=["class", "tokens"])

    return run


def _verified(pairs: DataFrame, source: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough, compared in full. Only sets named in a pair are shuffled."""
    with scratch(pairs.sparkSession) as save:
        pairs = save(pairs.distinct(), "pairs")
        chosen = _filter_of(pairs.select(F.explode(F.array("a", "b"))))
        sets = save(source.mapInArrow(_chosen_sets(length, chosen), "class long, tokens array<long>").dropDuplicates(["class"]), "sets")
        first = sets.select(F.col("class").alias("b"), F.col("tokens").alias("tokens_b"))
        second = sets.select(F.col("class").alias("a"), F.col("tokens").alias("tokens_a"))
        common = F.size(F.array_intersect("tokens_a", "tokens_b"))
        union = F.size("tokens_a") + F.size("tokens_b") - common
        return saved(pairs.join(first, "b").join(second, "a").where(common * 100 >= union * percent).select("a", "b"), "verified-links")


def _sizes_allow(n: Column, m: Column, percent: int) -> Column:
    return F.least(n, m) * 100 >= F.greatest(n, m) * percent


def _bitmaps_allow(a: Column, n: Column, b: Column, m: Column, percent: int) -> Column:
    """Whether sets of sizes n and m can be similar enough: their bitmaps differ in no more places than the sets."""
    half = lambda x: (F.size(x) / 2).cast("int")
    fold = lambda x: F.zip_with(F.slice(x, F.lit(1), half(x)), F.slice(x, half(x) + 1, half(x)), lambda p, q: p.bitwiseXOR(q))
    one, other = F.when(F.size(a) > F.size(b), fold(a)).otherwise(a), F.when(F.size(b) > F.size(a), fold(b)).otherwise(b)
    apart = F.aggregate(F.zip_with(one, other, lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda s, x: s + x)
    return apart * (100 + percent) <= (n + m) * (100 - percent)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row: its set size and the smallest id reachable by links.

    Sets link when 100 * intersection >= ``percent`` * union. Null, empty and
    blank texts have no shingles and link with nothing, not with each other
    either. Repeated rows fall into one class. Other columns play no part.
    All comparisons are exact up to 64-bit hashes of the shingles.
    """
    spark = docs.sparkSession
    source = docs.select(id_col, text_col)
    fields = {"n_shingles": T.LongType(), "class": T.LongType(), "bits": T.ArrayType(T.LongType()), "block": T.IntegerType(), "counts": T.BinaryType()}
    out = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), *(T.StructField(n, t) for n, t in fields.items())])
    with scratch(spark) as save:
        described = save(source.mapInArrow(_describe(shingle_words, to_arrow_schema(out)), out), "shingle-sets")
        own = described.where("block is null").select("doc_id", "n_shingles", "class")
        links = _links(source, described, shingle_words, percent, save)
        found = connected_components(links)

        classes = own.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("first_id"))
        classes = classes.join(found, classes["class"] == found.node, "left").select("class", "first_id", F.coalesce("component", "class").alias("component"))
        lowest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
        named = classes.join(lowest, "component").select("class", "component_id")
        component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
        return saved(own.join(named, "class", "left").select("doc_id", "n_shingles", component.alias("component_id")), "near-duplicates")


def _frequent_cells(described: DataFrame):
    """A broadcast bit for each cell that holds far more shingles than others."""
    blocks = described.where("block is not null").select("block", "counts").repartition("block").mapInArrow(_add_cells, "block int, counts binary")
    counts = np.zeros((CELLS // BLOCK, BLOCK), dtype=np.int32)
    for row in blocks.toLocalIterator():
        counts[row.block] = np.frombuffer(row.counts, dtype=np.int32)
    often = counts.reshape(-1) >= max(LEAST_FREQUENT, FREQUENT * counts.mean())
    return described.sparkSession.sparkContext.broadcast(np.packbits(often, bitorder="little"))


def _links(source: DataFrame, described: DataFrame, length: int, percent: int, save) -> DataFrame:
    """Links (``a``, ``b``) that join all classes which any links join."""
    prefixes = source.mapInArrow(_prefixes(length, percent, _frequent_cells(described)), "prefix long, size int, class long")
    dealt = prefixes.repartition("prefix").sortWithinPartitions("prefix", "size", "class")
    groups = save(dealt.mapInArrow(_shared_only, "prefix long, size int, class long"), "shared-prefixes")

    # The member whose prefixes most others share stands for the text that the others are copies of.
    spread = groups.groupBy("prefix").agg(F.count("*").alias("n"))
    central = groups.join(spread, "prefix").groupBy("class").agg(F.sum("n").alias("central"))
    bitmaps = described.where("bits is not null").select("class", "bits").join(central, "class").dropDuplicates(["class"])
    members = save(groups.join(bitmaps, "class"), "prefix-members")
    centres = members.groupBy("prefix").agg(F.max(F.struct("central", "class", "size")).alias("centre")).select("prefix", "centre")
    named = bitmaps.select(F.col("class").alias("other"), F.col("bits").alias("other_bits"))
    stars = members.join(centres, "prefix").select("class", "size", "bits", F.col("centre.class").alias("other"), F.col("centre.size").alias("other_size"))
    stars = stars.where((F.col("class") != F.col("other")) & _sizes_allow(F.col("size"), F.col("other_size"), percent)).dropDuplicates(["class", "other"])
    near = _bitmaps_allow(F.col("bits"), F.col("size"), F.col("other_bits"), F.col("other_size"), percent)
    links = _verified(stars.join(named, "other").where(near).select(F.col("other").alias("a"), F.col("class").alias("b")), source, length, percent)

    found = connected_components(links).withColumnRenamed("node", "class")
    placed = save(members.drop("central").join(found, "class", "left").withColumn("component", F.coalesce("component", "class")), "placed-members")
    rest = _open_pairs(save(_contested(placed), "contested-members"), percent)
    return links.union(_verified(rest, source, length, percent))


def _contested(placed: DataFrame) -> DataFrame:
    """The members of prefixes that hold several components; others have nothing left to join."""
    several = placed.groupBy("prefix").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return placed.join(several.select("prefix"), "prefix", "left_semi")


def _open_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of different components that share a prefix and that sizes and bitmaps allow to link.

    Similar sets share many prefixes. A pair is left out where both sets have a
    lower prefix in common among their first ones, as it meets there too.
    """
    firsts = members.groupBy("class").agg(F.slice(F.sort_array(F.collect_list("prefix")), 1, FIRSTS).alias("firsts"))
    members = members.join(firsts, "class").withColumn("earlier", F.filter("firsts", lambda p: p < F.col("prefix"))).drop("firsts")
    group = members.groupBy("prefix", "size").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    other = group.select("prefix", *(F.col(c).alias(f"{c}_2") for c in ("size", "low", "high")))
    joined = (F.col("low") == F.col("high_2")) & (F.col("high") == F.col("low_2"))
    open_groups = group.join(other, "prefix").where((F.col("size") <= F.col("size_2")) & _sizes_allow(F.col("size"), F.col("size_2"), percent) & ~joined)
    second = members.select("prefix", *(F.col(c).alias(f"{c}_2") for c in ("size", "class", "bits", "component", "earlier")))
    expanded = open_groups.select("prefix", "size", "size_2").join(members, ["prefix", "size"]).join(second, ["prefix", "size_2"])
    ordered = (F.col("size") < F.col("size_2")) | (F.col("class") < F.col("class_2"))
    near = _bitmaps_allow(F.col("bits"), F.col("size"), F.col("bits_2"), F.col("size_2"), percent)
    met = F.arrays_overlap("earlier", "earlier_2")
    rest = expanded.where(ordered & (F.col("component") != F.col("component_2")) & ~met & near)
    return rest.select(F.col("class").alias("a"), F.col("class_2").alias("b"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate group: three-word shingles, similarity 0.9."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, percent=90)

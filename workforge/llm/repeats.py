"""Exact removal of long repeated substrings from a whole corpus.

A byte goes when it lies in a string of ``length`` bytes that also starts
somewhere else. As in prefix-free parsing, rolling-hash triggers cut the texts
into overlapping phrases that depend on their content only, so repeated text
yields the same phrases wherever it stands:

1. The trigger of a string is its smallest hash of GRAM bytes; neighbouring
   strings with one trigger form a phrase. Triggers that occur once in the
   corpus rule out a repeat, which settles most texts.
2. The other phrases form the dictionary, each distinct one once with its count.
3. Dictionary phrases with a common trigger meet in one place, where their
   suffixes are sorted by their first ``length`` bytes (by hash): neighbours
   that are equal are repeats. All strings of a phrase overlap at its trigger,
   so the first and the last repeat tell all that goes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.llm.tables import read_table, saved
from workforge.llm.text_hash import mix, prefix_sums, range_hashes, slices

GRAM = 64
#: Bits of the filter of repeated triggers: a fixed bound (8 MB) on what is broadcast. When full it lets more phrases through, never fewer.
FILTER_BITS = 1 << 26
_PLACE = np.uint64((1 << 28) - 1)


def phrases(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``first, last, trigger`` of each phrase: the starts of its first and last string, and the hash of its trigger.

    Then ``name``, the hash of all its bytes. Texts may have up to 256 MB.
    """
    empty = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    sums = prefix_sums(data)
    starts = np.arange(len(data) - GRAM + 1)
    grams = range_hashes(sums, starts, starts + GRAM)
    low = (grams & ~_PLACE) | starts.astype(np.uint64)
    span, want = 1, length - GRAM + 1  # smallest gram among the next ``want``, by doubling
    while span < want:
        shift = min(span, want - span)
        low = np.minimum(low[:-shift], low[shift:])
        span += shift
    chosen = (low & _PLACE).astype(np.int64)
    inside = np.zeros(len(chosen) + 1, dtype=np.int32)
    whole = np.diff(bounds) >= length
    np.add.at(inside, bounds[:-1][whole], 1)
    np.add.at(inside, bounds[1:][whole] - length + 1, -1)
    at = np.flatnonzero(np.cumsum(inside[:-1]))
    if not len(at):
        return empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    new = np.concatenate(([True], (chosen[at[1:]] != chosen[at[:-1]]) | (np.diff(at) > 1)))
    first, last = at[new], at[np.concatenate((new[1:], [True]))]
    trigger = chosen[first]
    name = mix(range_hashes(sums, first, last + length) + (trigger - first).astype(np.uint64))
    return first, last, grams[trigger], name


def _triggers(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in slices(batch.column(0)):
                yield pa.record_batch([pa.array(phrases(data, bounds, length)[2].view(np.int64))], names=["trigger"])

    return run


def _candidates(length: int, repeated):
    """``doc, text_hash, start, trigger, name, phrase`` of phrases whose trigger may occur again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = repeated.value
        for batch in batches:
            for offset, data, bounds in slices(batch.column(2)):
                first, last, trigger, name = phrases(data, bounds, length)
                at = (trigger & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                kept = (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
                first, last, trigger, name = first[kept], last[kept], trigger[kept], name[kept]
                text = np.searchsorted(bounds, first, side="right") - 1
                raw = data.tobytes()
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(text + offset)),
                        batch.column(1).take(pa.array(text + offset)),
                        pa.array((first - bounds[text]).astype(np.int64)),
                        pa.array(trigger.view(np.int64)),
                        pa.array(name.view(np.int64)),
                        pa.array([raw[a:b] for a, b in zip(first.tolist(), (last + length).tolist(), strict=True)], pa.binary()),
                    ],
                    names=["doc", "text_hash", "start", "trigger", "name", "phrase"],
                )

    return run


def _sorted_suffixes(length: int, batch_bytes: int = 1 << 20):
    """``name, low, high``: the first and last repeated string of each phrase. Input is sorted by trigger."""

    def settle(table: pa.Table) -> pa.RecordBatch:
        _, data, bounds = next(iter(slices(table.column("phrase"), 1 << 62)))
        counts = np.diff(bounds) - length + 1
        owner = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        start = bounds[owner] + place
        suffix = range_hashes(prefix_sums(data), start, start + length)
        order = np.argsort(suffix, kind="stable")
        same = suffix[order[1:]] == suffix[order[:-1]]
        twice = np.zeros(len(suffix), dtype=bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        twice |= (table.column("copies").to_numpy() > 1)[owner]
        low, high = np.full(len(counts), length * 2), np.full(len(counts), -1)
        np.minimum.at(low, owner[twice], place[twice])
        np.maximum.at(high, owner[twice], place[twice])
        found = high >= 0
        return pa.record_batch([table.column("name").combine_chunks().filter(pa.array(found)), pa.array(low[found]), pa.array(high[found])], names=["name", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size < batch_bytes:
                continue
            table = pa.Table.from_batches(held)
            triggers = table.column("trigger").to_numpy()
            cut = int(np.searchsorted(triggers, triggers[-1]))  # the last trigger may go on
            if cut:
                yield settle(table.slice(0, cut))
                table = table.slice(cut)
            held, size = table.combine_chunks().to_batches(), table.nbytes
        if held and sum(b.num_rows for b in held):
            yield settle(pa.Table.from_batches(held))

    return run


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compresses the texts, which are to be shuffled whole."""
    for batch in batches:
        texts = [zlib.compress((text or "").encode(), 1) for text in batch.column(2).to_pylist()]
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.binary())], names=["doc", "text_hash", "packed"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the ranges out of each text."""
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            raw = zlib.decompress(text)
            merged: list[list[int]] = []
            for start, end in sorted((r["start"], r["end"]) for r in ranges or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            parts, at = [], 0
            for start, end in merged:
                parts.append(raw[at:start])
                at = end
            kept.append(b"".join([*parts, raw[at:]]))
            removed.append(len(raw) - len(kept[-1]))
            spans.append([{"start": a, "end": b} for a, b in merged])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.record_batch([batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, kind)], names=["doc_id", "kept", "n_removed", "spans"])


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, kept, n_removed, spans`` for every row: the bytes left, how many went, and the removed byte ranges.

    Repeats are judged on the input: every copy goes, the first one too. Null
    texts are empty, texts shorter than ``length`` stay whole, and repeated
    rows are copies of each other. Strings never cross documents.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()

    position = F.pmod("trigger", F.lit(FILTER_BITS)) + 1  # bitmap functions count from 1
    again = source.select("text").mapInArrow(_triggers(length), "trigger long").groupBy("trigger").count().where("count > 1").select(position.alias("at"))
    bits = np.zeros((FILTER_BITS // 32768, 4096), dtype=np.uint8)
    for row in again.groupBy(F.bitmap_bucket_number("at").alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).toLocalIterator():
        bits[row.n - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    repeated = spark.sparkContext.broadcast(bits.reshape(-1))

    found = saved(source.mapInArrow(_candidates(length, repeated), f"doc {id_type}, text_hash long, start long, trigger long, name long, phrase binary"), "phrases")
    dictionary = found.groupBy("trigger", "name").agg(F.count("*").alias("copies"), F.first("phrase").alias("phrase"))
    ordered = dictionary.repartition("trigger").sortWithinPartitions("trigger")
    repeats = saved(ordered.mapInArrow(_sorted_suffixes(length), "name long, low long, high long"), "repeats")

    ranges = found.select("doc", "text_hash", "start", "name").join(repeats, "name")
    span = F.struct((F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") + length).alias("end"))
    by_doc = ranges.groupBy("doc", "text_hash").agg(F.collect_set(span).alias("ranges")).withColumnsRenamed({"doc": "_doc", "text_hash": "_hash"})
    packed = source.mapInArrow(_packed, f"doc {id_type}, text_hash long, packed binary")
    joined = packed.join(by_doc, F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_hash")), "left").select("doc", "packed", "ranges")
    return joined.mapInArrow(_without, f"doc_id {id_type}, kept binary, n_removed long, spans array<struct<start:long,end:long>>")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that the corpus holds twice."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

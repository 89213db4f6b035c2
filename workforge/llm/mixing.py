"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, and this line of
words is cut into blocks of equal length. Golden-ratio points mapped through
the cumulative targets say which source fills each slot of the mix; the r-th
slot of a source takes its r-th block, starting over at the line's end. Any
stretch of the mix therefore holds the sources close to their weights.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforge.llm.tables import read_table, saved, words

GOLDEN = (math.sqrt(5) - 1) / 2
#: Columns that a mix gives its documents.
ADDED = ("size", "source_no", "start", "taken")


def capped_targets(sizes: Mapping, weights: Mapping, max_repeats: float) -> dict:
    """Share the total size by weight; none gets over ``max_repeats`` times its size, the excess is shared anew."""
    targets, open_, left = {}, [k for k in sizes if sizes[k] > 0 and weights[k] > 0], float(sum(sizes.values()))
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = [k for k in open_ if weights[k] * unit > max_repeats * sizes[k]]
        if not full:
            targets |= {k: weights[k] * unit for k in open_}
            break
        targets |= {k: max_repeats * float(sizes[k]) for k in full}
        left -= sum(targets[k] for k in full)
        open_ = [k for k in open_ if k not in full]
    return {k: targets.get(k, 0.0) for k in sizes}


def running_start(df: DataFrame, group: str, chunk: str, order: Sequence[str], amount: str, name: str) -> DataFrame:
    """Sum of ``amount`` over the rows before each row of its group, in order of chunk, then ``order``.

    Sums within chunks and sums of whole chunks are taken apart, so a group
    that holds a third of all rows is still spread over many tasks.
    """
    earlier = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    firsts = df.groupBy(group, chunk).agg(F.sum(amount).alias("_chunk_sum"))
    firsts = firsts.select(group, chunk, F.coalesce(F.sum("_chunk_sum").over(earlier), F.lit(0)).alias("_first"))
    within = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = df.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
    return placed.join(firsts, [group, chunk]).withColumn(name, F.col("_first") + F.col("_within")).drop("_first", "_within")


class Mix:
    """The plan of one mix.

    line     a row per document: its columns, ``size``, ``source_no`` and
             ``start``, its first word's place in the source's line
    pieces   a row per stretch of a document that the mix takes: ``slot``,
             ``epoch``, the document's ``source_no``, ``start`` and ``size``, and
             the words ``from_word`` up to ``to_word`` of it
    sources  (name, size, target) in code point order, null last
    """

    def __init__(self, line: DataFrame, pieces: DataFrame, sources: list[tuple]):
        self.line, self.pieces, self.sources = line, pieces, sources

    def taken(self) -> DataFrame:
        """``line`` with ``taken``, the words that the mix takes of each document, repeats counted."""
        keys = ["source_no", "start", "size"]
        sums = self.pieces.groupBy(*keys).agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
        return self.line.join(sums, keys, "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))


def mix_sources(
    docs: DataFrame,
    weigh,
    max_repeats: int = 3,
    block_words: int = 4096,
    chunk_words: int = 1 << 20,
    seed: int = 17,
    text_col: str = "text",
    source_col: str = "source",
    keep: Sequence[str] = ("doc_id",),
) -> Mix:
    """Plan a mix as large as ``docs`` in which each source has the share that ``weigh`` gives it.

    ``weigh`` maps the list of source names (code point order, null last) to
    their weights. A source is taken at most ``max_repeats`` times. Documents
    without words (null text included) are in no block and taken 0 times;
    repeated rows count each for itself. One row per source comes to the
    driver; all else stays distributed. The same rows give the same mix.
    Columns to ``keep`` that bear a name in ``ADDED`` are left out.
    """
    keep = [c for c in keep if c not in ADDED]
    size = F.size(words(F.col(text_col))).cast("long")
    sized = saved(
        docs.select(
            *keep,
            F.col(source_col).alias("_source"),
            size.alias("size"),
            F.xxhash64(F.lit(seed), *keep, F.col(text_col)).alias("_order"),
        ),
        "mix-sizes",
    )
    totals = {r[0]: r[1] for r in sized.groupBy("_source").agg(F.sum("size")).collect()}
    names = sorted((k for k in totals if k is not None)) + [None] * (None in totals)
    sizes = [totals[k] for k in names]
    numbers = range(len(names))
    targets = capped_targets(dict(enumerate(sizes)), dict(enumerate(weigh(names))), max_repeats)
    sources = [(names[i], sizes[i], targets[i]) for i in numbers]

    spark = docs.sparkSession
    plan = []  # number, name, size, words to take, blocks, slots, chunks
    for i in numbers:
        take, blocks = round(targets[i]), -(-sizes[i] // block_words)
        epochs, rest = divmod(take, sizes[i]) if sizes[i] else (0, 0)
        plan.append((i, names[i], sizes[i], take, blocks, epochs * blocks + -(-rest // block_words), 1 + sizes[i] // chunk_words))
    table = F.broadcast(
        spark.createDataFrame(plan, f"source_no int, _source {dict(sized.dtypes)['_source']}, source_size long, take long, blocks long, slots long, chunks long")
    )

    numbered = sized.join(table.select("source_no", F.col("_source").alias("_name"), "chunks"), F.col("_source").eqNullSafe(F.col("_name")))
    numbered = numbered.withColumn("_chunk", F.pmod("_order", "chunks")).drop("_source", "_name", "chunks")
    line = saved(running_start(numbered, "source_no", "_chunk", ["_order", *keep], "size", "start").drop("_chunk", "_order"), "mix-line")

    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    cut = line.where("size > 0").select("source_no", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
    slots = _schedule(spark, plan).join(table.select("source_no", "source_size", "take", "blocks"), "source_no")
    slots = slots.withColumns({"block": F.col("rank") % F.col("blocks"), "epoch": F.floor(F.col("rank") / F.col("blocks"))})
    ends = F.least(F.col("source_size"), F.col("take") - F.col("epoch") * F.col("source_size"), (F.col("block") + 1) * block_words)
    filled = slots.select("source_no", "block", "slot", "epoch", ends.alias("block_end"))
    pieces = cut.join(filled, ["source_no", "block"]).select(
        "slot",
        "epoch",
        "source_no",
        "start",
        "size",
        F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0)).alias("from_word"),
        F.least(F.col("block_end") - F.col("start"), F.col("size")).alias("to_word"),
    )
    return Mix(line, pieces.where("to_word > from_word"), sources)


def _schedule(spark: SparkSession, plan: list[tuple], chunk: int = 1 << 18) -> DataFrame:
    """``slot, source_no, rank``: golden-ratio points through the cumulative slot counts, ranked per source.

    A source that the points reach a few times too seldom gets its last slots
    at the end; surplus ones are left out, so each source has exactly its slots.
    """
    wanted = [p[5] for p in plan]
    total = sum(wanted)
    bounds = [sum(wanted[: i + 1]) / max(total, 1) for i in range(len(wanted))]
    point = (F.col("id") + 1) * F.lit(GOLDEN)
    point = point - F.floor(point)
    source: Column = F.size(F.filter(F.array(*[F.lit(float(b)) for b in bounds[:-1]]).cast("array<double>"), lambda b: b <= point))
    drawn = spark.range(total).select(F.col("id").alias("slot"), source.alias("source_no"), F.floor(F.col("id") / chunk).alias("_chunk"), F.lit(1).alias("_one"))
    ranked = running_start(drawn, "source_no", "_chunk", ["slot"], "_one", "rank").select("slot", "source_no", "rank")
    got = {r[0]: r[1] for r in drawn.groupBy("source_no").count().collect()}
    short = [(i, got.get(i, 0), n) for i, n in enumerate(wanted) if got.get(i, 0) < n]
    limits = F.broadcast(spark.createDataFrame(list(enumerate(wanted)), "source_no int, wanted long"))
    kept = ranked.join(limits, "source_no").where("rank < wanted").select("slot", "source_no", "rank")
    late = spark.createDataFrame(short, "source_no int, have long, wanted long").select(
        (F.lit(total) + F.col("source_no")).alias("slot"), "source_no", F.explode(F.sequence("have", F.col("wanted") - 1)).alias("rank")
    )
    return kept.unionByName(late)


def cycling_weights(cycle: Sequence[float] = (5, 2, 1)):
    """Weights for sources in order, repeating ``cycle``."""
    return lambda names: [float(cycle[i % len(cycle)]) for i in range(len(names))]


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1, repeating, takes."""
    mix = mix_sources(read_table(spark, data_dir, "documents"), cycling_weights())
    sources = spark.createDataFrame([(i, s[1], s[2]) for i, s in enumerate(mix.sources)], "source_no int, source_size long, target double")
    return mix.taken().join(F.broadcast(sources), "source_no").select("doc_id", "size", "source_size", "target", "taken")

"""Latest row per natural key of a landing table.

The kept row has the greatest ``dw_load_date``, then the greatest
``dw_source_file``, then the greatest payload (source columns compared left
to right as text, NULL lowest). Keys are trimmed; NULL or blank keys are
dropped; keys equal ignoring case are one key.

All rows of a key meet in one task, which sorts them and keeps the first. Most
keys have one row or a few, so nothing would be gained by sorting rows before
they are sent there; that sort would only spill, as a task reads far more rows
than it can hold. A large table is dealt over as many tasks as it needs for each
to sort its rows in memory. The few keys that hold a large share of the rows (repeated
lines, a hot id) are found first (``crowded_keys``) and reduced to one row per
task before the shuffle: ``row_number() = 1`` is planned with such a group limit.

The window leads its partitioning with a 64-bit hash of the key: it does
not change the grouping (the hash is a function of the key) but gives the
sort a discriminating prefix, since ids share long common prefixes. Copies per
key are a partial hash aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from workforge.functions.text import match_key, pack_texts, unpack_texts
from workforge.sources.schemas import Feed


#: A key with more rows than this, and at least a thousandth of the table's, is reduced before the shuffle.
CROWD = 100_000
#: Rows that one task sorts (some 100 MB).
ROWS_PER_TASK = 300_000


def crowded_keys(keys: DataFrame, crowd: int = CROWD) -> list[int]:
    """Values of the only column of ``keys``, whole numbers, that come more than ``crowd`` times and in a thousandth of the rows."""
    (name,) = keys.columns
    frequent = keys.stat.freqItems([name], 0.001).first()[0] or []  # at most some thousand, rare ones among them
    counts = keys.where(F.col(name).isin(frequent)).groupBy(name).count()
    return [r[0] for r in counts.where(F.col("count") > crowd).collect()]


def split_crowded(landed: DataFrame, feed: Feed, crowd: int = CROWD) -> tuple[DataFrame, DataFrame | None]:
    """The landed rows with a key, parted into those of ordinary keys and those of crowded ones (None without any)."""
    key = F.trim(F.col(feed.key))
    rows = landed.where(key.isNotNull() & (key != "")).select(*feed.columns, "dw_load_date", "dw_source_file")
    number = F.xxhash64(match_key(feed.key))
    crowded = crowded_keys(rows.select(number.alias("_h")), crowd)
    return (rows.where(~number.isin(crowded)), rows.where(number.isin(crowded))) if crowded else (rows, None)


def _newest_first(rows: DataFrame, feed: Feed, payload: Sequence[str], rank: Callable[[WindowSpec], Column], name: str) -> DataFrame:
    """``rows`` with ``name``: ``rank`` over the rows of each key, the kept one first."""
    order = [F.col(c).desc_nulls_last() for c in ("dw_load_date", "dw_source_file", *payload)]
    keyed = rows.withColumn("_k", match_key(feed.key)).withColumn("_h", F.xxhash64("_k"))
    return keyed.withColumn(name, rank(Window.partitionBy("_h", "_k").orderBy(*order))).drop("_k", "_h")


def deal_by_key(rows: DataFrame, feed: Feed, number: int) -> DataFrame:
    """``rows`` with those of a key in one task; ``number`` is how many there are at most.

    Spark joins small shuffle partitions by their compressed bytes, into tasks of several million
    rows. That is left to it only while a share of the rows per core is small enough.
    """
    tasks = -(-number // ROWS_PER_TASK)
    key = match_key(feed.key)
    return rows.repartition(tasks, key) if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows.repartition(key)


def mark_superseded(rows: DataFrame, feed: Feed, number: int) -> DataFrame:
    """``rows`` of ordinary keys, at most ``number``, with ``superseded``: false for the row kept of each key.

    Every row is shuffled and sorted here, so all texts but the key travel as
    one. The key is the first column of each feed and comes first in the order.
    """
    others = [c for c in feed.columns if c != feed.key]
    dealt = deal_by_key(rows.select(feed.key, "dw_load_date", "dw_source_file", pack_texts(others).alias("_texts")), feed, number)
    marked = _newest_first(dealt, feed, (feed.key, "_texts"), lambda w: F.lag(F.lit(True)).over(w), "_newer")
    marked = marked.withColumns({"superseded": F.col("_newer").isNotNull(), "_parts": F.split("_texts", "\x01")})
    # inline, so that a later filter is not moved ahead and takes the texts apart again.
    texts = F.inline(F.array(F.struct(*unpack_texts(F.col("_parts"), others))))
    return marked.select(feed.key, texts, "dw_load_date", "dw_source_file", "superseded")


def latest_of_crowded(rows: DataFrame, feed: Feed) -> DataFrame:
    """The row kept of each key, where keys have very many rows."""
    return _newest_first(rows, feed, feed.columns, lambda w: F.row_number().over(w), "_rn").where(F.col("_rn") == 1).drop("_rn")


def latest_rows(landed: DataFrame, feed: Feed, crowd: int = CROWD) -> DataFrame:
    """One row per key: the kept landed row, with ``record_key`` (trimmed key)."""
    few, many = split_crowded(landed, feed, crowd)
    kept = mark_superseded(few, feed, landed.count()).where(~F.col("superseded")).drop("superseded")
    if many is not None:
        kept = kept.unionByName(latest_of_crowded(many, feed))
    return kept.withColumn("record_key", F.trim(feed.key))


def copies_per_key(landed: DataFrame, feed: Feed) -> DataFrame:
    """(_k, copies): landed rows per non-blank key, as a partial hash aggregate."""
    key = F.trim(F.col(feed.key))
    return (
        landed.where(key.isNotNull() & (key != ""))
        .groupBy(match_key(feed.key).alias("_k"))
        .agg(F.count(F.lit(1)).cast("long").alias("copies"))
    )


def kept_rows_report(kept: DataFrame, landed: DataFrame, feed: Feed) -> DataFrame:
    """feed, record_key, dw_load_date, dw_source_file, copies from an already kept table."""
    k = kept.select(F.lower("record_key").alias("_k"), "record_key", "dw_load_date", "dw_source_file")
    return k.join(copies_per_key(landed, feed), "_k").select(
        F.lit(feed.name).alias("feed"), "record_key", "dw_load_date", "dw_source_file", "copies"
    )

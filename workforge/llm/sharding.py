"""Two-pass external shuffle of a corpus into shards.

Pass one scatters records by a seeded hash into buckets small enough for
memory. Pass two loads a bucket, puts it in random order (Spark's ``shuffle``
is a Fisher-Yates shuffle) and writes it. A record's place in the whole
shuffled order then gives its shard and its slot there, so shards hold equally
many records, give or take one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforge.llm.tables import read_table, saved

RECORD_OVERHEAD = 16
#: So many copies of a row are made at a time.
COPIES = 1000


def _dealt(records: DataFrame, size: Column, seed: int, bucket_bytes: int) -> DataFrame:
    """``dealt, row``: every record with a seeded hash of it. Copies of a row that would crowd a bucket get a hash each."""
    columns = [F.col(f"`{c}`") for c in records.columns]
    dealt = F.xxhash64(F.lit(seed), *columns).alias("dealt")
    rows = records.select(dealt, F.struct(*columns).alias("row"))
    heavy = records.select(dealt, size.cast("long").alias("size")).groupBy("dealt").agg(F.sum("size").alias("bytes"), F.count("*").alias("copies"))
    heavy = saved(heavy.where((F.col("bytes") > bucket_bytes // 4) & (F.col("copies") > 1)).select("dealt"), "crowded")
    found = heavy.count()
    if not found:
        return rows
    heavy = F.broadcast(heavy) if found <= 2_000_000 else heavy
    counted = rows.join(heavy, "dealt", "left_semi").groupBy("dealt", "row").count()
    # Pieces of the copies are spread first, so that no task makes all copies of a row.
    pieces = counted.withColumn("from", F.explode(F.sequence(F.lit(0), F.col("count") - 1, F.lit(COPIES)))).repartition("dealt", "from")
    copies = pieces.withColumn("copy", F.explode(F.sequence("from", F.least(F.col("from") + COPIES, "count") - 1)))
    return rows.join(heavy, "dealt", "left_anti").union(copies.select(F.xxhash64("dealt", "copy").alias("dealt"), "row"))


def shuffle_into_shards(
    records: DataFrame,
    shards: int,
    seed: int = 17,
    bucket_bytes: int = 16 << 20,
    text_col: str = "text",
) -> DataFrame:
    """All rows and columns of ``records`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Nulls and repeated rows keep their rows; many copies of one row are counted
    and dealt over all buckets. Column types must be sortable. Input columns
    named ``shard`` or ``slot`` are replaced. The result is read from a table
    written under the shared folder, since a random order must not be computed
    twice.
    """
    records = records.drop("shard", "slot")
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + RECORD_OVERHEAD
    total = records.agg(F.sum(size.cast("long"))).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    dealt = _dealt(records, size, seed, bucket_bytes)
    bucket = F.pmod("dealt", F.lit(buckets)).alias("bucket")

    counts = dealt.groupBy(bucket).count()
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))

    rows = dealt.select(bucket, F.struct("dealt", "row").alias("entry"))
    loaded = rows.repartition("bucket").groupBy("bucket").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    mixed = (
        loaded.join(F.broadcast(offsets) if buckets <= 2_000_000 else offsets, "bucket")
        .select("first", F.posexplode(F.shuffle("entries", seed)).alias("place", "entry"))
        .withColumn("rank", F.col("first") + F.col("place"))
    )
    return saved(
        mixed.select(
            "entry.row.*",
            F.pmod("rank", F.lit(shards)).cast("int").alias("shard"),
            F.floor(F.col("rank") / shards).cast("long").alias("slot"),
        ),
        "shards",
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard, records in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard among 40 and its slot there."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(read_table(spark, data_dir, "documents"), 40).select(
        "doc_id",
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

"""Training-corpus pipeline: quality rules, near duplicates, benchmark leaks, source mix, shards.

Each stage takes the documents that the one before kept, as written to Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.llm.decontamination import without_leaks
from workforge.llm.mixing import cycling_weights, mix_sources
from workforge.llm.quality_rules import keep_good
from workforge.llm.sharding import shuffle_into_shards
from workforge.llm.shingle_join import near_duplicate_groups
from workforge.llm.tables import read_table, saved


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good(docs)


def _row_hash(docs: DataFrame) -> Column:
    return F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates (five-word shingles, similarity 0.8): the one with the smallest id.

    Rows that are equal in every column count as one. Ids may repeat or be
    missing; a row without an id stays only if its whole group has none.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", _row_hash(docs).alias("row"))
    groups = near_duplicate_groups(docs.select(key.alias("key"), "text"), shingle_words=5, percent=80, id_col="key")
    first = groups.where("doc_id = component_id").select(F.col("doc_id.row").alias("_row"))
    # Both steps deal the texts by the same hash, so they are shuffled once.
    return docs.withColumn("_row", _row_hash(docs)).dropDuplicates(["_row"]).join(first, "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them; one taken in part counts if at least half is.

    The mix is planned on hashes of rows. Equal rows share what is taken of them.
    """
    mix = mix_sources(docs.select(_row_hash(docs).alias("row"), "text", "source"), cycling_weights(), keep=["row"])
    copies = F.round(F.sum("taken") / F.first("size")).cast("int")
    taken = mix.taken().where("size > 0").groupBy(F.col("row").alias("_row")).agg(copies.alias("_copies")).where("_copies > 0")
    rows = docs.withColumn("_row", _row_hash(docs)).dropDuplicates(["_row"]).join(taken, "_row")
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def write_in_random_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard and slot."""
    return shuffle_into_shards(docs, 40)


STAGES = [
    ("quality_rules", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
    ("shards", write_in_random_order),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shards of the documents below ``sf_dir`` after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs

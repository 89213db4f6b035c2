"""Land feed files as they arrive, each file exactly once, across stops and restarts.

One streaming query per feed reads new ``<feed>_*.csv`` files, compressed or not, from the
incoming folder (oldest first) with the fixed all-text schema. Progress is
kept in the query's checkpoint, so a restart resumes after the last
committed micro-batch. Each micro-batch is written by ``foreachBatch`` to
its own folder ``batch=<id>`` with overwrite, so a batch replayed after a
failure replaces its own output instead of adding to it. A delivery is a file
name with its landing time. Before writing, the batch's deliveries are checked
against those of earlier batches (a small index), and of two copies in one
batch one is taken, so each delivery lands once; a later file under a name
already used is a new delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.operators.joins import sized_broadcast
from workforge.session import join, list_names
from workforge.sources.csv_landing import feed_files, file_name, load_time
from workforge.sources.schemas import FEEDS, Feed

# Deliveries are broadcast to each batch while there are at most
# this many; beyond it the check is a shuffle anti join.
MAX_BROADCAST_FILE_NAMES = 1_000_000


def _earlier_deliveries(spark: SparkSession, index_root: str, before_batch: int) -> DataFrame | None:
    if not any(n.startswith("batch=") for n in list_names(spark, index_root)):
        return None
    index = spark.read.schema("dw_source_file string, dw_load_date timestamp_ntz, batch long").parquet(index_root)
    return index.where(F.col("batch") < before_batch).select("dw_source_file", "dw_load_date")


def _writer(spark: SparkSession, table_root: str, feed: Feed):
    data_root = join(table_root, feed.name)
    index_root = join(table_root, "_landed_files", feed.name)
    delivery = ["dw_source_file", "dw_load_date"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        files = batch.groupBy(*delivery).agg(F.min("_path").alias("_path"))
        seen = _earlier_deliveries(spark, index_root, batch_id)
        if seen is not None:
            files = files.join(sized_broadcast(seen, MAX_BROADCAST_FILE_NAMES), delivery, "left_anti")
        index = join(index_root, f"batch={batch_id}")
        files.write.mode("overwrite").parquet(index)
        new = spark.read.schema("_path string").parquet(index)  # read back, so that the files are not parsed again for it
        rows = batch.join(sized_broadcast(new, MAX_BROADCAST_FILE_NAMES), "_path", "left_semi")
        rows.select(*feed.columns, "dw_load_date", "dw_source_file").write.mode("overwrite").parquet(join(data_root, f"batch={batch_id}"))

    return write_batch


def land_incremental(
    spark: SparkSession,
    incoming_dir: str,
    table_root: str,
    checkpoint_root: str,
    max_files_per_trigger: int = 50,
) -> None:
    """Land every file that has arrived in ``incoming_dir`` and not been landed yet.

    Runs each feed's stream until it has caught up (``availableNow``) and
    returns. Calling it again later lands only the newer files.
    """
    for feed in FEEDS:
        stream = (
            spark.readStream.schema(feed.text_schema)
            .option("header", True)
            .option("multiLine", True)
            .option("enforceSchema", False)
            .option("escape", '"')
            .option("nullValue", None)
            .option("pathGlobFilter", feed_files(feed))
            .option("recursiveFileLookup", True)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .csv(incoming_dir)
            .select(
                *feed.columns,
                load_time(spark, F.col("_metadata.file_modification_time")).alias("dw_load_date"),
                file_name().alias("dw_source_file"),
                F.col("_metadata.file_path").alias("_path"),
            )
        )
        q = (
            stream.writeStream.foreachBatch(_writer(spark, table_root, feed))
            .option("checkpointLocation", join(checkpoint_root, feed.name))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()


def read_landed_incremental(spark: SparkSession, table_root: str) -> dict[str, DataFrame]:
    out = {}
    for feed in FEEDS:
        path = join(table_root, feed.name)
        if list_names(spark, path):
            out[feed.name] = spark.read.schema(feed.landed_schema).option("basePath", path).parquet(path).select(
                *feed.landed_schema.fieldNames()
            )
        else:
            out[feed.name] = spark.createDataFrame([], feed.landed_schema)
    return out

"""Reading corpus tables and writing intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.session import new_run_dir

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back: lost executors recompute from there."""
    return _written(df, new_run_dir(df.sparkSession, purpose))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like ``saved`` whose tables are removed at the end of the block.

    Write what outlives the block with ``saved`` before it ends.
    """
    made: list[str] = []

    def save(df: DataFrame, purpose: str) -> DataFrame:
        made.append(new_run_dir(spark, purpose))
        return _written(df, made[-1])

    try:
        yield save
    finally:
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def words(text: Column, separator: str = SPACE) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")

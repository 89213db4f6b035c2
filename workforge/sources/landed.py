"""Read landed (Bronze) tables stored as Parquet, one directory or file per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from workforge.sources.schemas import ALIASES_SCHEMA, FEEDS


def table_path(data_dir: str, name: str) -> str:
    p = os.path.join(data_dir, f"{name}.parquet")
    return p if os.path.exists(p) or "://" in data_dir else os.path.join(data_dir, name)


def read_landed(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four landing tables, cast to their fixed text schema."""
    return {
        feed.name: spark.read.schema(feed.landed_schema).parquet(table_path(data_dir, feed.name)) for feed in FEEDS
    }


def read_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ALIASES_SCHEMA).parquet(table_path(data_dir, "name_aliases"))

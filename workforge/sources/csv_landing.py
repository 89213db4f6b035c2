"""Land raw HR feed files (CSV with a header row) as all-text landing tables.

Every file row becomes one landed row: repeated lines, blanks, junk dates
and out-of-range scores are all kept, and values are neither trimmed nor
retyped. An unquoted empty field is NULL and a quoted empty field (``""``)
is an empty string, so the two stay distinct. Each row is stamped with the
file name (``dw_source_file``) and the time the file arrived in the landing
folder (its modification time, as a UTC wall-clock ``dw_load_date``).

A feed's files are those named ``<feed>_*.csv`` anywhere below the landing
folder, so a file re-sent under the same name can sit in its own arrival
folder. A file may arrive compressed, as ``<feed>_*.csv.gz``; it is known by its
name without ``.gz``.

A row with more or fewer fields than the feed has columns lands like any
other, as far as its fields go, and is kept whole in ``dw_malformed_row``;
``malformed_rows`` lists them. A large file is split among tasks unless it
holds a quoted line break.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforge.session import join
from workforge.sources.schemas import FEEDS, Feed

MALFORMED = "dw_malformed_row"
#: Files of more bytes are read by several tasks where their lines allow it.
LARGE_FILE = 128 << 20


def feed_files(feed: Feed) -> str:
    """Pattern of the names of a feed's files."""
    return f"{feed.name}_*.csv{{,.gz}}"


def file_name() -> Column:
    """Name of the file that a row was read from, without the ending of a compressed file."""
    return F.regexp_replace("_metadata.file_name", r"\.gz\z", "")


def csv_reader(spark: SparkSession, feed: Feed, multiline: bool = True):
    r = (
        spark.read.schema(T.StructType([*feed.text_schema.fields, T.StructField(MALFORMED, T.StringType())]))
        .option("header", True)
        .option("enforceSchema", False)  # a file whose header differs from the declared columns is refused
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", MALFORMED)
        .option("escape", '"')
        .option("nullValue", None)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", feed_files(feed))
    )
    return r.option("multiLine", True) if multiline else r


def _spans_lines(line: Column) -> Column:
    """Whether a line may be part of a row of several lines, or would be read otherwise on its own."""
    line = F.regexp_replace(line, r"\r\z", "")
    fields = F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), r'(^|,)"[^"]*"(?=,|\z)', "$1")
    return fields.contains('"') | line.contains("\r") | line.rlike(r"\A[\x00-\x20]+\z")


def splittable_files(spark: SparkSession, landing_dir: str, feed: Feed, large: int = LARGE_FILE) -> tuple[list[str], list[str]]:
    """The feed's files that can be read in parts, and all others.

    Only files of more than ``large`` bytes are looked into; a smaller one is
    no burden to a single task. A compressed file is always read whole.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", feed_files(feed)).load(landing_dir)
    files = {r.file_path: (r.path, r.length) for r in listing.select("path", "length", "_metadata.file_path").toLocalIterator()}
    named = {uri: re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for uri, (path, _) in files.items()}
    candidates = [uri for uri, (_, length) in files.items() if length > large and not uri.endswith(".gz")]
    if not candidates:
        return [], list(named.values())
    lines = spark.read.option("lineSep", "\n").text([named[uri] for uri in candidates])
    whole = {r[0] for r in lines.where(_spans_lines(F.col("value"))).select("_metadata.file_path").distinct().toLocalIterator()}
    parts = set(candidates) - whole
    return [named[uri] for uri in files if uri in parts], [named[uri] for uri in files if uri not in parts]


def load_time(spark: SparkSession, modification_time: Column) -> Column:
    """File modification time as the UTC wall clock, without a time zone."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.to_utc_timestamp(modification_time, tz).cast("timestamp_ntz")


def stamp(spark: SparkSession, raw: DataFrame, feed: Feed) -> DataFrame:
    return raw.select(
        *feed.columns,
        MALFORMED,
        load_time(spark, F.col("_metadata.file_modification_time")).alias("dw_load_date"),
        file_name().alias("dw_source_file"),
    )


def read_feed_files(spark: SparkSession, landing_dir: str, feed: Feed, large: int = LARGE_FILE) -> DataFrame:
    """All rows of a feed's files with ``dw_malformed_row``, ``dw_load_date`` and ``dw_source_file``."""
    in_parts, whole = splittable_files(spark, landing_dir, feed, large)
    if not in_parts:
        return stamp(spark, csv_reader(spark, feed).csv(landing_dir), feed)
    rows = stamp(spark, csv_reader(spark, feed, multiline=False).csv(in_parts), feed)
    return rows.unionByName(stamp(spark, csv_reader(spark, feed).csv(whole), feed)) if whole else rows


def land_feeds(spark: SparkSession, landing_dir: str, table_root: str) -> dict[str, DataFrame]:
    """Land the four feeds from ``landing_dir`` into ``table_root/<feed>``, replacing them.

    Returns the landed tables, read back from where they were written.
    """
    out = {}
    for feed in FEEDS:
        path = join(table_root, feed.name)
        read_feed_files(spark, landing_dir, feed).write.mode("overwrite").option("compression", "zstd").parquet(path)
        out[feed.name] = spark.read.schema(feed.landed_schema).parquet(path)
    return out


def malformed_rows(spark: SparkSession, table_root: str) -> DataFrame:
    """``feed, dw_source_file, dw_load_date, dw_malformed_row``: landed rows with a wrong number of fields, as they stood in the file."""
    parts = []
    for feed in FEEDS:
        schema = T.StructType([*feed.landed_schema.fields, T.StructField(MALFORMED, T.StringType())])
        rows = spark.read.schema(schema).parquet(join(table_root, feed.name)).where(F.col(MALFORMED).isNotNull())
        parts.append(rows.select(F.lit(feed.name).alias("feed"), "dw_source_file", "dw_load_date", MALFORMED))
    return reduce(DataFrame.unionByName, parts)


def rows_per_file(landed: dict[str, DataFrame]) -> DataFrame:
    """feed, dw_source_file, rows: what was landed from each file."""
    parts = [
        df.groupBy("dw_source_file").agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("feed"), "dw_source_file", "rows"
        )
        for name, df in landed.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Load audit and quarantine: where landed rows went.

``load_audit`` counts rows into and out of every clean table and fact.
``quarantine_tables`` writes each landed row that did not reach the clean
tables as it came, with the first reason that applies, so it can be sent back
to the source. Landed rows = clean rows + quarantined rows, per feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforge.functions.dates import QUARTER_LABEL, iso_date
from workforge.functions.text import match_key
from workforge.operators.dedup import CROWD, latest_of_crowded, mark_superseded, split_crowded
from workforge.operators.joins import lookup_join
from workforge.plans.warehouse import Warehouse, publish_layer, row_counts
from workforge.session import join
from workforge.sources.schemas import FEEDS, Feed


def _counted(wh: Warehouse, table: str) -> DataFrame:
    """One row with the ``row_counts`` of a table: as observed when it was written, else counted now."""
    rows = wh.table(table)  # written now at the latest
    seen = wh.counts.get(table)
    if not seen:
        return rows.agg(*row_counts(table))
    return wh.spark.range(1).select(*[F.lit(seen.get(c)).cast("long").alias(c) for c in ("rows", "null_scores")])


def load_audit(wh: Warehouse) -> DataFrame:
    """Rows into and out of every clean table and fact.

    Tables that this session wrote are not read again; landed feeds are counted.
    """
    sources = {f.silver: f.name for f in FEEDS} | {
        "fact_recruitment": "silver_candidates",
        "fact_survey": "silver_survey",
        "fact_employee_snapshot": "silver_employees",
    }
    parts = []
    for table, source in sources.items():
        into = _counted(wh, source).select(F.col("rows").alias("rows_in"), F.lit(1).alias("_one"))
        out = _counted(wh, table).select(F.col("rows").alias("rows_out"), "null_scores", F.lit(1).alias("_one"))
        # A snapshot row is a month of an employee, so the difference says nothing there.
        dropped = F.lit(None).cast("long") if table == "fact_employee_snapshot" else F.col("rows_in") - F.col("rows_out")
        parts.append(into.join(F.broadcast(out), "_one").select(F.lit(table).alias("table_name"), "rows_in", "rows_out", dropped.alias("dropped"), "null_scores"))
    return reduce(DataFrame.unionByName, parts)


def _kept_row_reason(feed: Feed) -> Column:
    """Why a kept row is still dropped by its cleaner; NULL when it is kept."""
    if feed.required_date:
        return F.when(iso_date(feed.required_date).isNull(), F.lit("bad_date"))
    emp = F.trim("employee_id")
    cat = F.trim("category")
    q = F.trim("survey_quarter")
    return (
        F.when(emp.isNull() | (emp == ""), F.lit("blank_employee"))
        .when(q.isNull() | ~q.rlike(QUARTER_LABEL), F.lit("bad_quarter"))
        .when(cat.isNull() | (cat == ""), F.lit("missing_category"))
    )


def quarantined(landed: DataFrame, feed: Feed, max_rows: int, crowd: int = CROWD) -> DataFrame:
    """Landed rows of one feed that the cleaner leaves out, one for each landed row.

    All source columns are unchanged; ``record_key`` and ``reason`` are added.
    The rows of a key meet once, where the kept one is told from the others; rows
    without a key, and those of the few keys with very many rows, stay where they are.
    """
    cols = [*feed.columns, "dw_load_date", "dw_source_file"]
    key = F.trim(F.col(feed.key))
    without_key = landed.where(key.isNull() | (key == "")).select(*cols, F.lit(None).cast("string").alias("record_key"), F.lit("blank_key").alias("reason"))
    few, many = split_crowded(landed, feed, crowd)
    reason = F.when(F.col("superseded"), F.lit("superseded")).otherwise(_kept_row_reason(feed))
    out = without_key.unionByName(mark_superseded(few, feed, landed.count()).select(*cols, key.alias("record_key"), reason.alias("reason")).where("reason is not null"))
    return out if many is None else out.unionByName(_quarantined_of_crowded(many, feed, max_rows))


def _quarantined_of_crowded(landed: DataFrame, feed: Feed, max_rows: int) -> DataFrame:
    """``quarantined`` for rows whose keys have very many rows each.

    Rows are compared with the row kept for their key by load time, file and a
    64-bit hash of the values. Only exact copies of kept rows are counted,
    combined map-side.
    """
    cols = [*feed.columns, "dw_load_date", "dw_source_file"]
    key = F.trim(F.col(feed.key))
    kept = latest_of_crowded(landed, feed).withColumns({"record_key": key, "_k": match_key(feed.key)})
    values = F.xxhash64(*[F.coalesce(F.col(c), F.lit("\0")) for c in feed.columns])
    version = F.struct("dw_load_date", "dw_source_file", values.alias("values"))

    named = landed.select(*cols, match_key(feed.key).alias("_k"), version.alias("_own"))
    compared = lookup_join(named, kept.select("_k", version.alias("_kept")), "_k", "left", max_rows)
    same = F.col("_own").eqNullSafe(F.col("_kept"))
    copies = compared.where(same).groupBy("_k").agg((F.count(F.lit(1)) - 1).alias("n")).where("n > 0")

    superseded = F.lit("superseded").alias("reason")
    older = compared.where(~same).select(*cols, key.alias("record_key"), superseded)
    repeated = expand_copies(kept.join(copies, "_k").select(*cols, "record_key", superseded, "n"))
    unusable = kept.select(*cols, "record_key", _kept_row_reason(feed).alias("reason")).where("reason is not null")
    return older.unionByName(repeated).unionByName(unusable)


COPY_CHUNK = 10_000


def expand_copies(groups: DataFrame, chunk: int = COPY_CHUNK) -> DataFrame:
    """One output row per copy: ``n`` rows for each input row.

    A group of many identical copies is first cut into chunks of at most
    ``chunk`` copies; the chunk descriptors are spread over the cluster by a
    small shuffle, and each chunk is expanded where it lands, so no single
    task generates a large group alone.
    """
    n = F.col("n").cast("long")
    chunks = groups.select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), ((n - 1) / chunk).cast("long"))).alias("_c")
    ).withColumn("_len", F.least(F.lit(chunk).cast("long"), n - F.col("_c") * chunk))
    spread = chunks.repartition(F.xxhash64("record_key", "_c"))
    copy = F.explode(F.sequence(F.lit(1), F.col("_len").cast("int"))).alias("_copy")
    return spread.select(*[c for c in groups.columns if c != "n"], copy).drop("_copy")


def quarantine_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The quarantine of each feed, written beside the clean tables with all source columns."""
    tables = wh.memo.get("quarantine")
    if tables is None:
        rows = {f.name: quarantined(wh.landed[f.name], f, wh.cfg.broadcast_max_rows) for f in FEEDS}
        tables = wh.memo["quarantine"] = publish_layer(wh.spark, rows, join(wh.root, "quarantine"))
    return tables


def quarantine_rejected_rows(wh: Warehouse) -> DataFrame:
    """Key, load time, file and reason of every quarantined row of all feeds."""
    columns = ["record_key", "dw_load_date", "dw_source_file", "reason"]
    parts = [table.select(F.lit(name).alias("feed"), *columns) for name, table in quarantine_tables(wh).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


AUDIT = {"load_audit": load_audit, "quarantine_rejected_rows": quarantine_rejected_rows}

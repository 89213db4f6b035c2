"""Daily full refresh: land, clean, model, expose to SQL, validate, publish.

Each run writes a complete new warehouse version under
``<root>/versions/<run id>-<attempt>``. The run id is derived from the input
files (names, sizes, modification times) and the configuration; a rerun on
the input of the published version changes nothing, and a restart after a
stop rebuilds the same rows into a fresh folder.
Publishing is the last step: a one-row pointer table
``<root>/published/<stamp>-<run id>`` is written only after every step has
succeeded, and readers take the newest complete pointer. Readers therefore
see the previous version or the new one, never a mix, and a run stopped
part-way leaves the previous version in place.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from workforge.config import DEFAULT_CONFIG, WarehouseConfig
from workforge.plans.employee_history import EmployeeHistoryStore
from workforge.plans.reports import register_reports
from workforge.plans.validation import status_order, validation_results
from workforge.plans.warehouse import Warehouse, build_warehouse
from workforge.session import join, list_names, path_exists
from workforge.sources.csv_landing import land_feeds


def input_fingerprint(spark: SparkSession, landing_dir: str, cfg: WarehouseConfig) -> str:
    """Run id: a digest of the landing folder's file listing and the configuration."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv{,.gz}")
        .load(landing_dir)
        .select(F.col("path"), F.col("length"), F.col("modificationTime").cast("long").alias("t"))
    )
    listing = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.crc32(F.concat_ws("|", "path", F.col("length").cast("string"), F.col("t").cast("string")))).alias("h"),
    ).first()
    raw = f"{listing['n']}|{listing['h']}|{cfg.key()}"
    return hashlib.sha256(raw.encode()).hexdigest()[:16]


def published_pointer(spark: SparkSession, root: str):
    """The newest complete publish record (version, run_id, published_at), or None."""
    pointers = [n for n in list_names(spark, join(root, "published")) if path_exists(spark, join(root, "published", n, "_SUCCESS"))]
    if not pointers:
        return None
    return spark.read.parquet(join(root, "published", sorted(pointers)[-1])).first()


def published_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published version, or None."""
    row = published_pointer(spark, root)
    return None if row is None else row["version"]


def refresh_warehouse(
    spark: SparkSession, landing_dir: str, root: str, cfg: WarehouseConfig = DEFAULT_CONFIG
) -> tuple[Warehouse, DataFrame]:
    """Run the full refresh and publish it; returns the warehouse and its validation report.

    When the published version was already built from the same input and
    configuration, the run changes nothing and returns it. Otherwise the run
    builds into a folder of its own, so nothing a reader may be using is
    rewritten.
    """
    run_id = input_fingerprint(spark, landing_dir, cfg)
    current = published_pointer(spark, root)
    if current is not None and current["run_id"] == run_id:
        return register_published(spark, root, cfg), published_validation(spark, root)
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    version = join(root, "versions", f"{run_id}-{stamp}-{uuid.uuid4().hex[:8]}")
    landed = land_feeds(spark, landing_dir, join(version, "landing"))
    wh = build_warehouse(spark, landed, version, cfg)
    before = None if current is None else employee_history(spark, current["version"])
    EmployeeHistoryStore(spark, join(version, "employee_history"), before).merge(landed["hris_employees"])
    publish(wh, root, run_id, stamp)
    register_published(spark, root, cfg)
    return wh, published_validation(spark, root)


def employee_history(spark: SparkSession, version: str) -> EmployeeHistoryStore:
    """The employee history that belongs to a warehouse version."""
    return EmployeeHistoryStore(spark, join(version, "employee_history"))


def publish(wh: Warehouse, root: str, run_id: str, stamp: str) -> None:
    """Validate a finished version and then, in one step, make it the one that readers open."""
    spark, version = wh.spark, wh.root
    schemas = [(n, df.schema.json()) for layer in (wh.landed, wh.latest, wh.silver, wh.gold) for n, df in layer.items()]
    spark.createDataFrame(schemas, "name string, schema string").write.parquet(join(version, "schemas"))
    validation_results(wh).write.mode("overwrite").parquet(join(version, "validation"))
    spark.createDataFrame([(version, run_id, stamp)], "version string, run_id string, published_at string").write.mode(
        "overwrite"
    ).parquet(join(root, "published", f"{stamp}-{run_id}"))


def published_validation(spark: SparkSession, root: str) -> DataFrame:
    """The validation report of the published version, failures first."""
    version = published_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published warehouse version under {root}")
    return spark.read.parquet(join(version, "validation")).orderBy(status_order(), "CheckID")


def register_published(spark: SparkSession, root: str, cfg: WarehouseConfig = DEFAULT_CONFIG) -> Warehouse:
    """Make the published tables and reports, and ``employee_history``, queryable by SQL in this session."""
    wh = open_published(spark, root, cfg)
    register_reports(wh)
    history = employee_history(spark, published_version(spark, root)).dimension()
    if history is not None:
        history.createOrReplaceTempView("employee_history")
    return wh


def open_published(spark: SparkSession, root: str, cfg: WarehouseConfig = DEFAULT_CONFIG) -> Warehouse:
    """The newest published warehouse version, opened for reporting without rebuilding it."""
    version = published_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published warehouse version under {root}")

    schemas = {r["name"]: StructType.fromJson(json.loads(r["schema"])) for r in spark.read.parquet(join(version, "schemas")).collect()}

    def tables(layer: str) -> dict[str, DataFrame]:
        base = join(version, layer)
        return {n: spark.read.schema(schemas[n]).parquet(join(base, n)) for n in list_names(spark, base) if n in schemas}

    landed = tables("landing")
    silver = {k: v for k, v in tables("silver").items() if k.startswith("silver_")}
    gold = tables("gold")
    latest = tables("latest")
    return Warehouse(spark, cfg, version, landed, None, silver, gold, latest)

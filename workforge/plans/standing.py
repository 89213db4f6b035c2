"""A standing warehouse that rolls forward month by month.

Each refresh adds the rows that were landed since the last one. What is kept from
refresh to refresh is small next to the landed rows: the newest row of each
natural key, and the employee versions. New rows are merged into both, so old
deliveries are never read again; the clean tables and the star follow from the
kept rows, with standard names for departments and locations.

A refresh builds a complete version in a folder of its own and publishes it as
its last step (see ``refresh.publish``). Until then readers keep the version
before, and a refresh that was stopped starts again from there.

When several months are waiting, their employee versions are merged in one pass,
which tells what each month's refresh would have held, and one version is
published for all of them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforge.config import DEFAULT_CONFIG, WarehouseConfig
from workforge.functions.text import match_key
from workforge.operators.history import VERSION_COLUMNS, extract_rows, merge_history
from workforge.operators.names import standardize, standardize_silver
from workforge.plans.employee_history import EmployeeHistoryStore, extracts_of
from workforge.plans.refresh import employee_history, publish, published_version, register_published
from workforge.plans.warehouse import Warehouse, build_dimensions, build_facts, build_latest, build_silver, publish_layer, write_table
from workforge.session import join, list_names, remove_folder
from workforge.sources.schemas import FEEDS

LEDGER = "RefreshMonth date, RowsLanded long, Employees long, Versions long"
#: Versions that stay after a new one is published: a reader may still be busy with the one before.
KEPT_VERSIONS = 2


def _month(column: str = "dw_load_date") -> Column:
    return F.trunc(column, "month")


def versions_by_month(current: DataFrame | None, observations: DataFrame) -> DataFrame:
    """The versions of every observed employee after each month in which it was observed (``month``).

    An employee's observations are repeated for each of its later months, so that
    one merge gives all stages; there are few per employee.
    """
    seen = observations.withColumn("_seen", _month())
    months = seen.groupBy(match_key("employee_id").alias("_k")).agg(F.collect_set("_seen").alias("_months"))
    staged = seen.withColumn("_k", match_key("employee_id")).join(months, "_k")
    staged = staged.withColumn("month", F.explode(F.filter("_months", lambda m: m >= F.col("_seen"))))
    if current is not None:
        current = current.withColumn("_k", match_key("EmployeeID")).join(months, "_k").withColumn("month", F.explode("_months"))
    return merge_history(current, staged, apart=("month",))


class StandingWarehouse:
    """The warehouse below ``root``; ``refresh`` adds what has been landed since the last time."""

    def __init__(self, spark: SparkSession, root: str, cfg: WarehouseConfig = DEFAULT_CONFIG):
        self.spark, self.root, self.cfg = spark, root, cfg
        self._made: list[str] = []

    def refreshes(self) -> DataFrame:
        """One row per month taken in so far."""
        version = published_version(self.spark, self.root)
        if version is None:
            return self.spark.createDataFrame([], LEDGER)
        return self.spark.read.schema(LEDGER).parquet(join(version, "refreshes"))

    def refresh(self, landed: dict[str, DataFrame], aliases: DataFrame) -> DataFrame:
        """Take in all months after the last one taken in; returns ``refreshes()``.

        ``landed`` holds the four feeds, with earlier rows or without. Rows of a
        month already taken in are not looked at again, so a month is refreshed
        once it is complete. With nothing new, nothing changes.
        """
        before = published_version(self.spark, self.root)
        done = self.refreshes().agg(F.max("RefreshMonth")).first()[0]
        new = {name: df if done is None else df.where(_month() > F.lit(done)) for name, df in landed.items()}
        counts = None
        for df in new.values():
            monthly = df.groupBy(_month().alias("month")).count()
            counts = monthly if counts is None else counts.union(monthly)
        rows = counts.where("month is not null").groupBy("month").agg(F.sum("count").alias("rows")).orderBy("month").collect()  # one per month
        if rows:
            self._build(before, new, aliases, [(r["month"], r["rows"]) for r in rows])
        if rows or before:
            register_published(self.spark, self.root, self.cfg)
        return self.refreshes()

    def _build(self, before: str | None, new: dict[str, DataFrame], aliases: DataFrame, months: list[tuple]) -> None:
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time_ns() % 10**9:09d}"
        version = join(self.root, "versions", f"{months[-1][0]:%Y%m}-{stamp}-{uuid.uuid4().hex[:8]}")
        self._made.append(version)
        held = dict(new)
        for feed in FEEDS if before else ():
            columns = [*feed.columns, "dw_load_date", "dw_source_file"]
            kept = self.spark.read.schema(new[feed.name].select(*columns).schema).parquet(join(before, "latest", f"latest_{feed.name}"))
            held[feed.name] = kept.select(*columns).unionByName(new[feed.name].select(*columns))
        latest = publish_layer(self.spark, build_latest(held), join(version, "latest"))
        silver = publish_layer(self.spark, standardize_silver(build_silver(held, latest), aliases), join(version, "silver"))
        dims = publish_layer(self.spark, build_dimensions(self.spark, silver, self.cfg), join(version, "gold"))
        facts = publish_layer(self.spark, build_facts(silver, dims, self.cfg), join(version, "gold"))
        self._merge_employees(before, version, new["hris_employees"], aliases, months)
        wh = Warehouse(self.spark, self.cfg, version, held, aliases, silver, {**dims, **facts}, latest)
        publish(wh, self.root, f"{months[-1][0]:%Y%m}", stamp)
        for old in self._made[:-KEPT_VERSIONS]:
            remove_folder(self.spark, old)
        self._made = self._made[-KEPT_VERSIONS:]

    def _merge_employees(self, before: str | None, version: str, new: DataFrame, aliases: DataFrame, months: list[tuple]) -> None:
        """Write the employee versions, and what each month's refresh landed and held."""
        spark = self.spark
        past = employee_history(spark, before) if before else None
        current = past.dimension() if past else None
        observed = standardize(extract_rows(new), "department", aliases, "department")
        path = join(version, "employee_stages")
        write_table(versions_by_month(current, observed), path)
        stages = spark.read.parquet(path).withColumn("_k", match_key("EmployeeID"))

        last = stages.groupBy("_k").agg(F.max("month").alias("month"))
        merged = stages.join(last, ["_k", "month"]).select(*VERSION_COLUMNS)
        if current is not None:
            untouched = current.withColumn("_k", match_key("EmployeeID")).join(last, "_k", "left_anti")
            merged = merged.unionByName(untouched.select(*VERSION_COLUMNS))
        applied = extracts_of(new) if past is None else past.applied().unionByName(extracts_of(new))
        EmployeeHistoryStore(spark, join(version, "employee_history")).write(merged, applied)

        held = stages.groupBy("_k", "month").count()
        if current is not None:
            start = current.groupBy(match_key("EmployeeID").alias("_k")).count().join(last, "_k", "left_semi")
            held = held.unionByName(start.select("_k", F.lit(None).cast("date").alias("month"), "count"))
        earlier = F.lag("count").over(Window.partitionBy("_k").orderBy(F.col("month").asc_nulls_first()))
        change = held.withColumns({"more": F.col("count") - F.coalesce(earlier, F.lit(0)), "new": earlier.isNull().cast("int")}).where("month is not null")
        changes = {r["month"]: (r["new"], r["more"]) for r in change.groupBy("month").agg(F.sum("new").alias("new"), F.sum("more").alias("more")).collect()}
        ledger = [tuple(r) for r in self.refreshes().orderBy("RefreshMonth").collect()]  # one row per month
        for month, rows in months:
            employees, versions = ledger[-1][2:] if ledger else (0, 0)
            fresh, more = changes.get(month, (0, 0))
            ledger.append((month, rows, employees + fresh, versions + more))
        spark.createDataFrame(ledger, LEDGER).coalesce(1).write.parquet(join(version, "refreshes"))

    def unneeded_versions(self) -> list[str]:
        """Folders of unfinished and outdated versions left by earlier runs, for an administrator to remove."""
        names = sorted(list_names(self.spark, join(self.root, "versions")), key=lambda n: n.split("-")[1])
        current = published_version(self.spark, self.root)
        older = [n for n in names if current and not current.endswith(n)]
        pointed = [n for n in list_names(self.spark, join(self.root, "published"))]
        previous = [n for n in older if any(n.split("-")[1] in p for p in pointed)][-(KEPT_VERSIONS - 1) :]
        return [join(self.root, "versions", n) for n in older if n not in previous]

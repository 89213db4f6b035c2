"""Monthly figures as first reported next to what later extracts show.

Two time axes meet here: the month reported on, and the day on which it was
reported. Every landed employee row is the newest known one from its own load
until the next one's, so it is put beside the month-ends whose first report fell
into that time. One pass over the extracts thus gives all months' first views,
without building the warehouse once for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforge.config import WarehouseConfig
from workforge.functions.dates import lit_date
from workforge.functions.text import match_key
from workforge.operators.cleaning import clean_employees_from_latest
from workforge.operators.names import standardize
from workforge.plans.warehouse import Warehouse
from workforge.sources.schemas import EMPLOYEES

#: A month's first report counts what was loaded up to the end of this many days after the month-end.
REPORT_DELAY_DAYS = 1


def newest_while(landed: DataFrame) -> DataFrame:
    """Clean employee rows with ``first_view`` and ``last_view``: the month-ends whose first report used the row (``last_view`` may be NULL).

    A day's rows of one employee count only by the newest, so many repeats of a
    row are dropped before the shuffle. As in the clean table, an invalid newest
    row removes its employee until a valid one arrives.
    """
    key = F.trim(F.col(EMPLOYEES.key))
    newest = [F.col(c).desc_nulls_last() for c in ("dw_load_date", "dw_source_file", *EMPLOYEES.columns)]
    keyed = landed.where(key != "").withColumns({"_k": match_key(EMPLOYEES.key), "_day": F.to_date("dw_load_date"), "record_key": key})
    daily = keyed.withColumn("_n", F.row_number().over(Window.partitionBy("_k", "_day").orderBy(*newest))).where("_n = 1")
    known = F.date_sub("_day", REPORT_DELAY_DAYS)
    following = F.lead(known).over(Window.partitionBy("_k").orderBy("_day"))
    # A load counts from the first month-end on or after `known`.
    spans = daily.withColumns({"first_view": F.last_day(known), "last_view": F.last_day(F.add_months(following, -1))})
    return clean_employees_from_latest(spans, carry=("first_view", "last_view"))


def _month_ends(employees: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """``d, department, view, headcount, exits`` of each month-end at which an employee's row counts."""
    as_of = lit_date(cfg.as_of)
    first = F.greatest(F.last_day("hire_date"), F.last_day(lit_date(cfg.calendar_start)), "first_view")
    last = F.least(F.last_day(F.coalesce("termination_date", as_of)), as_of, "last_view")
    placed = employees.where("location is not null and job_level is not null and department is not null").withColumns({"_from": first, "_to": last})
    months = F.sequence(F.trunc("_from", "month"), F.trunc("_to", "month"), F.expr("interval 1 month"))
    at = placed.where("_from <= _to").withColumn("_m", F.explode(months)).withColumn("d", F.last_day("_m")).where(F.col("d") <= as_of)
    there: Column = (F.col("hire_date") <= F.col("d")) & (F.col("termination_date").isNull() | (F.col("termination_date") > F.col("d")))
    return at.select("d", "department", "view", there.cast("int").alias("headcount"), F.coalesce(F.last_day("termination_date") == F.col("d"), F.lit(False)).cast("int").alias("exits"))


def restated_headcount(wh: Warehouse, aliases: DataFrame) -> DataFrame:
    """Headcount and exits per month-end and standard department, as first reported and as known now."""
    columns = ["hire_date", "termination_date", "department", "location", "job_level"]
    first = newest_while(wh.landed["hris_employees"]).select(*columns, "first_view", "last_view", F.lit("first").alias("view"))
    none = F.lit(None).cast("date")
    now = wh.silver["silver_employees"].select(*columns, none.alias("first_view"), none.alias("last_view"), F.lit("restated").alias("view"))
    months = _month_ends(first.union(now), wh.cfg)
    # Months are summed by spelling first; the alias list is applied to the sums.
    spelled = months.groupBy("d", "department", "view").agg(F.sum("headcount").alias("headcount"), F.sum("exits").alias("exits"))
    named = standardize(spelled, "department", aliases, "department").withColumn("_k", F.lower("department"))
    total = lambda view, c: F.coalesce(F.sum(F.when(F.col("view") == view, F.col(c))), F.lit(0)).cast("long")
    cells = named.groupBy("d", "_k").agg(
        F.min("department").alias("_name"),
        total("first", "headcount").alias("FirstHeadcount"),
        total("restated", "headcount").alias("RestatedHeadcount"),
        total("first", "exits").alias("FirstExits"),
        total("restated", "exits").alias("RestatedExits"),
    )
    return cells.select(
        F.col("d").alias("SnapshotDate"),
        F.min("_name").over(Window.partitionBy("_k")).alias("DepartmentName"),
        "FirstHeadcount",
        "RestatedHeadcount",
        (F.col("RestatedHeadcount") - F.col("FirstHeadcount")).alias("HeadcountChange"),
        "FirstExits",
        "RestatedExits",
    )

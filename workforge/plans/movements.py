"""How staff and requisitions move from month to month.

The backlog and the retention report first count equal cases (same dates, same
department) and expand only the counts over months. The headcount bridge looks
at each employee's neighbouring months, at most one row per calendar month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforge.functions.dates import lit_date, quarter_name
from workforge.functions.keys import name_key
from workforge.operators.names import standardize
from workforge.plans.common import sk_date, sk_month, sk_year
from workforge.plans.warehouse import Warehouse


def requisition_backlog(wh: Warehouse) -> DataFrame:
    """Open requisitions per department and month-end, with openings, closings and age.

    The dates decide whether a requisition is open. One without a closing date
    whose status is not Open is left out, since the day it closed is unknown.
    """
    as_of = lit_date(wh.cfg.as_of)
    known = F.col("ClosedDateSK").isNotNull() | (F.col("Status") == "Open")
    cases = wh.gold["fact_requisition"].where(known).groupBy("DepartmentSK", "OpenedDateSK", "ClosedDateSK").agg(F.count(F.lit(1)).alias("n"))
    dated = cases.select("DepartmentSK", "n", sk_date("OpenedDateSK").alias("opened"), sk_date("ClosedDateSK").alias("closed")).where(F.col("opened") <= as_of)
    months = F.sequence(F.trunc("opened", "month"), F.trunc(as_of, "month"), F.expr("interval 1 month"))
    monthly = dated.withColumn("month", F.explode(months)).withColumn("d", F.last_day("month")).where(F.col("d") <= as_of)
    is_open = F.col("closed").isNull() | (F.col("closed") > F.col("d"))
    age = F.when(is_open, F.datediff("d", "opened"))

    def counted(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("long")

    backlog = monthly.groupBy("DepartmentSK", "d").agg(
        counted(F.last_day("opened") == F.col("d")).alias("Opened"),
        counted(F.last_day("closed") == F.col("d")).alias("Closed"),
        counted(is_open).alias("OpenRequisitions"),
        F.percentile(age, F.lit(0.5), F.col("n")).alias("MedianAgeDays"),
        F.max(age).cast("int").alias("MaxAgeDays"),
    )
    return backlog.join(wh.gold["dim_department"], "DepartmentSK").select(
        F.col("d").alias("SnapshotDate"), "DepartmentName", "Opened", "Closed", "OpenRequisitions", "MedianAgeDays", "MaxAgeDays"
    )


def hire_cohort_retention(wh: Warehouse) -> DataFrame:
    """Share of each quarter's hires still employed n months after their hire date, per department.

    Only those whose n-month mark has been reached by the reporting date are
    counted, so the share may rise from one month to the next.
    """
    as_of = lit_date(wh.cfg.as_of)
    hired = wh.gold["dim_employee"].where(F.col("IsCurrent") & F.col("HireDate").between(lit_date(wh.cfg.calendar_start), as_of))
    cases = hired.groupBy("HireDate", "TerminationDate", name_key("DepartmentName").alias("DepartmentSK")).agg(F.count(F.lit(1)).alias("n"))
    months = (F.year(as_of) - F.year("HireDate")) * 12 + F.month(as_of) - F.month("HireDate")
    marks = cases.withColumn("MonthsSinceHire", F.explode(F.sequence(F.lit(0), months))).withColumn("mark", F.add_months("HireDate", F.col("MonthsSinceHire")))
    stayed = F.col("TerminationDate").isNull() | (F.col("TerminationDate") > F.col("mark"))
    cohorts = (
        marks.where(F.col("mark") <= as_of)
        .groupBy(quarter_name("HireDate").alias("HireQuarter"), "DepartmentSK", "MonthsSinceHire")
        .agg(F.sum("n").cast("long").alias("Observed"), F.sum(F.when(stayed, F.col("n")).otherwise(0)).cast("long").alias("Retained"))
    )
    return cohorts.join(wh.gold["dim_department"], "DepartmentSK", "left").select(
        "HireQuarter", "DepartmentName", "MonthsSinceHire", "Observed", "Retained", (F.col("Retained") / F.col("Observed")).alias("RetentionRate")
    )


def headcount_bridge(wh: Warehouse, by_version: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each department's headcount from one month-end to the next: joiners, leavers and transfers.

    ``by_version`` holds each employee month with the department valid then
    (``snapshot_by_version``). Departments are compared by standard name,
    ignoring case; staff without one form a department of their own.
    """
    last = wh.cfg.as_of.year * 12 + wh.cfg.as_of.month
    first = wh.cfg.calendar_start.year * 12 + wh.cfg.calendar_start.month
    month = sk_year() * 12 + sk_month()
    staff = by_version.where((F.col("HeadcountFlag") == 1) & (month <= last))
    staff = standardize(staff.select(F.lower("EmployeeID").alias("who"), month.alias("m"), "DepartmentName"), "DepartmentName", aliases, "department")
    spelled = staff.groupBy(F.lower("DepartmentName").alias("dept")).agg(F.min("DepartmentName").alias("DepartmentName"))

    place = F.struct("m", F.lower("DepartmentName").alias("dept"))
    months = Window.partitionBy("who").orderBy("m")
    around = staff.select("m", F.lower("DepartmentName").alias("dept"), F.lag(place).over(months).alias("before"), F.lead(place).over(months).alias("after"))
    stayed_from, stays = F.coalesce(F.col("before.m") == F.col("m") - 1, F.lit(False)), F.coalesce(F.col("after.m") == F.col("m") + 1, F.lit(False))

    def entry(at, opening, joined, moved_in, departed, moved_out, closing):
        values = {"Opening": opening, "Joined": joined, "TransfersIn": moved_in, "Departed": departed, "TransfersOut": moved_out, "Closing": closing}
        return F.struct(at.alias("at"), *[v.cast("long").alias(k) for k, v in values.items()])

    no, yes = F.lit(0), F.lit(1)
    arrival = entry(F.col("m"), no, ~stayed_from, stayed_from & ~F.col("before.dept").eqNullSafe(F.col("dept")), no, no, yes)
    leaving = entry(F.col("m") + 1, yes, no, no, ~stays, stays & ~F.col("after.dept").eqNullSafe(F.col("dept")), no)
    entries = around.select("dept", F.explode(F.array(arrival, leaving)).alias("e")).select("dept", "e.*").where(F.col("at").between(first + 1, last))
    columns = ["Opening", "Joined", "TransfersIn", "Departed", "TransfersOut", "Closing"]
    sums = entries.groupBy("at", "dept").agg(*[F.sum(c).alias(c) for c in columns]).withColumnRenamed("dept", "_dept")
    named = sums.join(spelled, F.col("_dept").eqNullSafe(F.col("dept")))
    first_day = F.make_date(F.floor((F.col("at") - 1) / 12).cast("int"), ((F.col("at") - 1) % 12 + 1).cast("int"), F.lit(1))
    return named.select(F.last_day(first_day).alias("SnapshotDate"), "DepartmentName", *columns)


MOVEMENTS = {"requisition_backlog": requisition_backlog, "hire_cohort_retention": hire_cohort_retention}

"""Facts of the star.

Dimension keys are hashes of the lower-cased member name, so a fact derives
its keys from its own columns; no join to a name dimension is needed while
building facts. A NULL name has no member and removes the row, as an inner
join to the dimension would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforge.config import WarehouseConfig
from workforge.functions.dates import date_sk, lit_date, quarter_end_of_label
from workforge.functions.keys import employee_key, name_key
from workforge.functions.text import starts_with_ci
from workforge.operators.joins import lookup_join

PHONE_OR_LATER = ["Phone Screen", "Onsite", "Offer", "Hired"]
ONSITE_OR_LATER = ["Onsite", "Offer", "Hired"]
OFFER_OR_LATER = ["Offer", "Hired"]
#: Employees whose months one task makes (some million rows, which it sorts by year in memory).
EMPLOYEES_PER_TASK = 50_000


def _month_end_on_or_before(d: dt.date) -> dt.date:
    nxt = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    last = nxt - dt.timedelta(days=1)
    return d if d == last else d.replace(day=1) - dt.timedelta(days=1)


def _month_end_of(d: dt.date) -> dt.date:
    nxt = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def fact_employee_snapshot(employees: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """One row per employee per month-end employed, within the calendar.

    The month range of each employee is expanded with ``sequence`` over month
    starts (a per-row generator, not a range join), bounded by the calendar,
    so an employee yields at most one row per calendar month. A small table of
    employees becomes a large one here, so it is first dealt over more tasks.
    """
    first_me = _month_end_of(cfg.calendar_start)
    last_me = _month_end_on_or_before(cfg.calendar_end)
    h = F.col("hire_date")
    t = F.col("termination_date")
    lo = F.greatest(F.last_day(h), lit_date(first_me))
    hi = F.least(F.last_day(F.coalesce(t, lit_date(cfg.as_of))), lit_date(last_me))
    staged = employees.where(
        F.col("department").isNotNull() & F.col("location").isNotNull() & F.col("job_level").isNotNull()
    ).select(
        employee_key("employee_id", "hire_date").alias("EmployeeSK"),
        name_key("department").alias("DepartmentSK"),
        name_key("location").alias("LocationSK"),
        name_key("job_level").alias("JobLevelSK"),
        "hire_date",
        "termination_date",
        starts_with_ci("termination_reason", "voluntary").alias("_vol"),
        lo.alias("_lo"),
        hi.alias("_hi"),
    ).where(F.col("_lo") <= F.col("_hi"))
    tasks = -(-employees.count() // EMPLOYEES_PER_TASK)
    if tasks > 1:
        staged = staged.repartition(tasks)
    months = staged.select(
        "*",
        F.explode(
            F.sequence(F.trunc("_lo", "month"), F.trunc("_hi", "month"), F.expr("interval 1 month"))
        ).alias("_m"),
    ).withColumn("_d", F.last_day("_m"))
    d = F.col("_d")
    return months.select(
        "EmployeeSK",
        "DepartmentSK",
        "LocationSK",
        "JobLevelSK",
        date_sk(d).alias("DateSK"),
        F.when((h <= d) & (t.isNull() | (t > d)), 1).otherwise(0).alias("HeadcountFlag"),
        F.when(F.last_day(h) == d, 1).otherwise(0).alias("NewHireFlag"),
        F.when(F.last_day(t) == d, 1).otherwise(0).alias("TerminationFlag"),
        F.when((F.last_day(t) == d) & F.col("_vol"), 1).otherwise(0).alias("VoluntaryTerminationFlag"),
        F.datediff(F.least(t, d), h).cast("int").alias("TenureDays"),
    )


def fact_recruitment(candidates: DataFrame, requisitions: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """One row per application with cumulative stage flags and time to fill.

    Only hired applications that name a requisition are joined to it; the
    other rows skip the join (a NULL lookup key would otherwise
    send them all to one shuffle partition).
    """
    stage = F.col("furthest_stage")
    hired = stage == F.lit("Hired")
    staged = candidates.where(
        F.col("department").isNotNull()
        & F.col("source").isNotNull()
        & F.col("applied_date").between(lit_date(cfg.calendar_start), lit_date(cfg.calendar_end))
    )
    reqs = requisitions.select(
        F.lower("req_id").alias("_fill_key"),
        F.datediff("closed_date", "opened_date").cast("int").alias("TimeToFillDays"),
    )
    has_requisition = hired & F.col("req_id").isNotNull()
    filled = lookup_join(
        staged.where(has_requisition).withColumn("_fill_key", F.lower("req_id")), reqs, "_fill_key", "left", cfg.broadcast_max_rows
    ).drop("_fill_key")
    others = staged.where(~has_requisition).withColumn("TimeToFillDays", F.lit(None).cast("int"))
    joined = filled.unionByName(others)
    return joined.select(
        F.col("candidate_id").alias("CandidateID"),
        F.col("req_id").alias("ReqID"),
        name_key("department").alias("DepartmentSK"),
        name_key("source").alias("SourceSK"),
        date_sk("applied_date").alias("AppliedDateSK"),
        stage.alias("FurthestStage"),
        F.col("furthest_stage_date").alias("FurthestStageDate"),
        F.col("final_status").alias("FinalStatus"),
        F.col("rejection_reason").alias("RejectionReason"),
        F.when(hired, 1).otherwise(0).alias("HiredFlag"),
        F.when(stage.isin(PHONE_OR_LATER), 1).otherwise(0).alias("ReachedPhoneScreenFlag"),
        F.when(stage.isin(ONSITE_OR_LATER), 1).otherwise(0).alias("ReachedOnsiteFlag"),
        F.when(stage.isin(OFFER_OR_LATER), 1).otherwise(0).alias("ReachedOfferFlag"),
        F.when(hired, F.col("TimeToFillDays")).alias("TimeToFillDays"),
    )


def fact_survey(survey: DataFrame, dim_employee: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """One row per clean answer from a current employee, dated at quarter end."""
    qend = quarter_end_of_label("survey_quarter")
    staged = survey.where(F.col("department").isNotNull()).select(
        "*", F.lower("employee_id").alias("_emp"), qend.alias("_qend")
    ).where(F.col("_qend").between(lit_date(cfg.calendar_start), lit_date(cfg.calendar_end)))
    current = dim_employee.where(F.col("IsCurrent")).select(
        F.lower("EmployeeID").alias("_emp"), "EmployeeSK"
    )
    joined = lookup_join(staged, current, "_emp", "inner", cfg.broadcast_max_rows)
    return joined.select(
        F.col("response_id").alias("ResponseID"),
        "EmployeeSK",
        name_key("department").alias("DepartmentSK"),
        date_sk("_qend").alias("SurveyDateSK"),
        F.col("survey_quarter").alias("SurveyQuarter"),
        F.col("category").alias("Category"),
        F.col("score").alias("Score"),
    )


def fact_requisition(requisitions: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """One row per requisition with a department, opened within the calendar."""
    def in_cal(c: str):
        return F.col(c).between(lit_date(cfg.calendar_start), lit_date(cfg.calendar_end))

    return requisitions.where(F.col("department").isNotNull() & in_cal("opened_date")).select(
        F.col("req_id").alias("ReqID"),
        name_key("department").alias("DepartmentSK"),
        name_key("location").alias("LocationSK"),
        name_key("level").alias("JobLevelSK"),
        date_sk("opened_date").alias("OpenedDateSK"),
        F.when(in_cal("closed_date"), date_sk("closed_date")).alias("ClosedDateSK"),
        F.col("status").alias("Status"),
        F.col("hiring_manager_id").alias("HiringManagerID"),
    )

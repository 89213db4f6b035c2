"""Dimensions of the star: calendar, name dimensions and the employee dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.functions.dates import date_sk, lit_date, quarter_name
from workforge.functions.keys import employee_key, name_key


def dim_date(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    days = (end - start).days + 1
    d = F.date_add(lit_date(start), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("FullDate")).select(
        date_sk("FullDate").alias("DateSK"),
        "FullDate",
        F.year("FullDate").alias("Year"),
        F.quarter("FullDate").alias("Quarter"),
        quarter_name("FullDate").alias("QuarterName"),
        F.month("FullDate").alias("Month"),
        F.date_format("FullDate", "MMMM").alias("MonthName"),
        (F.last_day("FullDate") == F.col("FullDate")).alias("IsMonthEnd"),
    )


def name_dimension(values: list[DataFrame], key_col: str, name_col: str) -> DataFrame:
    """Distinct non-NULL names, one member per case-insensitive value.

    The member's spelling is the smallest by code point; its key is the hash
    of the lower-cased name. Each input is reduced to its distinct values
    before the union, so the shuffle carries names, not rows.
    """
    parts = [v.toDF("v").where(F.col("v").isNotNull()).groupBy(F.lower("v").alias("k")).agg(F.min("v").alias("v")) for v in values]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    members = u.groupBy("k").agg(F.min("v").alias(name_col))
    return members.select(name_key(name_col).alias(key_col), name_col)


def dim_department(silver: dict[str, DataFrame]) -> DataFrame:
    return name_dimension(
        [silver[t].select("department") for t in ("silver_employees", "silver_requisitions", "silver_candidates", "silver_survey")],
        "DepartmentSK",
        "DepartmentName",
    )


def dim_location(silver: dict[str, DataFrame]) -> DataFrame:
    return name_dimension(
        [silver["silver_employees"].select("location"), silver["silver_requisitions"].select("location")],
        "LocationSK",
        "LocationName",
    )


def dim_job_level(silver: dict[str, DataFrame]) -> DataFrame:
    return name_dimension(
        [silver["silver_employees"].select("job_level"), silver["silver_requisitions"].select("level")],
        "JobLevelSK",
        "LevelName",
    )


def dim_recruitment_source(silver: dict[str, DataFrame]) -> DataFrame:
    return name_dimension([silver["silver_candidates"].select("source")], "SourceSK", "SourceName")


def dim_employee(employees: DataFrame) -> DataFrame:
    """Initial load: one current version per clean employee, valid from hire."""
    return employees.select(
        employee_key("employee_id", "hire_date").alias("EmployeeSK"),
        F.col("employee_id").alias("EmployeeID"),
        F.col("gender").alias("Gender"),
        F.col("hire_date").alias("HireDate"),
        F.col("termination_date").alias("TerminationDate"),
        F.col("termination_reason").alias("TerminationReason"),
        F.col("employment_status").alias("EmploymentStatus"),
        F.col("job_title").alias("JobTitle"),
        F.col("manager_id").alias("ManagerID"),
        F.col("department").alias("DepartmentName"),
        F.col("hire_date").alias("EffectiveFrom"),
        F.lit(None).cast("date").alias("EffectiveTo"),
        F.lit(True).alias("IsCurrent"),
    )

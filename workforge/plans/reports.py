"""The eight reporting views over the Gold star.

Every view aggregates its fact on surrogate keys first and attaches member
names afterwards, so joins run on small aggregates, never on fact rows.
Percentages are on a 0-100 scale, rounded half up with exact integer
arithmetic; a zero denominator gives NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforge.functions.dates import quarter_label_index
from workforge.functions.rounding import half_up_ratio
from workforge.functions.text import starts_with_ci
from workforge.plans.common import (
    engagement_sums,
    is_enps,
    monthly_workforce,
    period_workforce,
    sk_quarter,
    sk_quarter_name,
    sk_year,
)
from workforge.plans.warehouse import Warehouse


def headcount_trend(wh: Warehouse) -> DataFrame:
    g = wh.gold
    agg = monthly_workforce(g["fact_employee_snapshot"], ["DepartmentSK", "LocationSK", "JobLevelSK"])
    dates = g["dim_date"].select("DateSK", F.col("FullDate").alias("SnapshotDate"), "Year", "QuarterName", "MonthName")
    out = (
        agg.join(dates, "DateSK")
        .join(g["dim_department"], "DepartmentSK")
        .join(g["dim_location"], "LocationSK")
        .join(g["dim_job_level"], "JobLevelSK")
    )
    return out.select(
        "SnapshotDate",
        "Year",
        "QuarterName",
        "MonthName",
        "DepartmentName",
        "LocationName",
        "LevelName",
        F.col("hc").cast("long").alias("Headcount"),
        F.col("hires").cast("long").alias("NewHires"),
        F.col("exits").cast("long").alias("Terminations"),
        F.col("vol").cast("long").alias("VoluntaryTerminations"),
    )


def quarterly_department_attrition(snapshot: DataFrame, dim_department: DataFrame, rate_digits: int = 9) -> DataFrame:
    """Exits and voluntary attrition per quarter and department; a rate of more than ``rate_digits`` digits is NULL."""
    monthly = monthly_workforce(snapshot, ["DepartmentSK"])
    per = period_workforce(
        monthly.withColumn("Year", sk_year()).withColumn("Quarter", sk_quarter()),
        ["Year", "Quarter", "DepartmentSK"],
    )
    return per.join(dim_department, "DepartmentSK").select(
        "Year",
        F.concat(F.col("Year").cast("string"), F.lit("-Q"), F.col("Quarter").cast("string")).alias("QuarterName"),
        "DepartmentName",
        F.col("exits").cast("long").alias("Terminations"),
        F.col("vol").cast("long").alias("VoluntaryTerminations"),
        half_up_ratio("hc", "months", 10, 1).alias("AvgMonthlyHeadcount"),
        half_up_ratio(F.col("vol") * F.lit(100) * F.col("months"), F.col("hc"), rate_digits, 1).alias(
            "QuarterlyVoluntaryAttritionPct"
        ),
    )


def attrition_by_department(wh: Warehouse) -> DataFrame:
    return quarterly_department_attrition(wh.gold["fact_employee_snapshot"], wh.gold["dim_department"])


def _team_members(wh: Warehouse) -> DataFrame:
    """Distinct (employee, department) pairs with snapshot rows and a manager."""
    g = wh.gold
    pairs = g["fact_employee_snapshot"].select("EmployeeSK", "DepartmentSK").distinct()
    emp = g["dim_employee"].select("EmployeeSK", "ManagerID", "TerminationDate", "TerminationReason")
    return pairs.join(emp, "EmployeeSK").where(F.col("ManagerID").isNotNull())


def _manager_report(wh: Warehouse, teams: DataFrame) -> DataFrame:
    small = F.col("TeamSizeEver") < F.lit(wh.cfg.min_team)
    return teams.join(wh.gold["dim_department"], "DepartmentSK").select(
        "ManagerID",
        "DepartmentName",
        F.col("TeamSizeEver").cast("long").alias("TeamSizeEver"),
        F.col("TotalExits").cast("long").alias("TotalExits"),
        F.col("VoluntaryExits").cast("long").alias("VoluntaryExits"),
        F.when(~small, half_up_ratio(F.col("VoluntaryExits") * F.lit(100), F.col("TeamSizeEver"), 5, 1)).alias(
            "VoluntaryExitRatePct"
        ),
        F.when(small, 1).otherwise(0).alias("SmallTeamSuppressedFlag"),
    )


def attrition_by_manager(wh: Warehouse) -> DataFrame:
    """Each team member counted once, leavers included."""
    m = _team_members(wh)
    teams = m.groupBy("ManagerID", "DepartmentSK").agg(
        F.count(F.lit(1)).alias("TeamSizeEver"),
        F.count(F.col("TerminationDate")).alias("TotalExits"),
        F.count(F.when(starts_with_ci("TerminationReason", "voluntary"), 1)).alias("VoluntaryExits"),
    )
    return _manager_report(wh, teams)


def attrition_by_manager_literal(wh: Warehouse) -> DataFrame:
    """Exits counted once per month row of the leaver, as the source report does."""
    g = wh.gold
    emp = g["dim_employee"].select("EmployeeSK", "ManagerID", "TerminationDate", "TerminationReason").where(
        F.col("ManagerID").isNotNull()
    )
    rows = g["fact_employee_snapshot"].groupBy("EmployeeSK", "DepartmentSK").agg(F.count(F.lit(1)).alias("n"))
    m = rows.join(emp, "EmployeeSK")
    teams = m.groupBy("ManagerID", "DepartmentSK").agg(
        F.count(F.lit(1)).alias("TeamSizeEver"),
        F.sum(F.when(F.col("TerminationDate").isNotNull(), F.col("n")).otherwise(0)).alias("TotalExits"),
        F.sum(F.when(starts_with_ci("TerminationReason", "voluntary"), F.col("n")).otherwise(0)).alias(
            "VoluntaryExits"
        ),
    )
    return _manager_report(wh, teams)


def funnel_counts(fact: DataFrame, by: list) -> DataFrame:
    return fact.groupBy(*by).agg(
        F.count(F.lit(1)).alias("Applicants"),
        F.sum("ReachedPhoneScreenFlag").alias("ReachedPhoneScreen"),
        F.sum("ReachedOnsiteFlag").alias("ReachedOnsite"),
        F.sum("ReachedOfferFlag").alias("ReachedOffer"),
        F.sum("HiredFlag").alias("Hired"),
    )


def recruitment_funnel(wh: Warehouse) -> DataFrame:
    g = wh.gold
    f = g["fact_recruitment"].select(
        "*", sk_year("AppliedDateSK").alias("Year"), sk_quarter_name("AppliedDateSK").alias("QuarterName")
    )
    agg = funnel_counts(f, ["Year", "QuarterName", "DepartmentSK"])

    def pct(n: str, d: str):
        return half_up_ratio(F.col(n) * F.lit(100), F.col(d), 5, 1)

    return agg.join(g["dim_department"], "DepartmentSK").select(
        "Year",
        "QuarterName",
        "DepartmentName",
        F.col("Applicants").cast("long").alias("Applicants"),
        F.col("ReachedPhoneScreen").cast("long").alias("ReachedPhoneScreen"),
        F.col("ReachedOnsite").cast("long").alias("ReachedOnsite"),
        F.col("ReachedOffer").cast("long").alias("ReachedOffer"),
        F.col("Hired").cast("long").alias("Hired"),
        pct("ReachedPhoneScreen", "Applicants").alias("PctApplicantToPhone"),
        pct("ReachedOnsite", "ReachedPhoneScreen").alias("PctPhoneToOnsite"),
        pct("ReachedOffer", "ReachedOnsite").alias("PctOnsiteToOffer"),
        pct("Hired", "ReachedOffer").alias("PctOfferToHire"),
    )


def time_to_fill(wh: Warehouse) -> DataFrame:
    g = wh.gold
    f = g["fact_recruitment"].where((F.col("HiredFlag") == 1) & F.col("TimeToFillDays").isNotNull())
    agg = f.groupBy(
        sk_year("AppliedDateSK").alias("Year"), sk_quarter_name("AppliedDateSK").alias("QuarterName"), "DepartmentSK"
    ).agg(
        F.count(F.lit(1)).alias("FilledPositions"),
        F.avg(F.col("TimeToFillDays").cast("double")).alias("AvgTimeToFillDays"),
        F.min("TimeToFillDays").alias("MinTimeToFillDays"),
        F.max("TimeToFillDays").alias("MaxTimeToFillDays"),
    )
    return agg.join(g["dim_department"], "DepartmentSK").select(
        "Year",
        "QuarterName",
        "DepartmentName",
        F.col("FilledPositions").cast("long").alias("FilledPositions"),
        "AvgTimeToFillDays",
        "MinTimeToFillDays",
        "MaxTimeToFillDays",
    )


def source_effectiveness(wh: Warehouse) -> DataFrame:
    g = wh.gold
    agg = g["fact_recruitment"].groupBy("SourceSK", "DepartmentSK").agg(
        F.count(F.lit(1)).alias("Applicants"), F.sum("HiredFlag").alias("Hires")
    )
    return (
        agg.join(g["dim_recruitment_source"], "SourceSK")
        .join(g["dim_department"], "DepartmentSK")
        .select(
            "SourceName",
            "DepartmentName",
            F.col("Applicants").cast("long").alias("Applicants"),
            F.col("Hires").cast("long").alias("Hires"),
            half_up_ratio(F.col("Hires") * F.lit(100), F.col("Applicants"), 5, 2).alias("ApplicantToHirePct"),
        )
    )


def engagement_trend(wh: Warehouse) -> DataFrame:
    g = wh.gold
    s = g["fact_survey"].where(F.col("Score").isNotNull())
    agg = s.groupBy("SurveyQuarter", "DepartmentSK", "Category").agg(
        F.count(F.lit(1)).alias("Responses"),
        F.sum("Score").alias("total"),
        F.count(F.when(F.col("Score") >= 9, 1)).alias("promoters"),
        F.count(F.when(F.col("Score") <= 6, 1)).alias("detractors"),
    )
    return agg.join(g["dim_department"], "DepartmentSK").select(
        "SurveyQuarter",
        "DepartmentName",
        "Category",
        F.col("Responses").cast("long").alias("Responses"),
        half_up_ratio("total", "Responses", 4, 2).alias("AvgScore"),
        F.when(
            is_enps(),
            half_up_ratio((F.col("promoters") - F.col("detractors")) * F.lit(100), F.col("Responses"), 5, 1),
        ).alias("eNPS"),
    )


def quarterly_attrition_by_index(snapshot: DataFrame) -> DataFrame:
    """Per department and quarter index (year*4+quarter): exits, headcount sum, months."""
    monthly = monthly_workforce(snapshot, ["DepartmentSK"])
    return period_workforce(
        monthly.withColumn("qidx", sk_year() * 4 + sk_quarter()), ["DepartmentSK", "qidx"]
    )


def engagement_vs_attrition(wh: Warehouse) -> DataFrame:
    """Engagement next to voluntary attrition 0, 1 and 2 quarters later.

    Later quarters are matched by quarter index, not by row position, so a
    gap in the data gives NULL instead of shifting the pairing. The three
    lags are one join: each attrition quarter is offered to the engagement
    quarters 0, 1 and 2 before it.
    """
    g = wh.gold
    s = g["fact_survey"]
    eng = s.groupBy("SurveyQuarter", "DepartmentSK").agg(*engagement_sums()).where(F.col("eng_n") > 0)
    eng = eng.withColumn("qidx", quarter_label_index("SurveyQuarter"))
    attr = quarterly_attrition_by_index(g["fact_employee_snapshot"])
    offered = attr.select(
        "DepartmentSK",
        "vol",
        "hc",
        "months",
        F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("lag"),
        "qidx",
    ).withColumn("qidx", F.col("qidx") - F.col("lag"))
    joined = eng.join(offered, ["DepartmentSK", "qidx"], "left")

    def at(lag: int, c: str):
        return F.max(F.when(F.col("lag") == lag, F.col(c)))

    per = joined.groupBy("SurveyQuarter", "DepartmentSK", "eng_sum", "eng_n", "mgr_sum", "mgr_n").agg(
        *[at(k, c).alias(f"{c}{k}") for k in (0, 1, 2) for c in ("vol", "hc", "months")]
    )

    def pct(k: int):
        return half_up_ratio(F.col(f"vol{k}") * F.lit(100) * F.col(f"months{k}"), F.col(f"hc{k}"), 5, 1)

    return per.join(g["dim_department"], "DepartmentSK").select(
        "SurveyQuarter",
        "DepartmentName",
        half_up_ratio("eng_sum", "eng_n", 4, 2).alias("AvgEngagement"),
        half_up_ratio("mgr_sum", "mgr_n", 4, 2).alias("AvgManagerEffectiveness"),
        F.col("vol0").cast("long").alias("Attrition_SameQuarter"),
        F.col("vol1").cast("long").alias("Attrition_NextQuarter"),
        F.col("vol2").cast("long").alias("Attrition_TwoQuartersLater"),
        pct(0).alias("AttritionPct_SameQuarter"),
        pct(1).alias("AttritionPct_NextQuarter"),
        pct(2).alias("AttritionPct_TwoQuartersLater"),
    )


REPORTS = {
    "headcount_trend": headcount_trend,
    "attrition_by_department": attrition_by_department,
    "attrition_by_manager": attrition_by_manager,
    "recruitment_funnel": recruitment_funnel,
    "time_to_fill": time_to_fill,
    "source_effectiveness": source_effectiveness,
    "engagement_trend": engagement_trend,
    "engagement_vs_attrition": engagement_vs_attrition,
}


def register_reports(wh: Warehouse) -> None:
    """Expose the Gold tables and the eight reports to Spark SQL by name."""
    wh.register_views()
    for name, fn in REPORTS.items():
        fn(wh).createOrReplaceTempView(name)

"""Dashboard KPIs and datasets beyond the reporting views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforge.functions.dates import lit_date, quarter_label_index
from workforge.functions.rounding import half_up_ratio
from workforge.functions.text import match_key, starts_with_ci
from workforge.operators.joins import lookup_join
from workforge.plans.common import (
    engagement_sums,
    enps_value,
    mean_of,
    monthly_workforce,
    sk_date,
    sk_month,
    sk_quarter,
    sk_year,
)
from workforge.plans.reports import _team_members, engagement_vs_attrition
from workforge.plans.warehouse import Warehouse


def _sk(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def _dept(df: DataFrame, wh: Warehouse) -> DataFrame:
    return df.join(wh.gold["dim_department"], "DepartmentSK", "left")


def active_on(employees: DataFrame, day: dt.date) -> DataFrame:
    """Employees hired on or before ``day`` and not gone by it (leaving on the day counts as gone)."""
    d = lit_date(day)
    return employees.where(
        (F.col("hire_date") <= d) & (F.col("termination_date").isNull() | (F.col("termination_date") > d))
    )


def headcount_as_of(wh: Warehouse, day: dt.date | None = None) -> DataFrame:
    day = day or wh.cfg.as_of
    active = active_on(wh.silver["silver_employees"], day)
    agg = active.groupBy(F.lower("department").alias("_dk")).agg(F.count(F.lit(1)).alias("Headcount"))
    dim = wh.gold["dim_department"].select(F.lower("DepartmentName").alias("_dk"), "DepartmentName")
    return agg.join(dim, "_dk", "left").select("DepartmentName", F.col("Headcount").cast("long"))


def open_requisitions(wh: Warehouse) -> DataFrame:
    agg = wh.gold["fact_requisition"].groupBy("DepartmentSK").agg(
        F.count(F.lit(1)).alias("Requisitions"), F.count(F.when(F.col("Status") == "Open", 1)).alias("OpenRequisitions")
    )
    return _dept(agg, wh).select(
        "DepartmentName", F.col("Requisitions").cast("long"), F.col("OpenRequisitions").cast("long")
    )


def time_to_hire(wh: Warehouse) -> DataFrame:
    """Days from application, and from requisition opening, to the accepted offer.

    The furthest-stage date of a hired application serves as the accepted
    offer date. Only hired rows that name a requisition are joined to it;
    without a name they would all share one NULL key, and so one task.
    """
    f = wh.gold["fact_recruitment"].where((F.col("HiredFlag") == 1) & F.col("FurthestStageDate").isNotNull())
    f = f.select("DepartmentSK", "FurthestStageDate", sk_date("AppliedDateSK").alias("applied"), F.lower("ReqID").alias("_rk"))
    reqs = wh.silver["silver_requisitions"].select(F.lower("req_id").alias("_rk"), "opened_date")
    named = F.col("_rk").isNotNull()
    others = f.where(~named).withColumn("opened_date", F.lit(None).cast("date"))
    j = lookup_join(f.where(named), reqs, "_rk", "left", wh.cfg.broadcast_max_rows).unionByName(others)
    agg = j.groupBy("DepartmentSK").agg(
        F.count(F.lit(1)).alias("Hires"),
        F.avg(F.datediff("FurthestStageDate", "applied").cast("double")).alias("AvgDaysApplyToAccept"),
        F.avg(F.datediff("FurthestStageDate", "opened_date").cast("double")).alias("AvgDaysOpenToAccept"),
    )
    return _dept(agg, wh).select("DepartmentName", F.col("Hires").cast("long"), "AvgDaysApplyToAccept", "AvgDaysOpenToAccept")


def span_of_control(wh: Warehouse) -> DataFrame:
    active = active_on(wh.silver["silver_employees"], wh.cfg.as_of)
    reports = (
        active.where(F.col("manager_id").isNotNull() & (match_key("manager_id") != match_key("employee_id")))
        .groupBy(F.lower("manager_id").alias("_mk"))
        .agg(F.count(F.lit(1)).alias("DirectReports"))
    )
    managers = active.select(F.lower("employee_id").alias("_mk"), "department")
    m = managers.join(reports, "_mk")
    agg = m.groupBy(F.lower("department").alias("_dk")).agg(
        F.count(F.lit(1)).alias("Managers"),
        F.avg(F.col("DirectReports").cast("double")).alias("AvgSpan"),
        F.max("DirectReports").alias("MaxSpan"),
    )
    dim = wh.gold["dim_department"].select(F.lower("DepartmentName").alias("_dk"), "DepartmentName")
    return agg.join(dim, "_dk", "left").select(
        "DepartmentName", F.col("Managers").cast("long"), "AvgSpan", F.col("MaxSpan").cast("long")
    )


def org_growth_rate(wh: Warehouse) -> DataFrame:
    monthly = monthly_workforce(wh.gold["fact_employee_snapshot"], ["DepartmentSK"]).select(
        "DepartmentSK", "DateSK", "hc", (sk_year() * 12 + sk_month()).alias("midx")
    )
    prev = monthly.select("DepartmentSK", (F.col("midx") + 1).alias("midx"), F.col("hc").alias("prev"))
    out = monthly.join(prev, ["DepartmentSK", "midx"], "left")
    return _dept(out, wh).select(
        "DepartmentName",
        sk_date().alias("SnapshotDate"),
        F.col("hc").cast("long").alias("Headcount"),
        F.col("prev").cast("long").alias("PrevHeadcount"),
        F.when(F.col("prev") != 0, (F.col("hc") - F.col("prev")).cast("double") * 100.0 / F.col("prev").cast("double")).alias(
            "GrowthPct"
        ),
    )


def snapshot_of(wh: Warehouse, year: int) -> DataFrame:
    """The monthly snapshot of one year; only its partition is read where the table is partitioned."""
    snap = wh.gold["fact_employee_snapshot"]
    return snap.where(F.col("SnapshotYear") == year if "SnapshotYear" in snap.columns else sk_year() == year)


def headcount_mix(wh: Warehouse) -> DataFrame:
    """Headcount on the reporting date by department, by location and by level, in one aggregate."""
    g = wh.gold
    at = snapshot_of(wh, wh.cfg.as_of.year).where((F.col("DateSK") == _sk(wh.cfg.as_of)) & (F.col("HeadcountFlag") == 1))
    sets = at.groupingSets(
        [["DepartmentSK"], ["LocationSK"], ["JobLevelSK"]], "DepartmentSK", "LocationSK", "JobLevelSK"
    ).agg(F.count(F.lit(1)).alias("Headcount"))
    sets = sets.join(g["dim_department"], "DepartmentSK", "left").join(g["dim_location"], "LocationSK", "left").join(
        g["dim_job_level"], "JobLevelSK", "left"
    )
    dim = (
        F.when(F.col("DepartmentSK").isNotNull(), F.lit("department"))
        .when(F.col("LocationSK").isNotNull(), F.lit("location"))
        .otherwise(F.lit("job_level"))
    )
    return sets.select(
        dim.alias("Dimension"),
        F.coalesce("DepartmentName", "LocationName", "LevelName").alias("Member"),
        F.col("Headcount").cast("long"),
    )


def termination_reasons(wh: Warehouse) -> DataFrame:
    g = wh.gold
    exits = g["fact_employee_snapshot"].where(F.col("TerminationFlag") == 1)
    per_emp = exits.groupBy("EmployeeSK", sk_year().alias("Year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("VoluntaryTerminationFlag").alias("v")
    )
    j = lookup_join(
        per_emp, g["dim_employee"].select("EmployeeSK", "TerminationReason"), "EmployeeSK", "inner", wh.cfg.broadcast_max_rows
    )
    return j.groupBy("Year", "TerminationReason").agg(
        F.sum("n").cast("long").alias("Exits"), F.sum("v").cast("long").alias("VoluntaryExits")
    )


def tenure_band(days: Column) -> Column:
    years = days.cast("double") / 365.25
    return (
        F.when(years < 1, F.lit("<1yr"))
        .when(years < 2, F.lit("1-2yr"))
        .when(years < 3, F.lit("2-3yr"))
        .otherwise(F.lit("3yr+"))
    )


def attrition_by_tenure_band(wh: Warehouse) -> DataFrame:
    exits = wh.gold["fact_employee_snapshot"].where(F.col("TerminationFlag") == 1)
    agg = exits.groupBy("DepartmentSK", tenure_band(F.col("TenureDays")).alias("TenureBand")).agg(
        F.count(F.lit(1)).alias("Exits"), F.sum("VoluntaryTerminationFlag").alias("VoluntaryExits")
    )
    return _dept(agg, wh).select(
        "DepartmentName", "TenureBand", F.col("Exits").cast("long"), F.col("VoluntaryExits").cast("long")
    )


def funnel_stages(wh: Warehouse) -> DataFrame:
    f = wh.gold["fact_recruitment"]
    agg = f.groupBy("DepartmentSK", sk_year("AppliedDateSK").alias("Year")).agg(
        F.count(F.lit(1)).cast("long").alias("s1"),
        F.sum("ReachedPhoneScreenFlag").cast("long").alias("s2"),
        F.sum("ReachedOnsiteFlag").cast("long").alias("s3"),
        F.sum("ReachedOfferFlag").cast("long").alias("s4"),
        F.sum("HiredFlag").cast("long").alias("s5"),
    )
    long = agg.select(
        "DepartmentSK",
        "Year",
        F.expr(
            "stack(5, 1, 'Applicants', s1, 2, 'Phone Screen', s2, 3, 'Onsite', s3, 4, 'Offer', s4, 5, 'Hired', s5)"
            " AS (StageOrder, Stage, Candidates)"
        ),
    )
    return _dept(long, wh).select(
        "DepartmentName", "Year", F.col("StageOrder").cast("int"), "Stage", F.col("Candidates").cast("long")
    )


def time_to_fill_vs_org(wh: Warehouse) -> DataFrame:
    f = wh.gold["fact_recruitment"].where((F.col("HiredFlag") == 1) & F.col("TimeToFillDays").isNotNull())
    dept = f.groupBy("DepartmentSK").agg(F.avg(F.col("TimeToFillDays").cast("double")).alias("DeptAvgDays"))
    # The organisation mean is one row by construction; it is joined on a constant key.
    org = f.agg(F.avg(F.col("TimeToFillDays").cast("double")).alias("OrgAvgDays")).withColumn("_one", F.lit(1))
    out = dept.withColumn("_one", F.lit(1)).join(F.broadcast(org), "_one")
    return _dept(out, wh).select(
        "DepartmentName", "DeptAvgDays", "OrgAvgDays", (F.col("DeptAvgDays") - F.col("OrgAvgDays")).alias("DiffDays")
    )


def engagement_category_change(wh: Warehouse) -> DataFrame:
    s = wh.gold["fact_survey"].where(F.col("Score").isNotNull() & (F.col("Category") != "eNPS (0-10)"))
    cur = s.groupBy("DepartmentSK", "Category", "SurveyQuarter").agg(
        F.avg(F.col("Score").cast("double")).alias("AvgScore")
    ).withColumn("qidx", quarter_label_index("SurveyQuarter"))
    prior = cur.select("DepartmentSK", "Category", (F.col("qidx") + 1).alias("qidx"), F.col("AvgScore").alias("PriorAvgScore"))
    out = cur.join(prior, ["DepartmentSK", "Category", "qidx"], "left")
    return _dept(out, wh).select(
        "DepartmentName",
        "Category",
        "SurveyQuarter",
        "AvgScore",
        "PriorAvgScore",
        (F.col("AvgScore") - F.col("PriorAvgScore")).alias("Change"),
    )


def manager_scorecard(wh: Warehouse) -> DataFrame:
    """Per team: size, exits, exit rate, engagement against the department, eNPS.

    Survey answers are summed per employee before they meet the team
    membership, and per department for the department mean.
    """
    g = wh.gold
    members = _team_members(wh)
    s = g["fact_survey"]
    per_emp = s.groupBy("EmployeeSK").agg(*engagement_sums())
    sums = ["eng_sum", "eng_n", "promoters", "detractors", "enps_n"]
    mj = members.join(per_emp, "EmployeeSK", "left")
    teams = mj.groupBy("ManagerID", "DepartmentSK").agg(
        F.count(F.lit(1)).alias("TeamSize"),
        F.count(F.col("TerminationDate")).alias("Exits"),
        F.count(F.when(starts_with_ci("TerminationReason", "voluntary"), 1)).alias("VoluntaryExits"),
        *[F.sum(c).alias(c) for c in sums],
    )
    dept_eng = s.groupBy("DepartmentSK").agg(*engagement_sums()).select(
        "DepartmentSK", mean_of("eng_sum", "eng_n").alias("DeptEngagement")
    )
    t = teams.join(dept_eng, "DepartmentSK", "left")
    small = F.col("TeamSize") < F.lit(wh.cfg.min_team)

    def shown(c: Column) -> Column:
        return F.when(~small, c)

    team_eng = mean_of("eng_sum", "eng_n")
    return _dept(t, wh).select(
        "ManagerID",
        "DepartmentName",
        F.col("TeamSize").cast("long"),
        shown(F.col("Exits").cast("long")).alias("Exits"),
        shown(F.col("VoluntaryExits").cast("long")).alias("VoluntaryExits"),
        shown(half_up_ratio(F.col("VoluntaryExits") * F.lit(100), F.col("TeamSize"), 5, 1)).alias("VoluntaryExitRatePct"),
        shown(team_eng).alias("TeamEngagement"),
        "DeptEngagement",
        shown(team_eng - F.col("DeptEngagement")).alias("EngagementVsDept"),
        shown(enps_value()).alias("TeamENPS"),
        F.when(small, 1).otherwise(0).alias("SmallTeamSuppressedFlag"),
    )


def engagement_attrition_correlation(wh: Warehouse) -> DataFrame:
    """Pearson correlation of engagement with attrition 0, 1 and 2 quarters later."""
    eva = engagement_vs_attrition(wh)
    pairs = eva.select(
        F.col("AvgEngagement").cast("double").alias("x"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("Lag"), F.col(c).cast("double").alias("y"))
                    for k, c in (
                        (0, "AttritionPct_SameQuarter"),
                        (1, "AttritionPct_NextQuarter"),
                        (2, "AttritionPct_TwoQuartersLater"),
                    )
                ]
            )
        ).alias("p"),
    ).select("x", "p.Lag", "p.y")
    ok = pairs.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = ok.groupBy("Lag").agg(
        F.count(F.lit(1)).alias("Pairs"),
        F.covar_samp("x", "y").alias("cov"),
        F.stddev_samp("x").alias("sx"),
        F.stddev_samp("y").alias("sy"),
    )
    lags = wh.spark.range(3).select(F.col("id").cast("int").alias("Lag"))
    out = lags.join(agg, "Lag", "left")
    corr = F.when(
        (F.col("Pairs") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0), F.col("cov") / (F.col("sx") * F.col("sy"))
    )
    return out.select(F.col("Lag").cast("int"), F.coalesce(F.col("Pairs"), F.lit(0)).cast("long").alias("Pairs"), corr.alias("Correlation"))


def executive_summary(wh: Warehouse) -> DataFrame:
    """The executive KPIs for the reporting date, as one row."""
    g = wh.gold
    as_of = wh.cfg.as_of
    year = as_of.year
    quarter = (as_of.month + 2) // 3
    monthly = monthly_workforce(snapshot_of(wh, year), []).withColumn("q", sk_quarter())
    in_q = F.col("q") == quarter
    wf = monthly.agg(
        F.sum(F.when(F.col("DateSK") == _sk(as_of), F.col("hc"))).alias("TotalHeadcount"),
        F.sum("hires").alias("NewHires"),
        F.sum("exits").alias("Exits"),
        F.sum("vol").alias("vol"),
        F.sum("hc").alias("hc"),
        F.count(F.lit(1)).alias("months"),
        F.sum(F.when(in_q, F.col("vol"))).alias("vol_q"),
        F.sum(F.when(in_q, F.col("hc"))).alias("hc_q"),
        F.count(F.when(in_q, 1)).alias("months_q"),
    )
    label = f"{year}-Q{quarter}"
    eng = g["fact_survey"].where(F.col("SurveyQuarter") == label).agg(*engagement_sums())
    rec = g["fact_recruitment"].where(sk_year("AppliedDateSK") == year).agg(
        F.avg(F.when((F.col("HiredFlag") == 1), F.col("TimeToFillDays").cast("double"))).alias("AvgTimeToFillDays"),
        F.sum("HiredFlag").alias("hired"),
        F.count(F.lit(1)).alias("applications"),
    )
    reqs = g["fact_requisition"].agg(F.count(F.when(F.col("Status") == "Open", 1)).alias("OpenRequisitions"))
    one = F.lit(1)
    row = (
        wf.withColumn("_one", one)
        .join(eng.withColumn("_one", one), "_one")
        .join(rec.withColumn("_one", one), "_one")
        .join(reqs.withColumn("_one", one), "_one")
    )
    a = F.when(F.col("months") > 0, F.col("hc").cast("double") / F.col("months").cast("double"))
    aq = F.when(F.col("months_q") > 0, F.col("hc_q").cast("double") / F.col("months_q").cast("double"))
    return row.select(
        F.col("TotalHeadcount").cast("long"),
        F.col("NewHires").cast("long"),
        F.col("Exits").cast("long"),
        F.when(a != 0, F.col("Exits").cast("double") * 100.0 / a).alias("AttritionPct"),
        F.when(a != 0, F.col("vol").cast("double") * 100.0 / a).alias("VoluntaryAttritionPct"),
        F.when(aq != 0, F.col("vol_q").cast("double") * 100.0 / aq).alias("VoluntaryAttritionQTDPct"),
        mean_of("eng_sum", "eng_n").alias("AvgEngagement"),
        enps_value().alias("eNPS"),
        "AvgTimeToFillDays",
        F.when(F.col("applications") > 0, F.col("hired").cast("double") * 100.0 / F.col("applications").cast("double")).alias(
            "HiringConversionPct"
        ),
        F.col("OpenRequisitions").cast("long"),
    )


KPIS = {
    "headcount_as_of": headcount_as_of,
    "open_requisitions": open_requisitions,
    "time_to_hire": time_to_hire,
    "span_of_control": span_of_control,
    "org_growth_rate": org_growth_rate,
    "headcount_mix": headcount_mix,
    "termination_reasons": termination_reasons,
    "attrition_by_tenure_band": attrition_by_tenure_band,
    "funnel_stages": funnel_stages,
    "time_to_fill_vs_org": time_to_fill_vs_org,
    "engagement_category_change": engagement_category_change,
    "manager_scorecard": manager_scorecard,
    "engagement_attrition_correlation": engagement_attrition_correlation,
    "executive_summary": executive_summary,
}

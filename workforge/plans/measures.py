"""Measures evaluated at a chosen grain.

Each measure is recomputed from its fact at the grain asked for; nothing is
summed from finer cells unless the quantity is additive. Ratios are
unrounded fractions (eNPS is on a -100..100 scale); a zero or missing
denominator gives NULL, and a missing input never counts as 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforge.functions.dates import quarter_label_index
from workforge.plans.common import (
    engagement_sums,
    enps_value,
    mean_of,
    monthly_workforce,
    period_workforce,
    sk_date,
    sk_quarter,
    sk_year,
)
from workforge.plans.warehouse import Warehouse


def _avg(hc: str = "hc", months: str = "months") -> Column:
    return F.col(hc).cast("double") / F.col(months).cast("double")


def _per_avg(num: str, avg: Column) -> Column:
    return F.when(avg != 0, F.col(num).cast("double") / avg)


def _dept(df: DataFrame, wh: Warehouse) -> DataFrame:
    return df.join(wh.gold["dim_department"], "DepartmentSK", "left")


def _as_of_sk(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def workforce_flow_measures(wh: Warehouse) -> DataFrame:
    monthly = monthly_workforce(wh.gold["fact_employee_snapshot"], ["DepartmentSK"])
    per = period_workforce(
        monthly.withColumn("Year", sk_year()).withColumn("Quarter", sk_quarter()), ["DepartmentSK", "Year", "Quarter"]
    ).withColumn("AvgMonthlyHeadcount", _avg())
    return _dept(per, wh).select(
        "DepartmentName",
        "Year",
        "Quarter",
        F.col("hc").cast("long").alias("Headcount"),
        F.col("hires").cast("long").alias("NewHires"),
        F.col("exits").cast("long").alias("Terminations"),
        F.col("vol").cast("long").alias("VoluntaryTerminations"),
        "AvgMonthlyHeadcount",
        _per_avg("vol", F.col("AvgMonthlyHeadcount")).alias("VoluntaryAttrition"),
    )


def _latest_per_department(wh: Warehouse) -> DataFrame:
    """Per department and month-end on or before the reporting date: headcount and active tenure."""
    snap = wh.gold["fact_employee_snapshot"].where(F.col("DateSK") <= F.lit(_as_of_sk(wh.cfg.as_of)))
    monthly = snap.groupBy("DepartmentSK", "DateSK").agg(
        F.sum("HeadcountFlag").alias("hc"),
        F.sum(F.when(F.col("HeadcountFlag") == 1, F.col("TenureDays"))).alias("tenure_sum"),
        F.count(F.when(F.col("HeadcountFlag") == 1, F.col("TenureDays"))).alias("tenure_n"),
    )
    return monthly.groupBy("DepartmentSK").agg(
        F.max("DateSK").alias("DateSK"),
        F.max_by(F.struct("hc", "tenure_sum", "tenure_n"), "DateSK").alias("at"),
    )


def current_headcount(wh: Warehouse) -> DataFrame:
    latest = _latest_per_department(wh)
    return _dept(latest, wh).select(
        "DepartmentName", sk_date().alias("LatestDate"), F.col("at.hc").cast("long").alias("CurrentHeadcount")
    )


def avg_tenure_years(wh: Warehouse) -> DataFrame:
    latest = _latest_per_department(wh)
    return _dept(latest, wh).select(
        "DepartmentName",
        sk_date().alias("LatestDate"),
        F.when(
            F.col("at.tenure_n") > 0,
            F.col("at.tenure_sum").cast("double") / F.col("at.tenure_n").cast("double") / F.lit(365.25),
        ).alias("AvgTenureYears"),
    )


def headcount_growth(wh: Warehouse) -> DataFrame:
    monthly = monthly_workforce(wh.gold["fact_employee_snapshot"], ["DepartmentSK"])
    yearly = monthly.groupBy("DepartmentSK", sk_year().alias("Year")).agg(
        F.max_by("hc", "DateSK").alias("YearEndHeadcount")
    )
    prior = yearly.select(
        "DepartmentSK", (F.col("Year") + 1).alias("Year"), F.col("YearEndHeadcount").alias("PriorHeadcount")
    )
    out = yearly.join(prior, ["DepartmentSK", "Year"], "left")
    return _dept(out, wh).select(
        "DepartmentName",
        "Year",
        F.col("YearEndHeadcount").cast("long").alias("YearEndHeadcount"),
        F.col("PriorHeadcount").cast("long").alias("PriorHeadcount"),
        F.when(
            F.col("PriorHeadcount") != 0,
            (F.col("YearEndHeadcount") - F.col("PriorHeadcount")).cast("double") / F.col("PriorHeadcount").cast("double"),
        ).alias("Growth"),
    )


def _yearly_attrition(wh: Warehouse) -> DataFrame:
    monthly = monthly_workforce(wh.gold["fact_employee_snapshot"], ["DepartmentSK"])
    return period_workforce(monthly.withColumn("Year", sk_year()), ["DepartmentSK", "Year"]).withColumn(
        "avg", _avg()
    )


def attrition_vs_prior_year(wh: Warehouse) -> DataFrame:
    y = _yearly_attrition(wh).select("DepartmentSK", "Year", _per_avg("vol", F.col("avg")).alias("VoluntaryAttrition"))
    prior = y.select("DepartmentSK", (F.col("Year") + 1).alias("Year"), F.col("VoluntaryAttrition").alias("AttritionPY"))
    out = y.join(prior, ["DepartmentSK", "Year"], "left")
    return _dept(out, wh).select(
        "DepartmentName",
        "Year",
        "VoluntaryAttrition",
        "AttritionPY",
        ((F.col("VoluntaryAttrition") - F.col("AttritionPY")) * F.lit(100.0)).alias("AttritionVsPYpp"),
    )


def attrition_rates(wh: Warehouse) -> DataFrame:
    y = _yearly_attrition(wh)
    invol = F.col("exits") - F.col("vol")
    avg = F.col("avg")
    return _dept(y, wh).select(
        "DepartmentName",
        "Year",
        F.col("exits").cast("long").alias("Exits"),
        F.col("vol").cast("long").alias("VoluntaryExits"),
        invol.cast("long").alias("InvoluntaryExits"),
        avg.alias("AvgMonthlyHeadcount"),
        F.when(avg != 0, F.col("exits").cast("double") * 100.0 / avg).alias("AttritionPct"),
        F.when(avg != 0, F.col("vol").cast("double") * 100.0 / avg).alias("VoluntaryPct"),
        F.when(avg != 0, invol.cast("double") * 100.0 / avg).alias("InvoluntaryPct"),
    )


def _frac(n: str, d: str) -> Column:
    return F.when(F.col(d) != 0, F.col(n).cast("double") / F.col(d).cast("double"))


def funnel_measures(wh: Warehouse) -> DataFrame:
    g = wh.gold
    agg = g["fact_recruitment"].groupBy("SourceSK", sk_year("AppliedDateSK").alias("Year")).agg(
        F.count(F.lit(1)).alias("Applicants"),
        F.sum("ReachedPhoneScreenFlag").alias("ReachedPhone"),
        F.sum("ReachedOnsiteFlag").alias("ReachedOnsite"),
        F.sum("ReachedOfferFlag").alias("ReachedOffer"),
        F.sum("HiredFlag").alias("Hires"),
    )
    return agg.join(g["dim_recruitment_source"], "SourceSK", "left").select(
        "SourceName",
        "Year",
        *[F.col(c).cast("long").alias(c) for c in ("Applicants", "ReachedPhone", "ReachedOnsite", "ReachedOffer", "Hires")],
        _frac("ReachedPhone", "Applicants").alias("ApplicantToPhone"),
        _frac("ReachedOnsite", "ReachedPhone").alias("PhoneToOnsite"),
        _frac("ReachedOffer", "ReachedOnsite").alias("OnsiteToOffer"),
        _frac("Hires", "ReachedOffer").alias("OfferToHire"),
        _frac("Hires", "ReachedOffer").alias("OfferAcceptance"),
        _frac("Hires", "Applicants").alias("SourceHireRate"),
    )


def avg_time_to_fill(wh: Warehouse) -> DataFrame:
    f = wh.gold["fact_recruitment"]
    filled = (F.col("HiredFlag") == 1) & F.col("TimeToFillDays").isNotNull()
    agg = f.groupBy("DepartmentSK", sk_year("AppliedDateSK").alias("Year")).agg(
        F.count(F.when(filled, 1)).alias("Hires"),
        F.avg(F.when(filled, F.col("TimeToFillDays").cast("double"))).alias("AvgTimeToFillDays"),
    )
    return _dept(agg, wh).select("DepartmentName", "Year", F.col("Hires").cast("long").alias("Hires"), "AvgTimeToFillDays")


def _survey_cells(wh: Warehouse, by: list) -> DataFrame:
    return wh.gold["fact_survey"].groupBy(*by).agg(*engagement_sums())


def engagement_measures(wh: Warehouse) -> DataFrame:
    cells = _survey_cells(wh, ["DepartmentSK", "SurveyQuarter"])
    return _dept(cells, wh).select(
        "DepartmentName",
        "SurveyQuarter",
        mean_of("eng_sum", "eng_n").alias("AvgEngagement"),
        mean_of("mgr_sum", "mgr_n").alias("ManagerEffectiveness"),
        enps_value().alias("eNPS"),
    )


def engagement_alert(wh: Warehouse) -> DataFrame:
    cells = _survey_cells(wh, ["DepartmentSK", "SurveyQuarter"])
    avg = mean_of("eng_sum", "eng_n")
    return _dept(cells, wh).select(
        "DepartmentName",
        "SurveyQuarter",
        avg.alias("AvgEngagement"),
        F.when(avg < 3.0, F.lit("⚠ At Risk")).when(avg >= 3.0, F.lit("Healthy")).alias("AlertFlag"),
    )


def _quarter_attrition(wh: Warehouse) -> DataFrame:
    monthly = monthly_workforce(wh.gold["fact_employee_snapshot"], ["DepartmentSK"])
    return period_workforce(
        monthly.withColumn("Year", sk_year()).withColumn("Quarter", sk_quarter()), ["DepartmentSK", "Year", "Quarter"]
    ).withColumn("qidx", F.col("Year") * 4 + F.col("Quarter"))


def survey_response_rate(wh: Warehouse) -> DataFrame:
    s = wh.gold["fact_survey"]
    resp = (
        s.select("DepartmentSK", "SurveyQuarter", "EmployeeSK")
        .distinct()
        .groupBy("DepartmentSK", "SurveyQuarter")
        .agg(F.count(F.lit(1)).alias("Respondents"))
        .withColumn("qidx", quarter_label_index("SurveyQuarter"))
    )
    q = _quarter_attrition(wh).select("DepartmentSK", "qidx", _avg().alias("AvgMonthlyHeadcount"))
    out = resp.join(q, ["DepartmentSK", "qidx"], "left")
    return _dept(out, wh).select(
        "DepartmentName",
        "SurveyQuarter",
        F.col("Respondents").cast("long").alias("Respondents"),
        "AvgMonthlyHeadcount",
        F.when(
            F.col("AvgMonthlyHeadcount") != 0, F.col("Respondents").cast("double") / F.col("AvgMonthlyHeadcount")
        ).alias("ResponseRate"),
    )


def engagement_two_quarters_ago(wh: Warehouse) -> DataFrame:
    q = _quarter_attrition(wh).withColumn("avg", _avg())
    eng = (
        _survey_cells(wh, ["DepartmentSK", "SurveyQuarter"])
        .select(
            "DepartmentSK",
            (quarter_label_index("SurveyQuarter") + 2).alias("qidx"),
            mean_of("eng_sum", "eng_n").alias("Engagement2QAgo"),
        )
    )
    out = q.join(eng, ["DepartmentSK", "qidx"], "left")
    return _dept(out, wh).select(
        "DepartmentName",
        "Year",
        "Quarter",
        _per_avg("vol", F.col("avg")).alias("VoluntaryAttrition"),
        "Engagement2QAgo",
    )


def _keyed_union(parts: list[DataFrame], keys: list[str], cols: list[str]) -> DataFrame:
    """Outer-combine sides that are each unique on ``keys`` (NULL keys included).

    A union followed by a grouped ``max`` replaces a chain of null-safe full
    outer joins: one shuffle of small aggregates, and NULL keys group
    together.
    """
    aligned = []
    for p in parts:
        aligned.append(p.select(*keys, *[(F.col(c) if c in p.columns else F.lit(None)).alias(c) for c in cols]))
    u = aligned[0]
    for p in aligned[1:]:
        u = u.unionByName(p, allowMissingColumns=False)
    return u.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])


def slice_measures(wh: Warehouse) -> DataFrame:
    """Workforce, recruitment and engagement measures per department and quarter.

    Each side is aggregated from its own fact. The all-department total of a
    quarter is recomputed: month-ends are counted across departments, and
    counts and score sums are re-added from whole-number partials.
    """
    g = wh.gold
    monthly = monthly_workforce(g["fact_employee_snapshot"], ["DepartmentSK"]).withColumn("Year", sk_year()).withColumn(
        "Quarter", sk_quarter()
    )
    wf_dept = period_workforce(monthly, ["Year", "Quarter", "DepartmentSK"])
    wf_total = period_workforce(
        monthly.groupBy("Year", "Quarter", "DateSK").agg(
            F.sum("hc").alias("hc"), F.sum("hires").alias("hires"), F.sum("exits").alias("exits"), F.sum("vol").alias("vol")
        ),
        ["Year", "Quarter"],
    ).withColumn("DepartmentSK", F.lit(None).cast("long"))
    wf = wf_dept.unionByName(wf_total).select(
        "Year",
        "Quarter",
        "DepartmentSK",
        _avg().alias("AvgMonthlyHeadcount"),
        _per_avg("vol", _avg()).alias("VoluntaryAttrition"),
    )

    rec_dept = g["fact_recruitment"].groupBy(
        sk_year("AppliedDateSK").alias("Year"), sk_quarter("AppliedDateSK").alias("Quarter"), "DepartmentSK"
    ).agg(F.count(F.lit(1)).alias("Applicants"), F.sum("HiredFlag").alias("Hires"))
    rec_total = rec_dept.groupBy("Year", "Quarter").agg(
        F.sum("Applicants").alias("Applicants"), F.sum("Hires").alias("Hires")
    ).withColumn("DepartmentSK", F.lit(None).cast("long"))
    rec = rec_dept.unionByName(rec_total)

    sums = ["eng_sum", "eng_n", "mgr_sum", "mgr_n", "promoters", "detractors", "enps_n"]
    eng_dept = g["fact_survey"].groupBy(
        sk_year("SurveyDateSK").alias("Year"), sk_quarter("SurveyDateSK").alias("Quarter"), "DepartmentSK"
    ).agg(*engagement_sums())
    eng_total = eng_dept.groupBy("Year", "Quarter").agg(*[F.sum(c).alias(c) for c in sums]).withColumn(
        "DepartmentSK", F.lit(None).cast("long")
    )
    eng = eng_dept.unionByName(eng_total).select(
        "Year", "Quarter", "DepartmentSK", mean_of("eng_sum", "eng_n").alias("AvgEngagement"), enps_value().alias("eNPS")
    )

    cols = ["AvgMonthlyHeadcount", "VoluntaryAttrition", "Applicants", "Hires", "AvgEngagement", "eNPS"]
    cells = _keyed_union([wf, rec, eng], ["Year", "Quarter", "DepartmentSK"], cols)
    return _dept(cells, wh).select(
        "Year",
        "Quarter",
        "DepartmentName",
        "AvgMonthlyHeadcount",
        "VoluntaryAttrition",
        F.col("Applicants").cast("long").alias("Applicants"),
        F.col("Hires").cast("long").alias("Hires"),
        "AvgEngagement",
        "eNPS",
    )


MEASURES = {
    "workforce_flow_measures": workforce_flow_measures,
    "current_headcount": current_headcount,
    "avg_tenure_years": avg_tenure_years,
    "headcount_growth": headcount_growth,
    "attrition_vs_prior_year": attrition_vs_prior_year,
    "attrition_rates": attrition_rates,
    "funnel_measures": funnel_measures,
    "avg_time_to_fill": avg_time_to_fill,
    "engagement_measures": engagement_measures,
    "engagement_alert": engagement_alert,
    "survey_response_rate": survey_response_rate,
    "engagement_two_quarters_ago": engagement_two_quarters_ago,
    "slice_measures": slice_measures,
}


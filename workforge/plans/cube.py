"""Headline measures for every combination of the dashboard's slicers.

Facts are first reduced to states that can be merged: counts and sums per day
and slicer value, and each respondent once per quarter and department. The
states, not the facts, are then repeated for every combination of slicers and
merged. Values that don't add up over cells (headcount at the latest month-end,
month counts, distinct respondents, ratios) are taken from the merged states.
"""

from __future__ import annotations

from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforge.functions.dates import date_sk, lit_date
from workforge.plans.common import engagement_sums, enps_value, mean_of, rate, sk_quarter, sk_year
from workforge.plans.warehouse import Warehouse


def every_split(states: DataFrame, slicers: list[str]) -> DataFrame:
    """Each row once for every subset of ``slicers``; those outside the subset become NULL."""
    subsets = chain.from_iterable(combinations(slicers, n) for n in range(len(slicers) + 1))
    types = dict(states.dtypes)
    cells = [F.struct(*((F.col(s) if s in kept else F.lit(None).cast(types[s])).alias(s) for s in slicers)) for kept in subsets]
    return states.select(*(c for c in states.columns if c not in slicers), F.inline(F.array(*cells)))


def _period(sk: str) -> list[Column]:
    return [sk_year(sk).alias("Year"), sk_quarter(sk).alias("Quarter")]


def _workforce(wh: Warehouse) -> DataFrame:
    """Of each cell its latest headcount, headcount summed over months, months and voluntary exits."""
    snapshot = wh.gold["fact_employee_snapshot"].where(F.col("DateSK") <= date_sk(lit_date(wh.cfg.as_of)))
    states = snapshot.groupBy("DateSK", "DepartmentSK", "LocationSK").agg(F.sum("HeadcountFlag").alias("hc"), F.sum("VoluntaryTerminationFlag").alias("vol"))
    split = every_split(states.select(*_period("DateSK"), "*"), ["Quarter", "DepartmentSK", "LocationSK"])
    cell = ["Year", "Quarter", "DepartmentSK", "LocationSK"]
    monthly = split.groupBy(*cell, "DateSK").agg(F.sum("hc").alias("hc"), F.sum("vol").alias("vol"))
    return monthly.groupBy(*cell).agg(F.max_by("hc", "DateSK").alias("last_hc"), F.sum("hc").alias("hc"), F.count("*").alias("months"), F.sum("vol").alias("vol"))


def _recruitment(wh: Warehouse) -> DataFrame:
    filled = F.when(F.col("HiredFlag") == 1, F.col("TimeToFillDays"))
    states = wh.gold["fact_recruitment"].groupBy(*_period("AppliedDateSK"), "DepartmentSK").agg(
        F.count("*").alias("applicants"), F.sum("HiredFlag").alias("hires"), F.sum("ReachedOfferFlag").alias("offers"), F.sum(filled).alias("fill_days"), F.count(filled).alias("fills")
    )
    sums = [F.sum(c).alias(c) for c in ("applicants", "hires", "offers", "fill_days", "fills")]
    return every_split(states, ["Quarter", "DepartmentSK"]).groupBy("Year", "Quarter", "DepartmentSK").agg(*sums)


def _survey(wh: Warehouse) -> DataFrame:
    """Answers are merged per respondent, so that a respondent counts once in every cell."""
    cell = ["Year", "Quarter", "DepartmentSK"]
    states = wh.gold["fact_survey"].groupBy(*_period("SurveyDateSK"), "DepartmentSK", "EmployeeSK").agg(*engagement_sums())
    counts = [c for c in states.columns if c not in (*cell, "EmployeeSK")]
    people = every_split(states, ["Quarter", "DepartmentSK"]).groupBy(*cell, "EmployeeSK").agg(*(F.sum(c).alias(c) for c in counts))
    return people.groupBy(*cell).agg(F.count("*").alias("respondents"), *(F.sum(c).alias(c) for c in counts))


def dashboard_cube(wh: Warehouse) -> DataFrame:
    """Headline measures for every combination of year, quarter, department and location; NULL where a column doesn't split.

    A cell appears when staff were employed in it. Recruitment and survey have
    no location, so their values repeat across locations.
    """
    cells = _workforce(wh)
    for side in (_recruitment(wh), _survey(wh)):
        named = side.withColumnsRenamed({"Year": "_year", "Quarter": "_quarter", "DepartmentSK": "_department"})
        same = (F.col("Year") == F.col("_year")) & F.col("Quarter").eqNullSafe(F.col("_quarter")) & F.col("DepartmentSK").eqNullSafe(F.col("_department"))
        cells = cells.join(named, same, "left").drop("_year", "_quarter", "_department")
    average = F.col("hc").cast("double") / F.col("months")
    named = cells.join(wh.gold["dim_department"], "DepartmentSK", "left").join(wh.gold["dim_location"], "LocationSK", "left")
    return named.select(
        "Year",
        "Quarter",
        "DepartmentName",
        "LocationName",
        F.col("last_hc").cast("long").alias("CurrentHeadcount"),
        average.alias("AvgMonthlyHeadcount"),
        rate(F.col("vol"), average).alias("VoluntaryAttrition"),
        F.col("applicants").cast("long").alias("Applicants"),
        F.col("hires").cast("long").alias("Hires"),
        rate(F.col("hires"), F.col("offers")).alias("OfferAcceptance"),
        mean_of("fill_days", "fills").alias("AvgTimeToFillDays"),
        mean_of("eng_sum", "eng_n").alias("AvgEngagement"),
        enps_value().alias("eNPS"),
        rate(F.col("respondents"), average).alias("ResponseRate"),
    )

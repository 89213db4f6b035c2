"""Measures at a caller-chosen grain agree with the fixed-grain jobs that overlap them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from workforge.plans import jobs, measures
from workforge.plans.measure_library import measures_at


@pytest.fixture(scope="module")
def wh(spark, data_root):
    return jobs.warehouse(spark, os.path.join(data_root, "sf0.001"))


def _rows(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def test_quarterly_workforce_measures(wh):
    got = measures_at(wh, ["headcount", "new_hires", "avg_monthly_headcount", "voluntary_attrition"],
                      by=["DepartmentName", "Year", "Quarter"])
    want = measures.workforce_flow_measures(wh)
    cols = ["DepartmentName", "Year", "Quarter"]
    assert _rows(got, cols + ["headcount", "new_hires", "avg_monthly_headcount", "voluntary_attrition"]) == _rows(
        want, cols + ["Headcount", "NewHires", "AvgMonthlyHeadcount", "VoluntaryAttrition"])


def test_prior_year_measures(wh):
    got = measures_at(wh, ["voluntary_attrition", "attrition_py", "attrition_vs_py"], by=["DepartmentName", "Year"])
    want = measures.attrition_vs_prior_year(wh)
    g = {(r.DepartmentName, r.Year): r for r in got.collect()}
    for r in want.collect():
        x = g[(r.DepartmentName, r.Year)]
        assert x.voluntary_attrition == pytest.approx(r.VoluntaryAttrition, nan_ok=True) if r.VoluntaryAttrition is not None else x.voluntary_attrition is None
        assert (x.attrition_py is None) == (r.AttritionPY is None)
        if r.AttritionPY is not None:
            assert x.attrition_py == pytest.approx(r.AttritionPY)


def test_funnel_by_source_and_year(wh):
    got = measures_at(wh, ["applicants", "hires", "applicant_to_phone", "offer_acceptance", "source_hire_rate"],
                      by=["SourceName", "Year"])
    want = measures.funnel_measures(wh)
    assert _rows(got, ["SourceName", "Year", "applicants", "hires", "applicant_to_phone", "offer_acceptance", "source_hire_rate"]) == _rows(
        want, ["SourceName", "Year", "Applicants", "Hires", "ApplicantToPhone", "OfferAcceptance", "SourceHireRate"])


def test_engagement_and_cross_fact_rate(wh):
    got = measures_at(wh, ["avg_engagement", "enps", "survey_response_rate"], by=["DepartmentName", "Year", "Quarter"])
    want = measures.survey_response_rate(wh).withColumn("Year", F.substring("SurveyQuarter", 1, 4).cast("int")).withColumn(
        "Quarter", F.substring("SurveyQuarter", 7, 1).cast("int"))
    g = {(r.DepartmentName, r.Year, r.Quarter): r for r in got.collect()}
    for r in want.collect():
        x = g[(r.DepartmentName, r.Year, r.Quarter)]
        assert (x.survey_response_rate is None) == (r.ResponseRate is None)
        if r.ResponseRate is not None:
            assert x.survey_response_rate == pytest.approx(r.ResponseRate)


def test_filters_and_unreachable_attributes(wh):
    one = measures_at(wh, ["applicants", "headcount"], by=["Year"], filters={"Year": 2024, "LocationName": "Toronto"})
    rows = one.collect()
    assert [r.Year for r in rows] == [2024]
    toronto = measures_at(wh, ["headcount"], by=["Year"], filters={"Year": 2024, "LocationName": "Toronto"}).first()
    every = measures_at(wh, ["applicants"], by=["Year"], filters={"Year": 2024}).first()
    assert rows[0].headcount == toronto.headcount and rows[0].applicants == every.applicants


def test_location_and_level_against_the_snapshot(spark, data_root, wh):
    rows = jobs.workforce_by_location_and_level(spark, os.path.join(data_root, "sf0.001")).collect()
    places = {r.LocationSK: r.LocationName for r in wh.gold["dim_location"].collect()}
    levels = {r.JobLevelSK: r.LevelName for r in wh.gold["dim_job_level"].collect()}
    hires, last = {}, {}
    for r in wh.gold["fact_employee_snapshot"].collect():
        cell = (places[r.LocationSK], levels[r.JobLevelSK], r.DateSK // 10000)
        hires[cell] = hires.get(cell, 0) + r.NewHireFlag
        months = last.setdefault(cell, {})
        months[r.DateSK] = months.get(r.DateSK, 0) + r.HeadcountFlag
    got = {(r.LocationName, r.LevelName, r.Year): r for r in rows}
    assert len(got) == len(rows)
    assert got.keys() == hires.keys()
    for cell, n in hires.items():
        assert got[cell].new_hires == n
        assert got[cell].current_headcount == last[cell][max(last[cell])]

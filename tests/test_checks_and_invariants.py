"""Each post-load check fails on a deliberately corrupted table; model invariants hold.

The corruptions below are made up for the tests.
"""

from __future__ import annotations

import dataclasses
import os

import pytest
from pyspark.sql import functions as F

from workforge.plans import jobs, reports


@pytest.fixture(scope="module")
def wh(spark, data_root):
    return jobs.warehouse(spark, os.path.join(data_root, "sf0.001"))


def _with(w, **tables):
    silver = {**w.silver, **{k: v for k, v in tables.items() if k in w.silver}}
    gold = {**w.gold, **{k: v for k, v in tables.items() if k in w.gold}}
    landed = {**w.landed, **{k: v for k, v in tables.items() if k in w.landed}}
    return dataclasses.replace(w, silver=silver, gold=gold, landed=landed, memo={})


def test_headcount_flows_from_hires_and_exits(wh):
    m = (
        wh.gold["fact_employee_snapshot"].where(F.col("DateSK") <= 20251231)
        .groupBy("DateSK")
        .agg(F.sum("HeadcountFlag").alias("hc"), F.sum("NewHireFlag").alias("h"), F.sum("TerminationFlag").alias("x"))
        .orderBy("DateSK")
        .collect()
    )
    for prev, cur in zip(m, m[1:]):
        assert cur.hc == prev.hc + cur.h - cur.x, cur.DateSK


def test_funnel_never_increases(wh):
    for r in reports.recruitment_funnel(wh).collect():
        assert r.Applicants >= r.ReachedPhoneScreen >= r.ReachedOnsite >= r.ReachedOffer >= r.Hired

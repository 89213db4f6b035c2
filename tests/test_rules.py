"""Hand-worked cases for the cleaning, modelling and reporting rules.

All people, ids and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from workforge.functions.rounding import half_up_ratio
from workforge.plans import kpis
from workforge.sources.schemas import CANDIDATES, EMPLOYEES, REQUISITIONS, SURVEY

T0 = dt.datetime(2022, 1, 1, 2, 0)


def _rows(feed, rows):
    out = []
    for r in rows:
        r = dict(r)
        ts = r.pop("_ts", T0)
        f = r.pop("_file", f"{feed.name}_20220101.csv")
        out.append(tuple(r.get(c) for c in feed.columns) + (ts, f))
    return out


def landed(spark, employees=(), requisitions=(), candidates=(), survey=()):
    feeds = [(EMPLOYEES, employees), (REQUISITIONS, requisitions), (CANDIDATES, candidates), (SURVEY, survey)]
    return {f.name: spark.createDataFrame(_rows(f, rows), f.landed_schema) for f, rows in feeds}


def emp(i, hire, term=None, reason=None, dept="Sales", loc="Toronto", level="L2", mgr="E0", **kw):
    return dict(employee_id=i, hire_date=hire, termination_date=term, termination_reason=reason, department=dept,
                job_title="Analyst", job_level=level, location=loc, gender="Female", manager_id=mgr,
                employment_status="Active", **kw)


def _snapshot(wh):
    return sorted(
        (r.DateSK, r.HeadcountFlag, r.NewHireFlag, r.TerminationFlag, r.VoluntaryTerminationFlag, r.TenureDays)
        for r in wh.gold["fact_employee_snapshot"].collect()
    )


def test_half_up_rounding_is_exact(spark):
    df = spark.createDataFrame([(23 * 100, 80), (1, 8), (-1, 8), (2, 0)], "n long, d long")
    got = [r.x for r in df.select(half_up_ratio("n", "d", 5, 1).alias("x")).collect()]
    assert got == [Decimal("28.8"), Decimal("0.1"), Decimal("-0.1"), None]


def test_copy_expansion_in_chunks(spark):
    from workforge.plans.audit import expand_copies

    groups = spark.createDataFrame(
        [("f", "K1", T0, "a.csv", "superseded", 1), ("f", "K2", T0, "a.csv", "superseded", 7), ("f", None, T0, "b.csv", "blank_key", 10)],
        "feed string, record_key string, dw_load_date timestamp_ntz, dw_source_file string, reason string, n long",
    )
    out = expand_copies(groups, chunk=3)
    counts = {(r.record_key, r.reason): r["count"] for r in out.groupBy("record_key", "reason").count().collect()}
    assert counts == {("K1", "superseded"): 1, ("K2", "superseded"): 7, (None, "blank_key"): 10}

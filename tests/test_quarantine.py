"""Which landed rows the quarantine takes, and that they stay as they came."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from workforge.plans.audit import quarantined
from workforge.sources.schemas import FEEDS_BY_NAME

JAN, FEB = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)


def _landed(spark, feed, rows):
    """Rows made up for the test: named values, the load time and file; all other columns are NULL."""
    names = [*feed.columns, "dw_load_date", "dw_source_file"]
    schema = ", ".join(f"{n} {'timestamp_ntz' if n == 'dw_load_date' else 'string'}" for n in names)
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


@pytest.mark.parametrize("max_rows, crowd", [(1000, 100), (0, 100), (1000, 1), (0, 1)])
def test_employee_reasons(spark, max_rows, crowd):
    feed = FEEDS_BY_NAME["hris_employees"]
    old = {"employee_id": " e1 ", "hire_date": "2020-01-01", "dw_load_date": JAN, "dw_source_file": "jan"}
    new = {"employee_id": "E1", "hire_date": "2020-01-01", "dw_load_date": FEB, "dw_source_file": "feb"}
    no_date = {"employee_id": "E2", "hire_date": "01/02/2020", "dw_load_date": JAN, "dw_source_file": "jan"}
    no_key = {"employee_id": "  ", "hire_date": "2020-01-01", "dw_load_date": JAN, "dw_source_file": "jan"}
    landed = _landed(spark, feed, [old, new, new, new, no_date, no_date, no_key, no_key])
    out = quarantined(landed, feed, max_rows, crowd)
    assert set(landed.columns) < set(out.columns)
    got = Counter((r.employee_id, r.hire_date, r.dw_source_file, r.record_key, r.reason) for r in out.collect())
    assert got == {
        (" e1 ", "2020-01-01", "jan", "e1", "superseded"): 1,
        ("E1", "2020-01-01", "feb", "E1", "superseded"): 2,
        ("E2", "01/02/2020", "jan", "E2", "superseded"): 1,
        ("E2", "01/02/2020", "jan", "E2", "bad_date"): 1,
        ("  ", "2020-01-01", "jan", None, "blank_key"): 2,
    }


def test_survey_reasons(spark):
    feed = FEEDS_BY_NAME["survey_engagement"]
    good = {"employee_id": "E1", "survey_quarter": "2025-Q1", "category": "Growth", "dw_load_date": JAN, "dw_source_file": "q1"}
    rows = [
        good | {"response_id": "r1"},
        good | {"response_id": "r2", "employee_id": " "},
        good | {"response_id": "r3", "survey_quarter": "Q1 2025"},
        good | {"response_id": "r4", "category": None},
    ]
    got = {r.response_id: r.reason for r in quarantined(_landed(spark, feed, rows), feed, 1000).collect()}
    assert got == {"r2": "blank_employee", "r3": "bad_quarter", "r4": "missing_category"}


def test_rows_are_sent_on_once_and_not_joined(spark):
    feed = FEEDS_BY_NAME["hris_employees"]
    landed = _landed(spark, feed, [{"employee_id": f"E{i}", "dw_load_date": JAN, "dw_source_file": "jan"} for i in range(9)])
    plan = quarantined(landed, feed, 0)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan

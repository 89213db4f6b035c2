"""The hiring plan and the delivery profile on rows worked out by hand (all rows are made up for these tests)."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest

from workforge.config import DEFAULT_CONFIG
from workforge.plans.deliveries import profile_deliveries
from workforge.plans.people import workforce_plan
from workforge.sources.schemas import ALIASES_SCHEMA, EMPLOYEES, REQUISITIONS

D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def plan(spark):
    staff = [
        ("Sales", D("2022-01-01"), D("2022-04-11")),  # leaves after 100 days, one of two
        ("sales", D("2022-01-01"), D("2022-07-20")),  # leaves after 200 days, the only one of that tenure
        ("Vendite", D("2025-10-01"), None),  # 91 days today: passes 100 in January, 200 in April
        ("Sales", D("2025-10-01"), D("2026-03-31")),  # exit recorded
        ("Sales", D("2026-02-15"), None),  # joins
        ("Sales", D("2026-02-15"), D("2026-05-01")),  # joins and leaves
        (None, D("2024-01-01"), None),
        ("Closed", D("2023-01-01"), D("2024-01-01")),
    ]
    wanted = [("Sales", "Open"), ("VENDITE", "Open"), ("Sales", "Filled"), (None, "Open"), ("Closed", "Open")]
    wh = SimpleNamespace(
        cfg=DEFAULT_CONFIG,
        silver={
            "silver_employees": spark.createDataFrame(staff, "department string, hire_date date, termination_date date"),
            "silver_requisitions": spark.createDataFrame(wanted, "department string, status string"),
        },
    )
    aliases = spark.createDataFrame([("department", "vendite", "Sales")], ALIASES_SCHEMA)
    rows = workforce_plan(wh, aliases).collect()
    assert len(rows) == 24
    return {(r.DepartmentName, r.PlanDate.month): r for r in rows}


def test_plan_follows_past_exits_and_recorded_ones(plan):
    # Only the two leavers reached 100 days, and one of them 200: the chance to stay halves at 100 days and ends at 200.
    assert [round(plan["Sales", m].ExpectedStaff, 12) for m in range(1, 13)] == [1.5, 1.5, 0.5] + [0.0] * 9
    assert [plan["Sales", m].KnownJoiners for m in range(1, 13)] == [0, 2, 2, 2] + [1] * 8
    assert {(r.Headcount, r.OpenRequisitions) for (name, _), r in plan.items() if name == "Sales"} == {(2, 2)}
    assert plan["Sales", 2].HiresNeeded == -1.5


def test_plan_keeps_staff_without_a_department_or_past_exits(plan):
    assert {tuple(r)[2:] for (name, _), r in plan.items() if name is None} == {(1, 1.0, 0, 0.0, 1)}


def test_profile_shows_a_column_that_turns_blank_and_new_codes(spark):
    def row(month, file, ident, level):
        values = {"employee_id": ident, "job_level": level}
        return (*(values.get(c) for c in EMPLOYEES.columns), dt.datetime(2024, month, 1), file)

    rows = [
        row(1, "a", "E1", "L1"), row(1, "a", "E1", "L1"), row(1, "a", "E2", " "),
        row(2, "a", " e1", "l1 "), row(2, "a", "E3", "L2"),
        row(2, "b", "E3", None), row(2, "b", "E4", "Level 2"), row(2, "b", "E5", "Level 2"),
    ]
    landed = {
        "hris_employees": spark.createDataFrame(rows, EMPLOYEES.landed_schema),
        "ats_requisitions": spark.createDataFrame([], REQUISITIONS.landed_schema),
    }
    found = {(r.column_name, r.dw_load_date.month, r.dw_source_file): tuple(r)[4:] for r in profile_deliveries(landed).collect()}
    assert len(found) == 3 * len(EMPLOYEES.columns)
    assert found["employee_id", 1, "a"] == (3, 0, 0.0, None, 2, 2)
    assert found["employee_id", 2, "a"] == (2, 0, 0.0, 0.0, 2, 1)
    assert found["job_level", 1, "a"] == (3, 1, 1 / 3, None, 1, 1)
    assert found["job_level", 2, "a"] == (2, 0, 0.0, 1 / 3, 2, 1)
    assert found["job_level", 2, "b"] == (3, 1, 1 / 3, 1 / 5, 1, 1)
    assert found["location", 2, "b"] == (3, 3, 1.0, 1.0, 0, 0)


def test_profile_compares_values_without_names(spark):
    landed = {f.name: spark.createDataFrame([], f.landed_schema) for f in (EMPLOYEES, REQUISITIONS)}
    plan = profile_deliveries(landed)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line and "value#" in line]
    assert grouped and not [line for line in grouped if "column_name#" in line or "dw_source_file#" in line]

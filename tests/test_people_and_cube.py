"""Cube, restated figures, reporting lines and survival against plain recounts."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from workforge.operators.cleaning import clean_employees
from workforge.operators.facts import fact_employee_snapshot
from workforge.operators.names import standardize
from workforge.plans import jobs
from workforge.plans.people import resolve_lines

AS_OF = dt.date(2025, 12, 31)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_cube_matches_a_recount_of_every_cell(spark, data_dir):
    wh = jobs.warehouse(spark, data_dir)
    gold = lambda name: [r.asDict() for r in wh.gold[name].collect()]
    department, location = ({r[k]: r[n] for r in gold(t)} for t, k, n in (("dim_department", "DepartmentSK", "DepartmentName"), ("dim_location", "LocationSK", "LocationName")))

    def cells(rows, key, places):
        found = defaultdict(list)
        for r in rows:
            year, quarter = r[key] // 10000, (r[key] // 100 % 100 + 2) // 3
            for q, d, p in product((quarter, None), (department[r["DepartmentSK"]], None), places(r)):
                found[year, q, d, p].append(r)
        return found

    staff = cells([r for r in gold("fact_employee_snapshot") if r["DateSK"] <= 20251231], "DateSK", lambda r: (location[r["LocationSK"]], None))
    applied, answered = (cells(gold(t), k, lambda r: (None,)) for t, k in (("fact_recruitment", "AppliedDateSK"), ("fact_survey", "SurveyDateSK")))
    ratio = lambda a, b: a / b if b else None
    want = {}
    for cell, rows in staff.items():
        total, months = sum(r["HeadcountFlag"] for r in rows), {r["DateSK"] for r in rows}
        average = total / len(months)
        a, s = applied.get((*cell[:3], None)), answered.get((*cell[:3], None))
        days = [r["TimeToFillDays"] for r in a or [] if r["HiredFlag"] and r["TimeToFillDays"] is not None]
        scores = [r["Score"] for r in s or [] if r["Score"] is not None and r["Category"] != "eNPS (0-10)"]
        loyal = [r["Score"] for r in s or [] if r["Score"] is not None and r["Category"] == "eNPS (0-10)"]
        want[cell] = (
            sum(r["HeadcountFlag"] for r in rows if r["DateSK"] == max(months)),
            average,
            ratio(sum(r["VoluntaryTerminationFlag"] for r in rows), average),
            len(a) if a else None,
            sum(r["HiredFlag"] for r in a) if a else None,
            ratio(sum(r["HiredFlag"] for r in a), sum(r["ReachedOfferFlag"] for r in a)) if a else None,
            ratio(sum(days), len(days)),
            ratio(sum(scores), len(scores)),
            ratio(100 * (sum(x >= 9 for x in loyal) - sum(x <= 6 for x in loyal)), len(loyal)),
            ratio(len({r["EmployeeSK"] for r in s}), average) if s else None,
        )
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.dashboard_cube(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for cell, values in want.items():
        assert all((a is None and b is None) or math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got[cell], values, strict=True)), cell


def test_restated_figures_match_views_built_one_by_one(spark, data_dir):
    wh = jobs.warehouse(spark, data_dir)
    rows = {(r.SnapshotDate, r.DepartmentName.lower()): tuple(r)[2:] for r in jobs.restated_headcount(spark, data_dir).collect()}
    for day in (dt.date(2022, 1, 31), dt.date(2023, 6, 30), dt.date(2024, 2, 29), AS_OF):

        def view(landed):
            named = standardize(clean_employees(landed), "department", wh.aliases, "department")
            dims = {r[0]: r[1].lower() for r in named.where("department is not null").select(F.expr("cast(conv(substring(md5(lower(department)), 1, 15), 16, 10) as long)"), "department").collect()}
            months = fact_employee_snapshot(named, wh.cfg).where(F.col("DateSK") == int(f"{day:%Y%m%d}"))
            return {dims[r[0]]: (r[1], r[2]) for r in months.groupBy("DepartmentSK").agg(F.sum("HeadcountFlag"), F.sum("TerminationFlag")).collect()}

        landed = wh.landed["hris_employees"]
        first, now = view(landed.where(F.to_date("dw_load_date") <= day + dt.timedelta(days=1))), view(landed)
        want = {(day, k): (*(first.get(k, (0, 0))[:1]), now.get(k, (0, 0))[0], now.get(k, (0, 0))[0] - first.get(k, (0, 0))[0], first.get(k, (0, 0))[1], now.get(k, (0, 0))[1]) for k in first.keys() | now.keys()}
        assert {k: v for k, v in rows.items() if k[0] == day} == want


def _walk(boss: dict) -> dict:
    """Each person's (top, depth, in loop, people below), step by step."""
    ways = {}
    for person in boss:
        way = [person]
        while boss[way[-1]] is not None and boss[way[-1]] not in way:
            way.append(boss[way[-1]])
        ways[person] = (way, boss[way[-1]])
    below = {p: sum(p in way for q, (way, _) in ways.items() if q != p) for p in boss}
    return {p: (way[-1] if back is None else None, len(way) - 1 if back is None else None, back == p, below[p]) for p, (way, back) in ways.items()}


def test_lines_of_chains_trees_and_loops(spark):
    r = random.Random(7)
    chain = {f"c{i:03}": f"c{i - 1:03}" if i else None for i in range(70)}
    tree = {f"t{i:03}": f"t{(i - 1) // 3:03}" if i else None for i in range(60)}
    loops = {"l1": "l2", "l2": "l3", "l3": "l1", "m1": "l2", "m2": "m1", "s": "s", "u": "s"} | {f"r{i}": f"r{(i + 1) % 13}" for i in range(13)}
    mixed = {f"x{i}": r.choice([None, *(f"x{j}" for j in range(40))]) for i in range(40)}
    for boss in (chain | tree | loops, mixed, {"a": None}):
        got = {x.id: (x.top, x.depth, x.in_loop, x.below) for x in resolve_lines(spark.createDataFrame(list(boss.items()), "id string, boss string")).collect()}
        assert got == _walk(boss)


def test_reporting_lines_of_active_staff(spark, data_dir):
    staff = [r for r in jobs.clean_employees(spark, data_dir).collect() if r.hire_date <= AS_OF and (r.termination_date is None or r.termination_date > AS_OF)]
    names = {r.employee_id.lower(): r.employee_id for r in staff}
    boss = {r.employee_id: names.get((r.manager_id or "").lower()) for r in staff}
    rows = jobs.reporting_lines(spark, data_dir).collect()
    assert {r.EmployeeID: (r.TopManagerID, r.Depth, r.InLoop, r.AllReports) for r in rows} == _walk(boss) and len(rows) == len(boss)
    assert all(r.ManagerID == boss[r.EmployeeID] and r.DirectReports == sum(b == r.EmployeeID != p for p, b in boss.items()) for r in rows)


def test_survival_matches_counting_day_by_day(spark, data_dir):
    wh = jobs.warehouse(spark, data_dir)
    staff = defaultdict(list)
    for r in standardize(wh.silver["silver_employees"], "department", wh.aliases, "department").collect():
        staff[r.department and r.department.lower()].append(r)
    want = {}
    for people in staff.values():
        name = min((p.department for p in people), default=None) if people[0].department else None
        spans = [((max(p.hire_date, dt.date(2022, 1, 1)) - p.hire_date).days, (min(p.termination_date or AS_OF, AS_OF) - p.hire_date).days, p.termination_date is not None and p.termination_date <= AS_OF) for p in people]
        spans = [s for s in spans if s[0] <= s[1]]
        share = 1.0
        for day in sorted({end for _, end, left in spans if left}):
            risk, exits = sum(a <= day <= b for a, b, _ in spans), sum(b == day and left for _, b, left in spans)
            share *= 1 - exits / risk
            want[name, day] = (risk, exits, share)
    got = {(r[0], r[1]): tuple(r)[2:] for r in jobs.tenure_survival(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][:2] == v[:2] and math.isclose(got[k][2], v[2], abs_tol=1e-12) for k, v in want.items())

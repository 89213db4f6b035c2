"""Reports over the type-2 history against brute-force versions in Python.

Each snapshot month takes the version valid at its month-end; the monthly
totals of the by-version reports equal the snapshot's own totals.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from workforge.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _month_end(sk: int) -> dt.date:
    return dt.date(sk // 10000, sk // 100 % 100, sk % 100)


def _brute_force_by_version(spark, data_dir):
    wh = jobs.warehouse(spark, data_dir)
    ids = {r.EmployeeSK: r.EmployeeID for r in wh.gold["dim_employee"].select("EmployeeSK", "EmployeeID").collect()}
    versions = defaultdict(list)
    for v in jobs.merge_employee_history(spark, data_dir).collect():
        versions[v.EmployeeID.strip().lower()].append(v)
    out = []
    snap = wh.gold["fact_employee_snapshot"].select("EmployeeSK", "DateSK", "HeadcountFlag", "VoluntaryTerminationFlag")
    for s in snap.collect():
        emp = ids[s.EmployeeSK]
        d = _month_end(s.DateSK)
        hits = [
            v for v in versions.get(emp.strip().lower(), [])
            if v.EffectiveFrom <= d and (v.EffectiveTo is None or d < v.EffectiveTo)
        ]
        assert len(hits) <= 1
        dept, mgr = (hits[0].DepartmentName, hits[0].ManagerID) if hits else (None, None)
        out.append((emp, s.DateSK, dept, mgr, s.HeadcountFlag, s.VoluntaryTerminationFlag))
    return out


def test_snapshot_by_version_matches_brute_force(spark, data_dir):
    got = [tuple(r) for r in jobs.snapshot_by_version(spark, data_dir).collect()]
    want = _brute_force_by_version(spark, data_dir)
    assert Counter(got) == Counter(want)


def _sums(rows, key):
    out = defaultdict(lambda: [0, 0])
    for r in rows:
        k = key(r)
        out[k][0] += r[-2]
        out[k][1] += r[-1]
    return {k: tuple(v) for k, v in out.items()}


def test_by_version_reports_match_brute_force_and_snapshot_totals(spark, data_dir):
    rows = _brute_force_by_version(spark, data_dir)
    want_dept = _sums(rows, lambda r: (_month_end(r[1]), r[2]))
    want_mgr = _sums(rows, lambda r: (_month_end(r[1]), r[3]))
    totals = _sums(rows, lambda r: _month_end(r[1]))

    for job, want in ((jobs.headcount_trend_by_version, want_dept), (jobs.headcount_by_manager_version, want_mgr)):
        result = job(spark, data_dir).collect()
        got = {(r[0], r[1]): (r.Headcount, r.VoluntaryTerminations) for r in result}
        assert len(got) == len(result)
        assert got == want
        month = defaultdict(int)
        for (d, _), (hc, _) in got.items():
            month[d] += hc
        assert month == {d: hc for d, (hc, _) in totals.items()}

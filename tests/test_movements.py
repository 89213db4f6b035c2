"""The headcount bridge against set arithmetic over each month's staff."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from workforge.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_headcount_bridge_matches_sets_of_staff(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    standard = {}
    for a in sorted((r.alias, r.standard_name) for r in jobs.warehouse(spark, data_dir).aliases.where("kind = 'department'").collect()):
        standard.setdefault(a[1].strip().lower(), a[1])
    for r in jobs.warehouse(spark, data_dir).aliases.where("kind = 'department'").collect():
        standard[r.alias.strip().lower()] = r.standard_name
    teams, spelling = defaultdict(lambda: defaultdict(set)), {None: None}
    for r in jobs.snapshot_by_version(spark, data_dir).where("HeadcountFlag = 1 and DateSK <= 20251231").collect():
        name = r.DepartmentName and standard.get(r.DepartmentName.strip().lower(), r.DepartmentName)
        key = name and name.lower()
        spelling[key] = name and min(name, spelling.get(key, name))
        teams[r.DateSK // 100][key].add(r.EmployeeID.lower())

    want = {}
    months = [y * 100 + m for y in range(2022, 2026) for m in range(1, 13)]
    for before, now in zip(months, months[1:]):
        old, new = teams[before], teams[now]
        all_old, all_new = set().union(*old.values()), set().union(*new.values())
        day = dt.date(now // 100 + now % 100 // 12, now % 100 % 12 + 1, 1) - dt.timedelta(days=1)
        for k in set(old) | set(new):
            a, b = old.get(k, set()), new.get(k, set())
            want[day, spelling[k]] = (len(a), len(b - all_old), len(b & all_old - a), len(a - all_new), len(a & all_new - b), len(b))
    rows = jobs.headcount_bridge(spark, data_dir).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in rows} == want and len(rows) == len(want)
    assert any(r.TransfersIn for r in rows)

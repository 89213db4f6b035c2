"""Declared-constraint violations against a brute-force version in Python.

The corruptions in the second test are made up for it: a repeated dimension
key, an id repeated with other case, fact rows whose key has no dimension
member and a fact row with a NULL key.
"""

from __future__ import annotations

import dataclasses
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from workforge.plans import jobs
from workforge.plans.quality import (
    FACT_KEYS,
    FOREIGN_KEYS,
    GOLD_NOT_NULL,
    PRIMARY_KEYS,
    SILVER_KEYS,
    dq_constraints,
)
from workforge.sources.schemas import NOT_NULL


def _key(table, r):
    if table in SILVER_KEYS:
        v = r[SILVER_KEYS[table]]
        return None if v is None else str(v)
    if table in PRIMARY_KEYS:
        v = r[PRIMARY_KEYS[table]]
        return None if v is None else str(v)
    return "|".join(str(r[c]) for c in FACT_KEYS[table] if r[c] is not None)


def _brute_force(tables):
    rows = {name: df.collect() for name, df in tables.items()}
    out = []
    for table, cols in {**NOT_NULL, **GOLD_NOT_NULL}.items():
        for r in rows[table]:
            out += [(f"not_null:{c}", table, _key(table, r)) for c in cols if r[c] is None]
    for table, key in {**PRIMARY_KEYS, **SILVER_KEYS}.items():
        groups = defaultdict(list)
        for r in rows[table]:
            v = r[key]
            k = None if v is None else (v.strip().lower() if table in SILVER_KEYS else v)
            groups[k].append(v)
        for k, vals in groups.items():
            if k is None or len(vals) > 1:
                present = [str(v) for v in vals if v is not None]
                out.append(("primary_key", table, min(present) if present else None))
    for fact, col, dim, dim_key in FOREIGN_KEYS:
        members = {r[dim_key] for r in rows[dim]}
        out += [(f"foreign_key:{col}", fact, _key(fact, r)) for r in rows[fact] if r[col] is None or r[col] not in members]
    return Counter(out)


def _tables(wh):
    return {**wh.silver, **wh.gold}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_constraints_match_brute_force(spark, data_root, folder):
    wh = jobs.warehouse(spark, os.path.join(data_root, folder))
    got = Counter(tuple(r) for r in dq_constraints(wh).collect())
    assert got == _brute_force(_tables(wh))


@pytest.mark.parametrize("broadcast_max_rows", [2_000_000, 0])
def test_constraints_on_corrupted_tables(spark, data_root, broadcast_max_rows):
    # With no broadcasts allowed, orphan keys are found by the aggregate and matched back by a shuffle join.
    wh = jobs.warehouse(spark, os.path.join(data_root, "sf0.001"))
    wh = dataclasses.replace(wh, cfg=dataclasses.replace(wh.cfg, broadcast_max_rows=broadcast_max_rows))
    g, s = wh.gold, wh.silver
    dept = g["dim_department"]
    emp = s["silver_employees"]
    survey = g["fact_survey"]
    first = survey.orderBy("ResponseID").limit(2)
    orphan = first.limit(1).withColumn("EmployeeSK", F.lit(-1).cast(survey.schema["EmployeeSK"].dataType))
    null_dept = (
        first.orderBy(F.col("ResponseID").desc()).limit(1)
        .withColumn("DepartmentSK", F.lit(None).cast(survey.schema["DepartmentSK"].dataType))
    )
    bad_survey = survey.unionByName(orphan.withColumn("ResponseID", F.concat(F.col("ResponseID"), F.lit("-x"))))
    bad_survey = bad_survey.unionByName(null_dept.withColumn("ResponseID", F.concat(F.col("ResponseID"), F.lit("-y"))))
    bad_emp = emp.unionByName(emp.orderBy("employee_id").limit(1).withColumn("employee_id", F.upper(F.concat(F.lit(" "), F.col("employee_id")))))
    bad = dataclasses.replace(
        wh,
        gold={**g, "dim_department": dept.unionByName(dept.limit(1)), "fact_survey": bad_survey},
        silver={**s, "silver_employees": bad_emp},
        memo={},
    )
    got = Counter(tuple(r) for r in dq_constraints(bad).collect())
    want = _brute_force(_tables(bad))
    assert got == want
    rules = {(rule, table) for rule, table, _ in want}
    assert {
        ("primary_key", "dim_department"),
        ("primary_key", "silver_employees"),
        ("foreign_key:EmployeeSK", "fact_survey"),
        ("foreign_key:DepartmentSK", "fact_survey"),
        ("not_null:DepartmentSK", "fact_survey"),
    } <= rules


def test_unmatched_keys_by_hand(spark):
    from workforge.operators.joins import unmatched_keys

    facts = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,), (3,)], "k bigint")
    members = spark.createDataFrame([(1,), (None,), (4,)], "id bigint")
    got = {(r._fk, r._rows) for r in unmatched_keys(facts, "k", members, "id").collect()}
    assert got == {(2, 1), (None, 2), (3, 1)}

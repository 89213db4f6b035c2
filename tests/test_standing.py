"""A standing warehouse: steps equal one run, stops lose nothing, readers see whole versions only."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from workforge.plans import jobs, refresh, standing
from workforge.plans.refresh import employee_history, open_published, published_version, register_published
from workforge.plans.standing import StandingWarehouse
from workforge.sources.landed import read_aliases, read_landed


def _until(landed, month):
    return {n: df.where(F.trunc("dw_load_date", "month") <= F.lit(month).cast("date")) for n, df in landed.items()}


def _state(spark, root):
    version = published_version(spark, root)
    wh = open_published(spark, root)
    tables = {n: df.select([c for c in df.columns if c != "SnapshotYear"]) for n, df in {**wh.silver, **wh.gold}.items()}
    tables["history"] = employee_history(spark, version).dimension()
    return {n: df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first() for n, df in tables.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_steps_equal_one_run(spark, data_root, tmp_path, folder):
    landed, aliases = read_landed(spark, f"{data_root}/{folder}"), read_aliases(spark, f"{data_root}/{folder}")
    once, steps = StandingWarehouse(spark, str(tmp_path / "once")), StandingWarehouse(spark, str(tmp_path / "steps"))
    want = [tuple(r) for r in once.refresh(landed, aliases).orderBy("RefreshMonth").collect()]
    for month in ("2022-01-01", "2023-07-01", "2024-10-01", "2099-01-01"):
        got = [tuple(r) for r in steps.refresh(_until(landed, month), aliases).orderBy("RefreshMonth").collect()]
        assert got == want[: len(got)]
    assert got == want
    assert sum(r[1] for r in want) == sum(df.count() for df in landed.values())
    assert _state(spark, steps.root) == _state(spark, once.root)
    assert want[-1][3] == employee_history(spark, published_version(spark, once.root)).dimension().count()
    assert len(os.listdir(tmp_path / "steps" / "versions")) == 2
    assert steps.unneeded_versions() == []
    before = published_version(spark, steps.root)
    steps.refresh(landed, aliases)
    assert published_version(spark, steps.root) == before


@pytest.mark.parametrize("step", ["standardize_silver", "build_facts", "versions_by_month", "EmployeeHistoryStore", "validation"])
def test_a_stopped_refresh_changes_nothing_and_resumes(spark, data_root, tmp_path, monkeypatch, step):
    landed, aliases = read_landed(spark, f"{data_root}/odd"), read_aliases(spark, f"{data_root}/odd")
    root = str(tmp_path)
    StandingWarehouse(spark, root).refresh(_until(landed, "2023-01-01"), aliases)
    before, state = published_version(spark, root), _state(spark, root)
    with monkeypatch.context() as m:
        stop = lambda *a, **k: 1 / 0
        m.setattr(refresh if step == "validation" else standing, "validation_results" if step == "validation" else step, stop)
        with pytest.raises(ZeroDivisionError):
            StandingWarehouse(spark, root).refresh(landed, aliases)
    assert (published_version(spark, root), _state(spark, root)) == (before, state)
    again = StandingWarehouse(spark, root)
    assert len(again.unneeded_versions()) == 1
    rows = again.refresh(landed, aliases).collect()
    assert sum(r.RowsLanded for r in rows) == sum(df.count() for df in landed.values())


def test_reports_are_queryable_from_a_later_session(spark, data_root, tmp_path):
    landed, aliases = read_landed(spark, f"{data_root}/sf0.001"), read_aliases(spark, f"{data_root}/sf0.001")
    StandingWarehouse(spark, str(tmp_path)).refresh(landed, aliases)
    later = spark.newSession()
    register_published(later, str(tmp_path))
    names = {r[0] for r in later.sql("SELECT DISTINCT DepartmentName FROM attrition_by_department").collect()}
    assert names == {r.DepartmentName for r in jobs.attrition_by_standard_department(spark, f"{data_root}/sf0.001").collect()}

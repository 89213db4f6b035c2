"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import os
import re

from workforge.plans import jobs, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_and_no_nested_loop_joins(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for name in ("fact_employee_snapshot", "engagement_vs_attrition", "slice_measures", "quarantine_rejected_rows",
                 "manager_scorecard", "snapshot_by_version", "headcount_by_manager_version"):
        plan = _plan(getattr(jobs, name)(spark, d))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, name


def test_scans_read_only_needed_columns(spark, data_root):
    wh = jobs.warehouse(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(reports.time_to_fill(wh))
    assert "ReadSchema: struct<DepartmentSK:bigint,AppliedDateSK:int,HiredFlag:int,TimeToFillDays:int>" in plan
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any({"EqualTo(HiredFlag,1)", "IsNotNull(TimeToFillDays)"} <= set(p.split(", ")) for p in pushed), pushed


def test_year_filter_prunes_snapshot_partitions(spark, data_root):
    wh = jobs.warehouse(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(jobs.kpis.executive_summary(wh))
    parts = re.findall(r"PartitionFilters: \[([^\]]*)\]", plan)
    assert any("SnapshotYear" in p and "= 2025" in p for p in parts), parts

"""Runnable jobs: each takes a Spark session and the folder of landed tables.

The folder holds one Parquet table per landed feed (``hris_employees``,
``ats_requisitions``, ``ats_candidates``, ``survey_engagement``) and the
alias list ``name_aliases``. The warehouse built from it is shared by all
jobs of the session (see ``open_warehouse``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.operators.dedup import kept_rows_report
from workforge.operators import dimensions, facts, names
from workforge.operators.survey_period import dedup_survey_period as _dedup_survey_period
from workforge.plans import audit, cube, deliveries, kpis, measure_library, measures, movements, people, quality, reports, restatement, standing, validation
from workforge.plans import employee_history as history
from workforge.session import join, new_run_dir
from workforge.plans.warehouse import GOLD_TABLES, SILVER_TABLES, Warehouse, open_warehouse
from workforge.sources.landed import read_aliases, read_landed
from workforge.sources.schemas import FEEDS

GOLD_COLUMNS = {
    "fact_employee_snapshot": [
        "EmployeeSK", "DepartmentSK", "LocationSK", "JobLevelSK", "DateSK", "HeadcountFlag",
        "NewHireFlag", "TerminationFlag", "VoluntaryTerminationFlag", "TenureDays",
    ],
}


def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return open_warehouse(spark, data_dir)


def _gold(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        df = warehouse(spark, data_dir).gold[name]
        cols = GOLD_COLUMNS.get(name)
        return df.select(*cols) if cols else df

    job.__name__ = name
    job.__doc__ = f"The Gold table {name}."
    return job


def _silver(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return warehouse(spark, data_dir).silver[name]

    job.__name__ = name
    return job


def _report(name: str):
    fn = (
        reports.REPORTS.get(name)
        or getattr(reports, name, None)
        or measures.MEASURES.get(name)
        or kpis.KPIS.get(name)
        or validation.VALIDATION.get(name)
        or quality.QUALITY.get(name)
        or movements.MOVEMENTS.get(name)
        or audit.AUDIT[name]
    )

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(warehouse(spark, data_dir))

    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


dim_date = _gold("dim_date")
dim_department = _gold("dim_department")
dim_location = _gold("dim_location")
dim_job_level = _gold("dim_job_level")
dim_recruitment_source = _gold("dim_recruitment_source")
dim_employee = _gold("dim_employee")
fact_employee_snapshot = _gold("fact_employee_snapshot")
fact_recruitment = _gold("fact_recruitment")
fact_survey = _gold("fact_survey")
fact_requisition = _gold("fact_requisition")

clean_employees = _silver("silver_employees")
clean_requisitions = _silver("silver_requisitions")
clean_candidates = _silver("silver_candidates")
clean_survey = _silver("silver_survey")

headcount_trend = _report("headcount_trend")
attrition_by_department = _report("attrition_by_department")
attrition_by_manager = _report("attrition_by_manager")
attrition_by_manager_literal = _report("attrition_by_manager_literal")
recruitment_funnel = _report("recruitment_funnel")
time_to_fill = _report("time_to_fill")
source_effectiveness = _report("source_effectiveness")
engagement_trend = _report("engagement_trend")
engagement_vs_attrition = _report("engagement_vs_attrition")
workforce_flow_measures = _report("workforce_flow_measures")
current_headcount = _report("current_headcount")
avg_tenure_years = _report("avg_tenure_years")
headcount_growth = _report("headcount_growth")
attrition_vs_prior_year = _report("attrition_vs_prior_year")
attrition_rates = _report("attrition_rates")
funnel_measures = _report("funnel_measures")
avg_time_to_fill = _report("avg_time_to_fill")
engagement_measures = _report("engagement_measures")
engagement_alert = _report("engagement_alert")
survey_response_rate = _report("survey_response_rate")
engagement_two_quarters_ago = _report("engagement_two_quarters_ago")
slice_measures = _report("slice_measures")
headcount_as_of = _report("headcount_as_of")
open_requisitions = _report("open_requisitions")
time_to_hire = _report("time_to_hire")
span_of_control = _report("span_of_control")
org_growth_rate = _report("org_growth_rate")
headcount_mix = _report("headcount_mix")
termination_reasons = _report("termination_reasons")
attrition_by_tenure_band = _report("attrition_by_tenure_band")
funnel_stages = _report("funnel_stages")
time_to_fill_vs_org = _report("time_to_fill_vs_org")
engagement_category_change = _report("engagement_category_change")
manager_scorecard = _report("manager_scorecard")
engagement_attrition_correlation = _report("engagement_attrition_correlation")
executive_summary = _report("executive_summary")
validation_report = _report("validation_report")
validation_summary = _report("validation_summary")
check_row_counts = _report("check_row_counts")
check_key_integrity = _report("check_key_integrity")
check_business_rules = _report("check_business_rules")
check_kpi_reconciliation = _report("check_kpi_reconciliation")
dq_future_hires = _report("dq_future_hires")
dq_missing_critical = _report("dq_missing_critical")
dq_manager_assignment = _report("dq_manager_assignment")
dq_stage_progression = _report("dq_stage_progression")
dq_hire_source = _report("dq_hire_source")
dq_enps_range = _report("dq_enps_range")
dq_text_lengths = _report("dq_text_lengths")
dq_constraints = _report("dq_constraints")
load_audit = _report("load_audit")
quarantine_rejected_rows = _report("quarantine_rejected_rows")
requisition_backlog = _report("requisition_backlog")
hire_cohort_retention = _report("hire_cohort_retention")


def dedup_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept row per natural key of each landed feed, with its number of copies."""
    wh = warehouse(spark, data_dir)
    parts = [kept_rows_report(wh.latest_rows(f.name), wh.landed[f.name], f) for f in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written per clean table, and NULL scores of the survey table."""
    wh = warehouse(spark, data_dir)
    parts = []
    for name in SILVER_TABLES:
        df = wh.silver[name]
        if name == "silver_survey":
            agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("score").isNull()).alias("null_scores"))
        else:
            agg = df.agg(F.count(F.lit(1)).alias("rows"), F.lit(None).cast("long").alias("null_scores"))
        parts.append(agg.select(F.lit(name).alias("table_name"), F.col("rows").cast("long"), F.col("null_scores").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written per Gold table."""
    wh = warehouse(spark, data_dir)
    parts = [
        wh.gold[name].agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in GOLD_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _aliases(wh: Warehouse) -> DataFrame:
    if wh.aliases is None:
        raise FileNotFoundError("the data folder has no name_aliases table")
    return wh.aliases


def standardize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard name of every department and location spelling in the clean tables."""
    wh = warehouse(spark, data_dir)
    return names.standardize_names_report(wh.silver, _aliases(wh))


def propose_standard_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proposed standard name for every department and location spelling."""
    wh = warehouse(spark, data_dir)
    return names.propose_standard_names(wh.silver, _aliases(wh))


def group_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reason group and application count of every rejection reason."""
    wh = warehouse(spark, data_dir)
    return names.group_rejection_reasons(wh.silver["silver_candidates"], _aliases(wh))


def dedup_survey_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean survey answers with one answer per employee, quarter and category."""
    return _dedup_survey_period(warehouse(spark, data_dir).silver["silver_survey"])


def attrition_by_standard_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly voluntary attrition with department spellings mapped to standard names."""
    wh = warehouse(spark, data_dir)
    std = names.standardize_silver(wh.silver, _aliases(wh))
    snapshot = facts.fact_employee_snapshot(std["silver_employees"], wh.cfg)
    return reports.quarterly_department_attrition(snapshot, dimensions.dim_department(std), rate_digits=5)


def _history(wh: Warehouse) -> DataFrame:
    dim = wh.memo.get("employee_history")
    if dim is None:
        store = history.EmployeeHistoryStore(wh.spark, join(wh.root, "employee_history"))
        dim = store.merge(wh.landed["hris_employees"])
        wh.memo["employee_history"] = dim
    return dim


def merge_employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee versions after applying every monthly extract as a type-2 merge."""
    return _history(warehouse(spark, data_dir))


def snapshot_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee month with the department and manager valid at its month-end."""
    wh = warehouse(spark, data_dir)
    return history.snapshot_by_version(wh.gold["fact_employee_snapshot"], wh.gold["dim_employee"], _history(wh))


def headcount_trend_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly headcount and voluntary exits per department as assigned at each month-end."""
    return history.headcount_trend_by_version(snapshot_by_version(spark, data_dir))


def headcount_by_manager_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly team size and voluntary exits per manager as assigned at each month-end."""
    return history.headcount_by_manager_version(snapshot_by_version(spark, data_dir))


def headcount_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly headcount change per standard department, split into joiners, leavers and transfers."""
    wh = warehouse(spark, data_dir)
    return movements.headcount_bridge(wh, snapshot_by_version(spark, data_dir), _aliases(wh))


def roll_forward_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each monthly refresh of a standing warehouse landed and held."""
    warehouse_dir = new_run_dir(spark, "standing-warehouse")
    return standing.StandingWarehouse(spark, warehouse_dir).refresh(read_landed(spark, data_dir), read_aliases(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline measures for every combination of year, quarter, department and location."""
    return cube.dashboard_cube(warehouse(spark, data_dir))


def restated_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly headcount and exits per standard department, as first reported and as known now."""
    wh = warehouse(spark, data_dir)
    return restatement.restated_headcount(wh, _aliases(wh))


def reporting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active employee's full reporting line, with loops."""
    return people.reporting_lines(warehouse(spark, data_dir))


def tenure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of staff expected to stay beyond each length of service, per standard department."""
    wh = warehouse(spark, data_dir)
    return people.tenure_survival(wh, _aliases(wh))


def workforce_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff expected to remain each month of the coming year, and the hires needed, per standard department."""
    wh = warehouse(spark, data_dir)
    return people.workforce_plan(wh, _aliases(wh))


def profile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blanks and new values of every column of every delivered file, next to earlier deliveries."""
    return deliveries.profile_deliveries(read_landed(spark, data_dir))


def workforce_by_location_and_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly headcount, movements, tenure and voluntary attrition per location and job level, with the year before."""
    names = [
        "current_headcount", "headcount_growth", "new_hires", "terminations", "avg_tenure_years",
        "voluntary_attrition", "attrition_py",
    ]
    return measure_library.measures_at(warehouse(spark, data_dir), names, by=["LocationName", "LevelName", "Year"])


def attrition_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voluntary-attrition risk score and band of every employee active on the reporting date."""
    from workforge.plans import risk

    wh = warehouse(spark, data_dir)
    return risk.attrition_risk(wh, _history(wh))

"""Data-quality rules: one row per violation.

Each rule returns (rule, table_name, record_key) rows, except the eNPS range
and text-length rules, which carry the offending value. Rules are filters,
anti-joins and unpivots over whole tables; nothing is sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforge.functions.dates import lit_date
from workforge.functions.text import match_key
from workforge.operators.joins import fits_broadcast, sized_broadcast, unmatched_keys
from workforge.plans.reports import engagement_trend
from workforge.plans.warehouse import Warehouse, write_table
from workforge.session import new_run_dir
from workforge.sources.schemas import NOT_NULL, TEXT_LIMITS

VIOLATION_COLUMNS = ["rule", "table_name", "record_key"]


def _violations(df: DataFrame, rule: str, table: str, key) -> DataFrame:
    return df.select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), F.col(key).alias("record_key") if isinstance(key, str) else key.alias("record_key"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _missing(c: str):
    t = F.trim(F.col(c))
    return t.isNull() | (t == "")


def dq_future_hires(wh: Warehouse) -> DataFrame:
    e = wh.silver["silver_employees"].where(F.col("hire_date") > lit_date(wh.cfg.as_of))
    return _violations(e, "future_hire", "silver_employees", "employee_id")


def dq_missing_critical(wh: Warehouse) -> DataFrame:
    la, s = wh.landed, wh.silver
    none = F.lit(None).cast("string")
    kept = wh.latest_rows("hris_employees")
    return _union(
        [
            _violations(la["hris_employees"].where(_missing("employee_id")), "missing_employee_id", "hris_employees", none),
            _violations(la["ats_candidates"].where(_missing("candidate_id")), "missing_candidate_id", "ats_candidates", none),
            _violations(la["ats_requisitions"].where(_missing("req_id")), "missing_req_id", "ats_requisitions", none),
            _violations(s["silver_candidates"].where(F.col("req_id").isNull()), "missing_req_id", "silver_candidates", "candidate_id"),
            _violations(kept.where(_missing("hire_date")), "missing_hire_date", "hris_employees", "record_key"),
            _violations(s["silver_employees"].where(F.col("department").isNull()), "missing_department", "silver_employees", "employee_id"),
        ]
    )


def dq_manager_assignment(wh: Warehouse) -> DataFrame:
    e = wh.silver["silver_employees"]
    execs = [x.lower() for x in wh.cfg.executive_levels]
    is_exec = F.coalesce(F.lower("job_level").isin(execs), F.lit(False))
    no_manager = e.where(F.col("manager_id").isNull() & ~is_exec)
    known = e.select(F.lower("employee_id").alias("_mk"))
    unknown = e.where(F.col("manager_id").isNotNull()).withColumn("_mk", F.lower("manager_id")).join(known, "_mk", "left_anti")
    return _union(
        [
            _violations(no_manager, "no_manager", "silver_employees", "employee_id"),
            _violations(unknown, "unknown_manager", "silver_employees", "employee_id"),
        ]
    )


def dq_stage_progression(wh: Warehouse) -> DataFrame:
    c = wh.silver["silver_candidates"]
    hired_stage = F.col("furthest_stage") == "Hired"
    hired_status = F.col("final_status") == "Hired"
    return _union(
        [
            _violations(c.where(F.col("furthest_stage") == "Unknown"), "unknown_stage", "silver_candidates", "candidate_id"),
            _violations(c.where(hired_stage != hired_status), "hired_mismatch", "silver_candidates", "candidate_id"),
        ]
    )


def dq_hire_source(wh: Warehouse) -> DataFrame:
    c = wh.silver["silver_candidates"].where((F.col("furthest_stage") == "Hired") & F.col("source").isNull())
    return _violations(c, "hire_without_source", "silver_candidates", "candidate_id")


def enps_out_of_range(trend: DataFrame) -> DataFrame:
    """Rows of an engagement trend whose eNPS lies outside -100..100."""
    bad = trend.where(F.col("eNPS").isNotNull() & ((F.col("eNPS") < -100) | (F.col("eNPS") > 100)))
    return bad.select(F.lit("enps_out_of_range").alias("rule"), "SurveyQuarter", "DepartmentName", "eNPS")


def dq_enps_range(wh: Warehouse) -> DataFrame:
    return enps_out_of_range(engagement_trend(wh))


SILVER_KEYS = {
    "silver_employees": "employee_id",
    "silver_requisitions": "req_id",
    "silver_candidates": "candidate_id",
    "silver_survey": "response_id",
}


def dq_text_lengths(wh: Warehouse) -> DataFrame:
    """Clean values longer than the declared column limits (Unicode characters)."""
    parts = []
    for table, limits in TEXT_LIMITS.items():
        key = SILVER_KEYS[table]
        cells = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.length(c).cast("int").alias("length"), F.lit(n).alias("limit"))
                for c, n in limits.items()
            ]
        )
        long_values = (
            wh.silver[table]
            .select(F.col(key).alias("record_key"), F.explode(cells).alias("c"))
            .where(F.col("c.length") > F.col("c.limit"))
        )
        parts.append(long_values.select(F.lit(table).alias("table_name"), "c.column_name", "record_key", "c.length"))
    return _union(parts)


GOLD_NOT_NULL = {
    "dim_date": ("DateSK", "FullDate", "Year", "Quarter", "QuarterName", "Month", "MonthName", "IsMonthEnd"),
    "dim_employee": ("EmployeeSK", "EmployeeID", "HireDate", "EmploymentStatus", "EffectiveFrom", "IsCurrent"),
    "dim_department": ("DepartmentSK", "DepartmentName"),
    "dim_location": ("LocationSK", "LocationName"),
    "dim_job_level": ("JobLevelSK", "LevelName"),
    "dim_recruitment_source": ("SourceSK", "SourceName"),
    "fact_employee_snapshot": (
        "EmployeeSK", "DepartmentSK", "LocationSK", "JobLevelSK", "DateSK", "HeadcountFlag", "NewHireFlag",
        "TerminationFlag", "VoluntaryTerminationFlag",
    ),
    "fact_recruitment": (
        "CandidateID", "DepartmentSK", "SourceSK", "AppliedDateSK", "FurthestStage", "FinalStatus", "HiredFlag",
        "ReachedPhoneScreenFlag", "ReachedOnsiteFlag", "ReachedOfferFlag",
    ),
    "fact_survey": ("ResponseID", "EmployeeSK", "DepartmentSK", "SurveyDateSK", "SurveyQuarter", "Category"),
}
PRIMARY_KEYS = {
    "dim_date": "DateSK",
    "dim_employee": "EmployeeSK",
    "dim_department": "DepartmentSK",
    "dim_location": "LocationSK",
    "dim_job_level": "JobLevelSK",
    "dim_recruitment_source": "SourceSK",
}
# (fact, column, dimension, dimension key)
FOREIGN_KEYS = (
    ("fact_employee_snapshot", "EmployeeSK", "dim_employee", "EmployeeSK"),
    ("fact_employee_snapshot", "DepartmentSK", "dim_department", "DepartmentSK"),
    ("fact_employee_snapshot", "LocationSK", "dim_location", "LocationSK"),
    ("fact_employee_snapshot", "JobLevelSK", "dim_job_level", "JobLevelSK"),
    ("fact_employee_snapshot", "DateSK", "dim_date", "DateSK"),
    ("fact_recruitment", "DepartmentSK", "dim_department", "DepartmentSK"),
    ("fact_recruitment", "SourceSK", "dim_recruitment_source", "SourceSK"),
    ("fact_recruitment", "AppliedDateSK", "dim_date", "DateSK"),
    ("fact_survey", "EmployeeSK", "dim_employee", "EmployeeSK"),
    ("fact_survey", "DepartmentSK", "dim_department", "DepartmentSK"),
    ("fact_survey", "SurveyDateSK", "dim_date", "DateSK"),
)
FACT_KEYS = {
    "fact_employee_snapshot": ("EmployeeSK", "DateSK"),
    "fact_recruitment": ("CandidateID",),
    "fact_survey": ("ResponseID",),
}


def _row_key(table: str):
    if table in SILVER_KEYS:
        return F.col(SILVER_KEYS[table]).cast("string")
    if table in PRIMARY_KEYS:
        return F.col(PRIMARY_KEYS[table]).cast("string")
    return F.concat_ws("|", *[F.col(c).cast("string") for c in FACT_KEYS[table]])


def dq_constraints(wh: Warehouse) -> DataFrame:
    """Violations of the declared NOT NULL columns, primary keys and foreign keys.

    rule is ``not_null:<column>``, ``primary_key`` (one row per repeated key
    value) or ``foreign_key:<column>`` (one row per fact row whose key has no
    dimension member).
    """
    tables = {**wh.silver, **wh.gold}
    not_null = {**NOT_NULL, **GOLD_NOT_NULL}
    parts = []
    for table in dict.fromkeys([*not_null, *(fact for fact, *_ in FOREIGN_KEYS)]):
        # All checks that need one row at a time share one pass over the table.
        rows = tables[table]
        checks = [F.struct(F.lit(f"not_null:{c}").alias("rule"), F.col(c).isNull().alias("bad")) for c in not_null.get(table, ())]
        for fact, col, dim, dim_key in FOREIGN_KEYS:
            if fact == table:
                members = tables[dim].select(F.col(dim_key).alias("_fk"))
                if fits_broadcast(members, wh.cfg.broadcast_max_rows):
                    known = F.broadcast(members.where("_fk is not null").distinct().withColumnRenamed("_fk", f"_known_{col}"))
                    rows = rows.join(known, F.col(col) == F.col(f"_known_{col}"), "left")
                    checks.append(F.struct(F.lit(f"foreign_key:{col}").alias("rule"), F.col(f"_known_{col}").isNull().alias("bad")))
                else:
                    orphans = orphan_rows(tables[fact], col, members, wh.cfg.broadcast_max_rows)
                    parts.append(_violations(orphans, f"foreign_key:{col}", fact, _row_key(fact)))
        if checks:
            broken = rows.select(_row_key(table).alias("record_key"), F.explode(F.filter(F.array(*checks), lambda x: x["bad"])).alias("x"))
            parts.append(broken.select("x.rule", F.lit(table).alias("table_name"), "record_key"))
    for table, key in {**PRIMARY_KEYS, **SILVER_KEYS}.items():
        k = match_key(key) if table in SILVER_KEYS else F.col(key)
        parts.append(_violations(repeated_keys(tables[table], key, k, wh.cfg.broadcast_max_rows), "primary_key", table, "record_key"))
    return _union(parts)


def repeated_keys(table: DataFrame, key: str, k: Column, max_rows: int) -> DataFrame:
    """``record_key``: one row per value of ``k`` that several rows share, and one for NULL; the smallest ``key`` stands for them.

    Rows are counted by a 64-bit number of their key, which keeps the counts
    narrow. Only rows whose number comes more than once are compared by the key itself.
    """
    spark = table.sparkSession
    numbered = table.select(key, k.alias("_k")).withColumn("_h", F.xxhash64("_k"))
    counts = numbered.groupBy("_h").agg(F.count(F.lit(1)).alias("n"), F.count("_k").alias("named"))
    path = new_run_dir(spark, "repeated-keys")
    write_table(counts.where("n > 1 or named = 0").select("_h"), path)
    suspects = numbered.join(sized_broadcast(spark.read.schema("_h long").parquet(path), max_rows), "_h", "left_semi")
    groups = suspects.groupBy("_k").agg(F.count(F.lit(1)).alias("n"), F.min(F.col(key).cast("string")).alias("record_key"))
    return groups.where((F.col("n") > 1) | F.col("_k").isNull()).select("record_key")


def orphan_rows(fact: DataFrame, col: str, members: DataFrame, max_rows: int) -> DataFrame:
    """Rows of ``fact`` whose ``col`` is NULL or has no row in ``members`` (column ``_fk``).

    When the members fit a broadcast (counted), the fact is anti-joined to
    them in place. Otherwise the keys without a member are found from the
    distinct keys of both sides (``unmatched_keys``) and only those are
    matched back to the fact, broadcast while their counted size allows, so
    the fact is scanned but not shuffled.
    """
    if fits_broadcast(members, max_rows):
        return fact.withColumn("_fk", F.col(col)).join(F.broadcast(members), "_fk", "left_anti").drop("_fk")
    missing = sized_broadcast(unmatched_keys(fact, col, members, "_fk").select("_fk"), max_rows)
    return fact.join(missing, fact[col].eqNullSafe(missing["_fk"]), "left_semi")


QUALITY = {
    "dq_future_hires": dq_future_hires,
    "dq_missing_critical": dq_missing_critical,
    "dq_manager_assignment": dq_manager_assignment,
    "dq_stage_progression": dq_stage_progression,
    "dq_hire_source": dq_hire_source,
    "dq_enps_range": dq_enps_range,
    "dq_text_lengths": dq_text_lengths,
    "dq_constraints": dq_constraints,
}

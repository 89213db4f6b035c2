"""Fixed schemas of the four HR feeds and of the landing tables.

Landing tables keep every source column as text, exactly as exported, and
add ``dw_load_date`` (when the file was landed, no time zone) and
``dw_source_file`` (file name only). Nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Feed:
    name: str            # landing table name
    silver: str          # clean table name
    key: str             # natural key column
    columns: tuple[str, ...]  # source columns in file order
    required_date: str | None  # date that must parse for the row to be kept

    @property
    def text_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])

    @property
    def landed_schema(self) -> T.StructType:
        return T.StructType(
            list(self.text_schema.fields)
            + [
                T.StructField("dw_load_date", T.TimestampNTZType(), True),
                T.StructField("dw_source_file", T.StringType(), True),
            ]
        )


EMPLOYEES = Feed(
    "hris_employees",
    "silver_employees",
    "employee_id",
    (
        "employee_id", "hire_date", "termination_date", "termination_reason",
        "department", "job_title", "job_level", "location", "gender",
        "manager_id", "employment_status",
    ),
    "hire_date",
)
REQUISITIONS = Feed(
    "ats_requisitions",
    "silver_requisitions",
    "req_id",
    (
        "req_id", "department", "level", "location", "opened_date",
        "closed_date", "hiring_manager_id", "status",
    ),
    "opened_date",
)
CANDIDATES = Feed(
    "ats_candidates",
    "silver_candidates",
    "candidate_id",
    (
        "candidate_id", "req_id", "department", "source", "applied_date",
        "furthest_stage", "furthest_stage_date", "final_status", "rejection_reason",
    ),
    "applied_date",
)
SURVEY = Feed(
    "survey_engagement",
    "silver_survey",
    "response_id",
    ("response_id", "employee_id", "department", "survey_quarter", "category", "score"),
    None,
)

FEEDS: tuple[Feed, ...] = (EMPLOYEES, REQUISITIONS, CANDIDATES, SURVEY)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}

ALIASES_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType(), True),
        T.StructField("alias", T.StringType(), True),
        T.StructField("standard_name", T.StringType(), True),
    ]
)

# Declared text limits of the clean tables, in characters.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "silver_employees": {
        "employee_id": 20, "termination_reason": 100, "department": 100,
        "job_title": 150, "job_level": 50, "location": 100, "gender": 30,
        "manager_id": 20, "employment_status": 30,
    },
    "silver_requisitions": {
        "req_id": 20, "department": 100, "level": 50, "location": 100,
        "hiring_manager_id": 20, "status": 30,
    },
    "silver_candidates": {
        "candidate_id": 20, "req_id": 20, "department": 100, "source": 50,
        "furthest_stage": 30, "final_status": 30, "rejection_reason": 100,
    },
    "silver_survey": {
        "response_id": 20, "employee_id": 20, "department": 100,
        "survey_quarter": 10, "category": 50,
    },
}

# Declared NOT NULL columns of the clean tables.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "silver_employees": ("employee_id", "hire_date", "employment_status"),
    "silver_requisitions": ("req_id", "opened_date", "status"),
    "silver_candidates": ("candidate_id", "applied_date", "furthest_stage", "final_status"),
    "silver_survey": ("response_id", "employee_id", "survey_quarter", "category"),
}

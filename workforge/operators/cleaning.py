"""Bronze to Silver cleaners, one per feed.

Each cleaner starts from the latest row per key (``latest_rows``) and only
then validates, so an invalid newest row removes its key even when older
rows were valid. All work is column expressions in one stage after the
dedup shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforge.functions.dates import QUARTER_LABEL, iso_date
from workforge.functions.text import blank_to_null, canonical
from workforge.operators.dedup import latest_rows
from workforge.sources.schemas import CANDIDATES, EMPLOYEES, REQUISITIONS, SURVEY

REQUISITION_STATUSES = ["Open", "Filled"]
PIPELINE_STAGES = ["Applied", "Phone Screen", "Onsite", "Offer", "Hired"]
FINAL_STATUSES = ["Hired", "Rejected", "In Process"]
ENPS_CATEGORY = "eNPS (0-10)"
MANAGER_CATEGORY = "Manager Effectiveness"
SURVEY_CATEGORIES = [
    "Manager Effectiveness",
    "Career Growth",
    "Recognition",
    "Work-Life Balance",
    "Compensation",
    ENPS_CATEGORY,
]


def clean_employees_from_latest(kept: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Validate and type the kept employee rows; ``carry`` columns pass through."""
    hire = iso_date("hire_date")
    term = iso_date("termination_date")
    return (
        kept.select(
            F.col("record_key").alias("employee_id"),
            hire.alias("hire_date"),
            term.alias("_term"),
            blank_to_null("termination_reason").alias("_reason"),
            *[blank_to_null(c).alias(c) for c in ("department", "job_title", "job_level", "location", "gender", "manager_id")],
            "dw_load_date",
            *carry,
        )
        .where(F.col("hire_date").isNotNull())
        .select(
            "employee_id",
            "hire_date",
            F.when(F.col("_term") >= F.col("hire_date"), F.col("_term")).alias("termination_date"),
            F.when(F.col("_term") >= F.col("hire_date"), F.col("_reason")).alias("termination_reason"),
            "department",
            "job_title",
            "job_level",
            "location",
            "gender",
            "manager_id",
            F.when(F.col("_term") >= F.col("hire_date"), F.lit("Terminated"))
            .otherwise(F.lit("Active"))
            .alias("employment_status"),
            "dw_load_date",
            *carry,
        )
    )


def clean_employees(landed: DataFrame) -> DataFrame:
    """Newest record per employee; typed dates; valid exits; derived status."""
    return clean_employees_from_latest(latest_rows(landed, EMPLOYEES))


def clean_requisitions(landed: DataFrame) -> DataFrame:
    """Newest record per requisition; closed date only when not before opening."""
    return clean_requisitions_from_latest(latest_rows(landed, REQUISITIONS))


def clean_requisitions_from_latest(kept: DataFrame) -> DataFrame:
    opened = iso_date("opened_date")
    closed = iso_date("closed_date")
    return (
        kept.select(
            F.col("record_key").alias("req_id"),
            *[blank_to_null(c).alias(c) for c in ("department", "level", "location")],
            opened.alias("opened_date"),
            closed.alias("_closed"),
            blank_to_null("hiring_manager_id").alias("hiring_manager_id"),
            canonical("status", REQUISITION_STATUSES, "Unknown").alias("status"),
            "dw_load_date",
        )
        .where(F.col("opened_date").isNotNull())
        .select(
            "req_id",
            "department",
            "level",
            "location",
            "opened_date",
            F.when(F.col("_closed") >= F.col("opened_date"), F.col("_closed")).alias("closed_date"),
            "hiring_manager_id",
            "status",
            "dw_load_date",
        )
    )


def clean_candidates(landed: DataFrame) -> DataFrame:
    """Newest record per application; stage and outcome mapped to known values."""
    return clean_candidates_from_latest(latest_rows(landed, CANDIDATES))


def clean_candidates_from_latest(kept: DataFrame) -> DataFrame:
    return kept.select(
        F.col("record_key").alias("candidate_id"),
        *[blank_to_null(c).alias(c) for c in ("req_id", "department", "source")],
        iso_date("applied_date").alias("applied_date"),
        canonical("furthest_stage", PIPELINE_STAGES, "Unknown").alias("furthest_stage"),
        iso_date("furthest_stage_date").alias("furthest_stage_date"),
        canonical("final_status", FINAL_STATUSES, "Unknown").alias("final_status"),
        blank_to_null("rejection_reason").alias("rejection_reason"),
        "dw_load_date",
    ).where(F.col("applied_date").isNotNull())


def survey_score(score_text, category) -> F.Column:
    """Whole-number score in range for its category, else NULL."""
    t = F.trim(score_text)
    n = F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("int"))
    enps = category == F.lit(ENPS_CATEGORY)
    ok = F.when(enps, n.between(0, 10)).otherwise(n.between(1, 5))
    return F.when(ok, n)


def clean_survey(landed: DataFrame) -> DataFrame:
    """Newest record per answer; valid quarter and category; in-range scores."""
    return clean_survey_from_latest(latest_rows(landed, SURVEY))


def clean_survey_from_latest(kept: DataFrame) -> DataFrame:
    q = F.trim("survey_quarter")
    emp = F.trim("employee_id")
    cat = blank_to_null("category")
    staged = kept.select(
        F.col("record_key").alias("response_id"),
        emp.alias("employee_id"),
        blank_to_null("department").alias("department"),
        F.when(q.rlike(QUARTER_LABEL), F.concat(F.substring(q, 1, 4), F.lit("-Q"), F.substring(q, 7, 1))).alias(
            "survey_quarter"
        ),
        F.when(cat.isNotNull(), canonical(cat, SURVEY_CATEGORIES, None)).alias("category"),
        F.col("score").alias("_score"),
        "dw_load_date",
    ).where(
        F.col("employee_id").isNotNull()
        & (F.col("employee_id") != "")
        & F.col("survey_quarter").isNotNull()
        & F.col("category").isNotNull()
    )
    return staged.select(
        "response_id",
        "employee_id",
        "department",
        "survey_quarter",
        "category",
        survey_score(F.col("_score"), F.col("category")).alias("score"),
        "dw_load_date",
    )


CLEANERS_FROM_LATEST = {
    "hris_employees": ("silver_employees", clean_employees_from_latest),
    "ats_requisitions": ("silver_requisitions", clean_requisitions_from_latest),
    "ats_candidates": ("silver_candidates", clean_candidates_from_latest),
    "survey_engagement": ("silver_survey", clean_survey_from_latest),
}

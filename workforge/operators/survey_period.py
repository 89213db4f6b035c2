"""One survey answer per employee, quarter and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedup_survey_period(survey: DataFrame) -> DataFrame:
    """Keep the newest answer (greatest load time, then response id) per employee, quarter and category.

    ``row_number() = 1`` is planned with a partial group limit before the
    shuffle, so an employee with many repeated answers is reduced map-side.
    """
    emp = F.lower("employee_id")
    w = Window.partitionBy(F.xxhash64(emp, "survey_quarter", "category"), emp, "survey_quarter", "category").orderBy(
        F.col("dw_load_date").desc_nulls_last(), F.col("response_id").desc_nulls_last()
    )
    return survey.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")

"""Aggregation building blocks shared by reports, measures and KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforge.operators.cleaning import ENPS_CATEGORY, MANAGER_CATEGORY


def sk_year(c: str = "DateSK") -> Column:
    return (F.col(c) / 10000).cast("int")


def sk_month(c: str = "DateSK") -> Column:
    return ((F.col(c) / 100).cast("int") % 100).cast("int")


def sk_quarter(c: str = "DateSK") -> Column:
    return ((sk_month(c) + 2) / 3).cast("int")


def sk_quarter_name(c: str = "DateSK") -> Column:
    return F.concat(sk_year(c).cast("string"), F.lit("-Q"), sk_quarter(c).cast("string"))


def sk_date(c: str = "DateSK") -> Column:
    return F.make_date(sk_year(c), sk_month(c), (F.col(c) % 100).cast("int"))


def monthly_workforce(snapshot: DataFrame, by: list[str | Column]) -> DataFrame:
    """Sums of the snapshot flags per ``by`` and month-end (DateSK).

    Reports that divide by the number of month-ends aggregate this a second
    time; the month count is then a row count, not a distinct count.
    """
    return snapshot.groupBy(*by, "DateSK").agg(
        F.sum("HeadcountFlag").alias("hc"),
        F.sum("NewHireFlag").alias("hires"),
        F.sum("TerminationFlag").alias("exits"),
        F.sum("VoluntaryTerminationFlag").alias("vol"),
    )


def period_workforce(monthly: DataFrame, by: list[str | Column]) -> DataFrame:
    """Per period: flag sums and the number of month-ends with rows."""
    return monthly.groupBy(*by).agg(
        F.sum("hc").alias("hc"),
        F.sum("hires").alias("hires"),
        F.sum("exits").alias("exits"),
        F.sum("vol").alias("vol"),
        F.count(F.lit(1)).alias("months"),
    )


def avg_headcount(hc: str = "hc", months: str = "months") -> Column:
    """Average monthly headcount as a double; NULL without months."""
    return F.try_divide(F.col(hc).cast("double"), F.col(months).cast("double"))


def rate(num: Column, avg: Column) -> Column:
    """num / avg, NULL when avg is NULL or 0."""
    return F.when(avg != 0, num.cast("double") / avg)


def is_enps(c: str = "Category") -> Column:
    return F.col(c) == F.lit(ENPS_CATEGORY)


def engagement_sums(c_score: str = "Score", c_cat: str = "Category") -> list[Column]:
    """Sums behind AvgEngagement, ManagerEffectiveness and eNPS (NULL scores count nowhere)."""
    s = F.col(c_score)
    has = s.isNotNull()
    enps = is_enps(c_cat)
    mgr = F.col(c_cat) == F.lit(MANAGER_CATEGORY)
    return [
        F.sum(F.when(has & ~enps, s)).alias("eng_sum"),
        F.count(F.when(has & ~enps, s)).alias("eng_n"),
        F.sum(F.when(has & mgr, s)).alias("mgr_sum"),
        F.count(F.when(has & mgr, s)).alias("mgr_n"),
        F.count(F.when(has & enps & (s >= 9), s)).alias("promoters"),
        F.count(F.when(has & enps & (s <= 6), s)).alias("detractors"),
        F.count(F.when(has & enps, s)).alias("enps_n"),
    ]


def mean_of(sum_col: str, n_col: str) -> Column:
    return F.when(F.col(n_col) > 0, F.col(sum_col).cast("double") / F.col(n_col).cast("double"))


def enps_value() -> Column:
    return F.when(
        F.col("enps_n") > 0,
        (F.col("promoters") - F.col("detractors")).cast("double") * 100.0 / F.col("enps_n").cast("double"),
    )


def names(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Attach a dimension's member name to an aggregate keyed by its SK."""
    return df.join(dim, key, "left")

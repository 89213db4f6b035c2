"""Named measures evaluated at a grain and with filters chosen by the caller.

``measures_at(wh, names, by, filters)`` returns one row per combination of
the ``by`` attributes with the named measures side by side. Each measure is
recomputed from its own fact at that grain (nothing non-additive is summed
from finer cells), and ratios are unrounded fractions; a zero or missing
denominator gives NULL.

Attributes reach facts as follows; an attribute a fact does not carry is
ignored for that fact, both as a filter and as a grouping column (its value
repeats across the cells of that attribute):

| attribute | snapshot | recruitment | survey |
|---|---|---|---|
| Year, Quarter, Month | month-end | applied date | quarter end |
| DepartmentName | yes | yes | yes (the answer's) |
| LocationName, LevelName | yes | - | - |
| SourceName | - | yes | - |
| EmployeeID | yes | - | yes |

Measures that compare with an earlier period (``attrition_py``,
``headcount_growth``, ``engagement_2q_ago``) move the fact's months forward
before filtering and grouping, so a cell shows the value of the period that
many months earlier. They open no cells of their own next to other measures.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforge.plans.common import engagement_sums, enps_value, mean_of
from workforge.plans.warehouse import Warehouse

ATTRIBUTES = {
    "snapshot": {"Year", "Quarter", "Month", "DepartmentName", "LocationName", "LevelName", "EmployeeID"},
    "recruitment": {"Year", "Quarter", "Month", "DepartmentName", "SourceName"},
    "survey": {"Year", "Quarter", "Month", "DepartmentName", "EmployeeID"},
}

#: Table and date key of each fact.
FACTS = {
    "snapshot": ("fact_employee_snapshot", "DateSK"),
    "recruitment": ("fact_recruitment", "AppliedDateSK"),
    "survey": ("fact_survey", "SurveyDateSK"),
}
#: Table and key of each attribute that a fact does not hold itself.
LOOKUPS = {
    "DepartmentName": ("dim_department", "DepartmentSK"),
    "LocationName": ("dim_location", "LocationSK"),
    "LevelName": ("dim_job_level", "JobLevelSK"),
    "SourceName": ("dim_recruitment_source", "SourceSK"),
    "EmployeeID": ("dim_employee", "EmployeeSK"),
}


def _calendar(midx: Column) -> list[Column]:
    """Year, Quarter and Month from a month index ``year*12 + month - 1``."""
    year = (midx / 12).cast("int")
    month = (midx % 12 + 1).cast("int")
    return [year.alias("Year"), ((month + 2) / 3).cast("int").alias("Quarter"), month.alias("Month")]


def _midx(sk: str) -> Column:
    y = (F.col(sk) / 10000).cast("int")
    m = ((F.col(sk) / 100).cast("int") % 100).cast("int")
    return y * 12 + m - 1


def fact_frame(wh: Warehouse, fact: str, attributes: set[str], shift_months: int = 0) -> DataFrame:
    """The fact with its calendar columns and the other ``attributes`` asked for.

    Months are moved forward by ``shift_months``; those that leave the
    calendar are dropped, since no cell exists there.
    """
    table, date_key = FACTS[fact]
    f = wh.gold[table]
    for name in sorted(attributes & LOOKUPS.keys()):
        dimension, key = LOOKUPS[name]
        f = f.join(wh.gold[dimension].select(key, name), key)
    midx = _midx(date_key) + shift_months
    end = wh.cfg.calendar_end
    return f.select("*", midx.alias("_midx"), *_calendar(midx)).where(F.col("_midx") <= end.year * 12 + end.month - 1)


def _snapshot_cells(frame: DataFrame, by: list[str]) -> DataFrame:
    """Per cell: flag sums, month count, and values at the cell's latest month-end."""
    monthly = frame.groupBy(*by, "_midx").agg(
        F.sum("HeadcountFlag").alias("hc"),
        F.sum("NewHireFlag").alias("hires"),
        F.sum("TerminationFlag").alias("exits"),
        F.sum("VoluntaryTerminationFlag").alias("vol"),
        F.sum(F.when(F.col("HeadcountFlag") == 1, F.col("TenureDays"))).alias("ten_s"),
        F.count(F.when(F.col("HeadcountFlag") == 1, F.col("TenureDays"))).alias("ten_n"),
    )
    return monthly.groupBy(*by).agg(
        F.sum("hc").alias("hc"),
        F.sum("hires").alias("hires"),
        F.sum("exits").alias("exits"),
        F.sum("vol").alias("vol"),
        F.count(F.lit(1)).alias("months"),
        F.max_by(F.struct("hc", "ten_s", "ten_n"), "_midx").alias("last"),
    )


def _avg_hc() -> Column:
    return F.when(F.col("months") > 0, F.col("hc").cast("double") / F.col("months").cast("double"))


def _vol_rate() -> Column:
    a = _avg_hc()
    return F.when(a != 0, F.col("vol").cast("double") / a)


def _frac(n: str, d: str) -> Column:
    return F.when(F.col(d) != 0, F.col(n).cast("double") / F.col(d).cast("double"))


@dataclass(frozen=True)
class Measure:
    fact: str
    value: Callable[[], Column]
    shift: int = 0


MEASURES: dict[str, Measure] = {
    "headcount": Measure("snapshot", lambda: F.col("hc").cast("long")),
    "current_headcount": Measure("snapshot", lambda: F.col("last.hc").cast("long")),
    "new_hires": Measure("snapshot", lambda: F.col("hires").cast("long")),
    "terminations": Measure("snapshot", lambda: F.col("exits").cast("long")),
    "voluntary_terminations": Measure("snapshot", lambda: F.col("vol").cast("long")),
    "avg_tenure_years": Measure(
        "snapshot", lambda: F.when(F.col("last.ten_n") > 0, F.col("last.ten_s") / F.col("last.ten_n") / F.lit(365.25))
    ),
    "prior_year_headcount": Measure("snapshot", lambda: F.col("last.hc").cast("long"), shift=12),
    "avg_monthly_headcount": Measure("snapshot", _avg_hc),
    "voluntary_attrition": Measure("snapshot", _vol_rate),
    "attrition_py": Measure("snapshot", _vol_rate, shift=12),
    "applicants": Measure("recruitment", lambda: F.col("Applicants").cast("long")),
    "hires": Measure("recruitment", lambda: F.col("Hires").cast("long")),
    "reached_phone": Measure("recruitment", lambda: F.col("ReachedPhone").cast("long")),
    "reached_onsite": Measure("recruitment", lambda: F.col("ReachedOnsite").cast("long")),
    "reached_offer": Measure("recruitment", lambda: F.col("ReachedOffer").cast("long")),
    "applicant_to_phone": Measure("recruitment", lambda: _frac("ReachedPhone", "Applicants")),
    "phone_to_onsite": Measure("recruitment", lambda: _frac("ReachedOnsite", "ReachedPhone")),
    "onsite_to_offer": Measure("recruitment", lambda: _frac("ReachedOffer", "ReachedOnsite")),
    "offer_to_hire": Measure("recruitment", lambda: _frac("Hires", "ReachedOffer")),
    "offer_acceptance": Measure("recruitment", lambda: _frac("Hires", "ReachedOffer")),
    "source_hire_rate": Measure("recruitment", lambda: _frac("Hires", "Applicants")),
    "avg_time_to_fill": Measure("recruitment", lambda: F.col("ttf")),
    "avg_engagement": Measure("survey", lambda: mean_of("eng_sum", "eng_n")),
    "manager_effectiveness": Measure("survey", lambda: mean_of("mgr_sum", "mgr_n")),
    "enps": Measure("survey", enps_value),
    "respondents": Measure("survey", lambda: F.col("respondents").cast("long")),
    "engagement_2q_ago": Measure("survey", lambda: mean_of("eng_sum", "eng_n"), shift=6),
}

# Measures computed from other measures of the same row.
DERIVED = {
    "headcount_growth": (
        ["current_headcount", "prior_year_headcount"],
        lambda: F.when(
            F.col("prior_year_headcount") != 0,
            (F.col("current_headcount") - F.col("prior_year_headcount")).cast("double") / F.col("prior_year_headcount"),
        ),
    ),
    "attrition_vs_py": (
        ["voluntary_attrition", "attrition_py"],
        lambda: (F.col("voluntary_attrition") - F.col("attrition_py")) * F.lit(100.0),
    ),
    "survey_response_rate": (
        ["respondents", "avg_monthly_headcount"],
        lambda: F.when(F.col("avg_monthly_headcount") != 0, F.col("respondents") / F.col("avg_monthly_headcount")),
    ),
    "engagement_alert": (
        ["avg_engagement"],
        lambda: F.when(F.col("avg_engagement") < 3.0, F.lit("⚠ At Risk")).when(F.col("avg_engagement") >= 3.0, F.lit("Healthy")),
    ),
}


def _cells(wh: Warehouse, fact: str, shift: int, by: list[str], filters: dict) -> DataFrame:
    frame = fact_frame(wh, fact, ATTRIBUTES[fact] & {*by, *filters}, shift)
    for attr, allowed in filters.items():
        if attr in ATTRIBUTES[fact]:
            values = allowed if isinstance(allowed, (list, tuple, set)) else [allowed]
            frame = frame.where(F.col(attr).isin(list(values)))
    if fact == "snapshot":
        return _snapshot_cells(frame, by)
    if fact == "recruitment":
        filled = (F.col("HiredFlag") == 1) & F.col("TimeToFillDays").isNotNull()
        return frame.groupBy(*by).agg(
            F.count(F.lit(1)).alias("Applicants"),
            F.sum("ReachedPhoneScreenFlag").alias("ReachedPhone"),
            F.sum("ReachedOnsiteFlag").alias("ReachedOnsite"),
            F.sum("ReachedOfferFlag").alias("ReachedOffer"),
            F.sum("HiredFlag").alias("Hires"),
            F.avg(F.when(filled, F.col("TimeToFillDays").cast("double"))).alias("ttf"),
        )
    return frame.groupBy(*by).agg(*engagement_sums(), F.count_distinct("EmployeeSK").alias("respondents"))


def measures_at(wh: Warehouse, names: list[str], by: list[str] | None = None, filters: dict | None = None) -> DataFrame:
    """The named measures per combination of ``by`` attributes, after ``filters``."""
    by = list(by or [])
    filters = dict(filters or {})
    base: list[str] = []
    for n in names:
        base.extend(DERIVED[n][0] if n in DERIVED else [n])
    groups: dict[tuple[str, int], list[str]] = {}
    for n in dict.fromkeys(base):
        m = MEASURES[n]
        groups.setdefault((m.fact, m.shift), []).append(n)
    full, partial = [], []
    for (fact, shift), ms in groups.items():
        keys = [b for b in by if b in ATTRIBUTES[fact]]
        cells = _cells(wh, fact, shift, keys, filters)
        side = cells.select(*keys, *[MEASURES[n].value().alias(n) for n in ms])
        if keys == by:
            full.append((shift, side, ms))
        else:
            partial.append((keys, side, ms))
    if full:
        cols = [n for _, _, ms in full for n in ms]
        unshifted = min(shift for shift, _, _ in full)
        parts = [s.select(*by, *[(F.col(c) if c in ms else F.lit(None)).alias(c) for c in cols], F.lit(shift == unshifted).alias("_own")) for shift, s, ms in full]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        if len(parts) > 1:
            out = out.groupBy(*by).agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols], F.bool_or("_own").alias("_own")).where("_own")
    else:
        keys, side, ms = partial.pop(0)
        out = side
    for keys, side, _ in partial:
        out = _attach(out, side, keys)
    for n in names:
        if n in DERIVED:
            out = out.withColumn(n, DERIVED[n][1]())
    return out.select(*by, *names)


def _attach(out: DataFrame, side: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join a side computed at a coarser grain (its value repeats across the finer cells)."""
    if keys:
        return out.join(side, keys, "left")
    return out.withColumn("_one", F.lit(1)).join(F.broadcast(side.withColumn("_one", F.lit(1))), "_one", "left").drop("_one")

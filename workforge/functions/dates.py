"""Date parsing and calendar expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from workforge.functions.text import col_

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
QUARTER_LABEL = r"^[0-9]{4}-[Qq][1-4]\z"


def iso_date(c: str | Column) -> Column:
    """Strict ISO ``YYYY-MM-DD`` after trimming spaces, and a real calendar day.

    Anything else (other layouts, a time part, ``2024-02-30``, junk) is NULL.
    """
    t = F.trim(col_(c))
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def date_sk(c: str | Column) -> Column:
    """Calendar key ``yyyymmdd`` as an int."""
    d = col_(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def sk_to_date(c: str | Column) -> Column:
    return F.to_date(col_(c).cast("string"), "yyyyMMdd")


def quarter_name(c: str | Column) -> Column:
    d = col_(c)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def quarter_index(year: Column, quarter: Column) -> Column:
    """``year * 4 + quarter``; consecutive quarters differ by one across years."""
    return year * 4 + quarter


def quarter_label_index(label: str | Column) -> Column:
    """Index of a ``YYYY-Qn`` label."""
    lab = col_(label)
    return F.substring(lab, 1, 4).cast("int") * 4 + F.substring(lab, 7, 1).cast("int")


def quarter_end_of_label(label: str | Column) -> Column:
    """Last day of the quarter named by a ``YYYY-Qn`` label."""
    lab = col_(label)
    y = F.substring(lab, 1, 4).cast("int")
    q = F.substring(lab, 7, 1).cast("int")
    return F.last_day(F.make_date(y, q * 3, F.lit(1)))


def lit_date(d: dt.date) -> Column:
    return F.lit(d).cast("date")

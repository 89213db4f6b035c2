"""Deterministic surrogate keys.

A key is the first 15 hexadecimal digits of the MD5 digest of the UTF-8
text, read as a base-16 number (60 bits, so it fits a signed long). It does
not depend on load order, so reruns and reloads keep the same keys, and a
fact can compute a dimension key from the name alone without a lookup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from workforge.functions.text import col_


def hash_key(c: str | Column) -> Column:
    return F.conv(F.substring(F.md5(col_(c)), 1, 15), 16, 10).cast("long")


def name_key(c: str | Column) -> Column:
    """Key of a dimension member: the lower-cased name."""
    return hash_key(F.lower(col_(c)))


def employee_key(employee_id: str | Column, effective_from: str | Column) -> Column:
    """Key of one employee version: lower(id) | EffectiveFrom as YYYY-MM-DD."""
    return hash_key(
        F.concat(
            F.lower(col_(employee_id)),
            F.lit("|"),
            F.date_format(col_(effective_from), "yyyy-MM-dd"),
        )
    )

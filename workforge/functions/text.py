"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Trim spaces; an empty result becomes NULL (NULLIF(TRIM(x), ''))."""
    t = F.trim(col_(c))
    return F.when(t != F.lit(""), t)


def match_key(c: str | Column) -> Column:
    """Form used to compare ids and names: trimmed and lower-cased."""
    return F.lower(F.trim(col_(c)))


def canonical(c: str | Column, spellings: list[str], default: str | Column | None) -> Column:
    """Map a value, trimmed and ignoring case, to one of ``spellings``.

    Values that match none get ``default``; pass ``None`` to keep the
    trimmed value itself.
    """
    k = match_key(c)
    expr = None
    for s in spellings:
        cond = k == F.lit(s.lower())
        expr = F.when(cond, F.lit(s)) if expr is None else expr.when(cond, F.lit(s))
    if default is None:
        fallback = F.trim(col_(c))
    elif isinstance(default, str):
        fallback = F.lit(default)
    else:
        fallback = default
    return expr.otherwise(fallback)


def starts_with_ci(c: str | Column, prefix: str) -> Column:
    """Prefix match ignoring case; NULL input gives false."""
    return F.coalesce(F.lower(col_(c)).startswith(prefix.lower()), F.lit(False))


#: Characters that mark NULL, the end of a text and such characters inside a text, and what replaces them there.
_MARKS = (("\x02", "\x02\x05"), ("\x01", "\x02\x04"), ("\x00", "\x02\x03"))


def pack_texts(columns: list[str]) -> Column:
    """Several texts as one, which takes about half the room in a shuffle and sorts like the columns from left to right, NULL lowest."""

    def packed(c: str) -> Column:
        text = F.col(c)
        for mark, instead in _MARKS:
            text = F.replace(text, F.lit(mark), F.lit(instead))
        return F.coalesce(text, F.lit("\x00"))

    return F.concat_ws("\x01", *[packed(c) for c in columns], F.lit(""))


def unpack_texts(parts: Column, columns: list[str]) -> list[Column]:
    """The texts again, from ``split(pack_texts(columns), "\\x01")``."""

    def unpacked(text: Column) -> Column:
        whole = text
        for mark, instead in reversed(_MARKS):
            whole = F.replace(whole, F.lit(instead), F.lit(mark))
        return F.when(text != F.lit("\x00"), F.when(text.contains("\x02"), whole).otherwise(text))

    return [unpacked(parts[i]).alias(c) for i, c in enumerate(columns)]

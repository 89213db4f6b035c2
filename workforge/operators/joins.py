"""Joins to lookup sides whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


MAX_BROADCAST_BYTES = 128 * 1024 * 1024


def _width(t: T.DataType) -> int:
    if isinstance(t, (T.StringType, T.BinaryType)):
        return 32
    if isinstance(t, T.StructType):
        return sum(_width(f.dataType) for f in t.fields)
    if isinstance(t, (T.ArrayType, T.MapType)):
        return 128
    if isinstance(t, (T.BooleanType, T.ByteType)):
        return 1
    if isinstance(t, (T.ShortType,)):
        return 2
    if isinstance(t, (T.IntegerType, T.DateType, T.FloatType)):
        return 4
    if isinstance(t, T.DecimalType):
        return 16
    return 8


def row_width(df: DataFrame) -> int:
    """Estimated bytes per row from the schema (strings counted as 32 bytes)."""
    return max(1, sum(_width(f.dataType) for f in df.schema.fields))


def fits_broadcast(df: DataFrame, max_rows: int, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and an estimated size within ``max_bytes``.

    The row count is multiplied by the schema's row width. Each task counts its
    own rows; for a stored table, file footers give the count.
    """
    rows = min(max_rows, max(1, max_bytes // row_width(df)))
    return df.count() <= rows


def sized_broadcast(df: DataFrame, max_rows: int, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when ``fits_broadcast``; otherwise ``df`` unchanged.

    Beyond either limit Spark plans a shuffle join (sort-merge, with AQE
    splitting skewed partitions).
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def unmatched_keys(facts: DataFrame, col: str, members: DataFrame, member_col: str) -> DataFrame:
    """``(_fk, _rows)``: each value of ``facts[col]`` with no equal ``members[member_col]``, with its row count.

    NULL never matches. The keys of both sides go through one aggregate,
    combined map-side, so a key held by a large share of the rows is one row
    per task and neither side is shuffled row by row (an anti join would be
    planned over every fact row).
    """
    f = facts.select(F.col(col).alias("_fk"), F.lit(1).cast("long").alias("_rows"), F.lit(0).alias("_member"))
    m = members.where(F.col(member_col).isNotNull()).select(
        F.col(member_col).alias("_fk"), F.lit(0).cast("long").alias("_rows"), F.lit(1).alias("_member")
    )
    per_key = f.unionByName(m).groupBy("_fk").agg(F.sum("_rows").alias("_rows"), F.max("_member").alias("_member"))
    return per_key.where((F.col("_member") == 0) & (F.col("_rows") > 0)).select("_fk", "_rows")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Column | list[str] | str,
    how: str,
    max_rows: int,
) -> DataFrame:
    """Join ``facts`` to a lookup side that is unique on the join key."""
    return facts.join(sized_broadcast(lookup, max_rows), on, how)

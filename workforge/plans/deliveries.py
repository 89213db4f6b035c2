"""Profile of delivered feed files, to notice a broken or changed export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforge.config import DEFAULT_CONFIG
from workforge.functions.text import match_key
from workforge.operators.joins import lookup_join
from workforge.sources.schemas import FEEDS_BY_NAME

DELIVERY = ("dw_load_date", "dw_source_file")


def profile_deliveries(landed: dict[str, DataFrame], max_rows: int = DEFAULT_CONFIG.broadcast_max_rows) -> DataFrame:
    """Per delivery and source column: blanks against the usual share, and values never delivered before.

    A delivery is a file name with its landing time. Each is compared with all
    earlier deliveries of its feed. A column that turns blank shows in BlankShare
    next to UsualBlankShare; a changed code list or id format shows in NewValues.
    Values are compared trimmed and ignoring case.

    Different values are found among all cells of a feed, so a cell carries only
    its value and the numbers of its column and delivery.
    """
    profiles, cells = [], []
    for name, table in landed.items():
        columns = FEEDS_BY_NAME[name].columns
        numbers = {c: len(cells) * 100 + i for i, c in enumerate(columns)}
        blanks = [F.count_if(F.coalesce(F.trim(c), F.lit("")) == "").alias(c) for c in columns]
        deliveries = table.groupBy(*DELIVERY).agg(F.count("*").alias("RowCount"), *blanks)
        deliveries = deliveries.withColumn("delivery", F.row_number().over(Window.partitionBy(F.lit(name)).orderBy(*DELIVERY)))
        per_column = [F.struct(F.lit(n).alias("column"), F.lit(c).alias("column_name"), F.col(c).alias("Blanks")) for c, n in numbers.items()]
        profiles.append(deliveries.select(F.lit(name).alias("feed"), *DELIVERY, "delivery", "RowCount", F.inline(F.array(*per_column))))

        known = deliveries.select(*[F.col(c).alias(f"_{c}") for c in DELIVERY], "delivery")
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DELIVERY])
        cell = [F.struct(F.lit(n).alias("column"), match_key(c).alias("value")) for c, n in numbers.items()]
        cells.append(lookup_join(table, known, same, "inner", max_rows).select("delivery", F.inline(F.array(*cell))))

    # Dealt by value once, for both counts below; otherwise the cells would be made for each of them.
    values = reduce(DataFrame.unionByName, cells).where("value != ''").distinct().repartition("column", "value")
    first = values.groupBy("column", "value").agg(F.min("delivery").alias("delivery"))
    distinct = values.groupBy("column", "delivery").agg(F.count("*").alias("DistinctValues"))
    new = first.groupBy("column", "delivery").agg(F.count("*").alias("NewValues"))
    profile = reduce(DataFrame.unionByName, profiles).join(distinct, ["column", "delivery"], "left").join(new, ["column", "delivery"], "left")
    earlier = Window.partitionBy("feed", "column_name").orderBy(*DELIVERY).rowsBetween(Window.unboundedPreceding, -1)
    return profile.select(
        "feed",
        "dw_source_file",
        "dw_load_date",
        "column_name",
        "RowCount",
        "Blanks",
        (F.col("Blanks") / F.col("RowCount")).alias("BlankShare"),
        (F.sum("Blanks").over(earlier) / F.sum("RowCount").over(earlier)).alias("UsualBlankShare"),
        F.coalesce("DistinctValues", F.lit(0)).alias("DistinctValues"),
        F.coalesce("NewValues", F.lit(0)).alias("NewValues"),
    )

"""Standard names for department and location spellings, and rejection-reason groups.

The alias list (kind, alias, standard_name) is small and fixed in size; it is
broadcast after its row count is checked. Values are matched trimmed and
ignoring case: first against the aliases of their kind, then against the
standard names themselves; anything else passes through unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforge.functions.text import match_key
from workforge.operators.joins import sized_broadcast

ALIAS_MAX_ROWS = 100_000


def name_lookup(aliases: DataFrame, kind: str) -> DataFrame:
    """(_nk, standard) for one kind: aliases first, then the standard names."""
    a = aliases.where(F.col("kind") == kind)
    by_alias = a.select(match_key("alias").alias("_nk"), F.col("standard_name").alias("standard"), F.lit(1).alias("_p"))
    by_name = a.select(match_key("standard_name").alias("_nk"), F.col("standard_name").alias("standard"), F.lit(2).alias("_p"))
    both = by_alias.unionByName(by_name)
    return both.groupBy("_nk").agg(F.min_by("standard", F.struct("_p", "standard")).alias("standard"))


def standardize(df: DataFrame, column: str, aliases: DataFrame, kind: str) -> DataFrame:
    """Replace ``column`` by its standard name; unmatched values and NULL stay."""
    lookup = sized_broadcast(name_lookup(aliases, kind), ALIAS_MAX_ROWS)
    joined = df.withColumn("_nk", match_key(column)).join(lookup, "_nk", "left")
    return joined.withColumn(column, F.when(F.col(column).isNull(), None).otherwise(F.coalesce("standard", column))).drop(
        "_nk", "standard"
    )


STANDARDIZED_COLUMNS = (
    ("silver_employees", "department", "department"),
    ("silver_employees", "location", "location"),
    ("silver_requisitions", "department", "department"),
    ("silver_requisitions", "location", "location"),
    ("silver_candidates", "department", "department"),
    ("silver_survey", "department", "department"),
)


def standardize_names_report(silver: dict[str, DataFrame], aliases: DataFrame) -> DataFrame:
    """Per table, column and distinct original value: its standard value and row count."""
    parts = []
    for table, column, kind in STANDARDIZED_COLUMNS:
        counts = (
            silver[table]
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("original_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        mapped = standardize(counts.withColumn("standard_value", F.col("original_value")), "standard_value", aliases, kind)
        parts.append(
            mapped.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "original_value",
                "standard_value",
                F.col("rows").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _runs(spelling: str) -> Column:
    """The different runs of three characters of a spelling with two spaces before and one after it."""
    padded = F.concat(F.lit("  "), F.col(spelling), F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.char_length(padded) - 2), lambda i: F.substring(padded, i, F.lit(3))))


def propose_standard_names(silver: dict[str, DataFrame], aliases: DataFrame) -> DataFrame:
    """For each department and location spelling the standard name of the known spelling most like it.

    A listed alias is judged as if it were missing from the list, which shows how
    far proposals can be trusted. Spellings are compared by the runs of three
    characters they share; only spellings with a run in common meet.
    """
    found = standardize_names_report(silver, aliases).groupBy(F.col("column_name").alias("Kind"), match_key("original_value").alias("Spelling")).agg(F.sum("rows").alias("rows"))
    kinds = sorted({kind for _, _, kind in STANDARDIZED_COLUMNS})
    lookup = [name_lookup(aliases, kind).select(F.lit(kind).alias("Kind"), F.col("_nk").alias("other"), "standard") for kind in kinds]
    known = reduce(DataFrame.union, lookup)
    listed = aliases.where(F.col("kind").isin(kinds))
    standards = listed.select(F.col("kind").alias("Kind"), match_key("standard_name").alias("Spelling")).distinct()
    alias = listed.groupBy(F.col("kind").alias("Kind"), match_key("alias").alias("Spelling")).agg(F.min("standard_name").alias("KnownName"))
    spellings = found.join(alias, ["Kind", "Spelling"], "full").join(F.broadcast(standards), ["Kind", "Spelling"], "left_anti")

    own = spellings.select("Kind", "Spelling", _runs("Spelling").alias("runs"))
    own = own.select("Kind", "Spelling", F.size("runs").alias("n"), F.explode("runs").alias("run"))
    theirs = known.select("Kind", "other", "standard", _runs("other").alias("runs"))
    theirs = sized_broadcast(theirs.select("Kind", "other", "standard", F.size("runs").alias("m"), F.explode("runs").alias("run")), ALIAS_MAX_ROWS)
    pairs = own.join(theirs, ["Kind", "run"]).where("Spelling != other").groupBy("Kind", "Spelling", "other", "standard", "n", "m").agg(F.count("*").alias("both"))
    alike = pairs.withColumn("Similarity", F.col("both") / (F.col("n") + F.col("m") - F.col("both")))
    best = alike.groupBy("Kind", "Spelling").agg(F.min(F.struct((-F.col("Similarity")).alias("apart"), "standard")).alias("best"))
    return spellings.join(best, ["Kind", "Spelling"], "left").select(
        "Kind",
        "Spelling",
        F.coalesce("rows", F.lit(0)).cast("long").alias("RowCount"),
        "KnownName",
        F.col("best.standard").alias("ProposedName"),
        F.coalesce(-F.col("best.apart"), F.lit(0.0)).alias("Similarity"),
    )


def standardize_silver(silver: dict[str, DataFrame], aliases: DataFrame) -> dict[str, DataFrame]:
    """The clean tables with department and location replaced by standard names."""
    out = dict(silver)
    for table, column, kind in STANDARDIZED_COLUMNS:
        out[table] = standardize(out[table], column, aliases, kind)
    return out


def group_rejection_reasons(candidates: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per distinct rejection reason: its reason group (Other when unlisted) and applications."""
    groups = aliases.where(F.col("kind") == "rejection_reason").select(
        match_key("alias").alias("_nk"), F.col("standard_name").alias("reason_group")
    )
    groups = groups.groupBy("_nk").agg(F.min("reason_group").alias("reason_group"))
    counts = (
        candidates.where(F.col("rejection_reason").isNotNull())
        .groupBy("rejection_reason")
        .agg(F.count(F.lit(1)).alias("applications"))
    )
    j = counts.withColumn("_nk", match_key("rejection_reason")).join(sized_broadcast(groups, ALIAS_MAX_ROWS), "_nk", "left")
    return j.select(
        "rejection_reason",
        F.coalesce("reason_group", F.lit("Other")).alias("reason_group"),
        F.col("applications").cast("long"),
    )

"""URL filter: listed hosts and paths decide, gradient-boosted trees judge the rest.

The trees see lexical features only: length, depth, digit ratio, entropy,
parameter counts and how often the host's suffix was blocked among the
labelled URLs. A suffix whose labels are all alike says more about which URLs
were labelled than about the others, so it counts as average.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.llm.tables import read_table, saved

#: (verdict, rule): a host with its subdomains, then a path prefix.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
FEATURES = ("url_length", "host_length", "depth", "digit_ratio", "entropy", "n_parameters", "n_labels", "n_hyphens", "suffix_rate")


def split_url(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """``urls`` with ``host`` (A-Z lower-cased) and ``path``; both are empty for a null URL or one without ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return urls.withColumns({"host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": path})


def match_rules(urls: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``urls`` with ``rule`` and ``ruled``, the longest fitting rule and its verdict (null if none fits)."""
    rule: Column = F.lit(None).cast("string")
    verdict: Column = F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return urls.withColumns({"rule": rule, "ruled": verdict})


def lexical_features(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """``urls`` with the lexical features and ``suffix``, the last label of the host."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    n = F.greatest(F.char_length(url), F.lit(1))
    share = lambda c: (F.char_length(url) - F.char_length(F.replace(url, c, F.lit("")))) / n
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda s, c: s - F.when(c == "", 0.0).otherwise(share(c) * F.log2(F.greatest(share(c), F.lit(1e-9)))))
    return urls.withColumns(
        {
            "url_length": F.char_length(url).cast("double"),
            "host_length": F.char_length("host").cast("double"),
            "depth": F.size(F.array_remove(F.split("path", "/"), "")).cast("double"),
            "digit_ratio": F.char_length(F.regexp_replace(url, r"[^0-9]", "")) / n,
            "entropy": entropy,
            "n_parameters": F.size(F.split(url, r"[?&][^=&#]+=")).cast("double") - 1,
            "n_labels": F.size(F.split("host", r"\.")).cast("double"),
            "n_hyphens": (F.char_length("host") - F.char_length(F.replace("host", F.lit("-"), F.lit("")))).cast("double"),
            "suffix": F.substring_index("host", ".", -1),
        }
    )


def blocked_chance(urls: DataFrame, labelled: DataFrame, most_labelled: int = 20_000, trees: int = 10, seed: int = 3) -> DataFrame:
    """``urls`` with ``chance``, the probability of a block, from trees fitted to ``labelled`` (``label`` 1.0 is a block).

    Both have the columns of ``lexical_features``. The trees are fitted to at
    most ``most_labelled`` rows, spread by hash; suffix statistics use all.
    With no labelled row the chance is 0; with one kind of label it is that label.
    Repeated rows are judged alike and count each for itself in training.
    """
    suffixes = saved(labelled.groupBy("suffix").agg(((F.sum("label") + 0.5) / (F.count("*") + 1)).alias("share"), F.sum("label").alias("blocked"), F.count("*").alias("seen")), "suffixes")
    total = suffixes.agg(F.sum("blocked").alias("blocked"), F.sum("seen").alias("seen")).first()
    if not total.blocked or total.blocked == total.seen:
        return urls.withColumn("chance", F.lit(1.0 if total.blocked else 0.0))
    mixed = suffixes.where("blocked > 0 and blocked < seen")
    known = mixed.agg(F.sum("blocked").alias("blocked"), F.sum("seen").alias("seen")).first()
    base = F.lit(((known.blocked or 0) + 0.5) / ((known.seen or 0) + 1))
    # Both labels weigh the same in all: which URLs were labelled says nothing about how common blocks are.
    weight = F.when(F.col("label") == 1, total.seen / (2 * total.blocked)).otherwise(total.seen / (2 * (total.seen - total.blocked)))
    rates = mixed.select("suffix", F.col("share").alias("suffix_rate"))

    def vectors(rows: DataFrame) -> DataFrame:
        rated = rows.join(rates, "suffix", "left").withColumn("suffix_rate", F.coalesce("suffix_rate", base))
        return VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(rated)

    spread = F.xxhash64(F.lit(seed), *[c for c in FEATURES if c != "suffix_rate"])
    some = saved(labelled.orderBy(spread).limit(most_labelled), "labelled-urls")
    model = GBTClassifier(featuresCol="_features", labelCol="label", weightCol="_weight", maxIter=trees, maxDepth=4, seed=seed).fit(vectors(some).select("_features", "label", weight.alias("_weight")))
    model = model.setRawPredictionCol("").setPredictionCol("").setProbabilityCol("_chances")
    return model.transform(vectors(urls)).withColumn("chance", vector_to_array("_chances")[1]).drop("_features", "_chances")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's verdict: its URL's rule, else the trees fitted to the URLs that have one. Repeated pages get the same."""
    pages = lexical_features(match_rules(split_url(read_table(spark, data_dir, "pages").select("page_id", "url"))))
    labelled = pages.where("rule is not null").withColumn("label", (F.col("ruled") == "block").cast("double"))
    judged = blocked_chance(pages, labelled)
    verdict = F.coalesce("ruled", F.when(F.col("chance") >= 0.5, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))

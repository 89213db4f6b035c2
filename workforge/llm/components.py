"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforge.llm.tables import saved, scratch


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node reachable) for every node of ``links`` (columns ``a`` and ``b``).

    Each round every node takes the smallest label around it, then its label's
    own label, so long chains shorten fast. Rounds end when no label changes;
    each is written to the shared folder, which keeps the lineage short.
    """
    with scratch(links.sparkSession) as save:
        both = save(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
        labels = save(both.groupBy("a").agg(F.min("b").alias("l")).select(F.col("a").alias("node"), F.least("a", "l").alias("component")), "labels")
        while True:
            around = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("seen"))
            lower = labels.join(around, labels.node == around.a, "left").select("node", F.col("component").alias("old"), F.least("component", "seen").alias("component"))
            jump = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
            moved = lower.join(jump, lower.component == jump.via, "left").select("node", "old", F.least("component", "further").alias("component"))
            step = save(moved, "labels")
            labels = step.select("node", "component")
            if not step.where("old != component").limit(1).count():
                return saved(labels, "components")

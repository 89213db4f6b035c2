"""Labelled documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """CRC-32 of the id as text, modulo ``buckets``: a split that never changes."""
    return F.crc32(doc_id.cast("string").cast("binary")) % buckets


def training_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int, most_bytes: int = 64 << 20) -> list[tuple[str, int]]:
    """Distinct non-empty texts with their label, 0 or 1: at most ``per_class`` rows and ``most_bytes`` of each, spread by hash of the id.

    This bounds what comes to the driver: texts that are too long together are
    fewer, never cut. Fewer labelled rows are all taken.
    """
    spread = F.xxhash64("doc_id")
    chosen = [labels.where(F.col(label) == k).select("doc_id", F.col(label).alias("label")).orderBy(spread).limit(per_class) for k in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").where("text <> ''")
    so_far = F.sum(F.octet_length("text")).over(Window.partitionBy("label").orderBy(spread, "text").rowsBetween(Window.unboundedPreceding, 0))
    kept = rows.withColumn("_bytes", so_far).where(F.col("_bytes") <= most_bytes).select("text", "label")
    return sorted({(r.text, int(r.label)) for r in kept.toLocalIterator()})

"""Connected components of links between integer ids, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.stored import stored


def _mark(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def components(links: DataFrame, first: str, second: str) -> DataFrame:
    """The smallest id that each linked id can reach: columns ``id`` and ``component``.

    Each round points the neighbours of every id to the smallest among them, once for
    the larger neighbours and once for the smaller ones, until nothing changes; the
    rounds grow with the logarithm of the longest path.  Ids without links, and those
    that are their component's smallest, are left out.  Null ids link nothing.
    """
    a, b = F.col(first), F.col(second)
    ordered = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = stored(ordered.distinct(), "links")
    before, now = None, _mark(links)
    while now != before:
        both = links.select(F.col("high").alias("id"), F.col("low").alias("other")).union(
            links.select("low", "high")
        )
        least = both.groupBy("id").agg(F.min("other").alias("least"))
        large = (
            both.join(least, "id")
            .where("other > id")
            .select(F.col("other").alias("high"), F.least("least", "id").alias("low"))
            .distinct()
        )
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (
            large.join(lowest, "high")
            .select(F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"), F.col("least").alias("low"))
            .distinct()
        )
        links = stored(small, "links")
        before, now = now, _mark(links)
    return links.select(F.col("high").alias("id"), F.col("low").alias("component"))

"""Range scans of the three parts of landed deliveries.

Each scan reads one part of each delivery in a height range.  The range
filter is on the top-level ``number`` column, so it is pushed to the Parquet
reader, and only the part's own columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.landing import in_range

KEYS = ["chain_id", "seq"]


def scan_blocks(bundles: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Block part: error text, presence, hash as given and transaction count."""
    d = in_range(bundles, lo, hi).select(
        "chain_id",
        "seq",
        "number",
        "block_error",
        F.col("block").isNotNull().alias("has_block"),
        F.col("block.hash").alias("hash"),
        F.size("block.transactions.hash").cast("int").alias("transactions"),
    )
    return d.dropDuplicates(KEYS)


def _count_nested(leaf: str):
    """Total elements of the inner arrays at a field path such as ``receipts.logs`` (read alone).

    Null when the outer array is null; a null inner array counts as empty.
    """
    return F.aggregate(
        F.col(leaf), F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(F.size(x), F.lit(0))
    )


def scan_receipts(bundles: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Receipts part: error text, presence, receipt count and total logs."""
    d = in_range(bundles, lo, hi).select(
        "chain_id",
        "seq",
        "number",
        "receipts_error",
        F.col("receipts").isNotNull().alias("has_receipts"),
        F.size("receipts.transactionHash").cast("int").alias("receipts"),
        _count_nested("receipts.logs").alias("logs"),
    )
    return d.dropDuplicates(KEYS)


def scan_traces(bundles: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Traces part: error text, presence, transaction trace count and total frames."""
    d = in_range(bundles, lo, hi).select(
        "chain_id",
        "seq",
        "number",
        "traces_error",
        F.col("traces").isNotNull().alias("has_traces"),
        F.size("traces.transactionHash").cast("int").alias("traces"),
        _count_nested("traces.trace").alias("frames"),
    )
    return d.dropDuplicates(KEYS)

"""Combining the three responses of one fetch into a bundle.

A fetch issues three requests for a height: the block, its receipts and its
call traces.  When they land as separate response tables, keyed by
``(chain_id, seq, number)``, a full outer join puts them back together and
keeps a failed or missing part as null with its error text, for validation
to report.  The join is on the delivery key, so ``seq`` tells refetches of
one height apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["chain_id", "seq", "number"]


def assemble_bundles(blocks: DataFrame, receipts: DataFrame, traces: DataFrame) -> DataFrame:
    """One bundle per fetch from the three response tables; absent parts stay null."""
    b = blocks.select(*KEYS, "received_at", F.col("error").alias("block_error"), F.col("result").alias("block"))
    r = receipts.select(*KEYS, F.col("error").alias("receipts_error"), F.col("result").alias("receipts"))
    t = traces.select(*KEYS, F.col("error").alias("traces_error"), F.col("result").alias("traces"))
    return (
        b.join(r, KEYS, "full")
        .join(t, KEYS, "full")
        .select(
            *KEYS,
            "received_at",
            "block_error",
            "receipts_error",
            "traces_error",
            F.col("block").isNotNull().alias("has_block"),
            F.col("receipts").isNotNull().alias("has_receipts"),
            F.col("traces").isNotNull().alias("has_traces"),
            "block",
            "receipts",
            "traces",
        )
    )


def bundle_summary(bundles: DataFrame) -> DataFrame:
    """Keys, error texts, part flags and part sizes of assembled bundles."""
    return bundles.select(
        "chain_id",
        "seq",
        "number",
        "received_at",
        "block_error",
        "receipts_error",
        "traces_error",
        "has_block",
        "has_receipts",
        "has_traces",
        F.size("block.transactions").cast("int").alias("transactions"),
        F.size("receipts").cast("int").alias("receipts"),
        F.size("traces").cast("int").alias("traces"),
    )

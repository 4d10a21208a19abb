"""What became of the transactions of blocks that lost their place to others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import hex as hx


def replaced_transactions(deliveries: DataFrame, kept: DataFrame) -> DataFrame:
    """One row per chain and transaction listed in a replaced block: included again, or dropped.

    ``deliveries`` are valid payload rows and ``kept`` the blocks that stand (``chain_id``,
    ``number``, ``hash``).  A delivered block is replaced if another one stands at its height.
    Copies of a block count once, however often it was delivered.
    """
    standing = kept.select("chain_id", "number", F.lower("hash").alias("standing"))
    listed = deliveries.select(
        "chain_id",
        hx.to_long(F.col("block.number")).alias("number"),
        F.lower("block.hash").alias("hash"),
        F.col("block.transactions.hash").alias("hashes"),
    ).join(standing, ["chain_id", "number"])
    each = listed.select(
        "chain_id", "number", "hash", (F.col("hash") != F.col("standing")).alias("lost"), F.explode("hashes").alias("listed")
    )
    found = (
        each.where(F.col("listed").isNotNull())
        .groupBy("chain_id", F.lower("listed").alias("transaction_hash"))
        .agg(
            F.count_distinct(F.when(F.col("lost"), F.struct("number", "hash"))).alias("replaced_blocks"),
            F.min(F.when(F.col("lost"), F.col("number"))).alias("replaced_number"),
            F.min(F.when(~F.col("lost"), F.col("number"))).alias("kept_number"),
        )
    )
    return found.where("replaced_blocks > 0").withColumn("dropped", F.col("kept_number").isNull())

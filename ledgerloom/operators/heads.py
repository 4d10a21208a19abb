"""Head announcements and where to resume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.hex import idiv
from ledgerloom.operators import ordering
from ledgerloom.operators.sequencing import current_checkpoints

# Heights per sub-range when a head announcement opens a long backlog.
_RANGE_CHUNK = 1 << 16


def chain_head(heads: DataFrame) -> DataFrame:
    """The most recent announcement per chain (highest seq) and the highest height ever announced."""
    return (
        heads.groupBy("chain_id")
        .agg(
            F.max_by(F.struct("seq", "number", "hash"), "seq").alias("h"),
            F.max("number").alias("highest"),
        )
        .select("chain_id", "h.seq", "h.number", "h.hash", "highest")
    )


def heights_to_fetch(heads: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Heights a follower requests per announcement.

    ``prev`` is the previous announcement's height (the checkpoint, or -1,
    for the first).  A higher head yields every height after ``prev`` up to
    it; an equal or lower one yields its own height again.  Long ranges are
    cut into sub-ranges that are spread over tasks before being expanded.
    """
    h = heads.dropDuplicates(["chain_id", "seq"]).select("chain_id", "seq", "number")
    h = ordering.carry_previous(h.withColumn("v", F.col("number")), ["chain_id"], "seq", "v", "prev").drop("v")
    cp = current_checkpoints(checkpoints).select("chain_id", F.col("block_number").alias("ckpt"))
    h = h.join(cp, "chain_id", "left").withColumn(
        "prev", F.coalesce("prev", "ckpt", F.lit(-1).cast("bigint"))
    )
    lo = F.when(F.col("number") > F.col("prev"), F.col("prev") + 1).otherwise(F.col("number"))
    ranges = h.select("chain_id", "seq", lo.alias("lo"), F.col("number").alias("hi"))
    chunks = ranges.select(
        "chain_id",
        "seq",
        "lo",
        "hi",
        F.explode(F.sequence(F.lit(0).cast("bigint"), idiv(F.col("hi") - F.col("lo"), _RANGE_CHUNK))).alias("k"),
    ).repartition("chain_id", "seq", "k")
    start = F.col("lo") + F.col("k") * _RANGE_CHUNK
    end = F.least(F.col("hi"), start + (_RANGE_CHUNK - 1))
    return chunks.select("chain_id", "seq", F.explode(F.sequence(start, end)).alias("height"))


def resume_scan(deliveries_keys: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Deliveries above each chain's current checkpoint (all of them without one)."""
    cp = current_checkpoints(checkpoints).select("chain_id", F.col("block_number").alias("ckpt"))
    return (
        deliveries_keys.join(cp, "chain_id", "left")
        .where(F.col("ckpt").isNull() | (F.col("number") > F.col("ckpt")))
        .select("chain_id", "seq", "number", "received_at")
    )

"""Chain-order checks over delivered headers, in batch.

All of these take valid header rows ``(chain_id, seq, number, hash,
parent_hash, ...)`` with lower-case hashes.  Links between heights are
equi-joins on ``(chain_id, number - 1)``; runs and gaps use the two-level
helpers of :mod:`ledgerloom.operators.ordering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import ordering
from ledgerloom.operators.sequencing import current_checkpoints


def latest_per_height(heads: DataFrame) -> DataFrame:
    """The highest-seq delivery per ``(chain_id, number)``."""
    return (
        heads.groupBy("chain_id", "number")
        .agg(F.max_by(F.struct("seq", "hash", "parent_hash"), "seq").alias("d"))
        .select("chain_id", "number", "d.seq", "d.hash", "d.parent_hash")
    )


def _checkpoint_cols(checkpoints: DataFrame) -> DataFrame:
    return current_checkpoints(checkpoints).select(
        "chain_id", F.col("block_number").alias("ckpt_number"), F.lower("block_hash").alias("ckpt_hash")
    )


def check_parent_links(heads: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """One row per height above the checkpoint: does its latest delivery link below?"""
    latest = latest_per_height(heads).join(_checkpoint_cols(checkpoints), "chain_id", "left").where(
        F.col("ckpt_number").isNull() | (F.col("number") > F.col("ckpt_number"))
    )
    below = latest_per_height(heads).select(
        "chain_id", (F.col("number") + 1).alias("number"), F.col("hash").alias("below_hash")
    )
    j = latest.join(below, ["chain_id", "number"], "left")
    linked = (
        F.when(F.col("ckpt_number").isNull() & (F.col("number") == 0), F.lit(True))
        .when(F.col("number") == F.col("ckpt_number") + 1, F.col("parent_hash") == F.col("ckpt_hash"))
        .otherwise(F.coalesce(F.col("parent_hash") == F.col("below_hash"), F.lit(False)))
    )
    return j.select("chain_id", "number", "seq", F.coalesce(linked, F.lit(False)).alias("linked"), "ckpt_number")


def contiguous_prefix(links: DataFrame) -> DataFrame:
    """Per chain: the unbroken linked run from the start, and how many heights wait behind it.

    The first break is the lowest height that is unlinked or missing; a
    missing height is found as ``h + 1`` for a present ``h`` with ``h + 1``
    absent (an anti-join), or the start itself.
    """
    start = F.coalesce(F.col("ckpt_number") + 1, F.lit(0))
    rows = links.withColumn("start", start)
    per_chain = rows.groupBy("chain_id").agg(
        F.first("start").alias("start"),
        F.count(F.lit(1)).alias("heights"),
        F.min(F.when(~F.col("linked"), F.col("number"))).alias("first_unlinked"),
        F.count_if(F.col("number") == F.col("start")).alias("has_start"),
    )
    present = rows.select("chain_id", "number")
    after = present.select("chain_id", (F.col("number") + 1).alias("number"))
    first_missing = (
        after.join(present, ["chain_id", "number"], "left_anti")
        .groupBy("chain_id")
        .agg(F.min("number").alias("first_missing"))
    )
    p = per_chain.join(first_missing, "chain_id", "left")
    brk = F.least(
        F.when(F.col("has_start") == 0, F.col("start")),
        F.col("first_unlinked"),
        F.col("first_missing"),
    )
    ready_through = brk - 1
    ready = F.greatest(ready_through - F.col("start") + 1, F.lit(0))
    return p.select(
        "chain_id",
        F.col("start").cast("bigint").alias("start"),
        ready_through.cast("bigint").alias("ready_through"),
        ready.cast("bigint").alias("ready"),
        (F.col("heights") - ready).cast("bigint").alias("pending"),
    )


def rival_blocks(heads: DataFrame) -> DataFrame:
    """Heights with two or more distinct delivered hashes, and the hash delivered last."""
    return (
        heads.groupBy("chain_id", "number")
        .agg(
            F.countDistinct("hash").alias("hashes"),
            F.count(F.lit(1)).alias("deliveries"),
            F.max_by("hash", "seq").alias("last_hash"),
        )
        .where(F.col("hashes") >= 2)
    )


def height_gaps(heads: DataFrame, failing: DataFrame) -> DataFrame:
    """Runs of heights never validly delivered between a chain's lowest and highest delivered heights.

    ``failing`` holds (chain_id, seq, number) of failing deliveries; each is
    assigned to the gap containing it through the nearest present height
    below it.
    """
    present = heads.select("chain_id", "number").distinct()
    nxt = ordering.carry_next(present.withColumn("v", F.col("number")), ["chain_id"], "number", "v", "next")
    gaps = nxt.where(F.col("next") > F.col("number") + 1).select(
        "chain_id",
        (F.col("number") + 1).alias("gap_start"),
        (F.col("next") - 1).alias("gap_end"),
    )
    marks = present.select("chain_id", "number", F.col("number").alias("v"), F.lit(0).alias("o"))
    probes = (
        failing.select("chain_id", "number")
        .join(present, ["chain_id", "number"], "left_anti")
        .select("chain_id", "number", F.lit(None).cast("bigint").alias("v"), F.lit(1).alias("o"))
    )
    located = ordering.carry_previous(
        marks.unionByName(probes), ["chain_id"], "number", "v", "below", tiebreak=[F.col("o")]
    ).where(F.col("o") == 1)
    attempts = (
        located.where(F.col("below").isNotNull())
        .groupBy("chain_id", (F.col("below") + 1).alias("gap_start"))
        .agg(F.count(F.lit(1)).alias("failed_attempts"))
    )
    return gaps.join(attempts, ["chain_id", "gap_start"], "left").select(
        "chain_id",
        "gap_start",
        "gap_end",
        (F.col("gap_end") - F.col("gap_start") + 1).alias("heights"),
        F.coalesce("failed_attempts", F.lit(0).cast("bigint")).alias("failed_attempts"),
    )


def refetch_delay(index: DataFrame) -> DataFrame:
    """Heights with a failing delivery: attempts and time until the first valid one landed."""
    per = index.groupBy("chain_id", "number").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count("error_kind").alias("failures"),
        F.min(F.when(F.col("error_kind").isNull(), F.col("seq"))).alias("first_valid_seq"),
        F.min_by("received_at", "seq").alias("first_received"),
        F.min_by(F.col("received_at"), F.when(F.col("error_kind").isNull(), F.col("seq"))).alias("valid_received"),
    )
    delay = F.when(
        F.col("first_valid_seq").isNotNull(),
        F.timestamp_diff("MICROSECOND", F.col("first_received"), F.col("valid_received")) / F.lit(1e6),
    )
    return per.where(F.col("failures") > 0).select(
        "chain_id", "number", "attempts", "first_valid_seq", delay.cast("double").alias("delay_seconds")
    )


def delivery_lag(heads: DataFrame) -> DataFrame:
    """How late valid deliveries landed after their block's timestamp, per chain and UTC day."""
    lag = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("received_at")) / F.lit(1e6)
    return (
        heads.select("chain_id", F.to_date("timestamp").alias("day"), lag.alias("lag"))
        .groupBy("chain_id", "day")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.avg("lag").alias("mean_lag"),
            F.max("lag").cast("double").alias("max_lag"),
            F.count_if(F.col("lag") > 60).alias("late"),
        )
    )


def canonical_chain_walk(heads: DataFrame) -> DataFrame:
    """Follow parent links back from each chain's highest delivered block.

    One node per distinct (chain, hash).  The walk is computed by pointer
    doubling instead of one join per step: ``jump[k]`` maps a node to its
    ancestor ``2**k`` links up (a self-join of ``jump[k-1]``), and the path
    known after round ``k`` (depths ``0 .. 2**k - 1``) is extended by
    applying ``jump[k]`` to all of it.  A chain of length ``L`` takes
    ``log2(L)`` rounds of joins; each round cuts its lineage with
    ``checkpoint()``.  A node already on the path is not added again, so a
    malformed cycle of parent links ends the walk too.
    """
    nodes = (
        heads.groupBy("chain_id", "hash")
        .agg(F.max_by(F.struct("number", "parent_hash", "seq"), "seq").alias("n"))
        .select("chain_id", "hash", "n.number", "n.parent_hash", "n.seq")
    )
    start = (
        nodes.groupBy("chain_id")
        .agg(F.max_by("hash", F.struct("number", "seq")).alias("hash"))
        .select("chain_id", "hash", F.lit(0).cast("bigint").alias("depth"))
    )
    parents = nodes.select("chain_id", F.col("hash").alias("parent_hash"), F.col("hash").alias("up"))
    jump = nodes.select("chain_id", "hash", "parent_hash").join(parents, ["chain_id", "parent_hash"]).select(
        "chain_id", "hash", "up"
    ).checkpoint(eager=True)
    path = start.checkpoint(eager=True)
    step = 1
    while True:
        hop = (
            path.join(jump, ["chain_id", "hash"])
            .select("chain_id", F.col("up").alias("hash"), (F.col("depth") + step).alias("depth"))
        )
        new = hop.join(path.select("chain_id", "hash"), ["chain_id", "hash"], "left_anti").checkpoint(eager=True)
        if new.isEmpty():
            break
        path = path.unionByName(new).checkpoint(eager=True)
        j = jump.alias("a").join(
            jump.alias("b"), (F.col("a.chain_id") == F.col("b.chain_id")) & (F.col("a.up") == F.col("b.hash"))
        )
        jump = j.select(F.col("a.chain_id").alias("chain_id"), F.col("a.hash").alias("hash"), F.col("b.up").alias("up"))
        jump = jump.checkpoint(eager=True)
        step *= 2
    walked = path.join(nodes.select("chain_id", "hash", "number"), ["chain_id", "hash"])
    ends = walked.groupBy("chain_id").agg(F.max_by("number", "depth").alias("end_number"))
    return walked.join(ends, "chain_id").select(
        "chain_id",
        "number",
        "hash",
        "depth",
        (F.col("end_number") == 0).alias("reaches_genesis"),
    )

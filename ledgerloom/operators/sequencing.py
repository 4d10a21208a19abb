"""Restoring chain order from unordered deliveries.

A node delivers heights out of order, late, twice, and sometimes a rival
block that later loses.  Per chain, in delivery (``seq``) order:

1. A delivery whose hash is the tip's is ignored (a repeat of the tip).
2. A delivery at or below the tip's height is a reorg: every accepted block
   from that height up is removed and the tip becomes our own accepted block
   one height below, the checkpoint, or nothing below height 0.
3. The delivery then waits.  While deliveries wait at height ``tip + 1``
   (``0`` with no tip) the latest one leaves: it is accepted if its parent is
   the tip (or there is no tip), else rejected.  Once one is accepted, the
   others at that height are dropped.

Only this fold is sequential.  It sees header columns only (seq, height, hash, parent),
never payloads, and runs on many stretches of a chain at once.  A chain can be cut above a
height ``h`` if ``h`` was delivered once and the last delivery at or below ``h`` was the only
one at its height.  The tip cannot have passed that height earlier and nothing at or below
``h`` comes later.  So the tip gets to ``h`` with that very delivery (or never), and until then
everything above only waits: both sides can be replayed apart.  Nearly every height
allows a cut; one for each range of heights is used.  A stretch counts only if all
stretches below it ended at their cuts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import hex as hx
from ledgerloom.operators import ordering

#: Heights that one task replays at a time, about a second's work.
STRETCH = 1 << 15

CHANGE_COLUMNS = [
    "chain_id",
    "change_seq",
    "kind",
    "seq",
    "number",
    "hash",
    "parent_hash",
    "tip_number",
    "has_tip",
    "removed",
]
CHANGE_SCHEMA = (
    "chain_id BIGINT, change_seq BIGINT, kind STRING, seq BIGINT, number BIGINT, hash STRING, "
    "parent_hash STRING, tip_number BIGINT, has_tip BOOLEAN, removed BIGINT"
)
# The fold runs in executors' Python workers; ship this module with the
# function so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Kinds in the change log; ``ignore`` rows record tip repeats and are not changes.
BLOCK, REORG, REJECT, IGNORE = "block", "reorg", "reject", "ignore"


class WaitingBlocks:
    """Blocks waiting for their height, by height: ``(seq, hash, parent, source)`` per delivery."""

    def __init__(self) -> None:
        self.by_height: dict[int, list[tuple]] = {}

    def add(self, number: int, item: tuple) -> None:
        self.by_height.setdefault(number, []).append(item)

    def take(self, number: int) -> list[tuple] | None:
        return self.by_height.pop(number, None)


class KeptHashes:
    """Hash of the accepted block per height of the kept chain."""

    def __init__(self) -> None:
        self.by_height: dict[int, str] = {}

    def get(self, number: int) -> str | None:
        return self.by_height.get(number)

    def put(self, number: int, hash_: str) -> None:
        self.by_height[number] = hash_

    def drop_range(self, lo: int, hi: int) -> None:
        for h in range(lo, hi + 1):
            self.by_height.pop(h, None)


class Sequencer:
    """The per-chain fold.  Feed deliveries in seq order with :meth:`push`.

    ``pending`` and ``kept`` may be given as other stores with the same
    methods as :class:`WaitingBlocks` and :class:`KeptHashes`, such as the
    keyed state of a streaming query.
    """

    def __init__(self, chain_id: int, checkpoint: tuple[int, str] | None, pending=None, kept=None):
        self.chain_id = chain_id
        self.checkpoint = checkpoint
        self.tip: tuple[int, str] | None = checkpoint
        self.start = checkpoint[0] + 1 if checkpoint else 0
        self.pending = pending if pending is not None else WaitingBlocks()
        self.kept = kept if kept is not None else KeptHashes()
        self.change_seq = 0
        self.last_seq: int | None = None
        self.out: list[tuple] = []

    def _emit(self, kind: str, seq: int, number: int, hash_: str | None, parent: str | None, removed=None, source=None):
        tip = self.tip
        self.out.append(
            (
                self.chain_id,
                self.change_seq if kind != IGNORE else None,
                kind,
                seq,
                number,
                hash_,
                parent,
                tip[0] if tip else None,
                tip is not None,
                removed,
                tip[1] if tip else None,
                source,
            )
        )
        if kind != IGNORE:
            self.change_seq += 1

    def _anchor(self, n: int) -> tuple[int, str] | None:
        """Our accepted block at ``n - 1``, the checkpoint, or nothing below 0."""
        if n <= 0:
            return None
        if self.checkpoint and n - 1 == self.checkpoint[0]:
            return self.checkpoint
        h = self.kept.get(n - 1)
        return (n - 1, h) if h is not None else None

    def push(self, seq: int, number: int, hash_: str, parent: str, source: str | None = None) -> None:
        """Take the next delivery; an accepted block carries its ``source`` along (such as its file)."""
        if self.last_seq is not None and seq <= self.last_seq:
            return
        self.last_seq = seq
        tip = self.tip
        if tip is not None and hash_ == tip[1]:
            self._emit(IGNORE, seq, number, hash_, parent)
            return
        if tip is not None and number <= tip[0]:
            removed = max(tip[0] - max(number, self.start) + 1, 0)
            self.tip = self._anchor(number)
            # The kept chain is contiguous from start to the old tip.
            self.kept.drop_range(max(number, self.start), tip[0])
            self._emit(REORG, seq, number, None, self.tip[1] if self.tip else None, removed)
        self.pending.add(number, (seq, hash_, parent, source))
        self.release()

    def release(self) -> None:
        """Let waiting deliveries leave for as long as one at the next height is accepted."""
        while True:
            h = self.tip[0] + 1 if self.tip else 0
            waiting = self.pending.take(h)
            if not waiting:
                return
            waiting.sort(key=lambda w: w[0], reverse=True)
            took = False
            for seq, hash_, parent, source in waiting:
                if self.tip is None or parent == self.tip[1]:
                    self.tip = (h, hash_)
                    self.kept.put(h, hash_)
                    self._emit(BLOCK, seq, h, hash_, parent, source=source)
                    took = True
                    break
                self._emit(REJECT, seq, h, hash_, parent)
            if not took:
                return

    def drain(self) -> list[tuple]:
        out, self.out = self.out, []
        return out


def current_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Each chain's current checkpoint: its row with the highest ``commit_seq``."""
    latest = F.max_by(
        F.struct("block_number", "block_hash", "last_updated_at", "commit_seq"), "commit_seq"
    )
    return (
        checkpoints.groupBy("chain_id")
        .agg(latest.alias("c"))
        .select("chain_id", "c.block_number", "c.block_hash", "c.last_updated_at", "c.commit_seq")
    )


def with_checkpoints(heads: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Add each chain's current checkpoint as ckpt_number and ckpt_hash, null without one.

    The checkpoint side has one row per chain; the optimizer broadcasts it when
    its measured size allows and shuffles otherwise.
    """
    # A chain rolled back to nothing has a row at -1, which counts as none.
    cp = current_checkpoints(checkpoints).where("block_number >= 0").select(
        "chain_id", F.col("block_number").alias("ckpt_number"), F.lower("block_hash").alias("ckpt_hash")
    )
    return heads.join(cp, "chain_id", "left")


def above_checkpoint() -> Column:
    return F.col("ckpt_number").isNull() | (F.col("number") > F.col("ckpt_number"))


def arrivals_from_heads(heads: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Valid deliveries above each chain's current checkpoint, as header rows.

    ``heads`` holds (chain_id, seq, number, hash, parent_hash) with lower-case
    hashes and the block's own height.  Adds ckpt_number and ckpt_hash.
    """
    heads = heads.select("chain_id", "seq", "number", "hash", "parent_hash")
    return with_checkpoints(heads, checkpoints).where(above_checkpoint())


def _cuts(arr: DataFrame, width: int) -> DataFrame:
    """Where chains can be cut: per chain and range of ``width`` heights, the last cut in it and before it.

    A cut is a struct of the height, its hash and the seq with which the tip gets there.
    Both windows are small: one spans a range, the other the ranges of a chain.
    """
    once = F.count(F.lit(1)) == 1
    heights = (
        arr.groupBy("chain_id", "number")
        .agg(F.struct(F.max("seq").alias("seq"), once.alias("once")).alias("latest"), once.alias("once"), F.min("hash").alias("hash"))
        .withColumn("range", hx.idiv(F.col("number"), width))
        .withColumn("within", F.max("latest").over(Window.partitionBy("chain_id", "range").orderBy("number")))
    )
    before = Window.partitionBy("chain_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = heights.groupBy("chain_id", "range").agg(F.max("latest").alias("highest"))
    ranges = ranges.select("chain_id", "range", F.max("highest").over(before).alias("below"))
    latest = F.greatest("within", "below")
    own = (
        heights.join(ranges, ["chain_id", "range"])
        .where(F.col("once") & latest["once"])
        .groupBy("chain_id", "range")
        .agg(F.max(F.struct("number", "hash", latest["seq"].alias("seq"))).alias("own"))
    )
    return ranges.join(own, ["chain_id", "range"], "left").select(
        "chain_id", "range", "own", F.last("own", ignorenulls=True).over(before).alias("earlier")
    )


def with_stretches(arr: DataFrame, width: int = STRETCH) -> DataFrame:
    """Add to each arrival the cut its stretch begins at: ``stretch``, ``from_number``, ``from_hash`` and ``hold``.

    A chain's first stretch is named -1 and begins at the checkpoint.  Arrivals with a
    seq up to ``hold`` only wait.
    """
    cut = F.when(F.col("number") > F.col("own.number"), F.col("own")).otherwise(F.col("earlier"))
    placed = arr.withColumn("range", hx.idiv(F.col("number"), width)).join(_cuts(arr, width), ["chain_id", "range"])
    return placed.withColumn("cut", cut).select(
        *arr.columns,
        F.coalesce("cut.number", F.lit(-1)).alias("stretch"),
        F.coalesce("cut.number", "ckpt_number").alias("from_number"),
        F.coalesce("cut.hash", "ckpt_hash").alias("from_hash"),
        F.coalesce("cut.seq", F.lit(-1)).alias("hold"),
    )


FOLDED = ["chain_id", "stretch", "seq", "number", "hash", "parent_hash", "from_number", "from_hash", "hold"]


def _fold_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seqr, current, holding = None, None, False
    rows: list[tuple] = []

    def collect() -> None:
        rows.extend((*row[:-1], current[1]) for row in seqr.drain())

    for pdf in batches:
        # Plain Python lists: iterating pandas Series element by element is slow.
        for chain, stretch, seq, number, h, p, cn, ch, hold in zip(*(pdf[c].tolist() for c in FOLDED), strict=True):
            if current != (chain, stretch):
                if seqr is not None:
                    seqr.release()
                    collect()
                current, holding = (chain, stretch), True
                seqr = Sequencer(int(chain), None if cn is None or cn != cn else (int(cn), ch))
            if seq <= hold:
                seqr.pending.add(number, (seq, h, p, None))
                continue
            if holding:
                seqr.release()
                holding = False
            seqr.push(seq, number, h, p)
        if seqr is not None:
            collect()
        if rows:
            yield pd.DataFrame.from_records(rows, columns=[*CHANGE_COLUMNS, "tip_hash", "stretch"])
            rows.clear()
    if seqr is not None:
        seqr.release()
        collect()
    if rows:
        yield pd.DataFrame.from_records(rows, columns=[*CHANGE_COLUMNS, "tip_hash", "stretch"])


def below_first_missing(arr: DataFrame) -> DataFrame:
    """Arrivals below their chain's first height (from the start) with no arrival at all.

    The tip only moves up one height at a time, so it never passes a height
    that is never delivered: an arrival above it can never be accepted,
    rejected or trigger a reorg, and would only wait until the end.  Leaving
    such arrivals out changes no output and keeps the fold's waiting blocks
    bounded when a chain misses a height for good.  The first missing height
    is ``start`` itself or some present ``h + 1`` that is absent, found with
    an anti-join in parallel.
    """
    start = F.coalesce(F.col("ckpt_number") + 1, F.lit(0).cast("bigint"))
    present = arr.select("chain_id", "number", start.alias("start")).distinct()
    after = present.select("chain_id", (F.col("number") + 1).alias("number"), "start")
    holes = after.join(present.select("chain_id", "number"), ["chain_id", "number"], "left_anti")
    starts = present.groupBy("chain_id", "start").agg(F.count_if(F.col("number") == F.col("start")).alias("has"))
    first = (
        holes.select("chain_id", "number")
        .unionByName(starts.where(F.col("has") == 0).select("chain_id", F.col("start").alias("number")))
        .groupBy("chain_id")
        .agg(F.min("number").alias("__first_missing"))
    )
    return arr.join(first, "chain_id").where(F.col("number") < F.col("__first_missing")).drop("__first_missing")


def replay_stretches(arr: DataFrame, width: int = STRETCH) -> DataFrame:
    """The changes of every stretch, numbered from 0 in each.

    Arrivals beyond a chain's first missing height are left out first (see
    :func:`below_first_missing`).  Header rows are partitioned by stretch and sorted by
    seq; the fold streams through each partition batch by batch.
    """
    placed = with_stretches(below_first_missing(arr), width).select(*FOLDED)
    ordered = placed.repartition("chain_id", "stretch").sortWithinPartitions("chain_id", "stretch", "seq")
    return ordered.mapInPandas(_fold_partition, CHANGE_SCHEMA + ", tip_hash STRING, stretch BIGINT")


def joined_stretches(replayed: DataFrame) -> DataFrame:
    """One change log per chain from its stretches, up to the first that did not end at its cut."""
    stretches = replayed.groupBy("chain_id", "stretch").agg(
        F.count("change_seq").alias("changes"), F.max_by("tip_number", "change_seq").alias("end")
    )
    order = Window.partitionBy("chain_id").orderBy("stretch")
    linked = F.coalesce(F.lag("end").over(order) == F.col("stretch"), F.col("stretch") == -1)
    before = F.sum("changes").over(order.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (
        stretches.select("chain_id", "stretch", linked.alias("linked"), F.coalesce(before, F.lit(0)).alias("before"))
        .withColumn("reached", F.min("linked").over(order))
        .where("reached")
        .select("chain_id", "stretch", "before")
    )
    numbered = replayed.join(stretches, ["chain_id", "stretch"])
    return numbered.withColumn("change_seq", F.col("change_seq") + F.col("before")).select(*CHANGE_COLUMNS)


def change_log_from_arrivals(arr: DataFrame, width: int = STRETCH) -> DataFrame:
    """The full change log, ``ignore`` rows (tip repeats) included."""
    return joined_stretches(replay_stretches(arr, width))


def sequence_blocks(changes: DataFrame) -> DataFrame:
    """Accepted blocks, reorgs and rejects, numbered per chain from 0."""
    return changes.where(F.col("kind") != IGNORE).select(
        "chain_id", "change_seq", "kind", "seq", "number", "hash", "parent_hash"
    )


def drop_tip_repeats(changes: DataFrame) -> DataFrame:
    """Deliveries ignored because they repeated the tip."""
    return changes.where(F.col("kind") == IGNORE).select("chain_id", "seq", "number", "hash")


def detect_reorgs(changes: DataFrame) -> DataFrame:
    """Reorg rows: the height cut from and the hash of the new tip."""
    return changes.where(F.col("kind") == REORG).select(
        "chain_id", "change_seq", "seq", "number", F.col("parent_hash").alias("new_tip_hash")
    )


def kept_blocks(changes: DataFrame) -> DataFrame:
    """Blocks accepted and never removed: ``(chain_id, number, seq, hash, parent_hash)``.

    The kept chain at the end runs contiguously up to the final tip, and at
    each height it holds the last block accepted there, so this is a
    group-by on height and a join with one final tip per chain.
    """
    last = (
        changes.where(F.col("kind") == BLOCK)
        .groupBy("chain_id", "number")
        .agg(F.max_by(F.struct("seq", "hash", "parent_hash"), "change_seq").alias("b"))
        .select("chain_id", "number", "b.seq", "b.hash", "b.parent_hash")
    )
    final = (
        changes.where(F.col("kind") != IGNORE)
        .groupBy("chain_id")
        .agg(F.max_by("tip_number", "change_seq").alias("final_tip"))
    )
    return (
        last.join(final, "chain_id")
        .where(F.col("number") <= F.col("final_tip"))
        .drop("final_tip")
    )


def reorg_count(changes: DataFrame, arr: DataFrame) -> DataFrame:
    """Per chain with deliveries to sequence: reorgs, rejects and accepted blocks."""
    kinds = changes.groupBy("chain_id").agg(
        F.count_if(F.col("kind") == REORG).alias("reorgs"),
        F.count_if(F.col("kind") == REJECT).alias("rejects"),
        F.count_if(F.col("kind") == BLOCK).alias("blocks"),
    )
    chains = arr.select("chain_id").distinct()
    zero = F.lit(0).cast("bigint")
    return chains.join(kinds, "chain_id", "left").select(
        "chain_id",
        F.coalesce("reorgs", zero).alias("reorgs"),
        F.coalesce("rejects", zero).alias("rejects"),
        F.coalesce("blocks", zero).alias("blocks"),
    )


def reorg_depth_stats(changes: DataFrame) -> DataFrame:
    """Per chain with reorgs: how many accepted blocks the reorgs removed."""
    r = changes.where(F.col("kind") == REORG)
    return r.groupBy("chain_id").agg(
        F.count(F.lit(1)).alias("reorgs"),
        F.sum("removed").cast("bigint").alias("total_removed"),
        F.max("removed").cast("bigint").alias("max_removed"),
        F.count_if(F.col("removed") == 0).alias("removed_zero"),
    )


def reorg_anchors(changes: DataFrame, valid_heads: DataFrame) -> DataFrame:
    """For each reorg at n > 0, our block at n - 1 against the node's latest delivery there.

    ``valid_heads`` holds (chain_id, seq, number, hash) of valid deliveries.
    The node's block is the highest-seq delivery at ``n - 1`` before the
    reorg's own seq: the last one in a window over both, so that no pairs are made.
    """
    r = changes.where((F.col("kind") == REORG) & (F.col("number") > 0)).select(
        "chain_id", "change_seq", "seq", "number", F.col("parent_hash").alias("our_hash"), F.lit(None).cast("string").alias("below")
    )
    delivered = valid_heads.select("chain_id", "seq", (F.col("number") + 1).alias("number"), F.col("hash").alias("below"))
    earlier = Window.partitionBy("chain_id", "number").orderBy("seq")
    both = r.unionByName(delivered, allowMissingColumns=True)
    both = both.withColumn("node_hash", F.last("below", ignorenulls=True).over(earlier))
    return both.where(F.col("change_seq").isNotNull()).select(
        "chain_id",
        "change_seq",
        "number",
        "our_hash",
        "node_hash",
        F.when(
            F.col("node_hash").isNotNull(),
            F.col("our_hash").isNotNull() & (F.col("our_hash") != F.col("node_hash")),
        ).alias("deeper"),
    )


def order_arrivals(heads: DataFrame) -> DataFrame:
    """Rank deliveries by height, newest first at equal height.

    ``rank_at_height`` is a window over one height (small).  ``position``,
    a chain-wide ordinal, is the number of the chain's deliveries at lower
    heights plus the rank within the height; that count is a two-level
    prefix count (:func:`ledgerloom.operators.ordering.running_count_before`),
    so no window spans a whole chain.
    """
    w = Window.partitionBy("chain_id", "number").orderBy(F.desc("seq"))
    ranked = heads.select("chain_id", "seq", "number").withColumn("rank_at_height", F.row_number().over(w))
    counted = ordering.running_count_before(ranked, ["chain_id"], "number", "before")
    return counted.select(
        "chain_id",
        "seq",
        "number",
        F.col("rank_at_height").cast("int").alias("rank_at_height"),
        (F.col("before") + F.col("rank_at_height")).cast("bigint").alias("position"),
    )


def sequencing_activity(changes: DataFrame, arrivals: DataFrame, index: DataFrame) -> DataFrame:
    """Per chain and hour of landing: deliveries sequenced and what became of them.

    ``arrivals`` are the deliveries fed to sequencing (valid, above the
    checkpoint); ``index`` supplies their landing time.  A delivery's
    outcomes are the change rows carrying its seq: accepted or rejected
    when it left the waiting list, a reorg when it arrived at or below the
    tip, ignored when it repeated the tip; deliveries never released stay
    only in ``deliveries``.
    """
    landed = index.select("chain_id", "seq", F.date_trunc("hour", "received_at").cast("timestamp_ntz").alias("hour"))
    fed = arrivals.select("chain_id", "seq").join(landed, ["chain_id", "seq"])
    per_delivery = changes.groupBy("chain_id", "seq").agg(
        F.count_if(F.col("kind") == BLOCK).alias("accepted"),
        F.count_if(F.col("kind") == REJECT).alias("rejected"),
        F.count_if(F.col("kind") == REORG).alias("reorgs"),
        F.count_if(F.col("kind") == IGNORE).alias("ignored"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        fed.join(per_delivery, ["chain_id", "seq"], "left")
        .groupBy("chain_id", "hour")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            *[
                F.sum(F.coalesce(F.col(c), zero)).cast("bigint").alias(c)
                for c in ("accepted", "rejected", "reorgs", "ignored")
            ],
        )
    )

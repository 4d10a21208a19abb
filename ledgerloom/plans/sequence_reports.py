"""Jobs over the sequencing change log and head announcements, as functions of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import heads, sequencing
from ledgerloom.plans.indexing import ChainIndex
from ledgerloom.session import checkpoint_root
from ledgerloom.sources.landing import read_table


def _index(spark: SparkSession, root: str) -> ChainIndex:
    checkpoint_root(spark)
    return ChainIndex(read_table(spark, root, "bundles"), read_table(spark, root, "checkpoints"))


def sequence_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The ordered change log per chain: accepted blocks, reorgs and rejects."""
    return sequencing.sequence_blocks(_index(spark, root).changes)


def drop_tip_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries ignored because they repeated the tip."""
    return sequencing.drop_tip_repeats(_index(spark, root).changes)


def detect_reorgs(spark: SparkSession, root: str) -> DataFrame:
    """Reorgs found while sequencing: the cut height and the new tip."""
    return sequencing.detect_reorgs(_index(spark, root).changes)


def reorg_count(spark: SparkSession, root: str) -> DataFrame:
    """Per chain: reorg events, rejects and accepted blocks."""
    ix = _index(spark, root)
    return sequencing.reorg_count(ix.changes, ix.arrivals)


def reorg_depth_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per chain: how many accepted blocks reorgs removed."""
    return sequencing.reorg_depth_stats(_index(spark, root).changes)


def reorg_anchors(spark: SparkSession, root: str) -> DataFrame:
    """Each reorg's new tip against the node's latest delivery below the cut."""
    ix = _index(spark, root)
    return sequencing.reorg_anchors(ix.changes, ix.valid)


def order_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Valid deliveries ranked by height, newest first at equal height."""
    return sequencing.order_arrivals(_index(spark, root).valid)


def chain_head(spark: SparkSession, root: str) -> DataFrame:
    """The latest head announcement per chain and the highest height announced."""
    return heads.chain_head(read_table(spark, root, "heads"))


def heights_to_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Heights requested per head announcement, refetches included."""
    return heads.heights_to_fetch(read_table(spark, root, "heads"), read_table(spark, root, "checkpoints"))


def current_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """Each chain's current checkpoint from the commit history."""
    return sequencing.current_checkpoints(read_table(spark, root, "checkpoints"))


def sequencing_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per chain and hour of landing: deliveries sequenced, accepted, rejected, reorgs and tip repeats."""
    ix = _index(spark, root)
    return sequencing.sequencing_activity(ix.changes, ix.arrivals, ix.index)

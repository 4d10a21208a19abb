"""Reports over indexed blocks, as jobs of ``(spark, root)``.

``root`` is the folder holding the landing tables.  Each job builds the
indexing plan (:class:`ledgerloom.plans.indexing.ChainIndex`) and aggregates
the kept blocks and their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import activity, replaced
from ledgerloom.plans.indexing import ChainIndex
from ledgerloom.session import checkpoint_root
from ledgerloom.sources.landing import read_table


def chain_index(spark: SparkSession, root: str) -> ChainIndex:
    checkpoint_root(spark)
    return ChainIndex(read_table(spark, root, "bundles"), read_table(spark, root, "checkpoints"))


def block_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per kept block: transactions, failed ones, logs, inner calls, gas used and exact fees in wei."""
    ix = chain_index(spark, root)
    return activity.block_activity_summary(ix.kept, ix.kept_rows())


def _kept_and_rows(spark: SparkSession, root: str):
    ix = chain_index(spark, root)
    return ix, ix.kept, ix.kept_rows()


def chain_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per chain and day: kept blocks, empty blocks, transactions, failures, logs, inner calls, gas."""
    _, kept, rows = _kept_and_rows(spark, root)
    return activity.chain_daily_activity(kept, rows)


def top_log_emitters(spark: SparkSession, root: str) -> DataFrame:
    """The ten contracts emitting the most logs per chain (ties kept)."""
    _, _, rows = _kept_and_rows(spark, root)
    return activity.top_log_emitters(rows["logs"])


def event_signature_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per chain and first topic: logs, distinct emitters, first and last block."""
    _, _, rows = _kept_and_rows(spark, root)
    return activity.event_signature_counts(rows["logs"])


def failed_tx_share_by_contract(spark: SparkSession, root: str) -> DataFrame:
    """Per chain and called contract with at least 20 transactions: failure share and gas."""
    _, _, rows = _kept_and_rows(spark, root)
    return activity.failed_tx_share_by_contract(rows["transactions"])


def contract_creations(spark: SparkSession, root: str) -> DataFrame:
    """Contracts created in kept blocks: creator, block and init code size."""
    _, _, rows = _kept_and_rows(spark, root)
    return activity.contract_creations(rows["transactions"])


def gas_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per chain and hour: approximate gas price percentiles, deposits excluded."""
    _, kept, rows = _kept_and_rows(spark, root)
    return activity.gas_price_quantiles(rows["transactions"], kept.select("chain_id", "seq", "timestamp"))


def distinct_senders_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per chain and day: transactions and approximate distinct senders."""
    _, kept, rows = _kept_and_rows(spark, root)
    return activity.distinct_senders_approx(rows["transactions"], kept.select("chain_id", "seq", "timestamp"))


def value_transferred_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per chain and day: exact value moved by transactions and by inner calls."""
    _, kept, rows = _kept_and_rows(spark, root)
    return activity.value_transferred_totals(rows["transactions"], rows["inner_transactions"], kept)


def call_depth_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per chain: frames by call depth, frame type and call type."""
    ix = chain_index(spark, root)
    return activity.call_depth_histogram(ix.kept_frames())


def block_interval_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per chain: block time statistics over consecutive kept heights."""
    return activity.block_interval_stats(chain_index(spark, root).kept)


def busiest_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The five kept blocks with the most transactions per chain."""
    _, kept, rows = _kept_and_rows(spark, root)
    return activity.busiest_blocks(kept, rows)


def sender_activity_top(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most active senders per chain with nonce range and exact fees."""
    _, _, rows = _kept_and_rows(spark, root)
    return activity.sender_activity_top(rows["transactions"])


def value_flow_edges(spark: SparkSession, root: str) -> DataFrame:
    """Aggregated value flows between addresses through successful inner calls."""
    _, _, rows = _kept_and_rows(spark, root)
    return activity.value_flow_edges(rows["inner_transactions"])


def address_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per chain and address: first and last kept block it appears in, and how often."""
    _, _, rows = _kept_and_rows(spark, root)
    return activity.address_first_seen(rows["transactions"], rows["logs"])


def replaced_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions of replaced blocks: whether a kept block includes them again, or they were dropped."""
    ix = chain_index(spark, root)
    return replaced.replaced_transactions(ix.valid_payload(), ix.kept)

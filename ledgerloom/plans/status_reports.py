"""Jobs over the run history (progress and timings), as functions of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import sequencing, status
from ledgerloom.plans.indexing import ChainIndex
from ledgerloom.session import checkpoint_root
from ledgerloom.sources.landing import read_table


def progress_marks(spark: SparkSession, root: str) -> DataFrame:
    """Per chain: head, fetched and saved heights and the last sample time."""
    return status.progress_marks(read_table(spark, root, "progress"))


def stage_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per chain and stage: distribution of seconds spent."""
    return status.stage_latency(read_table(spark, root, "timings"))


def fetch_p99(spark: SparkSession, root: str) -> DataFrame:
    """Per chain: approximate 99th percentile of fetch time in milliseconds."""
    return status.fetch_p99(read_table(spark, root, "timings"))


def fetch_rate(spark: SparkSession, root: str) -> DataFrame:
    """Blocks fetched per second between consecutive one-second windows."""
    return status.fetch_rate(read_table(spark, root, "progress"))


def fetch_throughput_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per chain and minute: stage counts and seconds."""
    return status.fetch_throughput_per_minute(read_table(spark, root, "timings"))


def head_lag_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per chain and hour: fetch and save lag behind the head."""
    return status.head_lag_timeline(read_table(spark, root, "progress"))


def chain_settings(spark: SparkSession, root: str) -> DataFrame:
    """Effective per-chain settings with defaults applied and names cleaned."""
    return status.chain_settings(read_table(spark, root, "chains"))


def sync_status_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-chain sync status: heights, remaining, rate, ETA, progress, health, p99, reorgs, uptime."""
    checkpoint_root(spark)
    progress = read_table(spark, root, "progress")
    timings = read_table(spark, root, "timings")
    ix = ChainIndex(read_table(spark, root, "bundles"), read_table(spark, root, "checkpoints"))
    reorgs = sequencing.reorg_count(ix.changes, ix.arrivals)
    return status.sync_status(progress, status.fetch_rate(progress), status.fetch_p99(timings), reorgs)

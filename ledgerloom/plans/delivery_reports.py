"""Jobs over landed deliveries, as functions of ``(spark, root)``.

``root`` is the folder holding the landing tables (``bundles``, ``heads``,
``checkpoints``, ``progress``, ``timings``, ``chains``).  These jobs read,
check and decode deliveries; none of them needs chain order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import hex as hx
from ledgerloom.operators import chain, extract, heads, validate
from ledgerloom.plans.indexing import ChainIndex
from ledgerloom.session import checkpoint_root, work_dir
from ledgerloom.sources import scans
from ledgerloom.sources.landing import deliveries, read_table


def _bundles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bundles")


def _index(spark: SparkSession, root: str) -> ChainIndex:
    checkpoint_root(spark)
    return ChainIndex(_bundles(spark, root), read_table(spark, root, "checkpoints"))


def scan_blocks(spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """The block part of deliveries with ``lo <= number <= hi`` (default: all)."""
    return scans.scan_blocks(_bundles(spark, root), lo, hi)


def scan_receipts(spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """The receipts part of deliveries in a height range, with log counts."""
    return scans.scan_receipts(_bundles(spark, root), lo, hi)


def scan_traces(spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """The call-trace part of deliveries in a height range, with frame counts."""
    return scans.scan_traces(_bundles(spark, root), lo, hi)


def validate_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Write failing deliveries, with the first failed check and a reason, to a quarantine table."""
    failing = _index(spark, root).index.where(F.col("error_kind").isNotNull())
    target = work_dir(spark, "quarantine")
    failing.select("chain_id", "seq", "number", "error_kind", "error_detail").write.parquet(target)
    return spark.read.parquet(target)


def fetch_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per chain: deliveries, failures by kind and the failure share."""
    return validate.fetch_error_rate(_index(spark, root).index)


def duplicate_landings(spark: SparkSession, root: str) -> DataFrame:
    """Sequence numbers landed more than once, and whether the copies are identical."""
    return validate.duplicate_landings(_bundles(spark, root))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per chain, day of landing and error kind: quarantined deliveries, heights and seq range."""
    return validate.quarantine_summary(_index(spark, root).index)


def decode_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Typed header values and part counts of every valid delivery."""
    ix = _index(spark, root)
    p = ix.valid_payload()
    b = F.col("block")
    header_number = hx.to_long(b["number"])
    # Counted on one field path each, so that the other fields are not read.
    logs = F.aggregate(
        F.coalesce(F.col("receipts.logs"), F.array()),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.coalesce(F.size(x), F.lit(0)),
    )
    frames = F.aggregate(
        F.coalesce(F.col("traces.trace"), F.array()),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.coalesce(F.size(x), F.lit(0)),
    )
    return p.select(
        "chain_id",
        "seq",
        "number",
        header_number.alias("header_number"),
        F.lower(b["hash"]).alias("hash"),
        hx.seconds_to_timestamp(hx.to_long(b["timestamp"])).alias("timestamp"),
        hx.to_long(b["gasUsed"]).alias("gas_used"),
        F.coalesce(F.size(b["transactions"]["hash"]), F.lit(0)).cast("int").alias("transactions"),
        F.size("receipts.transactionHash").cast("int").alias("receipts"),
        logs.alias("logs"),
        frames.alias("frames"),
        (header_number == F.col("number")).alias("number_matches"),
    )


def extract_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Typed header rows of every valid delivery."""
    return extract.extract_blocks(_index(spark, root).valid_payload())


def extract_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Receipt rows of every valid delivery, joined to their transactions."""
    return extract.extract_transactions(_index(spark, root).valid_payload())


def extract_logs(spark: SparkSession, root: str) -> DataFrame:
    """Log rows of every valid delivery."""
    return extract.extract_logs(_index(spark, root).valid_payload())


def flatten_traces(spark: SparkSession, root: str) -> DataFrame:
    """Call-trace frames of every valid delivery."""
    return extract.flatten_traces(_index(spark, root).valid_payload())


def extract_inner_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Plain calls below the root of every valid delivery's call trees."""
    return extract.extract_inner_transactions(_index(spark, root).valid_payload())


def unmatched_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Receipts or traces that name a transaction their block lacks."""
    return extract.unmatched_receipts(deliveries(_bundles(spark, root)))


def missing_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions without a receipt, which the tables leave out."""
    return extract.missing_receipts(deliveries(_bundles(spark, root)))


def resume_scan(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries above each chain's current checkpoint."""
    keys = _bundles(spark, root).select("chain_id", "seq", "number", "received_at").dropDuplicates(
        ["chain_id", "seq"]
    )
    return heads.resume_scan(keys, read_table(spark, root, "checkpoints"))


def rival_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Heights delivered with two or more distinct blocks, and the one delivered last."""
    return chain.rival_blocks(_index(spark, root).valid)


def height_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Heights never validly delivered inside each chain's delivered range."""
    ix = _index(spark, root)
    failing = ix.index.where(F.col("error_kind").isNotNull()).select("chain_id", "seq", "number")
    return chain.height_gaps(ix.valid, failing)


def refetch_delay(spark: SparkSession, root: str) -> DataFrame:
    """Heights with failed deliveries: attempts and delay until a valid one landed."""
    return chain.refetch_delay(_index(spark, root).index)


def delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    """Landing delay of valid deliveries after block time, per chain and day."""
    return chain.delivery_lag(_index(spark, root).valid)


def check_parent_links(spark: SparkSession, root: str) -> DataFrame:
    """Per height above the checkpoint: does the latest valid delivery link to the one below?"""
    ix = _index(spark, root)
    return chain.check_parent_links(ix.valid, ix.checkpoints).drop("ckpt_number")


def contiguous_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Per chain: the linked run ready to index and the heights waiting behind a gap."""
    ix = _index(spark, root)
    return chain.contiguous_prefix(chain.check_parent_links(ix.valid, ix.checkpoints))


def canonical_chain_walk(spark: SparkSession, root: str) -> DataFrame:
    """The chain of parent links from each chain's highest valid delivery, with depth."""
    return chain.canonical_chain_walk(_index(spark, root).valid)

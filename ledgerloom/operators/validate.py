"""Validation of landed deliveries and the reports built on it.

A delivery can be indexed only if all three parts arrived, every value the
fact tables need is present and well formed, and every receipt and trace
names a transaction of its block.  The checks run as array expressions on
each row, with no explode and no shuffle, so validation costs one pass over
the payload.  The first failing check gives the delivery's ``error_kind``:

1. ``BlockFetchError`` / ``MissingBlock`` for the block, then the receipts,
   then the traces (an error text, or a null part without error text);
2. ``Malformed``: a required value is null, a quantity is not ``0x`` plus hex
   digits or does not fit its column (2**63, or 2**64 for gas prices), a byte
   string has a non-hex digit or an odd number of digits, or one block lists
   a transaction hash twice;
3. ``MissingTransaction``: a receipt or trace names a hash the block lacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import hex as hx

FETCH_ERROR = "BlockFetchError"
MISSING_BLOCK = "MissingBlock"
MALFORMED = "Malformed"
MISSING_TRANSACTION = "MissingTransaction"
ERROR_KINDS = (FETCH_ERROR, MISSING_BLOCK, MALFORMED, MISSING_TRANSACTION)


def _ok(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def _req_q(c: Column, bits: int = 63) -> Column:
    return _ok(hx.is_quantity(c, bits))


def _opt_q(c: Column, bits: int = 63) -> Column:
    return c.isNull() | _ok(hx.is_quantity(c, bits))


def _req_b(c: Column) -> Column:
    return _ok(hx.is_bytes(c))


def _opt_b(c: Column) -> Column:
    return c.isNull() | _ok(hx.is_bytes(c))


def _any_bad(arr: Column, ok) -> Column:
    """True when some element of ``arr`` fails ``ok``; a null array counts as empty."""
    return F.exists(F.coalesce(arr, F.array()), lambda x: ~ok(x))


def _header_ok(b: Column) -> Column:
    return (
        _req_q(b["number"])
        & _req_b(b["hash"])
        & _req_b(b["parentHash"])
        & _req_q(b["timestamp"])
        & _ok(hx.to_long(b["timestamp"]) <= 253402300799)
        & _req_q(b["gasUsed"])
        & _req_q(b["gasLimit"])
        & _req_b(b["transactionsRoot"])
        & _req_b(b["stateRoot"])
        & _req_b(b["receiptsRoot"])
        & _opt_q(b["size"])
    )


def _tx_format_ok(t: Column) -> Column:
    return _req_b(t["hash"]) & _opt_b(t["input"]) & _opt_q(t["nonce"]) & _opt_q(t["value"], 256)


def _tx_complete(t: Column) -> Column:
    return t["input"].isNotNull() & t["nonce"].isNotNull() & t["value"].isNotNull()


def _log_ok(lg: Column) -> Column:
    return (
        _req_q(lg["logIndex"])
        & _req_b(lg["transactionHash"])
        & _req_b(lg["address"])
        & _req_b(lg["data"])
        & ~_any_bad(lg["topics"], _req_b)
        & (F.size(F.coalesce(lg["topics"], F.array())) <= 4)
    )


def _receipt_ok(r: Column) -> Column:
    status = hx.to_long(r["status"])
    return (
        _req_b(r["transactionHash"])
        & _req_q(r["transactionIndex"])
        & _req_b(r["from"])
        & _opt_b(r["to"])
        & _req_q(r["effectiveGasPrice"], 64)
        & _req_q(r["gasUsed"])
        & _opt_b(r["contractAddress"])
        & _req_q(r["type"], 15)
        & (r["status"].isNull() | _ok(status.isin(0, 1)))
        & _opt_b(r["root"])
        & ~_any_bad(r["logs"], _log_ok)
    )


def _is_inner_call(f: Column) -> Column:
    return (
        _ok(F.size(f["traceAddress"]) > 0)
        & _ok(f["type"] == "call")
        & _ok(f["action"]["callType"] == "call")
    )


def _frame_ok(f: Column) -> Column:
    a = f["action"]
    formats = (
        _opt_b(a["from"]) & _opt_b(a["to"]) & _opt_b(a["input"]) & _opt_q(a["value"], 256)
    )
    needed = (
        a["from"].isNotNull() & a["to"].isNotNull() & a["input"].isNotNull() & a["value"].isNotNull()
    )
    return formats & (~_is_inner_call(f) | needed)


def _trace_ok(t: Column) -> Column:
    return _req_b(t["transactionHash"]) & ~_any_bad(t["trace"], _frame_ok)


def tx_hashes(block: Column) -> Column:
    """Lower-case hashes of a block's transactions."""
    return F.transform(F.coalesce(block["transactions"], F.array()), lambda t: F.lower(t["hash"]))


def receipt_hashes(receipts: Column) -> Column:
    return F.transform(F.coalesce(receipts, F.array()), lambda r: F.lower(r["transactionHash"]))


def trace_hashes(traces: Column) -> Column:
    return F.transform(F.coalesce(traces, F.array()), lambda t: F.lower(t["transactionHash"]))


def _malformed_detail(b: Column, receipts: Column, traces: Column) -> Column:
    txs = F.coalesce(b["transactions"], F.array())
    # Transactions that are malformed or incomplete; complete fields are needed
    # only for transactions that a receipt refers to.
    bad_format = F.exists(txs, lambda t: ~_tx_format_ok(t))
    incomplete = F.transform(F.filter(txs, lambda t: ~_tx_complete(t)), lambda t: F.lower(t["hash"]))
    return (
        F.when(~_header_ok(b), F.lit("malformed block header"))
        .when(bad_format, F.lit("malformed transaction"))
        .when(_any_bad(receipts, _receipt_ok), F.lit("malformed receipt or log"))
        .when(
            _ok(F.arrays_overlap(incomplete, receipt_hashes(receipts))),
            F.lit("transaction with receipt lacks input, nonce or value"),
        )
        .when(_any_bad(traces, _trace_ok), F.lit("malformed trace"))
    )


def _missing_tx_detail(b: Column, receipts: Column, traces: Column) -> Column:
    hashes = tx_hashes(b)
    lost_r = F.array_except(receipt_hashes(receipts), hashes)
    lost_t = F.array_except(trace_hashes(traces), hashes)
    return (
        F.when(
            F.size(lost_r) > 0,
            F.concat(F.lit("receipt names "), F.element_at(lost_r, 1), F.lit(" absent from block "), F.lower(b["hash"])),
        ).when(
            F.size(lost_t) > 0,
            F.concat(F.lit("trace names "), F.element_at(lost_t, 1), F.lit(" absent from block "), F.lower(b["hash"])),
        )
    )


def with_error_kind(deliveries: DataFrame) -> DataFrame:
    """Add ``error_kind`` and ``error_detail`` (both null for a valid delivery)."""
    b, r, t = F.col("block"), F.col("receipts"), F.col("traces")

    def verdict(kind: str, detail: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), detail.alias("detail"))

    # Each detail is computed once, as its own column: the checks run over
    # nested arrays in interpreted higher-order functions, and inside one
    # expression they would be evaluated once per reference.
    deliveries = deliveries.withColumn("__malformed", _malformed_detail(b, r, t)).withColumn(
        "__missing", _missing_tx_detail(b, r, t)
    )
    malformed, missing = F.col("__malformed"), F.col("__missing")
    outcome = (
        F.when(F.col("block_error").isNotNull(), verdict(FETCH_ERROR, F.col("block_error")))
        .when(b.isNull(), verdict(MISSING_BLOCK, F.lit("block is null")))
        .when(F.col("receipts_error").isNotNull(), verdict(FETCH_ERROR, F.col("receipts_error")))
        .when(r.isNull(), verdict(MISSING_BLOCK, F.lit("receipts are null")))
        .when(F.col("traces_error").isNotNull(), verdict(FETCH_ERROR, F.col("traces_error")))
        .when(t.isNull(), verdict(MISSING_BLOCK, F.lit("traces are null")))
        .otherwise(
            F.coalesce(
                F.when(malformed.isNotNull(), verdict(MALFORMED, malformed)),
                F.when(missing.isNotNull(), verdict(MISSING_TRANSACTION, missing)),
            )
        )
    )
    return (
        deliveries.withColumn("__verdict", outcome)
        .withColumn("error_kind", F.col("__verdict.kind"))
        .withColumn("error_detail", F.col("__verdict.detail"))
        .drop("__verdict", "__malformed", "__missing")
    )


def failures(checked: DataFrame) -> DataFrame:
    """validate_bundles: one row per failing delivery with its reason."""
    return checked.where(F.col("error_kind").isNotNull()).select(
        "chain_id", "seq", "number", "error_kind", "error_detail"
    )


def valid(checked: DataFrame) -> DataFrame:
    """Deliveries that passed every check."""
    return checked.where(F.col("error_kind").isNull()).drop("error_kind", "error_detail")


def fetch_error_rate(checked: DataFrame) -> DataFrame:
    """Per chain: deliveries, failures by kind and the share that failed."""
    k = F.col("error_kind")
    return checked.groupBy("chain_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(k == FETCH_ERROR).alias("fetch_errors"),
        F.count_if(k == MISSING_BLOCK).alias("missing"),
        F.count_if(k == MALFORMED).alias("malformed"),
        F.count_if(k == MISSING_TRANSACTION).alias("missing_transaction"),
        (F.count(k) / F.count(F.lit(1))).cast("double").alias("failure_share"),
    )


def duplicate_landings(bundles: DataFrame) -> DataFrame:
    """Sequence numbers landed more than once, and whether the copies are identical.

    Copies are compared through a SHA-256 of the whole row, so the shuffle
    carries one small value per row instead of the payload.
    """
    payload = [c for c in bundles.columns if c not in ("chain_id", "seq")]
    # JSON cuts times to milliseconds, so they are turned into text first.
    times = {name for name, kind in bundles.dtypes if kind.startswith("timestamp")}
    exact = [F.col(c).cast("string").alias(c) if c in times else F.col(c) for c in payload]
    full = F.sha2(F.to_json(F.struct(*exact)), 256)
    return (
        bundles.select("chain_id", "seq", "number", full.alias("h"))
        .groupBy("chain_id", "seq")
        .agg(
            F.min("number").alias("number"),
            F.count(F.lit(1)).alias("copies"),
            (F.countDistinct("h") == 1).alias("identical"),
        )
        .where(F.col("copies") > 1)
    )


def quarantine_summary(checked: DataFrame) -> DataFrame:
    """Per chain, UTC day of landing and error kind: failing deliveries and their seq range."""
    return (
        checked.where(F.col("error_kind").isNotNull())
        .groupBy("chain_id", F.to_date("received_at").alias("day"), "error_kind")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.countDistinct("number").alias("heights"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )

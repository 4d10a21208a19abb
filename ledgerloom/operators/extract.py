"""Flattening of valid deliveries into the rows of the four fact tables.

Every function takes deliveries (one row per ``(chain_id, seq)``) and returns
one row per block, transaction, log or trace frame.  Receipts are matched to
their transactions inside each row through a map keyed by the lower-case
transaction hash, so matching needs no explode-and-join shuffle and ignores
the order of either list.  Only the matched pairs are exploded, which keeps
the block's transaction list from being copied into every output row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import hex as hx

KEYS = ["chain_id", "seq"]


def extract_blocks(valid: DataFrame) -> DataFrame:
    """One typed header row per delivery; empty blocks included.

    Each root comes from its own field (the three are never swapped).
    """
    b = F.col("block")
    return valid.select(
        "chain_id",
        "seq",
        hx.to_long(b["number"]).alias("number"),
        hx.to_bytes(b["hash"]).alias("hash"),
        hx.seconds_to_timestamp(hx.to_long(b["timestamp"])).alias("timestamp"),
        hx.to_bytes(b["parentHash"]).alias("parent_hash"),
        hx.to_long(b["gasUsed"]).alias("gas_used"),
        hx.to_long(b["gasLimit"]).alias("gas_limit"),
        hx.to_bytes(b["transactionsRoot"]).alias("transactions_root"),
        hx.to_bytes(b["stateRoot"]).alias("state_root"),
        hx.to_bytes(b["receiptsRoot"]).alias("receipts_root"),
        hx.to_long(b["size"]).alias("size"),
    )


RECEIPT_FIELDS = [
    "transactionHash",
    "transactionIndex",
    "from",
    "to",
    "effectiveGasPrice",
    "gasUsed",
    "contractAddress",
    "type",
    "status",
    "root",
]


def _lower_hashes(path: str) -> Column:
    """Lower-case hashes from a field path such as ``block.transactions.hash`` (read alone)."""
    return F.transform(F.coalesce(F.col(path), F.array()), F.lower)


def matched_receipts(valid: DataFrame) -> DataFrame:
    """One row per receipt whose transaction is in the block: ``(chain_id, seq, block_number, r, tx)``.

    The needed fields are projected before anything is exploded, each as a
    field path, so the reader skips what is not used (the receipts' logs).
    """
    receipts = F.arrays_zip(*[F.col(f"receipts.{f}").alias(f) for f in RECEIPT_FIELDS])
    lean = valid.select(
        "chain_id",
        "seq",
        hx.to_long(F.col("block.number")).alias("block_number"),
        F.coalesce(F.col("block.transactions"), F.array()).alias("__txs"),
        F.coalesce(receipts, F.array()).alias("__rs"),
    )
    # A block that lists a transaction twice keeps its first entry: map keys must differ.
    hashes = F.transform(F.col("__txs"), lambda t: F.lower(t["hash"]))
    first = F.filter(F.col("__txs"), lambda t, i: F.array_position(hashes, F.lower(t["hash"])) == i + 1)
    txs = F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.col("__txs")).otherwise(first)
    txmap = F.map_from_arrays(F.transform(txs, lambda t: F.lower(t["hash"])), txs)
    pairs = F.filter(
        F.transform(
            F.col("__rs"),
            lambda r: F.struct(
                r.alias("r"), F.try_element_at(txmap, F.lower(r["transactionHash"])).alias("tx")
            ),
        ),
        lambda p: p["tx"].isNotNull(),
    )
    return lean.select(
        "chain_id",
        "seq",
        "block_number",
        F.explode(pairs).alias("p"),
    ).select("chain_id", "seq", "block_number", F.col("p.r").alias("r"), F.col("p.tx").alias("tx"))


def _status(r: Column) -> Column:
    code = hx.to_long(r["status"])
    return F.when(r["status"].isNotNull(), code == 1).otherwise(r["root"].isNotNull())


def extract_transactions(valid: DataFrame) -> DataFrame:
    """One row per matched receipt: receipt fields plus input, nonce and value of its transaction."""
    r, tx = F.col("r"), F.col("tx")
    return matched_receipts(valid).select(
        "chain_id",
        "seq",
        "block_number",
        hx.to_long(r["transactionIndex"]).alias("index"),
        hx.to_bytes(r["transactionHash"]).alias("hash"),
        hx.to_bytes(r["from"]).alias("from_address"),
        hx.to_bytes(r["to"]).alias("to_address"),
        hx.to_u64_decimal(r["effectiveGasPrice"]).alias("effective_gas_price"),
        hx.to_long(r["gasUsed"]).alias("gas_used"),
        hx.to_bytes(r["contractAddress"]).alias("contract_address"),
        hx.to_short(r["type"]).alias("type"),
        _status(r).alias("status"),
        hx.to_bytes(tx["input"]).alias("input"),
        hx.to_long(tx["nonce"]).alias("nonce"),
        hx.to_decimal_text(tx["value"]).alias("value"),
    )


def extract_logs(valid: DataFrame) -> DataFrame:
    """One row per log of a matched receipt; topics spread over four nullable columns.

    ``index`` is the node's own log index, not the position in the array.
    Only the transactions' hashes and the receipts' hashes and logs are read.
    """
    lean = valid.select(
        "chain_id",
        "seq",
        hx.to_long(F.col("block.number")).alias("block_number"),
        _lower_hashes("block.transactions.hash").alias("__h"),
        F.coalesce(
            F.arrays_zip(
                F.col("receipts.transactionHash").alias("tx"), F.col("receipts.logs").alias("logs")
            ),
            F.array(),
        ).alias("__rs"),
    )
    known = F.map_from_arrays(F.col("__h"), F.col("__h"))
    logs = F.flatten(
        F.transform(
            F.filter(F.col("__rs"), lambda r: F.map_contains_key(known, F.lower(r["tx"]))),
            lambda r: F.coalesce(r["logs"], F.array()),
        )
    )
    lg = F.col("lg")
    topics = lg["topics"]
    return lean.select(
        "chain_id",
        "seq",
        "block_number",
        F.explode(logs).alias("lg"),
    ).select(
        "chain_id",
        "seq",
        "block_number",
        hx.to_long(lg["logIndex"]).alias("index"),
        hx.to_bytes(lg["transactionHash"]).alias("transaction_hash"),
        hx.to_bytes(lg["address"]).alias("address"),
        *[hx.to_bytes(F.get(topics, i)).alias(f"topic{i}") for i in range(4)],
        hx.to_bytes(lg["data"]).alias("data"),
    )


def frames(valid: DataFrame) -> DataFrame:
    """flatten_traces before decoding: ``(chain_id, seq, block_number, tx_hash, f)`` per frame."""
    nested = F.flatten(
        F.transform(
            F.coalesce(F.col("traces"), F.array()),
            lambda t: F.transform(
                F.coalesce(t["trace"], F.array()),
                lambda f: F.struct(t["transactionHash"].alias("tx_hash"), f.alias("f")),
            ),
        )
    )
    lean = valid.select(
        "chain_id", "seq", hx.to_long(F.col("block.number")).alias("block_number"), "traces"
    )
    return lean.select(
        "chain_id",
        "seq",
        "block_number",
        F.explode(nested).alias("x"),
    ).select("chain_id", "seq", "block_number", F.col("x.tx_hash").alias("tx_hash"), F.col("x.f").alias("f"))


def flatten_traces(valid: DataFrame) -> DataFrame:
    """One row per call-trace frame, root frames and every frame type included."""
    f = F.col("f")
    a = f["action"]
    return frames(valid).select(
        "chain_id",
        "seq",
        "block_number",
        hx.to_bytes("tx_hash").alias("transaction_hash"),
        f["traceAddress"].alias("trace_address"),
        f["type"].alias("type"),
        a["callType"].alias("call_type"),
        hx.to_bytes(a["from"]).alias("from_address"),
        hx.to_bytes(a["to"]).alias("to_address"),
        hx.to_bytes(a["input"]).alias("input"),
        hx.to_decimal_text(a["value"]).alias("value"),
        f["error"].alias("error"),
    )


def inner_call_filter(f: Column) -> Column:
    """Frames below the root that are plain calls (not delegate, static or code calls, nor creates)."""
    return (
        (F.size(f["traceAddress"]) > 0)
        & (f["type"] == "call")
        & (f["action"]["callType"] == "call")
    )


def extract_inner_transactions(valid: DataFrame) -> DataFrame:
    """Plain calls below the root; zero-value and failed ones kept, error is the frame's own."""
    f = F.col("f")
    a = f["action"]
    return (
        frames(valid)
        .where(inner_call_filter(f))
        .select(
            "chain_id",
            "seq",
            "block_number",
            hx.to_bytes("tx_hash").alias("parent_transaction_hash"),
            hx.to_bytes(a["from"]).alias("from_address"),
            hx.to_bytes(a["to"]).alias("to_address"),
            hx.to_bytes(a["input"]).alias("input"),
            hx.to_decimal_text(a["value"]).alias("value"),
            F.encode(f["error"], "UTF-8").alias("error"),
            F.array_join(F.transform(f["traceAddress"], lambda i: i.cast("string")), ",").alias("trace_index"),
        )
    )


def complete_deliveries(deliveries: DataFrame, need_traces: bool) -> DataFrame:
    """Deliveries whose parts are present with no error text."""
    cond = (
        F.col("block").isNotNull()
        & F.col("receipts").isNotNull()
        & F.col("block_error").isNull()
        & F.col("receipts_error").isNull()
        & F.col("traces_error").isNull()
    )
    if need_traces:
        cond = cond & F.col("traces").isNotNull()
    return deliveries.where(cond)


def missing_receipts(deliveries: DataFrame) -> DataFrame:
    """Transactions with no receipt in their delivery; they are left out of the tables.

    The set difference is hash based; positions are looked up only for the
    (rare) transactions it returns.
    """
    d = complete_deliveries(deliveries, need_traces=False)
    hashes = _lower_hashes("block.transactions.hash")
    rset = _lower_hashes("receipts.transactionHash")
    lost = F.filter(F.array_except(hashes, rset), lambda h: h.isNotNull())
    return (
        d.select("chain_id", "seq", "number", hashes.alias("__h"), lost.alias("__lost"))
        .select("chain_id", "seq", "number", "__h", F.explode("__lost").alias("transaction_hash"))
        .select(
            "chain_id",
            "seq",
            "number",
            "transaction_hash",
            (F.array_position("__h", F.col("transaction_hash")) - 1).alias("position"),
        )
    )


def unmatched_receipts(deliveries: DataFrame) -> DataFrame:
    """Receipts or traces naming a transaction hash their block does not contain."""
    d = complete_deliveries(deliveries, need_traces=True)
    txs = _lower_hashes("block.transactions.hash")
    lost_r = F.array_except(_lower_hashes("receipts.transactionHash"), txs)
    lost_t = F.array_except(_lower_hashes("traces.transactionHash"), txs)
    tagged = F.concat(
        F.transform(lost_r, lambda h: F.struct(h.alias("h"), F.lit("receipt").alias("source"))),
        F.transform(lost_t, lambda h: F.struct(h.alias("h"), F.lit("trace").alias("source"))),
    )
    return d.select(
        "chain_id", "seq", "number", F.lower(F.col("block.hash")).alias("block_hash"), F.explode(tagged).alias("x")
    ).select(
        "chain_id",
        "seq",
        "number",
        "block_hash",
        F.col("x.h").alias("transaction_hash"),
        F.col("x.source").alias("source"),
    )

"""Reports over indexed blocks: the blocks kept by the indexing plan and their rows.

Each function takes the kept blocks and the fact rows of their deliveries
(one delivery per kept block) and aggregates them.  Per-block counts are
grouped on ``(chain_id, seq)``, which is how the kept payload is already
partitioned, so they add no shuffle; wider groupings (chain and day, chain
and address) combine partially on the map side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import bignum
from ledgerloom.functions import hex as hx
from ledgerloom.operators import ordering

KEYS = ["chain_id", "seq"]


def _zero():
    return F.lit(0).cast("bigint")


def per_block_counts(rows: dict[str, DataFrame]) -> DataFrame:
    """Per kept delivery: transactions, failed, logs, inner calls and exact fees (as limbs)."""
    txs = _tx_counts(rows["transactions"])
    logs = rows["logs"].groupBy(*KEYS).agg(F.count(F.lit(1)).alias("logs"))
    inner = rows["inner_transactions"].groupBy(*KEYS).agg(F.count(F.lit(1)).alias("inner_calls"))
    return (
        rows["blocks"]
        .join(txs, KEYS, "left")
        .join(logs, KEYS, "left")
        .join(inner, KEYS, "left")
    )


def _tx_counts(txs: DataFrame) -> DataFrame:
    limbs = bignum.with_limbs(bignum.fee_limbs(F.col("gas_used"), F.col("effective_gas_price")), "fee")
    return (
        txs.select(*KEYS, "status", *limbs)
        .groupBy(*KEYS)
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(~F.col("status")).alias("failed"),
            *bignum.sum_limbs("fee", bignum.FEE_LIMBS),
        )
    )


def block_activity_summary(kept: DataFrame, rows: dict[str, DataFrame]) -> DataFrame:
    """Per kept block: transactions, failures, logs, inner calls, header gas and exact fees."""
    counts = per_block_counts(rows)
    return kept.select("chain_id", "number", "seq").join(counts.drop("number"), KEYS, "left").select(
        "chain_id",
        "number",
        F.coalesce("transactions", _zero()).alias("transactions"),
        F.coalesce("failed", _zero()).alias("failed"),
        F.coalesce("logs", _zero()).alias("logs"),
        F.coalesce("inner_calls", _zero()).alias("inner_calls"),
        F.col("gas_used"),
        bignum.limbs_text("fee", bignum.FEE_LIMBS).alias("fees_wei"),
    )


def _day_counts(kept: DataFrame, rows: dict[str, DataFrame]) -> DataFrame:
    counts = per_block_counts(rows)
    return kept.select("chain_id", "seq", "timestamp").join(counts.drop("timestamp", "number"), KEYS, "left")


def chain_daily_activity(kept: DataFrame, rows: dict[str, DataFrame]) -> DataFrame:
    """Per chain and UTC day: kept blocks, empty ones, transactions, failures, logs, inner calls, gas."""
    d = _day_counts(kept, rows)
    tx = F.coalesce("transactions", _zero())
    return d.groupBy("chain_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count_if(tx == 0).alias("empty_blocks"),
        F.sum(tx).cast("bigint").alias("transactions"),
        F.sum(F.coalesce("failed", _zero())).cast("bigint").alias("failed"),
        F.sum(F.coalesce("logs", _zero())).cast("bigint").alias("logs"),
        F.sum(F.coalesce("inner_calls", _zero())).cast("bigint").alias("inner_calls"),
        F.sum("gas_used").cast("bigint").alias("gas_used"),
    )


def _split(c) -> F.Column:
    """A sub-group key for two-level top-k: 64 hash slices of a column."""
    return F.pmod(F.xxhash64(c), F.lit(64))


def top_log_emitters(logs: DataFrame, k: int = 10) -> DataFrame:
    """The contracts with the ``k`` largest log counts per chain (dense rank, ties kept)."""
    counts = logs.groupBy("chain_id", "address").agg(F.count(F.lit(1)).alias("logs"))
    # The k-th largest distinct count per chain bounds the result; distinct
    # counts per chain are few, so ranking them is cheap.
    levels = counts.select("chain_id", "logs").distinct()
    ranked = levels.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("chain_id").orderBy(F.desc("logs")))
    ).where(F.col("rank") <= k)
    return counts.join(ranked, ["chain_id", "logs"]).select(
        "chain_id", hx.hex_text("address").alias("address"), "logs", F.col("rank").cast("int").alias("rank")
    )


def event_signature_counts(logs: DataFrame) -> DataFrame:
    """Per chain and first topic: logs, distinct emitters, first and last block."""
    return (
        logs.where(F.col("topic0").isNotNull())
        .groupBy("chain_id", "topic0")
        .agg(
            F.count(F.lit(1)).alias("logs"),
            F.countDistinct("address").alias("emitters"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )
        .select("chain_id", hx.hex_text("topic0").alias("topic0"), "logs", "emitters", "first_block", "last_block")
    )


def failed_tx_share_by_contract(txs: DataFrame, min_transactions: int = 20) -> DataFrame:
    """Per chain and called contract with enough traffic: transactions, failures, share and gas."""
    return (
        txs.where(F.col("to_address").isNotNull())
        .groupBy("chain_id", "to_address")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(~F.col("status")).alias("failed"),
            F.sum("gas_used").cast("bigint").alias("gas_used"),
        )
        .where(F.col("transactions") >= min_transactions)
        .select(
            "chain_id",
            hx.hex_text("to_address").alias("to_address"),
            "transactions",
            "failed",
            (F.col("failed") / F.col("transactions")).cast("double").alias("failed_share"),
            "gas_used",
        )
    )


def contract_creations(txs: DataFrame) -> DataFrame:
    """Transactions that created a contract: address, creator, block, init code size, success."""
    return txs.where(F.col("contract_address").isNotNull()).select(
        "chain_id",
        hx.hex_text("contract_address").alias("contract_address"),
        hx.hex_text("from_address").alias("creator"),
        "block_number",
        hx.hex_text("hash").alias("transaction_hash"),
        F.length("input").cast("bigint").alias("input_bytes"),
        F.col("status").alias("succeeded"),
    )


DEPOSIT_TYPE = 126


def gas_price_quantiles(txs: DataFrame, times: DataFrame) -> DataFrame:
    """Per chain and hour: transactions and approximate p50, p90, p99 gas price (deposits excluded).

    The sketch works in double; each returned quantile is snapped to the
    smallest actual price at or above the sketch's value, so every result is
    a real price of the group and exact in DECIMAL(20,0).
    """
    t = (
        txs.where(F.col("type") != DEPOSIT_TYPE)
        .join(times, KEYS)
        .select("chain_id", F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour"), "effective_gas_price")
        .withColumn("px", F.col("effective_gas_price").cast("double"))
    )
    sketch = t.groupBy("chain_id", "hour").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.percentile_approx("px", [0.5, 0.9, 0.99], 10000).alias("q"),
    )
    snapped = (
        t.join(sketch.select("chain_id", "hour", "q"), ["chain_id", "hour"])
        .groupBy("chain_id", "hour")
        .agg(
            *[
                F.min(F.when(F.col("px") >= F.col("q")[i], F.col("effective_gas_price"))).alias(name)
                for i, name in enumerate(["p50", "p90", "p99"])
            ]
        )
    )
    return sketch.drop("q").join(snapped, ["chain_id", "hour"]).select(
        "chain_id",
        "hour",
        "transactions",
        *[F.col(n).cast("decimal(20,0)").alias(n) for n in ("p50", "p90", "p99")],
    )


def distinct_senders_approx(txs: DataFrame, times: DataFrame) -> DataFrame:
    """Per chain and UTC day: exact transactions and approximate distinct senders (HyperLogLog++)."""
    return (
        txs.join(times, KEYS)
        .groupBy("chain_id", F.to_date("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.approx_count_distinct("from_address", 0.01).alias("senders"),
        )
    )


def value_transferred_totals(txs: DataFrame, inner: DataFrame, kept: DataFrame) -> DataFrame:
    """Per chain and UTC day: exact value moved by successful transactions and by error-free inner calls."""
    days = kept.select("chain_id", "seq", F.to_date("timestamp").alias("day"))
    n = bignum.AMOUNT_LIMBS
    tx = (
        txs.join(days, KEYS)
        .select(
            "chain_id",
            "day",
            *bignum.with_limbs(
                bignum.text_limbs(F.when(F.col("status"), F.col("value")), n), "tx"
            ),
            (F.col("value") != "0").alias("valued"),
        )
        .groupBy("chain_id", "day")
        .agg(*bignum.sum_limbs("tx", n), F.count_if("valued").alias("valued_transactions"))
    )
    inn = (
        inner.where(F.col("error").isNull())
        .join(days, KEYS)
        .select("chain_id", "day", *bignum.with_limbs(bignum.text_limbs(F.col("value"), n), "in"))
        .groupBy("chain_id", "day")
        .agg(*bignum.sum_limbs("in", n))
    )
    all_days = days.select("chain_id", "day").distinct()
    return (
        all_days.join(tx, ["chain_id", "day"], "left")
        .join(inn, ["chain_id", "day"], "left")
        .select(
            "chain_id",
            "day",
            bignum.limbs_text("tx", n).alias("tx_value"),
            bignum.limbs_text("in", n).alias("inner_value"),
            F.coalesce("valued_transactions", _zero()).alias("valued_transactions"),
        )
    )


def call_depth_histogram(frames: DataFrame) -> DataFrame:
    """Per chain, call depth, frame type and call type: frames and failed frames."""
    return (
        frames.select(
            "chain_id",
            F.coalesce(F.size("trace_address"), F.lit(0)).cast("int").alias("depth"),
            "type",
            "call_type",
            "error",
        )
        .groupBy("chain_id", "depth", "type", "call_type")
        .agg(F.count(F.lit(1)).alias("frames"), F.count("error").alias("failed"))
    )


def block_interval_stats(kept: DataFrame) -> DataFrame:
    """Per chain: intervals between consecutive kept heights, mean, min, max and zero intervals."""
    cur = kept.select("chain_id", "number", "timestamp")
    prev = kept.select("chain_id", (F.col("number") + 1).alias("number"), F.col("timestamp").alias("prev_ts"))
    iv = cur.join(prev, ["chain_id", "number"]).select(
        "chain_id", F.timestamp_diff("SECOND", F.col("prev_ts"), F.col("timestamp")).alias("iv")
    )
    return iv.groupBy("chain_id").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.avg("iv").cast("double").alias("mean_seconds"),
        F.min("iv").cast("bigint").alias("min_seconds"),
        F.max("iv").cast("bigint").alias("max_seconds"),
        F.count_if(F.col("iv") == 0).alias("zero_intervals"),
    )


def busiest_blocks(kept: DataFrame, rows: dict[str, DataFrame], k: int = 5) -> DataFrame:
    """The ``k`` kept blocks with the most transactions per chain (ties: lower height first)."""
    counts = per_block_counts(rows)
    b = kept.select("chain_id", "number", "seq").join(counts.drop("number"), KEYS, "left").select(
        "chain_id", "number", F.coalesce("transactions", _zero()).alias("transactions"), "gas_used"
    )
    order = [F.desc("transactions"), F.asc("number")]
    top = ordering.top_k(b, ["chain_id"], order, k, "rank", _split("number"))
    return top.select("chain_id", F.col("rank").cast("int").alias("rank"), "number", "transactions", "gas_used")


def sender_activity_top(txs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most active senders per chain (deposits excluded) with nonce range and exact fees."""
    limbs = bignum.with_limbs(bignum.fee_limbs(F.col("gas_used"), F.col("effective_gas_price")), "fee")
    per = (
        txs.where(F.col("type") != DEPOSIT_TYPE)
        .select("chain_id", hx.hex_text("from_address").alias("sender"), "nonce", *limbs)
        .groupBy("chain_id", "sender")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.min("nonce").alias("min_nonce"),
            F.max("nonce").alias("max_nonce"),
            *bignum.sum_limbs("fee", bignum.FEE_LIMBS),
        )
    )
    order = [F.desc("transactions"), F.asc("sender")]
    top = ordering.top_k(per, ["chain_id"], order, k, "__rank", _split("sender"))
    return top.select(
        "chain_id",
        "sender",
        "transactions",
        "min_nonce",
        "max_nonce",
        bignum.limbs_text("fee", bignum.FEE_LIMBS).alias("fees_wei"),
    )


def value_flow_edges(inner: DataFrame) -> DataFrame:
    """Per chain and (from, to): successful non-zero inner calls and their exact total value."""
    n = bignum.AMOUNT_LIMBS
    return (
        inner.where(F.col("error").isNull() & (F.col("value") != "0"))
        .select(
            "chain_id",
            hx.hex_text("from_address").alias("from_address"),
            hx.hex_text("to_address").alias("to_address"),
            *bignum.with_limbs(bignum.text_limbs(F.col("value"), n), "v"),
        )
        .groupBy("chain_id", "from_address", "to_address")
        .agg(F.count(F.lit(1)).alias("calls"), *bignum.sum_limbs("v", n))
        .select("chain_id", "from_address", "to_address", "calls", bignum.limbs_text("v", n).alias("value"))
    )


def address_first_seen(txs: DataFrame, logs: DataFrame) -> DataFrame:
    """Per chain and address: first and last kept block where it appears, and its appearances."""
    seen = (
        txs.select("chain_id", "block_number", F.col("from_address").alias("a"))
        .unionByName(
            txs.where(F.col("to_address").isNotNull()).select(
                "chain_id", "block_number", F.col("to_address").alias("a")
            )
        )
        .unionByName(logs.select("chain_id", "block_number", F.col("address").alias("a")))
    )
    return (
        seen.groupBy("chain_id", "a")
        .agg(
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
            F.count(F.lit(1)).alias("appearances"),
        )
        .select("chain_id", hx.hex_text("a").alias("address"), "first_block", "last_block", "appearances")
    )

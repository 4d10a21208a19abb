"""Who gained and lost what: native value, fees and tokens per address, and where value went.

Amounts are summed exactly as limbs (:mod:`ledgerloom.functions.bignum`).  Every move is
split into a row for each side before it is summed, so a busy address is combined
map-side like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import bignum
from ledgerloom.functions import hex as hx
from ledgerloom.operators.extract import inner_call_filter

N = bignum.AMOUNT_LIMBS


def lasting_calls(bundles: DataFrame) -> DataFrame:
    """Value sent by plain inner calls: ``chain_id, block_number, from_address, to_address, value``.

    A failed call undoes everything below it, so a call counts only if neither it nor any
    call above it in its trace has an error.
    """
    root = F.array().cast("array<int>")
    failed = F.transform(
        F.filter("trace.trace", lambda f: f["error"].isNotNull()), lambda f: F.coalesce(f["traceAddress"], root)
    )
    f = F.col("f")
    undone = F.exists("failed", lambda path: F.slice(f["traceAddress"], F.lit(1), F.size(path)) == path)
    return (
        bundles.select("chain_id", hx.to_long(F.col("block.number")).alias("block_number"), F.explode("traces").alias("trace"))
        .select("chain_id", "block_number", failed.alias("failed"), F.explode("trace.trace").alias("f"))
        .where(inner_call_filter(f) & ~undone)
        .select(
            "chain_id",
            "block_number",
            F.lower(f["action"]["from"]).alias("from_address"),
            F.lower(f["action"]["to"]).alias("to_address"),
            hx.to_decimal_text(f["action"]["value"]).alias("value"),
        )
    )


def value_moves(transactions: DataFrame, bundles: DataFrame) -> DataFrame:
    """Every non-zero move of native value, by successful transactions and lasting inner calls."""
    receiver = F.coalesce("to_address", "contract_address")
    sent = transactions.where("status").select(
        "chain_id",
        "block_number",
        hx.hex_text("from_address").alias("from_address"),
        hx.hex_text(receiver).alias("to_address"),
        "value",
    )
    moves = sent.unionByName(lasting_calls(bundles))
    return moves.where("value != '0' and from_address is not null and to_address is not null")


def _sides(moves: DataFrame, *keys: str) -> DataFrame:
    """A row for the sender and one for the receiver of each move, with the amount's limbs on its side."""
    limbs = bignum.text_limbs(F.col("value"), N)
    zeros = [F.lit(0).cast("bigint")] * N

    def side(address: str, sent: bool) -> DataFrame:
        out, into = (limbs, zeros) if sent else (zeros, limbs)
        return moves.select(*keys, F.col(address).alias("address"), *bignum.with_limbs(into, "r"), *bignum.with_limbs(out, "s"))

    return side("from_address", True).unionByName(side("to_address", False))


def native_balance_changes(moves: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per chain and address: exact value received and sent, fees paid, and the net of them."""
    fees = transactions.select(
        "chain_id",
        hx.hex_text("from_address").alias("address"),
        *bignum.with_limbs(bignum.fee_limbs(F.col("gas_used"), F.col("effective_gas_price")), "f"),
    )
    sums = [part for prefix, n in (("r", N), ("s", N), ("f", bignum.FEE_LIMBS)) for part in bignum.sum_limbs(prefix, n)]
    both = _sides(moves, "chain_id").unionByName(fees, allowMissingColumns=True).groupBy("chain_id", "address").agg(*sums)
    parts = (bignum.limb_columns("r", N), bignum.limb_columns("s", N), bignum.limb_columns("f", bignum.FEE_LIMBS, N))
    return both.select(
        "chain_id",
        "address",
        bignum.limbs_text("r", N).alias("received"),
        bignum.limbs_text("s", N).alias("sent"),
        bignum.limbs_text("f", bignum.FEE_LIMBS).alias("fees"),
        bignum.signed_text([r - s - f for r, s, f in zip(*parts, strict=True)]).alias("net"),
    ).where("received != '0' or sent != '0' or fees != '0'")


def transfer_shaped(logs: DataFrame) -> DataFrame:
    """Logs with three topics and data of 32 bytes each, as those of token transfers."""
    full = [F.octet_length(c) == 32 for c in ("topic0", "topic1", "topic2", "data")]
    return logs.where(full[0] & full[1] & full[2] & full[3] & F.col("topic3").isNull())


def token_balance_changes(logs: DataFrame, signature: bytes | None = None) -> DataFrame:
    """Per chain, token and holder: transfers, exact amounts received and sent, and the net.

    ``signature`` is the transfer event's first topic, by default the most frequent one
    among logs of the right shape (the lowest of equally frequent ones).
    """
    shaped = transfer_shaped(logs)
    if signature is None:
        topics = shaped.groupBy("topic0").count().orderBy(F.desc("count"), "topic0").first()
        signature = bytes(topics["topic0"]) if topics else b""

    def holder(topic: str) -> Column:
        return hx.hex_text(F.substring(topic, 13, 20))

    transfers = shaped.where(F.col("topic0") == F.lit(signature)).select(
        "chain_id",
        hx.hex_text("address").alias("token"),
        holder("topic1").alias("from_address"),
        holder("topic2").alias("to_address"),
        hx.to_decimal_text(hx.hex_text("data")).alias("value"),
    )
    # A transfer to oneself counts once, on the sender's side.
    counted = transfers.select("*", (F.col("from_address") != F.col("to_address")).alias("two"))
    sides = _sides(counted, "chain_id", "token")
    own = counted.groupBy("chain_id", "token", F.col("from_address").alias("address")).agg(F.count(F.lit(1)).alias("n"))
    other = counted.where("two").groupBy("chain_id", "token", F.col("to_address").alias("address")).agg(F.count(F.lit(1)).alias("n"))
    sums = [*bignum.sum_limbs("r", N), *bignum.sum_limbs("s", N), F.sum("n").alias("transfers")]
    both = sides.unionByName(own.unionByName(other), allowMissingColumns=True).groupBy("chain_id", "token", "address").agg(*sums)
    parts = zip(bignum.limb_columns("r", N), bignum.limb_columns("s", N), strict=True)
    return both.select(
        "chain_id",
        "token",
        F.col("address").alias("holder"),
        "transfers",
        bignum.limbs_text("r", N).alias("received"),
        bignum.limbs_text("s", N).alias("sent"),
        bignum.signed_text([r - s for r, s in parts]).alias("net"),
    )


def largest_senders(moves: DataFrame) -> DataFrame:
    """Per chain the address that sent most, the lowest of equal ones: ``chain_id, address``."""
    sent = moves.select("chain_id", F.col("from_address").alias("address"), *bignum.with_limbs(bignum.text_limbs(F.col("value"), N), "s"))
    sent = sent.groupBy("chain_id", "address").agg(*bignum.sum_limbs("s", N))
    total = bignum.limbs_text("s", N)
    sent = sent.select("chain_id", "address", F.struct(F.length(total).alias("digits"), total.alias("text")).alias("sent"))
    most = sent.groupBy("chain_id").agg(F.max("sent").alias("sent"))
    return sent.join(most, ["chain_id", "sent"]).groupBy("chain_id").agg(F.min("address").alias("address"))


def trace_funds(moves: DataFrame, starts: DataFrame) -> DataFrame:
    """Every address that value from a chain's start address can have reached, and when first.

    ``starts`` has one ``address`` per chain.  An address is reached in the lowest block in
    which one reached by then sends it value.  Each round follows only the addresses that
    were reached earlier than known before, until there are none; rounds are as many as
    the longest chain of such steps.
    """
    edges = moves.select("chain_id", "from_address", "to_address", "block_number").distinct().checkpoint()
    sender = F.col("from_address").alias("address")
    first = edges.select("chain_id", sender, "block_number").join(starts, ["chain_id", "address"])
    reached = first.groupBy("chain_id", "address").agg(F.min("block_number").alias("first_block")).checkpoint()
    begun, newly = reached.select("chain_id", F.col("address").alias("start")), reached
    while not newly.isEmpty():
        ahead = newly.withColumnRenamed("address", "from_address").join(edges, ["chain_id", "from_address"])
        found = (
            ahead.where("block_number >= first_block")
            .groupBy("chain_id", F.col("to_address").alias("address"))
            .agg(F.min("block_number").alias("found"))
        )
        newly = (
            found.join(reached, ["chain_id", "address"], "left")
            .where("first_block is null or found < first_block")
            .select("chain_id", "address", F.col("found").alias("first_block"))
            .checkpoint()
        )
        reached = reached.union(newly).groupBy("chain_id", "address").agg(F.min("first_block").alias("first_block")).checkpoint()
    senders = reached.withColumnRenamed("address", "from_address")
    received = (
        moves.join(senders, ["chain_id", "from_address"])
        .where("block_number >= first_block")
        .select("chain_id", F.col("to_address").alias("address"), *bignum.with_limbs(bignum.text_limbs(F.col("value"), N), "r"))
        .groupBy("chain_id", "address")
        .agg(*bignum.sum_limbs("r", N))
    )
    return (
        reached.join(received, ["chain_id", "address"], "left")
        .join(begun, "chain_id")
        .select("chain_id", "address", "first_block", (F.col("address") == F.col("start")).alias("is_start"), bignum.limbs_text("r", N).alias("received"))
    )

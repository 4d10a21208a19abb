"""Sequencing against a direct, one-delivery-at-a-time simulation of the replay rule.

Many random chains (forks, repeats, late and early deliveries, with and
without a checkpoint) run through the Spark fold in one job; each chain's
change log and kept blocks must equal the simulation's.
"""

import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import sequencing
from plain_model import simulate


def random_chain(rng, chain_id):
    length = rng.randint(3, 25)

    # Made-up short hashes for the test: chain, height and a fork letter.
    def hsh(n, v):
        return f"0x{chain_id:04x}{n:04x}{v}"

    deliveries = []
    seq = 0
    heights = list(range(length))
    rng.shuffle(heights)
    # Mostly in order with some shuffling, forks, repeats and wrong parents.
    order = sorted(heights, key=lambda n: n + rng.randint(-3, 3))
    for n in order:
        for _ in range(rng.choice([1, 1, 1, 2])):
            v = rng.choice("aaaab")
            pv = rng.choice("aaaab")
            parent = hsh(n - 1, pv) if n > 0 else "0x" + "0" * 8
            deliveries.append((seq, n, hsh(n, v), parent))
            seq += 1
        if rng.random() < 0.15 and deliveries:
            s, n2, h2, p2 = rng.choice(deliveries)
            deliveries.append((seq, n2, h2, p2))
            seq += 1
    if rng.random() < 0.2 and length > 3:
        # A height that is never delivered: later heights wait for good.
        lost = rng.randint(1, length - 1)
        deliveries = [d for d in deliveries if d[1] != lost]
    checkpoint = None
    if rng.random() < 0.4 and length > 4:
        c = rng.randint(0, length // 2)
        checkpoint = (c, hsh(c, "a"))
    return deliveries, checkpoint


@pytest.mark.parametrize("width", [1, 4, sequencing.STRETCH])
def test_fold_matches_simulation(spark, width):
    rng = random.Random(11)
    chains = {cid: random_chain(rng, cid) for cid in range(1, 121)}
    head_rows, cp_rows = [], []
    for cid, (deliveries, checkpoint) in chains.items():
        head_rows += [(cid, s, n, h, p) for s, n, h, p in deliveries]
        if checkpoint is not None:
            # An older, lower commit first: only the latest commit counts.
            cp_rows.append((cid, 0, "0x" + "f" * 8, None, 1))
            cp_rows.append((cid, checkpoint[0], checkpoint[1], None, 2))
    heads = spark.createDataFrame(
        head_rows, "chain_id BIGINT, seq BIGINT, number BIGINT, hash STRING, parent_hash STRING"
    )
    checkpoints = spark.createDataFrame(
        cp_rows, "chain_id BIGINT, block_number BIGINT, block_hash STRING, last_updated_at TIMESTAMP_NTZ, commit_seq BIGINT"
    )
    changes = sequencing.change_log_from_arrivals(sequencing.arrivals_from_heads(heads, checkpoints), width)
    changes = changes.cache()
    log = {}
    for r in sequencing.sequence_blocks(changes).collect():
        log.setdefault(r["chain_id"], []).append(
            (r["change_seq"], (r["kind"], r["seq"], r["number"], r["hash"], r["parent_hash"]))
        )
    kept = {}
    for r in sequencing.kept_blocks(changes).collect():
        kept.setdefault(r["chain_id"], {})[r["number"]] = r["hash"]
    ignored = {}
    for r in sequencing.drop_tip_repeats(changes).collect():
        ignored.setdefault(r["chain_id"], []).append((r["seq"], r["number"], r["hash"]))
    removed = {}
    for r in changes.where("kind = 'reorg'").orderBy("chain_id", "change_seq").collect():
        removed.setdefault(r["chain_id"], []).append(r["removed"])
    depth = {r["chain_id"]: tuple(r)[1:] for r in sequencing.reorg_depth_stats(changes).collect()}
    anchors = {}
    for r in sequencing.reorg_anchors(changes, heads).collect():
        anchors.setdefault(r["chain_id"], []).append((r["number"], r["our_hash"], r["node_hash"], r["deeper"]))
    for cid, (deliveries, checkpoint) in chains.items():
        extras = {}
        want_changes, want_kept = simulate(deliveries, checkpoint, extras)
        assert sorted(ignored.get(cid, [])) == sorted(extras["ignored"]), cid
        assert removed.get(cid, []) == extras["removed"], cid
        want_anchors = []
        for kind, seq, number, _, tip_hash in want_changes:
            if kind != "reorg" or number == 0:
                continue
            below = [d for d in deliveries if d[1] == number - 1 and d[0] < seq]
            node = max(below)[2] if below else None
            deeper = None if node is None else (tip_hash is not None and tip_hash != node)
            want_anchors.append((number, tip_hash, node, deeper))
        assert sorted(anchors.get(cid, []), key=repr) == sorted(want_anchors, key=repr), cid
        r = extras["removed"]
        assert depth.get(cid) == ((len(r), sum(r), max(r), r.count(0)) if r else None), cid
        got = [c for _, c in sorted(log.get(cid, []))]
        assert [i for i, _ in sorted(log.get(cid, []))] == list(range(len(got)))
        assert got == want_changes, cid
        assert kept.get(cid, {}) == want_kept, cid


def test_a_busy_chain_is_replayed_in_many_stretches(spark):
    """One chain, delivered out of order by up to 200 places; early heights have a losing block, too."""
    delay = F.pmod(F.xxhash64("id"), F.lit(400))
    place = F.col("id") * 2 + delay
    chain = spark.range(200_000).select(
        F.lit(7).cast("long").alias("chain_id"), (place * 200_000 + F.col("id")).alias("seq"), F.col("id").alias("number"),
        F.concat(F.lit("0x"), F.hex("id")).alias("hash"), F.concat(F.lit("0x"), F.hex(F.col("id") - 1)).alias("parent_hash"),
        delay.alias("delay"),
    )
    rivals = chain.where("delay < 20").withColumn("seq", F.col("seq") - 1).withColumn("hash", F.concat("hash", F.lit("f")))
    none = spark.createDataFrame([], "chain_id BIGINT, block_number BIGINT, block_hash STRING, last_updated_at TIMESTAMP_NTZ, commit_seq BIGINT")
    arrivals = sequencing.arrivals_from_heads(chain.union(rivals), none)
    sizes = sequencing.with_stretches(arrivals, 5_000).groupBy("stretch").count().collect()
    assert len(sizes) >= 40 and max(r["count"] for r in sizes) < 11_000
    kept = sequencing.kept_blocks(sequencing.change_log_from_arrivals(arrivals, 5_000))
    assert kept.join(chain, ["chain_id", "number", "seq", "hash"]).count() == kept.count() == 200_000

"""Sequencing activity and the quarantine summary against plain-Python versions."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerloom.plans import delivery_reports, sequence_reports
from plain_model import error_kind, load, simulate, to_int


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_quarantine_summary(spark, root):
    groups = defaultdict(list)
    for d in load(root):
        kind = error_kind(d)
        if kind is not None:
            groups[(d["chain_id"], d["received_at"].date(), kind)].append(d)
    want = sorted(
        (c, day, k, len(ds), len({d["number"] for d in ds}), min(d["seq"] for d in ds), max(d["seq"] for d in ds))
        for (c, day, k), ds in groups.items()
    )
    got = sorted(tuple(r) for r in delivery_reports.quarantine_summary(spark, root).collect())
    assert got == want


def test_sequencing_activity(spark, root):
    cps = {}
    for r in pq.read_table(os.path.join(root, "checkpoints.parquet")).to_pylist():
        if r["chain_id"] not in cps or r["commit_seq"] > cps[r["chain_id"]]["commit_seq"]:
            cps[r["chain_id"]] = r
    landed, by_chain = {}, defaultdict(list)
    for d in load(root):
        if error_kind(d) is not None:
            continue
        b = d["block"]
        number = to_int(b["number"])
        cp = cps.get(d["chain_id"])
        if cp is not None and number <= cp["block_number"]:
            continue
        landed[(d["chain_id"], d["seq"])] = d["received_at"].replace(minute=0, second=0, microsecond=0)
        by_chain[d["chain_id"]].append((d["seq"], number, b["hash"].lower(), b["parentHash"].lower()))
    counts = defaultdict(lambda: [0, 0, 0, 0, 0])
    for (chain, seq), hour in landed.items():
        counts[(chain, hour)][0] += 1
    column = {"block": 1, "reject": 2, "reorg": 3}
    for chain, deliveries in by_chain.items():
        cp = cps.get(chain)
        extras = {}
        changes, _ = simulate(deliveries, (cp["block_number"], cp["block_hash"].lower()) if cp else None, extras)
        for kind, seq, *_ in changes:
            counts[(chain, landed[(chain, seq)])][column[kind]] += 1
        for seq, _, _ in extras["ignored"]:
            counts[(chain, landed[(chain, seq)])][4] += 1
    want = sorted((c, h, *v) for (c, h), v in counts.items())
    got = sorted(tuple(r) for r in sequence_reports.sequencing_activity(spark, root).collect())
    assert got == want

"""The batch job and the reports over indexed blocks against plain-Python versions."""

import os
from collections import defaultdict

import pytest

from ledgerloom.plans import indexed_reports
from plain_model import expected, kept_blocks, to_bytes


def per_block(root):
    """Expected per kept block: header fields and its rows' counts and sums."""
    ex = expected(root)
    blocks = {(r[0], r[1]): r for r in ex["blocks"]}
    txs, logs, inner = defaultdict(list), defaultdict(int), defaultdict(int)
    for r in ex["transactions"]:
        txs[(r[0], r[1])].append(r)
    for r in ex["logs"]:
        logs[(r[0], r[1])] += 1
    for r in ex["inner"]:
        inner[(r[0], r[1])] += 1
    out = {}
    for (chain, number), (seq, h, parent) in kept_blocks(root).items():
        b = blocks[(chain, seq)]
        t = txs[(chain, seq)]
        out[(chain, number)] = {
            "hash": to_bytes(h),
            "parent": to_bytes(parent),
            "timestamp": b[4],
            "gas_used": b[6],
            "transactions": len(t),
            "failed": sum(1 for r in t if not r[11]),
            "fees": sum(r[8] * int(r[7]) for r in t),
            "logs": logs[(chain, seq)],
            "inner": inner[(chain, seq)],
        }
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, per_block(root)


def _index_rows(want):
    return sorted(
        (c, n, v["hash"], v["parent"], v["timestamp"], v["transactions"], v["logs"], v["inner"])
        for (c, n), v in want.items()
    )


def _plain(row):
    return tuple(bytes(x) if isinstance(x, bytearray) else x for x in row)


def test_block_activity_summary(spark, case):
    root, want = case
    got = sorted(tuple(r) for r in indexed_reports.block_activity_summary(spark, root).collect())
    exp = sorted(
        (c, n, v["transactions"], v["failed"], v["logs"], v["inner"], v["gas_used"], str(v["fees"]))
        for (c, n), v in want.items()
    )
    assert got == exp


def test_chain_daily_activity(spark, case):
    root, want = case
    days = defaultdict(lambda: [0] * 7)
    for (c, _), v in want.items():
        d = days[(c, v["timestamp"].date())]
        d[0] += 1
        d[1] += v["transactions"] == 0
        d[2] += v["transactions"]
        d[3] += v["failed"]
        d[4] += v["logs"]
        d[5] += v["inner"]
        d[6] += v["gas_used"]
    got = sorted(tuple(r) for r in indexed_reports.chain_daily_activity(spark, root).collect())
    assert got == sorted((c, day, *vals) for (c, day), vals in days.items())

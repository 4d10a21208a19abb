"""The node data source: parallel range reads through an injected fetch function."""

import os
import tempfile

import pyarrow.parquet as pq

from ledgerloom.operators import extract
from ledgerloom.plans.indexing import ChainIndex
from ledgerloom.sources.landing import read_table
from ledgerloom.sources.node import read_from_node


def _plain(v):
    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def test_range_read_returns_what_the_node_answers(spark, data_dir):
    rows = pq.read_table(os.path.join(data_dir, "odd", "bundles.parquet")).to_pylist()
    chain = max({r["chain_id"] for r in rows}, key=lambda c: sum(1 for r in rows if r["chain_id"] == c))
    latest = {}
    for r in rows:
        if r["chain_id"] == chain and (r["number"] not in latest or r["seq"] > latest[r["number"]]["seq"]):
            latest[r["number"]] = r
    lo, hi = min(latest), max(latest) + 2

    def fetch(chain_id, height):
        r = latest.get(height)
        if r is None:
            # Made-up node error for heights the sample never delivered.
            return {part: {"error": "header not found"} for part in ("block", "receipts", "traces")}
        return {
            part: {"error": r[f"{part}_error"]} if r[f"{part}_error"] is not None else {"result": r[part]}
            for part in ("block", "receipts", "traces")
        }

    df = read_from_node(spark, fetch, chain, lo, hi, heights_per_partition=4)
    assert df.rdd.getNumPartitions() == -(-(hi - lo + 1) // 4)
    got = {r["number"]: r for r in df.collect()}
    assert sorted(got) == list(range(lo, hi + 1))
    for h, r in got.items():
        assert r["chain_id"] == chain and r["seq"] == h
        want = latest.get(h)
        if want is None:
            assert r["block"] is None and r["block_error"] == "header not found"
            continue
        for part in ("block", "receipts", "traces"):
            assert r[f"{part}_error"] == want[f"{part}_error"]
            assert _plain(r[part]) == want[part]

    # Deliveries fetched from a node land in the landing table and are indexed from there.
    landing = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "bundles.parquet")
    df.write.parquet(landing)
    landed = read_table(spark, os.path.dirname(landing), "bundles")
    checkpoints = read_table(spark, os.path.join(data_dir, "odd"), "checkpoints")
    blocks = extract.extract_blocks(ChainIndex(landed, checkpoints).valid_payload())
    valid_heights = {r["number"] for r in blocks.collect()}
    assert valid_heights <= set(latest)
    assert valid_heights

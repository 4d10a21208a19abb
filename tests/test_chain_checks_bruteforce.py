"""Chain-order checks over delivered headers against plain-Python versions."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerloom.plans import delivery_reports, sequence_reports
from plain_model import error_kind, load, to_int


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    deliveries = load(root)
    valid, failing = [], []
    for d in deliveries:
        if error_kind(d) is None:
            b = d["block"]
            valid.append(
                {
                    "chain": d["chain_id"], "seq": d["seq"], "number": to_int(b["number"]),
                    "hash": b["hash"].lower(), "parent": b["parentHash"].lower(),
                    "received": d["received_at"], "timestamp": to_int(b["timestamp"]),
                }
            )
        else:
            failing.append(d)
    cps = {}
    for r in pq.read_table(os.path.join(root, "checkpoints.parquet")).to_pylist():
        if r["chain_id"] not in cps or r["commit_seq"] > cps[r["chain_id"]]["commit_seq"]:
            cps[r["chain_id"]] = r
    return root, deliveries, valid, failing, cps


def _latest_per_height(valid):
    latest = {}
    for v in valid:
        k = (v["chain"], v["number"])
        if k not in latest or v["seq"] > latest[k]["seq"]:
            latest[k] = v
    return latest


def _links(valid, cps):
    latest = _latest_per_height(valid)
    out = {}
    for (c, n), v in latest.items():
        cp = cps.get(c)
        if cp is not None and n <= cp["block_number"]:
            continue
        if cp is None and n == 0:
            linked = True
        elif cp is not None and n == cp["block_number"] + 1:
            linked = v["parent"] == cp["block_hash"].lower()
        else:
            below = latest.get((c, n - 1))
            linked = below is not None and below["hash"] == v["parent"]
        out[(c, n)] = (v["seq"], linked)
    return out


def test_check_parent_links(spark, case):
    root, _, valid, _, cps = case
    got = sorted(tuple(r) for r in delivery_reports.check_parent_links(spark, root).collect())
    want = sorted((c, n, s, linked) for (c, n), (s, linked) in _links(valid, cps).items())
    assert got == want


def test_contiguous_prefix(spark, case):
    root, _, valid, _, cps = case
    links = _links(valid, cps)
    chains = defaultdict(dict)
    for (c, n), (_, linked) in links.items():
        chains[c][n] = linked
    want = []
    for c, heights in chains.items():
        start = cps[c]["block_number"] + 1 if c in cps else 0
        h = start
        while heights.get(h):
            h += 1
        ready = h - start
        want.append((c, start, h - 1, ready, len(heights) - ready))
    got = sorted(tuple(r) for r in delivery_reports.contiguous_prefix(spark, root).collect())
    assert got == sorted(want)


def test_rival_blocks(spark, case):
    root, _, valid, _, _ = case
    groups = defaultdict(list)
    for v in valid:
        groups[(v["chain"], v["number"])].append(v)
    want = []
    for (c, n), vs in groups.items():
        hashes = {v["hash"] for v in vs}
        if len(hashes) >= 2:
            want.append((c, n, len(hashes), len(vs), max(vs, key=lambda v: v["seq"])["hash"]))
    got = sorted(tuple(r) for r in delivery_reports.rival_blocks(spark, root).collect())
    assert got == sorted(want)


def test_height_gaps(spark, case):
    root, _, valid, failing, _ = case
    present = defaultdict(set)
    for v in valid:
        present[v["chain"]].add(v["number"])
    want = []
    for c, hs in present.items():
        lo, hi = min(hs), max(hs)
        n = lo
        while n < hi:
            if n not in hs:
                end = n
                while end + 1 not in hs:
                    end += 1
                attempts = sum(1 for d in failing if d["chain_id"] == c and n <= d["number"] <= end)
                want.append((c, n, end, end - n + 1, attempts))
                n = end + 1
            else:
                n += 1
    got = sorted(tuple(r) for r in delivery_reports.height_gaps(spark, root).collect())
    assert got == sorted(want)


def test_refetch_delay(spark, case):
    root, deliveries, _, _, _ = case
    groups = defaultdict(list)
    for d in deliveries:
        groups[(d["chain_id"], d["number"])].append(d)
    want = []
    for (c, n), ds in groups.items():
        kinds = [error_kind(d) for d in ds]
        if all(k is None for k in kinds):
            continue
        good = [d for d, k in zip(ds, kinds) if k is None]
        first = min(ds, key=lambda d: d["seq"])
        if good:
            g = min(good, key=lambda d: d["seq"])
            delay = (g["received_at"] - first["received_at"]).total_seconds()
            want.append((c, n, len(ds), g["seq"], round(delay, 6)))
        else:
            want.append((c, n, len(ds), None, None))
    got = [
        (r[0], r[1], r[2], r[3], None if r[4] is None else round(r[4], 6))
        for r in delivery_reports.refetch_delay(spark, root).collect()
    ]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_order_arrivals(spark, case):
    root, _, valid, _, _ = case
    want = []
    for c in {v["chain"] for v in valid}:
        vs = sorted((v for v in valid if v["chain"] == c), key=lambda v: (v["number"], -v["seq"]))
        rank = {}
        for pos, v in enumerate(vs, 1):
            rank[v["number"]] = rank.get(v["number"], 0) + 1
            want.append((c, v["seq"], v["number"], rank[v["number"]], pos))
    got = sorted(tuple(r) for r in sequence_reports.order_arrivals(spark, root).collect())
    assert got == sorted(want)


def test_canonical_chain_walk(spark, case):
    root, _, valid, _, _ = case
    want = []
    for c in {v["chain"] for v in valid}:
        nodes = {}
        for v in sorted((v for v in valid if v["chain"] == c), key=lambda v: v["seq"]):
            nodes[v["hash"]] = v
        start = max(nodes.values(), key=lambda v: (v["number"], v["seq"]))
        path, seen, cur = [], set(), start
        while cur is not None and cur["hash"] not in seen:
            seen.add(cur["hash"])
            path.append(cur)
            cur = nodes.get(cur["parent"])
        genesis = path[-1]["number"] == 0
        want += [(c, v["number"], v["hash"], depth, genesis) for depth, v in enumerate(path)]
    got = sorted(tuple(r) for r in delivery_reports.canonical_chain_walk(spark, root).collect())
    assert got == sorted(want)

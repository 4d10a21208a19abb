"""Reports over indexed blocks and deliveries against plain-Python versions of their rules."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest

from ledgerloom.plans import delivery_reports, indexed_reports
from plain_model import error_kind, expected, kept_blocks, load, to_int

TX = dict(chain=0, seq=1, block=2, index=3, hash=4, sender=5, to=6, price=7, gas=8, created=9, type=10,
          status=11, input=12, nonce=13, value=14)
LOG = dict(chain=0, seq=1, block=2, index=3, tx=4, address=5, topic0=6)
INNER = dict(chain=0, seq=1, block=2, parent=3, sender=4, to=5, input=6, value=7, error=8, path=9)


def hx(b):
    return None if b is None else "0x" + b.hex()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    ex = expected(root)
    kept = kept_blocks(root)
    seqs = {(c, s) for (c, _), (s, _, _) in kept.items()}
    blocks = {(r[0], r[1]): r for r in ex["blocks"]}

    def keep(rows):
        return [r for r in rows if (r[0], r[1]) in seqs]

    return {
        "root": root,
        "kept": kept,
        "times": {(c, s): blocks[(c, s)][4] for (c, s) in seqs},
        "tx": keep(ex["transactions"]),
        "logs": keep(ex["logs"]),
        "inner": keep(ex["inner"]),
        "frames": keep(ex["frames"]),
    }


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _sorted(rows):
    return sorted(rows, key=repr)


def test_top_log_emitters(spark, case):
    per = defaultdict(Counter)
    for r in case["logs"]:
        per[r[0]][hx(r[LOG["address"]])] += 1
    want = []
    for c, counts in per.items():
        levels = sorted(set(counts.values()), reverse=True)[:10]
        rank = {n: i + 1 for i, n in enumerate(levels)}
        want += [(c, a, n, rank[n]) for a, n in counts.items() if n in rank]
    assert _rows(indexed_reports.top_log_emitters(spark, case["root"])) == _sorted(want)


def test_event_signature_counts(spark, case):
    g = defaultdict(list)
    for r in case["logs"]:
        if r[LOG["topic0"]] is not None:
            g[(r[0], hx(r[LOG["topic0"]]))].append(r)
    want = [
        (c, t, len(rs), len({x[LOG["address"]] for x in rs}), min(x[2] for x in rs), max(x[2] for x in rs))
        for (c, t), rs in g.items()
    ]
    assert _rows(indexed_reports.event_signature_counts(spark, case["root"])) == _sorted(want)


def test_failed_tx_share_by_contract(spark, case):
    g = defaultdict(list)
    for r in case["tx"]:
        if r[TX["to"]] is not None:
            g[(r[0], hx(r[TX["to"]]))].append(r)
    want = []
    for (c, to), rs in g.items():
        if len(rs) >= 20:
            failed = sum(1 for x in rs if not x[TX["status"]])
            want.append((c, to, len(rs), failed, failed / len(rs), sum(x[TX["gas"]] for x in rs)))
    assert _rows(indexed_reports.failed_tx_share_by_contract(spark, case["root"])) == _sorted(want)


def test_contract_creations(spark, case):
    want = [
        (r[0], hx(r[TX["created"]]), hx(r[TX["sender"]]), r[2], hx(r[TX["hash"]]), len(r[TX["input"]]),
         r[TX["status"]])
        for r in case["tx"] if r[TX["created"]] is not None
    ]
    assert _rows(indexed_reports.contract_creations(spark, case["root"])) == _sorted(want)


def test_value_transferred_totals(spark, case):
    days = {k: t.date() for k, t in case["times"].items()}
    acc = defaultdict(lambda: [0, 0, 0])
    for k in days:
        acc[(k[0], days[k])]
    for r in case["tx"]:
        a = acc[(r[0], days[(r[0], r[1])])]
        a[0] += int(r[TX["value"]]) if r[TX["status"]] else 0
        a[2] += r[TX["value"]] != "0"
    for r in case["inner"]:
        if r[INNER["error"]] is None:
            acc[(r[0], days[(r[0], r[1])])][1] += int(r[INNER["value"]])
    want = [(c, d, str(a[0]), str(a[1]), a[2]) for (c, d), a in acc.items()]
    assert _rows(indexed_reports.value_transferred_totals(spark, case["root"])) == _sorted(want)


def test_call_depth_histogram(spark, case):
    g = defaultdict(lambda: [0, 0])
    for r in case["frames"]:
        a = g[(r[0], len(r[4] or []), r[5], r[6])]
        a[0] += 1
        a[1] += r[11] is not None
    want = [(*k, *v) for k, v in g.items()]
    assert _rows(indexed_reports.call_depth_histogram(spark, case["root"])) == _sorted(want)


def test_block_interval_stats(spark, case):
    ts = {(c, n): case["times"][(c, s)] for (c, n), (s, _, _) in case["kept"].items()}
    per = defaultdict(list)
    for (c, n), t in ts.items():
        if (c, n - 1) in ts:
            per[c].append(int((t - ts[(c, n - 1)]).total_seconds()))
    want = [(c, len(v), sum(v) / len(v), min(v), max(v), v.count(0)) for c, v in per.items() if v]
    got = [(r[0], r[1], round(r[2], 9), r[3], r[4], r[5]) for r in _rows(indexed_reports.block_interval_stats(spark, case["root"]))]
    assert got == _sorted([(c, n, round(m, 9), a, b, z) for c, n, m, a, b, z in want])


def test_busiest_blocks(spark, case):
    counts = Counter((r[0], r[2]) for r in case["tx"])
    gas = {(c, n): None for (c, n) in case["kept"]}
    ex = expected(case["root"])
    for r in ex["blocks"]:
        if (r[0], r[2]) in case["kept"] and case["kept"][(r[0], r[2])][0] == r[1]:
            gas[(r[0], r[2])] = r[6]
    want = []
    for c in {c for c, _ in case["kept"]}:
        ranked = sorted((n for cc, n in case["kept"] if cc == c), key=lambda n: (-counts[(c, n)], n))[:5]
        want += [(c, i + 1, n, counts[(c, n)], gas[(c, n)]) for i, n in enumerate(ranked)]
    assert _rows(indexed_reports.busiest_blocks(spark, case["root"])) == _sorted(want)


def test_sender_activity_top(spark, case):
    g = defaultdict(list)
    for r in case["tx"]:
        if r[TX["type"]] != 126:
            g[(r[0], hx(r[TX["sender"]]))].append(r)
    want = []
    for c in {c for c, _ in g}:
        senders = sorted((s for cc, s in g if cc == c), key=lambda s: (-len(g[(c, s)]), s))[:20]
        for s in senders:
            rs = g[(c, s)]
            want.append((c, s, len(rs), min(x[TX["nonce"]] for x in rs), max(x[TX["nonce"]] for x in rs),
                         str(sum(x[TX["gas"]] * int(x[TX["price"]]) for x in rs))))
    assert _rows(indexed_reports.sender_activity_top(spark, case["root"])) == _sorted(want)


def test_value_flow_edges(spark, case):
    g = defaultdict(lambda: [0, 0])
    for r in case["inner"]:
        if r[INNER["error"]] is None and r[INNER["value"]] != "0":
            a = g[(r[0], hx(r[INNER["sender"]]), hx(r[INNER["to"]]))]
            a[0] += 1
            a[1] += int(r[INNER["value"]])
    want = [(*k, n, str(v)) for k, (n, v) in g.items()]
    assert _rows(indexed_reports.value_flow_edges(spark, case["root"])) == _sorted(want)


def test_address_first_seen(spark, case):
    g = defaultdict(list)
    for r in case["tx"]:
        g[(r[0], hx(r[TX["sender"]]))].append(r[2])
        if r[TX["to"]] is not None:
            g[(r[0], hx(r[TX["to"]]))].append(r[2])
    for r in case["logs"]:
        g[(r[0], hx(r[LOG["address"]]))].append(r[2])
    want = [(c, a, min(v), max(v), len(v)) for (c, a), v in g.items()]
    assert _rows(indexed_reports.address_first_seen(spark, case["root"])) == _sorted(want)


def test_distinct_senders_approx(spark, case):
    g = defaultdict(list)
    for r in case["tx"]:
        g[(r[0], case["times"][(r[0], r[1])].date())].append(r[TX["sender"]])
    got = {(r[0], r[1]): (r[2], r[3]) for r in indexed_reports.distinct_senders_approx(spark, case["root"]).collect()}
    days = {(c, t.date()) for (c, _), t in case["times"].items()}
    assert set(got) == days
    for k, (n, senders) in got.items():
        exact = len(set(g.get(k, [])))
        assert n == len(g.get(k, [])) and abs(senders - exact) <= 0.05 * exact


def test_gas_price_quantiles(spark, case):
    g = defaultdict(list)
    for r in case["tx"]:
        if r[TX["type"]] != 126:
            t = case["times"][(r[0], r[1])]
            g[(r[0], t.replace(minute=0, second=0, microsecond=0))].append(int(r[TX["price"]]))
    got = indexed_reports.gas_price_quantiles(spark, case["root"]).collect()
    assert {(r[0], r[1]) for r in got} == set(g)
    for r in got:
        prices = sorted(g[(r[0], r[1])])
        n = len(prices)
        assert r[2] == n
        for q, v in ((0.5, r[3]), (0.9, r[4]), (0.99, r[5])):
            v = int(v)
            lo = sum(1 for p in prices if p < v) + 1
            hi = sum(1 for p in prices if p <= v)
            want = math.ceil(q * n)
            assert v in prices and lo - 0.01 * n <= want <= hi + 0.01 * n


def test_fetch_error_rate(spark, case):
    g = defaultdict(Counter)
    for d in load(case["root"]):
        g[d["chain_id"]]["all"] += 1
        g[d["chain_id"]][error_kind(d)] += 1
    want = []
    for c, k in g.items():
        failed = k["all"] - k[None]
        want.append((c, k["all"], k["BlockFetchError"], k["MissingBlock"], k["Malformed"],
                     k["MissingTransaction"], failed / k["all"]))
    assert _rows(delivery_reports.fetch_error_rate(spark, case["root"])) == _sorted(want)


def test_delivery_lag(spark, case):
    g = defaultdict(list)
    for d in load(case["root"]):
        if error_kind(d) is None:
            t = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=to_int(d["block"]["timestamp"]))
            g[(d["chain_id"], t.date())].append((d["received_at"] - t).total_seconds())
    want = [(c, day, len(v), round(sum(v) / len(v), 6), max(v), sum(1 for x in v if x > 60)) for (c, day), v in g.items()]
    got = [(r[0], r[1], r[2], round(r[3], 6), r[4], r[5]) for r in delivery_reports.delivery_lag(spark, case["root"]).collect()]
    assert _sorted(got) == _sorted(want)


def test_scans(spark, case):
    ds = load(case["root"])
    blocks = [
        (d["chain_id"], d["seq"], d["number"], d["block_error"], d["block"] is not None,
         d["block"]["hash"] if d["block"] else None,
         None if d["block"] is None or d["block"]["transactions"] is None else len(d["block"]["transactions"]))
        for d in ds
    ]
    assert _rows(delivery_reports.scan_blocks(spark, case["root"])) == _sorted(blocks)
    receipts = [(d["chain_id"], d["seq"], d["number"], d["receipts_error"], d["receipts"] is not None,
                 None if d["receipts"] is None else len(d["receipts"]),
                 None if d["receipts"] is None else sum(len(r["logs"] or []) for r in d["receipts"]))
                for d in ds]
    assert _rows(delivery_reports.scan_receipts(spark, case["root"])) == _sorted(receipts)
    traces = [(d["chain_id"], d["seq"], d["number"], d["traces_error"], d["traces"] is not None,
               None if d["traces"] is None else len(d["traces"]),
               None if d["traces"] is None else sum(len(t["trace"] or []) for t in d["traces"]))
              for d in ds]
    assert _rows(delivery_reports.scan_traces(spark, case["root"])) == _sorted(traces)


def test_decode_bundles(spark, case):
    want = []
    for d in load(case["root"]):
        if error_kind(d) is not None:
            continue
        b = d["block"]
        n = to_int(b["number"])
        want.append((
            d["chain_id"], d["seq"], d["number"], n, b["hash"].lower(),
            dt.datetime(1970, 1, 1) + dt.timedelta(seconds=to_int(b["timestamp"])), to_int(b["gasUsed"]),
            len(b["transactions"] or []), len(d["receipts"]),
            sum(len(r["logs"] or []) for r in d["receipts"]), sum(len(t["trace"] or []) for t in d["traces"]),
            n == d["number"],
        ))
    assert _rows(delivery_reports.decode_bundles(spark, case["root"])) == _sorted(want)

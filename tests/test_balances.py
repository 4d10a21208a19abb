"""Balance changes and traced funds against plain-Python versions over the sample landings."""

import os
from collections import Counter, defaultdict

import pytest
from plain_model import inner_call, kept_blocks, load, to_int

from ledgerloom.plans import balance_reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    """Moves (chain, block, from, to, value), fees and transfer-shaped logs of kept blocks."""
    root = os.path.join(data_dir, request.param)
    kept = {(chain, seq): n for (chain, n), (seq, *_) in kept_blocks(root).items()}
    moves, fees, logs = [], Counter(), []
    for d in load(root):
        chain, n = d["chain_id"], kept.get((d["chain_id"], d["seq"]))
        if n is None:
            continue
        values = {t["hash"].lower(): to_int(t["value"]) for t in d["block"]["transactions"] or []}
        for r in d["receipts"]:
            value = values.get(r["transactionHash"].lower())
            if value is None:
                continue
            sender = r["from"].lower()
            fees[chain, sender] += to_int(r["gasUsed"]) * to_int(r["effectiveGasPrice"])
            receiver = r["to"] or r["contractAddress"]
            if receiver and (r["status"] == "0x1" if r["status"] is not None else r["root"] is not None):
                moves.append((chain, n, sender, receiver.lower(), value))
            logs += [(chain, lg) for lg in r["logs"] or []]
        for trace in d["traces"]:
            failed = [f["traceAddress"] or [] for f in trace["trace"] if f["error"] is not None]
            for f in filter(inner_call, trace["trace"]):
                if not any(f["traceAddress"][: len(p)] == p for p in failed):
                    a = f["action"]
                    moves.append((chain, n, a["from"].lower(), a["to"].lower(), to_int(a["value"])))
    return root, [m for m in moves if m[4]], fees, logs


def test_native_balances(spark, case):
    root, moves, fees, _ = case
    received, sent = Counter(), Counter()
    for chain, _, a, b, value in moves:
        sent[chain, a] += value
        received[chain, b] += value
    want = {
        (*k, str(received[k]), str(sent[k]), str(fees[k]), str(received[k] - sent[k] - fees[k]))
        for k in {*received, *sent, *(k for k, fee in fees.items() if fee)}
    }
    rows = balance_reports.native_balance_changes(spark, root).collect()
    assert len(rows) == len(want) and set(map(tuple, rows)) == want


def test_token_balances(spark, case):
    root, _, _, logs = case
    shaped = [(c, lg) for c, lg in logs if len(lg["topics"] or []) == 3 and all(len(x) == 66 for x in [*lg["topics"], lg["data"]])]
    counts = Counter(lg["topics"][0].lower() for _, lg in shaped)
    signature = min(counts, key=lambda t: (-counts[t], t))
    found = defaultdict(lambda: [0, 0, 0])
    for chain, lg in shaped:
        if lg["topics"][0].lower() == signature:
            a, b = ("0x" + t[-40:].lower() for t in lg["topics"][1:])
            token, value = lg["address"].lower(), int(lg["data"], 16)
            for holder in {a, b}:
                found[chain, token, holder][0] += 1
            found[chain, token, b][1] += value
            found[chain, token, a][2] += value
    want = {(*k, n, str(r), str(s), str(r - s)) for k, (n, r, s) in found.items()}
    rows = balance_reports.token_balance_changes(spark, root).collect()
    assert len(rows) == len(want) > 0 and set(map(tuple, rows)) == want


def test_traced_funds(spark, case):
    root, moves, *_ = case
    want = set()
    for chain in {m[0] for m in moves}:
        own = sorted(m[1:] for m in moves if m[0] == chain)
        sent = Counter()
        for _, a, _, value in own:
            sent[a] += value
        start = min(sent, key=lambda a: (-sent[a], a))
        first = {start: min(n for n, a, *_ in own if a == start)}
        changed = True
        while changed:
            changed = False
            for n, a, b, _ in own:
                if first.get(a, n + 1) <= n < first.get(b, n + 1):
                    first[b], changed = n, True
        received = Counter()
        for n, a, b, value in own:
            if first.get(a, n + 1) <= n:
                received[b] += value
        want |= {(chain, a, n, a == start, str(received[a])) for a, n in first.items()}
    rows = balance_reports.trace_funds(spark, root).collect()
    assert len(rows) == len(want) > 0 and set(map(tuple, rows)) == want

"""Plain-Python readings of validation, extraction and sequencing, used as test expectations.

Each function follows the written rule one delivery at a time, sharing no
code with the Spark jobs it checks.
"""

import datetime as dt
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq

QUANTITY = re.compile(r"^0x[0-9a-fA-F]+$")
BYTES = re.compile(r"^0x(?:[0-9a-fA-F]{2})*$")


def quantity_ok(v, bits=63, optional=False):
    if v is None:
        return optional
    return bool(QUANTITY.match(v)) and int(v, 16) < 2**bits


def bytes_ok(v, optional=False):
    if v is None:
        return optional
    return bool(BYTES.match(v))


def to_bytes(v):
    return None if v is None else bytes.fromhex(v[2:])


def to_int(v):
    return None if v is None else int(v, 16)


def inner_call(f):
    return bool(f["traceAddress"]) and f["type"] == "call" and (f["action"] or {}).get("callType") == "call"


def malformed(d):
    b = d["block"]
    header = (
        quantity_ok(b["number"]) and bytes_ok(b["hash"]) and bytes_ok(b["parentHash"])
        and quantity_ok(b["timestamp"]) and quantity_ok(b["gasUsed"]) and quantity_ok(b["gasLimit"])
        and bytes_ok(b["transactionsRoot"]) and bytes_ok(b["stateRoot"]) and bytes_ok(b["receiptsRoot"])
        and quantity_ok(b["size"], optional=True)
    )
    if not header:
        return True
    txs = {t["hash"].lower(): t for t in b["transactions"] or [] if t["hash"]}
    for r in d["receipts"]:
        ok = (
            bytes_ok(r["transactionHash"]) and quantity_ok(r["transactionIndex"]) and bytes_ok(r["from"])
            and bytes_ok(r["to"], True) and quantity_ok(r["effectiveGasPrice"], 64)
            and quantity_ok(r["gasUsed"]) and bytes_ok(r["contractAddress"], True)
            and quantity_ok(r["type"]) and bytes_ok(r["root"], True)
            and (r["status"] is None or r["status"] in ("0x0", "0x1"))
        )
        for lg in r["logs"] or []:
            ok = ok and quantity_ok(lg["logIndex"]) and bytes_ok(lg["transactionHash"])
            ok = ok and bytes_ok(lg["address"]) and bytes_ok(lg["data"])
            ok = ok and all(bytes_ok(t) for t in lg["topics"] or [])
        t = txs.get((r["transactionHash"] or "").lower())
        if t is not None:
            ok = ok and bytes_ok(t["input"]) and quantity_ok(t["nonce"]) and quantity_ok(t["value"], 256)
        if not ok:
            return True
    for tr in d["traces"]:
        if not bytes_ok(tr["transactionHash"]):
            return True
        for f in tr["trace"] or []:
            a = f["action"] or {}
            need = inner_call(f)
            if not (
                bytes_ok(a.get("from"), not need) and bytes_ok(a.get("to"), not need)
                and bytes_ok(a.get("input"), not need) and quantity_ok(a.get("value"), 256, not need)
            ):
                return True
    return False


def error_kind(d):
    if d["block_error"] is not None:
        return "BlockFetchError"
    if d["block"] is None:
        return "MissingBlock"
    if d["receipts_error"] is not None:
        return "BlockFetchError"
    if d["receipts"] is None:
        return "MissingBlock"
    if d["traces_error"] is not None:
        return "BlockFetchError"
    if d["traces"] is None:
        return "MissingBlock"
    if malformed(d):
        return "Malformed"
    hashes = {t["hash"].lower() for t in d["block"]["transactions"] or []}
    named = [r["transactionHash"] for r in d["receipts"]] + [t["transactionHash"] for t in d["traces"]]
    if any(h.lower() not in hashes for h in named):
        return "MissingTransaction"
    return None


def load(root):
    rows = pq.read_table(os.path.join(root, "bundles.parquet")).to_pylist()
    seen, out = set(), []
    for r in rows:
        k = (r["chain_id"], r["seq"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def expected(root):
    out = {"errors": [], "blocks": [], "transactions": [], "logs": [], "frames": [], "inner": []}
    for d in load(root):
        key = (d["chain_id"], d["seq"])
        kind = error_kind(d)
        if kind is not None:
            out["errors"].append(key + (d["number"], kind))
            continue
        b = d["block"]
        n = to_int(b["number"])
        ts = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=to_int(b["timestamp"]))
        out["blocks"].append(
            key + (n, to_bytes(b["hash"]), ts, to_bytes(b["parentHash"]), to_int(b["gasUsed"]),
                   to_int(b["gasLimit"]), to_bytes(b["transactionsRoot"]), to_bytes(b["stateRoot"]),
                   to_bytes(b["receiptsRoot"]), to_int(b["size"]))
        )
        txs = {t["hash"].lower(): t for t in b["transactions"] or []}
        for r in d["receipts"]:
            t = txs.get(r["transactionHash"].lower())
            if t is None:
                continue
            status = r["status"] == "0x1" if r["status"] is not None else r["root"] is not None
            out["transactions"].append(
                key + (n, to_int(r["transactionIndex"]), to_bytes(r["transactionHash"]), to_bytes(r["from"]),
                       to_bytes(r["to"]), Decimal(to_int(r["effectiveGasPrice"])), to_int(r["gasUsed"]),
                       to_bytes(r["contractAddress"]), to_int(r["type"]), status, to_bytes(t["input"]),
                       to_int(t["nonce"]), str(to_int(t["value"])))
            )
            for lg in r["logs"] or []:
                topics = [to_bytes(x) for x in lg["topics"] or []] + [None] * 4
                out["logs"].append(
                    key + (n, to_int(lg["logIndex"]), to_bytes(lg["transactionHash"]), to_bytes(lg["address"]),
                           *topics[:4], to_bytes(lg["data"]))
                )
        for tr in d["traces"]:
            for f in tr["trace"] or []:
                a = f["action"] or {}
                value = None if a.get("value") is None else str(to_int(a["value"]))
                path = list(f["traceAddress"]) if f["traceAddress"] is not None else None
                out["frames"].append(
                    key + (n, to_bytes(tr["transactionHash"]), path, f["type"], a.get("callType"),
                           to_bytes(a.get("from")), to_bytes(a.get("to")), to_bytes(a.get("input")), value, f["error"])
                )
                if inner_call(f):
                    out["inner"].append(
                        key + (n, to_bytes(tr["transactionHash"]), to_bytes(a["from"]), to_bytes(a["to"]),
                               to_bytes(a["input"]), value,
                               None if f["error"] is None else f["error"].encode("utf-8"),
                               ",".join(str(i) for i in f["traceAddress"]))
                    )
    return out


def simulate(deliveries, checkpoint, extras=None):
    """Replay (seq, number, hash, parent) deliveries in seq order; return (changes, kept).

    ``extras``, when given, collects the ignored tip repeats (``"ignored"``)
    and the number of kept blocks each reorg removed (``"removed"``).
    """
    tip = checkpoint
    accepted = {}
    waiting = []
    changes = []
    seen = set()
    if extras is not None:
        extras.setdefault("ignored", [])
        extras.setdefault("removed", [])
    for seq, number, h, parent in sorted(deliveries):
        if seq in seen:
            continue
        seen.add(seq)
        if checkpoint is not None and number <= checkpoint[0]:
            continue
        if tip is not None and h == tip[1]:
            if extras is not None:
                extras["ignored"].append((seq, number, h))
            continue
        if tip is not None and number <= tip[0]:
            gone = [k for k in accepted if k >= number]
            if extras is not None:
                extras["removed"].append(len(gone))
            for k in gone:
                del accepted[k]
            if number - 1 in accepted:
                tip = (number - 1, accepted[number - 1])
            elif checkpoint is not None and checkpoint[0] == number - 1:
                tip = checkpoint
            else:
                tip = None
            changes.append(("reorg", seq, number, None, tip[1] if tip else None))
        waiting.append((seq, number, h, parent))
        while True:
            want = tip[0] + 1 if tip else 0
            here = [w for w in waiting if w[1] == want]
            if not here:
                break
            w = max(here)
            waiting.remove(w)
            if tip is None or w[3] == tip[1]:
                tip = (want, w[2])
                accepted[want] = w[2]
                changes.append(("block", w[0], want, w[2], w[3]))
                waiting = [x for x in waiting if x[1] > want]
            else:
                changes.append(("reject", w[0], want, w[2], w[3]))
    return changes, accepted


def kept_blocks(root):
    """Blocks kept at the end of sequencing, per chain: {(chain_id, number): (seq, hash, parent)}."""
    cps = {}
    for r in pq.read_table(os.path.join(root, "checkpoints.parquet")).to_pylist():
        if r["chain_id"] not in cps or r["commit_seq"] > cps[r["chain_id"]]["commit_seq"]:
            cps[r["chain_id"]] = r
    by_chain = {}
    for d in load(root):
        if error_kind(d) is not None:
            continue
        b = d["block"]
        by_chain.setdefault(d["chain_id"], []).append(
            (d["seq"], to_int(b["number"]), b["hash"].lower(), b["parentHash"].lower())
        )
    kept = {}
    for chain, deliveries in by_chain.items():
        cp = cps.get(chain)
        checkpoint = (cp["block_number"], cp["block_hash"].lower()) if cp else None
        changes, accepted = simulate(deliveries, checkpoint)
        seq_of = {}
        for kind, seq, number, h, parent in changes:
            if kind == "block":
                seq_of[number] = (seq, h, parent)
        for number, h in accepted.items():
            assert seq_of[number][1] == h
            kept[(chain, number)] = seq_of[number]
    return kept

"""Integrity checks, replaced transactions and the history that a run writes about itself."""

import os
import tempfile

from plain_model import error_kind, kept_blocks, load, to_int
from ledgerloom.plans import indexed_reports
from ledgerloom.sources.landing import read_table


def _tables(spark):
    """Three linked blocks of two transactions with a log and an inner call each, made up for the test."""
    rows = {"blocks": [], "transactions": [], "logs": [], "inner_transactions": []}
    for n in (5, 6, 7):
        rows["blocks"].append((1, n, bytes([n]), bytes([n - 1]), 30))
        for i in (0, 1):
            rows["transactions"].append((1, n, i, bytes([n, i]), 10 + 10 * i))
            rows["logs"].append((1, n, i, bytes([n, i])))
            rows["inner_transactions"].append((1, n, bytes([n, i])))
    rows["blocks"].append((2, 9, b"x", b"w", 0))
    columns = {
        "blocks": "chain_id long, number long, hash binary, parent_hash binary, gas_used long",
        "transactions": "chain_id long, block_number long, index long, hash binary, gas_used long",
        "logs": "chain_id long, block_number long, index long, transaction_hash binary",
        "inner_transactions": "chain_id long, block_number long, parent_transaction_hash binary",
    }
    return rows, columns


def test_replaced_transactions_are_followed_to_the_kept_blocks(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    kept = {place: block[1] for place, block in kept_blocks(root).items()}
    lost, stands = {}, {}
    for d in load(root):
        place = None if error_kind(d) else (d["chain_id"], to_int(d["block"]["number"]))
        if place in kept:
            name = d["block"]["hash"].lower()
            for t in d["block"]["transactions"] or []:
                target = stands if name == kept[place] else lost
                target.setdefault((place[0], t["hash"].lower()), set()).add((place[1], name))
    want = set()
    for key, blocks in lost.items():
        again = min((n for n, _ in stands.get(key, ())), default=None)
        want.add((*key, len(blocks), min(blocks)[0], again, again is None))
    found = indexed_reports.replaced_transactions(spark, root)
    assert found.columns == ["chain_id", "transaction_hash", "replaced_blocks", "replaced_number", "kept_number", "dropped"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))
    assert want

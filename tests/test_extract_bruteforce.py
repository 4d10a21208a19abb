"""Validation and extraction against a plain-Python reading of the same rules.

The deliveries of a sample landing are loaded into Python objects; each one
is checked and flattened row by row, and every row must equal the Spark
job's row.
"""

import os

import pytest

from ledgerloom.plans import delivery_reports
from plain_model import expected


def _plain(v):
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def _sorted(rows):
    return sorted((tuple(_plain(x) for x in r) for r in rows), key=repr)


CASES = {
    "errors": (delivery_reports.validate_bundles, lambda df: df.drop("error_detail")),
    "blocks": (delivery_reports.extract_blocks, None),
    "transactions": (delivery_reports.extract_transactions, None),
    "logs": (delivery_reports.extract_logs, None),
    "frames": (delivery_reports.flatten_traces, None),
    "inner": (delivery_reports.extract_inner_transactions, None),
}


@pytest.fixture(scope="module")
def expected_rows(data_dir):
    return {f: expected(os.path.join(data_dir, f)) for f in ("sf0.01", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("part", sorted(CASES))
def test_rows_match(spark, data_dir, expected_rows, folder, part):
    job, shape = CASES[part]
    df = job(spark, os.path.join(data_dir, folder))
    if shape is not None:
        df = shape(df)
    got = _sorted(df.collect())
    want = _sorted(expected_rows[folder][part])
    assert len(got) == len(want)
    assert got == want

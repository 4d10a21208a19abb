"""Physical plans: extraction runs no Python and reads only the nested fields it uses."""

import re

import pytest

from ledgerloom.plans import delivery_reports
from ledgerloom.sources.landing import KEYS, deliveries, read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(spark, df):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return re.findall(r"ReadSchema: (struct<[^\n]*)", _plan(df))


@pytest.mark.parametrize(
    "job, absent",
    [
        # Logs need the transactions' hashes only, never their input bytes.
        (delivery_reports.extract_logs, ["input:string", "effectiveGasPrice", "traces:"]),
        (delivery_reports.extract_blocks, ["transactions:", "receipts:", "traces:"]),
        (delivery_reports.extract_inner_transactions, ["receipts:", "transactions:", "parentHash"]),
        (delivery_reports.extract_transactions, ["traces:", "logs:", "parentHash"]),
        (delivery_reports.missing_receipts, ["input:string", "logs:", "traces:"]),
    ],
)
def test_payload_scan_is_pruned(spark, small, job, absent):
    df = job(spark, small)
    payload_scans = [s for s in _read_schemas(spark, df) if "block:" in s or "receipts:" in s or "traces:" in s]
    assert payload_scans
    for s in payload_scans:
        for field in absent:
            assert field not in s, (field, s)


@pytest.mark.parametrize(
    "job",
    [
        delivery_reports.extract_blocks,
        delivery_reports.extract_transactions,
        delivery_reports.extract_logs,
        delivery_reports.flatten_traces,
        delivery_reports.extract_inner_transactions,
    ],
)
def test_extraction_has_no_python(spark, small, job):
    plan = _plan(job(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_payload_is_not_shuffled_to_choose_copies(spark, small):
    bundles = read_table(spark, small, "bundles")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")  # any landing is too large for Spark to choose it
    try:
        for keys in (None, bundles.select(*KEYS).limit(2)):
            found = deliveries(bundles, keys)
            assert "Exchange hashpartitioning" not in _plan(found)
            want = (bundles if keys is None else keys).select(*KEYS).distinct().count()
            assert found.count() == found.select(*KEYS).distinct().count() == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

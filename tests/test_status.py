"""Sync status, latency quantiles and the status streams."""

import datetime as dt
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import status
from ledgerloom.plans import sequence_reports, status_reports
from ledgerloom.streaming import heads as stream_heads
from ledgerloom.streaming import status as stream_status


def test_duration_labels(spark):
    df = spark.createDataFrame([(3720,), (125,), (7,), (0,), (3600,), (59,), (60,)], "s BIGINT")
    got = [r[0] for r in df.select(status.duration_label(F.col("s"))).collect()]
    assert got == ["1h 02m", "2m 05s", "7s", "0s", "1h 00m", "59s", "1m 00s"]


def test_sync_status_rules(spark):
    t0 = dt.datetime(2026, 1, 1, 0, 0, 0)
    rows = [
        # Chain 1: 10 blocks per second, 7,440 behind the head: ETA 744 s.
        (1, t0, 100, 90, 7640),
        (1, t0 + dt.timedelta(seconds=1), 200, 150, 7640),
        (1, t0 + dt.timedelta(seconds=1), 200, 150, 7640),
        # Chain 2: caught up.
        (2, t0, 50, 50, 50),
        (2, t0 + dt.timedelta(seconds=3), 60, 60, 60),
        # Chain 3: idle and behind: no rate yet.
        (3, t0, 0, 0, 10),
        # Chain 4: head 0.
        (4, t0, 0, 0, 0),
    ]
    progress = spark.createDataFrame(
        rows, "chain_id BIGINT, ts TIMESTAMP_NTZ, last_fetched BIGINT, last_saved BIGINT, head BIGINT"
    )
    timings = spark.createDataFrame([(1, t0, "fetch", 0.25)], "chain_id BIGINT, ts TIMESTAMP_NTZ, stage STRING, seconds DOUBLE")
    reorgs = spark.createDataFrame([(1, 2)], "chain_id BIGINT, reorgs BIGINT")
    out = {
        r["chain_id"]: r
        for r in status.sync_status(progress, status.fetch_rate(progress), status.fetch_p99(timings), reorgs).collect()
    }
    one = out[1]
    assert (one.fetched, one.saved, one.head, one.remaining) == (200, 150, 7640, 7440)
    assert one.rate == pytest.approx(100.0) and one.eta == "1m 14s" and one.healthy
    assert one.fetch_progress == pytest.approx(200 / 7640) and one.reorgs == 2 and one.uptime_seconds == 1
    assert one.p99_ms == pytest.approx(250.0)
    assert out[2].eta == "Synced" and out[2].remaining == 0 and out[2].uptime_seconds == 3
    assert out[3].eta == "Calculating..." and out[3].rate == 0 and not out[3].healthy and out[3].reorgs == 0
    assert out[4].fetch_progress == 0 and out[4].index_progress == 0 and out[4].p99_ms is None


def _rank_ok(values, got, q):
    """``got`` is a sample whose rank is within 1% of the count from the exact rank ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    want = math.ceil(q * n)
    nearest = min(values, key=lambda v: abs(v - got))
    if abs(nearest - got) > 1e-9 * max(1.0, abs(got)):
        return False
    lo = sum(1 for v in values if v < nearest) + 1
    hi = sum(1 for v in values if v <= nearest)
    return lo - 0.01 * n <= want <= hi + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_quantiles_within_rank_error(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = {tuple(r.values()) for r in pq.read_table(os.path.join(root, "timings.parquet")).to_pylist()}
    groups = defaultdict(list)
    for chain, ts, stage, seconds in rows:
        groups[(chain, stage)].append(seconds)
    for r in status_reports.stage_latency(spark, root).collect():
        vals = groups[(r.chain_id, r.stage)]
        assert r.samples == len(vals) and r.total == pytest.approx(sum(vals))
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, got, q), (r.chain_id, r.stage, q)
    for r in status_reports.fetch_p99(spark, root).collect():
        vals = groups.get((r.chain_id, "fetch"), [])
        assert r.samples == len(vals)
        assert (r.p99_ms is None) == (not vals)
        if vals:
            assert _rank_ok(vals, r.p99_ms / 1000, 0.99)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streams_end_like_batch_reports(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    batch = sorted(tuple(r) for r in status_reports.sync_status_report(spark, root).collect())
    live = sorted(tuple(r) for r in stream_status.stream_sync_status(spark, root).collect())
    assert len(live) == len(batch)
    fetch = defaultdict(set)
    for chain, ts, stage, seconds in {
        tuple(r.values()) for r in pq.read_table(os.path.join(root, "timings.parquet")).to_pylist()
    }:
        if stage == "fetch":
            fetch[chain].add((ts, seconds))
    for a, b in zip(live, batch):
        assert a[:10] == b[:10] and a[11:] == b[11:]
        assert (a[10] is None) == (b[10] is None)
        if a[10] is not None:
            assert _rank_ok([sec for _, sec in fetch[a[0]]], a[10] / 1000, 0.99)
    heads_batch = sorted(tuple(r) for r in sequence_reports.chain_head(spark, root).collect())
    heads_live = sorted(tuple(r) for r in stream_heads.stream_chain_head(spark, root).collect())
    assert heads_live == heads_batch


def test_status_summary_is_written_in_the_tasks_that_compute_it(spark, tmp_path):
    table = stream_status.SummaryTable(spark, str(tmp_path / "summary"))
    rows = spark.createDataFrame([(c, c, c, c, None, None, None, None) for c in range(40)], stream_status.SUMMARY_SCHEMA)
    table.write(0, rows.repartition(4, "chain_id"))
    found = table.latest()
    assert sorted(r.chain_id for r in found.collect()) == list(range(40))
    assert len(found.inputFiles()) > 1

"""Sync status maintained from the progress and timings streams.

Both streams are read as one stream of samples.  Fetch timings written
twice are dropped by a streaming deduplication (its keys live in the
RocksDB state store).  Each micro-batch is folded into a small summary
table, one row per chain, that holds everything the status needs and
merges exactly with later batches, so a batch costs work in proportion to
its own rows and the number of chains, never to the history:

* the maxima of fetched, saved and head heights and the first and last
  sample times (late or repeated samples do not change a maximum);
* the last two one-second windows with samples, each with its last sample
  (ties: the larger fetched height), which is all the rate needs;
* a KLL sketch of the distinct fetch times, merged batch by batch, for p99.

Summary versions are written per batch id and each batch reads the one
before it, so a replayed batch rewrites the same version.  The status of a
chain is computed from its latest summary row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.operators import sequencing, status
from ledgerloom.operators.tables import list_dirs
from ledgerloom.plans.indexing import ChainIndex
from ledgerloom.session import checkpoint_root, work_dir
from ledgerloom.sources.landing import read_table, stream_path
from ledgerloom.streaming.sequence import restore_state_store, use_keyed_state_store

STATUS_COLUMNS = [
    "chain_id", "fetched", "saved", "head", "remaining", "rate", "eta", "fetch_progress",
    "index_progress", "healthy", "p99_ms", "reorgs", "uptime_seconds",
]
# Sketch size: rank error well under 1% of the sample count.
SKETCH_K = 2000
WINDOW = "struct<window_start:timestamp_ntz,ts:timestamp_ntz,last_fetched:bigint>"
SUMMARY_SCHEMA = (
    f"chain_id BIGINT, fetched BIGINT, saved BIGINT, head BIGINT, first_ts TIMESTAMP_NTZ, "
    f"last_ts TIMESTAMP_NTZ, windows ARRAY<{WINDOW}>, sketch BINARY"
)


def _samples(progress: DataFrame, timings: DataFrame) -> DataFrame:
    """Progress samples and fetch timings as one stream; timings written twice count once."""
    p = progress.select(
        F.lit("progress").alias("kind"), "chain_id", "ts", "last_fetched", "last_saved", "head",
        F.lit(None).cast("double").alias("seconds"),
    )
    t = timings.where(F.col("stage") == "fetch").select(
        F.lit("fetch").alias("kind"), "chain_id", "ts",
        F.lit(None).cast("bigint").alias("last_fetched"), F.lit(None).cast("bigint").alias("last_saved"),
        F.lit(None).cast("bigint").alias("head"), "seconds",
    )
    return p.unionByName(t).dropDuplicates(["kind", "chain_id", "ts", "last_fetched", "last_saved", "head", "seconds"])


def _batch_summary(batch: DataFrame) -> DataFrame:
    """One summary row per chain in the batch (same layout as the stored summary)."""
    prog = batch.where(F.col("kind") == "progress")
    marks = prog.groupBy("chain_id").agg(
        F.max("last_fetched").alias("fetched"),
        F.max("last_saved").alias("saved"),
        F.max("head").alias("head"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    windows = (
        prog.groupBy("chain_id", F.date_trunc("second", "ts").cast("timestamp_ntz").alias("window_start"))
        .agg(F.max(F.struct("ts", "last_fetched")).alias("s"))
        .select("chain_id", F.struct("window_start", "s.ts", "s.last_fetched").alias("w"))
    )
    windows = _last_two(windows)
    sketches = (
        batch.where(F.col("kind") == "fetch")
        .groupBy("chain_id")
        .agg(F.kll_sketch_agg_double("seconds", SKETCH_K).alias("sketch"))
    )
    return (
        marks.join(windows, "chain_id", "full")
        .join(sketches, "chain_id", "full")
        .select(*[c.split()[0] for c in SUMMARY_SCHEMA.split(", ")])
    )


def _last_two(windows: DataFrame) -> DataFrame:
    """Per chain, the two latest windows (one row each in ``w``) as an array, newest first."""
    merged = windows.groupBy("chain_id", F.col("w.window_start").alias("ws")).agg(
        F.max(F.struct(F.col("w.ts"), F.col("w.last_fetched"))).alias("s")
    )
    ranked = merged.withColumn("r", F.row_number().over(Window.partitionBy("chain_id").orderBy(F.desc("ws"))))
    return (
        ranked.where(F.col("r") <= 2)
        .groupBy("chain_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(F.col("ws").alias("window_start"), "s.ts", "s.last_fetched")), asc=False
            ).alias("windows")
        )
    )


def merge_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two summaries chain by chain; the result is the summary of both inputs' samples."""
    o, n = old.alias("o"), new.alias("n")
    j = o.join(n, F.col("o.chain_id") == F.col("n.chain_id"), "full")

    def pick(fn, c: str) -> Column:
        a, b = F.col(f"o.{c}"), F.col(f"n.{c}")
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(fn(a, b))

    sketch = pick(F.kll_sketch_merge_double, "sketch")
    base = j.select(
        F.coalesce(F.col("o.chain_id"), F.col("n.chain_id")).alias("chain_id"),
        pick(F.greatest, "fetched").alias("fetched"),
        pick(F.greatest, "saved").alias("saved"),
        pick(F.greatest, "head").alias("head"),
        pick(F.least, "first_ts").alias("first_ts"),
        pick(F.greatest, "last_ts").alias("last_ts"),
        F.concat(
            F.coalesce(F.col("o.windows"), F.array().cast(f"array<{WINDOW}>")),
            F.coalesce(F.col("n.windows"), F.array().cast(f"array<{WINDOW}>")),
        ).alias("all_windows"),
        sketch.alias("sketch"),
    )
    windows = _last_two(base.select("chain_id", F.explode("all_windows").alias("w")))
    return base.drop("all_windows").join(windows, "chain_id", "left").select(
        *[c.split()[0] for c in SUMMARY_SCHEMA.split(", ")]
    )


def status_from_summary(summary: DataFrame, reorgs: DataFrame) -> DataFrame:
    """The sync status of each chain with progress samples, from its summary row."""
    last, prev = F.get(F.col("windows"), 0), F.get(F.col("windows"), 1)
    elapsed = F.timestamp_diff("MICROSECOND", prev["ts"], last["ts"]) / F.lit(1e6)
    rate = (
        F.when(prev.isNull(), F.lit(0.0))
        .when(prev["last_fetched"] == 0, F.lit(0.0))
        .otherwise(F.greatest(last["last_fetched"] - prev["last_fetched"], F.lit(0)) / elapsed)
    )
    p99 = F.when(
        F.col("sketch").isNotNull(),
        F.kll_sketch_get_quantile_double(F.col("sketch"), F.lit(0.99)) * 1000,
    )
    with_cols = summary.where(F.col("fetched").isNotNull()).select(
        "chain_id", "fetched", "saved", "head", "first_ts", "last_ts",
        F.coalesce(rate, F.lit(0.0)).cast("double").alias("rate"),
        p99.cast("double").alias("p99_ms"),
    )
    remaining = F.greatest(F.col("head") - F.col("fetched"), F.lit(0))
    r = F.col("rate")
    eta = (
        F.when(remaining == 0, F.lit("Synced"))
        .when(r > 0, status.duration_label(F.floor(remaining / r)))
        .otherwise(F.lit("Calculating..."))
    )

    def ratio(x: str) -> Column:
        return F.when(F.col("head") == 0, F.lit(0.0)).otherwise(F.col(x) / F.col("head"))

    uptime = F.floor(F.timestamp_diff("MICROSECOND", F.col("first_ts"), F.col("last_ts")) / F.lit(1e6))
    return with_cols.join(reorgs.select("chain_id", "reorgs"), "chain_id", "left").select(
        "chain_id",
        "fetched",
        "saved",
        "head",
        remaining.cast("bigint").alias("remaining"),
        "rate",
        eta.alias("eta"),
        ratio("fetched").cast("double").alias("fetch_progress"),
        ratio("saved").cast("double").alias("index_progress"),
        (r > 0).alias("healthy"),
        "p99_ms",
        F.coalesce(F.col("reorgs"), F.lit(0).cast("bigint")).alias("reorgs"),
        uptime.cast("bigint").alias("uptime_seconds"),
    )


class SummaryTable:
    """Versions of the per-chain summary below one folder, one version per micro-batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def versions(self) -> list[int]:
        return sorted(int(d.split("=", 1)[1]) for d in list_dirs(self.spark, self.folder) if d.startswith("v="))

    def read(self, version: int) -> DataFrame:
        return self.spark.read.schema(SUMMARY_SCHEMA).parquet(os.path.join(self.folder, f"v={version}"))

    def before(self, batch_id: int) -> DataFrame | None:
        older = [v for v in self.versions() if v < batch_id]
        return self.read(older[-1]) if older else None

    def latest(self) -> DataFrame | None:
        v = self.versions()
        return self.read(v[-1]) if v else None

    def write(self, batch_id: int, summary: DataFrame) -> None:
        # In as many tasks as computed it: a single one would hold the memory of all their sorts and sketches.
        summary.write.mode("overwrite").parquet(os.path.join(self.folder, f"v={batch_id}"))


def run_status_stream(
    spark: SparkSession, progress_path: str, timings_path: str, reorgs: DataFrame, out: str
) -> DataFrame:
    """Run the status stream over everything landed so far; return each chain's status."""
    table = SummaryTable(spark, os.path.join(out, "summary"))
    reorgs = reorgs.select("chain_id", "reorgs").checkpoint(eager=True)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds three aggregates; compute it (and its deduplication) once.
        batch = batch.persist()
        try:
            new = _batch_summary(batch)
            old = table.before(batch_id)
            table.write(batch_id, new if old is None else merge_summaries(old, new))
        finally:
            batch.unpersist()

    progress = spark.readStream.schema(schemas.PROGRESS).parquet(progress_path)
    timings = spark.readStream.schema(schemas.TIMINGS).parquet(timings_path)
    previous = use_keyed_state_store(spark)
    try:
        q = (
            _samples(progress, timings)
            .writeStream.foreachBatch(sink)
            .option("checkpointLocation", os.path.join(out, "_stream"))
            .trigger(availableNow=True)
            .start()
        )
    finally:
        restore_state_store(spark, previous)
    q.awaitTermination()
    summary = table.latest()
    if summary is None:
        summary = spark.createDataFrame([], SUMMARY_SCHEMA)
    return status_from_summary(summary, reorgs)


def stream_sync_status(spark: SparkSession, root: str) -> DataFrame:
    """Stream progress and timings; return each chain's latest sync status."""
    checkpoint_root(spark)
    ix = ChainIndex(read_table(spark, root, "bundles"), read_table(spark, root, "checkpoints"))
    reorgs = sequencing.reorg_count(ix.changes, ix.arrivals)
    return run_status_stream(
        spark, stream_path(root, "progress"), stream_path(root, "timings"), reorgs, work_dir(spark, "status")
    )

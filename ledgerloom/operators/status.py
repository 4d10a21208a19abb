"""Run history reports: progress, stage timings, rate, ETA and health.

The run writes status samples to ``progress`` and stage durations to
``timings``; these functions are plain aggregations over them.  Samples that
were written twice are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import ordering

# Rank error of percentile_approx is 1/accuracy of the sample count.
PERCENTILE_ACCURACY = 10000
DEFAULT_MAX_BLOCKS_PER_SECOND = 100
DEFAULT_BATCH_SAVE_SIZE = 1000


def distinct_progress(progress: DataFrame) -> DataFrame:
    return progress.dropDuplicates(["chain_id", "ts"])


def progress_marks(progress: DataFrame) -> DataFrame:
    """Per chain: highest head, fetched and saved heights, and the last sample time."""
    return progress.groupBy("chain_id").agg(
        F.max("head").alias("head"),
        F.max("last_fetched").alias("last_fetched"),
        F.max("last_saved").alias("last_saved"),
        F.max("ts").alias("last_ts"),
    )


def stage_latency(timings: DataFrame) -> DataFrame:
    """Per chain and stage: samples, total, min, max and approximate p50, p90 and p99 seconds."""
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        timings.distinct()
        .groupBy("chain_id", "stage")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.sum("seconds").alias("total"),
            F.min("seconds").alias("min"),
            F.max("seconds").alias("max"),
            q.alias("q"),
        )
        .select(
            "chain_id",
            "stage",
            "samples",
            "total",
            "min",
            "max",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def fetch_p99(timings: DataFrame) -> DataFrame:
    """Per chain: fetch samples and the approximate 99th percentile of fetch time in ms."""
    fetch = F.col("stage") == "fetch"
    return (
        timings.distinct()
        .groupBy("chain_id")
        .agg(
            F.count_if(fetch).alias("samples"),
            F.percentile_approx(F.when(fetch, F.col("seconds")), 0.99, PERCENTILE_ACCURACY).alias("p99"),
        )
        .select("chain_id", "samples", (F.col("p99") * 1000).cast("double").alias("p99_ms"))
    )


def fetch_rate(progress: DataFrame) -> DataFrame:
    """Blocks fetched per second between consecutive one-second windows with samples.

    The last sample of each window (ties: higher fetched) is compared with
    the previous window's; the predecessor is found with the two-level
    window of :mod:`ledgerloom.operators.ordering`, never a chain-wide one.
    """
    p = distinct_progress(progress)
    last = (
        p.groupBy("chain_id", F.date_trunc("second", "ts").cast("timestamp_ntz").alias("window_start"))
        .agg(F.max_by(F.struct("ts", "last_fetched"), F.struct("ts", "last_fetched")).alias("s"))
        .select("chain_id", "window_start", "s.ts", "s.last_fetched")
    )
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    keyed = last.withColumn("w", F.timestamp_diff("SECOND", epoch, F.col("window_start")))
    keyed = keyed.withColumn("pv", F.struct("ts", "last_fetched"))
    prev = ordering.carry_previous(keyed, ["chain_id"], "w", "pv", "prev")
    elapsed = F.timestamp_diff("MICROSECOND", F.col("prev.ts"), F.col("ts")) / F.lit(1e6)
    rate = (
        F.when(F.col("prev").isNull(), F.lit(0.0))
        .when(F.col("prev.last_fetched") == 0, F.lit(0.0))
        .otherwise(F.greatest(F.col("last_fetched") - F.col("prev.last_fetched"), F.lit(0)) / elapsed)
    )
    return prev.select("chain_id", "window_start", "ts", "last_fetched", rate.cast("double").alias("rate"))


def fetch_throughput_per_minute(timings: DataFrame) -> DataFrame:
    """Per chain and minute: stage counts and seconds spent."""
    t = timings.distinct()
    st = F.col("stage")

    def secs(name: str) -> Column:
        return F.coalesce(F.sum(F.when(st == name, F.col("seconds"))), F.lit(0.0))

    return t.groupBy("chain_id", F.date_trunc("minute", "ts").cast("timestamp_ntz").alias("minute")).agg(
        F.count_if(st == "fetch").alias("fetches"),
        F.count_if(st == "append").alias("appends"),
        F.count_if(st == "flush").alias("flushes"),
        secs("fetch").alias("fetch_seconds"),
        secs("append").alias("append_seconds"),
        secs("flush").alias("flush_seconds"),
    )


def head_lag_timeline(progress: DataFrame) -> DataFrame:
    """Per chain and hour: how far fetching and saving trailed the head."""
    p = distinct_progress(progress)
    fl = F.greatest(F.col("head") - F.col("last_fetched"), F.lit(0))
    sl = F.greatest(F.col("head") - F.col("last_saved"), F.lit(0))
    return (
        p.select("chain_id", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour"), fl.alias("fl"), sl.alias("sl"))
        .groupBy("chain_id", "hour")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.avg("fl").alias("mean_fetch_lag"),
            F.max("fl").cast("bigint").alias("max_fetch_lag"),
            F.avg("sl").alias("mean_save_lag"),
            F.max("sl").cast("bigint").alias("max_save_lag"),
        )
    )


def duration_label(seconds: Column) -> Column:
    """``1h 02m`` from an hour up, ``2m 05s`` from a minute up, else ``7s``."""
    h = F.floor(seconds / 3600).cast("bigint")
    m = F.floor((seconds % 3600) / 60).cast("bigint")
    s = (seconds % 60).cast("bigint")
    return (
        F.when(seconds >= 3600, F.format_string("%dh %02dm", h, m))
        .when(seconds >= 60, F.format_string("%dm %02ds", F.floor(seconds / 60).cast("bigint"), s))
        .otherwise(F.format_string("%ds", seconds.cast("bigint")))
    )


def last_rates(rates: DataFrame) -> DataFrame:
    """The rate of each chain's last window."""
    return rates.groupBy("chain_id").agg(F.max_by("rate", "window_start").alias("rate"))


def sync_status(progress: DataFrame, rates: DataFrame, p99: DataFrame, reorgs: DataFrame) -> DataFrame:
    """Per chain in ``progress``: heights, remaining, rate, ETA, progress ratios, health, p99, reorgs, uptime."""
    p = distinct_progress(progress)
    marks = p.groupBy("chain_id").agg(
        F.max("last_fetched").alias("fetched"),
        F.max("last_saved").alias("saved"),
        F.max("head").alias("head"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    j = (
        marks.join(last_rates(rates), "chain_id", "left")
        .join(p99.select("chain_id", "p99_ms"), "chain_id", "left")
        .join(reorgs.select("chain_id", "reorgs"), "chain_id", "left")
    )
    rate = F.coalesce(F.col("rate"), F.lit(0.0))
    remaining = F.greatest(F.col("head") - F.col("fetched"), F.lit(0))
    eta = (
        F.when(remaining == 0, F.lit("Synced"))
        .when(rate > 0, duration_label(F.floor(remaining / rate)))
        .otherwise(F.lit("Calculating..."))
    )

    def ratio(x: str) -> Column:
        return F.when(F.col("head") == 0, F.lit(0.0)).otherwise(F.col(x) / F.col("head"))

    uptime = F.floor(F.timestamp_diff("MICROSECOND", F.col("first_ts"), F.col("last_ts")) / F.lit(1e6))
    return j.select(
        "chain_id",
        "fetched",
        "saved",
        "head",
        remaining.cast("bigint").alias("remaining"),
        rate.cast("double").alias("rate"),
        eta.alias("eta"),
        ratio("fetched").cast("double").alias("fetch_progress"),
        ratio("saved").cast("double").alias("index_progress"),
        (rate > 0).alias("healthy"),
        F.col("p99_ms").cast("double").alias("p99_ms"),
        F.coalesce(F.col("reorgs"), F.lit(0).cast("bigint")).alias("reorgs"),
        uptime.cast("bigint").alias("uptime_seconds"),
    )


def chain_settings(chains: DataFrame) -> DataFrame:
    """Effective per-chain settings: defaults applied, names cleaned, a case-free name key."""
    name = F.regexp_replace(F.regexp_replace(F.col("name"), r"^\s+|\s+$", ""), r"\s+", " ")
    batch = F.coalesce(F.col("batch_save_size"), F.lit(DEFAULT_BATCH_SAVE_SIZE)).cast("int")
    return chains.select(
        "chain_id",
        name.alias("name"),
        F.lower(name).alias("name_key"),
        F.coalesce(F.col("max_blocks_per_second"), F.lit(DEFAULT_MAX_BLOCKS_PER_SECOND)).cast("int").alias(
            "max_blocks_per_second"
        ),
        batch.alias("batch_save_size"),
        batch.alias("bucket_size"),
        "op_stack",
    )


def bucket_sizes(chains: DataFrame) -> DataFrame:
    """(chain_id, bucket_size) with the default batch size applied."""
    size = F.coalesce("batch_save_size", F.lit(DEFAULT_BATCH_SAVE_SIZE)).cast("bigint")
    return chains.select("chain_id", size.alias("bucket_size"))


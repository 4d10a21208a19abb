"""The latest head per chain, kept up to date from the announcement stream.

A streaming aggregation keeps, per chain, the announcement with the highest
seq and the highest height seen; its state lives in the checkpoint location,
so a restart continues from it.  Each micro-batch's updated rows are
appended with the batch id, and the current head of a chain is its row from
the latest batch, so announcements arriving out of seq order do not matter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.session import work_dir
from ledgerloom.sources.landing import stream_path

UPDATES_SCHEMA = "chain_id BIGINT, seq BIGINT, number BIGINT, hash STRING, highest BIGINT, batch_id BIGINT"


def head_updates(heads_stream: DataFrame) -> DataFrame:
    return (
        heads_stream.groupBy("chain_id")
        .agg(
            F.max_by(F.struct("seq", "number", "hash"), "seq").alias("h"),
            F.max("number").alias("highest"),
        )
        .select("chain_id", "h.seq", "h.number", "h.hash", "highest")
    )


def run_head_stream(spark: SparkSession, heads_path: str, out: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.HEADS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    updates_path = os.path.join(out, "updates")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(updates_path)

    q = (
        head_updates(reader.parquet(heads_path))
        .writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", os.path.join(out, "_stream"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return latest_heads(spark.read.schema(UPDATES_SCHEMA).parquet(updates_path))


def latest_heads(updates: DataFrame) -> DataFrame:
    return (
        updates.groupBy("chain_id")
        .agg(F.max_by(F.struct("seq", "number", "hash", "highest"), "batch_id").alias("h"))
        .select("chain_id", "h.seq", "h.number", "h.hash", "h.highest")
    )


def stream_chain_head(spark: SparkSession, root: str) -> DataFrame:
    """Stream the head announcements; return each chain's latest head."""
    return run_head_stream(spark, stream_path(root, "heads"), work_dir(spark, "heads"))

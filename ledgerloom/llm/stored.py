"""Intermediate tables and bounded samples of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import work_dir


#: Rows and bytes that Spark sends to Python at a time.  Texts are long, and both sides hold a whole batch.
ARROW_LIMITS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 1000,
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20,
}


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Plan queries with Arrow batches within ``ARROW_LIMITS``; then restore the settings."""
    before = {name: spark.conf.get(name) for name in ARROW_LIMITS}
    for name, limit in ARROW_LIMITS.items():
        if not 0 < _number(before[name]) <= limit:
            spark.conf.set(name, limit)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@contextmanager
def without_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query as it ends; then restore the setting.

    It suits queries that run once, such as those of ``stored``.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, True)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _number(setting: str) -> int:
    """A plain number; sizes with a unit count as unlimited."""
    return int(setting) if setting.lstrip("-").isdigit() else 0


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh shared folder and read it back.

    It cuts the lineage: what has been computed survives lost executors and is
    not computed again, and Spark knows the table's size when it plans a join.
    """
    path = work_dir(frame.sparkSession, name)
    with small_batches(frame.sparkSession):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def chance(*columns: str, seed: int = 0) -> Column:
    """A number from 0 up to 1 that depends only on the given columns and the seed."""
    return F.xxhash64(F.lit(seed), *columns) / F.lit(2.0**64) + F.lit(0.5)


def class_sample(frame: DataFrame, label: str, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each value of ``label``, chosen by a hash of ``key``.

    ``label`` must have few values: their counts come to the driver.
    """
    counts = frame.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    share = F.lit(0.0)
    for value, count in counts:
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, rows / count))).otherwise(share)
    return frame.where(F.col(label).isNotNull() & (chance(key) < share))

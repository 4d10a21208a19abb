"""Readers of the landing tables.

Each table is read with its explicit schema.  ``bundles`` rows that share
``(chain_id, seq)`` are copies of one delivery landed twice; :func:`deliveries`
keeps one of them.  Deduplication is keyed on ``(chain_id, seq)`` only, so the
shuffle is hash-partitioned on that key and later joins on it reuse it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.session import checkpoint_root


def table_path(root: str, name: str) -> str:
    """Location of a landing table below ``root`` (a folder or a single Parquet file)."""
    single = os.path.join(root, f"{name}.parquet")
    return single


def stream_path(root: str, name: str) -> str:
    """The same location for a file stream, which takes a single file as a pattern only."""
    return os.path.join(root, f"{name}.parque[t]")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landing table ``name`` from ``root`` with its explicit schema."""
    return spark.read.schema(schemas.LANDING[name]).parquet(table_path(root, name))


def read_all(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in schemas.LANDING}


KEYS = ["chain_id", "seq"]
# A landed row's copy id: its file and its row within the file.
COPY = ["__file", "__row"]
# Copy ids sent to every task at most, some 100 bytes each.
SENT_IDS = 1_000_000


def with_copy_id(bundles: DataFrame) -> DataFrame:
    """Add the copy id columns; ``bundles`` must come straight from a file reader."""
    return bundles.select(
        "*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row")
    )


def in_their_files(bundles: DataFrame, copies: DataFrame) -> DataFrame:
    """The landed rows of the files that hold the given copies; other files are not opened.

    The names of these files come to the driver, so it suits what landed lately.
    """
    files = [row[0] for row in copies.select(COPY[0]).distinct().collect()]
    return bundles.where(F.col("_metadata.file_path").isin(files))


def chosen_copies(copies: DataFrame) -> DataFrame:
    """One copy id per ``(chain_id, seq)`` from rows holding the keys and copy ids only."""
    return (
        copies.groupBy(*KEYS)
        .agg(F.min(F.struct(*COPY)).alias("__c"))
        .select(*KEYS, *[F.col("__c")[c].alias(c) for c in COPY])
    )


def only_copies(landed: DataFrame, copies: DataFrame) -> DataFrame:
    """The rows of ``landed`` (with copy ids) that ``copies`` names by their copy ids.

    Payloads are large, so they should be read where they are and not shuffled.  The ids
    of the wanted rows, or of all others if those are fewer, are computed first and sent
    to every task: two numbers each, the file by a hash of its name.  Only if both
    exceed ``SENT_IDS`` does Spark choose the join.
    """
    checkpoint_root(landed.sparkSession)
    ids = [F.xxhash64("__file").alias("__f"), F.col("__row").alias("__r")]
    wanted = copies.select(*ids).checkpoint()
    others = landed.select(*ids).join(wanted, ["__f", "__r"], "left_anti").checkpoint()
    fewer, how, count = others, "left_anti", others.count()
    if (n := wanted.count()) < count:
        fewer, how, count = wanted, "left_semi", n
    if count <= SENT_IDS:
        fewer = F.broadcast(fewer)
    return landed.join(fewer, (F.xxhash64("__file") == F.col("__f")) & (F.col("__row") == F.col("__r")), how)


def one_copy(bundles: DataFrame, copies: DataFrame) -> DataFrame:
    """The payload rows of the given copy ids.

    Deduplicating payloads with ``dropDuplicates`` would aggregate whole
    nested columns and stop the reader from pruning them, so rows are
    selected by copy id instead.  Every later projection stays pushed down to the scan.
    """
    return only_copies(with_copy_id(bundles), copies).drop(*COPY)


def deliveries(bundles: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One row per ``(chain_id, seq)`` (copies landed twice are one delivery), optionally only ``keys``."""
    ids = with_copy_id(bundles).select(*KEYS, *COPY)
    if keys is not None:
        ids = ids.join(keys.select(*KEYS), KEYS, "left_semi")
    return one_copy(bundles, chosen_copies(ids))


def in_range(df: DataFrame, lo: int | None, hi: int | None, column: str = "number") -> DataFrame:
    """Rows with ``lo <= column <= hi``; either bound may be open.  Pushed down to the scan."""
    if lo is not None:
        df = df.where(F.col(column) >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col(column) <= F.lit(hi))
    return df

"""Order-dependent helpers that never put a whole chain into one window.

A chain's rows ordered by height or seq form one long sequence, and one
busy chain may hold a large share of all rows.  A window partitioned by
chain alone would push all of them through one task.  These helpers split
the order key into fixed-width buckets, run the window inside each
``(chain, bucket)``, and carry values across bucket edges through a table
with one row per bucket, which is small (rows / width).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.hex import idiv

# Rows per bucket for the two-level windows: large enough that the bucket
# table is tiny, small enough that one bucket is a small task.
WIDTH = 1 << 16


def _bucket(order: str, width: int) -> Column:
    return idiv(F.col(order), width)


def carry_previous(
    df: DataFrame, part: list[str], order: str, value: str, out: str, width: int = WIDTH, tiebreak: list | None = None
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at a strictly earlier position.

    Positions are ordered by ``order`` then ``tiebreak`` within ``part``.
    """
    tiebreak = tiebreak or []
    b = "__bkt"
    d = df.withColumn(b, _bucket(order, width))
    w_in = (
        Window.partitionBy(*part, b)
        .orderBy(F.col(order), *tiebreak)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    d = d.withColumn("__within", F.last(F.col(value), ignorenulls=True).over(w_in))
    per_bucket = d.groupBy(*part, b).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(F.col(order), *tiebreak))).alias("__bl")
    )
    w_b = Window.partitionBy(*part).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("__carry", F.last("__bl", ignorenulls=True).over(w_b)).drop("__bl")
    return (
        d.join(carry, [*part, b], "left")
        .withColumn(out, F.coalesce("__within", "__carry"))
        .drop("__within", "__carry", b)
    )


def carry_next(
    df: DataFrame, part: list[str], order: str, value: str, out: str, width: int = WIDTH
) -> DataFrame:
    """Add ``out``: the first non-null ``value`` at a strictly later position of ``order``."""
    b = "__bkt"
    d = df.withColumn(b, _bucket(order, width))
    w_in = Window.partitionBy(*part, b).orderBy(F.col(order)).rowsBetween(1, Window.unboundedFollowing)
    d = d.withColumn("__within", F.first(F.col(value), ignorenulls=True).over(w_in))
    per_bucket = d.groupBy(*part, b).agg(
        F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order))).alias("__bf")
    )
    w_b = Window.partitionBy(*part).orderBy(b).rowsBetween(1, Window.unboundedFollowing)
    carry = per_bucket.withColumn("__carry", F.first("__bf", ignorenulls=True).over(w_b)).drop("__bf")
    return (
        d.join(carry, [*part, b], "left")
        .withColumn(out, F.coalesce("__within", "__carry"))
        .drop("__within", "__carry", b)
    )


def running_count_before(
    df: DataFrame, part: list[str], order: str, out: str, width: int = WIDTH
) -> DataFrame:
    """Add ``out``: how many rows of ``part`` have a smaller ``order`` (exclusive prefix count)."""
    b = "__bkt"
    d = df.withColumn(b, _bucket(order, width))
    w_in = Window.partitionBy(*part, b).orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("__within", F.count(F.lit(1)).over(w_in))
    per_bucket = d.groupBy(*part, b).agg(F.count(F.lit(1)).alias("__n"))
    w_b = Window.partitionBy(*part).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("__carry", F.coalesce(F.sum("__n").over(w_b), F.lit(0))).drop("__n")
    return (
        d.join(carry, [*part, b], "left")
        .withColumn(out, (F.col("__within") + F.col("__carry")).cast("bigint"))
        .drop("__within", "__carry", b)
    )


def top_k(
    df: DataFrame, part: list[str], order: list[Column], k: int, rank_col: str, split: Column, dense: bool = False
) -> DataFrame:
    """Rows ranked 1..k within ``part`` by ``order``, ranked without a whole-group window.

    Each group is first cut by ``split`` (a hash of the row key, say) into
    sub-groups; each sub-group keeps its own top k (all ties kept), and the
    survivors, at most ``k`` per sub-group plus ties, are ranked per group.
    With ``dense`` the rank is a dense rank and ties at rank k are all kept.
    """
    fn = F.dense_rank if dense else F.rank
    d = df.withColumn("__split", split)
    local = d.withColumn("__r", fn().over(Window.partitionBy(*part, "__split").orderBy(*order))).where(
        F.col("__r") <= k
    )
    rank_fn = F.dense_rank() if dense else F.row_number()
    ranked = local.withColumn(rank_col, rank_fn.over(Window.partitionBy(*part).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= k).drop("__split", "__r")

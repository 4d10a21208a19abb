"""Exact sums of 256-bit amounts against Python integers."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.functions import bignum


def test_sum_of_wide_amounts_is_exact(spark):
    rng = random.Random(3)
    rows = []
    for g in range(5):
        for _ in range(40):
            rows.append((g, str(rng.getrandbits(rng.choice([8, 64, 200, 256])))))
    rows.append((5, str(2**256 - 1)))
    rows.append((5, str(2**256 - 1)))
    rows.append((6, None))
    df = spark.createDataFrame(rows, "g INT, v STRING")
    n = bignum.AMOUNT_LIMBS
    out = (
        df.select("g", *bignum.with_limbs(bignum.text_limbs(F.col("v"), n), "v"))
        .groupBy("g")
        .agg(*bignum.sum_limbs("v", n))
        .select("g", bignum.limbs_text("v", n).alias("total"))
        .collect()
    )
    want = {}
    for g, v in rows:
        want[g] = want.get(g, 0) + (int(v) if v is not None else 0)
    assert {r["g"]: r["total"] for r in out} == {g: str(t) for g, t in want.items()}


def test_fee_limbs_are_exact(spark):
    cases = [(21000, 10**9), (2**62, 2**64 - 1), (0, 5), (123456789, 987654321012345678)]
    df = spark.createDataFrame(
        [(i, g, Decimal(p)) for i, (g, p) in enumerate(cases)], "i INT, gas BIGINT, price DECIMAL(20,0)"
    )
    n = bignum.FEE_LIMBS
    out = (
        df.select("i", *bignum.with_limbs(bignum.fee_limbs(F.col("gas"), F.col("price")), "f"))
        .groupBy("i")
        .agg(*bignum.sum_limbs("f", n))
        .select("i", bignum.limbs_text("f", n).alias("fee"))
        .collect()
    )
    assert {r["i"]: r["fee"] for r in out} == {i: str(g * p) for i, (g, p) in enumerate(cases)}

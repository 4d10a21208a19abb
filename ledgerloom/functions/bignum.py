"""Exact sums of unbounded non-negative integers held as base-10 text.

Amounts in wei reach 2**256 - 1 and sums of them go further, past what
DECIMAL(38,0) holds.  A value is split into fixed base-10**6 limbs, one
BIGINT column per limb, so that the aggregation is an ordinary ``sum`` per
limb: it combines map-side, runs in generated code, and cannot overflow
before 9 * 10**12 rows fall into one group.  Carries are propagated once
per group after the aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.hex import idiv, limbs_to_text

WIDTH = 6
_BASE = 10**WIDTH
# 2**256 has 78 digits; 14 limbs of 6 digits hold 84.
AMOUNT_LIMBS = 14
# gas_used (< 2**63) times a gas price (< 2**64) has at most 39 digits.
FEE_LIMBS = 7


def text_limbs(text: Column, n: int) -> list[Column]:
    """Little-endian limbs of a base-10 text value of at most ``6 * n`` digits."""
    padded = F.lpad(F.coalesce(text, F.lit("0")), n * WIDTH, "0")
    return [padded.substr((n - 1 - i) * WIDTH + 1, WIDTH).cast("bigint") for i in range(n)]


def decimal_limbs(value: Column, n: int) -> list[Column]:
    """Limbs of a non-negative DECIMAL(p,0) or integer column."""
    return text_limbs(value.cast("decimal(38,0)").cast("string"), n)


def fee_limbs(gas_used: Column, gas_price: Column) -> list[Column]:
    """Limbs of ``gas_used * gas_price`` computed exactly.

    The price (DECIMAL(20,0)) is split at 10**12 so both partial products fit
    DECIMAL(38,0); the high part is shifted by two limbs.
    """
    gas = gas_used.cast("decimal(19,0)")
    hi = F.floor(gas_price / F.lit(10**12).cast("decimal(13,0)")).cast("decimal(8,0)")
    lo = (gas_price - hi * F.lit(10**12).cast("decimal(13,0)")).cast("decimal(12,0)")
    lo_limbs = decimal_limbs(gas * lo, FEE_LIMBS)
    hi_limbs = decimal_limbs(gas * hi, FEE_LIMBS - 2)
    zero = F.lit(0).cast("bigint")
    shifted = [zero, zero] + hi_limbs
    return [lo_limbs[i] + shifted[i] for i in range(FEE_LIMBS)]


def limb_names(prefix: str, n: int) -> list[str]:
    return [f"__{prefix}_l{i}" for i in range(n)]


def with_limbs(limbs: list[Column], prefix: str) -> list[Column]:
    """Limb columns aliased for a later :func:`sum_limbs`."""
    return [c.alias(name) for c, name in zip(limbs, limb_names(prefix, len(limbs)))]


def sum_limbs(prefix: str, n: int) -> list[Column]:
    """Aggregate expressions summing each limb column made by :func:`with_limbs`."""
    return [F.sum(name).alias(name) for name in limb_names(prefix, n)]


def limbs_text(prefix: str, n: int) -> Column:
    """Base-10 text of summed limb columns, carries propagated; ``'0'`` for an empty group."""
    sums = F.array(*[F.coalesce(F.col(name), F.lit(0).cast("bigint")) for name in limb_names(prefix, n)])

    def carry(s: Column, x: Column) -> Column:
        v = x + s["c"]
        return F.struct(F.concat(s["l"], F.array(v % _BASE)).alias("l"), idiv(v, _BASE).alias("c"))

    start = F.struct(F.array().cast("array<bigint>").alias("l"), F.lit(0).cast("bigint").alias("c"))
    normalized = F.aggregate(
        sums, start, carry, lambda s: F.concat(s["l"], F.array(s["c"]))
    )
    return limbs_to_text(normalized, WIDTH)


def signed_text(limbs: list[Column]) -> Column:
    """Base-10 text of a sum of signed limb columns, with '-' before a negative number."""

    def carried(sign: int) -> Column:
        def carry(s: Column, x: Column) -> Column:
            v = x * sign + s["c"]
            digit = F.pmod(v, F.lit(_BASE))
            return F.struct(F.concat(s["l"], F.array(digit)).alias("l"), idiv(v - digit, _BASE).alias("c"))

        start = F.struct(F.array().cast("array<bigint>").alias("l"), F.lit(0).cast("bigint").alias("c"))
        return F.aggregate(F.array(*limbs), start, carry)

    # The last carry has the number's sign.
    up = carried(1)
    negative = F.concat(F.lit("-"), limbs_to_text(F.concat(carried(-1)["l"], F.array(carried(-1)["c"])), WIDTH))
    return F.when(up["c"] < 0, negative).otherwise(limbs_to_text(F.concat(up["l"], F.array(up["c"])), WIDTH))


def limb_columns(prefix: str, n: int, width: int | None = None) -> list[Column]:
    """Summed limb columns with null as 0, filled up with zeros to ``width`` limbs."""
    zero = F.lit(0).cast("bigint")
    return [F.coalesce(F.col(name), zero) for name in limb_names(prefix, n)] + [zero] * ((width or n) - n)

"""Decoding of JSON-RPC hex text into typed columns.

A node returns quantities as ``0x`` followed by hex digits and byte strings
as ``0x`` followed by an even number of hex digits.  Spark's ``conv`` and
``unhex`` accept malformed input silently (``conv('1z', 16, 10)`` is ``1``,
``unhex`` pads odd lengths), so every decoder here is paired with a validity
predicate and decodes only what passes it; anything else becomes null and is
reported by validation.  All expressions are built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_64 = 18446744073709551616
_HEX_DIGITS = "0123456789abcdef"
# Latest representable TIMESTAMP second (9999-12-31 23:59:59 UTC).
_MAX_EPOCH_SECONDS = 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a: Column, b: Column | int) -> Column:
    """Integer division that stays in BIGINT (no round trip through double)."""
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def digits(c: Column | str) -> Column:
    """The hex digits after the ``0x`` prefix."""
    return F.substring(_col(c), 3, 1 << 30)


def significant(c: Column | str) -> Column:
    """Hex digits without the prefix and without leading zeros."""
    return F.ltrim(digits(c), F.lit("0"))


def _has_prefix(c: Column) -> Column:
    return F.startswith(c, F.lit("0x"))


def _all_hex(d: Column) -> Column:
    """True when every character of ``d`` is a hex digit (``unhex`` gives null otherwise).

    An odd count is padded with a leading zero first, so only the digits are
    judged.  A plain byte loop, cheaper than a regex on long call data.
    """
    padded = F.when(F.length(d) % 2 == 1, F.concat(F.lit("0"), d)).otherwise(d)
    return F.unhex(padded).isNotNull()


def is_quantity(c: Column | str, bits: int = 63) -> Column:
    """True when ``c`` is ``0x`` plus hex digits with a value below ``2**bits``.

    Hex digits may be of either case.  Null input gives null, so the caller
    decides whether absence is allowed.
    """
    c = _col(c)
    sig = significant(c)
    n = F.length(sig)
    full, rest = divmod(bits, 4)
    if rest == 0:
        fits = n <= full
    else:
        lead = list(_HEX_DIGITS[: 1 << rest])
        fits = (n <= full) | ((n == full + 1) & F.lower(F.substring(sig, 1, 1)).isin(*lead))
    d = digits(c)
    return _has_prefix(c) & (F.length(d) > 0) & _all_hex(d) & fits


def is_bytes(c: Column | str) -> Column:
    """True when ``c`` is ``0x`` plus an even number of hex digits (``0x`` alone is empty)."""
    c = _col(c)
    return _has_prefix(c) & (F.length(c) % 2 == 0) & _all_hex(digits(c))


def to_long(c: Column | str) -> Column:
    """Hex quantity below 2**63 as BIGINT; null when absent or invalid."""
    c = _col(c)
    return F.when(is_quantity(c, 63), F.conv(digits(c), 16, 10).cast("bigint"))


def to_short(c: Column | str) -> Column:
    """Hex quantity below 2**15 as SMALLINT (transaction type codes)."""
    c = _col(c)
    return F.when(is_quantity(c, 15), F.conv(digits(c), 16, 10).cast("smallint"))


def to_u64_decimal(c: Column | str) -> Column:
    """Hex quantity below 2**64 as DECIMAL(20,0), which holds the whole unsigned range."""
    c = _col(c)
    return F.when(is_quantity(c, 64), F.conv(digits(c), 16, 10).cast("decimal(20,0)"))


def to_bytes(c: Column | str) -> Column:
    """Hex byte string as BINARY; ``0x`` is empty bytes; null when absent or invalid."""
    c = _col(c)
    return F.when(is_bytes(c), F.unhex(digits(c)))


def seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a UTC TIMESTAMP_NTZ, independent of the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(
        seconds.between(0, _MAX_EPOCH_SECONDS), F.timestamp_add("SECOND", seconds, epoch)
    )


def hex_text(b: Column | str) -> Column:
    """Bytes as lower-case ``0x`` text."""
    return F.concat(F.lit("0x"), F.lower(F.hex(_col(b))))


def to_decimal_text(c: Column | str) -> Column:
    """Hex quantity up to 2**256 - 1 as exact base-10 text without leading zeros.

    Up to 16 significant hex digits ``conv`` is exact (it is unsigned 64-bit).
    Up to 30 digits the value is ``high * 2**64 + low`` in DECIMAL(38,0).
    Beyond that the digits are folded 7 at a time into nine base-10**9 limbs
    with nested ``aggregate``; only the rare huge values take that path.
    Null when absent or not a quantity below 2**256.
    """
    c = _col(c)
    sig = significant(c)
    n = F.length(sig)
    return F.when(
        is_quantity(c, 256),
        F.when(n == 0, F.lit("0"))
        .when(n <= 16, F.conv(sig, 16, 10))
        .when(n <= 30, _mid_text(sig, n))
        .otherwise(_wide_text(sig)),
    )


def _mid_text(sig: Column, n: Column) -> Column:
    hi = F.conv(sig.substr(F.lit(1), n - 16), 16, 10).cast("decimal(17,0)")
    lo = F.conv(sig.substr(n - 15, F.lit(16)), 16, 10).cast("decimal(20,0)")
    return (hi * F.lit(str(TWO_POW_64)).cast("decimal(20,0)") + lo).cast("decimal(38,0)").cast("string")


_FOLD_LIMB = 1000000000
_FOLD_MUL = 1 << 28  # seven hex digits per step


def _wide_text(sig: Column) -> Column:
    padded = F.lpad(sig, 70, "0")

    def step(acc: Column, k: Column) -> Column:
        chunk = F.conv(padded.substr(k * 7 + 1, F.lit(7)), 16, 10).cast("bigint")

        def carry(s: Column, i: Column) -> Column:
            v = acc[i] * _FOLD_MUL + s["c"]
            return F.struct(
                F.concat(s["l"], F.array(v % _FOLD_LIMB)).alias("l"),
                idiv(v, _FOLD_LIMB).alias("c"),
            )

        start = F.struct(F.array().cast("array<bigint>").alias("l"), chunk.alias("c"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(8)), start, carry, lambda s: s["l"])

    limbs = F.aggregate(
        F.sequence(F.lit(0), F.lit(9)), F.array_repeat(F.lit(0).cast("bigint"), 9), step
    )
    return limbs_to_text(limbs, 9)


def limbs_to_text(limbs: Column, width: int) -> Column:
    """Little-endian base-10**width limbs as base-10 text without leading zeros.

    The most significant limb may exceed 10**width (a sum that carried past
    the top); it is printed whole.
    """
    top = F.element_at(limbs, -1).cast("string")
    rest = F.array_join(
        F.transform(
            F.reverse(F.slice(limbs, 1, F.size(limbs) - 1)),
            lambda x: F.lpad(x.cast("string"), width, "0"),
        ),
        "",
    )
    return F.regexp_replace(F.concat(top, rest), r"^0+(?!$)", "")

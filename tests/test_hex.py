"""Hex decoding against Python integers, including the malformed inputs a node can return."""

import random

from pyspark.sql import functions as F

from ledgerloom.functions import hex as hx


def _values():
    rng = random.Random(7)
    vals = [0, 1, 15, 16, 255, 2**63 - 1, 2**63, 2**64 - 1, 2**64, 2**128 + 12345, 2**256 - 1]
    vals += [rng.getrandbits(rng.randint(1, 256)) for _ in range(300)]
    return vals


def test_decimal_text_matches_python_int(spark):
    vals = _values()
    rows = [(i, hex(v)) for i, v in enumerate(vals)]
    # Upper-case digits and leading zeros are valid quantities too.
    rows += [(len(rows), "0x00FF"), (len(rows) + 1, "0xABCDEF")]
    df = spark.createDataFrame(rows, "i INT, h STRING")
    got = {r["i"]: r["t"] for r in df.select("i", hx.to_decimal_text("h").alias("t")).collect()}
    for i, h in rows:
        assert got[i] == str(int(h, 16)), h


def test_malformed_quantities_are_null(spark):
    bad = ["0x", "12", "0x1z", "0xg", "", None, "0x 1"]
    df = spark.createDataFrame([(b,) for b in bad], "h STRING")
    out = df.select(hx.to_long("h").alias("n"), hx.to_decimal_text("h").alias("t")).collect()
    assert all(r["n"] is None and r["t"] is None for r in out)


def test_long_and_u64_bounds(spark):
    df = spark.createDataFrame(
        [(hex(2**63 - 1),), (hex(2**63),), (hex(2**64 - 1),), (hex(2**64),)], "h STRING"
    )
    out = df.select(hx.to_long("h").alias("n"), hx.to_u64_decimal("h").alias("d")).collect()
    assert out[0]["n"] == 2**63 - 1 and out[1]["n"] is None
    assert int(out[2]["d"]) == 2**64 - 1 and out[3]["d"] is None


def test_bytes_need_even_length(spark):
    df = spark.createDataFrame([("0xabcd",), ("0xabc",), ("0x",), ("abcd",)], "h STRING")
    out = [r["b"] for r in df.select(hx.to_bytes("h").alias("b")).collect()]
    assert out[0] == bytes.fromhex("abcd")
    assert out[1] is None
    assert out[2] == b""
    assert out[3] is None


def test_seconds_to_timestamp_is_utc(spark):
    df = spark.createDataFrame([(0,), (1700000000,)], "s BIGINT")
    out = [r["t"].isoformat() for r in df.select(hx.seconds_to_timestamp(F.col("s")).alias("t")).collect()]
    assert out == ["1970-01-01T00:00:00", "2023-11-14T22:13:20"]

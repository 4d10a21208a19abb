"""Small text helpers shared by the corpus operators."""

from __future__ import annotations

import functools
import gc
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Code points with the Unicode property White_Space.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A run of white space with the word after it.  Splitters that never join
#: characters across the start of a white-space run can work on these apart.
SPACED_WORD = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")


class Memo(dict):
    """Remembers ``compute(key)`` for the first ``limit`` keys; later keys are computed each time.

    Frequent words come early in any text, so a full memo still answers most
    lookups while its memory stays bounded.
    """

    def __init__(self, compute: Callable, limit: int = 1 << 17):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) < self.limit:
            self[key] = value
        return value


_lasting: dict[tuple, object] = {}


def lasting(make: Callable, *given):
    """``make(*given)``, kept in this Python worker so that what it remembers serves later tasks.

    Only one is kept.  Spark reuses its workers, and what one operator remembered would
    otherwise take memory from all that follow it.
    """
    if (make, given) not in _lasting:
        forget()
        _lasting[make, given] = make(*given)
    return _lasting[make, given]


def forget() -> None:
    """Free what an earlier operator left in this Python worker."""
    if _lasting:
        _lasting.clear()
        gc.collect()  # remembered values refer to each other


_STEP = 0x9E3779B97F4A7C15
_SPACE = re.compile(rb"[ \t\n\r\x0b\x0c]")
#: Bytes of a text that are hashed at a time.
PIECE = 1 << 19
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(b" \t\n\r\x0b\x0c")] = True


@functools.lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse modulo 2**64."""
    steps = (np.full(size, value, dtype=np.uint64) for value in (_STEP, pow(_STEP, -1, 1 << 64)))
    return tuple(np.cumprod(s) for s in steps)


def hashed_words(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash and the length of each word between ASCII white space.

    A long text is worked through in pieces that end at white space, as the sums need
    many times a piece's size.
    """
    if len(raw) <= PIECE:
        return _hashed_words(raw)
    made, start = [], 0
    while start < len(raw):
        gap = _SPACE.search(raw, start + PIECE)
        end = gap.start() if gap else len(raw)
        made.append(_hashed_words(raw[start:end]))
        start = end
    hashes, lengths = zip(*made, strict=True)
    return np.concatenate(hashes), np.concatenate(lengths)


def _hashed_words(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The words of one piece.

    A word's hash is a polynomial of its bytes.  It comes from running sums over the whole
    piece, so no word is handled on its own.
    """
    data = np.frombuffer(raw, dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_IS_SPACE[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers(1 << max(12, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * inverses[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes, ends - starts


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every run of ``width`` neighbouring word hashes; the order of words counts."""
    count = len(hashes) - width + 1
    out = np.zeros(max(count, 0), dtype=np.uint64)
    for k in range(width):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[k : k + len(out)]
        out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into small ones, so that few texts are unpacked at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_batches(
    frame: DataFrame,
    columns: list[str],
    schema: str,
    task: Callable[[], Callable[[pa.RecordBatch], dict]],
) -> DataFrame:
    """Run ``task()`` once per task and apply what it returns to each Arrow batch of ``columns``.

    The batch function returns a dict of column values in the order of ``schema``.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = task()
        for batch in slices(batches):
            made = apply(batch)
            columns_made = [made[field.name] for field in arrow]
            yield pa.RecordBatch.from_arrays(
                [
                    values if isinstance(values, pa.Array) else pa.array(values, field.type)
                    for field, values in zip(arrow, columns_made, strict=True)
                ],
                schema=arrow,
            )

    return frame.select(*columns).mapInArrow(run, schema)

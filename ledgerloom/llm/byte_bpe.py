"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is cut into pre-tokens by the vocabulary's split pattern.  A pre-token
that is itself in the vocabulary is found through a minimal perfect hash; any
other is merged from single bytes with a heap of candidate pairs over a linked
list.  The ids equal those of the ``tiktoken`` library for the same rank file.
"""

from __future__ import annotations

import base64
import pickle
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.text_units import SPACED_WORD, Memo, lasting, map_batches

#: The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_MASK = (1 << 64) - 1


def _slot(digest: int, seed: int, size: int) -> int:
    mixed = (digest ^ seed * 0x9E3779B97F4A7C15) & _MASK
    mixed = (mixed ^ mixed >> 31) * 0xBF58476D1CE4E5B9 & _MASK
    return (mixed >> 20) % size


class PerfectHash:
    """Minimal perfect hash over byte strings by hashing and displacing.

    Keys fall into small buckets; for each bucket, largest first, the first seed
    that sends all of its keys to free slots is kept.  A bucket of one key names a
    free slot itself, as a negative number.  With n keys there are n slots, so a
    lookup reads one seed and compares one stored key.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.size = len(ranks)
        self.buckets = max(1, self.size // 2)
        grouped: dict[int, list[tuple[int, bytes]]] = {}
        for key in ranks:
            digest = xxhash.xxh3_64_intdigest(key)
            grouped.setdefault(digest % self.buckets, []).append((digest, key))
        self.seeds = [0] * self.buckets
        self.keys: list[bytes | None] = [None] * self.size
        self.ids = [0] * self.size
        by_size = sorted(grouped.items(), key=lambda item: -len(item[1]))
        for bucket, members in by_size:
            seed = 0
            while len(members) > 1:
                slots = [_slot(digest, seed, self.size) for digest, _ in members]
                if len(set(slots)) == len(slots) and all(self.keys[s] is None for s in slots):
                    break
                seed += 1
            if len(members) == 1:
                break
            self.seeds[bucket] = seed
            for slot, (_, key) in zip(slots, members, strict=True):
                self.keys[slot], self.ids[slot] = key, ranks[key]
        free = (slot for slot, key in enumerate(self.keys) if key is None)
        for bucket, members in by_size:
            if len(members) == 1:
                slot, key = next(free), members[0][1]
                self.seeds[bucket] = ~slot
                self.keys[slot], self.ids[slot] = key, ranks[key]

    def get(self, key: bytes) -> int | None:
        if not self.size:
            return None
        digest = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[digest % self.buckets]
        slot = ~seed if seed < 0 else _slot(digest, seed, self.size)
        return self.ids[slot] if self.keys[slot] == key else None


def merge_bytes(piece: bytes, rank) -> list[int]:
    """Merge a byte string: always the adjacent pair of lowest rank, the leftmost among equals.

    ``rank(bytes)`` gives a token's id or None.  Parts are linked by their start
    positions, and pairs wait in a heap; a pair whose parts have changed since is
    skipped when it comes up.
    """
    n = len(piece)
    after = [*range(1, n + 1), n]
    before = list(range(-1, n))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
    heapify(heap)
    while heap:
        _, left, end = heappop(heap)
        right = after[left]
        if right >= n or after[right] != end:
            continue
        after[right] = n  # a part that is gone matches no pair
        after[left] = end
        if end < n:
            before[end] = left
            if (r := rank(piece[left : after[end]])) is not None:
                heappush(heap, (r, left, after[end]))
        if (start := before[left]) >= 0 and (r := rank(piece[start:end])) is not None:
            heappush(heap, (r, start, end))
    ids, at = [], 0
    while at < n:
        ids.append(rank(piece[at : after[at]]))
        at = after[at]
    return ids


class ByteVocabulary:
    """Encodes and decodes single texts; built on the driver and sent to the tasks (a few MB)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        self.known = PerfectHash(ranks)
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self._ready()

    def _ready(self) -> None:
        self._split = regex.compile(self.pattern)
        self._ranks = {token: i for i, token in enumerate(self.tokens) if token}
        self._pieces = Memo(self._encode_piece, 1 << 18)
        self._words = Memo(self._encode_word)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._ready()

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteVocabulary:
        """Read a rank file: one base64 token and its rank per line."""
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs}, pattern)

    def _encode_piece(self, piece: str) -> bytes:
        raw = piece.encode()
        whole = self.known.get(raw)
        ids = [whole] if whole is not None else merge_bytes(raw, self._ranks.get)
        return np.array(ids, dtype="<u4").tobytes()

    def _encode_word(self, word: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self._split.findall(word)))

    def encode(self, text: str) -> bytes:
        """A text's ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._words.__getitem__, SPACED_WORD.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that a run of ids stands for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def _shared(spark: SparkSession, vocabulary: ByteVocabulary):
    return spark.sparkContext.broadcast(pickle.dumps(vocabulary))


def encode(
    frame: DataFrame, vocabulary: ByteVocabulary, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode whole texts: ``key``, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is binary, the ids as little-endian unsigned 32-bit integers.
    A null or empty text has no tokens.  Repeated rows are encoded each; other
    columns are left behind, so none can clash.  Characters that only newer
    Unicode versions define may be cut differently by other libraries.
    """
    packed = _shared(frame.sparkSession, vocabulary)

    def task():
        words = lasting(pickle.loads, packed.value)

        def batch(rows: pa.RecordBatch) -> dict:
            ids = [words.encode(t) if t else b"" for t in rows.column(1).to_pylist()]
            return {key: rows.column(0), "n_tokens": [len(i) // 4 for i in ids], "token_ids": ids}

        return batch

    kind = frame.schema[key].dataType.simpleString()
    return map_batches(frame, [key, text], f"`{key}` {kind}, n_tokens bigint, token_ids binary", task)


def decode(frame: DataFrame, vocabulary: ByteVocabulary, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the binary column ``ids`` stands for (null: null)."""
    packed = _shared(frame.sparkSession, vocabulary)

    @F.pandas_udf("binary")
    def to_bytes(column):
        words = lasting(pickle.loads, packed.value)
        return column.map(lambda i: None if i is None else words.decode(i))

    return frame.withColumn("decoded", to_bytes(ids))

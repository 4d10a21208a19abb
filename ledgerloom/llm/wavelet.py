"""Token ids as wavelet matrices, one compressed file per shard.

A wavelet matrix keeps a sequence as bit planes, from the highest bit of the ids to
the lowest.  After each plane the sequence is reordered: ids with a 0 first, then those
with a 1.  With a directory of running counts, single tokens can be read, counted and
located without unpacking the sequence.
"""

from __future__ import annotations

import functools
import io
import json
import os
import posixpath
import struct
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.shards import OpenFile, by_ranges, shard_count, store_of, write_files
from ledgerloom.llm.text_units import Memo, lasting, slices

MAGIC = b"WAVELET1"
#: Bits between two entries of the directory.
BLOCK = 512
#: Ids that are reordered at a time; they fit a processor's cache.
REORDERED = 1 << 15


class Plane:
    """One bit plane with rank and select."""

    def __init__(self, packed: np.ndarray, length: int):
        self.packed, self.length = packed, length

    @functools.cached_property
    def ranks(self) -> np.ndarray:
        """Ones before each block."""
        padded = np.zeros(-(-max(1, self.length) // BLOCK) * BLOCK // 8, dtype=np.uint8)
        padded[: len(self.packed)] = self.packed
        ones = np.bitwise_count(padded.reshape(-1, BLOCK // 8)).sum(axis=1, dtype=np.int64)
        return np.concatenate([[0], np.cumsum(ones)])

    @property
    def zeros(self) -> int:
        return self.length - int(self.ranks[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.packed, count=self.length).view(bool)

    def rank(self, position: int) -> int:
        """Ones before ``position``."""
        block = position // BLOCK
        part = np.unpackbits(self.packed[block * BLOCK // 8 : -(-position // 8)])
        return int(self.ranks[block]) + int(part[: position - block * BLOCK].sum())

    def select(self, bit: int, count: int) -> int:
        """Where the ``count``-th ``bit`` stands, counted from 0."""
        before = self.ranks if bit else np.arange(len(self.ranks)) * BLOCK - self.ranks
        block = int(np.searchsorted(before, count, side="right")) - 1
        part = np.unpackbits(self.packed[block * BLOCK // 8 : (block + 1) * BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(part == bit)[count - int(before[block])])


def _zeros_first(ones: np.ndarray) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """For a part at a time: where it lies, the places of one bit in it, and where these go.

    The zeros go first, then the ones, each in their order.
    """
    zero, one = 0, len(ones) - int(np.count_nonzero(ones))
    for start in range(0, len(ones), REORDERED):
        part = slice(start, start + REORDERED)
        low, high = np.flatnonzero(~ones[part]), np.flatnonzero(ones[part])
        yield part, low, slice(zero, zero := zero + len(low))
        yield part, high, slice(one, one := one + len(high))


class WaveletMatrix:
    """A sequence of token ids that can be queried in place."""

    def __init__(self, planes: list[Plane], length: int):
        self.planes, self.length = planes, length

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max(initial=0)).bit_length())
        left = ids.astype(np.uint16 if width <= 16 else np.uint32)
        planes = []
        for level in reversed(range(width)):
            ones = (left >> level & 1).astype(bool)
            planes.append(Plane(np.packbits(ones), len(ids)))
            dealt = np.empty_like(left)
            for part, places, target in _zeros_first(ones):
                dealt[target] = left[part].take(places)
            left = dealt
        return cls(planes, len(ids))

    def unpack(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        ids = np.zeros(self.length, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, plane in enumerate(reversed(self.planes)):
            ones = plane.bits()
            ids[self.length - int(np.count_nonzero(ones)) :] |= ids.dtype.type(1 << level)
            above = np.empty_like(ids)
            for part, places, target in _zeros_first(ones):
                above[part][places] = ids[target]
            ids = above
        return ids

    def access(self, position: int) -> int:
        """The token at a position."""
        token = 0
        for plane in self.planes:
            ones = plane.rank(position)
            bit = plane.rank(position + 1) - ones
            position = plane.zeros + ones if bit else position - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences within a range stand after the last plane."""
        if token >> len(self.planes):
            return 0, 0
        for level, plane in enumerate(self.planes):
            before, after = plane.rank(start), plane.rank(end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = plane.zeros + before, plane.zeros + after
            else:
                start, end = start - before, end - after
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token occurs from ``start`` up to ``end``."""
        first, last = self._range(token, start, self.length if end is None else end)
        return last - first

    def locate(self, token: int, occurrence: int) -> int:
        """The position of a token's n-th occurrence, counted from 0."""
        first, last = self._range(token, 0, self.length)
        if not 0 <= occurrence < last - first:
            raise IndexError(f"token {token} occurs {last - first} times")
        position = first + occurrence
        for level, plane in enumerate(reversed(self.planes)):
            bit = token >> level & 1
            position = plane.select(bit, position - plane.zeros if bit else position)
        return position


def pack(keys: list[int], sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """One file: document keys, tokens per document and the planes, each part compressed."""
    matrix = WaveletMatrix.build(ids)
    known = [0 if k is None else k for k in keys]
    parts = [
        np.array(known, dtype="<i8").tobytes(),
        np.array([k is None for k in keys], dtype=np.uint8).tobytes(),
        np.asarray(sizes, dtype="<i8").tobytes(),
        *(plane.packed.tobytes() for plane in matrix.planes),
    ]
    packer = zstandard.ZstdCompressor(level=1)
    packed = [packer.compress(part) for part in parts]
    header = json.dumps({"tokens": len(ids), "parts": [len(p) for p in packed]}).encode()
    return b"".join([MAGIC, struct.pack("<I", len(header)), header, *packed])


def unpack(content: bytes) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """Document keys, tokens per document and the wavelet matrix of a file."""
    stream = io.BytesIO(content)
    if stream.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a wavelet file")
    header = json.loads(stream.read(struct.unpack("<I", stream.read(4))[0]))
    opener = zstandard.ZstdDecompressor()
    keys, empty, sizes, *planes = (opener.decompress(stream.read(n)) for n in header["parts"])
    known = [
        None if missing else key
        for key, missing in zip(np.frombuffer(keys, dtype="<i8").tolist(), empty, strict=True)
    ]
    bits = [Plane(np.frombuffer(p, dtype=np.uint8), header["tokens"]) for p in planes]
    return known, np.frombuffer(sizes, dtype="<i8"), WaveletMatrix(bits, header["tokens"])


#: Follows the last piece of a text.
NO_PIECE = ("", (sys.maxsize, sys.maxsize))


class WordTokenizer:
    """Encodes texts with a ``tokenizers`` file, each new word and each new piece of a word once.

    For tokenizers that drop white space between pieces and never join pieces across it,
    and whose added tokens are all special ones.  Few pieces make up many words, so only
    pieces go through the merges.
    """

    def __init__(self, definition: str, limit: int = 1 << 20):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        self.normalize = tokenizer.normalizer.normalize_str
        self.cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = tokenizer.model.tokenize
        steps = json.loads(definition)
        self.cut_ascii = self._ascii_pattern(steps["pre_tokenizer"]) if self._lowers_ascii(steps["normalizer"]) else None
        self.pieces = Memo(self._encode_piece, 1 << 18)
        self.words: dict[str, bytes] = {}
        self.limit = limit

    @staticmethod
    def _lowers_ascii(steps: dict) -> bool:
        """Whether all that the file's normalizer does to a word in ASCII is to put it in lower case."""
        match steps.get("normalizers"):
            case [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}}, {"type": "Lowercase"}]:
                return True
        return False

    @staticmethod
    def _ascii_pattern(steps: dict) -> Callable[[str], list[str]] | None:
        """The file's own split pattern, if pieces are its matches with their bytes spelt out.

        For ASCII, where Unicode versions agree and bytes spell themselves, it can be applied
        without the library.
        """
        match steps.get("pretokenizers"):
            case [
                {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]:
                return regex.compile(pattern).findall
        return None

    def _encode_piece(self, piece: str) -> bytes:
        ids = [token.id for token in self.merge(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word; all words go through the library's steps before the merges at once."""
        normal = self.normalize(" ".join(words)).split(" ")
        if len(normal) != len(words):  # a word from an odd text holds white space
            for word in words:
                yield b"".join(self.pieces[piece] for piece, _ in self.cut(self.normalize(word)))
            return
        cut = iter(self.cut(" ".join(normal)))
        piece, (start, _) = next(cut, NO_PIECE)
        end = 0
        for word in normal:
            end += len(word) + 1
            ids = b""
            while start < end:
                ids += self.pieces[piece]
                piece, (start, _) = next(cut, NO_PIECE)
            yield ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        # Python also splits at four control characters that are no white space.
        odd = "\x1c\x1d\x1e\x1f"
        split = [t.split(" " if any(c in t for c in odd) else None) for t in (x or "" for x in texts)]
        fresh = list(set().union(*split).difference(self.words))
        if len(self.words) + len(fresh) > self.limit:  # start over rather than grow without end
            self.words.clear()
            fresh = list(set().union(*split))
        others = fresh
        if self.cut_ascii:
            others, pieces = [], self.pieces.__getitem__
            for word in fresh:
                if word.isascii() and word.isprintable():
                    self.words[word] = b"".join(map(pieces, self.cut_ascii(word.lower())))
                else:
                    others.append(word)
        for start in range(0, len(others), 1000):
            some = others[start : start + 1000]
            self.words.update(zip(some, self._encode_words(some), strict=True))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = 32 << 20,
    file_tokens: int = 4 << 20,
) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and write them in ascending key order.

    ``tokenizer`` is the path of a ``tokenizers`` file, read on the driver.  Returns the
    manifest of files.  A null or empty text is the end id alone.  Rows with equal keys
    follow each other in the order of their texts; a null key comes first.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    total, count = rows.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).first()
    shards = by_ranges(rows, "key", count, shard_count(total or 0, shard_bytes), ["key", "text"])
    end = np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = lasting(WordTokenizer, definition.value)
        keys: list[int | None] = []
        texts: list[bytes] = []
        size, shard, part = 0, None, 0

        def finished() -> pa.RecordBatch:
            out = OpenFile(folder, shard, part, ".wavelet")
            ids = np.frombuffer(b"".join(texts), dtype="<u4")
            out.write(pack(keys, np.array([len(t) // 4 for t in texts]), ids), len(keys), len(ids))
            return out.close()

        for batch in slices(batches):
            found = words.encode(batch.column("text").to_pylist())
            rows = zip(batch.column("shard").to_pylist(), batch.column("key").to_pylist(), found, strict=True)
            for at, key_, ids in rows:
                if keys and (at != shard or size >= 4 * file_tokens):
                    yield finished()
                    part = part + 1 if at == shard else 0
                    keys, texts, size = [], [], 0
                shard = at
                keys.append(key_)
                texts.append(ids + end)
                size += len(texts[-1])
        if keys:
            yield finished()

    return write_files(shards, folder, write)


def read_tokens(manifest: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Read the files back: ``key``, ``start``, ``n_tokens`` and ``token_ids`` per document.

    ``start`` counts the ids of all documents before it; ``token_ids`` is binary, the ids
    as little-endian unsigned 32-bit integers.
    """
    # One row per file comes to the driver: as many as there are gigabytes of text.
    files = manifest.select("shard", "part", "name", "weight").collect()
    starts, total = [], 0
    for file in sorted(files):
        starts.append((file["name"], total))
        total += file["weight"]
    session = manifest.sparkSession
    listed = session.createDataFrame(starts, "name string, start bigint")
    schema = pa.schema(
        [("key", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("token_ids", pa.binary())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = store_of(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_stream(posixpath.join(root, row["name"]), compression=None) as stream:
                    keys, sizes, matrix = unpack(stream.read())
                ids = matrix.unpack().astype("<u4")
                ends = np.cumsum(sizes)
                for at in range(0, len(keys), 1000):
                    part = slice(at, at + 1000)
                    texts = [ids[e - n : e].tobytes() for e, n in zip(ends[part], sizes[part], strict=True)]
                    begun = row["start"] + ends[part] - sizes[part]
                    columns = [keys[part], begun, sizes[part], texts]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
                    )

    spread = listed.repartition(max(1, len(starts)))
    ddl = "key bigint, start bigint, n_tokens bigint, token_ids binary"
    return spread.mapInArrow(read, ddl).withColumnRenamed("key", key)

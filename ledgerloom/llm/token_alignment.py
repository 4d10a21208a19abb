"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers read a text as a whole (a long one in parts that start at a space, which
no token crosses).  Bytes at which both streams end a token bound groups, and tokens whose
bytes overlap are linked.  Every byte at which either stream ends a token is the last one
that some two linked tokens share, so the links of a whole text come from these bytes alone.

How many texts link two ids is counted over all texts and read back by every text.  The
most frequent pairs are sent to all tasks, up to a fixed number; links of the others are
joined with their counts.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from ledgerloom.llm.byte_bpe import SPLIT_PATTERN
from ledgerloom.llm.stored import stored
from ledgerloom.llm.text_units import lasting, map_batches

#: Characters after which a long text is cut at the next space between two words.
PART = 50_000
PART_END = re.compile(r"(?<=[0-9A-Za-z]) (?=[0-9A-Za-z])")
#: Characters encoded at a time; the libraries need about a hundred bytes for each.
ENCODED = 200_000
#: Pairs of ids whose counts are sent to all tasks: 16 bytes each.
SHARED_PAIRS = 2_000_000
#: Distinct pairs that a task counts before it passes them on.
COUNTED_PAIRS = 2_000_000


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes in order for those
    from code point 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


def parts_of(text: str) -> Iterator[str]:
    """Cut a long text before single spaces between letters or digits."""
    start = 0
    while len(text) - start > PART and (end := PART_END.search(text, start + PART)):
        yield text[start : end.start()]
        start = end.start()
    yield text[start:]


class TokenPair:
    """Both tokenizers and the bytes of their tokens.

    The first is a byte-level one from a JSON file whose merges are ranked by their ids, which
    ``tiktoken`` applies faster than the library that wrote it.  The second has word pieces
    and puts a space before a text by itself, so the first gets one too.
    """

    def __init__(self, byte_level: str, pieces: str):
        with open(byte_level, encoding="utf-8") as content:
            described = json.load(content)
        special = {token["id"] for token in described["added_tokens"]}
        merges = [m if isinstance(m, str) else " ".join(m) for m in described["model"]["merges"]]
        vocabulary, known = described["model"]["vocab"], byte_characters()
        made = [vocabulary[merge.replace(" ", "")] for merge in merges]
        if any(a >= b for a, b in zip(made, made[1:], strict=False)):
            raise ValueError(f"{byte_level}: merges are not in the order of their ids")
        ranks = {bytes(known[c] for c in token): i for token, i in vocabulary.items() if i not in special}
        self.first = Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_file=pieces)
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        self.second_bytes = [
            bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in ((i, self.second.id_to_piece(i)) for i in range(self.second.get_piece_size()))
        ]
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in (self.first_bytes, self.second_bytes)]
        self.width = len(self.second_bytes)
        # Each id in decimal with each of the characters that may follow it.
        self.spelt = [b"%d%c" % (i, sign) for i in range(max(map(len, self.sizes))) for sign in b",|;"]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each text's ids in both tokenizers, or none if their bytes differ from the text with a space before it."""
        waiting: list[tuple[str, list[str]]] = []
        for text in texts:
            waiting.append((text, list(parts_of(" " + text)) if text else []))
            if sum(len(text) for text, _ in waiting) > ENCODED:
                yield from self._encode(waiting)
                waiting = []
        yield from self._encode(waiting)

    def _encode(self, texts: list[tuple[str, list[str]]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        parts = [part for _, own in texts for part in own]
        first = map(self.first.encode_ordinary, parts)
        second = iter(self.second.encode([part[1:] for part in parts], num_threads=1))
        for text, own in texts:
            runs = [list(chain.from_iterable(next(ids) for _ in own)) for ids in (first, second)]
            raw = (" " + text).encode()
            joined = (b"".join(map(t.__getitem__, run)) for t, run in zip((self.first_bytes, self.second_bytes), runs, strict=True))
            runs = runs if all(j == raw for j in joined) else ([], [])
            yield np.array(runs[0], dtype=np.uint32), np.array(runs[1], dtype=np.uint32)

    def align(self, first: np.ndarray, second: np.ndarray) -> tuple[bytes, int, np.ndarray]:
        """The groups of a text as text, their number, and all linked pairs of occurrences as numbers."""
        if not len(first):
            return b"", 0, np.zeros(0, dtype=np.uint64)
        ends_a, ends_b = (sizes[ids].cumsum() for ids, sizes in zip((first, second), self.sizes, strict=True))
        ending = np.zeros(ends_a[-1] + 1, dtype=np.uint8)
        ending[ends_a] = 1
        ending[ends_b] += 2
        ending = ending[ending > 0]
        ends_a, ends_b, both = ending & 1, ending >> 1, ending == 3
        # The two tokens that hold each of these bytes.
        at_a, at_b = (np.cumsum(ends, dtype=np.int64) - ends for ends in (ends_a, ends_b))
        links = first[at_a].astype(np.uint64) * np.uint64(self.width) + second[at_b]
        return self._spelt_groups(first, second, at_a[both], at_b[both]), int(both.sum()), links

    def _spelt_groups(self, first: np.ndarray, second: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> bytes:
        """The ids of each group, the first stream's before the second's; given are the last places of each."""
        before = np.append(0, last_b[:-1] + 1)
        place_a = np.arange(len(first)) + np.repeat(before, np.diff(last_a, prepend=-1))
        place_b = np.arange(len(second)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
        spelt = np.empty(len(first) + len(second), dtype=np.int64)
        spelt[place_a], spelt[place_b] = first * np.uint32(3), second * np.uint32(3)
        spelt[place_a[last_a]] += 1
        spelt[place_b[last_b]] += 2
        return b"".join(map(self.spelt.__getitem__, spelt.tolist()))[:-1]


def aligned(texts: DataFrame, key: str, text: str, byte_level: str, pieces: str) -> DataFrame:
    """Per text: token, group and link counts, ``groups``' digest, and its distinct linked ``pairs`` with ``times``."""

    def task():
        both = lasting(TokenPair, byte_level, pieces)

        def batch(rows: pa.RecordBatch) -> dict:
            made = {name: [] for name in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times")}
            for first, second in both.encode([text or "" for text in rows.column(1).to_pylist()]):
                groups, count, links = both.align(first, second)
                pairs, times = np.unique(links, return_counts=True)
                digest = hashlib.sha256(groups).hexdigest() if count else ""
                values = (len(first), len(second), count, len(links), digest, _packed(pairs), _packed(times))
                for column, one in zip(made.values(), values, strict=True):
                    column.append(one)
            return {key: rows.column(0), **made}

        return batch

    kind = texts.schema[key].dataType.simpleString()
    schema = (
        f"`{key}` {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
        "pairs binary, times binary"
    )
    return map_batches(texts, [key, text], schema, task)


def _packed(values: np.ndarray) -> bytes:
    """Integers in the smallest width that holds them, after a byte that names the width."""
    largest = int(values.max(initial=0))
    width = next(w for w in (1, 2, 4, 8) if largest < 1 << 8 * w)
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def _unpacked(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, dtype=f"<u{raw[0]}", offset=1).astype(np.int64)


def pair_counts(links: DataFrame, width: int) -> DataFrame:
    """``pair``, ``texts`` (how many texts link it) and ``best`` (no other pair of its first id has more)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, texts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

        def merged(pairs: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            found, place = np.unique(pairs, return_inverse=True)
            return found, np.bincount(place, texts, len(found)).astype(np.int64)

        for batch in batches:
            more = np.concatenate([pairs[:0], *map(_unpacked, batch.column(0).to_pylist())])
            pairs, texts = merged(np.append(pairs, more), np.append(texts, np.ones(len(more), dtype=np.int64)))
            if len(pairs) > COUNTED_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(texts)], names=["pair", "texts"])
                pairs, texts = pairs[:0], texts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(texts)], names=["pair", "texts"])

    partial = links.select("pairs").mapInArrow(count, "pair bigint, texts bigint")
    counts = stored(partial.groupBy("pair").agg(F.sum("texts").alias("texts")), "pair-counts")
    first = F.expr(f"pair div {width}")
    most = counts.groupBy(first.alias("first")).agg(F.max("texts").alias("most"))
    best = F.col("texts") == F.col("most")
    return stored(counts.join(most, first == F.col("first")).select("pair", "texts", best.alias("best")), "pairs")


def align_tokens(
    texts: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text", shared: int = SHARED_PAIRS
) -> DataFrame:
    """Per text: ``key``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum``, ``groups_sha256``.

    ``n_best`` counts the links whose pair occurs in as many texts as any pair of its first
    id, ``count_sum`` adds up the texts of all links.  A text has no tokens if it is null or
    empty, or if a tokenizer changes it (by normalising characters, say); its counts are 0
    and its digest is the empty string.  Repeated rows are returned each and count as
    texts of their own; other columns are left behind.  The tokenizers' files must be
    readable at the given paths on every machine.
    """
    spark = texts.sparkSession
    links = stored(aligned(texts, key, text, byte_level, pieces), "token-links")
    counts = pair_counts(links, SentencePieceProcessor(model_file=pieces).get_piece_size())
    total, least = counts.count(), 0
    if total > shared:
        # Pairs with more texts than this are few enough to be sent to all tasks.
        most_common = F.percentile_approx("texts", 1 - shared / total, 10_000)
        least = counts.agg(most_common).first()[0]
    frequent = counts.where(F.col("texts") > least).toArrow().sort_by("pair")
    table = spark.sparkContext.broadcast([frequent.column(c).to_numpy() for c in ("pair", "texts", "best")])

    def task():
        known, numbers, best = table.value

        def batch(rows: pa.RecordBatch) -> dict:
            sums, bests, rest = [], [], []
            for pairs, times in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist(), strict=True):
                pairs, times = _unpacked(pairs), _unpacked(times)
                at = np.searchsorted(known, pairs)
                found = known.take(at, mode="clip") == pairs if len(known) else np.zeros(len(pairs), dtype=bool)
                at, seen = at[found], times[found]
                sums.append(int(numbers[at] @ seen))
                bests.append(int(seen[best[at]].sum()))
                rest.append([{"pair": p, "times": t} for p, t in zip(pairs[~found].tolist(), times[~found].tolist())])
            return {"given": rows.column(0), "count_sum": sums, "n_best": bests, "rest": rest}

        return batch

    plain = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    given = links.select(F.struct(F.col(key).alias("key"), *plain).alias("given"), "pairs", "times")
    kind = given.schema["given"].dataType.simpleString()
    schema = f"given {kind}, count_sum bigint, n_best bigint, rest array<struct<pair:bigint,times:bigint>>"
    made = map_batches(given, ["given", "pairs", "times"], schema, task)
    if least:
        made = _with_rare_pairs(stored(made, "frequent-links"), counts.where(F.col("texts") <= least))
    ordered = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    made = made.select("given.*", "count_sum", "n_best")
    return made.select(F.col("key").alias(key), *ordered)


def _with_rare_pairs(made: DataFrame, rare: DataFrame) -> DataFrame:
    """Add the counts of the pairs in ``rest``; each of them occurs in few texts."""
    named = stored(made.withColumn("row", F.monotonically_increasing_id()), "numbered-links")
    more = (
        named.select("row", F.explode("rest").alias("link"))
        .select("row", "link.*")
        .join(rare, "pair")
        .groupBy("row")
        .agg(F.sum(F.col("texts") * F.col("times")).alias("more_sum"), F.sum(F.when(F.col("best"), F.col("times"))).alias("more_best"))
    )
    zero = F.lit(0).cast("long")
    return named.join(more, "row", "left").select(
        "given",
        (F.col("count_sum") + F.coalesce("more_sum", zero)).alias("count_sum"),
        (F.col("n_best") + F.coalesce("more_best", zero)).alias("n_best"),
    )

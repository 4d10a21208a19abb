"""Documents that share most of their word n-grams, found with a prefix-tree join.

Every document becomes a set of hashed n-grams in one global order, rare ones first.
Two sets with a Jaccard similarity of at least t must share one of their first
(1 - t) * size + 1 n-grams, so only these are compared between documents.  Candidates
are verified by walking a tree of ordered sets: documents that begin alike share the
counting, and whole branches are left out once too few n-grams remain.

Large groups of near copies are joined through the member that differs least from the
rest, and only documents that are still apart are compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import components
from ledgerloom.llm.stored import stored
from ledgerloom.llm.text_units import hashed_words, map_batches, slices, window_hashes

#: Similarity from which documents link, in per cent.
MIN_PERCENT = 75
WIDTH = 5
#: Documents verified against one other in one group.
BLOCK = 128
#: N-grams that a tree node holds.
SEGMENT = 16
#: Bits of the filter that keeps n-grams of single documents out of the second look.  It
#: has a fixed size; when it fills up, it only lets more through.
FILTER_BITS = 1 << 26
#: N-grams whose frequency is known to the global order; all others count as rare.
FREQUENT = 1 << 17


def ngrams(text: str | None, width: int = WIDTH) -> np.ndarray:
    """The distinct n-grams of a text's words, A-Z in lower case, as ascending numbers.

    A number has the n-gram's length above its hash, the longest first: long words are
    rare, so n-grams found in single documents mostly come before those found in many.
    A text with fewer words has one n-gram, the whole sequence; one without words has none.
    """
    words, sizes = hashed_words((text or "").encode().lower())
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.concatenate([[0], np.cumsum(sizes)])
    brief = np.uint64(63) - np.minimum(total[width:] - total[:-width], 63).astype(np.uint64)
    found = np.sort(brief << np.uint64(50) | window_hashes(words, width) >> np.uint64(14))
    return found[np.concatenate([[True], found[1:] != found[:-1]])]


def prefix_length(size: int, percent: int = MIN_PERCENT) -> int:
    """How many leading n-grams of a set must be looked at."""
    return size - -(-size * percent // 100) + 1 if size else 0


def _set_id(grams: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def linked(common: int, size: int, other: int, percent: int = MIN_PERCENT) -> bool:
    return 100 * common >= percent * (size + other - common)


class GlobalOrder:
    """Puts n-grams that many documents share behind all others, the most frequent last."""

    def __init__(self, frequent: list[tuple[int, int]]):
        frequent = sorted(frequent)
        self.grams = np.array([gram for gram, _ in frequent], dtype=np.uint64)
        # Quarter powers of two tell frequencies well enough apart.
        levels = [min(126, 1 + int(4 * np.log2(max(1, count)))) for _, count in frequent]
        self.levels = np.array(levels, dtype=np.uint64) << np.uint64(56)

    def keys(self, grams: np.ndarray) -> np.ndarray:
        """The keys of ascending n-grams, ascending too; they fit signed 64-bit integers."""
        if len(self.grams) and len(grams):
            at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
            known = self.grams[at] == grams
            if known.any():
                grams = np.sort(np.where(known, grams | self.levels[at], grams))
        return grams.astype(np.int64)


class PrefixTree:
    """Ordered sets, frequent n-grams at the top, in nodes of ``SEGMENT`` n-grams."""

    def __init__(self) -> None:
        self.children: dict[bytes, PrefixTree] = {}
        self.segment = np.zeros(0, dtype=np.int64)
        self.ends: list = []
        self.least, self.most = 1 << 62, 0

    def insert(self, name, keys: np.ndarray) -> None:
        """Add a set whose keys ascend; paths start from its largest key."""
        node, size, falling = self, len(keys), keys[::-1]
        node.least, node.most = min(node.least, size), max(node.most, size)
        for start in range(0, size, SEGMENT):
            part = falling[start : start + SEGMENT]
            child = node.children.get(label := part.tobytes())
            if child is None:
                child = node.children[label] = PrefixTree()
                child.segment = part
            node = child
            node.least, node.most = min(node.least, size), max(node.most, size)
        node.ends.append(name)

    def similar(self, keys: np.ndarray, percent: int = MIN_PERCENT) -> Iterator:
        """The names of all sets that link with the one given."""
        waiting = [(self, 0, 0)]
        while waiting:
            node, depth, common = waiting.pop()
            if len(node.segment):
                at = np.searchsorted(keys, node.segment)
                common += int((keys[np.minimum(at, len(keys) - 1)] == node.segment).sum())
                depth += len(node.segment)
                # At best all keys left on the shorter side are shared.
                best = common + min(node.most - depth, int(at[-1]))
                if not linked(best, len(keys), max(node.least, best), percent):
                    continue
            if node.ends and linked(common, len(keys), depth, percent):
                yield from node.ends
            waiting += [(child, depth, common) for child in node.children.values()]


def signatures(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Per document its n-gram count and a hash of the whole set (null without n-grams).

    The last row of each batch also lists n-grams that several documents of the batch
    share, with their counts.
    """

    def task():

        def batch(rows: pa.RecordBatch) -> dict:
            sets = [ngrams(t) for t in rows.column(1).to_pylist()]
            grams, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts >= 4
            shared = [
                {"gram": g, "times": c}
                for g, c in zip(grams[often].tolist(), counts[often].tolist(), strict=True)
            ]
            ids = [_set_id(s) if len(s) else None for s in sets]
            return {
                "doc": rows.column(0),
                "size": list(map(len, sets)),
                "set_id": ids,
                "shared": [None] * (len(sets) - 1) + [shared],
            }

        return batch

    kind = documents.schema[key].dataType.simpleString()
    schema = f"doc {kind}, size bigint, set_id bigint, shared array<struct<gram:bigint,times:bigint>>"
    return map_batches(documents.select(F.col(key).alias("doc"), F.col(text).alias("text")), ["doc", "text"], schema, task)


def _slots(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - (FILTER_BITS.bit_length() - 1))


def _filter(keys: DataFrame) -> np.ndarray:
    """A bit for each slot that a key of the only column falls in; each task builds a part."""
    parts = 16
    width = FILTER_BITS // parts

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, part = np.zeros(width, dtype=bool), None
        for batch in batches:
            slots = _slots(batch.column(0).to_numpy())
            if len(slots):
                part = int(slots[0]) // width
                bits[slots.astype(np.int64) - part * width] = True
        if part is not None:
            yield pa.RecordBatch.from_pydict({"part": [part], "bits": [np.packbits(bits).tobytes()]})

    @F.pandas_udf("int")
    def part_of(keys: pd.Series) -> pd.Series:
        return pd.Series((_slots(keys.to_numpy()) // np.uint64(width)).astype(np.int32))

    dealt = keys.repartitionById(parts, part_of(keys.columns[0]))
    out = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for part, bits in dealt.mapInArrow(build, "part bigint, bits binary").collect():
        out[part * width // 8 : (part + 1) * width // 8] = np.frombuffer(bits, dtype=np.uint8)
    return out


def _in_filter(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which keys may have been put in the filter; those that have been always are."""
    slots = _slots(keys)
    shifts = (np.uint64(7) - (slots & np.uint64(7))).astype(np.uint8)
    return (bits[(slots >> np.uint64(3)).astype(np.int64)] >> shifts & 1).astype(bool)


def _prefixes(documents: DataFrame, text: str, order: GlobalOrder, percent: int) -> DataFrame:
    """The leading keys of every document: ``key`` and ``set_id``."""
    shared = documents.sparkSession.sparkContext.broadcast(order)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, sizes, ids = [], [], []
            for content in batch.column(0).to_pylist():
                grams = ngrams(content)
                if len(grams):
                    keys.append(shared.value.keys(grams)[: prefix_length(len(grams), percent)])
                    sizes.append(len(keys[-1]))
                    ids.append(_set_id(grams))
            if keys:
                columns = [np.concatenate(keys), np.repeat(np.array(ids, dtype=np.int64), sizes)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["key", "set_id"])

    return documents.select(text).mapInArrow(build, "key bigint, set_id bigint")


def _heads(documents: DataFrame, text: str, order: GlobalOrder, bits: np.ndarray, percent: int) -> DataFrame:
    """Sets with a leading key that may be shared: those keys and their places."""
    shared = documents.sparkSession.sparkContext.broadcast((order, bits))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, bits = shared.value
        for batch in slices(batches):
            rows = []
            for content in batch.column(0).to_pylist():
                grams = ngrams(content)
                if not len(grams):
                    continue
                first = order.keys(grams)[: prefix_length(len(grams), percent)]
                places = np.flatnonzero(_in_filter(first, bits))
                if len(places):
                    rows.append((_set_id(grams), len(grams), first[places], places))
            if rows:
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    listed = pa.list_(pa.int64())
    schema = pa.schema([("set_id", pa.int64()), ("size", pa.int64()), ("keys", listed), ("places", listed)])
    ddl = "set_id bigint, size bigint, keys array<bigint>, places array<bigint>"
    return documents.select(text).mapInArrow(build, ddl).dropDuplicates(["set_id"])


@dataclass
class SetReader:
    """Makes ordered sets anew from the texts, for the few that are to be verified."""

    documents: DataFrame
    key: str
    text: str
    marks: DataFrame
    order: GlobalOrder

    def read(self, wanted: DataFrame) -> DataFrame:
        """The sets named by the column ``set_id``, each once, and maybe a few others.

        Of all documents with a set, only the one with the smallest key is read.
        """
        chosen = self.marks.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc").alias("doc"))
        bits = _filter(chosen.select(F.xxhash64("doc").alias("mark")))
        shared = self.documents.sparkSession.sparkContext.broadcast((self.order, bits))

        def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            order, bits = shared.value
            for batch in slices(batches):
                named = batch.filter(pa.array(_in_filter(batch.column(0).to_numpy(), bits)))
                sets = [g for g in map(ngrams, named.column(1).to_pylist()) if len(g)]
                if sets:
                    columns = [
                        pa.array(list(map(_set_id, sets)), pa.int64()),
                        pa.array([order.keys(g).tobytes() for g in sets], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["set_id", "content"])

        texts = self.documents.select(F.xxhash64(self.key).alias("mark"), F.col(self.text).alias("text"))
        return texts.mapInArrow(build, "set_id bigint, content binary").dropDuplicates(["set_id"])


def promising(pairs: DataFrame, heads: DataFrame, percent: int) -> DataFrame:
    """Leave out pairs that share too few of their leading keys.

    Whatever else two sets share lies behind the leading keys of one of them.
    """
    a, b = (heads.select(*(F.col(c).alias(f"{c}_{side}") for c in ("set_id", "size", "keys"))) for side in "ab")
    common = F.size(F.array_intersect("keys_a", "keys_b"))
    behind = F.ceil(F.greatest("size_a", "size_b") * percent / 100) - 1
    most = F.least(common + behind, "size_a", "size_b")
    return (
        pairs.select(F.col("hub").alias("set_id_a"), F.col("set_id").alias("set_id_b"))
        .distinct()
        .join(a, "set_id_a")
        .join(b, "set_id_b")
        .where(100 * most >= percent * (F.col("size_a") + F.col("size_b") - most))
        .select(F.col("set_id_a").alias("hub"), F.col("set_id_b").alias("set_id"))
    )


def verify(pairs: DataFrame, heads: DataFrame, sets: SetReader, percent: int) -> DataFrame:
    """Of the pairs (``hub``, ``set_id``), those whose sets link.

    The partners of one hub are split into blocks; each block becomes a tree that the
    hub's set walks through.
    """
    pairs = stored(promising(pairs, heads, percent), "candidates")
    counts = pairs.groupBy("hub").agg(F.count(F.lit(1)).alias("partners"))
    blocks = F.ceil(F.col("partners") / F.lit(BLOCK))
    dealt = pairs.join(counts, "hub").select("hub", "set_id", F.pmod(F.xxhash64("set_id"), blocks).alias("block"))
    hubs = counts.select(
        "hub", F.col("hub").alias("set_id"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block")
    )
    wanted = pairs.select(F.col("hub").alias("set_id")).union(pairs.select("set_id"))
    rows = dealt.union(hubs).join(sets.read(wanted), "set_id")

    def walk(group: pa.Table) -> pa.Table:
        hub = group.column("hub")[0].as_py()
        tree, probe = PrefixTree(), None
        for set_id, content in zip(group.column("set_id").to_pylist(), group.column("content").to_pylist(), strict=True):
            keys = np.frombuffer(content, dtype=np.int64)
            if set_id == hub:
                probe = keys
            else:
                tree.insert(set_id, keys)
        found = [] if probe is None else list(tree.similar(probe, percent))
        return pa.table({"hub": pa.array([hub] * len(found), pa.int64()), "set_id": pa.array(found, pa.int64())})

    return rows.groupBy("hub", "block").applyInArrow(walk, "hub bigint, set_id bigint")


def join_similar(
    documents: DataFrame, key: str = "doc_id", text: str = "text", percent: int = MIN_PERCENT
) -> DataFrame:
    """Per document: ``key``, ``n_shingles`` and ``component_id``.

    Documents link when their sets of five-word n-grams have a Jaccard similarity of at
    least ``percent``; the component is the smallest key reachable by links.  Equal sets
    are compared once, whatever the number of copies.  Null, empty and blank texts have
    no n-grams and link with nothing.  Repeated rows are returned each; other columns are
    left behind.  Sets are told apart by 64-bit hashes.
    """
    documents = documents.select(F.col(key), F.col(text))
    marks = stored(signatures(documents, key, text), "signatures")
    frequent = (
        marks.where("shared is not null")
        .select(F.inline("shared"))
        .groupBy("gram")
        .agg(F.sum("times").alias("times"))
        .orderBy(F.desc("times"), "gram")
        .limit(FREQUENT)
    )
    order = GlobalOrder([tuple(row) for row in frequent.collect()])

    # Keys that at least two different sets have in front.
    keys = stored(
        _prefixes(documents, text, order, percent)
        .groupBy("key")
        .agg(F.min("set_id").alias("least"), F.max("set_id").alias("most"))
        .where("least < most")
        .select("key"),
        "shared-keys",
    )
    heads = stored(_heads(documents, text, order, _filter(keys), percent), "leading-keys")
    sets = SetReader(documents, key, text, marks, order)
    places = stored(
        heads.select("set_id", "size", F.explode(F.arrays_zip("keys", "places")).alias("at"))
        .select("set_id", "size", F.col("at.keys").alias("key"), F.col("at.places").alias("place"))
        .join(keys, "key"),
        "places",
    )

    # First each key's sets are compared with the one in which the key comes earliest: it
    # has the fewest n-grams of its own, so most near copies link with it.
    hubs = places.groupBy("key").agg(F.min(F.struct("place", "set_id", "size")).alias("hub"))
    hubs = hubs.select("key", *(F.col(f"hub.{c}").alias(f"{c}_b") for c in ("place", "set_id", "size")))
    members_a = places.select("key", *(F.col(c).alias(f"{c}_a") for c in ("place", "set_id", "size")))
    # With a key the first in common, no more than the rest of either set is shared.
    most = F.least(F.expr("size_a - place_a"), F.expr("size_b - place_b"))
    near = (F.col("set_id_a") != F.col("set_id_b")) & (
        100 * most >= percent * (F.col("size_a") + F.col("size_b") - most)
    )
    pair = (F.col("set_id_b").alias("hub"), F.col("set_id_a").alias("set_id"))
    links = stored(verify(members_a.join(hubs, "key").where(near).select(*pair), heads, sets, percent), "near-copies")

    # Then all sets that share a key and are still apart are compared with each other.
    labels = components(links, "hub", "set_id").withColumnRenamed("id", "set_id")
    apart = places.join(labels, "set_id", "left").withColumn("label", F.coalesce("component", "set_id"))
    mixed = apart.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    columns = ("place", "set_id", "size", "label")
    apart = stored(apart.join(mixed, "key", "left_semi").select("key", *columns), "still-apart")
    left, right = (apart.select("key", *(F.col(c).alias(f"{c}_{side}") for c in columns)) for side in "ab")
    near &= (F.col("label_a") != F.col("label_b")) & (F.col("set_id_a") > F.col("set_id_b"))
    rest = left.join(right, "key").where(near).select(*pair)
    labels = components(links.union(verify(rest, heads, sets, percent)), "hub", "set_id")

    classes = marks.select("doc", "size", "set_id").join(labels, marks.set_id == labels.id, "left")
    classes = classes.select("doc", "size", F.coalesce("component", "set_id").alias("class"))
    least = classes.where("class is not null").groupBy("class").agg(F.min("doc").alias("least"))
    return classes.join(least, "class", "left").select(
        F.col("doc").alias(key), F.col("size").alias("n_shingles"), F.coalesce("least", "doc").alias("component_id")
    )

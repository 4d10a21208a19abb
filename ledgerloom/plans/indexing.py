"""The indexing plan shared by the batch job and the reports over indexed blocks.

Steps, each a DataFrame built from the last:

1. ``delivery_index``: one small row per delivery (keys, header fields and
   the validation verdict).  Validation reads the payload once; copies that
   share ``(chain_id, seq)`` are identical, so they are validated as they
   are and deduplicated afterwards on the small rows, never shuffling
   payloads for it.  The index is checkpointed because sequencing and the
   reports read it more than once.
   Each index row keeps the id (file and row) of the copy it was read from,
   so payloads are fetched later by a semi-join on that id instead of being
   deduplicated, which keeps nested-column pruning intact.
2. ``changes``: the fold of :mod:`ledgerloom.operators.sequencing`, many stretches of a chain at once.
3. ``kept``: blocks accepted and never removed.
4. ``kept_payload``: the bundles of kept blocks, one per block, fetched by a
   semi-join on ``(chain_id, seq)``; its hash partitioning on that key is
   reused by the deduplication and by per-block aggregations after it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import hex as hx
from ledgerloom.operators import extract, sequencing, validate
from ledgerloom.sources.landing import COPY, one_copy, only_copies, with_copy_id

KEYS = ["chain_id", "seq"]


def delivery_index(bundles: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Validated header rows, one per ``(chain_id, seq)``, with the id of the copy they came from.

    ``only`` may name the copies to look at, usually few, by their ids.
    """
    copies = with_copy_id(bundles)
    if only is not None:
        copies = only_copies(copies, only)
    checked = validate.with_error_kind(copies)
    b = F.col("block")
    index = checked.select(
        "chain_id",
        "seq",
        "number",
        "received_at",
        "error_kind",
        "error_detail",
        hx.to_long(b["number"]).alias("block_number"),
        F.lower(b["hash"]).alias("hash"),
        F.lower(b["parentHash"]).alias("parent_hash"),
        hx.seconds_to_timestamp(hx.to_long(b["timestamp"])).alias("timestamp"),
        # One struct keeps the file and row of the same copy together.
        F.struct(*COPY).alias("__copy"),
    ).dropDuplicates(KEYS)
    return index.select("*", *[F.col("__copy")[c].alias(c) for c in COPY]).drop("__copy")


def payload(bundles: DataFrame, keys: DataFrame, index: DataFrame) -> DataFrame:
    """The bundle rows of the given ``(chain_id, seq)`` keys, one per key (the indexed copy)."""
    copies = keys.select(*KEYS).join(index.select(*KEYS, *COPY), KEYS)
    return one_copy(bundles, copies)


def valid_heads(index: DataFrame) -> DataFrame:
    """Valid deliveries as (chain_id, seq, number, hash, parent_hash, timestamp, received_at)."""
    return index.where(F.col("error_kind").isNull()).select(
        "chain_id",
        "seq",
        F.col("block_number").alias("number"),
        "hash",
        "parent_hash",
        "timestamp",
        "received_at",
    )


@dataclass
class ChainIndex:
    """Lazily built stages of the indexing plan over one set of landing tables.

    ``deliveries`` may give the index of all deliveries if it is stored already.
    """

    bundles: DataFrame
    checkpoints: DataFrame
    materialize: bool = True
    deliveries: DataFrame | None = None
    _cache: dict = field(default_factory=dict)

    def _once(self, key, build):
        if key not in self._cache:
            df = build()
            if self.materialize:
                df = df.checkpoint(eager=True)
            self._cache[key] = df
        return self._cache[key]

    @property
    def index(self) -> DataFrame:
        if self.deliveries is not None:
            return self.deliveries
        return self._once("index", lambda: delivery_index(self.bundles))

    @property
    def valid(self) -> DataFrame:
        return valid_heads(self.index)

    @property
    def arrivals(self) -> DataFrame:
        return sequencing.arrivals_from_heads(self.valid, self.checkpoints)

    @property
    def changes(self) -> DataFrame:
        replayed = self._once("replayed", lambda: sequencing.replay_stretches(self.arrivals))
        return sequencing.joined_stretches(replayed)

    @property
    def kept(self) -> DataFrame:
        """Kept blocks with their header time: (chain_id, number, seq, hash, parent_hash, timestamp)."""
        times = self.valid.select("chain_id", "seq", "timestamp")
        return sequencing.kept_blocks(self.changes).join(times, KEYS)

    def kept_payload(self) -> DataFrame:
        return payload(self.bundles, self.kept, self.index)

    def valid_payload(self) -> DataFrame:
        return payload(self.bundles, self.valid, self.index)

    def kept_rows(self, p: DataFrame | None = None) -> dict[str, DataFrame]:
        """The four fact tables' rows of kept blocks (or of the given bundles), each with chain_id and seq."""
        p = self.kept_payload() if p is None else p
        return {
            "blocks": extract.extract_blocks(p),
            "transactions": extract.extract_transactions(p),
            "logs": extract.extract_logs(p),
            "inner_transactions": extract.extract_inner_transactions(p),
        }

    def kept_frames(self) -> DataFrame:
        return extract.flatten_traces(self.kept_payload())

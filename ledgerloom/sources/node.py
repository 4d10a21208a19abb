"""Reading deliveries straight from a node, as a Spark data source.

The landing table is the usual input; this source produces the same rows by
asking a node for a range of heights.  Spark plans one input partition per
slice of ``heights_per_partition`` heights, and each task fetches its heights
one by one, so the fetch load spreads over the cluster and a lost task only
refetches its own slice.

Fetching is injected: ``fetch(chain_id, height)`` returns the node's three
JSON-RPC responses for the height, as a dict with keys ``block``,
``receipts`` and ``traces``, each ``{"result": ...}`` or ``{"error": text}``.
A failed part lands as its error text with the part null, an empty result as
null without error, exactly as validation expects of landed deliveries.
``seq`` of a range read is the height itself (one delivery per height) and
``received_at`` the UTC time the task received the answer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import ArrayType, StructType

from ledgerloom import schemas

Fetch = Callable[[int, int], dict]


def _shape(value, data_type):
    """A JSON-like value as the nested tuples and lists of a Spark row of ``data_type``."""
    if value is None:
        return None
    if isinstance(data_type, StructType):
        return tuple(_shape(value.get(f.name), f.dataType) for f in data_type.fields)
    if isinstance(data_type, ArrayType):
        return [_shape(v, data_type.elementType) for v in value]
    return value


class HeightRange(InputPartition):
    """Heights ``lo`` to ``hi`` inclusive, fetched by one task."""

    def __init__(self, lo: int, hi: int):
        super().__init__((lo, hi))
        self.lo = lo
        self.hi = hi


class NodeReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict, fetch: Fetch):
        self.schema = schema
        self.chain_id = int(options["chain_id"])
        self.lo = int(options["from"])
        self.hi = int(options["to"])
        self.step = max(1, int(options.get("heights_per_partition", "100")))
        self.fetch = fetch

    def partitions(self) -> list[HeightRange]:
        return [HeightRange(lo, min(lo + self.step - 1, self.hi)) for lo in range(self.lo, self.hi + 1, self.step)]

    def read(self, partition: HeightRange) -> Iterator[tuple]:
        fields = {f.name: f.dataType for f in self.schema.fields}
        for height in range(partition.lo, partition.hi + 1):
            answer = self.fetch(self.chain_id, height)
            received = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            parts = {}
            for part in ("block", "receipts", "traces"):
                reply = answer.get(part) or {}
                parts[part] = (reply.get("error"), _shape(reply.get("result"), fields[part]))
            yield (
                self.chain_id,
                height,
                height,
                received,
                parts["block"][0],
                parts["receipts"][0],
                parts["traces"][0],
                parts["block"][1],
                parts["receipts"][1],
                parts["traces"][1],
            )


def node_source(fetch: Fetch) -> type[DataSource]:
    """A data source class, format ``ledgerloom_node``, that fetches through ``fetch``.

    Register it with ``spark.dataSource.register(node_source(fetch))``; the
    function travels to executors with the reader, so it must be picklable.
    """

    class NodeDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "ledgerloom_node"

        def schema(self) -> str:
            return schemas.BUNDLES

        def reader(self, schema: StructType) -> DataSourceReader:
            return NodeReader(schema, self.options, fetch)

    return NodeDataSource


def read_from_node(
    spark: SparkSession, fetch: Fetch, chain_id: int, lo: int, hi: int, heights_per_partition: int = 100
) -> DataFrame:
    """Deliveries of heights ``lo`` to ``hi`` of one chain, fetched from the node in parallel."""
    spark.dataSource.register(node_source(fetch))
    return (
        spark.read.format("ledgerloom_node")
        .option("chain_id", str(chain_id))
        .option("from", str(lo))
        .option("to", str(hi))
        .option("heights_per_partition", str(heights_per_partition))
        .load()
    )

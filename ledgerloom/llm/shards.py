"""Writing files of any format from Spark tasks, so that only whole results are ever seen.

Rows are split into shards by ranges of a key that depend on the data alone.  Each
task writes files under temporary names and reports them in a manifest, which Spark
stores for successful attempts only; a second job then gives these files their names.
"""

from __future__ import annotations

import math
import posixpath
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.stored import chance, stored

MANIFEST = "shard int, part int, name string, temporary string, records bigint, size bigint, weight bigint"
MANIFEST_ARROW = pa.schema(
    [("shard", pa.int32()), ("part", pa.int32()), ("name", pa.string()), ("temporary", pa.string())]
    + [(name, pa.int64()) for name in ("records", "size", "weight")]
)
#: Sampled keys for each boundary between two shards.
KEYS_PER_SHARD = 50


def store_of(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("/"):
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(path)


def by_ranges(rows: DataFrame, key: str, rows_total: int, shards: int, order: list[str]) -> DataFrame:
    """Deal rows into ``shards`` partitions by ranges of an integer ``key``, each in ``order``.

    The boundaries are quantiles of a sample that a hash of the key picks, so the same
    rows always give the same shards.  Adds the column ``shard``; a null key goes first.
    """
    edges: list[int] = []
    if shards > 1:
        share = KEYS_PER_SHARD * shards / max(1, rows_total)
        sample = rows.select(key).where(F.col(key).isNotNull() & (chance(key) < share))
        keys = np.sort([row[0] for row in sample.collect()])
        edges = [int(keys[len(keys) * k // shards]) for k in range(1, shards)] if len(keys) else []

    @F.pandas_udf("int")
    def shard(keys: pd.Series) -> pd.Series:
        known = keys.notna()
        out = np.zeros(len(keys), dtype=np.int32)
        out[known] = np.searchsorted(edges, keys[known].astype("int64"), side="right")
        return pd.Series(out)

    dealt = rows.withColumn("shard", shard(key)) if edges else rows.withColumn("shard", F.lit(0))
    return dealt.repartitionById(max(1, shards), "shard").sortWithinPartitions("shard", *order)


@dataclass
class OpenFile:
    """A file being written under a temporary name."""

    folder: str
    shard: int
    part: int
    suffix: str

    def __post_init__(self) -> None:
        store, root = store_of(self.folder)
        self.name = f"{self.shard:06d}-{self.part:04d}{self.suffix}"
        self.temporary = f"_temporary/{self.name}.{uuid.uuid4().hex}"
        store.create_dir(posixpath.join(root, "_temporary"), recursive=True)
        self._out = store.open_output_stream(posixpath.join(root, self.temporary), compression=None)
        self.records = self.size = self.weight = 0

    def write(self, content: bytes, records: int = 1, weight: int = 0) -> None:
        self._out.write(content)
        self.size += len(content)
        self.records += records
        self.weight += weight

    def close(self) -> pa.RecordBatch:
        """Finish the file and give its row of the manifest."""
        self._out.close()
        row = (self.shard, self.part, self.name, self.temporary, self.records, self.size, self.weight)
        return pa.RecordBatch.from_pylist(
            [dict(zip(MANIFEST_ARROW.names, row, strict=True))], schema=MANIFEST_ARROW
        )


def write_files(
    rows: DataFrame, folder: str, write: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
) -> DataFrame:
    """Run the writer over the shards, then move its files to their names below ``folder``.

    Returns the manifest, one row per file.  Both steps can be repeated: another
    attempt writes files of its own, and a file that has been moved stays as it is.
    """
    written = stored(rows.mapInArrow(write, MANIFEST), "written-files")

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = store_of(folder)
        for batch in batches:
            for row in batch.to_pylist():
                source, name = (posixpath.join(root, row[k]) for k in ("temporary", "name"))
                if store.get_file_info(source).type != fs.FileType.NotFound:
                    store.move(source, name)
                elif store.get_file_info(name).type == fs.FileType.NotFound:
                    raise FileNotFoundError(source)
            yield batch

    return stored(written.mapInArrow(commit, MANIFEST), "manifest")


def shard_count(total: int, target: int) -> int:
    return max(1, math.ceil(total / target))

"""Even shards of a corpus that never split a group of equal texts.

Groups are packed by best fit, largest first: each goes to the shard with the
least room that still holds it. Small groups are first packed the same way into
parcels inside their tasks, so that the last step sees a bounded number of
pieces however many groups there are.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.sources.tables import read_table

SHARDS = 24
# About as many parcels are made in all, whatever the size of the corpus.
PARCELS = 50_000
ROW_OVERHEAD_BYTES = 8
ROWS_PER_NUMBERING = 50_000


class RoomTree:
    """Open bins by remaining room: a balanced tree of two levels of sorted leaves."""

    LEAF = 256

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = [[]]
        self.highest: list[tuple[int, int]] = []

    def add(self, room: int, number: int) -> None:
        at = min(bisect_left(self.highest, (room, number)), len(self.leaves) - 1)
        leaf = self.leaves[at]
        insort(leaf, (room, number))
        if len(leaf) > self.LEAF:
            self.leaves[at: at + 1] = [leaf[: self.LEAF // 2], leaf[self.LEAF // 2:]]
            self.highest[at: at + 1] = [self.leaves[at][-1], self.leaves[at + 1][-1]]
        else:
            self.highest[at: at + 1] = [leaf[-1]]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``."""
        at = bisect_left(self.highest, (size, -1))
        if at == len(self.highest):
            return None
        leaf = self.leaves[at]
        found = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self.highest[at] = leaf[-1]
        else:
            del self.highest[at]
            if len(self.leaves) > 1:
                del self.leaves[at]
        return found


class BestFit:
    """Packs sizes, which come in falling order, into bins of one capacity.

    A size above the capacity fills a bin.
    """

    def __init__(self, capacity: int):
        self.capacity, self.bins, self.tree = capacity, 0, RoomTree()

    def place(self, size: int) -> int:
        """Number of the bin that takes ``size``."""
        found = self.tree.take_tightest(size)
        if found is None:
            found = (max(self.capacity, size), self.bins)
            self.bins += 1
        room, number = found
        if room > size:
            self.tree.add(room - size, number)
        return number


def best_fit(sizes: list[int], capacity: int) -> np.ndarray:
    return np.fromiter(map(BestFit(capacity).place, sizes), np.int64, len(sizes))


def even_bins(sizes: np.ndarray, bins: int) -> np.ndarray:
    """Bin of each size (in falling order), with ``bins`` bins filled as evenly as best fit can.

    A size above the mean of what is left gets a bin to itself. For the others
    the least capacity that needs no further bin is searched.
    """
    alone, rest = 0, int(sizes.sum())
    while alone < min(len(sizes), bins - 1) and sizes[alone] * (bins - alone) > rest:
        rest -= int(sizes[alone])
        alone += 1
    if alone == len(sizes):
        return np.arange(alone)
    others, left = sizes[alone:].tolist(), bins - alone
    low = max(-(-rest // left), others[0])
    high = low + max(others[0], 1)
    best = best_fit(others, high)
    while best.max() >= left:  # best fit leaves at most half of each bin empty
        high *= 2
        best = best_fit(others, high)
    while high - low > max(1, low // 10_000):
        middle = (low + high) // 2
        found = best_fit(others, middle)
        if found.max() < left:
            best, high = found, middle
        else:
            low = middle + 1
    return np.concatenate([np.arange(alone), alone + best])


def pack_groups(groups: DataFrame, shards: int) -> DataFrame:
    """Shard of each group; ``groups`` has a unique long ``key`` and its ``bytes``."""
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    capacity = max(1, total // PARCELS)

    def parcel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packing = BestFit(capacity)
        first: list[int] = []  # a parcel is named after its first group
        for batch in batches:
            names = []
            for key, size in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                number = packing.place(size)
                if number == len(first):
                    first.append(key)
                names.append(first[number])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.int64())],
                                             names=["key", "bytes", "parcel"])

    parcels = stored(groups.select("key", "bytes").repartition("key")
                     .sortWithinPartitions(F.desc("bytes"), "key")
                     .mapInArrow(parcel, "key long, bytes long, parcel long"), "parcels")
    pieces = parcels.groupBy("parcel").agg(F.sum("bytes").alias("bytes")).toArrow()
    sizes, names = pieces.column("bytes").to_numpy(), pieces.column("parcel").to_numpy()
    order = np.lexsort((names, -sizes))
    bins = even_bins(sizes[order], shards) if len(order) else order
    spark = groups.sparkSession
    placed = spark.createDataFrame(pa.table({"parcel": pa.array(names[order], pa.int64()),
                                             "shard": pa.array(bins, pa.int32())}))
    return parcels.join(F.broadcast(placed), "parcel").select("key", "shard")


def numbered(rows: DataFrame, group: str, order: str, name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, with no task holding a whole group."""
    parts = max(8, rows.count() // ROWS_PER_NUMBERING)
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(group, "_part").agg(F.count("*").alias("_n")).withColumn(
        "_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = Window.partitionBy(group, "_part").orderBy(order)
    return (dealt.withColumn("_at", F.row_number().over(inside) - 1).join(starts, [group, "_part"])
            .withColumn(name, (F.col("_start") + F.col("_at")).cast("long"))
            .drop("_part", "_start", "_at"))


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and place in it for every document: doc_id, size, text_crc32, shard, slot.

    A document's size is that of its text in UTF-8 plus 8 bytes. Equal texts
    share a shard, and so do all NULL texts, which are of size 8. Shards are as
    even in bytes as whole groups allow; a group larger than an even share has
    a shard to itself. Repeated rows count as often as they occur.
    """
    rows = stored(documents.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD_BYTES).cast("long")
        .alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("key")), "document-sizes")
    groups = rows.groupBy("key").agg(F.sum("size").alias("bytes"))
    placed = stored(rows.join(pack_groups(groups, shards), "key").drop("key"), "placed-documents")
    return numbered(placed, "shard", "doc_id", "slot")


def run_shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of about equal bytes."""
    return assign_shards(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

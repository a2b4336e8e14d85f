"""Items that the same visitors viewed.

Items are numbered and dealt out to blocks. A task counts for the items of one
block how many visitors they share with every other item, in a matrix of bounded
size. It receives a visitor's items once, not each pair of them, and keeps only
the best partners of an item. So the pairs themselves, of which there are many
more than views, are never stored or sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sinks.files import stored

DEFAULT_K = 10
# Visitors with more different items than this are counted one at a time.
MANY_ITEMS = 500
# A block has at most this many items, and fewer if its matrix would have more cells than the number below.
BLOCK_ITEMS = 512
_CELLS = 1 << 24
_PAIRS_AT_ONCE = 1 << 21
_MOST_TASKS = 2000
# Spark's increasing ids hold the partition above these bits, and the place in it below.
_PLACE_BITS = 33


def _numbered(items: DataFrame) -> tuple[DataFrame, int]:
    """Items with numbers from 0 on in string order, and how many there are."""
    placed = stored(items.orderBy("item_id").withColumn("place", F.monotonically_increasing_id()), "items")
    part = F.shiftright("place", _PLACE_BITS)
    sizes = {row.part: row.size for row in placed.groupBy(part.alias("part")).agg(F.count("*").alias("size")).collect()}
    starts = [0, *accumulate(sizes.get(n, 0) for n in range(max(sizes, default=-1) + 1))]
    start = F.element_at(F.array(*map(F.lit, starts)), part.cast("int") + 1)
    place = F.col("place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return placed.select("item_id", (start + place).cast("int").alias("number")), starts[-1]


def _count(counts: np.ndarray, lists: pa.Array, block: int, blocks: int, many_items: int) -> None:
    """Add the visitors whose items are given in ``lists`` to the counts of one block's items with all others."""
    numbers = lists.flatten().to_numpy()
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    for visitor in np.flatnonzero(sizes > many_items):
        seen = numbers[starts[visitor]: starts[visitor] + sizes[visitor]]
        counts[np.ix_(seen[seen % blocks == block] // blocks, seen)] += 1
    own = np.flatnonzero((numbers % blocks == block) & np.repeat(sizes <= many_items, sizes))
    visitors = np.searchsorted(starts + sizes, own, "right")
    pairs = np.cumsum(sizes[visitors])
    cuts = np.searchsorted(pairs, np.arange(_PAIRS_AT_ONCE, pairs[-1], _PAIRS_AT_ONCE)) if len(own) else []
    for mine, whose in zip(np.split(own, cuts), np.split(visitors, cuts)):
        often = sizes[whose]
        others = np.arange(often.sum()) + np.repeat(starts[whose] - (np.cumsum(often) - often), often)
        cells = np.repeat(numbers[mine].astype(np.int64) // blocks * counts.shape[1], often) + numbers[others]
        np.add.at(counts.reshape(-1), cells, 1)


def _best_of_block(items: int, blocks: int, k: int, many_items: int):
    def best(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ``k`` best partners of each item of a block."""
        block = key[0].as_py()
        counts = np.zeros((-(-(items - block) // blocks), items), np.int32)
        for batch in batches:
            _count(counts, batch.column("numbers"), block, blocks, many_items)
        for row, shared in enumerate(counts):
            number = row * blocks + block
            shared[number] = 0
            others = np.flatnonzero(shared)
            # Counts and places in one number: of equal counts the smaller id comes first.
            order = others - shared[others].astype(np.int64) * items
            if len(others) > k:
                nearest = np.argpartition(order, k - 1)[:k]
                others, order = others[nearest], order[nearest]
            others = others[np.argsort(order)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(others), number, np.int32)), pa.array(np.arange(1, len(others) + 1, dtype=np.int32)),
                 pa.array(others.astype(np.int32)), pa.array(shared[others].astype(np.int64))],
                names=["number", "rank", "other", "viewers_count"])
    return best


def also_viewed_items(views: DataFrame, k: int = DEFAULT_K, many_items: int = MANY_ITEMS) -> DataFrame:
    """For each item the ``k`` others that most of its viewers also viewed, best first.

    A visitor is an IP and counts once for a pair of items. Ties go to the
    smaller id in string order. Views without IP or item are left out.
    """
    seen = views.dropna(subset=["user_ip", "item_id"]).select("user_ip", "item_id").distinct()
    items, count = _numbered(seen.select("item_id").distinct())
    blocks = max(1, -(-count // max(1, min(BLOCK_ITEMS, _CELLS // max(1, count)))))
    visitors = seen.join(items, "item_id").groupBy("user_ip").agg(F.collect_list("number").alias("numbers")).where(
        F.size("numbers") > 1)
    asked = visitors.select(F.explode(F.array_distinct(F.transform("numbers", lambda n: n % blocks))).alias("block"),
                            "numbers")
    # A given number of partitions, since adaptive execution would put blocks with few bytes but much to count together.
    found = asked.repartition(min(4 * blocks, _MOST_TASKS), "block").groupBy("block").applyInArrow(
        _best_of_block(count, blocks, k, many_items), "number int, rank int, other int, viewers_count long")
    others = items.select(F.col("number").alias("other"), F.col("item_id").alias("also_viewed_id"))
    return found.join(items, "number").join(others, "other").select("item_id", "rank", "also_viewed_id", "viewers_count")

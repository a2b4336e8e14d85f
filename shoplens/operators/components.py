"""Connected components of links, by joins and aggregations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sinks.files import stored


def _smallest_reachable(one: np.ndarray, two: np.ndarray, count: int) -> np.ndarray:
    """For items 0 to ``count``, the smallest that links lead to."""
    group = np.arange(count)
    while True:
        nearest = np.minimum(group[one], group[two])
        joined = group.copy()
        np.minimum.at(joined, group[one], nearest)
        np.minimum.at(joined, group[two], nearest)
        joined = joined[joined]
        if (joined == group).all():
            return group
        group = joined


def _joined_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every id of a task's share of the links to the smallest id that the share connects it with."""
    shares = list(batches)
    if not sum(map(len, shares)):
        return
    ends = pa.Table.from_batches(shares)
    ids, codes = np.unique(np.concatenate([ends.column(side).to_numpy() for side in (0, 1)]), return_inverse=True)
    group = _smallest_reachable(codes[:len(ends)], codes[len(ends):], len(ids))
    kind = ends.schema.field(0).type
    yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(ids[group], kind)], names=["id", "group"])


def linked_groups(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every id in ``links`` (columns a, b): id, group.

    Each task first joins what its share of the links connects. If the links fit
    into one task, that is all. Otherwise ids and groups take turns: an id takes
    the smallest group among its neighbours, and then the group of that group, so
    that long chains shorten quickly. Each turn is written to the shared folder.
    It ends when no group changes.
    """
    kind = links.schema["a"].dataType.simpleString()
    pairs = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    shares = stored(pairs.mapInArrow(_joined_in_task, f"id {kind}, group {kind}"), "links")
    groups = stored(shares.groupBy("id").agg(F.min("group").alias("group"), F.max("group").alias("other")), "groups")
    divided = not groups.where("group != other").isEmpty()
    groups = groups.select("id", "group")
    both = shares.select(F.col("id").alias("a"), F.col("group").alias("b")).where("a != b")
    both = both.union(both.select("b", "a"))
    while divided:
        seen = (both.join(groups, both["b"] == groups["id"]).groupBy("a")
                .agg(F.min("group").alias("near")))
        nearer = groups.join(seen, groups["id"] == seen["a"], "left").select(
            "id", F.col("group").alias("old"), F.least("group", "near").alias("group"))
        of_group = groups.select(F.col("id").alias("group"), F.col("group").alias("next"))
        turn = stored(nearer.join(of_group, "group").select(
            "id", "old", F.least("group", "next").alias("group")), "groups")
        groups = turn.select("id", "group")
        divided = not turn.where("group != old").isEmpty()
    return groups

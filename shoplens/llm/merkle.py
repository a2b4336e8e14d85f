"""A manifest of a dataset that proves each row's content by a short list of digests.

Rows are the leaves of one hash tree per source, and the sources' roots are the
leaves of a tree above them. Nodes are stored under their own digest, six levels
to a record: the digest of a segment's top leads to all nodes below it. A request
for a leaf starts at the root, where the digits of the leaf's rank, to the base of
the tree's width, say which child to follow. The children not taken make up the
proof, which is turned round in the end, since it is checked from the leaf up.

Requests that pass through the same segment travel together, so a segment is
read once however many of its leaves are asked for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.ranks import with_rank
from shoplens.llm.storage import stored

WIDTH = 3
SEGMENT_LEVELS = 6
SEGMENT = WIDTH ** SEGMENT_LEVELS
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

PROOF = "array<struct<before: string, after: string>>"


class Tree(NamedTuple):
    """``segments[k]`` has the records (digest, levels) of nodes ``k`` segments above the leaves.

    ``tops`` has one row per tree: tree, size (its number of leaves) and digest.
    """

    segments: list[DataFrame]
    tops: DataFrame


class Manifest(NamedTuple):
    """``leaves`` has tree, rank, size, leaf and all columns given; ``root`` is None without leaves."""

    leaves: DataFrame
    sources: Tree
    above: Tree
    root: str | None


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values, each preceded by its length in bytes; a NULL is a hyphen."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
                             for text in texts)), 256)


def hashed_levels(digests: list[str], levels: int) -> list[list[str]]:
    """The given nodes and ``levels`` levels above them; a run of WIDTH nodes has one parent."""
    found = [digests]
    for _ in range(levels):
        below = found[-1]
        found.append([hashlib.sha256("".join(below[k: k + WIDTH]).encode()).hexdigest()
                      for k in range(0, len(below), WIDTH)])
    return found


def _levels_to_top(size: int) -> int:
    levels = 0
    while size > 1:
        size, levels = -(-size // WIDTH), levels + 1
    return levels


def _hash_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            *levels, top = hashed_levels([node["digest"] for node in row["nodes"]],
                                         min(SEGMENT_LEVELS, _levels_to_top(row["size"])))
            yield pa.RecordBatch.from_pylist(
                [{"tree": row["tree"], "rank": row["segment"], "size": -(-row["size"] // SEGMENT),
                  "digest": top[0], "levels": levels}],
                pa.schema([("tree", pa.int64()), ("rank", pa.int64()), ("size", pa.int64()),
                           ("digest", pa.string()), ("levels", pa.list_(pa.list_(pa.string())))]))


def build_trees(leaves: DataFrame) -> Tree:
    """Hash trees over ``leaves`` (tree, rank, size, digest), a segment of levels at a time.

    A task holds one segment of at most 729 nodes, whatever the size of its tree.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes, segments = leaves.select("tree", "rank", "size", "digest"), []
    tops = nodes.where("size = 1").select("tree", "size", "digest")
    sizes = leaves.where("rank = 0").select("tree", "size")
    while largest > 1:
        grouped = nodes.where("size > 1").groupBy(
            "tree", "size", F.floor(F.col("rank") / SEGMENT).alias("segment")).agg(
            F.array_sort(F.collect_list(F.struct("rank", "digest"))).alias("nodes"))
        nodes = stored(grouped.mapInArrow(
            _hash_segments, "tree long, rank long, size long, digest string, levels array<array<string>>"),
            "tree-segments")
        segments.append(nodes.select("digest", "levels").dropDuplicates(["digest"]))
        tops = tops.union(nodes.where("size = 1").join(sizes.withColumnRenamed("size", "leaves"), "tree")
                          .select("tree", "leaves", "digest"))
        largest = -(-largest // SEGMENT)
    return Tree(segments, tops)


def build_manifest(rows: DataFrame, leaf: str, source: str, order: Sequence[str]) -> Manifest:
    """Trees over the digests in column ``leaf``, one per ``source``, and the tree above them.

    Leaves stand in the given order, NULLs first, ties by digest. Equal rows are
    leaves of their own. Sources are in order of their UTF-8 bytes, NULL first.
    """
    placed = with_rank(rows.withColumn("_line", F.monotonically_increasing_id()),
                       [*(F.asc_nulls_first(c) for c in order), F.asc(leaf), F.asc("_line")], source)
    names = with_rank(placed.where("rank = 0").select(F.col(source).alias("name"), F.col("size").alias("leaves")),
                      [F.asc_nulls_first("name")])
    numbers = stored(names.select("name", F.col("rank").alias("tree"), F.col("size").alias("trees")), "sources")
    leaves = stored(placed.drop("_line", "tree").join(
        numbers.select("name", "tree"), F.col(source).eqNullSafe(F.col("name"))).drop("name"), "leaves")
    sources = build_trees(leaves.withColumn("digest", F.col(leaf)))
    tops = stored(sources.tops.withColumn("parent", F.lit(0).cast("long")), "source-roots")
    above = build_trees(tops.select("tree", "parent", "digest").join(numbers, "tree").select(
        F.col("parent").alias("tree"), F.col("tree").alias("rank"), F.col("trees").alias("size"), "digest"))
    root = above.tops.first()
    return Manifest(leaves, Tree(sources.segments, tops), above, root and root.digest)


def unselected(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """Children left aside on the way from a segment's top to a place at its bottom, lowest first.

    Of each level: those before the child taken, and those after it, joined.
    """
    path = []
    for height in reversed(range(len(levels))):
        child = place // WIDTH ** height
        run = child // WIDTH * WIDTH
        path.append(("".join(levels[height][run:child]), "".join(levels[height][child + 1: run + WIDTH])))
    return path[::-1]


def _step_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow all requests of a segment from its top to its bottom, a batch per segment."""
    for batch in batches:
        column = dict(zip(batch.schema.names, batch.columns))
        for row in range(batch.num_rows):
            requests = pc.list_flatten(column["requests"].slice(row, 1))
            levels, above = column["levels"][row].as_py(), column["proof"][row].as_py()
            above = [(step["before"], step["after"]) for step in above]
            places = [rank % SEGMENT for rank in pc.struct_field(requests, "rank").to_pylist()]
            steps = [step for place in places for step in unselected(levels, place) + above]
            depth = len(levels) + len(above)
            proof = pa.ListArray.from_arrays(
                pa.array(range(0, len(steps) + 1, depth), pa.int32()),
                pa.StructArray.from_arrays([pa.array([s[side] for s in steps], pa.string()) for side in (0, 1)],
                                           ["before", "after"]))
            same = {name: pa.array([column[name][row].as_py()] * len(places), column[name].type)
                    for name in ("tree", "top")}
            yield pa.RecordBatch.from_arrays(
                [same["tree"], same["top"], requests, pa.array([levels[0][p] for p in places], pa.string()), proof],
                names=["tree", "top", "request", "digest", "proof"])


def descend(trees: Tree, starts: DataFrame, requests: DataFrame) -> DataFrame:
    """Proofs for ``requests`` (tree, rank and any more columns), from the tops of their trees down.

    ``starts`` has tree, size, digest and the proof of each top. The result has the
    requests' columns, ``top`` and ``proof``. Requests for no leaf have no row.
    """
    starts = starts.select("tree", "size", "digest", F.col("digest").alias("top"), "proof")
    own = F.struct(*requests.columns)
    single = requests.join(starts.where("size = 1").select("tree", "top", "proof"), "tree").select(
        *requests.columns, "top", "proof")
    reached = None
    for height in reversed(range(len(trees.segments))):
        least = SEGMENT ** height
        begin = starts.where((F.col("size") > least) & (F.col("size") <= least * SEGMENT)).select(
            "tree", F.lit(0).cast("long").alias("segment"), "top", "digest", "proof")
        reached = begin if reached is None else reached.union(begin)
        place = F.floor(F.col("rank") / least)
        asked = requests.select("tree", F.floor(F.col("rank") / (least * SEGMENT)).alias("segment"),
                                (own if height == 0 else F.struct(place.alias("rank"))).alias("request"))
        together = (asked.distinct() if height else asked).groupBy("tree", "segment").agg(
            F.collect_list("request").alias("requests"))
        kind = asked.schema["request"].dataType.simpleString()
        found = reached.join(together, ["tree", "segment"]).join(trees.segments[height], "digest").mapInArrow(
            _step_down, f"tree long, top string, request {kind}, digest string, proof {PROOF}")
        if height == 0:
            return single.union(found.select("request.*", "top", "proof"))
        reached = found.select("tree", F.col("request.rank").alias("segment"), "top", "digest", "proof")
    return single


def proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """For ``requests`` (tree, rank and any more columns), the children left aside from leaf to root.

    ``top`` is the root of the leaf's source.
    """
    nothing = F.array().cast(PROOF).alias("proof")
    wanted = manifest.sources.tops.select(F.col("parent").alias("tree"), F.col("tree").alias("rank"),
                                          "size", "digest")
    above = descend(manifest.above, manifest.above.tops.select("*", nothing), wanted)
    starts = stored(above.select(F.col("rank").alias("tree"), "size", "digest", "proof"), "source-proofs")
    return descend(manifest.sources, starts, requests)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof in their order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def verified_documents(documents: DataFrame, received: str = "received", columns: Sequence[str] = LEAF_COLUMNS,
                       doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Prove each document against the manifest of all, with column ``received`` as the text that arrived.

    One row per document: its id, ``leaf``, ``subroot`` (of its source), ``root``,
    ``proof``, ``folded_root``, which follows from the received text, and ``verified``.
    NULLs in any column have a digest of their own, so a NULL never passes for an
    empty text. Rows that are equal in all columns are leaves next to each other.
    Columns that aren't named play no part.
    """
    digests = stored(documents.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
        row_digest([F.col(c) for c in columns]).alias("leaf"),
        row_digest([F.col(received if c == text else c) for c in columns]).alias("arrived")), "digests")
    manifest = build_manifest(digests, "leaf", "source", ["doc_id"])
    found = proofs(manifest, manifest.leaves.select("tree", "rank", "doc_id", "leaf", "arrived"))
    root = F.lit(manifest.root).cast("string")
    return found.select("doc_id", "leaf", F.col("top").alias("subroot"), root.alias("root"), "proof",
                        folded(F.col("arrived"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == root)

"""Near-duplicate embeddings through an index of pivot permutations.

A sample of vectors serves as reference points, the pivots. Every vector is
described by its nearest pivots in order. Vectors that point the same way have
nearly the same description, so a vector is filed under its nearest pivot and
looked for under each of its own nearest ones. Pairs that share enough pivots
are then verified by their cosine in double precision.

Equal vectors are filed once, with their number. So a vector that occurs a
million times costs no more comparisons than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.operators.components import linked_groups
from shoplens.sources.tables import read_table

COSINE = 0.98
# Pivots, at most, and the vectors they are chosen from: those with the lowest hashes of their ids.
PIVOTS = 256
SAMPLED = 1024
# Pivots closer than the first of these are in no firm order for the vectors around them. The
# others are for samples that lie too close together to give enough pivots.
PIVOT_COSINES = (0.8, 0.9, 0.95, COSINE)
# A vector's description, and how much of it two vectors must share to be compared.
NEAREST = 12
SHARED = 4
# Share of the least similar links that must be found in a trial on the sample.
FOUND = 0.99
# Lists are dealt out in blocks of about this many vectors.
BLOCK_ROWS = 512


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors that can have links: with id and label, all numbers finite, not all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
                         & F.exists("embedding", lambda x: x != 0)).select(
        "vec_id", F.xxhash64("label", F.size("embedding")).alias("kind"),
        F.col("embedding").cast("array<double>").alias("embedding"))


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors of lists of one length. Scaling by the largest part first avoids overflow."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def describe(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of the nearest pivots of each vector, nearest first."""
    near = units @ pivots.T
    count = min(NEAREST, len(pivots))
    found = np.argpartition(-near, count - 1, axis=1)[:, :count]
    order = np.argsort(-np.take_along_axis(near, found, axis=1), axis=1, kind="stable")
    return np.take_along_axis(found, order, axis=1)


def spread_out(units: list[np.ndarray]) -> list[np.ndarray]:
    """Unit vectors of a sample that keep their distance from one another, the farthest apart first."""
    cosines = np.full((len(units), len(units)), -1.0)
    sizes = np.array([len(unit) for unit in units])
    for size in np.unique(sizes):
        mine = np.flatnonzero(sizes == size)
        rows = np.array([units[k] for k in mine])
        cosines[np.ix_(mine, mine)] = rows @ rows.T
    kept: list[np.ndarray] = []
    nearest = np.full(len(units), -1.0)
    for limit in PIVOT_COSINES:
        for k, unit in enumerate(units):
            if len(kept) < PIVOTS and (not kept or nearest[k] < limit):
                kept.append(unit)
                nearest = np.maximum(nearest, cosines[k])
    return kept


def fitted(pivots: list[np.ndarray], size: int) -> np.ndarray:
    """Pivots cut or filled up with zeros to one length."""
    rows = np.array([np.resize(np.append(row, np.zeros(size)), size) for row in pivots])
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def pivots_to_use(units: np.ndarray, pivots: np.ndarray) -> int:
    """How many of the pivots, at most, find the links of vectors like these.

    The closer vectors lie together, the more a link's two ends differ in their
    nearest pivots. So each vector of the sample is moved towards another one
    as far as a link reaches, and pivots are halved until the two still meet.
    With NEAREST pivots or fewer all vectors meet.
    """
    aside = np.roll(units, 1, axis=0) - units
    aside -= (aside * units).sum(axis=1, keepdims=True) * units
    lengths = np.linalg.norm(aside, axis=1, keepdims=True)
    moved = COSINE * units + np.sqrt(1 - COSINE ** 2) * aside / np.maximum(lengths, 1e-300)
    apart = lengths[:, 0] > 1e-6
    count = len(pivots)
    while apart.any() and count > NEAREST:
        one, two = (describe(x[apart], pivots[:count]) for x in (units, moved))
        same = one[:, :, None] == two[:, None, :]
        if (same[:, 0].any(axis=1) & (same.sum(axis=(1, 2)) >= SHARED)).mean() >= FOUND:
            break
        count = max(NEAREST, count // 2)
    return count


def described(vectors: DataFrame, population: DataFrame) -> DataFrame:
    """Add ``pivots``, the numbers of each vector's nearest pivots, which come from ``population``.

    Vectors of another length than the pivots are compared with pivots cut or
    filled up with zeros to theirs.
    """
    sample = population.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED).select("embedding").toArrow()
    units = [_matrix(sample.column("embedding").slice(k, 1).combine_chunks())[0] for k in range(len(sample))]
    pivots = spread_out(units)
    counts = {size: pivots_to_use(np.array([unit for unit in units if len(unit) == size]), fitted(pivots, size))
              for size in {len(unit) for unit in units}}
    shared = vectors.sparkSession.sparkContext.broadcast((pivots, counts))

    def describe_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(3).offsets.to_numpy())
            for size in np.unique(sizes):
                mine = batch.filter(pa.array(sizes == size))
                pivots, counts = shared.value
                found = describe(_matrix(mine.column(3)), fitted(pivots[:counts.get(size)], size))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()),
                    pa.array(found.ravel(), pa.int32()))
                yield pa.RecordBatch.from_arrays([*mine.columns, lists],
                                                 names=["vec_id", "kind", "copies", "embedding", "pivots"])

    return vectors.select("vec_id", "kind", "copies", "embedding").mapInArrow(
        describe_all, "vec_id long, kind long, copies long, embedding array<double>, pivots array<int>")


def _pivot_bits(column: pa.Array) -> np.ndarray:
    numbers = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    bits = np.zeros((len(column), PIVOTS // 64), np.uint64)
    for at in numbers.T:
        bits[np.arange(len(bits)), at >> 6] |= np.uint64(1) << (at & 63).astype(np.uint64)
    return bits


def _link_block(filed: tuple, asked: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two sets of vectors: ids, number of links of each, smallest id it is tied to.

    A link to a vector counts as many times as the vector has copies.
    """
    ids, copies, units, bits = filed
    own, _, own_units, own_bits = asked
    shared = sum(np.bitwise_count(own_bits[:, None, k] & bits[None, :, k]).astype(np.int16)
                 for k in range(bits.shape[1]))
    # Vectors that all pivots describe share them all, however few there are.
    links = (shared >= min(SHARED, np.bitwise_count(bits[0]).sum())) & (own[:, None] != ids[None, :])
    if links.any():
        links &= own_units @ units.T >= COSINE
    rows, columns = np.flatnonzero(links.any(axis=1)), np.flatnonzero(links.any(axis=0))
    links = links[np.ix_(rows, columns)]
    top = np.iinfo(np.int64).max
    groups, filed_groups = own[rows], ids[columns]
    while len(rows):
        nearer = np.minimum(groups, np.where(links, filed_groups, top).min(axis=1))
        filed_nearer = np.minimum(filed_groups, np.where(links, nearer[:, None], top).min(axis=0))
        if (nearer == groups).all() and (filed_nearer == filed_groups).all():
            break
        groups, filed_groups = nearer, filed_nearer
    return (np.concatenate([own[rows], ids[columns]]),
            np.concatenate([links @ copies[columns], np.zeros(len(columns), np.int64)]),
            np.concatenate([groups, filed_groups]))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Meet the vectors filed in a block with those that ask; rows are sorted by block, filed first."""
    block, filed = None, []
    for batch in batches:
        keys = np.column_stack([batch.column(k).to_numpy().astype(np.int64) for k in range(4)])
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(keys)]):
            if start == end:
                continue
            if block != tuple(keys[start, :3]):
                block, filed = tuple(keys[start, :3]), []
            rows = batch.slice(start, end - start)
            part = (rows.column(4).to_numpy(), rows.column(5).to_numpy(), _matrix(rows.column(6)),
                    _pivot_bits(rows.column(7)))
            if keys[start, 3] == 0:
                filed.append(part)
                continue
            for one in filed:
                for at in range(0, len(part[0]), BLOCK_ROWS):
                    asked = tuple(x[at: at + BLOCK_ROWS] for x in part)
                    found = _link_block(one, asked)
                    if len(found[0]):
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found],
                                                         names=["id", "n", "tied"])


def embedding_classes(vectors: DataFrame) -> DataFrame:
    """Links and class of every vector: vec_id, n_links, component_id, kept.

    Two vectors (vec_id, embedding, label) are linked if their labels are equal
    and their cosine is 0.98 or more. A component is named after its smallest
    id, and that vector is kept. Vectors without label, and those that are
    NULL, empty, all zero or hold NULL or non-finite numbers, have no links;
    neither have those without id. Rows with equal ids give one row: their links
    are added up, and it takes the smallest of their components.
    """
    # 128 bits stand for a vector, so that different ones are never taken for equal.
    content = ["kind", "print", "second_print"]
    marked = usable(vectors).withColumn("print", F.xxhash64("embedding")).withColumn(
        "second_print", F.xxhash64(F.lit(1), "embedding"))
    prints = stored(marked.select("vec_id", *content).distinct(), "embedding-prints")
    alike = stored(prints.groupBy(*content).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
                   "distinct-embeddings")
    chosen = marked.join(alike, ["vec_id", *content]).dropDuplicates(["vec_id", *content])
    index = stored(described(chosen, marked), "pivot-index")
    sizes = index.groupBy("kind", F.get("pivots", F.lit(0)).alias("pivot")).agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    row = ["vec_id", "copies", "embedding", "pivots"]
    filed = index.withColumn("pivot", F.get("pivots", F.lit(0))).join(
        sizes, ["kind", "pivot"]).select(
        "kind", "pivot", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block"),
        F.lit(0).alias("asks"), *row)
    asking = index.select("*", F.explode("pivots").alias("pivot")).join(sizes, ["kind", "pivot"]).select(
        "kind", "pivot", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.lit(1).alias("asks"), *row)
    found = stored(filed.union(asking).repartition("kind", "pivot", "block")
                   .sortWithinPartitions("kind", "pivot", "block", "asks")
                   .mapInArrow(_search, "id long, n long, tied long"), "embedding-links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = linked_groups(found.where("id != tied").select(F.col("id").alias("a"), F.col("tied").alias("b")))
    classes = alike.join(counts, F.col("vec_id") == counts["id"], "left").drop("id").join(
        groups, F.col("vec_id") == groups["id"], "left").select(
        *content, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("group", "vec_id").alias("component_id"))
    linked = prints.join(classes.where("n_links > 0"), content).groupBy(F.col("vec_id").alias("id")).agg(
        F.sum("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return (vectors.select("vec_id").distinct().join(linked, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def run_near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the component they form."""
    return embedding_classes(read_table(spark, tables_dir, "embeddings"))

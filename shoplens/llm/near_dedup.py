"""Near-duplicate documents by weighted minwise hashing with darts.

Every element of a document (a run of five words) is a strip whose width is its
weight: how often it occurs there. Hashed darts fall on the strip, each with a time of arrival and a
coordinate of the signature. The earliest dart at a coordinate gives its value,
so two documents agree there with a probability that equals their weighted
similarity. Since darts come from hashes of the element, equal elements receive
equal darts in every document, and a long document costs little more than one
pass over its elements.

Documents that agree on a band of coordinates are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import columns_of, free_name, stored
from shoplens.llm.words import Words, hashed_words, mix, text_blocks, word_runs
from shoplens.operators.components import linked_groups
from shoplens.sources.tables import read_table

SHINGLE_WORDS = 5
# Jaccard similarity from which texts are near duplicates: 4 / 5.
SIMILAR = (4, 5)
BANDS = 20
BAND_ROWS = 5
# Of 100 coordinates, texts at that similarity differ in 19 on average, and in more than this once in
# 10 ** 12 pairs. Unrelated texts differ in 94.
MOST_DIFFERING = 50
# In bands of more documents, only those that share one of their rarest word runs are compared.
COMPARED_WHOLE = 64
# The table that tells common word runs from rare ones has 2 ** 20 places at every size of the corpus.
_TABLE_BITS = 20
# It is added up in so many parts.
_TABLE_PARTS = 256
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
# Chances that a strip cell of area 1 receives at most 0, 1, 2, ... darts.
_AT_MOST = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 16)]))


def _uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)).astype(np.float64) * 2.0 ** -53


def _repeated(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each item repeated by its count, and the number of each repetition."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, sets: np.ndarray, count: int,
                    size: int) -> np.ndarray:
    """Signatures of ``size`` coordinates for ``count`` weighted sets; 0 for empty ones.

    ``sets`` says to which set an element belongs. Strips are cut into cells of
    width 1 and time 1. A cell's hash says how many darts it holds and where;
    darts beyond an element's weight don't count. A set receives darts until
    the time by which every coordinate should be hit, and for twice as long
    again while one is not.
    """
    total = np.bincount(sets, weights, count)
    signatures = np.zeros((count, size), np.uint64)
    until = np.where(total > 0, size * (np.log(size) + 2) / np.maximum(total, 1e-300), 0)
    open_sets = total > 0
    while open_sets.any():
        mine = np.flatnonzero(open_sets[sets])
        columns = np.ceil(weights[mine]).astype(np.int64)
        steps = np.ceil(until[sets[mine]]).astype(np.int64)
        owner, cell = _repeated(columns * steps)
        column, step = cell // steps[owner], cell % steps[owner]
        owner = mine[owner]
        seed = mix(elements[owner] + _GOLDEN * (step.astype(np.uint64) + np.uint64(1))
                   + (column.astype(np.uint64) << np.uint64(40)))
        cell, number = _repeated(np.searchsorted(_AT_MOST, _uniform(seed), "right"))
        dart = mix(seed[cell] + _GOLDEN * (number.astype(np.uint64) + np.uint64(1)))
        owner = owner[cell]
        time = step[cell] + _uniform(dart)
        hit = time < until[sets[owner]]
        if (weights != 1).any():
            hit &= column[cell] + _uniform(mix(dart)) < weights[owner]
        owner, time, dart = owner[hit], time[hit], mix(dart[hit] ^ _GOLDEN)
        place = sets[owner] * size + (dart % np.uint64(size)).astype(np.int64)
        order = np.lexsort((time, place))
        place = place[order]
        first = np.ones(len(place), bool)
        first[1:] = place[1:] != place[:-1]
        signatures.ravel()[place[first]] = dart[order][first] | np.uint64(1)
        open_sets = open_sets & (signatures == 0).any(axis=1)
        until = until * 2
    return signatures


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of five words of each row: hashes, how often, and the row, sorted by both.

    A row of fewer words has one run, of all its words.
    """
    sizes = np.diff(words.rows)
    runs = word_runs(words.hashes, SHINGLE_WORDS)
    ends = np.repeat(words.rows[1:], sizes)[: len(runs)]
    at = np.flatnonzero(np.arange(len(runs)) + SHINGLE_WORDS <= ends)
    rows = np.searchsorted(words.rows, at, "right") - 1
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    whole = [word_runs(words.hashes[words.rows[row]: words.rows[row + 1]], sizes[row])[0]
             for row in short]
    hashes = np.concatenate([runs[at], np.array(whole, np.uint64)])
    rows = np.concatenate([rows, short])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    first = np.ones(len(rows), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    at = np.flatnonzero(first)
    return hashes[at], np.diff(np.append(at, len(rows))), rows[at]


def occurrences(hashes: np.ndarray, counts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One value for each occurrence of a run, and its row: the second of a run has a value of its own, and so on.

    The overlap of two such sets is then that of the weighted runs.
    """
    owner, number = _repeated(counts)
    values = hashes[owner]
    again = number > 0
    values[again] = mix(values[again] + _GOLDEN * number[again].astype(np.uint64))
    return values, rows[owner]


def band_keys(signatures: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(signatures), BANDS), np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys * _GOLDEN + signatures[:, k::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64))
    return keys


def sketches(signatures: np.ndarray) -> np.ndarray:
    """Four bits of every coordinate, 16 coordinates to a number."""
    padded = np.zeros((len(signatures), -(-signatures.shape[1] // 16) * 16), np.uint64)
    padded[:, : signatures.shape[1]] = (signatures >> np.uint64(8)) & np.uint64(15)
    shifts = np.arange(16, dtype=np.uint64) * np.uint64(4)
    return np.bitwise_or.reduce(padded.reshape(len(signatures), padded.shape[1] // 16, 16) << shifts, axis=2)


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def with_signatures(df: DataFrame, text: str = "text") -> DataFrame:
    """For each row its id, ``content`` (a hash of its word runs and their counts), ``bands`` and ``sketch``.

    Texts without words are left out.
    """
    kind = df.select("id").schema[0].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                hashes, often, rows = shingles(hashed_words(block))
                count = block.last - block.first
                signatures = dart_signatures(hashes, often.astype(np.float64), rows, count, BANDS * BAND_ROWS)
                content = np.zeros(count, np.uint64)
                np.add.at(content, rows, mix(mix(hashes ^ _GOLDEN) + often.astype(np.uint64)))
                full = np.flatnonzero(np.bincount(rows, minlength=count))
                lists = [_lists(x.ravel(), np.arange(len(full) + 1) * x.shape[1])
                         for x in (band_keys(signatures[full]), sketches(signatures[full]))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, count).take(pa.array(full)),
                     pa.array(content[full].view(np.int64)), *lists],
                    names=["id", "content", "bands", "sketch"])

    return df.select("id", text).mapInArrow(
        sign, f"id {kind}, content long, bands array<long>, sketch array<long>")


def with_shingles(df: DataFrame, text: str = "text") -> DataFrame:
    """For each row its id and a value for each occurrence of its word runs."""
    kind = df.select("id").schema[0].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                values, rows = occurrences(*shingles(hashed_words(block)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.last - block.first),
                     _lists(values, np.searchsorted(rows, np.arange(block.last - block.first + 1)))],
                    names=["id", "shingles"])

    return df.select("id", text).mapInArrow(cut, f"id {kind}, shingles array<long>")


def _similar(left: str, right: str) -> Column:
    """Whether two arrays of distinct values have a Jaccard similarity of 4 / 5 or more."""
    one, two = F.size(left), F.size(right)
    part, whole = SIMILAR
    return (F.least(one, two) * whole >= F.greatest(one, two) * part) & (
        F.size(F.array_intersect(left, right)) * (part + whole) >= (one + two) * part)


def _differing(left: str, right: str) -> Column:
    """In how many coordinates two sketches differ."""
    total = F.lit(0)
    for k in range(-(-BANDS * BAND_ROWS // 16)):
        bits = F.get(left, F.lit(k)).bitwiseXOR(F.get(right, F.lit(k)))
        for shift in (1, 2):  # the lowest bit of each four gathers the others
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        total = total + F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    return total


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) whose sets of word runs are similar."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(_similar("left", "right")).select("a", "b")


def similar_across(members: DataFrame) -> DataFrame:
    """Similar pairs of different groups within a band.

    ``members`` has band, id, group, sketch and shingles. The join itself
    compares, first the sketches and then the sets, and puts out links alone.
    """
    left = members.select("band", *(F.col(c).alias(f"a_{c}") for c in members.columns if c != "band"))
    right = members.select("band", *(F.col(c).alias(f"b_{c}") for c in members.columns if c != "band"))
    return left.join(right, (left["band"] == right["band"]) & (F.col("a_id") < F.col("b_id"))
                     & (F.col("a_group") != F.col("b_group"))
                     & (_differing("a_sketch", "b_sketch") <= MOST_DIFFERING)
                     & _similar("a_shingles", "b_shingles")).select(
        F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct()


def _table_places(runs: np.ndarray) -> np.ndarray:
    return (runs.view(np.uint64) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def run_frequencies(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """About how often word runs occur that different groups share: places of a table of fixed size, and counts.

    The hash of a run points to its place. Places to which runs of a single
    group point are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.zeros(1 << _TABLE_BITS, np.int64)
        low = np.full(len(often), np.iinfo(np.int64).max)
        high = np.full(len(often), np.iinfo(np.int64).min)
        for batch in batches:
            places = _table_places(batch.column(1).flatten().to_numpy())
            groups = np.repeat(batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy())
            often += np.bincount(places, minlength=len(often))
            np.minimum.at(low, places, groups)
            np.maximum.at(high, places, groups)
        used = np.flatnonzero(often)
        bounds = np.searchsorted(used, np.arange(_TABLE_PARTS + 1) * (len(often) // _TABLE_PARTS))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(_TABLE_PARTS)), *(_lists(x, bounds) for x in (used, often[used], low[used], high[used]))],
            names=["part", "place", "often", "low", "high"])

    def add_up(part: pa.Table) -> pa.Table:
        places, often, low, high = (pc.list_flatten(part[name]).to_numpy() for name in ("place", "often", "low", "high"))
        order = np.argsort(places)
        places, first = np.unique(places[order], return_index=True)
        shared = np.minimum.reduceat(low[order], first) != np.maximum.reduceat(high[order], first)
        often = np.add.reduceat(often[order], first)
        return pa.table([_lists(x[shared], np.array([0, shared.sum()])) for x in (places, often)],
                        names=["place", "often"])

    lists = "place array<long>, often array<long>"
    found = sets.select(F.xxhash64("group"), "shingles").mapInArrow(
        count, f"part long, {lists}, low array<long>, high array<long>").groupBy("part").applyInArrow(
        add_up, lists).toArrow()
    return pc.list_flatten(found["place"]).to_numpy(), pc.list_flatten(found["often"]).to_numpy()


def with_rare_runs(sets: DataFrame, frequencies: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``id``, ``group`` and ``run`` for as many of its rarest runs of each set as similar sets can't all lack.

    A similar set holds at least 4 / 5 of the runs. So if both list the others
    and one more, in the same order, they list one in common. Runs that only
    one group has come first in that order and are not put out, as no set of
    another group has them. ``size`` counts the runs of the set, and ``rest``
    those from this one on.
    """
    part, whole = SIMILAR

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, counts = frequencies
        often = np.zeros(1 << _TABLE_BITS, np.int64)
        often[places] = counts
        for batch in batches:
            for first in range(0, len(batch), 256):
                block = batch.slice(first, 256)
                runs = block.column(2).flatten().to_numpy()
                sizes = block.column(2).value_lengths().to_numpy()
                rows, position = _repeated(sizes)
                frequency = often[_table_places(runs)]
                order = np.lexsort((runs, frequency, rows))
                listed = (position < (sizes - -(-sizes * part // whole) + 1)[rows]) & (frequency[order] > 0)
                size = sizes[rows[listed]].astype(np.int64)
                owners = pa.array(rows[listed])
                yield pa.RecordBatch.from_arrays(
                    [block.column(0).take(owners), block.column(1).take(owners), pa.array(runs[order[listed]]),
                     pa.array(size), pa.array(size - position[listed])],
                    names=["id", "group", "run", "size", "rest"])

    kind = sets.schema["id"].dataType.simpleString()
    return sets.select("id", "group", "shingles").mapInArrow(
        choose, f"id {kind}, group {kind}, run long, size long, rest long")


def similar_in_large_bands(sets: DataFrame) -> DataFrame:
    """Similar pairs of different groups among ``sets`` (id, group, shingles), through the rarest runs they share.

    The first run that two sets share tells how many they can share at most:
    what is left of the shorter rest. Pairs for which that is too few are not
    put out.
    """
    part, whole = SIMILAR
    listed = stored(with_rare_runs(sets, run_frequencies(sets)), "rare-runs")
    mixed = (listed.groupBy("run").agg(F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low != high").select("run"))
    left = stored(listed.join(mixed, "run"), "shared-runs")
    right = left.select("run", F.col("id").alias("b"), F.col("group").alias("other"),
                        F.col("size").alias("other_size"), F.col("rest").alias("other_rest"))
    enough = F.least("rest", "other_rest") * (part + whole) >= (F.col("size") + F.col("other_size")) * part
    pairs = (left.join(right, "run").where(F.expr("id < b and group != other") & enough)
             .select(F.col("id").alias("a"), "b").distinct())
    return similar_pairs(pairs, sets)


def near_duplicate_classes(documents: DataFrame, doc_id: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """The class of every document: ``doc_id``, ``class_id`` and ``kept``.

    A class holds the documents that links of a similarity of 0.8 or more
    connect; its id is its smallest document id, and that document is kept.
    Similarity is Jaccard's, over runs of five consecutive words without regard
    to case and punctuation, each as often as it occurs. Documents without words (NULL, empty, signs only)
    are each a class of their own, and so is each without id. Repeated ids
    share a class.

    Documents with equal word runs are joined first. In each group of
    documents that share a band, all are compared with the one that shares the
    most bands with others, which links a document to all its copies without
    comparing copies among themselves. Then pairs that no links connect yet are
    compared as well; in large groups only those that share a rare word run, as
    all similar pairs do.
    """
    named = documents.select(F.col(doc_id).alias("id"), text).where(F.col("id").isNotNull())
    signed = stored(with_signatures(named, text), "signatures")
    alike = signed.groupBy("content").agg(F.min("id").alias("first"),
                                          F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    alike = stored(alike, "distinct-documents")
    members = alike.select(F.col("first").alias("id"), F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(shared, "band"), "band-members")
    reach = members.groupBy("id").agg(F.sum("size").alias("reach"))
    members = members.join(reach, "id")
    centres = members.groupBy("band").agg(F.max_by("id", F.struct("reach", -F.col("id"))).alias("b"))
    pairs = (members.join(centres, "band").where("id != b")
             .select(F.col("id").alias("a"), "b").distinct())
    copied = stored(named.join(members.select("id").distinct(), "id", "left_semi"), "candidate-texts")
    sets = stored(with_shingles(copied, text), "candidate-shingles")
    links = stored(similar_pairs(pairs, sets), "similar-pairs")
    groups = linked_groups(links)

    grouped = members.select("band", "size", "id").join(groups, "id", "left").select(
        "band", "size", "id", F.coalesce("group", "id").alias("group"))
    mixed = (grouped.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low != high").select("band"))
    apart = stored(grouped.join(mixed, "band"), "mixed-bands")
    small = (apart.where(F.col("size") <= COMPARED_WHOLE).drop("size").join(sets, "id")
             .join(alike.select(F.col("first").alias("id"), "sketch"), "id"))
    large = apart.where(F.col("size") > COMPARED_WHOLE).select("id", "group").distinct()
    parts = []
    if not apart.where(F.col("size") <= COMPARED_WHOLE).isEmpty():
        parts.append(similar_across(stored(small, "small-bands")))
    if not apart.where(F.col("size") > COMPARED_WHOLE).isEmpty():
        parts.append(similar_in_large_bands(stored(large.join(sets, "id"), "large-bands")))
    more = [stored(part, "similar-pairs") for part in parts]
    if not all(part.isEmpty() for part in more):
        groups = linked_groups(reduce(DataFrame.union, more, links))
    classes = signed.select("id", "content").join(
        alike.select("content", "first"), "content").join(
        groups, F.col("first") == groups["id"], "left").select(
        signed["id"], F.coalesce("group", "first").alias("class_id"))
    # A repeated id with different texts takes the smallest class.
    classes = classes.groupBy("id").agg(F.min("class_id").alias("class_id"))
    return (documents.select(doc_id).join(classes, F.col(doc_id) == F.col("id"), "left")
            .select(doc_id, F.coalesce("class_id", doc_id).alias("class_id"))
            .withColumn("kept", F.col(doc_id).eqNullSafe(F.col("class_id"))))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each class, with all its columns: the one with the smallest id.

    Rows with equal ids and rows without id are told apart by a number of their
    own. It is stored, as Spark could number the rows anew each time.
    """
    row = free_name(documents, "row")
    rows = stored(documents.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    ids = rows.select(F.col(row).alias("member"),
                      F.struct(F.col("doc_id").isNull(), "doc_id", F.col(row).alias("row")).alias("place"))
    classes = near_duplicate_classes(rows.select(F.col(row).alias("member"), "text"), "member")
    kept = classes.join(ids, "member").groupBy("class_id").agg(F.min("place").alias("place")).select(
        F.col("place.row").alias(row))
    dropped = stored(rows.select(row).join(kept, row, "left_anti"), "dropped-documents")
    return rows.join(dropped, row, "left_anti").select(columns_of(documents))


def run_near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near duplicates and whether it is the one to keep."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))

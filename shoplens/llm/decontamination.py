"""Finding benchmark passages in training documents by winnowing.

Of every ten consecutive words, the runs of five with the lowest hash are kept
as fingerprints. Equal passages of ten words or more keep equal fingerprints,
so joining the fingerprints of documents and benchmark misses none. Each match
is then extended word by word to both sides, which shows whether ten words or
more agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.llm.words import Words, hashed_words, mix, text_blocks, word_runs
from shoplens.sources.tables import read_table

PASSAGE_WORDS = 10
GRAM_WORDS = 5
_REACH = PASSAGE_WORDS - GRAM_WORDS
# Size of the filter that tasks use to leave out fingerprints the benchmark lacks.
FILTER_BITS = 1 << 26


def _row_ends(words: Words) -> np.ndarray:
    """For each word, the position after the last word of its row."""
    return np.repeat(words.rows[1:], np.diff(words.rows))


def winnow(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the fingerprints of all rows.

    Every run that is lowest in some window is kept, ties included, so the
    choice depends on the words of the window alone.
    """
    windows = len(words.hashes) - PASSAGE_WORDS + 1
    if windows < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = word_runs(words.hashes, GRAM_WORDS)
    lowest = reduce(np.minimum, (grams[k: k + windows] for k in range(_REACH + 1)))
    whole = np.arange(windows) + PASSAGE_WORDS <= _row_ends(words)[:windows]
    kept = np.zeros(len(grams), bool)
    for k in range(_REACH + 1):
        kept[k: k + windows] |= whole & (grams[k: k + windows] == lowest)
    at = np.flatnonzero(kept)
    return at, grams[at]


def whole_runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all runs of ``length`` words within a row."""
    runs = word_runs(words.hashes, length)
    at = np.flatnonzero(np.arange(len(runs)) + length <= _row_ends(words)[: len(runs)])
    return at, mix(runs[at] + np.uint64(length))


def surroundings(words: Words, at: np.ndarray, filler: int) -> np.ndarray:
    """Hashes of the words around each fingerprint: those before it, nearest first, then those after."""
    near = np.concatenate([-np.arange(1, _REACH + 1), GRAM_WORDS + np.arange(_REACH)])
    places = at[:, None] + near[None, :]
    row = np.searchsorted(words.rows, at, "right") - 1
    inside = (places >= words.rows[row][:, None]) & (places < words.rows[row + 1][:, None])
    return np.where(inside, words.hashes[np.clip(places, 0, len(words.hashes) - 1)], np.uint64(filler))


def _marks(rows: np.ndarray, at: np.ndarray, length: int, hashes: np.ndarray,
           around: np.ndarray | None) -> dict:
    lists = None if around is None else pa.FixedSizeListArray.from_arrays(
        pa.array(around.ravel().view(np.int64)), 2 * _REACH).cast(pa.list_(pa.int64()))
    return {"row": rows, "at": at, "length": np.full(len(at), length, np.int32),
            "hash": hashes.view(np.int64),
            "around": lists if lists is not None else pa.nulls(len(at), pa.list_(pa.int64()))}


def _emit(ids: pa.Array, marks: dict, counts: np.ndarray | None = None) -> pa.RecordBatch:
    found = len(marks["row"])
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(marks["row"])), pa.array(marks["at"].astype(np.int64)),
         pa.array(marks["length"]), pa.array(marks["hash"]), marks["around"],
         pa.nulls(found, pa.int64()) if counts is None else pa.array(counts)],
        names=["key", "at", "length", "hash", "around", "n_words"])


_SCHEMA = "key {type}, at long, length int, hash long, around array<long>, n_words long"


def benchmark_marks(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """Fingerprints of the benchmark; an item of fewer than ten words is one mark."""
    kind = items.select(item_id).schema[0].dataType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words = hashed_words(block)
                ids = batch.column(0).slice(block.first, block.last - block.first)
                at, hashes = winnow(words)
                rows = np.searchsorted(words.rows, at, "right") - 1
                yield _emit(ids, _marks(rows, at - words.rows[rows], GRAM_WORDS, hashes,
                                        surroundings(words, at, 1)))
                sizes = np.diff(words.rows)
                for length in range(1, PASSAGE_WORDS):
                    short = np.flatnonzero(sizes == length)
                    if len(short):
                        at, hashes = whole_runs(words, length)
                        mine = np.isin(at, words.rows[short])
                        rows = np.searchsorted(words.rows, at[mine], "right") - 1
                        yield _emit(ids, _marks(rows, np.zeros(len(rows), np.int64), length,
                                                hashes[mine], None))

    return items.select(item_id, text).mapInArrow(mark, _SCHEMA.format(type=kind)).drop("n_words")


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bit set of fixed size that holds two bits for each hash."""
    bits = hashes.select(F.explode(F.array(
        F.shiftrightunsigned("hash", 38), F.col("hash").bitwiseAND(FILTER_BITS - 1))).alias("bit"))
    bytes_set = (bits.groupBy(F.shiftright("bit", 3).cast("int").alias("at"))
                 .agg(F.bit_or(F.expr("shiftleft(1, cast(bit & 7 as int))")).alias("bits"))).toArrow()
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    table[bytes_set.column("at").to_numpy()] = bytes_set.column("bits").to_numpy()
    return table


def in_filter(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of hashes whose two bits are set."""
    left = np.arange(len(hashes))
    for bits in (hashes >> np.uint64(38), hashes & np.uint64(FILTER_BITS - 1)):
        bit = bits[left].astype(np.int64)
        left = left[(table[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1]
    return left


def document_marks(documents: DataFrame, key: str, text: str, marks: DataFrame) -> DataFrame:
    """Per document one row with its word count, and one for each mark that the benchmark may share."""
    lengths = [row.length for row in marks.where("around is null").select("length").distinct().collect()]
    shared = documents.sparkSession.sparkContext.broadcast(hash_filter(marks.select("hash").distinct()))
    kind = documents.select(key).schema[0].dataType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words = hashed_words(block)
                ids = batch.column(0).slice(block.first, block.last - block.first)
                count = len(ids)
                none = np.zeros(count, np.int64)
                yield _emit(ids, _marks(np.arange(count), none, 0, none, None), np.diff(words.rows))
                at, hashes = winnow(words)
                found = in_filter(table, hashes)
                sets = [(at[found], GRAM_WORDS, hashes[found], surroundings(words, at[found], 0))]
                for length in lengths:
                    at, hashes = whole_runs(words, length)
                    found = in_filter(table, hashes)
                    sets.append((at[found], length, hashes[found], None))
                for at, length, hashes, around in sets:
                    if len(at):
                        rows = np.searchsorted(words.rows, at, "right") - 1
                        yield _emit(ids, _marks(rows, at - words.rows[rows], length, hashes, around))

    return documents.select(key, text).mapInArrow(mark, _SCHEMA.format(type=kind))


def _agreeing(first: int) -> Column:
    """How many of the words on one side agree without a gap, from the nearest on."""
    same = [F.col("around")[k] == F.col("item_around")[k] for k in range(first, first + _REACH)]
    return reduce(lambda rest, equal: F.when(equal, rest + 1).otherwise(0), reversed(same), F.lit(0))


def find_passages(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                  item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Benchmark passages in each document: its id, n_words, n_hit and sorted item ids.

    A passage is ten consecutive words of an item, or the whole of a shorter
    one. ``n_hit`` counts the words of the document that lie in a passage,
    each once; ``items`` has the items with a passage in it. NULL and empty
    texts have no words and match nothing. An item without id marks words but
    isn't listed. Documents with equal ids give one row each if their texts
    differ, and one row for all copies if not. Other columns play no part.
    """
    keyed = documents.select(
        F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash")).alias("key"),
        F.col(text).alias("text"))
    marks = stored(benchmark_marks(benchmark, item_id, text), "benchmark-marks")
    found = stored(document_marks(keyed, "key", "text", marks), "document-marks")
    items = marks.select(F.col("key").alias("item"), "length", "hash",
                         F.col("around").alias("item_around"))
    hits = found.where("length > 0").join(items, ["length", "hash"]).withColumn(
        "before", F.when(F.col("around").isNull(), 0).otherwise(_agreeing(0))).withColumn(
        "after", F.when(F.col("around").isNull(), 0).otherwise(_agreeing(_REACH))).where(
        F.col("around").isNull() | (F.col("before") + F.col("after") >= _REACH))
    listed = hits.groupBy("key").agg(F.collect_set("item").alias("items"))
    words = (hits.select("key", F.explode(F.sequence(
                 F.col("at") - F.col("before"),
                 F.col("at") + F.col("length") + F.col("after") - 1)).alias("word"))
             .distinct().groupBy("key").agg(F.count("*").alias("n_hit")))
    # Document keys are never NULL as a whole, so the join keeps documents without id.
    null_safe = lambda left, right: left["key"].eqNullSafe(right["key"])
    all_documents = found.where("length = 0").groupBy("key").agg(F.max("n_words").alias("n_words"))
    hit = listed.withColumnRenamed("key", "listed_key").join(
        words, F.col("listed_key").eqNullSafe(F.col("key"))).drop("listed_key")
    return (all_documents.join(hit, null_safe(all_documents, hit), "left")
            .select(all_documents["key.id"].alias(doc_id), "n_words",
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array()).alias("items")))


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no passage of the benchmark; all columns stay as they are."""
    hit = find_passages(documents, benchmark).where("n_hit > 0").select(
        F.col("doc_id").alias("_hit_id"))
    return documents.join(hit, F.col("doc_id").eqNullSafe(F.col("_hit_id")), "left_anti")


def run_find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words and which benchmark items it repeats."""
    found = find_passages(read_table(spark, tables_dir, "documents"),
                          read_table(spark, tables_dir, "benchmark"))
    ids = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))

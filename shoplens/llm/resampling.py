"""Drawing the documents that resemble a target set most.

Texts are described by runs of consecutive words, hashed into buckets. A
bucket's gain says how much more frequent it is in the target texts than in the
documents, and a document's weight is the sum of its gains. With random noise of
the right kind added, taking the highest scores draws documents without
replacement in proportion to their importance.

Words are split and numbered by Arrow's own functions. A run is numbered by the
pair of its start, one word shorter, and its last word, so that only distinct
pairs are hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.ranks import with_rank
from shoplens.llm.storage import stored
from shoplens.sources.tables import read_table

# What parts words: ASCII characters other than letters and digits, in lower-cased text.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
LONGEST_RUN = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
# Texts are split so many bytes at a time, or one by one if longer.
BLOCK_BYTES = 4 << 20


def _blocks(texts: pa.Array) -> Iterator[pa.Array]:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + BLOCK_BYTES, "right")))
        yield texts.slice(first, last - first)
        first = last


def runs_of_words(texts: pa.Array, longest: int = LONGEST_RUN,
                  buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1 to ``longest``, the buckets of all runs of so many words.

    Row i has the runs from ``rows[i]`` to ``rows[i + 1]`` of the second array.
    """
    parts = pc.split_pattern_regex(pc.ascii_lower(texts), SEPARATORS)
    words = pc.list_flatten(parts)
    full = pc.greater(pc.binary_length(words), 0)
    rows = np.append(0, np.cumsum(full.to_numpy(zero_copy_only=False)))[parts.offsets.to_numpy()]
    encoded = words.filter(full).dictionary_encode()
    names = encoded.dictionary.cast(pa.large_binary()).to_pylist()
    ids = encoded.indices.to_numpy().astype(np.int64)
    numbers, checks = ids, np.array([zlib.crc32(name) for name in names], np.int64)
    yield checks[numbers] % buckets, rows
    ends = np.repeat(rows[1:], np.diff(rows))
    for length in range(2, longest + 1):
        pairs = numbers[:-1] * len(names) + ids[length - 1:]
        distinct, numbers = np.unique(pairs, return_inverse=True)
        starts, last = np.divmod(distinct, max(len(names), 1))
        checks = np.array([zlib.crc32(b" " + names[word], int(check))
                           for check, word in zip(checks[starts], last)], np.int64)
        whole = np.arange(len(numbers)) + length <= ends[: len(numbers)]
        yield (checks[numbers] % buckets)[whole], np.append(0, np.cumsum(whole))[np.minimum(rows, len(whole))]


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket. Tasks send one row a bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in _blocks(batch.column(0)):
                for found, _ in runs_of_words(block, longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    summed = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[summed.column("bucket").to_numpy()] = summed.column("n").to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's shares in target and source, each count raised by one."""
    from_source, from_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * from_source / ((s + 1) * from_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of a Gumbel variate that follows from the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resampled(documents: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text",
              longest: int = LONGEST_RUN, buckets: int = BUCKETS, min_words: int = MIN_WORDS,
              percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Score every document by its likeness to the ``target`` texts and draw the best.

    One row per document: its id as ``doc_id``, ``n_features`` (runs of 1 to
    ``longest`` words), ``weight``, ``score`` and ``rank``, which counts from 1
    and is NULL for documents not drawn. Of the documents with ``min_words``
    words or more, ``percent`` in a hundred are drawn, ties to the smaller id.
    NULL and empty texts have no features and the weight 0. Without target texts
    gains only tell rare from frequent runs. A NULL id has the noise of an empty
    one and comes last among ties; rows with equal ids are documents of their
    own. Other columns play no part.
    """
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    gains = bucket_gains(bucket_counts(texts.select("text"), longest, buckets),
                         bucket_counts(target.select(text), longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for block in _blocks(batch.column(1)):
                sums = np.zeros((3, len(block)), np.int64)
                for length, (found, rows) in enumerate(runs_of_words(block, longest, buckets), 1):
                    sums[0] += np.diff(rows)
                    sums[1] += np.diff(np.append(0, np.cumsum(gains.take(found)))[rows])
                    if length == 1:
                        sums[2] = sums[0]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(block)), *map(pa.array, sums)],
                    names=["doc_id", "n_features", "weight", "n_words"])
                first += len(block)

    kind = texts.schema["doc_id"].dataType.simpleString()
    weighed = texts.mapInArrow(weigh, f"doc_id {kind}, n_features long, weight long, n_words long")
    scored = stored(weighed.select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise(F.col("doc_id"), seed)).alias("score"),
        (F.col("n_words") >= min_words).alias("long_enough"),
        F.monotonically_increasing_id().alias("line")), "scores")
    drawn = scored.where("long_enough").count() * percent // 100
    best = with_rank(scored, [F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("line")])
    return best.select("doc_id", "n_features", "weight", "score",
                       F.when(F.col("rank") < drawn, F.col("rank") + 1).alias("rank"))


def run_draw_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth that is drawn for it."""
    return resampled(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

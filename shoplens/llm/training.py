"""Fitting a model in one task on a bounded sample, so that only the model comes to the driver."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import columns_of
from shoplens.llm.words import TextBlock, text_blocks

# The documents used for training, at most, and the bytes of their texts. Texts that would exceed
# the latter are passed over.
TRAINING_ROWS = 8000
TRAINING_BYTES = 64 << 20


def learnable(labels: DataFrame, folds: int, held_out: int) -> DataFrame:
    """Labels of the rows that may be learned from; the fold follows from the document id."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % folds != held_out)


def chosen_ids(rows: DataFrame, count: int) -> DataFrame:
    """At most ``count`` rows (doc_id and more), chosen by a hash of their ids."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(count)


def texts_of(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """One text for each chosen (doc_id, label): the first in alphabetical order. Columns text, label, order."""
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", "label").agg(F.min("text").alias("text"))
            .select("text", "label", F.xxhash64("doc_id").alias("order")))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` texts with a label of 0 or 1."""
    known = labels.select(F.col("doc_id"), F.col(label).cast("double").alias("label")).where(
        F.col(label).isin(0, 1)).dropDuplicates(["doc_id"])
    return texts_of(documents, chosen_ids(known, rows))


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[TextBlock, np.ndarray]]:
    """Blocks of a sample's texts with their labels, of TRAINING_BYTES in all at most."""
    left = TRAINING_BYTES
    for batch in batches:
        labels = batch.column(1).to_numpy()
        for block in text_blocks(batch.column(0)):
            if len(block.data) <= left:
                left -= len(block.data)
                yield block, labels[block.first: block.last]


def fitted(sample: DataFrame, fit: Callable[[Iterator[tuple[TextBlock, np.ndarray]]], Any]) -> Any:
    """What ``fit`` makes of a sample (text, label, order), read in that order by a single task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(blocks_of(batches)))])], names=["model"])

    found = sample.repartition(1).sortWithinPartitions("order", "text").select("text", "label").mapInArrow(
        run, "model binary").first()
    return found and pickle.loads(found.model)


def with_scores(documents: DataFrame, scorer: Callable[[], Callable[[TextBlock], np.ndarray]]) -> DataFrame:
    """Add ``score`` to every row, replacing it and ``predicted``. ``scorer`` is called once in each task."""
    others = documents.select(*columns_of(documents, ["score", "predicted"]))
    names, text = others.columns, [name.lower() for name in others.columns].index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_block = scorer()
        for batch in batches:
            found = [of_block(block) for block in text_blocks(batch.column(text))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(found or [np.zeros(0)]), pa.float64())],
                names=[*batch.schema.names, "score"])

    # Arrow functions take no names with dots.
    plain = others.toDF(*(f"c{k}" for k in range(len(names))))
    return plain.mapInArrow(score, plain.withColumn("score", F.lit(0.0)).schema).toDF(*names, "score")

"""Quality scores learned from good texts and unlabelled ones.

Web text comes with some texts that are known to be good and many that nobody
has judged. A small network learns from both by minimising a risk in which the
good texts' share of the unlabelled ones is subtracted and the remainder, the
bad texts' risk, can't fall below zero. That share, the class prior, is
estimated from the texts as well.

The network sees how a text is written, not what it says: shares of kinds of
characters, length and variety of words, and repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import columns_of
from shoplens.llm.training import (TRAINING_ROWS, chosen_ids, fitted, labelled_texts, learnable, texts_of,
                                    with_scores)
from shoplens.llm.words import NOT_BLANK, TextBlock, hashed_words, word_runs
from shoplens.sources.tables import read_table

HIDDEN = 16
STEPS = 1500
BATCH = 256


def _character_kinds() -> np.ndarray:
    kinds = np.full(256, 9)
    kinds[0x61:0x7B] = kinds[0x80:] = 0
    kinds[0x41:0x5B] = 1
    kinds[0x30:0x3A] = 2
    for kind, signs in enumerate((" ", "\n", ".,;:'\"()-", "!?", "|<>{}[]=/\\_"), 3):
        kinds[[ord(sign) for sign in signs]] = kind
    kinds[[ord(sign) for sign in "#$%&*+@^~`"]] = 8
    return kinds


KINDS = _character_kinds()
N_KINDS = 10


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    prior: float


def _distinct_share(hashes: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """Distinct values of each row, as a share of all its values; 1 for rows without any."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    total = np.bincount(owner, minlength=count)
    return np.where(total > 0, np.bincount(owner, new, count) / np.maximum(total, 1), 1.0)


def style_features(block: TextBlock) -> np.ndarray:
    """One row of numbers for each text."""
    count = block.last - block.first
    sizes = np.diff(block.offsets)
    owner = np.repeat(np.arange(count), sizes)
    kinds = np.bincount(owner * N_KINDS + KINDS[block.data], minlength=count * N_KINDS)
    shares = kinds.reshape(count, N_KINDS) / np.maximum(sizes, 1)[:, None]
    words = hashed_words(block, NOT_BLANK)
    n_words = np.diff(words.rows)
    word_owner = np.repeat(np.arange(count), n_words)
    runs = word_runs(words.hashes, 3)
    length = np.bincount(word_owner, words.ends - words.starts, count) / np.maximum(n_words, 1)
    return np.column_stack([
        np.sqrt(shares), np.log1p(n_words), np.log1p(length),
        _distinct_share(words.hashes, word_owner, count),
        _distinct_share(runs, word_owner[: len(runs)], count)])


def _raw(model: Model, features: np.ndarray) -> np.ndarray:
    hidden = np.tanh(((features - model.mean) / model.scale) @ model.hidden[:-1] + model.hidden[-1])
    return hidden @ model.output[:-1] + model.output[-1]


def _sigmoid(raw: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def scores(model: Model, features: np.ndarray) -> np.ndarray:
    return _sigmoid(_raw(model, features))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 11) -> Model:
    """Minimise the non-negative risk with the logistic loss, by Adam on small batches."""
    random = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    hidden = random.normal(0, 0.3, (len(mean) + 1, HIDDEN))
    output = random.normal(0, 0.3, HIDDEN + 1)
    good, unlabelled = (good - mean) / scale, (unlabelled - mean) / scale
    moments = [np.zeros_like(x) for x in (hidden, hidden, output, output)]
    for step in range(1, STEPS + 1):
        one = good[random.integers(0, len(good), BATCH)]
        other = unlabelled[random.integers(0, len(unlabelled), BATCH)]
        x = np.concatenate([one, other])
        inner = np.tanh(x @ hidden[:-1] + hidden[-1])
        score = _sigmoid(inner @ output[:-1] + output[-1])
        as_bad = -np.log1p(-np.minimum(score, 1 - 1e-9))
        bad_risk = as_bad[BATCH:].mean() - prior * as_bad[:BATCH].mean()
        # Slopes of the losses: good texts taken as good, and all texts taken as bad.
        bad = np.concatenate([-prior * score[:BATCH], score[BATCH:]]) / BATCH
        if bad_risk >= 0:
            slope = bad
            slope[:BATCH] += prior * (score[:BATCH] - 1) / BATCH
        else:  # the bad texts' risk has gone below zero: undo that first
            slope = -bad
        back = slope[:, None] * output[:-1] * (1 - inner ** 2)
        changes = [np.vstack([x.T @ back, back.sum(axis=0)]), np.append(inner.T @ slope, slope.sum())]
        for k, (weights, change) in enumerate(zip((hidden, output), changes)):
            change = change + 1e-4 * weights
            moments[2 * k] = 0.9 * moments[2 * k] + 0.1 * change
            moments[2 * k + 1] = 0.999 * moments[2 * k + 1] + 0.001 * change ** 2
            weights -= 0.01 * (moments[2 * k] / (1 - 0.9 ** step)) / (
                np.sqrt(moments[2 * k + 1] / (1 - 0.999 ** step)) + 1e-8)
    return Model(mean, scale, hidden, output, prior)


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled ones.

    A set of texts that holds no bad one has that share as the ratio of its
    parts of unlabelled and of good texts; with bad ones the ratio is higher.
    So the lowest ratio over the sets above a score is taken, the score being
    from a first fit that tells good texts from unlabelled ones.
    """
    half_good, half_all = len(good) // 2, len(unlabelled) // 2
    first = fit(good[:half_good], unlabelled[:half_all], 0.5)
    known, mixed = _raw(first, good[half_good:]), _raw(first, unlabelled[half_all:])
    ratios = [(mixed >= cut).mean() / (known >= cut).mean()
              for cut in np.quantile(known, np.linspace(0.02, 0.7, 35))]
    return float(np.clip(min(ratios), 0.05, 0.98))


def fit_sample(sample: Iterator[tuple[TextBlock, np.ndarray]]) -> Model | None:
    """Fit on good texts (label 1) and unlabelled ones (0); None if there are fewer than two of a kind."""
    found = [(style_features(block), kind) for block, kind in sample]
    features = np.concatenate([np.zeros((0, N_KINDS + 4)), *(rows for rows, _ in found)])
    good = np.concatenate([np.zeros(0), *(kind for _, kind in found)]) == 1
    if good.sum() < 2 or (~good).sum() < 2:
        return None
    return fit(features[good], features[~good], estimate_prior(features[good], features[~good]))


def with_quality(documents: DataFrame, labels: DataFrame, unlabelled: DataFrame,
                 rows: int = TRAINING_ROWS) -> DataFrame:
    """Add ``score``, the probability that a text is good, and ``predicted``.

    Only labels of 1 in ``labels`` (doc_id, quality) are used. ``unlabelled``
    (doc_id, text) has texts as they come, of which at most ``rows`` are used, one for each id.
    Scores depend on the text alone; NULL reads as an empty text. Without good or unlabelled texts every score
    is 0.5. Existing columns named like the new ones are replaced.
    """
    good = labelled_texts(documents, labels.where("quality = 1"), "quality", rows)
    # Ids are chosen first, so that no task gathers texts that aren't used.
    mixed = chosen_ids(unlabelled.select("doc_id", F.lit(0.0).alias("label")).distinct(), rows)
    model = fitted(good.union(texts_of(unlabelled, mixed)), fit_sample)
    if model is None:
        others = documents.select(*columns_of(documents, ["score", "predicted"]))
        return others.withColumns({"score": F.lit(0.5), "predicted": F.lit(1)})
    return with_scores(documents, lambda: lambda block: scores(model, style_features(block))).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def run_score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a third of the ids is held out from training."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = learnable(read_table(spark, tables_dir, "labels"), 3, 1)
    return with_quality(documents, labels, learnable(documents, 3, 1)).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"),
        "score", "predicted")

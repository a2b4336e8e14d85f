"""Toxicity scores by a small convolutional network over words.

A word's embedding is the sum of two hashed rows, one for the word and one for
its first letters, which inflected forms share. Filters one, two and three words wide
slide over the whole text, each keeps its largest response, and a logistic
layer turns these into a score. The network is trained in numpy on a bounded
sample of labelled documents. Since insults differ by language, the decision
threshold is fitted for each language, which is told from function words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import columns_of
from shoplens.llm.training import TRAINING_ROWS, fitted, labelled_texts, learnable, with_scores
from shoplens.llm.words import LOWER, TextBlock, Words, hashed_words, mix
from shoplens.sources.tables import read_table

BUCKETS = 1 << 16
STEM_BYTES = 4
DIMENSIONS = 12
WIDTHS = (1, 2, 3)
FILTERS = 8
THRESHOLD = 0.3
EPOCHS = 5
# How fast embeddings learn, against the other weights; slower ones remember fewer rare words.
EMBEDDING_RATE = 0.1
# Frequent function words of each language.
FUNCTION_WORDS = {
    "en": "the of and to in is that for with was on it",
    "fr": "le les des et une dans est que pour avec sur qui",
    "de": "der die das und nicht ist zu von mit auf für ein",
    "es": "el los las y una en es que por con para del",
}


class Network(NamedTuple):
    embeddings: np.ndarray  # bucket x dimension
    filters: np.ndarray  # dimension x (all offsets of all widths) x filter
    bias: np.ndarray  # width x filter
    output: np.ndarray  # width * filter + 1, the last is the intercept
    thresholds: np.ndarray  # by language, the last for texts of no known language


def word_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def buckets(block: TextBlock, words: Words) -> np.ndarray:
    """The two embedding rows of each word; those of first letters come after those of words."""
    stems = np.zeros(len(words.starts), np.uint64)
    for k in range(STEM_BYTES):
        at = np.minimum(words.starts + k, words.ends - 1)
        letter = np.where(words.starts + k < words.ends, LOWER[block.data[at]], 0)
        stems = (stems << np.uint64(8)) + letter.astype(np.uint64)
    return np.column_stack([word_buckets(words.hashes), BUCKETS + word_buckets(mix(stems))])


def _language_table() -> np.ndarray:
    """For each bucket the language of the function word in it, or the number of languages."""
    table = np.full(BUCKETS, len(FUNCTION_WORDS), np.int64)
    for number, words in enumerate(FUNCTION_WORDS.values()):
        text = np.frombuffer(words.encode(), np.uint8)
        hashes = hashed_words(TextBlock(0, 1, text, np.array([0, len(text)]))).hashes
        table[word_buckets(hashes)] = number
    return table


def guess_languages(ids: np.ndarray, rows: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Language with the most function words in each row; the last number if there are none."""
    languages = len(FUNCTION_WORDS) + 1
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    counts = np.bincount(owner * languages + table[ids[:, 0]], minlength=(len(rows) - 1) * languages)
    counts = counts.reshape(-1, languages)[:, :-1]
    return np.where(counts.any(axis=1), counts.argmax(axis=1), languages - 1)


def _responses(parts: np.ndarray, first: int, width: int) -> np.ndarray:
    """Response of the filters of one width at each place, from the parts for each offset."""
    count = len(parts) - width + 1
    return sum((parts[k: k + count, first + k] for k in range(1, width)), parts[:count, first])


def word_responses(network: Network) -> np.ndarray:
    """What each embedding row adds to each filter, for each place in its window."""
    return np.tensordot(network.embeddings.astype(np.float32), network.filters.astype(np.float32), 1)


def pooled(network: Network, tables: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Largest response of every filter in every row, 0 at least. ``tables`` has the word responses."""
    best = np.zeros((len(rows) - 1, len(WIDTHS), FILTERS), np.float32)
    first = 0
    sizes = np.diff(rows)
    for number, width in enumerate(WIDTHS):
        count = len(ids) - width + 1
        if count > 0:
            response = tables[ids[:count, 0], first] + tables[ids[:count, 1], first]
            for k in range(1, width):
                for kind in (0, 1):
                    response += tables[ids[k: k + count, kind], first + k]
            for k in range(1, width):  # windows that run into the next row
                late = rows[1:][sizes > 0] - k
                response[late[(late >= 0) & (late < count)]] = -np.inf
            full = np.flatnonzero((sizes > 0) & (rows[:-1] < count))
            if len(full):
                best[full, number] = np.maximum.reduceat(response, rows[full], axis=0)
        first += width
    return np.maximum(best + network.bias, 0).reshape(len(best), -1)


def _logit(score: np.ndarray) -> np.ndarray:
    return np.log(score) - np.log1p(-score)


def scores(network: Network, tables: np.ndarray, languages: np.ndarray, block: TextBlock) -> np.ndarray:
    """Score per row, moved so that each language's threshold becomes THRESHOLD."""
    words = hashed_words(block)
    ids = buckets(block, words)
    features = pooled(network, tables, ids, words.rows)
    raw = features @ network.output[:-1] + network.output[-1]
    own = network.thresholds[guess_languages(ids, words.rows, languages)]
    return 1 / (1 + np.exp(-np.clip(raw - _logit(own) + _logit(np.float64(THRESHOLD)), -30, 30)))


def _first_embeddings(documents: list[np.ndarray], labels: np.ndarray,
                      random: np.random.Generator) -> np.ndarray:
    """Small random rows whose first number says how much likelier toxic texts hold the word.

    That is a log ratio less 2.5 times its standard error, so words seen a few
    times by chance start at zero.
    """
    seen = np.zeros((2, 2 * BUCKETS))
    for ids, label in zip(documents, labels):
        seen[int(label), np.unique(ids)] += 1
    share = (seen + 0.5) / (np.bincount(labels.astype(int), minlength=2)[:, None] + 1)
    ratio = np.log(share[1] / share[0])
    error = np.sqrt((1 / (seen + 0.5)).sum(axis=0))
    embeddings = random.normal(0, 0.02, (2 * BUCKETS, DIMENSIONS))
    embeddings[:, 0] = np.sign(ratio) * np.maximum(np.abs(ratio) - 2.5 * error, 0)
    return embeddings


def train(documents: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> Network:
    """Fit the network by stochastic gradient descent on the logistic loss.

    ``documents`` holds the embedding rows of every word of each text. Only the place
    of a filter's largest response is changed by a step.
    """
    random = np.random.default_rng(seed)
    embeddings = _first_embeddings(documents, labels, random)
    offsets = sum(WIDTHS)
    filters = random.normal(0, 0.1, (DIMENSIONS, offsets, FILTERS))
    filters[0] += 0.5
    bias = np.zeros((len(WIDTHS), FILTERS))
    output = np.full(len(WIDTHS) * FILTERS + 1, 0.1)
    output[-1] = -3.0
    for epoch in range(EPOCHS):
        rate = 0.05 / (1 + epoch)
        for row in random.permutation(len(documents)):
            ids = documents[row]
            vectors = embeddings[ids].sum(axis=1)
            parts = np.tensordot(vectors, filters, 1)
            best = np.zeros((len(WIDTHS), FILTERS))
            places = np.zeros((len(WIDTHS), FILTERS), np.int64)
            first = 0
            for number, width in enumerate(WIDTHS):
                if len(ids) >= width:
                    response = _responses(parts, first, width)
                    places[number] = response.argmax(axis=0)
                    best[number] = response[places[number], np.arange(FILTERS)]
                first += width
            features = np.maximum(best + bias, 0)
            raw = features.ravel() @ output[:-1] + output[-1]
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[row]
            slope = error * output[:-1].reshape(features.shape) * (features > 0)
            output[:-1] -= rate * error * features.ravel()
            output[-1] -= rate * error
            bias -= rate * slope
            first = 0
            for number, width in enumerate(WIDTHS):
                if len(ids) >= width:
                    for k in range(width):
                        at = places[number] + k
                        change = slope[number][:, None] * filters[:, first + k].T
                        filters[:, first + k] -= rate * vectors[at].T * slope[number]
                        np.subtract.at(embeddings, ids[at], EMBEDDING_RATE * rate * change[:, None])
                first += width
    thresholds = np.full(len(FUNCTION_WORDS) + 1, THRESHOLD)
    return Network(embeddings, filters, bias, output, thresholds)


def best_threshold(raw: np.ndarray, labels: np.ndarray) -> float:
    """Threshold with the best F1 measure, halfway to the next lower score."""
    order = np.argsort(-raw)
    right = np.cumsum(labels[order])
    f1 = 2 * right / (np.arange(len(raw)) + 1 + labels.sum())
    last = int(np.argmax(f1))
    below = raw[order[last + 1]] if last + 1 < len(raw) else 0.0
    return float(np.clip((raw[order[last]] + below) / 2, 0.01, 0.99))


def fit(sample: Iterator[tuple[TextBlock, np.ndarray]]) -> Network | None:
    """Train on four fifths of the texts and fit each language's threshold on the rest.

    None if the labels aren't of both kinds.
    """
    documents: list[np.ndarray] = []
    languages, truths = [np.zeros(0, np.int64)], [np.zeros(0)]
    table = _language_table()
    for block, truth in sample:
        words = hashed_words(block)
        ids = buckets(block, words)
        languages.append(guess_languages(ids, words.rows, table))
        truths.append(truth)
        documents += np.split(ids.astype(np.int32), words.rows[1:-1])
    language, labels = np.concatenate(languages), np.concatenate(truths)
    if len(np.unique(labels)) < 2:
        return None
    rest = np.arange(len(documents)) % 5 == 0
    network = train([d for d, out in zip(documents, rest) if not out], labels[~rest])
    held = [d for d, out in zip(documents, rest) if out]
    rows = np.cumsum([0, *map(len, held)])
    features = pooled(network, word_responses(network), np.concatenate(held), rows)
    raw = 1 / (1 + np.exp(-np.clip(features @ network.output[:-1] + network.output[-1], -30, 30)))
    network.thresholds[:] = best_threshold(raw, labels[rest]) if labels[rest].any() else THRESHOLD
    for number in range(len(FUNCTION_WORDS)):
        mine = language[rest] == number
        if labels[rest][mine].sum() >= 10:
            network.thresholds[number] = best_threshold(raw[mine], labels[rest][mine])
    return network


def with_toxicity(documents: DataFrame, labels: DataFrame, corpus: DataFrame | None = None,
                  rows: int = TRAINING_ROWS) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``predicted``.

    ``labels`` (doc_id, toxic) says what to learn; their texts come from
    ``corpus``, by default the documents themselves. Scores depend on the text
    alone. NULL and empty texts get the score of a text without any word.
    Labels other than 0 and 1 are left out; without labels of both kinds every
    score is 0. Existing columns named like the new ones are replaced.
    """
    network = fitted(labelled_texts(corpus or documents, labels, "toxic", rows), fit)
    if network is None:
        others = documents.select(*columns_of(documents, ["score", "predicted"]))
        return others.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def scorer() -> Callable[[TextBlock], np.ndarray]:
        return partial(scores, shared.value, word_responses(shared.value), _language_table())

    return with_scores(documents, scorer).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def run_score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from training."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = learnable(read_table(spark, tables_dir, "labels"), 4, 2)
    return with_toxicity(documents, labels).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"),
        "score", "predicted")

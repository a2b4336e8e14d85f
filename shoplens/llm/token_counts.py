"""Token counts of texts under a SentencePiece BPE model, without a shuffle of words.

Words are looked up in two tiers where the text lies: a small broadcast table
holds the token counts of the corpus's most frequent words, and a cache in each
task keeps those of the rest once the model has encoded them.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.words import text_blocks
from shoplens.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
MAX_TOKENS = 4096
# Entries of the broadcast table, and words that a task reports for each block of text.
FREQUENT_WORDS = 1 << 16
REPORTED_WORDS = 4096
MAX_CACHED_WORDS = 500_000
BLOCK_BYTES = 4 << 20
_SPACE = "▁"  # how the model writes a space
_CUT = "\0"


class WordSplitter:
    """Cuts a text where no piece of the model can span the cut.

    Pieces hold a space only in front, and none holds a line break. So the
    text is cut before each run of spaces and around line breaks, and the
    counts of the parts add up to that of the text. For a model with other
    pieces the whole text is one part.
    """

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
        self.cuts = not any(re.search(f"[^{_SPACE}]{_SPACE}|\n", piece) for piece in pieces)

    def __call__(self, text: str) -> list[str]:
        """Parts of a text. Those that begin a line lack the space in front."""
        if not text:
            return []
        text = " " + text.replace(_SPACE, " ")
        if not self.cuts or _CUT in text:
            return [text]
        text = text.replace("\n", "\0\n\0").replace(" ", "\0 ")
        if "\0 \0" in text:
            text = re.sub("(?<= )\0(?= )", "", text)
        return text.split(_CUT)


class TokenCounts(dict):
    """Token count by part; a part that is missing is encoded and kept."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, known: dict[str, int]):
        super().__init__(known)
        self.model, self.known = model, known

    def __missing__(self, part: str) -> int:
        if len(self) > len(self.known) + MAX_CACHED_WORDS:
            self.clear()
            self.update(self.known)
        self[part] = count = self.encoded_length(part)
        return count

    def encoded_length(self, part: str) -> int:
        if not part:
            return 0
        if part == " " or part == "\n":
            return 1
        if part[0] == " ":  # the model puts a space in front by itself
            return len(self.model.encode(part[1:]))
        return len(self.model.encode("\n" + part)) - 2


def load_model(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def frequent_words(df: DataFrame, model: bytes, text: str = "text",
                   size: int = FREQUENT_WORDS) -> dict[str, int]:
    """Token counts of the most frequent words over all rows.

    Each task counts its words by block and reports the most frequent of each
    block, so what is summed and sent is bounded by block. Which words make
    the table affects speed alone.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = WordSplitter(load_model(shared.value))
        for batch in batches:
            for block in text_blocks(batch.column(0), BLOCK_BYTES):
                seen: Counter[str] = Counter()
                for value in batch.column(0).slice(block.first, block.last - block.first):
                    seen.update(split(value.as_py()))
                top = [(w, n) for w, n in seen.most_common(REPORTED_WORDS) if n > 1 and len(w) < 64]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w for w, _ in top], pa.string()),
                     pa.array([n for _, n in top], pa.int64())], names=["word", "n"])

    top = (df.select(text).mapInArrow(count, "word string, n long")
           .groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(size).select("word").collect())
    counts = TokenCounts(load_model(model), {})
    return {row.word: counts.encoded_length(row.word) for row in top}


def with_token_count(df: DataFrame, model: bytes, text: str = "text",
                     count: str = "n_tokens") -> DataFrame:
    """Add how many tokens the model makes of column ``text``.

    No begin, end or other special tokens are added, and their strings in a
    text are ordinary text. NULL and empty texts have 0 tokens. A column
    already named ``count`` is replaced.
    """
    kept = [name for name in df.columns if name.lower() != count.lower()]
    context = df.sparkSession.sparkContext
    shared = context.broadcast((model, frequent_words(df, model, text)))
    schema = df.select(*(F.col(f"`{name}`") for name in kept), F.lit(0).cast("long").alias(count)).schema

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proto, known = shared.value
        own = load_model(proto)
        split, counts = WordSplitter(own), TokenCounts(own, known)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            totals = np.fromiter((sum(map(counts.__getitem__, split(value.as_py()))) for value in texts),
                                 np.int64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(name)) for name in kept), pa.array(totals)],
                names=[*kept, count])

    return df.mapInArrow(look_up, schema)


def run_count_document_tokens(spark: SparkSession, tables_dir: str,
                              tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    with open(path, "rb") as file:
        model = file.read()
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return with_token_count(documents, model).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))

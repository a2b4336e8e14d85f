"""Byte-level BPE: texts to token ids and back.

Merges are replayed over a corpus of words instead of word by word: an index
from each possible merge to the places where it applies is worked off in rank
order, and a merge updates only the pairs next to it. A task takes its texts in
blocks, so its memory is bounded; words that an earlier block had aren't encoded
again, and no word leaves the task.
"""

from __future__ import annotations

import base64
import functools
import heapq
import itertools
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.words import text_blocks
from shoplens.sources.tables import read_table

# The split pattern published with the vocabulary.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Text whose words are encoded together in a task.
BLOCK_BYTES = 5 << 20
# Encoded words that a task keeps for later blocks before it starts afresh.
KEPT_WORDS = 300_000


def read_ranks(path: str) -> bytes:
    """The rank file as it is: lines of a base64 token and its rank."""
    with open(path, "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def parse_ranks(lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in lines.splitlines() if line)}


class MergeTable:
    """Which two tokens merge, and into which one."""

    NONE = np.iinfo(np.int32).max

    def __init__(self, ranks: dict[bytes, int]):
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = {(ranks[token[:cut]] << 32) + ranks[token[cut:]]: rank
                  for token, rank in ranks.items() for cut in range(1, len(token))
                  if token[:cut] in ranks and token[cut:] in ranks}
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[pair] for pair in self.pairs.tolist()], np.int32)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of what each pair makes, or NONE; negative ids stand for word ends."""
        pairs = (left.astype(np.int64) << 32) + right
        found = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        known = (self.pairs[found] == pairs) & (left >= 0) & (right >= 0)
        return np.where(known, self.merged[found], self.NONE)


@functools.lru_cache(maxsize=2)
def merge_table(lines: bytes) -> MergeTable:
    return MergeTable(parse_ranks(lines))


def _leftmost(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of places whose pairs overlap, as in a run of one letter, those that merge first."""
    kept, taken = [], -1
    for place, follower in zip(places.tolist(), after[places].tolist()):
        if place != taken:
            kept.append(place)
            taken = follower
    return np.array(kept, np.int64)


def replay_merges(words: list[bytes], table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Encode all words together: the ids of one word after the other, and each word's count.

    ``places`` is the inverted index: for every merge, the positions at which
    its pair stands. Merges are taken from it in rank order; each one changes
    the pairs to its left and right, and those alone are looked up again.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1)
    ids = np.full(int(ends[-1]) + 1 if len(ends) else 1, -1, np.int32)
    inside = np.ones(len(ids), bool)
    inside[ends - 1] = inside[-1] = False
    ids[inside] = table.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    after = np.arange(1, len(ids) + 1, dtype=np.int32)
    before = np.arange(-1, len(ids) - 1, dtype=np.int32)
    after[-1] = len(ids) - 1
    pair = np.full(len(ids), table.NONE, np.int32)
    pair[:-1] = table.lookup(ids[:-1], ids[1:])

    places: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def index(at: np.ndarray) -> None:
        ranks = pair[at]
        order = np.argsort(ranks, kind="stable")
        ranks, at = ranks[order], at[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        starts = [0, *cuts.tolist()]
        for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(at)]):
            if rank in places:
                places[rank].append(at[start:end])
            else:
                places[rank] = [at[start:end]]
                heapq.heappush(queue, rank)

    first = np.flatnonzero(pair != table.NONE)
    if len(first):
        index(first)
    out_of_order: list[np.ndarray] = []
    while queue:
        rank = heapq.heappop(queue)
        found = places.pop(rank)
        at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
        at = at[pair[at] == rank]
        if not len(at):
            continue
        if len(at) > 1 and (after[at[:-1]] == at[1:]).any():
            at = _leftmost(at, after)
        gone = after[at]
        follower = after[gone]
        ids[at], ids[gone], pair[gone] = rank, -2, table.NONE
        after[at], before[follower] = follower, at
        touched = np.concatenate([at, before[at]])
        made = table.lookup(ids[touched], ids[after[touched]])
        pair[touched] = made
        merges = made != table.NONE
        if merges.any():
            if made.min() <= rank:
                out_of_order.append(touched[made <= rank])
            index(touched[merges])
    token = ids >= 0
    counts = np.add.reduceat(token, np.concatenate([[0], ends[:-1]]), dtype=np.int64) if len(ends) \
        else lengths
    if not out_of_order:
        return ids[token], counts
    # A merge that makes way for one of lower rank must be followed by it at once, before
    # others of its own rank in that word. Such words are rare and are encoded alone.
    alone = set(np.searchsorted(ends, np.concatenate(out_of_order), "right").tolist())
    cut = np.split(ids[token], np.cumsum(counts)[:-1])
    for number in alone:
        cut[number] = _encode_alone(words[number], table)
    return np.concatenate(cut), np.fromiter(map(len, cut), np.int64, len(cut))


def _encode_alone(word: bytes, table: MergeTable) -> np.ndarray:
    """Merge the leftmost pair of lowest rank until none is left."""
    ids = table.byte_ids[np.frombuffer(word, np.uint8)]
    while len(ids) > 1:
        ranks = table.lookup(ids[:-1], ids[1:])
        at = int(np.argmin(ranks))
        if ranks[at] == table.NONE:
            break
        ids = np.concatenate([ids[:at], ranks[at: at + 1], ids[at + 2:]])
    return ids


def _numbers() -> dict[str, int]:
    """Numbers words in the order in which they turn up."""
    return defaultdict(itertools.count().__next__)


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the runs that begin at ``starts``, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    number = np.int32 if total + int(starts.max(initial=0)) < 2 ** 31 else np.int64
    runs = np.repeat((starts - (ends - lengths)).astype(number), lengths)
    runs += np.arange(total, dtype=number)
    return runs


def _split_at_spaces(texts: pa.Array) -> tuple[dict[str, int], list[np.ndarray]]:
    """Cut texts before each space; the distinct parts, and the part numbers of each text.

    The split pattern never matches across such a cut, unless white space
    stands before the space. A text with that is one part.
    """
    parts, found = _numbers(), []
    for text in texts:
        text = text.as_py() or ""
        cut = text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]
        found.append(np.fromiter(map(parts.__getitem__, cut), np.int32, len(cut)))
    open_end = np.fromiter((part[-1:].isspace() for part in parts), bool, len(parts))
    for row, numbers in enumerate(found):
        if open_end[numbers[:-1]].any():
            found[row] = np.array([parts[texts[row].as_py()]], np.int32)
    return parts, found


def _words_of(parts: list[str], split: regex.Pattern, words: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in ``words`` of all words, part after part, and each part's count.

    Parts that begin with a space and don't end in white space are split as one
    text, since no match crosses from one to the next.
    """
    joins = np.fromiter((part[:1] == " " and not part[-1:].isspace() for part in parts), bool, len(parts))
    joined = list(itertools.compress(parts, joins))
    matches = split.findall("".join(joined))
    ends = np.cumsum(np.fromiter(map(len, joined), np.int64, len(joined)))
    match_ends = np.cumsum(np.fromiter(map(len, matches), np.int64, len(matches)))
    last = np.searchsorted(match_ends, ends)
    if len(ends) and not (last[-1] < len(matches) and (match_ends[last] == ends).all()):
        joins[:] = False  # a pattern that leaves characters out doesn't tell where a part ends
        matches, last = [], last[:0]
    counts = np.zeros(len(parts), np.int64)
    counts[joins] = np.diff(last, prepend=-1)
    numbers = np.fromiter(map(words.__getitem__, matches), np.int64, len(matches))
    others = [[words[word] for word in split.findall(part)] for part in itertools.compress(parts, ~joins)]
    counts[~joins] = np.fromiter(map(len, others), np.int64, len(others))
    placed = np.empty(len(numbers) + sum(map(len, others)), np.int64)
    from_joined = np.repeat(joins, counts)
    placed[from_joined] = numbers
    placed[~from_joined] = np.fromiter(itertools.chain.from_iterable(others), np.int64)
    return placed, counts


class EncodedWords:
    """Token ids of the words met so far; blocks share them, so that only new words are encoded."""

    def __init__(self, table: MergeTable):
        self.table = table
        self._clear()

    def _clear(self) -> None:
        self.numbers = _numbers()
        self.ids, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64)

    def encode(self, parts: list[str], split: regex.Pattern) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts, one after the other, and where each part's ids end."""
        if len(self.numbers) > KEPT_WORDS:
            self._clear()
        known = len(self.numbers)
        words, in_part = _words_of(parts, split, self.numbers)
        ids, lengths = replay_merges(
            [word.encode() for word in itertools.islice(self.numbers, known, None)], self.table)
        self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
        found = self.lengths[words]
        word_ends = np.concatenate([[0], np.cumsum(found)])
        return (self.ids[_gather((np.cumsum(self.lengths) - self.lengths)[words], found)],
                word_ends[np.cumsum(in_part)])


def encode_texts(texts: pa.Array, split: regex.Pattern, words: EncodedWords) -> Iterator[pa.Array]:
    """Token ids of every text, block by block."""
    for block in text_blocks(texts, BLOCK_BYTES):
        parts, found = _split_at_spaces(texts.slice(block.first, block.last - block.first))
        counts = np.fromiter(map(len, found), np.int64, len(found))
        part_ids, part_ends = words.encode(list(parts), split)
        bounds = np.concatenate([[0], part_ends]).astype(np.int32)
        numbers = np.concatenate(found)
        lengths = np.diff(bounds)[numbers]
        ids = part_ids[_gather(bounds[numbers], lengths)]
        offsets = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


def with_token_ids(df: DataFrame, ranks: bytes, text: str = "text", ids: str = "token_ids",
                   pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the token ids of column ``text`` as array<int>.

    Each match of ``pattern`` is encoded for itself and no special tokens are
    known. NULL and empty texts have no tokens. A column already named ``ids``
    is replaced; other columns and repeated rows pass through.
    """
    kept = [name for name in df.columns if name.lower() != ids.lower()]
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    schema = df.select(*(F.col(f"`{name}`") for name in kept),
                       F.array().cast("array<int>").alias(ids)).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = EncodedWords(merge_table(shared.value))
        split = regex.compile(pattern)
        for batch in batches:
            at = 0
            texts = batch.column(batch.schema.get_field_index(text))
            for encoded in encode_texts(texts, split, words):
                rows = batch.slice(at, len(encoded))
                at += len(encoded)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(rows.schema.get_field_index(name)) for name in kept), encoded],
                    names=[*kept, ids])

    return df.mapInArrow(encode, schema)


def decode_ids(ids: pa.Array, token_bytes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Bytes of every list of ids. NULL lists give NULL."""
    values = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    counts = np.diff(ids.offsets.to_numpy()) if ids.null_count == 0 else np.array(
        [len(x or ()) for x in ids.to_pylist()], np.int64)
    lengths = bounds[values + 1] - bounds[values]
    data = token_bytes[_gather(bounds[values], lengths)]
    ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
    made = pa.Array.from_buffers(pa.large_binary(), len(ids), [
        None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())
    return pa.compute.if_else(ids.is_valid(), made, None) if ids.null_count else made


def with_decoded_text(df: DataFrame, ranks: bytes, ids: str = "token_ids",
                      decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for. NULL ids give NULL."""
    kept = [name for name in df.columns if name.lower() != decoded.lower()]
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    schema = df.select(*(F.col(f"`{name}`") for name in kept),
                       F.lit(b"").cast("binary").alias(decoded)).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_rank = sorted((rank, token) for token, rank in parse_ranks(shared.value).items())
        lengths = np.zeros(by_rank[-1][0] + 1, np.int64)
        lengths[[rank for rank, _ in by_rank]] = [len(token) for _, token in by_rank]
        token_bytes = np.frombuffer(b"".join(token for _, token in by_rank), np.uint8)
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        for batch in batches:
            for at in range(0, max(1, batch.num_rows), 1000):
                rows = batch.slice(at, 1000)
                made = decode_ids(rows.column(rows.schema.get_field_index(ids)), token_bytes, bounds)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(rows.schema.get_field_index(name)) for name in kept), made],
                    names=[*kept, decoded])

    return df.mapInArrow(decode, schema)


def encoded_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of each document, their count, and digests of the ids and of the text they give back."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    encoded = with_token_ids(documents.select("doc_id", "text"), ranks).drop("text")
    return with_decoded_text(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "token_ids")


def run_encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document: token count and digests of ids and decoded bytes."""
    return encoded_documents(read_table(spark, tables_dir, "documents")).drop("token_ids")

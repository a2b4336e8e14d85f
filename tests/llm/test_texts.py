"""Text operators against brute-force versions, on small rows made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken

from shoplens.llm import bpe, decontamination, line_dedup, near_dedup, quality, sharding, token_counts, toxicity

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD_TEXTS = [None, "", " ", "\n\n", "a   b", "x \0 y", "é" * 3000, "▁a  ▁b", "<s>it's</s>", "👍 ok\r\n\tz ",
             "aaaaaaaaa aaaaaaaaab", "word " * 4000]
SCHEMA = "doc_id long, text string, hash string, place long"


def table(spark, texts):
    """Documents with two more columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "own", 7) for i, t in enumerate(texts)], SCHEMA)


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def random_texts(seed, count, letters="aabbcdeé ", lines=4):
    choose = random.Random(seed)
    line = lambda: "".join(choose.choice(letters) for _ in range(choose.choice([5, 20, 21, 30])))
    base = [line() for _ in range(25)]
    return ["\n".join(choose.choice(base)[choose.choice([0, 0, 1]):] for _ in range(choose.randint(0, lines)))
            for _ in range(count)]


def test_encoding_equals_the_public_library_and_decodes_back(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=bpe.parse_ranks(ranks))
    texts = ODD_TEXTS + random_texts(1, 200, "aabn tthe's 1\n漢é👍\t ")
    rows = bpe.with_decoded_text(bpe.with_token_ids(table(spark, texts), ranks), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "") and row.hash == "own"


def test_a_word_is_encoded_once_for_all_blocks_of_a_task(monkeypatch):
    merged, replay = [], bpe.replay_merges
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 20)
    monkeypatch.setattr(bpe, "replay_merges", lambda words, table: merged.extend(words) or replay(words, table))
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
    known = bpe.EncodedWords(bpe.merge_table(ranks))
    texts = pa.array(["green apples", "red apples", "green pears", "red  green pears "] * 3)
    blocks = list(bpe.encode_texts(texts, bpe.regex.compile(bpe.SPLIT_PATTERN), known))
    assert len(blocks) > 1 and len(merged) == len(set(merged))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=bpe.parse_ranks(ranks))
    assert [ids for block in blocks for ids in block.to_pylist()] == [
        library.encode_ordinary(text) for text in texts.to_pylist()]


def test_token_counts_equal_the_public_library(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ODD_TEXTS + random_texts(2, 200, "aab tthe 1\n漢é  ▁.")
    for row in token_counts.with_token_count(table(spark, texts), model).collect():
        assert row.n_tokens == len(library.encode(row.text or "")), row.text


def passages_by_brute_force(texts, items):
    windows = defaultdict(set)
    for item, text in items:
        found = words(text)
        size = min(10, len(found))
        for at in range(len(found) - size + 1 if found else 0):
            windows[tuple(found[at:at + size])].add(item)
    for text in texts:
        found, hit, named = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(found) - size + 1):
                if tuple(found[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    named |= windows[tuple(found[at:at + size])]
        yield len(found), len(hit), named


def test_benchmark_passages_equal_brute_force(spark):
    choose = random.Random(3)
    sentence = lambda n: " ".join(choose.choice("ab cd ef Gh ij".split()) for _ in range(n))
    items = [(i, sentence(n)) for i, n in enumerate([3, 5, 9, 10, 12, 40, 40])] + [(7, None), (8, ""), (3, "Zz")]
    texts = [sentence(60) for _ in range(40)] + [items[5][1], f"q {items[6][1][20:90]} q", *ODD_TEXTS]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_passages(table(spark, texts), benchmark).collect()}
    for number, (n_words, n_hit, named) in enumerate(passages_by_brute_force(texts, items)):
        row = got[number]
        assert (row.n_words, row.n_hit, set(row["items"])) == (n_words, n_hit, named)
    clean = decontamination.without_benchmark_passages(table(spark, texts), benchmark)
    assert clean.columns == table(spark, []).columns
    assert {r.doc_id for r in clean.collect()} == {i for i, r in got.items() if r.n_hit == 0}


def one_edit_apart(one, two):
    if len(one) > len(two):
        one, two = two, one
    if one == two or len(two) - len(one) > 1:
        return one == two
    at = next((k for k in range(len(one)) if one[k] != two[k]), len(one))
    return one[at + (len(one) == len(two)):] == two[at + 1:]


@pytest.mark.parametrize("min_chars", [1, 20])
def test_repeated_lines_equal_brute_force(spark, min_chars):
    texts = random_texts(4, 80) + ODD_TEXTS + ["a\nbc\nb\nbcd\nxyz"]
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(table(spark, texts), min_chars=min_chars).collect()}
    seen = []
    for number, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            compared = [other for other in seen if min(len(line), len(other)) >= min_chars]
            if not line.strip():
                kept.append(line)
                continue
            if line not in seen and not any(one_edit_apart(line, other) for other in compared):
                kept.append(line)
            seen.append(line)
        assert got[number].text == (None if text is None else "\n".join(kept))
        assert got[number].hash == "own"


def test_short_lines_go_only_if_equal_and_not_blank(spark):
    docs = spark.createDataFrame([(1, "Contents\n\nNotes"), (2, "Contents\n\nNote\n \nNotes\n ")],
                                 "doc_id long, text string")
    lines = line_dedup.without_repeated_lines(docs, min_chars=line_dedup.MIN_LINE_CHARS)
    got = {r.doc_id: (r.text, r.n_removed) for r in lines.collect()}
    assert got == {1: ("Contents\n\nNotes", 0), 2: ("\nNote\n \n ", 2)}


def test_a_document_of_repeated_lines_only_is_dropped(spark):
    line = "one line that is long enough"
    docs = spark.createDataFrame([(1, line, 28), (2, line, 28), (3, f"short\n{line}", 34), (None, None, None)],
                                 "doc_id long, text string, n_chars int")
    left = {r.doc_id: (r.text, r.n_chars) for r in line_dedup.deduplicated_documents(docs).collect()}
    assert left == {1: (line, 28), 3: ("short", 5), None: (None, None)}


@pytest.mark.parametrize("compared_whole", [near_dedup.COMPARED_WHOLE, 1])
def test_near_duplicate_classes_equal_brute_force(spark, monkeypatch, compared_whole):
    monkeypatch.setattr(near_dedup, "COMPARED_WHOLE", compared_whole)
    choose = random.Random(5)
    base = [[f"w{choose.randrange(500)}" for _ in range(choose.choice([3, 30, 80]))] for _ in range(12)]
    texts = []
    for _ in range(120):
        copy = list(choose.choice(base))
        for _ in range(choose.choice([0, 0, 1, 2])):
            copy[choose.randrange(len(copy))] = f"x{choose.randrange(500)}"
        texts.append(" ".join(copy))
    # Equal sets of word runs that occur differently often: only the last two are similar.
    texts += ["one two three four five " * times for times in (2, 9, 10)]
    texts += ODD_TEXTS
    runs = []
    for text in texts:
        found = words(text)
        runs.append(Counter(tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4)) if found))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if runs[a] and (runs[a] & runs[b]).total() * 5 >= 4 * (runs[a] | runs[b]).total():
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(table(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == group
    kept = near_dedup.without_near_duplicates(table(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(group)


def test_similar_sets_share_a_rare_run(spark):
    choose = random.Random(6)
    common = list(range(1, 81))
    sets = []
    for number in range(60):
        own = choose.sample(range(100, 160), choose.choice([0, 5, 20]))
        sets.append((number, number, choose.sample(common, choose.choice([70, 80])) + own))
    sets += [(60, 60, [7]), (61, 61, [7]), (62, 60, [7])]
    # Spread over all 64 bits, as hashes are.
    spread = lambda run: (run * 0x9E3779B97F4A7C15) % 2 ** 64 - 2 ** 63
    rows = spark.createDataFrame([(i, group, [spread(run) for run in runs]) for i, group, runs in sets],
                                 "id long, group long, shingles array<long>")
    expected = {(a, b) for a, one, left in sets for b, two, right in sets if a < b and one != two
                and len(set(left) & set(right)) * 5 >= 4 * len(set(left) | set(right))}
    assert 0 < len(expected) < 1500
    assert {(r.a, r.b) for r in near_dedup.similar_in_large_bands(rows).collect()} == expected


def test_only_runs_that_groups_share_are_listed(spark):
    def run(number):  # each in a place of its own
        return number << 44

    # 200 sets of one group with runs of their own, and two similar sets, one in another group.
    sets = [(k, 0, [run(1000 + 20 * k + j) for j in range(20)]) for k in range(200)]
    sets += [(200, 0, [run(j) for j in range(1, 21)]), (201, 201, [run(j) for j in range(2, 22)])]
    rows = spark.createDataFrame(sets, "id long, group long, shingles array<long>")
    listed = near_dedup.with_rare_runs(rows, near_dedup.run_frequencies(rows)).collect()
    assert {r.id for r in listed} == {200, 201}
    assert {r.run for r in listed} <= {run(j) for j in range(2, 21)}
    assert [(r.a, r.b) for r in near_dedup.similar_in_large_bands(rows).collect()] == [(200, 201)]


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    one, two = ("made up words of one text " * 3, "some other words that are made up " * 3)
    rows = [(2, one), (1, one), (1, one), (None, one), (1, two), (None, two), (None, None)]
    kept = near_dedup.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, kept.collect())) == sorted(
        f"Row(doc_id={i}, text={t!r})" for i, t in [(1, one), (1, two), (None, None)])


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [f"text {i % 700} " * (1 + i % 9) for i in range(2000)] + ["copy " * 40] * 900 + ODD_TEXTS
    rows = sharding.assign_shards(table(spark, texts), 6).collect()
    sizes, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for row in rows:
        assert row.size == len((texts[row.doc_id] or "").encode()) + 8
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
        homes[texts[row.doc_id]].add(row.shard)
    alone = homes["copy " * 40].pop()  # 900 copies of one text are more than an even share
    homes["copy " * 40].add(alone)
    rest = [size for shard, size in sizes.items() if shard != alone]
    assert len(rows) == len(texts) and set(sizes) == set(range(6))
    assert max(rest) - min(rest) < 0.02 * max(rest)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert all(len(found) == 1 for found in homes.values())


def test_best_fit_takes_the_tightest_bin():
    assert sharding.best_fit([6, 5, 4, 3, 2], 10).tolist() == [0, 1, 0, 1, 1]
    assert sharding.best_fit([20, 5, 5], 10).tolist() == [0, 1, 1]


@pytest.mark.parametrize("operator", [
    lambda docs, bench: line_dedup.without_repeated_lines(docs),
    lambda docs, bench: near_dedup.near_duplicate_classes(docs),
    lambda docs, bench: decontamination.find_passages(docs, bench),
    lambda docs, bench: sharding.assign_shards(docs, 3),
])
def test_empty_tables_give_empty_results(spark, operator):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert operator(table(spark, []), benchmark).count() == 0


def test_repeated_rows_are_versions_of_one_document(spark):
    rows = spark.createDataFrame([(1, "a line that is long enough"), (1, "a line that is long enough")],
                                 "doc_id long, text string")
    assert [r.n_removed for r in line_dedup.without_repeated_lines(rows).collect()] == [0, 0]
    assert {r.class_id for r in near_dedup.near_duplicate_classes(rows).collect()} == {1}


def test_other_columns_may_have_any_name(spark):
    """Names with a dot, and names that the operators use inside."""
    names = ["doc_id", "text", "a.b", "removed", "marks", "changed", "change", "row", "_row", "id", "label", "order"]
    rows = [(1, "a line that is long enough", *names[2:]), (2, "a line that is long enough\nnew", *names[2:])]
    docs = spark.createDataFrame(rows, names)
    labels = spark.createDataFrame([(1, 1, 1), (2, 0, 0)], "doc_id long, toxic int, quality int")
    for found in (line_dedup.deduplicated_documents(docs), near_dedup.without_near_duplicates(docs),
                  toxicity.with_toxicity(docs, labels), quality.with_quality(docs, labels, docs)):
        assert found.columns[:len(names)] == names
        assert all(row[2:len(names)] == tuple(names[2:]) for row in found.collect())

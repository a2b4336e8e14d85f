"""Resampling, manifests and page rules against plain Python versions, on small rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.llm import host_trust, merkle, ranks, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD_TEXTS = [None, "", " ", "\n\n", "Ab AB ab", "x \0 y", "é" * 300, "É é", "a" * 100_000, "word " * 30_000]


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) for run in runs]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_version(spark, longest):
    choose = random.Random(longest)
    text = lambda: " ".join(choose.choice("ab Cd éf gh, ij-kl 12 mn".split()) for _ in range(choose.choice([3, 20, 50])))
    docs = [(choose.choice([i, i, None, 7]), text(), "own") for i in range(300)] + [
        (1000 + i, t, None) for i, t in enumerate(ODD_TEXTS)]
    target = [text() for _ in range(5)] + [None, ""]
    buckets = 97
    source_counts, target_counts = Counter(), Counter()
    for texts, counts in ((t for _, t, _ in docs), source_counts), (target, target_counts):
        for each in texts:
            counts.update(code % buckets for code in features(each, longest)[1])
    whole_source, whole_target = (sum(c.values()) + buckets for c in (source_counts, target_counts))
    gain = {b: math.floor(1000 * math.log((target_counts[b] + 1) * whole_source
                                          / ((source_counts[b] + 1) * whole_target))) for b in range(buckets)}
    expected = []
    for doc_id, each, _ in docs:
        n_words, codes = features(each, longest)
        key = "" if doc_id is None else doc_id
        uniform = (int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        weight = sum(gain[code % buckets] for code in codes)
        expected.append([doc_id, len(codes), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))),
                         n_words >= 20])
    best = sorted((e for e in expected if e[4]), key=lambda e: (-e[3], e[0] is None, e[0] or 0))
    drawn = Counter((e[0], e[3]) for e in best[:len(best) * 10 // 100])
    found = resampling.resampled(spark.createDataFrame(docs, "doc_id long, text string, rank string"),
                                 spark.createDataFrame([(t,) for t in target], "text string"),
                                 longest=longest, buckets=buckets).collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in found) == Counter(
        tuple(e[:4]) for e in expected)
    assert Counter((r.doc_id, r.score) for r in found if r["rank"]) == drawn
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, drawn.total() + 1))


def test_long_texts_are_cut_into_blocks_of_whole_rows(monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_BYTES", 10)
    texts = pa.array(["abc", None, "x" * 50, "", "de", "f g h", "ijklmnop"])
    blocks = [block.to_pylist() for block in resampling._blocks(texts)]
    assert sum(blocks, []) == ["abc", "", "x" * 50, "", "de", "f g h", "ijklmnop"]
    assert len(blocks) == 4


def test_ranks_within_groups_of_any_size(spark):
    rows = [(i % 7 and "large", i % 50, i) for i in range(3000)] + [(None, None, -1), ("small", 1, -2)]
    found = ranks.with_rank(spark.createDataFrame(rows, "name string, key long, line long"),
                            [F.desc("key"), F.asc("line")], "name").collect()
    for name in ("0", "large", "small", None):
        mine = sorted((r for r in found if r.name == name), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(len(mine))) and {r.size for r in mine} <= {len(mine)}
        assert mine == sorted(mine, key=lambda r: (-(r.key or 0), r.line))
    assert ranks.with_rank(spark.createDataFrame([], "key long"), [F.asc("key")]).count() == 0


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree_with_proofs(nodes):
    """Root of a tree three wide, and for each leaf its steps (before, after) from the leaf up."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(places):
            run = place // 3 * 3
            paths[leaf].append(("".join(nodes[run:place]), "".join(nodes[place + 1:run + 3])))
        nodes = [digest("".join(nodes[k:k + 3])) for k in range(0, len(nodes), 3)]
        places = [place // 3 for place in places]
    return nodes[0], paths


def test_proofs_equal_a_plain_tree(spark):
    assert merkle.SEGMENT < 1500  # so that the largest source needs two segments on the way down
    sources = ["web"] * 1500 + ["é"] * 9 + ["books"] * 4 + ["", "Z", None, None]
    rows = [(i, source, None if i % 9 == 0 else "en", i, None if i % 11 == 0 else f"line {i}\nend", "own")
            for i, source in enumerate(sources)]
    rows += [(None, "web", None, None, None, None), rows[0], rows[0]]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, rank string")
    altered = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    found = merkle.verified_documents(table.withColumn("received", altered)).collect()

    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaf = lambda row: digest("".join(field(value) for value in row[:5]))
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[1]].append(row)
    order = sorted(by_source, key=lambda name: (name is not None, (name or "").encode()))
    trees = {}
    for name in order:
        mine = sorted(by_source[name], key=lambda row: (row[0] is not None, row[0] or 0))
        trees[name] = (mine, *tree_with_proofs([leaf(row) for row in mine]))
    root, above = tree_with_proofs([trees[name][1] for name in order])
    expected = Counter()
    for name, upper in zip(order, above):
        mine, subroot, paths = trees[name]
        for row, path in zip(mine, paths):
            whole = row[4] is None or row[0] is None or row[0] % 2 == 1
            expected[row[0], leaf(row), subroot, root, tuple(path + upper), whole] += 1
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof)), r.verified)
                   for r in found) == expected
    assert all((r.folded_root == root) == r.verified for r in found)


def test_proofs_of_some_leaves_only_and_of_small_tables(spark):
    rows = spark.createDataFrame([(i, "web", digest(str(i))) for i in range(2000)], "id long, source string, leaf string")
    manifest = merkle.build_manifest(rows, "leaf", "source", ["id"])
    some = merkle.proofs(manifest, manifest.leaves.where("id in (3, 1999)").select("tree", "rank", "id", "leaf"))
    some = some.withColumn("root", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    assert {(r.id, r.root) for r in some} == {(3, manifest.root), (1999, manifest.root)}
    columns = "doc_id long, source string, lang string, n_chars long, text string, received string"
    one = merkle.verified_documents(spark.createDataFrame([(None,) * 6], columns)).collect()
    assert [(r.leaf, r.subroot, r.root, r.proof, r.verified) for r in one] == [(digest("-----"),) * 3 + ([], True)]
    assert merkle.verified_documents(spark.createDataFrame([], columns)).count() == 0


def rule_by_hand(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fitting = [(of + below, verdict) for verdict, of, below in host_trust.RULES
               if (host == of or host.endswith("." + of)) and path.startswith(below)]
    return host, path, *max(fitting, key=lambda rule: len(rule[0]), default=(None, None))


def test_the_longest_rule_judges_a_page(spark):
    urls = [None, "", "example.org/es/", "http://Example.ORG/es/1", "https://a.example.org/en/1", "https://a.example.org/en/2",
            "http://badexample.org/es/x", "http://org", "http://org?x=/", "http://x.com/de/", "http://x.com/fr/#/de/",
            "ftp://x.com:80/de/", "http://É.com/DE/", "//x.org/", "http:///de/", "http://x.net/a://b.org/", "a\n://b.org/c\nd"]
    pages = spark.createDataFrame([(i, url, None, 1) for i, url in enumerate(urls)],
                                  "page_id long, url string, html string, host int")
    for row in host_trust.judged_pages(pages).collect():
        host, path, rule, verdict = rule_by_hand(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict or verdict is None and row.verdict in ("allow", "block")


def ranks_by_hand(seeds, links, turns=60):
    """Parts of trust and distrust in what each host receives, by the same sums over plain dictionaries."""
    hosts = {*seeds, *(h for link in links for h in link)}
    parts = []
    for side, pairs in ((0, links), (1, [(b, a) for a, b in links])):
        degree = Counter(giver for giver, _ in pairs)
        kinds = []
        for begin in ({h: seeds.get(h, (0, 0))[side] for h in hosts}, dict.fromkeys(hosts, 1)):
            rank = dict(begin)
            for _ in range(turns):
                rank = {h: begin[h] + 0.85 * sum(rank[a] / degree[a] for a, b in pairs if b == h) for h in hosts}
            kinds.append(rank)
        own = {h: seeds.get(h, (0, 0))[side] for h in hosts}
        parts.append({h: max(own[h], (kinds[0][h] - own[h]) / (kinds[1][h] - 1) if kinds[1][h] > 1 else 0)
                      for h in hosts})
    return {h: (parts[0][h], parts[1][h]) for h in hosts}


def test_trust_and_distrust_equal_sums_by_hand(spark):
    choose = random.Random(4)
    names = [f"h{i}" for i in range(25)]
    links = sorted({tuple(choose.sample(names, 2)) for _ in range(70)})
    seeds = {"h1": (1.0, 0.0), "h2": (0.0, 1.0), "h3": (0.2, 0.7), "alone": (0.0, 0.6)}
    found = host_trust.host_ranks(
        spark.createDataFrame([(h, *parts) for h, parts in seeds.items()], "host string, trusted double, blocked double"),
        spark.createDataFrame(links, "source string, target string"), tolerance=1e-4).collect()
    expected = ranks_by_hand(seeds, links)
    assert {r.host for r in found} == set(expected)
    for row in found:
        assert (row.trust, row.distrust) == pytest.approx(expected[row.host], abs=1e-3)


def test_hosts_that_link_to_blocked_ones_are_blocked(spark):
    """Made-up pages: a farm that links to blocked pages, and a shop that trusted pages link to."""
    link = lambda *hosts: "".join(f'<a HREF = "https://{h}/x">x</a><img src=//{h}/y>' for h in hosts)
    pages = [(1, "http://bad.com/de/1", None), (2, "http://farm.net/", link("bad.com", "BAD.com")),
             (3, "http://good.org/", link("shop.net", "bad.com")), (4, "http://shop.net/", '<a href="/local">x</a>'),
             (5, "http://bad.com/en/1", ""), (6, "http://far.net/1", link("farm.net"))]
    got = {r.page_id: r.verdict for r in host_trust.judged_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "block", 6: "allow"}
    assert host_trust.judged_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0

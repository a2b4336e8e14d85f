"""Classifiers by held-out accuracy, embeddings by brute force, archives by their round trip."""

import hashlib

import numpy as np
import pytest

from shoplens.llm import embedding_dedup, near_dedup, quality, toxicity, training, warc
from tests.conftest import tables_root


def held_out(result, spark, label):
    labels = spark.read.parquet(f"{tables_root()}/sf0.1/labels.parquet").select("doc_id", label)
    rows = result.where("held_out").join(labels, "doc_id").where(f"{label} is not null").toPandas()
    return rows["predicted"].to_numpy(), rows[label].to_numpy()


def test_toxicity_on_held_out_documents(spark):
    predicted, truth = held_out(toxicity.run_score_toxicity(spark, f"{tables_root()}/sf0.1"), spark, "toxic")
    assert truth[predicted == 1].mean() > 0.75 and predicted[truth == 1].mean() > 0.75


def test_quality_on_held_out_documents(spark):
    predicted, truth = held_out(quality.run_score_quality(spark, f"{tables_root()}/sf0.1"), spark, "quality")
    assert (predicted == truth).mean() > 0.97


def test_scores_of_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 50000), (None, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.score for r in toxicity.with_toxicity(docs, none).collect()] == [0.0] * 4
    assert [r.score for r in quality.with_quality(docs, none, docs).collect()] == [0.5] * 4
    labels = spark.createDataFrame([(1, 1, 1), (2, 1, 0), (3, 1, 1), (4, None, None)],
                                   "doc_id long, quality int, toxic int")
    for scored in (toxicity.with_toxicity(docs, labels), quality.with_quality(docs, labels, docs)):
        assert all(0 <= r.score <= 1 for r in scored.collect())


def test_a_repeated_id_gives_one_training_text(spark):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (1, "c"), (2, "d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    sample = training.labelled_texts(docs, labels, "toxic", 2).collect()
    assert sorted((r.text, r.label) for r in sample) == [("a", 1.0), ("d", 0.0)]


def test_weighted_signatures_agree_as_often_as_sets_are_similar():
    random = np.random.default_rng(1)
    elements = random.integers(0, 2 ** 63, 200).astype(np.uint64)
    one = random.uniform(0, 3, 200)
    two = one * random.uniform(0.5, 1.5, 200)
    found = near_dedup.dart_signatures(np.tile(elements, 2), np.concatenate([one, two]),
                                       np.repeat([0, 1], 200), 3, 3000)
    expected = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert abs((found[0] == found[1]).mean() - expected) < 0.03
    assert not found[2].any()


def test_embedding_links_equal_brute_force(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(40, 16))
    near = (centres[random.integers(0, 40, 400)] + random.normal(0, 0.08, (400, 16))).astype(np.float32)
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(near)]
    odd = [[0.0] * 16, None, [float("nan")] * 16, [None] * 16, []]
    rows += [(400 + i, v, 0) for i, v in enumerate(odd)] + [(500, rows[0][1], None)]
    got = {r.vec_id: r for r in embedding_dedup.embedding_classes(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    units = near.astype(float) / np.linalg.norm(near.astype(float), axis=1, keepdims=True)
    links = (units @ units.T >= 0.98) & (np.arange(400)[:, None] % 2 == np.arange(400) % 2)
    np.fill_diagonal(links, False)
    found = sum(got[i].n_links for i in range(400))
    assert 0.9 * links.sum() <= found <= links.sum()
    assert all(got[i].n_links <= links[i].sum() for i in range(400))
    assert all(got[i].n_links == 0 and got[i].kept for i in (*range(400, 405), 500))


def links_found_and_expected(spark, vectors):
    """Number of links of each vector, by the index and by brute force."""
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    got = {r.vec_id: r.n_links for r in embedding_dedup.embedding_classes(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.array([got[i] for i in range(len(rows))]), (units @ units.T >= 0.98).sum(axis=1) - 1


def test_two_equal_embeddings_are_linked(spark):
    found, expected = links_found_and_expected(spark, np.array([[1.0, 2.0, 3.0]] * 2))
    assert found.tolist() == expected.tolist() == [1, 1]


def test_links_count_every_copy(spark):
    """A vector with many copies, one close to it, and another of another label and a repeated row."""
    rows = [(i, [1.0, 2.0, 3.0], 0) for i in range(5, 3005)] + [(1, [1.0, 2.0, 3.01], 0), (2, [1.0, 2.0, 3.0], 1)]
    rows += [(3, [3.0, -2.0, 0.0], 0)] * 2
    found = embedding_dedup.embedding_classes(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        **{i: (3000, 1) for i in range(5, 3005)}, 1: (3000, 1), 2: (0, 2), 3: (0, 3)}


def test_embedding_links_in_a_narrow_cone_equal_brute_force(spark):
    random = np.random.default_rng(6)
    cone = random.normal(size=(600, 64)) / 8 + 3 * np.eye(64)[0]
    copies = cone[:300] + random.normal(0, 0.05, (300, 64))
    found, expected = links_found_and_expected(spark, np.vstack([cone, copies]))
    assert expected.sum() >= 600 and (found <= expected).all()
    assert found.sum() >= 0.99 * expected.sum()


def test_archive_round_trip_with_revisits(spark, scratch):
    page = "<p>made up é</p>" * 100
    pages = [(1, "http://a", page), (2, None, page), (3, "http://c", None), (4, "http://d\r\nX: 1", "short"),
             (5, "http://e", "short"), (6, "http://f", page), (None, "http://g", "\r\n\r\n")]
    path = f"{scratch}/archive"
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r.page_id: r for r in warc.read_archive(spark, path).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert got[page_id].payload_bytes == len(data)
        assert got[page_id].payload_digest == hashlib.sha1(data).hexdigest()
        assert got[page_id].refers_to == (6 if page_id in (1, 2) else None)
        assert got[page_id].record_type == ("revisit" if page_id in (1, 2) else "response")


def test_each_payload_of_a_repeated_page_id_is_archived(spark, scratch):
    one, two = "<p>made up</p>" * 100, "<p>made up later</p>" * 100
    path = f"{scratch}/archive"
    warc.write_archive(spark.createDataFrame([(7, "http://a", one), (7, "http://a", two), (9, "http://b", one)],
                                             "page_id long, url string, html string"), path)
    got = {(r.page_id, r.payload_digest, r.refers_to) for r in warc.read_archive(spark, path).collect()}
    first, second = (hashlib.sha1(page.encode()).hexdigest() for page in (one, two))
    assert got == {(7, first, 9), (7, second, None), (9, first, None)}


def test_one_record_is_read_through_the_index():
    writer = warc.BundleWriter()
    records = {f"urn:page:{i}": warc.warc_record(i, "http://a", bytes([65 + i]) * 400_000, None, "2026-01-01T00:00:00Z")
               for i in range(7)}
    for name, record in records.items():
        writer.add(name, record)
    reader = warc.BundleReader(writer.finish())
    assert len(reader.bounds) == 3
    assert all(reader.record(name) == record for name, record in records.items())
    assert reader.record("urn:page:99") is None
    with pytest.raises(ValueError):
        warc.BundleReader(b"0" * 100)

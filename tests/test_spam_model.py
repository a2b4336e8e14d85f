"""The spam classifier: quality bars, save/load, vocabulary and term counts."""

from __future__ import annotations

import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from shoplens.operators import spam
from shoplens.plans import reviews

# Python's \w is letters, digits and underscore over all of Unicode.
_TOKEN = re.compile(r"[^\W]{2,}")


def python_tokens(text: str) -> list[str]:
    return _TOKEN.findall(text.lower())


def corpus_rows(tables_dir):
    return duckdb.sql(f"SELECT email, label FROM '{tables_dir}/spam_corpus.parquet' "
                      "WHERE email IS NOT NULL AND label IS NOT NULL").fetchall()


def test_training_accuracy_bar(spark, sf001):
    rows = reviews.run_train_spam_model(spark, sf001).collect()
    agree = sum(1 for r in rows if r.prediction == r.label)
    assert len(rows) == len(corpus_rows(sf001))
    assert agree / len(rows) >= 0.95


def test_held_out_bars(spark, sf001):
    m = reviews.run_spam_model_evaluation(spark, sf001).first()
    expected = sum(1 for e, _ in corpus_rows(sf001) if len(e) % 5 == 0)
    assert m.held_out_rows == expected
    assert m.accuracy >= 0.95 and m.recall >= 0.9


def test_round_trip_predicts_the_same(spark, sf001):
    rows = reviews.run_spam_model_round_trip(spark, sf001).collect()
    assert rows and all(r.prediction_before == r.prediction_after for r in rows)


def test_vocabulary_matches_brute_force(spark, sf001):
    got = {r.term: (r.doc_count, r.term_count)
           for r in reviews.run_spam_vocabulary(spark, sf001).collect()}
    docs, totals = Counter(), Counter()
    for email, _ in corpus_rows(sf001):
        toks = python_tokens(email)
        totals.update(toks)
        docs.update(set(toks))
    assert got == {t: (docs[t], totals[t]) for t in totals}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_term_counts_match_brute_force(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    vocab = {r.term for r in reviews.run_spam_vocabulary(spark, tables_dir).collect()}
    got = Counter((r.full_text, r.term, r.term_count)
                  for r in reviews.run_review_term_counts(spark, tables_dir).collect())
    expected = Counter()
    texts = duckdb.sql(f"SELECT review_title || ' ' || review_text FROM "
                       f"'{tables_dir}/review_events.parquet'").fetchall()
    for (text,) in texts:
        if text is None:
            continue
        for term, n in Counter(t for t in python_tokens(text) if t in vocab).items():
            expected[(text, term, n)] += 1
    assert got == expected


def test_unseen_terms_do_not_change_a_verdict(spark, sf001):
    model = spam.train_spam_model(spark.read.parquet(f"{sf001}/spam_corpus.parquet"))
    # made-up review texts for the test
    df = spark.createDataFrame([("claim your prize now",), ("claim your prize now zzqqxyz",),
                                ("lovely lamp",), ("lovely lamp qqzzunseenword",)], "t string")
    got = [r.prediction for r in spam.score_spam(df, model, F.col("t")).collect()]
    assert got[0] == got[1] and got[2] == got[3]


def test_equal_text_equal_verdict(spark, sf001):
    scored = reviews.run_score_review_spam(spark, sf001)
    by_text = scored.groupBy(F.concat("review_title", F.lit(" "), "review_text")).agg(
        F.count_distinct("prediction").alias("n"))
    assert by_text.where("n > 1").count() == 0


@pytest.mark.parametrize("name", ["review_verdicts"])
def test_verdict_reasons_are_exact_before_the_model(spark, sf001, name):
    judged = reviews.run_review_verdicts(spark, sf001)
    counts = {r.drop_reason: r.n for r in
              judged.groupBy("drop_reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    sql = f"""
    WITH b AS (SELECT DISTINCT user_ip FROM '{sf001}/blocklist_log.parquet'
               WHERE (listed_at IS NULL OR listed_at <= to_timestamp(1773964800))
                 AND expires_on > 1773964800)
    SELECT CASE WHEN r.user_ip IS NULL OR review_title IS NULL OR review_text IS NULL
                  THEN 'malformed'
                WHEN r.user_ip IN (SELECT user_ip FROM b) THEN 'blocked_ip'
                WHEN review_title || ' ' || review_text = ' ' THEN 'blank' END AS reason,
           count(*) FROM '{sf001}/review_events.parquet' r GROUP BY 1"""
    exact = dict(duckdb.sql(sql).fetchall())
    for reason in ("malformed", "blocked_ip", "blank"):
        assert counts.get(reason, 0) == exact.get(reason, 0)
    assert counts.get("spam", 0) + counts.get(None, 0) == exact.get(None, 0)
    assert judged.where("(drop_reason IS NULL) != (result = 'Ok')").count() == 0


def test_terms_are_counted_within_their_row(spark):
    texts = spark.createDataFrame([("free free money",), ("free free money",), ("Don't",), (None,), ("",)], "full_text string")
    vocabulary = spark.createDataFrame([("free",), ("don",), ("unused",)], "term string")
    counts = spam.term_counts(texts, vocabulary)
    assert sorted(map(tuple, counts.collect())) == [("Don't", "don", 1)] + [("free free money", "free", 2)] * 2
    assert "Aggregate" not in counts._jdf.queryExecution().optimizedPlan().toString()

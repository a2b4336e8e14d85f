"""Spam filtering and review verdicts, on reviews and messages made up for the tests."""

from __future__ import annotations

import base64
import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.operators import spam
from shoplens.plans import records, reviews
from shoplens.sources.schemas import BLOCKLIST_LOG_SCHEMA

NOW = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
SPAM, GOOD = "win a free prize call now", "nice shoes that fit well"


@pytest.fixture(scope="module")
def model(spark):
    corpus = spark.createDataFrame([(SPAM, 1), ("free prize", 1), (GOOD, 0), ("shoes fit", 0)] * 3, "email string, label int")
    return spam.train_spam_model(corpus, 10.0)


@pytest.fixture(scope="module")
def blocklist(spark):
    return spark.createDataFrame([("blocked", int(NOW.timestamp()) + 60, NOW - dt.timedelta(hours=1))], BLOCKLIST_LOG_SCHEMA)


def review(item, ip, title, text):
    return (item, ip, "other", "1", NOW, NOW, title, text, 5)


REVIEWS = [review("good", "a", "nice shoes that", "fit well"), review("spam", "a", "win a free", "prize call now"),
           review("blank", "a", "", ""), review("space", "a", " ", ""), review("listed", "blocked", "nice", "shoes"),
           review("no title", "a", None, "shoes"), review("no ip", None, "nice", "shoes")]
REASONS = {"good": None, "spam": "spam", "blank": "blank", "space": None, "listed": "blocked_ip",
           "no title": "malformed", "no ip": "malformed"}


def test_moderation_summary_counts_each_verdict(spark, sf0001):
    summary = reviews.run_review_moderation_summary(spark, sf0001).collect()
    judged = reviews.run_review_verdicts(spark, sf0001)
    assert sum(r.reviews for r in summary) == judged.count()
    assert len({(r.day, r.drop_reason) for r in summary}) == len(summary)
    by_reason = Counter()
    for row in summary:
        by_reason[row.drop_reason] += row.reviews
    for reason in ("malformed", "blank"):  # these don't depend on the clock
        assert by_reason[reason] == judged.where(F.col("drop_reason") == reason).count()


def test_tuning_marks_the_penalty_with_the_best_accuracy(spark):
    corpus = spark.createDataFrame([(f"{SPAM} {n % 3}", 1) for n in range(20)] + [(f"{GOOD} {n % 3}", 0) for n in range(40)],
                                   "email string, label int")
    found = spam.tune_penalty(corpus, c_values=(1e-6, 1.0, 10.0)).collect()
    assert [r.c for r in found] == [1e-6, 1.0, 10.0]
    assert found[0].cv_accuracy < 0.9 and found[1].cv_accuracy == found[2].cv_accuracy == 1
    assert [r.chosen for r in found] == [False, True, False]

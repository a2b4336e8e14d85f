"""Review jobs: text preparation, the spam model and moderation reports."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import full_text, is_blank, split_title_body, utc_day, word_tokens
from shoplens.operators import blocklist as bl, moderation, reports, spam, visits
from shoplens.plans.blocking import REPORT_CLOCK_EPOCH
from shoplens.session import new_work_dir
from shoplens.sources import tables
from shoplens.sources.files import text_corpus_messages
from shoplens.sources.schemas import REVIEW_EVENT_COLUMNS


def run_average_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean star rating per item over all reviews as stored."""
    return reports.average_ratings(tables.review_events(spark, tables_dir))


AVERAGE_RATINGS_SQL = """
SELECT item_id, avg(review_stars) AS average_rating FROM review_events GROUP BY item_id
"""


def run_drop_blank_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews whose title and text are not both empty."""
    return moderation.drop_blank_reviews(tables.review_events(spark, tables_dir))


DROP_BLANK_REVIEWS_SQL = """
SELECT * FROM review_events
WHERE review_title || ' ' || review_text IS DISTINCT FROM ' '
"""


def run_review_full_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review with the text the spam checks read."""
    reviews = tables.review_events(spark, tables_dir)
    return reviews.withColumn("full_text", full_text())


REVIEW_FULL_TEXT_SQL = """
SELECT *, review_title || ' ' || review_text AS full_text FROM review_events
"""


def run_tokenize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review's full text and the word tokens the spam model reads."""
    text = full_text()
    return tables.review_events(spark, tables_dir).select(
        text.alias("full_text"), word_tokens(text).alias("tokens"))


def run_split_title_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus messages split into review title (three words) and text."""
    messages = text_corpus_messages(tables.message_lines(spark, tables_dir))
    title, body = split_title_body("message")
    return messages.select("message", title.alias("review_title"), body.alias("review_text"))


def run_read_text_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message corpus lines reduced to lower-cased message text."""
    return text_corpus_messages(tables.message_lines(spark, tables_dir))


def run_clean_spam_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with both fields present."""
    return spam.clean_corpus(tables.spam_corpus(spark, tables_dir))


CLEAN_SPAM_CORPUS_SQL = """
SELECT email, label FROM spam_corpus WHERE email IS NOT NULL AND label IS NOT NULL
"""


def run_spam_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus term with its document and total counts."""
    return spam.spam_vocabulary(tables.spam_corpus(spark, tables_dir))


def run_review_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review, the count of each vocabulary term in its full text."""
    vocabulary = spam.spam_vocabulary(tables.spam_corpus(spark, tables_dir))
    reviews = tables.review_events(spark, tables_dir).select(full_text().alias("full_text"))
    return spam.term_counts(reviews, vocabulary)


def trained_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The spam model fitted on the stored corpus, saved, and loaded back.

    Scoring always uses the stored copy, as the moderation jobs do.
    """
    model = spam.train_spam_model(tables.spam_corpus(spark, tables_dir))
    path = spam.save_model(model, new_work_dir(spark, "spam-model") + "/model")
    return spam.load_model(path)


def run_train_spam_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the model; each training row with the saved model's verdict."""
    model = trained_model(spark, tables_dir)
    rows = spam.clean_corpus(tables.spam_corpus(spark, tables_dir))
    return spam.score_spam(rows, model, F.col("email"))


def run_spam_model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the model in memory and of its stored and reloaded copy."""
    corpus = tables.spam_corpus(spark, tables_dir)
    model = spam.train_spam_model(corpus)
    path = spam.save_model(model, new_work_dir(spark, "spam-model") + "/model")
    reloaded = spam.load_model(path)
    rows = corpus.where(F.col("email").isNotNull()).select("email")
    before = spam.score_spam(rows, model, F.col("email"), out="prediction_before")
    both = spam.score_spam(before, reloaded, F.col("email"), out="prediction_after")
    return both.select("email", "prediction_before", "prediction_after")


def run_spam_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision and recall on held-out corpus rows."""
    return spam.evaluate_held_out(tables.spam_corpus(spark, tables_dir))


def run_spam_model_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated accuracy per penalty strength C, best one marked."""
    return spam.tune_penalty(tables.spam_corpus(spark, tables_dir))


def _eligible(reviews: DataFrame) -> DataFrame:
    ok = (F.col("review_title").isNotNull() & F.col("review_text").isNotNull()
          & ~is_blank())
    return reviews.where(ok)


def run_score_review_spam(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's 0/1 verdict for each non-blank review with title and text."""
    model = trained_model(spark, tables_dir)
    reviews = _eligible(tables.review_events(spark, tables_dir))
    return spam.score_spam(reviews, model, full_text())


def run_drop_spam_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews with title and text that the model does not call spam."""
    model = trained_model(spark, tables_dir)
    return moderation.drop_spam(tables.review_events(spark, tables_dir), model).select(
        *REVIEW_EVENT_COLUMNS)


def review_verdicts(reviews: DataFrame, blocklist: DataFrame, model: PipelineModel,
                    now_epoch: int | None = None) -> DataFrame:
    """One verdict per review: blocked at ``now_epoch``, or at each review's
    arrival when no clock is given."""
    if now_epoch is None:
        tagged = bl.tag_blocked_at(reviews, blocklist, "arrived_at", flag="_blocked")
    else:
        blocked = bl.blocked_ips_at(blocklist, F.timestamp_seconds(F.lit(now_epoch)))
        tagged = bl.tag_blocked(reviews, blocked, flag="_blocked")
    judged = moderation.with_verdicts(tagged, model, moderation.review_malformed(),
                                      F.col("_blocked"))
    return judged.drop("_blocked")


def run_review_verdicts(spark: SparkSession, tables_dir: str,
                        now_epoch: int = REPORT_CLOCK_EPOCH) -> DataFrame:
    """Every review with result Ok or Dropped and the first reason that applies."""
    reviews = tables.review_events(spark, tables_dir)
    judged = review_verdicts(reviews, tables.blocklist_log(spark, tables_dir),
                             trained_model(spark, tables_dir), now_epoch)
    return judged.select(*REVIEW_EVENT_COLUMNS, "result", "drop_reason")


def run_review_moderation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of accepted reviews and of drops per reason (blocked at arrival)."""
    reviews = tables.review_events(spark, tables_dir)
    judged = review_verdicts(reviews, tables.blocklist_log(spark, tables_dir),
                             trained_model(spark, tables_dir))
    return (judged.groupBy(utc_day("timestamp").alias("day"), "drop_reason")
            .agg(F.count(F.lit(1)).alias("reviews")))


def run_ratings_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily reviews with stars and average rating per catalog category."""
    return reports.ratings_by_category(tables.review_events(spark, tables_dir),
                                       tables.catalog_items(spark, tables_dir))


RATINGS_BY_CATEGORY_SQL = """
WITH catalog AS (
  SELECT DISTINCT item_id, category FROM catalog_items WHERE category IS NOT NULL)
SELECT DATE '1970-01-01' + CAST(epoch_us(r."timestamp") // 86400000000 AS INTEGER) AS day,
       c.category, count(r.review_stars) AS rated_reviews,
       avg(r.review_stars) AS average_rating
FROM review_events r JOIN catalog c ON r.item_id = c.item_id
WHERE r."timestamp" IS NOT NULL
GROUP BY 1, 2
"""


def run_reviews_with_last_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review with its author's latest earlier view of the item, if any."""
    return visits.with_last_view(tables.review_events(spark, tables_dir),
                                 tables.view_events(spark, tables_dir))


REVIEWS_WITH_LAST_VIEW_SQL = """
SELECT r.*, (SELECT max(v."timestamp") FROM view_events v
             WHERE v.user_ip = r.user_ip AND v.item_id = r.item_id
               AND v."timestamp" <= r."timestamp") AS last_viewed_at
FROM review_events r
"""

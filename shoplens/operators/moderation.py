"""Review moderation: one verdict per review, reasons in a fixed order.

The checks run cheapest first: malformed (a needed field is missing), blocked
IP, blank text, and only then the spam model. A review that a cheaper check
already dropped reaches the model as empty text, so the model never reads the
text of a review it does not decide on, and the whole chain stays one pass
over the reviews.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import full_text, is_blank
from shoplens.operators.spam import score_spam

MALFORMED = "malformed"
BLOCKED_IP = "blocked_ip"
BLANK = "blank"
SPAM = "spam"


def pre_model_reason(malformed: Column, blocked: Column,
                     title: str = "review_title", text: str = "review_text") -> Column:
    """The first of malformed, blocked_ip and blank that applies, else NULL."""
    return (F.when(malformed, F.lit(MALFORMED))
            .when(blocked, F.lit(BLOCKED_IP))
            .when(is_blank(title, text), F.lit(BLANK)))


def with_verdicts(reviews: DataFrame, model: PipelineModel, malformed: Column,
                  blocked: Column, title: str = "review_title",
                  text: str = "review_text") -> DataFrame:
    """Add ``drop_reason`` and ``result`` ('Ok' or 'Dropped')."""
    staged = reviews.withColumn("_pre_reason", pre_model_reason(malformed, blocked, title, text))
    model_text = F.when(F.col("_pre_reason").isNull(), full_text(title, text))
    scored = score_spam(staged, model, model_text, out="_spam")
    reason = F.coalesce(F.col("_pre_reason"),
                        F.when(F.col("_spam") == 1, F.lit(SPAM)))
    return (scored.withColumn("drop_reason", reason)
            .withColumn("result", F.when(F.col("drop_reason").isNull(), F.lit("Ok"))
                        .otherwise(F.lit("Dropped")))
            .drop("_pre_reason", "_spam"))


def drop_blank_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews whose title and text are not both ''; NULL parts are kept."""
    return reviews.where(~is_blank())


def drop_spam(reviews: DataFrame, model: PipelineModel) -> DataFrame:
    """Reviews with title and text whose full text the model calls not spam."""
    complete = reviews.where(F.col("review_title").isNotNull()
                             & F.col("review_text").isNotNull())
    scored = score_spam(complete, model, full_text(), out="_spam")
    return scored.where(F.col("_spam") == 0).drop("_spam")


def review_malformed() -> Column:
    """A review misses a field the checks need."""
    return (F.col("user_ip").isNull() | F.col("review_title").isNull()
            | F.col("review_text").isNull())

"""Bag-of-words logistic-regression spam classifier for review text.

The model is an MLlib ``Pipeline``: a regex tokenizer (lower-cased runs of two
or more Unicode letters, digits or underscores), an uncapped term-count
vocabulary, and binary logistic regression with an L2 penalty of strength
C = 1 on the summed log-loss and an unpenalized intercept. MLlib averages the
loss over rows, so the same objective is reached with ``regParam = 1/(C*n)``
and no feature standardization. Training, scoring and evaluation all run on
executors; only the fitted vocabulary and weights live in the model.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, RegexTokenizer
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import WORD_TOKEN_PATTERN, word_tokens

TEXT_COL = "spam_text"
_MODEL_COLS = ("spam_tokens", "spam_features", "rawPrediction", "probability",
               "prediction")
# CountVectorizer needs a size; this one is larger than any vocabulary it
# will meet, so no term is cut.
_UNCAPPED_VOCAB = 2 ** 31 - 1


def clean_corpus(corpus: DataFrame) -> DataFrame:
    """Training rows: email and label both present; repeats kept."""
    return corpus.dropna(how="any", subset=["email", "label"])


def _pipeline(reg_param: float, max_iter: int = 100, tol: float = 1e-6) -> Pipeline:
    tokenizer = RegexTokenizer(inputCol=TEXT_COL, outputCol="spam_tokens",
                               pattern=WORD_TOKEN_PATTERN, gaps=False,
                               toLowercase=True, minTokenLength=1)
    vectorizer = CountVectorizer(inputCol="spam_tokens", outputCol="spam_features",
                                 vocabSize=_UNCAPPED_VOCAB, minDF=1.0)
    classifier = LogisticRegression(featuresCol="spam_features", labelCol="label",
                                    regParam=reg_param, elasticNetParam=0.0,
                                    standardization=False, fitIntercept=True,
                                    maxIter=max_iter, tol=tol)
    return Pipeline(stages=[tokenizer, vectorizer, classifier])


def _training_frame(corpus: DataFrame) -> DataFrame:
    return clean_corpus(corpus).select(F.col("email").alias(TEXT_COL),
                                       F.col("label").cast("double").alias("label"))


def train_spam_model(corpus: DataFrame, c: float = 1.0) -> PipelineModel:
    """Fit tokenizer, vocabulary and classifier on ``email``/``label`` rows."""
    training = _training_frame(corpus).persist()
    try:
        n = training.count()
        if n == 0:
            raise ValueError("the spam corpus has no complete rows to train on")
        return _pipeline(1.0 / (c * n)).fit(training)
    finally:
        training.unpersist()


def save_model(model: PipelineModel, path: str) -> str:
    """Store vocabulary and classifier together as one pipeline model."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score_spam(df: DataFrame, model: PipelineModel, text: Column,
               out: str = "prediction") -> DataFrame:
    """Add ``out`` (INT 0/1): the model's verdict on ``text``.

    NULL text is scored as empty text; callers decide what such rows mean.
    """
    scored = model.transform(df.withColumn(TEXT_COL, F.coalesce(text, F.lit(""))))
    result = scored.withColumn("_spam_prediction", F.col("prediction").cast("int"))
    return result.drop(TEXT_COL, *_MODEL_COLS).withColumnRenamed("_spam_prediction", out)


def spam_vocabulary(corpus: DataFrame) -> DataFrame:
    """Every term of the training rows with its document and total counts.

    Two map-side-combined aggregations over exploded tokens: one over each
    row's distinct tokens for the document count, one over all tokens for the
    total. Neither gathers a document or the vocabulary in one place.
    """
    tokens = clean_corpus(corpus).select(word_tokens("email").alias("tokens"))
    docs = (tokens.select(F.explode(F.array_distinct("tokens")).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("doc_count")))
    totals = (tokens.select(F.explode("tokens").alias("term"))
              .groupBy("term").agg(F.count(F.lit(1)).alias("term_count")))
    return docs.join(totals, "term").select("term", "doc_count", "term_count")


_COUNTED_TERMS = T.ArrayType(T.StructType([T.StructField("term", T.StringType()),
                                           T.StructField("term_count", T.LongType())]))


@F.arrow_udf(_COUNTED_TERMS)
def _counted(tokens: pa.Array) -> pa.Array:
    """Each row's different tokens with their counts."""
    terms = tokens.flatten().dictionary_encode()
    size = max(1, len(terms.dictionary))
    rows = pc.list_parent_indices(tokens).to_numpy(zero_copy_only=False).astype(np.int64)
    pairs, counts = np.unique(rows * size + terms.indices.to_numpy(zero_copy_only=False), return_counts=True)
    offsets = np.searchsorted(pairs, np.arange(len(tokens) + 1) * size)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
        [terms.dictionary.take(pa.array(pairs % size)), pa.array(counts, pa.int64())], names=["term", "term_count"]))


def term_counts(texts: DataFrame, vocabulary: DataFrame, text_col: str = "full_text") -> DataFrame:
    """Per input row and vocabulary term in it: the term's count in that row.

    Repeated input rows give repeated output rows. Terms outside the vocabulary
    are ignored. A row's terms are counted within the row, so no task holds the
    terms of many rows. The vocabulary is sent to all tasks, as a model's is.
    """
    rows = texts.where(F.col(text_col).isNotNull()).select(text_col, _counted(word_tokens(text_col)).alias("_terms"))
    return rows.select(text_col, F.inline("_terms")).join(
        F.broadcast(vocabulary.select("term")), "term", "left_semi").select(text_col, "term", "term_count")


def classification_metrics(predictions: DataFrame, label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """Rows, accuracy, precision and recall of class 1, in one aggregation."""
    y = F.col(label).cast("int")
    p = F.col(prediction).cast("int")
    tp = F.sum(F.when((y == 1) & (p == 1), 1).otherwise(0))
    fp = F.sum(F.when((y == 0) & (p == 1), 1).otherwise(0))
    fn = F.sum(F.when((y == 1) & (p == 0), 1).otherwise(0))
    correct = F.sum(F.when(y == p, 1).otherwise(0))
    n = F.count(F.lit(1))
    return predictions.agg(
        n.alias("held_out_rows"),
        F.try_divide(correct, n).alias("accuracy"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"))


def evaluate_held_out(corpus: DataFrame, c: float = 1.0) -> DataFrame:
    """Train on rows whose email length is not a multiple of 5, test on the rest."""
    rows = clean_corpus(corpus)
    held = F.char_length("email") % 5 == 0
    model = train_spam_model(rows.where(~held), c)
    scored = score_spam(rows.where(held), model, F.col("email"))
    return classification_metrics(scored)


def tune_penalty(corpus: DataFrame, c_values=(0.01, 0.1, 1.0, 10.0, 100.0),
                 folds: int = 3, seed: int = 7) -> DataFrame:
    """Cross-validated accuracy for each penalty strength C; marks the best.

    ``regParam`` is ``1/(C*n)`` with n the rows that a fold trains on, the same
    scaling the final model uses for all rows. Terms are counted once for all folds: a term that a
    fold's training rows lack keeps a weight of zero, so the vocabulary of the
    whole corpus gives the same verdicts as the fold's own.
    """
    rows = _training_frame(corpus)
    *counting, classifier = _pipeline(1.0).getStages()
    features = Pipeline(stages=counting).fit(rows).transform(rows).select(
        "spam_features", "label").persist()
    try:
        n = features.count() * (folds - 1) / folds
        grid = ParamGridBuilder().addGrid(classifier.regParam, [1.0 / (c * n) for c in c_values]).build()
        evaluator = MulticlassClassificationEvaluator(labelCol="label",
                                                      predictionCol="prediction",
                                                      metricName="accuracy")
        cv = CrossValidator(estimator=classifier, estimatorParamMaps=grid, evaluator=evaluator,
                            numFolds=folds, seed=seed, parallelism=1)
        metrics = cv.fit(features).avgMetrics
    finally:
        features.unpersist()
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    spark = corpus.sparkSession
    rows = [(float(c), float(m), i == best) for i, (c, m) in enumerate(zip(c_values, metrics))]
    return spark.createDataFrame(rows, "c double, cv_accuracy double, chosen boolean")

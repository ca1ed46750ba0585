"""Toxic documents, found by a chain of linear classifiers.

The categories are predicted in order, and each model sees the probabilities of the
categories before it as well as the words.  While the chain is trained, those
probabilities come from models that had not seen the document (out-of-fold), because a
model is far too sure of its own training rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import all_columns, id_and_text, quoted, read_table, stored, with_own_id

FEATURES = 1 << 17
FOLDS = 3
LEVELS = 10
PARTITIONS = 8
TRAINING_ROWS = 10_000
"""The models learn from so many labelled documents at most, drawn by a hash of the id."""

CATEGORIES = ("poor", "toxic")
"""In order of the chain: text of poor quality, then toxic text."""


def word_lists(docs: DataFrame) -> DataFrame:
    """``docs`` with the list ``words`` in place of ``text``."""
    return docs.withColumn("words", F.split(F.lower("text"), r"[^\p{L}\p{N}]+")).drop("text")


def reached_levels(category: str) -> Column:
    reached = F.sequence(F.lit(0), F.floor(F.col(category + "_p") * LEVELS).cast("int"))
    return F.transform(reached, lambda level: F.concat(F.lit(f"\n{category} "), level.cast("string")))


def with_vector(df: DataFrame, earlier: Sequence[str]) -> DataFrame:
    """``df`` with ``_input``, a sparse vector of the words that occur.

    An earlier category's probability joins them as up to ``LEVELS`` extra features,
    one for each level that it reaches, so a linear model can follow it closely.
    """
    levels = [reached_levels(c) for c in earlier]
    every = df.withColumn("_words", F.concat("words", *levels))
    vector = HashingTF(inputCol="_words", outputCol="_input", numFeatures=FEATURES, binary=True)
    return vector.transform(every).drop("_words")


def with_probability(df: DataFrame, model: LogisticRegressionModel | None, category: str) -> DataFrame:
    if model is None:
        return df.withColumn(category + "_p", F.lit(0.0)).drop("_input")
    scored = model.transform(df).withColumn(category + "_p", vector_to_array("_both")[1])
    return scored.drop("_raw", "_both", "_guess", "_input")


def train_chain(labelled: DataFrame, categories: Sequence[str] = CATEGORIES) -> list[LogisticRegressionModel | None]:
    """One model for each category from rows of ``doc_id``, ``text`` and a 0/1 column
    for each category; a NULL label leaves the row out of that category's model.
    A category without any label has no model, and its probability is 0."""
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS))
    # The sample is bounded, so a few partitions keep the many passes over it short.
    rows = stored(word_lists(labelled).withColumn("_fold", fold), "labelled").coalesce(PARTITIONS)
    models: list[LogisticRegressionModel | None] = []
    for k, category in enumerate(categories):
        # An L1 penalty keeps the few telling words and drops the many rare ones.
        learner = LogisticRegression(
            featuresCol="_input",
            labelCol=category,
            probabilityCol="_both",
            rawPredictionCol="_raw",
            predictionCol="_guess",
            regParam=0.002,
            elasticNetParam=1.0,
            maxIter=20,
        )
        ready = with_vector(rows, categories[:k])
        known = ready.where(F.col(category).isNotNull())
        models.append(learner.fit(known) if known.limit(1).count() else None)
        if k + 1 < len(categories):
            scored = []
            for held_out in range(FOLDS):
                others = known.where(F.col("_fold") != held_out)
                model = learner.fit(others) if others.limit(1).count() else models[-1]
                scored.append(with_probability(ready.where(F.col("_fold") == held_out), model, category))
            rows = stored(reduce(DataFrame.unionByName, scored), "labelled").coalesce(PARTITIONS)
    return models


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    training_rows: int = TRAINING_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each row's ``doc_id``, a probability ``<category>_p`` for each category, and
    ``toxic``, whether the last one is above a half.

    ``labels`` holds ``doc_id`` and the categories' 0/1 columns for some of the
    documents.  NULL and empty texts have no words and are scored like any other text.
    Without any labelled document the probabilities are 0.
    """
    texts = id_and_text(docs, id_col, text_col)
    marks = labels.select("doc_id", *[quoted(c).cast("double").alias(c) for c in categories]).dropDuplicates(["doc_id"])
    drawn = marks.join(texts.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id")).limit(training_rows)
    labelled = texts.join(F.broadcast(drawn), "doc_id")  # training_rows bounds this side
    found = [F.lit(0.0).alias(c + "_p") for c in categories]
    if labelled.limit(1).count() == 0:
        return texts.select("doc_id", *found, F.lit(False).alias("toxic"))
    scored = word_lists(texts)
    for k, (category, model) in enumerate(zip(categories, train_chain(labelled, categories), strict=True)):
        scored = with_probability(with_vector(scored, categories[:k]), model, category)
    chances = [c + "_p" for c in categories]
    return scored.select("doc_id", *chances, (F.col(chances[-1]) > 0.5).alias("toxic"))


def category_labels(labels: DataFrame) -> DataFrame:
    """The label table's columns as the chain's categories."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is toxic, learnt from the labelled ones."""
    return score_documents(
        read_table(spark, folder, "documents"), category_labels(read_table(spark, folder, "labels"))
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the chain finds toxic.

    All other rows stay as they are, also with a NULL in any column.  Rows that repeat an id
    go together if one of them is toxic.  Without any toxic label, or without rows, nothing
    goes.
    """
    rows, own = with_own_id(docs)
    found = score_documents(rows, category_labels(labels), id_col=own).where("toxic")
    toxic = found.select(F.col("doc_id").alias(own)).distinct()
    return rows.join(toxic, own, "left_anti").select(all_columns(docs))

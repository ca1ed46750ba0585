"""Models over the catalogue: a rating regression, an adult-title classifier
and title clusters.

The regression solves the normal equations from one aggregation of sums of
products, so the only driver-side work is a 4 x 4 solve.  The classifier and
clusters use Spark ML estimators, which train on distributed data.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, RegexTokenizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.catalog import Catalog, as_catalog
from marquee.functions.lists import clean_elements
from marquee.plans.views import films

REGRESSION_TERMS = ("intercept", "log_votes", "runtime", "start_year")


def rating_regression(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Least-squares fit of film rating on log votes, runtime and start year.

    rating = b0 + b1 ln(1 + votes) + b2 runtime + b3 (year - 2000), over
    (film row, ratings row) pairs with all four values present.  Returns one
    row per coefficient, ``r_squared`` and ``rows``.
    """
    cat = as_catalog(source, path)
    rows = (
        films(cat)
        .select("tconst", "runtimeMinutes", "startYear")
        .join(cat.ratings.select("tconst", "averageRating", "numVotes"), "tconst")
        .where(
            F.col("averageRating").isNotNull()
            & F.col("numVotes").isNotNull()
            & F.col("runtimeMinutes").isNotNull()
            & F.col("startYear").isNotNull()
        )
    )
    x = [
        F.lit(1.0),
        F.log1p(F.col("numVotes").cast("double")),
        F.col("runtimeMinutes").cast("double"),
        (F.col("startYear") - 2000).cast("double"),
    ]
    y = F.col("averageRating")
    sums = [F.sum(x[i] * x[j]).alias(f"xx{i}{j}") for i in range(4) for j in range(i, 4)]
    sums += [F.sum(x[i] * y).alias(f"xy{i}") for i in range(4)]
    sums += [F.sum(y * y).alias("yy"), F.sum(y).alias("y"), F.count(F.lit(1)).alias("n")]
    s = rows.agg(*sums).first().asDict()
    spark = cat.spark
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("value", T.DoubleType())])
    n = int(s["n"] or 0)
    if n == 0:
        return spark.createDataFrame([], schema)
    xtx = np.zeros((4, 4))
    for i in range(4):
        for j in range(i, 4):
            xtx[i, j] = xtx[j, i] = s[f"xx{i}{j}"]
    xty = np.array([s[f"xy{i}"] for i in range(4)])
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    sse = s["yy"] - 2 * beta @ xty + beta @ xtx @ beta
    sst = s["yy"] - s["y"] ** 2 / n
    r2 = 1.0 - sse / sst if sst > 0 else float("nan")
    values = [*zip(REGRESSION_TERMS, map(float, beta)), ("r_squared", float(r2)), ("rows", float(n))]
    return spark.createDataFrame(values, schema)


def _title_features(df: DataFrame) -> DataFrame:
    return df.select(
        "tconst",
        "isAdult",
        F.coalesce(F.col("primaryTitle"), F.lit("")).alias("_text"),
        F.coalesce(clean_elements("genres"), F.array().cast("array<string>")).alias("_genres"),
        F.coalesce(F.col("runtimeMinutes"), F.lit(-1.0)).alias("_runtime"),
        F.col("runtimeMinutes").isNull().cast("double").alias("_runtime_missing"),
    )


def adult_title_classifier(
    source: Catalog | SparkSession, path: str | None = None, seed: int = 7
) -> DataFrame:
    """Logistic regression predicting the adult flag from title words, genres
    and runtime; trained on about 80% of flagged titles and scoring every
    title.

    Returns each title row with its probability, prediction and whether it
    was held out, so held-out accuracy can be measured from the output.
    """
    cat = as_catalog(source, path)
    data = _title_features(cat.title_basics)
    held_out = (F.abs(F.xxhash64("tconst", F.lit(seed))) % 5) == 0
    labelled = data.where(F.col("isAdult").isin(0, 1)).withColumn("label", F.col("isAdult").cast("double"))
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"(?U)\W+", toLowercase=True),
            HashingTF(inputCol="_words", outputCol="_wf", numFeatures=1 << 14),
            HashingTF(inputCol="_genres", outputCol="_gf", numFeatures=256),
            VectorAssembler(inputCols=["_wf", "_gf", "_runtime", "_runtime_missing"], outputCol="features"),
            LogisticRegression(maxIter=30, regParam=0.01),
        ]
    )
    model = pipeline.fit(labelled.where(~held_out))
    scored = model.transform(data)
    return scored.select(
        "tconst",
        "isAdult",
        vector_to_array("probability")[1].alias("adult_probability"),
        F.col("prediction").cast("int").alias("predicted_adult"),
        held_out.alias("held_out"),
    )


def title_clusters(
    source: Catalog | SparkSession, path: str | None = None, k: int = 8, seed: int = 11
) -> DataFrame:
    """k-means clusters of rated titles by genre mix, runtime, start year and
    log votes (standardised features)."""
    cat = as_catalog(source, path)
    votes = cat.ratings.groupBy("tconst").agg(F.max("numVotes").alias("_votes"))
    titles = cat.title_basics.dropDuplicates(["tconst"]).join(votes, "tconst").select(
        "tconst",
        F.coalesce(clean_elements("genres"), F.array().cast("array<string>")).alias("_genres"),
        F.coalesce(F.col("runtimeMinutes"), F.lit(0.0)).alias("_runtime"),
        F.coalesce(F.col("startYear"), F.lit(2000)).cast("double").alias("_year"),
        F.log1p(F.coalesce(F.col("_votes"), F.lit(0)).cast("double")).alias("_log_votes"),
    )
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="_genres", outputCol="_gf", numFeatures=64, binary=True),
            VectorAssembler(inputCols=["_gf", "_runtime", "_year", "_log_votes"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=False, withStd=True),
            KMeans(k=k, seed=seed, maxIter=20),
        ]
    )
    model = pipeline.fit(titles)
    return model.transform(titles).select("tconst", F.col("prediction").cast("int").alias("cluster"))

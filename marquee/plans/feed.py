"""The rating change feed merged into the ratings table, in batch.

A change id may be delivered more than once; copies are identical, so
dropping repeats by id is enough.  The latest change of a title is the one
with the greatest change time, ties by the greatest change id, whatever the
arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.catalog import Catalog, as_catalog
from marquee.operators.top import desc, first_per_group
from marquee.sources.workspace import work_dir

CHANGE_ORDER = (desc("changedAt"), desc("changeId"))


def latest_changes(cat: Catalog) -> DataFrame:
    """Per title, its newest change, taken whole (NULL values included).  Redelivered
    copies are identical, so it doesn't matter which one is taken."""
    return first_per_group(
        cat.rating_changes, ["tconst"], list(CHANGE_ORDER), ["averageRating", "numVotes", "changedAt", "changeId"]
    )


def merged_ratings(cat: Catalog) -> DataFrame:
    """Ratings with the change feed applied: one row per title in either table.

    A title with changes takes its newest change (source ``change``); others
    keep their base row, the one with most votes then highest rating when
    the base table repeats the title (source ``base``).
    """
    base = first_per_group(cat.ratings, ["tconst"], [desc("numVotes"), desc("averageRating")])
    changed = latest_changes(cat)
    base_only = base.join(changed.select("tconst"), "tconst", "left_anti").select(
        "tconst",
        "averageRating",
        "numVotes",
        F.lit("base").alias("source"),
        F.lit(None).cast("timestamp").alias("changedAt"),
        F.lit(None).cast("bigint").alias("changeId"),
    )
    from_changes = changed.select(
        "tconst", "averageRating", "numVotes", F.lit("change").alias("source"), "changedAt", "changeId"
    )
    return from_changes.unionByName(base_only)


def ratings_upsert(
    source: Catalog | SparkSession, path: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the ratings table and write the result.

    The merge is a pure function of the two inputs, so rerunning it with the
    same feed rewrites the same table, and a change delivered twice applies
    once.
    """
    cat = as_catalog(source, path)
    target = out_dir or work_dir(cat.spark, "ratings_merged")
    merged_ratings(cat).write.mode("overwrite").parquet(target)
    return cat.spark.read.parquet(target)


_LATEST_SQL = """
SELECT tconst, averageRating, numVotes, changedAt, changeId FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY changedAt DESC, changeId DESC) AS rn
  FROM (SELECT DISTINCT * FROM rating_changes) d) t
WHERE rn = 1
"""

RATINGS_UPSERT_SQL = f"""
WITH latest AS ({_LATEST_SQL}),
base AS (
  SELECT tconst, averageRating, numVotes FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst
                                 ORDER BY numVotes DESC NULLS LAST, averageRating DESC NULLS LAST) AS rn
    FROM ratings) t WHERE rn = 1
)
SELECT tconst, averageRating, numVotes, 'change' AS source, changedAt, changeId FROM latest
UNION ALL
SELECT tconst, averageRating, numVotes, 'base', NULL, NULL FROM base
WHERE tconst NOT IN (SELECT tconst FROM latest)
"""


def top_vote_gainers(source: Catalog | SparkSession, path: str | None = None, limit: int = 20) -> DataFrame:
    """The ``limit`` titles whose votes grew most from the base ratings to their
    newest change; ties by title id."""
    cat = as_catalog(source, path)
    base = cat.ratings.groupBy("tconst").agg(F.max("numVotes").alias("base_votes"))
    latest = latest_changes(cat).select("tconst", F.col("numVotes").alias("latest_votes"))
    gains = (
        base.join(latest, "tconst")
        .where(F.col("base_votes").isNotNull() & F.col("latest_votes").isNotNull())
        .withColumn("gain", F.col("latest_votes").cast("bigint") - F.col("base_votes").cast("bigint"))
        .orderBy(F.col("gain").desc(), F.col("tconst").asc())
        .limit(limit)
    )
    order = Window.orderBy(F.col("gain").desc(), F.col("tconst").asc())
    return gains.select(
        F.row_number().over(order).cast("int").alias("rank"), "tconst", "base_votes", "latest_votes", "gain"
    )


TOP_VOTE_GAINERS_SQL = f"""
WITH latest AS ({_LATEST_SQL}),
base AS (SELECT tconst, max(numVotes) AS base_votes FROM ratings GROUP BY tconst)
SELECT CAST(row_number() OVER (ORDER BY gain DESC, tconst ASC) AS INTEGER) AS rank,
       tconst, base_votes, latest_votes, gain FROM (
  SELECT b.tconst, b.base_votes, l.numVotes AS latest_votes,
         CAST(l.numVotes AS BIGINT) - b.base_votes AS gain
  FROM base b JOIN latest l ON l.tconst = b.tconst
  WHERE b.base_votes IS NOT NULL AND l.numVotes IS NOT NULL
  ORDER BY gain DESC, tconst ASC LIMIT 20) t
"""

"""Title-level reports: filters, rankings and means over titles and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalog, as_catalog
from marquee.functions.numeric import exact_mean, tenths
from marquee.operators.top import desc, first_per_group
from marquee.plans.views import films


def titles_available_in_ukraine(
    source: Catalog | SparkSession, path: str | None = None, region: str = "UA"
) -> DataFrame:
    """Localised titles released in one region, repeats kept, sorted by title.

    The region compares exactly: ``ua`` or a padded code does not match.
    """
    cat = as_catalog(source, path)
    return (
        cat.akas.where(F.col("region") == region)
        .select(F.col("title").alias("Title"))
        .orderBy(F.col("Title").asc_nulls_first())
    )


TITLES_AVAILABLE_IN_UKRAINE_SQL = """
SELECT title AS Title FROM akas WHERE region = 'UA' ORDER BY Title ASC NULLS FIRST
"""


def popular_movies(
    source: Catalog | SparkSession,
    path: str | None = None,
    min_rating: float = 8.5,
    min_runtime: float = 60,
    min_votes: int = 50000,
) -> DataFrame:
    """Films rated above ``min_rating``, longer than ``min_runtime`` minutes and
    with more than ``min_votes`` votes (all strict), most-voted first.

    Each film row pairs with every ratings row of its id, so repeats multiply.
    """
    cat = as_catalog(source, path)
    f = films(cat).where(F.col("runtimeMinutes") > min_runtime).select("tconst", "primaryTitle", "runtimeMinutes")
    r = cat.ratings.where((F.col("averageRating") > min_rating) & (F.col("numVotes") > min_votes))
    return (
        f.join(r, "tconst")
        .select(F.col("primaryTitle").alias("Title"), "averageRating", "runtimeMinutes", "numVotes")
        .orderBy(F.col("numVotes").desc())
    )


POPULAR_MOVIES_SQL = """
SELECT tb.primaryTitle AS Title, r.averageRating, tb.runtimeMinutes, r.numVotes
FROM title_basics tb JOIN ratings r ON r.tconst = tb.tconst
WHERE tb.titleType IN ('movie', 'tvMovie') AND r.averageRating > 8.5
  AND tb.runtimeMinutes > 60 AND r.numVotes > 50000
ORDER BY r.numVotes DESC
"""


def adult_titles_shorter_then_five_min(
    source: Catalog | SparkSession, path: str | None = None, max_minutes: float = 5
) -> DataFrame:
    """Adult titles of any type shorter than ``max_minutes`` (strict), shortest
    first, shown by original title."""
    cat = as_catalog(source, path)
    return (
        cat.title_basics.where((F.col("isAdult") == 1) & (F.col("runtimeMinutes") < max_minutes))
        .select(F.col("originalTitle").alias("Title"), F.col("runtimeMinutes").alias("Minutes"))
        .orderBy(F.col("Minutes").asc())
    )


ADULT_TITLES_SHORTER_THEN_FIVE_MIN_SQL = """
SELECT originalTitle AS Title, runtimeMinutes AS Minutes FROM title_basics
WHERE isAdult = 1 AND runtimeMinutes < 5 ORDER BY Minutes ASC
"""


def recent_movies_with_ratings(
    source: Catalog | SparkSession, path: str | None = None, first_year: int = 2020, last_year: int = 2022
) -> DataFrame:
    """Exact mean rating per movie title text for rated movies started in
    ``first_year`` to ``last_year``.

    Different movies sharing a title text merge; the mean is unrounded.
    """
    cat = as_catalog(source, path)
    movies = cat.title_basics.where(
        (F.col("titleType") == "movie") & F.col("startYear").between(first_year, last_year)
    ).select("tconst", "primaryTitle")
    pairs = movies.join(cat.ratings.select("tconst", tenths("averageRating").alias("t")), "tconst")
    return pairs.groupBy("primaryTitle").agg(
        exact_mean(F.sum("t"), F.count("t")).alias("AverageRating")
    )


RECENT_MOVIES_WITH_RATINGS_SQL = """
SELECT tb.primaryTitle,
       CASE WHEN count(r.averageRating) > 0
            THEN CAST(sum(CAST(round(r.averageRating * 10) AS BIGINT)) AS DOUBLE) / (10 * count(r.averageRating))
       END AS AverageRating
FROM title_basics tb JOIN ratings r ON r.tconst = tb.tconst
WHERE tb.titleType = 'movie' AND tb.startYear BETWEEN 2020 AND 2022
GROUP BY tb.primaryTitle
"""


def popular_movies_by_country(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Per region of localised titles, the votes and rating of its most-voted
    rated title.

    Regions group exactly as stored: ``\\N`` is one group and NULL another.
    Ties on votes go to the higher rating.  Ratings are first reduced to one
    best row per title, and the per-region pick is a partial aggregate, so
    the large ``\\N`` region never lands in a single task.
    """
    cat = as_catalog(source, path)
    best = first_per_group(
        cat.ratings, ["tconst"], [desc("numVotes"), desc("averageRating")], ["numVotes", "averageRating"]
    )
    pairs = cat.akas.select("region", F.col("titleId").alias("tconst")).join(best, "tconst")
    top = first_per_group(pairs, ["region"], [desc("numVotes"), desc("averageRating")], ["numVotes", "averageRating"])
    return top.select(
        F.col("region").alias("Region"),
        F.col("numVotes").alias("MaxNumberOfVotes"),
        F.col("averageRating").alias("AvarageRating"),
    )


POPULAR_MOVIES_BY_COUNTRY_SQL = """
SELECT Region, MaxNumberOfVotes, AvarageRating FROM (
  SELECT a.region AS Region, r.numVotes AS MaxNumberOfVotes, r.averageRating AS AvarageRating,
         row_number() OVER (PARTITION BY a.region
                            ORDER BY r.numVotes DESC NULLS LAST, r.averageRating DESC NULLS LAST) AS rn
  FROM akas a JOIN ratings r ON r.tconst = a.titleId) t
WHERE rn = 1
"""

"""Genre reports: ratings, counts and leaders per genre."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import MISSING, Catalog, as_catalog
from marquee.functions.lists import elements, first_element
from marquee.functions.numeric import half_up_mean, tenths
from marquee.operators.aggregates import pivot_counts
from marquee.operators.top import asc, desc, first_per_group


def average_rate_per_genre(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Per genre, the mean rating of rated titles of any type, rounded half up
    to one decimal, and the number of (title row, ratings row) pairs.

    Genre elements are verbatim (``Drama`` and ``drama`` differ) and ``\\N`` is
    not a genre.  The join comes before the explode, so only rated titles are
    multiplied by their genre count.
    """
    cat = as_catalog(source, path)
    rated = cat.title_basics.select("tconst", "genres").join(
        cat.ratings.select("tconst", tenths("averageRating").alias("t")), "tconst"
    )
    pairs = rated.select(F.explode(elements("genres")).alias("Genre"), "t")
    agg = pairs.groupBy("Genre").agg(
        F.sum("t").alias("_t"), F.count("t").alias("_n"), F.count(F.lit(1)).alias("MoviesCount")
    )
    return agg.select(
        "Genre", half_up_mean("_t", "_n", 1).alias("AverageRating"), "MoviesCount"
    ).orderBy(F.col("MoviesCount").desc())


AVERAGE_RATE_PER_GENRE_SQL = r"""
WITH g AS (
  SELECT tb.tconst, unnest(string_split(tb.genres, ',')) AS genre FROM title_basics tb
)
SELECT g.genre AS Genre,
       CASE WHEN count(r.averageRating) > 0 THEN
         ((2 * sum(CAST(round(r.averageRating * 10) AS BIGINT)) + count(r.averageRating))
           // (2 * count(r.averageRating))) / 10 END AS AverageRating,
       count(*) AS MoviesCount
FROM g JOIN ratings r ON r.tconst = g.tconst
WHERE g.genre <> '\N'
GROUP BY g.genre
ORDER BY MoviesCount DESC
"""


def total_number_of_movies_each_year_per_genre(
    source: Catalog | SparkSession, path: str | None = None, years: Sequence[int] | None = None
) -> DataFrame:
    """Title counts per genre (rows) and start year (columns), any title type.

    One column per year in ascending order, named by the year; a cell with no
    titles is NULL.  Without ``years`` the columns are the distinct start years
    of titles with a known genre, found with one small aggregate.
    """
    cat = as_catalog(source, path)
    rows = cat.title_basics.where(F.col("startYear").isNotNull()).select(
        F.explode(elements("genres")).alias("Genre"), "startYear"
    )
    if years is None:
        years = [r[0] for r in rows.select("startYear").distinct().collect()]
    return pivot_counts(rows, "Genre", "startYear", sorted(years))


GENRE_YEAR_ROWS_SQL = r"""
SELECT DISTINCT genre FROM (
  SELECT unnest(string_split(genres, ',')) AS genre FROM title_basics WHERE startYear IS NOT NULL) t
WHERE genre <> '\N'
"""


def top_genres_over_time(
    source: Catalog | SparkSession, path: str | None = None, as_of_year: int | None = None
) -> DataFrame:
    """Per start year up to ``as_of_year``: the genre on most titles, with the
    top vote count among rated titles that list that genre first.

    ``as_of_year`` defaults to the current calendar year.  The leading genre
    counts every title row and genre element; ties go to the least genre.  A
    year whose leading genre is listed first on none of its rated titles is
    absent.
    """
    cat = as_catalog(source, path)
    year_cap = F.year(F.current_date()) if as_of_year is None else F.lit(as_of_year)
    tb = cat.title_basics
    counts = (
        tb.where(F.col("startYear").isNotNull() & (F.col("startYear") <= year_cap))
        .select("startYear", F.explode(elements("genres")).alias("Genre"))
        .groupBy("startYear", "Genre")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    leaders = first_per_group(counts, ["startYear"], [desc("_n"), asc("Genre")], ["Genre"])
    firsts = (
        tb.select("tconst", "startYear", first_element("genres").alias("Genre"))
        .where(F.col("Genre").isNotNull() & (F.col("Genre") != MISSING))
        .join(cat.ratings.select("tconst", "numVotes"), "tconst")
        .groupBy("startYear", "Genre")
        .agg(F.max("numVotes").alias("MaxNumVotes"))
    )
    return (
        leaders.join(firsts, ["startYear", "Genre"])
        .select(F.col("startYear").alias("StartYear"), "Genre", "MaxNumVotes")
        .orderBy(F.col("StartYear").desc())
    )


TOP_GENRES_OVER_TIME_SQL = r"""
WITH pairs AS (
  SELECT startYear, unnest(string_split(genres, ',')) AS genre FROM title_basics
  WHERE startYear IS NOT NULL AND startYear <= year(current_date)
), counts AS (
  SELECT startYear, genre, count(*) AS n FROM pairs WHERE genre <> '\N' GROUP BY startYear, genre
), leaders AS (
  SELECT startYear, genre FROM (
    SELECT startYear, genre, row_number() OVER (PARTITION BY startYear ORDER BY n DESC, genre ASC) AS rn
    FROM counts) t WHERE rn = 1
), firsts AS (
  SELECT tb.startYear, split_part(tb.genres, ',', 1) AS genre, max(r.numVotes) AS MaxNumVotes
  FROM title_basics tb JOIN ratings r ON r.tconst = tb.tconst
  WHERE tb.genres IS NOT NULL AND split_part(tb.genres, ',', 1) <> '\N'
  GROUP BY tb.startYear, split_part(tb.genres, ',', 1)
)
SELECT l.startYear AS StartYear, l.genre AS Genre, f.MaxNumVotes
FROM leaders l JOIN firsts f ON f.startYear = l.startYear AND f.genre = l.genre
ORDER BY StartYear DESC
"""

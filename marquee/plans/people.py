"""Performer reports: careers, collaborations and rankings of people.

The busiest performer holds a large share of all credit rows, so these
reports aggregate credits per person or per title before any join on the
person id, and pick top rows with partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.catalog import Catalog, as_catalog
from marquee.functions.lists import elements
from marquee.functions.numeric import half_up_mean, tenths
from marquee.operators.pairs import pairs_within
from marquee.operators.top import asc, desc, first_per_group
from marquee.plans.views import PERFORMER_CATEGORIES, performer_credits, person_row
from marquee.sources.workspace import written


def actors_who_are_younger_thirty(
    source: Catalog | SparkSession, path: str | None = None, born_after: int = 1993
) -> DataFrame:
    """People with a performer profession, born after ``born_after``, who have a
    death year.

    One row per matching profession element, so a person listed as both
    actor and actress appears twice; repeated person rows repeat.
    """
    cat = as_catalog(source, path)
    people = cat.name_basics.where((F.col("birthYear") > born_after) & F.col("deathYear").isNotNull())
    return (
        people.select("primaryName", "birthYear", F.explode(elements("primaryProfession", keep_missing=True)).alias("_p"))
        .where(F.col("_p").isin(*PERFORMER_CATEGORIES))
        .select(F.col("primaryName").alias("ActorName"), F.col("birthYear").alias("YearOfBirth"))
        .orderBy(F.col("YearOfBirth").desc())
    )


ACTORS_WHO_ARE_YOUNGER_THIRTY_SQL = """
SELECT primaryName AS ActorName, birthYear AS YearOfBirth FROM (
  SELECT primaryName, birthYear, unnest(string_split(primaryProfession, ',')) AS p
  FROM name_basics WHERE birthYear > 1993 AND deathYear IS NOT NULL) t
WHERE p IN ('actor', 'actress')
ORDER BY YearOfBirth DESC
"""


def actresses_younger_than_eleven(
    source: Catalog | SparkSession, path: str | None = None, born_after: int = 2012
) -> DataFrame:
    """People listing the profession ``actress`` born after ``born_after``, with
    no test on death; one row per matching profession element."""
    cat = as_catalog(source, path)
    people = cat.name_basics.where(F.col("birthYear") > born_after)
    return (
        people.select("primaryName", "birthYear", F.explode(elements("primaryProfession", keep_missing=True)).alias("_p"))
        .where(F.col("_p") == "actress")
        .select(F.col("primaryName").alias("ActressName"), F.col("birthYear").alias("YearOfBirth"))
        .orderBy(F.col("YearOfBirth").asc())
    )


ACTRESSES_YOUNGER_THAN_ELEVEN_SQL = """
SELECT primaryName AS ActressName, birthYear AS YearOfBirth FROM (
  SELECT primaryName, birthYear, unnest(string_split(primaryProfession, ',')) AS p
  FROM name_basics WHERE birthYear > 2012) t
WHERE p = 'actress'
ORDER BY YearOfBirth ASC
"""


def most_popular_title_of_each_actor(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Highest vote count per (performer name, title text) over rated titles.

    Namesakes and same-named titles merge, so a person gets one row per title
    text.  A maximum ignores multiplicity, so repeated rows need no removal:
    each step is a partial maximum, per (person, title text) before the join
    on the person id, which also collapses the busiest performer's rows.
    """
    cat = as_catalog(source, path)
    titles = (
        cat.title_basics.select("tconst", "primaryTitle")
        .join(cat.ratings.select("tconst", "numVotes"), "tconst")
        .groupBy("tconst", "primaryTitle")
        .agg(F.max("numVotes").alias("_v"))
    )
    credits = performer_credits(cat).select("tconst", "nconst")
    per_person = credits.join(titles, "tconst").groupBy("nconst", "primaryTitle").agg(F.max("_v").alias("_v"))
    names = cat.name_basics.select("nconst", "primaryName").distinct()
    return (
        per_person.join(names, "nconst")
        .groupBy("primaryName", "primaryTitle")
        .agg(F.max("_v").alias("NumVotes"))
        .select(F.col("primaryName").alias("Name"), F.col("primaryTitle").alias("Title"), "NumVotes")
        .orderBy(F.col("NumVotes").desc_nulls_last())
    )


MOST_POPULAR_TITLE_OF_EACH_ACTOR_SQL = """
SELECT nb.primaryName AS Name, tb.primaryTitle AS Title, max(r.numVotes) AS NumVotes
FROM principals p
JOIN ratings r ON r.tconst = p.tconst
JOIN name_basics nb ON nb.nconst = p.nconst
JOIN title_basics tb ON tb.tconst = p.tconst
WHERE p.category IN ('actor', 'actress')
GROUP BY nb.primaryName, tb.primaryTitle
ORDER BY NumVotes DESC NULLS LAST
"""


def top10_actors_with_most_episodes(
    source: Catalog | SparkSession, path: str | None = None, limit: int = 10
) -> DataFrame:
    """The ``limit`` person ids with the most performer credit rows on episodes.

    Credits pair with every episode row of their own title id.  Credits are
    counted per (title, person) and episode rows per title before the join,
    so the join moves counts rather than rows.  Ties at the cut go to the
    lesser id.
    """
    cat = as_catalog(source, path)
    credits = performer_credits(cat).groupBy("tconst", "nconst").agg(F.count(F.lit(1)).alias("_c"))
    episodes = cat.episode.groupBy("tconst").agg(F.count(F.lit(1)).alias("_e"))
    counts = (
        credits.join(episodes, "tconst")
        .groupBy("nconst")
        .agg(F.sum(F.col("_c") * F.col("_e")).alias("EpisodeCount"))
    )
    return (
        counts.select(F.col("nconst").alias("ActorID"), "EpisodeCount")
        .orderBy(F.col("EpisodeCount").desc(), F.col("ActorID").asc())
        .limit(limit)
    )


TOP10_ACTORS_WITH_MOST_EPISODES_SQL = """
SELECT p.nconst AS ActorID, count(*) AS EpisodeCount
FROM principals p JOIN episode e ON e.tconst = p.tconst
WHERE p.category IN ('actor', 'actress')
GROUP BY p.nconst
ORDER BY EpisodeCount DESC, ActorID ASC
LIMIT 10
"""


def best_movie_in_actor_career(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Per person id, over credits of any category on rated titles of any type,
    the highest-rated title (NULL ratings lowest).

    Ties go to the lesser title id, then the lesser title text and the later
    year; a person with several name rows shows the least name.  Each title
    is first reduced to its best (rating, text, year) row, then each person to
    their best title, both with partial aggregates.
    """
    cat = as_catalog(source, path)
    rated = cat.title_basics.select("tconst", "primaryTitle", "startYear").join(
        cat.ratings.select("tconst", "averageRating"), "tconst"
    )
    per_title = first_per_group(
        rated, ["tconst"], [desc("averageRating"), asc("primaryTitle"), desc("startYear")]
    )
    credits = cat.principals.select("tconst", "nconst")
    best = first_per_group(
        credits.join(per_title, "tconst"),
        ["nconst"],
        [desc("averageRating"), asc("tconst"), asc("primaryTitle"), desc("startYear")],
        ["primaryTitle", "averageRating", "startYear"],
    )
    return best.join(person_row(cat, ("primaryName",)), "nconst").select(
        F.col("primaryName").alias("ActorName"),
        F.col("primaryTitle").alias("TopRatedMovie"),
        F.col("averageRating").alias("Rating"),
        F.col("startYear").alias("ReleaseYear"),
    )


BEST_MOVIE_IN_ACTOR_CAREER_SQL = """
SELECT ActorName, TopRatedMovie, Rating, ReleaseYear FROM (
  SELECT nb.primaryName AS ActorName, tb.primaryTitle AS TopRatedMovie, r.averageRating AS Rating,
         tb.startYear AS ReleaseYear,
         row_number() OVER (PARTITION BY p.nconst ORDER BY r.averageRating DESC NULLS LAST, p.tconst ASC,
                            tb.primaryTitle ASC NULLS LAST, tb.startYear DESC NULLS LAST,
                            nb.primaryName ASC NULLS LAST) AS rn
  FROM principals p
  JOIN ratings r ON r.tconst = p.tconst
  JOIN title_basics tb ON tb.tconst = p.tconst
  JOIN name_basics nb ON nb.nconst = p.nconst) t
WHERE rn = 1
"""


def latest_movie_for_each_actor(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Per person id, over credits of any category on titles of any type, the
    latest title by start year, future years included.

    A NULL year wins only when all of the person's years are NULL.  Ties go
    to the lesser title id, then the lesser title text.
    """
    cat = as_catalog(source, path)
    per_title = first_per_group(
        cat.title_basics.select("tconst", "primaryTitle", "startYear"),
        ["tconst"],
        [desc("startYear"), asc("primaryTitle")],
    )
    credits = cat.principals.select("tconst", "nconst")
    best = first_per_group(
        credits.join(per_title, "tconst"),
        ["nconst"],
        [desc("startYear"), asc("tconst"), asc("primaryTitle")],
        ["primaryTitle", "startYear"],
    )
    return best.join(person_row(cat, ("primaryName",)), "nconst").select(
        F.col("primaryName").alias("ActorName"),
        F.col("primaryTitle").alias("LatestMovie"),
        F.col("startYear").alias("ReleaseYear"),
    )


LATEST_MOVIE_FOR_EACH_ACTOR_SQL = """
SELECT ActorName, LatestMovie, ReleaseYear FROM (
  SELECT nb.primaryName AS ActorName, tb.primaryTitle AS LatestMovie, tb.startYear AS ReleaseYear,
         row_number() OVER (PARTITION BY p.nconst ORDER BY tb.startYear DESC NULLS LAST, p.tconst ASC,
                            tb.primaryTitle ASC NULLS LAST, nb.primaryName ASC NULLS LAST) AS rn
  FROM principals p
  JOIN title_basics tb ON tb.tconst = p.tconst
  JOIN name_basics nb ON nb.nconst = p.nconst) t
WHERE rn = 1
"""


def actor_analytics(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Per (actor name, genre) over rated movies: distinct titles, mean rating
    rounded half up to two decimals, every joined row's genres text, and the
    rank within the genre by that rounded mean (ties share, gaps follow,
    NULL last).

    Only the category ``actor`` counts, and joined rows multiply as inner
    joins do.  Rows are reduced per (name, genre, title) first, which spreads
    a busy name over many tasks, then per (name, genre); the genres list
    holds one text per joined row, which is what the report shows.  The rank
    comes from a per-genre histogram of means (at most one row per genre and
    two-decimal value) rather than a window over all of a genre's actors.
    """
    cat = as_catalog(source, path)
    credits = cat.principals.where(F.col("category") == "actor").select("tconst", "nconst")
    movies = cat.title_basics.where(F.col("titleType") == "movie").select("tconst", "genres")
    rated = movies.join(cat.ratings.select("tconst", tenths("averageRating").alias("_t")), "tconst")
    names = cat.name_basics.select("nconst", "primaryName")
    rows = (
        credits.join(rated, "tconst")
        .join(names, "nconst")
        .select("primaryName", F.explode(elements("genres")).alias("Genre"), "tconst", "genres", "_t")
    )
    keys = ["primaryName", "Genre"]
    per_title = rows.groupBy(*keys, "tconst").agg(
        F.sum("_t").alias("_t"), F.count("_t").alias("_n"), F.collect_list("genres").alias("_texts")
    )
    texts = F.array_sort(F.flatten(F.collect_list("_texts")))
    table = per_title.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("NumberOfTitles"),
        half_up_mean(F.sum("_t"), F.sum("_n"), 2).alias("AverageRating"),
        F.concat(F.lit("["), F.array_join(texts, ", "), F.lit("]")).alias("GenresList"),
    )
    histogram = table.groupBy(F.col("Genre").alias("_g"), F.col("AverageRating").alias("_r")).agg(
        F.count(F.lit(1)).alias("_same")
    )
    above = Window.partitionBy("_g").orderBy(F.col("_r").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = histogram.select(
        "_g",
        "_r",
        (F.lit(1) + F.coalesce(F.sum("_same").over(above), F.lit(0))).cast("int").alias("GenreRank"),
    )
    return (
        table.join(ranks, (F.col("Genre") == F.col("_g")) & F.col("AverageRating").eqNullSafe(F.col("_r")))
        .select("primaryName", "Genre", "NumberOfTitles", "AverageRating", "GenresList", "GenreRank")
        .orderBy(F.col("NumberOfTitles").desc())
    )


ACTOR_ANALYTICS_SQL = r"""
WITH j AS (
  SELECT nb.primaryName, tb.tconst, tb.genres, r.averageRating,
         unnest(string_split(tb.genres, ',')) AS Genre
  FROM principals p
  JOIN name_basics nb ON nb.nconst = p.nconst
  JOIN title_basics tb ON tb.tconst = p.tconst
  JOIN ratings r ON r.tconst = p.tconst
  WHERE p.category = 'actor' AND tb.titleType = 'movie'
), a AS (
  SELECT primaryName, Genre, count(DISTINCT tconst) AS NumberOfTitles,
         CASE WHEN count(averageRating) > 0 THEN
           ((20 * sum(CAST(round(averageRating * 10) AS BIGINT)) + count(averageRating))
             // (2 * count(averageRating))) / 100 END AS AverageRating,
         '[' || string_agg(genres, ', ' ORDER BY genres) || ']' AS GenresList
  FROM j WHERE Genre <> '\N'
  GROUP BY primaryName, Genre
)
SELECT primaryName, Genre, NumberOfTitles, AverageRating, GenresList,
       CAST(rank() OVER (PARTITION BY Genre ORDER BY AverageRating DESC NULLS LAST) AS INTEGER) AS GenreRank
FROM a
ORDER BY NumberOfTitles DESC
"""


def actor_collaborations(
    source: Catalog | SparkSession, path: str | None = None, min_titles: int = 2
) -> DataFrame:
    """Pairs of actor names sharing at least ``min_titles`` titles, counted by
    distinct shared titles.

    Two ``actor`` credits of different people on one title form a pair keyed
    by the lesser and greater name (a NULL name takes the other's), so
    namesakes merge and a name can pair with itself.  A non-NULL name on
    fewer than ``min_titles`` titles cannot reach the threshold and is
    dropped before pairing; large casts are spread over buckets.

    The named credits are written once and everything else reads them.  Repeats go
    before each join, not after it, so that Spark can split the busiest people.
    """
    cat = as_catalog(source, path)
    acted = cat.principals.where(F.col("category") == "actor").select("tconst", "nconst").distinct()
    credits = written(acted.join(cat.name_basics.select("nconst", "primaryName").distinct(), "nconst"), "named-credits")
    # Rows per name bound its distinct titles from above, so this keeps every
    # name that can qualify; the exact count is taken on the pairs.
    busy = credits.groupBy("primaryName").agg(F.count(F.lit(1)).alias("_titles"))
    busy = written(busy.where(F.col("_titles") >= min_titles).select("primaryName"), "busy-names")
    credits = credits.join(busy, "primaryName", "left_semi").unionByName(credits.where(F.col("primaryName").isNull()))
    pairs = pairs_within(credits, "tconst", "nconst", ["primaryName"])
    keyed = pairs.select(
        F.least("primaryName_l", "primaryName_r").alias("Actor1"),
        F.greatest("primaryName_l", "primaryName_r").alias("Actor2"),
        "tconst",
    ).distinct()
    return (
        keyed.groupBy("Actor1", "Actor2")
        .agg(F.count(F.lit(1)).alias("NumberOfCollaborations"))
        .where(F.col("NumberOfCollaborations") >= min_titles)
        .orderBy(F.col("NumberOfCollaborations").desc(), F.col("Actor1").asc(), F.col("Actor2").asc())
    )


ACTOR_COLLABORATIONS_SQL = """
WITH c AS (
  SELECT DISTINCT p.tconst, p.nconst, n.primaryName
  FROM principals p JOIN name_basics n ON n.nconst = p.nconst
  WHERE p.category = 'actor'
), pr AS (
  SELECT DISTINCT least(a.primaryName, b.primaryName) AS A, greatest(a.primaryName, b.primaryName) AS B, a.tconst
  FROM c a JOIN c b ON a.tconst = b.tconst AND a.nconst < b.nconst
)
SELECT A AS Actor1, B AS Actor2, count(*) AS NumberOfCollaborations
FROM pr GROUP BY A, B HAVING count(*) > 1
ORDER BY NumberOfCollaborations DESC, Actor1 ASC NULLS FIRST, Actor2 ASC NULLS FIRST
"""

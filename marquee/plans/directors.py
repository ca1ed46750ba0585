"""Director reports.

Directors come from two places: ``principals`` rows of category
``director`` (one report) and the comma-joined ``crew.directors`` lists (the
rest).  Prolific directors make the person id skewed, so every report
reduces film rows per (title, director) or per director before it joins the
people table, and then joins at most a few rows per person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalog, as_catalog
from marquee.functions.lists import elements
from marquee.operators.top import asc, desc, first_per_group
from marquee.plans.views import director_credits, films, person_row


def last_film_of_each_director(
    source: Catalog | SparkSession, path: str | None = None, before_year: int = 2024
) -> DataFrame:
    """Per director name (from ``director`` credits), the latest title of any
    type started before ``before_year``, with its year.

    Namesakes merge and a NULL name is one group.  Among titles of the
    latest year the least title text is shown.
    """
    cat = as_catalog(source, path)
    titles = cat.title_basics.where(F.col("startYear") < before_year).select("tconst", "startYear", "primaryTitle")
    credits = cat.principals.where(F.col("category") == "director").select("tconst", "nconst")
    order = [desc("startYear"), asc("primaryTitle")]
    per_person = first_per_group(credits.join(titles, "tconst"), ["nconst"], order, ["startYear", "primaryTitle"])
    names = cat.name_basics.select("nconst", "primaryName").distinct()
    per_name = first_per_group(per_person.join(names, "nconst"), ["primaryName"], order, ["startYear", "primaryTitle"])
    return per_name.select(
        F.col("primaryName").alias("DirectorName"),
        F.col("startYear").alias("FilmYear"),
        F.col("primaryTitle").alias("Title"),
    ).orderBy(F.col("FilmYear").desc())


LAST_FILM_OF_EACH_DIRECTOR_SQL = """
SELECT DirectorName, FilmYear, Title FROM (
  SELECT nb.primaryName AS DirectorName, tb.startYear AS FilmYear, tb.primaryTitle AS Title,
         row_number() OVER (PARTITION BY nb.primaryName
                            ORDER BY tb.startYear DESC, tb.primaryTitle ASC NULLS LAST) AS rn
  FROM title_basics tb
  JOIN principals p ON p.tconst = tb.tconst
  JOIN name_basics nb ON nb.nconst = p.nconst
  WHERE tb.startYear < 2024 AND p.category = 'director') t
WHERE rn = 1
ORDER BY FilmYear DESC
"""


def directors_best_titles(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Per person who is the sole listed director of rated titles, their
    most-voted such title (any type) with its rating and year.

    The whole, unsplit directors text must equal the person id, so
    co-directed titles never qualify.  Ties on votes go to the higher
    rating, then the lesser title id.
    """
    cat = as_catalog(source, path)
    rated = (
        cat.ratings.select("tconst", "numVotes", "averageRating")
        .join(cat.crew.select("tconst", F.col("directors").alias("nconst")), "tconst")
        .join(cat.title_basics.select("tconst", "primaryTitle", "startYear"), "tconst")
    )
    best = first_per_group(
        rated,
        ["nconst"],
        [desc("numVotes"), desc("averageRating"), asc("tconst"), asc("primaryTitle"), desc("startYear")],
        ["primaryTitle", "averageRating", "startYear"],
    )
    return best.join(person_row(cat, ("primaryName", "primaryProfession")), "nconst").select(
        F.col("primaryName").alias("FullName"),
        F.col("primaryProfession").alias("PrimaryProfession"),
        F.col("primaryTitle").alias("MostRatedTittle"),
        F.col("averageRating").alias("Rating"),
        F.col("startYear").alias("ReleaseDate"),
    )


DIRECTORS_BEST_TITLES_SQL = """
SELECT FullName, PrimaryProfession, MostRatedTittle, Rating, ReleaseDate FROM (
  SELECT nb.primaryName AS FullName, nb.primaryProfession AS PrimaryProfession,
         tb.primaryTitle AS MostRatedTittle, r.averageRating AS Rating, tb.startYear AS ReleaseDate,
         row_number() OVER (PARTITION BY nb.nconst
                            ORDER BY r.numVotes DESC NULLS LAST, r.averageRating DESC NULLS LAST,
                                     r.tconst ASC, tb.primaryTitle ASC NULLS LAST, tb.startYear DESC NULLS LAST,
                                     nb.primaryName ASC NULLS LAST, nb.primaryProfession ASC NULLS LAST) AS rn
  FROM ratings r
  JOIN crew c ON c.tconst = r.tconst
  JOIN name_basics nb ON nb.nconst = c.directors
  JOIN title_basics tb ON tb.tconst = r.tconst) t
WHERE rn = 1
"""


def last_and_least_successful_film_of_each_director(
    source: Catalog | SparkSession, path: str | None = None, after_year: int = 1000
) -> DataFrame:
    """Per director id, co-directors included, their latest rated film started
    after ``after_year``, with its vote count.

    Among films of the latest year the fewest votes win (NULL last), so the
    least successful of the latest films is shown.
    """
    cat = as_catalog(source, path)
    recent = films(cat).where(F.col("startYear") > after_year).select("tconst", "startYear")
    rows = (
        recent.join(director_credits(cat), "tconst")
        .join(cat.ratings.select("tconst", "numVotes"), "tconst")
    )
    best = first_per_group(rows, ["nconst"], [desc("startYear"), asc("numVotes")], ["startYear", "numVotes"])
    return best.join(person_row(cat, ("primaryName", "birthYear")), "nconst").select(
        F.col("primaryName").alias("DirectorName"),
        F.col("birthYear").alias("YearOfBirth"),
        F.col("startYear").alias("YearOfFilm"),
        F.col("numVotes").alias("NumberOfVotes"),
    )


LAST_AND_LEAST_SUCCESSFUL_FILM_OF_EACH_DIRECTOR_SQL = """
WITH d AS (
  SELECT tconst, unnest(string_split(directors, ',')) AS nconst FROM crew
)
SELECT DirectorName, YearOfBirth, YearOfFilm, NumberOfVotes FROM (
  SELECT nb.primaryName AS DirectorName, nb.birthYear AS YearOfBirth, tb.startYear AS YearOfFilm,
         r.numVotes AS NumberOfVotes,
         row_number() OVER (PARTITION BY d.nconst
                            ORDER BY tb.startYear DESC, r.numVotes ASC NULLS LAST,
                                     nb.primaryName ASC NULLS LAST, nb.birthYear ASC NULLS LAST) AS rn
  FROM title_basics tb
  JOIN d ON d.tconst = tb.tconst
  JOIN name_basics nb ON nb.nconst = d.nconst
  JOIN ratings r ON r.tconst = tb.tconst
  WHERE tb.titleType IN ('movie', 'tvMovie') AND tb.startYear > 1000) t
WHERE rn = 1
"""


def directors_with_biggest_amount_of_genres(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Per director id, the number of distinct genre values across their rated
    films; ``\\N`` counts as one value and a NULL genres text drops the film."""
    cat = as_catalog(source, path)
    rated_films = films(cat).select("tconst", "genres").join(cat.ratings.select("tconst"), "tconst", "left_semi")
    genres = rated_films.select("tconst", F.explode(elements("genres", keep_missing=True)).alias("_g")).distinct()
    per_person = (
        genres.join(director_credits(cat).distinct(), "tconst")
        .groupBy("nconst")
        .agg(F.count_distinct("_g").alias("NumberOfGenres"))
    )
    names = cat.name_basics.select("nconst", "primaryName").distinct()
    return (
        per_person.join(names, "nconst")
        .select("primaryName", "NumberOfGenres")
        .orderBy(F.col("NumberOfGenres").desc())
    )


DIRECTORS_WITH_BIGGEST_AMOUNT_OF_GENRES_SQL = """
WITH f AS (
  SELECT tconst, unnest(string_split(genres, ',')) AS genre FROM title_basics
  WHERE titleType IN ('movie', 'tvMovie') AND tconst IN (SELECT tconst FROM ratings)
), d AS (
  SELECT tconst, unnest(string_split(directors, ',')) AS nconst FROM crew
), g AS (
  SELECT d.nconst, count(DISTINCT f.genre) AS n FROM f JOIN d ON d.tconst = f.tconst GROUP BY d.nconst
), nb AS (SELECT DISTINCT nconst, primaryName FROM name_basics)
SELECT nb.primaryName, g.n AS NumberOfGenres FROM g JOIN nb ON nb.nconst = g.nconst
ORDER BY NumberOfGenres DESC
"""


def films_with_biggest_crew(
    source: Catalog | SparkSession, path: str | None = None, min_votes: int = 1000
) -> DataFrame:
    """Per film id with more than ``min_votes`` votes, the number of distinct
    listed directors (crew here means directors only).

    ``\\N`` counts as one director; ids are not checked against people.
    """
    cat = as_catalog(source, path)
    popular = films(cat).select("tconst", "primaryTitle").join(
        cat.ratings.where(F.col("numVotes") > min_votes).select("tconst"), "tconst", "left_semi"
    )
    directors = director_credits(cat).distinct()
    return (
        popular.join(directors, "tconst")
        .groupBy("tconst", "primaryTitle")
        .agg(F.count_distinct("nconst").alias("CrewSize"))
        .select(F.col("primaryTitle").alias("Title"), "CrewSize")
        .orderBy(F.col("CrewSize").desc())
    )


FILMS_WITH_BIGGEST_CREW_SQL = """
WITH d AS (
  SELECT tconst, unnest(string_split(directors, ',')) AS nconst FROM crew
), f AS (
  SELECT DISTINCT tb.tconst, tb.primaryTitle FROM title_basics tb
  WHERE tb.titleType IN ('movie', 'tvMovie')
    AND tb.tconst IN (SELECT tconst FROM ratings WHERE numVotes > 1000)
)
SELECT f.primaryTitle AS Title, count(DISTINCT d.nconst) AS CrewSize
FROM f JOIN d ON d.tconst = f.tconst
GROUP BY f.tconst, f.primaryTitle
ORDER BY CrewSize DESC
"""


def _film_director_pairs(cat: Catalog) -> DataFrame:
    """Per (title, director id): the number of (film row, list element) pairs."""
    film_rows = films(cat).groupBy("tconst").agg(F.count(F.lit(1)).alias("_f"))
    credits = director_credits(cat).groupBy("tconst", "nconst").agg(F.count(F.lit(1)).alias("_d"))
    return film_rows.join(credits, "tconst").select("tconst", "nconst", (F.col("_f") * F.col("_d")).alias("_pairs"))


def most_popular_directors(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Per director id, total votes over their rated films; every co-director
    receives the film's full vote count and repeated rows multiply.

    Votes are summed per title and director credits counted per (title,
    person) first, so the join carries counts, not rows.
    """
    cat = as_catalog(source, path)
    votes = cat.ratings.groupBy("tconst").agg(
        F.sum("numVotes").alias("_v"), F.count(F.lit(1)).alias("_r")
    )
    per_person = (
        _film_director_pairs(cat)
        .join(votes, "tconst")
        .groupBy("nconst")
        .agg(F.sum(F.col("_pairs") * F.col("_v")).alias("_v"))
    )
    names = cat.name_basics.groupBy("nconst", "primaryName").agg(F.count(F.lit(1)).alias("_k"))
    return (
        per_person.join(names, "nconst")
        .select("primaryName", (F.col("_v") * F.col("_k")).cast("bigint").alias("NumberOfReviews"))
        .orderBy(F.col("NumberOfReviews").desc())
    )


MOST_POPULAR_DIRECTORS_SQL = """
WITH d AS (
  SELECT tconst, unnest(string_split(directors, ',')) AS nconst FROM crew
)
SELECT nb.primaryName, CAST(sum(r.numVotes) AS BIGINT) AS NumberOfReviews
FROM title_basics tb
JOIN d ON d.tconst = tb.tconst
JOIN name_basics nb ON nb.nconst = d.nconst
JOIN ratings r ON r.tconst = tb.tconst
WHERE tb.titleType IN ('movie', 'tvMovie')
GROUP BY nb.nconst, nb.primaryName
ORDER BY NumberOfReviews DESC
"""


def directors_with_most_films(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Per director id, the number of films they are listed as directing, rated
    or not, with birth year.

    Counts (film row, list element, person row) pairs, so an id listed twice
    counts twice; one row per (id, name, birth year).
    """
    cat = as_catalog(source, path)
    per_person = _film_director_pairs(cat).groupBy("nconst").agg(F.sum("_pairs").alias("_pairs"))
    names = cat.name_basics.groupBy("nconst", "primaryName", "birthYear").agg(F.count(F.lit(1)).alias("_k"))
    return (
        per_person.join(names, "nconst")
        .select(
            F.col("primaryName").alias("DirectorName"),
            F.col("birthYear").alias("YearOfBirth"),
            (F.col("_pairs") * F.col("_k")).cast("bigint").alias("NumberOfFilms"),
        )
        .orderBy(F.col("NumberOfFilms").desc())
    )


DIRECTORS_WITH_MOST_FILMS_SQL = """
WITH d AS (
  SELECT tconst, unnest(string_split(directors, ',')) AS nconst FROM crew
)
SELECT nb.primaryName AS DirectorName, nb.birthYear AS YearOfBirth, count(*) AS NumberOfFilms
FROM title_basics tb
JOIN d ON d.tconst = tb.tconst
JOIN name_basics nb ON nb.nconst = d.nconst
WHERE tb.titleType IN ('movie', 'tvMovie')
GROUP BY nb.nconst, nb.primaryName, nb.birthYear
ORDER BY NumberOfFilms DESC
"""

"""Catalogue jobs built directly on the shared operators.

Each applies one operator from :mod:`marquee.operators` to a natural
question about the catalogue: first-billed credits, a person's usual
category, adult-flag cross-tabs, season means per series and directors who
keep working together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalog, as_catalog
from marquee.functions.lists import elements
from marquee.operators import aggregates, pairs
from marquee.operators.top import asc, first_per_group


def top_per_group(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Each title's first-billed credit: least ordering, then person id, then
    category."""
    cat = as_catalog(source, path)
    credits = cat.principals.select("tconst", "ordering", "nconst", "category")
    return first_per_group(credits, ["tconst"], [asc("ordering"), asc("nconst"), asc("category")])


TOP_PER_GROUP_SQL = """
SELECT tconst, ordering, nconst, category FROM (
  SELECT tconst, ordering, nconst, category,
         row_number() OVER (PARTITION BY tconst ORDER BY ordering, nconst, category) AS rn
  FROM principals) t
WHERE rn = 1
"""


def mode_per_group(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Each person's commonest credit category (exact text), ties to the least
    category, with the number of rows in it."""
    cat = as_catalog(source, path)
    return aggregates.mode_per_group(cat.principals, "nconst", "category", "credits")


MODE_PER_GROUP_SQL = """
SELECT nconst, category, credits FROM (
  SELECT nconst, category, count(*) AS credits,
         row_number() OVER (PARTITION BY nconst ORDER BY count(*) DESC, category ASC) AS rn
  FROM principals GROUP BY nconst, category) t
WHERE rn = 1
"""


def pivot_counts(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Title rows per title type, split into columns by the adult flag values
    0 and 1; other flag values count in no column, empty cells are NULL."""
    cat = as_catalog(source, path)
    return aggregates.pivot_counts(cat.title_basics, "titleType", "isAdult", [0, 1])


PIVOT_COUNTS_SQL = """
SELECT titleType,
       nullif(count(*) FILTER (WHERE isAdult = 0), 0) AS "0",
       nullif(count(*) FILTER (WHERE isAdult = 1), 0) AS "1"
FROM title_basics GROUP BY titleType
"""


def mean_of_group_means(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Per series: the mean over its seasons of the mean episode number,
    rounded half up to one decimal, and the count of numbered episodes."""
    cat = as_catalog(source, path)
    return aggregates.mean_of_group_means(cat.episode, ["parentTconst"], ["seasonNumber"], "episodeNumber")


MEAN_OF_GROUP_MEANS_SQL = """
WITH s AS (
  SELECT parentTconst, seasonNumber, avg(episodeNumber) AS m, count(episodeNumber) AS c
  FROM episode GROUP BY parentTconst, seasonNumber
)
SELECT parentTconst, floor(avg(m) * 10 + 0.5 + 1e-9) / 10 AS averageEpisodes,
       CAST(sum(c) AS BIGINT) AS numberOfEpisodes
FROM s GROUP BY parentTconst
"""


def cooccurrence_pairs(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Director ids listed together on more than one title (``\\N`` ignored),
    with the number of distinct shared titles."""
    cat = as_catalog(source, path)
    links = cat.crew.select("tconst", F.explode(elements("directors")).alias("nconst"))
    return pairs.cooccurrence_pairs(links, "tconst", "nconst", 2, ("person1", "person2", "titles"))


COOCCURRENCE_PAIRS_SQL = r"""
WITH d AS (
  SELECT DISTINCT tconst, nconst FROM (
    SELECT tconst, unnest(string_split(directors, ',')) AS nconst FROM crew) t
  WHERE nconst <> '\N'
)
SELECT a.nconst AS person1, b.nconst AS person2, count(*) AS titles
FROM d a JOIN d b ON a.tconst = b.tconst AND a.nconst < b.nconst
GROUP BY a.nconst, b.nconst HAVING count(*) > 1
"""

"""Careers, series and collaboration networks of people."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.catalog import Catalog, as_catalog
from marquee.functions.lists import elements
from marquee.functions.numeric import exact_mean, tenths
from marquee.operators.pairs import pairs_within, pairs_within_bands, size_band
from marquee.operators.top import asc, desc, first_per_group
from marquee.plans.views import performer_credits
from marquee.sources.workspace import written


def person_career_span(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Per person id in the credits: credit rows, distinct titles, and the first
    and last start year of the titles credited (NULL when none is known).

    Credits are counted per (person, title) and years reduced per title
    before the join, so a busy person costs one row per title.
    """
    cat = as_catalog(source, path)
    credits = cat.principals.groupBy("nconst", "tconst").agg(F.count(F.lit(1)).alias("_c"))
    years = cat.title_basics.groupBy("tconst").agg(F.min("startYear").alias("_lo"), F.max("startYear").alias("_hi"))
    return (
        credits.join(years, "tconst", "left")
        .groupBy("nconst")
        .agg(
            F.sum("_c").alias("credits"),
            F.count(F.lit(1)).alias("titles"),
            F.min("_lo").alias("first_year"),
            F.max("_hi").alias("last_year"),
        )
    )


PERSON_CAREER_SPAN_SQL = """
SELECT p.nconst, count(*) AS credits, count(DISTINCT p.tconst) AS titles,
       min(y.lo) AS first_year, max(y.hi) AS last_year
FROM principals p
LEFT JOIN (SELECT tconst, min(startYear) AS lo, max(startYear) AS hi FROM title_basics GROUP BY tconst) y
  ON y.tconst = p.tconst
GROUP BY p.nconst
"""


def series_summary(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Per series: distinct episodes, distinct seasons, the span of its
    episodes' start years and the number of rated episodes."""
    cat = as_catalog(source, path)
    info = cat.title_basics.groupBy("tconst").agg(F.min("startYear").alias("_lo"), F.max("startYear").alias("_hi"))
    rated = cat.ratings.select("tconst").distinct().withColumn("_rated", F.lit(True))
    eps = cat.episode.select("parentTconst", "tconst", "seasonNumber")
    return (
        eps.join(info, "tconst", "left")
        .join(rated, "tconst", "left")
        .groupBy("parentTconst")
        .agg(
            F.count_distinct("tconst").alias("episodes"),
            F.count_distinct("seasonNumber").alias("seasons"),
            F.min("_lo").alias("first_year"),
            F.max("_hi").alias("last_year"),
            F.count_distinct(F.when(F.col("_rated"), F.col("tconst"))).alias("rated_episodes"),
        )
    )


SERIES_SUMMARY_SQL = """
SELECT e.parentTconst, count(DISTINCT e.tconst) AS episodes, count(DISTINCT e.seasonNumber) AS seasons,
       min(tb.startYear) AS first_year, max(tb.startYear) AS last_year,
       count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM ratings r WHERE r.tconst = e.tconst) THEN e.tconst END)
         AS rated_episodes
FROM episode e LEFT JOIN title_basics tb ON tb.tconst = e.tconst
GROUP BY e.parentTconst
"""


def season_episode_gaps(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Seasons whose episode numbering has holes between 1 and the highest."""
    cat = as_catalog(source, path)
    eps = cat.episode.where(
        F.col("parentTconst").isNotNull() & F.col("seasonNumber").isNotNull() & F.col("episodeNumber").isNotNull()
    )
    numbers = eps.select("parentTconst", "seasonNumber", "episodeNumber").distinct()
    counted = numbers.groupBy("parentTconst", "seasonNumber").agg(
        F.max("episodeNumber").alias("max_episode"),
        F.count(F.when(F.col("episodeNumber") >= 1, 1)).alias("numbered"),
    )
    return counted.select(
        "parentTconst",
        "seasonNumber",
        "max_episode",
        "numbered",
        (F.col("max_episode") - F.col("numbered")).cast("bigint").alias("missing"),
    ).where(F.col("missing") > 0)


SEASON_EPISODE_GAPS_SQL = """
SELECT parentTconst, seasonNumber, max(episodeNumber) AS max_episode,
       count(DISTINCT episodeNumber) FILTER (WHERE episodeNumber >= 1) AS numbered,
       CAST(max(episodeNumber) - count(DISTINCT episodeNumber) FILTER (WHERE episodeNumber >= 1) AS BIGINT) AS missing
FROM episode
WHERE parentTconst IS NOT NULL AND seasonNumber IS NOT NULL AND episodeNumber IS NOT NULL
GROUP BY parentTconst, seasonNumber
HAVING max(episodeNumber) - count(DISTINCT episodeNumber) FILTER (WHERE episodeNumber >= 1) > 0
"""


def season_rating_trend(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Per series season: mean episode rating, the previous season's mean and
    the change between them."""
    cat = as_catalog(source, path)
    eps = cat.episode.where(F.col("seasonNumber").isNotNull()).select("parentTconst", "seasonNumber", "tconst").distinct()
    rating = (
        cat.ratings.where(F.col("averageRating").isNotNull())
        .groupBy("tconst")
        .agg(exact_mean(F.sum(tenths("averageRating")), F.count(F.lit(1))).alias("_r"))
    )
    seasons = eps.join(rating, "tconst").groupBy("parentTconst", "seasonNumber").agg(
        F.count(F.lit(1)).alias("episodes"), F.avg("_r").alias("mean_rating")
    )
    by_season = Window.partitionBy("parentTconst").orderBy("seasonNumber")
    prev = F.lag("mean_rating").over(by_season)
    return seasons.select(
        "parentTconst",
        "seasonNumber",
        "episodes",
        "mean_rating",
        prev.alias("prev_rating"),
        (F.col("mean_rating") - prev).alias("change"),
    )


SEASON_RATING_TREND_SQL = """
WITH e AS (SELECT DISTINCT parentTconst, seasonNumber, tconst FROM episode WHERE seasonNumber IS NOT NULL),
r AS (SELECT tconst, avg(averageRating) AS rating FROM ratings WHERE averageRating IS NOT NULL GROUP BY tconst),
s AS (SELECT e.parentTconst, e.seasonNumber, count(*) AS episodes, avg(r.rating) AS mean_rating
      FROM e JOIN r ON r.tconst = e.tconst GROUP BY ALL)
SELECT parentTconst, seasonNumber, episodes, mean_rating,
       lag(mean_rating) OVER (PARTITION BY parentTconst ORDER BY seasonNumber) AS prev_rating,
       mean_rating - lag(mean_rating) OVER (PARTITION BY parentTconst ORDER BY seasonNumber) AS change
FROM s
"""


def series_top_episode(
    source: Catalog | SparkSession, path: str | None = None, min_votes: int = 100
) -> DataFrame:
    """Each series' best-rated episode among those with at least ``min_votes``
    votes; ties to more votes, then the lesser episode id."""
    cat = as_catalog(source, path)
    rated = cat.ratings.where(F.col("averageRating").isNotNull() & (F.col("numVotes") >= min_votes))
    per_episode = first_per_group(rated, ["tconst"], [desc("numVotes"), desc("averageRating")])
    eps = cat.episode.select("parentTconst", "tconst").distinct().join(per_episode, "tconst")
    return first_per_group(
        eps, ["parentTconst"], [desc("averageRating"), desc("numVotes"), asc("tconst")],
        ["tconst", "averageRating", "numVotes"],
    )


SERIES_TOP_EPISODE_SQL = """
WITH r AS (
  SELECT tconst, averageRating, numVotes FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY numVotes DESC, averageRating DESC) AS rn
    FROM ratings WHERE averageRating IS NOT NULL AND numVotes >= 100) t WHERE rn = 1
), e AS (SELECT DISTINCT parentTconst, tconst FROM episode)
SELECT parentTconst, tconst, averageRating, numVotes FROM (
  SELECT e.parentTconst, e.tconst, r.averageRating, r.numVotes,
         row_number() OVER (PARTITION BY e.parentTconst
                            ORDER BY r.averageRating DESC, r.numVotes DESC, e.tconst ASC) AS rn
  FROM e JOIN r ON r.tconst = e.tconst) t
WHERE rn = 1
"""


def performer_main_series(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """For each performer, the series on whose episodes they are credited most
    (distinct episodes), ties to the lesser series id."""
    cat = as_catalog(source, path)
    credits = performer_credits(cat).select("nconst", "tconst").distinct()
    parents = cat.episode.select("tconst", "parentTconst").distinct()
    counts = credits.join(parents, "tconst").groupBy("nconst", "parentTconst").agg(
        F.count(F.lit(1)).alias("episodes")
    )
    best = first_per_group(counts, ["nconst"], [desc("episodes"), asc("parentTconst")], ["parentTconst", "episodes"])
    return best.select("nconst", F.col("parentTconst").alias("series"), "episodes")


PERFORMER_MAIN_SERIES_SQL = """
WITH c AS (SELECT DISTINCT nconst, tconst FROM principals WHERE category IN ('actor', 'actress')),
e AS (SELECT DISTINCT tconst, parentTconst FROM episode),
n AS (SELECT c.nconst, e.parentTconst, count(*) AS episodes FROM c JOIN e ON e.tconst = c.tconst GROUP BY ALL)
SELECT nconst, parentTconst AS series, episodes FROM (
  SELECT *, row_number() OVER (PARTITION BY nconst ORDER BY episodes DESC, parentTconst ASC) AS rn FROM n) t
WHERE rn = 1
"""


def director_actor_pairs(
    source: Catalog | SparkSession, path: str | None = None, min_titles: int = 2
) -> DataFrame:
    """(director, performer) pairs of different people who shared at least
    ``min_titles`` titles: director listed in crew, performer credited.

    People on fewer than ``min_titles`` titles in their role cannot qualify
    and are dropped before the join.  The ids to keep are written first, so that
    Spark can split the busiest person's rows among tasks.
    """
    cat = as_catalog(source, path)
    directors = cat.crew.select("tconst", F.explode(elements("directors")).alias("director")).distinct()
    performers = performer_credits(cat).select("tconst", F.col("nconst").alias("performer")).distinct()

    def frequent(df: DataFrame, who: str) -> DataFrame:
        keep = df.groupBy(who).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_titles).select(who)
        return df.join(written(keep, f"frequent-{who}s"), who, "left_semi")

    return (
        frequent(directors, "director")
        .join(frequent(performers, "performer"), "tconst")
        .where(F.col("director") != F.col("performer"))
        .groupBy("director", "performer")
        .agg(F.count(F.lit(1)).alias("titles"))
        .where(F.col("titles") >= min_titles)
    )


DIRECTOR_ACTOR_PAIRS_SQL = r"""
WITH d AS (SELECT DISTINCT tconst, director FROM (
  SELECT tconst, unnest(string_split(directors, ',')) AS director FROM crew) t WHERE director <> '\N'),
p AS (SELECT DISTINCT tconst, nconst AS performer FROM principals WHERE category IN ('actor', 'actress'))
SELECT d.director, p.performer, count(*) AS titles
FROM d JOIN p ON p.tconst = d.tconst AND p.performer <> d.director
GROUP BY ALL HAVING count(*) >= 2
"""


def similar_performers(
    source: Catalog | SparkSession, path: str | None = None, min_jaccard: float = 0.5, min_shared: int = 2
) -> DataFrame:
    """Performer pairs whose title sets have Jaccard similarity at least
    ``min_jaccard`` and at least ``min_shared`` shared titles.

    Jaccard at least t needs the smaller set to hold at least t times the
    larger one, so two people whose sizes (bands of powers of two) are more
    than ``ceil(log2(1 / t))`` bands apart are never paired: a busy
    performer meets only co-stars of comparable size instead of every
    co-star.  People with fewer than ``min_shared`` titles never enter the
    pairing, and the exact size ratio is checked as soon as a pair forms.
    """
    cat = as_catalog(source, path)
    credits = performer_credits(cat).select("tconst", "nconst").distinct()
    sizes = credits.groupBy("nconst").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_shared)
    # Written first: beside an aggregate on the same key, Spark can't split the busiest performer.
    sized = credits.join(written(sizes, "title-counts"), "nconst")
    if 0 < min_jaccard <= 1:
        reach = math.ceil(math.log2(1 / min_jaccard))
        banded = sized.withColumn("_band", size_band("size"))
        pairs = pairs_within_bands(banded, "tconst", "nconst", "_band", reach, ["size"])
    else:
        pairs = pairs_within(sized, "tconst", "nconst", ["size"])
    pairs = pairs.where(F.least("size_l", "size_r") >= F.lit(min_jaccard) * F.greatest("size_l", "size_r"))
    shared = pairs.groupBy(
        F.col("nconst_l").alias("person1"), F.col("nconst_r").alias("person2"), "size_l", "size_r"
    ).agg(F.count(F.lit(1)).alias("shared"))
    jaccard = F.col("shared") / (F.col("size_l") + F.col("size_r") - F.col("shared"))
    return shared.where(F.col("shared") >= min_shared).select(
        "person1", "person2", "shared", jaccard.alias("jaccard")
    ).where(F.col("jaccard") >= min_jaccard)


SIMILAR_PERFORMERS_SQL = """
WITH c AS (SELECT DISTINCT tconst, nconst FROM principals WHERE category IN ('actor', 'actress')),
s AS (SELECT nconst, count(*) AS size FROM c GROUP BY nconst),
p AS (SELECT a.nconst AS person1, b.nconst AS person2, count(*) AS shared
      FROM c a JOIN c b ON a.tconst = b.tconst AND a.nconst < b.nconst GROUP BY ALL HAVING count(*) >= 2)
SELECT p.person1, p.person2, p.shared, p.shared / (s1.size + s2.size - p.shared) AS jaccard
FROM p JOIN s s1 ON s1.nconst = p.person1 JOIN s s2 ON s2.nconst = p.person2
WHERE p.shared / (s1.size + s2.size - p.shared) >= 0.5
"""

"""Series reports: episodes, seasons and their ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalog, as_catalog
from marquee.functions.numeric import round_half_up


def _season_mean(total: str, count: str) -> F.Column:
    """Exact season mean as a decimal with 18 fractional digits (NULL if empty)."""
    return F.when(F.col(count) > 0, F.col(total).cast("decimal(20,0)") / F.col(count).cast("decimal(20,0)"))


def average_episodes_per_rating(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Per series rating value: the mean over (series, season) of the mean
    episode number, rounded half up to one decimal, and the total count of
    numbered episodes.

    Episode numbers are averaged, so a season numbered 1 to 10 gives 5.5.
    Title, episode and rating rows multiply; a multiplicity scales the counts
    but not the means, so episodes are aggregated per (series, season) and
    titles per (series, rating) before the two meet.
    """
    cat = as_catalog(source, path)
    seasons = cat.episode.groupBy("parentTconst", "seasonNumber").agg(
        F.sum(F.col("episodeNumber").cast("bigint")).alias("_s"), F.count("episodeNumber").alias("_c")
    )
    rated = (
        cat.title_basics.select("tconst")
        .join(cat.ratings.select("tconst", "averageRating"), "tconst")
        .groupBy("tconst", "averageRating")
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    step1 = rated.join(seasons, rated["tconst"] == seasons["parentTconst"]).select(
        "averageRating", _season_mean("_s", "_c").alias("_mean"), (F.col("_c") * F.col("_m")).alias("_n")
    )
    return (
        step1.groupBy("averageRating")
        .agg(F.avg("_mean").alias("_avg"), F.sum("_n").cast("bigint").alias("numberOfEpisodes"))
        .select(
            F.col("averageRating").alias("rating"),
            round_half_up(F.col("_avg").cast("double"), 1).alias("averageEpisodes"),
            "numberOfEpisodes",
        )
        .orderBy(F.col("rating").desc_nulls_last())
    )


AVERAGE_EPISODES_PER_RATING_SQL = """
WITH s AS (
  SELECT r.averageRating, tb.tconst, e.seasonNumber,
         avg(e.episodeNumber) AS m, count(e.episodeNumber) AS c
  FROM title_basics tb
  JOIN episode e ON e.parentTconst = tb.tconst
  JOIN ratings r ON r.tconst = tb.tconst
  GROUP BY r.averageRating, tb.tconst, e.seasonNumber
)
SELECT averageRating AS rating, floor(avg(m) * 10 + 0.5 + 1e-9) / 10 AS averageEpisodes,
       CAST(sum(c) AS BIGINT) AS numberOfEpisodes
FROM s GROUP BY averageRating ORDER BY rating DESC NULLS LAST
"""

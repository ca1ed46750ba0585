"""Approximate answers with stated error bounds, each from one aggregation pass."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalog, as_catalog
from marquee.functions.lists import elements
from marquee.plans.views import performer_credits
from marquee.sources.workspace import checkpoint_root


def votes_quantiles_approx(
    source: Catalog | SparkSession, path: str | None = None, accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of votes per title type.

    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error at most ``n / accuracy``; the pair count is exact.
    """
    cat = as_catalog(source, path)
    pairs = cat.title_basics.select("tconst", "titleType").join(
        cat.ratings.where(F.col("numVotes").isNotNull()).select("tconst", "numVotes"), "tconst"
    )
    q = F.percentile_approx("numVotes", [0.5, 0.9, 0.99], accuracy)
    return pairs.groupBy("titleType").agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q")).select(
        "titleType",
        "pairs",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def distinct_performers_per_genre_approx(
    source: Catalog | SparkSession, path: str | None = None, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct performers per genre with HyperLogLog++ sketches
    (relative standard deviation ``rsd``), merged across partitions."""
    cat = as_catalog(source, path)
    credits = performer_credits(cat).select("tconst", "nconst")
    genres = cat.title_basics.select("tconst", F.explode(elements("genres")).alias("genre"))
    return (
        credits.join(genres, "tconst")
        .groupBy("genre")
        .agg(F.approx_count_distinct("nconst", rsd).alias("performers"))
    )


DISTINCT_PERFORMERS_PER_GENRE_EXACT_SQL = r"""
SELECT g.genre, count(DISTINCT p.nconst) AS performers
FROM principals p JOIN (
  SELECT tconst, unnest(string_split(genres, ',')) AS genre FROM title_basics) g ON g.tconst = p.tconst
WHERE p.category IN ('actor', 'actress') AND g.genre <> '\N'
GROUP BY g.genre
"""


MERGED_ROWS = 500_000
"""At least so many rows are counted before their counts are added up."""


def added(counts: list[pd.Series]) -> pd.Series:
    """The sum of several counts by value."""
    every = pd.concat(counts)
    return every.groupby(every.index, sort=False).sum()


def _local_heavy_hitters(column: str, error: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per partition: the values holding at least ``error`` of its rows, with
    their counts, and one total row carrying the partition's row count."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        waiting: list[pd.Series] = []
        rows = merged = 0
        for batch in batches:
            waiting.append(batch[column].value_counts())
            rows += len(batch)
            # Merged only when as much waits as is there, so that each value is moved a few times.
            if rows - merged > max(len(counts), MERGED_ROWS):
                counts, waiting, merged = added([counts, *waiting]), [], rows
        if rows:
            counts = added([counts, *waiting])
            heavy = counts[counts >= error * rows]
            yield pd.DataFrame(
                {column: heavy.index.astype(object), "credits": heavy.to_numpy(dtype="int64"), "rows": 0, "total": False}
            )
        yield pd.DataFrame({column: [None], "credits": [0], "rows": [rows], "total": [True]})

    return run


def frequent_credited_people_approx(
    source: Catalog | SparkSession, path: str | None = None, min_share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """People holding at least ``min_share`` of all credit rows, found in one
    pass with estimates within ``error`` of the row count.

    Each partition counts its own rows and keeps only the people holding at
    least ``error`` of them, at most ``1 / error`` per partition, plus its row
    count; only those few rows are shuffled.  A person with ``min_share`` of
    all rows holds at least that share of some partition, so is kept there.
    A person's estimate is the sum of its kept counts: never above the true
    count, and below it by less than ``error`` of each partition, so by less
    than ``error * N`` in all.  Reporting estimates of at least
    ``(min_share - error) * N`` therefore includes everyone at ``min_share``
    and no one below ``min_share - error``.  The small per-partition result is
    checkpointed, so the credits are read once.
    """
    cat = as_catalog(source, path)
    checkpoint_root(cat.spark)
    schema = "nconst string, credits long, rows long, total boolean"
    local = cat.principals.select("nconst").mapInPandas(_local_heavy_hitters("nconst", error), schema).checkpoint()
    total = local.where(F.col("total")).agg(F.sum("rows")).first()[0] or 0
    estimates = local.where(~F.col("total")).groupBy("nconst").agg(F.sum("credits").alias("credits"))
    return estimates.where(F.col("credits") >= F.lit((min_share - error) * total))


FREQUENT_CREDITED_PEOPLE_EXACT_SQL = """
SELECT nconst, count(*) AS credits, count(*) / (SELECT count(*) FROM principals) AS share
FROM principals GROUP BY nconst
"""

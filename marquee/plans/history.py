"""The full rating history: every rating of a title with the period in which it was valid.

The history is a stored table that the change feed keeps extending.  A change usually ends
a title's latest period and begins a new one.  A late change falls into a stored period and
splits it.  Only buckets of titles that the feed names are rewritten, and within them only
those titles' periods are worked out again.

A change that repeats the values before it starts no period of its own.  It is stored all
the same, as a hidden row: a late change may come between the two, and then it counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalog, as_catalog
from marquee.operators.sequence import with_neighbour
from marquee.operators.top import desc, first_per_group
from marquee.sources import versions
from marquee.sources.workspace import work_dir, written

HISTORY_COLUMNS = ("tconst", "valid_from", "valid_to", "averageRating", "numVotes")
STORED = (
    "tconst string, valid_from timestamp, valid_to timestamp, averageRating double, numVotes int, "
    "changeId bigint, hidden boolean"
)
PERIODS = "periods"
CHUNK_DAYS = 7
"""A title's states are put in order week by week, so that no task sorts a whole title."""


def with_periods(states: DataFrame) -> DataFrame:
    """Stored rows for whole titles' states: (tconst, valid_from, averageRating, numVotes,
    changeId), one per title and time, where a NULL time stands before all others."""
    chunk = CHUNK_DAYS * 86_400_000_000
    placed = states.withColumn("_at", F.coalesce(F.unix_micros("valid_from"), F.lit(-(1 << 62))))
    rating = F.struct("averageRating", "numVotes")
    placed = with_neighbour(placed, "tconst", "_at", rating, "_before", chunk)
    repeats = F.col("_before").isNotNull() & F.col("_before").eqNullSafe(rating)
    placed = placed.withColumn("hidden", repeats).drop("_before")
    shown = with_neighbour(placed.where("NOT hidden"), "tconst", "_at", F.col("valid_from"), "valid_to", chunk, ahead=True)
    hidden = placed.where("hidden").withColumn("valid_to", F.lit(None).cast("timestamp"))
    return shown.unionByName(hidden).select(*HISTORY_COLUMNS, "changeId", "hidden")


def start_history(ratings: DataFrame, store: str, buckets: int = 16) -> int:
    """Commit a history in which each title has its ratings row, valid since ever."""
    first = first_per_group(ratings, ["tconst"], [desc("numVotes"), desc("averageRating")])
    nothing = {c: F.lit(None).cast(t) for c, t in (("valid_from", "timestamp"), ("valid_to", "timestamp"), ("changeId", "bigint"))}
    rows = first.withColumns(nothing | {"hidden": F.lit(False)}).select(*HISTORY_COLUMNS, "changeId", "hidden")
    new = versions.write_buckets(rows, "tconst", buckets, range(buckets), versions.new_run(store), PERIODS)
    versions.commit(ratings.sparkSession, store, 0, new)
    return 0


def extend_history(changes: DataFrame, store: str) -> int:
    """Bring the stored history up to date with ``changes`` in any order and return its
    version.  Changes that it holds already alter nothing and make no new version."""
    spark = changes.sparkSession
    version, folders = versions.current_version(spark, store)
    buckets = versions.bucket_count(folders, PERIODS)
    states = first_per_group(changes, ["tconst", "changedAt"], [desc("changeId")], ["averageRating", "numVotes", "changeId"])
    states = states.withColumnRenamed("changedAt", "valid_from")
    known = versions.read_buckets(spark, folders, PERIODS, STORED).where("changeId IS NOT NULL")
    known = known.select("tconst", "valid_from", F.col("changeId").alias("_known"))
    new = states.join(known, ["tconst", "valid_from"], "left").where("_known IS NULL OR changeId > _known").drop("_known")
    new = written(new, "new-states")
    touched = [r[0] for r in new.select(versions.bucket_of("tconst", buckets)).distinct().collect()]  # buckets at most
    if not touched:
        return version

    titles = written(new.select("tconst").distinct(), "changed-titles")
    stored = versions.read_buckets(spark, folders, PERIODS, STORED, touched)
    old = stored.join(titles, "tconst", "left_semi").drop("valid_to", "hidden")
    both = first_per_group(old.unionByName(new), ["tconst", "valid_from"], [desc("changeId")])
    rows = with_periods(both).unionByName(stored.join(titles, "tconst", "left_anti"))
    rewritten = versions.write_buckets(rows, "tconst", buckets, touched, versions.new_run(store), PERIODS)
    versions.commit(spark, store, version + 1, folders | rewritten)
    return version + 1


def read_history(spark: SparkSession, store: str, as_of: int | None = None) -> DataFrame:
    """The periods of the store's newest version, or of an earlier one."""
    state = versions.current_version(spark, store, as_of)
    if state is None:
        raise ValueError(f"no rating history of that version under {store}")
    return versions.read_buckets(spark, state[1], PERIODS, STORED).where("NOT hidden").select(*HISTORY_COLUMNS)


def ratings_history(source: Catalog | SparkSession, path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Every rating of every title with its period, for reports as of any date.

    ``valid_from`` is NULL for the rating a title had before its first change, ``valid_to``
    for the one it has now.  ``out_dir`` is the store; an empty one starts from the ratings
    table.
    """
    cat = as_catalog(source, path)
    store = (out_dir or work_dir(cat.spark, "ratings_history")).rstrip("/")
    if versions.current_version(cat.spark, store) is None:
        start_history(cat.ratings, store)
    extend_history(cat.rating_changes, store)
    return read_history(cat.spark, store)


RATINGS_HISTORY_SQL = """
WITH states AS (
  SELECT tconst, NULL::TIMESTAMPTZ AS valid_from, averageRating, numVotes FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY numVotes DESC NULLS LAST, averageRating DESC NULLS LAST) AS rn
    FROM ratings) r WHERE rn = 1
  UNION ALL
  SELECT tconst, changedAt, averageRating, numVotes FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst, changedAt ORDER BY changeId DESC) AS rn
    FROM rating_changes) c WHERE rn = 1),
compared AS (
  SELECT *, row_number() OVER w > 1 AND lag(averageRating) OVER w IS NOT DISTINCT FROM averageRating
            AND lag(numVotes) OVER w IS NOT DISTINCT FROM numVotes AS repeats
  FROM states WINDOW w AS (PARTITION BY tconst ORDER BY valid_from NULLS FIRST))
SELECT tconst, valid_from, lead(valid_from) OVER (PARTITION BY tconst ORDER BY valid_from NULLS FIRST) AS valid_to,
       averageRating, numVotes
FROM compared WHERE NOT repeats
"""

"""Alerts on ratings that jump, raised as the changes arrive.

A file stream hands on the change feed in arrival order.  Each title's newest change so far
is stored beside the alerts, and every arriving change is held against it.  Both go to
tables with one partition for each batch of the stream, and a batch that is repeated after
a stop overwrites its own, so no alert is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.operators.top import desc, first_per_group
from marquee.streaming.feeds import change_stream, latest_per_key, log_sink, run_to_end, sink_folders

JUMP = 1.95
"""Ratings have one decimal, so this parts jumps of 2.0 from those of 1.9."""

ALERTS = "changeId bigint, tconst string, changedAt timestamp, previous_rating double, new_rating double"
NEWEST = "tconst string, changedAt timestamp, changeId bigint, averageRating double"


def jumps(arrived: DataFrame, newest: DataFrame, base: DataFrame) -> DataFrame:
    """The alerts among newly arrived changes, given each title's ``newest`` change before
    them and the rating in ``base`` that it had before its first change.

    A change no newer than one already seen, be it late or a copy, alters nothing.
    """
    change = F.struct("changedAt", "changeId", "averageRating").alias("change")
    known = newest.select("tconst", F.lit(None).cast("timestamp").alias("loadedAt"), change, F.lit(False).alias("new"))
    rows = known.unionByName(arrived.select("tconst", "loadedAt", change, F.lit(True).alias("new")))
    earlier = Window.partitionBy("tconst").orderBy("new", "loadedAt", "change.changeId").rowsBetween(Window.unboundedPreceding, -1)
    held = rows.withColumn("seen", F.max("change").over(earlier)).where("new").join(base, "tconst", "left")
    newer = "seen IS NULL OR (change.changedAt, change.changeId) > (seen.changedAt, seen.changeId)"
    moved = held.where(newer).select(
        "change.changeId",
        "tconst",
        "change.changedAt",
        F.coalesce("seen.averageRating", "base").alias("previous_rating"),
        F.col("change.averageRating").alias("new_rating"),
    )
    return moved.where(F.abs(F.col("new_rating") - F.col("previous_rating")) > JUMP)


def rating_jump_alerts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One row for every arriving change that moves its title's current rating by two points
    or more.

    Before its first change a title has the rating of its most-voted row in ``ratings``,
    if any.  Changes without a rating are ignored.
    """
    table, checkpoint = sink_folders(spark, out_dir, "rating_jump_alerts")
    seen = f"{table}-newest"
    write_alerts, write_newest = log_sink(table), log_sink(seen)
    rated = Catalog.from_parquet(spark, folder).ratings.where("averageRating IS NOT NULL")
    base = first_per_group(rated, ["tconst"], [desc("numVotes"), desc("averageRating")], ["averageRating"])
    base = base.withColumnRenamed("averageRating", "base")

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        newest = session.createDataFrame([], NEWEST)
        if batch_id > 0:
            log = session.read.schema(f"{NEWEST}, batch bigint").parquet(seen)
            newest = latest_per_key(log.where(F.col("batch") < batch_id), ["tconst"])
        write_alerts(jumps(batch, newest, base), batch_id)
        touched = newest.join(batch.select("tconst").distinct(), "tconst", "left_semi")
        changes = touched.unionByName(batch.select(touched.columns)).groupBy("tconst")
        changes = changes.agg(F.max(F.struct("changedAt", "changeId", "averageRating")).alias("change"))
        write_newest(changes.select("tconst", "change.*"), batch_id)

    changes = change_stream(spark, folder).where("averageRating IS NOT NULL")
    run_to_end(spark, changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(raise_alerts), "rating_jump_alerts")
    return spark.read.schema(ALERTS).parquet(table).drop("batch")


RATING_JUMP_ALERTS_SQL = """
WITH changes AS (SELECT DISTINCT * FROM rating_changes WHERE averageRating IS NOT NULL),
base AS (
  SELECT tconst, averageRating AS base FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY numVotes DESC NULLS LAST, averageRating DESC) AS rn
    FROM ratings WHERE averageRating IS NOT NULL) r WHERE rn = 1),
arrived AS (
  SELECT *, max((changedAt, changeId)) OVER (PARTITION BY tconst ORDER BY loadedAt, changeId
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM changes),
moved AS (
  SELECT a.*, coalesce(lag(averageRating) OVER (PARTITION BY a.tconst ORDER BY loadedAt, changeId), base) AS before
  FROM arrived a LEFT JOIN base b ON a.tconst = b.tconst WHERE seen IS NULL OR (changedAt, changeId) > seen)
SELECT changeId, tconst, changedAt, before AS previous_rating, averageRating AS new_rating
FROM moved WHERE abs(averageRating - before) > 1.95
"""

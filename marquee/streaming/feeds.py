"""Streaming jobs over the rating change feed and the credits table.

Every job reads its table as a file stream, keeps its progress in a
checkpoint folder and writes through a sink whose commits are tied to that
checkpoint, so a stop and restart neither repeats nor loses input.  Jobs run
with an ``availableNow`` trigger: they process everything present and stop,
and the next run resumes from the checkpoint.

A change id may be delivered twice as an identical copy.  Copies share their
change time, so deduplication within a watermark on the change time keeps
the state bounded.  Late rows arrive up to 72 hours after their change time,
so watermarks allow 73 hours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.catalog import PRINCIPALS, RATING_CHANGES
from marquee.functions.lists import elements
from marquee.plans.views import PERFORMER_CATEGORIES
from marquee.sources.workspace import work_dir

LATENESS = "73 hours"
"""Watermark delay: changes arrive at most 72 hours after their change time."""

STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # A commit then writes the changes alone instead of copying the store's files.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting a store's rows would look up every key before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

PARTITIONS = "spark.sql.shuffle.partitions"


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def table_stream(spark: SparkSession, folder: str, table: str, schema) -> DataFrame:
    """``<folder>/<table>.parquet`` read as a stream, all new files in one batch.

    Files written together have no certain order.  Read one after the other, a newer one
    could move the watermark past the rows of an older one, which would then be lost.
    Every batch also has a fixed cost, which would grow with the number of files.

    When the table is a folder, new part files appended to it are new input;
    when it is a single file, the stream watches ``folder`` for that name.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.format("parquet").schema(schema)
    if _is_folder(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").load(folder)


def change_stream(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, folder, "rating_changes", RATING_CHANGES)


def state_partitions(spark: SparkSession) -> int:
    """Into how many parts a new stream's state is cut: two for each core at most.

    Each part is a store of its own with a fixed cost in every batch.  All stores of an
    executor share one bounded write buffer, and many stores fill it with their least
    sizes alone, so that writers stall.
    """
    return min(int(spark.conf.get(PARTITIONS)), 2 * spark.sparkContext.defaultParallelism)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within this block keep their state in RocksDB, in bounded memory,
    since a first batch may hold years of changes."""
    settings = STATE | {PARTITIONS: str(state_partitions(spark))}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_to_end(spark: SparkSession, writer, name: str) -> None:
    """Run a stream of ``spark`` over all that is there.  The active session may be another
    one: writing a batch by a function leaves that batch's own session active."""
    with state_on_disk(spark):
        query = writer.trigger(availableNow=True).queryName(name).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def sink_folders(spark: SparkSession, out_dir: str | None, name: str) -> tuple[str, str]:
    base = (out_dir or work_dir(spark, name)).rstrip("/")
    return f"{base}/table", f"{base}/_checkpoint"


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """Each change id once; state is dropped 73 hours behind the newest change."""
    return changes.withWatermark("changedAt", LATENESS).dropDuplicatesWithinWatermark(["changeId"])


def rating_changes_dedup(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed into an append-only table holding each change id once.

    The Parquet file sink commits each micro-batch in its own log, keyed by
    the checkpoint's batch ids, so a restarted job neither emits a change
    twice nor skips one.  Returns the table read back.
    """
    table, checkpoint = sink_folders(spark, out_dir, "rating_changes_dedup")
    deduped = dedupe_changes(change_stream(spark, folder))
    run_to_end(
        spark,
        deduped.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option(
            "path", table
        ),
        "rating_changes_dedup",
    )
    return spark.read.schema(RATING_CHANGES).parquet(table)


def _hourly(changes: DataFrame) -> DataFrame:
    """Changes, distinct titles and mean rating per one-hour window.

    Two chained window aggregates: per (hour, title), then per hour.  State
    is kept per (hour, title) pair, spread over tasks by title, so no hour
    ever holds its set of titles in one place; the second level only adds
    the pairs' partial counts and sums.
    """
    per_title = changes.groupBy(F.window("changedAt", "1 hour").alias("_w"), "tconst").agg(
        F.count(F.lit(1)).alias("_c"),
        F.sum("averageRating").alias("_s"),
        F.count("averageRating").alias("_n"),
    )
    per_hour = per_title.groupBy(F.window(F.window_time("_w"), "1 hour").alias("window")).agg(
        F.sum("_c").alias("changes"),
        F.count(F.lit(1)).alias("titles"),
        F.sum("_s").alias("_s"),
        F.sum("_n").alias("_n"),
    )
    return per_hour.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.col("changes").cast("bigint").alias("changes"),
        "titles",
        F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("mean_rating"),
    )


def rating_changes_hourly_stream(
    spark: SparkSession, folder: str, out_dir: str | None = None, close_feed: bool = True
) -> DataFrame:
    """Changes per one-hour window of change time, late arrivals included.

    Windows are emitted in append mode, each once the watermark (73 hours
    behind the newest change) passes its end, so an emitted window never
    changes.  A replayed, bounded feed leaves its last windows open because
    no newer change arrives to move the watermark; with ``close_feed`` those
    are computed once the stream has caught up and the result holds every
    window.
    """
    table, checkpoint = sink_folders(spark, out_dir, "rating_changes_hourly")
    changes = dedupe_changes(change_stream(spark, folder))
    run_to_end(
        spark,
        _hourly(changes).writeStream.format("parquet").outputMode("append").option(
            "checkpointLocation", checkpoint
        ).option("path", table),
        "rating_changes_hourly",
    )
    emitted = spark.read.parquet(table)
    if not close_feed:
        return emitted
    closed = emitted.agg(F.max("window_end").alias("_end")).first()["_end"]
    feed = spark.read.parquet(f"{folder.rstrip('/')}/rating_changes.parquet").dropDuplicates(["changeId"])
    if closed is not None:
        feed = feed.where(F.col("changedAt") >= F.lit(closed))
    return emitted.unionByName(_hourly(feed))


RATING_CHANGES_HOURLY_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, changedAt) AS window_start,
       time_bucket(INTERVAL 1 HOUR, changedAt) + INTERVAL 1 HOUR AS window_end,
       count(*) AS changes, count(DISTINCT tconst) AS titles, avg(averageRating) AS mean_rating
FROM (SELECT DISTINCT * FROM rating_changes) c
GROUP BY 1, 2
"""


def log_sink(table: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: each batch's rows into its own ``batch`` partition.

    Overwriting that one partition makes a replayed batch idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch").parquet(table)

    return write


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    newest = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return log.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1).drop("_rn", "batch")


def ratings_current_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """A continuously updated table of each title's newest rating.

    A streaming aggregate keeps, per title, the maximum of (change time,
    change id, rating, votes) in its checkpointed state; in update mode each
    micro-batch emits the titles whose newest change moved, and the sink
    appends them to a batch-partitioned log.  Reading the table takes each
    title's row from its latest batch.  A late change replaces the current
    row only if it is newer, and replays rewrite the same batch partition.
    """
    table, checkpoint = sink_folders(spark, out_dir, "ratings_current")
    newest = change_stream(spark, folder).groupBy("tconst").agg(
        F.max(F.struct("changedAt", "changeId", "averageRating", "numVotes")).alias("_n")
    )
    current = newest.select(
        "tconst", "_n.averageRating", "_n.numVotes", "_n.changedAt", "_n.changeId"
    )
    run_to_end(
        spark,
        current.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
            log_sink(table)
        ),
        "ratings_current",
    )
    return latest_per_key(spark.read.parquet(table), ["tconst"])


RATINGS_CURRENT_SQL = """
SELECT tconst, averageRating, numVotes, changedAt, changeId FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY changedAt DESC, changeId DESC) AS rn
  FROM rating_changes) t
WHERE rn = 1
"""


def credit_counts_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Running credit and performer-credit counts per person over the credits
    table read as a stream; counts live in checkpointed state, so a restart
    resumes without recounting."""
    table, checkpoint = sink_folders(spark, out_dir, "credit_counts")
    credits = table_stream(spark, folder, "principals", PRINCIPALS)
    counts = credits.groupBy("nconst").agg(
        F.count(F.lit(1)).alias("credits"),
        F.count(F.when(F.col("category").isin(*PERFORMER_CATEGORIES), 1)).alias("performer_credits"),
    )
    run_to_end(
        spark,
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
            log_sink(table)
        ),
        "credit_counts",
    )
    return latest_per_key(spark.read.parquet(table), ["nconst"])


CREDIT_COUNTS_SQL = """
SELECT nconst, count(*) AS credits, count(*) FILTER (WHERE category IN ('actor', 'actress')) AS performer_credits
FROM principals GROUP BY nconst
"""


def _title_genres(spark: SparkSession, folder: str) -> DataFrame:
    """(title, genre) pairs from the title table, each once; ``\\N`` is no genre."""
    return (
        spark.read.parquet(f"{folder.rstrip('/')}/title_basics.parquet")
        .select("tconst", F.explode(elements("genres")).alias("genre"))
        .distinct()
    )


def genre_change_counts_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Distinct changes and titles per genre, joining the change stream to the
    title table.

    State is kept per (genre, title), never as one collection per genre: the
    stream counts distinct changes per pair, and the table adds pairs up per
    genre when read.
    """
    table, checkpoint = sink_folders(spark, out_dir, "genre_change_counts")
    genres = _title_genres(spark, folder)
    changes = dedupe_changes(change_stream(spark, folder)).select("changeId", "tconst")
    per_pair = changes.join(genres, "tconst").groupBy("genre", "tconst").agg(F.count(F.lit(1)).alias("changes"))
    run_to_end(
        spark,
        per_pair.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
            log_sink(table)
        ),
        "genre_change_counts",
    )
    pairs = latest_per_key(spark.read.parquet(table), ["genre", "tconst"])
    return pairs.groupBy("genre").agg(
        F.sum("changes").cast("bigint").alias("changes"), F.count(F.lit(1)).alias("titles")
    )


GENRE_CHANGE_COUNTS_SQL = r"""
WITH g AS (SELECT DISTINCT tconst, genre FROM (
  SELECT tconst, unnest(string_split(genres, ',')) AS genre FROM title_basics) t WHERE genre <> '\N'),
c AS (SELECT DISTINCT changeId, tconst FROM rating_changes)
SELECT g.genre, count(DISTINCT c.changeId) AS changes, count(DISTINCT c.tconst) AS titles
FROM c JOIN g ON g.tconst = c.tconst GROUP BY g.genre
"""


def _hourly_by_genre(changes: DataFrame, genres: DataFrame) -> DataFrame:
    """Changes and distinct titles per (one-hour window, genre).

    As in the hourly totals, state is kept per (hour, genre, title) and the
    second level only adds partial counts, so no hour or genre gathers its
    titles in one place.
    """
    per_title = (
        changes.select("changeId", "tconst", "changedAt")
        .join(genres, "tconst")
        .groupBy(F.window("changedAt", "1 hour").alias("_w"), "genre", "tconst")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    per_hour = per_title.groupBy(F.window(F.window_time("_w"), "1 hour").alias("window"), "genre").agg(
        F.sum("_c").alias("changes"), F.count(F.lit(1)).alias("titles")
    )
    return per_hour.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "genre",
        F.col("changes").cast("bigint").alias("changes"),
        "titles",
    )


def genre_change_counts_hourly(
    spark: SparkSession, folder: str, out_dir: str | None = None, close_feed: bool = True
) -> DataFrame:
    """Rating changes per genre and one-hour window of change time, from the
    change stream joined to the title table, late arrivals included.

    Like the hourly totals, windows are emitted in append mode once the
    watermark (73 hours behind the newest change) passes them, so a stored
    window never changes; with ``close_feed`` the windows a bounded feed
    leaves open are computed from its tail once the stream has caught up.
    Summed over genres per hour it pairs with the hourly totals.
    """
    table, checkpoint = sink_folders(spark, out_dir, "genre_change_counts_hourly")
    genres = _title_genres(spark, folder)
    changes = dedupe_changes(change_stream(spark, folder))
    run_to_end(
        spark,
        _hourly_by_genre(changes, genres).writeStream.format("parquet").outputMode("append").option(
            "checkpointLocation", checkpoint
        ).option("path", table),
        "genre_change_counts_hourly",
    )
    emitted = spark.read.parquet(table)
    if not close_feed:
        return emitted
    closed = emitted.agg(F.max("window_end").alias("_end")).first()["_end"]
    feed = spark.read.parquet(f"{folder.rstrip('/')}/rating_changes.parquet").dropDuplicates(["changeId"])
    if closed is not None:
        feed = feed.where(F.col("changedAt") >= F.lit(closed))
    return emitted.unionByName(_hourly_by_genre(feed, genres))


GENRE_CHANGE_COUNTS_HOURLY_SQL = r"""
WITH g AS (SELECT DISTINCT tconst, genre FROM (
  SELECT tconst, unnest(string_split(genres, ',')) AS genre FROM title_basics) t WHERE genre <> '\N'),
c AS (SELECT DISTINCT changeId, tconst, changedAt FROM rating_changes)
SELECT time_bucket(INTERVAL 1 HOUR, c.changedAt) AS window_start,
       time_bucket(INTERVAL 1 HOUR, c.changedAt) + INTERVAL 1 HOUR AS window_end,
       g.genre, count(*) AS changes, count(DISTINCT c.tconst) AS titles
FROM c JOIN g ON g.tconst = c.tconst
GROUP BY 1, 2, 3
"""


def bursts_of(changes: DataFrame, gap_seconds: int = 1800, chunk_seconds: int = 3600) -> DataFrame:
    """Bursts of each title's changes, in batch: runs of changes in change-time
    order where no gap exceeds ``gap_seconds``; each burst ends ``gap_seconds``
    after its last change.  ``changes`` must hold each change once.

    A title's changes are never sorted in one task.  Change time is cut into
    chunks of ``chunk_seconds`` and gaps are found within each (title, chunk)
    with a window, giving burst pieces.  One summary row per (title, chunk)
    then says whether its first piece continues the previous chunk's last
    one; a running sum over those summaries, at most one row per chunk of the
    feed's time span, numbers the bursts, and pieces are added up per burst.
    """
    gap_us = gap_seconds * 1_000_000
    rows = changes.select(
        "tconst",
        "changeId",
        F.unix_micros("changedAt").alias("_t"),
        F.floor(F.unix_micros("changedAt") / F.lit(chunk_seconds * 1_000_000)).alias("_chunk"),
    )
    in_chunk = Window.partitionBy("tconst", "_chunk").orderBy("_t", "changeId")
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = rows.select(
        "tconst",
        "_chunk",
        "_t",
        "changeId",
        F.when(
            F.lag("_t").over(in_chunk).isNull() | (F.col("_t") - F.lag("_t").over(in_chunk) > F.lit(gap_us)), 1
        ).otherwise(0).alias("_start"),
    )
    pieces = (
        starts.select("tconst", "_chunk", "_t", F.sum("_start").over(running).alias("_piece"))
        .groupBy("tconst", "_chunk", "_piece")
        .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.count(F.lit(1)).alias("_n"))
    )
    chunks = pieces.groupBy("tconst", "_chunk").agg(
        F.min("_first").alias("_cfirst"), F.max("_last").alias("_clast"), F.max("_piece").alias("_pieces")
    )
    along = Window.partitionBy("tconst").orderBy("_chunk")
    joined = F.when(F.col("_cfirst") - F.lag("_clast").over(along) <= F.lit(gap_us), 1).otherwise(0)
    numbered = chunks.select("tconst", "_chunk", "_pieces", joined.alias("_joins"))
    before = Window.partitionBy("tconst").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = numbered.select(
        "tconst",
        "_chunk",
        "_joins",
        F.coalesce(F.sum(F.col("_pieces") - F.col("_joins")).over(before), F.lit(0)).alias("_offset"),
    )
    bursts = (
        pieces.join(offsets, ["tconst", "_chunk"])
        .select(
            "tconst",
            (F.col("_offset") + F.col("_piece") - F.col("_joins")).alias("_burst"),
            "_first",
            "_last",
            "_n",
        )
        .groupBy("tconst", "_burst")
        .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("changes"))
    )
    return bursts.select(
        "tconst",
        F.timestamp_micros("_first").alias("burst_start"),
        F.timestamp_micros(F.col("_last") + F.lit(gap_us)).alias("burst_end"),
        F.col("changes").cast("bigint").alias("changes"),
    )


def rating_change_bursts(
    spark: SparkSession, folder: str, out_dir: str | None = None, gap_seconds: int = 1800, close_feed: bool = True
) -> DataFrame:
    """Bursts of each title's changes, from the change stream: session windows that end
    ``gap_seconds`` after their last change.

    A late change can join two bursts into one, so a burst is emitted only when the
    watermark, 73 hours behind the newest change, has passed its end; until then it is
    state.  With ``close_feed`` the bursts that a bounded feed leaves open are worked out
    from its tail, which for each title is what comes after its last emitted burst.
    """
    table, checkpoint = sink_folders(spark, out_dir, "rating_change_bursts")
    # A session window ends before the change that is exactly its gap later; a burst does not.
    session = F.session_window("changedAt", f"{gap_seconds * 1_000_000 + 1} microseconds")
    bursts = dedupe_changes(change_stream(spark, folder)).groupBy("tconst", session.alias("_w")).agg(F.count(F.lit(1)).alias("changes"))
    end = F.timestamp_micros(F.unix_micros("_w.end") - 1)
    bursts = bursts.select("tconst", F.col("_w.start").alias("burst_start"), end.alias("burst_end"), "changes")
    sink = bursts.writeStream.format("parquet").outputMode("append").option("path", table)
    run_to_end(spark, sink.option("checkpointLocation", checkpoint), "rating_change_bursts")
    emitted = spark.read.schema(bursts.schema).parquet(table)
    if not close_feed:
        return emitted
    closed = emitted.groupBy("tconst").agg(F.max("burst_end").alias("_closed"))
    feed = spark.read.parquet(f"{folder.rstrip('/')}/rating_changes.parquet").dropDuplicates(["changeId"])
    tail = feed.join(closed, "tconst", "left").where("_closed IS NULL OR changedAt > _closed")
    return emitted.unionByName(bursts_of(tail, gap_seconds))


RATING_CHANGE_BURSTS_SQL = """
WITH c AS (SELECT DISTINCT changeId, tconst, changedAt FROM rating_changes),
g AS (SELECT *, CASE WHEN lag(changedAt) OVER (PARTITION BY tconst ORDER BY changedAt, changeId) IS NULL
                       OR changedAt - lag(changedAt) OVER (PARTITION BY tconst ORDER BY changedAt, changeId)
                          > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts FROM c),
b AS (SELECT *, sum(starts) OVER (PARTITION BY tconst ORDER BY changedAt, changeId) AS burst FROM g)
SELECT tconst, min(changedAt) AS burst_start, max(changedAt) + INTERVAL 30 MINUTE AS burst_end, count(*) AS changes
FROM b GROUP BY tconst, burst
"""


ARRIVALS = "changeId bigint, tconst string, changedAt timestamp, loadedAt timestamp"


def late_rows(arrivals: DataFrame, behind_seconds: int = 7200, bucket_seconds: int = 60) -> DataFrame:
    """Changes among ``arrivals`` that are more than ``behind_seconds`` behind the newest
    change time of rows with a strictly earlier arrival time.

    The running maximum over arrival order is computed in two levels so no
    task sees the whole feed: arrival time is cut into buckets; a prefix
    maximum runs over the per-bucket maxima (one row per bucket), and within
    a bucket over the maxima per distinct arrival instant, so a bulk load
    that delivers many rows at one instant adds one row to the window.
    """
    arrival = F.unix_micros("loadedAt")
    rows = arrivals.select(
        "changeId", "tconst", "changedAt", "loadedAt",
        arrival.alias("_at"),
        F.floor(arrival / F.lit(bucket_seconds * 1_000_000)).alias("_bucket"),
        F.unix_micros("changedAt").alias("_ct"),
    )
    per_bucket = rows.groupBy("_bucket").agg(F.max("_ct").alias("_bmax"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("_bucket", F.max("_bmax").over(before).alias("_prev"))
    per_instant = rows.groupBy("_bucket", "_at").agg(F.max("_ct").alias("_amax"))
    earlier_in_bucket = Window.partitionBy("_bucket").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    instants = per_instant.select("_bucket", "_at", F.max("_amax").over(earlier_in_bucket).alias("_inb"))
    scored = rows.join(prefix, "_bucket").join(instants, ["_bucket", "_at"]).select(
        "changeId", "tconst", "changedAt", "loadedAt", "_ct",
        F.greatest(F.col("_prev"), F.col("_inb")).alias("_m"),
    )
    return scored.where(F.col("_ct") < F.col("_m") - F.lit(behind_seconds * 1_000_000)).select(
        "changeId", "tconst", "changedAt", "loadedAt",
        F.floor((F.col("_m") - F.col("_ct")) / F.lit(1_000_000)).cast("bigint").alias("behind_seconds"),
    )


def _newest_arrivals(arrivals: DataFrame) -> DataFrame:
    """Two rows that stand for all of ``arrivals`` towards later ones: the newest change at
    the last arrival time, and the newest before that.  A later batch may go on with rows
    of the same arrival time, which only the second counts for."""
    per_instant = arrivals.groupBy("loadedAt").agg(F.max("changedAt").alias("changedAt"))
    last = arrivals.agg(F.max("loadedAt").alias("_last"))
    marked = per_instant.join(F.broadcast(last))  # one row
    found = marked.groupBy((F.col("loadedAt") == F.col("_last")).alias("_is_last"))
    found = found.agg(F.max("loadedAt").alias("loadedAt"), F.max("changedAt").alias("changedAt"))
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("changeId", "bigint"), ("tconst", "string"))]
    return found.select(*nothing, "changedAt", "loadedAt")


def rating_changes_late_rows(
    spark: SparkSession, folder: str, out_dir: str | None = None, behind_seconds: int = 7200
) -> DataFrame:
    """Changes that arrive more than ``behind_seconds`` behind the newest change time
    already received (from rows with strictly earlier arrival time), flagged as they arrive.

    Each micro-batch goes on from the newest change times of the one before, which are
    stored beside its late rows.  A replayed batch overwrites what it wrote.
    """
    table, checkpoint = sink_folders(spark, out_dir, "rating_changes_late_rows")
    seen = f"{table}-newest"
    write_late, write_seen = log_sink(table), log_sink(seen)

    def flag(batch: DataFrame, batch_id: int) -> None:
        arrivals = batch.select("changeId", "tconst", "changedAt", "loadedAt")
        if batch_id > 0:
            arrivals = arrivals.unionByName(spark.read.schema(ARRIVALS).parquet(f"{seen}/batch={batch_id - 1}"))
        write_late(late_rows(arrivals, behind_seconds).where("changeId IS NOT NULL"), batch_id)
        write_seen(_newest_arrivals(arrivals), batch_id)

    run_to_end(
        spark,
        change_stream(spark, folder).writeStream.option("checkpointLocation", checkpoint).foreachBatch(flag),
        "rating_changes_late_rows",
    )
    # Copies of a change arrive at one time, so their rows are equal.
    return spark.read.schema(f"{ARRIVALS}, behind_seconds bigint").parquet(table).drop("batch").distinct()


RATING_CHANGES_LATE_ROWS_SQL = """
WITH c AS (SELECT DISTINCT * FROM rating_changes),
m AS (SELECT c.*, max(changedAt) OVER (ORDER BY loadedAt RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS mx FROM c)
SELECT changeId, tconst, changedAt, loadedAt,
       CAST(floor(epoch_us(mx - changedAt) / 1000000) AS BIGINT) AS behind_seconds
FROM m WHERE changedAt < mx - INTERVAL 2 HOUR
"""

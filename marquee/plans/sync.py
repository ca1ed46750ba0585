"""Stored catalogue tables brought up to date with a newer dump, and a log of what changed.

A dump is a whole copy of each table, but from one to the next few ids change.  So tables
are stored in buckets by id, and a sync rewrites only buckets with a changed id.  New
buckets and the log are committed together: readers see the old dump or the new one.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import SCHEMAS
from marquee.sources import versions
from marquee.sources.workspace import written

LOG = "table_name string, id string, change string, changed_columns array<string>"
BUCKETS = 8
OLD, NEW = 1, 2


def compared_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row of either table once, with ``side``: OLD, NEW or the sum of both."""
    both = old.withColumn("side", F.lit(OLD)).unionByName(new.withColumn("side", F.lit(NEW)))
    return both.groupBy(*old.columns).agg(F.bit_or("side").alias("side"))


def changed_ids(rows: DataFrame) -> DataFrame:
    """``(id, change, changed_columns)`` for ids (the first column) whose rows differ.

    A column has changed if its set of values has.  Values are compared one by one in a
    grouping, so an id with very many rows is never gathered in one place.
    """
    key, *others = [c for c in rows.columns if c != "side"]
    sides = rows.groupBy(F.col(key).alias("id")).agg(F.bit_or("side").alias("sides"), F.min("side").alias("least"))
    sides = written(sides.where(F.col("least") < OLD + NEW), "changed-ids")
    in_both = sides.where(F.col("sides") == OLD + NEW).select("id")
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in others]))
    values = rows.join(in_both, F.col(key).eqNullSafe(F.col("id")), "left_semi").select(F.col(key).alias("id"), cells.alias("cell"), "side")
    values = values.groupBy("id", "cell").agg(F.bit_or("side").alias("side")).where(F.col("side") < OLD + NEW)
    columns = values.groupBy(F.col("id").alias("_id")).agg(F.array_sort(F.collect_set("cell.name")).alias("found"))
    change = F.when(F.col("sides") == NEW, "added").when(F.col("sides") == OLD, "removed").otherwise("changed")
    joined = sides.join(columns, F.col("id").eqNullSafe(F.col("_id")), "left")
    return joined.select("id", change.alias("change"), F.coalesce("found", F.array().cast("array<string>")).alias("changed_columns"))


def sync_tables(dump: Mapping[str, DataFrame], store: str, parallelism: int = 4) -> DataFrame:
    """Make the stored tables hold exactly the distinct rows of ``dump`` and return the log.

    An empty store takes the whole dump, every id as added.  A dump that differs in nothing
    commits nothing and logs nothing.  Table names are those of the catalogue.
    """
    spark: SparkSession = next(iter(dump.values())).sparkSession
    version, folders = versions.current_version(spark, store) or (-1, {})
    run = versions.new_run(store)

    def sync(name: str) -> tuple[dict[str, str], DataFrame]:
        stored = versions.read_buckets(spark, folders, name, SCHEMAS[name])
        buckets = versions.bucket_count(folders, name) or BUCKETS
        rows = written(compared_rows(stored, dump[name]), "compared-rows")
        ids = written(changed_ids(rows), "changes")
        touched = [r[0] for r in ids.select(versions.bucket_of("id", buckets)).distinct().collect()]  # buckets at most
        if version < 0:
            touched = list(range(buckets))
        key = rows.columns[0]
        fresh = rows.where((F.col("side") >= NEW) & versions.bucket_of(key, buckets).isin(touched)).drop("side")
        new = versions.write_buckets(fresh, key, buckets, touched, run, name) if touched else {}
        return new, ids.select(F.lit(name).alias("table_name"), "*")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(sync, dump))
    rewritten = {item: folder for new, _ in results for item, folder in new.items()}
    if not rewritten:
        return spark.createDataFrame([], LOG)
    log = versions.write_once(reduce(DataFrame.unionByName, [log for _, log in results]), f"{run}/log")
    versions.commit(spark, store, version + 1, folders | rewritten | {"log": log})
    return spark.read.schema(LOG).parquet(log)


def read_table(spark: SparkSession, store: str, name: str, as_of: int | None = None) -> DataFrame:
    """A stored table as of the newest sync, or of an earlier one."""
    state = versions.current_version(spark, store, as_of)
    if state is None:
        raise ValueError(f"no tables of that version under {store}")
    return versions.read_buckets(spark, state[1], name, SCHEMAS[name])

"""Tables kept in versions: new folders first, then one small manifest entry.

A store is a folder with a ``manifest`` of rows (version, item, folder) and the folders it
names.  A job writes its folders, then commits them under the next version number in one
append.  If it dies before that, readers still see the version before.  A committed
folder is never written again, so every earlier version stays readable as it was.
Removing old ones is up to the owner of the store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("item", T.StringType()),
        T.StructField("folder", T.StringType()),
    ]
)


def current_version(spark: SparkSession, store: str, as_of: int | None = None) -> tuple[int, dict[str, str]] | None:
    """The store's newest committed version, or version ``as_of``, and its folder per item;
    ``None`` for a store without a manifest yet or without that version."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{store}/manifest")
        latest = manifest.agg(F.max("version")).first()[0] if as_of is None else as_of
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    rows = manifest.where(F.col("version") == latest).select("item", "folder").collect() if latest is not None else []
    return (latest, {r["item"]: r["folder"] for r in rows}) if rows else None


def commit(spark: SparkSession, store: str, version: int, folders: Mapping[str, str]) -> None:
    """Make ``folders`` the content of ``version``."""
    rows = [(version, item, folder) for item, folder in sorted(folders.items())]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/manifest")


def new_run(store: str) -> str:
    """A folder name of its own for one job's output."""
    return f"{store}/runs/{uuid.uuid4().hex[:12]}"


def write_once(df: DataFrame, folder: str) -> str:
    df.write.mode("errorifexists").parquet(folder)
    return folder


BUCKET = "bucket"


def bucket_of(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def write_buckets(rows: DataFrame, key: str, buckets: int, rewritten: Iterable[int], run: str, item: str) -> dict[str, str]:
    """Write some of a table's buckets anew and return their manifest entries.

    A table in buckets is one item for each, named ``<item>/<bucket>/<buckets>``, so a
    version can replace a few and share the others with the version before.  ``rows`` are
    the whole content of the ``rewritten`` buckets.
    """
    # Salted, so that several tasks write a bucket in which one key has very many rows.
    salt = F.pmod(F.xxhash64(*rows.columns), F.lit(4))
    placed = rows.withColumn(BUCKET, bucket_of(key, buckets)).repartition(BUCKET, salt)
    target = f"{run}/{item}"
    placed.write.mode("errorifexists").partitionBy(BUCKET).parquet(target)
    # A bucket without rows has no folder.
    present = {r[0] for r in rows.sparkSession.read.schema(f"{BUCKET} int").parquet(target).distinct().collect()}
    return {f"{item}/{b}/{buckets}": f"{target}/{BUCKET}={b}" if b in present else "" for b in rewritten}


def read_buckets(
    spark: SparkSession, folders: Mapping[str, str], item: str, schema: T.StructType | str, only: Iterable[int] | None = None
) -> DataFrame:
    """A table in buckets as of the version with ``folders``, or ``only`` some buckets."""
    wanted = None if only is None else set(only)
    paths = [f for name, f in folders.items() if f and name.startswith(f"{item}/") and (wanted is None or int(name.split("/")[1]) in wanted)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def bucket_count(folders: Mapping[str, str], item: str) -> int:
    return sum(name.startswith(f"{item}/") for name in folders)

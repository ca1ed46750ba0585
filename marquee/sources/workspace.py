"""Where jobs keep checkpoints and intermediate tables.

On a cluster every executor must reach the folder, so it comes from the
session's checkpoint directory (``spark.checkpoint.dir``).  Only a local-mode
session, where driver and executors share one machine, may fall back to a
fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_WRITTEN: set[str] = set()
"""Names of the folders that :func:`written` has made in this process."""

RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set up first in local mode only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder path under the checkpoint directory, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within this block, a query's shuffle files go as soon as the query has ended,
    instead of whenever the driver collects its garbage."""
    before = spark.conf.get(RELEASE)
    spark.conf.set(RELEASE, "true")
    try:
        yield
    finally:
        spark.conf.set(RELEASE, before)


def written(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """``df`` written once as Parquet to a new working folder and read back.

    Later jobs reread the files instead of repeating the work, also after executors are
    lost, and nothing needs the shuffle files of the work any more.  Unlike a checkpoint,
    a small table comes back in few partitions.
    """
    path = work_dir(df.sparkSession, name)
    with shuffles_released(df.sparkSession):
        df.write.option("compression", compression).parquet(path)
    _WRITTEN.add(path.rsplit("/", 1)[1])
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Delete tables that came from :func:`written` and that nothing reads any more."""
    for table in tables:
        for folder in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
            name = folder.rsplit("/", 1)[1]
            if name in _WRITTEN:
                path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
                _WRITTEN.remove(name)

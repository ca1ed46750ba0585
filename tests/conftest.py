import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from marquee.catalog import SCHEMAS, Catalog


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marquee-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("marquee-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def make_catalog(spark, **tables) -> Catalog:
    """A catalogue of small tables built in the test from lists of tuples.

    Tables not given are empty with their declared schema.
    """
    frames = {}
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        frames[name] = spark.createDataFrame(rows, schema)
    return Catalog.from_frames(spark, frames)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]

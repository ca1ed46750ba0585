"""The film and TV catalogue: declared table schemas and a lazy table catalogue.

The catalogue holds seven raw tables (titles, localised titles, crews,
episodes, credits, ratings, people) plus the rating change feed.  Tables stay
raw: the two-character marker ``\\N`` is text, lists are comma-joined text.
Each report decides how to read them, because several reports treat ``\\N``
as a value of its own.

A :class:`Catalog` binds table names to lazily created DataFrames, so a job
that reads three tables never touches the other five, and Catalyst can push
filters and column pruning into every scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING = "\\N"
"""The catalogue dumps' marker for a missing value: backslash, capital N."""

TITLE_BASICS = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("titleType", T.StringType()),
        T.StructField("primaryTitle", T.StringType()),
        T.StructField("originalTitle", T.StringType()),
        T.StructField("isAdult", T.IntegerType()),
        T.StructField("startYear", T.IntegerType()),
        T.StructField("endYear", T.IntegerType()),
        T.StructField("runtimeMinutes", T.DoubleType()),
        T.StructField("genres", T.StringType()),
    ]
)

AKAS = T.StructType(
    [
        T.StructField("titleId", T.StringType()),
        T.StructField("ordering", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("types", T.StringType()),
        T.StructField("attributes", T.StringType()),
        T.StructField("isOriginalTitle", T.IntegerType()),
    ]
)

CREW = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("directors", T.StringType()),
        T.StructField("writers", T.StringType()),
    ]
)

EPISODE = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("parentTconst", T.StringType()),
        T.StructField("seasonNumber", T.IntegerType()),
        T.StructField("episodeNumber", T.IntegerType()),
    ]
)

PRINCIPALS = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("ordering", T.IntegerType()),
        T.StructField("nconst", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("characters", T.StringType()),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("averageRating", T.DoubleType()),
        T.StructField("numVotes", T.IntegerType()),
    ]
)

NAME_BASICS = T.StructType(
    [
        T.StructField("nconst", T.StringType()),
        T.StructField("primaryName", T.StringType()),
        T.StructField("birthYear", T.IntegerType()),
        T.StructField("deathYear", T.IntegerType()),
        T.StructField("primaryProfession", T.StringType()),
        T.StructField("knownForTitles", T.StringType()),
    ]
)

RATING_CHANGES = T.StructType(
    [
        T.StructField("changeId", T.LongType()),
        T.StructField("tconst", T.StringType()),
        T.StructField("averageRating", T.DoubleType()),
        T.StructField("numVotes", T.IntegerType()),
        T.StructField("changedAt", T.TimestampType()),
        T.StructField("loadedAt", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "title_basics": TITLE_BASICS,
    "akas": AKAS,
    "crew": CREW,
    "episode": EPISODE,
    "principals": PRINCIPALS,
    "ratings": RATINGS,
    "name_basics": NAME_BASICS,
    "rating_changes": RATING_CHANGES,
}

CORE_TABLES: tuple[str, ...] = (
    "title_basics",
    "akas",
    "crew",
    "episode",
    "principals",
    "ratings",
    "name_basics",
)
"""The seven catalogue tables every report batch reads."""

LIST_COLUMNS: dict[str, tuple[str, ...]] = {
    "title_basics": ("genres",),
    "crew": ("directors", "writers"),
    "name_basics": ("primaryProfession", "knownForTitles"),
}
"""Comma-joined list columns per table."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df`` to ``schema`` by position: rename and cast every column.

    Columns beyond the schema are dropped and missing trailing columns become
    NULL, the way a delimited-text reader binds a declared schema.  When the
    input already has the declared names and types this is a no-op projection
    that Catalyst removes.
    """
    cols = df.columns
    out = []
    for i, field in enumerate(schema.fields):
        if i < len(cols):
            c = F.col(f"`{cols[i]}`")
            if df.schema.fields[i].dataType != field.dataType:
                c = c.cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        out.append(c.alias(field.name))
    return df.select(*out)


class Catalog:
    """Lazily bound catalogue tables.

    ``catalog["ratings"]`` or ``catalog.ratings`` returns the table's
    DataFrame, creating the scan on first use.  Loaders are plain callables,
    so a catalogue can be backed by Parquet, delimited text or DataFrames
    built in memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        loaders: Mapping[str, Callable[[], DataFrame]],
    ) -> None:
        self.spark = spark
        self._loaders = dict(loaders)
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Catalog:
        """Catalogue over ``<folder>/<table>.parquet`` files (or folders)."""
        base = folder.rstrip("/")

        def loader(name: str) -> Callable[[], DataFrame]:
            return lambda: conform(spark.read.parquet(f"{base}/{name}.parquet"), SCHEMAS[name])

        return cls(spark, {name: loader(name) for name in SCHEMAS})

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> Catalog:
        """Catalogue over DataFrames already built, conformed to the schemas."""

        def loader(name: str, df: DataFrame) -> Callable[[], DataFrame]:
            return lambda: conform(df, SCHEMAS[name]) if name in SCHEMAS else df

        return cls(spark, {name: loader(name, df) for name, df in frames.items()})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if name not in self._loaders:
                raise KeyError(f"table {name!r} is not in the catalogue")
            self._tables[name] = self._loaders[name]()
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def names(self) -> list[str]:
        return list(self._loaders)

    def with_tables(self, frames: Mapping[str, DataFrame]) -> Catalog:
        """A copy with some tables replaced, e.g. by a merged ratings table."""
        loaders = dict(self._loaders)
        for name, df in frames.items():
            loaders[name] = (lambda d: (lambda: d))(df)
        return Catalog(self.spark, loaders)

    def require(self, names: Iterable[str]) -> Catalog:
        """Bind every named table now, so a missing file fails before any output."""
        for name in names:
            _ = self[name].schema  # resolving the scan checks that the path exists
        return self


def as_catalog(source: Catalog | SparkSession, path: str | None = None) -> Catalog:
    """Accept either a ready catalogue or a session plus a Parquet folder."""
    if isinstance(source, Catalog):
        return source
    if isinstance(source, SparkSession):
        if path is None:
            raise ValueError("a folder of catalogue tables is required with a SparkSession")
        return Catalog.from_parquet(source, path)
    raise TypeError(f"expected a Catalog or SparkSession, got {type(source).__name__}")

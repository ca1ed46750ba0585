"""Binding, profiling and cleaning the catalogue tables as a whole."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.catalog import CORE_TABLES, LIST_COLUMNS, MISSING, SCHEMAS, Catalog
from marquee.functions.lists import clean_elements
from marquee.sources.delimited import read_tsv
from marquee.sources.workspace import work_dir


def load_tsv_catalog(spark: SparkSession, folder: str, tables: Iterable[str] = CORE_TABLES) -> Catalog:
    """Bind ``<folder>/<table>.tsv`` for every table, failing at once if any
    file is missing, before a single report runs."""
    base = folder.rstrip("/")
    frames = {name: read_tsv(spark, f"{base}/{name}.tsv", SCHEMAS[name]) for name in tables}
    return Catalog.from_frames(spark, frames).require(tables)


def load_parquet_catalog(spark: SparkSession, folder: str, tables: Iterable[str] = CORE_TABLES) -> Catalog:
    """Bind ``<folder>/<table>.parquet`` for every table, failing early like
    :func:`load_tsv_catalog`."""
    return Catalog.from_parquet(spark, folder).require(tables)


def column_profile(cat: Catalog, tables: Iterable[str] = CORE_TABLES) -> DataFrame:
    """One row per (table, column): the table's row count and the column's NULL
    count.  ``\\N`` and the empty string are values, not NULL.

    Each table is scanned once by a single aggregate; the seven one-row
    results are unpivoted and stacked.
    """
    parts = []
    for name in tables:
        df = cat[name]
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(cols)
        ]
        stacked = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)])
        )
        parts.append(
            df.agg(*aggs).select(
                F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), stacked.alias("_c")
            ).select("table_name", "_c.column_name", "rows", "_c.nulls")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_load(source: SparkSession | Catalog, path: str | None = None) -> DataFrame:
    """Bind the seven catalogue tables with their declared schemas (by
    position, failing early on a missing table) and profile them."""
    cat = source if isinstance(source, Catalog) else load_parquet_catalog(source, path)
    return column_profile(cat)


CATALOG_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
    f"count(*) - count(\"{f.name}\") AS nulls FROM {t}"
    for t in CORE_TABLES
    for f in SCHEMAS[t].fields
)


def clean_table(df: DataFrame, name: str) -> DataFrame:
    """Missing markers and empty strings to NULL, list columns to arrays.

    Other text is kept byte for byte.  Rows equal after cleaning are kept
    once.
    """
    lists = set(LIST_COLUMNS.get(name, ()))
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name in lists:
            cols.append(clean_elements(c).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(F.when((c == F.lit(MISSING)) | (c == F.lit("")), F.lit(None)).otherwise(c).alias(field.name))
        else:
            cols.append(c)
    return df.select(*cols).distinct()


def catalog_normalize(
    source: SparkSession | Catalog,
    path: str | None = None,
    out_dir: str | None = None,
    tables: Iterable[str] = CORE_TABLES,
) -> DataFrame:
    """Clean every catalogue table, write each as Parquet under ``out_dir`` and
    return (table_name, rows_in, rows_out).

    Each cleaned table is written with overwrite, so a rerun replaces it.
    ``rows_out`` is counted from the written files.
    """
    cat = source if isinstance(source, Catalog) else Catalog.from_parquet(source, path)
    spark = cat.spark
    out_dir = (out_dir or work_dir(spark, "clean")).rstrip("/")
    parts = []
    for name in tables:
        target = f"{out_dir}/{name}"
        clean_table(cat[name], name).write.mode("overwrite").parquet(target)
        rows_out = spark.read.parquet(target).count()
        raw = cat[name].agg(F.count(F.lit(1)).alias("rows_in"))
        written = F.lit(rows_out).cast("bigint").alias("rows_out")
        parts.append(raw.select(F.lit(name).alias("table_name"), "rows_in", written))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _clean_sql(table: str) -> str:
    cols = []
    lists = set(LIST_COLUMNS.get(table, ()))
    for f in SCHEMAS[table].fields:
        c = f'"{f.name}"'
        if f.name in lists:
            cols.append(
                f"CASE WHEN {c} IS NULL OR {c} = '\\N' THEN NULL ELSE list_filter("
                f"list_transform(string_split({c}, ','), lambda e: regexp_replace(e, '^\\s+|\\s+$', '', 'g')), "
                f"lambda e: e <> '' AND e <> '\\N') END"
            )
        elif isinstance(f.dataType, T.StringType):
            cols.append(f"CASE WHEN {c} = '\\N' OR {c} = '' THEN NULL ELSE {c} END")
        else:
            cols.append(c)
    return f"SELECT DISTINCT {', '.join(cols)} FROM {table}"


CATALOG_NORMALIZE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_in, "
    f"(SELECT count(*) FROM ({_clean_sql(t)}) c) AS rows_out"
    for t in CORE_TABLES
)

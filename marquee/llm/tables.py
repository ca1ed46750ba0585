"""Binding document tables: which columns an operator reads, under fixed names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.workspace import written


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quoted(name: str) -> Column:
    """A column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``(doc_id, text)``, so other columns can never clash with an
    operator's own; a NULL text becomes empty."""
    return docs.select(
        quoted(id_col).alias("doc_id"),
        F.coalesce(quoted(text_col).cast("string"), F.lit("")).alias("text"),
    )


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has such a column already."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def all_columns(docs: DataFrame) -> list[Column]:
    """The columns of ``docs`` by their exact names, to get back to them after a join."""
    return [quoted(c) for c in docs.columns]


def with_own_id(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with one more column, and its name: ``doc_id``, or where that is NULL a number
    of the row's own below all ids, so that a verdict finds its row."""
    own = free_name(docs, "own_id")
    least, missing = docs.agg(F.least(F.min("doc_id"), F.lit(0)), F.count_if(F.col("doc_id").isNull())).first()
    if not missing:
        return docs.withColumn(own, F.col("doc_id")), own
    made = F.lit(least - 1) - F.monotonically_increasing_id()
    # Stored, so that a row has the same number in every job.
    return stored(docs.withColumn(own, F.coalesce("doc_id", made)), "own-ids"), own


def stored(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """``df`` written once as Parquet in the session's shared working folder
    and read back.  Later jobs reread the files instead of repeating the work,
    also after executors are lost."""
    return written(df, name, compression)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, lower))

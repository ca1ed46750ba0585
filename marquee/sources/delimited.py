"""Tab-separated catalogue dumps and headered CSV report folders.

Both go through Spark's own CSV data source, so reading and writing are
split across tasks and files like any other scan or write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.catalog import MISSING

NO_QUOTE = "\u0000"
"""Quote character that never occurs: the dumps do not quote fields."""


LINE_SEPARATOR_FREE = "\u0001"
"""Field separator that never occurs, so the CSV source yields whole lines."""


def read_tsv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read a headered tab-separated dump with a declared schema.

    Columns bind by position and each file's header line is skipped.  The
    CSV source hands over whole lines (its separator never occurs), and the
    split on tabs happens in Spark SQL, so text cells come back exactly as
    written: ``\\N`` stays two-character text, an empty cell stays an empty
    string, and quotes are ordinary characters that cannot swallow later
    lines.  Numeric cells that do not parse (including ``\\N``) become NULL
    while the rest of the row survives; missing trailing cells are NULL and
    extra cells are dropped.
    """
    lines = (
        spark.read.option("sep", LINE_SEPARATOR_FREE)
        .option("header", True)
        .option("quote", NO_QUOTE)
        .option("escape", NO_QUOTE)
        .option("nullValue", NO_QUOTE)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema("line string")
        .csv(path)
    )
    cells = F.split(F.coalesce(F.col("line"), F.lit("")), "\t", -1)
    cols = []
    for i, field in enumerate(schema.fields):
        cell = F.get(cells, i)
        if not isinstance(field.dataType, T.StringType):
            cell = cell.try_cast(field.dataType)
        cols.append(cell.alias(field.name))
    return lines.select(*cols)


def write_tsv(df: DataFrame, path: str) -> None:
    """Write ``df`` in dump form: headered, tab-separated, NULL as ``\\N``."""
    (
        df.write.mode("overwrite")
        .option("sep", "\t")
        .option("header", True)
        .option("quote", NO_QUOTE)
        .option("escape", NO_QUOTE)
        .option("nullValue", MISSING)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
"""RFC 4180 style: quotes doubled inside quoted fields, NULL as an empty field,
an empty string as ``""``, surrounding spaces kept."""


def write_csv(df: DataFrame, path: str) -> None:
    """Write a report as headered CSV part files, replacing the folder's content.

    The write goes through Spark's commit protocol: part files appear only
    when the job commits, and overwrite mode removes earlier part files, so
    a rerun leaves exactly one copy.  A sorted DataFrame is written in order
    across part files.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("quoteAll", False).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with the given types.

    An unquoted empty field is NULL and a quoted one (``""``) the empty
    string, as written.
    """
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("nullValue", NO_QUOTE)
        .option("emptyValue", "")
        .option("multiLine", True)
        .option("enforceSchema", True)
        .schema(schema)
        .csv(path)
    )

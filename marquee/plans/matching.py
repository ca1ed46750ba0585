"""Linking a list of titles from elsewhere, known only by text and year, to catalogue ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.catalog import MISSING, Catalog
from marquee.functions.text import text_key


def _key(text: str) -> Column:
    """The text's folded form; NULL for missing and blank texts, which match nothing."""
    return F.nullif(F.when(F.col(text) != MISSING, text_key(text)), F.lit(""))


def match_titles(cat: Catalog, entries: DataFrame, years: int = 1) -> DataFrame:
    """One row for each distinct (title, year) in ``entries`` with its ``candidates``.

    A catalogue title is a candidate if its main, original or any localised title has the
    same text but for case, spacing and Unicode form, and it started at most ``years`` away
    from the entry's year.  With one candidate the entry is ``matched`` and ``tconst`` names
    it; otherwise it is ``unmatched`` or ``ambiguous``.

    Titles are counted per text and year before they meet the entries.  So a text that very
    many titles share, such as a generic episode title, stays one row in the join.
    """
    started = cat.title_basics.where("startYear IS NOT NULL")
    near = F.explode(F.sequence(F.col("startYear") - years, F.col("startYear") + years)).alias("year")
    names = [started.select("tconst", F.col(c).alias("text")) for c in ("primaryTitle", "originalTitle")]
    localised = cat.akas.select(F.col("titleId").alias("tconst"), F.col("title").alias("text"))
    texts = names[0].unionByName(names[1]).unionByName(localised).distinct()
    keys = texts.select("tconst", _key("text").alias("key")).where("key IS NOT NULL").distinct()
    known = keys.join(started.select("tconst", near).distinct(), "tconst")
    found = known.groupBy("key", "year").agg(F.count(F.lit(1)).alias("n"), F.min("tconst").alias("only"))

    listed = entries.select("title", "year").distinct().withColumn("key", _key("title"))
    met = listed.join(found, ["key", "year"], "left").withColumn("candidates", F.coalesce("n", F.lit(0)).cast("bigint"))
    status = F.when(F.col("candidates") == 0, "unmatched").when(F.col("candidates") == 1, "matched").otherwise("ambiguous")
    return met.select("title", "year", "candidates", status.alias("status"), F.when(F.col("candidates") == 1, F.col("only")).alias("tconst"))

"""Titles as nested documents, for a search index or a web service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import MISSING, Catalog, as_catalog
from marquee.functions.lists import clean_elements
from marquee.operators.top import desc, first_per_group
from marquee.plans.views import PERFORMER_CATEGORIES
from marquee.sources.workspace import work_dir, written

DOCUMENT = (
    "tconst string, titleType string, primaryTitle string, startYear int, averageRating double, numVotes int, "
    "genres array<string>, directors array<struct<nconst:string,name:string>>, "
    "performers array<struct<ordering:int,nconst:string,name:string,category:string>>, "
    "localised array<struct<region:string,title:string>>"
)


def _text(c: str) -> Column:
    """A text as stored, NULL if it is empty or marked as missing."""
    return F.when(~F.col(c).isin(MISSING, ""), F.col(c))


def _first_rows(table: DataFrame, key: str) -> DataFrame:
    """One row for each key: the first, ordered by the columns from left to right."""
    others = [c for c in table.columns if c != key]
    return table.groupBy(key).agg(F.min(F.struct(*others)).alias("_row")).select(key, "_row.*")


def nested_titles(cat: Catalog) -> DataFrame:
    """One document for each title.  Lists without elements are empty, never NULL."""
    titles = _first_rows(cat.title_basics, "tconst")
    ratings = first_per_group(cat.ratings, ["tconst"], [desc("numVotes"), desc("averageRating")])
    # Written, so that the joins below can split the busiest people.
    names = written(_first_rows(cat.name_basics, "nconst").select("nconst", _text("primaryName").alias("name")), "names")

    listed = _first_rows(cat.crew, "tconst").select("tconst", F.posexplode(F.array_distinct(clean_elements("directors"))).alias("k", "nconst"))
    listed = listed.join(names, "nconst", "left").groupBy("tconst")
    directors = listed.agg(F.array_sort(F.collect_list(F.struct("k", "nconst", "name"))).alias("directors"))

    credits = cat.principals.where(F.col("category").isin(*PERFORMER_CATEGORIES))
    credits = credits.select("tconst", "ordering", "nconst", "category").distinct().join(names, "nconst", "left").groupBy("tconst")
    performers = credits.agg(F.sort_array(F.collect_list(F.struct("ordering", "nconst", "name", "category"))).alias("performers"))

    localised = cat.akas.where(_text("title").isNotNull()).select(F.col("titleId").alias("tconst"), _text("region").alias("region"), "title")
    localised = localised.distinct().groupBy("tconst").agg(F.sort_array(F.collect_list(F.struct("region", "title"))).alias("localised"))

    joined = titles
    for part in (ratings, directors, performers, localised):
        joined = joined.join(part, "tconst", "left")
    types = {field.split()[0]: field.split()[1] for field in DOCUMENT.split(", ")}
    people = F.transform("directors", lambda d: F.struct(d["nconst"].alias("nconst"), d["name"].alias("name")))
    lists = {"genres": F.array_distinct(clean_elements("genres")), "directors": people}
    return joined.select(
        "tconst",
        _text("titleType").alias("titleType"),
        _text("primaryTitle").alias("primaryTitle"),
        "startYear",
        "averageRating",
        "numVotes",
        *[
            F.coalesce(lists.get(c, F.col(c)), F.array().cast(types[c])).alias(c)
            for c in ("genres", "directors", "performers", "localised")
        ],
    )


def title_documents(source: Catalog | SparkSession, path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write one JSON line for each title to ``out_dir``, in place of earlier documents, and
    return them as read back."""
    cat = as_catalog(source, path)
    target = out_dir or work_dir(cat.spark, "title_documents")
    nested_titles(cat).write.mode("overwrite").json(target)
    return cat.spark.read.schema(DOCUMENT).json(target)

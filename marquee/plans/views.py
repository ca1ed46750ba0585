"""Shared projections of the raw catalogue used by several reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.functions.lists import elements
from marquee.operators.top import asc, first_per_group

FILM_TYPES = ("movie", "tvMovie")
"""Title types the film reports accept."""

PERFORMER_CATEGORIES = ("actor", "actress")
"""Credit categories that count as performing."""

CREDIT_CATEGORIES = (
    "actor",
    "actress",
    "self",
    "director",
    "writer",
    "producer",
    "composer",
    "cinematographer",
    "editor",
    "archive_footage",
    "production_designer",
)
"""The eleven credit categories of the catalogue, spelled exactly."""


def films(cat: Catalog) -> DataFrame:
    return cat.title_basics.where(F.col("titleType").isin(*FILM_TYPES))


def performer_credits(cat: Catalog) -> DataFrame:
    return cat.principals.where(F.col("category").isin(*PERFORMER_CATEGORIES))


def director_credits(cat: Catalog) -> DataFrame:
    """One row per element of each crew row's directors list, verbatim.

    ``\\N`` stays an element here; a NULL list gives no rows.
    """
    return cat.crew.select("tconst", F.explode(elements("directors", keep_missing=True)).alias("nconst"))


def person_row(cat: Catalog, order: tuple[str, ...] = ("primaryName", "primaryProfession", "birthYear")) -> DataFrame:
    """One name_basics row per nconst, the least under ``order``.

    Repeated person rows would otherwise multiply report rows that must be
    one per person.
    """
    people = cat.name_basics.select("nconst", "primaryName", "birthYear", "primaryProfession")
    return first_per_group(people, ["nconst"], [asc(c) for c in order])

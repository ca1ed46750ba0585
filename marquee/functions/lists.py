"""Comma-joined list columns, read without a round trip through Python.

The catalogue stores genres, directors, writers, professions and known-for
titles as comma-joined text.  Reports split them at query time with the
built-in ``split``, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.catalog import MISSING


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elements(c: str | Column, keep_missing: bool = False) -> Column:
    """The list's elements, verbatim (no trimming, case kept).

    The element ``\\N`` is dropped unless ``keep_missing``; a NULL cell gives
    a NULL array, which ``explode`` turns into no rows.
    """
    arr = F.split(_col(c), ",")
    if keep_missing:
        return arr
    return F.filter(arr, lambda x: x != F.lit(MISSING))


def clean_elements(c: str | Column) -> Column:
    """Elements trimmed of white space, with empty and ``\\N`` elements dropped.

    Order and in-list repeats are kept; a NULL or ``\\N`` cell gives NULL.
    """
    col = _col(c)
    arr = F.transform(F.split(col, ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    arr = F.filter(arr, lambda x: (x != F.lit("")) & (x != F.lit(MISSING)))
    return F.when(col.isNull() | (col == F.lit(MISSING)), F.lit(None)).otherwise(arr)


def first_element(c: str | Column) -> Column:
    """Text before the first comma (the whole text when there is none)."""
    return F.substring_index(_col(c), ",", 1)

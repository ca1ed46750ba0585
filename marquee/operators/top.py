"""Top row(s) per group under a total order.

``first_per_group`` is an aggregate, not a window: the minimum of a struct
whose leading fields encode the sort order.  Aggregates combine map-side, so
a group holding a third of all rows is reduced to one row per input
partition before the shuffle, and no task ever sorts a whole group.

``top_n_per_group`` keeps up to ``n`` rows per group with ``row_number``; the
optimizer turns the filter into a group limit applied before and after the
shuffle, so skew is bounded there as well.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class SortKey:
    """One sort key; NULLs always sort last."""

    column: str
    descending: bool = False


def asc(column: str) -> SortKey:
    return SortKey(column, False)


def desc(column: str) -> SortKey:
    return SortKey(column, True)


def _sort_fields(df: DataFrame, order: Sequence[SortKey]) -> list[Column]:
    fields: list[Column] = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for i, key in enumerate(order):
        c = F.col(key.column)
        fields.append(c.isNull().alias(f"_n{i}"))
        if key.descending:
            dtype = types[key.column]
            if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
                c = -c.cast("long")
            elif isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
                c = -c.cast("double")
            elif isinstance(dtype, T.TimestampType):
                c = -F.unix_micros(c)
            else:
                raise TypeError(f"descending order needs a numeric column, got {key.column}: {dtype}")
        fields.append(c.alias(f"_k{i}"))
    return fields


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[SortKey],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct ``keys``: the first row under ``order``.

    Returns ``keys`` followed by ``columns`` (default: every other column).
    Ties beyond ``order`` resolve to the least remaining columns, so the
    result never depends on partitioning.
    """
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    payload = [F.col(c).alias(f"_v{i}") for i, c in enumerate(columns)]
    best = F.min(F.struct(*_sort_fields(df, order), *payload)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best._v{i}").alias(c) for i, c in enumerate(columns)])


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Up to ``n`` rows per group with their 1-based position under ``order``.

    ``order`` must be a total order (end it with a unique column) for the
    result to be reproducible.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_column, F.row_number().over(w)).where(F.col(rank_column) <= n)

"""Aggregation operators: cross-tab counts, mode per group, mean of means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.numeric import round_half_up
from marquee.operators.top import asc, desc, first_per_group


def pivot_counts(
    df: DataFrame, row: str, column: str, values: Sequence | None = None
) -> DataFrame:
    """Row counts per ``row`` value, one column per ``column`` value.

    Counting first on ``(row, column)`` keeps the pivot's input small; a cell
    with no rows is NULL.  Without ``values`` the distinct values are found
    with one bounded aggregate, as Spark's own pivot does.  Rows whose
    ``column`` value is outside ``values`` still give their ``row`` a line.
    """
    counts = df.groupBy(row, column).agg(F.count(F.lit(1)).alias("_n"))
    grouped = counts.groupBy(row)
    pivoted = grouped.pivot(column, list(values)) if values is not None else grouped.pivot(column)
    return pivoted.agg(F.sum("_n"))


def mode_per_group(df: DataFrame, key: str, value: str, count_name: str = "count") -> DataFrame:
    """Per ``key`` the most frequent ``value``, ties to the least value.

    Counts are partial aggregates, and the pick is an aggregate too, so a key
    holding a large share of the rows costs no more than any other.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias(count_name))
    return first_per_group(counts, [key], [desc(count_name), asc(value)], [value, count_name])


def mean_of_group_means(
    df: DataFrame,
    outer: Sequence[str],
    inner: Sequence[str],
    value: str,
    weight: str | None = None,
    digits: int = 1,
    mean_name: str = "averageEpisodes",
    count_name: str = "numberOfEpisodes",
) -> DataFrame:
    """Per ``outer`` group: the mean over ``inner`` groups of the mean ``value``.

    Step one averages the non-NULL values of each ``outer + inner`` group
    (NULL when there are none) and counts them; step two averages those means,
    ignoring NULLs, rounds half up to ``digits`` and sums the counts.
    ``weight`` optionally gives each input row a multiplicity: it scales the
    counts but not the means.  Step-one means are decimal quotients with 18
    fractional digits, so the step-two mean is accurate far beyond the
    rounding position.
    """
    outer, inner = list(outer), list(inner)
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    v = F.col(value)
    step1 = df.groupBy(*outer, *inner).agg(
        F.sum(v.cast("bigint")).alias("_s"),
        F.count(v).alias("_c"),
        F.sum(F.when(v.isNotNull(), w)).alias("_cw"),
    )
    season_mean = F.when(
        F.col("_c") > 0,
        F.col("_s").cast("decimal(20,0)") / F.col("_c").cast("decimal(20,0)"),
    )
    step2 = step1.groupBy(*outer).agg(
        F.avg(season_mean).alias("_m"),
        F.sum(F.coalesce(F.col("_cw"), F.lit(0))).cast("bigint").alias(count_name),
    )
    return step2.select(
        *outer,
        round_half_up(F.col("_m").cast("double"), digits).alias(mean_name),
        count_name,
    )

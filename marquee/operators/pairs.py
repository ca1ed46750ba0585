"""Pairs of items that share a group (a title's cast, a title's directors).

Pair generation is quadratic in a group's size, so a single huge group can pin one
task.  Groups above a number of rows are therefore split into buckets by a hash of the
item, and one task joins one bucket with one other: every pair is still produced
exactly once, and what a task holds does not grow with the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.workspace import written


def hot_groups(df: DataFrame, group: str, min_rows: int) -> DataFrame:
    """``(group, _size)`` of every group with more than ``min_rows`` rows.

    Written once: Spark then knows its true size and broadcasts it only if it is small.
    Otherwise it can split the busiest groups in the join, which it can't do beside an
    aggregate on the same key.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    return written(sizes.where(F.col("_size") > min_rows), "hot-groups")


def _in_buckets(df: DataFrame, item: str, own: str, other: str) -> DataFrame:
    """``df`` with each row's bucket as ``own``, once for every bucket it has to meet, ``other``."""
    return df.withColumns(
        {
            own: F.pmod(F.xxhash64(F.col(item)), F.col("_buckets").cast("long")).cast("int"),
            other: F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)),
        }
    )


def pairs_within(
    df: DataFrame, group: str, item: str, extra: Sequence[str] = (), rows_per_bucket: int = 2000
) -> DataFrame:
    """Every pair of rows of one group with ``left.item < right.item``.

    ``df`` should hold each ``(group, item)`` once.  Returns ``group``,
    ``<item>_l``, ``<item>_r`` and each ``extra`` column twice, suffixed
    ``_l`` and ``_r``.  Groups larger than ``rows_per_bucket`` are split into
    ``ceil(size / rows_per_bucket)`` buckets.
    """
    cols = [item, *extra]
    base = df.select(group, *cols)
    buckets = F.coalesce(F.ceil(F.col("_size") / F.lit(rows_per_bucket)), F.lit(1)).cast("int")
    tagged = base.join(hot_groups(base, group, rows_per_bucket), group, "left").withColumn("_buckets", buckets)
    left = _in_buckets(tagged, item, "_i", "_j").select(group, "_i", "_j", *[F.col(c).alias(f"{c}_l") for c in cols])
    right = _in_buckets(tagged, item, "_j", "_i").select(group, "_i", "_j", *[F.col(c).alias(f"{c}_r") for c in cols])
    joined = left.join(right, [group, "_i", "_j"]).where(F.col(f"{item}_l") < F.col(f"{item}_r"))
    return joined.drop("_i", "_j")


def cooccurrence_pairs(
    df: DataFrame,
    basket: str,
    item: str,
    min_count: int = 2,
    names: tuple[str, str, str] = ("item1", "item2", "baskets"),
) -> DataFrame:
    """Pairs of different items found together in at least ``min_count`` baskets.

    Repeats of a ``(basket, item)`` count once.  Items seen in fewer than
    ``min_count`` baskets cannot reach the threshold and are dropped before
    pairing, which removes most single-use items from the quadratic step.
    """
    links = df.select(basket, item).where(F.col(basket).isNotNull() & F.col(item).isNotNull()).distinct()
    if min_count > 1:
        frequent = links.groupBy(item).agg(F.count(F.lit(1)).alias("_baskets")).where(
            F.col("_baskets") >= min_count
        )
        # Written, so that the join can split the busiest items.
        links = links.join(written(frequent.select(item), "frequent-items"), item, "left_semi")
    pairs = pairs_within(links, basket, item)
    first, second, count = names
    return (
        pairs.groupBy(F.col(f"{item}_l").alias(first), F.col(f"{item}_r").alias(second))
        .agg(F.count(F.lit(1)).alias(count))
        .where(F.col(count) >= min_count)
    )


def size_band(c: str) -> F.Column:
    """``floor(log2(c))`` of a positive count, exactly: its bit length minus one."""
    return (F.length(F.bin(F.col(c).cast("long"))) - F.lit(1)).cast("int")


def pairs_within_bands(
    df: DataFrame,
    group: str,
    item: str,
    band: str,
    reach: int,
    extra: Sequence[str] = (),
    rows_per_bucket: int = 2000,
) -> DataFrame:
    """Like :func:`pairs_within`, but only pairs whose integer ``band`` values
    differ by at most ``reach``.

    Rows meet per (group, band): each left row stays in its own band, each
    right row is copied to its own band and the ``reach`` bands above it.  A
    pair within one band is kept when ``left.item < right.item``; a pair
    across bands meets once, with the higher band on the left, and is
    turned around so that ``<item>_l < <item>_r``.  So every qualifying pair
    is formed exactly once and no other pair is formed.  Large (group, band)
    cells are split into buckets as in :func:`pairs_within`.  Returns
    ``group``, ``<item>_l``, ``<item>_r`` and each ``extra`` column suffixed
    ``_l`` and ``_r``.
    """
    cols = [item, *extra]
    base = df.select(group, F.col(band).alias("_band"), *cols)
    cell = F.struct(F.col(group).alias("g"), F.col("_band").alias("b"))
    hot = hot_groups(base.select(cell.alias("_cell")), "_cell", rows_per_bucket)
    buckets = F.coalesce(F.ceil(F.col("_size") / F.lit(rows_per_bucket)), F.lit(1)).cast("int")
    left = base.select(cell.alias("_cell"), *cols).join(hot, "_cell", "left").withColumn("_buckets", buckets)
    left = _in_buckets(left, item, "_i", "_j").select("_cell", "_i", "_j", *[F.col(c).alias(f"{c}_hi") for c in cols])
    up = F.explode(F.sequence(F.col("_band"), F.col("_band") + F.lit(reach)))
    right = (
        base.select(group, F.col("_band").alias("_own"), up.alias("_band"), *cols)
        .select(cell.alias("_cell"), (F.col("_band") == F.col("_own")).alias("_same"), *cols)
        .join(hot, "_cell", "left")
        .withColumn("_buckets", buckets)
    )
    right = _in_buckets(right, item, "_j", "_i")
    right = right.select("_cell", "_same", "_i", "_j", *[F.col(c).alias(f"{c}_lo") for c in cols])
    joined = left.join(right, ["_cell", "_i", "_j"]).where(
        ~F.col("_same") | (F.col(f"{item}_hi") < F.col(f"{item}_lo"))
    )
    first = F.col(f"{item}_hi") < F.col(f"{item}_lo")
    picked = [
        F.when(first, F.col(f"{c}_hi")).otherwise(F.col(f"{c}_lo")).alias(f"{c}_l") for c in cols
    ] + [F.when(first, F.col(f"{c}_lo")).otherwise(F.col(f"{c}_hi")).alias(f"{c}_r") for c in cols]
    out = joined.select(F.col("_cell.g").alias(group), *picked)
    return out.select(group, *[f"{c}_l" for c in cols], *[f"{c}_r" for c in cols])

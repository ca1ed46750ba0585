"""Groups of linked items whose candidates come from inverted lists."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored
from marquee.operators.graph import connected_components

PIVOTS = 2


def linked_groups(
    lists: DataFrame,
    confirm: Callable[[DataFrame], DataFrame],
    confirm_members: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """``(id, component)`` for every id in ``lists``, rows of (value, id).

    Two items that share a value are linked if ``confirm`` returns their pair from a
    table of candidate pairs (x, y).  Comparing all members of a list would square its
    size, and only the groups matter, so each list is first compared with one of its
    members, ``PIVOTS`` times over.  That joins most of a large group.  Members that
    are still apart afterwards are compared pair by pair: no link between two groups
    is lost.  ``confirm_members``, where given, does this last step: from rows of
    (value, id, component) it returns the links (x, y) between different components of a
    list, without a table of all their pairs.
    """
    links: list[DataFrame] = []
    items = lists.select("id").distinct()
    groups = items.withColumn("component", F.col("id"))
    for turn in range(PIVOTS + 1):
        placed = lists.join(groups, "id")
        open_lists = placed.groupBy("value").agg(
            F.min_by(F.struct("id", "component"), F.xxhash64("id", F.lit(turn))).alias("pivot"),
            (F.min("component") != F.max("component")).alias("open"),
        )
        # Stored, so that the join below can split a list that very many items share.
        open_lists = stored(open_lists.where("open").select("value", "pivot"), "open-lists")
        if open_lists.limit(1).count() == 0:
            break
        if turn < PIVOTS:
            met = placed.join(open_lists, "value").where(F.col("component") != F.col("pivot.component"))
            found = met.select(F.least("id", "pivot.id").alias("x"), F.greatest("id", "pivot.id").alias("y"))
        elif confirm_members is not None:
            found = stored(placed.join(open_lists.select("value"), "value"), "open-members")
        else:
            left = stored(placed.join(open_lists.select("value"), "value"), "open-members")
            right = left.select("value", F.col("id").alias("y"), F.col("component").alias("other"))
            met = left.join(right, "value").where(F.col("component") < F.col("other"))
            found = met.select(F.least("id", "y").alias("x"), F.greatest("id", "y").alias("y"))
        last = turn == PIVOTS and confirm_members is not None
        new = stored(confirm_members(found) if last else confirm(found.distinct()), "links")
        if new.limit(1).count():
            links.append(new)
            joined = connected_components(reduce(DataFrame.unionByName, links), "x", "y")
            joined = joined.select(F.col("node").alias("id"), F.col("component").alias("_c"))
            groups = items.join(joined, "id", "left").select("id", F.coalesce("_c", "id").alias("component"))
            groups = stored(groups, "groups")
    return groups

"""Neighbours in an ordered sequence, without sorting a whole sequence in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(
    df: DataFrame, key: str, position: str, value: Column, name: str, chunk: int, ahead: bool = False
) -> DataFrame:
    """``df`` with ``value`` of the row before (or after, if ``ahead``) in its key's order of
    ``position``, as ``name``; NULL where there is none.

    ``position`` is a whole number, unique per key, and ``value`` is never NULL.  The
    sequence is cut into chunks of ``chunk`` positions.  Within one a window finds the
    neighbour; across the cut it is the nearest chunk's last (or first) row, looked up in a
    summary of one row per chunk.  So a key with very many rows is shared out among tasks.
    """
    shift, edge = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    cut = df.withColumns({"_value": value, "_chunk": F.expr(f"`{position}` DIV {chunk}")})
    near = shift("_value").over(Window.partitionBy(key, "_chunk").orderBy(position))
    edges = cut.groupBy(key, "_chunk").agg(edge("_value", position).alias("_edge"))
    beyond = shift("_edge").over(Window.partitionBy(key).orderBy("_chunk"))
    joined = cut.withColumn("_near", near).join(edges.select(key, "_chunk", beyond.alias("_beyond")), [key, "_chunk"])
    return joined.withColumn(name, F.coalesce("_near", "_beyond")).select(*df.columns, name)

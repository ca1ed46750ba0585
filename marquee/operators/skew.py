"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.workspace import written


def with_group_size(df: DataFrame, key: str, name: str = "size") -> DataFrame:
    """``df`` with the number of rows of its ``key`` attached as ``name``.

    The sizes are written first.  Joined as an aggregate on the same key they would keep
    Spark from splitting the rows of the busiest keys among tasks.
    """
    return df.join(written(df.groupBy(key).agg(F.count(F.lit(1)).alias(name)), "group-sizes"), key)

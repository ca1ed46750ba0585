"""Iterative graph algorithms as sequences of DataFrame joins and aggregates.

Each iteration is an ordinary Spark job; the loop on the driver only reads
one number per iteration (how much changed).  Iterated results are cut from
their lineage with ``checkpoint()`` into the session's checkpoint folder,
which survives the loss of executors.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.workspace import checkpoint_root, written

ADAPTIVE = "spark.sql.adaptive.enabled"


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _written(df: DataFrame) -> DataFrame:
    return written(df, "graph")


def _cut_partitioned(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that later joins know its hash partitioning.

    A checkpoint records the partitioning of the plan that wrote it, but an
    adaptively executed plan reports none, so this one checkpoint job runs
    with adaptive execution off.  Joins with the result then shuffle only the
    other side.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(ADAPTIVE)
    spark.conf.set(ADAPTIVE, "false")
    try:
        return df.checkpoint(eager=True)
    finally:
        spark.conf.set(ADAPTIVE, before)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node of an undirected graph, labelled by the
    least node reachable.

    Each round rewires edges twice: every node first ties its larger neighbours, then
    its smaller ones, to the least node it knows.  The graph shrinks to one star for
    each component in a number of rounds that grows with the logarithm of the longest
    path, and the loop ends when only stars are left.  Least neighbours are
    checkpointed before they are joined back, so that a node with very many edges can
    be split among tasks.
    """

    def least_of(pairs: DataFrame) -> DataFrame:
        return _written(pairs.groupBy("u").agg(F.min("v").alias("m")))

    u, v, m = F.col("u"), F.col("v"), F.col("m")
    start = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
    links = _written(start.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    alone = links.where(u == v).select("u", "v")
    links = links.where(u != v)
    while True:
        both = links.unionByName(links.select(v.alias("u"), u.alias("v")))
        larger = both.join(least_of(both), "u").where(v > u).select(v.alias("u"), F.least(u, m).alias("v"))
        larger = _written(larger.distinct())
        smaller = larger.join(least_of(larger), "u")
        smaller = smaller.where(v != m).select(v.alias("u"), m.alias("v")).unionByName(smaller.select("u", m.alias("v")))
        links = _written(smaller.distinct())
        # Only stars are left when every node has one parent and no parent has its own.
        roots = links.select(v.alias("u"), F.lit(1).alias("_root")).distinct()
        parents = links.groupBy("u").agg(F.count(F.lit(1)).alias("_n")).join(roots, "u", "left")
        if parents.where("_n > 1 OR _root IS NOT NULL").limit(1).count() == 0:
            break
    roots = links.select(v.alias("u"), "v").unionByName(alone).distinct()
    found = links.unionByName(roots).groupBy("u").agg(F.min("v").alias("v"))
    return found.select(u.alias("node"), v.alias("component"))


def bipartite_components(links: DataFrame, node: str, hub: str) -> DataFrame:
    """Connected components of the graph in which nodes sharing a hub are
    adjacent, labelled by the least node id reachable.

    ``links`` holds (hub, node) rows.  A hub's nodes are tied to its least node, which
    connects them as the pairs among them would, without generating those.  Returns
    (node, component).
    """
    links = _written(links.select(hub, node).distinct())
    least = _written(links.groupBy(hub).agg(F.min(node).alias("_least")))
    found = connected_components(links.join(least, hub), node, "_least")
    return found.select(F.col("node").alias(node), "component")


def bipartite_distances(
    links: DataFrame, node: str, hub: str, source: str
) -> DataFrame:
    """Breadth-first distances from ``source`` where nodes sharing a hub are
    one step apart.  Returns (node, distance) for reachable nodes only.

    Each round expands only the newest frontier, and hubs already crossed are
    never expanded again, so every link is joined a bounded number of times.
    Each round's new hubs and nodes are checkpointed once; the visited and
    crossed sets are unions of those pieces, so nothing is rewritten.
    """
    spark = links.sparkSession
    links = _cut(links.select(hub, node).distinct())
    start = links.where(F.col(node) == source).select(node).distinct()
    visited = _cut(start.withColumn("distance", F.lit(0)))
    frontier = visited.select(node)
    crossed = _cut(spark.createDataFrame([], links.select(hub).schema))
    for depth in count(1):
        hubs = links.join(frontier, node).select(hub).distinct().join(crossed, hub, "left_anti")
        hubs = _cut(hubs)
        reached = (
            links.join(hubs, hub)
            .select(node)
            .distinct()
            .join(visited.select(node), node, "left_anti")
        )
        reached = _cut(reached)
        if reached.limit(1).count() == 0:
            break
        visited = visited.unionByName(reached.withColumn("distance", F.lit(depth)))
        crossed = crossed.unionByName(hubs)
        frontier = reached
    return visited


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    damping: float = 0.85,
    relative_error: float = 1e-3,
    check_every: int = 5,
    edges_per_split: int = 100000,
) -> DataFrame:
    """PageRank on an undirected graph given as one row per edge (either
    direction), every node having at least one edge.

    The ranks solve r = G r + b with G = d * (transition matrix)^T and
    b = (1 - d) / N.  On an undirected graph the transition matrix is
    similar to a symmetric one, so the eigenvalues of G are real and within
    [-d, d].  That allows Chebyshev acceleration of the power iteration:
    each step mixes the plain step G x + b with the previous iterate, and the
    error falls by about (1 - sqrt(1 - d^2)) / d per step (0.56 for
    d = 0.85) instead of d, about three times fewer steps.

    The stopping rule does not rely on that: the residual s = G x + b - x of
    the current iterate bounds its error, |r - x|_1 <= |s|_1 / (1 - d), and
    no rank is below (1 - d) / N.  Iteration stops once that bound is a tenth
    of ``relative_error`` times the least possible rank, so every rank is
    within ``relative_error`` of the fixed point whatever N is.

    Layout: the edge table is written once, hash-partitioned by (source,
    split), where a node with more than ``edges_per_split`` edges spreads
    them over several splits, so even a node holding a third of all edges is
    shared by many tasks.  A step sends each node's value to its splits (one
    row per split, a shuffle of about N rows), joins it with the edges in
    place, and sums the contributions per destination, combined map-side.
    The edges never move again.  Each node's first split also holds a self
    row that carries its current and previous value through the same sum,
    so a step reads the iterate once and the plan grows by one step per
    step; it is checkpointed every ``check_every`` steps.
    Returns (node, rank) with ranks summing to 1.
    """
    both = _cut(
        edges.select(F.col(src).alias("_u"), F.col(dst).alias("_v"))
        .unionByName(edges.select(F.col(dst).alias("_u"), F.col(src).alias("_v")))
        .distinct()
    )
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    degrees = both.groupBy("_u").agg(F.count(F.lit(1)).alias("_deg"))
    splits = F.greatest(F.lit(1), F.ceil(F.col("_deg") / F.lit(edges_per_split))).cast("int")
    nodes = _cut_partitioned(degrees.select("_u", "_deg", splits.alias("_splits")).repartition(parts, "_u"))
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("_u").alias("node"), F.lit(0.0).alias("rank"))
    bound = 0.1 * relative_error * (1.0 - damping) ** 2 / n
    weighted = both.join(nodes, "_u").select(
        "_u",
        F.pmod(F.xxhash64("_v"), F.col("_splits").cast("long")).cast("int").alias("_s"),
        "_v",
        (F.lit(1.0) / F.col("_deg")).alias("_w"),
        F.lit(False).alias("_self"),
    )
    selves = nodes.select(
        "_u", F.lit(0).alias("_s"), F.col("_u").alias("_v"), F.lit(0.0).alias("_w"), F.lit(True).alias("_self")
    )
    out_edges = _cut_partitioned(weighted.unionByName(selves).repartition(parts, "_u", "_s"))
    fan = _cut_partitioned(
        nodes.select("_u", F.explode(F.sequence(F.lit(0), F.col("_splits") - 1)).alias("_s")).repartition(parts, "_u")
    )
    start = F.lit(1.0 / n)
    state = _cut_partitioned(nodes.select("_u", start.alias("x"), start.alias("_prev")))
    base = (1.0 - damping) / n
    rho2 = damping * damping
    omega = 1.0
    for step in count(1):
        sums = (
            out_edges.join(fan.join(state, "_u"), ["_u", "_s"])
            .select(
                F.col("_v").alias("_u"),
                (F.col("x") * F.col("_w")).alias("_c"),
                F.when(F.col("_self"), F.col("x")).alias("_x"),
                F.when(F.col("_self"), F.col("_prev")).alias("_p"),
            )
            .groupBy("_u")
            .agg(F.sum("_c").alias("_in"), F.max("_x").alias("_x"), F.max("_p").alias("_p"))
        )
        omega = 1.0 if step == 1 else (2.0 / (2.0 - rho2) if step == 2 else 1.0 / (1.0 - rho2 * omega / 4.0))
        plain = F.lit(base) + F.lit(damping) * F.col("_in")
        state = sums.select(
            "_u",
            (F.lit(omega) * plain + F.lit(1.0 - omega) * F.col("_p")).alias("x"),
            F.col("_x").alias("_prev"),
            F.abs(plain - F.col("_x")).alias("_res"),
        )
        if step % check_every == 0:
            state = _cut_partitioned(state)
            residual = state.agg(F.sum("_res")).first()[0] or 0.0
            if residual < bound:
                # The residual measured the previous iterate, which is within the bound.
                final = state.select("_u", F.col("_prev").alias("rank"))
                break
        final = state.select("_u", F.col("x").alias("rank"))
    return final.select(F.col("_u").alias("node"), "rank")

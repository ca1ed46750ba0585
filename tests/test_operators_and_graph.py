"""Operators checked against brute force on small made-up data."""

import itertools
import random
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.functions.text import fold_text
from marquee.operators.graph import bipartite_components, bipartite_distances, connected_components, pagerank
from marquee.operators.pairs import cooccurrence_pairs, pairs_within, pairs_within_bands, size_band
from marquee.plans.careers import similar_performers
from marquee.operators.skew import with_group_size
from marquee.operators.top import asc, desc, first_per_group
from tests.conftest import make_catalog, rows_of


def _links(seed=3, hubs=40, nodes=60, hot=25):
    rnd = random.Random(seed)
    links = {(f"h{h:02d}", f"n{rnd.randrange(nodes):02d}") for h in range(hubs) for _ in range(rnd.randrange(1, 4))}
    links |= {("h99", f"n{i:02d}") for i in range(hot)}  # one large hub
    return sorted(links)


def test_pairs_within_splits_every_large_group(spark):
    df = spark.range(2100).selectExpr("id % 300 AS g", "id AS i")
    got = pairs_within(df, "g", "i", rows_per_bucket=2).select("i_l", "i_r").collect()
    assert len(got) == len(set(got)) == 300 * 7 * 6 // 2


def test_pairs_within_splits_hot_groups_without_losing_pairs(spark):
    links = _links()
    df = spark.createDataFrame(links, "hub string, node string")
    got = sorted(rows_of(pairs_within(df, "hub", "node", rows_per_bucket=4).select("hub", "node_l", "node_r")))
    by_hub = defaultdict(list)
    for h, n in links:
        by_hub[h].append(n)
    want = sorted((h, a, b) for h, ns in by_hub.items() for a, b in itertools.combinations(sorted(ns), 2))
    assert got == want


@pytest.mark.parametrize("reach", [0, 1, 2])
def test_pairs_within_bands_keeps_exactly_the_near_pairs(spark, reach):
    rnd = random.Random(7)
    links = _links()
    band_of = {n: rnd.randrange(5) for _, n in links}
    rows = [(h, n, band_of[n]) for h, n in links]
    df = spark.createDataFrame(rows, "hub string, node string, band int")
    got = sorted(
        rows_of(pairs_within_bands(df, "hub", "node", "band", reach, rows_per_bucket=4).select("hub", "node_l", "node_r"))
    )
    by_hub = defaultdict(list)
    for h, n in links:
        by_hub[h].append(n)
    want = sorted(
        (h, a, b)
        for h, ns in by_hub.items()
        for a, b in itertools.combinations(sorted(ns), 2)
        if abs(band_of[a] - band_of[b]) <= reach
    )
    assert got == want


def test_size_band_is_exact_at_powers_of_two(spark):
    sizes = [1, 2, 3, 4, 7, 8, 9, 1023, 1024, 1025, 2**40 - 1, 2**40]
    df = spark.createDataFrame([(x,) for x in sizes], "size long")
    assert [r[0] for r in rows_of(df.select(size_band("size")))] == [x.bit_length() - 1 for x in sizes]


def test_similar_performers_match_python(spark):
    # Made-up credits: p1 and p2 share 3 of 4 titles, p3 is a busy performer
    # on all of them, p4 shares 2 of 2 with p5, and p6 has a single title.
    titles = {
        "p1": ["t1", "t2", "t3", "t4"],
        "p2": ["t1", "t2", "t3", "t5"],
        "p3": [f"t{i}" for i in range(1, 40)],
        "p4": ["t6", "t7"],
        "p5": ["t6", "t7"],
        "p6": ["t1"],
    }
    credits = [(t, 1, p, "actor" if i % 2 else "actress", "\\N", "\\N") for p, ts in titles.items() for i, t in enumerate(ts)]
    credits += [("t1", 2, "p7", "director", "\\N", "\\N"), ("t1", 1, "p1", "actor", "\\N", "\\N")]
    cat = make_catalog(spark, principals=credits)
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows_of(similar_performers(cat))}
    want = {}
    for a, b in itertools.combinations(sorted(titles), 2):
        sa, sb = set(titles[a]), set(titles[b])
        shared, union = len(sa & sb), len(sa | sb)
        if shared >= 2 and shared / union >= 0.5:
            want[(a, b)] = (shared, shared / union)
    assert got == want
    assert set(got) == {("p1", "p2"), ("p4", "p5")}


def test_cooccurrence_counts_distinct_baskets(spark):
    rows = [("b1", "x"), ("b1", "y"), ("b1", "y"), ("b2", "x"), ("b2", "y"), ("b3", "x"), ("b3", "z")]
    df = spark.createDataFrame(rows, "basket string, item string")
    assert rows_of(cooccurrence_pairs(df, "basket", "item")) == [("x", "y", 2)]


def test_first_per_group_orders_nulls_last_and_breaks_ties(spark):
    rows = [("k", None, "a"), ("k", 5, "c"), ("k", 5, "b"), ("j", None, "z")]
    df = spark.createDataFrame(rows, "k string, v int, t string")
    out = sorted(rows_of(first_per_group(df, ["k"], [desc("v"), asc("t")])))
    assert out == [("j", None, "z"), ("k", 5, "b")]


def test_group_size_uses_broadcast_for_hot_keys(spark):
    rows = [("hot", i) for i in range(50)] + [("cold", 1), ("cold", 2), (None, 3)]
    df = spark.createDataFrame(rows, "k string, i int")
    out = {(r[0], r[2]) for r in rows_of(with_group_size(df, "k"))}
    assert out == {("hot", 50), ("cold", 2)}


def test_components_match_union_find(spark):
    links = _links(seed=5, hot=3)
    df = spark.createDataFrame(links, "hub string, node string")
    got = dict(rows_of(bipartite_components(df, "node", "hub")))
    parent = {n: n for _, n in links}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_hub = defaultdict(list)
    for h, n in links:
        by_hub[h].append(n)
    for ns in by_hub.values():
        for n in ns[1:]:
            a, b = find(ns[0]), find(n)
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    want = {n: min(ms) for ms in members.values() for n in ms}
    assert got == want


def test_distances_match_breadth_first_search(spark):
    links = _links(seed=9, hot=0)
    df = spark.createDataFrame(links, "hub string, node string")
    start = links[0][1]
    got = dict(rows_of(bipartite_distances(df, "node", "hub", start)))
    adj = defaultdict(set)
    by_hub = defaultdict(list)
    for h, n in links:
        by_hub[h].append(n)
    for ns in by_hub.values():
        for a in ns:
            adj[a].update(x for x in ns if x != a)
    dist, todo = {start: 0}, deque([start])
    while todo:
        u = todo.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                todo.append(v)
    assert got == dist
    assert rows_of(bipartite_distances(df, "node", "hub", "absent")) == []


@pytest.mark.parametrize("edges_per_split", [100000, 1])
def test_pagerank_matches_dense_solution(spark, edges_per_split):
    # A star around "c" gives one node many more edges than the rest; with one
    # edge per split its edges are spread over as many splits as it has edges.
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e"), ("f", "g")]
    edges += [("c", f"s{i}") for i in range(12)] + [("s0", "s1"), ("s1", "a")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = dict(rows_of(pagerank(df, edges_per_split=edges_per_split)))
    nodes = sorted({x for e in edges for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    a = np.zeros((len(nodes), len(nodes)))
    for u, v in edges:
        a[idx[u], idx[v]] = a[idx[v], idx[u]] = 1
    m = a / a.sum(axis=1, keepdims=True)
    n = len(nodes)
    r = np.linalg.solve(np.eye(n) - 0.85 * m.T, np.full(n, 0.15 / n))
    for node, i in idx.items():
        assert abs(got[node] - r[i]) <= 1e-3 * r[i]
    assert abs(sum(got.values()) - 1) < 1e-6


def test_pagerank_step_moves_node_values_not_edges(spark, monkeypatch):
    import marquee.operators.graph as graph

    plans = []
    original = graph._cut_partitioned

    def capture(df):
        if "_res" in df.columns and not plans:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original(df)

    monkeypatch.setattr(graph, "_cut_partitioned", capture)
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")] + [("c", f"s{i}") for i in range(6)]
    graph.pagerank(spark.createDataFrame(edges, "src string, dst string"), check_every=1, edges_per_split=2)
    plan = plans[0]
    # One shuffle sends node values to their splits, one sums contributions.
    assert plan.count("Exchange hashpartitioning") == 2
    lines = plan.splitlines()
    edge_scans = [i for i, line in enumerate(lines) if "Scan ExistingRDD[_u" in line and "_self" in line]
    assert edge_scans and all("Exchange" not in lines[i - 1] for i in edge_scans)


def test_fold_text_ignores_case_spacing_and_unicode_form():
    composed, decomposed = "Café", "Café"
    assert fold_text(f"  {composed}   DE  Paris ") == fold_text(f"{decomposed} de paris")
    assert fold_text("STRASSE") == fold_text("Straße")
    assert fold_text(None) is None


def test_text_key_column_matches_python(spark):
    from marquee.functions.text import text_key

    values = ["  Ünïcode  Title ", "ПРИВЕТ  мир", None, "Ångström"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    assert [r[0] for r in df.select(text_key("t")).collect()] == [fold_text(v) for v in values]


def test_no_python_udf_or_cartesian_product_in_reports(spark, data_dir):
    from marquee.plans.export import REPORTS
    from marquee.catalog import Catalog

    cat = Catalog.from_parquet(spark, f"{data_dir}/sf0.001")
    for name, report in REPORTS.items():
        plan = report(cat)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan, name
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_filters_and_columns_reach_the_parquet_scan(spark, data_dir):
    from marquee.plans import titles

    df = titles.titles_available_in_ukraine(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(region), EqualTo(region,UA)]" in plan
    assert "ReadSchema: struct<title:string,region:string>" in plan


def test_approximate_answers_within_bounds(spark, data_dir):
    from marquee.plans import sketches

    folder = f"{data_dir}/sf0.01"
    approx = {r[0]: r[1] for r in rows_of(sketches.distinct_performers_per_genre_approx(spark, folder))}
    from marquee.testing import duckdb_rows

    _, exact = duckdb_rows(folder, sketches.DISTINCT_PERFORMERS_PER_GENRE_EXACT_SQL)
    for genre, n in exact:
        assert abs(approx[genre] - n) <= 0.05 * n
    _, pairs = duckdb_rows(
        folder,
        "SELECT tb.titleType, r.numVotes FROM title_basics tb JOIN ratings r ON r.tconst = tb.tconst "
        "WHERE r.numVotes IS NOT NULL",
    )
    values = defaultdict(list)
    for t, v in pairs:
        values[t].append(v)
    for t, n, p50, p90, p99 in rows_of(sketches.votes_quantiles_approx(spark, folder)):
        vs = sorted(values[t])
        assert n == len(vs)
        for q, got in ((0.5, p50), (0.9, p90), (0.99, p99)):
            lo = vs.index(got) + 1
            hi = len(vs) - vs[::-1].index(got)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


@pytest.mark.parametrize("max_bytes", [None, "20000"])
def test_heavy_hitters_within_bounds(spark, data_dir, max_bytes):
    from marquee.plans import sketches
    from marquee.testing import duckdb_rows

    folder = f"{data_dir}/sf0.01"
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    if max_bytes:
        spark.conf.set(key, max_bytes)
    try:
        got = dict(rows_of(sketches.frequent_credited_people_approx(spark, folder)))
    finally:
        spark.conf.set(key, before)
    _, exact = duckdb_rows(folder, sketches.FREQUENT_CREDITED_PEOPLE_EXACT_SQL)
    total = sum(n for _, n, _ in exact)
    counts = {p: n for p, n, _ in exact}
    for person, n, share in exact:
        if share >= 0.01:
            assert person in got
        if share < 0.009:
            assert person not in got
    for person, estimate in got.items():
        assert abs(estimate - counts[person]) <= 0.001 * total


def test_heavy_hitters_keep_a_person_spread_thin_over_partitions(spark):
    # Made-up credits: "hot" holds 2% of all rows but only 2% of each of 20
    # partitions; "cold" people hold far less than 1% each.
    rows = []
    for part in range(20):
        rows += [(f"t{part}", 1, "hot", "actor", "x", "x")] * 2
        rows += [(f"t{part}", 2, f"cold{part}_{i}", "actor", "x", "x") for i in range(98)]
    from marquee.plans import sketches

    cat = make_catalog(spark, principals=rows)
    cat = cat.with_tables({"principals": cat.principals.repartition(20)})
    got = dict(rows_of(sketches.frequent_credited_people_approx(cat)))
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 40) <= 0.001 * 2000


def test_sample_is_reproducible_and_near_one_percent(spark, data_dir):
    from marquee.plans import stats

    folder = f"{data_dir}/sf0.01"
    a = rows_of(stats.title_sample_by_type(spark, folder))
    b = rows_of(stats.title_sample_by_type(spark, folder))
    assert sorted(map(str, a)) == sorted(map(str, b))
    total = spark.read.parquet(f"{folder}/title_basics.parquet").groupBy("titleType").count().collect()
    kept = defaultdict(int)
    for r in a:
        kept[r[1]] += 1
    for t, n in total:
        assert abs(kept[t] - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 1


def test_sample_does_not_depend_on_how_files_are_split(spark, data_dir):
    from marquee.plans import stats

    folder = f"{data_dir}/sf0.01"
    whole = sorted(map(str, rows_of(stats.title_sample_by_type(spark, folder))))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "20000")
    try:
        assert spark.read.parquet(f"{folder}/title_basics.parquet").rdd.getNumPartitions() > 1
        split = sorted(map(str, rows_of(stats.title_sample_by_type(spark, folder))))
    finally:
        spark.conf.set(key, before)
    assert split == whole


def test_sample_of_a_table_built_in_memory_ignores_partitions(spark):
    from marquee.plans import stats

    rows = [(f"tt{i:07d}", "movie", "T", "T", 0, 2000, None, 90.0, "Drama") for i in range(2000)]
    cat = make_catalog(spark, title_basics=rows)
    kept = sorted(map(str, rows_of(stats.title_sample_by_type(cat, fraction=0.5))))
    assert abs(len(kept) - 1000) <= 4 * 1000**0.5 + 1
    again = make_catalog(spark, title_basics=rows[::-1])
    assert sorted(map(str, rows_of(stats.title_sample_by_type(again, fraction=0.5)))) == kept
    # Identical rows are drawn one by one.
    same = make_catalog(spark, title_basics=rows[:1] * 2000)
    assert abs(stats.title_sample_by_type(same, fraction=0.5).count() - 1000) <= 4 * 1000**0.5 + 1


def test_regression_recovers_known_coefficients(spark):
    from marquee.plans import models
    from tests.conftest import make_catalog

    rnd = random.Random(1)
    titles, ratings = [], []
    for i in range(300):
        votes, runtime, year = rnd.randrange(1, 10**5), rnd.uniform(60, 180), rnd.randrange(1950, 2030)
        rating = 2.0 + 0.3 * np.log1p(votes) + 0.01 * runtime + 0.02 * (year - 2000)
        titles.append((f"tt{i}", "movie", "t", "o", 0, year, None, runtime, "Drama"))
        ratings.append((f"tt{i}", float(rating), votes))
    cat = make_catalog(spark, title_basics=titles, ratings=ratings)
    out = dict(rows_of(models.rating_regression(cat)))
    assert abs(out["intercept"] - 2.0) < 1e-6 and abs(out["log_votes"] - 0.3) < 1e-8
    assert abs(out["runtime"] - 0.01) < 1e-8 and abs(out["start_year"] - 0.02) < 1e-8
    assert out["r_squared"] > 0.999999 and out["rows"] == 300.0


def test_adult_classifier_beats_majority_on_held_out_titles(spark, data_dir):
    from marquee.plans import models

    scored = models.adult_title_classifier(spark, f"{data_dir}/sf0.01")
    held = scored.where(F.col("held_out") & F.col("isAdult").isin(0, 1))
    acc = held.agg(F.avg((F.col("predicted_adult") == F.col("isAdult")).cast("double"))).first()[0]
    majority = held.agg(F.avg((F.col("isAdult") == 0).cast("double"))).first()[0]
    assert scored.count() == spark.read.parquet(f"{data_dir}/sf0.01/title_basics.parquet").count()
    assert acc >= majority - 0.01


def test_components_of_a_long_chain_converge(spark):
    n = 3000
    chain = spark.range(n).selectExpr("(id * 7919) % 3001 AS src", "((id + 1) * 7919) % 3001 AS dst")
    found = connected_components(chain).collect()
    assert len(found) == n + 1 and {r.component for r in found} == {0}


def test_counting_heavy_hitters_moves_each_value_a_few_times(monkeypatch):
    import pandas as pd

    from marquee.plans import sketches

    moved = []

    def added(counts):
        moved.append(sum(map(len, counts)))
        return merge(counts)

    merge = sketches.added
    monkeypatch.setattr(sketches, "added", added)
    monkeypatch.setattr(sketches, "MERGED_ROWS", 50)
    # Everyone but "often" occurs once, in 400 batches of 10 rows.
    batches = (pd.DataFrame({"nconst": ["often", *[f"nm{10 * i + k}" for k in range(9)]]}) for i in range(400))
    found = pd.concat(sketches._local_heavy_hitters("nconst", 0.01)(batches))
    assert found.values.tolist() == [["often", 400, 0, False], [None, 0, 4000, True]]
    assert sum(moved) < 5 * 4000

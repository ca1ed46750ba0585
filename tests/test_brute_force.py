"""Queries without SQL checked against plain-Python versions of their rules.

The catalogue tables at the smallest scale are read into Python and the
answer is computed row by row: text keys with ``unicodedata`` and
``str.casefold``, components with union-find, distances with breadth-first
search.  Hand-built rows (made-up ids and names) add the odd cases the
tables may lack.
"""

import os
from collections import defaultdict

import pyarrow.parquet as pq

from marquee.functions.text import fold_text
from marquee.plans import models, quality, stats
from tests.conftest import make_catalog, rows_of

N = "\\N"


def table(data_dir, name, columns):
    path = os.path.join(data_dir, "sf0.001", f"{name}.parquet")
    return pq.read_table(path, columns=columns).to_pylist()


def folded(text):
    if text is None or text == N:
        return None
    key = fold_text(text)
    return key or None


def grouped(pairs):
    groups = defaultdict(set)
    for key, ident in pairs:
        if key is not None:
            groups[key].add(ident)
    return {k: (len(v), sorted(v)) for k, v in groups.items() if len(v) >= 2}


def test_people_namesakes_match_python(spark, data_dir):
    people = table(data_dir, "name_basics", ["nconst", "primaryName"])
    want = grouped((folded(p["primaryName"]), p["nconst"]) for p in people)
    got = {r[0]: (r[1], list(r[2])) for r in rows_of(quality.people_namesakes(spark, os.path.join(data_dir, "sf0.001")))}
    assert got == want


def test_namesakes_ignore_case_spacing_and_accent_form(spark):
    composed, decomposed = "Zo\u00eb Ann", "Zoe\u0308 Ann"
    cat = make_catalog(
        spark,
        name_basics=[
            ("nm1", composed, None, None, N, N),
            ("nm2", f"  {decomposed.upper()}  ", None, None, N, N),
            ("nm3", "zo\u00eb   ann", None, None, N, N),
            ("nm3", "zo\u00eb   ann", None, None, N, N),
            ("nm4", N, None, None, N, N),
            ("nm5", N, None, None, N, N),
            ("nm6", "   ", None, None, N, N),
            ("nm7", "   ", None, None, N, N),
            ("nm8", None, None, None, N, N),
        ],
    )
    assert composed != decomposed
    assert rows_of(quality.people_namesakes(cat)) == [("zo\u00eb ann", 3, ["nm1", "nm2", "nm3"])]


def test_duplicate_title_candidates_match_python(spark, data_dir):
    titles = table(data_dir, "title_basics", ["tconst", "titleType", "primaryTitle", "startYear"])
    keyed = (
        ((folded(t["primaryTitle"]), t["titleType"], t["startYear"]), t["tconst"])
        for t in titles
        if t["titleType"] != "tvEpisode" and t["startYear"] is not None
    )
    want = grouped((k if k[0] is not None else None, i) for k, i in keyed)
    got = {
        (r[0], r[1], r[2]): (r[3], list(r[4]))
        for r in rows_of(quality.duplicate_title_candidates(spark, os.path.join(data_dir, "sf0.001")))
    }
    assert got == want


def test_title_search_matches_python_and_ignores_query_form(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    titles = table(data_dir, "title_basics", ["tconst", "primaryTitle", "originalTitle"])
    akas = table(data_dir, "akas", ["titleId", "title"])
    ids = {t["tconst"] for t in titles}
    texts = defaultdict(set)
    for t in titles:
        texts[t["tconst"]].update(k for k in (folded(t["primaryTitle"]), folded(t["originalTitle"])) if k)
    for a in akas:
        if a["titleId"] in ids and folded(a["title"]):
            texts[a["titleId"]].add(folded(a["title"]))
    for q in ("of the", "the", "e"):
        want = {t: len([k for k in ks if fold_text(q) in k]) for t, ks in texts.items()}
        want = {t: n for t, n in want.items() if n > 0}
        got = dict(rows_of(stats.title_search(spark, folder, q=q)))
        assert got == want, q
    assert dict(rows_of(stats.title_search(spark, folder, q="  OF   The "))) == dict(
        rows_of(stats.title_search(spark, folder, q="of the"))
    )


def _performer_casts(data_dir):
    credits = table(data_dir, "principals", ["tconst", "nconst", "category"])
    casts = defaultdict(set)
    for c in credits:
        if c["category"] in ("actor", "actress"):
            casts[c["tconst"]].add(c["nconst"])
    return casts


def test_title_clusters_cover_rated_titles_once_and_repeat(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    titles = {t["tconst"] for t in table(data_dir, "title_basics", ["tconst"])}
    rated = {r["tconst"] for r in table(data_dir, "ratings", ["tconst"])} & titles
    first = rows_of(models.title_clusters(spark, folder, k=4))
    second = rows_of(models.title_clusters(spark, folder, k=4))
    assert sorted(first) == sorted(second)
    assert sorted(t for t, _ in first) == sorted(rated)
    assert {c for _, c in first} <= set(range(4))

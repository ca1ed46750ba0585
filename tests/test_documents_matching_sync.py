"""Nested documents, list matching, dump syncs and report versions on small made-up tables."""

import json
import unicodedata
from collections import defaultdict

import pytest

from marquee.catalog import SCHEMAS
from marquee.plans import documents, matching, refresh, sync
from tests.conftest import make_catalog, rows_of

N = "\\N"


def title(tconst, name="A", year=2000, genres="Drama", kind="movie", original=None):
    return (tconst, kind, name, original or name, 0, year, None, 90.0, genres)


def test_documents_hold_everything_about_a_title(spark, tmp_path):
    cat = make_catalog(
        spark,
        title_basics=[title("tt1", "B"), title("tt1", "A", genres=" Drama,Crime,Drama,,\\N"), title("tt2", "", None, N), title("tt1", "B")],
        ratings=[("tt1", 5.0, 10), ("tt1", 6.0, 20), ("tt1", 7.0, None)],
        crew=[("tt1", "nm2, nm1,nm2,nm9", N), ("tt2", N, "nm1")],
        principals=[
            ("tt1", 2, "nm1", "actor", N, N),
            ("tt1", 2, "nm1", "actor", N, "other character"),
            ("tt1", 1, "nm9", "actress", N, N),
            ("tt1", 3, "nm2", "director", N, N),
            ("tt1", 4, "nm2", "Actor", N, N),
        ],
        name_basics=[("nm1", " Ann ", 1950, None, N, N), ("nm1", "Zoe", None, None, N, N), ("nm2", N, None, None, N, N)],
        akas=[
            ("tt1", 1, "Ä “x”\n", "DE", N, N, N, 0),
            ("tt1", 2, "A", N, N, N, N, 1),
            ("tt1", 3, "A", None, N, N, N, 1),
            ("tt1", 4, None, "FR", N, N, N, 0),
            ("tt1", 5, N, "FR", N, N, N, 0),
        ],
    )
    out = str(tmp_path / "documents")
    documents.title_documents(cat, out_dir=out)
    got = {r.tconst: r.asDict(recursive=True) for r in documents.title_documents(cat, out_dir=out).collect()}
    assert got == {
        "tt1": {
            "tconst": "tt1", "titleType": "movie", "primaryTitle": "A", "startYear": 2000, "averageRating": 6.0, "numVotes": 20,
            "genres": ["Drama", "Crime"],
            "directors": [{"nconst": "nm2", "name": None}, {"nconst": "nm1", "name": " Ann "}, {"nconst": "nm9", "name": None}],
            "performers": [
                {"ordering": 1, "nconst": "nm9", "name": None, "category": "actress"},
                {"ordering": 2, "nconst": "nm1", "name": " Ann ", "category": "actor"},
            ],
            "localised": [{"region": None, "title": "A"}, {"region": "DE", "title": "Ä “x”\n"}],
        },
        "tt2": {
            "tconst": "tt2", "titleType": "movie", "primaryTitle": None, "startYear": None, "averageRating": None, "numVotes": None,
            "genres": [], "directors": [], "performers": [], "localised": [],
        },
    }
    lines = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert sorted(d["tconst"] for d in lines) == ["tt1", "tt2"]


def test_outside_titles_are_matched_by_text_and_year(spark):
    titles = [
        title("tt1", "The  Café", 2000), title("tt1", "The Café", 2003), title("tt2", "Straße", 1990, original="Road"),
        title("tt3", "Road", 1991), title("tt4", N, 2000), title("tt5", "No year", None), title("tt6", " ", 2000),
    ]
    akas = [("tt3", 1, "La route", "FR", N, N, N, 0), ("tt8", 1, "Lost", "FR", N, N, N, 0)]
    listed = [
        ("THE CAFÉ", 2001, 1, "tt1"), ("the café ", 2004, 1, "tt1"), ("The Café", 2005, 0, None), ("STRASSE", 1989, 1, "tt2"),
        ("road", 1990, 2, None), ("Road", 1992, 1, "tt3"), ("la  ROUTE", 1991, 1, "tt3"), (N, 2000, 0, None), ("", 2000, 0, None),
        ("no year", 2000, 0, None), ("Lost", 2000, 0, None), (None, 2000, 0, None), ("Road", None, 0, None),
    ]
    assert unicodedata.normalize("NFC", "Café") == "Café"
    entries = spark.createDataFrame([r[:2] for r in listed] * 2, "title string, year int")
    got = matching.match_titles(make_catalog(spark, title_basics=titles, akas=akas), entries)
    status = {0: "unmatched", 1: "matched", 2: "ambiguous"}
    assert set(rows_of(got)) == {(t, y, n, status[n], c) for t, y, n, c in listed} and got.count() == len(listed)


def test_a_sync_logs_and_stores_exactly_the_differences(spark, tmp_path):
    store = str(tmp_path / "tables")

    def dump(ratings, episodes):
        made = {"ratings": ratings, "episode": episodes}
        return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in made.items()}

    old = dump([("tt1", 5.0, 1), ("tt1", 5.0, 1), ("tt2", None, 2), ("tt3", 3.0, 3), (None, 1.0, 1)], [("tt8", "tt1", 1, 1), ("tt8", "tt1", 2, 2)])
    assert {r.change for r in sync.sync_tables(old, store).collect()} == {"added"}
    new = dump([("tt1", 5.0, 1), ("tt2", 2.0, 2), ("tt4", 4.0, None), (None, 1.0, 2)], [("tt8", "tt1", 1, 2), ("tt8", "tt1", 2, 1), ("tt8", "tt1", 2, 1)])
    log = {(r.table_name, r.id): (r.change, r.changed_columns) for r in sync.sync_tables(new, store).collect()}
    assert log == {
        ("ratings", "tt2"): ("changed", ["averageRating"]),
        ("ratings", "tt3"): ("removed", []),
        ("ratings", "tt4"): ("added", []),
        ("ratings", None): ("changed", ["numVotes"]),
        ("episode", "tt8"): ("changed", []),  # other rows, made of the same values
    }
    for name, table in new.items():
        assert sorted(map(str, rows_of(sync.read_table(spark, store, name)))) == sorted(map(str, set(rows_of(table))))
    assert sync.sync_tables(new, store).collect() == []
    assert sync.read_table(spark, store, "ratings", as_of=0).count() == 4
    with pytest.raises(ValueError, match="no tables"):
        sync.read_table(spark, store, "ratings", as_of=2)


def test_report_versions_follow_what_had_arrived(spark, tmp_path):
    from datetime import datetime

    def change(i, rating, changed, arrived):
        return (i, "tt1", rating, 5, datetime(2026, *changed), datetime(2026, *arrived))

    changes = [change(1, 6.0, (1, 5), (1, 5)), change(2, 8.0, (2, 5), (2, 5)), change(3, 2.0, (1, 31), (2, 2)), change(4, None, (3, 9), (3, 9))]
    cat = make_catalog(
        spark,
        title_basics=[title("tt1", genres="Drama,Crime"), title("tt2", genres=N), title("tt3")],
        ratings=[("tt1", 4.0, 5), ("tt1", 9.0, 1), ("tt3", 5.0, 1)],
        rating_changes=changes,
    )
    got = defaultdict(dict)
    for version, genre, mean, n in rows_of(refresh.report_store_history(cat, out_dir=str(tmp_path / "store"))):
        got[version][genre] = (mean, n)
    assert got == {
        v: {"Drama": (drama, 2), "Crime": (crime, 1)} for v, drama, crime in [(0, 4.5, 4.0), (1, 5.5, 6.0), (2, 6.5, 8.0), (3, 5.0, None)]
    }

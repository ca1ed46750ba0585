"""Refreshing stored reports after the ratings merge.

The refreshed reports must equal the reports recomputed whole over the merged
ratings, row for row.  The hand-built catalogue (made-up ids and names) puts
one odd case on each title: a change delivered twice, a late change, a NULL
rating, a title rated only by the feed, repeated base rows, namesake people
and titles, a NULL region and a series whose rating moves between groups.
"""

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.plans import refresh
from marquee.plans.feed import merged_ratings
from marquee.testing import bag_difference, normalise, spark_rows
from tests.conftest import make_catalog, rows_of

N = "\\N"


def tb(tconst, ttype="movie", title=None, year=2021, runtime=90.0, genres_="Drama"):
    return (tconst, ttype, title or f"T {tconst}", f"O {tconst}", 0, year, None, runtime, genres_)


def credit(tconst, nconst, category="actor", ordering=1):
    return (tconst, ordering, nconst, category, N, N)


def change(cid, tconst, rating, votes, changed_hour, loaded_hour):
    return (cid, tconst, rating, votes, datetime(2026, 1, 1, changed_hour), datetime(2026, 1, 1, loaded_hour))


def small_catalog(spark):
    return make_catalog(
        spark,
        title_basics=[
            tb("tt1", title="Same", genres_="Drama,Comedy", runtime=100.0),
            tb("tt2", title="Same", genres_="Drama"),
            tb("tt3", ttype="tvSeries", title="Show", genres_="Drama", year=2019),
            tb("tt4", title="Newly rated", genres_="Horror", year=2020),
            tb("tt5", title="Repeated", genres_="Comedy", year=1999),
            tb("tt6", title="Quiet", genres_="Western", year=1950),
            tb("tt7", ttype="tvSeries", title="Other show", genres_="Drama", year=2010),
            tb("ep1", ttype="tvEpisode", title="Episode #1.1", genres_=N, year=2019),
            tb("ep2", ttype="tvEpisode", title="Episode #1.2", genres_=N, year=2019),
            tb("ep3", ttype="tvEpisode", title="Episode #1.1", genres_=N, year=2010),
        ],
        ratings=[
            ("tt1", 8.6, 60000),
            ("tt2", 7.0, 100),
            ("tt3", 8.0, 2000),
            ("tt5", 6.0, 10),
            ("tt5", 6.0, 10),
            ("tt6", 5.0, 50),
            ("tt7", 8.0, 300),
        ],
        rating_changes=[
            change(1, "tt1", 8.7, 70000, 5, 5),
            change(1, "tt1", 8.7, 70000, 5, 6),
            change(2, "tt1", 8.65, 65000, 3, 9),
            change(3, "tt3", 8.2, 2100, 4, 4),
            change(4, "tt4", 9.0, 1500, 2, 2),
            change(5, "tt2", None, 150, 7, 7),
            change(6, "tt99", 4.0, 1, 1, 1),
        ],
        crew=[("tt1", "nm1,nm2", N), ("tt2", "nm1", N), ("tt4", "nm3", N), ("tt6", "nm4", N), ("tt5", N, N)],
        principals=[
            credit("tt1", "nm5"),
            credit("tt1", "nm6", "actress", 2),
            credit("tt2", "nm5"),
            credit("tt6", "nm7"),
            credit("tt3", "nm5"),
            credit("ep1", "nm6", "actress"),
            credit("tt1", "nm1", "director", 3),
        ],
        name_basics=[
            ("nm1", "Ann", 1960, None, "director", N),
            ("nm2", "Ann", 1970, None, "director", N),
            ("nm3", "Bo", None, None, "director", N),
            ("nm4", "Cy", 1920, 1990, "director", N),
            ("nm5", "Dee", 1980, None, "actor", N),
            ("nm5", "Dee", 1980, None, "actor", N),
            ("nm6", None, 1985, None, "actress", N),
            ("nm7", "Eve", 1930, None, "actor", N),
        ],
        episode=[("ep1", "tt3", 1, 1), ("ep2", "tt3", 1, 2), ("ep3", "tt7", 1, 1)],
        akas=[
            ("tt1", 1, "Same", "US", N, N, N, 0),
            ("tt1", 2, "Pareil", None, N, N, N, 0),
            ("tt2", 1, "Same", "US", N, N, N, 0),
            ("tt6", 1, "Quiet", "FR", N, N, N, 0),
        ],
    )


def merged_catalog(cat: Catalog) -> Catalog:
    return cat.with_tables({"ratings": merged_ratings(cat).select("tconst", "averageRating", "numVotes")})


def assert_store_matches_full_recompute(spark, store, after):
    for name, spec in refresh.REFRESHABLE.items():
        got = normalise(spark_rows(refresh.read_stored(spark, store, name)))
        want = normalise(spark_rows(spec.report(after)))
        assert got == want, f"{name}\n{bag_difference(got, want)}"


def test_changed_titles_is_a_bag_difference(spark):
    schema = "tconst string, averageRating double, numVotes int"
    before = spark.createDataFrame([("a", 1.0, 1), ("a", 1.0, 1), ("b", 2.0, 2), ("c", None, 3), ("d", 4.0, 4)], schema)
    after = spark.createDataFrame([("a", 1.0, 1), ("b", 2.0, 2), ("c", None, 3), ("d", 4.5, 4), ("e", 5.0, 5)], schema)
    assert sorted(r[0] for r in rows_of(refresh.changed_titles(before, after))) == ["a", "d", "e"]


def test_refresh_equals_full_recompute_on_odd_rows(spark):
    cat = small_catalog(spark)
    store = tempfile.mkdtemp(prefix="store-")
    summary = {r["report"]: r for r in refresh.reports_incremental_refresh(cat, out_dir=store).collect()}
    assert set(summary) == set(refresh.REFRESHABLE)
    # tt1, tt2, tt3 and tt4 change; tt5 loses its repeated row; tt99 is new.
    assert {r["changed_titles"] for r in summary.values()} == {6}
    assert all(r["version"] == 1 for r in summary.values())
    assert_store_matches_full_recompute(spark, store, merged_catalog(cat))


def test_untouched_groups_keep_their_stored_rows(spark):
    cat = small_catalog(spark)
    store = tempfile.mkdtemp(prefix="store-")
    refresh.reports_incremental_refresh(cat, out_dir=store)
    stored = refresh.read_stored(spark, store, "average_rate_per_genre").collect()
    genres = {r["Genre"]: r["MoviesCount"] for r in stored}
    # Western (tt6) was not touched and keeps its row; Horror appears once tt4 is rated.
    assert genres["Western"] == 1
    assert genres["Horror"] == 1
    assert genres["Comedy"] == 2


def test_rerun_with_the_same_feed_rewrites_nothing(spark):
    cat = small_catalog(spark)
    store = tempfile.mkdtemp(prefix="store-")
    refresh.reports_incremental_refresh(cat, out_dir=store)
    _, first = refresh.current_version(spark, store)
    again = refresh.reports_incremental_refresh(cat, out_dir=store).collect()
    version, second = refresh.current_version(spark, store)
    assert version == 2
    assert all(r["changed_titles"] == 0 and not r["rewritten"] for r in again)
    assert {k: v for k, v in second.items() if k != refresh.RATINGS_ITEM} == {
        k: v for k, v in first.items() if k != refresh.RATINGS_ITEM
    }
    assert_store_matches_full_recompute(spark, store, merged_catalog(cat))


def test_other_tables_and_a_new_year_count_as_changes(spark):
    reports = {name: refresh.REFRESHABLE[name] for name in ("average_rate_per_genre", "top_genres_over_time")}
    cat = small_catalog(spark)
    store = tempfile.mkdtemp(prefix="store-")
    refresh.store_reports(cat, store, reports)

    def refreshed(source: Catalog) -> set[bool]:
        rows = refresh.refresh_store(source, store, source.ratings, reports).collect()
        for name, spec in reports.items():
            assert normalise(spark_rows(refresh.read_stored(spark, store, name))) == normalise(spark_rows(spec.report(source)))
        return {r["rewritten"] for r in rows}

    assert refreshed(cat) == {False}
    moved = cat.with_tables({"title_basics": cat.title_basics.withColumn("genres", F.lit("Musical"))})
    assert refreshed(moved) == {True}
    assert refreshed(moved) == {False}
    version, folders = refresh.current_version(spark, store)
    refresh.commit(spark, store, version + 1, folders | {"mark/year": "1999"})
    assert refreshed(moved) == {True}


def test_refresh_on_catalogue_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    cat = Catalog.from_parquet(spark, folder)
    store = tempfile.mkdtemp(prefix="store-")
    summary = refresh.reports_incremental_refresh(cat, out_dir=store).collect()
    assert all(r["changed_titles"] > 0 for r in summary)
    assert_store_matches_full_recompute(spark, store, merged_catalog(cat))

"""Keep stored reports current after the ratings merge without recomputing them whole.

Fourteen of the catalogue reports read ``ratings``.  When the change feed is
merged into the ratings table, only the titles whose ratings rows changed can
move those reports, and each changed title touches a small set of report
groups: its genres, its regions, its start year, the people credited on it,
its title text.  A refresh therefore

1. diffs the ratings the stored reports were built from against the merged
   ratings (a bag difference, so repeated base rows count too),
2. maps the changed titles to the output groups they touch, per report,
3. recomputes just those groups from a catalogue trimmed to the rows they
   read, and
4. writes each report's new content: its stored rows minus the touched
   groups, plus the recomputed ones.

The result equals a full recompute over the merged ratings, row for row.  When
something else that the reports read has changed, they are all computed whole.

Groups are named by output columns.  Where a report groups by an id it does
not show (a director shown by name), the group is the shown value, and the
trimmed catalogue holds every id that shows it, so namesakes are recomputed
together.  A coarser group is always correct, only less incremental.

Stored layout under the store folder::

    runs/<run id>/<report>/     Parquet, one folder per written report version
    runs/<run id>/ratings/      the ratings snapshot the versions agree with
    runs/<run id>/changed/      titles whose ratings changed in that run
    manifest/                   Parquet rows (version, item, folder)

A run writes its folders first and appends its manifest rows last, in one
small write.  Readers take the highest version in the manifest, so a run that
dies half way leaves the store at the previous version, and the next run
recomputes from there.  Old run folders are kept; removing them is up to the
owner of the store.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.catalog import CORE_TABLES, Catalog, as_catalog
from marquee.functions.lists import elements
from marquee.plans import directors, genres, people, series, titles
from marquee.plans.feed import merged_ratings
from marquee.plans.views import director_credits
from marquee.sources.versions import commit, current_version, new_run, write_once
from marquee.sources.workspace import work_dir

RATING_COLUMNS = ("tconst", "averageRating", "numVotes")

GroupFinder = Callable[[Catalog, Catalog, DataFrame], DataFrame]
"""(catalogue before, catalogue after, changed title ids) -> touched groups."""

Restrictor = Callable[[Catalog, DataFrame], Catalog]
"""(catalogue, touched groups) -> the catalogue trimmed to what they read."""


@dataclass(frozen=True)
class Refreshable:
    """A report that can be refreshed group by group.

    ``keys`` are output columns naming a group; ``groups`` finds the groups a
    set of changed titles touches, as a DataFrame of those columns; and
    ``restrict`` trims the catalogue to the rows those groups read, such that
    the report over the trimmed catalogue yields exactly their full rows.
    """

    report: Callable[[Catalog], DataFrame]
    keys: tuple[str, ...]
    groups: GroupFinder
    restrict: Restrictor


def _matches(df: DataFrame, groups: DataFrame, pairs: Mapping[str, str], how: str) -> DataFrame:
    """Semi or anti join of ``df`` with ``groups`` on NULL-safe equality.

    ``pairs`` maps a column of ``df`` to a column of ``groups``.  A NULL group
    value is a group like any other, as it is in the reports.
    """
    g = groups.select(*[F.col(gc).alias(f"_g{i}") for i, gc in enumerate(pairs.values())])
    cond = [F.col(dc).eqNullSafe(g[f"_g{i}"]) for i, dc in enumerate(pairs)]
    return df.join(g, cond, how)


def changed_titles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Title ids whose bag of ratings rows differs between two ratings tables.

    Exact repeats count, so a title whose base table holds two copies of one
    row changes when the merge leaves one.
    """
    b = before.select(*RATING_COLUMNS)
    a = after.select(*RATING_COLUMNS)
    return b.exceptAll(a).unionByName(a.exceptAll(b)).select("tconst").distinct()


# Touched groups, by the title attribute that places a title in a group.


def _changed_title_rows(cat: Catalog, changed: DataFrame) -> DataFrame:
    return cat.title_basics.join(changed, "tconst", "left_semi")


def _genres_of(name: str) -> GroupFinder:
    def find(before: Catalog, after: Catalog, changed: DataFrame) -> DataFrame:
        rows = _changed_title_rows(after, changed)
        return rows.select(F.explode(elements("genres")).alias(name)).distinct()

    return find


def _title_texts_of(name: str) -> GroupFinder:
    def find(before: Catalog, after: Catalog, changed: DataFrame) -> DataFrame:
        return _changed_title_rows(after, changed).select(F.col("primaryTitle").alias(name)).distinct()

    return find


def _start_years_of(name: str) -> GroupFinder:
    def find(before: Catalog, after: Catalog, changed: DataFrame) -> DataFrame:
        return _changed_title_rows(after, changed).select(F.col("startYear").alias(name)).distinct()

    return find


def _regions_of(name: str) -> GroupFinder:
    def find(before: Catalog, after: Catalog, changed: DataFrame) -> DataFrame:
        rows = after.akas.join(changed.withColumnRenamed("tconst", "titleId"), "titleId", "left_semi")
        return rows.select(F.col("region").alias(name)).distinct()

    return find


def _names_of(ids: DataFrame, cat: Catalog, name: str) -> DataFrame:
    """Every name any of ``ids`` is listed under."""
    return cat.name_basics.join(ids, "nconst", "left_semi").select(F.col("primaryName").alias(name)).distinct()


def _credited_names_of(name: str) -> GroupFinder:
    """Names of people with a credit of any category on a changed title."""

    def find(before: Catalog, after: Catalog, changed: DataFrame) -> DataFrame:
        ids = after.principals.join(changed, "tconst", "left_semi").select("nconst").distinct()
        return _names_of(ids, after, name)

    return find


def _director_names_of(name: str) -> GroupFinder:
    """Names of people in the directors list of a changed title."""

    def find(before: Catalog, after: Catalog, changed: DataFrame) -> DataFrame:
        ids = director_credits(after).join(changed, "tconst", "left_semi").select("nconst").distinct()
        return _names_of(ids, after, name)

    return find


def _series_ratings_of(name: str) -> GroupFinder:
    """Rating values, before and after, of changed titles that parent episodes."""

    def find(before: Catalog, after: Catalog, changed: DataFrame) -> DataFrame:
        parents = after.episode.select(F.col("parentTconst").alias("tconst")).join(changed, "tconst", "left_semi")
        parents = parents.distinct()
        values = [
            cat.ratings.join(parents, "tconst", "left_semi").select(F.col("averageRating").alias(name))
            for cat in (before, after)
        ]
        return values[0].unionByName(values[1]).distinct()

    return find


# Catalogues trimmed to what the touched groups read.


def _titles_where(cat: Catalog, keep: DataFrame) -> Catalog:
    """Only the title rows whose id is in ``keep`` (a ``tconst`` column)."""
    return cat.with_tables({"title_basics": cat.title_basics.join(keep, "tconst", "left_semi")})


def _by_genre(key: str) -> Restrictor:
    def restrict(cat: Catalog, groups: DataFrame) -> Catalog:
        listed = cat.title_basics.select("tconst", F.explode(elements("genres")).alias("_genre"))
        keep = _matches(listed, groups, {"_genre": key}, "left_semi").select("tconst").distinct()
        return _titles_where(cat, keep)

    return restrict


def _by_title_column(column: str, key: str) -> Restrictor:
    def restrict(cat: Catalog, groups: DataFrame) -> Catalog:
        return cat.with_tables({"title_basics": _matches(cat.title_basics, groups, {column: key}, "left_semi")})

    return restrict


def _by_region(key: str) -> Restrictor:
    def restrict(cat: Catalog, groups: DataFrame) -> Catalog:
        return cat.with_tables({"akas": _matches(cat.akas, groups, {"region": key}, "left_semi")})

    return restrict


def _people_named(cat: Catalog, groups: DataFrame, key: str) -> DataFrame:
    """Ids of everyone listed under a touched name, namesakes included."""
    named = _matches(cat.name_basics, groups, {"primaryName": key}, "left_semi")
    return named.select("nconst").distinct()


def _by_credited_name(key: str) -> Restrictor:
    def restrict(cat: Catalog, groups: DataFrame) -> Catalog:
        ids = _people_named(cat, groups, key)
        return cat.with_tables({"principals": cat.principals.join(ids, "nconst", "left_semi")})

    return restrict


def _by_director_name(key: str) -> Restrictor:
    def restrict(cat: Catalog, groups: DataFrame) -> Catalog:
        ids = _people_named(cat, groups, key)
        keep = director_credits(cat).join(ids, "nconst", "left_semi").select("tconst").distinct()
        return cat.with_tables({"crew": cat.crew.join(keep, "tconst", "left_semi")})

    return restrict


def _by_rating_value(key: str) -> Restrictor:
    def restrict(cat: Catalog, groups: DataFrame) -> Catalog:
        return cat.with_tables({"ratings": _matches(cat.ratings, groups, {"averageRating": key}, "left_semi")})

    return restrict


REFRESHABLE: dict[str, Refreshable] = {
    "average_rate_per_genre": Refreshable(
        genres.average_rate_per_genre, ("Genre",), _genres_of("Genre"), _by_genre("Genre")
    ),
    "popular_movies_by_country": Refreshable(
        titles.popular_movies_by_country, ("Region",), _regions_of("Region"), _by_region("Region")
    ),
    "most_popular_title_of_each_actor": Refreshable(
        people.most_popular_title_of_each_actor, ("Name",), _credited_names_of("Name"), _by_credited_name("Name")
    ),
    "popular_movies": Refreshable(
        titles.popular_movies, ("Title",), _title_texts_of("Title"), _by_title_column("primaryTitle", "Title")
    ),
    "top_genres_over_time": Refreshable(
        genres.top_genres_over_time,
        ("StartYear",),
        _start_years_of("StartYear"),
        _by_title_column("startYear", "StartYear"),
    ),
    "directors_best_titles": Refreshable(
        directors.directors_best_titles, ("FullName",), _director_names_of("FullName"), _by_director_name("FullName")
    ),
    "actor_analytics": Refreshable(people.actor_analytics, ("Genre",), _genres_of("Genre"), _by_genre("Genre")),
    "recent_movies_with_ratings": Refreshable(
        titles.recent_movies_with_ratings,
        ("primaryTitle",),
        _title_texts_of("primaryTitle"),
        _by_title_column("primaryTitle", "primaryTitle"),
    ),
    "best_movie_in_actor_career": Refreshable(
        people.best_movie_in_actor_career,
        ("ActorName",),
        _credited_names_of("ActorName"),
        _by_credited_name("ActorName"),
    ),
    "average_episodes_per_rating": Refreshable(
        series.average_episodes_per_rating, ("rating",), _series_ratings_of("rating"), _by_rating_value("rating")
    ),
    "last_and_least_successful_film_of_each_director": Refreshable(
        directors.last_and_least_successful_film_of_each_director,
        ("DirectorName",),
        _director_names_of("DirectorName"),
        _by_director_name("DirectorName"),
    ),
    "directors_with_biggest_amount_of_genres": Refreshable(
        directors.directors_with_biggest_amount_of_genres,
        ("primaryName",),
        _director_names_of("primaryName"),
        _by_director_name("primaryName"),
    ),
    "films_with_biggest_crew": Refreshable(
        directors.films_with_biggest_crew, ("Title",), _title_texts_of("Title"), _by_title_column("primaryTitle", "Title")
    ),
    "most_popular_directors": Refreshable(
        directors.most_popular_directors,
        ("primaryName",),
        _director_names_of("primaryName"),
        _by_director_name("primaryName"),
    ),
}
"""The reports that read ratings, with how each is refreshed."""


def refresh_groups(
    spec: Refreshable, stored: DataFrame, before: Catalog, after: Catalog, touched: DataFrame
) -> DataFrame:
    """A report's new content: stored rows outside the touched groups plus
    the touched groups recomputed over ``after`` trimmed to them."""
    pairs = {k: k for k in spec.keys}
    recomputed = _matches(spec.report(spec.restrict(after, touched)), touched, pairs, "left_semi")
    kept = _matches(stored.select(*recomputed.columns), touched, pairs, "left_anti")
    return kept.unionByName(recomputed)


# The store: versioned report folders and a manifest.

RATINGS_ITEM = "ratings"


def input_marks(cat: Catalog) -> dict[str, str]:
    """What besides ratings the reports were built from: the calendar year, and for each
    other table its number of rows and the sum of their hashes, whatever their order."""
    found = [cat.spark.range(1).select(F.lit("mark/year").alias("item"), F.year(F.current_date()).cast("string").alias("mark"))]
    for name in CORE_TABLES:
        if name != RATINGS_ITEM:
            total = F.sum(F.xxhash64(*cat[name].columns).cast("decimal(38,0)")).cast("string")
            mark = F.concat_ws(" ", F.count(F.lit(1)).cast("string"), total)
            found.append(cat[name].agg(mark.alias("mark")).select(F.lit(f"mark/{name}").alias("item"), "mark"))
    return dict(map(tuple, reduce(DataFrame.unionByName, found).collect()))  # a row for each table


def store_reports(
    cat: Catalog,
    store: str,
    reports: Mapping[str, Refreshable] = REFRESHABLE,
    parallelism: int = 4,
) -> int:
    """Compute every refreshable report over ``cat`` whole and commit them,
    with the ratings they were built from, as a new version of the store."""
    spark = cat.spark
    state = current_version(spark, store)
    version = 0 if state is None else state[0] + 1
    run = new_run(store)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        written = dict(
            pool.map(lambda item: (item[0], write_once(item[1].report(cat), f"{run}/{item[0]}")), reports.items())
        )
    written[RATINGS_ITEM] = write_once(cat.ratings.select(*RATING_COLUMNS), f"{run}/{RATINGS_ITEM}")
    commit(spark, store, version, written | input_marks(cat))
    return version


def refresh_store(
    cat: Catalog,
    store: str,
    new_ratings: DataFrame,
    reports: Mapping[str, Refreshable] = REFRESHABLE,
    parallelism: int = 4,
) -> DataFrame:
    """Bring the stored reports up to ``new_ratings`` and commit a new version.

    ``cat`` supplies every table but ratings; the ratings the stored version
    was built from come from the store.  Reports no changed title touches
    keep their folder.  If another table or the calendar year has changed since,
    every report is computed whole.  Returns one row per report: the new version, the
    number of changed titles, of touched groups and of rows now stored, and
    whether the report was rewritten.
    """
    spark = cat.spark
    state = current_version(spark, store)
    if state is None:
        raise ValueError(f"no stored reports under {store}; run store_reports first")
    version, folders = state
    run = new_run(store)

    before = cat.with_tables({"ratings": spark.read.parquet(folders[RATINGS_ITEM])})
    after_ratings = write_once(new_ratings.select(*RATING_COLUMNS), f"{run}/{RATINGS_ITEM}")
    after = cat.with_tables({"ratings": spark.read.parquet(after_ratings)})
    changed = spark.read.parquet(write_once(changed_titles(before.ratings, after.ratings), f"{run}/changed"))
    n_changed = changed.count()
    marks = input_marks(cat)
    stale = any(folders.get(item) != mark for item, mark in marks.items())

    def refresh(item: tuple[str, Refreshable]) -> tuple[str, str, int, bool]:
        name, spec = item
        if stale:
            return name, write_once(spec.report(after), f"{run}/{name}"), 0, True
        if n_changed == 0:
            return name, folders[name], 0, False
        touched = spark.read.parquet(write_once(spec.groups(before, after, changed), f"{run}/touched/{name}"))
        n_touched = touched.count()
        if n_touched == 0:
            return name, folders[name], 0, False
        stored = spark.read.parquet(folders[name])
        target = write_once(refresh_groups(spec, stored, before, after, touched), f"{run}/{name}")
        return name, target, n_touched, True

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(refresh, reports.items()))

    new_folders = marks | {name: folder for name, folder, _, _ in results}
    new_folders[RATINGS_ITEM] = after_ratings
    commit(spark, store, version + 1, new_folders)

    summary = [
        (name, version + 1, n_changed, n_touched, spark.read.parquet(folder).count(), rewritten)
        for name, folder, n_touched, rewritten in results
    ]
    schema = T.StructType(
        [
            T.StructField("report", T.StringType()),
            T.StructField("version", T.IntegerType()),
            T.StructField("changed_titles", T.LongType()),
            T.StructField("touched_groups", T.LongType()),
            T.StructField("rows", T.LongType()),
            T.StructField("rewritten", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(summary, schema)


def read_stored(spark: SparkSession, store: str, name: str, as_of: int | None = None) -> DataFrame:
    """A report's rows as of the store's current version, or of version ``as_of``."""
    state = current_version(spark, store, as_of)
    if state is None:
        raise ValueError(f"no stored reports of that version under {store}")
    return spark.read.parquet(state[1][name])


def reports_incremental_refresh(
    source: Catalog | SparkSession, path: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the ratings and refresh the stored reports
    that read ratings, recomputing only the groups the changed titles touch.

    ``out_dir`` is the report store.  When it holds no reports yet, they are
    first computed whole over the ratings table as given, which is the state
    before the merge.  Rerunning with the same feed finds no changed titles
    and leaves every report folder as it is.
    """
    cat = as_catalog(source, path)
    store = (out_dir or work_dir(cat.spark, "report_store")).rstrip("/")
    if current_version(cat.spark, store) is None:
        store_reports(cat, store)
    return refresh_store(cat, store, merged_ratings(cat))


def report_store_history(
    source: Catalog | SparkSession,
    path: str | None = None,
    out_dir: str | None = None,
    report: str = "average_rate_per_genre",
    cut_offs: Sequence[str] = ("2026-02-01 00:00:00+00:00", "2026-03-01 00:00:00+00:00"),
) -> DataFrame:
    """One report as it stood after each of several ratings merges, to compare them.

    The first version is built from the ratings alone.  A merge of all changes that had
    arrived before each cut-off, and at last of all changes, commits one more each.  The
    rows come from the store, each with the number of its ``version``; ``out_dir`` should
    be a new store.
    """
    cat = as_catalog(source, path)
    store = (out_dir or work_dir(cat.spark, "report_history")).rstrip("/")
    kept = {report: REFRESHABLE[report]}
    arrived = [F.lit(False), *(F.col("loadedAt") < F.lit(t).cast("timestamp") for t in cut_offs), F.lit(True)]
    merges = [merged_ratings(cat.with_tables({"rating_changes": cat.rating_changes.where(a)})) for a in arrived]
    first = store_reports(cat.with_tables({"ratings": merges[0].select(*RATING_COLUMNS)}), store, kept)
    for merged in merges[1:]:
        refresh_store(cat, store, merged, kept)
    stored = [
        read_stored(cat.spark, store, report, v).select(F.lit(v).alias("version"), "*")
        for v in range(first, first + len(merges))
    ]
    return reduce(DataFrame.unionByName, stored)


_MERGED_UNTIL_SQL = """
SELECT {version} AS version, tconst, averageRating FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY changedAt DESC NULLS LAST, changeId DESC,
                               numVotes DESC NULLS LAST, averageRating DESC NULLS LAST) AS rn
  FROM (SELECT tconst, averageRating, numVotes, changedAt, changeId FROM rating_changes WHERE {arrived}
        UNION ALL SELECT tconst, averageRating, numVotes, NULL, NULL FROM ratings) s) t
WHERE rn = 1
"""

_ARRIVED_SQL = ("false", "loadedAt < '2026-02-01 00:00:00+00'", "loadedAt < '2026-03-01 00:00:00+00'", "true")

REPORT_STORE_HISTORY_SQL = rf"""
WITH merged AS ({" UNION ALL ".join(_MERGED_UNTIL_SQL.format(version=v, arrived=a) for v, a in enumerate(_ARRIVED_SQL))}),
pairs AS (
  SELECT version, unnest(string_split(genres, ',')) AS Genre, CAST(round(averageRating * 10) AS BIGINT) AS tenths
  FROM title_basics JOIN merged USING (tconst))
SELECT version, Genre, ((2 * sum(tenths) + count(tenths)) // (2 * count(tenths))) / 10 AS AverageRating, count(*) AS MoviesCount
FROM pairs WHERE Genre <> '\N' GROUP BY version, Genre
"""

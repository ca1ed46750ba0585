"""Run every catalogue report on one binding of the tables and export each as CSV."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.catalog import Catalog
from marquee.plans import directors, genres, people, series, titles
from marquee.sources.catalog_io import load_parquet_catalog
from marquee.sources.delimited import read_csv, write_csv
from marquee.sources.workspace import work_dir

REPORTS: dict[str, Callable[[Catalog], DataFrame]] = {
    "average_rate_per_genre": genres.average_rate_per_genre,
    "popular_movies_by_country": titles.popular_movies_by_country,
    "most_popular_title_of_each_actor": people.most_popular_title_of_each_actor,
    "last_film_of_each_director": directors.last_film_of_each_director,
    "actors_who_are_younger_thirty": people.actors_who_are_younger_thirty,
    "titles_available_in_ukraine": titles.titles_available_in_ukraine,
    "popular_movies": titles.popular_movies,
    "total_number_of_movies_each_year_per_genre": genres.total_number_of_movies_each_year_per_genre,
    "top_genres_over_time": genres.top_genres_over_time,
    "directors_best_titles": directors.directors_best_titles,
    "actor_analytics": people.actor_analytics,
    "actor_collaborations": people.actor_collaborations,
    "adult_titles_shorter_then_five_min": titles.adult_titles_shorter_then_five_min,
    "actresses_younger_than_eleven": people.actresses_younger_than_eleven,
    "top10_actors_with_most_episodes": people.top10_actors_with_most_episodes,
    "recent_movies_with_ratings": titles.recent_movies_with_ratings,
    "best_movie_in_actor_career": people.best_movie_in_actor_career,
    "latest_movie_for_each_actor": people.latest_movie_for_each_actor,
    "average_episodes_per_rating": series.average_episodes_per_rating,
    "last_and_least_successful_film_of_each_director": directors.last_and_least_successful_film_of_each_director,
    "directors_with_biggest_amount_of_genres": directors.directors_with_biggest_amount_of_genres,
    "films_with_biggest_crew": directors.films_with_biggest_crew,
    "most_popular_directors": directors.most_popular_directors,
    "directors_with_most_films": directors.directors_with_most_films,
}
"""The 24 catalogue reports, by output folder name."""


def export_reports(
    cat: Catalog,
    out_dir: str,
    reports: Mapping[str, Callable[[Catalog], DataFrame]] = REPORTS,
    parallelism: int = 4,
) -> dict[str, str]:
    """Write each report to ``<out_dir>/<name>`` as headered CSV, replacing
    earlier output; returns the folder per report."""
    return {name: folder for name, (folder, _) in export_reports_counted(cat, out_dir, reports, parallelism).items()}


def export_reports_counted(
    cat: Catalog,
    out_dir: str,
    reports: Mapping[str, Callable[[Catalog], DataFrame]] = REPORTS,
    parallelism: int = 4,
) -> dict[str, tuple[str, int]]:
    """Like :func:`export_reports`, also returning the number of data rows
    each write produced.

    Each report is computed once: it is persisted, counted and written from
    the same stored partitions (in order, for a sorted report), then
    released.  The count is taken from the rows, not from the written files,
    because a one-column report's NULL is an empty line that a CSV reader
    skips, yet it is a row of the report.  Several reports are submitted at
    once from driver threads, so their independent jobs share the cluster
    instead of queueing one by one.
    """
    out_dir = out_dir.rstrip("/")

    def run(item: tuple[str, Callable[[Catalog], DataFrame]]) -> tuple[str, tuple[str, int]]:
        name, report = item
        target = f"{out_dir}/{name}"
        rows = report(cat).persist()
        try:
            n = rows.count()
            write_csv(rows, target)
        finally:
            rows.unpersist()
        return name, (target, n)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return dict(pool.map(run, reports.items()))


def report_batch_export(
    source: SparkSession | Catalog, path: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Bind the seven tables once, export all 24 reports and return (report,
    rows) with the number of data rows written to each folder."""
    cat = source if isinstance(source, Catalog) else load_parquet_catalog(source, path)
    spark = cat.spark
    out_dir = out_dir or work_dir(spark, "reports")
    written = export_reports_counted(cat, out_dir)
    counts = [(name, rows) for name, (_, rows) in written.items()]
    schema = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(counts, schema)


def read_report(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """A report folder read back with its column types."""
    return read_csv(spark, folder, schema)


def csv_sink(source: SparkSession | Catalog, path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the popular-films report to one CSV folder twice and read it back.

    The second write replaces the first, so the rows read back equal the
    report once, text and spacing included, with the report's column types.
    """
    cat = source if isinstance(source, Catalog) else Catalog.from_parquet(source, path)
    target = out_dir or work_dir(cat.spark, "popular_movies")
    report = titles.popular_movies(cat)
    write_csv(report, target)
    write_csv(report, target)
    return read_csv(cat.spark, target, report.schema).select(*[F.col(c) for c in report.columns])


def _report_count_sql() -> str:
    sqls = {
        "average_rate_per_genre": genres.AVERAGE_RATE_PER_GENRE_SQL,
        "popular_movies_by_country": titles.POPULAR_MOVIES_BY_COUNTRY_SQL,
        "most_popular_title_of_each_actor": people.MOST_POPULAR_TITLE_OF_EACH_ACTOR_SQL,
        "last_film_of_each_director": directors.LAST_FILM_OF_EACH_DIRECTOR_SQL,
        "actors_who_are_younger_thirty": people.ACTORS_WHO_ARE_YOUNGER_THIRTY_SQL,
        "titles_available_in_ukraine": titles.TITLES_AVAILABLE_IN_UKRAINE_SQL,
        "popular_movies": titles.POPULAR_MOVIES_SQL,
        "total_number_of_movies_each_year_per_genre": genres.GENRE_YEAR_ROWS_SQL,
        "top_genres_over_time": genres.TOP_GENRES_OVER_TIME_SQL,
        "directors_best_titles": directors.DIRECTORS_BEST_TITLES_SQL,
        "actor_analytics": people.ACTOR_ANALYTICS_SQL,
        "actor_collaborations": people.ACTOR_COLLABORATIONS_SQL,
        "adult_titles_shorter_then_five_min": titles.ADULT_TITLES_SHORTER_THEN_FIVE_MIN_SQL,
        "actresses_younger_than_eleven": people.ACTRESSES_YOUNGER_THAN_ELEVEN_SQL,
        "top10_actors_with_most_episodes": people.TOP10_ACTORS_WITH_MOST_EPISODES_SQL,
        "recent_movies_with_ratings": titles.RECENT_MOVIES_WITH_RATINGS_SQL,
        "best_movie_in_actor_career": people.BEST_MOVIE_IN_ACTOR_CAREER_SQL,
        "latest_movie_for_each_actor": people.LATEST_MOVIE_FOR_EACH_ACTOR_SQL,
        "average_episodes_per_rating": series.AVERAGE_EPISODES_PER_RATING_SQL,
        "last_and_least_successful_film_of_each_director": directors.LAST_AND_LEAST_SUCCESSFUL_FILM_OF_EACH_DIRECTOR_SQL,
        "directors_with_biggest_amount_of_genres": directors.DIRECTORS_WITH_BIGGEST_AMOUNT_OF_GENRES_SQL,
        "films_with_biggest_crew": directors.FILMS_WITH_BIGGEST_CREW_SQL,
        "most_popular_directors": directors.MOST_POPULAR_DIRECTORS_SQL,
        "directors_with_most_films": directors.DIRECTORS_WITH_MOST_FILMS_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS rows FROM ({sql}) q{i}"
        for i, (name, sql) in enumerate(sqls.items())
    )


REPORT_BATCH_EXPORT_SQL = _report_count_sql()

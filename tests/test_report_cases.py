"""Hand-built edge cases for the catalogue reports.

Every table here is a few rows written in the test (made-up ids and names),
chosen to hit one rule each: strict bounds, repeats that multiply, ``\\N``
as a value, NULL ordering, exact half-up rounding, namesakes.
"""

import pytest

from marquee.plans import careers, directors, genres, people, quality, series, stats, titles
from tests.conftest import make_catalog, rows_of

N = "\\N"


def tb(tconst, ttype="movie", title=None, year=2000, runtime=90.0, genres_="Drama", adult=0, original=None):
    return (tconst, ttype, title or f"T {tconst}", original or f"O {tconst}", adult, year, None, runtime, genres_)


def person(nconst, name, born=None, died=None, prof="actor"):
    return (nconst, name, born, died, prof, N)


def credit(tconst, nconst, category="actor", ordering=1):
    return (tconst, ordering, nconst, category, N, N)


def test_rating_mean_rounds_half_up_exactly(spark):
    # 7.2 and 7.3 average to 7.25, which a binary double can land below.
    cat = make_catalog(
        spark,
        title_basics=[tb("tt1", genres_="Drama"), tb("tt2", genres_="Drama,drama"), tb("tt3", genres_=N)],
        ratings=[("tt1", 7.2, 10), ("tt2", 7.3, 20), ("tt3", 9.0, 5)],
    )
    out = {r[0]: (r[1], r[2]) for r in rows_of(genres.average_rate_per_genre(cat))}
    assert out == {"Drama": (7.3, 2), "drama": (7.3, 1)}


def test_null_rating_counts_but_gives_null_mean(spark):
    cat = make_catalog(spark, title_basics=[tb("tt1", genres_="Horror")], ratings=[("tt1", None, 3)])
    assert rows_of(genres.average_rate_per_genre(cat)) == [("Horror", None, 1)]


def test_younger_thirty_needs_death_and_repeats_professions(spark):
    cat = make_catalog(
        spark,
        name_basics=[
            person("nm1", "Alive", 1994, None, "actor"),
            person("nm2", "Dead", 1994, 2020, "actor"),
            person("nm3", "Both", 1994, 2021, "actor,actress"),
            person("nm4", "Old", 1993, 2020, "actor"),
        ],
    )
    names = sorted(r[0] for r in rows_of(people.actors_who_are_younger_thirty(cat)))
    assert names == ["Both", "Both", "Dead"]


def test_actresses_bound_is_strict(spark):
    cat = make_catalog(
        spark,
        name_basics=[person("nm1", "A", 2012, None, "actress"), person("nm2", "B", 2013, None, "writer,actress")],
    )
    assert rows_of(people.actresses_younger_than_eleven(cat)) == [("B", 2013)]


def test_popular_movies_bounds_are_strict_and_repeats_multiply(spark):
    cat = make_catalog(
        spark,
        title_basics=[
            tb("tt1", runtime=61.0),
            tb("tt2", runtime=60.0),
            tb("tt3", runtime=120.0),
            tb("tt4", ttype="tvSeries", runtime=120.0),
            tb("tt5", ttype="tvMovie", runtime=120.0),
        ],
        ratings=[
            ("tt1", 8.6, 50001),
            ("tt1", 8.6, 50001),
            ("tt2", 9.0, 90000),
            ("tt3", 8.5, 90000),
            ("tt4", 9.0, 90000),
            ("tt5", 9.0, 50000),
        ],
    )
    assert rows_of(titles.popular_movies(cat)) == [("T tt1", 8.6, 61.0, 50001)] * 2


def test_ukraine_is_exact_and_sorted_nulls_first(spark):
    akas = [
        ("tt1", 1, "Б", "UA", N, N, N, 0),
        ("tt1", 2, None, "UA", N, N, N, 0),
        ("tt2", 1, "А", "UA", N, N, N, 0),
        ("tt2", 2, "А", "UA", N, N, N, 0),
        ("tt3", 1, "x", "ua", N, N, N, 0),
        ("tt3", 2, "y", "UA ", N, N, N, 0),
    ]
    cat = make_catalog(spark, akas=akas)
    assert rows_of(titles.titles_available_in_ukraine(cat)) == [(None,), ("А",), ("А",), ("Б",)]


def test_region_groups_keep_missing_marker_and_null_apart(spark):
    akas = [
        ("tt1", 1, "a", N, N, N, N, 1),
        ("tt2", 1, "b", None, N, N, N, 1),
        ("tt2", 2, "c", "UA", N, N, N, 0),
        ("tt1", 2, "d", "UA", N, N, N, 0),
    ]
    cat = make_catalog(spark, akas=akas, ratings=[("tt1", 6.0, 100), ("tt2", 7.0, 100), ("tt2", 8.0, 100)])
    out = sorted(rows_of(titles.popular_movies_by_country(cat)), key=lambda r: str(r[0]))
    assert out == [(None, 100, 8.0), ("UA", 100, 8.0), (N, 100, 6.0)]


def test_sole_director_only(spark):
    cat = make_catalog(
        spark,
        title_basics=[tb("tt1"), tb("tt2")],
        crew=[("tt1", "nm1", N), ("tt2", "nm1,nm2", N)],
        ratings=[("tt1", 5.0, 10), ("tt2", 9.0, 1000)],
        name_basics=[person("nm1", "Solo", prof="director"), person("nm2", "Other", prof=N)],
    )
    assert rows_of(directors.directors_best_titles(cat)) == [("Solo", "director", "T tt1", 5.0, 2000)]


def test_latest_film_then_fewest_votes(spark):
    cat = make_catalog(
        spark,
        title_basics=[tb("tt1", year=2010), tb("tt2", year=2020), tb("tt3", year=2020), tb("tt4", year=1000)],
        crew=[("tt1", "nm1", N), ("tt2", "nm1", N), ("tt3", "nm1,nm2", N), ("tt4", "nm2", N)],
        ratings=[("tt1", 5.0, 5), ("tt2", 5.0, 900), ("tt3", 5.0, 700), ("tt4", 5.0, 1)],
        name_basics=[person("nm1", "D", 1970), person("nm2", "E", 1980)],
    )
    out = sorted(rows_of(directors.last_and_least_successful_film_of_each_director(cat)))
    assert out == [("D", 1970, 2020, 700), ("E", 1980, 2020, 700)]


def test_crew_size_counts_missing_marker_once_and_needs_votes(spark):
    cat = make_catalog(
        spark,
        title_basics=[tb("tt1"), tb("tt2"), tb("tt3")],
        crew=[("tt1", "nm1,nm2,nm2", "nm3,nm4,nm5"), ("tt2", N, N), ("tt3", "nm1", N)],
        ratings=[("tt1", 5.0, 1001), ("tt2", 5.0, 2000), ("tt3", 5.0, 1000)],
    )
    assert sorted(rows_of(directors.films_with_biggest_crew(cat))) == [("T tt1", 2), ("T tt2", 1)]


def test_genre_count_keeps_missing_marker(spark):
    cat = make_catalog(
        spark,
        title_basics=[tb("tt1", genres_="Drama"), tb("tt2", genres_=N), tb("tt3", genres_=None)],
        crew=[("tt1", "nm1", N), ("tt2", "nm1", N), ("tt3", "nm1", N)],
        ratings=[("tt1", 5.0, 1), ("tt2", 5.0, 1), ("tt3", 5.0, 1)],
        name_basics=[person("nm1", "D")],
    )
    assert rows_of(directors.directors_with_biggest_amount_of_genres(cat)) == [("D", 2)]


def test_director_votes_and_films_multiply(spark):
    cat = make_catalog(
        spark,
        title_basics=[tb("tt1"), tb("tt1"), tb("tt2", ttype="short")],
        crew=[("tt1", "nm1,nm1,nm2", N), ("tt2", "nm1", N)],
        ratings=[("tt1", 5.0, 10), ("tt2", 5.0, 99)],
        name_basics=[person("nm1", "D", 1950), person("nm2", "E", None)],
    )
    votes = dict(rows_of(directors.most_popular_directors(cat)))
    assert votes == {"D": 40, "E": 20}
    films = sorted(rows_of(directors.directors_with_most_films(cat)))
    assert films == [("D", 1950, 4), ("E", None, 2)]


def test_collaborations_merge_namesakes_and_skip_null_names(spark):
    cat = make_catalog(
        spark,
        principals=[
            credit("tt1", "nm1"), credit("tt1", "nm2"), credit("tt2", "nm1"), credit("tt2", "nm2"),
            credit("tt3", "nm3"), credit("tt3", "nm4"), credit("tt4", "nm3"), credit("tt4", "nm4"),
            credit("tt5", "nm5"), credit("tt5", "nm6", "actress"), credit("tt6", "nm5"), credit("tt6", "nm6", "actress"),
        ],
        name_basics=[
            person("nm1", "Same"), person("nm2", "Same"), person("nm3", None), person("nm4", "A"),
            person("nm5", "X"), person("nm6", "Y", prof="actress"),
        ],
    )
    assert rows_of(people.actor_collaborations(cat)) == [("A", "A", 2), ("Same", "Same", 2)]


def test_actor_analytics_repeats_lists_and_rank_gaps(spark):
    cat = make_catalog(
        spark,
        title_basics=[tb("tt1", genres_="Drama"), tb("tt2", genres_="Drama"), tb("tt3", genres_="Drama")],
        ratings=[("tt1", 8.0, 1), ("tt2", 5.0, 1), ("tt3", 9.0, 1)],
        principals=[
            credit("tt1", "nm1"), credit("tt1", "nm1", ordering=2), credit("tt2", "nm1"),
            credit("tt3", "nm2"), credit("tt3", "nm3"), credit("tt2", "nm4", "actress"),
        ],
        name_basics=[person("nm1", "P"), person("nm2", "Q"), person("nm3", "R"), person("nm4", "S")],
    )
    out = {r[0]: r[1:] for r in rows_of(people.actor_analytics(cat))}
    assert out["P"] == ("Drama", 2, 7.0, "[Drama, Drama, Drama]", 3)
    assert out["Q"][3:] == ("[Drama]", 1) and out["R"][4] == 1
    assert "S" not in out


def test_pivot_cells_without_titles_are_null(spark):
    cat = make_catalog(spark, title_basics=[tb("tt1", genres_="Drama", year=2000), tb("tt2", genres_="Comedy", year=2001), tb("tt3", genres_="\\N", year=1970)])
    out = {r[0]: tuple(r[1:]) for r in rows_of(genres.total_number_of_movies_each_year_per_genre(cat))}
    assert out == {"Drama": (1, None), "Comedy": (None, 1)}


def test_top_genre_needs_first_listed_rated_title(spark):
    cat = make_catalog(
        spark,
        title_basics=[
            tb("tt1", year=1999, genres_="Action,Drama"),
            tb("tt2", year=1999, genres_="Comedy,Drama"),
            tb("tt3", year=1998, genres_="Drama"),
        ],
        ratings=[("tt1", 5.0, 10), ("tt2", 5.0, 20), ("tt3", 5.0, 30)],
    )
    assert rows_of(genres.top_genres_over_time(cat, as_of_year=2024)) == [(1998, "Drama", 30)]


def test_latest_movie_null_year_only_when_all_null(spark):
    cat = make_catalog(
        spark,
        title_basics=[tb("tt1", year=None), tb("tt2", year=2000), tb("tt3", year=None)],
        principals=[credit("tt1", "nm1"), credit("tt2", "nm1", "writer"), credit("tt3", "nm2", "self")],
        name_basics=[person("nm1", "A"), person("nm2", "B")],
    )
    out = sorted(rows_of(people.latest_movie_for_each_actor(cat)))
    assert out == [("A", "T tt2", 2000), ("B", "T tt3", None)]


def test_best_movie_skips_dangling_titles(spark):
    cat = make_catalog(
        spark,
        title_basics=[tb("tt2", ttype="tvEpisode")],
        ratings=[("tt1", 9.9, 1), ("tt2", 6.0, 1)],
        principals=[credit("tt1", "nm1"), credit("tt2", "nm1", "writer")],
        name_basics=[person("nm1", "A")],
    )
    assert rows_of(people.best_movie_in_actor_career(cat)) == [("A", "T tt2", 6.0, 2000)]


def test_episode_numbers_are_averaged_per_season(spark):
    episodes = [(f"te{s}{e}", "tt1", s, e) for s, last in ((1, 3), (2, 5)) for e in range(1, last + 1)]
    cat = make_catalog(
        spark,
        title_basics=[tb("tt1", ttype="tvSeries")],
        ratings=[("tt1", 8.0, 100)],
        episode=episodes + [("tex", "tt1", None, None)],
    )
    assert rows_of(series.average_episodes_per_rating(cat)) == [(8.0, 2.5, 8)]


def test_top_episodes_counts_pairs_with_episode_rows(spark):
    cat = make_catalog(
        spark,
        principals=[credit("te1", "nm1"), credit("te1", "nm1"), credit("te2", "nm2", "actress"), credit("te2", "nm3", "self")],
        episode=[("te1", "tt1", 1, 1), ("te1", "tt1", 1, 1), ("te2", "tt1", 1, 2)],
    )
    assert rows_of(people.top10_actors_with_most_episodes(cat)) == [("nm1", 4), ("nm2", 1)]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_reports_do_not_depend_on_partitioning(spark, data_dir, parts):
    from marquee.catalog import Catalog

    base = Catalog.from_parquet(spark, f"{data_dir}/sf0.001")
    shuffled = Catalog.from_frames(spark, {n: base[n].repartition(parts) for n in base.names()})
    for report in (directors.last_film_of_each_director, people.best_movie_in_actor_career, genres.top_genres_over_time):
        assert sorted(map(str, rows_of(report(base)))) == sorted(map(str, rows_of(report(shuffled))))


def test_wide_credits_keep_title_types_as_stored(spark):
    cat = make_catalog(
        spark,
        title_basics=[tb("tt1", "7"), tb("tt2", ""), tb("tt3", None), tb("tt4", N)],
        principals=[credit(f"tt{i}", "nm1") for i in range(1, 6)],
        ratings=[("tt1", 5.0, 1)],
        name_basics=[person("nm1", "One")],
    )
    found = {r["tconst"]: r["titleType"] for r in stats.credits_enriched(cat).collect()}
    assert found == {"tt1": "7", "tt2": "", "tt3": None, "tt4": N, "tt5": None}


def test_quarantined_credits_by_first_broken_rule(spark):
    twice = credit("tt1", "nm1", ordering=2)
    cat = make_catalog(
        spark,
        title_basics=[tb("tt1")],
        name_basics=[person("nm1", "One")],
        principals=[credit("tt1", "nm1"), twice, twice, twice, credit("tt9", "nm9"), credit("tt1", "nm9"), credit("tt1", "nm1", "juggler")],
    )
    clean, broken = quality.split_credits(cat)
    assert sorted(r["ordering"] for r in clean.collect()) == [1, 2]
    assert sorted(r["reason"] for r in broken.collect()) == ["category_unknown", "person_missing", "repeat", "repeat", "title_missing"]


def test_episode_gaps_count_numbers_once_and_from_one(spark):
    numbers = [("s1", 1, 0), ("s1", 1, 1), ("s1", 1, 1), ("s1", 1, 4), ("s1", 2, 1), ("s1", 2, 2), ("s2", None, 9)]
    rows = [(f"tt{i}", parent, season, number) for i, (parent, season, number) in enumerate(numbers)]
    assert rows_of(careers.season_episode_gaps(make_catalog(spark, episode=rows))) == [("s1", 1, 4, 2, 2)]


def test_title_search_looks_up_only_the_ids_found(spark):
    cat = make_catalog(
        spark,
        title_basics=[tb("tt0", title="Night of the Fox")] + [tb(f"tt{i}") for i in range(1, 50)],
        akas=[
            ("tt7", 1, "Lord  OF the Lake", "GB", N, N, N, 0),
            ("tt99", 1, "Out of the Catalogue", "GB", N, N, N, 0),
        ],
    )
    out = stats.title_search(cat)
    assert sorted(rows_of(out)) == [("tt0", 1), ("tt7", 1)]
    folders = {file.rsplit("/", 1)[0] for file in out.inputFiles()}
    assert sorted(spark.read.parquet(folder).count() for folder in folders) == [2, 3]


def test_repeated_credits_are_looked_for_after_the_shuffle(spark):
    cat = make_catalog(spark, principals=[credit("tt1", "nm1"), credit("tt1", "nm1"), credit("tt1", "nm2")])
    out = stats.distinct_credits(cat)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "HashAggregate" not in plan.split("Exchange")[1]
    assert sorted(r["nconst"] for r in out.collect()) == ["nm1", "nm2"]

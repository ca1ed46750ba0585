"""Descriptive statistics of the catalogue: distributions, rollups, trends."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.catalog import MISSING, Catalog, as_catalog
from marquee.functions.lists import clean_elements, elements
from marquee.functions.numeric import exact_mean, tenths
from marquee.functions.text import fold_text, text_key
from marquee.operators.top import top_n_per_group
from marquee.plans.views import films, performer_credits
from marquee.sources.workspace import work_dir, written


def decade_of(c: str) -> F.Column:
    """Start year rounded down to a multiple of ten."""
    return (F.col(c) - F.pmod(F.col(c), F.lit(10))).cast("int")


def region_language_counts(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Localised title rows and distinct titles per (region, language) as stored."""
    cat = as_catalog(source, path)
    return cat.akas.groupBy("region", "language").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("titleId").alias("titles")
    )


REGION_LANGUAGE_COUNTS_SQL = """
SELECT region, language, count(*) AS rows, count(DISTINCT titleId) AS titles FROM akas GROUP BY region, language
"""


def title_translation_coverage(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Per title, the number of distinct regions (trimmed, upper case; ``\\N``
    and empty left out) it has a localised title in, zero included."""
    cat = as_catalog(source, path)
    region = F.upper(F.regexp_replace(F.col("region"), r"^\s+|\s+$", ""))
    localised = (
        cat.akas.select(F.col("titleId").alias("tconst"), region.alias("_r"))
        .where(F.col("_r").isNotNull() & (F.col("_r") != "") & (F.col("_r") != MISSING))
        .groupBy("tconst")
        .agg(F.count_distinct("_r").alias("_n"))
    )
    return (
        cat.title_basics.select("tconst")
        .distinct()
        .join(localised, "tconst", "left")
        .select("tconst", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("regions"))
    )


TITLE_TRANSLATION_COVERAGE_SQL = r"""
WITH r AS (
  SELECT titleId AS tconst, upper(regexp_replace(region, '^\s+|\s+$', '', 'g')) AS reg FROM akas
), c AS (
  SELECT tconst, count(DISTINCT reg) AS n FROM r WHERE reg IS NOT NULL AND reg <> '' AND reg <> '\N' GROUP BY tconst
)
SELECT t.tconst, CAST(coalesce(c.n, 0) AS BIGINT) AS regions
FROM (SELECT DISTINCT tconst FROM title_basics) t LEFT JOIN c ON c.tconst = t.tconst
"""


def top_titles_per_decade(
    source: Catalog | SparkSession, path: str | None = None, per_decade: int = 10
) -> DataFrame:
    """The ``per_decade`` most-voted rated films of each decade of start year,
    ties by title id.

    The row-number filter becomes a group limit applied on each partition
    before the shuffle, so a decade with most of the films never reaches one
    task whole.
    """
    cat = as_catalog(source, path)
    decades = films(cat).where(F.col("startYear").isNotNull()).select("tconst", decade_of("startYear").alias("decade"))
    votes = cat.ratings.groupBy("tconst").agg(F.max("numVotes").alias("numVotes")).where(F.col("numVotes").isNotNull())
    ranked = top_n_per_group(
        decades.distinct().join(votes, "tconst"),
        ["decade"],
        [F.col("numVotes").desc(), F.col("tconst").asc()],
        per_decade,
    )
    return ranked.select("decade", F.col("rank").cast("int").alias("rank"), "tconst", "numVotes")


TOP_TITLES_PER_DECADE_SQL = """
WITH f AS (
  SELECT DISTINCT tconst, CAST(startYear - (startYear % 10) AS INTEGER) AS decade FROM title_basics
  WHERE titleType IN ('movie', 'tvMovie') AND startYear IS NOT NULL
), v AS (SELECT tconst, max(numVotes) AS numVotes FROM ratings GROUP BY tconst HAVING max(numVotes) IS NOT NULL)
SELECT decade, CAST(rank AS INTEGER) AS rank, tconst, numVotes FROM (
  SELECT f.decade, f.tconst, v.numVotes,
         row_number() OVER (PARTITION BY f.decade ORDER BY v.numVotes DESC, f.tconst ASC) AS rank
  FROM f JOIN v ON v.tconst = f.tconst) t
WHERE rank <= 10
"""


def rating_histogram(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """(title row, ratings row) pairs per title type and whole-point bucket."""
    cat = as_catalog(source, path)
    pairs = cat.title_basics.select("tconst", "titleType").join(
        cat.ratings.where(F.col("averageRating").isNotNull()).select("tconst", "averageRating"), "tconst"
    )
    return pairs.groupBy("titleType", F.floor("averageRating").cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("titles")
    )


RATING_HISTOGRAM_SQL = """
SELECT tb.titleType, CAST(floor(r.averageRating) AS INTEGER) AS bucket, count(*) AS titles
FROM title_basics tb JOIN ratings r ON r.tconst = tb.tconst
WHERE r.averageRating IS NOT NULL GROUP BY ALL
"""


def runtime_stats_by_type_decade(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Count, mean and exact median runtime per title type and decade.

    The median comes from a histogram of runtimes per group: runtimes take
    few distinct values, so cumulative counts over the histogram find the
    middle values without sorting or collecting a group's rows.
    """
    cat = as_catalog(source, path)
    rows = cat.title_basics.where((F.col("runtimeMinutes") > 0) & F.col("startYear").isNotNull()).select(
        "titleType", decade_of("startYear").alias("decade"), F.col("runtimeMinutes").alias("v")
    )
    keys = ["titleType", "decade"]
    hist = rows.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*keys).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    cum = hist.select(
        *keys,
        "v",
        "_c",
        F.sum("_c").over(upto).alias("_cum"),
        F.sum("_c").over(whole).alias("_n"),
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1

    def holds(k: F.Column) -> F.Column:
        return (F.col("_cum") >= k) & (F.col("_cum") - F.col("_c") < k)

    return cum.groupBy(*keys).agg(
        F.sum("_c").alias("titles"),
        (F.sum(F.col("v") * F.col("_c")) / F.sum("_c")).alias("mean_runtime"),
        ((F.max(F.when(holds(lo), F.col("v"))) + F.max(F.when(holds(hi), F.col("v")))) / 2).alias("median_runtime"),
    )


RUNTIME_STATS_BY_TYPE_DECADE_SQL = """
SELECT titleType, CAST(startYear - (startYear % 10) AS INTEGER) AS decade, count(*) AS titles,
       avg(runtimeMinutes) AS mean_runtime, median(runtimeMinutes) AS median_runtime
FROM title_basics WHERE runtimeMinutes > 0 AND startYear IS NOT NULL GROUP BY ALL
"""


def genre_decade_rollup(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Rated film (row, genre) counts by genre and decade, with per-genre
    subtotals and a grand total, as one rollup."""
    cat = as_catalog(source, path)
    rated = (
        films(cat)
        .where(F.col("startYear").isNotNull())
        .join(cat.ratings.select("tconst"), "tconst", "left_semi")
        .select(F.explode(elements("genres")).alias("genre"), decade_of("startYear").alias("decade"))
    )
    level = (
        F.when(F.grouping_id() == 0, F.lit("genre_decade"))
        .when(F.grouping_id() == 1, F.lit("genre"))
        .otherwise(F.lit("all"))
    )
    return rated.rollup("genre", "decade").agg(F.count(F.lit(1)).alias("titles"), level.alias("level")).select(
        "level", "genre", "decade", "titles"
    )


GENRE_DECADE_ROLLUP_SQL = r"""
WITH g AS (
  SELECT unnest(string_split(genres, ',')) AS genre, CAST(startYear - (startYear % 10) AS INTEGER) AS decade
  FROM title_basics tb
  WHERE titleType IN ('movie', 'tvMovie') AND startYear IS NOT NULL
    AND EXISTS (SELECT 1 FROM ratings r WHERE r.tconst = tb.tconst)
)
SELECT CASE grouping(genre, decade) WHEN 0 THEN 'genre_decade' WHEN 1 THEN 'genre' ELSE 'all' END AS level,
       genre, decade, count(*) AS titles
FROM g WHERE genre <> '\N' GROUP BY ROLLUP (genre, decade)
"""


def genre_cooccurrence(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Titles listing both genres of each unordered pair of different genres.

    A title lists few genres, so pairs are generated per title with a plain
    self-join on the title id; the genre vocabulary bounds each group.
    """
    cat = as_catalog(source, path)
    tags = cat.title_basics.select("tconst", F.explode(clean_elements("genres")).alias("g")).distinct()
    a, b = tags.alias("a"), tags.alias("b")
    return (
        a.join(b, (F.col("a.tconst") == F.col("b.tconst")) & (F.col("a.g") < F.col("b.g")))
        .groupBy(F.col("a.g").alias("genre1"), F.col("b.g").alias("genre2"))
        .agg(F.count(F.lit(1)).alias("titles"))
    )


GENRE_COOCCURRENCE_SQL = r"""
WITH t AS (
  SELECT DISTINCT tconst, regexp_replace(g, '^\s+|\s+$', '', 'g') AS g FROM (
    SELECT tconst, unnest(string_split(genres, ',')) AS g FROM title_basics WHERE genres <> '\N') x
), c AS (SELECT DISTINCT tconst, g FROM t WHERE g <> '' AND g <> '\N')
SELECT a.g AS genre1, b.g AS genre2, count(*) AS titles
FROM c a JOIN c b ON a.tconst = b.tconst AND a.g < b.g GROUP BY ALL
"""


def genre_rating_moving_average(
    source: Catalog | SparkSession, path: str | None = None, years: int = 5
) -> DataFrame:
    """Per genre and start year: pairs, mean rating and the trailing
    ``years``-year moving average weighted by pairs.

    The moving window runs over the per-(genre, year) totals, so each
    window partition holds one row per year, not one per title.
    """
    cat = as_catalog(source, path)
    pairs = (
        cat.title_basics.where(F.col("startYear").isNotNull())
        .select("tconst", "startYear", "genres")
        .join(
            cat.ratings.where(F.col("averageRating").isNotNull()).select("tconst", tenths("averageRating").alias("t")),
            "tconst",
        )
        .select(F.explode(elements("genres")).alias("genre"), "startYear", "t")
    )
    yearly = pairs.groupBy("genre", "startYear").agg(F.sum("t").alias("_t"), F.count(F.lit(1)).alias("titles"))
    trailing = Window.partitionBy("genre").orderBy("startYear").rangeBetween(-(years - 1), 0)
    return yearly.select(
        "genre",
        "startYear",
        "titles",
        exact_mean("_t", "titles").alias("mean_rating"),
        exact_mean(F.sum("_t").over(trailing), F.sum("titles").over(trailing)).alias("moving_avg"),
    )


GENRE_RATING_MOVING_AVERAGE_SQL = r"""
WITH p AS (
  SELECT unnest(string_split(tb.genres, ',')) AS genre, tb.startYear, r.averageRating
  FROM title_basics tb JOIN ratings r ON r.tconst = tb.tconst
  WHERE tb.startYear IS NOT NULL AND r.averageRating IS NOT NULL
), y AS (
  SELECT genre, startYear, count(*) AS titles, sum(averageRating) AS s FROM p WHERE genre <> '\N' GROUP BY ALL
)
SELECT genre, startYear, titles, s / titles AS mean_rating,
       sum(s) OVER w / sum(titles) OVER w AS moving_avg
FROM y WINDOW w AS (PARTITION BY genre ORDER BY startYear RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def title_search(source: Catalog | SparkSession, path: str | None = None, q: str = "of the") -> DataFrame:
    """Titles whose main, original or any localised title contains ``q``,
    ignoring case, spacing and Unicode form; hits counts the distinct folded
    texts that match."""
    cat = as_catalog(source, path)
    needle = fold_text(q) or ""
    tb = cat.title_basics
    texts = (
        tb.select("tconst", F.col("primaryTitle").alias("text"))
        .unionByName(tb.select("tconst", F.col("originalTitle").alias("text")))
        .unionByName(cat.akas.select(F.col("titleId").alias("tconst"), F.col("title").alias("text")))
        .where(F.col("text").isNotNull() & (F.col("text") != MISSING))
        .select("tconst", text_key("text").alias("key"))
        .where(F.col("key").contains(needle))
    )
    # Localised titles may name an unknown id.  The catalogue is looked through for the few
    # ids found, so no task holds all of its ids.
    found = written(texts, "titles-found")
    known = written(tb.select("tconst").join(found, "tconst", "left_semi"), "known-titles")
    return found.join(known, "tconst", "left_semi").groupBy("tconst").agg(F.count_distinct("key").alias("hits"))


def title_sample_by_type(
    source: Catalog | SparkSession, path: str | None = None, fraction: float = 0.01, seed: int = 20240601
) -> DataFrame:
    """Reproducible Bernoulli sample: each title row kept independently with
    probability ``fraction``, so every title type is sampled in proportion.

    A row's draw is a hash of the seed, its file name and its row index in
    that file, so the sample depends only on the input files and the seed,
    never on how Spark splits the files into tasks.  In tables not read from
    files, the row's content and its number among identical rows take the
    place of file and index.
    """
    cat = as_catalog(source, path)
    tb = cat.title_basics

    def drawn(*place: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), *place), F.lit(1 << 53)) / F.lit(float(1 << 53)) < F.lit(fraction)

    try:
        tb.select("_metadata.file_name", "_metadata.row_index").schema
    except AnalysisException:
        copies = tb.groupBy(*tb.columns).agg(F.count(F.lit(1)).alias("_n"))
        rows = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
        # A hash skips NULLs, so each column also says whether it has a value.
        content = [c for name in tb.columns for c in (F.col(name).isNull(), F.col(name))]
        return rows.where(drawn(*content, F.col("_copy"))).select(*tb.columns)
    return tb.where(drawn(F.col("_metadata.file_name"), F.col("_metadata.row_index")))


def distinct_credits(cat: Catalog) -> DataFrame:
    """The credits without exact repeats.

    Hardly a credit repeats, so looking for repeats before the shuffle would only fill each
    task's memory with all rows of its part of the file.
    """
    return cat.principals.repartition(*cat.principals.columns).distinct()


def credits_enriched(
    source: Catalog | SparkSession, path: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Wide credit table: each distinct credit with its title, rating and person
    (NULL where missing), written partitioned by title type and read back.

    The folders carry a copy of the type: a folder name can't tell an empty text from
    NULL or the text "7" from a number, so the column itself stays in the files.
    """
    cat = as_catalog(source, path)
    credits = distinct_credits(cat).select("tconst", "ordering", "nconst", "category")
    titles = cat.title_basics.distinct().select("tconst", "titleType", "primaryTitle", "startYear")
    ratings = cat.ratings.distinct()
    people = cat.name_basics.distinct().select("nconst", "primaryName")
    wide = (
        credits.join(titles, "tconst", "left")
        .join(ratings, "tconst", "left")
        .join(people, "nconst", "left")
        .select(
            "tconst", "ordering", "nconst", "category", "titleType", "primaryTitle", "startYear",
            "averageRating", "numVotes", "primaryName",
        )
    )
    target = out_dir or work_dir(cat.spark, "credits_enriched")
    wide.withColumn("type_folder", F.col("titleType")).write.mode("overwrite").partitionBy("type_folder").parquet(target)
    return cat.spark.read.parquet(target).select(*wide.columns)


CREDITS_ENRICHED_SQL = """
SELECT c.tconst, c.ordering, c.nconst, c.category, t.titleType, t.primaryTitle, t.startYear,
       r.averageRating, r.numVotes, n.primaryName
FROM (SELECT DISTINCT * FROM principals) c
LEFT JOIN (SELECT DISTINCT * FROM title_basics) t ON t.tconst = c.tconst
LEFT JOIN (SELECT DISTINCT * FROM ratings) r ON r.tconst = c.tconst
LEFT JOIN (SELECT DISTINCT * FROM name_basics) n ON n.nconst = c.nconst
"""

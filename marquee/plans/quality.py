"""Catalogue quality control: broken links, repeated keys, impossible values.

Checks that compare a large table with a key set first count the large
table per key, so a person holding a large share of the credits becomes a
single row before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import MISSING, Catalog, as_catalog
from marquee.functions.lists import elements
from marquee.functions.text import text_key
from marquee.plans.views import CREDIT_CATEGORIES
from marquee.sources.workspace import work_dir, written


def _repeated_key_rows(df: DataFrame, key: str) -> DataFrame:
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > 1).agg(F.sum("_n").alias("violations"))


def _dangling_rows(df: DataFrame, key: str, ids: DataFrame, id_col: str) -> DataFrame:
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    keys = ids.select(F.col(id_col).alias(key)).distinct()
    return counts.join(keys, key, "left_anti").agg(F.sum("_n").alias("violations"))


def _matching_rows(df: DataFrame, predicate: F.Column) -> DataFrame:
    return df.agg(F.count(F.when(predicate, 1)).alias("violations"))


def catalog_validate(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """One row per check with the number of offending rows (repeats counted).

    Key repeats count every row of a repeated key; dangling links count
    referencing rows whose id is absent; range checks let NULL pass.
    """
    cat = as_catalog(source, path)
    tb, rt, nb, pr, ak, ep = cat.title_basics, cat.ratings, cat.name_basics, cat.principals, cat.akas, cat.episode
    directors = cat.crew.select(F.explode(elements("directors")).alias("nconst"))
    checks = [
        ("title_key_repeat", "title_basics", _repeated_key_rows(tb, "tconst")),
        ("rating_key_repeat", "ratings", _repeated_key_rows(rt, "tconst")),
        ("person_key_repeat", "name_basics", _repeated_key_rows(nb, "nconst")),
        ("credit_title_missing", "principals", _dangling_rows(pr, "tconst", tb, "tconst")),
        ("credit_person_missing", "principals", _dangling_rows(pr, "nconst", nb, "nconst")),
        ("rating_title_missing", "ratings", _dangling_rows(rt, "tconst", tb, "tconst")),
        ("aka_title_missing", "akas", _dangling_rows(ak, "titleId", tb, "tconst")),
        ("episode_parent_missing", "episode", _dangling_rows(ep, "parentTconst", tb, "tconst")),
        ("director_missing", "crew", _dangling_rows(directors, "nconst", nb, "nconst")),
        ("year_out_of_range", "title_basics", _matching_rows(tb, ~F.col("startYear").between(1870, 2035))),
        (
            "rating_out_of_range",
            "ratings",
            _matching_rows(rt, ~F.col("averageRating").between(1, 10) | (F.col("numVotes") < 0)),
        ),
        ("category_unknown", "principals", _matching_rows(pr, ~F.col("category").isin(*CREDIT_CATEGORIES))),
        ("death_before_birth", "name_basics", _matching_rows(nb, F.col("deathYear") < F.col("birthYear"))),
    ]
    out = None
    for name, table, df in checks:
        part = df.select(
            F.lit(name).alias("check_name"),
            F.lit(table).alias("table_name"),
            F.coalesce(F.col("violations").cast("bigint"), F.lit(0).cast("bigint")).alias("violations"),
        )
        out = part if out is None else out.unionByName(part)
    return out


_CATEGORY_LIST = ", ".join(f"'{c}'" for c in CREDIT_CATEGORIES)

CATALOG_VALIDATE_SQL = rf"""
SELECT 'title_key_repeat' AS check_name, 'title_basics' AS table_name,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS violations
FROM (SELECT count(*) AS n FROM title_basics GROUP BY tconst HAVING count(*) > 1) t
UNION ALL SELECT 'rating_key_repeat', 'ratings', CAST(coalesce(sum(n), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM ratings GROUP BY tconst HAVING count(*) > 1) t
UNION ALL SELECT 'person_key_repeat', 'name_basics', CAST(coalesce(sum(n), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM name_basics GROUP BY nconst HAVING count(*) > 1) t
UNION ALL SELECT 'credit_title_missing', 'principals', count(*) FROM principals p
WHERE NOT EXISTS (SELECT 1 FROM title_basics tb WHERE tb.tconst = p.tconst)
UNION ALL SELECT 'credit_person_missing', 'principals', count(*) FROM principals p
WHERE NOT EXISTS (SELECT 1 FROM name_basics nb WHERE nb.nconst = p.nconst)
UNION ALL SELECT 'rating_title_missing', 'ratings', count(*) FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM title_basics tb WHERE tb.tconst = r.tconst)
UNION ALL SELECT 'aka_title_missing', 'akas', count(*) FROM akas a
WHERE NOT EXISTS (SELECT 1 FROM title_basics tb WHERE tb.tconst = a.titleId)
UNION ALL SELECT 'episode_parent_missing', 'episode', count(*) FROM episode e
WHERE NOT EXISTS (SELECT 1 FROM title_basics tb WHERE tb.tconst = e.parentTconst)
UNION ALL SELECT 'director_missing', 'crew', count(*) FROM (
  SELECT unnest(string_split(directors, ',')) AS nconst FROM crew) d
WHERE d.nconst <> '\N' AND NOT EXISTS (SELECT 1 FROM name_basics nb WHERE nb.nconst = d.nconst)
UNION ALL SELECT 'year_out_of_range', 'title_basics', count(*) FROM title_basics
WHERE startYear < 1870 OR startYear > 2035
UNION ALL SELECT 'rating_out_of_range', 'ratings', count(*) FROM ratings
WHERE averageRating < 1 OR averageRating > 10 OR numVotes < 0
UNION ALL SELECT 'category_unknown', 'principals', count(*) FROM principals
WHERE category NOT IN ({_CATEGORY_LIST})
UNION ALL SELECT 'death_before_birth', 'name_basics', count(*) FROM name_basics WHERE deathYear < birthYear
"""


QUARANTINE_COLUMNS = ("tconst", "ordering", "nconst", "category", "job", "characters")


def split_credits(cat: Catalog) -> tuple[DataFrame, DataFrame]:
    """Credit rows as (clean, quarantined-with-reason).

    Rules in order: title_missing, person_missing, category_unknown, repeat.
    Of each group of identical rows that passed the first three, one copy is
    clean and the others are quarantined as repeats.
    """
    cols = list(QUARANTINE_COLUMNS)
    titles = cat.title_basics.select("tconst").distinct().withColumn("_has_title", F.lit(True))
    # Written, so that the join can split the credits of the busiest person.
    people = written(cat.name_basics.select("nconst").distinct(), "person-ids").withColumn("_has_person", F.lit(True))
    flagged = cat.principals.join(titles, "tconst", "left").join(people, "nconst", "left")
    reason = (
        F.when(F.col("_has_title").isNull(), F.lit("title_missing"))
        .when(F.col("_has_person").isNull(), F.lit("person_missing"))
        .when(~F.col("category").isin(*CREDIT_CATEGORIES), F.lit("category_unknown"))
    )
    # Written once, so that the clean and the quarantined rows don't each repeat the joins.
    flagged = written(flagged.select(*cols, reason.alias("reason")), "flagged-credits")
    broken = flagged.where(F.col("reason").isNotNull())
    copies = flagged.where(F.col("reason").isNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    clean = copies.select(*cols)
    repeats = copies.where(F.col("_n") > 1).select(
        *cols, F.explode(F.array_repeat(F.lit("repeat"), (F.col("_n") - 1).cast("int"))).alias("reason")
    )
    return clean, broken.unionByName(repeats)


def credits_quarantine(
    source: Catalog | SparkSession, path: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write the clean credits and the quarantined credits (with the first rule
    each broke) as Parquet tables; return the quarantined rows read back."""
    cat = as_catalog(source, path)
    out_dir = (out_dir or work_dir(cat.spark, "credits")).rstrip("/")
    clean, quarantined = split_credits(cat)
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean")
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return cat.spark.read.parquet(f"{out_dir}/quarantine")


CREDITS_QUARANTINE_SQL = rf"""
WITH f AS (
  SELECT p.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM title_basics tb WHERE tb.tconst = p.tconst) THEN 'title_missing'
    WHEN NOT EXISTS (SELECT 1 FROM name_basics nb WHERE nb.nconst = p.nconst) THEN 'person_missing'
    WHEN p.category NOT IN ({_CATEGORY_LIST}) THEN 'category_unknown' END AS reason
  FROM principals p
), g AS (
  SELECT tconst, ordering, nconst, category, job, characters, count(*) AS n
  FROM f WHERE reason IS NULL GROUP BY ALL
)
SELECT tconst, ordering, nconst, category, job, characters, reason FROM f WHERE reason IS NOT NULL
UNION ALL
SELECT tconst, ordering, nconst, category, job, characters, 'repeat' FROM g, range(CAST(n - 1 AS BIGINT)) r
"""


def original_title_check(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Titles whose localised rows do not mark exactly one original title."""
    cat = as_catalog(source, path)
    per_title = cat.akas.groupBy(F.col("titleId").alias("tconst")).agg(
        F.count(F.lit(1)).alias("akas_rows"),
        F.count(F.when(F.col("isOriginalTitle") == 1, 1)).alias("originals"),
    )
    return per_title.join(cat.title_basics.select("tconst"), "tconst", "left_semi").where(F.col("originals") != 1)


ORIGINAL_TITLE_CHECK_SQL = """
SELECT a.titleId AS tconst, count(*) AS akas_rows, count(*) FILTER (WHERE a.isOriginalTitle = 1) AS originals
FROM akas a WHERE a.titleId IN (SELECT tconst FROM title_basics)
GROUP BY a.titleId HAVING count(*) FILTER (WHERE a.isOriginalTitle = 1) <> 1
"""


def known_for_without_credit(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Known-for links (person, title) that no credit row of any category backs."""
    cat = as_catalog(source, path)
    links = cat.name_basics.select("nconst", F.explode(elements("knownForTitles")).alias("tconst")).distinct()
    credited = cat.principals.select("nconst", "tconst")
    return links.join(credited, ["nconst", "tconst"], "left_anti")


KNOWN_FOR_WITHOUT_CREDIT_SQL = r"""
SELECT DISTINCT k.nconst, k.tconst FROM (
  SELECT nconst, unnest(string_split(knownForTitles, ',')) AS tconst FROM name_basics) k
WHERE k.tconst <> '\N'
  AND NOT EXISTS (SELECT 1 FROM principals p WHERE p.nconst = k.nconst AND p.tconst = k.tconst)
"""


def writer_directors(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """People listed as both director and writer in one crew row of a title."""
    cat = as_catalog(source, path)
    both = F.array_intersect(elements("directors"), elements("writers"))
    return cat.crew.select("tconst", F.explode(both).alias("nconst")).distinct()


WRITER_DIRECTORS_SQL = r"""
SELECT DISTINCT tconst, nconst FROM (
  SELECT tconst, unnest(list_intersect(string_split(directors, ','), string_split(writers, ','))) AS nconst
  FROM crew) t
WHERE nconst <> '\N'
"""


def _grouped_ids(df: DataFrame, keys: list[str], id_col: str, count_name: str) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.count_distinct(id_col).alias(count_name), F.array_sort(F.collect_set(id_col)).alias("ids"))
        .where(F.col(count_name) >= 2)
    )


def people_namesakes(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Groups of different person ids whose names match after Unicode NFC,
    trimming, collapsing spaces and case folding."""
    cat = as_catalog(source, path)
    named = cat.name_basics.where(F.col("primaryName").isNotNull() & (F.col("primaryName") != MISSING)).select(
        "nconst", text_key("primaryName").alias("name_key")
    )
    named = named.where(F.col("name_key") != "").select("name_key", "nconst").distinct()
    return _grouped_ids(named, ["name_key"], "nconst", "people").select("name_key", "people", "ids")


def duplicate_title_candidates(source: Catalog | SparkSession, path: str | None = None) -> DataFrame:
    """Different ids with the same folded title, type and start year, episodes
    excluded."""
    cat = as_catalog(source, path)
    tb = cat.title_basics.where(
        (F.col("titleType") != "tvEpisode")
        & F.col("startYear").isNotNull()
        & F.col("primaryTitle").isNotNull()
        & (F.col("primaryTitle") != MISSING)
    )
    keyed = tb.select("tconst", "titleType", "startYear", text_key("primaryTitle").alias("title_key"))
    keyed = keyed.where(F.col("title_key") != "").distinct()
    return _grouped_ids(keyed, ["title_key", "titleType", "startYear"], "tconst", "titles").select(
        "title_key", "titleType", "startYear", "titles", "ids"
    )


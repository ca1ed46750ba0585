"""Benchmark passages inside training documents, found as a set-containment join.

A benchmark item is cut into *windows* of ten consecutive words (a shorter item is
one window).  A document that holds a window holds every five-word shingle of it, so
it is enough to look for one of them, and the rarest costs least:

1. Count the benchmark's shingles over all documents.  A window with a shingle that
   no document has cannot occur and is dropped.
2. Join documents on the rarest shingle of each remaining window.
3. Keep a match when the window fits into the document at that place and all of its
   words are there in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import all_columns, ascii_lower, id_and_text, quoted, read_table, stored, with_own_id

WINDOW = 10
SHINGLE = 5

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
"""Everything in ASCII but digits and lower-case letters."""

BROADCAST_ROWS = 500_000
"""Benchmark tables up to so many rows (well under 100 MB) are sent to every task;
larger ones are joined by shuffling places, without the documents' words."""


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(text), SEPARATORS), "")


def shingle_at(words: Column, place: Column, width: int) -> Column:
    """A hash of ``width`` words from ``place`` (counted from 0), NULL past the end."""
    run = [F.get(words, place + k) for k in range(width)]
    return F.when(place + width <= F.size(words), F.xxhash64(F.lit(width), *run))


def benchmark_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows: ``window`` (its words) and ``items`` (ids, as strings, of
    the items that have it)."""
    words = items.select(
        quoted(id_col).cast("string").alias("item"), words_of(quoted(text_col).cast("string")).alias("words")
    ).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(1)))
    return (
        words.select("item", "words", F.explode(starts).alias("start"))
        .select("item", F.slice("words", F.col("start"), F.lit(WINDOW)).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
    )


def sized(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """What each document holds of the benchmark: ``doc_id``, ``n_words``, ``n_hit``
    (words inside any occurrence of a window) and ``items`` (sorted ids of the items
    with a window there).

    NULL and empty texts have no words and hold nothing.  Rows that repeat an id and a
    text give one row; texts that share an id give one each.  Without documents there
    are no rows, without items no hits.
    """
    windows = stored(benchmark_windows(items, item_id_col, item_text_col), "windows")
    width = F.least(F.size("window"), F.lit(SHINGLE))
    widths = sorted(r[0] for r in windows.select(width).distinct().collect())  # five values at most

    texts = id_and_text(docs, id_col, text_col)
    words = texts.select("doc_id", F.xxhash64("text").alias("_copy"), words_of(F.col("text")).alias("words"))
    placed = words.select("doc_id", "_copy", "words", F.posexplode_outer("words").alias("place", "_word"))
    place = F.col("place")
    if len(widths) == 1:
        keyed = placed.withColumn("key", shingle_at(F.col("words"), place, widths[0]))
    else:
        keys = [shingle_at(F.col("words"), place, w) for w in widths] or [F.lit(None).cast("long")]
        keyed = placed.withColumn("key", F.explode(F.array(*keys)))

    # The benchmark's shingles, and how often documents have each.
    offsets = F.explode(F.sequence(F.lit(0), F.size("window") - width)).alias("offset")
    key = F.coalesce(*[F.when(width == w, shingle_at(F.col("window"), F.col("offset"), w)) for w in widths or [1]])
    shingles = stored(windows.select("window", "items", offsets).withColumn("key", key), "shingles")
    wanted = shingles.select("key").distinct()
    counts = keyed.select("key").join(sized(wanted, shingles.count()), "key").groupBy("key").agg(F.count("*").alias("n"))

    # Per window its rarest shingle; an inner minimum of 0 means that it occurs nowhere.
    rarity = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key", "offset")
    anchors = shingles.join(counts, "key", "left").groupBy("window", "items").agg(F.min(rarity).alias("least"))
    anchors = stored(
        anchors.where("least.n > 0").select(
            "window", "items", F.col("least.key").alias("_key"), F.col("least.offset").alias("_offset")
        ),
        "anchors",
    )

    begin = F.col("place") - F.col("_offset")
    length = F.size("window")
    fits = (begin >= 0) & (begin + length <= F.size("words"))
    same = F.slice("words", F.greatest(begin, F.lit(0)) + 1, length) == F.col("window")
    if anchors.count() <= BROADCAST_ROWS:
        found = keyed.join(F.broadcast(anchors), (F.col("key") == F.col("_key")) & fits & same, "left")
    else:
        met = keyed.select(F.col("doc_id").alias("_doc"), F.col("_copy").alias("_text"), "place", "key")
        # Stored, so that the join can split a document in which very many windows may lie.
        met = stored(met.join(anchors, F.col("key") == F.col("_key")), "met-windows")
        owner = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_copy") == F.col("_text"))
        found = words.join(met, owner & fits & same, "left")
    hit = F.when(F.col("window").isNotNull(), F.struct(begin.alias("start"), (begin + length).alias("end")))
    # Each document's first word stays whether it matches or not, so every document has a row.
    per_document = (
        found.where(F.col("window").isNotNull() | (F.coalesce("place", F.lit(0)) == 0))
        .select("doc_id", "_copy", F.size("words").alias("n"), hit.alias("hit"), "items")
        .groupBy("doc_id", "_copy")
        .agg(F.max("n").alias("n"), F.collect_set("hit").alias("hits"), F.collect_set("items").alias("items"))
    )

    def cover(seen: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"], seen["upto"]), F.lit(0))
        return F.struct((seen["n"] + new).alias("n"), F.greatest(seen["upto"], span["end"]).alias("upto"))

    nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    covered = F.aggregate(F.array_sort("hits"), nothing, cover, lambda seen: seen["n"])
    return per_document.select(
        "doc_id",
        F.col("n").cast("long").alias("n_words"),
        covered.cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items they are from."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage.

    All other rows stay as they are, also with a NULL in any column.  Rows that repeat an id
    go together if one of them holds a passage.  Without items, or without rows, nothing goes.
    """
    rows, own = with_own_id(docs)
    found = find_contamination(rows, items, id_col=own).where("n_hit > 0")
    hit = found.select(F.col("doc_id").alias(own)).distinct()
    return rows.join(hit, own, "left_anti").select(all_columns(docs))

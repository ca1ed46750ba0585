"""Quality rules: boilerplate lines of a host, and documents with little else.

Two kinds of rules decide on a document.  The first need only its own text: it is too
short, or much of it repeats itself.  The others need the whole host: menus, notices and
licence lines stand in many of a host's documents.  Lines are compared by a hash of their
words, without case and spacing.  A line that stands in more of a host's documents than
the limits allow is taken out, and a document that has lost most of its words, or has too
few left, is rejected.

Copies of one text count as one document of their host, so that a text that was crawled
many times isn't taken for boilerplate.  The second limit is a share of the host, so a
growing host keeps its judgement.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import quoted, read_table, stored

LEAST_WORDS = 50
"""A document needs so many words, before and after lines are taken out."""

MOST_REPEATED = 50
"""Most words, in percent, that may stand in three-word windows found twice or more."""

MOST_LOST = 50
"""Most words, in percent, that a document may lose with its frequent lines."""

LINE_DOCUMENTS = 10
"""A line in fewer of a host's documents always stays."""

LINE_PERCENT = 2
"""So does a line in at most this share of them."""

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
PROFILE = (
    f"row long, doc_id long, host string, {', '.join(f'{c} long' for c in COUNTS)}, "
    "text_hash long, line_hashes array<long>, line_words array<int>"
)


def repeated_words(words: list[bytes]) -> int:
    """How many of ``words`` stand in a window of three that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    often = Counter(windows)
    total = end = 0
    for k, window in enumerate(windows):
        if often[window] > 1:
            total += k + 3 - max(k, end)
            end = k + 3
    return total


def signed(number: int) -> int:
    """An unsigned 64-bit number as the signed one with the same bits."""
    return number - (1 << 64) if number >> 63 else number


def profile(text: str) -> tuple:
    """The counts of one text, its hash, and the hash and number of words of each line."""
    raw = text.encode()
    words = raw.split()
    lines = raw.split(b"\n")
    parts = [line.lower().split() for line in lines]
    filled = [line for line, p in zip(lines, parts, strict=True) if p]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(filled) - len(set(filled)),
        repeated_words(words),
        signed(xxhash.xxh3_64_intdigest(raw)),
        [signed(xxhash.xxh3_64_intdigest(b" ".join(p))) for p in parts],
        [len(p) for p in parts],
    )


def profiles(rows: DataFrame) -> DataFrame:
    """Counts and line hashes for rows of (row, doc_id, host, text)."""
    schema = pa.schema(
        [("row", pa.int64()), ("doc_id", pa.int64()), ("host", pa.string())]
        + [(c, pa.int64()) for c in (*COUNTS, "text_hash")]
        + [("line_hashes", pa.list_(pa.int64())), ("line_words", pa.list_(pa.int32()))]
    )

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*(profile(t.as_py()) for t in batch.column(3)), strict=True)
            made = [pa.array(c, t) for c, t in zip(found, schema.types[3:], strict=True)] if len(batch) else []
            if made:
                yield pa.record_batch([c.cast(t) for c, t in zip(batch.columns[:3], schema.types[:3], strict=True)] + made, schema)

    return rows.mapInArrow(measured, PROFILE)


def frequent_lines(lines: DataFrame, hosts: DataFrame) -> DataFrame:
    """``(host, line)`` above both limits, from rows of (host, line, text_hash)."""
    counted = lines.groupBy("host", "line").agg(F.count_distinct("text_hash").alias("n"))
    often = counted.where(F.col("n") >= LINE_DOCUMENTS).join(hosts, F.col("host").eqNullSafe(F.col("_host")))
    return often.where(F.col("n") * 100 > F.col("texts") * LINE_PERCENT).select("host", "line")


def judged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, the counts of its text, ``base_failed``
    (the rules on the text alone), ``kept``, ``lost_words`` and ``lost_lines``, the numbers
    from 0 of the lines to take out.

    A NULL text counts as empty and fails; rows without a host are one host of their own.
    Rows that repeat an id are judged each by its own text.  No rows give no rows.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        quoted(id_col).cast("long").alias("doc_id"),
        quoted(host_col).cast("string").alias("host"),
        F.coalesce(quoted(text_col).cast("string"), F.lit("")).alias("text"),
    )
    known = stored(profiles(rows), "text-profiles")
    each = F.posexplode(F.arrays_zip("line_hashes", "line_words")).alias("k", "l")
    lines = known.select("row", "host", "text_hash", each).where("l.line_words > 0")
    lines = lines.select("row", "host", "text_hash", "k", F.col("l.line_hashes").alias("line"), F.col("l.line_words").alias("words"))
    hosts = known.groupBy(F.col("host").alias("_host")).agg(F.count_distinct("text_hash").alias("texts"))
    # Stored, so that Spark knows the size and can split the lines that very many documents share.
    often = stored(frequent_lines(lines, hosts), "frequent-lines")
    often = often.select(F.col("host").alias("_host"), F.col("line").alias("_line"))
    met = lines.join(often, (F.col("line") == F.col("_line")) & F.col("host").eqNullSafe(F.col("_host")), "left_semi")
    lost = met.groupBy("row").agg(F.sum("words").alias("lost_words"), F.array_sort(F.collect_list("k")).alias("lost_lines"))

    joined = known.drop("line_hashes", "line_words", "text_hash").join(stored(lost, "lost-lines"), "row", "left")
    lost_words = F.coalesce("lost_words", F.lit(0))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED)
    depleted = (F.col("n_words") - lost_words < LEAST_WORDS) | (lost_words * 100 > F.col("n_words") * MOST_LOST)
    return joined.select(
        "doc_id",
        *COUNTS,
        failed.alias("base_failed"),
        (~failed & ~depleted).alias("kept"),
        lost_words.alias("lost_words"),
        F.coalesce("lost_lines", F.array().cast("array<int>")).alias("lost_lines"),
    )


def cleaned(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``(doc_id, text)`` of the documents kept, without their host's frequent lines.

    Ids must be unique; a document with a NULL id is left out.
    """
    verdicts = judged(docs, id_col, text_col, host_col).where("kept").select(F.col("doc_id").alias("_id"), "lost_lines")
    texts = docs.select(quoted(id_col).cast("long").alias("doc_id"), quoted(text_col).alias("text"))
    both = texts.join(verdicts, F.col("doc_id") == F.col("_id"))
    lines = F.split("text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("lost_lines"))
    left = F.transform(stay, lambda k: F.get(lines, k))
    return both.select("doc_id", F.array_join(left, "\n").alias("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The rules applied to every document; ``source`` is the host."""
    return judged(read_table(spark, folder, "documents"))

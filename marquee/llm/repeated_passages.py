"""Lines and sentences that stand earlier in the corpus, with their places in the text.

A text is cut into lines and these into sentences, so a passage that was copied into the
middle of a line is found as well.  Each unit is known by a digest of its words without
case and spacing.  All digests are grouped over the whole corpus.  Of equal units the
first stays, by document id and then place, and every other is listed with its place in
the original text.

What repeats must hold a whole unit: of a copied passage, the sentences cut off at its two
ends stay, and in a line without any sentence ends only the whole line counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import id_and_text, read_table, stored

LEAST_LETTERS = 25
"""Shorter sentences, such as "Yes, of course.", repeat by chance: they count only where
they are a whole line."""

HELD_UNITS = 20_000
"""Units that a task holds before it sends them on."""

SENTENCE = re.compile(r"\S(?:.*?(?:[.!?…](?=\s)|[。！？])|.*)", re.DOTALL)
UNITS = "doc_id long, start int, end int, words int, high long, low long"


def units_of(text: str) -> Iterator[tuple[int, int, int, int, int]]:
    """Start and end (code points, end exclusive), number of words and 128-bit digest of each
    unit of ``text``."""
    at = 0
    for line in text.split("\n"):
        found = list(SENTENCE.finditer(line))
        for sentence in found:
            words = sentence[0].lower().split()
            plain = " ".join(words)
            if len(found) == 1 or len(plain) >= LEAST_LETTERS:
                digest = xxhash.xxh3_128_digest(plain.encode())
                high, low = (int.from_bytes(digest[k : k + 8], "big", signed=True) for k in (0, 8))
                yield at + sentence.start(), at + sentence.start() + len(sentence[0].rstrip()), len(words), high, low
        at += len(line) + 1


def text_units(docs: DataFrame) -> DataFrame:
    """The units of every text."""
    types = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
    names = [c.split()[0] for c in UNITS.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        found: list[tuple[int, ...]] = []

        def sent() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)]
            return pa.record_batch([pa.array(ids, pa.int64()), *columns], names)

        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                found += units_of(text.as_py())
                ids += [doc_id.as_py()] * (len(found) - len(ids))
                if len(found) > HELD_UNITS:
                    yield sent()
                    ids, found = [], []
        if found:
            yield sent()

    return docs.mapInArrow(cut, UNITS)


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with units that stand earlier in the corpus: ``doc_id``, ``repeats``
    (array of start and end in code points, in order) and ``repeated_words``.

    Removing these spans leaves every unit once.  NULL, empty and unique texts give no row,
    nor does a document without an id.  Of texts that repeat an id as well, the copies count
    as one document, so they are not repeats of each other.
    """
    texts = id_and_text(docs, id_col, text_col).where("doc_id IS NOT NULL")
    units = stored(text_units(texts), "text-units")
    place = F.struct("doc_id", "start")
    firsts = units.groupBy("high", "low").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    # Stored, so that the join can split a unit that very many documents share.
    firsts = stored(firsts.where("first != last").select("high", "low", "first"), "repeated-units")
    later = units.join(firsts, ["high", "low"]).where(place != F.col("first"))
    spans = F.array_sort(F.collect_set(F.struct("start", "end", "words"))).alias("spans")
    repeats = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    words = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["words"])
    return later.groupBy("doc_id").agg(spans).select("doc_id", repeats.alias("repeats"), words.alias("repeated_words"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of every document that repeat a line or sentence from earlier in the corpus."""
    return find_repeats(read_table(spark, folder, "documents"))

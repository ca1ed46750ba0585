"""Exact duplicates by a compressed exchange of fingerprints.

Texts are equal when they match after lower-casing A-Z only.  Few texts have a
copy, so the job finds out which might before it moves any text:

1. Every write task keeps the SHA-256 digests of its texts.
2. It sorts short fingerprints of them and sends each *owner* (a range of
   fingerprints) its share as a Golomb code: about as many bits a document as the
   fingerprint space is larger than the corpus, not 64.
3. An owner answers every message with a bitmap: which of its fingerprints some
   other message holds too.
4. Only documents marked so are shuffled with their whole texts, and Spark groups
   them by the text itself, byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import ascii_lower, id_and_text, read_table, stored

SPARE_BITS = 10
"""The fingerprint space is 2**SPARE_BITS times the number of documents or more,
so under one document in a thousand is shuffled without having a copy."""

OWNER_ROWS = 1_000_000
MESSAGE_SCHEMA = (
    "owner long, task int, n int, width int, jumps binary, rests binary, copies array<int>, doc_ids array<long>"
)


def golomb_encode(values: np.ndarray, width: int) -> tuple[bytes, bytes]:
    """Ascending numbers as differences: the upper part of each in unary (so many
    zeros, then a one), and its lowest ``width`` bits as they are."""
    steps = np.diff(values, prepend=np.uint64(0))
    unary = np.zeros(int((steps >> np.uint64(width)).sum()) + len(steps), np.uint8)
    unary[np.cumsum((steps >> np.uint64(width)).astype(np.int64) + 1) - 1] = 1
    rests = (steps[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(unary).tobytes(), np.packbits(rests.astype(np.uint8)).tobytes()


def golomb_decode(n: int, width: int, jumps: bytes, rests: bytes) -> np.ndarray:
    """The inverse of :func:`golomb_encode`."""
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(jumps, np.uint8)))[:n]
    steps = (np.diff(ones, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    bits = np.unpackbits(np.frombuffer(rests, np.uint8))[: n * width].reshape(n, width).astype(np.uint64)
    return np.cumsum(steps + (bits << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64), dtype=np.uint64)


def text_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest)``: SHA-256 of each text, A-Z lower-cased, in UTF-8."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = [sha256(t.as_py().lower()).digest() for t in texts]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "digest"])

    return docs.mapInArrow(digests, "doc_id long, digest binary")


def fingerprint_messages(digests: DataFrame, bits: int, owners: int) -> DataFrame:
    """Each task's fingerprints as one Golomb-coded message for each owner.

    A fingerprint is sent once, however many of the task's documents have it;
    ``copies`` and ``doc_ids`` stay with the message and are not sent.
    """
    span = -(-(1 << bits) // owners)

    def messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        prints = [np.zeros(0, np.uint64)]
        known: list[pa.Array] = []
        for batch in batches:
            heads = b"".join(d.as_py()[:8] for d in batch.column(1))
            prints.append(np.frombuffer(heads, ">u8").astype(np.uint64) >> np.uint64(64 - bits))
            known.append(batch.column(0))
        if not known:
            return
        names = pa.concat_arrays(known)
        every = np.concatenate(prints)
        order = np.argsort(every, kind="stable")
        values, first, copies = np.unique(every[order], return_index=True, return_counts=True)
        owner = (values // np.uint64(span)).astype(np.int64)
        width = max(0, bits - int(np.log2(len(values) + 1)) - 1)
        cuts = np.append(np.flatnonzero(np.diff(owner, prepend=-1)), len(values))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            base = np.uint64(int(owner[a]) * span)
            jumps, rests = golomb_encode(values[a:b] - base, width)
            last = first[b] if b < len(values) else len(every)
            row = [int(owner[a]), task, int(b - a), width, jumps, rests, copies[a:b]]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32())]
            columns = [pa.array([v], k) for v, k in zip(row, kinds, strict=True)]
            held = pa.ListArray.from_arrays([0, int(last - first[a])], names.take(pa.array(order[first[a] : last])))
            yield pa.record_batch([*columns, held], [c.split()[0] for c in MESSAGE_SCHEMA.split(", ")])

    return digests.mapInArrow(messages, MESSAGE_SCHEMA)


def shared_bitmaps(messages: DataFrame) -> DataFrame:
    """``(owner, task, shared)``: for each message, which fingerprints another has too."""

    def judge(received: pa.Table) -> pa.Table:
        rows = received.to_pylist()
        sent = [golomb_decode(r["n"], r["width"], r["jumps"], r["rests"]) for r in rows]
        values, seen = np.unique(np.concatenate(sent), return_counts=True)
        twice = values[seen > 1]
        maps = [np.packbits(np.isin(s, twice, assume_unique=True)).tobytes() for s in sent]
        return pa.table(
            {
                "owner": pa.array([r["owner"] for r in rows], pa.int64()),
                "task": pa.array([r["task"] for r in rows], pa.int32()),
                "shared": pa.array(maps, pa.binary()),
            }
        )

    sent = messages.select("owner", "task", "n", "width", "jumps", "rests")
    return sent.groupBy("owner").applyInArrow(judge, "owner long, task int, shared binary")


def suspects(messages: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Ids of the documents whose fingerprint is not theirs alone."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shared = np.unpackbits(np.frombuffer(row["shared"], np.uint8))[: len(row["copies"])]
                copies = np.array(row["copies"])
                keep = np.repeat((shared > 0) | (copies > 1), copies)
                ids = pa.array(row["doc_ids"], pa.int64()).filter(pa.array(keep))
                yield pa.record_batch([ids], ["doc_id"])

    held = messages.select("owner", "task", "copies", "doc_ids").join(bitmaps, ["owner", "task"])
    return held.select("copies", "doc_ids", "shared").mapInArrow(marked, "doc_id long")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``; ``keep_id``, the largest id among
    the documents with an equal text; ``group_size``, how many those are; ``kept``,
    whether this is the one that stays; ``text_sha256`` of the lower-cased text.

    NULL counts as an empty text, and empty texts are copies of each other.  Rows
    that repeat an id as well as a text are counted each and share one ``kept``.  A
    NULL id is below every other; a group without any id keeps its rows.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs, id_col, text_col)
    digests = stored(text_digests(texts), "text-digests")
    rows = digests.count()
    bits = min(60, max(1, rows).bit_length() + SPARE_BITS)
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // OWNER_ROWS)
    messages = stored(fingerprint_messages(digests, bits, owners), "fingerprints")
    marked = suspects(messages, shared_bitmaps(messages)).distinct().withColumnRenamed("doc_id", "_id")
    same = (
        texts.join(marked, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
        .groupBy(ascii_lower(F.col("text")).alias("_text"))
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(F.unhex(F.sha2("_text", 256)).alias("digest"), "keep_id", "group_size")
    )
    # Stored, so that the join below can split the digest of a very common text.
    groups = stored(same, "equal-texts")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(groups, "digest", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents and which one of each group stays."""
    return find_copies(read_table(spark, folder, "documents"))

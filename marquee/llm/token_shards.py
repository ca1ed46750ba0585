"""Tokenised corpora on disk: fixed-size blocks of ids, shuffled into byte planes.

The folder is a Parquet table of *shards*, so any store Spark can write to will
do, and a lost task leaves nothing half written.  A shard holds the ids of
consecutive whole documents:

``part, shard``   where it lies: write task, then shard within the task
``first_id``      ids of this part before the shard
``n_ids``         ids in the shard
``doc_ids``       its documents, in order
``doc_tokens``    their numbers of ids
``plane_bytes``   the chunk index: size of every compressed plane, block by block
``planes``        the compressed planes, end to end

Ids are cut into blocks of ``BLOCK``.  A block's ids are unsigned 32-bit numbers;
their lowest bytes come first, then all second bytes, and so on.  Each such plane
is compressed with zstandard on its own: the upper planes of a vocabulary under
65,536 are all zero and vanish, and like bytes lie together in the others.  The
chunk index gives the planes of any block without unpacking those before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import id_and_text, read_table
from marquee.llm.tokens import tokenizer_definition, worker_tokenizer
from marquee.sources.workspace import work_dir

BLOCK = 65_536
SHARD_IDS = 1_000_000
PLANES = 4

SHARD_SCHEMA = (
    "part int, shard int, first_id long, n_ids long, doc_ids array<long>, doc_tokens array<long>,"
    " plane_bytes array<int>, planes binary"
)
TOKEN_SCHEMA = "part int, first_id long, doc_id long, n_tokens long, ids binary"


def pack_planes(ids: bytes) -> tuple[list[int], bytes]:
    """Ids as little-endian 32-bit numbers to compressed planes and their sizes."""
    import zstandard

    press = zstandard.ZstdCompressor(level=1)
    planes = []
    for at in range(0, len(ids), BLOCK * PLANES):
        block = np.frombuffer(ids[at : at + BLOCK * PLANES], np.uint8).reshape(-1, PLANES)
        planes += [press.compress(np.ascontiguousarray(block[:, k]).data) for k in range(PLANES)]
    return [len(p) for p in planes], b"".join(planes)


def unpack_planes(n_ids: int, sizes: list[int], planes: bytes) -> bytes:
    """The inverse of :func:`pack_planes`."""
    import zstandard

    unpress = zstandard.ZstdDecompressor()
    out = np.empty((n_ids, PLANES), np.uint8)
    at = 0
    for k, size in enumerate(sizes):
        block, plane = divmod(k, PLANES)
        rows = out[block * BLOCK : (block + 1) * BLOCK]
        rows[:, plane] = np.frombuffer(unpress.decompress(planes[at : at + size]), np.uint8)
        at += size
    return out.tobytes()


def write_tokens(
    docs: DataFrame, path: str, definition: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, append ``end_id`` to each and write the ids to the
    new folder ``path`` in ascending order of the document id.

    NULL and empty texts hold the end id alone.  Rows repeating an id are all
    kept, side by side; NULL ids come first.  An empty table gives an empty
    folder that reads back as no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = int(end_id).to_bytes(4, "little")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(shared.value)
        part = TaskContext.get().partitionId()
        kept: list[bytes] = []
        names: list[int | None] = []
        counts: list[int] = []
        done = shard = 0

        def close() -> pa.RecordBatch:
            nonlocal done, shard
            n = sum(counts)
            sizes, planes = pack_planes(b"".join(kept))
            row = [part, shard, done, n, list(names), list(counts), sizes, planes]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            kinds += [pa.list_(pa.int32()), pa.binary()]
            heads = [c.split()[0] for c in SHARD_SCHEMA.replace(", ", ",").split(",")]
            done, shard = done + n, shard + 1
            kept.clear(), names.clear(), counts.clear()
            return pa.record_batch([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], heads)

        waiting = 0
        for batch in batches:
            encoded = tokenizer.encode(batch.column(1).to_pylist())
            for name, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
                kept.append(ids + end)
                names.append(name)
                counts.append(len(kept[-1]) // 4)
                waiting += counts[-1]
                if waiting >= SHARD_IDS:
                    yield close()
                    waiting = 0
        if names:
            yield close()

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "uncompressed").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder written by :func:`write_tokens`: ``doc_id``, ``start``
    (ids of all documents before it), ``n_tokens`` and ``ids``, the ids as
    little-endian unsigned 32-bit numbers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_planes(row["n_ids"], row["plane_bytes"], row["planes"])
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                yield pa.record_batch(
                    [
                        pa.array([row["part"]] * len(ends), pa.int32()),
                        pa.array(starts + row["first_id"], pa.int64()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["doc_tokens"], pa.int64()),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    ["part", "first_id", "doc_id", "n_tokens", "ids"],
                )

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One row for each write task, so this table stays small enough to broadcast at any corpus size.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("_before"))
    return (
        shards.mapInArrow(documents, TOKEN_SCHEMA)
        .join(F.broadcast(parts), "part")
        .select("doc_id", (F.col("_before") + F.col("first_id")).alias("start"), "n_tokens", "ids")
    )


def token_file_digests(
    spark: SparkSession, folder: str, tokenizer: str = "word_bpe_49k.json", tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents' ids to token shards, read them back and give each
    document's place, length and checksum as found in the files."""
    path = work_dir(spark, "token-shards")
    write_tokens(read_table(spark, folder, "documents"), path, tokenizer_definition(tokenizer, tokenizer_dir))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

"""Packing documents into fixed-length training sequences as a cutting-stock problem.

A document longer than a sequence is cut into full sequences and one remainder;
every shorter document stays whole.  What is left is to cut many "rolls" of
``SEQUENCE`` tokens into pieces of given lengths with little waste:

1. Lengths are counted in steps of ``STEP`` tokens.  The histogram has
   ``SEQUENCE / STEP`` counts however large the corpus is, and it is all that
   leaves the cluster.
2. A linear program over cutting patterns covers the histogram.  Its columns are
   generated as needed: a knapsack over the current prices finds the pattern that
   would save most, until none would save anything worth having.
3. Pattern counts are rounded down; the few pieces left over are packed first-fit.
4. Documents of each length class are ranked, and each pattern takes its share of
   the ranks, as one join against a table of rank ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import id_and_text, read_table, stored
from marquee.llm.tokens import tokenizer_definition, worker_tokenizer

SEQUENCE = 2048
STEP = 8

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, size int, task int, nth long"
)


def price_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill ``capacity`` with sizes 1, 2, ... at the given
    prices (an unbounded knapsack): its value and the count of each size."""
    best = np.zeros(capacity + 1)
    took = np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        values = best[room - 1 :: -1][: len(prices)] + prices[:room]
        k = int(np.argmax(values))
        best[room], took[room] = (values[k], k + 1) if values[k] > best[room - 1] else (best[room - 1], 0)
    counts, room = np.zeros(len(prices), int), capacity
    while room:
        if took[room]:
            counts[took[room] - 1] += 1
        room -= took[room] or 1
    return float(best[capacity]), counts


def cutting_patterns(demand: np.ndarray, gap: float = 5e-4) -> list[tuple[np.ndarray, int]]:
    """Patterns (count of each size 1, 2, ...) and how often to cut each, together
    exactly covering ``demand``; a pattern fills at most ``len(demand)``.

    Column generation on the linear relaxation stops when the number of sequences
    is proven to be within ``gap`` of the least possible.
    """
    capacity = len(demand)
    sizes = np.flatnonzero(demand) + 1
    if not len(sizes):
        return []
    need = demand[sizes - 1].astype(float)
    patterns = [np.where(sizes == s, capacity // s, 0).astype(float) for s in sizes]
    basis = list(range(len(sizes)))
    inverse = np.diag([1.0 / patterns[i][i] for i in range(len(sizes))])
    level = inverse @ need
    while True:
        prices = np.zeros(capacity)
        prices[sizes - 1] = np.maximum(inverse.sum(axis=0), 0)
        value, counts = price_pattern(prices, capacity)
        if value <= 1 + gap:
            break
        column = counts[sizes - 1].astype(float)
        change = inverse @ column
        ratios = np.where(change > 1e-9, level / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(ratios))
        patterns.append(column)
        basis[out] = len(patterns) - 1
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        level = np.maximum(inverse @ need, 0)
    left, cut = demand.astype(int).copy(), []
    for i, often in sorted(zip(basis, level, strict=True), key=lambda x: -x[1]):
        pattern = np.zeros(capacity, int)
        pattern[sizes - 1] = patterns[i].astype(int)
        used = pattern > 0
        times = min(int(often + 1e-6), int((left[used] // pattern[used]).min()))
        if times > 0:
            left -= times * pattern
            cut.append((pattern, times))
    rolls: list[list] = []
    for size in range(capacity, 0, -1):
        for _ in range(left[size - 1]):
            roll = next((r for r in rolls if r[0] >= size), None)
            if roll is None:
                rolls.append(roll := [capacity, np.zeros(capacity, int)])
            roll[0] -= size
            roll[1][size - 1] += 1
    return cut + [(pattern, 1) for _, pattern in rolls]


def encoded_pieces(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Documents as pieces of at most ``SEQUENCE`` ids.  ``size`` is a piece's length
    class; ``nth`` counts the pieces of that class in write task ``task``."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = int(end_id).to_bytes(4, "little")
    names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
    kinds = [pa.int64()] * 4 + [pa.binary(), pa.int32(), pa.int32(), pa.int64()]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(shared.value)
        task = TaskContext.get().partitionId()
        seen = [0] * (SEQUENCE // STEP + 1)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                rows = []
                batch = whole.slice(at, 500)
                encoded = tokenizer.encode(batch.column(1).to_pylist())
                for doc, found in zip(batch.column(0).to_pylist(), encoded, strict=True):
                    ids = found + end
                    n = len(ids) // 4
                    for start in range(0, n, SEQUENCE):
                        length = min(SEQUENCE, n - start)
                        size = -(-length // STEP)
                        piece = ids[4 * start : 4 * (start + length)]
                        rows.append((doc, start, length, n, piece, size, task, seen[size]))
                        seen[size] += 1
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return docs.mapInArrow(pieces, PIECE_SCHEMA)


def pack_documents(
    docs: DataFrame, definition: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place every token of every document in sequences of at most ``SEQUENCE`` ids.

    Each text is encoded whole, with ``end_id`` after it.  Returns one row per
    piece: ``doc_id``, ``start`` (its document's ids before it), ``length``,
    ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit), ``ids_crc32``,
    ``sequence_id`` and ``offset`` in the sequence, without gaps from 0.

    NULL and empty texts hold the end id alone.  Rows repeating an id are packed
    each on its own.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = stored(encoded_pieces(id_and_text(docs, id_col, text_col), definition, end_id), "pieces")
    counts = pieces.groupBy("task", "size").agg(F.count(F.lit(1)).alias("_n"))
    demand = np.zeros(SEQUENCE // STEP, int)
    for size, n in counts.groupBy("size").agg(F.sum("_n")).collect():
        demand[size - 1] = n

    ranges, sequence, taken = [(0, 0, 0, 1, 0, 0)], 0, np.zeros(len(demand), int)
    for pattern, times in cutting_patterns(demand):
        slot = 0
        for k in np.flatnonzero(pattern):
            per = int(pattern[k])
            low = int(taken[k])
            taken[k] += per * times
            ranges.append((int(k) + 1, low, int(taken[k]), per, sequence, slot))
            slot += per
        sequence += times
    shares = spark.createDataFrame(ranges, "size int, _low long, _high long, _per long, _sequence long, _slot long")

    # A piece's rank in its class: those of earlier write tasks, then its own number.
    earlier = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "size", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.col("nth")
    at = F.col("_rank") - F.col("_low")
    placed = (
        pieces.withColumn("ids_crc32", F.crc32("ids"))
        .join(before, ["task", "size"])
        .withColumn("_rank", rank)
        # At most one range for each pattern and size, whatever the number of documents.
        .join(F.broadcast(shares), "size")
        .where((F.col("_rank") >= F.col("_low")) & (F.col("_rank") < F.col("_high")))
        .withColumn("sequence_id", F.col("_sequence") + F.floor(at / F.col("_per")))
        .withColumn("_slot", F.col("_slot") + at % F.col("_per"))
    )
    ahead = Window.partitionBy("sequence_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0))).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer: str = "byte_bpe_50k.json", tokenizer_dir: str | None = None
) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    packed = pack_documents(read_table(spark, folder, "documents"), tokenizer_definition(tokenizer, tokenizer_dir))
    return packed.drop("ids")

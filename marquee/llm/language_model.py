"""Scoring text with a bigram model kept in a log-frequency Bloom filter.

A count is stored by its magnitude: an n-gram seen ``c`` times enters the filter
``1 + floor(log2(c))`` times, as (n-gram, 1), (n-gram, 2) and so on.  A reader asks for
these in turn until one is missing and so learns the count to within a factor of two,
from about ``EVENT_BITS`` bits for each entry and without storing any n-gram.

The filter is built in slices by the hash of the n-gram, each by one task, and grows
with the corpus, so that about one in a hundred of its answers is false at any size.
No task ever holds it whole: the n-grams of a few texts at a time are sent to their
slices, and their levels come back to the texts.

Exact word counts back a second, plain unigram score.  Every task gets the most
frequent words (``COMMON_WORDS`` at most); the few others are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import id_and_text, read_table, stored
from marquee.llm.words import _FACTORS, Words, in_batches, mix

EVENT_BITS = 10
PROBES = 5
SLICE_TEXT = 20_000_000
COMMON_WORDS = 1_000_000
FLUSH = 3_000_000

BIGRAM_SHARE = 0.2
"""Weight of the bigram estimate; the rest is the word's own frequency."""

END = np.uint64(0x9E3779B97F4A7C15)
"""Stands for the end of a text, and for what precedes its first word."""

SCORES = "doc_id long, n_tokens long, common long, base double, score double, rare array<long>"


def with_ends(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """All word hashes with an end after each text, and each text's number of tokens."""
    sizes = np.diff(found.first)
    return np.insert(found.hashes, found.first[1:], END), sizes + 1


def pairs(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash for each token with the one before it; a text begins after an end."""
    before = np.append(END, tokens[:-1])
    return mix(before * _FACTORS[1] + tokens * _FACTORS[2])


def slice_of(hashes: np.ndarray, slices: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)


def probe_bits(hashes: np.ndarray, level: int, probe: int, bits: np.ndarray | np.uint64) -> np.ndarray:
    salt = (level * PROBES + probe) * int(_FACTORS[3]) % 2**64
    return mix(hashes + np.uint64(salt)) % bits


def summed(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes, ascending, with the sums of their counts."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))[: len(hashes)]
    return hashes[first], np.add.reduceat(counts[order], first) if len(first) else counts


def ngram_counts(docs: DataFrame, slices: int) -> DataFrame:
    """Each task's counts of words (order 1) and word pairs (order 2), by slice."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[np.ndarray]] = {1: [], 2: []}

        def flush() -> Iterator[pa.RecordBatch]:
            for order, kept in waiting.items():
                every = np.concatenate(kept) if kept else np.zeros(0, np.uint64)
                kept.clear()
                hashes, counts = summed(every, np.ones(len(every), np.int64))
                cuts = np.searchsorted(slice_of(hashes, slices), np.arange(slices + 1))
                for k in range(slices):
                    a, b = cuts[k], cuts[k + 1]
                    if b > a:
                        small = counts[a:b].astype(np.uint32)
                        row = [[order], [k], [hashes[a:b].tobytes()], [small.tobytes()]]
                        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
                        columns = [pa.array(v, t) for v, t in zip(row, kinds, strict=True)]
                        yield pa.record_batch(columns, ["order", "slice", "hashes", "counts"])

        size = 0
        for batch in batches:
            texts = [t.as_py() for t in batch.column(0).cast(pa.binary())]
            for a, b in in_batches(texts):
                tokens, sizes = with_ends(Words(texts[a:b]))
                waiting[1].append(tokens)
                waiting[2].append(pairs(tokens, sizes))
                size += len(tokens)
                if size > FLUSH:
                    yield from flush()
                    size = 0
        yield from flush()

    return docs.select("text").mapInArrow(count, "order int, slice int, hashes binary, counts binary")


def filter_slices(counts: DataFrame) -> DataFrame:
    """One row for each order and slice: its Bloom filter, and for words also their
    hashes and exact counts."""

    def build(key: tuple, table: pa.Table) -> pa.Table:
        order = key[0].as_py()
        hashes = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in table["hashes"]])
        counts = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table["counts"]]).astype(np.int64)
        hashes, counts = summed(hashes, counts)
        levels = np.frexp(counts.astype(float))[1]
        bits = -(-max(64, int(levels.sum()) * EVENT_BITS) // 8) * 8
        field = np.zeros(bits, bool)
        for level in range(1, int(levels.max()) + 1):
            reached = hashes[levels >= level]
            for probe in range(PROBES):
                field[probe_bits(reached, level, probe, np.uint64(bits))] = True
        exact = order == 1
        return pa.table(
            {
                "order": pa.array([order], pa.int32()),
                "slice": pa.array([key[1].as_py()], pa.int32()),
                "bits": pa.array([np.packbits(field).tobytes()], pa.binary()),
                "words": pa.array([hashes.view(np.int64) if exact else []], pa.list_(pa.int64())),
                "counts": pa.array([counts if exact else []], pa.list_(pa.int64())),
            }
        )

    kind = "order int, slice int, bits binary, words array<long>, counts array<long>"
    return counts.groupBy("order", "slice").applyInArrow(build, kind)


def middles(levels: np.ndarray) -> np.ndarray:
    """Approximate counts: the middle of the range that each level stands for."""
    return np.where(levels > 1, 0.75 * 2.0**levels - 0.5, levels)


def levels_in(bits: bytes, hashes: np.ndarray) -> np.ndarray:
    """The level of each n-gram in a slice of the filter; 0 for those it doesn't have."""
    levels = np.zeros(len(hashes), np.uint8)
    field, size = np.frombuffer(bits, np.uint8), np.uint64(len(bits) * 8)
    live, level = np.arange(len(hashes) if len(bits) else 0), 1
    while len(live):
        for probe in range(PROBES):
            bit = probe_bits(hashes[live], level, probe, size)
            held = (field[bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8)) & 1
            live = live[held > 0]
        levels[live] = level
        level += 1
    return levels


def in_bundles(texts: DataFrame) -> DataFrame:
    """The texts with the number of their bundle, a few megabytes, and their place in it."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b in in_batches(batch.column(1).cast(pa.binary()).to_pylist()):
                columns = [pa.array([number] * (b - a), pa.int64()), pa.array(range(b - a), pa.int32())]
                yield pa.record_batch([*columns, *batch.slice(a, b - a).columns], ["bundle", "nth", "doc_id", "text"])
                number += 1

    return stored(texts.mapInArrow(bundle, "bundle long, nth int, doc_id long, text string"), "text-bundles")


def ngram_levels(bundles: DataFrame, model: DataFrame, slices: int) -> DataFrame:
    """Levels of the distinct n-grams of each bundle, one byte each, by order and slice.

    A bundle that is read in parts has them for each part, which begins at ``nth``.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, texts = batch.column(0).to_numpy(), batch.column(2).cast(pa.binary()).to_pylist()
            edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if a == b:
                    continue
                tokens, sizes = with_ends(Words(texts[a:b]))
                for order, found in ((1, tokens), (2, pairs(tokens, sizes))):
                    hashes = np.unique(found)
                    cuts = np.searchsorted(slice_of(hashes, slices), np.arange(slices + 1))
                    asked = np.flatnonzero(np.diff(cuts))
                    same = [np.full(len(asked), v.as_py()) for v in (batch.column(0)[a], batch.column(1)[a])]
                    parts = [hashes[cuts[k] : cuts[k + 1]].tobytes() for k in asked]
                    columns = [*same, np.full(len(asked), order), asked, parts]
                    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
                    arrays = [pa.array(v, t) for v, t in zip(columns, kinds, strict=True)]
                    yield pa.record_batch(arrays, ["bundle", "nth", "order", "slice", "hashes"])

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        bits = held["bits"][0].as_py() if len(held) else b""
        levels = [levels_in(bits, np.frombuffer(h.as_py(), np.uint64)).tobytes() for h in asked["hashes"]]
        return asked.drop_columns("hashes").append_column("levels", pa.array(levels, pa.binary()))

    kind = "bundle long, nth int, order int, slice int, "
    asked = bundles.select("bundle", "nth", "text").mapInArrow(ask, kind + "hashes binary")
    held = model.select("order", "slice", "bits").groupBy("order", "slice")
    found = asked.groupBy("order", "slice").cogroup(held).applyInArrow(answer, kind + "levels binary")
    return stored(found, "ngram-levels")


def score_texts(
    docs: DataFrame, training: Column | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Log10 probabilities of every text under models learnt from the rows for which
    ``training`` (a condition on ``doc_id``) holds, by default all.

    Returns ``doc_id``; ``n_tokens``, words and one end; ``n_known``, tokens that the
    training texts have; ``train_tokens``, their number; ``base_score`` by exact word
    counts with 0.5 added to each; and ``score`` by the bigram filter.  NULL and empty
    texts hold the end alone.  Rows that repeat an id are scored each.  Without training
    texts every token is unknown.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs, id_col, text_col)
    chosen = texts if training is None else texts.where(training)
    total = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // SLICE_TEXT)
    model = stored(filter_slices(ngram_counts(chosen, slices)), "count-filter")

    words = model.where("order = 1").select(F.explode(F.arrays_zip("words", "counts")).alias("w"))
    words = words.select(F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    # How many words reach each power of two decides which are common: at most 64 rows.
    by_size = dict(words.groupBy(F.floor(F.log2("n")).alias("k")).agg(F.count("*").alias("words")).collect())
    vocabulary = sum(by_size.values())
    n_train = int(words.agg(F.sum("n")).first()[0] or 0)
    least, room = 64, COMMON_WORDS
    while least > 0 and by_size.get(least - 1, 0) <= room:
        least -= 1
        room -= by_size.get(least, 0)
    common = words.where(F.col("n") >= 2**least if least < 63 else F.lit(False)).toArrow()
    common = common.sort_by("word")
    shared = spark.sparkContext.broadcast((common["word"].to_numpy(), common["n"].to_numpy()))
    everything = n_train + 0.5 * (vocabulary + 1)

    names = [c.split()[0] for c in SCORES.split(", ")]

    def score(ids: pa.Array, texts: list[bytes], levels: np.ndarray) -> pa.RecordBatch:
        known, known_counts = shared.value
        tokens, sizes = with_ends(Words(texts))
        first = np.cumsum(sizes) - sizes
        distinct, at = np.unique(tokens, return_inverse=True)
        place = np.searchsorted(known, distinct.view(np.int64))
        place[place == len(known)] = 0
        here = known[place] == distinct.view(np.int64) if len(known) else np.zeros(len(distinct), bool)
        exact = np.where(here, known_counts[place], 0) if len(known) else np.zeros(len(distinct))
        base = np.where(here, np.log10((exact + 0.5) / everything), 0.0)[at]
        rough = middles(levels[: len(distinct)])
        alone = ((rough + 0.5) / everything)[at]
        before = np.append(0.0, rough[at][:-1])
        before[first] = rough[np.searchsorted(distinct, END)]
        _, pair_at = np.unique(pairs(tokens, sizes), return_inverse=True)
        together = np.minimum(middles(levels[len(distinct) :])[pair_at], before)
        share = np.divide(together, before, out=np.zeros(len(tokens)), where=before > 0)
        # After a word that training never saw, the word's own frequency is all there is.
        weight = np.where(before > 0, BIGRAM_SHARE, 0.0)
        chance = np.log10(weight * share + (1 - weight) * alone)
        rare = ~here[at]
        ends = np.append(0, np.cumsum(np.add.reduceat(rare.astype(np.int32), first)))
        columns = [
            ids,
            pa.array(sizes, pa.int64()),
            pa.array(np.add.reduceat((~rare).astype(np.int64), first)),
            pa.array(np.add.reduceat(base, first)),
            pa.array(np.add.reduceat(chance, first)),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens[rare].view(np.int64))),
        ]
        return pa.record_batch(columns, names)

    def score_bundle(bundle: pa.Table, found: pa.Table) -> pa.Table:
        bundle = bundle.sort_by("nth").combine_chunks()
        ids, texts = bundle["doc_id"].combine_chunks(), bundle["text"].cast(pa.binary()).to_pylist()
        # In this order the levels stand like the distinct n-grams, ascending by hash.
        found = found.sort_by([("nth", "ascending"), ("order", "ascending"), ("slice", "ascending")])
        begins, levels = found["nth"].to_numpy(), found["levels"].to_pylist()
        edges = [0, *(np.flatnonzero(np.diff(begins)) + 1).tolist(), len(begins)]
        done = []
        for i, j in zip(edges[:-1], edges[1:], strict=True):
            a, b = begins[i], begins[j] if j < len(begins) else len(texts)
            done.append(score(ids.slice(a, b - a), texts[a:b], np.frombuffer(b"".join(levels[i:j]), np.uint8)))
        return pa.Table.from_batches(done)

    bundles = in_bundles(texts)
    found = ngram_levels(bundles, model, slices).groupBy("bundle")
    rough_scores = bundles.groupBy("bundle").cogroup(found).applyInArrow(score_bundle, SCORES)
    scored = stored(rough_scores.withColumn("_row", F.monotonically_increasing_id()), "scores")
    looked_up = scored.select("_row", F.explode("rare").alias("word")).join(words, "word", "left")
    count = F.coalesce("n", F.lit(0))
    rest = looked_up.groupBy("_row").agg(
        F.sum(F.log10((count + 0.5) / everything)).alias("_base"), F.count("n").alias("_known")
    )
    return scored.join(rest, "_row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("common") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("_base", F.lit(0.0))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a fifth, by the checksum of the id, is held out."""
    remainder = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5
    scores = score_texts(read_table(spark, folder, "documents"), training=remainder != 1)
    held_out = (remainder == 1).alias("held_out")
    return scores.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")

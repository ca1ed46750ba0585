"""Words that are spelling variants of more frequent words.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Such a pair differs little in how often it uses each group of letters: one word may have
one letter more in one group (a surplus) and one less in another (a deficit).  So each
word is written as its length and its count for each letter group, and words with equal
counts so far share a branch of a trie.  A depth-first search carries all words of a task
down the trie together and spends their surplus and deficit on the way; only what reaches
a leaf is compared letter by letter.

The trie is cut by its first levels, so it needs no single machine: a word is stored in
its own part and searches every part that it can still reach.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import id_and_text, stored
from marquee.operators.pairs import hot_groups

LEAST_LETTERS = 5
LEAST_COUNT = 3
"""Rarer or shorter words are left out."""

TIMES = 2
"""A word's form is at least so many times as frequent as the word."""

GROUPS = ("e", "t", "a", "n", "o", "i", "r", "s", "hl", "du", "mc", "gfp", "wybvkxjqz")
"""Letters counted together; all others, which bear accents, are the last group."""

PART_LEVELS = 5
"""Levels of the trie that name a part: the length and the first letter groups."""

PART_WORDS = 20_000
"""Larger parts are searched in blocks of about so many words."""

TASK_ROWS = 300_000
"""Rows that a task searches at a time, on average."""

SMALL = 1000
"""So few pairs are compared without going further down the trie."""

HELD_WORDS = 400_000
"""Different words that a task counts before it sends them on."""

RUNS = re.compile("[A-Za-z\u00c0-\u00ff]+")


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(word, n)``: runs of Latin letters with A-Z lower-cased, and how often they occur.

    Words under both limits are left out; a NULL text has none."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def sent() -> pa.RecordBatch:
            return pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                seen.update(RUNS.findall(text.as_py().lower().decode()))
                if len(seen) > HELD_WORDS:
                    yield sent()
                    seen.clear()
        if seen:
            yield sent()

    found = id_and_text(docs, id_col, text_col).select("text").mapInArrow(counted, "word string, n long")
    counts = found.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= LEAST_COUNT)


def vectors(words: list[str]) -> np.ndarray:
    """One row for each word: its length, then its letters in each group."""
    group = np.full(256, len(GROUPS))
    for g, letters in enumerate(GROUPS):
        group[list(letters.encode())] = g
    width = len(GROUPS) + 1
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    cells = np.repeat(np.arange(len(words)), lengths) * width + group[letters]
    return np.column_stack([lengths, np.bincount(cells, minlength=len(words) * width).reshape(-1, width)])


def reachable() -> list[tuple[tuple[int, ...], int, int]]:
    """Ways in which the part of a near word can differ, with the surplus and deficit left
    for the levels below.  Of a way and its reverse only the one that leads to the larger
    counts is listed, so that every pair of words meets once."""
    groups = range(1, PART_LEVELS)

    def step(length: int, up: int = 0, down: int = 0) -> tuple[int, ...]:
        return (length, *((g == up) - (g == down) for g in groups))

    longer = [(step(1), 1, 0)] + [(step(1, g), 0, 0) for g in groups]
    level = [(step(0), 1, 1)] + [(step(0, g), 0, 1) for g in groups]
    return longer + level + [(step(0, a, b), 0, 0) for a in groups for b in groups if a < b]


def parts(words: DataFrame) -> DataFrame:
    """Every word once for its own part (``own``) and once for each that it searches."""
    schema = "part long, own boolean, surplus int, deficit int, word string, n long"
    names = [c.split()[0] for c in schema.split(", ")]

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = vectors(batch.column(0).to_pylist())[:, :PART_LEVELS]
            ways = [((0,) * PART_LEVELS, 0, 0, True)] + [(*way, False) for way in reachable()]
            for change, surplus, deficit, own in ways:
                to = at + np.array(change)
                there = np.flatnonzero((to >= 0).all(axis=1))
                # A number for the part: a collision only lets more words meet.
                part = np.zeros(len(there), np.int64)
                for level in range(PART_LEVELS):
                    part = part * 1_000_003 + to[there, level]
                rows = batch.take(pa.array(there))
                flags = [np.full(len(there), v, t) for v, t in ((own, bool), (surplus, np.int32), (deficit, np.int32))]
                yield pa.record_batch([pa.array(part), *map(pa.array, flags), *rows.columns], names)

    return words.mapInArrow(sent, schema)


def search(
    trie: np.ndarray, words: np.ndarray, surplus: np.ndarray, deficit: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``trie`` and in ``words`` of what meets in a leaf, all with all.

    ``trie`` holds vectors in ascending order: the children of a node are runs of rows
    that are equal in one more column.
    """
    stack = [(0, 0, len(trie), np.arange(len(words)), surplus, deficit)]
    while stack:
        level, first, last, who, more, less = stack.pop()
        if level == trie.shape[1] or (last - first) * len(who) <= SMALL:
            yield np.arange(first, last), who
            continue
        column = trie[first:last, level]
        starts = np.flatnonzero(np.diff(column, prepend=-1))
        wanted = words[who, level]
        for a, b in zip(starts, np.append(starts[1:], len(column)), strict=True):
            gap = column[a] - wanted
            m, d = more - np.maximum(gap, 0), less + np.minimum(gap, 0)
            on = (m >= 0) & (d >= 0)
            if on.any():
                stack.append((level + 1, first + a, first + b, who[on], m[on], d[on]))


def pairs_in_batches(leaves: Iterator[tuple[np.ndarray, np.ndarray]], size: int = 500_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of every leaf, about ``size`` at a time."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    n = 0
    for left, right in leaves:
        rows = max(1, size // len(right))
        for cut in range(0, len(left), rows):
            some = left[cut : cut + rows]
            held.append((np.repeat(some, len(right)), np.tile(right, len(some))))
            n += len(some) * len(right)
            if n >= size:
                yield np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held])
                held, n = [], 0
    if held:
        yield np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held])


def halves(words: list[str], shorter: int) -> np.ndarray:
    """Hashes of the first and the last half of each word, for a near word with ``shorter``
    letters less.  One edit leaves one half of the shorter word as it is."""
    sizes = [(len(w) - shorter) // 2 for w in words]
    heads = [hash(w[:h]) for w, h in zip(words, sizes, strict=True)]
    tails = [hash(w[len(w) - h :]) for w, h in zip(words, sizes, strict=True)]
    return np.array([heads, tails], np.int64)


def near_pairs(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: each two near words, in both directions."""
    routed = parts(words)
    sizes = hot_groups(routed.where("own").select("part"), "part", PART_WORDS)
    # A large part is searched in squares: one block of its words looks into another.
    blocks = F.coalesce(F.ceil(F.col("_size") / PART_WORDS), F.lit(1)).cast("int")
    sized = routed.join(sizes, "part", "left").withColumn("blocks", blocks)
    block = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int").alias("block")
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = sized.select("part", "own", "surplus", "deficit", "word", "n", block, each)
    square = [F.when(F.col("own"), F.col(a)).otherwise(F.col(b)) for a, b in (("block", "other"), ("other", "block"))]
    placed = placed.select(F.xxhash64("part", *square).alias("square"), "own", "surplus", "deficit", "word", "n")

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held)
        own = rows.column("own").to_numpy()
        stays, seeks = rows.filter(pa.array(own)), rows.filter(pa.array(~own))
        if not len(stays) or not len(seeks):
            return
        # A square stands for the levels above: its words and its seekers agree on those.  Squares
        # are numbered two apart, which no budget spans.
        square = np.unique(rows.column("square").to_numpy(), return_inverse=True)[1] * 2
        names, sought = stays.column("word").to_pylist(), seeks.column("word").to_pylist()
        here, there = vectors(names), vectors(sought)
        trie = np.column_stack([square[own], here[:, PART_LEVELS:]])
        order = np.lexsort(trie.T[::-1])
        budget = [seeks.column(c).to_numpy() for c in ("surplus", "deficit")]
        leaves = search(trie[order], np.column_stack([square[~own], there[:, PART_LEVELS:]]), *budget)
        half, other = np.stack([halves(names, 0), halves(names, 1)]), halves(sought, 0)
        for x, y in pairs_in_batches(leaves):
            x = order[x]
            longer = here[x, 0] - there[y, 0]
            like = (half[longer, 0, x] == other[0, y]) | (half[longer, 1, x] == other[1, y])
            x, y = x[like], y[like]
            a, b = stays.take(pa.array(x)), seeks.take(pa.array(y))
            found = [t.column(c).combine_chunks() for t in (a, b) for c in ("word", "n")]
            yield pa.record_batch([*found, pa.array(budget[0][y] + budget[1][y] == 2)], ["word", "n", "near", "near_n", "twice"])

    tasks = 1 + words.count() * (2 + len(reachable())) // TASK_ROWS
    leaves = placed.repartition(tasks, "square").mapInArrow(met, "word string, n long, near string, near_n long, twice boolean")
    # Words of one part look for each other, all others only one way.
    found = leaves.where("(NOT twice OR word < near) AND levenshtein(word, near, 1) = 1").drop("twice")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return found.select(F.explode(F.array(F.struct("*"), back)).alias("pair")).select("pair.*")


def variants(words: DataFrame) -> DataFrame:
    """For rows of (word, n), the ``form`` each word varies, and the ``root`` of its chain.

    ``form`` is the near word of largest ``n`` (ties: the first in code-point order) if
    that is at least ``TIMES`` the word's own, else NULL; ``form_n`` is its count.
    ``root`` is the end of the chain of forms, or the word itself.  ``n_near`` counts all
    near words.  ``words`` must be distinct, of letters up to U+00FF.
    """
    words = stored(words.select("word", "n"), "words")
    alone = words.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))))
    known = alone.unionByName(near_pairs(words)).groupBy("word", "n").agg(F.count("near").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= F.col("n") * TIMES
    known = known.select("word", F.when(frequent, F.col("best.form")).alias("form"), "n", "n_near", F.when(frequent, -F.col("best.less")).alias("form_n"))
    known = stored(known, "word-forms")

    # Each turn doubles how far a word sees along its chain, and counts double at each of its
    # links, so a few turns reach every end.
    ends = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = stored(ends.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        if ends.where("next IS NOT NULL").limit(1).count() == 0:
            break
        ends = ends.drop("next")
    rooted = known.join(ends.select("word", F.col("root").alias("end")), "word", "left")
    return rooted.select("word", "form", F.coalesce("end", "word").alias("root"), "n", "n_near", "form_n")

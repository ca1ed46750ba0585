"""Near-duplicate documents by bottom-k sketches and exact confirmation.

A document is the set of its five-word shingles, each with one 64-bit hash.  The
``SKETCH`` smallest hashes are its sketch: of the smallest hashes of two documents
together, a share close to their Jaccard similarity lies in both sketches.

1. Documents with equal sets form one class; one document stands for it from here on.
2. Inverted lists of sketch values bring candidates together.  Two similar documents
   have so many values in common that some must be among the rarest of each, so only
   those are listed, and a passage found in very many documents does not matter.
3. Candidates whose sketches disagree clearly are dropped; full sets decide the rest.
4. Links join documents into groups.  A list is first compared with a few of its own
   members, which joins most of a large group at a linear cost.  Whatever a list still
   holds in separate groups is then compared pair by pair, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.linking import linked_groups
from marquee.llm.tables import all_columns, id_and_text, read_table, stored
from marquee.llm.words import Words, in_batches, runs_of
from marquee.operators.graph import bipartite_components

SHINGLE = 5
SKETCH = 64
BLOCK = 2000
BROADCAST_IDS = 1_000_000


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, ascending.  A text with fewer than
    ``SHINGLE`` words has one shingle of them all, a text without words none."""
    for a, b in in_batches(texts):
        found = Words(texts[a:b])
        shingles = runs_of(found.hashes, SHINGLE) >> np.uint64(1)
        for i, j in zip(found.first[:-1], found.first[1:], strict=True):
            if j - i >= SHINGLE:
                yield np.unique(shingles[i : j - SHINGLE + 1])
            else:
                yield runs_of(found.hashes[i:j], j - i) >> np.uint64(1) if j > i else shingles[:0]


def document_sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` (shingles), ``high`` and ``low`` (a digest of the set) and
    ``sketch`` of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [
                (len(s), *np.array([s.sum(), (s * (s | np.uint64(1))).sum()], np.uint64).view(np.int64), s[:SKETCH].view(np.int64))
                for s in shingle_sets([t.as_py() for t in batch.column(1).cast(pa.binary())])
            ]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
            columns = [pa.array([s[k] for s in sets], kind) for k, kind in enumerate(kinds)]
            yield pa.record_batch([batch.column(0), *columns], ["doc_id", "n", "high", "low", "sketch"])

    return docs.mapInArrow(sketch, "doc_id long, n long, high long, low long, sketch array<long>")


def full_sets(docs: DataFrame) -> DataFrame:
    """``(id, shingles)`` of every document."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets = shingle_sets([t.as_py() for t in batch.column(1).cast(pa.binary())])
                shingles = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
                yield pa.record_batch([batch.column(0), shingles], ["id", "shingles"])

    return docs.mapInArrow(collect, "id long, shingles array<long>")


def least_overlap(size: Column, percent: int) -> Column:
    """Values that two sketches of ``size`` share if the documents are similar: five
    standard deviations below the expected number, passed over once in a million."""
    share = percent / 100
    slack = 5 * (share * (1 - share) / SKETCH) ** 0.5
    return F.greatest(F.floor(F.lit(share - slack) * size), F.lit(1))


def inverted_lists(classes: DataFrame, percent: int) -> DataFrame:
    """``(value, id)``: each document under the rarest values of its sketch, as many as
    it takes to meet every similar document, without the values that only it has."""
    entries = classes.select("id", F.size("sketch").alias("m"), F.explode("sketch").alias("value"))
    shared = stored(entries.groupBy("value").agg(F.count("*").alias("df")).where("df > 1"), "shared-values")
    size, own = F.col("m"), F.col("m") - F.size("values")
    listed = size - least_overlap(size, percent) + 1
    return (
        entries.join(shared, "value")
        .groupBy("id", "m")
        .agg(F.array_sort(F.collect_list(F.struct("df", "value"))).alias("values"))
        .select("id", F.explode(F.slice("values", F.lit(1), F.greatest(listed - own, F.lit(0)).cast("int"))).alias("v"))
        .select("v.value", "id")
    )


def similar_sketches(percent: int) -> Column:
    """Whether the ``SKETCH`` smallest values of both sketches together lie in both
    often enough."""
    union = F.slice(F.array_sort(F.array_union("a.sketch", "b.sketch")), 1, SKETCH)
    both = F.array_intersect(union, F.array_intersect("a.sketch", "b.sketch"))
    return F.size(both) >= least_overlap(F.size(union), percent)


def confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the candidate ``pairs`` (x, y) that are similar by their full sets."""
    a, b = classes.alias("a"), classes.alias("b")
    sizes = (F.col("a.n") * 100 >= F.col("b.n") * percent) & (F.col("b.n") * 100 >= F.col("a.n") * percent)
    likely = (
        pairs.join(a, F.col("x") == F.col("a.id"))
        .join(b, F.col("y") == F.col("b.id"))
        .where(sizes & similar_sketches(percent))
        .select("x", "y")
    )
    s, t = sets.alias("s"), sets.alias("t")
    common = F.size(F.array_intersect("s.shingles", "t.shingles"))
    union = F.size("s.shingles") + F.size("t.shingles") - common
    full = stored(likely, "likely-pairs").join(s, F.col("x") == F.col("s.id")).join(t, F.col("y") == F.col("t.id"))
    return full.where(common * 100 >= union * percent).select("x", "y")


def links_among(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All links (x, y) between different components of ``members`` (value, id, component).

    Members that values tie together, directly or through others, are compared in blocks
    of about ``BLOCK``, one task for each two blocks.  A task counts common shingles for
    all its pairs at once and returns only true links.
    """
    tied = bipartite_components(members.select("value", "id"), "id", "value").withColumnRenamed("component", "blob")
    sizes = tied.groupBy("blob").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks").cast("long")).cast("int").alias("block")
    placed = tied.join(sizes, "blob").select("blob", "id", "blocks", block)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = placed.select("blob", "id", "block", other)
    task = ["blob", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")]
    rows = placed.join(members.select("id", "component").distinct(), "id").join(sets, "id")

    def compare(table: pa.Table) -> pa.Table:
        ids, parts = table["id"].to_numpy(), table["component"].to_numpy()
        shingles = table["shingles"].combine_chunks()
        sizes = np.diff(shingles.offsets.to_numpy())
        left = np.flatnonzero(table["block"].to_numpy() == table["i"][0].as_py())
        right = np.flatnonzero(table["block"].to_numpy() == table["j"][0].as_py())
        row_of, column_of = np.full(len(ids), -1), np.full(len(ids), -1)
        row_of[left], column_of[right] = np.arange(len(left)), np.arange(len(right))
        values, owners = shingles.flatten().to_numpy(), np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(values, kind="stable")
        values, owners = values[order], owners[order]
        cuts = np.append(np.flatnonzero(np.append(True, values[1:] != values[:-1])), len(values))
        common = np.zeros((len(left), len(right)), np.int32)
        for k in np.flatnonzero(np.diff(cuts) > 1):
            held = owners[cuts[k] : cuts[k + 1]]
            rows, columns = row_of[held], column_of[held]
            common[np.ix_(rows[rows >= 0], columns[columns >= 0])] += 1
        union = sizes[left][:, None] + sizes[right][None, :] - common
        apart = parts[left][:, None] != parts[right][None, :]
        a, b = np.nonzero(apart & (common.astype(np.int64) * 100 >= union.astype(np.int64) * percent))
        x, y = ids[left[a]], ids[right[b]]
        return pa.table({"x": np.minimum(x, y), "y": np.maximum(x, y)})

    rows = rows.select(*task, "id", "component", "block", "shingles")
    return rows.groupBy("blob", "i", "j").applyInArrow(compare, "x long, y long").distinct()


def group_similar(
    docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the least id that links lead to.  NULL and empty texts, and texts
    of white space, are linked with nothing.  Rows that repeat an id are one document as
    far as their texts agree; a NULL id is linked with nothing.
    """
    texts = id_and_text(docs, id_col, text_col)
    sketches = stored(document_sketches(texts), "sketches")
    real = sketches.where("n > 0 AND doc_id IS NOT NULL")
    members = stored(real.groupBy("high", "low", "n").agg(F.min("doc_id").alias("id")), "classes")
    chosen = members.select(F.col("id").alias("doc_id"), "high", "low", "n")
    classes = real.join(chosen, ["doc_id", "high", "low", "n"]).select(F.col("doc_id").alias("id"), "n", "sketch")
    classes = stored(classes.dropDuplicates(["id"]), "class-sketches")
    lists = stored(inverted_lists(classes, percent), "inverted-lists")

    wanted = stored(lists.select(F.col("id").alias("doc_id")).distinct(), "candidates")
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted
    sets = stored(full_sets(texts.join(wanted, "doc_id").dropDuplicates(["doc_id"])), "full-sets")

    groups = linked_groups(
        lists,
        lambda pairs: confirmed(pairs, classes, sets, percent),
        lambda members: links_among(members, sets, percent),
    )
    labels = members.join(groups, "id", "left").select("high", "low", "n", F.coalesce("component", "id").alias("_label"))
    # Stored, so that the join can split the class of a text with very many copies.
    labels = stored(labels, "labels")
    label = F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("_label"))
    return sketches.join(labels, ["high", "low", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce(label, "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all documents; the least id of each group stays."""
    found = group_similar(read_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def one_of_each_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the least id.

    Of rows that repeat an id and its text one stays.  Rows without an id and those without
    words all stay, and no rows give no rows.
    """
    extra = group_similar(docs, percent).where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(extra, "doc_id", "left_anti").select(all_columns(docs))
    copies = docs.where("doc_id IS NOT NULL").groupBy("doc_id", F.xxhash64("text")).count().where("count > 1")
    if copies.limit(1).count() == 0:
        return kept
    return kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text"]).unionByName(kept.where("doc_id IS NULL"))

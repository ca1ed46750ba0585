"""Finding credentials in texts, scanning every distinct content once.

Copies and unchanged versions make up much of a corpus's history, and rules change
more often than texts.  A *ledger*, a Parquet table, therefore remembers which rule
version has been run on which content (by SHA-256) and what it found.  A scan runs
only the missing pairs, adds them to the ledger and joins the findings back to every
document, path or version that has the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import id_and_text, read_table, stored
from marquee.sources.workspace import work_dir


@dataclass(frozen=True)
class Rule:
    """A regular expression; a match counts when its group ``value`` has ``least``
    characters or more.  Raise ``version`` with every change to the rule."""

    kind: str
    pattern: str
    value: int
    least: int
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)

SPANS = "array<struct<start:int,end:int>>"
LEDGER_SCHEMA = f"blob binary, rule string, spans {SPANS}"


def match_spans(text: Column, rule: Rule) -> Column:
    """Code point spans, end exclusive, of a rule's matches in ``text``: leftmost,
    not overlapping, and only then tested for length."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    matches = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length)
    values = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.value)), F.char_length)
    # The text is gap, match, gap, match, ..., gap: running lengths give the places.
    steps = F.slice(F.arrays_zip(gaps.alias("gap"), matches.alias("match"), values.alias("value")), 1, F.size(matches))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(seen: Column, x: Column) -> Column:
        begin = seen["at"] + x["gap"]
        end = begin + x["match"]
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        spans = F.when(x["value"] >= rule.least, F.concat(seen["spans"], span)).otherwise(seen["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    found = F.aggregate(steps, start, step, lambda seen: seen["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(SPANS))


def scan(
    docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Findings of ``rules`` in every text: ``doc_id``, ``blob`` (SHA-256 of the text)
    and ``findings``, an array of (start, rank, kind, end) in order of start and then
    of the rule's place in ``rules``.

    ``ledger`` is a folder that holds what earlier scans found; it is created when it
    is missing, and only this scan may write to it meanwhile.  NULL counts as an empty
    text and has no findings.  Rows that repeat an id are each answered.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)

    blob = F.unhex(F.sha2("text", 256))
    texts = id_and_text(docs, id_col, text_col).withColumn("blob", blob)
    keys = [r.key for r in rules]
    done = known.where(F.col("rule").isin(keys)).groupBy("blob").agg(F.collect_set("rule").alias("_done"))
    due = F.array_except(F.array(*map(F.lit, keys)), F.coalesce("_done", F.array().cast("array<string>")))
    # One document stands for each content, so each is read and scanned once.
    unseen = (
        texts.groupBy("blob")
        .agg(F.min("doc_id").alias("_id"))
        .join(done, "blob", "left")
        .select(F.col("blob").alias("_blob"), "_id", due.alias("due"))
        .where(F.size("due") > 0)
    )
    first = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("blob") == F.col("_blob"))
    none = F.lit(None).cast(SPANS)
    results = [
        F.struct(F.lit(r.key).alias("rule"), F.when(F.array_contains("due", r.key), match_spans(F.col("text"), r)).otherwise(none).alias("spans"))
        for r in rules
    ]
    scanned = texts.join(unseen, first).select("blob", F.explode(F.array(*results)).alias("r"))
    scanned.select("blob", "r.rule", "r.spans").where("spans IS NOT NULL").write.mode("append").parquet(ledger)

    place = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.key), F.struct(F.lit(i).alias("rank"), F.lit(r.kind).alias("kind")))])
    finding = F.struct("s.start", "p.rank", "p.kind", "s.end")
    found = (
        spark.read.schema(LEDGER_SCHEMA)
        .parquet(ledger)
        .where(F.col("rule").isin(keys) & (F.size("spans") > 0))
        .select("blob", place[F.col("rule")].alias("p"), F.explode("spans").alias("s"))
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set(finding)).alias("findings"))
    )
    # Stored, so that the join can split the content of very many documents.
    found = stored(found, "findings")
    none = F.array().cast(found.schema["findings"].dataType)
    return texts.select("doc_id", "blob").join(found, "blob", "left").select(
        "doc_id", "blob", F.coalesce("findings", none).alias("findings")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the credentials in every document, from a new ledger."""
    found = scan(read_table(spark, folder, "documents"), work_dir(spark, "secret-ledger"))
    written = F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"]))
    spans = F.array_join(written, ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *(count(r.kind) for r in RULES), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans")
    )

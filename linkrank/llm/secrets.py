"""Credentials in every version of every document, as DataFrame expressions only.

Texts are addressed by their SHA-256. A ledger of findings keeps one row per text and rule
version, so a run scans only texts or rule versions that it hasn't seen, each once, and joins
the findings back to all documents that hold the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.quality_rules import bound
from linkrank.session import is_complete_table, job_folder


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a Java pattern, and how many characters one of its groups must have."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
SPAN = "array<struct<start: int, end: int>>"


def matches(text: Column, rule: Rule) -> Column:
    """Spans of the leftmost non-overlapping matches of a rule, in code points, end exclusive.

    The texts between matches and the matches themselves alternate, so their lengths add up to
    the positions.
    """
    pattern = F.lit(rule.pattern)
    found = F.struct(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("between"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("whole"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("part"))

    def place(f: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

        def step(a: Column, i: Column) -> Column:
            begin = a["at"] + F.get(f["between"], i)
            end = begin + F.get(f["whole"], i)
            span = F.array(F.struct(begin.alias("start"), end.alias("end")))
            return F.struct(end.alias("at"), F.when(F.get(f["part"], i) >= rule.least, F.concat(a["spans"], span)).otherwise(a["spans"]).alias("spans"))

        return F.aggregate(F.sequence(F.lit(0), F.size(f["whole"]) - 1), start, step, lambda a: a["spans"])

    return F.when(text.rlike(rule.pattern), bound(found, place)).otherwise(F.array().cast(SPAN))


def address(text: Column) -> Column:
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows of all texts of ``docs`` for those rule versions that ``ledger`` lacks.

    Returns ``blob`` (the text's SHA-256), ``kind``, ``version`` and ``spans``; texts without a
    secret have empty spans, so that they count as seen. A null text is the empty text.
    """
    blobs = docs.select(address(F.col("text")).alias("blob"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blobs = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    name = {r: f"{r.kind}:{r.version}" for r in rules}
    if ledger is None:
        blobs = blobs.withColumn("seen", F.array().cast("array<string>"))
    else:
        seen = ledger.groupBy("blob").agg(F.collect_set(F.concat_ws(":", "kind", "version")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
        blobs = blobs.where(~F.forall(F.array(*map(F.lit, name.values())), lambda x: F.array_contains("seen", x)))
    scanned = [F.when(~F.array_contains("seen", name[r]), F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), matches(F.col("text"), r).alias("spans"))) for r in rules]
    return blobs.select("blob", F.explode(F.filter(F.array(*scanned), lambda x: x.isNotNull())).alias("x")).select("blob", "x.*")


def with_findings(docs: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets`` to every row of ``docs``: kind, start and end of its text's spans, by start and then as ``rules`` lists them.

    Rows, repeated ones too, and their other columns stay as they are; an older ``secrets`` column is replaced.
    """
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (f"{r.kind}:{r.version}", i)])
    current = ledger.withColumn("place", order[F.concat_ws(":", "kind", "version")]).where("place IS NOT NULL AND size(spans) > 0")
    spans = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.col("place"), s["end"].alias("end"), F.col("kind")))
    # One row per rule and text: a group has no more rows than there are rules.
    per_text = current.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list(spans))).alias("secrets"))
    per_text = per_text.select("blob", F.transform(F.array_sort("secrets"), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets"))
    joined = docs.drop("secrets").withColumn("blob", address(F.col("text"))).join(per_text, "blob", "left").drop("blob")
    return joined.withColumn("secrets", F.coalesce("secrets", F.array().cast("array<struct<kind: string, start: int, end: int>>")))


def redacted(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with each run of overlapping secrets replaced by ``mask``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(a: Column, s: Column) -> Column:
        fresh = F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mask))
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), F.when((s["start"] >= a["at"]), fresh).otherwise(a["out"]).alias("out"))

    return F.when(F.size(secrets) == 0, text).otherwise(
        F.aggregate(secrets, start, step, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text)))))


def update_ledger(docs: DataFrame, path: str, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what ``ledger`` lacks, write the new rows to ``path`` and return the whole ledger."""
    scan_unseen(docs, ledger, rules).write.parquet(path)
    new = docs.sparkSession.read.parquet(path)
    return new if ledger is None else ledger.unionByName(new)


def extend_ledger(docs: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add what the ledger in ``folder`` lacks to it, a new folder the first time, and return the whole ledger."""
    spark = docs.sparkSession
    known = spark.read.parquet(folder) if is_complete_table(spark, folder) else None
    scan_unseen(docs, known, rules).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def documents_with_secrets(spark: SparkSession, tables: str, ledger: str | None = None) -> DataFrame:
    """Number of secrets of each kind in every document, with all spans and a digest of them.

    Runs that name the same folder ``ledger`` scan only texts and rule versions that are new to it.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = with_findings(docs, extend_ledger(docs, ledger or job_folder(spark, "secrets-ledger"))).drop("text")
    kinds = F.transform("secrets", lambda s: s["kind"])
    count = {f"n_{r.kind}": (F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("long") for r in RULES}
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.withColumns(count).select("doc_id", *count, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))

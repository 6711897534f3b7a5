"""Turns raw documents into packed training sequences, stage by stage.

``STAGES`` lists the stages in order. Each takes the session, the documents that the stage before
kept and the folder of tables, and returns documents with the same columns; the last returns the
packed pieces. ``run`` writes each result as Parquet and reads it back for the next stage, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import packing, quality_rules, repeated_passages, secrets, shingle_links
from linkrank.llm.wordpieces import tokenizer_file
from linkrank.session import cut_lineage, job_folder


def _aside(docs: DataFrame) -> DataFrame:
    """The ids and texts, and all other columns as one, so that no name clashes with those that an operator adds."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def _restored(changed: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` with a new text, and its number of characters where the documents state it."""
    column = {c: F.col("_others").getField(c) for c in docs.columns} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in docs.columns:
        column["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return changed.select("doc_id", text.alias("text"), "_others").select(*[column[c].alias(c) for c in docs.columns])


def _whole_characters(cut: Column) -> Column:
    """UTF-8 bytes as text, without the characters that a cut split; replacement characters that stood there stay."""
    escaped = F.replace(F.replace(cut.cast("string"), F.lit("\x00"), F.lit("\x00a")), F.lit("\ufffd"), F.lit("\x00b"))
    valid = F.replace(F.call_function("make_valid_utf8", escaped), F.lit("\ufffd"), F.lit(""))
    return F.replace(F.replace(valid, F.lit("\x00b"), F.lit("\ufffd")), F.lit("\x00a"), F.lit("\x00"))


def reject_poor(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the quality rules. Labelled documents of ``tables`` say what is trusted."""
    trusted = quality_rules.trusted_sample(spark.read.parquet(f"{tables}/labels.parquet"))
    weights = quality_rules.ngram_weights(docs, trusted)
    kept = quality_rules.judge(_aside(docs), weights).where("kept")
    return kept.select(*[F.col(c) if c in ("doc_id", "text") else F.col("_others").getField(c).alias(c) for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document of the smallest id in each near-duplicate group, one without an id only if none has any.

    Where ids are missing or repeated, documents are told apart by row numbers, saved in a copy.
    """
    if docs.agg(F.count("*") == F.count_distinct("doc_id")).first()[0]:
        rows = docs.withColumn("_row", F.col("doc_id").cast("long"))
    else:
        rows = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()), job_folder(spark, "numbered-documents"))
    groups = shingle_links.link_documents(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min(order).alias("least")).select("least._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur twice; characters that a cut split go too."""
    left = repeated_passages.remove_repeats(_aside(docs))
    return _restored(left, docs, F.when(F.col("n_removed") > 0, _whole_characters(F.col("kept"))).otherwise(F.col("text")))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace credentials in all texts."""
    found = secrets.with_findings(_aside(docs), secrets.update_ledger(docs, job_folder(spark, "secrets-ledger")))
    return _restored(found, docs, secrets.redacted(F.col("text"), F.col("secrets")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of all documents and their places in sequences of 1024 tokens."""
    return packing.pack(packing.tokenized_pieces(docs, tokenizer_file(None, "byte_bpe_50k.json")))


STAGES = [
    ("quality rules", reject_poor),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", drop_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of ``tables`` and return the packed pieces."""
    folder = job_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

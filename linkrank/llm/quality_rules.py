"""Rules that reject poor documents, as DataFrame expressions only.

Two kinds of rule decide: counts of words, symbols and repetitions inside a text, and a
log-likelihood ratio that says whether its token n-grams look more like a trusted part of the
corpus or like the raw corpus. Both judge whole texts, row by row, without a shuffle of text.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 4096
TRUSTED_ROWS = 20_000
LEAST_RATIO = -0.3
SEPARATORS = r"[\x20\x09-\x0D]+"
TOKENS = r"[\p{L}\p{M}]+|\p{N}+|[^\p{L}\p{M}\p{N}\x20\x09-\x0D]+"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for each row."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    return F.filter(F.split(text, SEPARATORS), lambda w: w != "")


def repeated_lines(text: Column) -> Column:
    """Number of lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_words(tokens: Column, width: int = 5) -> Column:
    """Number of words that lie in a window of ``width`` words which the text holds twice or more.

    Windows are compared by 64-bit hashes. Most texts repeat none, which their distinct count shows.
    """

    def covered(windows: Column) -> Column:
        """Words under the windows whose hash has a neighbour of equal hash in sorted order."""
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = bound(ordered, lambda o: F.transform(F.filter(o, lambda x, k: (
            F.get(o, k - 1)["h"].eqNullSafe(x["h"]) | F.get(o, k + 1)["h"].eqNullSafe(x["h"]))), lambda x: x["i"]))
        return bound(F.array_sort(again), lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.coalesce(F.least(F.get(p, k + 1) - x, F.lit(width)), F.lit(width))), F.lit(0), lambda a, x: a + x))

    def windows(word: Column) -> Column:
        every = F.transform(word, lambda w, i: F.xxhash64(w, *[F.get(word, i + k) for k in range(1, width)]))
        return F.slice(every, 1, F.size(word) - width + 1)

    return F.when(F.size(tokens) <= width, 0).otherwise(bound(F.transform(tokens, lambda w: F.xxhash64(w)), lambda word: bound(
        windows(word), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))))


def hashed_ngrams(text: Column) -> Column:
    """Hashes of all single tokens and pairs of neighbours. A token is a run of letters, digits or other marks."""
    tokens = F.transform(F.regexp_extract_all(text, F.lit(TOKENS), F.lit(0)), lambda t: F.hash(t))
    return bound(tokens, lambda t: F.concat(t, F.transform(F.slice(t, 2, F.size(t)), lambda x, i: F.hash(F.get(t, i), x))))


def trusted_sample(labels: DataFrame, rows: int = TRUSTED_ROWS) -> DataFrame:
    """Ids of at most ``rows`` documents labelled as good, those of the smallest hashes."""
    good = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def ngram_weights(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Log ratio of each bucket's probability in the trusted texts to that in all texts.

    ``docs`` and ``trusted`` have ``doc_id``; ``trusted`` is small enough to broadcast. The trusted
    counts are smoothed by the corpus distribution at a hundredth of their total. Without trusted
    texts all weights are 0. The result has ``buckets`` numbers (a power of two), whatever the corpus.
    """
    marked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(trusted.withColumn("good", F.lit(1))), "doc_id", "left")
    grams = marked.select("good", F.explode(hashed_ngrams(F.col("text"))).alias("ngram"))
    counts = grams.groupBy(F.col("ngram").bitwiseAND(buckets - 1).alias("bucket")).agg(F.count("*").alias("all"), F.count("good").alias("good")).collect()
    every, good = sum(r["all"] for r in counts), sum(r["good"] for r in counts)
    weights = [0.0] * buckets
    if good:
        for r in counts:
            share = r["all"] / every
            weights[r["bucket"]] = math.log((r["good"] + 0.01 * good * share) / (1.01 * good * share))
    return weights


def judge(docs: DataFrame, weights: list[float], least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Add the rules' counts and verdicts to ``docs``, replacing columns of the same names.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` count inside
    the text; ``base_failed`` tells whether it has under 10 words or over a fifth of repeated ones.
    ``ngram_ratio`` is the mean weight of its n-grams, and ``kept`` is true for texts that pass
    both rules, with a ratio of ``least_ratio`` or more. A null text counts as empty and fails.
    """
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    ratio = bound(hashed_ngrams(text), lambda g: F.when(F.size(g) == 0, 0.0).otherwise(
        F.aggregate(g, F.lit(0.0), lambda a, x: a + F.get(table, x.bitwiseAND(len(weights) - 1))) / F.size(g)))
    counted = bound(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"), repeated_words(w).cast("long").alias("n_repeat_words")))
    found = docs.withColumn("_counted", counted)
    found = found.withColumns({
        "n_words": F.col("_counted.n_words"), "word_chars": F.col("_counted.word_chars"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"), "n_dup_lines": repeated_lines(text).cast("long"),
        "n_repeat_words": F.col("_counted.n_repeat_words"), "ngram_ratio": ratio}).drop("_counted")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ngram_ratio") >= least_ratio))


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    weights = ngram_weights(docs, trusted_sample(spark.read.parquet(f"{tables}/labels.parquet")))
    return judge(docs, weights).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ngram_ratio")

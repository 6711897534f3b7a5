"""Phrases of two or three words that stand together more often than their parts suggest.

The words of each language form a weighted de Bruijn graph. A node is a pair of neighbouring
words, and an edge joins two overlapping pairs: it is a triple, weighted by how often it stands.
A pair's count is the flow out of its node, which is the weight of its edges and of the pieces of
text that end there. A word's count is the flow of the pairs that it begins, and the count of the
empty phrase that of all words. Each task sums these flows for its own texts, so frequent phrases
are combined before the shuffle, which then adds up the tasks' counts in parts of bounded size.

A node that passes most of its flow on through one edge doesn't branch. Such paths are compacted:
the pair goes, and the longer phrase stands for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.spans import BYTE_VALUES, LOWER, SEPARATOR, SpanHasher, binary_column, mixed, single_groups, span_strings, text_bytes, text_slices, word_spans
from linkrank.session import cut_lineage, job_folder, shuffle_partitions

LEAST_COUNT = 10
ABSORBED_SHARE = 50  # per cent of a phrase's occurrences within one longer phrase
PHRASES = 2000
UNKNOWN = "und"
PART_BYTES = 1 << 22  # of text for each part, which one task adds up in memory
MOST_TASKS = 20_000  # of the shuffle; beyond, a task takes several parts, one after another
SLICES = 64  # of a language's phrases, ranked apart before the best of them are ranked together
COPIES = 16  # of a word's count in the look-up, as some words begin or end very many phrases

_piece_end = np.zeros(256, bool)
_piece_end[[*b".,;:!?\n\x0b\x0c\r"]] = True


def _text(value: str) -> pa.Scalar:
    return pa.scalar(value, pa.large_string())


def flows(texts: pa.Array, block: int = 1 << 18) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Distinct phrases of 0 to 3 words with their counts and hashes, for every ``block`` words."""
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    start, end, rows = word_spans(data, bounds, SEPARATOR | _piece_end)
    coded = span_strings(data, start, end).dictionary_encode()
    words, code = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    letters, cuts = text_bytes(words)
    word_hash = np.append(SpanHasher(BYTE_VALUES[letters])(cuts[:-1], cuts[1:]), np.uint64(0))
    ends = np.concatenate([[0], np.cumsum(_piece_end[data])])
    joined = np.zeros(len(code), bool)  # the next word stands in the same piece
    joined[:-1] = ends[start[1:]] == ends[end[:-1]]
    last = rows[1:] - 1
    joined[last[last >= 0]] = False
    # Numbers of the next two words from 1; 0 where the piece ends before them.
    second = np.where(joined, np.append(code[1:], 0) + 1, 0)[:len(code)]
    third = np.where(joined, np.append(second[1:], 0), 0)[:len(code)]
    n = len(words) + 1
    for at in range(0, len(code), block):
        part = slice(at, at + block)
        nodes, node = np.unique(code[part] * n + second[part], return_inverse=True)
        edges, weight = np.unique(node * n + third[part], return_counts=True)
        node_flow = np.bincount(edges // n, weight, len(nodes)).astype(np.int64)
        word_flow = np.bincount(nodes // n, node_flow, n - 1).astype(np.int64)
        word, pair, triple = np.flatnonzero(word_flow), nodes % n > 0, edges % n > 0
        of = nodes[edges[triple] // n]
        none = np.full(1 + len(word) + int(pair.sum()), -1)
        place = [
            np.concatenate([[-1], word, nodes[pair] // n, of // n]),
            np.concatenate([none[:1 + len(word)], nodes[pair] % n - 1, of % n - 1]),
            np.concatenate([none, edges[triple] % n - 1])]
        first, *others = (words.take(pa.array(p, mask=p < 0)) for p in place)
        phrases = pc.binary_join_element_wise(pc.fill_null(first, _text("")), *others, _text(" "), null_handling="skip")
        hashes = mixed(sum(word_hash[p] * np.uint64(k) for k, p in zip((1, 3, 5), place)))
        yield phrases, np.concatenate([[word_flow.sum()], word_flow[word], node_flow[pair], weight[triple]]), hashes


def _send(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The counts of the task's phrases, one row for each language and part of the hashes."""
    for batch in batches:
        for lang in batch.column("lang").unique():
            of_lang = batch.filter(pc.equal(batch.column("lang"), lang))
            for texts in text_slices(iter([of_lang]), limit=1 << 20):
                for phrases, count, hashes in flows(texts.column("text")):
                    part = (hashes % np.uint64(parts)).astype(np.int64)
                    order = np.argsort(part, kind="stable")
                    first = np.flatnonzero(np.diff(part[order], prepend=-1))
                    cuts = np.append(first, len(order))
                    lines, ends = text_bytes(pc.binary_join_element_wise(phrases.take(pa.array(order)), _text(""), _text("\n")))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part[order][first]), pa.array([lang.as_py()] * len(first), pa.string()), binary_column(lines, ends[cuts]), binary_column(count[order].astype(np.uint32), cuts)],
                        ["part", "lang", "phrases", "counts"])


def _add_up(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Total counts of at least ``least``, part by part."""
    for batch in single_groups(batches, "part"):
        lines, _ = text_bytes(batch.column("phrases"))
        counts, cuts = text_bytes(batch.column("counts"))
        ends = np.flatnonzero(lines == ord("\n")) + 1
        lang = batch.column("lang").take(pa.array(np.repeat(np.arange(batch.num_rows), np.diff(cuts) // 4)))
        table = pa.table({"lang": lang, "phrase": span_strings(lines, np.append(0, ends[:-1])[:len(ends)], ends - 1), "count": counts.view(np.uint32).astype(np.int64)})
        total = table.group_by(["lang", "phrase"], use_threads=False).aggregate([("count", "sum")])
        total = total.filter(pc.greater_equal(total.column("count_sum"), least))
        yield from total.select(["lang", "phrase", "count_sum"]).rename_columns(["lang", "phrase", "count"]).cast(
            pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("count", pa.int64())])).combine_chunks().to_batches()


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``lang``, ``phrase`` (0 to 3 words) and ``count`` of all phrases that stand ``least`` times or more.

    ``docs`` has ``text`` and ``lang``; a null text is empty, a null language ``und``. The empty
    phrase counts all words of its language.
    """
    text = docs["text"].cast("string")
    rows = docs.select(F.coalesce(docs["lang"].cast("string"), F.lit(UNKNOWN)).alias("lang"), text.alias("text")).where(F.octet_length("text") > 0)
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = max(shuffle_partitions(docs.sparkSession), -(-size // PART_BYTES))
    sent = rows.mapInArrow(lambda batches: _send(batches, parts), "part long, lang string, phrases binary, counts binary")
    dealt = sent.repartitionById(min(parts, MOST_TASKS), F.col("part").cast("int")).sortWithinPartitions("part")
    return dealt.mapInArrow(lambda batches: _add_up(batches, least), "lang string, phrase string, count long")


def _joined_count(candidates: DataFrame, counts: DataFrame, part: Column, name: str) -> DataFrame:
    """Add the count of a part of each candidate. A single word's count lies in several copies, which share its candidates."""
    def single(phrase: Column) -> Column:
        return F.instr(phrase, " ") == 0

    copies = F.when(single(F.col("phrase")), F.sequence(F.lit(0), F.lit(COPIES - 1))).otherwise(F.array(F.lit(0)))
    looked_up = counts.select("lang", F.col("phrase").alias("part"), F.col("count").alias(name), F.explode(copies).alias("copy"))
    copy = F.when(single(part), F.pmod(F.hash("phrase"), F.lit(COPIES))).otherwise(0)
    return candidates.withColumns({"part": part, "copy": copy}).join(looked_up, ["lang", "part", "copy"]).drop("part", "copy")


def collocations(counts: DataFrame, absorbed_share: int = ABSORBED_SHARE) -> DataFrame:
    """Score phrases of two or three words from the rows of ``phrase_counts``.

    Adds to ``lang`` and ``phrase``: ``a`` (its count), ``l`` and ``r`` (the counts of its two parts)
    and ``score`` = floor(1000000 a a / (l r)), for the cut into parts that scores lowest. A pair is left out
    if a triple that holds it stands for ``absorbed_share`` per cent of its occurrences or more.
    """
    size = F.size(F.split("phrase", " "))
    candidates = counts.where(size > 1).select("lang", "phrase", F.col("count").alias("a"), size.alias("size"))
    longer = candidates.where("size = 3").select("lang", "a", F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"))
    through = longer.groupBy("lang", "phrase").agg(F.max("a").alias("through"))
    compact = candidates.join(through, ["lang", "phrase"], "left").where(F.coalesce(F.col("through") * 100 < F.col("a") * absorbed_share, F.lit(True)))
    cut = compact.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = _joined_count(cut, counts, F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.col("k")), "l")
    cut = _joined_count(cut, counts, F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.col("k") - F.col("size")), "r")
    # Counts of up to 15 digits; the products have up to 36.
    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    score = F.call_function("div", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), exact["l"] * exact["r"])
    least = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("least"))
    return least.select("lang", "phrase", "a", "least.l", "least.r", "least.score")


def top_phrases(docs: DataFrame, per_language: int = PHRASES, least: int = LEAST_COUNT) -> DataFrame:
    """The best ``per_language`` phrases of each language, ranked by score, count and the phrase itself.

    Columns: lang, rank, phrase, a, l, r, n (all words of the language), score. Only ``text`` and
    ``lang`` are read; texts without words, or an empty table, give no phrases.
    """
    counts = cut_lineage(phrase_counts(docs, least), job_folder(docs.sparkSession, "phrase-counts"))
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # The best of each slice first, so that no task sorts all phrases of a language.
    sliced = collocations(counts).withColumn("slice", F.pmod(F.hash("phrase"), F.lit(SLICES)))
    best = sliced.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).where(F.col("rank") <= per_language)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= per_language)
    words = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return top_phrases(spark.read.parquet(f"{tables}/documents.parquet"))

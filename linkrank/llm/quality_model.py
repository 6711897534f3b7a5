"""A factorisation machine that scores the quality of documents from their text alone."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.spans import SEPARATOR, BYTE_VALUES, SpanHasher, text_bytes, text_slices, word_spans

WORDS = 1 << 14
BINS = 16
TRAINING_ROWS = 12_000
THRESHOLD = 0.3

_letters = np.zeros(256, bool)
_letters[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_capitals, _digits, _symbols = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
_capitals[ord("A"):ord("Z") + 1] = True
_digits[ord("0"):ord("9") + 1] = True
_symbols[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,'"]] = True
BYTE_KINDS = (_letters, _capitals, _digits, _symbols, SEPARATOR)
STATISTICS = len(BYTE_KINDS) + 4
FEATURES = WORDS + STATISTICS * BINS


def features(texts: pa.Array, declared: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Active features of each row: their numbers, their values and the n + 1 row boundaries.

    A row has its distinct words, hashed, and one bin for each statistic: shares of kinds of
    bytes, repeated words and repeated pairs, the number of words, and the declared length.
    """
    data, bounds = text_bytes(texts)
    start, end, rows = word_spans(data, bounds)
    n, count = len(bounds) - 1, np.diff(rows)
    row = np.repeat(np.arange(n), count)
    words = SpanHasher(BYTE_VALUES[data])(start, end)
    bucket = (words >> np.uint64(50)).astype(np.int64)
    distinct = np.unique(row * WORDS + bucket)
    pairs = np.unique((words[1:] * np.uint64(3) + words[:-1])[row[1:] == row[:-1]] ^ (row[1:][row[1:] == row[:-1]].astype(np.uint64) << np.uint64(44)), return_index=True)[1]
    pair_row = row[1:][row[1:] == row[:-1]][pairs]
    size = np.maximum(np.diff(bounds), 1)
    shares = []
    for kind in BYTE_KINDS:
        held = np.concatenate([[0], np.cumsum(kind[data])])
        shares.append((held[bounds[1:]] - held[bounds[:-1]]) / size)
    word_row, at_least = distinct // WORDS, np.maximum(count, 1)
    fresh = np.bincount(word_row, minlength=n)
    shares += [1 - fresh / at_least, 1 - (np.bincount(pair_row, minlength=n) + 1) / at_least, np.log2(at_least) / 16]
    metadata = np.log2(np.maximum(declared.fill_null(0).to_numpy(zero_copy_only=False), 0) + 1.0) / 20
    bins = [np.clip(np.sqrt(np.clip(s, 0, 1)) * BINS, 0, BINS - 1).astype(np.int64) for s in (*shares, metadata)]
    statistic = np.concatenate([WORDS + k * BINS + b for k, b in enumerate(bins)])
    owner = np.concatenate([word_row, np.tile(np.arange(n), STATISTICS)])
    value = np.concatenate([1 / np.sqrt(np.maximum(fresh, 1))[word_row], np.full(n * STATISTICS, 1 / np.sqrt(STATISTICS))]).astype(np.float32)
    order = np.argsort(owner, kind="stable")
    return np.concatenate([distinct % WORDS, statistic])[order], value[order], np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))])


@dataclass
class FactorisationMachine:
    """bias + sum of w[i] x[i] + sum over pairs i < j of <v[i], v[j]> x[i] x[j], as a probability."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, feature: np.ndarray, value: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's margin, and its sum of factors. No row may be without features.

        All pairs cost one pass: half of the squared sum less the sum of squares.
        """
        v = self.factors[feature] * value[:, None]
        total = np.add.reduceat(v, bounds[:-1])
        squares = np.add.reduceat((v * v).sum(1), bounds[:-1])
        return self.bias + np.add.reduceat(self.weights[feature] * value, bounds[:-1]) + 0.5 * ((total * total).sum(1) - squares), total

    def scores(self, feature: np.ndarray, value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(feature, value, bounds)[0], -30, 30).astype(np.float64)))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], rank: int = 8, steps: int = 400, batch: int = 256, rate: float = 0.1, seed: int = 7) -> FactorisationMachine:
    """Fit to rows of (features, values, label 0 or 1) by logistic loss with per-weight step sizes.

    Both labels weigh the same in total, however rare one is.
    """
    random = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(FEATURES, np.float32), random.normal(0, 0.02, (FEATURES, rank)).astype(np.float32))
    seen_w, seen_v = np.full(FEATURES, 1e-3, np.float32), np.full((FEATURES, rank), 1e-3, np.float32)
    good = sum(r[2] for r in rows)
    weight = np.array([len(rows) / (2 * max(len(rows) - good, 1)), len(rows) / (2 * max(good, 1))])
    for _ in range(-(-steps * batch // len(rows)) if rows else 0):
        order = random.permutation(len(rows))
        for k in range(0, len(order), batch):
            part = [rows[i] for i in order[k:k + batch]]
            feature, value = np.concatenate([r[0] for r in part]), np.concatenate([r[1] for r in part])
            size = np.array([len(r[0]) for r in part])
            margin, total = model.margins(feature, value, np.concatenate([[0], np.cumsum(size)]))
            label = np.array([r[2] for r in part])
            error = (weight[label] * (1 / (1 + np.exp(-margin)) - label)).astype(np.float32) / len(part)
            each = np.repeat(error, size) * value
            step_v = each[:, None] * (np.repeat(total, size, 0) - model.factors[feature] * value[:, None])
            by_feature = np.argsort(feature, kind="stable")
            sorted_feature = feature[by_feature]
            first = np.flatnonzero(np.concatenate([[True], sorted_feature[1:] != sorted_feature[:-1]]))
            touched = sorted_feature[first]
            g_w, g_v = np.add.reduceat(each[by_feature], first), np.add.reduceat(step_v[by_feature], first)
            seen_w[touched] += g_w * g_w
            seen_v[touched] += g_v * g_v
            model.weights[touched] -= rate * g_w / np.sqrt(seen_w[touched])
            model.factors[touched] -= rate * g_v / np.sqrt(seen_v[touched])
            model.bias -= rate * float(error.sum())
    return model


def _inputs(docs: DataFrame) -> list:
    declared = docs["n_chars"] if "n_chars" in docs.columns else F.lit(None)
    return [docs["doc_id"].cast("long").alias("id"), docs["text"].cast("string").alias("text"), declared.cast("long").alias("declared")]


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit to at most ``rows`` labelled documents, those of the smallest hashed ids.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; others are ignored). Without labelled
    documents every score is a half.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.max("quality").cast("int").alias("label"))
    sample = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(rows))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            feature, value, bounds = features(part.column("text"), part.column("declared"))
            lists = [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(x)) for x in (feature.astype(np.int32), value)]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), *lists], ["id", "label", "feature", "value"])

    found = docs.select(*_inputs(docs)).join(sample, "id").select("id", "text", "declared", "label")
    table = found.mapInArrow(extract, "id long, label int, feature array<int>, value array<float>").toArrow().sort_by("id")
    column = {c: table.column(c) for c in table.column_names}
    return fit([(f.values.to_numpy(), v.values.to_numpy(), y.as_py()) for f, v, y in zip(column["feature"], column["value"], column["label"])])


def score(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs`` (``doc_id``, ``text`` and, if there, ``n_chars``).

    The score is the probability of good quality. A null text counts as empty; an empty one is
    scored by its statistics. Other columns are left out and never read.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(model.scores(*features(part.column("text"), part.column("declared"))))], ["doc_id", "score"])

    return docs.select(*_inputs(docs)).mapInArrow(judge, "doc_id long, score double")


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the labels of a fixed fifth of them."""
    docs, labels = spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train(docs, labels.where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

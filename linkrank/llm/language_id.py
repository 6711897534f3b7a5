"""Language identification with piece probabilities, summed over all segmentations of each word."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.spans import BYTE_VALUES, SEPARATOR, HashIndex, SpanHasher, ranges, text_bytes, text_slices, word_spans
from linkrank.llm.wordpieces import tokenizer_file
from linkrank.session import cut_lineage

TRAINING_SPAN = 40  # bytes; longer words are cut for training, never when a text is scored
FAST_SPAN = 60  # bytes of words whose probability a 64-bit number usually holds
TRAINING_ROWS = 500
TRAINING_WORDS = 100_000
UNKNOWN = "und"

_lower = np.arange(256, dtype=np.uint8)
_lower[ord("A"):ord("Z") + 1] += 32
_lower[SEPARATOR] = ord(" ")


class Pieces:
    """The byte strings of a public vocabulary, found by their hashes."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            kept = sorted({base64.b64decode(line.split()[0]) for line in lines})
        size = np.array([len(p) for p in kept])
        self.lengths = np.unique(size).tolist()
        end = np.cumsum(size)
        self.index = HashIndex()
        self.index.add(SpanHasher(BYTE_VALUES[np.frombuffer(b"".join(kept), np.uint8)])(end - size, end))
        self.count = len(kept)


_pieces: dict[str, Pieces] = {}


def pieces_of(path: str) -> Pieces:
    if path not in _pieces:
        _pieces[path] = Pieces(path)
    return _pieces[path]


def spaced_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased (A-Z) bytes, spans of all words, each with one blank before it, and the n + 1 row boundaries in the list of words."""
    data, bounds = text_bytes(texts)
    data = np.insert(data, bounds[:-1], ord(" "))
    bounds = bounds + np.arange(len(bounds))
    start, end, rows = word_spans(data, bounds)
    return _lower[data], start - 1, end, rows


def cut_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut long words into spans of about 40 bytes, between characters."""
    parts = -(-(end - start) // TRAINING_SPAN)
    before = np.concatenate([[0], np.cumsum(parts)])
    begin = np.repeat(start, parts) + TRAINING_SPAN * ranges(np.zeros(len(parts), np.int64), parts)
    for _ in range(3):
        begin -= (data[begin] & 0xC0) == 0x80
    close = np.append(begin[1:], 0)
    close[before[1:] - 1] = end
    return begin, close, before[rows]


class Lattice:
    """The pieces that end at each position of each of many words, longest word first."""

    def __init__(self, pieces: Pieces, hasher: SpanHasher, start: np.ndarray, end: np.ndarray):
        size = end - start
        self.order = np.argsort(-size, kind="stable")
        start, size = start[self.order], size[self.order]
        self.size, self.longest = size, int(size.max(initial=0))
        self.active = [int(np.searchsorted(-size, -i, "right")) for i in range(self.longest + 1)]
        self.ending = [[(length, pieces.index.find(hasher(start[:n] + i - length, start[:n] + i))) for length in pieces.lengths if length <= i]
                       for i, n in enumerate(self.active)]

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """Probability of each word's first i bytes, for all i and languages; the last row of ``chance`` is 0."""
        alpha = np.zeros((self.longest + 1, len(self.size), chance.shape[1]))
        alpha[0] = 1
        for i, ending in enumerate(self.ending):
            for length, piece in ending:
                alpha[i, :len(piece)] += alpha[i - length, :len(piece)] * chance[piece]
        return alpha

    def expected(self, chance: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words of the given weights, for one language."""
        alpha = self.forward(chance[:, None])[:, :, 0]
        beta = np.zeros_like(alpha)
        line = np.arange(len(self.size))
        beta[self.size, line] = weight[self.order] / alpha[self.size, line]
        found = np.zeros(len(chance))
        for i in range(self.longest, 0, -1):
            for length, piece in self.ending[i]:
                share = chance[piece] * beta[i, :len(piece)]
                beta[i - length, :len(piece)] += share
                found += np.bincount(piece % len(chance), share * alpha[i - length, :len(piece)], len(chance))
        return found


def learn(docs: DataFrame, vocabulary: str, rows: int = TRAINING_ROWS, words: int = TRAINING_WORDS, steps: int = 3) -> tuple[list[str], np.ndarray]:
    """Languages, in order, and each one's piece probabilities (a column each; the last row is 0).

    Fitted by expectation maximisation to the ``words`` most frequent words of each language in
    about ``rows`` documents of it, those of the smallest hashed ids. ``docs`` has
    ``doc_id``, ``text`` and ``lang``; rows without text or language are ignored.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    share = known.groupBy("lang").agg((F.lit(float(rows)) / F.count("*")).alias("share"))
    sample = known.join(F.broadcast(share), "lang").where((F.xxhash64("doc_id") / 2.0**64 + 0.5) <= F.col("share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, start, end, bounds = spaced_words(part.column("text"))
            start, end, bounds = cut_spans(data, start, end, bounds)
            whole = data.tobytes()
            language = part.column("lang").take(pa.array(np.repeat(np.arange(part.num_rows), np.diff(bounds))))
            yield pa.RecordBatch.from_arrays([language, pa.array([whole[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary())], ["lang", "word"])

    counts = cut_lineage(sample.mapInArrow(count, "lang string, word binary").groupBy("lang", "word").count())
    pieces, languages = pieces_of(vocabulary), sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    chance = np.zeros((pieces.count + 1, len(languages)))
    for k, language in enumerate(languages):
        own = counts.where(F.col("lang") == language).orderBy(F.desc("count"), "word").limit(words).toPandas()
        end = np.cumsum(own["word"].map(len).to_numpy())
        data = np.frombuffer(b"".join(own["word"]), np.uint8)
        lattice = Lattice(pieces, SpanHasher(BYTE_VALUES[data]), np.concatenate([[0], end[:-1]]), end)
        p = np.append(np.full(pieces.count, 1 / pieces.count), 0.0)
        for _ in range(steps):
            found = lattice.expected(p, own["count"].to_numpy(np.float64))[:-1] + 0.01
            p[:-1] = found / found.sum()
        chance[:, k] = p
    return languages, chance


def log_probabilities(pieces: Pieces, hasher: SpanHasher, start: np.ndarray, end: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Logarithm of each word's probability in each language, for words of any length."""
    out = np.zeros((len(start), chance.shape[1]))
    short = np.flatnonzero(end - start <= FAST_SPAN)
    lattice = Lattice(pieces, hasher, start[short], end[short])
    with np.errstate(divide="ignore"):
        out[short[lattice.order]] = np.log(lattice.forward(chance)[lattice.size, np.arange(len(short))])
        logs = np.log(chance)
    # Long words, and short ones near the smallest 64-bit numbers: the same sums over logarithms.
    slow = np.flatnonzero((end - start > FAST_SPAN) | (out < -650).any(1))
    slow = slow[np.argsort(start[slow] - end[slow], kind="stable")]
    size, begin = (end - start)[slow], start[slow]
    recent: list[np.ndarray] = [np.zeros((len(slow), chance.shape[1]))]  # of the positions that a piece can start from, the latest last
    for i in range(1, int(size.max(initial=0)) + 1):
        n = int(np.searchsorted(-size, -i, "right"))
        here = np.full((n, chance.shape[1]), -np.inf)
        for length in pieces.lengths:
            if length > i:
                break
            piece = pieces.index.find(hasher(begin[:n] + i - length, begin[:n] + i))
            if (piece >= 0).any():
                np.logaddexp(here, recent[-length][:n] + logs[piece], out=here)
        ended = size[:n] == i
        out[slow[:n][ended]] = here[ended]
        recent = [*recent[1 - pieces.lengths[-1]:], here]
    return out


class WordScores:
    """Log-probability of every word in every language; keeps up to ``room`` words."""

    def __init__(self, vocabulary: str, chance: np.ndarray, room: int = 1 << 20):
        self.pieces, self.chance, self.room = pieces_of(vocabulary), chance, room
        self.index, self.known = HashIndex(), np.zeros((0, chance.shape[1]), np.float32)

    def __call__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        if len(self.known) > self.room:
            self.index, self.known = HashIndex(), self.known[:0]
        hasher = SpanHasher(BYTE_VALUES[data])
        hashes = hasher(start, end)
        word = self.index.find(hashes)
        new = np.flatnonzero(word < 0)
        if len(new):
            distinct, at = np.unique(hashes[new], return_index=True)
            at = new[at]
            self.known = np.concatenate([self.known, log_probabilities(self.pieces, hasher, start[at], end[at], self.chance).astype(np.float32)])
            self.index.add(distinct)
            word[new] = self.index.find(hashes[new])
        return self.known[word]


def identify(docs: DataFrame, vocabulary: str, languages: list[str], chance: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) of every row of ``docs``.

    A null text, or one without a letter, is ``und`` with score 0, as is every text when no
    language was learned. Only ``doc_id`` and ``text`` are read.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(vocabulary, chance)
        for part in text_slices(batches, limit=1 << 19):
            data, start, end, bounds = spaced_words(part.column("text"))
            total = np.zeros((part.num_rows, max(len(languages), 1)))
            if languages and len(start):
                row = np.repeat(np.arange(part.num_rows), np.diff(bounds))
                total = np.stack([np.bincount(row, s, part.num_rows) for s in scores(data, start, end).T], 1)
            best = total.argmax(1)
            known = part.column("letters").to_numpy(zero_copy_only=False) & bool(languages)
            sure = np.where(known, 1 / np.exp(total - total.max(1, keepdims=True)).sum(1), 0.0)
            names = [languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist())]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names, pa.string()), pa.array(sure)], ["doc_id", "lang_pred", "score"])

    text = docs["text"].cast("string")
    rows = docs.select(docs["doc_id"].cast("long").alias("id"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Language of every document, by a model that never saw a fixed quarter of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    vocabulary = tokenizer_file(tokenizer_folder, "byte_bpe_multi_50k.tiktoken")
    found = identify(docs, vocabulary, *learn(docs.where(~held_out), vocabulary))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

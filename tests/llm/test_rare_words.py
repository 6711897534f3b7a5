"""Language identification where words are very rare or very long. All texts are made up for the tests."""

from __future__ import annotations

import math

import numpy as np

from linkrank.llm import language_id
from linkrank.llm.spans import BYTE_VALUES, SpanHasher
from linkrank.llm.wordpieces import tokenizer_file

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def test_probabilities_match_a_listing_of_all_segmentations():
    pieces = language_id.pieces_of(tokenizer_file(None, VOCABULARY))
    chance = np.vstack([np.random.default_rng(1).dirichlet(np.ones(pieces.count), 2).T, [[0, 0]]])

    def number(part):
        data = np.frombuffer(part, np.uint8)
        return int(pieces.index.find(SpanHasher(BYTE_VALUES[data])(np.array([0]), np.array([len(part)])))[0])

    def every(word):
        if not word:
            yield np.zeros(2)
        for k in range(1, len(word) + 1):
            if (n := number(word[:k])) >= 0:
                yield from (np.log(chance[n]) + rest for rest in every(word[k:]))

    words = [b" house", b" stations", " übrig".encode(), b" x"]
    data, end = np.frombuffer(b"".join(words), np.uint8), np.cumsum([len(w) for w in words])
    found = language_id.log_probabilities(pieces, SpanHasher(BYTE_VALUES[data]), end - [len(w) for w in words], end, chance)
    assert np.allclose(found, [np.logaddexp.reduce(list(every(w))) for w in words])


def test_long_words_are_summed_like_short_ones(monkeypatch):
    pieces = language_id.pieces_of(tokenizer_file(None, VOCABULARY))
    chance = np.vstack([np.random.default_rng(1).dirichlet(np.ones(pieces.count), 2).T, [[0, 0]]])
    data = np.frombuffer(b" a word of some forty bytes, without its blanks", np.uint8)
    span = SpanHasher(BYTE_VALUES[data]), np.array([0, 3]), np.array([len(data), 20])
    fast = language_id.log_probabilities(pieces, *span, chance)
    monkeypatch.setattr(language_id, "FAST_SPAN", 0)
    assert np.allclose(fast, language_id.log_probabilities(pieces, *span, chance))


def test_a_rare_word_leaves_other_texts_alone(spark):
    known = spark.createDataFrame([(1, "the house is old " * 400_000, "en"), (2, "das Haus ist alt " * 400_000, "de")], "doc_id long, text string, lang string")
    texts = ["\x01\x02\x03\x04" * 10 + " the house", "the house is old", "das Haus ist alt", "\x05" * 5000, "日本" * 500, "the house is old"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    path = tokenizer_file(None, VOCABULARY)
    found = [tuple(r) for r in language_id.identify(docs, path, *language_id.learn(known, path)).orderBy("doc_id").collect()]
    assert [r[1] for r in found[:4]] == ["en", "en", "de", "und"] and found[5][1] == "en"
    assert all(math.isfinite(r[2]) and 0 <= r[2] <= 1 for r in found)

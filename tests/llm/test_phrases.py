"""Phrase mining against counts of every phrase, one text at a time. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from linkrank.llm import phrases


def expected(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            counts[lang].update(tuple(w[i:i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        absorbed = {s for p, a in kept.items() if len(p) == 3 for s in (p[:2], p[1:]) if 100 * a >= 50 * f[s]}
        ranked = []
        for p in kept.keys() - absorbed:
            score, k = min((1_000_000 * kept[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -kept[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def test_phrases_match_brute_force(spark):
    rnd = random.Random(3)
    pool = ["the", "The", "old", "house", "of", "ünï", "日本", "x\x00y", "a-b", "in", "spite"]
    texts = ["".join(rnd.choice(pool) + rnd.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r"]) for _ in range(rnd.randrange(60))) for _ in range(300)]
    texts += [None, "", " ,. ", "one", "in spite of " * 500, *["New York City"] * 20, *["New York, City"] * 30]
    rows = [(t, (None, "und", "en", "fr")[i % 4], "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "text string, lang string, phrase string").repartition(3)
    for top in (2000, 7):
        found = phrases.top_phrases(docs, per_language=top, least=5).collect()
        assert sorted(map(tuple, found)) == expected([r[:2] for r in rows], 5, top)
    assert phrases.top_phrases(docs.where("false")).count() == 0


def test_long_texts_are_counted_in_blocks():
    text = pa.array(["b a b a c, a b " * 50, None, "a b"])
    totals = []
    for block in (7, 1 << 19):
        total = Counter()
        for names, counts, _ in phrases.flows(text, block):
            total.update(dict(zip(names.to_pylist(), counts.tolist())))
        totals.append(total)
    assert totals[0] == totals[1] and totals[0][""] == 352

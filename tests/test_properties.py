"""Random small dumps against a brute-force ranker written with numpy float32/float64."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from helpers import page, write_page_records
from linkrank.plans import dump_jobs, dump_rank


def _random_dump(seed: int):
    rng = random.Random(seed)
    titles = [f"P{i}" for i in range(rng.randint(6, 14))]
    blocks, lists = [], []
    for t in titles + rng.sample(titles, 3):  # three titles carried by a second record
        targets = [rng.choice(titles + ["Gone", "p0"]) for _ in range(rng.randint(0, 6))]
        blocks.append(page(t, " ".join(f"[[{x}]]" for x in targets)))
        seen = []
        for x in targets:
            if x != t and x not in seen:
                seen.append(x)
        lists.append((t, seen))
    return blocks, titles, lists


def _brute_force(titles, lists, steps, damping=0.85):
    n = len(titles)
    edges = [(src, dst) for src, targets in lists for dst in targets if dst in titles]
    degree = {t: sum(1 for s, _ in edges if s == t) for t in titles}
    rank = {t: float(np.float32(1.0 / n)) for t in titles}
    history = [dict(rank)]
    for _ in range(steps):
        received = {t: 0.0 for t in titles}
        for s, d in edges:
            received[d] += float(np.float32(np.float32(rank[s]) / np.float32(degree[s])))
        rank = {t: (1.0 - damping) / n + received[t] * damping for t in titles}
        history.append(dict(rank))
    return history, degree


@pytest.mark.parametrize("seed", [1, 2])
def test_snapshots_equal_brute_force(spark, tmp_path, seed):
    blocks, titles, lists = _random_dump(seed)
    tables = write_page_records(spark, str(tmp_path / "t"), blocks, repeat_first=True)
    history, degree = _brute_force(titles, lists, 8)
    got = {(r["iteration"], r["title"]): r["rank"]
           for r in dump_rank.rank_snapshots(spark, tables, str(tmp_path / "s")).collect()}
    assert len(got) == 9 * len(titles)
    n = len(titles)
    for t in range(9):
        for title in titles:
            assert math.isclose(got[(t, title)], history[t][title], rel_tol=1e-12), (t, title)
            if t:
                assert got[(t, title)] >= (1 - 0.85) / n - 1e-15
        if t:
            total = sum(history[t].values())
            expected = 0.15 + 0.85 * sum(v for k, v in history[t - 1].items() if degree[k] > 0)
            assert math.isclose(total, expected, rel_tol=1e-6)
    n_row = dump_jobs.calculate_n(spark, tables, str(tmp_path / "n")).first()
    assert n_row["n"] == n


def test_rank_until_stable_matches_brute_force(spark, tmp_path):
    blocks, titles, lists = _random_dump(3)
    tables = write_page_records(spark, str(tmp_path / "t"), blocks)
    history, _ = _brute_force(titles, lists, 100)
    steps = next((t for t in range(1, 101)
                  if sum(abs(history[t][k] - history[t - 1][k]) for k in titles) < 1e-6), 100)
    rows = dump_rank.rank_until_stable(spark, tables, out=str(tmp_path / "u")).collect()
    assert {r["steps"] for r in rows} == {steps}
    for r in rows:
        assert math.isclose(r["rank"], history[steps][r["title"]], rel_tol=1e-12)


def test_quantiles_follow_definition(spark, tmp_path):
    blocks, titles, lists = _random_dump(4)
    tables = write_page_records(spark, str(tmp_path / "t"), blocks)
    history, _ = _brute_force(titles, lists, 8)
    ranks = sorted(history[8].values())
    got = {r["q"]: r["value"] for r in dump_rank.rank_quantiles(spark, tables).collect()}
    for q, value in got.items():
        smallest = next(r for r in ranks if sum(1 for x in ranks if x <= r) >= q * len(ranks))
        assert math.isclose(value, smallest, rel_tol=1e-12), q
    approx = {r["q"]: r["value"] for r in dump_rank.approx_rank_quantiles(spark, tables).collect()}
    for q, value in approx.items():
        share = sum(1 for x in ranks if x <= value) / len(ranks)
        below = sum(1 for x in ranks if x < value) / len(ranks)
        assert below - 0.01 <= q <= share + 0.01 or abs(share - q) <= 1 / len(ranks) + 0.01

"""The Merkle manifest against a tree built one node at a time."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from linkrank.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string"


def hashed(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars, _ = row
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes):
    """The root of a list of digests, and the (side, sibling) pairs of each of them."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            if (k ^ 1) < len(nodes):
                proofs[i].append((k % 2, nodes[k ^ 1]))
            else:
                proofs[i].append((0, ""))
        nodes, at = [hashed(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)], [k // 2 for k in at]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf(r) for r in groups[g]]) for g in names}
    root, upper = tree([trees[g][0] for g in names])
    out = []
    for g, above in zip(names, upper):
        for row, below in zip(groups[g], trees[g][1]):
            changed = row[4] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[0] is not None
            node = leaf((*row[:4], row[4] + changed, row[5])) if changed else leaf(row)
            for left, other in (*below, *above):
                node = hashed(other, node) if left else hashed(node, other)
            out.append((row[0], leaf(row), trees[g][0], root, hashed(*(s for _, s in (*below, *above))), node, not changed))
    return sorted(out, key=repr)


@pytest.mark.parametrize("sizes", [(1,), (2,), (3, 1), (1100, 5, 64, 1)])
def test_proofs_match_a_tree_built_node_by_node(spark, tmp_path, sizes, monkeypatch):
    monkeypatch.setattr(manifest, "BROADCAST_NODES", 20)
    rows = []
    for lang, size in zip((None, "en", "é", "z"), sizes):
        rows += [(len(rows) + i, f"text ü {i}" * (i % 3) if i % 5 else None, lang, None if i % 4 else "s", i if i % 6 else None, "extra") for i in range(size)]
    if len(rows) > 10:
        rows += [rows[3], rows[3], (None, "no id", "en", "s", 4, ""), (None, None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = manifest.verified_documents(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=repr) == expected(rows)


def test_an_empty_table_has_no_proofs(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert manifest.verified_documents(spark, str(tmp_path)).count() == 0

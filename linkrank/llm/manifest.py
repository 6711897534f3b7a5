"""A Merkle manifest: one root hash for a whole dataset, and a short proof for each of its rows.

The rows of each tree are its leaves, in order. Every two neighbouring nodes are hashed into one of
the next level (the last one alone, if none is left) until one node remains. Digests enter a hash as
lower-case hexadecimal text.

A proof lists the siblings from a leaf up to the root. It is found by pointer jumping: each node first
knows its parent and its own sibling. Then every node joins the one that it points to, takes over
that node's pointer and appends its siblings. The distance doubles each time, so a tree of 2**40 leaves
takes six joins. Only nodes that a leaf can still reach by such jumps are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.ordering import with_positions
from linkrank.session import cut_lineage, job_folder

LEVELS = 10  # levels that one task adds above a run of 2**10 neighbouring nodes
BROADCAST_NODES = 50_000  # at most this many ancestors are sent to all tasks
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _hash(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def leaf(*values: Column) -> Column:
    """Digest of a row's values: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return _hash(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _next_level(nodes: Column) -> Column:
    """Hashes of every two neighbours."""
    def parent(i: Column) -> Column:
        return _hash(F.concat(_hex(F.get(nodes, i)), F.coalesce(_hex(F.get(nodes, i + 1)), F.lit(""))))

    return F.transform(F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2)), parent)


def _build(leaves: DataFrame, highest: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """All nodes below the roots (``tree``, ``level``, ``at``, ``sibling``), and the roots (``tree``, ``root``).

    ``leaves`` has ``tree``, ``at`` (from 0, without gaps), ``digest`` and ``height``
    (``highest`` at most).
    """
    now, nodes, roots = leaves.where("height > 0").select("tree", "height", "at", "digest"), [], [leaves.where("height = 0").select("tree", F.col("digest").alias("root"))]
    for below in range(0, highest, LEVELS):
        run = F.shiftright("at", LEVELS).alias("run")
        runs = now.groupBy("tree", "height", run).agg(F.sort_array(F.collect_list(F.struct("at", "digest"))).alias("nodes"))
        levels = F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), F.array(F.col("nodes.digest")), lambda made, _: F.concat(made, F.array(_next_level(F.element_at(made, -1)))))
        built = cut_lineage(runs.select("tree", "height", "run", levels.alias("levels")), f"{folder}/levels-{below}")
        each = built.select("tree", "height", "run", F.posexplode("levels").alias("up", "level")).where(F.col("up") + below < F.col("height"))
        spread = each.where(F.col("up") < LEVELS).select("tree", "run", "up", "level", F.posexplode("level").alias("i", "digest"))
        nodes.append(spread.select(
            "tree", (F.col("up") + below).alias("level"),
            (F.expr(f"shiftleft(run, {LEVELS} - up)") + F.col("i")).alias("at"),
            F.get("level", F.col("i").bitwiseXOR(F.lit(1))).alias("sibling")))
        top = F.get("levels", F.col("height") - below)
        roots.append(built.where(F.col("height") <= below + LEVELS).select("tree", F.get(top, F.lit(0)).alias("root")))
        now = built.where(F.col("height") > below + LEVELS).select("tree", "height", F.col("run").alias("at"), F.get(F.get("levels", F.lit(LEVELS)), F.lit(0)).alias("digest"))
    return _union(nodes, leaves.sparkSession, "tree string, level int, at long, sibling binary"), _union(roots, leaves.sparkSession, "tree string, root binary")


def _union(parts: list[DataFrame], spark: SparkSession, schema: str) -> DataFrame:
    every = spark.createDataFrame([], schema)
    for part in parts:
        every = every.unionByName(part)
    return every


def _sent_if_small(rows: DataFrame, size: int) -> DataFrame:
    """Let a join leave its other side in place if these ``size`` rows are few."""
    return F.broadcast(rows) if size <= BROADCAST_NODES else rows


def _jump(nodes: DataFrame, ancestors: DataFrame, distance: int) -> DataFrame:
    """Extend the paths of ``nodes`` by those of the nodes ``distance`` levels above; both know that many siblings."""
    above = ancestors.select("tree", (F.col("level") - distance).alias("level"), F.col("at").alias("above"), F.col("path").alias("more_path"), F.col("siblings").alias("more_siblings"))
    above = _sent_if_small(above, ancestors.count())
    # shiftright counts modulo 64, and no tree is that high.
    joined = nodes.withColumn("above", F.shiftright("at", min(distance, 63))).join(above, ["tree", "level", "above"], "left")
    return joined.withColumns({
        "path": F.concat("path", F.coalesce("more_path", F.lit(""))),
        "siblings": F.concat("siblings", F.coalesce("more_siblings", F.lit(b"")))}).drop("above", "more_path", "more_siblings")


def proofs(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add each leaf's ``root``, ``path`` and ``siblings`` to rows of ``tree`` and ``digest``.

    The leaves of a tree follow ``order``; equal rows may stand in any order, as they hash alike. ``path``
    has a letter for each level, from the leaf upwards: ``l`` or ``r`` for a sibling on the left or right, ``n`` for
    none. ``siblings`` holds their digests, 32 bytes each. Other columns stay.
    """
    folder = job_folder(leaves.sparkSession, "manifest")
    placed = with_positions(leaves, [*map(F.col, order), F.col("digest")], "at", ["tree"]).withColumn("at", F.col("at") - 1)
    placed = cut_lineage(placed, f"{folder}/leaves")
    last = placed.groupBy("tree").agg(F.max("at").alias("last"))
    heights = last.select("tree", F.when(F.col("last") > 0, F.length(F.bin("last"))).otherwise(0).alias("height"))
    highest, trees = heights.agg(F.coalesce(F.max("height"), F.lit(0)), F.count("*")).first()
    nodes, roots = _build(placed.join(_sent_if_small(heights, trees), "tree"), highest, folder)
    side = F.when(F.col("at") % 2 == 1, "l").when(F.col("sibling").isNotNull(), "r").otherwise("n")
    nodes = nodes.select("tree", "level", "at", side.alias("path"), F.coalesce("sibling", F.lit(b"")).alias("siblings"))
    found = placed.join(nodes.where("level = 0").drop("level"), ["tree", "at"], "left").withColumns(
        {"level": F.lit(0), "path": F.coalesce("path", F.lit("")), "siblings": F.coalesce("siblings", F.lit(b""))})
    distance = 1
    inner = cut_lineage(nodes.where("level > 0"), f"{folder}/paths-1")
    while distance < highest:
        ancestors = inner.where(F.col("level") % (2 * distance) == distance)
        found = _jump(found, ancestors.where(F.col("level") == distance), distance)
        distance *= 2
        if distance < highest:
            inner = cut_lineage(_jump(inner.where(F.col("level") % distance == 0), ancestors, distance // 2), f"{folder}/paths-{distance}")
    return found.drop("level", "at").join(_sent_if_small(roots, trees), "tree")


def folded(digest: Column, path: Column, siblings: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    start = F.struct(digest.alias("node"), F.lit(1).alias("next"))

    def step(a: Column, side: Column) -> Column:
        other, node = _hex(F.substring(siblings, a["next"], F.lit(32))), _hex(a["node"])
        joined = F.when(side == "l", F.concat(other, node)).when(side == "r", F.concat(node, other)).otherwise(node)
        return F.struct(_hash(joined).alias("node"), F.when(side == "n", a["next"]).otherwise(a["next"] + 32).alias("next"))

    sides = F.filter(F.split(path, ""), lambda s: s != "")
    return F.aggregate(sides, start, step, lambda a: a["node"])


def manifest(rows: DataFrame, group: str = "lang", order: str = "doc_id") -> DataFrame:
    """Proofs that lead from each row's ``digest`` through the tree of its group to one root for all.

    Adds ``subroot`` (of the group), ``root``, ``path`` and ``siblings``. The groups' roots are the leaves of a last
    tree, null first, then in byte order. Missing and repeated ids are allowed; an empty table has no proofs.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    own = proofs(rows.withColumn("tree", tree), [order]).withColumnsRenamed({"root": "subroot", "path": "low_path", "siblings": "low_siblings"})
    own = cut_lineage(own, job_folder(rows.sparkSession, "manifest-groups"))
    subroots = own.groupBy("tree").agg(F.first("subroot").alias("digest"))
    upper = proofs(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    upper = upper.select(F.col("name").alias("tree"), "root", "path", "siblings")
    return own.join(_sent_if_small(upper, subroots.count()), "tree").withColumns({
        "path": F.concat("low_path", "path"), "siblings": F.concat("low_siblings", "siblings")}).drop("tree", "low_path", "low_siblings")


def verified_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Proof of every document, checked after about a seventh of them were altered.

    The altered ones have 1 added to ``n_chars``. All others, and those without that number, must still
    lead to the root.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    now = leaf(*[altered if f == "n_chars" else F.col(f) for f in FIELDS])
    leaves = cut_lineage(docs.select("doc_id", "lang", leaf(*map(F.col, FIELDS)).alias("digest"), now.alias("now")), job_folder(spark, "manifest-leaves"))
    checked = manifest(leaves).withColumn("folded", folded(F.col("now"), F.col("path"), F.col("siblings")))
    return checked.select(
        "doc_id", _hex(F.col("digest")).alias("leaf"), _hex(F.col("subroot")).alias("subroot"), _hex(F.col("root")).alias("root"),
        F.sha2(_hex(F.col("siblings")), 256).alias("proof_sha256"), _hex(F.col("folded")).alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))

"""Digests that prove what a dataset holds, row by row.

Every row's digest is a leaf of its group's tree, and the groups' roots are
the leaves of one more tree.  On each level a node finds its siblings by
their indices in a join, and the first of them emits the parent.  A row with
the siblings on its path to the root can be checked without any other row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.tables import materialise

ARITY = 8

_PATH = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, ``:`` and itself, or ``-`` where it is null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a row of this digest leads to along ``path``."""
    return F.aggregate(path, digest, lambda made, step: F.sha2(F.concat(step.before, made, step.after), 256))


def siblings_digest(path: Column) -> Column:
    """SHA-256 of all siblings along ``path``, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.before, step.after)), ""), 256)


def _placed(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each tree: adds ``at``, from 0, and ``of``, their count; needs tree, place and digest.

    The leaves are sorted once over all tasks.  A tree's leaves within one
    task follow each other, so the counts before each such run, a few rows
    for each task and tree, give every leaf its number.
    """
    keys = ["tree", "place", "digest"]
    n = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = leaves.repartitionByRange(n, *keys).sortWithinPartitions(*keys).withColumn("number", F.monotonically_increasing_id())
    ordered = materialise(ordered.withColumn("part", F.shiftright("number", 33)), "leaves")
    runs = ordered.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("number").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("of"))
    return ordered.join(runs, ["tree", "part"]).withColumn("at", F.col("number") + F.col("shift")).drop("part", "number", "shift", "place")


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Join every node with its siblings: adds their digests ``before`` and ``after`` it.

    The siblings' indices are the node's own with its slot moved on by 1 to
    ``arity`` - 1; of two children, that is the index with its last bit flipped.
    """
    slot = F.col("at") % arity
    places = F.transform(F.sequence(F.lit(1), F.lit(arity - 1)), lambda k: F.col("at") - slot + (slot + k) % arity)
    wanted = nodes.select("tree", "at", F.explode(F.filter(places, lambda p: p < F.col("of"))).alias("place"))
    met = wanted.join(nodes.select("tree", F.col("at").alias("place"), "digest"), ["tree", "place"])
    own = nodes.select("tree", "at", F.col("at").alias("place"), "digest", "of")
    runs = own.unionByName(met, allowMissingColumns=True).groupBy("tree", "at")
    runs = runs.agg(F.max("of").alias("of"), F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("run"))

    def joined(kept) -> Column:
        return F.array_join(F.transform(F.filter("run", lambda n: kept(n.place)), lambda n: n.digest), "")

    at = F.col("at")
    return runs.select("tree", "at", "of", joined(lambda p: p == at).alias("digest"), joined(lambda p: p < at).alias("before"), joined(lambda p: p > at).alias("after"))


def _levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """The nodes of all trees with their siblings, from the leaves up; a tree ends at the level where it has one node."""
    most = leaves.agg(F.max("of")).first()[0] or 0
    levels = [materialise(_with_siblings(leaves.select("tree", "at", "of", "digest"), arity), "tree-level")]
    while most > 1:
        firsts = levels[-1].where((F.col("of") > 1) & (F.col("at") % arity == 0))
        digest = F.sha2(F.concat("digest", "after"), 256).alias("digest")
        parents = firsts.select("tree", F.expr(f"at div {arity}").alias("at"), F.ceil(F.col("of") / arity).alias("of"), digest)
        levels.append(materialise(_with_siblings(parents, arity), "tree-level"))
        most = -(-most // arity)
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [level.where("of = 1").select("tree", "digest") for level in levels])


def _with_paths(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame, arity: int) -> DataFrame:
    """Hand what ``roots`` hold (``path`` and further columns, by tree) down to the leaves, with the siblings on the way."""
    handed = [c for c in roots.columns if c not in ("tree", "path")]
    above = None
    for level in reversed(levels):
        if level is levels[0]:
            level = leaves.join(level.select("tree", "at", "before", "after"), ["tree", "at"])
        own = [c for c in level.columns if c not in ("before", "after")]
        ended = level.where("of = 1").join(roots, "tree").select(*own, *handed, "path")
        if above is not None:
            step = F.array(F.struct("before", "after"))
            up = above.select("tree", F.col("at").alias("up"), *handed, "path")
            going = level.where("of > 1").withColumn("up", F.expr(f"at div {arity}")).join(up, ["tree", "up"])
            ended = ended.unionByName(going.select(*own, *handed, F.concat(step, "path").alias("path")))
        above = ended
    return above


def build_manifest(rows: DataFrame, digest_column: str, group_column: str, order_column: str, arity: int = ARITY) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows that hold their digest.

    The rows of a group, by ``order_column``, are the leaves of a tree in
    which every ``arity`` consecutive nodes have one parent, the SHA-256 of
    their digests; the last ones may be fewer.  Its root is the ``subroot``,
    for a single row its own digest.  The subroots, by group, make the tree
    of ``root``.  ``path`` holds the siblings on the way from the row to
    ``root``, for :func:`fold`.  Groups and rows with null keys come first,
    groups sort by their UTF-8 bytes, ties by digest, and repeated rows are
    leaves of their own.  An empty table gives no rows; existing columns of
    the new names are replaced.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group_column}`").cast("string")), F.lit("-"))
    place, digest = F.col(f"`{order_column}`").alias("place"), F.col(f"`{digest_column}`").alias("digest")
    leaves = _placed(rows.select(F.struct("*").alias("row"), tree.alias("tree"), place, digest))
    levels = _levels(leaves, arity)

    groups = _placed(_roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("place"), F.col("tree").alias("group"), "digest"))
    upper = _levels(groups, arity)
    root = _roots(upper).select("tree", F.col("digest").alias("root"), F.array().cast(_PATH).alias("path"))
    groups = _with_paths(groups, upper, root, arity)
    roots = materialise(groups.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "path"), "group-roots")

    new = ("subroot", "root", "path")
    kept = [F.col(f"row.`{c}`") for c in rows.columns if c.lower() not in new]
    return _with_paths(leaves, levels, roots, arity).select(*kept, *new)

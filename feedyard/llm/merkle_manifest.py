"""Merkle trees over the rows of a dataset: one root for all of it, and a short proof for every row.

A row's digest is a leaf. The leaves of a tree stand in a fixed order, and
every ``fanout`` of them that follow each other become their parent, level by
level. At each level one aggregate spreads the children of a parent over
``fanout`` columns, one for each slot. Their concatenation gives the parent's
digest; leaving out a child's own column gives its siblings, which are its step
of the proof.

A whole level never meets in one task. Positions come from ranges of rows that
are counted, not from one ordered pass, and a task holds subtrees of
``fanout ** BLOCK`` leaves, whose levels need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.session import shared_root

BLOCK = 8  # levels that are built without a shuffle between them

# One level of a proof: the digests before and after the row's own branch.
STEP = "struct<left:string,right:string>"


def record_digest(columns: list[Column]) -> Column:
    """SHA-256 of the values: each as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])
                  .cast("binary"), 256)


def _digest(joined: Column) -> Column:
    return F.sha2(joined.cast("binary"), 256)


def positions(rows: DataFrame) -> DataFrame:
    """``rows`` with ``pos``, their place from 0 by ``rank`` within their ``tree``, and ``n``, the size of the tree.

    Rows are split into ranges of (tree, rank), numbered within their range,
    and moved on by the sizes of the ranges before. So a tree that holds most
    rows is spread over many tasks. The ranges are stored, as a second
    split of the same rows could differ.
    """
    shared_root(rows.sparkSession)  # names the folder that checkpoint() writes to
    ranged = rows.repartitionByRange("tree", "rank").withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("size"))
    of_tree = Window.partitionBy("tree")
    starts = sizes.select("tree", "part", (F.sum("size").over(of_tree.orderBy("part")) - F.col("size")).alias("start"),
                          F.sum("size").over(of_tree).alias("n"))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy("rank")) - 1
    return ranged.withColumn("within", within).join(starts, ["tree", "part"]) \
        .withColumn("pos", F.col("start") + F.col("within")).drop("part", "start", "within")


def _level(nodes: DataFrame, fanout: int) -> DataFrame:
    """The parents of ``nodes``: children spread over slot columns, hashed, and their members' proofs one step longer."""
    slots = range(fanout)
    in_slot = F.col("pos") % fanout
    wide = nodes.groupBy("tree", "block", "n", F.expr(f"pos div {fanout}").alias("pos")) \
        .agg(*[F.max(F.when(in_slot == i, F.struct("digest", "members"))).alias(f"slot{i}") for i in slots]) \
        .withColumn("several", F.col("n") > 1)  # the only node of a level is the root of its tree and stays
    digests = [F.col(f"slot{i}.digest") for i in slots]

    def longer(i: int) -> Column:
        step = F.struct(F.concat_ws("", F.lit(""), *digests[:i]).alias("left"), F.concat_ws("", F.lit(""), *digests[i + 1:]).alias("right"))
        steps = F.when(F.col("several"), F.array(step)).otherwise(F.array().cast(f"array<{STEP}>"))
        return F.coalesce(F.transform(f"slot{i}.members", lambda m: F.struct(m["item"].alias("item"), F.concat(m["path"], steps).alias("path"))),
                          F.array())

    return wide.select("tree", "block", F.expr(f"(n + {fanout - 1}) div {fanout}").alias("n"), "pos",
                       F.when(F.col("several"), _digest(F.concat_ws("", *digests))).otherwise(digests[0]).alias("digest"),
                       F.concat(*[longer(i) for i in slots]).alias("members"))


def _climb(nodes: DataFrame, levels: int, fanout: int) -> DataFrame:
    """(tree, item, path, root) of nodes (tree, pos, n, digest, item) whose trees have at most ``levels`` levels."""
    steps = min(levels, BLOCK)
    start = F.array(F.struct("item", F.array().cast(f"array<{STEP}>").alias("path")))
    width = fanout ** steps
    blocks = nodes.select("tree", F.expr(f"pos div {width}").alias("block"), "n", "pos", "digest", start.alias("members")) \
        .repartition("tree", "block")
    for _ in range(steps):
        blocks = _level(blocks, fanout)
    if levels == steps:
        return blocks.select("tree", F.explode("members").alias("m"), F.col("digest").alias("root")) \
            .select("tree", "m.item", "m.path", "root")
    blocks = blocks.checkpoint()
    above = _climb(blocks.select("tree", "pos", "n", "digest", F.col("pos").alias("item")), levels - steps, fanout) \
        .select(F.col("tree").alias("of_tree"), F.col("item").alias("of_block"), F.col("path").alias("rest"), "root")
    return blocks.join(above, (F.col("tree") == F.col("of_tree")) & (F.col("block") == F.col("of_block"))) \
        .select("tree", F.explode("members").alias("m"), "rest", "root") \
        .select("tree", "m.item", F.concat("m.path", "rest").alias("path"), "root")


def _levels(rows: DataFrame, fanout: int) -> int:
    largest, levels = rows.agg(F.max("n")).first()[0] or 1, 0
    while fanout ** levels < largest:
        levels += 1
    return levels


def merkle_proofs(leaves: DataFrame, tree: str, order: list[str], keep: list[str], fanout: int = 2) -> DataFrame:
    """Proof of every leaf through its own tree to one root over all trees.

    ``leaves`` have a ``digest``; those with the same ``tree`` value, null being
    one, are ordered by ``order`` (nulls first) and then by digest. The roots of the
    trees, ordered by that value, are the leaves of the last tree. Returns the
    ``keep`` columns, ``subroot``, ``root`` and ``path``, the steps from the
    leaf to the root. Repeated rows are leaves of their own. An empty table
    has no rows and no root.
    """
    # a null tree gets a text that sorts first and that no value has
    named = F.when(F.col(tree).isNull(), F.lit("-")).otherwise(F.concat(F.lit("="), F.col(tree).cast("string")))
    placed = positions(leaves.select(named.alias("tree"), F.struct(*order, "digest").alias("rank"), "digest", F.struct(*keep).alias("item"))) \
        .drop("rank").checkpoint()
    found = _climb(placed, _levels(placed, fanout), fanout).checkpoint()

    roots = found.groupBy(F.col("tree").alias("rank")).agg(F.max("root").alias("digest"))
    ordered = positions(roots.select(F.lit("").alias("tree"), "rank", "digest", F.col("rank").alias("item"))).checkpoint()
    above = _climb(ordered, _levels(ordered, fanout), fanout) \
        .select(F.col("item").alias("tree"), F.col("path").alias("rest"), F.col("root").alias("whole"))
    return found.join(above, "tree").select("item.*", F.col("root").alias("subroot"), F.col("whole").alias("root"),
                                            F.concat("path", "rest").alias("path"))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, level by level, left to right."""
    return _digest(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to; another root than the dataset's shows a changed row."""
    return F.aggregate(path, leaf, lambda own, s: _digest(F.concat(s["left"], own, s["right"])))

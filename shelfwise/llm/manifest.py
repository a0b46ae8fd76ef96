"""A Merkle tree over a table of documents: one digest for all rows, and for each row a proof that it belongs to them.

The leaves of a language stand in order of their ids. Every 8 consecutive nodes have one parent, whose digest is that of
theirs; what remains at the top is the language's subroot, and the subroots are joined in the same way into the root.

Each level is one aggregation: a parent's children are spread into one column a slot. All columns together give the
parent's digest, and all but its own give a child's siblings. Levels shrink by 8, positions come from sorted chunks, and
parents are spread by language and position, so a language with most of the rows is never in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*texts: Column) -> Column:
    """The lower-case hexadecimal SHA-256 of the texts put together."""
    return F.sha2(F.concat(*texts), 256)


def row_digest(*fields: Column) -> Column:
    """The digest of a row: each field with its length in bytes before it, or ``-`` for NULL, so no two rows are alike."""
    texts = [(f, f.cast("string")) for f in fields]
    return digest(*[F.when(f.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                    for f, t in texts])


def _placed(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, rank, node) with each one's position in its tree, from 0, and the tree's size."""
    ordered = stored(nodes.repartitionByRange("tree", "rank").sortWithinPartitions("tree", "rank")
                     .select("tree", "node", F.monotonically_increasing_id().alias("place")), "manifest")
    chunk = F.shiftright("place", 33).alias("chunk")  # the number of the sorted partition
    before = Window.partitionBy("tree").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (ordered.groupBy("tree", chunk).agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("first"))
              .select("tree", "chunk", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                      F.sum("rows").over(Window.partitionBy("tree")).alias("size")))
    return ordered.withColumn("chunk", chunk).join(chunks, ["tree", "chunk"]).select(
        "tree", (F.col("place") + F.col("shift")).alias("position"), "size", "node")


def _levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The parents of each level from the lowest up, with their children by slot, and the one node left of each tree.

    A tree that is down to one node hands it on unchanged until the largest tree is done.
    """
    slots = [F.max(F.when(F.col("position") % FANOUT == slot, F.col("node"))).alias(f"slot{slot}") for slot in range(FANOUT)]
    joined = F.sha2(F.concat_ws("", *[f"slot{slot}.digest" for slot in range(FANOUT)]), 256)
    nodes, levels = _placed(nodes), []
    size = nodes.agg(F.max("size")).first()[0] or 0
    while size > 1 or not levels:
        level = stored(nodes.groupBy("tree", F.floor(F.col("position") / FANOUT).alias("position"))
                       .agg(F.max("size").alias("size"), *slots)
                       .withColumn("digest", F.when(F.col("size") == 1, F.col("slot0.digest")).otherwise(joined)), "manifest")
        levels.append(level)
        nodes = level.select("tree", "position", F.ceil(F.col("size") / FANOUT).alias("size"), F.struct("digest").alias("node"))
        size = -(-size // FANOUT)
    return levels, nodes.select("tree", "node.digest")


def _child(slot: int) -> Column:
    """One child of a parent: its position and node, and its path, which starts with the siblings before and after it."""
    def side(slots: range) -> Column:
        return F.concat_ws("", *[f"slot{other}.digest" for other in slots]) if slots else F.lit("")

    own = F.array(F.struct(side(range(slot)).alias("before"), side(range(slot + 1, FANOUT)).alias("after")))
    return F.struct((F.col("position") * FANOUT + slot).alias("position"), F.col(f"slot{slot}").alias("node"),
                    F.when(F.col("size") == 1, F.col("path")).otherwise(F.concat(own, "path")).alias("path"))


def _paths_down(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest nodes of all trees, each with its path and the other columns of ``tops`` (tree, path, ...)."""
    carried = [c for c in tops.columns if c != "path"]
    paths = tops.withColumn("position", F.lit(0).cast("bigint"))
    for level in reversed(levels):
        children = F.explode(F.array(*[_child(slot) for slot in range(FANOUT)])).alias("child")
        paths = (level.drop("digest").join(paths, ["tree", "position"]).select(*carried, children)
                 .where("child.node IS NOT NULL").select(*carried, "child.*"))
    return paths


def with_proofs(leaves: DataFrame) -> DataFrame:
    """Each row of ``leaves`` (doc_id, lang, leaf and any others) with subroot, root and path.

    ``path`` lists, from the leaf up to the root, the joined digests of the siblings before and after the node. Rows of
    one doc_id stand in order of their leaves. A NULL lang is a language of its own, before all others. Repeated rows are
    leaves of their own. Own columns named subroot, root or path are replaced. No rows give no rows.
    """
    own = leaves.drop("subroot", "root", "path")
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-"))
    node = F.struct(F.col("leaf").alias("digest"), F.struct(*own.columns).alias("row"))
    levels, subroots = _levels(own.select(tree.alias("tree"), F.struct("doc_id", "leaf").alias("rank"), node.alias("node")))
    upper, top = _levels(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("rank"),
                                         F.struct("digest", "tree").alias("node")))
    no_path = F.array().cast("array<struct<before: string, after: string>>")
    languages = _paths_down(upper, top.select("tree", F.col("digest").alias("root"), no_path.alias("path")))
    tops = languages.select("node.tree", F.col("node.digest").alias("subroot"), "root", "path")
    return _paths_down(levels, tops).select("node.row.*", "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """The digest of all siblings on a path, from the leaf's own up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to; any other leaf leads elsewhere."""
    return F.aggregate(path, leaf, lambda node, s: digest(s["before"], node, s["after"]))

"""A hash tree over a table, with proofs that one row belongs to it.

Rows are the leaves of one binary tree for each value of a column; the roots of
these trees are the leaves of a last tree, whose root stands for the table. Of
each tree, only every `STEP`th level is stored. A proof needs a sibling from
every level: the missing ones are computed again from the stored nodes below,
for one subtree of 2^STEP nodes at a time, and dropped once its siblings are out.

A node without a sibling, the last of a level of odd length, is hashed alone.
Trees are ordered by their value's UTF-8 bytes, rows by a key, nulls first; of
rows with equal keys, the one with the lesser hash comes first. An empty table
has no root and no proofs. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.tables import stored

STEP = 9


def digest(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Hash of a row's values, each led by its length in bytes, or `-` for null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def numbered_in_order(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """The rows, stored, with their place (from 0) among those of their tree, and the tree's size.

    No tree is gathered in one task: places are counted within the sorted parts
    of the table and moved by what the tree has in earlier parts.
    """
    line, part = F.col("_line"), F.shiftright("_line", 33)
    placed = stored(rows.orderBy(tree, *order).withColumn("_line", F.monotonically_increasing_id()), "ordered-leaves")
    parts = placed.groupBy(tree, part.alias("_part")).agg(F.min(line).alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy(tree).orderBy("_part")
    starts = parts.select(tree, "_part", (F.sum("_rows").over(before) - F.col("_rows") - F.col("_first")).alias("_shift"),
                          F.sum("_rows").over(Window.partitionBy(tree)).alias("size"))
    return (placed.withColumn("_part", part).join(starts, [tree, "_part"])
            .withColumn("place", line + F.col("_shift")).drop("_line", "_part", "_shift"))


def _levels(nodes: Column, steps: Column) -> Column:
    """The given nodes and `steps` levels above them."""
    def above(below: Column) -> Column:
        pairs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / 2).cast("int"))
        return F.transform(pairs, lambda i: digest(F.get(below, 2 * i), F.coalesce(F.get(below, 2 * i + 1), F.lit(""))))
    rounds = F.slice(F.sequence(F.lit(1), F.lit(STEP)), F.lit(1), steps)
    return F.aggregate(rounds, F.array(nodes), lambda levels, _: F.concat(levels, F.array(above(F.element_at(levels, -1)))))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """tree, subtree, size, height, members and levels of each aligned subtree of 2^STEP nodes.

    A tree with a single subtree ends at its root, others STEP levels higher.
    """
    height = F.when(F.col("size") > 1 << STEP, STEP).otherwise(F.ceil(F.log2("size"))).cast("int")
    members = F.array_sort(F.collect_list(F.struct("place", *[c for c in nodes.columns if c not in ("tree", "place", "size")])))
    return (nodes.groupBy("tree", F.shiftright("place", STEP).alias("subtree"), "size").agg(members.alias("members"))
            .withColumn("height", height).withColumn("levels", _levels(F.col("members.node"), height)))


def checkpoints(leaves: DataFrame) -> list[DataFrame]:
    """The leaves (tree, place, size, node), and every STEPth level above them, stored, up to the roots of all trees."""
    levels = [leaves]
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        most = -(-most // (1 << STEP))
        levels.append(stored(_subtrees(levels[-1].select("tree", "place", "size", "node")).select(
            "tree", F.col("subtree").alias("place"), F.ceil(F.col("size") / (1 << STEP)).cast("long").alias("size"),
            F.element_at("levels", -1)[0].alias("node")), "tree-level"))
    return levels


def siblings(levels: list[DataFrame]) -> DataFrame:
    """Each leaf with `path`: its sibling on every level up to the root, '' where it has none.

    From the top down, each subtree hands what lies above it to its own nodes.
    """
    found = None
    for nodes in reversed(levels[:-1] or levels):
        trees = _subtrees(nodes)
        if found is None:
            trees = trees.withColumn("above", F.array().cast("array<string>"))
        else:
            trees = trees.join(found.select("tree", F.col("place").alias("subtree"), F.col("path").alias("above")), ["tree", "subtree"])
        node = F.posexplode("members").alias("at", "member")
        beside = lambda level, i: F.get(level, F.call_function("shiftright", F.col("at"), i).bitwiseXOR(F.lit(1)))
        own = F.transform(F.slice("levels", F.lit(1), F.col("height")), lambda level, i: F.coalesce(beside(level, i), F.lit("")))
        found = (trees.select("tree", "height", "levels", "above", node)
                 .select("tree", "member.*", F.concat(own, "above").alias("path")))
    return found


def fold(leaf: Column, place: Column, path: Column) -> Column:
    """The root that follows from a leaf, its place and its siblings."""
    def up(state: Column, other: Column) -> Column:
        right = state["place"] % 2 == 1
        node = F.when(right, digest(other, state["node"])).otherwise(digest(state["node"], other))
        return F.struct(node.alias("node"), F.shiftright(state["place"], 1).alias("place"))
    return F.aggregate(path, F.struct(leaf.alias("node"), place.cast("long").alias("place")), up, lambda s: s["node"])


def prove(rows: DataFrame, tree: str, order: list[str], leaf: str) -> DataFrame:
    """The rows with `subroot`, `root` and their proof: `path` and `subpath`, the siblings up to
    the subroot and from there to the root, and `place` and `subplace`, where they begin.

    `leaf` is the column of leaf hashes.
    """
    value = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = numbered_in_order(rows.select(value.alias("tree"), F.col(leaf).alias("node"), F.struct(*rows.columns).alias("row"),
                                           *[F.col(c).alias(f"_{i}") for i, c in enumerate(order)]),
                               "tree", [*[f"_{i}" for i in range(len(order))], "node"])
    levels = checkpoints(leaves.select("tree", "place", "size", "node", "row"))
    subroots = numbered_in_order(levels[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("value"), "node"), "tree", ["value"])
    top = checkpoints(subroots)
    roots = (siblings(top).join(top[-1].select("tree", F.col("node").alias("root")), "tree")
             .select(F.col("value").alias("tree"), F.col("node").alias("subroot"), "root",
                     F.col("place").alias("subplace"), F.col("path").alias("subpath")))
    return siblings(levels).join(roots, "tree").select("row.*", "place", "path", "subroot", "subplace", "subpath", "root")

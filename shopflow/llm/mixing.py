"""Mixing of sources to target weights.

Documents form a tree, for example domain, language, source. A token budget
flows from the root to the leaves in proportion to weights. A node whose
documents, repeated up to `max_epochs` times, can't use up its share leaves
the shortage to its siblings; only what the whole family can't use goes back
to the parent's siblings. Values without a set weight get their tempered share
of the family's tokens, and those with one divide the rest. Each leaf then takes whole epochs and, of one more
epoch in a seeded random order, the prefix that fills its budget.

The tree and the budgets are tables with a row for each node. Where a leaf's
prefix ends is found from token sums over 1,024 ranges of the random order,
then over 1,024 parts of the one range that holds the end, and at last among
that part's documents, so a source with a third of all documents is never
sorted in one place.

A missing tree value counts as the value 'none', a null text as empty. Rows
that share both id and text are drawn together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
RANGE_BITS = (10, 20)

Levels = dict[str, Column]


def document_levels() -> Levels:
    """Layout (tables or prose), language and source of a document."""
    return {"domain": F.when(F.contains(F.col("text"), F.lit(" | ")), "tables").otherwise("prose"),
            "lang": F.col("lang"), "source": F.col("source")}


def _with_leaf(docs: DataFrame, levels: Levels) -> DataFrame:
    """`docs` with its place in the tree and a fingerprint, as the columns _at and _print."""
    return docs.withColumns({
        "_at": F.struct(*[F.coalesce(c.cast("string"), F.lit("none")).alias(n) for n, c in levels.items()]),
        "_print": F.xxhash64("doc_id", "text")})


def _draw(seed: int, epoch: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch.cast("int"), F.col("_print"))


def _shared(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's `budget` among its nodes by `weight`, none above its `most`.

    Nodes are taken by how soon a rising level fills them; those that the
    final level fills get their most, the others level times weight.
    """
    family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    order = family.orderBy(F.col("most") / F.col("weight"), F.col("node"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (nodes.withColumn("level", level)
            .withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
            .withColumn("final", F.max(F.when(~F.col("full"), F.col("level"))).over(family))
            .withColumn("budget", F.when(F.col("full"), F.col("most"))
                        .otherwise(F.greatest(F.lit(0.0), F.col("final") * F.col("weight")))))


def _weighed(nodes: DataFrame, parent: list[str], name: str, weights: dict[str, float], temper: float) -> DataFrame:
    """`nodes` with their `weight`, their share of the family; those with a set weight of 0 are left out."""
    family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    given = F.lit(None).cast("double")
    for value, w in weights.items():
        given = F.when(F.col(name) == value, F.lit(float(w))).otherwise(given)
    by_size = F.pow(F.col("tokens").cast("double"), F.lit(temper))
    return (nodes.withColumns({"_given": given, "_size": by_size})
            .filter(F.col("_given").isNull() | (F.col("_given") > 0))
            .withColumn("_size", F.col("_size") / F.sum("_size").over(family))
            .withColumn("weight", F.when(F.col("_given").isNull(), F.col("_size")).otherwise(
                F.sum(F.when(F.col("_given").isNotNull(), F.col("_size"))).over(family)
                * F.col("_given") / F.sum("_given").over(family)))
            .drop("_given", "_size"))


def budgets(leaves: DataFrame, names: list[str], weights: dict[str, dict[str, float]], temper: float,
            budget: float | None, max_epochs: int) -> DataFrame:
    """Token budget of every leaf. `leaves` has the tree's columns and `tokens`."""
    above = None
    for depth, name in enumerate(names):
        parent = names[:depth]
        nodes = (leaves.groupBy(*names[: depth + 1]).agg(F.sum("tokens").alias("tokens"))
                 .filter(F.col("tokens") > 0)
                 .withColumns({"most": F.col("tokens") * float(max_epochs), "node": F.col(name)}))
        nodes = _weighed(nodes, parent, name, weights.get(name, {}), temper)
        if above is None:
            everything = F.sum("tokens").over(Window.partitionBy(F.lit(0)))
            nodes = nodes.withColumn("budget", F.least(
                F.lit(budget).cast("double") if budget is not None else everything.cast("double"),
                everything * float(max_epochs)))
        else:
            nodes = nodes.join(above, parent)
        above = _shared(nodes, parent).select(*names[: depth + 1], "tokens", "budget")
        if depth + 1 < len(names):
            above = above.drop("tokens")
    return above


def _holding_the_end(drawn: DataFrame) -> DataFrame:
    """Of each leaf, the documents in the `range` where its prefix reaches `rest` tokens.

    `before` counts the tokens ahead of `drawn`, and in the result those ahead of the range.
    """
    by_range = Window.partitionBy("_at").orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = (drawn.groupBy("_at", "rest", "before", "range").agg(F.sum("n_tokens").alias("n"))
           .withColumn("sum", F.col("before") + F.sum("n").over(by_range))
           .filter((F.col("sum") >= F.col("rest")) & (F.col("sum") - F.col("n") < F.col("rest")))
           .groupBy("_at").agg(F.min(F.struct("range", (F.col("sum") - F.col("n")).alias("before"))).alias("end"))
           .select("_at", "end.*"))
    return drawn.drop("before").join(end, ["_at", "range"])


def plan(measured: DataFrame, names: list[str], weights: dict[str, dict[str, float]], temper: float = 0.7,
         budget: float | None = None, max_epochs: int = 4, seed: int = 7) -> DataFrame:
    """For each leaf its budget, the number of whole epochs and the last draw of the next.

    `measured` has _at, _print and n_tokens. Values that `weights` doesn't list
    get the share of their family that their tokens to the power `temper` have
    in the sum over all siblings; the listed ones divide the rest by weight.
    """
    leaves = stored(measured.groupBy("_at").agg(F.sum("n_tokens").alias("tokens")).select("_at.*", "tokens"), "leaves")
    at = F.struct(*names).alias("_at")
    goal = stored(budgets(leaves, names, weights, temper, budget, max_epochs)
                  .select(at, "tokens", "budget", F.floor(F.col("budget") / F.col("tokens")).alias("whole"))
                  .withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens")), "budgets")
    drawn = (measured.join(goal.select("_at", "whole", "rest"), "_at").filter(F.col("rest") > 0)
             .withColumn("draw", _draw(seed, F.col("whole") + 1)).withColumn("before", F.lit(0).cast("long")))
    for bits in RANGE_BITS:
        drawn = _holding_the_end(drawn.withColumn("range", F.shiftright("draw", 64 - bits)))
    by_draw = Window.partitionBy("_at").orderBy("draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (drawn.withColumn("sum", F.col("before") + F.sum("n_tokens").over(by_draw))
            .filter(F.col("sum") >= F.col("rest"))
            .groupBy("_at").agg(F.min("draw").alias("last_draw")))
    return stored(goal.join(last, "_at", "left").select("_at", "budget", "whole", "last_draw"), "mixing-plan")


def measure(docs: DataFrame, levels: Levels) -> DataFrame:
    """What the plan needs to know of each document, without its text."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    return stored(_with_leaf(docs, levels).select("doc_id", "_at", "_print", words.alias("n_tokens")), "measured")


def drawn_epochs(rows: DataFrame, planned: DataFrame, seed: int = 7) -> DataFrame:
    """`rows` (with _at and _print) once for each epoch that takes them, with `_epoch`."""
    times = F.col("whole") + F.when(_draw(seed, F.col("whole") + 1) <= F.col("last_draw"), 1).otherwise(0)
    return (rows.join(planned, "_at").withColumn("_times", times.cast("int")).filter(F.col("_times") > 0)
            .withColumn("_epoch", F.explode(F.sequence(F.lit(1), F.col("_times")))))


def mix_sources(docs: DataFrame, weights: dict[str, dict[str, float]], levels: Levels | None = None,
                seed: int = 7, **options) -> DataFrame:
    """One row for each document and epoch that the mixture takes.

    Returns doc_id, the tree's columns, epoch, n_tokens (words) and draw, the
    place in the epoch's random order. `options` go to `plan`.
    """
    levels = levels or document_levels()
    measured = measure(docs, levels)
    planned = plan(measured, list(levels), weights, seed=seed, **options)
    return drawn_epochs(measured, planned, seed).select(
        "doc_id", "_at.*", F.col("_epoch").alias("epoch"), "n_tokens", _draw(seed, F.col("_epoch")).alias("draw"))


def mixed_documents(docs: DataFrame, weights: dict[str, dict[str, float]], levels: Levels | None = None,
                    seed: int = 7, **options) -> DataFrame:
    """The documents themselves, repeated as the mixture takes them."""
    levels = levels or document_levels()
    planned = plan(measure(docs, levels), list(levels), weights, seed=seed, **options)
    return drawn_epochs(_with_leaf(docs, levels), planned, seed).select(*[F.col(f"`{c}`") for c in docs.columns])

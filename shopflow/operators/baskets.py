"""Market baskets: product pairs, frequent itemsets and association rules.

A basket is the set of products on the lines (product set, quantity 1 or
more) of an order that is not cancelled; orders without such lines are empty
baskets and still count towards the number of baskets.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.common import by_order, open_orders
from shopflow.sources.tables import Tables


def basket_items(t: Tables) -> DataFrame:
    """Distinct (order_id, product_id) of open orders' qualifying lines."""
    lines = (by_order(t, t.order_items.filter(F.col("product_id").isNotNull() & (F.col("quantity") >= 1)))
             .select("order_id", "product_id"))
    return lines.join(open_orders(t).select("order_id"), "order_id").distinct()


def baskets(t: Tables) -> DataFrame:
    """(order_id, items) per open order; items sorted, possibly empty."""
    per_order = basket_items(t).groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("items"))
    return (open_orders(t).select("order_id").join(per_order, "order_id", "left")
            .select("order_id", F.coalesce("items", F.array().cast("array<bigint>")).alias("items")))


def product_pair_counts(t: Tables, min_orders: int = 20) -> DataFrame:
    """Unordered product pairs found together in at least `min_orders` baskets.

    A pair can only reach the minimum if both products do, so baskets are
    first cut to products with at least `min_orders` baskets; pairs are then
    formed per order from those products only and counted with map-side
    partial aggregation.
    """
    items = basket_items(t)
    frequent = (items.groupBy("product_id").agg(F.count("*").alias("_n"))
                .filter(F.col("_n") >= min_orders).select("product_id"))
    kept = items.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("n_orders"))
            .filter(F.col("n_orders") >= min_orders))


def fit_itemsets(t: Tables, min_share: float = 0.005, min_confidence: float = 0.3):
    """Spark's parallel FP-growth over all baskets, empty ones included."""
    return FPGrowth(itemsCol="items", minSupport=min_share, minConfidence=min_confidence).fit(baskets(t))


def frequent_itemsets(t: Tables, min_share: float = 0.005) -> DataFrame:
    """Every itemset held by at least ceil(min_share * N) baskets."""
    model = fit_itemsets(t, min_share)
    return model.freqItemsets.select(F.array_sort("items").alias("items"),
                                     F.size("items").cast("int").alias("size"),
                                     F.col("freq").cast("long").alias("n_orders"))


def association_rules(t: Tables, min_share: float = 0.005, min_confidence: float = 0.3) -> DataFrame:
    """Rules A -> c over the frequent itemsets with confidence and lift."""
    model = fit_itemsets(t, min_share, min_confidence)
    sets = model.freqItemsets.select(F.array_sort("items").alias("_k"), F.col("freq").cast("long").alias("n_orders"))
    rules = model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        "confidence", "lift")
    return (rules.withColumn("_k", F.array_sort(F.concat("antecedent", F.array("consequent"))))
            .join(sets, "_k")
            .select("antecedent", "consequent", "n_orders", "confidence", "lift"))

"""Jobs for market-basket analysis and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import baskets as ops
from shopflow.operators import sketches
from shopflow.sources import load_tables


def product_pair_counts(spark: SparkSession, path: str, min_orders: int = 20) -> DataFrame:
    """Product pairs bought together in at least `min_orders` orders."""
    return ops.product_pair_counts(load_tables(spark, path), min_orders)


PRODUCT_PAIR_COUNTS_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM customer_orders WHERE status_id <> 4),
b AS (SELECT DISTINCT i.order_id, i.product_id FROM order_items i JOIN o USING (order_id)
      WHERE i.product_id IS NOT NULL AND i.quantity >= 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n_orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 20
"""


def frequent_itemsets(spark: SparkSession, path: str, min_share: float = 0.005) -> DataFrame:
    """Every product set bought together in at least `min_share` of orders."""
    return ops.frequent_itemsets(load_tables(spark, path), min_share)


def association_rules(spark: SparkSession, path: str, min_share: float = 0.005,
                      min_confidence: float = 0.3) -> DataFrame:
    """Association rules with confidence and lift from the frequent itemsets."""
    return ops.association_rules(load_tables(spark, path), min_share, min_confidence)


def approx_daily_distinct_customers(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct ordering customers per day."""
    return sketches.approx_daily_distinct_customers(load_tables(spark, path))


def approx_order_total_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile order value per month."""
    return sketches.approx_order_total_quantiles(load_tables(spark, path))


def approx_top_products(spark: SparkSession, path: str) -> DataFrame:
    """The most frequently sold products with their sales-line counts."""
    return sketches.approx_top_products(load_tables(spark, path))

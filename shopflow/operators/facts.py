"""The sales warehouse: a fact table of order lines and the dimensions its keys refer to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import line_amount, utc_date
from shopflow.operators.common import distinct_orders, is_sales_line
from shopflow.sources.tables import Tables


def orders_with_versions(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each order with the customer's version at its time, the first one before that, null for unknown customers.

    A customer's versions follow each other without gaps, so an order meets
    exactly one and a customer with very many orders multiplies nothing.
    """
    versions = history.select(F.col("customer_id").alias("_id"), F.col("version").alias("customer_version"), "valid_from", "valid_to")
    holds = ((F.col("customer_version") == 1) | (F.col("valid_from") <= F.col("order_ts"))) & (
        F.col("valid_to").isNull() | (F.col("order_ts") < F.col("valid_to")))
    return orders.join(versions, (F.col("customer_id") == F.col("_id")) & holds, "left").drop("_id", "valid_from", "valid_to")


def sales_facts(t: Tables, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fact rows, order lines set aside): a fact row for each sales line of a known order, in any status.

    `history` holds the customer versions. Orders meet theirs before they meet their lines.
    """
    orders = orders_with_versions(distinct_orders(t).select("order_id", "customer_id", "order_ts", "status_id"), history)
    products = t.products.select("product_id", "supplier_id", "category_id")
    lines = t.order_items.distinct()
    facts = (lines.filter(is_sales_line()).join(orders, "order_id").join(products, "product_id", "left")
             .select("order_id", "line_no", utc_date("order_ts").alias("order_date"), "customer_id", "customer_version",
                     "product_id", "supplier_id", "category_id", "status_id", "quantity", line_amount().alias("line_total")))
    incomplete = lines.filter(~F.coalesce(is_sales_line(), F.lit(False))).withColumn("reason", F.lit("incomplete_line"))
    unknown = (lines.filter(is_sales_line()).join(orders.select("order_id"), "order_id", "left_anti")
               .withColumn("reason", F.lit("unknown_order")).select(*incomplete.columns))
    return facts, incomplete.union(unknown)

"""Building blocks shared by the reports and rules.

Conventions that hold across the library:

* Orders are the distinct order_id rows of customer_orders (rows equal in
  order_id are copies). Lines are the distinct order_items rows.
* A *sales line* is a distinct line with product_id set, quantity 1 or more
  and unit_price set, of an order that is not cancelled.
* A customer's current attributes come from the latest of their extract rows:
  greatest updated_at, ties to web, then store, then callcenter.

Joins are written as equi-joins on keys and left to Spark: small sides are
broadcast when their measured size is below the broadcast threshold (checked
again at run time by adaptive execution), large ones are sort-merge joined,
and adaptive execution splits partitions of skewed keys such as the gift card
product or the guest-checkout customer. Only the fixed-size lookups carry an
explicit broadcast hint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import line_amount, source_preference
from shopflow.schema import CANCELLED, DELIVERED, SCHEMAS
from shopflow.sources.tables import Tables

#: Bytes of the files of orders and lines for each part of their rows.
PART_BYTES = 4 << 20

CUSTOMER_ATTRS = [f.name for f in SCHEMAS["customers"].fields if f.name != "customer_id"]


def lookup(df: DataFrame) -> DataFrame:
    """Broadcast hint for a fixed-size lookup table."""
    return F.broadcast(df)


def by_order(t: Tables, df: DataFrame) -> DataFrame:
    """`df` dealt out by order_id, into more parts the larger the orders and their lines are.

    Parquet files of orders unfold to a hundred times their size once a task sorts
    and groups them, so a part is measured by the files and not by the shuffled bytes.
    Whatever is dealt out here joins and groups by order without another shuffle.
    """
    parts = -(-(t.size("customer_orders") + t.size("order_items")) // PART_BYTES)
    return df.repartition(max(parts, t.spark.sparkContext.defaultParallelism), "order_id")


def distinct_orders(t: Tables) -> DataFrame:
    """One row per order_id of customer_orders."""
    return by_order(t, t.customer_orders).dropDuplicates(["order_id"])


def orders_where(t: Tables, condition: Column) -> DataFrame:
    """One row per order_id among the orders that meet `condition`."""
    return by_order(t, t.customer_orders.filter(condition)).dropDuplicates(["order_id"])


def open_orders(t: Tables) -> DataFrame:
    """Orders whose status is not Cancelled.

    Copies of an order are identical, so the filter comes first and reaches the scan.
    """
    return orders_where(t, F.col("status_id") != CANCELLED)


def delivered_orders(t: Tables) -> DataFrame:
    """Orders whose stored status is Delivered."""
    return orders_where(t, F.col("status_id") == DELIVERED)


def distinct_lines(t: Tables) -> DataFrame:
    """The distinct order_items rows."""
    return by_order(t, t.order_items).distinct()


def is_sales_line() -> Column:
    return (F.col("product_id").isNotNull() & (F.col("quantity") >= 1)
            & F.col("unit_price").isNotNull())


def sales_lines(t: Tables, order_cols: tuple[str, ...] = ("customer_id", "order_ts"),
                orders: DataFrame | None = None) -> DataFrame:
    """Sales lines with their order's columns and `amount`.

    The line filter runs before the join and reaches the Parquet scan; the
    duplicate removal runs after the join, on data already partitioned by
    order_id, so it adds no shuffle of its own.
    """
    if orders is None:
        orders = open_orders(t)
    orders = orders.select("order_id", *order_cols)
    lines = by_order(t, t.order_items.filter(is_sales_line()))
    return (lines.join(orders, "order_id")
            .distinct()
            .withColumn("amount", line_amount()))


def latest_by_key(df: DataFrame, keys: list[str], order: list[Column],
                  cols: list[str]) -> DataFrame:
    """For each key, the columns of the row that is greatest by `order`.

    An aggregate of `max(struct(order..., cols...))`: it runs partially on the
    map side, so a key held by many rows never gathers them in one task. The
    trailing columns make the choice deterministic on ties.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in cols]).alias("_w")
    return (df.groupBy(*keys).agg(F.max(packed).alias("_w"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in cols]))


def consolidate(sources: list[DataFrame], keys: list[str], order: list[Column]) -> DataFrame:
    """Merge fragmented extracts of one entity into one row per key.

    The extracts are stacked by column name (a column missing from one
    extract is null there) and each key keeps its greatest row by `order`; of
    equal ones, that of the extract named first.
    """
    placed = [df.withColumn("_place", F.lit(-i)) for i, df in enumerate(sources)]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), placed)
    return latest_by_key(merged, keys, [*order, F.col("_place")], [c for c in merged.columns if c not in (*keys, "_place")])


def latest_customers(t: Tables, cols: list[str] | None = None) -> DataFrame:
    """One row per customer_id: the attributes of its latest extract row.

    Whichever columns are asked for, ties are broken by the full row, so all
    jobs see the same row of a customer.
    """
    return latest_by_key(t.customers, ["customer_id"], [F.col("updated_at"), source_preference()],
                         CUSTOMER_ATTRS).select("customer_id", *(cols or CUSTOMER_ATTRS))


def holding_counts(t: Tables) -> DataFrame:
    """The count that holds for each product and warehouse: the latest, of equally late ones the largest."""
    return latest_by_key(t.inventory, ["product_id", "warehouse_id"], [F.col("counted_at"), F.col("quantity_on_hand")],
                         ["counted_at", "quantity_on_hand"])


def product_categories(t: Tables, cols: tuple[str, ...] = ()) -> DataFrame:
    """product_id with its category_name (null when missing or unknown)."""
    cats = lookup(t.product_category.select("category_id", "category_name"))
    return (t.products.select("product_id", "category_id", *cols)
            .join(cats, "category_id", "left")
            .drop("category_id"))


def money(c: Column) -> Column:
    """A decimal sum as decimal(18,2)."""
    return c.cast("decimal(18,2)")


def zero_money() -> Column:
    return F.lit(0).cast("decimal(18,2)")


def delivered_pairs(t: Tables, among: DataFrame) -> DataFrame:
    """Those distinct (customer_id, product_id) pairs of `among` that were bought on a Delivered order.

    The pairs limit the orders to their customers before any line is read and
    the lines to their products before pairs are made distinct.
    """
    pairs = among.select("customer_id", "product_id")
    orders = (t.customer_orders.filter(F.col("status_id") == DELIVERED).select("order_id", "customer_id")
              .join(pairs.select("customer_id"), "customer_id", "left_semi"))
    lines = t.order_items.filter(F.col("product_id").isNotNull()).select("order_id", "product_id")
    return (lines.join(orders, "order_id").select("customer_id", "product_id")
            .join(pairs, ["customer_id", "product_id"], "left_semi").distinct())

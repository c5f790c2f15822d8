"""Stock that leaves and enters the warehouses: refills and reservations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import utc_date
from shopflow.operators.changes import apply_order_events
from shopflow.operators.common import distinct_orders, holding_counts, latest_by_key
from shopflow.operators.ranking import running_totals
from shopflow.schema import PENDING
from shopflow.sources.tables import Tables


def _on_hand() -> Column:
    return F.greatest(F.coalesce("quantity_on_hand", F.lit(0)), F.lit(0)).cast("long")


def replenishment_orders(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(order lines, pairs set aside) for every product and warehouse at or below its reorder level.

    Each pair follows its latest rule and is filled up to its capacity.
    Discontinued products are not ordered; pairs whose product or supplier is
    unknown are set aside.
    """
    rules = latest_by_key(t.stock_rules, ["product_id", "warehouse_id"],
                          [F.col("set_at"), F.col("reorder_level"), F.col("capacity")], ["reorder_level", "capacity"])
    stock = holding_counts(t).select("product_id", "warehouse_id", _on_hand().alias("stock"))
    known = t.suppliers.select("supplier_id", F.lit(True).alias("_known")).distinct()
    products = t.products.select("product_id", "supplier_id", "is_discontinued").distinct()
    short = (rules.join(stock, ["product_id", "warehouse_id"], "left").withColumn("stock", F.coalesce("stock", F.lit(0)))
             .filter((F.col("stock") <= F.col("reorder_level")) & (F.col("stock") < F.col("capacity")))
             .join(products, "product_id", "left").filter(~F.coalesce("is_discontinued", F.lit(False)))
             .join(known, "supplier_id", "left")
             .select("supplier_id", "product_id", "warehouse_id", (F.col("capacity") - F.col("stock")).alias("units"), "_known"))
    return (short.filter("_known").drop("_known"),
            short.filter(F.col("_known").isNull()).drop("_known"))


def purchase_orders(lines: DataFrame) -> DataFrame:
    """One purchase order for each supplier: number of lines, units, and the lines themselves."""
    return lines.groupBy("supplier_id").agg(
        F.count("*").alias("n_lines"), F.sum("units").alias("units"),
        F.array_sort(F.collect_list(F.struct("product_id", "warehouse_id", "units"))).alias("lines"))


def allocate_stock(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(reservations, units still lacking) for the orders waiting to be shipped, oldest first.

    A product's wanted units and its stock are both laid out on one line, orders by
    time and warehouses by number. Each order takes what lies opposite to it, so
    orders and warehouses only meet where units move.
    """
    status = apply_order_events(t).outcomes.filter(F.col("status_id") == PENDING).select("order_id")
    waiting = distinct_orders(t).select("order_id", "order_ts").join(status, "order_id")
    wanted = (t.order_items.filter(F.col("product_id").isNotNull() & (F.col("quantity") >= 1)).join(waiting, "order_id").distinct()
              .groupBy("product_id", "order_id", "order_ts").agg(F.sum("quantity").cast("long").alias("wanted")))
    orders = running_totals(wanted, ["product_id"], ["order_ts", "order_id"], utc_date("order_ts"), "wanted", "_n", "upto")
    along = Window.partitionBy("product_id").orderBy("warehouse_id")
    shelves = (holding_counts(t).select("product_id", "warehouse_id", _on_hand().alias("stock")).filter("stock > 0")
               .withColumn("stock_upto", F.sum("stock").over(along)))
    units = (F.least("upto", "stock_upto") - F.greatest(F.col("upto") - F.col("wanted"), F.col("stock_upto") - F.col("stock")))
    reserved = (orders.join(shelves, "product_id").withColumn("units", units).filter("units > 0")
                .select("order_id", "product_id", "warehouse_id", "units"))
    in_stock = shelves.groupBy("product_id").agg(F.sum("stock").alias("_stock"))
    lacking = F.least("wanted", F.col("upto") - F.coalesce("_stock", F.lit(0)))
    return reserved, (orders.join(in_stock, "product_id", "left").withColumn("lacking", lacking).filter("lacking > 0")
                      .select("order_id", "product_id", "lacking"))

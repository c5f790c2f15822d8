"""Jobs that refill the warehouses and reserve their stock for waiting orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import stock as ops
from shopflow.plans.sales import HOLDING
from shopflow.session import new_work_path
from shopflow.sources import load_tables


def replenishment_orders(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write a purchase order for each supplier and the pairs without one; return all order lines."""
    out = (out or new_work_path(spark, "replenishment")).rstrip("/")
    lines, aside = ops.replenishment_orders(load_tables(spark, path))
    lines.write.mode("errorifexists").parquet(f"{out}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{out}/lines")
    ops.purchase_orders(lines).write.mode("errorifexists").parquet(f"{out}/purchase_orders")
    aside.write.mode("errorifexists").parquet(f"{out}/set_aside")
    return lines


REPLENISHMENT_ORDERS_SQL = f"""
WITH {HOLDING.strip()},
rules AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id
            ORDER BY set_at DESC, reorder_level DESC NULLS LAST, capacity DESC NULLS LAST) AS rn FROM stock_rules) WHERE rn = 1),
short AS (SELECT r.product_id, r.warehouse_id, r.capacity, greatest(coalesce(h.quantity_on_hand, 0), 0) AS units_left, r.reorder_level
          FROM rules r LEFT JOIN holding h ON h.product_id = r.product_id AND h.warehouse_id = r.warehouse_id)
SELECT p.supplier_id, s.product_id, s.warehouse_id, s.capacity - s.units_left AS units
FROM short s JOIN products p USING (product_id) JOIN suppliers USING (supplier_id)
WHERE s.units_left <= s.reorder_level AND s.units_left < s.capacity AND NOT p.is_discontinued
"""


def allocate_stock(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Reserve stock for waiting orders; write a pick list for each warehouse and what orders still lack."""
    out = (out or new_work_path(spark, "allocation")).rstrip("/")
    reserved, lacking = ops.allocate_stock(load_tables(spark, path))
    reserved.write.mode("errorifexists").partitionBy("warehouse_id").parquet(f"{out}/pick_lists")
    lacking.write.mode("errorifexists").parquet(f"{out}/lacking")
    return spark.read.schema(reserved.schema).parquet(f"{out}/pick_lists").select(*reserved.columns)


ALLOCATE_STOCK_SQL = f"""
WITH {HOLDING.strip()},
o AS (SELECT DISTINCT order_id, order_ts, status_id FROM customer_orders),
cur AS (SELECT * FROM (SELECT order_id, status_id AS now, row_number() OVER (
          PARTITION BY order_id ORDER BY event_ts DESC, status_id DESC) AS rn FROM order_events) WHERE rn = 1),
waiting AS (SELECT order_id, order_ts FROM o LEFT JOIN cur USING (order_id) WHERE coalesce(now, status_id) = 1),
wanted AS (SELECT product_id, order_id, order_ts, sum(quantity) AS wanted
           FROM (SELECT DISTINCT * FROM order_items WHERE product_id IS NOT NULL AND quantity >= 1) JOIN waiting USING (order_id)
           GROUP BY ALL),
w AS (SELECT *, sum(wanted) OVER (PARTITION BY product_id ORDER BY order_ts, order_id) AS upto FROM wanted),
s AS (SELECT product_id, warehouse_id, quantity_on_hand AS stock,
             sum(quantity_on_hand) OVER (PARTITION BY product_id ORDER BY warehouse_id) AS stock_upto
      FROM holding WHERE quantity_on_hand > 0)
SELECT order_id, product_id, warehouse_id,
       CAST(least(upto, stock_upto) - greatest(upto - wanted, stock_upto - stock) AS BIGINT) AS units
FROM w JOIN s USING (product_id) WHERE least(upto, stock_upto) > greatest(upto - wanted, stock_upto - stock)
"""

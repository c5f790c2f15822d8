"""Jobs for snapshots and the raw-table ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import utc_day_start
from shopflow.operators.changes import delete_delivered_orders
from shopflow.schema import TABLE_NAMES
from shopflow.session import new_work_path, stored
from shopflow.sources import load_tables
from shopflow.sources.increments import read_backup, write_increment
from shopflow.sources.ingest import ingest_tables
from shopflow.sources.snapshot import read_snapshot, verify_snapshot, write_snapshot


def export_snapshot(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Write all twelve tables into a new snapshot folder, marker last."""
    return write_snapshot(load_tables(spark, path), target or new_work_path(spark, "snapshot"))


def restore_snapshot(spark: SparkSession, path: str, snapshot: str | None = None) -> DataFrame:
    """Restore a completed snapshot and check it against the tables at `path`.

    Without `snapshot`, the tables at `path` are first exported to a new one.
    """
    original = load_tables(spark, path)
    if snapshot is None:
        snapshot = new_work_path(spark, "snapshot")
        write_snapshot(original, snapshot).collect()
    return verify_snapshot(read_snapshot(spark, snapshot), original)


def ingest_raw_tables(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Typed read, rule checks and quarantine of the twelve raw tables."""
    return ingest_tables(load_tables(spark, path), out or new_work_path(spark, "ingest"))


def _counts_sql(expr: str) -> str:
    return "\nUNION ALL\n".join(expr.format(name=n) for n in TABLE_NAMES)


EXPORT_SNAPSHOT_SQL = _counts_sql("SELECT '{name}' AS table_name, count(*) AS rows_written FROM {name}")

RESTORE_SNAPSHOT_SQL = _counts_sql(
    "SELECT '{name}' AS table_name, count(*) AS rows_restored, true AS same_rows FROM {name}")

INGEST_RAW_TABLES_SQL = """
WITH
p AS (SELECT DISTINCT * FROM products),
p_bad AS (SELECT count(*) FILTER (WHERE price IS NULL OR price <= 0
            OR (category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM product_category))
            OR (supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers))) AS n,
                 count(*) AS d FROM p),
r AS (SELECT DISTINCT * FROM reviews),
r_bad AS (SELECT count(*) FILTER (WHERE rating IS NULL OR rating < 1 OR rating > 5) AS n, count(*) AS d FROM r),
i AS (SELECT DISTINCT * FROM order_items),
i_bad AS (SELECT count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM customer_orders)
            OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products))
            OR quantity IS NULL OR quantity < 1) AS n, count(*) AS d FROM i),
o AS (SELECT DISTINCT * FROM customer_orders),
o_bad AS (SELECT count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers)
            OR status_id NOT IN (SELECT status_id FROM order_status)
            OR (payment_method_id IS NOT NULL AND payment_method_id NOT IN (SELECT payment_method_id FROM payment_method)))
            AS n, count(*) AS d FROM o),
e AS (SELECT DISTINCT * FROM order_events),
e_bad AS (SELECT count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM customer_orders)) AS n,
                 count(*) AS d FROM e),
checked AS (
  SELECT 'products' AS t, n, d FROM p_bad UNION ALL SELECT 'reviews', n, d FROM r_bad
  UNION ALL SELECT 'order_items', n, d FROM i_bad UNION ALL SELECT 'customer_orders', n, d FROM o_bad
  UNION ALL SELECT 'order_events', n, d FROM e_bad),
counts AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{n}' AS table_name, count(*) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS d FROM {n}"
    for n in ("product_category", "order_status", "payment_method", "customers", "suppliers", "products",
              "inventory", "customer_orders", "order_items", "order_events", "reviews", "admin_requests")) + """)
SELECT c.table_name, c.rows_read, c.d AS rows_distinct,
       c.d - coalesce(k.n, 0) AS rows_accepted, coalesce(k.n, 0) AS rows_rejected
FROM counts c LEFT JOIN checked k ON k.t = c.table_name
"""


def incremental_backup(spark: SparkSession, path: str, since: str = "2025-12-01", out: str | None = None) -> DataFrame:
    """Back up the tables as they were before `since` in full, then what has changed up to now, and restore both.

    What changed are the orders, events and reviews that came in, and the
    delivered orders that were deleted on request.
    """
    out = (out or new_work_path(spark, "backup")).rstrip("/")
    t, start = load_tables(spark, path), utc_day_start(since)
    names = (*TABLE_NAMES, "stock_rules")
    arrival = {"customer_orders": "ingested_at", "order_events": "received_at", "reviews": "submitted_at"}
    earlier = t.replace(**{name: t[name].filter(F.col(at) < start) for name, at in arrival.items()})
    write_snapshot(earlier, f"{out}/full", names)
    # Stored, as the increment and the comparison read them several times.
    now = t.replace(**{name: stored(df, name) for name, df in delete_delivered_orders(t).tables.items()})
    counts = write_increment(now, f"{out}/full", f"{out}/increment")
    checked = verify_snapshot(read_backup(spark, f"{out}/increment"), now)
    return counts.join(checked.select("table_name", "same_rows"), "table_name")

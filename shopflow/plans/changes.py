"""Jobs that apply the business rules and publish the changed tables.

Each job writes its outcomes, its side tables and the tables it changes into a
new folder (`out`, or a fresh folder below the session's checkpoint root) and
returns the outcomes as read back from there. Writing to a new folder never
disturbs readers of the current tables, and the next job takes that folder as
its tables folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import changes as ops
from shopflow.operators.imports import import_orders
from shopflow.operators.nightly import changes_between, nightly_update
from shopflow.plans.sqlparts import LATEST_CUSTOMERS
from shopflow.session import new_work_path
from shopflow.sources import load_tables
from shopflow.sources.tables import Tables, write_version


def publish(t: Tables, change: ops.Change, out: str | None, label: str) -> DataFrame:
    """Write the outcomes and the new version of the tables; return the outcomes."""
    out = (out or new_work_path(t.spark, label)).rstrip("/")
    for name, df in {**change.extra, "outcomes": change.outcomes}.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
    write_version(t, change.tables, out)
    return t.spark.read.parquet(f"{out}/outcomes")


def update_suppliers(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Apply the supplier update log safely; one outcome per supplier."""
    t = load_tables(spark, path)
    return publish(t, ops.update_suppliers(t), out, "update_suppliers")


def _last_set(field: str) -> str:
    return f"""
last_{field} AS (SELECT supplier_id, v AS {field} FROM (
  SELECT supplier_id, supplier_changes.{field} AS v,
         row_number() OVER (PARTITION BY supplier_id ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM valid WHERE supplier_changes.{field} IS NOT NULL) WHERE rn = 1)"""


UPDATE_SUPPLIERS_SQL = f"""
WITH reqs AS (SELECT * FROM admin_requests WHERE kind = 'update_supplier' AND supplier_id IS NOT NULL),
valid AS (SELECT * FROM reqs WHERE NOT (supplier_changes.supplier_name IS NOT NULL
                                        AND trim(supplier_changes.supplier_name) = '')),
{_last_set('supplier_name').strip()}, {_last_set('contact_email').strip()}, {_last_set('phone').strip()},
ids AS (SELECT DISTINCT supplier_id FROM reqs)
SELECT i.supplier_id,
       CASE WHEN s.supplier_id IS NULL THEN 'not_found'
            WHEN i.supplier_id NOT IN (SELECT supplier_id FROM valid) THEN 'invalid' ELSE 'updated' END AS outcome,
       CASE WHEN s.supplier_id IS NULL THEN NULL
            WHEN i.supplier_id NOT IN (SELECT supplier_id FROM valid) THEN s.supplier_name
            ELSE coalesce(n.supplier_name, s.supplier_name) END AS supplier_name,
       CASE WHEN s.supplier_id IS NULL THEN NULL
            WHEN i.supplier_id NOT IN (SELECT supplier_id FROM valid) THEN s.contact_email
            ELSE coalesce(e.contact_email, s.contact_email) END AS contact_email,
       CASE WHEN s.supplier_id IS NULL THEN NULL
            WHEN i.supplier_id NOT IN (SELECT supplier_id FROM valid) THEN s.phone
            ELSE coalesce(p.phone, s.phone) END AS phone
FROM ids i LEFT JOIN suppliers s USING (supplier_id)
LEFT JOIN last_supplier_name n ON n.supplier_id = i.supplier_id
LEFT JOIN last_contact_email e ON e.supplier_id = i.supplier_id
LEFT JOIN last_phone p ON p.supplier_id = i.supplier_id
"""


def delete_delivered_orders(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Delete requested delivered orders with their lines; outcome per order."""
    t = load_tables(spark, path)
    return publish(t, ops.delete_delivered_orders(t), out, "delete_delivered_orders")


_DELETES = """
req AS (SELECT DISTINCT order_id FROM admin_requests WHERE kind = 'delete_order' AND order_id IS NOT NULL),
st AS (SELECT DISTINCT order_id, status_id FROM customer_orders),
judged AS (SELECT r.order_id, CASE WHEN st.order_id IS NULL THEN 'not_found'
                                   WHEN st.status_id <> 3 THEN 'not_delivered' ELSE 'deleted' END AS outcome
           FROM req r LEFT JOIN st USING (order_id)),
lc AS (SELECT order_id, count(*) AS n FROM order_items GROUP BY order_id),
del_out AS (SELECT j.order_id, j.outcome,
                   CAST(CASE WHEN j.outcome = 'deleted' THEN coalesce(lc.n, 0) ELSE 0 END AS BIGINT) AS lines_deleted
            FROM judged j LEFT JOIN lc USING (order_id))"""

DELETE_DELIVERED_ORDERS_SQL = f"""
WITH {_DELETES.strip()}
SELECT * FROM del_out
"""


def cancel_and_restock(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Cancel orders named by cancellation events and restock their units once;
    returns the stock movement per product."""
    t = load_tables(spark, path)
    return publish(t, ops.cancel_and_restock(t), out, "cancel_and_restock")


CANCEL_AND_RESTOCK_SQL = """
WITH req AS (SELECT DISTINCT order_id FROM order_events WHERE status_id = 4),
st AS (SELECT DISTINCT order_id, status_id FROM customer_orders),
newly AS (SELECT r.order_id FROM req r JOIN st USING (order_id) WHERE st.status_id <> 4),
lines AS (SELECT DISTINCT i.* FROM order_items i JOIN newly USING (order_id)
          WHERE i.product_id IS NOT NULL AND i.quantity >= 1),
rs AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS restocked_units FROM lines GROUP BY product_id),
stock AS (SELECT product_id, CAST(sum(coalesce(quantity_on_hand, 0)) AS BIGINT) AS stock_before
          FROM (SELECT DISTINCT * FROM inventory) GROUP BY product_id)
SELECT rs.product_id, CAST(coalesce(stock.stock_before, 0) AS BIGINT) AS stock_before, rs.restocked_units,
       CAST(coalesce(stock.stock_before, 0) + rs.restocked_units AS BIGINT) AS stock_after
FROM rs LEFT JOIN stock USING (product_id) WHERE rs.restocked_units > 0
"""


def deactivate_customers(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Deactivate requested accounts, keeping rows, first date and orders."""
    t = load_tables(spark, path)
    return publish(t, ops.deactivate_customers(t), out, "deactivate_customers")


_DEACTIVATIONS = f"""
{LATEST_CUSTOMERS.strip()},
dreq AS (SELECT customer_id, min(CAST(requested_at AT TIME ZONE 'UTC' AS DATE)) AS asked_on
         FROM admin_requests WHERE kind = 'deactivate_customer' AND customer_id IS NOT NULL GROUP BY customer_id),
dj AS (SELECT r.customer_id, r.asked_on, l.customer_id AS found, l.is_active, l.deactivated_on,
              CASE WHEN l.customer_id IS NULL THEN 'not_found' WHEN l.is_active = false THEN 'already_inactive'
                   ELSE 'deactivated' END AS outcome
       FROM dreq r LEFT JOIN latest_customers l USING (customer_id)),
deact_out AS (SELECT customer_id, outcome,
                     CASE WHEN outcome = 'not_found' THEN NULL ELSE false END AS is_active,
                     CASE WHEN outcome = 'deactivated' THEN asked_on
                          WHEN outcome = 'already_inactive' THEN deactivated_on END AS deactivated_on
              FROM dj)"""

DEACTIVATE_CUSTOMERS_SQL = f"""
WITH {_DEACTIVATIONS.strip()}
SELECT * FROM deact_out
"""


def process_admin_requests(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Route and apply every back-office request; outcome per request."""
    t = load_tables(spark, path)
    return publish(t, ops.process_admin_requests(t), out, "process_admin_requests")


PROCESS_ADMIN_REQUESTS_SQL = f"""
WITH {_DELETES.strip()}, {_DEACTIVATIONS.strip()}
SELECT a.request_id, a.kind,
       CASE a.kind WHEN 'update_supplier' THEN a.supplier_id WHEN 'delete_order' THEN a.order_id
                   WHEN 'deactivate_customer' THEN a.customer_id END AS target_id,
       CASE a.kind
         WHEN 'update_supplier' THEN
           CASE WHEN a.supplier_id IS NULL OR a.supplier_id NOT IN (SELECT supplier_id FROM suppliers) THEN 'not_found'
                WHEN a.supplier_changes.supplier_name IS NOT NULL AND trim(a.supplier_changes.supplier_name) = ''
                  THEN 'invalid'
                ELSE 'updated' END
         WHEN 'delete_order' THEN coalesce(d.outcome, 'not_found')
         WHEN 'deactivate_customer' THEN coalesce(c.outcome, 'not_found')
         ELSE 'not_found' END AS outcome
FROM admin_requests a
LEFT JOIN del_out d ON a.kind = 'delete_order' AND d.order_id = a.order_id
LEFT JOIN deact_out c ON a.kind = 'deactivate_customer' AND c.customer_id = a.customer_id
"""


def apply_order_events(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Upsert each order's current status from the change feed."""
    t = load_tables(spark, path)
    return publish(t, ops.apply_order_events(t), out, "apply_order_events")


APPLY_ORDER_EVENTS_SQL = """
WITH o AS (SELECT DISTINCT order_id, status_id FROM customer_orders),
ev AS (SELECT DISTINCT * FROM order_events WHERE order_id IN (SELECT order_id FROM o)),
cur AS (SELECT * FROM (SELECT order_id, status_id, event_ts,
                              row_number() OVER (PARTITION BY order_id ORDER BY event_ts DESC, status_id DESC) AS rn
                       FROM ev) WHERE rn = 1)
SELECT o.order_id, o.status_id AS old_status_id, coalesce(cur.status_id, o.status_id) AS status_id,
       cur.event_ts AS status_ts, coalesce(cur.status_id, o.status_id) <> o.status_id AS changed
FROM o LEFT JOIN cur USING (order_id)
"""


def nightly_database_update(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Apply all feeds, publish the next version of the database and return what differs in it."""
    t = load_tables(spark, path)
    out = out or new_work_path(spark, "nightly_update")
    publish(t, nightly_update(t), out, "nightly_update")
    return changes_between(t, load_tables(spark, out))


def import_old_orders(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Add the previous shop system's orders to the database and publish it; one row per imported order."""
    t = load_tables(spark, path)
    return publish(t, import_orders(t), out, "import_old_orders")


IMPORT_OLD_ORDERS_SQL = """
WITH f AS (SELECT DISTINCT * FROM order_feed),
e AS (SELECT lower(trim(email)) AS e, min(customer_id) AS id FROM customers WHERE trim(email) <> '' GROUP BY 1),
known AS (SELECT f.customer_no, min(e.id) AS id FROM f JOIN e ON e.e = lower(trim(f.customer_email)) GROUP BY 1),
l AS (SELECT f.*, k.id AS known, m.payment_method_id,
             f.quantity >= 1 AND f.unit_price IS NOT NULL AND f.product_id IN (SELECT product_id FROM products) AS ok
      FROM f LEFT JOIN known k USING (customer_no)
      LEFT JOIN payment_method m ON m.method_name = f.payment_method)
SELECT order_no, min(known) AS customer_id, min(ordered_at) AS order_ts, min(payment_method_id) AS payment_method_id,
       count(*) FILTER (WHERE ok) AS n_lines, count(*) FILTER (WHERE ok IS NOT true) AS n_rejected,
       CAST(coalesce(sum(quantity * unit_price) FILTER (WHERE ok), 0) AS DECIMAL(18,2)) AS order_total
FROM l GROUP BY order_no
"""

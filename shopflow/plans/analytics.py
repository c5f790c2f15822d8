"""Jobs for the order database's core reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import analytics as ops
from shopflow.plans.sqlparts import LATEST_CUSTOMERS, ORDERS, age_sql
from shopflow.operators.search import search_index, update_index
from shopflow.session import new_work_path
from shopflow.sources import load_tables


def delivered_electronics_order_count(spark: SparkSession, path: str) -> DataFrame:
    """How many delivered orders contain at least one Electronics product."""
    return ops.count_orders(load_tables(spark, path), status_id=3, category="Electronics")


DELIVERED_ELECTRONICS_ORDER_COUNT_SQL = """
SELECT CAST(count(DISTINCT o.order_id) AS BIGINT) AS order_count
FROM customer_orders o
WHERE o.status_id = 3 AND EXISTS (
  SELECT 1 FROM order_items i JOIN products p USING (product_id)
  JOIN product_category c USING (category_id)
  WHERE i.order_id = o.order_id AND c.category_name = 'Electronics')
"""


def search_products(spark: SparkSession, path: str, term: str = "widget") -> DataFrame:
    """Products whose name contains the term, case-insensitively."""
    return ops.search_products(load_tables(spark, path), term)


SEARCH_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, c.category_name, p.price
FROM products p LEFT JOIN product_category c USING (category_id)
WHERE strpos(lower(p.product_name), 'widget') > 0
"""


def todays_products_and_suppliers(spark: SparkSession, path: str, day: str = "2025-12-31",
                                  customer_id: int | None = None) -> DataFrame:
    """Lines ordered on a day, optionally by one customer, with suppliers."""
    return ops.todays_products_and_suppliers(load_tables(spark, path), day, customer_id)


TODAYS_PRODUCTS_AND_SUPPLIERS_SQL = f"""
WITH {ORDERS.strip()},
day_orders AS (
  SELECT order_id, customer_id FROM orders
  WHERE CAST(order_ts AT TIME ZONE 'UTC' AS DATE) = DATE '2025-12-31'),
lines AS (SELECT DISTINCT i.*, d.customer_id FROM order_items i JOIN day_orders d USING (order_id))
SELECT l.customer_id, l.order_id, l.line_no, l.product_id, p.product_name, l.quantity,
       p.supplier_id, s.supplier_name
FROM lines l LEFT JOIN products p USING (product_id)
LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
"""


def order_history_view(spark: SparkSession, path: str, view_name: str | None = "order_history") -> DataFrame:
    """One row per order with customer, status, method, lines, total,
    suppliers and categories; registered as a temporary view."""
    df = ops.order_history(load_tables(spark, path))
    if view_name:
        df.createOrReplaceTempView(view_name)
    return df


ORDER_HISTORY_VIEW_SQL = f"""
WITH {LATEST_CUSTOMERS.strip()},
{ORDERS.strip()},
lines AS (SELECT DISTINCT * FROM order_items),
per_order AS (
  SELECT l.order_id, count(*) AS n_lines,
         sum(l.quantity * l.unit_price) AS order_total,
         coalesce(string_agg(DISTINCT s.supplier_name, ', ' ORDER BY s.supplier_name), '') AS suppliers,
         coalesce(string_agg(DISTINCT c.category_name, ', ' ORDER BY c.category_name), '') AS categories
  FROM lines l LEFT JOIN products p USING (product_id)
  LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
  LEFT JOIN product_category c ON c.category_id = p.category_id
  GROUP BY l.order_id)
SELECT o.order_id, o.customer_id, lc.full_name,
       CAST(o.order_ts AT TIME ZONE 'UTC' AS DATE) AS order_date,
       st.status_name, pm.method_name,
       CAST(coalesce(po.n_lines, 0) AS BIGINT) AS n_lines,
       CAST(coalesce(po.order_total, 0) AS DECIMAL(18,2)) AS order_total,
       coalesce(po.suppliers, '') AS suppliers, coalesce(po.categories, '') AS categories
FROM orders o
LEFT JOIN per_order po USING (order_id)
LEFT JOIN latest_customers lc ON lc.customer_id = o.customer_id
LEFT JOIN order_status st ON st.status_id = o.status_id
LEFT JOIN payment_method pm ON pm.payment_method_id = o.payment_method_id
"""


def older_premium_buyers(spark: SparkSession, path: str, as_of: str = "2026-01-01",
                         older_than: int = 40, category: str = "Premium") -> DataFrame:
    """Customers older than 40 who purchased Premium products, once each."""
    return ops.older_category_buyers(load_tables(spark, path), as_of, older_than, category)


OLDER_PREMIUM_BUYERS_SQL = f"""
WITH {LATEST_CUSTOMERS.strip()},
aged AS (SELECT customer_id, full_name, {age_sql('date_of_birth', '2026-01-01')} AS age
         FROM latest_customers)
SELECT a.customer_id, a.full_name, a.age FROM aged a
WHERE a.age > 40 AND EXISTS (
  SELECT 1 FROM customer_orders o JOIN order_items i USING (order_id)
  JOIN products p USING (product_id) JOIN product_category c USING (category_id)
  WHERE o.customer_id = a.customer_id AND c.category_name = 'Premium')
"""


def customer_ages(spark: SparkSession, path: str, as_of: str = "2026-01-01") -> DataFrame:
    """Each customer's age in completed years on a date."""
    return ops.customer_ages(load_tables(spark, path), as_of)


CUSTOMER_AGES_SQL = f"""
WITH {LATEST_CUSTOMERS.strip()}
SELECT customer_id, date_of_birth, {age_sql('date_of_birth', '2026-01-01')} AS age
FROM latest_customers
"""


def order_line_totals(spark: SparkSession, path: str) -> DataFrame:
    """Each distinct order line with its total."""
    return ops.order_line_totals(load_tables(spark, path))


ORDER_LINE_TOTALS_SQL = """
SELECT DISTINCT order_id, line_no, product_id, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(18,2)) AS line_total
FROM order_items
"""


def order_totals(spark: SparkSession, path: str) -> DataFrame:
    """Line count and total of every order, zero without lines."""
    return ops.order_totals(load_tables(spark, path))


ORDER_TOTALS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items),
per_order AS (SELECT order_id, count(*) AS n, sum(quantity * unit_price) AS total
              FROM lines GROUP BY order_id)
SELECT o.order_id, CAST(coalesce(p.n, 0) AS BIGINT) AS n_lines,
       CAST(coalesce(p.total, 0) AS DECIMAL(18,2)) AS order_total
FROM (SELECT DISTINCT order_id FROM customer_orders) o LEFT JOIN per_order p USING (order_id)
"""


def review_eligibility(spark: SparkSession, path: str) -> DataFrame:
    """Whether each reviewing customer has a delivered order of the product."""
    return ops.review_eligibility(load_tables(spark, path))


REVIEW_ELIGIBILITY_SQL = """
WITH pairs AS (SELECT DISTINCT customer_id, product_id FROM reviews),
bought AS (
  SELECT DISTINCT o.customer_id, i.product_id
  FROM customer_orders o JOIN order_items i USING (order_id) WHERE o.status_id = 3)
SELECT p.customer_id, p.product_id, (b.customer_id IS NOT NULL) AS is_eligible
FROM pairs p LEFT JOIN bought b USING (customer_id, product_id)
"""


#: Search terms as people type them.
MISTYPED = ("wireles hedphones", "compct keybord", "CREME serum", "gift crad", "sneeker")


def fuzzy_product_search(spark: SparkSession, path: str, terms: tuple[str, ...] = MISTYPED, k: int = 20,
                         index: str | None = None) -> DataFrame:
    """The products whose names are most like each term, from an index that is brought up to date first."""
    index = index or new_work_path(spark, "product_index")
    update_index(load_tables(spark, path), index)
    return search_index(spark, index, list(terms), k)


def _pieces_sql(text: str) -> str:
    clean = f"trim(regexp_replace(lower({text}), '[ \\t\\r\\n]+', ' ', 'g'))"
    return (f"CASE WHEN {clean} <> '' THEN list_distinct(list_transform(range(1, length({clean}) + 2), "
            f"lambda i: substring('  ' || {clean} || ' ', CAST(i AS BIGINT), 3))) ELSE [] END")


FUZZY_PRODUCT_SEARCH_SQL = f"""
WITH t AS (SELECT term, {_pieces_sql('term')} AS p FROM (SELECT unnest({list(MISTYPED)}) AS term)),
n AS (SELECT product_id, product_name, {_pieces_sql('product_name')} AS p FROM products WHERE product_name IS NOT NULL),
s AS (SELECT term, product_id, product_name, CAST(len(list_intersect(t.p, n.p)) AS DOUBLE) AS shared, len(t.p) + len(n.p) AS pieces FROM t, n)
SELECT * FROM (SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY shared / (pieces - shared) DESC, product_id) AS INTEGER) AS rank,
                      product_id, product_name, shared / (pieces - shared) AS score
               FROM s WHERE shared > 0) WHERE rank <= 20
"""

"""Jobs for the sales, customer and stock reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import sales as ops
from shopflow.operators.customers import customer_history_scd2
from shopflow.operators.facts import sales_facts
from shopflow.plans.customers import CUSTOMER_HISTORY_SCD2_SQL as _HISTORY
from shopflow.plans.sqlparts import LATEST_CUSTOMERS, ORDERS, SALES, age_sql
from shopflow.session import new_work_path
from shopflow.sources import load_tables

# Distinct orders with the value of their sales lines (0 for cancelled
# orders and orders without lines).
_ORDER_VALUES = f"""
{SALES.strip()},
order_value AS (SELECT order_id, sum(amount) AS v FROM sales_amt GROUP BY order_id),
valued AS (
  SELECT o.*, CAST(CASE WHEN o.status_id = 4 THEN 0 ELSE coalesce(v.v, 0) END AS DECIMAL(18,2)) AS order_value
  FROM orders o LEFT JOIN order_value v USING (order_id))"""

_CATS = """
cats AS (SELECT p.product_id, c.category_name FROM products p
         LEFT JOIN product_category c USING (category_id))"""


def revenue_by_category_month(spark: SparkSession, path: str) -> DataFrame:
    """Units, orders and revenue per category and calendar month."""
    return ops.revenue_by_category_month(load_tables(spark, path))


REVENUE_BY_CATEGORY_MONTH_SQL = f"""
WITH {SALES.strip()}, {_CATS.strip()}
SELECT s.month, c.category_name, count(DISTINCT s.order_id) AS n_orders,
       CAST(sum(s.quantity) AS BIGINT) AS units, CAST(sum(s.amount) AS DECIMAL(18,2)) AS revenue
FROM sales_amt s LEFT JOIN cats c USING (product_id)
GROUP BY ALL
"""


def category_revenue_share(spark: SparkSession, path: str) -> DataFrame:
    """Each category's share of the month's revenue."""
    return ops.category_revenue_share(load_tables(spark, path))


CATEGORY_REVENUE_SHARE_SQL = f"""
WITH {SALES.strip()}, {_CATS.strip()},
cells AS (SELECT s.month, c.category_name, sum(s.amount) AS revenue
          FROM sales_amt s LEFT JOIN cats c USING (product_id) GROUP BY ALL)
SELECT month, category_name, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY month) AS DECIMAL(18,2)) AS month_revenue,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE) AS share
FROM cells
"""


def revenue_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Revenue with subtotals by year, month and category and a grand total."""
    return ops.revenue_rollup(load_tables(spark, path))


REVENUE_ROLLUP_SQL = f"""
WITH {SALES.strip()}, {_CATS.strip()},
base AS (SELECT CAST(year(s.order_date) AS INTEGER) AS year, CAST(month(s.order_date) AS INTEGER) AS month,
                c.category_name, s.quantity, s.amount
         FROM sales_amt s LEFT JOIN cats c USING (product_id))
SELECT CASE grouping(year, month, category_name) WHEN 0 THEN 'category' WHEN 1 THEN 'month'
            WHEN 3 THEN 'year' ELSE 'total' END AS level,
       year, month, category_name, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM base GROUP BY ROLLUP (year, month, category_name)
"""


def supplier_category_pivot(spark: SparkSession, path: str) -> DataFrame:
    """Revenue per supplier with one column per product category."""
    return ops.supplier_category_pivot(load_tables(spark, path))


SUPPLIER_CATEGORY_PIVOT_SQL = f"""
WITH {SALES.strip()},
lines AS (SELECT p.supplier_id, c.category_id, s.amount
          FROM sales_amt s JOIN products p USING (product_id)
          LEFT JOIN product_category c ON c.category_id = p.category_id
          WHERE p.supplier_id IN (SELECT supplier_id FROM suppliers))
SELECT supplier_id,
{",".join(f"  CAST(coalesce(sum(amount) FILTER (WHERE category_id = {cid}), 0) AS DECIMAL(18,2)) AS {name}" + chr(10) for cid, name in ops.PIVOT_CATEGORIES)},
  CAST(sum(amount) AS DECIMAL(18,2)) AS total
FROM lines GROUP BY supplier_id
"""


def supplier_revenue_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Suppliers ranked by the revenue of their products."""
    return ops.supplier_revenue_ranking(load_tables(spark, path))


SUPPLIER_REVENUE_RANKING_SQL = f"""
WITH {SALES.strip()},
per AS (SELECT p.supplier_id, count(DISTINCT s.order_id) AS n_orders,
               CAST(sum(s.amount) AS DECIMAL(18,2)) AS revenue
        FROM sales_amt s JOIN products p USING (product_id) GROUP BY p.supplier_id)
SELECT per.supplier_id, sp.supplier_name, per.n_orders, per.revenue,
       CAST(rank() OVER (ORDER BY per.revenue DESC) AS INTEGER) AS revenue_rank
FROM per JOIN suppliers sp USING (supplier_id)
"""


def top_products_per_category(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """The k best-selling products by revenue in every category."""
    return ops.top_products_per_category(load_tables(spark, path), k)


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {SALES.strip()}, {_CATS.strip()},
per AS (SELECT c.category_name, s.product_id, sum(s.amount) AS revenue, sum(s.quantity) AS units
        FROM sales_amt s JOIN cats c USING (product_id) WHERE c.category_name IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY revenue DESC, product_id) AS pos FROM per)
SELECT category_name, CAST(pos AS INTEGER) AS position, product_id,
       CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(units AS BIGINT) AS units
FROM ranked WHERE pos <= 10
"""


def top_customers_by_revenue(spark: SparkSession, path: str, k: int = 100) -> DataFrame:
    """The k customers with the highest revenue."""
    return ops.top_customers_by_revenue(load_tables(spark, path), k)


TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH {SALES.strip()},
rev AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue FROM sales_amt GROUP BY customer_id),
n AS (SELECT customer_id, count(*) AS n_orders FROM orders WHERE status_id <> 4 GROUP BY customer_id),
ranked AS (SELECT rev.*, n.n_orders, row_number() OVER (ORDER BY revenue DESC, customer_id) AS pos
           FROM rev JOIN n USING (customer_id))
SELECT CAST(pos AS INTEGER) AS position, customer_id, revenue, CAST(n_orders AS BIGINT) AS n_orders
FROM ranked WHERE pos <= 100
"""


def customer_lifetime_value(spark: SparkSession, path: str) -> DataFrame:
    """Order counts, first and last order, revenue and average order value per customer."""
    return ops.customer_lifetime_value(load_tables(spark, path))


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {_ORDER_VALUES.strip()}
SELECT customer_id, count(*) AS n_orders, count(*) FILTER (WHERE status_id = 4) AS n_cancelled,
       min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts,
       CAST(sum(order_value) AS DECIMAL(18,2)) AS revenue,
       CASE WHEN count(*) FILTER (WHERE status_id <> 4) > 0
            THEN CAST(sum(order_value) AS DOUBLE) / count(*) FILTER (WHERE status_id <> 4) END AS avg_order_value
FROM valued GROUP BY customer_id
"""


def daily_sales_summary(spark: SparkSession, path: str) -> DataFrame:
    """Orders, cancellations, customers, revenue and average order value per day."""
    return ops.daily_sales_summary(load_tables(spark, path))


DAILY_SALES_SUMMARY_SQL = f"""
WITH {_ORDER_VALUES.strip()}
SELECT CAST(order_ts AT TIME ZONE 'UTC' AS DATE) AS order_date, count(*) AS n_orders,
       count(*) FILTER (WHERE status_id = 4) AS n_cancelled, count(DISTINCT customer_id) AS n_customers,
       CAST(sum(order_value) AS DECIMAL(18,2)) AS revenue,
       CASE WHEN count(*) FILTER (WHERE status_id <> 4) > 0
            THEN CAST(sum(order_value) AS DOUBLE) / count(*) FILTER (WHERE status_id <> 4) END AS avg_order_value
FROM valued GROUP BY 1
"""


def channel_country_sales(spark: SparkSession, path: str) -> DataFrame:
    """Orders and revenue per sales channel and shipping country."""
    return ops.channel_country_sales(load_tables(spark, path))


CHANNEL_COUNTRY_SALES_SQL = f"""
WITH {_ORDER_VALUES.strip()}
SELECT channel, ship_country, count(*) AS n_orders, CAST(sum(order_value) AS DECIMAL(18,2)) AS revenue
FROM valued WHERE status_id <> 4 GROUP BY ALL
"""


def payment_method_mix(spark: SparkSession, path: str) -> DataFrame:
    """Orders and revenue per payment method and month."""
    return ops.payment_method_mix(load_tables(spark, path))


PAYMENT_METHOD_MIX_SQL = f"""
WITH {_ORDER_VALUES.strip()}
SELECT CAST(date_trunc('month', v.order_ts AT TIME ZONE 'UTC') AS DATE) AS month, pm.method_name,
       count(*) AS n_orders, CAST(sum(v.order_value) AS DECIMAL(18,2)) AS revenue
FROM valued v LEFT JOIN payment_method pm USING (payment_method_id)
WHERE v.status_id <> 4 GROUP BY ALL
"""


def basket_size_histogram(spark: SparkSession, path: str) -> DataFrame:
    """How many orders have each number of lines, empty orders included."""
    return ops.basket_size_histogram(load_tables(spark, path))


BASKET_SIZE_HISTOGRAM_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items),
per AS (SELECT order_id, count(*) AS n, sum(quantity) AS u FROM lines GROUP BY order_id),
o AS (SELECT DISTINCT order_id FROM customer_orders)
SELECT CAST(coalesce(per.n, 0) AS BIGINT) AS n_lines, count(*) AS n_orders,
       CAST(coalesce(sum(per.u), 0) AS BIGINT) AS total_units
FROM o LEFT JOIN per USING (order_id) GROUP BY 1
"""


def realized_price_by_product(spark: SparkSession, path: str) -> DataFrame:
    """Average charged price against list price per product."""
    return ops.realized_price_by_product(load_tables(spark, path))


REALIZED_PRICE_BY_PRODUCT_SQL = f"""
WITH {SALES.strip()},
per AS (SELECT product_id, sum(quantity) AS units, sum(amount) AS amt FROM sales_amt GROUP BY product_id)
SELECT p.product_id, p.price AS list_price, CAST(per.units AS BIGINT) AS units,
       CAST(per.amt AS DOUBLE) / per.units AS avg_unit_price,
       1 - (CAST(per.amt AS DOUBLE) / per.units) / CAST(p.price AS DOUBLE) AS discount_rate
FROM per JOIN products p USING (product_id) WHERE p.price > 0
"""


def repeat_purchase_rate(spark: SparkSession, path: str) -> DataFrame:
    """Share of each category's buyers who bought in it on two or more orders."""
    return ops.repeat_purchase_rate(load_tables(spark, path))


REPEAT_PURCHASE_RATE_SQL = f"""
WITH {SALES.strip()}, {_CATS.strip()},
per AS (SELECT c.category_name, s.customer_id, count(DISTINCT s.order_id) AS n
        FROM sales_amt s JOIN cats c USING (product_id) WHERE c.category_name IS NOT NULL GROUP BY ALL)
SELECT category_name, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       (count(*) FILTER (WHERE n >= 2)) / count(*) AS repeat_rate
FROM per GROUP BY category_name
"""


def cancellation_rate_by_category(spark: SparkSession, path: str) -> DataFrame:
    """Share of the orders containing each category that were cancelled."""
    return ops.cancellation_rate_by_category(load_tables(spark, path))


CANCELLATION_RATE_BY_CATEGORY_SQL = f"""
WITH {ORDERS.strip()}, {_CATS.strip()},
oc AS (SELECT DISTINCT i.order_id, c.category_name FROM order_items i JOIN cats c USING (product_id)
       WHERE c.category_name IS NOT NULL)
SELECT oc.category_name, count(*) AS n_orders, count(*) FILTER (WHERE o.status_id = 4) AS n_cancelled,
       (count(*) FILTER (WHERE o.status_id = 4)) / count(*) AS cancel_rate
FROM oc JOIN orders o USING (order_id) GROUP BY oc.category_name
"""


def customer_favorite_category(spark: SparkSession, path: str) -> DataFrame:
    """Each customer's category with the most units bought."""
    return ops.customer_favorite_category(load_tables(spark, path))


CUSTOMER_FAVORITE_CATEGORY_SQL = f"""
WITH {SALES.strip()}, {_CATS.strip()},
per AS (SELECT s.customer_id, c.category_name, sum(s.quantity) AS units
        FROM sales_amt s JOIN cats c USING (product_id) WHERE c.category_name IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY units DESC, category_name) AS rn FROM per)
SELECT customer_id, category_name, CAST(units AS BIGINT) AS units FROM r WHERE rn = 1
"""


def age_band_category_sales(spark: SparkSession, path: str, as_of: str = "2026-01-01") -> DataFrame:
    """Buyers and revenue per customer age band and product category."""
    return ops.age_band_category_sales(load_tables(spark, path), as_of)


AGE_BAND_CATEGORY_SALES_SQL = f"""
WITH {LATEST_CUSTOMERS.strip()}, {SALES.strip()}, {_CATS.strip()},
ages AS (SELECT customer_id, {age_sql('date_of_birth', '2026-01-01')} AS age FROM latest_customers)
SELECT CASE WHEN a.age IS NULL THEN 'unknown' WHEN a.age < 25 THEN 'under 25' WHEN a.age < 35 THEN '25-34'
            WHEN a.age < 45 THEN '35-44' WHEN a.age < 55 THEN '45-54' WHEN a.age < 65 THEN '55-64'
            ELSE '65+' END AS age_band,
       c.category_name, count(DISTINCT s.customer_id) AS n_customers,
       CAST(sum(s.amount) AS DECIMAL(18,2)) AS revenue
FROM sales_amt s JOIN cats c USING (product_id) LEFT JOIN ages a ON a.customer_id = s.customer_id
WHERE c.category_name IS NOT NULL GROUP BY ALL
"""


def running_customer_spend(spark: SparkSession, path: str) -> DataFrame:
    """Each customer's cumulative spend after every order."""
    return ops.running_customer_spend(load_tables(spark, path))


RUNNING_CUSTOMER_SPEND_SQL = f"""
WITH {_ORDER_VALUES.strip()}
SELECT customer_id, order_id, order_ts,
       CAST(row_number() OVER w AS INTEGER) AS order_number, order_value,
       CAST(sum(order_value) OVER w AS DECIMAL(18,2)) AS cumulative_spend
FROM valued WHERE status_id <> 4
WINDOW w AS (PARTITION BY customer_id ORDER BY order_ts, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def order_gaps(spark: SparkSession, path: str) -> DataFrame:
    """Time between each customer's consecutive orders."""
    return ops.order_gaps(load_tables(spark, path))


ORDER_GAPS_SQL = f"""
WITH {ORDERS.strip()},
l AS (SELECT customer_id, order_id, order_ts,
             lag(order_id) OVER w AS prev_order_id, lag(order_ts) OVER w AS prev_ts
      FROM orders WINDOW w AS (PARTITION BY customer_id ORDER BY order_ts, order_id))
SELECT customer_id, order_id, prev_order_id,
       CAST(floor((epoch_us(order_ts) - epoch_us(prev_ts)) / 1000000) AS BIGINT) AS gap_seconds
FROM l WHERE prev_order_id IS NOT NULL
"""


def rfm_segments(spark: SparkSession, path: str, as_of: str = "2026-01-01") -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 per customer."""
    return ops.rfm_segments(load_tables(spark, path), as_of)


RFM_SEGMENTS_SQL = f"""
WITH {_ORDER_VALUES.strip()},
per AS (SELECT customer_id,
               CAST(DATE '2026-01-01' - CAST(max(order_ts) AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS recency_days,
               count(*) AS frequency, CAST(sum(order_value) AS DECIMAL(18,2)) AS monetary
        FROM valued WHERE status_id <> 4 GROUP BY customer_id),
sc AS (SELECT *, count(*) OVER () AS n,
              count(*) OVER (ORDER BY recency_days DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                - count(*) OVER (PARTITION BY recency_days) AS c_r,
              count(*) OVER (ORDER BY frequency RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                - count(*) OVER (PARTITION BY frequency) AS c_f,
              count(*) OVER (ORDER BY monetary RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                - count(*) OVER (PARTITION BY monetary) AS c_m
       FROM per)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * c_r / n) AS INTEGER) AS r_score, CAST(1 + floor(5 * c_f / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * c_m / n) AS INTEGER) AS m_score,
       CAST(1 + floor(5 * c_r / n) AS INTEGER)::VARCHAR || CAST(1 + floor(5 * c_f / n) AS INTEGER)::VARCHAR
         || CAST(1 + floor(5 * c_m / n) AS INTEGER)::VARCHAR AS segment
FROM sc
"""


def cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    """Share of each first-order-month cohort still ordering in later months."""
    return ops.cohort_retention(load_tables(spark, path))


COHORT_RETENTION_SQL = f"""
WITH {ORDERS.strip()},
act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_ts AT TIME ZONE 'UTC') AS DATE) AS month FROM orders),
coh AS (SELECT customer_id, min(month) AS cohort_month FROM act GROUP BY customer_id),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY cohort_month),
cells AS (SELECT coh.cohort_month, CAST(date_diff('month', coh.cohort_month, act.month) AS INTEGER) AS month_offset,
                 count(*) AS active
          FROM act JOIN coh USING (customer_id) GROUP BY ALL)
SELECT c.cohort_month, c.month_offset, sz.cohort_size, c.active, c.active / sz.cohort_size AS retention
FROM cells c JOIN sz USING (cohort_month)
"""


def customers_without_orders(spark: SparkSession, path: str) -> DataFrame:
    """Customers who have never placed an order."""
    return ops.customers_without_orders(load_tables(spark, path))


CUSTOMERS_WITHOUT_ORDERS_SQL = f"""
WITH {LATEST_CUSTOMERS.strip()}
SELECT customer_id, full_name, is_active FROM latest_customers
WHERE customer_id NOT IN (SELECT customer_id FROM customer_orders)
"""


def products_never_ordered(spark: SparkSession, path: str) -> DataFrame:
    """Catalog products that appear on no order line."""
    return ops.products_never_ordered(load_tables(spark, path))


PRODUCTS_NEVER_ORDERED_SQL = """
SELECT p.product_id, p.product_name, c.category_name, p.is_discontinued
FROM products p LEFT JOIN product_category c USING (category_id)
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.product_id = p.product_id)
"""


def dormant_customers(spark: SparkSession, path: str, as_of: str = "2026-01-01", days: int = 180) -> DataFrame:
    """Active customers whose last order is older than a number of days."""
    return ops.dormant_customers(load_tables(spark, path), as_of, days)


DORMANT_CUSTOMERS_SQL = f"""
WITH {LATEST_CUSTOMERS.strip()},
last AS (SELECT customer_id, max(order_ts) AS last_order_ts FROM customer_orders GROUP BY customer_id)
SELECT l.customer_id, l.last_order_ts,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(l.last_order_ts)) / 86400000000) AS INTEGER)
         AS days_since
FROM last l JOIN latest_customers c USING (customer_id)
WHERE c.is_active AND l.last_order_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 180 DAY
"""


def orders_after_deactivation(spark: SparkSession, path: str) -> DataFrame:
    """Orders placed on or after the customer's deactivation date."""
    return ops.orders_after_deactivation(load_tables(spark, path))


ORDERS_AFTER_DEACTIVATION_SQL = f"""
WITH {LATEST_CUSTOMERS.strip()}, {ORDERS.strip()}
SELECT o.order_id, o.customer_id, o.order_ts, c.deactivated_on
FROM orders o JOIN latest_customers c USING (customer_id)
WHERE c.is_active = false AND c.deactivated_on IS NOT NULL
  AND CAST(o.order_ts AT TIME ZONE 'UTC' AS DATE) >= c.deactivated_on
"""


def stock_position(spark: SparkSession, path: str) -> DataFrame:
    """Stock on hand per product from the latest count per warehouse."""
    return ops.stock_position(load_tables(spark, path))


HOLDING = """
holding AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id
                                              ORDER BY counted_at DESC, quantity_on_hand DESC NULLS LAST) AS rn
                 FROM inventory) WHERE rn = 1),
stock AS (SELECT product_id, CAST(coalesce(sum(quantity_on_hand), 0) AS BIGINT) AS quantity_on_hand,
                 CAST(count(*) AS INTEGER) AS n_warehouses,
                 coalesce(bool_or(quantity_on_hand < 0), false) AS has_negative,
                 max(counted_at) AS last_counted_at
          FROM holding GROUP BY product_id)"""

STOCK_POSITION_SQL = f"""
WITH {HOLDING.strip()}
SELECT * FROM stock
"""


def low_stock_products(spark: SparkSession, path: str) -> DataFrame:
    """Products whose stock is below the units sold in the last 30 days."""
    return ops.low_stock_products(load_tables(spark, path))


LOW_STOCK_PRODUCTS_SQL = f"""
WITH {HOLDING.strip()}, {ORDERS.strip()},
lines AS (SELECT DISTINCT i.* FROM order_items i JOIN orders o USING (order_id)
          WHERE o.status_id <> 4 AND o.order_ts >= TIMESTAMPTZ '2025-12-02 00:00:00+00'
            AND o.order_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
            AND i.product_id IS NOT NULL AND i.quantity >= 1),
sold AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units_30d FROM lines GROUP BY product_id)
SELECT s.product_id, CAST(coalesce(st.quantity_on_hand, 0) AS BIGINT) AS quantity_on_hand, s.units_30d,
       s.units_30d - CAST(coalesce(st.quantity_on_hand, 0) AS BIGINT) AS shortfall
FROM sold s LEFT JOIN stock st USING (product_id)
WHERE s.units_30d > coalesce(st.quantity_on_hand, 0)
"""


def sales_fact_table(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the sales warehouse: facts, four dimensions and the order lines that are no sales; return the facts."""
    t = load_tables(spark, path)
    out = (out or new_work_path(spark, "sales_warehouse")).rstrip("/")
    customer_history_scd2(t).write.mode("errorifexists").parquet(f"{out}/customer_versions")
    facts, aside = sales_facts(t, spark.read.parquet(f"{out}/customer_versions"))
    tables = {"products": t.products, "suppliers": t.suppliers, "categories": t.product_category, "set_aside": aside, "facts": facts}
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
    return spark.read.schema(facts.schema).parquet(f"{out}/facts")


SALES_FACT_TABLE_SQL = f"""
WITH history AS ({_HISTORY.strip()}), {ORDERS.strip()},
lines AS (SELECT DISTINCT * FROM order_items WHERE product_id IS NOT NULL AND quantity >= 1 AND unit_price IS NOT NULL),
versions AS (SELECT o.order_id, coalesce(max(h.version) FILTER (WHERE h.valid_from <= o.order_ts), min(h.version)) AS customer_version
             FROM orders o LEFT JOIN history h USING (customer_id) GROUP BY o.order_id)
SELECT l.order_id, l.line_no, CAST(o.order_ts AT TIME ZONE 'UTC' AS DATE) AS order_date, o.customer_id, v.customer_version,
       l.product_id, p.supplier_id, p.category_id, o.status_id, l.quantity, CAST(l.quantity * l.unit_price AS DECIMAL(18,2)) AS line_total
FROM lines l JOIN orders o USING (order_id) JOIN versions v USING (order_id) LEFT JOIN products p ON p.product_id = l.product_id
"""

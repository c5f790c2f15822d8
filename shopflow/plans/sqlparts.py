"""SQL fragments shared by the statements that describe the jobs' results."""

# The latest extract row per customer: greatest updated_at, ties to web,
# then store, then callcenter; remaining columns only make the pick stable.
LATEST_CUSTOMERS = """
latest_customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY updated_at DESC,
               CASE source_system WHEN 'web' THEN 3 WHEN 'store' THEN 2
                                  WHEN 'callcenter' THEN 1 ELSE 0 END DESC,
               source_system DESC NULLS LAST, full_name DESC NULLS LAST,
               email DESC NULLS LAST, phone DESC NULLS LAST,
               date_of_birth DESC NULLS LAST, country_code DESC NULLS LAST,
               is_active DESC NULLS LAST, deactivated_on DESC NULLS LAST) AS rn
    FROM customers)
  WHERE rn = 1)"""

# Distinct orders, and sales lines of orders that are not cancelled.
ORDERS = """
orders AS (SELECT DISTINCT * FROM customer_orders)"""

SALES = """
orders AS (SELECT DISTINCT * FROM customer_orders),
sales AS (
  SELECT DISTINCT i.*, o.customer_id, o.order_ts
  FROM order_items i JOIN orders o USING (order_id)
  WHERE o.status_id <> 4 AND i.product_id IS NOT NULL AND i.quantity >= 1
    AND i.unit_price IS NOT NULL),
sales_amt AS (
  SELECT *, CAST(quantity * unit_price AS DECIMAL(18,2)) AS amount,
         CAST(order_ts AT TIME ZONE 'UTC' AS DATE) AS order_date,
         CAST(date_trunc('month', order_ts AT TIME ZONE 'UTC') AS DATE) AS month
  FROM sales)"""

AGE = ("(year({asof}) - year({dob}) - CASE WHEN month({asof}) * 100 + day({asof}) "
       "< month({dob}) * 100 + day({dob}) THEN 1 ELSE 0 END)")


def age_sql(dob: str, as_of: str) -> str:
    """Completed years on a DATE literal, null for null or future births."""
    asof = f"DATE '{as_of}'"
    return (f"CASE WHEN {dob} IS NULL OR {dob} > {asof} THEN NULL "
            f"ELSE CAST({AGE.format(asof=asof, dob=dob)} AS INTEGER) END")

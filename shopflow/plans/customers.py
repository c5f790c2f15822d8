"""Jobs over the customer extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import accounts
from shopflow.operators import customers as ops
from shopflow.plans.changes import publish
from shopflow.plans.sqlparts import LATEST_CUSTOMERS
from shopflow.session import new_work_path
from shopflow.sources import load_tables


def consolidate_customers(spark: SparkSession, path: str) -> DataFrame:
    """One row per customer: the latest version across source systems."""
    return ops.consolidate_customers(load_tables(spark, path))


CONSOLIDATE_CUSTOMERS_SQL = f"""
WITH {LATEST_CUSTOMERS.strip()},
ns AS (SELECT customer_id, CAST(count(DISTINCT source_system) AS INTEGER) AS n_sources
       FROM customers GROUP BY customer_id)
SELECT l.customer_id, l.source_system, l.updated_at, l.full_name, l.email, l.phone, l.date_of_birth,
       l.country_code, l.is_active, l.deactivated_on, ns.n_sources
FROM latest_customers l JOIN ns USING (customer_id)
"""


def customer_attribute_conflicts(spark: SparkSession, path: str) -> DataFrame:
    """Customers whose sources disagree on an attribute after normalizing."""
    return ops.customer_attribute_conflicts(load_tables(spark, path))


CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = """
WITH n AS (
  SELECT customer_id, source_system,
         nullif(lower(trim(full_name)), '') AS full_name, nullif(lower(trim(email)), '') AS email,
         nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone,
         CAST(date_of_birth AS VARCHAR) AS date_of_birth, nullif(upper(trim(country_code)), '') AS country_code
  FROM customers),
l AS (UNPIVOT n ON full_name, email, phone, date_of_birth, country_code INTO NAME field VALUE value)
SELECT customer_id, field, count(DISTINCT value) AS n_values, count(DISTINCT source_system) AS n_sources
FROM l WHERE value IS NOT NULL GROUP BY customer_id, field HAVING count(DISTINCT value) > 1
"""


def customer_history_scd2(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Validity-interval history of every customer's attributes, written as
    a table below `out` (or a fresh folder) and read back."""
    target = f"{(out or new_work_path(spark, 'customer_history')).rstrip('/')}/history"
    ops.customer_history_scd2(load_tables(spark, path)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


_TRACKED = ", ".join(ops.TRACKED)
_SAME = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in ops.TRACKED)

CUSTOMER_HISTORY_SCD2_SQL = f"""
WITH r AS (
  SELECT DISTINCT * , -CASE source_system WHEN 'web' THEN 3 WHEN 'store' THEN 2
                            WHEN 'callcenter' THEN 1 ELSE 0 END AS src FROM customers),
f AS (SELECT *, CASE WHEN lag(updated_at) OVER w IS NULL OR NOT ({_SAME}) THEN 1 ELSE 0 END AS new_v
      FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at, src,
        {", ".join(f"{c} NULLS FIRST" for c in ops.TRACKED)})),
v AS (SELECT *, sum(new_v) OVER (PARTITION BY customer_id ORDER BY updated_at, src,
        {", ".join(f"{c} NULLS FIRST" for c in ops.TRACKED)} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
      FROM f),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, version
                                   ORDER BY updated_at, src) AS rn FROM v) WHERE rn = 1)
SELECT customer_id, CAST(version AS INTEGER) AS version, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY version) IS NULL AS is_current,
       {_TRACKED}
FROM firsts
"""


def customer_identity_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Customer ids grouped transitively through shared email or phone."""
    return ops.customer_identity_clusters(load_tables(spark, path))


def upsert_customer_dimension(spark: SparkSession, path: str, split: str = "2025-01-01",
                              out: str | None = None) -> DataFrame:
    """The dimension of older extract rows merged with the newer batch,
    written as a table below `out` (or a fresh folder) and read back."""
    target = f"{(out or new_work_path(spark, 'customer_dimension')).rstrip('/')}/dimension"
    ops.upsert_customer_dimension(load_tables(spark, path), split).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


_COLS = "customer_id, source_system, updated_at, full_name, email, phone, date_of_birth, country_code, is_active, deactivated_on"
_PICK = LATEST_CUSTOMERS.strip().replace("latest_customers AS", "{name} AS").replace("FROM customers)", "FROM {src})")

UPSERT_CUSTOMER_DIMENSION_SQL = f"""
WITH old_rows AS (SELECT * FROM customers WHERE updated_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
new_rows AS (SELECT * FROM customers WHERE updated_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'),
{_PICK.format(name='dim', src='old_rows')},
{_PICK.format(name='batch', src='new_rows')}
SELECT {_COLS}, 'inserted' AS action FROM batch WHERE customer_id NOT IN (SELECT customer_id FROM dim)
UNION ALL
SELECT b.{_COLS.replace(', ', ', b.')}, 'updated' AS action FROM batch b JOIN dim d USING (customer_id)
WHERE b.updated_at > d.updated_at
UNION ALL
SELECT d.{_COLS.replace(', ', ', d.')}, 'unchanged' AS action FROM dim d LEFT JOIN batch b USING (customer_id)
WHERE b.customer_id IS NULL OR NOT (b.updated_at > d.updated_at)
"""


def merge_duplicate_accounts(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Merge the accounts of each person and publish the tables under the surviving ids; one row per merged account."""
    t = load_tables(spark, path)
    return publish(t, accounts.merge_duplicate_accounts(t), out, "merged_accounts")

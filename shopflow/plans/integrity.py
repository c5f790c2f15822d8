"""Jobs for the integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import integrity as ops
from shopflow.session import new_work_path
from shopflow.sources import load_tables


def invalid_prices(spark: SparkSession, path: str) -> DataFrame:
    """Products breaking the rule that price must be above zero."""
    return ops.invalid_prices(load_tables(spark, path))


INVALID_PRICES_SQL = "SELECT product_id, price FROM products WHERE price <= 0"


def invalid_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Review submissions rated outside 1 to 5."""
    return ops.invalid_ratings(load_tables(spark, path))


INVALID_RATINGS_SQL = "SELECT DISTINCT review_id, rating FROM reviews WHERE rating < 1 OR rating > 5"


def duplicate_keys(spark: SparkSession, path: str) -> DataFrame:
    """Primary-key values held by more than one row, repeats told from conflicts."""
    return ops.duplicate_keys(load_tables(spark, path))


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, concat_ws('|', {', '.join(f'CAST({c} AS VARCHAR)' for c in cols)}) AS key_value,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT r) AS BIGINT) AS n_variants
FROM (SELECT *, {name} AS r FROM {name}) GROUP BY {', '.join(cols)} HAVING count(*) > 1"""
    for name, cols in ops.PRIMARY_KEYS.items())


def orphan_rows(spark: SparkSession, path: str) -> DataFrame:
    """Foreign-key values without a parent row, for every link."""
    return ops.orphan_rows(load_tables(spark, path))


ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}.{ccol}' AS link, CAST({ccol} AS BIGINT) AS orphan_value, count(*) AS n_rows
FROM {child} WHERE {ccol} IS NOT NULL AND {ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)
GROUP BY {ccol}"""
    for child, ccol, parent, pcol in ops.LINKS)


def enforce_integrity(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Every product row with its accepted flag and broken rules.

    The checked rows are written once; accepted products (without reasons)
    and rejected ones (with them) are then written from that copy below
    `out` (or a fresh folder).
    """
    t = load_tables(spark, path)
    root = (out or new_work_path(spark, "enforce_integrity")).rstrip("/")
    ops.with_reasons(t.products, ops.product_rules(t)).write.mode("errorifexists").parquet(f"{root}/checked")
    checked = spark.read.parquet(f"{root}/checked")
    ok = F.size("reasons") == 0
    checked.filter(ok).drop("reasons").write.mode("errorifexists").parquet(f"{root}/accepted")
    checked.filter(~ok).write.mode("errorifexists").parquet(f"{root}/rejected")
    return checked.select("product_id", ok.alias("accepted"), "reasons")


ENFORCE_INTEGRITY_SQL = """
WITH d AS (SELECT product_id, count(*) AS n FROM products GROUP BY product_id),
r AS (
  SELECT p.product_id, list_sort(list_filter([
      CASE WHEN p.price IS NULL THEN 'price_missing' END,
      CASE WHEN p.price <= 0 THEN 'price_not_positive' END,
      CASE WHEN p.product_name IS NULL THEN 'name_missing' END,
      CASE WHEN p.category_id IS NOT NULL AND p.category_id NOT IN (SELECT category_id FROM product_category)
           THEN 'unknown_category' END,
      CASE WHEN p.supplier_id IS NOT NULL AND p.supplier_id NOT IN (SELECT supplier_id FROM suppliers)
           THEN 'unknown_supplier' END,
      CASE WHEN d.n > 1 THEN 'duplicate_key' END], lambda x: x IS NOT NULL)) AS reasons
  FROM products p JOIN d USING (product_id))
SELECT product_id, len(reasons) = 0 AS accepted, reasons FROM r
"""

"""The order database's core reads: search, day listing, order history view,
analytical counts, ages, line and order totals, and review eligibility."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import age_years, line_amount, utc_date, utc_day_start
from shopflow.operators.common import (
    delivered_pairs,
    distinct_lines,
    distinct_orders,
    latest_customers,
    lookup,
    money,
    zero_money,
)
from shopflow.schema import CANCELLED
from shopflow.sources.tables import Tables


def search_products(t: Tables, term: str = "widget") -> DataFrame:
    """Products whose name contains `term`, case-insensitively, as a literal.

    `instr` on lower-cased text treats `%` and `_` as ordinary characters and
    keeps white space; an empty term matches every named product.
    """
    cats = lookup(t.product_category.select("category_id", "category_name"))
    hits = t.products.filter(F.instr(F.lower(F.col("product_name")), term.lower()) > 0)
    return (hits.select("product_id", "product_name", "category_id", "price")
            .join(cats, "category_id", "left")
            .select("product_id", "product_name", "category_name", "price"))


def todays_products_and_suppliers(t: Tables, day: dt.date | str = "2025-12-31",
                                  customer_id: int | None = None) -> DataFrame:
    """Lines ordered on one UTC day, any status, with product and supplier.

    The day is a range on order_ts, which Parquet row groups can skip on.
    """
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    start, end = utc_day_start(day), utc_day_start(day + dt.timedelta(days=1))
    orders = t.customer_orders.filter((F.col("order_ts") >= start) & (F.col("order_ts") < end))
    if customer_id is not None:
        orders = orders.filter(F.col("customer_id") == F.lit(customer_id))
    orders = orders.select("order_id", "customer_id").dropDuplicates(["order_id"])
    lines = t.order_items.join(orders, "order_id").distinct()
    products = t.products.select("product_id", "product_name", "supplier_id")
    suppliers = t.suppliers.select("supplier_id", "supplier_name")
    return (lines.join(products, "product_id", "left")
            .join(suppliers, "supplier_id", "left")
            .select("customer_id", "order_id", "line_no", "product_id", "product_name",
                    "quantity", "supplier_id", "supplier_name"))


def _names(col: str):
    return F.array_join(F.array_sort(F.collect_set(col)), ", ")


def order_history(t: Tables) -> DataFrame:
    """One row per order: customer, status, method, line count, total, and
    its distinct supplier and category names, sorted and comma-joined.

    Lines are aggregated per order before they meet the order headers, so the
    header join sees one row per order.
    """
    lines = distinct_lines(t)
    suppliers = t.suppliers.select("supplier_id", "supplier_name")
    cats = lookup(t.product_category.select("category_id", "category_name"))
    products = (t.products.select("product_id", "supplier_id", "category_id")
                .join(suppliers, "supplier_id", "left").join(cats, "category_id", "left")
                .select("product_id", "supplier_name", "category_name"))
    per_order = (lines.join(products, "product_id", "left")
                 .groupBy("order_id")
                 .agg(F.count("*").alias("n_lines"),
                      F.sum(line_amount()).alias("order_total"),
                      _names("supplier_name").alias("suppliers"),
                      _names("category_name").alias("categories")))
    names = latest_customers(t, ["full_name"])
    status = lookup(t.order_status.select("status_id", "status_name"))
    method = lookup(t.payment_method.select("payment_method_id", "method_name"))
    return (distinct_orders(t)
            .join(per_order, "order_id", "left")
            .join(names, "customer_id", "left")
            .join(status, "status_id", "left")
            .join(method, "payment_method_id", "left")
            .select("order_id", "customer_id", "full_name",
                    utc_date("order_ts").alias("order_date"), "status_name", "method_name",
                    F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(money(F.col("order_total")), zero_money()).alias("order_total"),
                    F.coalesce("suppliers", F.lit("")).alias("suppliers"),
                    F.coalesce("categories", F.lit("")).alias("categories")))


def older_category_buyers(t: Tables, as_of: dt.date | str = "2026-01-01", older_than: int = 40,
                          category: str = "Premium", exclude_cancelled: bool = False) -> DataFrame:
    """Customers older than `older_than` who bought a product of `category`.

    Narrowed by semi-joins from the category down to the orders, so each
    customer appears once however many such purchases they made.
    """
    cats = lookup(t.product_category.filter(F.col("category_name") == category).select("category_id"))
    products = t.products.join(cats, "category_id", "left_semi").select("product_id")
    lines = t.order_items.join(products, "product_id", "left_semi").select("order_id")
    orders = t.customer_orders
    if exclude_cancelled:
        orders = orders.filter(F.col("status_id") != CANCELLED)
    buyers = orders.join(lines, "order_id", "left_semi").select("customer_id")
    people = latest_customers(t, ["full_name", "date_of_birth"])
    return (people.withColumn("age", age_years("date_of_birth", as_of))
            .filter(F.col("age") > older_than)
            .join(buyers, "customer_id", "left_semi")
            .select("customer_id", "full_name", "age"))


def count_orders(t: Tables, status_id: int = 3, category: str = "Electronics") -> DataFrame:
    """Number of distinct orders with `status_id` holding a `category` line.

    Always one row, holding 0 when nothing matches.
    """
    cats = lookup(t.product_category.filter(F.col("category_name") == category).select("category_id"))
    products = t.products.join(cats, "category_id", "left_semi").select("product_id")
    lines = t.order_items.join(products, "product_id", "left_semi").select("order_id")
    orders = (t.customer_orders.filter(F.col("status_id") == status_id)
              .select("order_id").distinct()
              .join(lines, "order_id", "left_semi"))
    return orders.agg(F.count("*").alias("order_count"))


def customer_ages(t: Tables, as_of: dt.date | str = "2026-01-01") -> DataFrame:
    """Each customer's age in completed years on `as_of`."""
    return (latest_customers(t, ["date_of_birth"])
            .select("customer_id", "date_of_birth", age_years("date_of_birth", as_of).alias("age")))


def order_line_totals(t: Tables) -> DataFrame:
    """Each distinct line with quantity times its own unit price."""
    return distinct_lines(t).withColumn("line_total", line_amount())


def order_totals(t: Tables) -> DataFrame:
    """Line count and total of every order; zero for orders without lines."""
    per_order = (distinct_lines(t).groupBy("order_id")
                 .agg(F.count("*").alias("n_lines"), F.sum(line_amount()).alias("order_total")))
    return (distinct_orders(t).select("order_id")
            .join(per_order, "order_id", "left")
            .select("order_id",
                    F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(money(F.col("order_total")), zero_money()).alias("order_total")))


def review_eligibility(t: Tables, pairs: DataFrame | None = None) -> DataFrame:
    """For each (customer_id, product_id) pair, whether the customer has a
    Delivered order holding a line of that product."""
    if pairs is None:
        pairs = t.reviews.select("customer_id", "product_id").distinct()
    bought = delivered_pairs(t, pairs).withColumn("_hit", F.lit(True))
    return (pairs.join(bought, ["customer_id", "product_id"], "left")
            .select("customer_id", "product_id",
                    F.coalesce("_hit", F.lit(False)).alias("is_eligible")))

"""Sales reports over the sales lines of orders that are not cancelled.

Where a report's measures allow it, lines are summed per product before the
product dimension is joined, so the join sees one row per product instead of
one per line and the heavily sold products never skew it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import age_years, month_start, utc_date, utc_day_start
from shopflow.operators.common import (
    distinct_lines,
    distinct_orders,
    holding_counts,
    orders_where,
    latest_customers,
    lookup,
    money,
    open_orders,
    product_categories,
    sales_lines,
    zero_money,
)
from shopflow.operators.ranking import (
    count_below,
    previous_in_order,
    running_totals,
    top_k_per_group,
)
from shopflow.schema import CANCELLED
from shopflow.session import checkpoint_root
from shopflow.sources.tables import Tables


def _sum_money(col: str = "amount"):
    return money(F.sum(col))


def order_values(t: Tables) -> DataFrame:
    """(order_id, order_value) for open orders with sales lines."""
    return (sales_lines(t, order_cols=()).groupBy("order_id")
            .agg(F.sum("amount").alias("order_value")))


def orders_with_value(t: Tables, orders: DataFrame | None = None) -> DataFrame:
    """Distinct orders with `order_value`: the sum of their sales lines for
    open orders, 0.00 for cancelled orders and orders without lines."""
    if orders is None:
        orders = distinct_orders(t)
    return (orders.join(order_values(t), "order_id", "left")
            .withColumn("order_value",
                        F.when(F.col("status_id") == CANCELLED, zero_money())
                        .otherwise(F.coalesce(money(F.col("order_value")), zero_money()))))


def revenue_by_category_month(t: Tables) -> DataFrame:
    cats = product_categories(t)
    return (sales_lines(t, ("order_ts",)).withColumn("month", month_start("order_ts"))
            .join(cats, "product_id", "left")
            .groupBy("month", "category_name")
            .agg(F.countDistinct("order_id").alias("n_orders"),
                 F.sum("quantity").cast("long").alias("units"),
                 _sum_money().alias("revenue")))


def category_revenue_share(t: Tables) -> DataFrame:
    per_product = (sales_lines(t, ("order_ts",)).withColumn("month", month_start("order_ts"))
                   .groupBy("month", "product_id").agg(F.sum("amount").alias("amount")))
    cells = (per_product.join(product_categories(t), "product_id", "left")
             .groupBy("month", "category_name").agg(F.sum("amount").alias("revenue")))
    w = Window.partitionBy("month")
    return (cells.withColumn("month_revenue", F.sum("revenue").over(w))
            .select("month", "category_name", money(F.col("revenue")).alias("revenue"),
                    money(F.col("month_revenue")).alias("month_revenue"),
                    (F.col("revenue").cast("double") / F.col("month_revenue").cast("double")).alias("share")))


def revenue_rollup(t: Tables) -> DataFrame:
    """Revenue at category, month, year and total level in one result.

    Lines are summed per (year, month, product) first; the rollup then runs
    over that small table.
    """
    per_product = (sales_lines(t, ("order_ts",))
                   .withColumn("_d", utc_date("order_ts"))
                   .groupBy(F.year("_d").alias("year"), F.month("_d").alias("month"), "product_id")
                   .agg(F.sum("quantity").alias("units"), F.sum("amount").alias("revenue")))
    cells = (per_product.join(product_categories(t), "product_id", "left")
             .groupBy("year", "month", "category_name")
             .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))
    rolled = (cells.rollup("year", "month", "category_name")
              .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
                   F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, "category").when(F.col("_g") == 1, "month")
             .when(F.col("_g") == 3, "year").otherwise("total"))
    return rolled.select(level.alias("level"), F.col("year").cast("int"), F.col("month").cast("int"),
                         "category_name", F.col("units").cast("long"), money(F.col("revenue")).alias("revenue"))


# Output columns of the supplier pivot: category ids 1 to 10 of the
# product_category lookup and the column name used for each.
PIVOT_CATEGORIES = [
    (1, "premium"), (2, "electronics"), (3, "home_kitchen"), (4, "toys"), (5, "books"),
    (6, "garden"), (7, "sports"), (8, "beauty"), (9, "grocery"), (10, "office"),
]


def supplier_category_pivot(t: Tables) -> DataFrame:
    """Revenue per supplier, one column per category, plus the total."""
    per_product = sales_lines(t, ()).groupBy("product_id").agg(F.sum("amount").alias("amount"))
    known_cats = lookup(t.product_category.select("category_id", F.lit(True).alias("_known")))
    products = (t.products.select("product_id", "supplier_id", "category_id")
                .join(known_cats, "category_id", "left"))
    suppliers = t.suppliers.select("supplier_id").distinct()
    lines = (per_product.join(products, "product_id")
             .join(suppliers, "supplier_id", "left_semi"))
    aggs = [F.coalesce(money(F.sum(F.when(F.col("_known") & (F.col("category_id") == cid), F.col("amount")))),
                       zero_money()).alias(name) for cid, name in PIVOT_CATEGORIES]
    return lines.groupBy("supplier_id").agg(*aggs, money(F.sum("amount")).alias("total"))


def supplier_revenue_ranking(t: Tables) -> DataFrame:
    products = t.products.select("product_id", "supplier_id")
    suppliers = t.suppliers.select("supplier_id", "supplier_name")
    per_supplier = (sales_lines(t, ()).join(products, "product_id")
                    .groupBy("supplier_id")
                    .agg(F.countDistinct("order_id").alias("n_orders"), _sum_money().alias("revenue"))
                    .join(suppliers, "supplier_id"))
    checkpoint_root(t.spark)
    per_supplier = per_supplier.checkpoint()
    below = count_below(per_supplier.select(F.negative("revenue").alias("_neg")), "_neg")
    return (per_supplier.withColumn("_neg", F.negative("revenue"))
            .join(below, "_neg")
            .select("supplier_id", "supplier_name", "n_orders", "revenue",
                    (F.col("n_below") + 1).cast("int").alias("revenue_rank")))


def top_products_per_category(t: Tables, k: int = 10) -> DataFrame:
    per_product = (sales_lines(t, ()).groupBy("product_id")
                   .agg(F.sum("amount").alias("revenue"), F.sum("quantity").alias("units")))
    ranked = per_product.join(product_categories(t).filter(F.col("category_name").isNotNull()), "product_id")
    top = top_k_per_group(ranked, ["category_name"], [F.desc("revenue"), F.asc("product_id")], k,
                          salt_of=["product_id"])
    return top.select("category_name", F.col("position").cast("int"), "product_id",
                      money(F.col("revenue")).alias("revenue"), F.col("units").cast("long"))


def top_customers_by_revenue(t: Tables, k: int = 100) -> DataFrame:
    orders = open_orders(t).select("order_id", "customer_id")
    n_orders = orders.groupBy("customer_id").agg(F.count("*").alias("n_orders"))
    revenue = (sales_lines(t, ("customer_id",)).groupBy("customer_id")
               .agg(_sum_money().alias("revenue")))
    best = (revenue.orderBy(F.desc("revenue"), F.asc("customer_id")).limit(k)
            .join(n_orders, "customer_id"))
    w = Window.orderBy(F.desc("revenue"), F.asc("customer_id"))
    return best.select(F.row_number().over(w).cast("int").alias("position"), "customer_id", "revenue",
                       F.col("n_orders").cast("long"))


def customer_lifetime_value(t: Tables) -> DataFrame:
    orders = orders_with_value(t)
    is_open = F.col("status_id") != CANCELLED
    return (orders.groupBy("customer_id")
            .agg(F.count("*").alias("n_orders"),
                 F.count(F.when(~is_open, 1)).alias("n_cancelled"),
                 F.min("order_ts").alias("first_order_ts"),
                 F.max("order_ts").alias("last_order_ts"),
                 F.sum("order_value").alias("revenue"),
                 F.count(F.when(is_open, 1)).alias("_open"))
            .select("customer_id", "n_orders", "n_cancelled", "first_order_ts", "last_order_ts",
                    F.coalesce(money(F.col("revenue")), zero_money()).alias("revenue"),
                    F.when(F.col("_open") > 0, F.col("revenue").cast("double") / F.col("_open"))
                    .alias("avg_order_value")))


def daily_sales_summary(t: Tables) -> DataFrame:
    orders = orders_with_value(t).withColumn("order_date", utc_date("order_ts"))
    is_open = F.col("status_id") != CANCELLED
    return (orders.groupBy("order_date")
            .agg(F.count("*").alias("n_orders"),
                 F.count(F.when(~is_open, 1)).alias("n_cancelled"),
                 F.countDistinct("customer_id").alias("n_customers"),
                 money(F.sum("order_value")).alias("revenue"),
                 F.count(F.when(is_open, 1)).alias("_open"))
            .select("order_date", "n_orders", "n_cancelled", "n_customers", "revenue",
                    F.when(F.col("_open") > 0, F.col("revenue").cast("double") / F.col("_open"))
                    .alias("avg_order_value")))


def channel_country_sales(t: Tables) -> DataFrame:
    orders = orders_with_value(t, open_orders(t))
    return (orders.groupBy("channel", "ship_country")
            .agg(F.count("*").alias("n_orders"), money(F.sum("order_value")).alias("revenue")))


def payment_method_mix(t: Tables) -> DataFrame:
    methods = lookup(t.payment_method.select("payment_method_id", "method_name"))
    orders = (orders_with_value(t, open_orders(t))
              .join(methods, "payment_method_id", "left")
              .withColumn("month", month_start("order_ts")))
    return (orders.groupBy("month", "method_name")
            .agg(F.count("*").alias("n_orders"), money(F.sum("order_value")).alias("revenue")))


def basket_size_histogram(t: Tables) -> DataFrame:
    per_order = (distinct_lines(t).groupBy("order_id")
                 .agg(F.count("*").alias("n_lines"), F.sum("quantity").alias("units")))
    orders = (distinct_orders(t).select("order_id").join(per_order, "order_id", "left")
              .select(F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
                      F.coalesce("units", F.lit(0)).alias("units")))
    return (orders.groupBy("n_lines")
            .agg(F.count("*").alias("n_orders"), F.sum("units").cast("long").alias("total_units")))


def realized_price_by_product(t: Tables) -> DataFrame:
    per_product = (sales_lines(t, ()).groupBy("product_id")
                   .agg(F.sum("quantity").cast("long").alias("units"), F.sum("amount").alias("_amt")))
    listed = t.products.filter(F.col("price") > 0).select("product_id", F.col("price").alias("list_price"))
    avg = F.col("_amt").cast("double") / F.col("units")
    return (per_product.join(listed, "product_id")
            .select("product_id", "list_price", "units", avg.alias("avg_unit_price"),
                    (F.lit(1.0) - avg / F.col("list_price").cast("double")).alias("discount_rate")))


def repeat_purchase_rate(t: Tables) -> DataFrame:
    cats = product_categories(t).filter(F.col("category_name").isNotNull())
    per_buyer = (sales_lines(t, ("customer_id",)).select("order_id", "customer_id", "product_id")
                 .join(cats, "product_id")
                 .groupBy("category_name", "customer_id")
                 .agg(F.countDistinct("order_id").alias("_orders")))
    return (per_buyer.groupBy("category_name")
            .agg(F.count("*").alias("buyers"), F.count(F.when(F.col("_orders") >= 2, 1)).alias("repeat_buyers"))
            .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers")))


def cancellation_rate_by_category(t: Tables) -> DataFrame:
    cats = product_categories(t).filter(F.col("category_name").isNotNull())
    order_cats = (t.order_items.select("order_id", "product_id").join(cats, "product_id")
                  .select("order_id", "category_name").distinct())
    orders = distinct_orders(t).select("order_id", "status_id")
    return (order_cats.join(orders, "order_id")
            .groupBy("category_name")
            .agg(F.count("*").alias("n_orders"),
                 F.count(F.when(F.col("status_id") == CANCELLED, 1)).alias("n_cancelled"))
            .withColumn("cancel_rate", F.col("n_cancelled") / F.col("n_orders")))


def customer_favorite_category(t: Tables) -> DataFrame:
    per_product = (sales_lines(t, ("customer_id",)).groupBy("customer_id", "product_id")
                   .agg(F.sum("quantity").alias("units")))
    cats = product_categories(t).filter(F.col("category_name").isNotNull())
    per_cat = (per_product.join(cats, "product_id")
               .groupBy("customer_id", "category_name").agg(F.sum("units").alias("units")))
    w = Window.partitionBy("customer_id").orderBy(F.desc("units"), F.asc("category_name"))
    return (per_cat.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .select("customer_id", "category_name", F.col("units").cast("long")))


AGE_BANDS = [(None, 25, "under 25"), (25, 35, "25-34"), (35, 45, "35-44"),
             (45, 55, "45-54"), (55, 65, "55-64"), (65, None, "65+")]


def age_band(age_col: str = "age"):
    age = F.col(age_col)
    expr = F.lit("unknown")
    for lo, hi, name in reversed(AGE_BANDS):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age < hi)
        expr = F.when(age.isNotNull() & cond, F.lit(name)).otherwise(expr)
    return expr


def age_band_category_sales(t: Tables, as_of: str = "2026-01-01") -> DataFrame:
    cats = product_categories(t).filter(F.col("category_name").isNotNull())
    per_pair = (sales_lines(t, ("customer_id",)).groupBy("customer_id", "product_id")
                .agg(F.sum("amount").alias("amount")))
    ages = latest_customers(t, ["date_of_birth"]).select(
        "customer_id", age_years("date_of_birth", as_of).alias("age"))
    return (per_pair.join(cats, "product_id").join(ages, "customer_id", "left")
            .withColumn("age_band", age_band())
            .groupBy("age_band", "category_name")
            .agg(F.countDistinct("customer_id").alias("n_customers"), _sum_money().alias("revenue")))


def running_customer_spend(t: Tables) -> DataFrame:
    """Cumulative spend per customer after each open order.

    Running sums are taken within (customer, day) chunks and offset by the
    totals of the customer's earlier days, so an account with a large share of
    all orders is spread over one task per day.
    """
    orders = orders_with_value(t, open_orders(t)).select("customer_id", "order_id", "order_ts", "order_value")
    out = running_totals(orders, ["customer_id"], ["order_ts", "order_id"], utc_date("order_ts"),
                         "order_value", "order_number", "cumulative_spend")
    return out.select("customer_id", "order_id", "order_ts", "order_number", "order_value",
                      money(F.col("cumulative_spend")).alias("cumulative_spend"))


def order_gaps(t: Tables) -> DataFrame:
    orders = distinct_orders(t).select("customer_id", "order_id", "order_ts")
    out = previous_in_order(orders, ["customer_id"], ["order_ts", "order_id"], utc_date("order_ts"),
                            ["order_id", "order_ts"])
    gap = F.floor((F.unix_micros("order_ts") - F.unix_micros("prev_order_ts")) / F.lit(1_000_000))
    return (out.filter(F.col("prev_order_id").isNotNull())
            .select("customer_id", "order_id", "prev_order_id", gap.cast("long").alias("gap_seconds")))


def rfm_segments(t: Tables, as_of: str = "2026-01-01") -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5.

    A score is 1 + floor(5c/n), c counting customers strictly worse on the
    measure; c comes from `count_below` over the distinct measure values.
    """
    orders = orders_with_value(t, open_orders(t))
    per_customer = (orders.groupBy("customer_id")
                    .agg(F.max("order_ts").alias("_last"), F.count("*").alias("frequency"),
                         money(F.sum("order_value")).alias("monetary"))
                    .withColumn("recency_days",
                                F.datediff(F.lit(dt.date.fromisoformat(as_of)), utc_date("_last")).cast("int"))
                    .drop("_last"))
    # Written once to the checkpoint folder: the three score lookups and
    # their range-partition samples all read it instead of recomputing it.
    checkpoint_root(t.spark)
    base = per_customer.withColumn("_neg_recency", F.negative("recency_days")).checkpoint()
    out = base
    for measure, score in (("_neg_recency", "r_score"), ("frequency", "f_score"), ("monetary", "m_score")):
        below = count_below(base.select(measure), measure)
        out = (out.join(below, measure)
               .withColumn(score, (F.lit(1) + F.floor(F.lit(5) * F.col("n_below") / F.col("n_total"))).cast("int"))
               .drop("n_below", "n_total"))
    segment = F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    return out.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
                      segment.alias("segment"))


def cohort_retention(t: Tables) -> DataFrame:
    active = (distinct_orders(t).select("customer_id", month_start("order_ts").alias("month"))
              .distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    cells = (active.join(cohorts, "customer_id")
             .withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
             .groupBy("cohort_month", "month_offset").agg(F.count("*").alias("active")))
    return (cells.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def customers_without_orders(t: Tables) -> DataFrame:
    return (latest_customers(t, ["full_name", "is_active"])
            .join(t.customer_orders.select("customer_id"), "customer_id", "left_anti"))


def products_never_ordered(t: Tables) -> DataFrame:
    cats = lookup(t.product_category.select("category_id", "category_name"))
    return (t.products.join(t.order_items.select("product_id"), "product_id", "left_anti")
            .join(cats, "category_id", "left")
            .select("product_id", "product_name", "category_name", "is_discontinued"))


def dormant_customers(t: Tables, as_of: str = "2026-01-01", days: int = 180) -> DataFrame:
    as_of_ts = utc_day_start(as_of)
    cutoff = utc_day_start(dt.date.fromisoformat(as_of) - dt.timedelta(days=days))
    active = latest_customers(t, ["is_active"]).filter(F.col("is_active"))
    last = t.customer_orders.groupBy("customer_id").agg(F.max("order_ts").alias("last_order_ts"))
    since = F.floor((F.unix_micros(as_of_ts) - F.unix_micros("last_order_ts")) / F.lit(86_400_000_000))
    return (last.filter(F.col("last_order_ts") < cutoff)
            .join(active.select("customer_id"), "customer_id", "left_semi")
            .select("customer_id", "last_order_ts", since.cast("int").alias("days_since")))


def orders_after_deactivation(t: Tables) -> DataFrame:
    gone = (latest_customers(t, ["is_active", "deactivated_on"])
            .filter((F.col("is_active") == F.lit(False)) & F.col("deactivated_on").isNotNull())
            .select("customer_id", "deactivated_on"))
    return (distinct_orders(t).select("order_id", "customer_id", "order_ts")
            .join(gone, "customer_id")
            .filter(utc_date("order_ts") >= F.col("deactivated_on"))
            .select("order_id", "customer_id", "order_ts", "deactivated_on"))


def stock_position(t: Tables) -> DataFrame:
    """Stock on hand per product from the latest count per warehouse."""
    return (holding_counts(t).groupBy("product_id")
            .agg(F.coalesce(F.sum("quantity_on_hand"), F.lit(0)).cast("long").alias("quantity_on_hand"),
                 F.count("*").cast("int").alias("n_warehouses"),
                 F.coalesce(F.max(F.col("quantity_on_hand") < 0), F.lit(False)).alias("has_negative"),
                 F.max("counted_at").alias("last_counted_at")))


def low_stock_products(t: Tables, start: str = "2025-12-02", end: str = "2026-01-01") -> DataFrame:
    orders = orders_where(t, (F.col("order_ts") >= utc_day_start(start)) & (F.col("order_ts") < utc_day_start(end))
                          & (F.col("status_id") != CANCELLED)).select("order_id")
    lines = (t.order_items.filter(F.col("product_id").isNotNull() & (F.col("quantity") >= 1))
             .join(orders, "order_id").distinct())
    sold = lines.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("units_30d"))
    stock = stock_position(t).select("product_id", "quantity_on_hand")
    return (sold.join(stock, "product_id", "left")
            .withColumn("quantity_on_hand", F.coalesce("quantity_on_hand", F.lit(0)).cast("long"))
            .filter(F.col("units_30d") > F.col("quantity_on_hand"))
            .select("product_id", "quantity_on_hand", "units_30d",
                    (F.col("units_30d") - F.col("quantity_on_hand")).alias("shortfall")))


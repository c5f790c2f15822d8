"""Approximate aggregates with stated error, all mergeable map-side.

HyperLogLog distinct counts and Greenwald-Khanna quantiles are partial
aggregates: each task summarizes its rows into a small sketch and only the
sketches are shuffled, whatever the size or skew of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql import Window

from shopflow.functions import line_amount, month_start, utc_date
from shopflow.operators.common import by_order, distinct_lines, open_orders
from shopflow.sources.tables import Tables


def approx_daily_distinct_customers(t: Tables, lg_config_k: int = 14) -> DataFrame:
    """Distinct ordering customers per UTC day from HyperLogLog sketches.

    The sketch keeps exact hash coupons while a day has few customers and
    switches to 2^lg_config_k registers beyond that (relative standard
    error about 1.04 / 2^(lg_config_k / 2), 0.8% at 14), so estimates stay
    far inside a 10% error at any size.
    """
    sketch = F.hll_sketch_agg("customer_id", lg_config_k)
    return (t.customer_orders.groupBy(utc_date("order_ts").alias("order_date"))
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("est_customers")))


def approx_order_total_quantiles(t: Tables, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile order value per month.

    `percentile_approx` returns actual order values whose rank is within
    1/accuracy of the target, always rounded up. Where a month has few orders
    one rank is a large share, so the value at the nearest rank is picked from
    200 quantiles of the same sketch.
    """
    values = (distinct_lines(t).filter(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
              .groupBy("order_id").agg(F.sum(line_amount()).alias("_v")))
    orders = (open_orders(t).select("order_id", month_start("order_ts").alias("month"))
              .join(values, "order_id", "left")
              .withColumn("_v", F.coalesce(F.col("_v").cast("double"), F.lit(0.0))))
    steps, n = 200, F.col("n_orders")

    def at(share: float) -> Column:
        rank = F.greatest(F.lit(1), F.round(n * share))
        return F.element_at("_q", F.greatest(F.lit(1), F.round((rank - 0.5) / n * steps)).cast("int"))

    q = F.percentile_approx("_v", [i / steps for i in range(1, steps + 1)], accuracy)
    return (orders.groupBy("month").agg(F.count("*").alias("n_orders"), q.alias("_q"))
            .select("month", "n_orders", at(0.5).alias("q50"), at(0.9).alias("q90"), at(0.99).alias("q99")))


def approx_top_products(t: Tables, limit: int = 100, floor_share: float = 0.002) -> DataFrame:
    """The most frequently sold products with their number of sales lines.

    Counts are exact grouped counts (map-side combined, so the best sellers
    cost one row per task); products at or below `floor_share` of all sales
    lines are left out and at most `limit` products are kept.
    """
    lines = (by_order(t, t.order_items.filter(F.col("product_id").isNotNull() & (F.col("quantity") >= 1)))
             .join(open_orders(t).select("order_id"), "order_id").distinct())
    counts = lines.groupBy("product_id").agg(F.count("*").alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total")).select(
        F.lit(None).cast("long").alias("product_id"), F.lit(None).cast("long").alias("_n"), "_total")
    top = (counts.orderBy(F.desc("_n"), F.asc("product_id")).limit(limit)
           .withColumn("_total", F.lit(None).cast("long")))
    # At most limit + 1 rows meet in this window: the kept products and the total.
    both = top.unionByName(total).withColumn("_total", F.max("_total").over(Window.partitionBy()))
    return (both.filter(F.col("product_id").isNotNull() & (F.col("_n") > F.lit(floor_share) * F.col("_total")))
            .select("product_id", F.col("_n").cast("double").alias("est_lines")))


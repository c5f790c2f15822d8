"""Orders of a previous shop system, brought into the present database.

A map from old order numbers to present ids stays with the tables, so an order
that is in it is not imported again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import line_amount, normalized_email
from shopflow.operators.changes import Change
from shopflow.operators.common import lookup, zero_money
from shopflow.operators.ranking import count_below
from shopflow.schema import DELIVERED, SCHEMAS
from shopflow.session import checkpoint_root
from shopflow.sources.tables import Tables


def customer_map(t: Tables, feed: DataFrame) -> DataFrame:
    """customer_no, known_id (the smallest customer with one of its emails, null if none) and customer_id.

    Customers without a known email get ids above all that are in use.
    """
    emails = t.customers.select(normalized_email("email").alias("_e"), "customer_id").filter("_e is not null").groupBy("_e").agg(
        F.min("customer_id").alias("known_id"))
    known = (feed.filter("customer_no is not null").select("customer_no", normalized_email("customer_email").alias("_e")).distinct()
             .join(emails, "_e", "left").groupBy("customer_no").agg(F.min("known_id").alias("known_id"))).checkpoint()
    used = t.customers.select("customer_id").union(t.customer_orders.select("customer_id")).union(
        t.reviews.select("customer_id")).agg(F.max("customer_id")).first()[0] or 0
    new = count_below(known.filter("known_id is null"), "customer_no")
    return known.join(new, "customer_no", "left").select(
        "customer_no", "known_id", F.coalesce("known_id", F.col("n_below") + used + 1).alias("customer_id"))


def judged_lines(t: Tables, feed: DataFrame) -> DataFrame:
    """The distinct feed rows with `reason`, the first for which a line is rejected, else null."""
    products = t.products.select("product_id", F.lit(True).alias("_known")).distinct()
    reason = (F.when(F.col("quantity").isNull() | (F.col("quantity") < 1), "no_quantity").when(F.col("unit_price").isNull(), "no_price")
              .when(F.col("_known").isNull(), "unknown_product"))
    return feed.distinct().join(products, "product_id", "left").withColumn("reason", reason).drop("_known")


def import_orders(t: Tables) -> Change:
    """Add the orders of `order_feed`, their accepted lines and their customers to the tables.

    The side table `imported_orders` maps order_no to order_id; what it holds
    already is left out. Orders of guests keep no customer. Outcomes: one row
    per imported order.
    """
    checkpoint_root(t.spark)
    feed = t.order_feed
    before = t.imported_orders if t.holds("imported_orders") else t.spark.createDataFrame([], SCHEMAS["imported_orders"])
    feed = feed.join(before.select("order_no"), "order_no", "left_anti")
    people = customer_map(t, feed).checkpoint()
    lines = judged_lines(t, feed).checkpoint()
    methods = lookup(t.payment_method.groupBy(F.col("method_name").alias("payment_method")).agg(F.min("payment_method_id").alias("_method")))
    accepted = F.col("reason").isNull()
    orders = (lines.join(methods, "payment_method", "left").join(people, "customer_no", "left").groupBy("order_no").agg(
        F.min("known_id").alias("customer_id"), F.min("customer_id").alias("_buyer"), F.min("ordered_at").alias("order_ts"),
        F.min("_method").alias("payment_method_id"), F.count_if(accepted).alias("n_lines"), F.count_if(~accepted).alias("n_rejected"),
        F.coalesce(F.sum(F.when(accepted, line_amount())), zero_money()).cast("decimal(18,2)").alias("order_total"))).checkpoint()
    used = t.customer_orders.select("order_id").union(t.order_items.select("order_id")).union(t.order_events.select("order_id")).agg(
        F.max("order_id")).first()[0] or 0
    ids = count_below(orders, "order_no").select("order_no", (F.col("n_below") + used + 1).alias("order_id")).checkpoint()
    headers = orders.join(ids, "order_no").select(
        "order_id", F.coalesce("customer_id", "_buyer").alias("customer_id"), "order_ts", F.lit(DELIVERED).alias("status_id"),
        "payment_method_id", F.lit("import").alias("channel"), F.lit(None).cast("string").alias("ship_country"),
        F.col("order_ts").alias("ingested_at"))
    items = lines.filter(accepted).join(ids, "order_no").select(*SCHEMAS["order_items"].fieldNames()).distinct()
    newcomer = F.max(F.struct("ordered_at", "customer_name", "customer_email", "customer_birth_date", "customer_country")).alias("_l")
    customers = (lines.join(people.filter("known_id is null"), "customer_no").groupBy("customer_id").agg(newcomer).select(
        "customer_id", F.lit("import").alias("source_system"), F.col("_l.ordered_at").alias("updated_at"),
        F.col("_l.customer_name").alias("full_name"), F.col("_l.customer_email").alias("email"), F.lit(None).cast("string").alias("phone"),
        F.col("_l.customer_birth_date").alias("date_of_birth"), F.col("_l.customer_country").alias("country_code"),
        F.lit(True).alias("is_active"), F.lit(None).cast("date").alias("deactivated_on")))
    return Change(orders.drop("_buyer"),
                  {"customers": t.customers.unionByName(customers), "customer_orders": t.customer_orders.unionByName(headers),
                   "order_items": t.order_items.unionByName(items),
                   "imported_orders": before.unionByName(ids)},
                  {"customer_numbers": people, "rejected_lines": lines.filter(~accepted)})

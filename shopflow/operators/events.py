"""The order status change feed: clean copies, current status, funnels and
lead times.

Arrival order never matters here: every result is a function of the distinct
events, so late and redelivered events give the same answer as a clean feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import month_start, utc_date
from shopflow.operators.common import distinct_orders, latest_by_key, lookup
from shopflow.operators.ranking import group_quantile_disc
from shopflow.schema import CANCELLED, DELIVERED, SHIPPED
from shopflow.sources.tables import Tables

_MICROS_PER_HOUR = 3_600_000_000.0


def distinct_events(t: Tables) -> DataFrame:
    """One row per event_id (redelivered copies are identical rows)."""
    return t.order_events.dropDuplicates(["event_id"])


def latest_status(events: DataFrame) -> DataFrame:
    """Per order: status of the latest event (ties to the higher status_id) and
    its time. Redelivered copies don't change it."""
    return (events.groupBy("order_id").agg(F.max(F.struct("event_ts", "status_id")).alias("_last"))
            .select("order_id", "_last.status_id", F.col("_last.event_ts").alias("status_ts")))


def current_status(events: DataFrame) -> DataFrame:
    """Per order: status of the latest event (ties to the higher status_id),
    its time, the number of events and the latest arrival."""
    latest = latest_by_key(events, ["order_id"], [F.col("event_ts"), F.col("status_id")],
                           ["status_id", "event_ts"])
    stats = events.groupBy("order_id").agg(F.count("*").alias("n_events"),
                                           F.max("received_at").alias("last_received_at"))
    return (latest.join(stats, "order_id")
            .select("order_id", "status_id", F.col("event_ts").alias("status_ts"), "n_events",
                    "last_received_at"))


def order_current_status(t: Tables) -> DataFrame:
    return current_status(distinct_events(t))


def _hours(later: str, earlier: str):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(_MICROS_PER_HOUR)


def _milestones(t: Tables) -> DataFrame:
    """Per order with events: first shipped and delivered times and flags."""
    ev = distinct_events(t)
    return (ev.groupBy("order_id")
            .agg(F.min(F.when(F.col("status_id") == SHIPPED, F.col("event_ts"))).alias("shipped_ts"),
                 F.min(F.when(F.col("status_id") == DELIVERED, F.col("event_ts"))).alias("delivered_ts"),
                 F.max(F.col("status_id").isin(SHIPPED, DELIVERED)).alias("_shipped"),
                 F.max(F.col("status_id") == DELIVERED).alias("_delivered"),
                 F.max(F.col("status_id") == CANCELLED).alias("_cancelled")))


def status_funnel(t: Tables) -> DataFrame:
    orders = distinct_orders(t).select("order_id", month_start("order_ts").alias("month"))
    flags = orders.join(_milestones(t), "order_id", "left")

    def n(flag):
        return F.count(F.when(F.col(flag), 1))
    return (flags.groupBy("month")
            .agg(F.count("*").alias("n_orders"), n("_shipped").alias("n_shipped"),
                 n("_delivered").alias("n_delivered"), n("_cancelled").alias("n_cancelled")))


def delivery_lead_times(t: Tables) -> DataFrame:
    ms = _milestones(t).filter(F.col("delivered_ts").isNotNull())
    orders = distinct_orders(t).select("order_id", "order_ts")
    return (ms.join(orders, "order_id")
            .select("order_id", "order_ts", "shipped_ts", "delivered_ts",
                    _hours("shipped_ts", "order_ts").alias("hours_to_ship"),
                    _hours("delivered_ts", "order_ts").alias("hours_to_deliver")))


def late_event_report(t: Tables, late_after_seconds: int = 86_400) -> DataFrame:
    ev = distinct_events(t)
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("event_ts")) / F.lit(1_000_000)).cast("long")
    return (ev.select("source", utc_date("event_ts").alias("event_date"), delay.alias("_delay"))
            .groupBy("source", "event_date")
            .agg(F.count("*").alias("n_events"),
                 F.count(F.when(F.col("_delay") > late_after_seconds, 1)).alias("n_late"),
                 F.max("_delay").alias("max_delay_seconds")))


def supplier_delivery_performance(t: Tables) -> DataFrame:
    """Per supplier: delivered orders holding its products and their
    delivery hours (mean, exact lower median, max)."""
    delivered = (_milestones(t).filter(F.col("delivered_ts").isNotNull()).select("order_id", "delivered_ts")
                 .join(distinct_orders(t).select("order_id", "order_ts"), "order_id")
                 .select("order_id", _hours("delivered_ts", "order_ts").alias("hours")))
    products = t.products.filter(F.col("supplier_id").isNotNull()).select("product_id", "supplier_id")
    order_suppliers = (t.order_items.select("order_id", "product_id").join(products, "product_id")
                       .select("order_id", "supplier_id").distinct())
    per = order_suppliers.join(delivered, "order_id")
    stats = per.groupBy("supplier_id").agg(F.count("*").alias("n_orders"), F.avg("hours").alias("avg_hours"),
                                          F.max("hours").alias("max_hours"))
    median = group_quantile_disc(per, ["supplier_id"], "hours", 0.5, bin_width=1.0, out_col="median_hours")
    return (stats.join(median, "supplier_id")
            .select("supplier_id", "n_orders", "avg_hours", "median_hours", "max_hours"))


def daily_order_backlog(t: Tables, first: dt.date, last: dt.date) -> DataFrame:
    """Open orders at the end of each day, by status, and since when the oldest has been waiting.

    Each order's last event of a day opens a stay in its status that lasts until
    a later day has another. Stays are added up by their first and last day
    before any day is looked at, so the sweep over the days grows with the square of
    their number, never with the orders.
    """
    known = distinct_orders(t).select("order_id")
    ends = (distinct_events(t).join(known, "order_id", "left_semi").withColumn("day", utc_date("event_ts"))
            .groupBy("order_id", "day").agg(F.max(F.struct("event_ts", "status_id")).alias("_last")))
    until = F.lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    after = F.lit(last + dt.timedelta(days=1))
    open_ = lookup(t.order_status.filter(~F.col("is_final")).select("status_id"))
    stays = (ends.select(F.greatest("day", F.lit(first)).alias("begin"), F.least(F.coalesce(until, after), after).alias("end"), "_last.*")
             .filter("begin < end").join(open_, "status_id")
             .groupBy("status_id", "begin", "end").agg(F.count("*").alias("n"), F.min("event_ts").alias("since")))
    days = F.explode(F.sequence("begin", F.date_sub("end", 1))).alias("day")
    begun = stays.groupBy("status_id", "begin").agg(F.max("end").alias("end"))
    oldest = begun.select("status_id", "begin", days).groupBy("status_id", "day").agg(F.min("begin").alias("begin"))
    waiting = (oldest.join(stays, ["status_id", "begin"]).filter(F.col("day") < F.col("end"))
               .groupBy("day", "status_id").agg(F.min("since").alias("waiting_since")))
    steps = (stays.select("status_id", F.col("begin").alias("day"), "n")
             .union(stays.select("status_id", "end", -F.col("n"))).groupBy("status_id", "day").agg(F.sum("n").alias("n")))
    sofar = Window.partitionBy("status_id").orderBy("day")
    levels = steps.select("status_id", "day", F.sum("n").over(sofar).alias("n_orders"),
                          F.coalesce(F.lead("day").over(sofar), after).alias("next"))
    return (levels.filter("n_orders > 0 and day < next")
            .select("status_id", "n_orders", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"))
            .join(waiting, ["day", "status_id"]).select("day", "status_id", "n_orders", "waiting_since"))

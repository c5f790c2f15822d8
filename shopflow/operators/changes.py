"""Business rules that change tables: guarded updates, deletes, cancellations
with restocking, deactivations and status upserts.

Parquet tables are not changed in place. Each rule is a pure transform that
takes the current tables and a batch of requests and returns the new
versions of the tables it touches plus one outcome per request. Everything is
derived from the tables as read, so two tables that change together (orders
and their lines) stay consistent, and applying the same requests again
changes nothing.

What was decided on each request is stored first. Spark then knows how small it
is and sends it to the tasks instead of shuffling whole tables to meet it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import utc_date
from shopflow.operators.common import distinct_orders, holding_counts, latest_customers
from shopflow.operators.events import latest_status
from shopflow.schema import CANCELLED, DELIVERED, FIRST_WAREHOUSE, SCHEMAS
from shopflow.session import stored
from shopflow.sources.tables import Tables


@dataclass
class Change:
    """New versions of the changed tables and the outcomes of the requests."""

    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    extra: dict[str, DataFrame] = field(default_factory=dict)


def requests_of(t: Tables, kind: str) -> DataFrame:
    return t.admin_requests.filter(F.col("kind") == kind)


# --- supplier updates -------------------------------------------------------

_SUPPLIER_FIELDS = ["supplier_name", "contact_email", "phone"]


def _is_blank_name():
    name = F.col("supplier_changes.supplier_name")
    return name.isNotNull() & ~name.rlike(r"\S")


def update_suppliers(t: Tables, requests: DataFrame | None = None) -> Change:
    """Apply supplier detail updates in request order.

    Per field, the last valid request that sets it (non-null) wins; a null
    field keeps the stored value; a request whose new name is blank changes
    nothing; unknown suppliers are never inserted. The last value per field
    is a grouped max over (requested_at, request_id), computed map-side.
    """
    if requests is None:
        requests = requests_of(t, "update_supplier")
    reqs = requests.filter(F.col("supplier_id").isNotNull())
    valid = reqs.filter(~_is_blank_name())

    def last(f):
        v = F.col(f"supplier_changes.{f}")
        return F.max(F.when(v.isNotNull(), F.struct("requested_at", "request_id", v.alias("v")))).alias(f"_{f}")

    sets = valid.groupBy("supplier_id").agg(*[last(f) for f in _SUPPLIER_FIELDS], F.lit(True).alias("_any_valid"))
    requested = reqs.select("supplier_id").distinct()
    current = t.suppliers
    found = current.select("supplier_id", *_SUPPLIER_FIELDS).withColumn("_found", F.lit(True))

    joined = requested.join(found, "supplier_id", "left").join(sets, "supplier_id", "left")
    outcome = (F.when(F.col("_found").isNull(), "not_found")
               .when(F.col("_any_valid").isNull(), "invalid").otherwise("updated"))
    after = [F.when(outcome == "not_found", F.lit(None).cast("string"))
             .when(outcome == "invalid", F.col(f))
             .otherwise(F.coalesce(F.col(f"_{f}.v"), F.col(f))).alias(f) for f in _SUPPLIER_FIELDS]
    outcomes = joined.select("supplier_id", outcome.alias("outcome"), *after)

    new_values = sets.select("supplier_id", *[F.col(f"_{f}.v").alias(f"_{f}") for f in _SUPPLIER_FIELDS])
    new_suppliers = (current.join(new_values, "supplier_id", "left")
                     .select(*[F.coalesce(F.col(f"_{c}"), F.col(c)).alias(c) if c in _SUPPLIER_FIELDS else F.col(c)
                               for c in SCHEMAS["suppliers"].fieldNames()]))
    per_request = (reqs.join(found.select("supplier_id", "_found"), "supplier_id", "left")
                   .select("request_id", F.when(F.col("_found").isNull(), "not_found")
                           .when(_is_blank_name(), "invalid").otherwise("updated").alias("outcome")))
    return Change(outcomes, {"suppliers": new_suppliers}, {"per_request": per_request})


# --- deletes of delivered orders --------------------------------------------

def delete_delivered_orders(t: Tables, order_ids: DataFrame | None = None) -> Change:
    """Delete requested orders with their lines, only when delivered."""
    if order_ids is None:
        order_ids = requests_of(t, "delete_order").select("order_id")
    req = order_ids.filter(F.col("order_id").isNotNull()).select("order_id").distinct()
    status = distinct_orders(t).select("order_id", "status_id")
    judged = stored(req.join(status, "order_id", "left")
                    .withColumn("outcome", F.when(F.col("status_id").isNull(), "not_found")
                                .when(F.col("status_id") != DELIVERED, "not_delivered").otherwise("deleted")), "judged_deletes")
    deleted = judged.filter(F.col("outcome") == "deleted").select("order_id")
    line_counts = (t.order_items.join(deleted, "order_id", "left_semi")
                   .groupBy("order_id").agg(F.count("*").alias("_n")))
    outcomes = (judged.join(line_counts, "order_id", "left")
                .select("order_id", "outcome",
                        F.when(F.col("outcome") == "deleted", F.coalesce("_n", F.lit(0)))
                        .otherwise(F.lit(0)).cast("long").alias("lines_deleted")))
    tables = {
        "customer_orders": t.customer_orders.join(deleted, "order_id", "left_anti"),
        "order_items": t.order_items.join(deleted, "order_id", "left_anti"),
    }
    return Change(outcomes, tables)


# --- cancellation with restocking -------------------------------------------

def cancellation_requests(t: Tables) -> DataFrame:
    return (t.order_events.filter(F.col("status_id") == CANCELLED)
            .select("order_id").distinct())


def restock_lines(t: Tables, order_ids: DataFrame) -> DataFrame:
    """Distinct restockable lines (product set, quantity 1 or more) of orders."""
    return (t.order_items.filter(F.col("product_id").isNotNull() & (F.col("quantity") >= 1))
            .join(order_ids.select("order_id"), "order_id").distinct())


def cancel_and_restock(t: Tables, order_ids: DataFrame | None = None) -> Change:
    """Cancel requested orders and return their units to stock, once.

    An order restocks only on the move from another status to Cancelled, so
    a request for an order already cancelled in the table restocks nothing.
    Units are summed per product before they meet the stock rows.
    """
    if order_ids is None:
        order_ids = cancellation_requests(t)
    req = order_ids.select("order_id").distinct()
    status = distinct_orders(t).select("order_id", "status_id")
    judged = stored(req.join(status, "order_id", "left")
                    .select("order_id", F.when(F.col("status_id").isNull(), "not_found")
                            .when(F.col("status_id") == CANCELLED, "already_cancelled")
                            .otherwise("cancelled").alias("outcome")), "judged_cancellations")
    newly = judged.filter(F.col("outcome") == "cancelled").select("order_id")
    restocked = stored(restock_lines(t, newly).groupBy("product_id")
                       .agg(F.sum("quantity").cast("long").alias("restocked_units"))
                       .filter(F.col("restocked_units") > 0), "restocked_units")
    stock = (t.inventory.distinct().groupBy("product_id")
             .agg(F.sum(F.coalesce("quantity_on_hand", F.lit(0))).cast("long").alias("stock_before")))
    movements = (restocked.join(stock, "product_id", "left")
                 .select("product_id", F.coalesce("stock_before", F.lit(0)).cast("long").alias("stock_before"),
                         "restocked_units")
                 .withColumn("stock_after", F.col("stock_before") + F.col("restocked_units")))
    flag = newly.withColumn("_cancel", F.lit(True))
    new_orders = (t.customer_orders.join(flag, "order_id", "left")
                  .withColumn("status_id", F.when(F.col("_cancel"), F.lit(CANCELLED)).otherwise(F.col("status_id")))
                  .select(*SCHEMAS["customer_orders"].fieldNames()))
    inventory = add_to_stock(t, restocked.withColumnRenamed("restocked_units", "units"))
    return Change(movements, {"customer_orders": new_orders, "inventory": inventory}, {"order_outcomes": judged})


def add_to_stock(t: Tables, returned: DataFrame) -> DataFrame:
    """The inventory after units (product_id, units) came back.

    They go to the count that holds in the product's first warehouse. A product
    never counted gets a row there that any real count replaces.
    """
    first = (holding_counts(t).groupBy("product_id")
             .agg(F.min(F.struct("warehouse_id", "counted_at", "quantity_on_hand")).alias("_at"))
             .join(returned.select("product_id", F.col("units").alias("_units")), "product_id"))
    same = F.lit(True)
    for c in ("warehouse_id", "counted_at", "quantity_on_hand"):
        same = same & F.col(c).eqNullSafe(F.col(f"_at.{c}"))
    columns = SCHEMAS["inventory"].fieldNames()
    counted = (t.inventory.join(first, "product_id", "left")
               .withColumn("quantity_on_hand", F.when(F.col("_units").isNotNull() & same,
                                                      F.coalesce("quantity_on_hand", F.lit(0)) + F.col("_units"))
                           .otherwise(F.col("quantity_on_hand"))).select(*columns))
    uncounted = (returned.join(t.inventory, "product_id", "left_anti")
                 .select("product_id", F.lit(FIRST_WAREHOUSE).alias("warehouse_id"),
                         F.col("units").cast("long").alias("quantity_on_hand"), F.timestamp_seconds(F.lit(0)).alias("counted_at")))
    return counted.unionByName(uncounted)


# --- deactivation -----------------------------------------------------------

def deactivate_customers(t: Tables, requests: DataFrame | None = None) -> Change:
    """Deactivate requested accounts, keeping every row and the first date.

    Every extract row of a newly deactivated customer gets is_active false
    and the date of the customer's earliest request; rows of customers
    already inactive are left as they are.
    """
    if requests is None:
        requests = requests_of(t, "deactivate_customer")
    req = (requests.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.min(utc_date("requested_at")).alias("_asked_on")))
    state = latest_customers(t, ["is_active", "deactivated_on"]).withColumn("_found", F.lit(True))
    judged = req.join(state, "customer_id", "left")
    outcome = (F.when(F.col("_found").isNull(), "not_found")
               .when(F.col("is_active") == F.lit(False), "already_inactive").otherwise("deactivated"))
    judged = stored(judged.withColumn("outcome", outcome), "judged_deactivations")
    outcomes = judged.select(
        "customer_id", "outcome",
        F.when(F.col("outcome") == "not_found", F.lit(None).cast("boolean")).otherwise(F.lit(False)).alias("is_active"),
        F.when(F.col("outcome") == "deactivated", F.col("_asked_on"))
        .when(F.col("outcome") == "already_inactive", F.col("deactivated_on"))
        .otherwise(F.lit(None).cast("date")).alias("deactivated_on"))
    newly = judged.filter(F.col("outcome") == "deactivated").select("customer_id", "_asked_on")
    new_customers = (t.customers.join(newly, "customer_id", "left")
                     .withColumns({
                         # a row that was still active ends on the reported date, whatever date it held
                         "deactivated_on": F.when(F.col("is_active") == F.lit(False),
                                                  F.coalesce("deactivated_on", "_asked_on"))
                         .otherwise(F.coalesce("_asked_on", "deactivated_on")),
                         "is_active": F.when(F.col("_asked_on").isNotNull(), F.lit(False))
                         .otherwise(F.col("is_active"))})
                     .select(*SCHEMAS["customers"].fieldNames()))
    return Change(outcomes, {"customers": new_customers})


# --- the whole back-office request job --------------------------------------

def process_admin_requests(t: Tables) -> Change:
    """Route every request by kind, apply all three rules against the tables
    as read, and give each request its outcome and target id."""
    reqs = t.admin_requests
    sup = update_suppliers(t, requests_of(t, "update_supplier"))
    dele = delete_delivered_orders(t, requests_of(t, "delete_order").select("order_id"))
    deact = deactivate_customers(t, requests_of(t, "deactivate_customer"))
    target = (F.when(F.col("kind") == "update_supplier", F.col("supplier_id"))
              .when(F.col("kind") == "delete_order", F.col("order_id"))
              .when(F.col("kind") == "deactivate_customer", F.col("customer_id")))
    base = reqs.select("request_id", "kind", target.alias("target_id"))
    per_sup = sup.extra["per_request"].withColumnRenamed("outcome", "_o_sup")
    per_del = dele.outcomes.select(F.col("order_id").alias("target_id"), F.col("outcome").alias("_o_del"))
    per_dea = deact.outcomes.select(F.col("customer_id").alias("target_id"), F.col("outcome").alias("_o_dea"))
    joined = (base.join(per_sup, "request_id", "left")
              .join(per_del.withColumn("kind", F.lit("delete_order")), ["target_id", "kind"], "left")
              .join(per_dea.withColumn("kind", F.lit("deactivate_customer")), ["target_id", "kind"], "left"))
    outcome = F.coalesce("_o_sup", "_o_del", "_o_dea", F.lit("not_found"))
    outcomes = joined.select("request_id", "kind", "target_id", outcome.alias("outcome"))
    tables = {**sup.tables, **dele.tables, **deact.tables}
    return Change(outcomes, tables)


# --- status upserts from the change feed ------------------------------------

def apply_order_events(t: Tables, events: DataFrame | None = None) -> Change:
    """Upsert each known order's status from its latest change event.

    Returns per order the old and new status, the new status time and
    whether it changed; the new orders table; and the events of unknown
    orders, set aside.
    """
    if events is None:
        events = t.order_events
    orders = distinct_orders(t)
    status = latest_status(events).withColumnRenamed("status_id", "_new")
    report = (orders.select("order_id", F.col("status_id").alias("old_status_id"))
              .join(status, "order_id", "left")
              .select("order_id", "old_status_id",
                      F.coalesce("_new", "old_status_id").alias("status_id"), "status_ts")
              .withColumn("changed", F.col("status_id") != F.col("old_status_id")))
    new_orders = (t.customer_orders.join(status.select("order_id", "_new"), "order_id", "left")
                  .withColumn("status_id", F.coalesce("_new", "status_id"))
                  .select(*SCHEMAS["customer_orders"].fieldNames()))
    unknown = events.join(orders.select("order_id"), "order_id", "left_anti").dropDuplicates(["event_id"])
    return Change(report, {"customer_orders": new_orders}, {"unknown_events": unknown})

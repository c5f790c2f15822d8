"""Everything that arrived during the day, applied to the database in a fixed order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.changes import Change, apply_order_events, cancel_and_restock, process_admin_requests
from shopflow.operators.reviews import admit_reviews, empty_reviews
from shopflow.operators.versions import changed_entities
from shopflow.schema import CANCELLED
from shopflow.session import stored
from shopflow.sources.tables import Tables

#: Tables whose changes are reported, by the name they are reported under, with the key of an entity.
REPORTED = {"customer_orders": ("customer_orders", "order_id"), "inventory": ("inventory", "product_id"),
            "reviews": ("stored_reviews", "review_id"), "suppliers": ("suppliers", "supplier_id"),
            "customers": ("customers", "customer_id")}


def stored_reviews(t: Tables) -> DataFrame:
    return t.stored_reviews if t.holds("stored_reviews") else empty_reviews(t)


def unknown_events(t: Tables) -> DataFrame:
    """One row per event whose order isn't in the tables.

    Only ids are compared; the few unknown ones then pick their events without a shuffle of all events.
    """
    ids = stored(t.order_events.select("order_id").distinct()
                 .join(t.customer_orders.select("order_id"), "order_id", "left_anti"), "unknown_orders")
    return (t.order_events.join(ids.select(F.col("order_id").alias("_id")), F.col("order_id").eqNullSafe(F.col("_id")), "left_semi")
            .dropDuplicates(["event_id"]))


def nightly_update(t: Tables) -> Change:
    """Cancellations and other status events, then reviews, then back-office requests.

    A cancelled order stays cancelled whatever events follow, so its stock comes
    back once. Reviews and requests see the new statuses. Each step leaves a
    database on which it would change nothing more, so a second run of the same
    feeds does nothing.
    """
    cancelled = cancel_and_restock(t)
    t = t.replace(**cancelled.tables)
    is_open = F.coalesce(F.col("status_id") != CANCELLED, F.lit(False))
    moved = apply_order_events(t.replace(customer_orders=t.customer_orders.filter(is_open)))
    orders = moved.tables["customer_orders"].unionByName(t.customer_orders.filter(~is_open))
    t = t.replace(customer_orders=stored(orders, "moved_orders"))
    review_outcomes, reviews = admit_reviews(t, t.reviews, stored_reviews(t))
    requests = process_admin_requests(t)
    return Change(requests.outcomes,
                  {"inventory": t.inventory, "customer_orders": t.customer_orders, "stored_reviews": reviews, **requests.tables},
                  {"review_outcomes": review_outcomes, "unknown_events": unknown_events(t)})


def changes_between(before: Tables, after: Tables) -> DataFrame:
    """table_name, entity_id and change (inserted, updated or deleted) of all that differs between two versions."""
    parts = []
    for label, (name, key) in REPORTED.items():
        old, new = (stored_reviews(t) if name == "stored_reviews" else t[name] for t in (before, after))
        parts.append(changed_entities(old, new, key).select(F.lit(label).alias("table_name"), "entity_id", "change"))
    return reduce(DataFrame.unionByName, parts)

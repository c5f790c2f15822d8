"""Declared schemas of the twelve order-database tables and fixed lookup ids.

Every table is read with its declared schema, never inferred, so a file with a
drifted column type fails at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Status ids of the order_status lookup used by the business rules.
PENDING = 1
SHIPPED = 2
DELIVERED = 3
CANCELLED = 4

FIRST_WAREHOUSE = 1

# Source systems of the customer extracts, in tie-break order: on equal
# updated_at the first listed source wins.
SOURCE_ORDER = ("web", "store", "callcenter")

MONEY = T.DecimalType(12, 2)
TOTAL = T.DecimalType(18, 2)


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SUPPLIER_CHANGES = _s(
    ("supplier_name", T.StringType()),
    ("contact_email", T.StringType()),
    ("phone", T.StringType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "product_category": _s(
        ("category_id", T.IntegerType()),
        ("category_name", T.StringType()),
        ("parent_category_id", T.IntegerType()),
    ),
    "order_status": _s(
        ("status_id", T.IntegerType()),
        ("status_name", T.StringType()),
        ("is_final", T.BooleanType()),
    ),
    "payment_method": _s(
        ("payment_method_id", T.IntegerType()),
        ("method_name", T.StringType()),
    ),
    "customers": _s(
        ("customer_id", T.LongType()),
        ("source_system", T.StringType()),
        ("updated_at", T.TimestampType()),
        ("full_name", T.StringType()),
        ("email", T.StringType()),
        ("phone", T.StringType()),
        ("date_of_birth", T.DateType()),
        ("country_code", T.StringType()),
        ("is_active", T.BooleanType()),
        ("deactivated_on", T.DateType()),
    ),
    "suppliers": _s(
        ("supplier_id", T.LongType()),
        ("supplier_name", T.StringType()),
        ("contact_email", T.StringType()),
        ("phone", T.StringType()),
        ("address", T.StringType()),
        ("country_code", T.StringType()),
        ("updated_at", T.TimestampType()),
    ),
    "products": _s(
        ("product_id", T.LongType()),
        ("sku", T.StringType()),
        ("product_name", T.StringType()),
        ("category_id", T.IntegerType()),
        ("supplier_id", T.LongType()),
        ("price", MONEY),
        ("is_discontinued", T.BooleanType()),
        ("created_at", T.TimestampType()),
    ),
    "inventory": _s(
        ("product_id", T.LongType()),
        ("warehouse_id", T.IntegerType()),
        ("quantity_on_hand", T.LongType()),
        ("counted_at", T.TimestampType()),
    ),
    "customer_orders": _s(
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("order_ts", T.TimestampType()),
        ("status_id", T.IntegerType()),
        ("payment_method_id", T.IntegerType()),
        ("channel", T.StringType()),
        ("ship_country", T.StringType()),
        ("ingested_at", T.TimestampType()),
    ),
    "order_items": _s(
        ("order_id", T.LongType()),
        ("line_no", T.IntegerType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("unit_price", MONEY),
    ),
    "order_events": _s(
        ("event_id", T.LongType()),
        ("order_id", T.LongType()),
        ("status_id", T.IntegerType()),
        ("event_ts", T.TimestampType()),
        ("received_at", T.TimestampType()),
        ("source", T.StringType()),
        ("note", T.StringType()),
    ),
    "reviews": _s(
        ("review_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("product_id", T.LongType()),
        ("rating", T.IntegerType()),
        ("submitted_at", T.TimestampType()),
        ("comment", T.StringType()),
    ),
    "admin_requests": _s(
        ("request_id", T.LongType()),
        ("requested_at", T.TimestampType()),
        ("kind", T.StringType()),
        ("supplier_id", T.LongType()),
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("supplier_changes", SUPPLIER_CHANGES),
        ("requested_by", T.StringType()),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Tables that a folder may hold besides the twelve: refill levels, order lines
# of the previous shop system, reviews admitted and old orders imported so far.
SIDE_TABLES = ("stock_rules", "order_feed", "stored_reviews", "imported_orders")
SCHEMAS["imported_orders"] = _s(("order_no", T.LongType()), ("order_id", T.LongType()))

# Order and customer numbers are the previous system's own.
SCHEMAS["order_feed"] = _s(
    ("order_no", T.LongType()),
    ("line_no", T.IntegerType()),
    ("ordered_at", T.TimestampType()),
    ("payment_method", T.StringType()),
    ("customer_no", T.LongType()),
    ("customer_name", T.StringType()),
    ("customer_email", T.StringType()),
    ("customer_birth_date", T.DateType()),
    ("customer_country", T.StringType()),
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("category_name", T.StringType()),
    ("supplier_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
)
SCHEMAS["stock_rules"] = _s(
    ("product_id", T.LongType()),
    ("warehouse_id", T.IntegerType()),
    ("reorder_level", T.LongType()),
    ("capacity", T.LongType()),
    ("set_at", T.TimestampType()),
)
SCHEMAS["stored_reviews"] = SCHEMAS["reviews"]

# The lookups hold a fixed, tiny number of rows at every scale, so they are
# the only tables that joins broadcast unconditionally.
LOOKUPS = ("product_category", "order_status", "payment_method")

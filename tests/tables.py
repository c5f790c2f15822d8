"""Small hand-made tables for unit tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from shopflow.schema import SCHEMAS
from shopflow.sources.tables import Tables

UTC = dt.timezone.utc

CATEGORIES = [(1, "Premium", None), (2, "Electronics", None), (3, "Home & Kitchen", None),
              (4, "Toys", None), (5, "Books", None), (6, "Garden", 3), (7, "Sports", None),
              (8, "Beauty", None), (9, "Grocery", None), (10, "Office", 5)]
STATUSES = [(1, "Pending", False), (2, "Shipped", False), (3, "Delivered", True), (4, "Cancelled", True)]
METHODS = [(1, "Card"), (2, "Bank Transfer"), (3, "Wallet")]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def money(text: str) -> Decimal:
    return Decimal(text)


def make_tables(spark: SparkSession, **rows) -> Tables:
    """A bundle of all twelve tables; lookups default to the standard rows,
    the others to empty tables unless rows are given."""
    defaults = {"product_category": CATEGORIES, "order_status": STATUSES, "payment_method": METHODS}
    frames = {}
    for name, schema in SCHEMAS.items():
        data = rows.get(name, defaults.get(name, []))
        frames[name] = spark.createDataFrame(data, schema)
    return Tables.of(spark, **frames)


def customer(cid, source="web", updated="2025-01-01 00:00:00", name="Ann Example", email=None, phone=None,
             dob=None, country="GB", active=True, deactivated=None):
    return (cid, source, ts(updated), name, email, phone, dob, country, active, deactivated)


def order(oid, cid, when="2025-06-01 10:00:00", status=3, method=1, channel="web", country="GB",
          ingested=None):
    return (oid, cid, ts(when), status, method, channel, country, ts(ingested or when))


def line(oid, no, pid, qty, price):
    return (oid, no, pid, qty, None if price is None else money(price))


def product(pid, name="Widget", cat=2, sup=1, price="10.00", discontinued=False):
    return (pid, f"SKU{pid}", name, cat, sup, None if price is None else money(price), discontinued,
            ts("2024-01-01 00:00:00"))


def supplier(sid, name="Acme", email="acme@example.com", phone="123"):
    return (sid, name, email, phone, "1 Road", "GB", ts("2024-01-01 00:00:00"))


def event(eid, oid, status, when, received=None, source="warehouse"):
    return (eid, oid, status, ts(when), ts(received or when), source, None)


def review(rid, cid, pid, rating, when="2025-07-01 00:00:00"):
    return (rid, cid, pid, rating, ts(when), "made-up comment")

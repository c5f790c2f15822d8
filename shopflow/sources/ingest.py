"""Ingest of the raw tables: typed read, integrity rules, quarantine.

Each table is read with its declared schema and reduced to distinct rows.
Rows breaking a rule go to a quarantine folder with the names of every rule
they break; the others are written as the typed table. Checked rows are kept
on the executors' disks until both folders are written, so the rule joins run
once, and again only for what a lost executor held. The counts come from the
written files. A marker, written last, makes the accepted tables readable by
`load_tables`.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.integrity import Rule, check, foreign, not_null, with_reasons
from shopflow.schema import TABLE_NAMES
from shopflow.sources.tables import Tables, write_marker


def ingest_rules(t: Tables) -> dict[str, list[Rule]]:
    """The rules checked per table; parents are the raw tables as read."""
    return {
        "products": [
            not_null("price_missing", "price"),
            check("price_not_positive", F.col("price") > 0),
            foreign("unknown_category", ("category_id",), t.product_category),
            foreign("unknown_supplier", ("supplier_id",), t.suppliers),
        ],
        "reviews": [
            not_null("rating_missing", "rating"),
            check("rating_out_of_range", F.col("rating").between(1, 5)),
        ],
        "order_items": [
            foreign("unknown_order", ("order_id",), t.customer_orders),
            foreign("unknown_product", ("product_id",), t.products),
            not_null("quantity_missing", "quantity"),
            check("quantity_not_positive", F.col("quantity") >= 1),
        ],
        "customer_orders": [
            foreign("unknown_customer", ("customer_id",), t.customers),
            foreign("unknown_status", ("status_id",), t.order_status),
            foreign("unknown_payment_method", ("payment_method_id",), t.payment_method),
        ],
        "order_events": [
            foreign("unknown_order", ("order_id",), t.customer_orders),
        ],
    }


def ingest_tables(t: Tables, out: str, names: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Check and write every table below `out` (tables/ and quarantine/).

    Returns (table_name, rows_read, rows_distinct, rows_accepted, rows_rejected).
    """
    out = out.rstrip("/")
    rules = ingest_rules(t)
    parts = []
    for name in names:
        raw = t[name]
        checked = with_reasons(raw.distinct(), rules.get(name, []))
        if name in rules:
            checked = checked.persist(StorageLevel.DISK_ONLY)
        counts = [raw.select(F.lit("rows_read").alias("_what"))]
        for folder, what, rows in (("tables", "rows_accepted", checked.filter(F.size("reasons") == 0).drop("reasons")),
                                   ("quarantine", "rows_rejected", checked.filter(F.size("reasons") > 0))):
            rows.write.mode("errorifexists").parquet(f"{out}/{folder}/{name}")
            counts.append(t.spark.read.schema(rows.schema).parquet(f"{out}/{folder}/{name}").select(F.lit(what)))
        checked.unpersist()
        number = {w: F.count_if(F.col("_what") == w) for w in ("rows_read", "rows_accepted", "rows_rejected")}
        parts.append(reduce(DataFrame.union, counts).agg(
            F.lit(name).alias("table_name"), number["rows_read"].alias("rows_read"),
            (number["rows_accepted"] + number["rows_rejected"]).alias("rows_distinct"),
            *[number[w].alias(w) for w in ("rows_accepted", "rows_rejected")]))
    write_marker(t.spark, out, {name: f"tables/{name}" for name in names})
    return reduce(DataFrame.unionByName, parts)

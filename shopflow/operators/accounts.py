"""Accounts of one person merged into one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.changes import Change
from shopflow.operators.customers import customer_identity_clusters
from shopflow.sources.tables import Tables

#: Tables that name customers, with the column that tells what is moved.
MOVED = {"customer_orders": "order_id", "reviews": "review_id", "admin_requests": "request_id"}


def under_surviving_ids(df: DataFrame, merged: DataFrame) -> DataFrame:
    """The same rows, with merged customer ids replaced by those that survive."""
    return (df.join(merged.select("customer_id", "surviving_id"), "customer_id", "left")
            .withColumn("customer_id", F.coalesce("surviving_id", "customer_id")).select(*df.columns))


def merge_duplicate_accounts(t: Tables) -> Change:
    """Move everything that the accounts of one person hold to the oldest of them.

    Outcomes: one row per account that was merged, with what was moved. The
    tables keep all their rows, repeated ones too.
    """
    merged = (customer_identity_clusters(t).filter("customer_id != cluster_id")
              .select("customer_id", F.col("cluster_id").alias("surviving_id"))).checkpoint()
    counts = [(t[name].join(merged, "customer_id", "left_semi").select("customer_id", F.col(key).alias("_id")).distinct()
               .select("customer_id", F.lit(name).alias("_table"))) for name, key in MOVED.items()]
    moved = reduce(DataFrame.union, counts).groupBy("customer_id").agg(
        *[F.count_if(F.col("_table") == name).alias(f"{label}_moved")
          for name, label in zip(MOVED, ("orders", "reviews", "requests"))])
    outcomes = merged.join(moved, "customer_id", "left").select(
        "customer_id", "surviving_id",
        *[F.coalesce(f"{label}_moved", F.lit(0)).cast("long").alias(f"{label}_moved") for label in ("orders", "reviews", "requests")])
    return Change(outcomes, {name: under_surviving_ids(t[name], merged) for name in ("customers", *MOVED)}, {"merged_accounts": merged})

"""Customer records merged from fragmented source extracts.

A customer appears once per source system that knows it. These operators
pick the current version, report disagreements between sources, keep a
validity-interval history, merge newer extract batches, and resolve which
customer ids belong to one person.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import normalized_email, normalized_phone, source_preference, utc_date, utc_day_start
from shopflow.operators.common import CUSTOMER_ATTRS, latest_customers
from shopflow.operators.ranking import previous_in_order, running_totals
from shopflow.session import checkpoint_root
from shopflow.sources.tables import Tables

TRACKED = ["full_name", "email", "phone", "date_of_birth", "country_code", "is_active", "deactivated_on"]


def consolidate_customers(t: Tables) -> DataFrame:
    """One row per customer: the latest extract row as stored, and the
    number of source systems that know the customer."""
    sources = t.customers.groupBy("customer_id").agg(
        F.countDistinct("source_system").cast("int").alias("n_sources"))
    return latest_customers(t).join(sources, "customer_id").select("customer_id", *CUSTOMER_ATTRS, "n_sources")


def customer_attribute_conflicts(t: Tables) -> DataFrame:
    """(customer_id, field) pairs whose sources hold more than one value
    after trimming, case folding and keeping only phone digits."""
    def blank_to_null(c):
        return F.when(c == "", F.lit(None)).otherwise(c)

    norm = t.customers.select(
        "customer_id", "source_system",
        blank_to_null(F.lower(F.trim("full_name"))).alias("full_name"),
        blank_to_null(F.lower(F.trim("email"))).alias("email"),
        blank_to_null(F.regexp_replace("phone", r"[^0-9]", "")).alias("phone"),
        F.col("date_of_birth").cast("string").alias("date_of_birth"),
        blank_to_null(F.upper(F.trim("country_code"))).alias("country_code"))
    fields = ["full_name", "email", "phone", "date_of_birth", "country_code"]
    long = (norm.unpivot(["customer_id", "source_system"], fields, "field", "value")
            .filter(F.col("value").isNotNull()))
    return (long.groupBy("customer_id", "field")
            .agg(F.countDistinct("value").alias("n_values"), F.countDistinct("source_system").alias("n_sources"))
            .filter(F.col("n_values") > 1))


def customer_history_scd2(t: Tables) -> DataFrame:
    """Validity intervals of each customer's tracked attributes.

    A row starts a new version when any tracked attribute differs from the
    row before it (nulls equal). The row before, the running version number
    and the next version's start are all found per (customer, day) chunk
    plus one summary row per chunk, so a customer with very many extract
    rows is still spread over many tasks.
    """
    rows = t.customers.distinct().withColumn("_src", -source_preference())
    order = ["updated_at", "_src", *TRACKED]
    day = utc_date("updated_at")
    prev = previous_in_order(rows, ["customer_id"], order, day, ["updated_at", *TRACKED])
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    checkpoint_root(t.spark)
    flagged = (prev.withColumn("_new", F.when(F.col("prev_updated_at").isNull() | ~same, 1).otherwise(0))
               .drop(*[f"prev_{c}" for c in ["updated_at", *TRACKED]])).checkpoint()
    numbered = running_totals(flagged, ["customer_id"], order, day, "_new", "_row", "version")
    versions = (numbered.groupBy("customer_id", F.col("version").cast("int").alias("version"))
                .agg(F.min(F.struct("updated_at", "_src", *TRACKED)).alias("_first"))
                .withColumn("valid_from", F.col("_first.updated_at"))
                .withColumn("_back", -F.col("version"))).checkpoint()
    back_day = F.negative(F.unix_date(utc_date("valid_from")))
    chained = previous_in_order(versions, ["customer_id"], ["_back"], back_day, ["valid_from"], prefix="next_")
    return chained.select("customer_id", "version", "valid_from", F.col("next_valid_from").alias("valid_to"),
                          F.col("next_valid_from").isNull().alias("is_current"),
                          *[F.col(f"_first.{c}").alias(c) for c in TRACKED])


def upsert_customer_dimension(t: Tables, split: str = "2025-01-01") -> DataFrame:
    """Merge newer extract rows into the dimension built from older ones.

    Returns the merged dimension with `action` inserted, updated or
    unchanged. Both sides are reduced to one row per customer before the
    full outer join, so the join is one-to-one.
    """
    cut = utc_day_start(dt.date.fromisoformat(split))
    cols = CUSTOMER_ATTRS
    old = latest_customers(Tables.of(t.spark, customers=t.customers.filter(F.col("updated_at") < cut)), cols)
    new = latest_customers(Tables.of(t.spark, customers=t.customers.filter(F.col("updated_at") >= cut)), cols)
    o = old.select("customer_id", F.struct(*cols).alias("_old"))
    n = new.select("customer_id", F.struct(*cols).alias("_new"))
    merged = o.join(n, "customer_id", "full")
    action = (F.when(F.col("_old").isNull(), "inserted")
              .when(F.col("_new").isNotNull() & (F.col("_new.updated_at") > F.col("_old.updated_at")), "updated")
              .otherwise("unchanged"))
    kept = F.when(action == "unchanged", F.col("_old")).otherwise(F.col("_new"))
    return (merged.withColumn("action", action).withColumn("_kept", kept)
            .select("customer_id", *[F.col(f"_kept.{c}").alias(c) for c in cols], "action"))


def identity_links(t: Tables) -> DataFrame:
    """(customer_id, key) for every normalized email and phone a customer holds."""
    c = t.customers
    emails = c.select("customer_id", F.concat(F.lit("e:"), normalized_email("email")).alias("key"))
    phones = c.select("customer_id", F.concat(F.lit("p:"), normalized_phone("phone")).alias("key"))
    return emails.unionByName(phones).filter(F.col("key").isNotNull()).distinct()


def connected_components(nodes: DataFrame, links: DataFrame, node: str = "customer_id",
                         key: str = "key", checkpoint_every: int = 1) -> DataFrame:
    """(node, component) with component the smallest node id reachable
    through shared keys.

    Minimum labels alternate between nodes and keys until no label moves,
    and each node also takes its label's label (pointer jumping). Each round
    is two grouped minimums and three equi-joins, never a pairing of the
    nodes that share a key, so a key held by very many nodes costs one row
    per holder. Lineage is cut with a reliable checkpoint.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    labels = nodes.select(node).distinct().withColumn("label", F.col(node))
    links = links.select(node, key).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        key_min = links.join(labels, node).groupBy(key).agg(F.min("label").alias("_kl"))
        node_min = links.join(key_min, key).groupBy(node).agg(F.min("_kl").alias("_nl"))
        stepped = (labels.join(node_min, node, "left")
                   .select(node, F.col("label").alias("_old"),
                           F.least("label", F.coalesce("_nl", "label")).alias("label")))
        # Pointer jumping: a node also takes the label of its label, which
        # is in the same component, so long chains collapse in few rounds.
        parents = stepped.select(F.col(node).alias("_pn"), F.col("label").alias("_pl"))
        nxt = (stepped.join(parents, stepped["label"] == parents["_pn"], "left")
               .select(node, F.least("label", F.coalesce("_pl", "label")).alias("label"), "_old")
               .withColumn("_moved", F.col("label") < F.col("_old"))
               .drop("_old"))
        if rounds % checkpoint_every == 0:
            nxt = nxt.checkpoint()
        moved = nxt.filter(F.col("_moved")).limit(1).count()
        labels = nxt.select(node, "label")
        if moved == 0:
            return labels


def customer_identity_clusters(t: Tables) -> DataFrame:
    """Each customer id with the smallest id of its cluster and the cluster
    size, clusters being linked transitively by shared email or phone."""
    nodes = t.customers.select("customer_id")
    labels = connected_components(nodes, identity_links(t))
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select("customer_id", F.col("label").alias("cluster_id"), "cluster_size"))

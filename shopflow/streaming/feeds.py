"""The streaming jobs.

Two patterns carry exactly-once results through restarts:

* Keyed first-arrival (`dropDuplicates` on the key) keeps the set of keys
  seen in the state store (RocksDB, spread over the shuffle partitions), and
  the Parquet file sink commits each micro-batch once through its log.
* `foreachBatch` writes each micro-batch's result to `<sink>/batch_id=N`,
  replacing that folder. A micro-batch replayed after a failure recomputes
  the same rows from the same offsets and state, so it rewrites its own
  folder instead of adding a second copy. Readers combine the folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions import hour_start, line_amount, utc_date
from shopflow.operators.common import distinct_orders
from shopflow.operators.changes import restock_lines
from shopflow.operators.reviews import judge_alone
from shopflow.schema import CANCELLED, DELIVERED, SCHEMAS
from shopflow.sources.tables import Tables, write_version

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_BATCH_SCHEMA = "batch_id"


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large keyed state on disk rather than on the JVM heap, unless the
    session names its own state store."""
    current = spark.conf.get(_PROVIDER, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER, ROCKSDB)


def read_feed(spark: SparkSession, landing: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in `landing`, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def _per_batch(sink: str, build: Callable[[DataFrame, int], DataFrame]):
    def run(batch: DataFrame, batch_id: int) -> None:
        build(batch, batch_id).write.mode("overwrite").parquet(f"{sink.rstrip('/')}/{_BATCH_SCHEMA}={batch_id}")
    return run


def _read_batches(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """All batch folders of a `foreachBatch` sink, with their batch_id."""
    full = f"{schema}, {_BATCH_SCHEMA} bigint"
    return spark.read.schema(full).parquet(sink)


# --- first arrival per key -------------------------------------------------

def event_dedupe_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each status event to `sink` the first time its event_id arrives."""
    _use_rocksdb(spark)
    events = read_feed(spark, landing, "order_events", max_files_per_trigger).dropDuplicates(["event_id"])
    writer = events.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now).start(sink)


def incremental_order_ingest(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each order header to `sink` the first time its order_id arrives."""
    _use_rocksdb(spark)
    orders = read_feed(spark, landing, "customer_orders", max_files_per_trigger).dropDuplicates(["order_id"])
    writer = orders.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now).start(sink)


# --- restocking ledger -----------------------------------------------------

LEDGER_SCHEMA = "order_id bigint, product_id bigint, units bigint"


def restock_stream(t: Tables, landing: str, ledger: str, checkpoint: str, available_now: bool = True,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stock movements for cancellation events, each order restocked once.

    The first cancellation event of an order passes the keyed dedupe; later
    copies and repeats never do, however late. Each micro-batch then sums the
    restockable units per (order, product) of its own orders, if they are
    known to customer_orders and not cancelled there.
    """
    _use_rocksdb(t.spark)
    firsts = (read_feed(t.spark, landing, "order_events", max_files_per_trigger)
              .filter(F.col("status_id") == CANCELLED).select("order_id").dropDuplicates(["order_id"]))

    def build(batch: DataFrame, _batch_id: int) -> DataFrame:
        open_ = t.customer_orders.filter(F.col("status_id") != CANCELLED).select("order_id")
        return (restock_lines(t, batch.join(open_, "order_id", "left_semi"))
                .groupBy("order_id", "product_id").agg(F.sum("quantity").cast("long").alias("units"))
                .filter(F.col("units") > 0))

    writer = firsts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_per_batch(ledger, build))
    return _trigger(writer, available_now).start()


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    return _read_batches(spark, ledger, LEDGER_SCHEMA).select("order_id", "product_id", "units")


# --- order status upserts --------------------------------------------------

STATUS_LOG_SCHEMA = "order_id bigint, status_id int, status_ts timestamp"


def order_status_stream(spark: SparkSession, landing: str, log: str, checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per micro-batch, the latest event (ties to the higher status) of each
    order; `publish_order_status` puts them into the orders table.

    Taking the latest event is idempotent and order-insensitive, so
    redelivered and late events and replayed batches leave the result as it
    would be over the whole feed. A batch reads nothing but its own events.
    """
    events = read_feed(spark, landing, "order_events", max_files_per_trigger)

    def build(batch: DataFrame, _batch_id: int) -> DataFrame:
        best = batch.groupBy("order_id").agg(F.max(F.struct("event_ts", "status_id")).alias("_b"))
        return best.select("order_id", F.col("_b.status_id").alias("status_id"),
                           F.col("_b.event_ts").alias("status_ts"))

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_per_batch(log, build))
    return _trigger(writer, available_now).start()


def publish_order_status(t: Tables, log: str, out: str) -> DataFrame:
    """Upsert the logged statuses into the orders table, once for many batches.

    Writes a new version of the tables below `out`, and beside it
    `order_status`, which also tells when each order took its status. `t` are
    the tables the stream started from; events of unknown orders insert
    nothing. Returns order_status.
    """
    latest = (_read_batches(t.spark, log, STATUS_LOG_SCHEMA).groupBy("order_id")
              .agg(F.max(F.struct("status_ts", "status_id")).alias("_b")))
    status = F.coalesce(F.col("_b.status_id"), F.col("status_id")).alias("status_id")
    place = f"{out.rstrip('/')}/order_status"
    (distinct_orders(t).select("order_id", "status_id").join(latest, "order_id", "left")
     .select("order_id", status, F.col("_b.status_ts").alias("status_ts"))).write.mode("errorifexists").parquet(place)
    orders = t.customer_orders.join(latest, "order_id", "left").select(
        *[status if c == "status_id" else F.col(c) for c in SCHEMAS["customer_orders"].fieldNames()])
    write_version(t, {"customer_orders": orders}, out)
    return t.spark.read.schema(STATUS_LOG_SCHEMA).parquet(place)


# --- hourly gross order value ----------------------------------------------

HOURLY_SCHEMA = "window_start timestamp, n_orders bigint, gross_value decimal(28,2)"


def hourly_revenue_stream(t: Tables, landing: str, sink: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per-hour order count and gross value as order headers arrive.

    Each order_id passes once through a keyed dedupe, whose state lies in
    RocksDB; however late an order arrives and in whatever order the files
    are read, it counts. Each micro-batch stores the partial sums of its new
    orders (`parts`) and then writes the hours of the days it touched anew
    (`windows`, a folder for each day), so the table always has one row for
    each hour and a replayed batch changes nothing.
    """
    _use_rocksdb(t.spark)
    sink = sink.rstrip("/")
    firsts = (read_feed(t.spark, landing, "customer_orders", max_files_per_trigger)
              .dropDuplicates(["order_id"]))

    def build(batch: DataFrame, _batch_id: int) -> DataFrame:
        orders = batch.select("order_id", "order_ts")
        values = (t.order_items.join(orders, "order_id", "left_semi").distinct()
                  .groupBy("order_id").agg(F.sum(line_amount()).alias("_v")))
        return (orders.join(values, "order_id", "left")
                .groupBy(hour_start("order_ts").alias("window_start"))
                .agg(F.count("*").alias("n_orders"),
                     F.coalesce(F.sum("_v"), F.lit(0)).cast("decimal(28,2)").alias("gross_value")))

    add_part = _per_batch(f"{sink}/parts", build)

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.DISK_ONLY)  # read twice; its keyed dedupe should run once
        try:
            add_part(batch, batch_id)
        finally:
            batch.unpersist()
        parts = _read_batches(t.spark, f"{sink}/parts", HOURLY_SCHEMA).withColumn("day", utc_date("window_start"))
        touched = parts.filter(F.col(_BATCH_SCHEMA) == batch_id).select("day").distinct()
        (parts.join(touched, "day", "left_semi").groupBy("day", "window_start")
         .agg(F.sum("n_orders").alias("n_orders"), F.sum("gross_value").cast("decimal(28,2)").alias("gross_value"))
         .repartition("day").write.partitionBy("day").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{sink}/windows"))

    return _trigger(firsts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run), available_now).start()


def read_hourly_revenue(spark: SparkSession, sink: str) -> DataFrame:
    """The windows as they stand."""
    return (spark.read.schema(f"{HOURLY_SCHEMA}, day date").parquet(f"{sink.rstrip('/')}/windows")
            .select("window_start", "n_orders", F.col("gross_value").cast("decimal(18,2)").alias("gross_value")))


# --- overdue orders --------------------------------------------------------

ARRIVED_SCHEMA = "order_id bigint, status_id int, event_ts timestamp, received_at timestamp"
ALERT_SCHEMA = "order_id bigint, deadline timestamp, status_id int"


def overdue_order_stream(t: Tables, landing: str, sink: str, checkpoint: str, days: int = 7, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """One alert for each order not reported delivered or cancelled within `days` of its placement.

    The feed's latest arrival is the clock. Each micro-batch moves it on and
    judges the orders whose deadline it passed, by the events that had arrived
    at the deadline. The clock of earlier batches is stored with their events,
    so a replayed batch judges the same orders again and rewrites its alerts.
    """
    spark, sink = t.spark, sink.rstrip("/")
    events = read_feed(spark, landing, "order_events", max_files_per_trigger)
    columns = ["order_id", "status_id", "event_ts", "received_at"]
    log = _per_batch(f"{sink}/arrived", lambda batch, _: batch.select(*columns))

    def due(batch: DataFrame, batch_id: int) -> DataFrame:
        arrived = _read_batches(spark, f"{sink}/arrived", ARRIVED_SCHEMA).filter(F.col(_BATCH_SCHEMA) <= batch_id)
        clock = arrived.agg(F.max(F.when(F.col(_BATCH_SCHEMA) < batch_id, F.col("received_at"))).alias("before"),
                            F.max("received_at").alias("now"))
        deadline = F.timestamp_micros(F.unix_micros("order_ts") + days * 86_400_000_000)
        passed = (F.col("deadline") < F.col("now")) & (F.col("before").isNull() | (F.col("deadline") >= F.col("before")))
        orders = (distinct_orders(t).select("order_id", deadline.alias("deadline")).join(F.broadcast(clock), passed)
                  .select("order_id", "deadline"))
        known = (orders.join(arrived, "order_id").filter(F.col("received_at") <= F.col("deadline")).groupBy("order_id")
                 .agg(F.max(F.struct("event_ts", "status_id")).alias("_last"), F.max(F.col("status_id").isin(DELIVERED, CANCELLED)).alias("_done")))
        return (orders.join(known, "order_id", "left").filter(~F.coalesce("_done", F.lit(False)))
                .select("order_id", "deadline", F.col("_last.status_id").alias("status_id")))

    alert = _per_batch(f"{sink}/alerts", due)

    def run(batch: DataFrame, batch_id: int) -> None:
        log(batch, batch_id)
        alert(batch, batch_id)

    return _trigger(events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run), available_now).start()


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return _read_batches(spark, f"{sink.rstrip('/')}/alerts", ALERT_SCHEMA).select("order_id", "deadline", "status_id")


# --- review admission ------------------------------------------------------

REVIEW_OUT_SCHEMA = ("review_id bigint, customer_id bigint, product_id bigint, rating int, "
                     "submitted_at timestamp, comment string, outcome string")


def review_stream(load_tables: Callable[[], Tables], landing: str, log: str, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Judge review submissions by rating and delivery as they arrive, each
    micro-batch against freshly loaded tables.

    Whether an id is shared can change with any later submission, so the log
    holds each submission's own outcome and `publish_reviews` settles the ids.
    """
    subs = read_feed(load_tables().spark, landing, "reviews", max_files_per_trigger)

    def build(batch: DataFrame, _batch_id: int) -> DataFrame:
        return judge_alone(load_tables(), batch).select(*SCHEMAS["reviews"].fieldNames(), "outcome")

    writer = subs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_per_batch(log, build))
    return _trigger(writer, available_now).start()


def publish_reviews(spark: SparkSession, log: str, out: str) -> DataFrame:
    """Write the stored reviews (`reviews`) and the outcome of each review_id
    (`outcomes`) below `out`; return the outcomes.

    Submissions equal in every column are redeliveries and count once. An id
    that differing submissions share is duplicate_id and stores no review.
    """
    columns = SCHEMAS["reviews"].fieldNames()
    settled = (_read_batches(spark, log, REVIEW_OUT_SCHEMA)
               .groupBy(*columns).agg(F.min("outcome").alias("outcome"))
               .groupBy("review_id").agg(F.count("*").alias("_n"), F.max(F.struct(*columns, "outcome")).alias("_r"))
               .select("_r", F.when(F.col("_n") > 1, "duplicate_id").otherwise(F.col("_r.outcome")).alias("outcome")))
    out = out.rstrip("/")
    (settled.filter(F.col("outcome") == "accepted").select(*[f"_r.{c}" for c in columns])
     .write.mode("errorifexists").parquet(f"{out}/reviews"))
    settled.select("_r.review_id", "outcome").write.mode("errorifexists").parquet(f"{out}/outcomes")
    return spark.read.schema("review_id bigint, outcome string").parquet(f"{out}/outcomes")

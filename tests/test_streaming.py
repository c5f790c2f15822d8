"""Streams on small made-up feeds: redeliveries, late rows and a restart
give the batch result."""

from __future__ import annotations

import tempfile

from shopflow import streaming
from shopflow.operators import changes
from shopflow.schema import SCHEMAS
from shopflow.sources import load_tables
from tests.tables import event, line, make_tables, order, review


def _land(spark, landing, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(landing)


def _root():
    return tempfile.mkdtemp(prefix="shopflow-stream-")


def test_event_dedupe_across_restart(spark):
    root = _root()
    landing, sink, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    _land(spark, landing, "order_events", [event(1, 1, 1, "2025-01-01 00:00:00"), event(1, 1, 1, "2025-01-01 00:00:00"),
                                           event(2, 1, 2, "2025-01-02 00:00:00")])
    streaming.event_dedupe_stream(spark, landing, sink, ckpt).awaitTermination()
    _land(spark, landing, "order_events", [event(1, 1, 1, "2025-01-01 00:00:00", "2025-01-09 00:00:00"),
                                           event(3, 1, 3, "2025-01-03 00:00:00")])
    streaming.event_dedupe_stream(spark, landing, sink, ckpt).awaitTermination()
    got = sorted(r["event_id"] for r in spark.read.parquet(sink).collect())
    assert got == [1, 2, 3]


def test_restock_ledger_once_per_order(spark):
    t = make_tables(spark, customer_orders=[order(1, 10, status=1), order(2, 10, status=4)],
                    order_items=[line(1, 1, 100, 2, "1.00"), line(1, 2, 100, 3, "1.00"), line(1, 3, 200, 0, "1.00"),
                                 line(2, 1, 100, 7, "1.00")])
    root = _root()
    landing, ledger, ckpt = f"{root}/in", f"{root}/ledger", f"{root}/ckpt"
    first = [event(1, 1, 4, "2025-01-01 00:00:00"), event(2, 2, 4, "2025-01-01 00:00:00")]
    later = [event(1, 1, 4, "2025-01-01 00:00:00", "2025-01-05 00:00:00"), event(9, 1, 4, "2025-01-06 00:00:00")]
    _land(spark, landing, "order_events", first)
    streaming.restock_stream(t, landing, ledger, ckpt).awaitTermination()
    _land(spark, landing, "order_events", later)
    streaming.restock_stream(t, landing, ledger, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in streaming.read_ledger(spark, ledger).collect())
    assert got == [(1, 100, 5)]
    feed = spark.createDataFrame(first + later, SCHEMAS["order_events"])
    batch = changes.cancel_and_restock(t.replace(order_events=feed)).outcomes.collect()
    assert [(r["product_id"], r["restocked_units"]) for r in batch] == [(100, 5)]


def test_status_stream_equals_batch_upsert(spark):
    t = make_tables(spark, customer_orders=[order(1, 10, status=1), order(2, 10, status=2)])
    feed = [event(2, 1, 3, "2025-06-03 00:00:00"), event(1, 1, 2, "2025-06-02 00:00:00", "2025-06-09 00:00:00"),
            event(3, 1, 2, "2025-06-03 00:00:00"), event(4, 77, 3, "2025-06-03 00:00:00")]
    root = _root()
    landing, log, ckpt = f"{root}/in", f"{root}/log", f"{root}/ckpt"
    _land(spark, landing, "order_events", feed[:2])
    streaming.order_status_stream(spark, landing, log, ckpt).awaitTermination()
    _land(spark, landing, "order_events", feed[2:] + feed[:1])
    streaming.order_status_stream(spark, landing, log, ckpt).awaitTermination()
    got = {r["order_id"]: r["status_id"] for r in streaming.publish_order_status(t, log, f"{root}/new").collect()}
    assert {r["order_id"]: r["status_id"] for r in load_tables(spark, f"{root}/new").customer_orders.collect()} == got
    batch = changes.apply_order_events(t.replace(order_events=spark.createDataFrame(feed, SCHEMAS["order_events"])))
    assert got == {r["order_id"]: r["status_id"] for r in batch.outcomes.collect()} == {1: 3, 2: 2}


def test_hourly_revenue_counts_late_rows_once(spark):
    t = make_tables(spark, order_items=[line(1, 1, 100, 2, "1.50"), line(2, 1, 100, 1, "4.00")])
    root = _root()
    landing, sink, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    _land(spark, landing, "customer_orders", [order(1, 10, "2025-01-01 10:15:00"), order(3, 10, "2025-01-05 08:00:00")])
    streaming.hourly_revenue_stream(t, landing, sink, ckpt).awaitTermination()
    _land(spark, landing, "customer_orders", [order(2, 10, "2025-01-01 10:45:00", ingested="2025-01-09 00:00:00"),
                                              order(1, 10, "2025-01-01 10:15:00", ingested="2025-01-09 00:00:00")])
    streaming.hourly_revenue_stream(t, landing, sink, ckpt).awaitTermination()
    got = {r["window_start"].hour: (r["n_orders"], str(r["gross_value"]))
           for r in streaming.read_hourly_revenue(spark, sink).orderBy("window_start").collect()}
    assert got == {10: (2, "7.00"), 8: (1, "0.00")}


def test_review_ids_settle_across_batches(spark):
    """Made-up submissions: one for each outcome, a redelivery and an id that is taken again later."""
    t = make_tables(spark, customer_orders=[order(1, 10), order(2, 20, status=2)],
                    order_items=[line(1, 1, 100, 1, "1.00"), line(2, 1, 100, 1, "1.00")])
    first = [review(1, 10, 100, 5), review(2, 10, 100, 6), review(3, 20, 100, 4), review(4, 10, 100, 3), review(5, 10, 100, None)]
    later = [review(1, 10, 100, 5), review(4, 10, 100, 2), review(6, 10, 200, 4)]
    root = _root()
    for rows in (first, later):
        _land(spark, f"{root}/in", "reviews", rows)
        streaming.review_stream(lambda: t, f"{root}/in", f"{root}/log", f"{root}/ckpt").awaitTermination()
    got = {r["review_id"]: r["outcome"] for r in streaming.publish_reviews(spark, f"{root}/log", f"{root}/out").collect()}
    assert got == {1: "accepted", 2: "invalid_rating", 3: "not_eligible", 4: "duplicate_id", 5: "invalid_rating",
                   6: "not_eligible"}
    assert [r["review_id"] for r in spark.read.parquet(f"{root}/out/reviews").collect()] == [1]

"""Laws of the jobs that write tables, on the smallest regular tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from shopflow.operators import changes
from shopflow.plans import changes as plans
from shopflow.plans import snapshots
from shopflow.schema import TABLE_NAMES
from shopflow.sources import fs, load_tables
from shopflow.sources.snapshot import MARKER, SnapshotError, read_snapshot, write_snapshot


def _target():
    return tempfile.mkdtemp(prefix="shopflow-law-") + "/snap"


def test_snapshot_round_trip_and_refusals(spark, sf0001):
    t = load_tables(spark, sf0001)
    target = _target()
    counts = {r["table_name"]: r["rows_written"] for r in write_snapshot(t, target).collect()}
    assert counts == {n: t[n].count() for n in TABLE_NAMES}
    with pytest.raises(SnapshotError):
        write_snapshot(t, target)
    report = snapshots.restore_snapshot(spark, sf0001, target).collect()
    assert len(report) == 12 and all(r["same_rows"] for r in report)
    unfinished = _target()
    t.products.write.parquet(f"{unfinished}/products")
    with pytest.raises(SnapshotError):
        read_snapshot(spark, unfinished)
    assert fs.exists(spark, f"{target}/{MARKER}")


def test_ingest_splits_every_distinct_row(spark, sf0001):
    out = _target()
    report = {r["table_name"]: r for r in snapshots.ingest_raw_tables(spark, sf0001, out).collect()}
    assert set(report) == set(TABLE_NAMES)
    for name, r in report.items():
        assert r["rows_accepted"] + r["rows_rejected"] == r["rows_distinct"] <= r["rows_read"]
        assert spark.read.parquet(f"{out}/tables/{name}").count() == r["rows_accepted"]
        rejected = spark.read.parquet(f"{out}/quarantine/{name}")
        assert rejected.count() == r["rows_rejected"]
        assert rejected.filter(F.size("reasons") == 0).count() == 0


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_admin_requests_applied_twice_change_nothing_more(spark, sf0001):
    t = load_tables(spark, sf0001)
    first = changes.process_admin_requests(t)
    t1 = t.replace(**first.tables)
    second = changes.process_admin_requests(t1)
    for name, df in second.tables.items():
        assert _same(df, t1[name]), name
    kept = first.tables["customers"].count()
    assert kept == t.customers.count()
    deleted = [r["target_id"] for r in first.outcomes.filter("kind = 'delete_order' AND outcome = 'deleted'").collect()]
    assert first.tables["order_items"].filter(F.col("order_id").isin(deleted)).count() == 0


def test_cancellation_restocks_once(spark, sf0001):
    t = load_tables(spark, sf0001)
    first = changes.cancel_and_restock(t)
    newly = first.extra["order_outcomes"].filter("outcome = 'cancelled'").select("order_id")
    units = (changes.restock_lines(t, newly).agg(F.sum("quantity")).first()[0]) or 0
    assert (first.outcomes.agg(F.sum("restocked_units")).first()[0] or 0) == units
    again = changes.cancel_and_restock(t.replace(**first.tables))
    assert again.outcomes.count() == 0


def test_jobs_run_on_what_other_jobs_wrote(spark, sf0001):
    first, second = _target(), _target()
    assert plans.cancel_and_restock(spark, sf0001, first).count() > 0
    assert plans.cancel_and_restock(spark, first, second).count() == 0
    assert _same(load_tables(spark, second).products, load_tables(spark, sf0001).products)
    assert load_tables(spark, second).customer_orders.count() == load_tables(spark, sf0001).customer_orders.count()
    ingested = _target()
    accepted = {r["table_name"]: r["rows_accepted"] for r in snapshots.ingest_raw_tables(spark, first, ingested).collect()}
    assert load_tables(spark, ingested).reviews.count() == accepted["reviews"]

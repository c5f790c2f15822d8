"""Laws of merged accounts, incremental backups and the nightly update."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopflow.operators.changes import cancel_and_restock, delete_delivered_orders
from shopflow.operators.search import search_index, update_index
from shopflow.operators.versions import applied, changed_entities, difference
from shopflow.plans import changes, customers, sales, snapshots
from shopflow.sources import load_tables
from shopflow.sources.increments import INCREMENT, read_backup
from shopflow.sources.snapshot import SnapshotError
from tests.tables import event, line, make_tables, order, product, ts


def target() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="shopflow-version-"), "out")


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_difference_and_what_it_restores(spark):
    rows = [(i, "x" if i % 3 else None, None) for i in range(20000)]
    before = spark.createDataFrame([*rows, rows[5], rows[5], (None, "n", 1)], "id long, a string, b long")
    after = spark.createDataFrame([*rows[1:9000], (9000, None, None), (9000, "new", 2), *rows[9001:], (None, "n", 1), (None, "n", 1)],
                                  before.schema)
    found = difference(before, after)
    assert {(r["id"], r["a"]): r["_times"] for r in found.collect()} == {
        (0, None): -1, (5, "x"): -2, (9000, "new"): 1, (None, "n"): 1}
    assert same(applied(before, found), after)
    changes = {r["entity_id"]: r["change"] for r in changed_entities(before, after, "id").collect()}
    assert changes == {0: "deleted", 5: "updated", 9000: "updated", None: "updated"}


def test_changed_rows_are_found_without_shuffling_either_version(spark):
    before = spark.range(20000).withColumn("a", F.lit("x"))
    found = difference(before, before.filter("id != 7"))
    assert [(r["id"], r["_times"]) for r in found.collect()] == [(7, -1)]
    for rows in (found, applied(before, found)):
        plan = rows._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_changed_entities_shuffle_each_row_once(spark):
    before = spark.range(20000).withColumn("a", F.lit("x"))
    found = changed_entities(before, before.filter("id != 7"), "id")
    assert [tuple(r) for r in found.collect()] == [(7, "deleted")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.partition("Initial Plan")[2].count("Exchange") == 1


def test_few_requests_meet_the_tables_without_a_shuffle(spark):
    orders = [order(i, i % 7, status=3) for i in range(3000)]
    asked = [(i, ts("2025-01-01 00:00:00"), "delete_order", None, i * 9, None, None, "ops") for i in range(300)]
    events = [event(i, i * 9 + 1, 4, "2025-06-02 00:00:00") for i in range(300)]
    t = make_tables(spark, customer_orders=orders, order_items=[line(i, 1, i % 5, 1, "2.00") for i in range(3000)],
                    admin_requests=asked, order_events=events)
    for rows in (*delete_delivered_orders(t).tables.values(), cancel_and_restock(t).tables["customer_orders"]):
        plan = rows._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_backup_restores_the_latest_version(spark, scale, request):
    path, out = request.getfixturevalue(scale), target()
    report = {r["table_name"]: r for r in snapshots.incremental_backup(spark, path, out=out).collect()}
    assert len(report) == 13 and all(r["same_rows"] for r in report.values())
    assert all(r["rows_stored"] <= r["rows_added"] + r["rows_removed"] for r in report.values())
    assert report["products"]["rows_stored"] == 0 and report["order_events"]["rows_added"] > 0
    assert read_backup(spark, f"{out}/full").order_events.count() == load_tables(spark, path).order_events.count() - report["order_events"]["rows_added"]
    with pytest.raises(SnapshotError):
        read_backup(spark, f"{out}/nothing")
    os.rename(f"{out}/increment/{INCREMENT}", f"{out}/increment/unfinished")
    with pytest.raises(SnapshotError):
        read_backup(spark, f"{out}/increment")


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_merged_accounts_keep_every_row(spark, scale, request):
    path, out = request.getfixturevalue(scale), target()
    merged = customers.merge_duplicate_accounts(spark, path, out)
    before, after = load_tables(spark, path), load_tables(spark, out)
    assert merged.count() > 0
    for name in ("customers", "customer_orders", "reviews", "admin_requests"):
        assert after[name].count() == before[name].count()
        assert after[name].join(merged, "customer_id", "left_semi").isEmpty()
        assert same(after[name].drop("customer_id"), before[name].drop("customer_id"))
    orders = before.customer_orders.join(merged, "customer_id").select("order_id").distinct().count()
    assert merged.agg(F.sum("orders_moved")).first()[0] == orders
    assert customers.merge_duplicate_accounts(spark, out, target()).count() == 0


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_a_second_nightly_update_changes_nothing(spark, scale, request):
    path, first, second = request.getfixturevalue(scale), target(), target()
    found = changes.nightly_database_update(spark, path, first)
    kinds = {(r["table_name"], r["change"]) for r in found.select("table_name", "change").distinct().collect()}
    assert {("customer_orders", "deleted"), ("customer_orders", "updated"), ("reviews", "inserted"), ("customers", "updated")} <= kinds
    assert found.count() == found.select("table_name", "entity_id").distinct().count()
    before, after = load_tables(spark, path), load_tables(spark, first)
    cancelled = before.order_events.filter("status_id = 4").select("order_id").union(
        before.customer_orders.filter("status_id = 4").select("order_id"))
    assert after.customer_orders.join(cancelled, "order_id", "left_semi").filter("status_id != 4").isEmpty()
    deleted = found.filter("table_name = 'customer_orders' and change = 'deleted'").select(F.col("entity_id").alias("order_id"))
    assert after.order_items.join(deleted, "order_id", "left_semi").isEmpty()
    assert changes.nightly_database_update(spark, first, second).count() == 0
    assert same(load_tables(spark, second).inventory, after.inventory)


def test_restocked_units_are_in_the_next_version(spark, sf0001):
    out = target()
    moved = changes.cancel_and_restock(spark, sf0001, out)
    stock = lambda path: sales.stock_position(spark, path).agg(F.sum("quantity_on_hand")).first()[0]
    assert stock(out) - stock(sf0001) == moved.agg(F.sum("restocked_units")).first()[0] > 0
    assert changes.cancel_and_restock(spark, out, target()).count() == 0


def test_old_orders_are_imported_once(spark, odd):
    first, second = target(), target()
    found = changes.import_old_orders(spark, odd, first)
    before, after = load_tables(spark, odd), load_tables(spark, first)
    rejected = spark.read.parquet(f"{first}/rejected_lines").count()
    assert found.agg(F.sum("n_lines") + F.sum("n_rejected")).first()[0] == before.order_feed.distinct().count()
    assert found.agg(F.sum("n_rejected")).first()[0] == rejected > 0
    assert after.customer_orders.count() - before.customer_orders.count() == found.count()
    new = after.customer_orders.filter("channel = 'import'")
    assert new.join(before.customer_orders, "order_id", "left_semi").isEmpty()
    assert new.filter("customer_id is not null").join(after.customers, "customer_id", "left_anti").isEmpty()
    assert changes.import_old_orders(spark, first, second).count() == 0
    for name in ("customers", "customer_orders", "order_items"):
        assert load_tables(spark, second)[name].count() == after[name].count()


def test_an_updated_index_answers_like_a_new_one(spark):
    names = ["Wireless Headphones", "wireless  headset", "Gift card", None, " ", "Kompakt-Küche"]
    old = make_tables(spark, products=[product(i, n) for i, n in enumerate(names)])
    new = make_tables(spark, products=[product(i, n) for i, n in enumerate(["Gift box", *names[1:5], "wired phone", "Giftcard"]) if i != 1])
    index, fresh = target(), target()
    assert (update_index(old, index), update_index(old, index), update_index(new, index), update_index(new, fresh)) == (6, 0, 4, 6)
    terms = ["gift CRAD", "  gift   crad", "wireles", "küche", "", "zz"]
    answers = [sorted(map(tuple, search_index(spark, i, terms, 3).collect())) for i in (index, fresh)]
    assert answers[0] == answers[1] and {a[0] for a in answers[0]} == {"gift CRAD", "  gift   crad", "wireles"}
    assert [a[1:] for a in answers[0] if a[0] == terms[0]] == [a[1:] for a in answers[0] if a[0] == terms[1]]

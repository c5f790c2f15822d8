"""Late orders, blank names, old dates and ranks without shuffle reuse."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopflow import session, streaming
from shopflow.operators import changes
from shopflow.operators.ranking import count_below
from tests.tables import customer, line, make_tables, order, supplier, ts


def test_orders_count_in_whatever_order_files_arrive(spark, tmp_path):
    orders = [order(i, 1, when=f"2025-{1 + i % 12:02d}-01 10:00:00") for i in range(48)]
    t = make_tables(spark, customer_orders=orders, order_items=[line(i, 1, 1, 1, "2.00") for i in range(48)])
    for month in (12, 3, 7, 1, 9, 2, 11, 5, 4, 10, 6, 8):  # newest first, then mixed
        t.customer_orders.filter(F.month("order_ts") == month).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    streaming.hourly_revenue_stream(t, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/state",
                                    max_files_per_trigger=3).awaitTermination()
    rows = streaming.read_hourly_revenue(spark, f"{tmp_path}/out").collect()
    assert len(rows) == 12 and all((r["n_orders"], int(r["gross_value"])) == (4, 8) for r in rows)


def test_a_tab_is_no_supplier_name(spark):
    request = (1, ts("2025-01-01 00:00:00"), "update_supplier", 1, None, None, ("\t\n ", None, None), "ann")
    change = changes.update_suppliers(make_tables(spark, suppliers=[supplier(1)], admin_requests=[request]))
    assert change.tables["suppliers"].first()["supplier_name"] == "Acme"


def test_an_active_row_takes_the_reported_date(spark):
    request = (1, ts("2025-05-05 00:00:00"), "deactivate_customer", None, None, 7, None, "ann")
    t = make_tables(spark, customers=[customer(7, active=True, deactivated=dt.date(2020, 1, 1))], admin_requests=[request])
    change = changes.deactivate_customers(t)
    assert change.tables["customers"].first()["deactivated_on"] == change.outcomes.first()["deactivated_on"] == dt.date(2025, 5, 5)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_do_not_need_shuffle_reuse(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        ranked = count_below(spark.range(300_000).withColumn("v", F.col("id") * 3), "v")
        assert ranked.filter(F.col("n_below") * 3 != F.col("v")).count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_a_work_folder_must_be_named():
    class Nothing:
        conf = property(lambda self: self)
        sparkContext = property(lambda self: self)
        get = staticmethod(lambda key, default: default)
        getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_root(Nothing())

"""Plan shape: no Python evaluation, no Cartesian products, and filters and
projections pushed into the Parquet scans."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import shopflow.plans

# Modules and jobs that write tables while they run.
WRITING = {"changes", "snapshots"}
WRITING_JOBS = {"customer_history_scd2", "upsert_customer_dimension", "enforce_integrity", "admit_reviews"}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def _lazy_jobs():
    for info in pkgutil.iter_modules(shopflow.plans.__path__):
        if info.name in WRITING or info.name == "sqlparts":
            continue
        module = importlib.import_module(f"shopflow.plans.{info.name}")
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "path"]):
                yield pytest.param(fn, id=name)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY = [p for p in _lazy_jobs() if p.id not in {"frequent_itemsets", "association_rules",
                                                  "customer_identity_clusters"} | WRITING_JOBS]


@pytest.mark.parametrize("job", LAZY)
def test_plan_stays_in_the_jvm(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    bad = [f for f in FORBIDDEN if f in text]
    assert not bad, bad


def test_day_filter_reaches_the_scan(spark, sf0001):
    from shopflow.plans import analytics
    text = plan_text(analytics.todays_products_and_suppliers(spark, sf0001))
    assert "PushedFilters: [IsNotNull(order_ts), GreaterThanOrEqual(order_ts" in text


def test_dates_and_statuses_reach_the_scan(spark, sf0001):
    from shopflow.plans import sales
    text = plan_text(sales.low_stock_products(spark, sf0001))
    scan = [line for line in text.splitlines() if "customer_orders" in line and "PushedFilters" in line]
    assert scan and all("GreaterThanOrEqual(order_ts" in line and "EqualTo(status_id,4)" in line for line in scan)


def test_report_reads_only_needed_columns(spark, sf0001):
    from shopflow.plans import sales
    text = plan_text(sales.channel_country_sales(spark, sf0001))
    orders_scan = [line for line in text.splitlines() if "customer_orders" in line and "ReadSchema" in line]
    assert orders_scan and all("ingested_at" not in line for line in orders_scan)
    items_scan = [line for line in text.splitlines() if "order_items" in line and "PushedFilters" in line]
    assert items_scan
    for pushed in ("IsNotNull(product_id)", "GreaterThanOrEqual(quantity,1)", "IsNotNull(unit_price)"):
        assert all(pushed in line for line in items_scan)


def test_only_lookups_are_hinted(spark, sf0001):
    from shopflow.plans import analytics
    df = analytics.order_history_view(spark, sf0001, view_name=None)
    logical = df._jdf.queryExecution().analyzed().toString()
    assert logical.count("ResolvedHint (strategy=broadcast)") == 3

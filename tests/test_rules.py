"""Edge cases and laws of the operators, on small hand-made tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopflow.functions import age_years
from shopflow.operators import analytics, changes, customers, integrity, reviews, sales
from shopflow.operators.integrity import check, enforce, foreign, not_null, unique
from tests.tables import customer, event, line, make_tables, order, product, review, supplier, ts


def test_age_on_birthdays_and_leap_days(spark):
    rows = [(dt.date(1960, 8, 1), dt.date(2001, 8, 1)), (dt.date(1960, 8, 2), dt.date(2001, 8, 1)),
            (None, dt.date(2001, 8, 1)), (dt.date(1960, 2, 29), dt.date(2001, 2, 28)),
            (dt.date(1960, 2, 29), dt.date(2001, 3, 1)), (dt.date(1984, 2, 29), dt.date(2025, 3, 1)),
            (dt.date(1984, 2, 29), dt.date(2025, 2, 28)), (dt.date(2030, 1, 1), dt.date(2026, 1, 1))]
    df = spark.createDataFrame(rows, "dob date, as_of date")
    got = [r[0] for r in df.select(age_years("dob", F.col("as_of"))).collect()]
    assert got == [41, 40, None, 40, 41, 41, 40, None]


def test_line_and_order_totals(spark):
    t = make_tables(spark,
                    customer_orders=[order(1, 10), order(2, 10)],
                    order_items=[line(1, 1, 100, 3, "0.10"), line(1, 2, 101, 2, "19.99"),
                                 line(1, 2, 101, 2, "19.99")])
    totals = {r["order_id"]: (r["n_lines"], r["order_total"]) for r in analytics.order_totals(t).collect()}
    assert totals == {1: (2, Decimal("40.28")), 2: (0, Decimal("0.00"))}
    lines = sorted(r["line_total"] for r in analytics.order_line_totals(t).collect())
    assert lines == [Decimal("0.30"), Decimal("39.98")]


def test_search_is_literal_and_case_insensitive(spark):
    t = make_tables(spark, products=[product(1, "50% off"), product(2, "500 off"), product(3, None),
                                     product(4, "BIG 50% OFF sale")])
    assert sorted(r["product_id"] for r in analytics.search_products(t, "50%").collect()) == [1, 4]
    assert sorted(r["product_id"] for r in analytics.search_products(t, "").collect()) == [1, 2, 4]


def test_delivered_category_count_counts_orders_once(spark):
    t = make_tables(spark, products=[product(1, cat=2), product(2, cat=2), product(3, cat=5)],
                    customer_orders=[order(1, 10, status=3), order(2, 10, status=1)],
                    order_items=[line(1, 1, 1, 1, "1.00"), line(1, 2, 2, 1, "1.00"), line(2, 1, 1, 1, "1.00")])
    assert analytics.count_orders(t).collect()[0]["order_count"] == 1
    empty = make_tables(spark)
    assert [r["order_count"] for r in analytics.count_orders(empty).collect()] == [0]


def test_older_buyers_listed_once_and_age_forty_left_out(spark):
    t = make_tables(spark,
                    customers=[customer(10, dob=dt.date(1985, 1, 2)), customer(11, dob=dt.date(1984, 1, 1)),
                               customer(12, dob=None)],
                    products=[product(1, cat=1)],
                    customer_orders=[order(1, 10), order(2, 11), order(3, 11, status=4), order(4, 12)],
                    order_items=[line(1, 1, 1, 1, "1.00"), line(2, 1, 1, 1, "1.00"), line(3, 1, 1, 1, "1.00"),
                                 line(4, 1, 1, 1, "1.00")])
    got = analytics.older_category_buyers(t, as_of="2026-01-01").collect()
    assert [(r["customer_id"], r["age"]) for r in got] == [(11, 42)]


def test_latest_customer_row_ties_go_to_web(spark):
    t = make_tables(spark, customers=[customer(10, "store", "2025-01-01 00:00:00", "Store Name"),
                                      customer(10, "web", "2025-01-01 00:00:00", "Web Name"),
                                      customer(10, "callcenter", "2024-01-01 00:00:00", "Old")])
    row = customers.consolidate_customers(t).collect()[0]
    assert (row["full_name"], row["source_system"], row["n_sources"]) == ("Web Name", "web", 3)


def test_enforce_lists_every_reason_once(spark):
    t = make_tables(spark, suppliers=[supplier(1)],
                    products=[product(1, price="0.01"), product(2, price="0"), product(3, price="-1"),
                              product(4, price=None), product(5, cat=99, sup=7, price="0"),
                              product(5, price="1"), product(6, cat=None, sup=None)])
    got = {(r["product_id"], tuple(r["reasons"])) for r in integrity.enforce_integrity(t).collect()}
    assert got == {(1, ()), (2, ("price_not_positive",)), (3, ("price_not_positive",)), (4, ("price_missing",)),
                   (5, ("duplicate_key", "price_not_positive", "unknown_category", "unknown_supplier")),
                   (5, ("duplicate_key",)), (6, ())}
    accepted, rejected = enforce(t.products, [not_null("p", "price"), check("pos", F.col("price") > 0),
                                              unique("k", "product_id"),
                                              foreign("s", ("supplier_id",), t.suppliers)])
    assert accepted.count() + rejected.count() == t.products.count()


def test_ratings_and_prices_checks(spark):
    t = make_tables(spark, reviews=[review(1, 10, 1, 0), review(2, 10, 1, 1), review(3, 10, 1, 5),
                                    review(4, 10, 1, 6), review(5, 10, 1, None)],
                    products=[product(1, price="0.01"), product(2, price="0"), product(3, price="-1"),
                              product(4, price=None)])
    assert sorted(r["review_id"] for r in integrity.invalid_ratings(t).collect()) == [1, 4]
    assert sorted(r["product_id"] for r in integrity.invalid_prices(t).collect()) == [2, 3]


def test_orphans_ignore_null_keys(spark):
    t = make_tables(spark, customers=[customer(10)], products=[product(1, sup=None)],
                    customer_orders=[order(1, 10), order(2, 99)],
                    order_items=[line(1, 1, None, 1, "1.00"), line(1, 2, 5, 1, "1.00"), line(1, 3, 5, 1, "1.00")])
    got = {(r["link"], r["orphan_value"], r["n_rows"]) for r in integrity.orphan_rows(t).collect()}
    assert ("order_items.product_id", 5, 2) in got and ("customer_orders.customer_id", 99, 1) in got
    assert not any(r[0] == "products.supplier_id" for r in got)


def test_review_eligibility_and_admission(spark):
    t = make_tables(spark,
                    customer_orders=[order(1, 10, status=3), order(2, 10, status=3), order(3, 11, status=1)],
                    order_items=[line(1, 1, 100, 1, "1.00"), line(2, 1, 100, 1, "1.00"), line(3, 1, 101, 1, "1.00")],
                    reviews=[review(1, 10, 100, 5), review(2, 11, 101, 4), review(3, 12, 100, 4),
                             review(4, 10, 100, 9), review(5, 10, 100, 3), review(5, 10, 100, 2)])
    elig = {(r["customer_id"], r["product_id"]): r["is_eligible"] for r in analytics.review_eligibility(t).collect()}
    assert elig == {(10, 100): True, (11, 101): False, (12, 100): False}
    outcomes, stored = reviews.admit_reviews(t)
    got = dict((r["review_id"], r["outcome"]) for r in outcomes.collect())
    assert got == {1: "accepted", 2: "not_eligible", 3: "not_eligible", 4: "invalid_rating", 5: "duplicate_id"}
    again, stored2 = reviews.admit_reviews(t, stored.filter(F.col("review_id") == 1), stored)
    assert [r["outcome"] for r in again.collect()] == ["duplicate_id"]
    assert stored2.count() == stored.count() == 1


def test_supplier_updates_are_safe_and_idempotent(spark):
    reqs = [(1, ts("2025-01-01 00:00:00"), "update_supplier", 1, None, None, (None, "new@example.com", None), "ops"),
            (2, ts("2025-01-02 00:00:00"), "update_supplier", 1, None, None, ("  ", None, None), "ops"),
            (3, ts("2025-01-03 00:00:00"), "update_supplier", 2, None, None, ("  ", None, "9"), "ops"),
            (4, ts("2025-01-04 00:00:00"), "update_supplier", 3, None, None, ("X", None, None), "ops"),
            (5, ts("2025-01-05 00:00:00"), "update_supplier", 1, None, None, ("Acme Ltd", None, None), "ops")]
    t = make_tables(spark, suppliers=[supplier(1), supplier(2, "Beta")], admin_requests=reqs)
    change = changes.update_suppliers(t)
    got = {r["supplier_id"]: tuple(r)[1:] for r in change.outcomes.collect()}
    assert got[1] == ("updated", "Acme Ltd", "new@example.com", "123")
    assert got[2] == ("invalid", "Beta", "acme@example.com", "123")
    assert got[3] == ("not_found", None, None, None)
    new = change.tables["suppliers"]
    assert new.count() == 2
    again = changes.update_suppliers(t.replace(suppliers=new)).tables["suppliers"]
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, new.collect()))


def _delete_req(rid, oid):
    return (rid, ts("2025-01-01 00:00:00"), "delete_order", None, oid, None, None, "ops")


def test_delete_only_delivered_and_twice_changes_nothing(spark):
    t = make_tables(spark, customer_orders=[order(1, 10, status=3), order(2, 10, status=1)],
                    order_items=[line(1, 1, 100, 1, "1.00"), line(1, 1, 100, 1, "1.00"), line(2, 1, 100, 1, "1.00")],
                    admin_requests=[_delete_req(1, 1), _delete_req(2, 2), _delete_req(3, 3)])
    change = changes.delete_delivered_orders(t)
    got = {r["order_id"]: (r["outcome"], r["lines_deleted"]) for r in change.outcomes.collect()}
    assert got == {1: ("deleted", 2), 2: ("not_delivered", 0), 3: ("not_found", 0)}
    t2 = t.replace(**change.tables)
    assert [r["order_id"] for r in t2.order_items.collect()] == [2]
    again = changes.delete_delivered_orders(t2)
    assert {r["order_id"]: r["outcome"] for r in again.outcomes.collect()}[1] == "not_found"


def test_cancel_restocks_once_and_creates_missing_stock(spark):
    t = make_tables(spark,
                    customer_orders=[order(1, 10, status=1), order(2, 10, status=2), order(3, 10, status=4)],
                    order_items=[line(1, 1, 100, 2, "1.00"), line(2, 1, 100, 3, "1.00"), line(2, 2, 200, 4, "1.00"),
                                 line(3, 1, 100, 9, "1.00"), line(1, 2, 100, 0, "1.00")],
                    inventory=[(100, 1, 10, ts("2025-01-01 00:00:00"))],
                    order_events=[event(1, 1, 4, "2025-06-02 00:00:00"), event(2, 2, 4, "2025-06-02 00:00:00"),
                                  event(3, 2, 4, "2025-06-02 00:00:00"), event(4, 3, 4, "2025-06-02 00:00:00"),
                                  event(5, 99, 4, "2025-06-02 00:00:00")])
    change = changes.cancel_and_restock(t)
    got = {r["product_id"]: (r["stock_before"], r["restocked_units"], r["stock_after"])
           for r in change.outcomes.collect()}
    assert got == {100: (10, 5, 15), 200: (0, 4, 4)}
    outcomes = {r["order_id"]: r["outcome"] for r in change.extra["order_outcomes"].collect()}
    assert outcomes == {1: "cancelled", 2: "cancelled", 3: "already_cancelled", 99: "not_found"}
    again = changes.cancel_and_restock(t.replace(**change.tables))
    assert again.outcomes.count() == 0


def test_deactivation_keeps_rows_and_first_date(spark):
    reqs = [(1, ts("2025-03-01 10:00:00"), "deactivate_customer", None, None, 10, None, "ops"),
            (2, ts("2025-02-01 10:00:00"), "deactivate_customer", None, None, 10, None, "ops"),
            (3, ts("2025-02-01 10:00:00"), "deactivate_customer", None, None, 11, None, "ops"),
            (4, ts("2025-02-01 10:00:00"), "deactivate_customer", None, None, 12, None, "ops")]
    t = make_tables(spark, customers=[customer(10), customer(10, "store"),
                                      customer(11, active=False, deactivated=dt.date(2024, 5, 5))],
                    customer_orders=[order(1, 10)], admin_requests=reqs)
    change = changes.deactivate_customers(t)
    got = {r["customer_id"]: tuple(r)[1:] for r in change.outcomes.collect()}
    assert got == {10: ("deactivated", False, dt.date(2025, 2, 1)),
                   11: ("already_inactive", False, dt.date(2024, 5, 5)), 12: ("not_found", None, None)}
    new = change.tables["customers"]
    assert new.count() == 3
    again = changes.deactivate_customers(t.replace(customers=new))
    assert {r["customer_id"]: r["outcome"] for r in again.outcomes.collect()}[10] == "already_inactive"


def test_status_upsert_latest_event_wins_whatever_arrival(spark):
    t = make_tables(spark, customer_orders=[order(1, 10, status=1), order(2, 10, status=2)],
                    order_events=[event(2, 1, 3, "2025-06-03 00:00:00", "2025-06-03 00:00:00"),
                                  event(1, 1, 2, "2025-06-02 00:00:00", "2025-06-09 00:00:00"),
                                  event(3, 1, 4, "2025-06-03 00:00:00"), event(3, 1, 4, "2025-06-03 00:00:00"),
                                  event(4, 77, 3, "2025-06-03 00:00:00")])
    change = changes.apply_order_events(t)
    got = {r["order_id"]: (r["old_status_id"], r["status_id"], r["changed"]) for r in change.outcomes.collect()}
    assert got == {1: (1, 4, True), 2: (2, 2, False)}
    assert [r["order_id"] for r in change.extra["unknown_events"].collect()] == [77]


def test_running_spend_and_gaps_cross_day_chunks(spark):
    t = make_tables(spark,
                    customer_orders=[order(1, 10, "2025-01-01 10:00:00"), order(2, 10, "2025-01-01 12:00:00"),
                                     order(3, 10, "2025-01-03 09:00:00"), order(4, 10, "2025-01-03 09:00:00", status=4),
                                     order(5, 11, "2025-01-02 00:00:00")],
                    order_items=[line(1, 1, 100, 1, "1.00"), line(2, 1, 100, 2, "1.00"), line(3, 1, 100, 3, "1.00"),
                                 line(4, 1, 100, 5, "1.00")])
    spend = {r["order_id"]: (r["order_number"], r["cumulative_spend"])
             for r in sales.running_customer_spend(t).collect()}
    assert spend == {1: (1, Decimal("1.00")), 2: (2, Decimal("3.00")), 3: (3, Decimal("6.00")),
                     5: (1, Decimal("0.00"))}
    gaps = {r["order_id"]: (r["prev_order_id"], r["gap_seconds"]) for r in sales.order_gaps(t).collect()}
    assert gaps == {2: (1, 7200), 3: (2, 162000), 4: (3, 0)}


def test_scd2_versions_chain(spark):
    t = make_tables(spark, customers=[customer(10, "web", "2025-01-01 00:00:00", "A"),
                                      customer(10, "store", "2025-01-01 00:00:00", "A"),
                                      customer(10, "web", "2025-02-01 00:00:00", "B"),
                                      customer(10, "web", "2025-03-01 00:00:00", "A")])
    rows = sorted(customers.customer_history_scd2(t).collect(), key=lambda r: r["version"])
    assert [(r["version"], r["full_name"], r["is_current"]) for r in rows] == [(1, "A", False), (2, "B", False),
                                                                              (3, "A", True)]
    assert rows[0]["valid_to"] == rows[1]["valid_from"] and rows[2]["valid_to"] is None


def test_identity_clusters_are_transitive(spark):
    t = make_tables(spark, customers=[customer(1, email="a@x.com"), customer(2, email=" A@X.com ", phone="555-1234"),
                                      customer(3, phone="5551234"), customer(4, phone="12"),
                                      customer(5, email=""), customer(6, email="b@x.com"), customer(7, email="b@x.com")])
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in customers.customer_identity_clusters(t).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 2), 7: (6, 2)}


def test_consolidate_extracts_with_different_columns(spark):
    from shopflow.operators.common import consolidate
    web = spark.createDataFrame([(1, "2025-01-01", "a@x.com", "web"), (2, "2025-01-01", "b@x.com", "web")],
                                "id long, updated string, email string, src string")
    store = spark.createDataFrame([(1, "2025-02-01", "555", "store")], "id long, updated string, phone string, src string")
    got = {r["id"]: (r["src"], r["email"], r["phone"])
           for r in consolidate([web, store], ["id"], [F.col("updated")]).collect()}
    assert got == {1: ("store", None, "555"), 2: ("web", "b@x.com", None)}


def test_sql_functions_match_column_functions(spark):
    from shopflow.functions.sql import register_sql_functions
    register_sql_functions(spark)
    row = spark.sql("""SELECT age_years(DATE'1960-02-29', DATE'2001-02-28') AS a,
                              age_years(DATE'1960-02-29', DATE'2001-03-01') AS b,
                              age_years(NULL, DATE'2001-03-01') AS c,
                              line_total(3, CAST(0.10 AS DECIMAL(12,2))) AS d,
                              utc_date(TIMESTAMP'2025-12-31 23:59:59') AS e,
                              normalized_email('  A@X.com ') AS f, normalized_phone('555-12') AS g""").first()
    assert (row.a, row.b, row.c, str(row.d), row.f, row.g) == (40, 41, None, "0.30", "a@x.com", None)
    plan = spark.sql("SELECT age_years(DATE'1960-02-29', DATE'2001-02-28')")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan

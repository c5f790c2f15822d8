"""Basket jobs and approximate aggregates against brute-force answers."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import pytest

from shopflow.plans import baskets
from tests.oracle import duck

OPEN_BASKETS = """
WITH o AS (SELECT DISTINCT order_id FROM customer_orders WHERE status_id <> 4),
b AS (SELECT DISTINCT i.order_id, i.product_id FROM order_items i JOIN o USING (order_id)
      WHERE i.product_id IS NOT NULL AND i.quantity >= 1)
SELECT o.order_id, list(b.product_id) FILTER (WHERE b.product_id IS NOT NULL) AS items
FROM o LEFT JOIN b USING (order_id) GROUP BY o.order_id
"""


def brute_itemsets(path: str, min_share: float):
    rows = duck(path).sql(OPEN_BASKETS).fetchall()
    sets = [frozenset(items or []) for _, items in rows]
    n = len(sets)
    need = math.ceil(min_share * n)
    result: dict = {}
    size, frequent = 1, None
    while True:
        level: Counter = Counter()
        for s in sets:
            items = sorted(s if frequent is None else {i for i in s if frozenset([i]) in result})
            for c in itertools.combinations(items, size):
                c = frozenset(c)
                if frequent is None or all(c - {i} in frequent for i in c):
                    level[c] += 1
        frequent = {k: v for k, v in level.items() if v >= need}
        if not frequent:
            return result, n
        result.update(frequent)
        size += 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_frequent_itemsets_match_apriori(spark, which, request):
    path = request.getfixturevalue(which)
    expected, _ = brute_itemsets(path, 0.005)
    got = {frozenset(r["items"]): (r["size"], r["n_orders"])
           for r in baskets.frequent_itemsets(spark, path).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == (len(k), v)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_association_rules_match_itemsets(spark, which, request):
    path = request.getfixturevalue(which)
    sets, n = brute_itemsets(path, 0.005)
    expected = {}
    for k, v in sets.items():
        if len(k) < 2:
            continue
        for c in k:
            a = k - {c}
            conf = v / sets[a]
            if conf >= 0.3:
                expected[(tuple(sorted(a)), c)] = (v, conf, conf / (sets[frozenset([c])] / n))
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["n_orders"], r["confidence"], r["lift"])
           for r in baskets.association_rules(spark, path).collect()}
    assert got.keys() == expected.keys()
    for k, (v, conf, lift) in expected.items():
        assert got[k][0] == v
        assert math.isclose(got[k][1], conf, rel_tol=1e-9)
        assert math.isclose(got[k][2], lift, rel_tol=1e-9)


def test_daily_distinct_within_ten_percent(spark, sf001):
    exact = dict(duck(sf001).sql(
        "SELECT CAST(order_ts AT TIME ZONE 'UTC' AS DATE), count(DISTINCT customer_id) "
        "FROM customer_orders GROUP BY 1").fetchall())
    got = {r["order_date"]: r["est_customers"] for r in baskets.approx_daily_distinct_customers(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.1 * exact[d] for d in exact)


def test_order_value_quantiles_within_rank_error(spark, sf001):
    values = duck(sf001).sql("""
        WITH o AS (SELECT DISTINCT * FROM customer_orders WHERE status_id <> 4),
        l AS (SELECT DISTINCT * FROM order_items),
        v AS (SELECT order_id, sum(quantity * unit_price) AS v FROM l
              WHERE quantity IS NOT NULL AND unit_price IS NOT NULL GROUP BY order_id)
        SELECT CAST(date_trunc('month', o.order_ts AT TIME ZONE 'UTC') AS DATE), CAST(coalesce(v.v, 0) AS DOUBLE)
        FROM o LEFT JOIN v USING (order_id)""").fetchall()
    by_month: dict = {}
    for m, v in values:
        by_month.setdefault(m, []).append(v)
    got = baskets.approx_order_total_quantiles(spark, sf001).collect()
    assert {r["month"] for r in got} == by_month.keys()
    for r in got:
        vals = sorted(by_month[r["month"]])
        n = len(vals)
        assert r["n_orders"] == n
        for q, est in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == est]
            nearest = min(abs(k - q * n) for k in range(1, n + 1))  # in a short month no rank may be near enough
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, nearest) + 1e-9


def test_top_products_bounds(spark, sf001):
    counts = dict(duck(sf001).sql("""
        WITH o AS (SELECT DISTINCT order_id FROM customer_orders WHERE status_id <> 4)
        SELECT product_id, count(*) FROM (SELECT DISTINCT i.* FROM order_items i JOIN o USING (order_id)
                                           WHERE i.product_id IS NOT NULL AND i.quantity >= 1) GROUP BY 1""").fetchall())
    total = sum(counts.values())
    got = {r["product_id"]: r["est_lines"] for r in baskets.approx_top_products(spark, sf001).collect()}
    assert len(got) <= 100
    assert all(p in got for p, c in counts.items() if c > 0.01 * total)
    assert all(abs(est - counts[p]) <= 0.002 * total for p, est in got.items())
    assert all(counts[p] > 0.002 * total for p in got)

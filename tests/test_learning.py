"""Learned jobs meet their quality bars against simple baselines on
held-out data."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from itertools import islice

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shopflow.operators import learning
from shopflow.plans import learning as jobs
from shopflow.sources import load_tables


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_forecast_beats_weekly_naive(spark, which, request):
    path = request.getfixturevalue(which)
    t = load_tables(spark, path)
    actual = {(r["category_name"], r["day"]): r["units"] for r in
              learning.daily_category_units(t, dt.date(2025, 12, 11), dt.date(2025, 12, 31)).collect()}
    got = jobs.demand_forecast(spark, path).collect()
    cats = {r["category_name"] for r in t.product_category.collect()}
    days = [dt.date(2025, 12, 18) + dt.timedelta(days=i) for i in range(14)]
    assert {(r["category_name"], r["day"]) for r in got} == {(c, d) for c in cats for d in days}
    assert all(r["forecast_units"] >= 0 for r in got)
    err = sum(abs(r["forecast_units"] - actual[(r["category_name"], r["day"])]) for r in got)
    naive = sum(abs(actual[(c, d - dt.timedelta(days=7))] - actual[(c, d)]) for c in cats for d in days)
    assert err <= naive


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_churn_auc_beats_recency(spark, which, request):
    path = request.getfixturevalue(which)
    t = load_tables(spark, path)
    cut = dt.date(2025, 10, 1)
    feats = learning.churn_features(t, cut).select("customer_id", "recency")
    active = learning.churn_labels(t, cut, dt.date(2026, 1, 1))
    labels = (feats.join(active, "customer_id", "left")
              .select("customer_id", "recency", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0).alias("label")))
    scores = jobs.churn_prediction(spark, path)
    assert scores.count() == labels.count()
    joined = labels.join(scores, "customer_id")
    ev = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="label", metricName="areaUnderROC")
    model_auc = ev.evaluate(joined.withColumn("s", F.col("churn_score")))
    base_auc = ev.evaluate(joined.withColumn("s", F.col("recency").cast("double")))
    assert model_auc >= base_auc
    assert joined.filter((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rating_rmse_beats_product_mean(spark, which, request):
    from shopflow.operators.reviews import admitted_reviews
    path = request.getfixturevalue(which)
    t = load_tables(spark, path)
    lab = admitted_reviews(t).select("review_id", "product_id", "rating", "submitted_at").collect()
    cut = dt.datetime(2025, 7, 1)
    train = [r for r in lab if r["submitted_at"] < cut]
    test = {r["review_id"]: r for r in lab if r["submitted_at"] >= cut}
    mu = sum(r["rating"] for r in train) / len(train)
    by_p: dict = {}
    for r in train:
        by_p.setdefault(r["product_id"], []).append(r["rating"])
    base = {k: sum(v) / len(v) for k, v in by_p.items()}
    got = {r["review_id"]: r["predicted_rating"] for r in jobs.rating_prediction(spark, path).collect()}
    assert got.keys() == test.keys()
    assert all(1 <= v <= 5 for v in got.values())
    rmse = math.sqrt(sum((got[i] - r["rating"]) ** 2 for i, r in test.items()) / len(test))
    rmse_base = math.sqrt(sum((base.get(r["product_id"], mu) - r["rating"]) ** 2 for r in test.values()) / len(test))
    assert rmse <= rmse_base


def test_segments_cover_every_buyer(spark, sf001):
    got = jobs.customer_segments(spark, sf001)
    assert got.select("customer_id").distinct().count() == got.count()
    rows = [(r["segment"], *(math.log1p(float(r[c])) for c in ("recency_days", "frequency", "monetary"))) for r in got.collect()]
    assert {r[0] for r in rows} == set(range(5))
    for i in (1, 3):  # segments explain most of what sets customers apart
        mean = sum(r[i] for r in rows) / len(rows)
        parts = [[r[i] for r in rows if r[0] == s] for s in range(5)]
        within = sum((x - sum(p) / len(p)) ** 2 for p in parts for x in p)
        assert within < 0.6 * sum((r[i] - mean) ** 2 for r in rows)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_recommendations_beat_popularity(spark, which, request):
    path = request.getfixturevalue(which)
    t = load_tables(spark, path)
    train, held = learning.holdout_split(learning.purchases(t))
    recs = jobs.product_recommendations(spark, path)
    n_train_customers = train.select("customer_id").distinct().count()
    assert recs.select("customer_id").distinct().count() == n_train_customers
    assert recs.groupBy("customer_id").agg(F.countDistinct("product_id").alias("n")).filter("n <> 10").count() == 0
    assert recs.join(train, ["customer_id", "product_id"]).count() == 0
    bought, last, mine = {}, {}, {}
    for pairs, rows in ((bought, train), (last, held), (mine, recs)):
        for r in rows.select("customer_id", "product_id").collect():
            pairs.setdefault(r["customer_id"], set()).add(r["product_id"])
    buyers = Counter(p for products in bought.values() for p in products)
    known = {r["product_id"] for r in t.products.select("product_id").collect()}
    popular = sorted(known, key=lambda p: (-buyers[p], p))
    plain = {c: set(islice((p for p in popular if p not in products), 10)) for c, products in bought.items()}
    hits = [sum(bool(last[c] & picks.get(c, set())) for c in last) for picks in (mine, plain)]
    assert hits[0] >= hits[1]

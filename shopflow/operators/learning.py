"""Learned scores and forecasts, trained and applied as Spark jobs.

Features are aggregates computed with the DataFrame API; models come from
Spark ML (logistic regression, k-means) or are closed-form aggregates
(least-squares trends, shrunk rating biases), so training and scoring scale
with the cluster like any other job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import utc_date, utc_day_start
from shopflow.operators.common import by_order, money, open_orders, orders_where, product_categories, zero_money
from shopflow.operators.ranking import count_below, top_k_per_group
from shopflow.operators.reviews import admitted_reviews
from shopflow.schema import CANCELLED
from shopflow.session import checkpoint_root
from shopflow.operators.sales import orders_with_value
from shopflow.sources.tables import Tables


# --- demand forecast ---------------------------------------------------------

def daily_category_units(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """Units sold per (category_name, day) for every category and every day
    from `start` to `end`, 0 on days without sales."""
    lines = by_order(t, t.order_items.filter(F.col("product_id").isNotNull() & (F.col("quantity") >= 1)))
    orders = orders_where(t, (F.col("status_id") != CANCELLED) & (F.col("order_ts") >= utc_day_start(start))
                          & (F.col("order_ts") < utc_day_start(end + dt.timedelta(days=1)))
                          ).select("order_id", utc_date("order_ts").alias("day"))
    sold = (lines.join(orders, "order_id").distinct()
            .groupBy("day", "product_id").agg(F.sum("quantity").alias("units"))
            .join(product_categories(t), "product_id")
            .groupBy("category_name", "day").agg(F.sum("units").alias("units")))
    grid = t.product_category.select(
        "category_name", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    return (grid.join(sold, ["category_name", "day"], "left")
            .select("category_name", "day", F.coalesce("units", F.lit(0)).cast("double").alias("units")))


def demand_forecast(t: Tables, train_end: str = "2025-12-17", horizon: int = 14,
                    half_life_days: float = 21.0) -> DataFrame:
    """Daily units per category for the `horizon` days after `train_end`.

    A least-squares line per category over all days from the first order on,
    a day's weight halving with every `half_life_days` of age, extrapolated
    and floored at 0. The fit is five sums per category.
    """
    end = dt.date.fromisoformat(train_end)
    first = t.customer_orders.agg(F.min(utc_date("order_ts"))).first()[0]
    start = min(first or end, end)
    x, w = F.datediff("day", F.lit(end)).cast("double"), F.col("w")
    hist = daily_category_units(t, start, end).withColumn("x", x).withColumn("w", F.pow(F.lit(2.0), x / half_life_days))
    fit = (hist.groupBy("category_name")
           .agg(F.sum(w).alias("n"), F.sum(w * F.col("x")).alias("sx"), F.sum(w * F.col("units")).alias("sy"),
                F.sum(w * F.col("x") * F.col("units")).alias("sxy"), F.sum(w * F.col("x") * F.col("x")).alias("sxx")))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn("icpt", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    days = F.sequence(F.lit(end + dt.timedelta(days=1)), F.lit(end + dt.timedelta(days=horizon)))
    future = fit.select("category_name", "slope", "icpt", F.explode(days).alias("day"))
    return future.select("category_name", "day",
                         F.greatest(F.lit(0.0), F.col("icpt") + F.col("slope") * x).alias("forecast_units"))


# --- churn -------------------------------------------------------------------

_CHURN_FEATURES = ["recency", "log_frequency", "log_monetary", "tenure", "recent_90", "recent_30", "gap_mean"]


def churn_features(t: Tables, cutoff: dt.date) -> DataFrame:
    """Per customer with an open order before `cutoff`: features from orders
    before it only."""
    cut = utc_day_start(cutoff)
    orders = orders_with_value(t, open_orders(t).filter(F.col("order_ts") < cut))
    days_before = (F.unix_micros(cut) - F.unix_micros("order_ts")) / F.lit(86_400_000_000.0)
    per = (orders.withColumn("_age", days_before)
           .groupBy("customer_id")
           .agg(F.min("_age").alias("recency"), F.max("_age").alias("tenure"), F.count("*").alias("_n"),
                F.sum("order_value").alias("_m"),
                F.count(F.when(F.col("_age") <= 90, 1)).alias("recent_90"),
                F.count(F.when(F.col("_age") <= 30, 1)).alias("recent_30")))
    return per.select(
        "customer_id", "recency", "tenure", "recent_90", "recent_30",
        F.log1p("_n").alias("log_frequency"), F.log1p(F.col("_m").cast("double")).alias("log_monetary"),
        ((F.col("tenure") - F.col("recency")) / F.greatest(F.col("_n") - 1, F.lit(1))).alias("gap_mean"))


def churn_labels(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """customer_id with label 1.0 when no open order falls in [start, end)."""
    later = (open_orders(t).filter((F.col("order_ts") >= utc_day_start(start)) & (F.col("order_ts") < utc_day_start(end)))
             .select("customer_id").distinct().withColumn("_active", F.lit(True)))
    return later


def churn_prediction(t: Tables, cutoff: str = "2025-10-01", horizon_days: int = 92) -> DataFrame:
    """Likelihood of no open order in the quarter after `cutoff`.

    A logistic regression is trained on the same features one quarter
    earlier, labelled by the quarter that ends at `cutoff`, so neither
    training nor scoring reads a row from `cutoff` on.
    """
    cut = dt.date.fromisoformat(cutoff)
    train_cut = cut - dt.timedelta(days=horizon_days)
    checkpoint_root(t.spark)
    active = churn_labels(t, train_cut, cut)
    train = (churn_features(t, train_cut).join(active, "customer_id", "left")
             .withColumn("label", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0)).drop("_active")
             .checkpoint())  # the fit reads it many times
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=_CHURN_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(churn_features(t, cut))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_score"))


# --- rating prediction ---------------------------------------------------------

def rating_prediction(t: Tables, split: str = "2025-07-01", product_shrink: float = 5.0,
                      customer_shrink: float = 10.0) -> DataFrame:
    """Predicted rating per test review: the training mean plus shrunk
    product and customer biases, clipped to 1-5.

    Biases are sums and counts per product and per customer, divided with a
    pseudo-count so that a product or customer with few training reviews
    stays close to the mean.
    """
    cut = utc_day_start(split)
    checkpoint_root(t.spark)
    labelled = admitted_reviews(t).select("review_id", "customer_id", "product_id", "rating", "submitted_at").checkpoint()
    train = labelled.filter(F.col("submitted_at") < cut)
    test = labelled.filter(F.col("submitted_at") >= cut)
    # Fitting the global mean is one aggregate; its single value seeds the biases.
    mu = train.agg(F.avg("rating")).first()[0]
    mu = F.lit(3.0 if mu is None else float(mu))
    b_p = (train.groupBy("product_id").agg(F.sum(F.col("rating") - mu).alias("_s"), F.count("*").alias("_n"))
           .select("product_id", (F.col("_s") / (F.col("_n") + product_shrink)).alias("b_p")))
    b_u = (train.join(b_p, "product_id")
           .groupBy("customer_id")
           .agg(F.sum(F.col("rating") - mu - F.col("b_p")).alias("_s"), F.count("*").alias("_n"))
           .select("customer_id", (F.col("_s") / (F.col("_n") + customer_shrink)).alias("b_u")))
    pred = (test.join(b_p, "product_id", "left").join(b_u, "customer_id", "left")
            .select("review_id", (mu + F.coalesce("b_p", F.lit(0.0)) + F.coalesce("b_u", F.lit(0.0))).alias("_r")))
    return pred.select("review_id", F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("_r"))).alias("predicted_rating"))


# --- segments -----------------------------------------------------------------

def customer_segments(t: Tables, k: int = 5, as_of: str = "2026-01-01", seed: int = 7) -> DataFrame:
    """Behavioural segments: k-means over standardized log recency,
    frequency and spend of each customer's open orders."""
    checkpoint_root(t.spark)
    orders = orders_with_value(t, open_orders(t))
    per = (orders.groupBy("customer_id")
           .agg(F.max("order_ts").alias("_last"), F.count("*").alias("frequency"),
                money(F.sum("order_value")).alias("monetary"))
           .withColumn("recency_days", F.datediff(F.lit(dt.date.fromisoformat(as_of)), utc_date("_last")).cast("int"))
           .withColumn("monetary", F.coalesce("monetary", zero_money()))
           .withColumn("_r", F.log1p("recency_days")).withColumn("_f", F.log1p("frequency"))
           .withColumn("_m", F.log1p(F.col("monetary").cast("double"))).checkpoint())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(per)
    return (model.transform(per)
            .select("customer_id", F.col("segment").cast("int"), "recency_days", "frequency", "monetary"))



# --- recommendations -----------------------------------------------------------

def purchases(t: Tables) -> DataFrame:
    """(customer_id, product_id, order_id, order_ts) of open orders' lines
    with a product and quantity 1 or more."""
    lines = (t.order_items.filter(F.col("product_id").isNotNull() & (F.col("quantity") >= 1))
             .select("order_id", "product_id"))
    orders = open_orders(t).select("order_id", "customer_id", "order_ts")
    return lines.join(orders, "order_id").distinct()


def _tag_last_order(bought: DataFrame) -> DataFrame:
    """`bought` with `_held`: the row belongs to the customer's last order
    (greatest order_ts, ties to the greatest order_id) and the customer has
    two or more orders."""
    per_order = bought.select("customer_id", "order_id", "order_ts").distinct()
    last = (per_order.groupBy("customer_id")
            .agg(F.max(F.struct("order_ts", "order_id")).alias("_last"), F.count("*").alias("_n"))
            .select("customer_id", F.col("_last.order_id").alias("_last_id"), "_n"))
    return (bought.join(last, "customer_id")
            .withColumn("_held", (F.col("_n") >= 2) & (F.col("order_id") == F.col("_last_id")))
            .drop("_last_id", "_n"))


def holdout_split(bought: DataFrame, with_orders: bool = False) -> tuple[DataFrame, DataFrame]:
    """(train, held_out), holding out each customer's last order when they
    have two or more. train is (customer_id, product_id, last_ts), or the
    remaining purchase rows with `with_orders`; held_out is (customer_id,
    product_id)."""
    tagged = _tag_last_order(bought)
    train = tagged.filter(~F.col("_held")).drop("_held")
    if not with_orders:
        train = train.groupBy("customer_id", "product_id").agg(F.max("order_ts").alias("last_ts"))
    held = tagged.filter(F.col("_held")).select("customer_id", "product_id").distinct()
    return train, held


def hit_rate(recs: DataFrame, held: DataFrame) -> float:
    """Share of held-out customers with a held-out product among their recommendations."""
    hits = recs.join(held, ["customer_id", "product_id"]).select("customer_id").distinct().count()
    total = held.select("customer_id").distinct().count()
    return hits / total if total else 0.0


def recommend(t: Tables, train: DataFrame, k: int = 10, pool: int | None = None,
              half_life_days: float | None = None, affinity: float = 0.0) -> DataFrame:
    """Top-k products per customer, none among the customer's `train` pairs.

    `train` holds (customer_id, product_id, last_ts): a purchased pair and
    its latest order time. A product's popularity counts the pairs holding
    it, each weighted by 2^(-age / half_life_days) where age is the time
    before the latest purchase of all (no weighting without a half-life),
    times (1 + affinity x the customer's share of purchases in its
    category).

    Candidates are the customer's `k + pool + n_bought` most popular
    products, joined by popularity rank, so at least `k + pool` unbought
    products always remain and the candidate rows grow linearly with the
    purchases. Ranking by popularity alone needs no extra pool: its top k
    unbought products are always among the first `k + n_bought`.
    """
    if pool is None:
        pool = 50 if affinity else 0
    catalog = t.products.select("product_id", "category_id").distinct()
    if half_life_days:
        newest = train.agg(F.max("last_ts").alias("_t"))
        end = newest.first()["_t"]
        age = (F.unix_micros(F.lit(end)) - F.unix_micros("last_ts")) / F.lit(86_400_000_000.0)
        weight = F.pow(F.lit(2.0), -age / F.lit(float(half_life_days)))
    else:
        weight = F.lit(1.0)
    pop = (train.groupBy("product_id").agg(F.sum(weight).alias("pop"))
           .join(catalog.select("product_id"), "product_id", "right")
           .withColumn("pop", F.coalesce("pop", F.lit(0.0))))
    order_key = F.struct(F.negative("pop").alias("p"), F.col("product_id").alias("i"))
    ranks = (count_below(pop.select(order_key.alias("_key")), "_key")
             .select(F.col("_key.i").alias("product_id"), (F.col("n_below") + 1).alias("rank")))
    ranked = ranks.join(pop, "product_id").join(catalog, "product_id", "left")
    pairs = train.select("customer_id", "product_id")
    n_bought = pairs.groupBy("customer_id").agg(F.count("*").alias("_nb"))
    wanted = _rank_rows(n_bought.select("customer_id", (F.col("_nb") + k + pool).alias("_want")))
    cand = wanted.join(ranked, "rank").join(pairs, ["customer_id", "product_id"], "left_anti")
    if affinity:
        shares = (pairs.join(catalog, "product_id", "left").groupBy("customer_id", "category_id")
                  .agg(F.count("*").alias("_c"))
                  .join(n_bought, "customer_id")
                  .select("customer_id", "category_id", (F.col("_c") / F.col("_nb")).alias("_share")))
        cand = (cand.join(shares, ["customer_id", "category_id"], "left")
                .withColumn("pop", F.col("pop") * (F.lit(1.0) + F.lit(affinity) * F.coalesce("_share", F.lit(0.0)))))
    top = top_k_per_group(cand, ["customer_id"], [F.desc("pop"), F.asc("rank")], k, rank_col="_pos",
                          salt_of=["product_id"])
    return top.select("customer_id", F.col("_pos").cast("int").alias("rank"), "product_id")


def _rank_rows(wants: DataFrame, block: int = 4096) -> DataFrame:
    """(customer_id, rank) for rank 1.._want of every customer.

    Ranks are made in blocks: one row per block first, shuffled by
    (customer, block), then expanded, so a customer who wants very many
    ranks is spread over many tasks.
    """
    blocks = (wants.select("customer_id", "_want",
                           F.explode(F.sequence(F.lit(0), F.floor((F.col("_want") - 1) / block).cast("int")))
                           .alias("_blk"))
              .repartition("customer_id", "_blk"))
    lo = F.col("_blk") * block + 1
    hi = F.least(F.col("_want"), (F.col("_blk") + 1) * block)
    return blocks.select("customer_id", F.explode(F.sequence(lo.cast("long"), hi.cast("long"))).alias("rank"))


HALF_LIFE_GRID = (None, 90.0)


def choose_half_life(t: Tables, bought: DataFrame, grid=HALF_LIFE_GRID, k: int = 10) -> float | None:
    """The popularity half-life with the best hit rate when each customer's
    second-to-last order is held out of the training purchases; None (plain
    counts) wins ties."""
    train_rows, _ = holdout_split(bought, with_orders=True)
    fit, val = holdout_split(train_rows)
    fit, val = fit.checkpoint(), val.checkpoint()
    best, best_rate = None, -1.0
    for h in grid:
        rate = hit_rate(recommend(t, fit, k, half_life_days=h), val)
        if rate > best_rate:
            best, best_rate = h, rate
    return best


def product_recommendations(t: Tables, k: int = 10, half_life_days: float | None = None,
                            tune: bool = False) -> DataFrame:
    """Ten products per customer with training purchases, learned from all
    customers' purchases with each customer's last order held out.

    `tune` picks the half-life of popularity on held-out orders, at the price
    of two more runs.
    """
    # Written once to the checkpoint folder: validation and the final fit
    # both read the purchases instead of re-joining lines and orders.
    checkpoint_root(t.spark)
    bought = purchases(t).checkpoint()
    train = holdout_split(bought)[0].checkpoint()
    if tune and half_life_days is None:
        half_life_days = choose_half_life(t, bought, k=k)
    return recommend(t, train, k, half_life_days=half_life_days)

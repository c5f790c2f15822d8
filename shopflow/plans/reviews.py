"""Jobs for verified reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import reviews as ops
from shopflow.schema import SCHEMAS
from shopflow.session import new_work_path
from shopflow.sources import load_tables

_JUDGED = """
subs AS (SELECT DISTINCT * FROM reviews),
shared AS (SELECT review_id FROM subs GROUP BY review_id HAVING count(*) > 1),
bought AS (SELECT DISTINCT o.customer_id, i.product_id FROM customer_orders o JOIN order_items i USING (order_id)
           WHERE o.status_id = 3),
judged AS (
  SELECT s.*, CASE WHEN s.review_id IN (SELECT review_id FROM shared) THEN 'duplicate_id'
                   WHEN s.rating IS NULL OR s.rating < 1 OR s.rating > 5 THEN 'invalid_rating'
                   WHEN b.customer_id IS NULL THEN 'not_eligible' ELSE 'accepted' END AS outcome
  FROM subs s LEFT JOIN bought b USING (customer_id, product_id))"""


def admit_reviews(spark: SparkSession, path: str, stored: str | None = None,
                  out: str | None = None) -> DataFrame:
    """Outcome per submitted review_id: only authentic, validly rated reviews
    are accepted.

    `stored` names a folder of reviews admitted earlier (none by default).
    The new stored reviews (earlier ones plus the accepted submissions) and
    the outcomes are written below `out` (or a fresh folder).
    """
    t = load_tables(spark, path)
    earlier = spark.read.schema(SCHEMAS["reviews"]).parquet(stored) if stored else None
    outcomes, new_stored = ops.admit_reviews(t, stored=earlier)
    root = (out or new_work_path(spark, "admit_reviews")).rstrip("/")
    new_stored.write.mode("errorifexists").parquet(f"{root}/reviews")
    outcomes.write.mode("errorifexists").parquet(f"{root}/outcomes")
    return spark.read.parquet(f"{root}/outcomes")


ADMIT_REVIEWS_SQL = f"""
WITH {_JUDGED.strip()}
SELECT DISTINCT review_id, outcome FROM judged
"""


def product_rating_summary(spark: SparkSession, path: str) -> DataFrame:
    """Number, mean and low count of admitted ratings per product."""
    return ops.product_rating_summary(load_tables(spark, path))


PRODUCT_RATING_SUMMARY_SQL = f"""
WITH {_JUDGED.strip()}
SELECT product_id, count(*) AS n_reviews, avg(rating) AS avg_rating, count(*) FILTER (WHERE rating <= 2) AS n_low
FROM judged WHERE outcome = 'accepted' GROUP BY product_id
"""


def unverified_review_share(spark: SparkSession, path: str) -> DataFrame:
    """Share of each product's review submissions not backed by a delivery."""
    return ops.unverified_review_share(load_tables(spark, path))


UNVERIFIED_REVIEW_SHARE_SQL = """
WITH subs AS (SELECT DISTINCT review_id, customer_id, product_id FROM reviews),
bought AS (SELECT DISTINCT o.customer_id, i.product_id FROM customer_orders o JOIN order_items i USING (order_id)
           WHERE o.status_id = 3)
SELECT s.product_id, count(*) AS n_submissions, count(*) FILTER (WHERE b.customer_id IS NULL) AS n_unverified,
       (count(*) FILTER (WHERE b.customer_id IS NULL)) / count(*) AS unverified_share
FROM subs s LEFT JOIN bought b USING (customer_id, product_id) GROUP BY s.product_id
"""

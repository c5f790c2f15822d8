"""Jobs for forecasts, churn scores, rating predictions and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import learning as ops
from shopflow.sources import load_tables


def demand_forecast(spark: SparkSession, path: str, train_end: str = "2025-12-17") -> DataFrame:
    """Daily units per category for the two weeks after `train_end`."""
    return ops.demand_forecast(load_tables(spark, path), train_end)


def churn_prediction(spark: SparkSession, path: str, cutoff: str = "2025-10-01") -> DataFrame:
    """Likelihood per customer of not ordering in the quarter after `cutoff`."""
    return ops.churn_prediction(load_tables(spark, path), cutoff)


def rating_prediction(spark: SparkSession, path: str, split: str = "2025-07-01") -> DataFrame:
    """Predicted ratings of verified reviews submitted from `split` on."""
    return ops.rating_prediction(load_tables(spark, path), split)


def customer_segments(spark: SparkSession, path: str, k: int = 5) -> DataFrame:
    """Behavioural customer segments from recency, frequency and spend."""
    return ops.customer_segments(load_tables(spark, path), k)


def product_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Ten not yet bought products per customer."""
    return ops.product_recommendations(load_tables(spark, path))

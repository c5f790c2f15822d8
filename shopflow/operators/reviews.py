"""Verified reviews: only a customer with a delivered order of a product may
review it, with a rating from 1 to 5."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow import session
from shopflow.operators.common import delivered_pairs
from shopflow.schema import SCHEMAS
from shopflow.sources.tables import Tables


def empty_reviews(t: Tables) -> DataFrame:
    return t.spark.createDataFrame([], SCHEMAS["reviews"])


def judge_alone(t: Tables, submissions: DataFrame) -> DataFrame:
    """Distinct submissions with `outcome`, the first that applies of
    invalid_rating, not_eligible and accepted, whatever else holds their id."""
    subs = submissions.distinct()
    eligible = delivered_pairs(t, submissions).withColumn("_eligible", F.lit(True))
    rating_ok = F.col("rating").isNotNull() & F.col("rating").between(1, 5)
    outcome = (F.when(~rating_ok, "invalid_rating").when(F.col("_eligible").isNull(), "not_eligible")
               .otherwise("accepted"))
    return (subs.join(eligible, ["customer_id", "product_id"], "left")
            .withColumn("outcome", outcome).drop("_eligible"))


def judge_reviews(t: Tables, submissions: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Distinct submissions with `outcome`: duplicate_id where the id is stored
    already or shared by differing submissions, else what `judge_alone` says.

    Returns one row per distinct submission row; every row of an id has the
    same outcome.
    """
    taken = (submissions.distinct().groupBy("review_id").agg(F.count("*").alias("_variants"))
             .filter(F.col("_variants") > 1).select("review_id"))
    if stored is not None:
        taken = taken.union(stored.select("review_id")).distinct()
    return (judge_alone(t, submissions).join(taken.withColumn("_taken", F.lit(True)), "review_id", "left")
            .withColumn("outcome", F.when(F.col("_taken"), "duplicate_id").otherwise(F.col("outcome"))).drop("_taken"))


def admit_reviews(t: Tables, submissions: DataFrame | None = None,
                  stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(outcomes, new stored reviews): one outcome per distinct review_id,
    and the stored reviews with the accepted submissions appended once."""
    if submissions is None:
        submissions = t.reviews
    judged = session.stored(judge_reviews(t, submissions, stored), "judged_reviews")  # both results read it
    outcomes = judged.select("review_id", "outcome").distinct()
    accepted = judged.filter(F.col("outcome") == "accepted").select(*SCHEMAS["reviews"].fieldNames())
    base = stored if stored is not None else empty_reviews(t)
    return outcomes, base.unionByName(accepted)


def admitted_reviews(t: Tables) -> DataFrame:
    """The reviews that would be accepted from the current submissions."""
    return judge_reviews(t, t.reviews).filter(F.col("outcome") == "accepted")


def product_rating_summary(t: Tables) -> DataFrame:
    return (admitted_reviews(t).groupBy("product_id")
            .agg(F.count("*").alias("n_reviews"), F.avg("rating").alias("avg_rating"),
                 F.count(F.when(F.col("rating") <= 2, 1)).alias("n_low")))


def unverified_review_share(t: Tables) -> DataFrame:
    subs = t.reviews.select("review_id", "customer_id", "product_id").distinct()
    bought = delivered_pairs(t, subs).withColumn("_v", F.lit(True))
    return (subs.join(bought, ["customer_id", "product_id"], "left")
            .groupBy("product_id")
            .agg(F.count("*").alias("n_submissions"), F.count(F.when(F.col("_v").isNull(), 1)).alias("n_unverified"))
            .withColumn("unverified_share", F.col("n_unverified") / F.col("n_submissions")))

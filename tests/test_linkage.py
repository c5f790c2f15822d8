"""Links between old and present customers, judged by emails that the linkage never sees."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shopflow.operators.linkage import compared_pairs, learn_odds, link_people
from shopflow.sources import load_tables


@pytest.fixture(scope="module")
def judged(spark, sf001):
    t = load_tables(spark, sf001)
    email = F.lower(F.trim("email")).alias("email")
    owners = t.customers.select(email, "customer_id").filter("email <> ''").groupBy("email").agg(
        F.count_distinct("customer_id").alias("n"), F.min("customer_id").alias("true_id")).filter("n = 1")
    truth = t.order_feed.select("customer_no", F.lower(F.trim("customer_email")).alias("email")).filter(
        "customer_no is not null").distinct().join(owners, "email").groupBy("customer_no").agg(F.min("true_id").alias("true_id"))
    return t, {r.customer_no: r.true_id for r in truth.collect()}


def links(feed, customers):
    rows = link_people(feed, customers).collect()
    assert len({r.customer_no for r in rows}) == len(rows)
    assert all(0 <= r.probability <= 1 for r in rows)
    return {r.customer_no: r.customer_id for r in rows}


def test_finds_the_people_known_by_email(judged):
    t, truth = judged
    found = links(t.order_feed.drop("customer_email"), t.customers.drop("email", "phone"))
    linked = [n for n in truth if n in found]
    right = sum(found[n] == truth[n] for n in linked)
    assert len(truth) >= 100
    assert right >= 0.9 * len(truth)
    assert right >= 0.95 * len(linked)


def test_people_who_are_gone_are_not_linked_to_others(judged):
    t, truth = judged
    others = t.customers.filter(~F.col("customer_id").isin(list(set(truth.values()))))
    found = links(t.order_feed, others)
    assert sum(n in found for n in truth) <= 0.1 * len(truth)


def test_case_blanks_and_repeats_do_not_matter(judged):
    t, _ = judged
    changed = t.order_feed.union(t.order_feed.limit(500)).withColumn("customer_name", F.concat(F.lit("  "), F.upper("customer_name")))
    assert links(changed, t.customers) == links(t.order_feed, t.customers)


def test_records_meet_despite_one_error(spark):
    # Names made up for the test.
    old = spark.createDataFrame([("doe jane", None), ("jnae doe", None), ("jame doe", None), ("xxne doe", date(1990, 1, 2)), ("max roe", None)],
                                "name string, birth date")
    present = spark.createDataFrame([("jane doe", date(1990, 1, 2))], "name string, birth date")
    met = {r.old_name: (r.name_level, r.birth_level) for r in compared_pairs(old, present).collect()}
    assert met == {"doe jane": (0, 3), "jnae doe": (2, 3), "jame doe": (1, 3), "xxne doe": (2, 0)}


def test_without_pairs_nothing_is_linked(spark):
    assert learn_odds([]) == {}
    feed = spark.createDataFrame([(1, None, None)], "customer_no long, customer_name string, customer_birth_date date")
    people = spark.createDataFrame([(1, "Jane Doe", None)], "customer_id long, full_name string, date_of_birth date")
    assert links(feed, people) == {}

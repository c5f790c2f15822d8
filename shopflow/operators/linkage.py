"""People of a previous shop system found among present customers by name and birth date.

No key ties the two together, so records meet under keys that survive an error:
the name with any one letter left out, and the birth date with one word of the
name. How much an agreement is worth isn't set but learned from the pairs that
meet, by expectation maximisation over their few patterns of agreement.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME_LEVELS = 4
BIRTH_LEVELS = 3
UNKNOWN = BIRTH_LEVELS


def _people(rows: DataFrame, number: str, name: str, birth: str) -> DataFrame:
    """Distinct number, name (lower-case, single blanks) and birth of the rows that have a number and a name."""
    plain = F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))
    return rows.select(number, plain.alias("name"), F.col(birth).alias("birth")).filter(f"{number} is not null and name <> ''").distinct()


def _turned(name: str) -> Column:
    """The name with its first word last."""
    return F.regexp_replace(name, r"^(\S+) (.+)$", "$2 $1")


def _shortened(name: Column) -> Column:
    """Hashes of the name and of the name without each one of its letters."""
    return F.transform(F.sequence(F.lit(0), F.length(name)),
                       lambda i: F.xxhash64(F.concat(name.substr(F.lit(1), i - 1), name.substr(i + 1, F.length(name)))))


def _keys(spellings: list[Column]) -> Column:
    """Hashes under which records with these spellings of one name are looked for."""
    born = F.when(F.col("birth").isNotNull(), F.transform(F.split("name", " "), lambda word: F.xxhash64("birth", word)))
    return F.array_distinct(F.concat(*map(_shortened, spellings), F.coalesce(born, F.array().cast("array<bigint>"))))


def compared_pairs(old: DataFrame, present: DataFrame) -> DataFrame:
    """Pairs of different (name, birth) that share a key, with their levels of agreement, 0 for equal."""
    left = old.select("name", "birth").distinct().select(F.col("name").alias("old_name"), F.col("birth").alias("old_birth"),
                                                         F.explode(_keys([F.col("name"), _turned("name")])).alias("key"))
    right = present.select("name", "birth").distinct().select("name", "birth", F.explode(_keys([F.col("name")])).alias("key"))
    errors = F.least(F.levenshtein("old_name", "name"), F.levenshtein(_turned("old_name"), F.col("name")), F.lit(NAME_LEVELS - 1))
    days = F.abs(F.datediff("old_birth", "birth"))
    birth = F.when(days.isNull(), UNKNOWN).when(days == 0, 0).when(days <= 31, 1).otherwise(2)
    return left.join(right, "key").drop("key").distinct().withColumn("name_level", errors).withColumn("birth_level", birth)


def learn_odds(patterns: list[tuple[int, int, int]], passes: int = 200) -> dict[tuple[int, int], float]:
    """Odds that a pair is one person, by (name level, birth level), from (name level, birth level, pairs).

    Two kinds of pairs are assumed, in which names and birth dates agree
    independently. An unknown birth date says nothing.
    """
    if not patterns:
        return {}
    name, birth, pairs = np.array(sorted(patterns), dtype=np.int64).T
    known = birth != UNKNOWN
    share = 0.5
    same = [np.array([0.8, 0.1, 0.06, 0.04]), np.array([0.9, 0.05, 0.05])]
    other = [np.array([0.02, 0.08, 0.2, 0.7]), np.array([0.1, 0.1, 0.8])]

    def odds() -> np.ndarray:
        ratio = share / (1 - share) * same[0][name] / other[0][name]
        at = np.where(known, birth, 0)
        return ratio * np.where(known, same[1][at] / other[1][at], 1.0)

    for _ in range(passes):
        likely = odds() / (1 + odds())
        for weights, chances in ((likely * pairs, same), (pairs - likely * pairs, other)):
            chances[0] = np.bincount(name, weights, NAME_LEVELS) + 0.5
            chances[1] = np.bincount(birth[known], weights[known], BIRTH_LEVELS) + 0.5
            chances[0] /= chances[0].sum()
            chances[1] /= chances[1].sum()
        share = (likely @ pairs + 0.5) / (pairs.sum() + 1)
    return {(int(n), int(b)): float(o) for n, b, o in zip(name, birth, odds())}


def link_people(feed: DataFrame, customers: DataFrame, least: float = 0.5) -> DataFrame:
    """customer_no, customer_id and probability of the old customers judged to be present ones.

    All candidates of an old customer share the chance, so one of several people
    with the same name and birth date is hardly ever linked. Links below `least`
    are left out. Records without a name can't be linked.
    """
    old = _people(feed, "customer_no", "customer_name", "customer_birth_date").checkpoint()
    present = _people(customers, "customer_id", "full_name", "date_of_birth").checkpoint()
    pairs = compared_pairs(old, present).checkpoint()
    levels = ["name_level", "birth_level"]
    odds = learn_odds([tuple(r) for r in pairs.groupBy(*levels).count().collect()])
    rated = F.lit(None).cast("double")
    for (name, birth), value in odds.items():
        rated = F.when((F.col("name_level") == name) & (F.col("birth_level") == birth), value).otherwise(rated)
    scored = pairs.withColumn("odds", rated).drop(*levels)
    old = old.select("customer_no", F.col("name").alias("old_name"), F.col("birth").alias("old_birth"))
    candidates = (scored.join(old, scored.old_name.eqNullSafe(old.old_name) & scored.old_birth.eqNullSafe(old.old_birth))
                  .select("customer_no", "name", "birth", "odds"))
    candidates = (candidates.join(present, candidates.name.eqNullSafe(present.name) & candidates.birth.eqNullSafe(present.birth))
                  .groupBy("customer_no", "customer_id").agg(F.max("odds").alias("odds")))
    best = F.max(F.struct("odds", (-F.col("customer_id")).alias("id"))).alias("best")
    return (candidates.groupBy("customer_no").agg(best, F.sum("odds").alias("all"))
            .select("customer_no", (-F.col("best.id")).alias("customer_id"), (F.col("best.odds") / (1 + F.col("all"))).alias("probability"))
            .filter(F.col("probability") >= least))

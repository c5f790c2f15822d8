"""What differs between two versions of a table: entities, ranges of keys and rows.

Ranges of keys are compared by digests first, so rows are only looked at where
something changed. Everything counts repeated rows and treats nulls as equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.session import stored

#: Keys per range. Ids are given in order, so what changes together lies in few ranges.
RANGE = 4096


def row_hash(df: DataFrame) -> Column:
    """A hash of the whole row that also tells which values are null."""
    return F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])


def _differing(before: DataFrame, after: DataFrame, key: Column) -> DataFrame:
    """_key, _before and _after (numbers of rows) of every key whose rows differ.

    Rows are counted and their hashes added up for both versions at once, those of
    `before` with a minus, so each row is shuffled at most once and nothing is joined.
    """
    def hashes(df: DataFrame, sign: int) -> DataFrame:
        return df.select(key.alias("_key"), F.lit(sign).alias("_sign"),
                         (row_hash(df).cast("decimal(20,0)") * sign).alias("_hash"))

    return (hashes(before, -1).union(hashes(after, 1)).groupBy("_key")
            .agg(F.count(F.when(F.col("_sign") < 0, 1)).alias("_before"), F.count(F.when(F.col("_sign") > 0, 1)).alias("_after"),
                 F.sum("_hash").alias("_hashes"))
            .filter((F.col("_before") != F.col("_after")) | (F.col("_hashes") != 0)).drop("_hashes"))


def changed_entities(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """entity_id and change (inserted, deleted or updated) of every key whose rows differ."""
    change = F.when(F.col("_before") == 0, "inserted").when(F.col("_after") == 0, "deleted").otherwise("updated")
    return _differing(before, after, F.col(key)).select(F.col("_key").cast("long").alias("entity_id"), change.alias("change"))


def key_range(df: DataFrame) -> Column:
    """The range of the row's key: its first column, or for other than whole numbers its hash."""
    key = df.columns[0]
    return F.floor((F.col(key) if df.schema[0].dataType.typeName() in ("long", "integer") else F.xxhash64(key)) / RANGE)


def difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of which one version holds more than the other, with `_times`: how many more `after` has.

    The changed ranges are few and stored first, so neither version is shuffled to find its rows in them.
    """
    ranges = stored(_differing(before, after, key_range(before)).select("_key"), "changed_ranges")

    def changed(df: DataFrame, times: int) -> DataFrame:
        return (df.withColumn("_range", key_range(df)).join(ranges, F.col("_range").eqNullSafe(F.col("_key")), "left_semi")
                .drop("_range").withColumn("_n", F.lit(times)))

    return (changed(after, 1).unionByName(changed(before, -1)).groupBy(*before.columns)
            .agg(F.sum("_n").alias("_times")).filter("_times != 0"))


def applied(before: DataFrame, difference_: DataFrame) -> DataFrame:
    """The later version, from the earlier one and the difference. Rows in ranges without changes are passed through."""
    ranges = stored(difference_.select(key_range(before).alias("_key")).distinct(), "changed_ranges")
    at = before.withColumn("_range", key_range(before))
    same = F.col("_range").eqNullSafe(F.col("_key"))
    touched = at.join(ranges, same, "left_semi").drop("_range").withColumn("_times", F.lit(1).cast("long"))
    merged = (touched.unionByName(difference_).groupBy(*before.columns).agg(F.sum("_times").cast("int").alias("_times"))
              .filter("_times > 0").select(*before.columns, F.explode(F.array_repeat(F.lit(0), F.col("_times"))).alias("_")).drop("_"))
    return at.join(ranges, same, "left_anti").drop("_range").unionByName(merged)

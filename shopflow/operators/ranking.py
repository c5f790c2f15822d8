"""Order statistics that stay distributed when one group or value is huge.

Spark's plain answers to these questions put a whole group in one task: a
window partitioned by customer gathers the guest-checkout account's orders
together, and a global rank sorts in a single partition. The helpers here
split the work so no task sees more than a bounded slice:

* `running_totals` computes prefix sums and row numbers per key inside small
  ordered chunks (for example a key's orders of one day) and adds the totals
  of the key's earlier chunks, found from one summary row per chunk.
* `count_below` finds, for every distinct value, how many rows hold a
  strictly smaller value: duplicate values collapse first, the distinct values
  are range-partitioned, and per-partition offsets come from a table with one
  row per partition.
* `top_k_per_group` keeps the first k rows per group in two rounds, first
  per (group, salt) and then per group over at most k rows per salt.
* `group_quantile_disc` finds the value at a given rank per group by counting
  values per coarse bin, locating the bin that holds the rank, and ranking
  only the values inside that bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import checkpoint_root


def _cols(names):
    return [F.col(n) if isinstance(n, str) else n for n in names]


def running_totals(df: DataFrame, keys: list[str], order: list[str], chunk: Column,
                   value: str, number_col: str, total_col: str) -> DataFrame:
    """Per key, in `order`: row number and running sum of `value`.

    `chunk` must never decrease along `order` within a key. Returns `df` with
    `number_col` (from 1) and `total_col` (sum up to and including the row).
    """
    base = df.withColumn("_chunk", chunk)
    w_local = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    local = (base.withColumn("_n", F.row_number().over(w_local))
             .withColumn("_s", F.sum(value).over(w_local.rowsBetween(Window.unboundedPreceding, 0))))
    chunks = base.groupBy(*keys, "_chunk").agg(F.count("*").alias("_cn"), F.sum(value).alias("_cs"))
    w_prev = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(*keys, "_chunk",
                            F.coalesce(F.sum("_cn").over(w_prev), F.lit(0)).alias("_on"),
                            F.sum("_cs").over(w_prev).alias("_os"))
    out = local.join(offsets, [*keys, "_chunk"])
    return (out.withColumn(number_col, (F.col("_n") + F.col("_on")).cast("int"))
            .withColumn(total_col, F.col("_s") + F.coalesce(F.col("_os"), F.lit(0)))
            .drop("_chunk", "_n", "_s", "_on", "_os"))


def previous_in_order(df: DataFrame, keys: list[str], order: list[str], chunk: Column,
                      carry: list[str], prefix: str = "prev_") -> DataFrame:
    """Per key, the `carry` columns of the row before each row in `order`.

    Within a chunk this is a lag; the first row of a chunk takes the last row
    of the key's previous chunk, found from one summary row per chunk.
    """
    base = df.withColumn("_chunk", chunk)
    w_local = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    local = base
    for c in carry:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w_local))
    local = local.withColumn("_is_head", F.row_number().over(w_local) == 1)
    last = (base.groupBy(*keys, "_chunk")
            .agg(F.max(F.struct(*[F.col(o) for o in order], *[F.col(c).alias(f"_c_{c}") for c in carry]))
                 .alias("_last")))
    w_prev = Window.partitionBy(*keys).orderBy("_chunk")
    prev_last = last.select(*keys, "_chunk", F.lag("_last").over(w_prev).alias("_prev_last"))
    out = local.join(prev_last, [*keys, "_chunk"])
    for c in carry:
        out = out.withColumn(f"{prefix}{c}",
                             F.when(F.col("_is_head"), F.col(f"_prev_last._c_{c}")).otherwise(F.col(f"_lag_{c}")))
    return out.drop("_chunk", "_is_head", "_prev_last", *[f"_lag_{c}" for c in carry])


def count_below(df: DataFrame, value: str, partitions: int | None = None) -> DataFrame:
    """(value, n_below, n_total) for each distinct non-null `value` of `df`.

    `n_below` counts the rows of `df` whose value is strictly smaller and
    `n_total` all rows with a value.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("_k"))
    # Stored with their partition number: a second range partitioning could cut elsewhere.
    ranged = counts.repartitionByRange(partitions, value).withColumn("_p", F.spark_partition_id()).checkpoint()
    w_in = Window.partitionBy("_p").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_b", F.coalesce(F.sum("_k").over(w_in), F.lit(0)))
    per_part = ranged.groupBy("_p").agg(F.sum("_k").alias("_pk"))
    w_parts = Window.orderBy("_p")
    offsets = per_part.select(
        "_p",
        F.coalesce(F.sum("_pk").over(w_parts.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_pk").over(w_parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_tot"))
    return (local.join(F.broadcast(offsets), "_p")
            .select(value, (F.col("_b") + F.col("_off")).cast("long").alias("n_below"),
                    F.col("_tot").cast("long").alias("n_total")))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "position", salt_buckets: int = 64,
                    salt_of: list[str] | None = None) -> DataFrame:
    """The first k rows per group by `order`, numbered from 1.

    `order` must be a total order within a group (end it with a unique key).
    Rows are first cut to k per (group, hash(salt_of) mod salt_buckets); the
    final ranking per group then sees at most k rows per bucket.
    """
    salt_cols = _cols(salt_of) if salt_of else [F.col(c) for c in df.columns if c not in group]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2)).filter(F.col(rank_col) <= k)


def group_quantile_disc(df: DataFrame, group: list[str], value: str, q: float,
                        bin_width: float = 1.0, out_col: str = "quantile") -> DataFrame:
    """Per group, the value at position ceil(q * n) in ascending order.

    Counts per (group, floor(value / bin_width)) find the bin holding that
    position; only the values of that one bin per group are then ranked.
    """
    vals = df.filter(F.col(value).isNotNull()).withColumn(
        "_bin", F.floor(F.col(value) / F.lit(bin_width)))
    bins = vals.groupBy(*group, "_bin").agg(F.count("*").alias("_k"))
    w = Window.partitionBy(*group).orderBy("_bin")
    bins = (bins.withColumn("_cum", F.sum("_k").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_n", F.sum("_k").over(w.rowsBetween(Window.unboundedPreceding,
                                                             Window.unboundedFollowing)))
            .withColumn("_target", F.ceil(F.col("_n") * F.lit(q)).cast("long"))
            .withColumn("_target", F.greatest(F.col("_target"), F.lit(1)))
            .filter((F.col("_cum") >= F.col("_target")) & (F.col("_cum") - F.col("_k") < F.col("_target")))
            .select(*group, "_bin", (F.col("_target") - (F.col("_cum") - F.col("_k"))).alias("_pos")))
    inside = vals.join(bins, [*group, "_bin"])
    wr = Window.partitionBy(*group, "_bin").orderBy(value)
    return (inside.withColumn("_r", F.row_number().over(wr))
            .filter(F.col("_r") == F.col("_pos"))
            .select(*group, F.col(value).alias(out_col)))

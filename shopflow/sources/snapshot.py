"""Snapshots: export every table into a new folder and restore it.

A snapshot folder holds one Parquet folder per table and, written last, the
marker that makes it a tables folder for `load_tables`. A reader refuses a folder without the
marker, so an interrupted export is never mistaken for a finished one, and an
export refuses a folder that exists, so no snapshot is ever overwritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.schema import TABLE_NAMES
from shopflow.sources import fs
from shopflow.sources.tables import MARKER, Tables, read_marker, write_marker

__all__ = ["MARKER", "SnapshotError", "read_snapshot", "verify_snapshot", "write_snapshot"]


class SnapshotError(RuntimeError):
    """A snapshot target exists, or a snapshot is unfinished or incomplete."""


def write_snapshot(t: Tables, target: str, names: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Write the tables below `target` and then the marker.

    Returns (table_name, rows_written), counted from the written files.
    """
    spark = t.spark
    target = target.rstrip("/")
    if fs.exists(spark, target):
        raise SnapshotError(f"snapshot target exists: {target}")
    for name in names:
        t[name].write.mode("errorifexists").parquet(f"{target}/{name}")
    write_marker(spark, target, {name: name for name in names})
    counts = [spark.read.parquet(f"{target}/{name}").agg(F.count("*").alias("rows_written"))
              .select(F.lit(name).alias("table_name"), "rows_written") for name in names]
    return reduce(DataFrame.unionByName, counts)


def read_snapshot(spark: SparkSession, snapshot: str) -> Tables:
    """The tables of a completed snapshot, as written (types from the files)."""
    snapshot = snapshot.rstrip("/")
    places = read_marker(spark, snapshot)
    if places is None:
        raise SnapshotError(f"snapshot is not complete: {snapshot}")
    missing = [n for n, place in places.items() if not fs.exists(spark, place)]
    if missing:
        raise SnapshotError(f"snapshot misses tables: {missing}")
    return Tables.of(spark, **{n: spark.read.parquet(place) for n, place in places.items()})


def _fields(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def verify_snapshot(restored: Tables, original: Tables) -> DataFrame:
    """(table_name, rows_restored, same_rows) per restored table.

    same_rows holds when names and types match and every distinct row (nulls
    equal) occurs equally often on both sides. Each side is read once.
    """
    parts = []
    for name in restored:
        r, o = restored[name], original[name]
        if _fields(r) != _fields(o):
            parts.append(r.agg(F.count("*").alias("rows_restored"))
                         .select(F.lit(name).alias("table_name"), "rows_restored", F.lit(False).alias("same_rows")))
            continue
        balance = (r.withColumn("_r", F.lit(1)).unionByName(o.withColumn("_r", F.lit(-1)))
                   .groupBy(*r.columns).agg(F.sum("_r").alias("_diff"), F.count_if(F.col("_r") == 1).alias("_n")))
        parts.append(balance.agg(F.sum("_n").alias("rows_restored"), F.sum(F.abs("_diff")).alias("_diff"))
                     .select(F.lit(name).alias("table_name"),
                             F.coalesce(F.col("rows_restored"), F.lit(0)).cast("long").alias("rows_restored"),
                             (F.coalesce(F.col("_diff"), F.lit(0)) == 0).alias("same_rows")))
    return reduce(DataFrame.unionByName, parts)

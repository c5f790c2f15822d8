"""Backups that store a full copy once and then only what changed.

An increment holds, for each table, the rows that its version has more or less
often than the one before. It names that version's backup and is complete once
its marker is written; restoring refuses a chain with a missing or unfinished part.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.versions import applied, difference
from shopflow.sources import fs
from shopflow.sources.snapshot import SnapshotError, read_snapshot
from shopflow.sources.tables import Tables, read_marker

INCREMENT = "_INCREMENT.json"


def read_backup(spark: SparkSession, backup: str) -> Tables:
    """The tables of a full backup, or of an increment together with what it builds on.

    For an increment, the session must name a shared work folder.
    """
    backup = backup.rstrip("/")
    if read_marker(spark, backup) is not None:
        return read_snapshot(spark, backup)
    if not fs.exists(spark, f"{backup}/{INCREMENT}"):
        raise SnapshotError(f"backup is missing or unfinished: {backup}")
    marker = json.loads(fs.read_text(spark, f"{backup}/{INCREMENT}"))
    base = read_backup(spark, marker["base"])
    frames = {}
    for name in marker["tables"]:
        if name not in marker["changed"]:
            frames[name] = base[name]
            continue
        if not fs.exists(spark, f"{backup}/{name}"):
            raise SnapshotError(f"increment misses a table: {backup}/{name}")
        frames[name] = applied(base[name], spark.read.parquet(f"{backup}/{name}"))
    return Tables.of(spark, **frames)


def write_increment(t: Tables, base: str, target: str) -> DataFrame:
    """Write what changed since the backup `base`, then the marker.

    Returns table_name, rows_added, rows_removed and rows_stored. Tables without changes store nothing.
    """
    spark, target = t.spark, target.rstrip("/")
    if fs.exists(spark, target):
        raise SnapshotError(f"backup target exists: {target}")
    before, counts, changed = read_backup(spark, base), [], []
    for name in before:
        rows = difference(before[name], t[name])
        rows.write.mode("errorifexists").parquet(f"{target}/{name}")
        times = F.col("_times")
        count = spark.read.schema(rows.schema).parquet(f"{target}/{name}").agg(
            F.coalesce(F.sum(F.greatest(times, F.lit(0))), F.lit(0)), F.coalesce(F.sum(F.greatest(-times, F.lit(0))), F.lit(0)),
            F.count("*")).first()
        counts.append((name, *count))
        changed += [name] if count[2] else []
    fs.write_text(spark, f"{target}/{INCREMENT}", json.dumps(
        {"base": fs.absolute(spark, base), "tables": list(before), "changed": changed}))
    return spark.createDataFrame(counts, "table_name string, rows_added long, rows_removed long, rows_stored long")

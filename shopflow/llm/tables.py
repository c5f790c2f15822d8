"""Helpers shared by the corpus operators: stored rows, row numbers, splits.

Operators that read their documents more than once tell rows apart by a row
number given in reading order (`numbered`). The documents must therefore be a
stored table, or anything else that Spark reads in the same order each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.session import new_work_path

SPACES = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of `df` written once to the shared work folder and read back.

    Later steps start from the files, so a lost executor costs no more than
    the tasks it was running.
    """
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, name: str = "row_no") -> DataFrame:
    """`df` with a row number that is the same whenever the table is read."""
    return df.withColumn(name, F.monotonically_increasing_id())


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose row number is not in `dropped` (column row_no)."""
    name = free_name(docs, "row_no")
    return (numbered(docs, name)
            .join(dropped.select(F.col("row_no").alias(name)), name, "left_anti")
            .select(*docs.columns))


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id written as text, modulo `modulus`; a null id counts as ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most `rows` documents with a 0/1 `label`, picked by the hash of their id.

    Returns text and label. Labels that contradict each other are left out.
    """
    picked = (labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_other"))
              .filter(F.col("label") == F.col("_other"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
              .select("doc_id", "label"))
    return (docs.select("doc_id", "text").filter(F.col("text").isNotNull())
            .join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label"))

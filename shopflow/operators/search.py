"""Product search that forgives typing errors, from a stored index.

A name's pieces are its strings of three neighbouring characters. The index is a
table of pieces and a table of names, both written in numbered editions: changed
products get new rows, and only a product's latest edition counts. So an update
writes what changed and a search reads the pieces of its terms alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.sources import fs
from shopflow.sources.tables import Tables

PIECE = 3
NAMES = "product_id bigint, product_name string, n_pieces int, edition bigint"
PIECES = "piece string, product_id bigint, edition bigint"


def normalized(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))


def pieces(text: Column) -> Column:
    """The distinct pieces of a normalized text with two blanks before it and one after; none for blank text."""
    padded = F.concat(F.lit("  "), text, F.lit(" "))
    places = F.sequence(F.lit(1), F.length(padded) - (PIECE - 1))
    return F.when(F.length(text) > 0, F.array_distinct(F.transform(places, lambda i: F.substring(padded, i, F.lit(PIECE)))))


def _latest_names(spark: SparkSession, index: str) -> DataFrame:
    latest = (spark.read.schema(NAMES).parquet(f"{index}/names").groupBy("product_id")
              .agg(F.max(F.struct("edition", "product_name", "n_pieces")).alias("_l")))
    return latest.select("product_id", "_l.*")


def update_index(t: Tables, index: str) -> int:
    """Bring the index up to the products' present names; returns how many of them it had otherwise.

    The first update builds it. Pieces are written before the names that make them count.
    """
    spark, index = t.spark, index.rstrip("/")
    if not fs.exists(spark, f"{index}/names"):
        spark.createDataFrame([], NAMES).write.parquet(f"{index}/names")
        spark.createDataFrame([], PIECES).write.parquet(f"{index}/pieces")
    old = _latest_names(spark, index)
    used = [spark.read.schema(s).parquet(f"{index}/{n}").agg(F.max("edition")).first()[0] or 0
            for n, s in (("names", NAMES), ("pieces", PIECES))]
    now = t.products.select("product_id", "product_name").distinct()
    changed = (now.join(old.select("product_id", F.col("product_name").alias("_old"), F.lit(True).alias("_known")), "product_id", "full")
               .filter(F.col("_known").isNull() | ~F.col("product_name").eqNullSafe(F.col("_old")))
               .withColumn("pieces", pieces(normalized(F.col("product_name")))).withColumn("edition", F.lit(max(used) + 1).cast("long"))
               .select("product_id", "product_name", "pieces", "edition")).checkpoint()
    changed.select(F.explode("pieces").alias("piece"), "product_id", "edition").write.mode("append").parquet(f"{index}/pieces")
    (changed.select("product_id", "product_name", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"), "edition")
     .write.mode("append").parquet(f"{index}/names"))
    return changed.count()


def search_index(spark: SparkSession, index: str, terms: list[str], k: int) -> DataFrame:
    """The k best products for each term: the share of pieces that name and term have in common."""
    index = index.rstrip("/")
    asked = spark.createDataFrame([(x,) for x in dict.fromkeys(terms)], "term string").withColumn("_pieces", pieces(normalized(F.col("term"))))
    wanted = asked.select("term", F.size("_pieces").alias("_wanted"), F.explode("_pieces").alias("piece"))
    shared = (spark.read.schema(PIECES).parquet(f"{index}/pieces").join(wanted, "piece")
              .groupBy("term", "_wanted", "product_id", "edition").agg(F.count("*").alias("_shared")))
    scored = (shared.join(_latest_names(spark, index), ["product_id", "edition"])
              .withColumn("score", F.col("_shared") / (F.col("_wanted") + F.col("n_pieces") - F.col("_shared"))))
    best = Window.partitionBy("term").orderBy(F.desc("score"), "product_id")
    return (scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("term", "rank", "product_id", "product_name", "score"))

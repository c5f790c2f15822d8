"""Exact deduplication by sorting the documents' content.

Spark samples splitters, deals the normalised texts out by range and sorts
each range on disk, which places equal texts next to each other. Every text is
then compared in full with its neighbour. Splitters are a short prefix, a
fingerprint and the id, so sampling moves few bytes, and a text with very many
copies spreads over several ranges by id. Runs of one text that meet at the
border of two ranges are joined by the text's SHA-256.

Null texts count as empty. Rows without an id are kept only where no equal
text has one. Of rows that share text and id, one stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.tables import SPACES, numbered, stored, without_rows

PREFIX_CHARS = 16


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbouring texts and flag the first row of each."""
    run = (TaskContext.get().partitionId() << 40) - 1
    before = pa.array([None], pa.string())
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column("normal")
        same = pc.fill_null(pc.equal(text.slice(0, 1), before.cast(text.type)), False)
        if len(text) > 1:
            same = pa.concat_arrays([same, pc.equal(text.slice(1), text.slice(0, len(text) - 1))])
        lead = pc.invert(same)
        number = pc.add(pc.cumulative_sum(lead.cast(pa.int64())), run)
        run = number[-1].as_py()
        before = pa.array([text[-1].as_py()], text.type)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row_no"), batch.column("doc_id"), batch.column("text_sha256"), number, lead],
            ["row_no", "doc_id", "text_sha256", "run", "lead"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For each row: the id that stays for its text, the group's size and the text's hash.

    Returns row_no, doc_id, keep_id, group_size, kept, text_sha256.
    """
    normal = F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ")
    order = [F.col("prefix"), F.col("print")]
    last = F.col("doc_id").asc_nulls_last()
    placed = (numbered(docs.select("doc_id", "text"))
              .select("row_no", "doc_id", normal.alias("normal"))
              .withColumn("prefix", F.substring("normal", 1, PREFIX_CHARS))
              .withColumn("print", F.xxhash64("normal"))
              .repartitionByRange(*order, last)
              .sortWithinPartitions(*order, "normal", last)
              .select("row_no", "doc_id", "normal", F.sha2("normal", 256).alias("text_sha256")))
    id_type = dict(docs.dtypes)["doc_id"]
    rows = stored(placed.mapInArrow(
        _runs, f"row_no long, doc_id {id_type}, text_sha256 string, run long, lead boolean"), "content-runs")
    runs = rows.groupBy("run").agg(
        F.first("text_sha256").alias("text_sha256"), F.count("*").alias("n"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "run")).alias("best"))
    texts = runs.groupBy("text_sha256").agg(F.sum("n").alias("group_size"), F.min("best").alias("best"))
    verdict = (runs.select("run", "text_sha256").join(texts, "text_sha256")
               .select("run", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.run").alias("best_run")))
    return rows.join(verdict, "run").select(
        "row_no", "doc_id", "keep_id", "group_size",
        (F.col("lead") & (F.col("run") == F.col("best_run"))).alias("kept"), "text_sha256")


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """The documents without those that repeat another's text."""
    return without_rows(docs, exact_duplicates(docs).filter(~F.col("kept")))

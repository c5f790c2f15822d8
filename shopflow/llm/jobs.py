"""The corpus operators applied to a folder of tables.

Each function takes a session and the folder that holds documents.parquet and
the other tables, and returns the result for the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import (chat, content_sort, context_tree, language, manifest, mixing, near_duplicates, ngram_join, packing, quality,
                          repeats, search, toxicity)
from shopflow.llm.tables import id_remainder, read

#: Target weights of the training mixture; other values get a share by their size, and these divide the rest.
LANGUAGE_WEIGHTS = {"lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur elsewhere too."""
    return repeats.remove_repeats(read(spark, folder, "documents")).drop("kept_text")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; a quarter of them is held out from learning."""
    docs = read(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    return (language.identify_languages(docs, learn_from=~held_out)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def assess_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and quality verdict of each document."""
    return quality.assess_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents and epochs that a mixture with set language weights takes."""
    return mixing.mix_sources(read(spark, folder, "documents"), LANGUAGE_WEIGHTS)


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each document by models that a seventh of them is held out from."""
    return context_tree.score_texts(read(spark, folder, "documents"), id_remainder(F.col("doc_id"), 7) == 2)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a fifth of them is held out from learning."""
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    scored = toxicity.score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels").filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "worst_word")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates, by shingles of four words, that each document belongs to."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), shingle_words=4).select(
        "doc_id", "n_shingles", "component_id", "kept")


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, white space aside."""
    return content_sort.exact_duplicates(read(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document's tokens in training sequences of 2048."""
    return packing.pack(packing.pieces(read(spark, folder, "documents"), tokenizer_file()))


def rotate_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Each conversation as a training dialogue for each of its speakers."""
    return chat.rotate_perspectives(read(spark, folder, "conversations"))


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a hash tree over the table, and whether its proof still holds.

    To show that a proof notices changes, `n_chars` counts as raised by 1 in the
    copy that is checked of every seventh document.
    """
    docs = read(spark, folder, "documents")
    hashed = lambda n_chars: manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    leaf = hashed(F.col("n_chars"))
    changed = F.when(id_remainder(F.col("doc_id"), 7) == 0, hashed(F.col("n_chars") + 1))
    rows = docs.select("doc_id", "lang", leaf.alias("leaf"), changed.alias("changed"))
    proofs = manifest.prove(rows, "lang", ["doc_id"], "leaf")
    subroot = manifest.fold(F.coalesce("changed", "leaf"), F.col("place"), F.col("path"))
    return (proofs.withColumn("folded_root", manifest.fold(subroot, F.col("subplace"), F.col("subpath")))
            .select("doc_id", "leaf", "subroot", "root",
                    manifest.digest(F.array_join(F.concat("path", "subpath"), "")).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see how much of it the corpus holds."""
    return search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"), k=10)


def join_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 80 % of their shingles of five words, directly or through others."""
    return ngram_join.ngram_join(read(spark, folder, "documents"))

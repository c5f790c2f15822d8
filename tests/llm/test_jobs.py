"""The corpus jobs on whole tables: no document is lost, the right ones are held out, and the pipeline's stages take effect."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopflow.llm import jobs
from shopflow.llm.tables import read

TABLES = ["documents", "labels", "benchmark", "conversations"]

#: Columns of the jobs that return one row for each document.
PER_DOCUMENT = {
    jobs.remove_repeated_passages: ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    jobs.identify_languages: ["doc_id", "held_out", "lang_pred", "score"],
    jobs.assess_quality: ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
    jobs.score_language_model: ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
    jobs.score_toxicity: ["doc_id", "held_out", "score", "predicted"],
    jobs.find_near_duplicates: ["doc_id", "n_shingles", "component_id", "kept"],
    jobs.find_exact_duplicates: ["doc_id", "keep_id", "group_size", "kept", "text_sha256"],
    jobs.join_documents: ["doc_id", "n_shingles", "component_id"],
    jobs.prove_documents: ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"],
}

#: Documents are held out where the checksum of their id leaves this remainder.
HELD_OUT = {jobs.identify_languages: (4, 2), jobs.score_language_model: (7, 2), jobs.score_toxicity: (5, 0)}

OTHERS = [jobs.mix_sources, jobs.pack_sequences, jobs.rotate_perspectives, jobs.search_benchmark, corpus_pipeline.run]


def needs_vocabulary(job) -> None:
    if job in (jobs.pack_sequences, corpus_pipeline.run) and not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def no_rows(spark, odd, tmp_path_factory) -> str:
    """A folder with the same tables, all empty."""
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        read(spark, odd, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda job: job.__name__)
def test_each_document_has_one_row(spark, odd, job):
    found = job(spark, odd)
    assert found.columns[:len(PER_DOCUMENT[job])] == PER_DOCUMENT[job]
    rows = found.collect()
    ids = [x["doc_id"] for x in read(spark, odd, "documents").select("doc_id").collect()]
    assert Counter(x["doc_id"] for x in rows) == Counter(ids)
    if job in HELD_OUT:
        modulus, remainder = HELD_OUT[job]
        assert all(x["held_out"] == (zlib.crc32(str(x["doc_id"]).encode()) % modulus == remainder) for x in rows)


@pytest.mark.parametrize("job", [*PER_DOCUMENT, *OTHERS], ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, no_rows, job):
    needs_vocabulary(job)
    assert job(spark, no_rows).collect() == []


def test_pipeline_stages_take_effect(spark, odd):
    needs_vocabulary(corpus_pipeline.run)
    docs, kept = read(spark, odd, "documents"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, odd), "stage")
        kept[name] = docs.collect()
        assert name == "packing" or docs.columns == columns
    ids = {name: {x["doc_id"] for x in rows} for name, rows in kept.items()}
    order = [name for name, _ in corpus_pipeline.STAGES]
    assert all(ids[after] <= ids[before] for before, after in zip(order, order[1:]))

    plain = Counter(re.sub(r"[\x20\x09-\x0D]+", " ", x["text"] or "") for x in kept["exact dedup"])
    assert set(plain.values()) == {1} and len(ids["exact dedup"]) < len(ids["toxicity"])
    toxic, clean = ({x["doc_id"] for x in read(spark, odd, "labels").filter(F.col("toxic") == label).collect()} for label in (1, 0))
    assert len(toxic & ids["toxicity"]) < len(toxic) / 10 and len(clean - ids["toxicity"]) < len(clean) / 50

    assert ids["packing"] == ids["source mixing"]
    sequences: dict[int, list] = {}
    for x in kept["packing"]:
        sequences.setdefault(x["sequence_id"], []).append((x["offset"], x["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048

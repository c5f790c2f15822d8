"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents or conversations:
repeated-passage removal, language identification, quality rules, source
mixing, language-model scores, toxicity scores, near and exact
deduplication, sequence packing and chat formatting. `jobs` applies them to a
folder of tables.
"""

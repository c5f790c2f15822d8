from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

#: Rows with nulls, white space alone, repeated rows and ids, and a long text; all made up for the tests.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "one"), (None, None), (5, "two words"),
       (6, "é ¿ 　 12 <|endoftext|>"), (7, "word " * 30_000), (7, "other text"), (8, "One")]


@pytest.fixture
def documents(spark):
    """Makes a documents table from (doc_id, text) rows, with columns that operators also use as names."""

    def make(rows: list[tuple]) -> DataFrame:
        return spark.createDataFrame(
            [(i, t, "en", "a", 0, "own", 0.5) for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long, row_no string, score double")

    return make


@pytest.fixture
def labels(spark):
    return lambda rows: spark.createDataFrame(rows, "doc_id long, quality int, toxic int")

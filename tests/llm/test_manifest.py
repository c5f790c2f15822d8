"""Hash trees and proofs against a plain recursion over all rows."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from shopflow.llm import jobs, manifest
from tests.llm.conftest import ODD


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the (left, right) siblings of every level."""
    paths: list[list[tuple[str, str]]] = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i: i + 2] for i in range(0, len(nodes), 2)]
        for leaf, i in enumerate(at):
            run = runs[i // 2]
            paths[leaf].append((run[0] if i % 2 else "", run[1] if i % 2 == 0 and len(run) > 1 else ""))
        nodes, at = [h(*run) for run in runs], [i // 2 for i in at]
    return nodes[0], paths


def leaf_of(*values) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def expected(rows: list[tuple]) -> list[tuple]:
    """Results for rows of (doc_id, source, lang, n_chars, text)."""
    langs: dict = {}
    for r in rows:
        langs.setdefault(r[2], []).append((r[0] is not None, r[0] or 0, leaf_of(*r), r))
    order = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    parts = {lang: tree([x[2] for x in sorted(langs[lang], key=lambda x: x[:3])]) for lang in order}
    root, tops = tree([parts[lang][0] for lang in order])
    out = []
    for lang, top in zip(order, tops):
        for (_, _, leaf, r), path in zip(sorted(langs[lang], key=lambda x: x[:3]), parts[lang][1]):
            node = leaf
            if zlib.crc32(str("" if r[0] is None else r[0]).encode()) % 7 == 0 and r[3] is not None:
                node = leaf_of(*r[:3], r[3] + 1, r[4])
            for left, right in path + top:
                node = h(left, node, right)
            out.append((r[0], leaf, parts[lang][0], root, h(*[s for pair in path + top for s in pair]), node, node == root))
    return out


def random_rows(n: int) -> list[tuple]:
    r = random.Random(n)
    return [(i * 3 % 101 * 1000 + i, r.choice(["s", None, "é"]), r.choice([None, "", "en", "en", "en", "é", "zz", "Z"]),
             r.choice([None, 9, 10]), r.choice([None, "", "text é", "x:1"])) for i in range(n)]


@pytest.mark.parametrize("step,n", [(9, 1), (9, 60), (2, 150), (1, 90)])
def test_proofs_equal_a_plain_tree(spark, tmp_path, monkeypatch, step, n):
    monkeypatch.setattr(manifest, "STEP", step)
    rows = random_rows(n) + ([(i, "own", "en", 0, t) for i, t in ODD] if n > 1 else [])
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(7).write.parquet(
        f"{tmp_path}/documents.parquet")
    found = jobs.prove_documents(spark, str(tmp_path)).collect()
    key = lambda x: tuple((v is not None, v or 0) for v in x)
    assert sorted((tuple(x) for x in found), key=key) == sorted(expected(rows), key=key)


def test_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string, root string").write.parquet(
        f"{tmp_path}/documents.parquet")
    assert jobs.prove_documents(spark, str(tmp_path)).count() == 0


def test_clashing_names_are_kept(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (2, "a", "y")], "path long, tree string, node string")
    found = manifest.prove(rows, "tree", ["path"], "node").drop("place").toPandas()
    assert len(found) == 2 and found["root"].nunique() == 1

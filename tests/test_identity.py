"""Identity clusters equal a union-find over the shared emails and phones."""

from __future__ import annotations

import re

import pytest

from shopflow.plans import customers
from tests.oracle import duck


def union_find_clusters(path: str) -> dict[int, tuple[int, int]]:
    rows = duck(path).sql("SELECT customer_id, email, phone FROM customers").fetchall()
    parent: dict[int, int] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner: dict[str, int] = {}
    for cid, email, phone in rows:
        parent.setdefault(cid, cid)
        keys = []
        if email is not None and email.strip(" ").lower():
            keys.append("e:" + email.strip(" ").lower())
        digits = re.sub(r"[^0-9]", "", phone or "")
        if len(digits) >= 7:
            keys.append("p:" + digits)
        for k in keys:
            if k in owner:
                union(cid, owner[k])
            else:
                owner[k] = cid
    roots = {c: find(c) for c in parent}
    sizes: dict[int, int] = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {c: (r, sizes[r]) for c, r in roots.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clusters_match_union_find(spark, which, request):
    path = request.getfixturevalue(which)
    expected = union_find_clusters(path)
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
           for r in customers.customer_identity_clusters(spark, path).collect()}
    assert got == expected

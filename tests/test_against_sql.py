"""Every job that has an `_SQL` statement returns what the statement returns,
on the regular tables and on the copy with nulls and repeated keys."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import shopflow.plans
from tests.oracle import compare


def _cases():
    for info in pkgutil.iter_modules(shopflow.plans.__path__):
        module = importlib.import_module(f"shopflow.plans.{info.name}")
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                job = getattr(module, name, None)
                if callable(job):
                    yield pytest.param(job, getattr(module, attr), id=name)


CASES = list(_cases())


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql_sf001(spark, sf001, job, sql):
    compare(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql_odd(spark, odd, job, sql):
    compare(job(spark, odd), sql, odd)

"""Compare a Spark result with a DuckDB statement over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame, types as T

_DUCK_TYPES = {
    "BIGINT": T.LongType, "INTEGER": T.IntegerType, "DOUBLE": T.DoubleType,
    "VARCHAR": T.StringType, "BOOLEAN": T.BooleanType, "DATE": T.DateType,
    "TIMESTAMP WITH TIME ZONE": T.TimestampType,
}


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(glob.glob(os.path.join(path, "*.parquet"))):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, decimal.Decimal) and isinstance(b, decimal.Decimal):
        return a == b
    return a == b


def _type_ok(spark_type: T.DataType, duck_type: str) -> bool:
    if duck_type.startswith("DECIMAL"):
        return isinstance(spark_type, T.DecimalType) and duck_type == (
            f"DECIMAL({spark_type.precision},{spark_type.scale})")
    if duck_type.endswith("[]"):
        return isinstance(spark_type, T.ArrayType) and _type_ok(spark_type.elementType, duck_type[:-2])
    cls = _DUCK_TYPES.get(duck_type)
    return cls is not None and isinstance(spark_type, cls)


def compare(df: DataFrame, sql: str, path: str) -> None:
    """Assert equal column names, compatible types and equal row multisets."""
    con = duck(path)
    rel = con.sql(sql)
    d_cols, d_types = rel.columns, [str(t) for t in rel.types]
    s_fields = df.schema.fields
    assert [f.name for f in s_fields] == list(d_cols), (
        f"columns differ: {[f.name for f in s_fields]} vs {d_cols}")
    bad = [(f.name, f.dataType.simpleString(), dtype)
           for f, dtype in zip(s_fields, d_types) if not _type_ok(f.dataType, dtype)]
    assert not bad, f"types differ: {bad}"
    expected = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    actual = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    for a, e in zip(actual, expected):
        assert _same(a, e), f"first differing row:\n spark  {a}\n duckdb {e}"

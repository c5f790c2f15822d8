"""Typed access to the twelve tables.

`load_tables` returns a `Tables` bundle whose attributes are lazy scans: a job
touches only the tables and columns it uses, and Catalyst pushes its filters
and projections into the Parquet readers.

A tables folder holds either `<name>.parquet` for each table or a *version*: a
marker, written last, that says where each table lies. Jobs that change tables
write the changed ones and point to the others where they are, so a new
version costs no more than its changes, and a half-written one can't be read.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shopflow.schema import SCHEMAS, SIDE_TABLES, TABLE_NAMES
from shopflow.sources import fs

MARKER = "_TABLES.json"


def table_path(path: str, name: str, fmt: str = "parquet") -> str:
    """Location of one table below a tables folder: `<path>/<name>.<fmt>`."""
    return f"{path.rstrip('/')}/{name}.{fmt}"


def read_marker(spark: SparkSession, path: str) -> dict[str, str] | None:
    """Where each table of a version lies; None where `path` has no marker."""
    path = path.rstrip("/")
    if not fs.exists(spark, f"{path}/{MARKER}"):
        return None
    places = json.loads(fs.read_text(spark, f"{path}/{MARKER}"))
    return {n: p if p.startswith("/") or ":" in p else f"{path}/{p}" for n, p in places.items()}


def write_marker(spark: SparkSession, path: str, places: Mapping[str, str]) -> None:
    """Complete a version; places without a leading slash lie below `path`."""
    fs.write_text(spark, f"{path.rstrip('/')}/{MARKER}", json.dumps(dict(places)))


def load_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet", place: str | None = None) -> DataFrame:
    """Read one table with its declared schema (no inference), from `place` if given."""
    reader = spark.read.schema(SCHEMAS[name]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(place or table_path(path, name, fmt))


class Tables(Mapping[str, DataFrame]):
    """The twelve tables as DataFrames, read on first use.

    Built either from a folder (`load_tables`) or from DataFrames already in
    hand (`Tables.of`), which is how tests and change jobs pass new versions
    of a table along.
    """

    def __init__(self, spark: SparkSession, path: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None, fmt: str = "parquet",
                 places: Mapping[str, str] | None = None):
        self.spark = spark
        self.path = path
        self.fmt = fmt
        self._places = dict(places or {})
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._sizes: dict[str, int] = {}

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A bundle equal to this one except for the given tables."""
        merged = {n: self[n] for n in [*self._available(), *SIDE_TABLES] if n in TABLE_NAMES or self.holds(n)}
        merged.update(frames)
        return Tables(self.spark, None, merged)

    def _available(self) -> list[str]:
        if self.path is not None:
            return list(TABLE_NAMES)
        return list(self._frames)

    def place(self, name: str) -> str | None:
        """Where the table's Parquet files lie; None for DataFrames in hand and other formats."""
        if self.path is None or self.fmt != "parquet":
            return None
        return fs.absolute(self.spark, self._places.get(name) or table_path(self.path, name))

    def size(self, name: str) -> int:
        """Bytes of the files that the table is read from; 0 where it isn't read from files."""
        if name not in self._sizes:
            place = self.place(name)
            places = [place] if place else {unquote(f.rpartition("/")[0]) for f in self[name].inputFiles()}
            self._sizes[name] = sum(fs.size(self.spark, p) for p in places)
        return self._sizes[name]

    def holds(self, name: str) -> bool:
        """Is the table there? The twelve tables always are, side tables may be."""
        if name in self._frames or self.path is None:
            return name in self._frames
        return fs.exists(self.spark, self._places.get(name) or table_path(self.path, name, self.fmt))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None or name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = load_table(self.spark, self.path, name, self.fmt, self._places.get(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def __iter__(self) -> Iterator[str]:
        return iter(self._available())

    def __len__(self) -> int:
        return len(self._available())


def load_tables(spark: SparkSession, path: str, fmt: str = "parquet") -> Tables:
    """The twelve tables below `path`, each read with its declared schema."""
    return Tables(spark, path, fmt=fmt, places=read_marker(spark, path))


def write_version(t: Tables, changed: Mapping[str, DataFrame], out: str) -> None:
    """A new version of the tables below `out`, to be read by `load_tables`."""
    places = {}
    for name in [*TABLE_NAMES, *(n for n in SIDE_TABLES if n in changed or t.holds(n))]:
        place = None if name in changed else t.place(name)
        if place is None:
            df = changed[name] if name in changed else t[name]
            place = f"tables/{name}"
            df.write.mode("errorifexists").parquet(f"{out.rstrip('/')}/{place}")
        places[name] = place
    write_marker(t.spark, out, places)

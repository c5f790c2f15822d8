"""File-system access through Hadoop's FileSystem API, so the same code runs
against local disk, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def absolute(spark: SparkSession, path: str) -> str:
    """`path` with its file system and without reference to a working folder."""
    fs, p = _fs_and_path(spark, path)
    return fs.makeQualified(p).toString()


def size(spark: SparkSession, path: str) -> int:
    """Bytes of the files at or below `path`."""
    fs, p = _fs_and_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; fails if it already exists."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()

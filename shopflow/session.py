"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC rendering, adaptive execution (runtime
# broadcast conversion behind a size check, partition coalescing and skew
# splitting) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "shopflow", extra: dict[str, str] | None = None,
                  work_dir: str | None = None) -> SparkSession:
    """A session with the settings above, for local runs and tests.

    `work_dir` is the folder for checkpoints and intermediate tables, which
    change jobs, streams and other jobs of several steps need.

    On a cluster, pass the cluster master and size shuffle partitions so one
    partition holds roughly 128-256 MB of shuffled data.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if work_dir:
        conf["spark.checkpoint.dir"] = work_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session's `spark.checkpoint.dir`, or else the checkpoint
    folder set on its context. All executors must reach it, so there is no
    fallback to a temporary folder of one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("this job stores intermediate tables: name a folder shared by the cluster "
                           "in spark.checkpoint.dir, or pass work_dir to build_session")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written once to a fresh folder and read back.

    Unlike a checkpoint, the files tell Spark how large the rows are, so it can
    send a small side of a join to the tasks instead of shuffling the large one.
    """
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

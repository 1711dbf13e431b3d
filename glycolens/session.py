"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: UTC session clock (all derived times are
# computed from epoch values anyway), adaptive execution with skew handling,
# and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "glycolens",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or get a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir``. When that is unset and Spark
    runs in local mode, a fresh folder is created and registered, so that
    local runs and tests work; on a cluster an unset value is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="glycolens-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work root for one run of a job."""
    import uuid
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to a fresh folder below the work root and
    return the table read back.

    A plan that reads one intermediate result in several branches computes it
    once per branch whenever column pruning makes the branches differ (Spark
    reuses a shuffle only between identical subplans). Reading the written
    table instead computes it once and cuts the lineage; the folder is the
    cluster's shared checkpoint folder, so the table outlives lost executors.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    # With its own schema, an empty result reads back as an empty table.
    return df.sparkSession.read.schema(df.schema).parquet(path)

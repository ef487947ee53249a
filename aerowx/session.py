"""Spark session settings for the weather jobs, and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins and coalesces
# shuffle partitions at run time, and every timestamp is read as UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "aerowx", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides or adds settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that store tables between steps, or keep streaming checkpoints, write there so that
    the files survive the loss of any executor. When the setting is absent the context's
    checkpoint folder is used. Failing that, a local session keeps them under its SQL
    warehouse, and on a cluster the job stops with an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_aerowx_work")
    return os.path.join(base, *parts)


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written once to a new folder of the shared work folder, and read from there.

    For a table that several steps read: it is computed once, each step reads only its columns,
    Spark knows its true size, and a lost executor costs no recomputation.
    """
    path = work_dir(table.sparkSession, name, uuid.uuid4().hex)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Points ``DataFrame.checkpoint()`` at the shared checkpoint folder if it is not yet set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_dir(spark, "rdd-checkpoints"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store ``path`` names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)

"""Session helpers: the shared folder for written intermediate tables and stream progress."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Written intermediate tables, stream progress and result tables all go below it, so every
    executor can read them and a lost executor does not lose them. A session in local mode with no
    folder named gets a new one on the local disk, which is all its executors share; a cluster
    session must name one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; name a shared folder for intermediate tables")
        path = tempfile.mkdtemp(prefix="sensorfield-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(f"{path}/rdd")
    return path.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, name: str, source: str) -> str:
    """The folder below the shared folder that every run of job ``name`` over ``source`` uses."""
    return f"{shared_dir(spark)}/{name}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"


def cut_lineage(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared folder and continue from the stored copy."""
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)

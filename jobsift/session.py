"""Session helpers: shared work folders and settings the jobs rely on."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``, or else the folder set as checkpoint dir. A
    local session that names none gets a private temporary folder; on a cluster that would be
    a folder of one machine only, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="jobsift-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder under the work root for one job run."""
    path = f"{work_root(spark)}/jobsift/{kind}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def checkpointed(df, spark: SparkSession):
    """Cut a DataFrame's lineage with a reliable checkpoint in the shared folder."""
    work_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_root(spark))
    return df.checkpoint(eager=True)


def written_once(df, spark: SparkSession):
    """The rows of ``df``, computed once and read from compressed files in a fresh shared folder."""
    path = f"{new_run_folder(spark, 'rows')}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Shared storage for checkpoints, models and intermediate tables.

Jobs that write state (stream checkpoints, fitted models, tables that cut a
long lineage) write under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared by all executors; nothing is
written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when unset."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; this job needs a shared folder to write to")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and read it back.

    Used where one intermediate result feeds several actions: the work is done
    once, and the lineage is cut at a durable table that survives the loss of
    executors.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)

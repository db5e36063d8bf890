"""Session helpers: where a run keeps its intermediate files.

Jobs that cut lineage or keep streaming state write under the cluster's
shared checkpoint folder, read from the session setting
``spark.checkpoint.dir``; every run takes a fresh sub-folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/fleetgold/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a new folder) and read it back:
    later steps reuse the stored rows and their lineage starts here."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

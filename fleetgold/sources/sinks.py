"""Publishing tables without ever deleting earlier output.

Each run has a folder of its own, ``<out>/runs/<version>/<table>/``, so no
table's folder ever holds rows of two runs. Each write goes to a new folder; nothing is overwritten or removed.
The run manifest, written last under ``<out>/manifest/run_date=<D>/version=<v>/``,
is the commit record: readers take, for each table, the version named by the
newest manifest, so a run stopped half way is invisible and a rerun on the same
date replaces the earlier one whole. Old versions are left for retention
tooling to expire.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "manifest"
MANIFEST_SCHEMA = T.StructType([
    T.StructField("output", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("cols", T.IntegerType()),
    T.StructField("uploaded_at", T.StringType()),
])


def new_version(run_time: datetime) -> str:
    """Version id that sorts after every earlier one, even for the same run time."""
    return f"{time.time_ns():020d}-{run_time:%Y%m%dT%H%M%SZ}"


def table_path(out_dir: str, table: str, version: str) -> str:
    return f"{out_dir.rstrip('/')}/runs/{version}/{table}"


def publish(df: DataFrame, out_dir: str, table: str, version: str) -> int:
    """Write ``df`` as a new version of ``table``; returns rows written.

    The count is observed during the write itself, so the table is not read
    twice.
    """
    obs = Observation(f"rows_{table}")
    (df.observe(obs, F.count(F.lit(1)).alias("rows"))
       .write.mode("errorifexists").option("compression", "snappy")
       .parquet(table_path(out_dir, table, version)))
    return int(obs.get["rows"])


def write_manifest(manifest: DataFrame, out_dir: str, run_date: str, version: str) -> None:
    """Write the manifest for one run date as the run's commit record."""
    manifest.coalesce(1).write.mode("errorifexists").parquet(
        f"{out_dir.rstrip('/')}/{MANIFEST}/run_date={run_date}/version={version}")


def replace_table(df: DataFrame, out_dir: str, table: str, run_time: datetime) -> DataFrame:
    """Publish ``df`` in place of what ``table`` held before, in a folder of its own,
    and return the stored rows. :func:`read_published` reads them later."""
    spark, version = df.sparkSession, new_version(run_time)
    row = (table, publish(df, out_dir, table, version), len(df.columns), run_time.strftime("%Y-%m-%dT%H:%M:%SZ"))
    write_manifest(spark.createDataFrame([row], MANIFEST_SCHEMA), out_dir, run_time.date().isoformat(), version)
    return spark.read.schema(df.schema).parquet(table_path(out_dir, table, version))


def read_manifests(spark: SparkSession, out_dir: str) -> DataFrame:
    """The committed manifest of every run date: the newest version per date.

    Columns: ``run_date``, ``version`` and the manifest's four columns.
    """
    raw = (spark.read.option("basePath", f"{out_dir.rstrip('/')}/{MANIFEST}")
           .schema(T.StructType(MANIFEST_SCHEMA.fields + [
               T.StructField("run_date", T.StringType()),
               T.StructField("version", T.StringType())]))
           .parquet(f"{out_dir.rstrip('/')}/{MANIFEST}"))
    newest = raw.groupBy("run_date").agg(F.max("version").alias("version"))
    return raw.join(newest, ["run_date", "version"], "left_semi")


def read_published(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The committed version of ``table``: the one named by the newest manifest."""
    rows = (read_manifests(spark, out_dir).where(F.col("output") == table)
            .agg(F.max("version").alias("v")).collect())
    if not rows or rows[0]["v"] is None:
        raise FileNotFoundError(f"no committed version of {table} under {out_dir}")
    return spark.read.parquet(table_path(out_dir, table, rows[0]["v"]))


def replace_dates(df: DataFrame, dates: DataFrame, out_dir: str, date_col: str) -> None:
    """Write the rows of ``dates`` (one column, ``date_col``) in place of what a
    table held for them; rows of other dates stay as they are.

    Each call adds a version of its dates. A list of dates, written after the
    rows, makes the version count, so a date can also become empty and a
    stopped call changes nothing.
    """
    version = f"{time.time_ns():020d}"
    out = out_dir.rstrip("/")
    (df.withColumn("version", F.lit(version)).sortWithinPartitions(date_col)
     .write.mode("append").partitionBy("version").parquet(f"{out}/rows"))
    (dates.select(date_col).distinct().withColumn("version", F.lit(version)).coalesce(1)
     .write.mode("append").parquet(f"{out}/dates"))


def read_dates(spark: SparkSession, out_dir: str, schema: T.StructType, date_col: str) -> DataFrame:
    """The table kept by :func:`replace_dates`: of each date its newest version."""
    out = out_dir.rstrip("/")
    newest = (spark.read.parquet(f"{out}/dates").groupBy(date_col).agg(F.max("version").alias("version")))
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("version", T.StringType())])).parquet(f"{out}/rows")
    return rows.join(newest, [date_col, "version"], "left_semi").select(*schema.names)

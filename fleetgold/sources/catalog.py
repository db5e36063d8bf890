"""File catalog for inputs delivered as many Parquet files under a prefix.

The catalog is itself a DataFrame (``binaryFile`` source, file contents never
read): one row per member of the series, where a member is a file directly
under the prefix or a folder of part files. Selections (newest name, largest,
last ``n``) run on that table; only the chosen member paths, bounded by the
parameter, reach the driver to build the scan.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_catalog(spark: SparkSession, prefix: str, glob: str = "*.parquet") -> DataFrame:
    """Members under ``prefix`` with their total size in bytes.

    Columns: ``member`` (full path of the file or folder directly under the
    prefix), ``name`` (its last path component) and ``size``.
    """
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true")
             .load(prefix)
             .select("path", "length"))
    base = prefix.rstrip("/")
    # Everything after the prefix; the first component names the member.
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape(_strip_scheme(base)) + "/", "")
    first = F.split(rel, "/").getItem(0)
    return (files.withColumn("name", first)
            .groupBy("name")
            .agg(F.sum("length").alias("size"))
            .withColumn("member", F.concat(F.lit(base + "/"), F.col("name"))))


def latest_member(spark: SparkSession, prefix: str, glob: str = "*.parquet") -> str:
    """Path of the member with the greatest name (not the newest write)."""
    rows = (file_catalog(spark, prefix, glob)
            .orderBy(F.desc("name")).limit(1).select("member").collect())
    if not rows:
        raise FileNotFoundError(f"no {glob} files under {prefix}")
    return rows[0]["member"]


def largest_members(spark: SparkSession, prefix: str, k: int,
                    glob: str = "*.parquet") -> list[str]:
    """Paths of the ``k`` largest members, ties to the smaller name."""
    rows = (file_catalog(spark, prefix, glob)
            .orderBy(F.desc("size"), F.asc("name")).limit(k)
            .select("member").collect())
    if not rows:
        raise FileNotFoundError(f"no {glob} files under {prefix}")
    return [r["member"] for r in rows]


def fullest_members(spark: SparkSession, prefix: str, k: int, glob: str = "*.parquet") -> list[str]:
    """Paths of the ``k`` members with most rows, ties to the smaller name.
    Rows are counted from file footers."""
    members = file_catalog(spark, prefix, glob)
    rows = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).parquet(prefix)
            .select(member_name(prefix).alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("n_rows")))
    chosen = (members.join(rows, "name", "left").orderBy(F.desc_nulls_last("n_rows"), F.asc("name")).limit(k).select("member").collect())
    return [r["member"] for r in chosen]


def readable_members(spark: SparkSession, paths: list[str], schema: T.StructType) -> list[str]:
    """Those of ``paths`` that can be read to the end. All are read at once; only
    if that fails are halves tried, down to the damaged files."""
    if not paths:
        return []
    try:
        reader = spark.read.schema(schema).option("recursiveFileLookup", "true").option("ignoreCorruptFiles", "false")
        reader.parquet(*paths).write.format("noop").mode("overwrite").save()
        return paths
    except (PySparkException, Py4JJavaError) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise  # not the file's fault
    if len(paths) == 1:
        return []
    half = len(paths) // 2
    return readable_members(spark, paths[:half], schema) + readable_members(spark, paths[half:], schema)


def member_name(location: str) -> Column:
    """Name of the file or folder directly under ``location`` that the current
    row was read from."""
    # The path is given as a URI, in which + stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rel = F.regexp_extract(path, "/" + _escape(_strip_scheme(location.rstrip("/")).lstrip("/")) + "/([^/]+)", 1)
    return F.when(rel != "", rel)


def last_members(spark: SparkSession, prefix: str, n: int,
                 glob: str = "*.parquet") -> list[str]:
    """Paths of the ``n`` members with the greatest names."""
    rows = (file_catalog(spark, prefix, glob)
            .orderBy(F.desc("name")).limit(n).select("member").collect())
    if not rows:
        raise FileNotFoundError(f"no {glob} files under {prefix}")
    return sorted(r["member"] for r in rows)


def read_latest(spark: SparkSession, prefix: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(latest_member(spark, prefix))


def read_largest(spark: SparkSession, prefix: str, k: int,
                 columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(*largest_members(spark, prefix, k))
    return df.select(*columns) if columns else df


def read_trailing(spark: SparkSession, prefix: str, n: int) -> DataFrame:
    """The last ``n`` members as one table.

    Files are unioned by column name (a column missing from some files is NULL
    there); unreadable files are skipped but still used up a slot.
    """
    paths = last_members(spark, prefix, n)
    return (spark.read
            .option("mergeSchema", "true")
            .option("ignoreCorruptFiles", "true")
            .parquet(*paths))


def _strip_scheme(path: str) -> str:
    return path.split(":", 1)[1].lstrip("/") if ":" in path.split("/", 1)[0] else path.lstrip("/")


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?{}[]\|()" else ch)
    return "".join(out)

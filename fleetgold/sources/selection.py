"""Choosing which snapshot, files or days an input contributes.

Inputs arrive as series: registry snapshots (``snapshot_date``), radio station
files (``source_file``), daily ledger files (``file_date``). These functions
pick the rows of the chosen members with a semi-join against a selection whose
size is bounded by its parameter (1, ``k`` or ``n`` rows), so it is broadcast
and the large side is never shuffled for the choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_snapshot(vessels: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Rows of the newest snapshot, chosen by its date, not by write time."""
    newest = vessels.agg(F.max(date_col).alias(date_col))
    return vessels.join(F.broadcast(newest), date_col, "left_semi").select(*vessels.columns)


def second_latest_date(vessels: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """One row: the newest and second-newest distinct dates (new_date, old_date)."""
    dates = vessels.select(date_col).distinct().orderBy(F.desc(date_col)).limit(2)
    return dates.agg(F.max(date_col).alias("new_date"),
                     F.when(F.count(date_col) > 1, F.min(date_col)).alias("old_date"))


def file_sizes(rows: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Row count per file of a series stored as one table."""
    return rows.groupBy(file_col).agg(F.count(F.lit(1)).alias("n_rows"))


def largest_files(rows: DataFrame, k: int, file_col: str = "source_file") -> DataFrame:
    """The ``k`` files with most rows, ties to the smaller name, ranked 1..k."""
    top = file_sizes(rows, file_col).orderBy(F.desc("n_rows"), F.asc(file_col)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc(file_col)))
    return top.withColumn("size_rank", rank.cast("int"))


def rows_of_largest_files(rows: DataFrame, k: int,
                          file_col: str = "source_file") -> DataFrame:
    chosen = largest_files(rows, k, file_col).select(file_col)
    return rows.join(F.broadcast(chosen), file_col, "left_semi").select(*rows.columns)


def trailing_days(rows: DataFrame, n: int, day_col: str = "file_date") -> DataFrame:
    """Rows whose daily file is among the ``n`` newest distinct days."""
    days = rows.select(day_col).distinct().orderBy(F.desc(day_col)).limit(n)
    return rows.join(F.broadcast(days), day_col, "left_semi").select(*rows.columns)


# The selections above in DuckDB SQL over the raw inputs, for tests.
NSR_LARGEST_FILES_SQL = """
SELECT source_file, n_rows,
       CAST(row_number() OVER (ORDER BY n_rows DESC, source_file) AS INTEGER) AS size_rank
FROM (SELECT source_file, count(*) AS n_rows FROM nsr GROUP BY source_file)
ORDER BY n_rows DESC, source_file LIMIT 5"""

LEDGER_TRAILING_FILES_SQL = """
SELECT * FROM ledger WHERE file_date IN
  (SELECT DISTINCT file_date FROM ledger ORDER BY file_date DESC LIMIT 60)"""

LANDINGS_YEAR_SCAN_SQL = """
SELECT * FROM landings WHERE year BETWEEN 2020 AND 2025"""

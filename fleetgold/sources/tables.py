"""Reading the eight inputs, each with its declared schema.

A table location is either one Parquet file or a directory of them (for
landings, Hive-style ``year=YYYY`` folders, so a year filter prunes whole
folders). Inputs that arrive as a series of files are read from the files that
count: the newest registry file, the landing files of the catch years, the radio
files with most rows, the last ledger days. By default input ``name`` lives at ``<root>/<name>.parquet``; pass
``locations`` to point any input elsewhere (any URI Spark can read).
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgold.config import DEFAULT, FleetParams
from fleetgold.schemas import INPUT_NAMES, INPUT_SCHEMAS
from fleetgold.sources import catalog

#: Inputs that can be delivered as a series of files.
SERIES = ("vessels", "landings", "nsr", "ledger")


class InputTables:
    """Lazy readers for the pipeline inputs under one root."""

    def __init__(self, spark: SparkSession, root: str,
                 locations: Mapping[str, str] | None = None,
                 file_columns: Mapping[str, str] | None = None,
                 series: Collection[str] = (), params: FleetParams = DEFAULT):
        """``file_columns`` names, per input, a text column to fill from the
        file a row was read from (its member name under the location) when the
        files do not carry it, e.g. ``{"nsr": "source_file"}`` for a folder of
        monthly radio files.

        ``series`` names the inputs of :data:`SERIES` whose location is a
        folder of such files; ``params`` says how many of them count. Daily
        ledger files that cannot be read are skipped but use up their place."""
        if unknown := set(series) - set(SERIES):
            raise ValueError(f"not delivered as series: {sorted(unknown)}; series are {SERIES}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.locations = dict(locations or {})
        self.series = frozenset(series)
        self.params = params
        self.file_columns = ({"nsr": "source_file"} if "nsr" in self.series else {}) | dict(file_columns or {})
        self._members: dict[str, list[str]] = {}
        self._readable: dict[str, list[str]] = {}

    def path(self, name: str) -> str:
        if name not in INPUT_SCHEMAS:
            raise KeyError(f"unknown input {name!r}; inputs are {INPUT_NAMES}")
        return self.locations.get(name, f"{self.root}/{name}.parquet")

    def members(self, name: str) -> list[str]:
        """The files that an input is read from; of a series, those that count."""
        if name not in self.series:
            return [self.path(name)]
        if name not in self._members:
            prefix = self.path(name)
            if name == "vessels":
                chosen = [catalog.latest_member(self.spark, prefix)]
            elif name == "landings":
                year = F.regexp_extract("name", r"(\d{4})", 1)
                chosen = sorted(r["member"] for r in catalog.file_catalog(self.spark, prefix).where(
                    year.isin([str(y) for y in self.params.catch_year_list])).select("member").collect())
            elif name == "nsr":
                chosen = catalog.fullest_members(self.spark, prefix, self.params.crosswalk_files)
            else:
                chosen = catalog.last_members(self.spark, prefix, self.params.ledger_files)
            self._members[name] = chosen
        return self._members[name]

    def readable(self, name: str) -> list[str]:
        """The members that are read: a damaged daily ledger file is skipped whole."""
        if name != "ledger" or name not in self.series:
            return self.members(name)
        if name not in self._readable:
            self._readable[name] = catalog.readable_members(self.spark, self.members(name), INPUT_SCHEMAS[name])
        return self._readable[name]

    def read(self, name: str) -> DataFrame:
        """The whole input, read with its declared schema."""
        schema, paths = INPUT_SCHEMAS[name], self.readable(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        if name == "landings" and name in self.series:
            # The year may stand in the folder's name only.
            return reader.option("basePath", self.path(name)).parquet(*paths).select(*schema.names)
        col = self.file_columns.get(name)
        if not col:
            return reader.parquet(*paths)
        # A series of files, each possibly a folder of parts: list them all.
        df = reader.option("recursiveFileLookup", "true").parquet(*paths)
        return df.withColumn(col, F.coalesce(F.col(col), catalog.member_name(self.path(name))))

    def read_as_found(self, name: str) -> DataFrame:
        """The input with the schema its files declare (for schema checks)."""
        if name not in self.series:
            return self.spark.read.parquet(self.path(name))
        if not self.readable(name):
            return self.read(name)
        df = self.spark.read.option("mergeSchema", "true").option("basePath", self.path(name)).parquet(*self.readable(name))
        col = self.file_columns.get(name)
        return df if not col or col in df.columns else df.withColumn(col, catalog.member_name(self.path(name)))

    def log(self) -> DataFrame:
        """Per input: files selected, files read, and rows in the files read."""
        parts = [self.read(n).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("input"), F.lit(len(self.members(n))).cast("long").alias("files_selected"),
            F.lit(len(self.readable(n))).cast("long").alias("files_read"), "rows") for n in INPUT_NAMES]
        return reduce(DataFrame.unionByName, parts)

    # Convenience readers -------------------------------------------------
    def vessels(self) -> DataFrame:
        return self.read("vessels")

    def landings(self, years: Iterable[int] | None = None) -> DataFrame:
        """Landing lines, optionally only the storage years given.

        The filter is on the storage column ``year``: it prunes partition
        folders in a year-partitioned store and row groups in a single file.
        A year with no rows simply contributes nothing.
        """
        df = self.read("landings")
        if years is not None:
            df = df.where(F.col("year").isin(list(years)))
        return df

    def ais_stats(self) -> DataFrame:
        return self.read("ais_stats")

    def live_positions(self) -> DataFrame:
        return self.read("live_positions")

    def nsr(self) -> DataFrame:
        return self.read("nsr")

    def liens(self) -> DataFrame:
        return self.read("liens")

    def financials(self) -> DataFrame:
        return self.read("financials")

    def ledger(self) -> DataFrame:
        return self.read("ledger")

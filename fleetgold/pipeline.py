"""The daily build: eight inputs to the fleet panel, the vessel portfolio and
the capacity summary, then the run manifest.

Order of work:

1. Check every input against its declared schema (footers only); stop on a
   missing or mistyped column that a job reads.
2. Build the vessel-year catch once and store it under the shared
   checkpoint folder; it feeds the panel, the peer groups and the portfolio.
3. Publish the fleet panel, then derive the capacity summary from the
   published panel (a second scan of a small table instead of recomputing the
   joins), then publish the portfolio.
4. Write the manifest last. It names the table versions of the run, so a
   stopped run leaves nothing visible and a rerun on the same date replaces
   the earlier run whole.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgold.config import DEFAULT, FleetParams
from fleetgold.plans import audits, gold, staging
from fleetgold.runtime import materialize, run_folder
from fleetgold.schemas import GOLD_TABLES
from fleetgold.sources import sinks
from fleetgold.sources.tables import SERIES, InputTables

MANIFEST_COLS = ["output", "rows", "cols", "uploaded_at"]


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def iso_text(run_time: datetime) -> str:
    return run_time.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def gold_tables(spark: SparkSession, tables: InputTables, params: FleetParams = DEFAULT,
                work: str | None = None) -> dict[str, DataFrame]:
    """The three published tables as lazy DataFrames, sharing one catch roll-up.

    With ``work`` (a new folder under the shared checkpoint root) the catch
    roll-up and the lender segments are stored there once and read by all
    three tables."""
    vessels = tables.vessels()
    catch = staging.catch_agg(tables.landings(params.catch_year_list), vessels, params)
    if work:
        catch = materialize(catch, f"{work}/catch_agg")
    fin = staging.finstat_clean(tables.financials(), params)
    banks = staging.bank_segments(tables.liens(), params)
    if work:
        # Lien documents are parsed once per run, not once per table.
        banks = materialize(banks, f"{work}/bank_segments")
    crosswalk = staging.callsign_crosswalk(tables.nsr(), params)
    ais, live = tables.ais_stats(), tables.live_positions()
    panel = gold.fleet_panel(catch, ais, fin, crosswalk, live, banks)
    portfolio = gold.portfolio_vessel(
        staging.owned_registry(vessels), catch, ais, live, crosswalk, fin, banks,
        staging.ref_groups(catch, params), staging.latest_events(tables.ledger(), params), params)
    return {"fleet_panel": panel, "portfolio_vessel": portfolio,
            "capacity_utilization": gold.capacity_utilization(panel)}


def manifest(tables: dict[str, DataFrame], run_time: datetime) -> DataFrame:
    """One row per published table: row count, column count, run time text.
    The counts run as Spark aggregations over the computed tables."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("output"), "rows", F.lit(len(df.columns)).alias("cols"),
        F.lit(iso_text(run_time)).alias("uploaded_at"))
        for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_build(spark: SparkSession, tables_dir: str, out_dir: str,
               run_time: datetime | None = None, params: FleetParams = DEFAULT,
               locations=None, only: Sequence[str] | None = None,
               series: Collection[str] = (), tables: InputTables | None = None) -> DataFrame:
    """Run the daily build and return the manifest stored for its run date.

    ``locations`` and ``series`` say where inputs lie and which of them are
    folders of files; see :class:`~fleetgold.sources.InputTables`, which can also
    be passed ready-made as ``tables``.

    ``only`` publishes just the named tables and writes no manifest (a
    partial run, invisible to readers until a full run commits).
    """
    run_time = run_time or utc_now()
    tables = tables or InputTables(spark, tables_dir, locations, series=series, params=params)
    audits.input_schema_check(spark, tables)
    lazy = gold_tables(spark, tables, params, work=run_folder(spark, "gold_build"))
    version = sinks.new_version(run_time)
    wanted = list(only) if only else list(GOLD_TABLES)
    rows: list[tuple] = []

    def publish(name: str, df: DataFrame) -> None:
        n = sinks.publish(df, out_dir, name, version)
        rows.append((name, n, len(df.columns), iso_text(run_time)))

    if "fleet_panel" in wanted:
        publish("fleet_panel", lazy["fleet_panel"])
    if "capacity_utilization" in wanted:
        if "fleet_panel" in wanted:
            written = spark.read.parquet(sinks.table_path(out_dir, "fleet_panel", version))
            publish("capacity_utilization", gold.capacity_utilization(written))
        else:
            publish("capacity_utilization", lazy["capacity_utilization"])
    if "portfolio_vessel" in wanted:
        publish("portfolio_vessel", lazy["portfolio_vessel"])
    run_date = run_time.astimezone(timezone.utc).date().isoformat()
    if only:
        return spark.createDataFrame(rows, sinks.MANIFEST_SCHEMA)
    order = {name: i for i, name in enumerate(GOLD_TABLES)}
    rows.sort(key=lambda r: order[r[0]])
    sinks.write_manifest(spark.createDataFrame(rows, sinks.MANIFEST_SCHEMA), out_dir,
                         run_date, version)
    return stored_manifest(spark, out_dir, run_date)


def build_from_files(spark: SparkSession, locations: Mapping[str, str], out_dir: str,
                     run_time: datetime | None = None, params: FleetParams = DEFAULT) -> DataFrame:
    """The daily build over inputs that arrive as files, each at its own location.

    Registry, landings, radio and ledger locations are folders with one file per
    snapshot, year, month or day. What was selected and read is logged first, under
    ``<out_dir>/inputs/``, and returned; the manifest is written last.
    """
    tables = InputTables(spark, out_dir, locations, series=SERIES, params=params)
    run_time = run_time or utc_now()
    log = materialize(tables.log(), f"{out_dir.rstrip('/')}/inputs/{sinks.new_version(run_time)}")
    gold_build(spark, out_dir, out_dir, run_time, params, tables=tables)
    return log


def stored_manifest(spark: SparkSession, out_dir: str, run_date: str) -> DataFrame:
    """The committed manifest of one run date."""
    return (sinks.read_manifests(spark, out_dir)
            .where(F.col("run_date") == run_date).select(*MANIFEST_COLS))


def run_manifest(spark: SparkSession, tables_dir: str, out_dir: str,
                 run_time: datetime | None = None, params: FleetParams = DEFAULT,
                 locations=None) -> DataFrame:
    """Count the three tables as computed (without publishing them) and store
    the manifest under the run date; returns the manifest stored for it."""
    run_time = run_time or utc_now()
    tables = InputTables(spark, tables_dir, locations)
    m = manifest(gold_tables(spark, tables, params, work=run_folder(spark, "run_manifest")), run_time)
    run_date = run_time.astimezone(timezone.utc).date().isoformat()
    sinks.write_manifest(m, out_dir, run_date, sinks.new_version(run_time))
    return stored_manifest(spark, out_dir, run_date)


def rerun_same_day(spark: SparkSession, tables_dir: str, out_dir: str,
                   run_time: datetime | None = None, params: FleetParams = DEFAULT,
                   locations=None) -> DataFrame:
    """A build stopped after its first table, then run again to the end on
    the same date: the manifest stored for that date afterwards."""
    run_time = run_time or utc_now()
    gold_build(spark, tables_dir, out_dir, run_time, params, locations, only=["fleet_panel"])
    return gold_build(spark, tables_dir, out_dir, run_time, params, locations)

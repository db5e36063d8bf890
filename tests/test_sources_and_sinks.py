"""File layouts: snapshot series, year partitions, largest files, trailing
daily files with a damaged one, and reruns of the daily build."""

import os
import time
from datetime import datetime, timezone

from pyspark.sql import functions as F

from fleetgold import pipeline
from fleetgold.config import FleetParams
from fleetgold.sources import catalog, sinks
from fleetgold.sources.tables import InputTables


def write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(path))


def test_latest_member_is_chosen_by_name_not_write_time(spark, scratch):
    root = scratch / "state"
    for name in ("2026-12-31", "2026-11-30", "2026-10-31"):
        write(spark, [(name,)], "snap string", root / f"{name}.parquet")
        time.sleep(0.05)
    (root / "notes.txt").write_text("not a table")
    assert catalog.latest_member(spark, str(root)).endswith("2026-12-31.parquet")
    assert catalog.read_latest(spark, str(root)).collect()[0].snap == "2026-12-31"


def test_year_partitions_prune_and_skip_missing_years(spark, scratch, data_dir):
    src = spark.read.parquet(str(data_dir / "sf0.001" / "landings.parquet"))
    store = scratch / "landings"
    src.where(F.col("year") != 2022).write.partitionBy("year").parquet(str(store))
    tables = InputTables(spark, str(scratch), {"landings": str(store)})
    df = tables.landings(range(2020, 2026))
    years = sorted(r.year for r in df.select("year").distinct().collect())
    assert years == [2020, 2021, 2023, 2024, 2025]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan


def test_largest_files_and_distinct_pairs(spark, scratch):
    root = scratch / "statinfo"
    for i in range(7):
        rows = [(257000000 + j, f"LAB{j}" if j % 3 else None) for j in range(300 * (i + 1))]
        rows += rows[:2]
        write(spark, rows, "mmsino long, callsign string", root / f"2026-{i + 1:02d}.parquet")
    chosen = catalog.largest_members(spark, str(root), 5)
    assert [os.path.basename(p) for p in chosen] == [
        f"2026-{i:02d}.parquet" for i in (7, 6, 5, 4, 3)]
    pairs = catalog.read_largest(spark, str(root), 5, ["mmsino", "callsign"]) \
        .where(F.col("callsign").isNotNull()).distinct()
    assert pairs.count() == len([j for j in range(2100) if j % 3])


def test_trailing_files_skip_damaged_file_and_union_by_name(spark, scratch):
    root = scratch / "ledger"
    for d in range(62):
        path = root / f"day-{d:03d}.parquet"
        if d == 61:
            write(spark, [(d, "x")], "event_id long, extra string", path)
        elif d == 40:
            path.mkdir(parents=True)
            (path / "part-0.parquet").write_bytes(b"PAR1 damaged file made up for the test")
        else:
            write(spark, [(d,)], "event_id long", path)
    df = catalog.read_trailing(spark, str(root), 60)
    ids = sorted(r.event_id for r in df.select("event_id").collect())
    assert ids == [d for d in range(2, 62) if d != 40]
    assert df.where(F.col("extra").isNotNull()).count() == 1


def test_rerun_on_one_date_replaces_tables_and_manifest(spark, scratch, data_dir):
    out = str(scratch / "gold")
    tables_dir = str(data_dir / "sf0.001")
    t = datetime(2027, 1, 10, 9, 0, 0, tzinfo=timezone.utc)
    pipeline.gold_build(spark, tables_dir, out, t, only=["fleet_panel"])
    assert not (scratch / "gold" / "manifest").exists()
    first = pipeline.gold_build(spark, tables_dir, out, t).collect()
    again = pipeline.gold_build(spark, tables_dir, out, t).collect()
    pipeline.gold_build(spark, tables_dir, out, datetime(2027, 1, 11, 9, 0, tzinfo=timezone.utc))
    assert sorted(first) == sorted(again)
    assert {r.output: r.cols for r in again} == {
        "fleet_panel": 36, "portfolio_vessel": 64, "capacity_utilization": 14}
    assert {r.uploaded_at for r in again} == {"2027-01-10T09:00:00Z"}
    manifests = sinks.read_manifests(spark, out)
    assert manifests.where(F.col("run_date") == "2027-01-10").count() == 3
    assert manifests.select("run_date").distinct().count() == 2
    panel = sinks.read_published(spark, out, "fleet_panel")
    rows = {r.output: r.rows for r in again}["fleet_panel"]
    assert panel.count() == rows


def test_build_reads_series_and_skips_a_damaged_ledger_file(spark, scratch, data_dir):
    tables_dir = str(data_dir / "sf0.001")
    plain = InputTables(spark, tables_dir)
    newest = plain.vessels().agg(F.max("snapshot_date")).first()[0]
    plain.vessels().where(F.col("snapshot_date") == newest).write.parquet(str(scratch / "vessels" / "2026-12.parquet"))
    plain.vessels().where(F.col("snapshot_date") < newest).write.parquet(str(scratch / "vessels" / "2026-11.parquet"))
    plain.nsr().drop("source_file").write.parquet(str(scratch / "nsr" / "2026-12.parquet"))
    days = [r[0] for r in plain.ledger().select("file_date").distinct().orderBy(F.desc("file_date")).limit(3).collect()]
    for day in days:
        plain.ledger().where(F.col("file_date") == day).coalesce(1).write.parquet(str(scratch / "ledger" / f"{day}.parquet"))
    # Damaged on purpose: the newest file of the series is not Parquet.
    (scratch / "ledger" / "2099-01-01.parquet").write_text("cut off")
    where = {name: str(scratch / name) for name in ("vessels", "nsr", "ledger")}
    read = InputTables(spark, tables_dir, where, series=where, params=FleetParams(ledger_files=3))
    assert {r[0] for r in read.ledger().select("file_date").distinct().collect()} == set(days[:2])
    assert {r[0] for r in read.vessels().select("snapshot_date").distinct().collect()} == {newest}
    assert {r[0] for r in read.nsr().select("source_file").distinct().collect()} == {"2026-12.parquet"}
    built = pipeline.gold_build(spark, tables_dir, str(scratch / "gold"), locations=where, series=where)
    whole = pipeline.gold_build(spark, tables_dir, str(scratch / "whole"))
    panel = "output = 'capacity_utilization'"
    assert built.where(panel).first().rows == whole.where(panel).first().rows

"""Queries without a SQL statement, checked by the laws their results obey:
rank bounds of approximate quantiles, error bounds of approximate counts,
connected components against a union-find, output order, and results that do
not change with the number of shuffle partitions."""

import math

from pyspark.sql import functions as F

from fleetgold import jobs
from helpers import duck, rows_of


def test_approximate_quartiles_obey_the_rank_bound(spark, data_dir):
    root = data_dir / "sf0.01"
    catch = jobs.catch_agg(spark, str(root))
    base = catch.where((F.col("year") == 2024) & F.col("orgnr").isNotNull()
                       & (F.col("catch_tonnes") > 0))
    groups = {}
    for r in base.collect():
        groups.setdefault((r.length_group, r.primary_gear), []).append(r)
    out = jobs.ref_groups_approx(spark, str(root)).collect()
    assert len(out) == len(groups)
    for r in out:
        rows = groups[(r.length_group, r.gear_type)]
        assert r.ref_n_vessels == len(rows)
        assert r.ref_catch_p25 <= r.ref_catch_p50 <= r.ref_catch_p75
        for col, measure, q in [("ref_catch_p25", "catch_tonnes", 0.25),
                                ("ref_catch_p50", "catch_tonnes", 0.5),
                                ("ref_catch_p75", "catch_tonnes", 0.75),
                                ("ref_value_p50", "catch_value_knok", 0.5),
                                ("ref_landing_days_p50", "landing_days", 0.5)]:
            values = sorted(float(x[measure]) for x in rows)
            n, v = len(values), r[col]
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_approximate_distinct_counts_within_five_percent(spark, data_dir):
    root = data_dir / "sf0.1"
    exact = {r[0]: r[1:] for r in duck(root).execute(
        "SELECT TRY_CAST(fangstar AS INTEGER) y, count(DISTINCT fartoy_id), count(DISTINCT art),"
        " count(*) FROM landings WHERE year BETWEEN 2020 AND 2025"
        " AND TRY_CAST(fangstar AS INTEGER) BETWEEN 2020 AND 2025 GROUP BY 1").fetchall()}
    out = jobs.distinct_vessels_approx(spark, str(root)).collect()
    assert {r.year for r in out} == set(exact)
    for r in out:
        vessels, species, lines = exact[r.year]
        assert abs(r.n_vessels_approx - vessels) <= 0.05 * vessels
        assert abs(r.n_species_approx - species) <= 0.05 * species
        assert r.n_lines == lines


def test_identity_clusters_match_a_union_find(spark, data_dir):
    root = data_dir / "sf0.01"
    con = duck(root)
    reg = con.execute("SELECT vessel_id, radio_call_sign FROM vessels"
                      " WHERE snapshot_date = (SELECT max(snapshot_date) FROM vessels)").fetchall()
    pairs = [(r.callsign, r.mmsino) for r in jobs.callsign_crosswalk(spark, str(root)).collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v, c in reg:
        find(f"v:{v}")
        if c is not None:
            parent[find(f"v:{v}")] = find(f"c:{c}")
    for c, m in pairs:
        parent[find(f"c:{c}")] = find(f"m:{m}")
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    expected = {x: (min(ms), len(ms)) for ms in members.values() for x in ms}
    prefix = {"vessel": "v", "callsign": "c", "mmsi": "m"}
    got = {f"{prefix[r.node_type]}:{r.node_value}": (r.cluster_id, r.cluster_size)
           for r in jobs.identity_clusters(spark, str(root)).collect()}
    assert got == expected


def test_capacity_rows_come_in_key_order(spark, data_dir):
    rows = jobs.capacity_utilization(spark, str(data_dir / "sf0.01")).collect()
    keys = [(r.year is None, r.year, r.length_group is None, r.length_group or "",
             r.gear_type is None, r.gear_type or "") for r in rows]
    assert keys == sorted(keys)


def test_results_do_not_depend_on_shuffle_partitions(spark, data_dir):
    root = str(data_dir / "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([rows_of(jobs.catch_agg(spark, root)),
                            rows_of(jobs.capacity_utilization(spark, root)),
                            rows_of(jobs.ref_groups(spark, root))])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_peer_percentiles_are_ordered(spark, data_dir):
    for r in jobs.ref_groups(spark, str(data_dir / "sf0.01")).collect():
        assert r.ref_catch_p25 <= r.ref_catch_p50 <= r.ref_catch_p75
        assert not math.isnan(r.ref_value_p50)

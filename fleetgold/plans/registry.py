"""Registry snapshot series: the current snapshot, changes between the two
newest snapshots, ownership spells, and identity clusters of vessels, call
signs and MMSIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgold.operators.graph import connected_components
from fleetgold.sources.selection import latest_snapshot, second_latest_date


def registry_latest_snapshot(vessels: DataFrame) -> DataFrame:
    """Every row of the newest snapshot, unchanged."""
    return latest_snapshot(vessels)


DIFF_FIELDS = [("orgnr", "owner_changed"), ("name", "renamed"),
               ("radio_call_sign", "callsign_changed")]


def registry_snapshot_diff(vessels: DataFrame) -> DataFrame:
    """Vessels added, removed, re-owned, renamed or given a new call sign
    between the two newest snapshots (NULL-safe comparisons); no rows when
    there is only one snapshot."""
    dates = F.broadcast(second_latest_date(vessels).where(F.col("old_date").isNotNull()))
    tagged = vessels.join(dates, (F.col("snapshot_date") == F.col("new_date"))
                          | (F.col("snapshot_date") == F.col("old_date")))
    keep = ["vessel_id"] + [c for c, _ in DIFF_FIELDS]
    new = tagged.where(F.col("snapshot_date") == F.col("new_date")).select(
        *[F.col(c).alias(f"n_{c}") for c in keep]).withColumn("_in_new", F.lit(True))
    old = tagged.where(F.col("snapshot_date") == F.col("old_date")).select(
        *[F.col(c).alias(f"o_{c}") for c in keep]).withColumn("_in_old", F.lit(True))
    j = new.join(old, new["n_vessel_id"] == old["o_vessel_id"], "full_outer")
    both = F.col("_in_new").isNotNull() & F.col("_in_old").isNotNull()
    changes = [
        F.when(F.col("_in_old").isNull(), F.struct(F.lit("added").alias("change"),
               F.lit(None).cast("string").alias("old_value"),
               F.lit(None).cast("string").alias("new_value"))),
        F.when(F.col("_in_new").isNull(), F.struct(F.lit("removed").alias("change"),
               F.lit(None).cast("string").alias("old_value"),
               F.lit(None).cast("string").alias("new_value"))),
    ]
    for col, label in DIFF_FIELDS:
        differs = both & ~F.col(f"o_{col}").eqNullSafe(F.col(f"n_{col}"))
        changes.append(F.when(differs, F.struct(F.lit(label).alias("change"),
                                                F.col(f"o_{col}").alias("old_value"),
                                                F.col(f"n_{col}").alias("new_value"))))
    out = j.select(F.coalesce("n_vessel_id", "o_vessel_id").alias("vessel_id"),
                   F.explode(F.filter(F.array(*changes), lambda c: c.isNotNull())).alias("c"))
    return out.select("vessel_id", "c.change", "c.old_value", "c.new_value")


def registry_owner_history(vessels: DataFrame) -> DataFrame:
    """One row per spell of unchanged owner (NULL is an owner of its own) over
    consecutive snapshots; a vessel missing from a snapshot ends its spell.

    Snapshot dates are numbered once (one row per snapshot, a small table);
    a spell is then a run where snapshot number minus the row's position
    within (vessel, owner) stays constant, so each vessel's history is
    handled within its own group.
    """
    dates = vessels.select("snapshot_date").distinct()
    numbered = dates.withColumn("_k", F.row_number().over(Window.orderBy("snapshot_date")))
    last_k = numbered.agg(F.max("_k").alias("_last"))
    rows = vessels.select("vessel_id", "orgnr", "snapshot_date").distinct() \
        .join(numbered, "snapshot_date")
    pos = F.row_number().over(Window.partitionBy("vessel_id", "orgnr").orderBy("_k"))
    runs = rows.withColumn("_run", F.col("_k") - pos)
    spells = runs.groupBy("vessel_id", "orgnr", "_run").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("_k").alias("_end"))
    nxt = numbered.select((F.col("_k") - 1).alias("_end"), F.col("snapshot_date").alias("valid_to"))
    out = spells.join(nxt, "_end", "left")
    return out.select("vessel_id", "orgnr", "valid_from", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"))


def identity_clusters(reg: DataFrame, crosswalk: DataFrame, checkpoint_every: int = 1,
                      max_rounds: int = 100) -> DataFrame:
    """Connect registry vessels, call signs and MMSIs into clusters.

    Nodes are labelled ``v:<vessel id>``, ``c:<call sign>``, ``m:<MMSI>``;
    edges join a current-registry vessel to its call sign and a crosswalk call
    sign to its MMSI. Each node gets the smallest label of its connected
    component and the component's size.
    """
    vid = F.concat(F.lit("v:"), F.col("vessel_id").cast("string"))
    vessel_nodes = reg.select(vid.alias("node")).distinct()
    e1 = reg.where(F.col("radio_call_sign").isNotNull()).select(
        vid.alias("src"), F.concat(F.lit("c:"), F.col("radio_call_sign")).alias("dst"))
    e2 = crosswalk.select(F.concat(F.lit("c:"), F.col("callsign")).alias("src"),
                          F.concat(F.lit("m:"), F.col("mmsino").cast("string")).alias("dst"))
    edges = e1.unionByName(e2).distinct()
    labels = connected_components(vessel_nodes, edges, checkpoint_every, max_rounds)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = labels.join(sizes, "component")
    kind = F.substring("node", 1, 1)
    node_type = (F.when(kind == "v", F.lit("vessel")).when(kind == "c", F.lit("callsign"))
                 .otherwise(F.lit("mmsi")))
    return out.select(node_type.alias("node_type"),
                      F.expr("substring(node, 3)").alias("node_value"),
                      F.col("component").alias("cluster_id"), "cluster_size")


REGISTRY_LATEST_SNAPSHOT_SQL = """
SELECT * FROM vessels WHERE snapshot_date = (SELECT max(snapshot_date) FROM vessels)"""

REGISTRY_SNAPSHOT_DIFF_SQL = """
WITH d AS (SELECT DISTINCT snapshot_date FROM vessels ORDER BY snapshot_date DESC LIMIT 2),
nd AS (SELECT max(snapshot_date) AS dt FROM d),
od AS (SELECT min(snapshot_date) AS dt FROM d HAVING count(*) = 2),
n AS (SELECT * FROM vessels WHERE snapshot_date = (SELECT dt FROM nd)),
o AS (SELECT * FROM vessels WHERE snapshot_date = (SELECT dt FROM od))
SELECT n.vessel_id, 'added' AS change, NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
FROM n WHERE EXISTS (SELECT 1 FROM od) AND n.vessel_id NOT IN (SELECT vessel_id FROM o)
UNION ALL
SELECT o.vessel_id, 'removed', NULL, NULL FROM o WHERE o.vessel_id NOT IN (SELECT vessel_id FROM n)
UNION ALL
SELECT n.vessel_id, 'owner_changed', o.orgnr, n.orgnr FROM n JOIN o ON n.vessel_id = o.vessel_id
WHERE n.orgnr IS DISTINCT FROM o.orgnr
UNION ALL
SELECT n.vessel_id, 'renamed', o.name, n.name FROM n JOIN o ON n.vessel_id = o.vessel_id
WHERE n.name IS DISTINCT FROM o.name
UNION ALL
SELECT n.vessel_id, 'callsign_changed', o.radio_call_sign, n.radio_call_sign
FROM n JOIN o ON n.vessel_id = o.vessel_id
WHERE n.radio_call_sign IS DISTINCT FROM o.radio_call_sign"""

REGISTRY_OWNER_HISTORY_SQL = """
WITH d AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS k
           FROM (SELECT DISTINCT snapshot_date FROM vessels)),
r AS (SELECT DISTINCT v.vessel_id, v.orgnr, d.k, v.snapshot_date
      FROM vessels v JOIN d ON v.snapshot_date = d.snapshot_date),
g AS (SELECT *, k - row_number() OVER (PARTITION BY vessel_id, orgnr ORDER BY k) AS run FROM r),
s AS (SELECT vessel_id, orgnr, min(snapshot_date) AS valid_from, max(k) AS last_k
      FROM g GROUP BY vessel_id, orgnr, run)
SELECT s.vessel_id, s.orgnr, s.valid_from, d.snapshot_date AS valid_to,
       d.snapshot_date IS NULL AS is_current
FROM s LEFT JOIN d ON d.k = s.last_k + 1"""

"""Operators without a SQL statement, against brute-force versions on small
tables built in the test (ties, NULLs, several slices)."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetgold.operators.aggregates import latest_per_key
from fleetgold.operators.graph import connected_components
from fleetgold.operators.ranking import rank_desc


def brute_rank(rows, dense):
    out = {}
    for key, g, v in rows:
        same = [w for _, h, w in rows if h == g]
        if v is None:
            vals = [w for w in same if w is not None]
            out[key] = (len(set(vals)) if dense else len(vals)) + 1
        else:
            greater = [w for w in same if w is not None and w > v]
            out[key] = (len(set(greater)) if dense else len(greater)) + 1
    return out


def test_rank_matches_brute_force_with_ties_and_nulls(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice(["a", "b", "c"]), rnd.choice([None, 1, 2, 2, 3, 5, 5, 5, 8]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "k long, g string, v long")
    for dense in (False, True):
        got = {r.k: r.r for r in rank_desc(df, "v", "r", ["g"], dense, slices=4).collect()}
        assert got == brute_rank(rows, dense)
        flat = [(k, "all", v) for k, _, v in rows]
        got = {r.k: r.r for r in rank_desc(df, "v", "r", dense=dense, slices=3).collect()}
        assert got == brute_rank(flat, dense)


def test_rank_agrees_with_window_rank(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("k"), (F.col("id") % 17).alias("v"))
    got = rank_desc(df, "v", "r", slices=5)
    exp = df.withColumn("e", F.rank().over(Window.orderBy(F.desc("v"))))
    assert got.join(exp, "k").where(F.col("r") != F.col("e")).count() == 0


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    edges += [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(40)]  # one long path
    par = {}

    def find(x):
        while par.setdefault(x, x) != x:
            par[x] = par[par[x]]
            x = par[x]
        return x

    for n in nodes:
        find(n)
    for a, b in edges:
        par[find(a)] = find(b)
    groups = {}
    for x in list(par):
        groups.setdefault(find(x), []).append(x)
    expected = {x: min(members) for members in groups.values() for x in members}
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"))
    assert {r.node: r.component for r in got.collect()} == expected


def test_latest_per_key_orders_nulls_last_and_breaks_ties(spark):
    rows = [("a", None, "z"), ("a", 5, "b"), ("a", 5, "c"), ("b", None, "x"), ("b", None, "y"),
            ("c", 1, None), ("c", 1, "q")]
    df = spark.createDataFrame(rows, "k string, t long, s string")
    got = {r.k: r.s for r in latest_per_key(df, ["k"], "t", "s", ["t", "s"]).collect()}
    assert got == {"a": "c", "b": "y", "c": "q"}


def brute_percentile(values, q):
    v = sorted(values)
    pos = q * (len(v) - 1)
    lo, hi = int(pos // 1), -int(-pos // 1)
    if lo == hi or v[lo] == v[hi]:
        return float(v[lo])
    return (hi - pos) * v[lo] + (pos - lo) * v[hi]


def test_exact_percentiles_match_brute_force_and_spark(spark, monkeypatch):
    import fleetgold.operators.ranking as ranking
    from fleetgold.operators.ranking import exact_percentiles
    monkeypatch.setattr(ranking, "RANK_BUCKET", 7)  # many buckets on small data
    rnd = random.Random(11)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([None, 0.5, 1.0, 2.5, 2.5, 4.0, 9.5]))
            for _ in range(400)] + [("solo", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r.g: [r[f"_p{i}"] for i in range(len(qs))]
           for r in exact_percentiles(df, "v", qs, ["g"], slices=4).collect()}
    groups = {g for g, _ in rows}
    for g in groups:
        vals = [v for h, v in rows if h == g and v is not None]
        assert got[g] == [brute_percentile(vals, q) for q in qs]
    builtin = {r.g: r.p for r in df.groupBy("g").agg(F.percentile("v", qs).alias("p")).collect()}
    assert got == builtin


def test_rank_without_a_slice_count_matches_brute_force(spark):
    rnd = random.Random(9)
    rows = [(i, rnd.choice(["a", "b"]), rnd.choice([None, 1, 2, 2, 7])) for i in range(200)]
    df = spark.createDataFrame(rows, "k long, g string, v long")
    for dense in (False, True):
        got = {r.k: r.r for r in rank_desc(df, "v", "r", ["g"], dense).collect()}
        assert got == brute_rank(rows, dense)

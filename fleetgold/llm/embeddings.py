"""Linking near-identical embedding vectors.

Random hyperplanes give each vector a sign pattern in several tables. Vectors
that share a label and a pattern in some table are compared exactly; a pair is
counted in the first table that brings it together, so no pair is counted
twice and none has to be stored. Links become clusters by distributed
connected components.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgold.operators.graph import connected_components
from fleetgold.runtime import materialize, run_folder

TABLES, PLANES = 24, 12
#: Rows of one bucket that are compared with another such block at a time.
BLOCK = 1024
#: Rows of small buckets that are compared in one call, about.
TOGETHER = 10_000


def _signs(vectors: np.ndarray, tables: int, planes: int) -> np.ndarray:
    """Each row's sign pattern in each table."""
    normals = np.random.default_rng(11).standard_normal((vectors.shape[1], tables * planes))
    above = (vectors @ normals > 0).reshape(len(vectors), tables, planes)
    return (above @ (1 << np.arange(planes))).astype(np.int16)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _forest(near: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same rows as all links of a boolean matrix."""
    edges, left = [], np.ones(len(near), bool)
    for root in range(len(near)):
        stack = [root] if left[root] else []
        left[root] = False
        while stack:
            at = stack.pop()
            found = np.flatnonzero(near[at] & left)
            left[found] = False
            edges += [(at, x) for x in found.tolist()]
            stack += found.tolist()
    return edges


def near_vectors(vectors: DataFrame, threshold: float = 0.98, tables: int = TABLES,
                 planes: int = PLANES) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors``
    (``vec_id``, ``embedding``, ``label``; other columns are ignored).

    Two rows are linked if their labels are equal and not null and their
    cosine in double precision is at least ``threshold``. Null, empty or zero
    vectors and those with null or non-finite components link with nothing;
    nor do vectors of different lengths. Equal vectors are compared once and
    counted as often as they occur. Rows with a null ``vec_id`` link with
    nothing and have no component; rows that repeat a ``vec_id`` count as separate vectors.
    With 24 tables of 12 planes, a pair at 0.98 is missed once in 10**6.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"),
                          F.col("label").cast("string"))
    sound = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.exists("v", lambda x: x != 0)
             & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    keyed = rows.select("vec_id", F.when(sound, F.xxhash64("label", "v")).alias("copy"), "label", "v")
    distinct = materialize(
        keyed.where(F.col("copy").isNotNull()).groupBy("copy", "label", "v")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n")), run_folder(spark, "near_vectors"))

    def signed(batches):
        for pdf in batches:
            for _, part in pdf.groupby(pdf["v"].map(len)):
                sigs = _signs(_unit(np.stack(part["v"].to_numpy())), tables, planes)
                yield part.assign(signs=list(sigs))

    signs = distinct.mapInPandas(signed, "copy long, label string, v array<double>, id long, n long, signs array<short>")
    bucket = ["label", "table", "sign", "width"]
    members = signs.select("*", F.size("v").alias("width"), F.posexplode("signs").alias("table", "sign"))
    # A bucket of any size is dealt to blocks, and each pair of blocks is one small group.
    sizes = members.groupBy(*bucket).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1") \
        .select(*bucket, F.ceil(F.col("rows") / BLOCK).cast("int").alias("blocks"))
    dealt = (members.join(sizes, bucket)
             .withColumn("own", F.pmod("copy", "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    # Small buckets share a call; a pair of blocks has its own.
    calls = max(1, distinct.count() * tables // TOGETHER)
    dealt = dealt.withColumn("call", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64(*bucket), F.lit(calls)))
                             .otherwise(F.xxhash64(*bucket, "low", "high")))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        copies, vectors, signs, owns, ns, in_table = (pdf[c].to_numpy() for c in ("copy", "v", "signs", "own", "n", "table"))
        two_blocks = (pdf["low"] != pdf["high"]).to_numpy()
        counted, edges = [(copies[:0], ns[:0])], []
        for rows in pdf.groupby([*bucket, "low", "high"], sort=False).indices.values():
            unit, sig = _unit(np.stack(vectors[rows])), np.stack(signs[rows])
            own, copy = owns[rows], copies[rows]
            near = unit @ unit.T >= threshold
            np.fill_diagonal(near, False)
            if two_blocks[rows[0]]:  # each is compared within itself elsewhere
                near &= own[:, None] != own[None, :]
            a, b = np.nonzero(near)
            if not len(a):
                continue
            earlier = (sig[a, :in_table[rows[0]]] == sig[b, :in_table[rows[0]]]).any(1)
            near[a[earlier], b[earlier]] = False
            links = near @ ns[rows]
            counted.append((copy[links > 0], links[links > 0]))
            edges += [(copy[a], copy[b]) for a, b in _forest(near)]
        copy, links = (np.concatenate(x) for x in zip(*counted, strict=True))
        out = pd.DataFrame({"copy": copy, "links": links, "to": pd.array([None] * len(copy), "Int64")})
        forest = pd.DataFrame({"copy": [a for a, _ in edges], "links": 0, "to": pd.array([b for _, b in edges], "Int64")})
        return pd.concat([out, forest.astype({"copy": "int64"})])

    found = materialize(
        dealt.select("copy", "v", "n", "signs", *bucket, "own", "low", "high", "call").groupBy("call")
        .applyInPandas(compare, "copy long, links long, to long"), run_folder(spark, "near_vectors"))
    ids = distinct.select("copy", "id")
    edges = (found.where("to is not null").select("copy", "to").distinct()
             .join(ids, "copy").withColumnRenamed("id", "src")
             .join(ids.select(F.col("copy").alias("to"), F.col("id").alias("dst")), "to").select("src", "dst"))
    components = connected_components(ids.select(F.col("id").alias("node")), edges)
    counted = found.groupBy("copy").agg(F.sum("links").alias("links"))
    facts = (distinct.select("copy", "id", "n").join(counted, "copy", "left")
             .join(components.select(F.col("node").alias("id"), "component"), "id", "left")
             .select("copy", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), F.coalesce("component", "id").alias("component")))
    return (keyed.select("vec_id", "copy").join(facts, "copy", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and clusters of all embeddings at a cosine of 0.98 or more."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))

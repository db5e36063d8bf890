"""Grouping documents that are near copies of one another.

ProbMinHash: every distinct run of five words sends exponential arrivals at a
rate given by its weight to random registers, and the earliest arrival owns a
register. Two texts agree on a register with their probability Jaccard
similarity. Runs of equal registers (bands) bring candidates together; these
are then compared by the exact Jaccard similarity of their distinct word runs.
With equal weights, registers agree just as often as that similarity says. A
text that repeats word runs has a second signature, weighted by how often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgold.llm.bitmap import bitmap_of, may_hold
from fleetgold.llm.rows import row_keys, without_rows
from fleetgold.llm.text import Words, blocks, mix, ranges, span_hashes, words_of
from fleetgold.operators.graph import connected_components
from fleetgold.runtime import materialize, run_folder

SHINGLE = 5
BANDS, BAND_ROWS = 24, 5
#: Word runs that one side of an exact comparison holds at most, about.
BLOCK = 1_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word runs of each text, in order of row and hash: row, hash
    and count. A text of fewer words is one run."""
    n = words.counts
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    starts, full = words.windows(SHINGLE)
    hashes = words.hashes()
    runs = np.concatenate([span_hashes(hashes, starts, starts + SHINGLE),
                           span_hashes(hashes, words.first[short], words.first[short + 1])])
    row = np.concatenate([np.repeat(np.arange(len(n)), full), short])
    order = np.lexsort((runs, row))
    runs, row = runs[order], row[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    return row[at], runs[at], np.diff(np.append(at, len(runs)))


def signatures(row: np.ndarray, runs: np.ndarray, weight: np.ndarray, n: int, registers: int) -> np.ndarray:
    """The ProbMinHash signature of each of n weighted sets, row by row."""
    times, owner = np.full(n * registers, np.inf), np.zeros(n * registers, np.uint64)
    clock, draw = np.zeros(len(runs)), runs
    while len(runs):
        draw = mix(draw + _ODD)
        clock = clock - np.log(((draw >> np.uint64(12)) + np.uint64(1)).astype(float) / 2.0**52) / weight
        at = row * registers + (mix(draw ^ _ODD) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(times, at, clock)
        won = times[at] == clock
        owner[at[won]] = runs[won]
        # An element is done once it is later than all registers of its set.
        going = clock < times.reshape(n, registers).max(1)[row]
        row, runs, weight, clock, draw = row[going], runs[going], weight[going], clock[going], draw[going]
    return owner.reshape(n, registers)


def _bands(signature: np.ndarray) -> np.ndarray:
    n = len(signature)
    bands = span_hashes(signature.ravel(), *(np.arange(n * BANDS) * BAND_ROWS + x for x in (0, BAND_ROWS)))
    return mix(bands.reshape(-1, BANDS) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = words_of(block.column("text"))
        row, runs, count = _shingles(words)
        bands = list(_bands(signatures(row, runs, np.ones(len(runs)), block.num_rows, BANDS * BAND_ROWS)))
        # Without repeats both signatures are the same.
        repeats = np.unique(row[count > 1])
        own = np.isin(row, repeats)
        weighted = signatures(np.searchsorted(repeats, row[own]), runs[own], 1 + np.log(count[own]), len(repeats), BANDS * BAND_ROWS)
        for i, more in zip(repeats.tolist(), _bands(weighted), strict=True):
            bands[i] = np.union1d(bands[i], more)
        text, key = row_keys(block, words)
        some = words.counts > 0
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id").filter(pa.array(some)), pa.array(text[some].view(np.int64)),
             pa.array(key[some].view(np.int64)), pa.array([bands[i] for i in np.flatnonzero(some).tolist()], pa.list_(pa.int64()))],
            ["doc_id", "copy", "key", "bands"])


def _compare(threshold: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        """Links from the texts that are asked for to all others of a group,
        as few as connect what all such links connect."""
        asked = np.flatnonzero(pdf["asked"].to_numpy())
        sets = pdf["runs"].to_list()
        sizes = np.array([len(s) for s in sets])
        owner, runs = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
        order = np.argsort(runs, kind="stable")
        owner, runs = owner[order], runs[order]
        group, links = np.arange(len(sets)), []
        for a in asked.tolist():
            low, high = np.searchsorted(runs, sets[a]), np.searchsorted(runs, sets[a], "right")
            common = np.bincount(owner[ranges(low, high - low)], minlength=len(sets))
            near = np.flatnonzero(common >= threshold * (sizes[a] + sizes - common))
            _, one = np.unique(group[near], return_index=True)
            links += [(a, b) for b in near[one].tolist() if group[b] != group[a]]
            group[np.isin(group, group[near])] = group[a]
        copy = pdf["copy"].to_numpy()
        return pd.DataFrame({"src": copy[[a for a, _ in links]], "dst": copy[[b for _, b in links]]}, dtype="int64")

    return run


def near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``(doc_id, key, class_id, class_key)`` for each row with words.

    Rows share a class if links connect them: equal words, or a Jaccard
    similarity of their distinct five-word runs of at least ``threshold``.
    ``class_id`` is the smallest id of the class, and the row whose ``key`` is
    ``class_key`` stands for it. Null and empty texts have no row here: they
    are copies of nothing. Null ids are never the smallest. A pair at 0.8
    shares no band once in 10**4; groups of any size are compared whole.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    rows = materialize(texts.mapInArrow(_signed, "doc_id long, copy long, key long, bands array<long>"), run_folder(spark, "near_copies"))
    bands = rows.select("copy", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("copy").alias("low"), F.max("copy").alias("high")).where("low < high")
    drawn = materialize(bands.join(shared, "band").where("copy > low").select(F.col("copy").alias("src"), F.col("low").alias("dst")).distinct(),
                        run_folder(spark, "near_copies"))
    candidates = connected_components(drawn.select(F.col("src").alias("node")), drawn) \
        .select(F.col("node").alias("copy"), F.col("component").alias("pool"))
    # One row stands for all equal texts.
    pools = materialize(rows.groupBy("copy").agg(F.min("key").alias("key")).join(candidates, "copy"), run_folder(spark, "near_copies"))
    wanted = spark.sparkContext.broadcast(bitmap_of(pools, "key"))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = words_of(block.column("text"))
            key = row_keys(block, words)[1]
            block = block.filter(pa.array(may_hold(wanted.value, key) & (words.counts > 0)))
            if block.num_rows:
                words = words_of(block.column("text"))
                row, runs, _ = _shingles(words)
                ends = np.searchsorted(row, np.arange(block.num_rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row_keys(block, words)[1].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(runs.view(np.int64)))], ["key", "runs"])

    sets = materialize(texts.mapInArrow(chosen, "key long, runs array<long>").join(pools, "key").select("copy", "pool", "runs"),
                       run_folder(spark, "near_copies"))
    # Most of a pool are near its pivot; only the others are compared with all of the pool.
    # Pivots and the like are stored, as Spark splits a large pool's join only where both sides come straight from a shuffle.
    pivots = materialize(sets.join(pools.groupBy("pool").agg(F.min("copy").alias("copy")), ["pool", "copy"])
                         .dropDuplicates(["pool"]).select("pool", F.col("copy").alias("pivot"), F.col("runs").alias("pivot_runs")),
                         run_folder(spark, "near_copies"))
    common = F.size(F.array_intersect("runs", "pivot_runs"))
    judged = materialize(
        sets.join(pivots, "pool").withColumn("common", common)
        .select("copy", "pool", "pivot", (F.col("common") >= threshold * (F.size("runs") + F.size("pivot_runs") - F.col("common"))).alias("near"),
                F.size("runs").alias("size")), run_folder(spark, "near_copies"))
    parts = materialize(judged.groupBy("pool").agg(
        F.ceil(F.sum("size") / BLOCK).cast("int").alias("all_parts"),
        F.ceil(F.sum(F.when(~F.col("near"), F.col("size"))) / BLOCK).cast("int").alias("far_parts")).where("far_parts > 0"),
        run_folder(spark, "near_copies"))
    members = sets.join(judged.select("copy", "near").distinct(), "copy").join(parts, "pool")
    part = lambda n: F.pmod(F.xxhash64("copy"), n).cast("int")
    asked = members.where(~F.col("near")).select(
        "copy", "runs", "pool", part("far_parts").alias("far"), F.explode(F.sequence(F.lit(0), F.col("all_parts") - 1)).alias("part"), F.lit(True).alias("asked"))
    others = members.select(
        "copy", "runs", "pool", F.explode(F.sequence(F.lit(0), F.col("far_parts") - 1)).alias("far"), part("all_parts").alias("part"), F.lit(False).alias("asked"))
    far_links = asked.unionByName(others).groupBy("pool", "far", "part").applyInPandas(_compare(threshold), "src long, dst long")
    links = materialize(judged.where("near and copy <> pivot").select(F.col("copy").alias("src"), F.col("pivot").alias("dst"))
                        .unionByName(far_links), run_folder(spark, "near_copies"))
    classes = connected_components(links.select(F.col("src").alias("node")), links).withColumnRenamed("node", "copy")
    named = rows.select("doc_id", "key", "copy").join(classes, "copy", "left").withColumn("class", F.coalesce("component", "copy"))
    first = materialize(
        named.groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("head"))
        .select("class", F.col("head.doc_id").alias("class_id"), F.col("head.key").alias("class_key")), run_folder(spark, "near_copies"))
    return named.join(first, "class").select("doc_id", "key", "class_id", "class_key")


def without_near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each class of near copies, the one with the
    smallest id; of rows equal in id and words, one. Rows without words stay."""
    groups = materialize(near_copies(docs, threshold), run_folder(docs.sparkSession, "near_copies"))
    gone = groups.where("key <> class_key").select("key").distinct()
    twice = groups.groupBy("key").count().where("count > 1").select("key")
    return without_rows(docs, gone, once=twice)


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near copies of every document, named by its smallest id;
    a document without words is a class of its own."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    groups = near_copies(docs).select("doc_id", "class_id").distinct()
    return docs.select("doc_id").join(groups, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))

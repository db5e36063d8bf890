"""Compressing vectors to a few bytes each with one codebook a part.

Vectors are cut into equal parts, and every part is replaced by the number of
its nearest codebook entry. The codebooks are learned by Lloyd's rounds whose
members stay where they are: parts lie with the owner of their (position,
entry, salt), owners add up the parts that live with them, and after each
round only parts whose entry changed move on. The salt gives an entry that
holds much of the table many owners. All arithmetic is on whole numbers, so
results do not depend on how the rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgold.operators.ranking import join_null_safe
from fleetgold.runtime import materialize, run_folder

#: Steps a unit of a component is divided into.
SCALE = 1024
#: Components count as at most this many steps, so that no sum overflows.
REACH = 1 << 28
#: Owners of one codebook entry, and parts of one label when errors are added.
SALTS = 32
_CHUNK = 8192


def whole_components(vectors: DataFrame, parts: int) -> DataFrame:
    """``(vec_id, label, v)`` of the sound vectors, ``v`` in whole steps."""
    v = F.col("embedding").cast("array<double>")
    sound = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(sound).select("vec_id", "label", F.transform(
        v, lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(float(REACH))), F.lit(-float(REACH)))).cast("int")).alias("v"))
    longest = rows.agg(F.max(F.size("v"))).first()[0] or 0
    length = max(1, -(-longest // parts)) * parts
    return rows.withColumn("v", F.slice(F.concat("v", F.array_repeat(F.lit(0), length)), 1, length))


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the first of its nearest entries, and the squared distance."""
    most = max(int(np.abs(rows).max(initial=0)), int(np.abs(entries).max(initial=0)))
    exact = np.float64 if rows.shape[1] * 4 * most * most < 2**53 else np.int64  # whole numbers either way
    turned, squares = entries.T.astype(exact) * 2, (entries * entries).sum(1).astype(exact)
    best = np.concatenate([np.argmin(squares - rows[i:i + _CHUNK].astype(exact) @ turned, axis=1)
                           for i in range(0, len(rows), _CHUNK)] or [np.zeros(0, np.int64)])
    return best, ((rows - entries[best]) ** 2).sum(1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def _assigned(members: DataFrame, books: np.ndarray) -> DataFrame:
    """Every part with its nearest entry, and whether that is a new one."""
    shared = members.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, rows = batch.column("position").to_numpy(), _matrix(batch.column("part"))
            entry, error = np.zeros(len(rows), np.int32), np.zeros(len(rows), np.int64)
            for p in np.unique(position):
                at = position == p
                entry[at], error[at] = nearest(rows[at], shared.value[p])
            moved = (entry != batch.column("entry").to_numpy()).astype(np.int32)
            new = {"entry": pa.array(entry), "error": pa.array(error), "moved": pa.array(moved)}
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in names], names)

    names = members.columns
    return members.mapInArrow(run, members.schema)


def _updated(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry as the mean of its members, rounded down; others stay."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            owner = batch.column("position").to_numpy().astype(np.int64) * entries + batch.column("entry").to_numpy()
            order = np.argsort(owner, kind="stable")
            first = np.flatnonzero(np.diff(owner[order], prepend=-1))
            if len(first):
                sums[owner[order][first]] += np.add.reduceat(_matrix(batch.column("part"))[order], first)
                counts += np.bincount(owner, minlength=len(counts))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held), pa.array(counts[held]), *(pa.array(sums[held, i]) for i in range(width))], names)

    names = ["owner", "n", *(f"s{i}" for i in range(width))]
    total = (members.select("position", "entry", "part").mapInArrow(add_up, ", ".join(f"{n} long" for n in names))
             .groupBy("owner").agg(*[F.sum(n).alias(n) for n in names[1:]]).toArrow())
    out = books.reshape(parts * entries, width).copy()
    if total.num_rows:
        sums = np.stack([total[n].to_numpy() for n in names[2:]], axis=1)
        out[total["owner"].to_numpy()] = sums // total["n"].to_numpy()[:, None]
    return out.reshape(books.shape)


def _settle(assigned: DataFrame) -> DataFrame:
    """Stored members; those with a new entry have moved to its owners."""
    path = run_folder(assigned.sparkSession, "codebooks")
    assigned.write.partitionBy("moved").parquet(path)
    stored = assigned.sparkSession.read.schema(assigned.schema).parquet(path).select(*assigned.columns)
    return stored.where("moved = 0").unionByName(
        stored.where("moved = 1").repartition("position", "entry", "salt"))


def compressed(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of all sound vectors, and the codebooks they refer to.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Null vectors and those with null or non-finite components are left
    out. Components become ``floor(1024 * x)``; shorter vectors are filled up
    with zeros to the length of the longest, rounded up to a multiple of
    ``parts``. Codebooks start from the vectors with the smallest ids; with
    fewer vectors than ``entries`` they are that much smaller. An entry without
    members stays as it is, and of equally near entries the first is taken.
    Rows that repeat a ``vec_id`` are vectors of their own.

    Returns ``(vec_id, label, code, error, label_error)``, ``code`` being the
    entry of each part, ``error`` the squared distance to them and
    ``label_error`` its sum over rows with the same label (nulls together);
    and the codebooks as an array (part, entry, component).
    """
    spark = vectors.sparkSession
    whole = whole_components(vectors, parts)
    first = [r.v for r in whole.orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries).select("v").collect()]
    width = len(whole.select("v").first().v) // parts if first else 1
    books = np.array(first, np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)

    cut = F.array(*[F.slice("v", p * width + 1, width) for p in range(parts)])
    # Numbered once and stored: a repeated id still has one row.
    numbered = materialize(whole.withColumn("row", F.monotonically_increasing_id()), run_folder(spark, "codebooks"))
    members = numbered.select(
        "row", "vec_id", "label", F.posexplode(cut).alias("position", "part"), F.lit(-1).alias("entry"),
        F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int").alias("salt"), F.lit(0).cast("long").alias("error"),
        F.lit(0).alias("moved"))
    members = _settle(_assigned(members, books))
    for _ in range(rounds):
        books = _updated(members, books)
        members = _settle(_assigned(members, books))

    codes = materialize(
        members.groupBy("row", "vec_id", "label").agg(
            *[F.max(F.when(F.col("position") == p, F.col("entry"))).alias(f"e{p}") for p in range(parts)],
            F.sum("error").alias("error"))
        .select("vec_id", "label", F.array(*[f"e{p}" for p in range(parts)]).alias("code"), "error",
                F.pmod("row", F.lit(SALTS)).alias("salt")), run_folder(spark, "codebooks"))
    # Salted, as one label may hold much of the table.
    by_label = (codes.groupBy("label").agg(F.sum("error").alias("label_error"))
                .withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long")))))
    return join_null_safe(codes, by_label, ["label", "salt"]).drop("salt"), books


def compressed_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings as hex text, with errors and a digest of the codebooks."""
    codes, books = compressed(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    hex_code = F.concat(*[F.lpad(F.lower(F.hex(F.col("code")[p])), 2, "0") for p in range(len(books))])
    digits = ",".join(map(str, books.ravel().tolist()))
    return codes.select("vec_id", hex_code.alias("code"), "error", "label_error",
                        F.sha2(F.lit(digits), 256).alias("codebooks_sha256"))

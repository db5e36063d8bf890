"""Which pieces of a document also occur in an earlier document.

Pieces (word runs, line runs) are known by a 64-bit key. The first document of
every key is found by a grouping that is combined before its shuffle; then
only keys that occur in several documents are read from the texts once more,
picked by a bitmap of fixed size, and matched exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgold.llm.bitmap import bitmap_of, may_hold
from fleetgold.llm.text import blocks
from fleetgold.runtime import materialize, run_folder

#: Keys of a block of texts, and the row in the block that each belongs to.
Keys = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
#: Stands for a null id: such documents come after all others.
LAST = 2**63 - 1


def keys_of(docs: DataFrame, keys: Keys, within: np.ndarray | None = None) -> DataFrame:
    """``(key, doc)``, each pair once for a block of documents."""
    shared = docs.sparkSession.sparkContext.broadcast(within) if within is not None else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            key, row = keys(block.column("text"))
            if shared is not None:
                found = may_hold(shared.value, key)
                key, row = key[found], row[found]
            ids = block.column("doc").to_numpy(zero_copy_only=False)[row]
            order = np.lexsort((ids, key)) if shared is None else np.lexsort((key, ids))
            key, ids = key[order], ids[order]
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]) | (ids[1:] != ids[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(key[new].view(np.int64)), pa.array(ids[new])], ["key", "doc"])

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"), "text").mapInArrow(run, "key long, doc long")


def found_earlier(docs: DataFrame, keys: Keys) -> DataFrame:
    """``(doc, keys)``: for each document the keys that a smaller id has too."""
    spark = docs.sparkSession
    first = materialize(
        keys_of(docs, keys).groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
        .where("first < last").select("key", "first"), run_folder(spark, "found_earlier"))
    return (keys_of(docs, keys, bitmap_of(first, "key")).join(first, "key").where("doc > first")
            .groupBy("doc").agg(F.collect_list("key").alias("keys")))


def with_earlier(docs: DataFrame, keys: Keys) -> DataFrame:
    """Each row of ``docs`` as ``row`` with its ``text`` and the ``keys`` found earlier."""
    return (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text",
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"))
            .join(found_earlier(docs, keys), "doc", "left").select("row", "text", "keys"))


def repeated(keys: np.ndarray, rows: np.ndarray, found: pa.Array) -> np.ndarray:
    """Whether each key also stands before it in its own text, or is among
    the keys its row was given."""
    own = keys ^ (rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    out = np.zeros(len(keys), bool)
    out[order[1:]] = own[order[1:]] == own[order[:-1]]
    lists = found.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    sizes = found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    lists = np.sort(lists ^ (np.repeat(np.arange(len(found)), sizes).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    if len(lists):
        out |= lists[np.minimum(np.searchsorted(lists, own), len(lists) - 1)] == own
    return out


def covered(starts: np.ndarray, sizes: np.ndarray | int, n: int) -> np.ndarray:
    """Which of n places lie in any of the given runs."""
    edges = np.bincount(starts, minlength=n + 1).astype(np.int64)
    edges -= np.bincount(starts + sizes, minlength=n + 1)[:n + 1]
    return np.cumsum(edges)[:n] > 0

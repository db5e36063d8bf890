"""Dropping single rows of a table of documents, known by their id and words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgold.llm.bitmap import bitmap_of, may_hold
from fleetgold.llm.text import Words, blocks, mix, span_hashes, words_of


def row_keys(block: pa.RecordBatch, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Of each row: a hash of its words, and one of its ``doc_id`` and words."""
    text = span_hashes(words.hashes(), words.first[:-1], words.first[1:])
    ids = block.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return text, mix(text + ids * np.uint64(0x9E3779B97F4A7C15))


def without_rows(docs: DataFrame, gone: DataFrame, once: DataFrame | None = None) -> DataFrame:
    """``docs`` without the rows whose key is in ``gone`` (column ``key``);
    of the rows that share a key in ``once``, one stays.

    Only rows that a bitmap of these keys lets through are shuffled.
    """
    asked = docs.sparkSession.sparkContext.broadcast(bitmap_of(gone if once is None else gone.unionByName(once), "key"))
    columns = docs.columns
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col("doc_id").cast("long"), "text")

    def split(in_bitmap: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                key = row_keys(block, words_of(block.column("text")))[1]
                here = may_hold(asked.value, key) == in_bitmap
                yield pa.RecordBatch.from_arrays(
                    [block.column("row"), pa.array(key.view(np.int64))], ["row", "key"]).filter(pa.array(here))

        return whole.mapInArrow(run, f"row {whole.schema['row'].dataType.simpleString()}, key long")

    maybe = split(True).join(gone, "key", "left_anti")
    if once is not None:
        maybe = maybe.dropDuplicates(["key"])
    return split(False).unionByName(maybe).select(*[F.col(f"row.`{c}`").alias(c) for c in columns])

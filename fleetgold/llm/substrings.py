"""Removing word passages that an earlier document already holds.

Seed and extend: winnowing picks anchors, short word runs chosen by their hash
so that equal passages choose equal anchors. Anchors that several documents
share are the seeds. Around each seed the match is extended both ways by the
windows of ``length`` words that contain it; windows found earlier join into
maximal repeats, and their words are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgold.llm.bitmap import bitmap_of, may_hold
from fleetgold.llm.copies import covered, keys_of, repeated, with_earlier
from fleetgold.llm.text import Words, blocks, span_hashes, words_of
from fleetgold.runtime import materialize, run_folder

ANCHOR = 8


def _windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all windows: first word, row and hash."""
    starts, n = words.windows(length)
    return starts, np.repeat(np.arange(len(n)), n), span_hashes(words.hashes(), starts, starts + length)


def _anchors(words: Words, starts: np.ndarray, length: int) -> np.ndarray:
    """The anchor of each window: the smallest hash of ``ANCHOR`` words in it."""
    n = max(0, len(words.starts) - ANCHOR + 1)
    if not len(starts):
        return np.zeros(0, np.uint64)
    grams = span_hashes(words.hashes(), np.arange(n), np.arange(n) + ANCHOR)
    span, low = length - ANCHOR + 1, grams
    reach = 1
    while 2 * reach <= span:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    return np.minimum(low[starts], low[starts + span - reach])


def without_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """Each row of ``docs`` with ``n_words``, ``n_removed`` and ``kept``, its
    remaining words joined by one space; the row's other columns are in ``row``.

    A word goes if a window of ``length`` words around it also starts earlier:
    in a document with a smaller id, or before it in the same text. Windows are
    judged on the input. A null text has no words. Null ids come after all
    others; rows that share an id are not earlier than one another.
    """
    spark = docs.sparkSession

    def anchors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = words_of(texts)
        starts, n = words.windows(length)
        anchor, row = _anchors(words, starts, length), np.repeat(np.arange(len(n)), n)
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
        return anchor[new], row[new]

    seeds = materialize(keys_of(docs, anchors).groupBy("key").agg(F.min("doc").alias("a"), F.max("doc").alias("b"))
                        .where("a < b").select("key"), run_folder(spark, "without_repeats"))
    shared = spark.sparkContext.broadcast(bitmap_of(seeds, "key"))

    def extended(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = words_of(texts)
        starts, row, window = _windows(words, length)
        near = may_hold(shared.value, _anchors(words, starts, length))
        return window[near], row[near]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = words_of(block.column("text"))
            starts, row, window = _windows(words, length)
            gone = covered(starts[repeated(window, row, block.column("keys"))], length, len(words.starts))
            kept = []
            for i, text in enumerate(block.column("text").to_pylist()):
                own = gone[words.first[i]:words.first[i + 1]]
                parts = (text or "").encode().split()
                kept.append(b" ".join(parts if not own.any() else [p for p, g in zip(parts, own.tolist(), strict=True) if not g]))
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            yield pa.RecordBatch.from_arrays(
                [block.column("row"), pa.array(words.counts), pa.array(removed), pa.array(kept).cast(pa.string())],
                ["row", "n_words", "n_removed", "kept"])

    found = with_earlier(docs, extended)
    return found.mapInArrow(cut, f"row {found.schema['row'].dataType.simpleString()}, n_words long, n_removed long, kept string")


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are gone."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

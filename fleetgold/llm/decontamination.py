"""Finding passages of test items in training documents.

Every run of three words of a test item is a seed. Where a document holds one,
the passage around it is aligned with the item by Smith-Waterman, so edited
and paraphrased copies score as well as exact ones. Most passages only share a
common phrase; they hold too few of the item's words to reach the threshold
and are passed over before the alignment. Very short items count only as exact
copies: all their words together are their one seed. Test items go to the documents, a
portion at a time, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgold.llm.rows import row_keys, without_rows
from fleetgold.llm.text import blocks, fold_ascii, ranges, span_hashes, words_of
from fleetgold.runtime import materialize, run_folder

SEED = 3
#: Edited copies of items of fewer words cannot be told from common phrases.
LEAST_WORDS = 8
#: Words of the items that are looked for in one reading of the documents, about.
PORTION = 1 << 21
#: Passage words that are aligned together.
TOGETHER = 200_000
_SLOTS = 1 << 22

#: Case and punctuation do not count: letters, digits and all beyond ASCII make words.
_FOLD = fold_ascii()
_BREAKS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def _items(benchmark: DataFrame) -> DataFrame:
    """``(item_id, words)``: the hashes of each item's words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = words_of(block.column("text"), _BREAKS)
            lists = pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), pa.array(words.hashes(_FOLD).view(np.int64)))
            yield pa.RecordBatch.from_arrays([block.column("item_id"), lists], ["item_id", "words"]).filter(pa.array(words.counts > 0))

    return benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(run, "item_id long, words array<long>")


@dataclass
class Portion:
    """Some items: item i has the id ``ids[i]`` and ``size[i]`` words from
    ``first[i]`` on. ``seeds`` are in order, each with the item it is from."""

    ids: np.ndarray
    words: np.ndarray
    first: np.ndarray
    size: np.ndarray
    seeds: np.ndarray
    owner: np.ndarray
    slots: np.ndarray
    lengths: list[int]

    @classmethod
    def of(cls, items: pa.Table) -> Portion:
        lists = items["words"].combine_chunks()
        words = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        size = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        first = np.cumsum(size) - size
        length = np.where(size < LEAST_WORDS, size, SEED)
        n = size - length + 1
        starts, owner = ranges(first, n), np.repeat(np.arange(len(size)), n)
        seeds = span_hashes(words, starts, starts + length[owner])
        order = np.lexsort((owner, seeds))
        seeds, owner = seeds[order], owner[order]
        new = np.append(True, (seeds[1:] != seeds[:-1]) | (owner[1:] != owner[:-1]))[:len(seeds)]
        slots = np.zeros(_SLOTS, bool)
        slots[seeds % np.uint64(_SLOTS)] = True
        return cls(items["item_id"].to_numpy(), words, first, size, seeds[new], owner[new], slots, np.unique(length).tolist())

    def passages(self, hashes: np.ndarray, first: np.ndarray, threshold: float) -> tuple[np.ndarray, ...]:
        """Where texts share a seed with an item: text, item, and the start and
        end of all words that an alignment through the seed could reach."""
        hits = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for length in self.lengths:
            at = ranges(first[:-1], np.maximum(np.diff(first) - length + 1, 0))
            runs = span_hashes(hashes, at, at + length)
            some = self.slots[runs % np.uint64(_SLOTS)]
            hits.append((at[some], runs[some]))
        at, runs = (np.concatenate(x) for x in zip(*hits, strict=True))
        low = np.searchsorted(self.seeds, runs)
        n = np.searchsorted(self.seeds, runs, "right") - low
        item, at = self.owner[ranges(low, n)], np.repeat(at, n)
        row = np.searchsorted(first, at, "right") - 1
        order = np.lexsort((at, item, row))
        item, at, row = item[order], at[order], row[order]
        # An item's words can stand apart by as many others as its score allows.
        reach = np.ceil(self.size[item] * max(1, 3 - 2 * threshold)).astype(np.int64)
        new = np.append(True, (np.diff(row) > 0) | (np.diff(item) != 0) | (np.diff(at) > 2 * reach[1:]))[:len(at)]
        low = np.flatnonzero(new)
        high = np.append(low[1:], len(at))[:len(low)] - 1
        row, item, reach = row[low], item[low], reach[low]
        return row, item, np.maximum(at[low] - reach, first[row]), np.minimum(at[high] + reach, first[row + 1])


def align(items: np.ndarray, passages: np.ndarray, gap: float = 0.5, miss: float = 0.5) -> np.ndarray:
    """Smith-Waterman scores of rows of word hashes: 1 for an equal word, less
    ``miss`` for another and ``gap`` for one left out or put in. Rows are
    padded with 0 (items) and 1 (passages)."""
    slope = gap * np.arange(passages.shape[1] + 1)
    above, best = np.zeros((len(items), passages.shape[1] + 1)), np.zeros(len(items))
    for i in range(items.shape[1]):
        row = np.zeros_like(above)
        row[:, 1:] = np.maximum(above[:, :-1] + np.where(passages == items[:, i:i + 1], 1, -miss), above[:, 1:] - gap)
        above = np.maximum(np.maximum.accumulate(row + slope, 1) - slope, 0)
        np.maximum(best, above.max(1), out=best)
    return best


def _padded(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, fill: int) -> np.ndarray:
    place = np.arange(sizes.max())
    return np.where(place < sizes[:, None], values[np.minimum(starts[:, None] + place, len(values) - 1)], np.uint64(fill))


def _scores(items: Portion, item: np.ndarray, hashes: np.ndarray, start: np.ndarray, end: np.ndarray, threshold: float) -> np.ndarray:
    """The alignment score of each passage by its item's length; 0 where it is below ``threshold``."""
    scores, size = np.zeros(len(item)), end - start
    order = np.argsort(-size, kind="stable")
    at = 0
    while at < len(order):
        some = order[at:at + max(1, TOGETHER // size[order[at]])]
        at += len(some)
        words, passages = _padded(items.words, items.first[item[some]], items.size[item[some]], 0), _padded(hashes, start[some], size[some], 1)
        # No alignment scores more than the item has words that the passage holds.
        most = sum((passages == words[:, i:i + 1]).any(1).astype(np.int64) for i in range(words.shape[1]))
        near = most >= threshold * items.size[item[some]]
        if near.any():
            scores[some[near]] = align(words[near], passages[near]) / items.size[item[some[near]]]
    return np.where(scores >= threshold, scores, 0)


def leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``(key, doc_id, item_id, score)``: documents that hold an item of
    ``benchmark`` (``item_id``, ``text``) with an alignment score of at least
    ``threshold`` of the item's length; an exact copy scores 1.

    A copy has to share three words in a row with its item, and all words in a
    row if the item has fewer than 8. Null texts are passed over. Rows that share a ``doc_id``
    are judged one by one; ``key`` names a row by id and words.
    """
    spark = docs.sparkSession
    items = materialize(_items(benchmark), run_folder(spark, "leaks"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    portions = -(-(items.agg(F.sum(F.size("words"))).first()[0] or 1) // PORTION)

    def found(portion: int) -> DataFrame:
        shared = spark.sparkContext.broadcast(Portion.of(items.where(F.pmod(F.xxhash64("words"), F.lit(portions)) == portion).toArrow()))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                words = words_of(block.column("text"), _BREAKS)
                hashes = words.hashes(_FOLD)
                row, item, start, end = shared.value.passages(hashes, words.first, threshold)
                score = _scores(shared.value, item, hashes, start, end, threshold)
                held = score > 0
                if held.any():
                    keys = row_keys(block, words_of(block.column("text")))[1].view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[row[held]]), block.column("doc_id").take(pa.array(row[held])),
                         pa.array(shared.value.ids[item[held]], pa.int64()), pa.array(score[held])], ["key", "doc_id", "item_id", "score"])

        return texts.mapInArrow(run, "key long, doc_id long, item_id long, score double")

    return (reduce(DataFrame.unionByName, map(found, range(portions)))
            .groupBy("key", "doc_id", "item_id").agg(F.max("score").alias("score")))


def without_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that hold a test item; see :func:`leaks`."""
    found = materialize(leaks(docs, benchmark, threshold), run_folder(docs.sparkSession, "leaks"))
    return without_rows(docs, found.select("key").distinct())


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its score."""
    found = leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "item_id", "score")

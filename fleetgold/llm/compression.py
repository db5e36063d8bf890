"""Prediction by partial matching: how likely a text is, byte by byte.

A trie over byte contexts holds how often each byte followed each context of
up to ``ORDER`` bytes. A byte is coded in the longest context that knows it;
every longer one adds the cost of escaping from it, and bytes it could have
coded are excluded below. The probabilities of all bytes add up to one.

No string is left out, so the trie of a large corpus fits no single machine.
It is cut into slices instead: all that decides how a byte is coded after some
three bytes lies in the slice of these three, but for strings of up to three
bytes, which every slice gets. UTF-8 has less than 2**23 such strings, and a
slice has no more strings than three further bytes allow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgold.llm.text import blocks, buffer_of, fold_ascii
from fleetgold.runtime import materialize, run_folder

ORDER = 5
#: Bytes of the longest strings that every slice of the trie gets.
SHORT = 3
#: Small slices share a call, with about so many strings together.
TOGETHER = 1 << 18
#: Stands before and after each text; no UTF-8 text holds this byte.
EDGE = 255

_FOLD = fold_ascii().astype(np.uint8)


def grams(texts: pa.Array, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts and each text's end: the byte in the lowest
    place and the ``order`` bytes before it above; and how many a text has."""
    data, offsets = buffer_of(texts)
    size = np.diff(offsets)
    spread = np.full(len(data) + len(size) * (order + 1), EDGE, np.uint8)
    text = np.repeat(np.arange(len(size)), size)
    spread[np.arange(len(data)) + text * (order + 1) + order] = _FOLD[data]
    out = spread.astype(np.uint64)
    for back in range(1, order + 1):
        out[back:] |= spread[:-back].astype(np.uint64) << np.uint64(8 * back)
    inside = np.ones(len(spread), bool)
    inside[(offsets[:-1] + np.arange(len(size)) * (order + 1))[:, None] + np.arange(order)] = False
    return out[inside], size + 1


def _low(strings: np.ndarray, n: int) -> np.ndarray:
    return strings & np.uint64((1 << 8 * n) - 1)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order, and how often each occurs."""
    values = np.sort(values)
    at = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return values[at], np.diff(np.append(at, len(values)))


def _endings(strings: np.ndarray, n: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different last ``size`` bytes of the strings, and their counts."""
    ends, at = np.unique(_low(strings, size), return_inverse=True)
    return ends, np.bincount(at, n, len(ends))


class Trie:
    """Contexts of up to ``ORDER`` bytes and the bytes that follow them, from
    the counts ``n`` of whole grams. A slice of the trie takes the strings of up
    to ``SHORT`` bytes from ``short``: the last ``SHORT`` bytes of all grams
    there are, with their counts."""

    def __init__(self, grams: np.ndarray, n: np.ndarray, short: tuple[np.ndarray, np.ndarray] | None = None):
        short = short or (grams, n)
        levels = [_endings(*(short if k < SHORT else (grams, n)), k + 1) for k in range(ORDER + 1)]
        self.strings, self.counts = zip(*levels, strict=True)
        # Of each context: count and number of the bytes that follow it, and
        # their count in the context that is one byte shorter.
        self.contexts, self.totals, self.kinds, self.below = [], [], [], []
        for k, (strings, counts) in enumerate(levels):
            contexts, at = np.unique(strings >> np.uint64(8), return_inverse=True)
            shorter = self.counts[k - 1][np.searchsorted(self.strings[k - 1], _low(strings, k))] if k else np.zeros(len(at))
            self.contexts.append(contexts)
            self.totals.append(np.bincount(at, counts, len(contexts)))
            self.kinds.append(np.bincount(at, minlength=len(contexts)))
            self.below.append(np.bincount(at, shorter, len(contexts)))

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """The log10 probability of each gram's last byte after those before it."""
        out, open_ = np.zeros(len(grams)), np.arange(len(grams))
        gone, kinds = np.zeros(len(grams)), np.zeros(len(grams))  # excluded: count here, and how many bytes
        for k in range(ORDER, -1, -1):
            if not len(self.contexts[k]):
                continue
            context, string = _low(grams[open_] >> np.uint64(8), k), _low(grams[open_], k + 1)
            at = np.minimum(np.searchsorted(self.contexts[k], context), len(self.contexts[k]) - 1)
            own = np.minimum(np.searchsorted(self.strings[k], string), len(self.strings[k]) - 1)
            there, found = self.contexts[k][at] == context, self.strings[k][own] == string
            # Escape estimation: one for each kind of byte that can still follow.
            escape = self.kinds[k][at] - kinds[open_]
            total = self.totals[k][at] - gone[open_] + escape
            coded = there & (found | (escape > 0))
            out[open_[coded]] += np.log10(np.where(found, self.counts[k][own], escape)[coded] / total[coded])
            gone[open_] = np.where(there, self.below[k][at], 0)
            kinds[open_] = np.where(there, self.kinds[k][at], 0)
            open_ = open_[~found]
        out[open_] -= np.log10(256 - kinds[open_])
        return out


def gram_costs(texts: DataFrame) -> DataFrame:
    """``(gram, places, cost)``: each gram of all rows of ``texts`` (``text``,
    null is empty; ``lesson``), in how many places it stands, and the log10
    probability of its last byte, learned from the rows marked ``lesson``."""
    spark = texts.sparkSession

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, max_bytes=3 << 20):
            gram, size = grams(block.column("text"))
            lesson = np.repeat(block.column("lesson").to_numpy(zero_copy_only=False).astype(np.uint64), size)
            gram, places = distinct(gram << np.uint64(1) | lesson)
            yield pa.RecordBatch.from_arrays(
                [pa.array((gram >> np.uint64(1)).view(np.int64)), pa.array(places), pa.array(places * (gram & np.uint64(1)).view(np.int64))],
                ["gram", "places", "n"])

    whole = materialize(
        texts.select("text", "lesson").mapInArrow(counted, "gram long, places long, n long")
        .groupBy("gram").agg(F.sum("places").alias("places"), F.sum("n").alias("n")), run_folder(spark, "gram_costs"))
    last = F.col("gram").bitwiseAND(F.lit((1 << 8 * SHORT) - 1))
    ends = whole.where("n > 0").groupBy(last.alias("s")).agg(F.sum("n").alias("n")).toArrow()
    short = spark.sparkContext.broadcast((ends["s"].to_numpy().astype(np.uint64), ends["n"].to_numpy()))

    def judged(part: pa.Table) -> pa.Table:
        gram, n = part["gram"].to_numpy().astype(np.uint64), part["n"].to_numpy()
        cost = Trie(gram[n > 0], n[n > 0], short.value).log10(gram)
        return pa.table({"gram": part["gram"], "places": part["places"], "cost": cost})

    before = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * SHORT) - 1))
    calls = 1 + whole.count() // TOGETHER
    return (whole.withColumn("call", F.pmod(F.xxhash64(before), F.lit(calls)))
            .groupBy("call").applyInArrow(judged, "gram long, places long, cost double"))


def known_costs(grams: np.ndarray, known: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """The cost of each gram, or not a number if it is not in ``known`` (sorted)."""
    out = np.full(len(grams), np.nan)
    # A gram has 48 bits, so that one sort can carry places in a stretch of 2**16.
    for at in range(0, len(grams) if len(known) else 0, 1 << 16):
        stretch = grams[at:at + (1 << 16)]
        keys = np.sort(stretch << np.uint64(16) | np.arange(len(stretch), dtype=np.uint64))
        own = keys >> np.uint64(16)
        new = np.append(True, own[1:] != own[:-1])
        place = np.minimum(np.searchsorted(known, own[new]), len(known) - 1)
        cost = np.where(known[place] == own[new], costs[place], np.nan)
        out[at + (keys & np.uint64(0xFFFF)).astype(np.int64)] = cost[np.cumsum(new) - 1]
    return out

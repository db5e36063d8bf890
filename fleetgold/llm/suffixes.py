"""Removing byte passages that an earlier document already holds.

Suffixes of all texts are sorted by a radix sort from the most significant
digit on, only as deep as the ``length`` bytes that count. What ends in one
group at that depth is a repeated window. Three digits suffice:

1. The *mark*: of the 16-byte strings in a window the one with the smallest
   hash. Equal windows have equal marks, and neighbouring windows mostly share
   theirs, so a whole run of suffixes is one row. Groups with one document are done.
2. The text of the run. Runs equal to one in an earlier document are done: all
   their windows are repeated.
3. The window itself, only for the first copy of each run in a group that still
   holds different runs, as at the edges of a passage.

Groups are combined before each shuffle and keep only their smallest document,
so no group is ever gathered.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgold.llm.bitmap import bitmap_of, bits_for, may_hold
from fleetgold.llm.copies import LAST, covered
from fleetgold.llm.text import blocks, buffer_of, mix
from fleetgold.runtime import materialize, run_folder

MARK = 16
#: Marks only say where to look, so a short hash does and makes shuffles smaller.
SHORT = np.uint64((1 << 40) - 1)
#: Runs of a mark that are compared in one task, at most.
CROWD = 20_000
#: Bytes of text looked at in one go, whatever the length of a document.
STRETCH = 1 << 20
_ODD = [np.uint64(x) for x in np.random.default_rng(13).integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)]


def _hashes(data: np.ndarray, size: int, at: np.ndarray | None = None) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on (of all, without ``at``)."""
    words = np.ndarray(max(0, len(data) - 7), "<u8", np.ascontiguousarray(data), strides=(1,))
    n = len(data) - size + 1
    out = np.zeros(max(0, n) if at is None else len(at), np.uint64)
    for i, shift in enumerate([*range(0, size - 8, 8), size - 8]):
        word = words[shift:shift + n] if at is None else words[at + shift]
        out = (out ^ (out >> np.uint64(29))) * _ODD[0] + word * _ODD[i + 1]
    return mix(out)


@dataclass
class Runs:
    """Neighbouring windows with the same mark: the places of the first and last
    window, with a hash of the mark and of the run's text."""

    first: np.ndarray
    last: np.ndarray
    mark_key: np.ndarray
    key: np.ndarray


def _lowest(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` neighbours."""
    reach, low = 1, values
    while 2 * reach <= span:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    return np.minimum(low[:len(low) - (span - reach)], low[span - reach:])


def runs_of(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[Runs]:
    """All runs of a block of texts, stretch by stretch."""
    at, n = 0, len(data) - length + 1
    while at < n:
        to = min(n, at + STRETCH)
        piece = data[at:to + length - 1]
        grams = _hashes(piece, MARK)
        # The place in the low bits makes the first of equal marks the smallest.
        place = np.uint64((1 << 21) - 1)
        lead = _lowest((grams & ~place) | np.arange(len(grams), dtype=np.uint64), length - MARK + 1) & place
        inside = np.ones(to - at, bool)
        for end in offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, to + length)].tolist():
            inside[max(0, end - length + 1 - at):max(0, end - at)] = False
        change = np.flatnonzero((lead[1:] != lead[:-1]) | (inside[1:] != inside[:-1])) + 1
        first, last = np.concatenate([[0], change]), np.concatenate([change, [to - at]]) - 1
        if to < n and len(first) > 1:  # the last run may go on
            to = at + int(first[-1])
            first, last = first[:-1], last[:-1]
        first, last = first[inside[first]], last[inside[first]]
        if len(first):
            mark = lead[first].astype(np.int64)
            # Both ends cover the run, as it is shorter than two windows.
            key = mix(_hashes(piece, length, first) * _ODD[1] + _hashes(piece, length, last) * _ODD[2] + (last - first).astype(np.uint64))
            yield Runs(first + at, last + at, grams[mark] & SHORT, key)
        at = to


def _once(*columns: np.ndarray) -> np.ndarray:
    """Where each distinct combination of values first stands."""
    order = np.lexsort(columns)
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([c[order][1:] != c[order][:-1] for c in columns], axis=0)
    return order[new]


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed for their way to what was found in them."""
    for block in blocks(batches):
        text = [zlib.compress((t or "").encode(), 1) for t in block.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([block.column("row"), block.column("doc"), pa.array(text, pa.binary())], ["row", "doc", "packed"])


def without_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Each row of ``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept``, its remaining bytes; the row's other columns are in ``row``.

    A byte goes if ``length`` bytes around it (17 to 79) also stand in a document
    with a smaller id; ``n_spans`` counts the gaps. Texts are judged as they come in, as
    UTF-8. A null text is empty. Null ids come after all others; rows that share
    an id are not earlier than one another. Strings are compared by 64-bit
    hashes: among n distinct ones the odds of a false match are n * n / 2**65.
    """
    if not MARK < length < MARK + 64:
        raise ValueError("length must be 17 to 79 bytes")
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"), "text")

    def rows_of_runs(block: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Runs, np.ndarray]]:
        data, offsets = buffer_of(block.column("text"))
        ids = block.column("doc").to_numpy(zero_copy_only=False)
        for runs in runs_of(data, offsets, length):
            yield data, runs, ids[np.searchsorted(offsets, runs.first, "right") - 1]

    def stored(df: DataFrame) -> DataFrame:
        return materialize(df, run_folder(spark, "suffixes"))

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            for _, runs, doc in rows_of_runs(block):
                at = _once(doc, runs.mark_key)
                yield pa.RecordBatch.from_arrays([_long(runs.mark_key[at]), pa.array(doc[at])], ["key", "doc"])

    # Bitmaps choose what is looked at again. A row they let through by chance
    # is an occurrence like any other and changes no result.
    def sent(keys: DataFrame, column: str = "key") -> Broadcast:
        return spark.sparkContext.broadcast(bitmap_of(keys, column, bits_for(keys.count())))

    # First digit: marks that several documents hold.
    held = sent(stored(texts.mapInArrow(marks, "key long, doc long").groupBy("key").agg(F.min("doc").alias("a"), F.max("doc").alias("b"))
                        .where("a < b").select("key")))

    def members(by: Broadcast, column: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                for _, runs, doc in rows_of_runs(block):
                    near = np.flatnonzero(may_hold(by.value, getattr(runs, column)))
                    at = near[_once(doc[near], runs.key[near])]
                    yield pa.RecordBatch.from_arrays([_long(runs.mark_key[at]), _long(runs.key[at]), pa.array(doc[at])], ["mark", "key", "doc"])

        return texts.mapInArrow(run, "mark long, key long, doc long")

    # Second digit: the first document of each run. In all others it is repeated whole.
    first = stored(members(held, "mark_key").groupBy("mark", "key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")))
    again = first.where("first < last").select("key", "first")
    whole_runs = (members(sent(again), "key").select("key", "doc").join(again, "key").where("doc > first")
                  .select("doc", "key", F.lit(-1).cast("long").alias("bits")))

    # Third digit: marks with different runs are left. Windows of the first copy of
    # each run are compared within the mark; those of a crowded mark are dealt out one by one.
    mixed = stored(first.groupBy("mark").agg(F.count(F.lit(1)).alias("runs")).where("runs > 1"))
    crowds = mixed.where(F.col("runs") > CROWD)
    opened, crowded = sent(mixed, "mark"), sent(crowds, "mark")
    copy = sent(first.select(F.col("key").bitwiseXOR(F.col("first")).alias("key")))

    def first_copies(of_crowds: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                for data, runs, doc in rows_of_runs(block):
                    near = np.flatnonzero(may_hold(opened.value, runs.mark_key) & may_hold(copy.value, runs.key ^ doc.view(np.uint64))
                                          & (may_hold(crowded.value, runs.mark_key) == of_crowds))
                    at = near[_once(doc[near], runs.key[near])]
                    text = [data[a:b].tobytes() for a, b in zip(runs.first[at].tolist(), (runs.last[at] + length).tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays([_long(runs.mark_key[at]), pa.array(doc[at]), _long(runs.key[at]), pa.array(text, pa.binary())],
                                                     ["mark", "doc", "key", "run"])

        return texts.mapInArrow(run, "mark long, doc long, key long, run binary")

    found = whole_runs.unionByName(first_copies(False).repartition("mark").sortWithinPartitions("mark", "doc")
                                   .mapInArrow(lambda batches: _seen_before(batches, length), "doc long, key long, bits long"))
    if not crowds.isEmpty():
        pieces = first_copies(True).mapInArrow(lambda batches: _split(batches, length), "window long, doc long, key long, bits long")
        earliest = pieces.groupBy("window").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b").select("window", "a")
        found = found.unionByName(pieces.join(earliest, "window").where("a < doc").select("doc", "key", "bits"))
    lists = found.groupBy("doc").agg(F.collect_list(F.struct("key", "bits")).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "packed", 1 << 20):
            texts = [zlib.decompress(t) for t in block.column("packed").to_pylist()]
            data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
            keys, bits = _found(block.column("found"))
            gone = np.zeros(len(data), bool)
            for runs in runs_of(data, offsets, length) if len(keys) else ():
                text = np.searchsorted(offsets, runs.first, "right") - 1
                own = runs.key ^ _row_salt(text)
                at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                hit = np.flatnonzero(keys[at] == own)
                n = (runs.last - runs.first + 1)[hit]
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                is_repeated = (np.repeat(bits[at[hit]], n) >> step) & 1 > 0
                starts = (np.repeat(runs.first[hit], n) + step)[is_repeated]
                if len(starts):
                    low, high = int(starts[0]), int(starts[-1]) + length
                    gone[low:high] |= covered(starts - low, length, high - low)
            kept, removed, spans = [], [], []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                own = gone[a:b]
                removed.append(int(np.count_nonzero(own)))
                spans.append(int(np.count_nonzero(own[1:] & ~own[:-1]) + own[:1].sum()) if removed[-1] else 0)
                kept.append(data[a:b][~own].tobytes() if removed[-1] else data[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [block.column("row"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(kept, pa.binary())], ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"), "text")
    kind = rows.schema["row"].dataType.simpleString()
    whole = rows.mapInArrow(_packed, f"row {kind}, doc long, packed binary").join(lists, "doc", "left").select("row", "packed", "found")
    return whole.mapInArrow(cut, f"row {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def _windows(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of all runs in a batch: hash, row, and number in the run."""
    size = pc.binary_length(batch.column("run")).to_numpy().astype(np.int64)
    data = np.frombuffer(b"".join(batch.column("run").to_pylist()), np.uint8)
    n = size - length + 1
    row = np.repeat(np.arange(len(n)), n)
    step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    at = np.repeat(np.cumsum(size) - size, n) + step
    return _hashes(data, length, at) if len(at) else np.zeros(0, np.uint64), row, step


def _split(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every window as a row of its own, with its bit in the run."""
    for batch in batches:
        window, row, step = _windows(batch, length)
        yield pa.RecordBatch.from_arrays(
            [_long(window), batch.column("doc").take(pa.array(row)), batch.column("key").take(pa.array(row)), pa.array(np.int64(1) << step)],
            ["window", "doc", "key", "bits"])


def _seen_before(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """For runs sorted by mark, bits for the windows that a smaller document of
    the same mark has too. What a batch leaves open is its last mark's windows."""
    mark, windows, firsts = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        marks, first = batch.column("mark").to_numpy(), batch.column("doc").to_numpy()
        window, row, step = _windows(batch, length)
        window = mix(window ^ marks[row].view(np.uint64))
        if mark != marks[0]:
            windows, firsts = windows[:0], firsts[:0]
        every, docs = np.concatenate([windows, window]), np.concatenate([firsts, first[row]])
        order = np.lexsort((docs, every))
        opens = np.ones(len(order), bool)
        opens[1:] = every[order][1:] != every[order][:-1]
        least = np.empty(len(order), np.int64)
        least[order] = docs[order][np.flatnonzero(opens)][np.cumsum(opens) - 1]
        bits = np.where(least < docs, np.int64(1), np.int64(0))[len(windows):] << step
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        bits = np.bitwise_or.reduceat(bits, starts)
        yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("key"), pa.array(bits)], ["doc", "key", "bits"]).filter(pa.array(bits != 0))
        last = np.concatenate([np.full(len(windows), mark == marks[-1]), marks[row] == marks[-1]])[order] & opens
        mark, windows, firsts = marks[-1], every[order][last], docs[order][last]


def _row_salt(rows: np.ndarray) -> np.ndarray:
    return mix(rows.astype(np.uint64) + _ODD[3])


def _found(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The runs found for a block's texts, sorted by key and text."""
    flat, sizes = lists.flatten(), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(lists)), sizes)
    keys = flat.field("key").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) ^ _row_salt(rows)
    order = np.argsort(keys)
    keys, bits = keys[order], flat.field("bits").to_numpy(zero_copy_only=False).astype(np.int64)[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[new], np.bitwise_or.reduceat(bits, new) if len(keys) else bits


def deduplicated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once bytes repeated from earlier ones are gone."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_bytes(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

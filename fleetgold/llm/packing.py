"""Packing tokenised documents into training windows of equal size.

Every document becomes token ids followed by an end id. Pieces as long as the
window fill one each; the rest are gathered into groups of some dozens of
windows and spread over them by Karmarkar-Karp multiway differencing: partial
partitions are merged so that their imbalances cancel out, and a group takes
one window more whenever a window would overflow. Each task packs what it has
read, so no token is shuffled.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgold.llm.text import blocks

PIECES = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class WordEncoder:
    """Token ids of texts, with a cache over words.

    For vocabularies whose splitter never joins text across white space, so
    that each word can be encoded once. Words are the keys and their ids, as
    little-endian unsigned 32-bit numbers, the values.
    """

    def __init__(self, path: str, keep: int = 300_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.keep = keep

        class Cache(dict):
            def __missing__(cache, word: bytes) -> bytes:
                if len(cache) >= keep:
                    cache.clear()
                cache[word] = ids = self._encode(word)
                return ids

        self.cache = Cache()
        self.parts: dict[str, bytes] = {}
        #: The vocabulary's own splitting rule, for ASCII and Latin letters; texts with other characters go to the tokenizer.
        self.split = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|[\W_]+").findall
        self.other = re.compile(r"<\||[^\x00-\x7fÀ-ÖØ-öø-ɏ]").search
        # Byte-level vocabularies spell every byte as a printable character.
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        spare = count(256)
        self.letters = {b: chr(b if b in plain else next(spare)) for b in range(256)}

    def _encode(self, word: bytes) -> bytes:
        text = word.decode()
        if self.other(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join([self.parts.get(p) or self._part(p) for p in self.split(text.lower())])

    def _part(self, part: str) -> bytes:
        spelled = part if part.isascii() and part.isprintable() else part.encode().decode("latin-1").translate(self.letters)
        ids = np.array([t.id for t in self.tokenizer.model.tokenize(spelled)], "<u4").tobytes()
        if len(self.parts) >= self.keep:
            self.parts.clear()
        self.parts[part] = ids
        return ids

    def __call__(self, text: bytes) -> bytes:
        return b"".join(map(self.cache.__getitem__, text.split()))


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def spread(sizes: np.ndarray, k: int) -> np.ndarray:
    """Deal items to ``k`` groups of near-equal total size (Karmarkar-Karp
    multiway differencing); returns the group of each item."""
    n = len(sizes)
    left, right = np.full((2, n * min(k, n) + n + 1), -1)
    new, order = n, count()
    heap = []
    for i, size in enumerate(sizes.tolist()):
        loads, tree = np.zeros(k, np.int64), np.full(k, -1)
        loads[0], tree[0] = size, i
        heap.append((-size, next(order), loads, tree))
    heapq.heapify(heap)
    while len(heap) > 1:
        # Loads run from the largest down; the largest of one meets the smallest of the other.
        (_, _, a, s), (_, _, b, t) = heapq.heappop(heap), heapq.heappop(heap)
        loads, t = a + b[::-1], t[::-1]
        both = np.flatnonzero((s >= 0) & (t >= 0))
        tree = np.maximum(s, t)
        fresh = np.arange(new, new + len(both))
        left[fresh], right[fresh] = s[both], t[both]
        tree[both] = fresh
        new += len(both)
        down = np.argsort(-loads, kind="stable")
        loads, tree = loads[down], tree[down]
        heapq.heappush(heap, (int(loads[-1] - loads[0]), next(order), loads - loads[-1], tree))
    group = np.zeros(new, np.int64)
    tree = heap[0][3]
    group[tree[tree >= 0]] = np.flatnonzero(tree >= 0)
    for node in range(new - 1, n - 1, -1):
        group[left[node]] = group[right[node]] = group[node]
    return group[:n]


def fill(lengths: np.ndarray, window: int) -> np.ndarray:
    """The window of each piece: as few windows as hold all, one more
    whenever one would overflow."""
    # Short neighbours travel together, which bounds the work of a group.
    bundle = np.cumsum(lengths) // max(1, window // 8)
    bundle = np.unique(np.where(lengths > window // 8, len(lengths) + bundle[-1] + np.arange(len(lengths)), bundle), return_inverse=True)[1]
    sizes = np.bincount(bundle, lengths).astype(np.int64)
    k = max(1, -(-int(sizes.sum()) // window))
    while np.bincount(at := spread(sizes, k), sizes, k).max() > window:
        k += 1
    return at[bundle]


def pack(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2,
         group_windows: int = 64) -> DataFrame:
    """Pieces of all documents, each with its window and place in it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    or empty text is its end id alone; a null or repeated ``doc_id`` is kept as
    it stands, each row being a document. An empty table gives no pieces. The
    ids of a piece are ``token_ids``, little-endian unsigned 32-bit numbers.
    Window numbers are unique over the table, not consecutive.
    """
    end = np.array([end_id], "<u4").tobytes()
    slack = group_windows  # a token a window: near-equal loads are not quite equal

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        sequence = count(TaskContext.get().partitionId() << 32)
        whole, loose, held = [], [], 0

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            names = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces), kinds, strict=True)], names)

        def packed(pieces: list[tuple]) -> pa.RecordBatch:
            at = fill(np.array([p[2] for p in pieces]), window)
            numbers = [next(sequence) for _ in range(at.max() + 1)]
            used = [0] * len(numbers)
            out = []
            for piece, w in zip(pieces, at.tolist(), strict=True):
                out.append((*piece, numbers[w], used[w]))
                used[w] += piece[2]
            return rows(out)

        for block in blocks(batches):
            for doc_id, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist(), strict=True):
                ids = encode((text or "").encode()) + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start:4 * (start + window)]
                    n = len(piece) // 4
                    if n == window:
                        whole.append((doc_id, start, n, piece, total, next(sequence), 0))
                        continue
                    room = group_windows * window - slack - held
                    if n >= room:  # the group is full: the piece is cut, and its end opens the next
                        loose.append((doc_id, start, room, piece[:4 * room], total))
                        yield packed(loose)
                        start, n, piece = start + room, n - room, piece[4 * room:]
                        loose, held = [], 0
                    if n:
                        loose.append((doc_id, start, n, piece, total))
                        held += n
                if len(whole) >= 256:
                    yield rows(whole)
                    whole = []
        if whole:
            yield rows(whole)
        if loose:
            yield packed(loose)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document with its window and a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
            .select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                    "sequence_id", "offset"))

"""Telling the language of whole texts.

Each language is a unigram model over the pieces of a fixed public vocabulary.
A word may be cut into pieces in many ways; a forward algorithm sums the
probability of all of them, and expectation maximisation learns the pieces'
probabilities from the same sums.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgold.llm.sampling import in_fold, sample_texts
from fleetgold.llm.text import BASE, BYTE_VALUES, blocks, buffer_of, fold_ascii, mix, span_hashes, words_of

#: Documents of each language that are learned from, at most.
SAMPLE = 400
#: Different words of these documents that are learned from, at most: the most frequent.
WORDS = 1 << 18
#: Bytes of the longest piece in use, and of the longest run of letters scored at once.
PIECE, RUN = 12, 32

_FOLD = fold_ascii()
#: Letters and everything beyond ASCII make words.
_BREAKS = np.array([c < 128 and not chr(c).isalpha() for c in range(256)])


@dataclass
class Pieces:
    """The vocabulary's pieces by hash, in order; single bytes are always pieces."""

    hashes: np.ndarray
    known: np.ndarray

    @staticmethod
    def load(path: str) -> Pieces:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        texts = {model.id_to_piece(i).replace("▁", " ").lower().encode() for i in range(len(model)) if not model.is_control(i) and not model.is_byte(i)}
        texts = sorted({t for t in texts if 0 < len(t) <= PIECE} | {bytes([b]) for b in range(256)})
        data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
        hashes = np.unique(span_hashes(BYTE_VALUES[data], np.append(0, ends[:-1]), ends))
        known = np.zeros(1 << 20, bool)
        known[hashes & np.uint64((1 << 20) - 1)] = True
        return Pieces(hashes, known)


@dataclass
class Lattice:
    """All ways to cut some words: for each start and size, the words (rows)
    in which a piece stands there, and which piece."""

    arcs: list[tuple[int, int, np.ndarray, np.ndarray]]
    size: np.ndarray

    def forward(self, p: np.ndarray) -> np.ndarray:
        """Probability of each word's bytes up to each place, in each language:
        the sum over all ways to cut them. ``p`` has a row for each piece."""
        a = np.zeros((int(self.size.max(initial=0)) + 1, len(self.size), p.shape[1]))
        a[0] = 1
        for start, size, rows, piece in self.arcs:
            a[start + size, rows] += a[start, rows] * p[piece]
        return a

    def counts(self, p: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """How often each piece is expected in each language's words, of which
        ``weight`` has the numbers."""
        a = self.forward(p)
        b = np.zeros_like(a)
        b[self.size, np.arange(len(self.size))] = 1
        out, total = np.zeros_like(p), a[self.size, np.arange(len(self.size))]
        share = weight / np.maximum(total, 1e-300)
        for start, size, rows, piece in reversed(self.arcs):
            step = p[piece] * b[start + size, rows]
            np.add.at(out, piece, a[start, rows] * step * share[rows])
            b[start, rows] += step
        return out


def distinct_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct letter runs of some texts as folded bytes with a space
    before each word, their sizes, and for each run its text and place among
    the distinct ones. Words of over 32 bytes are cut into runs of 32."""
    words = words_of(texts, _BREAKS)
    cuts = -(-(words.ends - words.starts) // RUN)
    text = np.repeat(np.repeat(np.arange(len(texts)), words.counts), cuts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    start = np.repeat(words.starts, cuts) + nth * RUN
    end = np.minimum(start + RUN, np.repeat(words.ends, cuts))
    hashes = span_hashes(BYTE_VALUES[_FOLD][words.data], start, end) ^ (nth > 0).astype(np.uint64)
    _, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    size = end[at] - start[at] + (nth[at] == 0)
    place = start[at, None] - (nth[at] == 0)[:, None] + np.arange(RUN + 1)
    spelled = _FOLD[np.append(words.data, 0)[np.clip(place, 0, len(words.data))]].astype(np.uint8)
    spelled[nth[at] == 0, 0] = 32
    return spelled, size, text, inverse


def lattices(spelled: np.ndarray, size: np.ndarray, pieces: Pieces) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Lattices of words of similar size, and which words these are."""
    order = np.argsort(size, kind="stable")
    for some in np.split(order, np.searchsorted(size[order], [5, 7, 9, 11, 13, 16, 20, 26])):
        if not len(some):
            continue
        longest = int(size[some].max())
        flat, rows = BYTE_VALUES[spelled[some, :longest]], np.arange(len(some))
        sums = np.zeros((len(some), longest + 1), np.uint64)
        inverse = pow(BASE, -1, 2**64)
        power = np.array([pow(BASE, i, 2**64) for i in range(longest)], np.uint64)
        np.cumsum(flat * power, 1, out=sums[:, 1:])
        arcs = []
        for start in range(longest):
            back = np.uint64(pow(inverse, start, 2**64))
            for n in range(1, min(PIECE, longest - start) + 1):
                key = mix((sums[:, start + n] - sums[:, start]) * back + np.uint64(n))
                hit = rows[pieces.known[key & np.uint64((1 << 20) - 1)] & (size[some] >= start + n)]
                at = np.minimum(np.searchsorted(pieces.hashes, key[hit]), len(pieces.hashes) - 1)
                right = pieces.hashes[at] == key[hit]
                if right.any():
                    arcs.append((start, n, hit[right], at[right]))
        yield some, Lattice(arcs, size[some])


@dataclass
class Languages:
    """Names, piece probabilities (a column for each language) and pieces."""

    names: list[str]
    p: np.ndarray
    pieces: Pieces

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        spelled, size, text, inverse = distinct_runs(texts)
        own = np.zeros((len(size), len(self.names)))
        for some, lattice in lattices(spelled, size, self.pieces):
            own[some] = np.log(lattice.forward(self.p)[lattice.size, np.arange(len(some))])
        return np.stack([np.bincount(text, column[inverse], len(texts)) for column in own.T], 1)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        score = self.log_likelihoods(texts)
        score = np.exp(score - score.max(1, keepdims=True))
        score /= score.sum(1, keepdims=True)
        best, top = [self.names[i] for i in score.argmax(1)], score.max(1)
        data, bounds = buffer_of(texts)
        ascii_letters = np.append(0, np.cumsum(~_BREAKS[data] & (data < 128)))
        for i in np.flatnonzero(ascii_letters[bounds[1:]] == ascii_letters[bounds[:-1]]).tolist():
            if not any(c.isalpha() for c in texts[i].as_py() or ""):
                best[i], top[i] = "und", 0
        return best, top


def run_counts(sample: DataFrame) -> DataFrame:
    """``(label, run, n)``: how often each letter run stands in the texts of each label."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            spelled, size, text, inverse = distinct_runs(block.column("text"))
            labels = block.column("label").dictionary_encode()
            kinds = len(labels.dictionary)
            code, n = np.unique(inverse * kinds + labels.indices.to_numpy()[text], return_counts=True)
            runs = [spelled[i, :size[i]].tobytes() for i in code // kinds]
            yield pa.RecordBatch.from_arrays([labels.dictionary.take(pa.array(code % kinds)), pa.array(runs, pa.binary()), pa.array(n)], ["label", "run", "n"])

    return (sample.select("label", "text").mapInArrow(counted, "label string, run binary, n long")
            .groupBy("label", "run").agg(F.sum("n").alias("n")))


def train(counts: pa.Table, pieces: Pieces, rounds: int = 3) -> Languages:
    """Piece probabilities of each language by expectation maximisation, from
    the counts (``n``) of letter runs (``run``) in each language (``label``)."""
    names = sorted(set(counts["label"].to_pylist()))
    runs = sorted(set(counts["run"].to_pylist()))
    size = np.array([len(run) for run in runs])
    spelled = np.frombuffer(b"".join(run.ljust(RUN + 1, b"\0") for run in runs), np.uint8).reshape(-1, RUN + 1)
    row, column = ({x: i for i, x in enumerate(values)} for values in (runs, names))
    weight = np.zeros((len(runs), len(names)))
    weight[[row[x] for x in counts["run"].to_pylist()], [column[x] for x in counts["label"].to_pylist()]] = counts["n"].to_numpy()
    p = np.full((len(pieces.hashes), len(names)), 1 / len(pieces.hashes))
    cut = list(lattices(spelled, size, pieces))
    for _ in range(rounds):
        expected = sum(lattice.counts(p, weight[some]) for some, lattice in cut) + 0.01
        p = expected / expected.sum(0)
    return Languages(names, p, pieces)


def identify(docs: DataFrame, vocabulary: str, learn_from: Column | None = None, most: int = SAMPLE) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for each row of ``docs`` (``doc_id``,
    ``text``, ``lang``).

    The languages are those of rows with a language and an id, learned from at
    most ``most`` texts each; ``score`` is the share of the best among them.
    Texts that are null or have no letters are ``und`` with score 0, and so is
    every text if there is nothing to learn from. Without documents there are no
    rows. Words and their counts are what reaches the driver, never texts.
    """
    known = docs.select("doc_id", "lang")
    sample = sample_texts(docs, known if learn_from is None else known.where(learn_from), "lang", most).where("text is not null")
    counts = run_counts(sample).orderBy(F.desc("n"), "run", "label").limit(WORDS).toArrow()
    model = train(counts, Pieces.load(vocabulary)) if counts.num_rows else None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, max_bytes=4 << 20):
            best, score = shared.value.predict(block.column("text")) if shared.value else (["und"] * block.num_rows, np.zeros(block.num_rows))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(best), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a quarter of the ids is held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    found = identify(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), ~in_fold("doc_id", 4, 2))
    return found.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")

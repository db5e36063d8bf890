"""Scoring documents for toxicity with a small recurrent network.

The network reads windows of 32 words that overlap and cover every text; a
document scores as its most toxic window. It is trained in numpy on a bounded
sample of labelled documents and then applied where the texts are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgold.llm.gru import BiGRU, _sigmoid, vocabulary, windows_of
from fleetgold.llm.sampling import in_fold, sample_texts
from fleetgold.llm.text import BYTE_VALUES, blocks, fold_ascii, ranges, words_of

#: Documents of each label that the network learns from, at most.
SAMPLE = 2000
_FOLD = fold_ascii()


def _windows(net: BiGRU, texts: pa.Array):
    """Distinct words, and of all windows their text and words (-1 past the end)."""
    words = words_of(texts)
    v, word = vocabulary(words, _FOLD, BYTE_VALUES, net.word_slots, net.gram_slots)
    text, at = windows_of(words.counts, net.window)
    place = at[:, None] + np.arange(net.window)
    inside = place < words.counts[text][:, None]
    ids = np.where(inside, np.append(word, 0)[np.where(inside, words.first[text][:, None] + place, 0)], -1)
    return v, text, ids


def document_logits(net: BiGRU, texts: pa.Array) -> np.ndarray:
    """The logit of each text's most toxic window."""
    v, text, ids = _windows(net, texts)
    vectors = net.inputs(v) if len(v.word) else np.zeros((1, net.p["E"].shape[1]), np.float32)
    logits = np.concatenate([net.forward(vectors, ids[i:i + 4096]) for i in range(0, len(ids), 4096)])
    return np.maximum.reduceat(logits, np.searchsorted(text, np.arange(len(texts))))


def _found(slot: np.ndarray, text: np.ndarray, toxic: np.ndarray, slots: int) -> np.ndarray:
    """In how many texts each slot is found, and in how many toxic ones."""
    pairs = np.unique(text * slots + slot)
    text, slot = pairs // slots, pairs % slots
    return np.stack([np.bincount(slot, minlength=slots), np.bincount(slot, toxic[text], slots)])


def _surprise(seen: np.ndarray, share: float) -> np.ndarray:
    """By how many standard deviations, beyond three, each slot is found in
    more (or fewer) toxic texts than their share of all texts would give."""
    off = (seen[1] - seen[0] * share) / np.sqrt(np.maximum(seen[0], 1) * share * (1 - share))
    return np.sign(off) * np.clip(np.abs(off) - 3, 0, 6)


def _start(net: BiGRU, texts: pa.Array, toxic: np.ndarray) -> None:
    """Let the first number of each word and character run say how much more
    often toxic texts have it, so that training starts at telling windows."""
    by_word, by_gram = np.zeros((2, net.word_slots)), np.zeros((2, net.gram_slots))
    at = 0
    for block in blocks([pa.record_batch([texts], ["text"])], max_bytes=1 << 18):
        own, at = toxic[at:at + block.num_rows], at + block.num_rows
        words = words_of(block.column("text"))
        v, word = vocabulary(words, _FOLD, BYTE_VALUES, net.word_slots, net.gram_slots)
        if not len(v.word):
            continue
        text = np.repeat(np.arange(block.num_rows), words.counts)
        by_word += _found(v.word[word], text, own, net.word_slots)
        pairs = np.unique(text * len(v.word) + word)
        text, word = pairs // len(v.word), pairs % len(v.word)
        size = np.diff(v.first)[word]
        by_gram += _found(v.grams[ranges(v.first[word], size)], np.repeat(text, size), own, net.gram_slots)
    net.p["E"][:, 0], net.p["C"][:, 0] = _surprise(by_word, toxic.mean()), _surprise(by_gram, toxic.mean())


def train(texts: list[str], toxic: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.01) -> BiGRU:
    """Learn from whole documents: of each, the window that now scores highest."""
    net, rng = BiGRU(), np.random.default_rng(3)
    moment = {k: (np.zeros_like(x), np.zeros_like(x)) for k, x in net.p.items()}
    column, order = pa.array(texts, pa.string()), np.zeros(0, np.int64)
    _start(net, column, toxic)
    for step in range(1, steps + 1):
        if len(order) < min(batch, len(texts)):
            order = rng.permutation(len(texts))
        some, order = order[:batch], order[batch:]
        v, text, ids = _windows(net, column.take(pa.array(some)))
        if not len(v.word):
            continue
        vectors = net.inputs(v)
        logits = np.concatenate([net.forward(vectors, ids[j:j + 4096]) for j in range(0, len(ids), 4096)])
        rank = np.lexsort((-logits, text))
        best = rank[np.searchsorted(text[rank], np.arange(len(some)))]
        _, grads = net.gradients(v, ids[best], toxic[some].astype(np.float32))
        for k, g in grads.items():  # Adam
            m, s = moment[k]
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            net.p[k] -= (rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)).astype(g.dtype)
    return net


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, most: int = SAMPLE) -> tuple[BiGRU, float]:
    """A network for ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``,
    ``toxic``), and what to add to its logits so that scores fit the share of
    toxic rows. Learns from at most ``most`` rows a label. Without rows of both
    labels every text gets the share itself."""
    labelled = labels.select("doc_id", "toxic").where("toxic in (0, 1)")
    labelled = labelled if learn_from is None else labelled.where(learn_from)
    total = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    rows = sample_texts(docs, labelled, "toxic", most).toArrow().sort_by("doc_id")
    toxic = rows["label"].to_numpy().astype(float)
    odds = np.log((total.get(1, 0) + 0.5) / (total.get(0, 0) + 0.5))
    if len(set(toxic.tolist())) < 2:
        net = BiGRU()
        net.p["o"][:] = 0
        return net, odds
    return train(rows["text"].to_pylist(), toxic), odds - np.log(toxic.sum() / (1 - toxic).sum())


def scored(docs: DataFrame, net: BiGRU, shift: float) -> DataFrame:
    """Each row of ``docs`` as ``row`` with its ``score`` from 0 to 1. Null
    and empty texts are scored as a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(net)
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, max_bytes=1 << 20):
            score = _sigmoid(document_logits(shared.value, block.column("text")).astype(float) + shift)
            yield pa.RecordBatch.from_arrays([block.column("row"), pa.array(score)], ["row", "score"])

    return whole.mapInArrow(run, f"row {whole.schema['row'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more."""
    return scored(docs, *fit(docs, labels)).where(F.col("score") < threshold) \
        .select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document; a quarter of the ids is held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    net, shift = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~in_fold("doc_id", 4, 2))
    return scored(docs, net, shift).select(F.col("row.doc_id").alias("doc_id"), "score").select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

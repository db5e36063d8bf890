"""Scoring documents for quality from trusted examples and unlabelled text.

Positive-unlabelled learning: a small network minimises the non-negative
unbiased risk, which needs trusted good documents, unlabelled documents and
the share of good ones among these, but no examples of bad ones. Inputs are
counts of characters, words and lines over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgold.llm.sampling import in_fold, sample_texts
from fleetgold.llm.text import SPACE, blocks, words_of

#: Trusted and unlabelled documents that the network learns from, at most.
SAMPLE = 6000

#: Each byte's kind: capital, small letter, digit, beyond ASCII, line end, other space, and every mark by itself.
_KIND = np.array([0 if 65 <= c <= 90 else 1 if 97 <= c <= 122 else 2 if 48 <= c <= 57 else 3 if c > 127 else 4 if c == 10 else 5 if SPACE[c] else
                  6 + c % 32 for c in range(256)])
_KINDS = 38


def features(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each text, the same for a text and its repetition
    but for its length."""
    words = words_of(texts)
    n, rows = words.counts, len(texts)
    text = np.repeat(np.arange(rows), n)
    # Bytes between a text's first and last word.
    first, last = words.first[:-1], np.maximum(words.first[1:] - 1, 0)
    some = n > 0
    low, high = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
    low[some], high[some] = words.starts[first[some]], words.ends[last[some]]
    kinds = _KIND[words.data]
    share = np.stack([np.bincount(kinds[a:b], minlength=_KINDS) for a, b in zip(low, high, strict=True)]) / np.maximum(high - low, 1)[:, None]
    size = words.ends - words.starts
    hashes = words.hashes()
    order = np.lexsort((hashes, text))
    same = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    next_same = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    ends = words.data[words.ends - 1]
    marked = (_KIND[ends] >= 6) & ~np.isin(ends, np.frombuffer(b".,", np.uint8))
    capital = _KIND[words.data[words.ends - 1 - (_KIND[ends] >= 6) * (size > 1)]] == 0
    alone = (size == 1) & (_KIND[ends] >= 6)
    per = lambda x: np.bincount(text[:len(x)], x, rows) / np.maximum(n, 1)
    again = np.bincount(text[order][1:], same, rows) / np.maximum(n, 1) if len(text) else np.zeros(rows)
    return np.column_stack([np.log(share + 1e-3), np.log1p(n), per(size.astype(float)) / 5, np.log(again + 1e-2), again, np.log(per(next_same) + 1e-3),
                            np.log(per(marked) + 1e-3), np.log(per(capital) + 1e-3), np.log(per(alone) + 1e-3)])


class Network:
    """A layer of tanh units between standardised features and a logit."""

    def __init__(self, x: np.ndarray, hidden: int = 24):
        rng = np.random.default_rng(2)
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-2
        self.p = [rng.standard_normal((x.shape[1], hidden)) * x.shape[1]**-0.5, np.zeros(hidden), rng.standard_normal(hidden) * 0.1, np.zeros(1)]

    def inner(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(np.clip((x - self.mean) / self.scale, -8, 8) @ self.p[0] + self.p[1])

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self.inner(x) @ self.p[2] + self.p[3]

    def back(self, x: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        """Gradients, given the loss's slope in each logit."""
        h = self.inner(x)
        d = slope[:, None] * self.p[2] * (1 - h * h)
        return [np.clip((x - self.mean) / self.scale, -8, 8).T @ d, d.sum(0), h.T @ slope, slope.sum(keepdims=True)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def risk(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[float, np.ndarray, np.ndarray]:
    """The non-negative unbiased risk of logits under the sigmoid loss, and the
    slopes to follow. Where the part for bad documents falls below zero, the
    network has fitted single examples, and the slopes lead back."""
    a, b = sigmoid(good), sigmoid(unlabelled)
    bad = b.mean() - prior * a.mean()
    up, down = a * (1 - a) / max(1, len(a)), b * (1 - b) / max(1, len(b))
    value = prior * (1 - a).mean() + max(0, bad)
    return (value, -2 * prior * up, down) if bad >= 0 else (value, prior * up, -down)


def train(good: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int = 60, batch: int = 512) -> Network:
    """Learn from feature rows of trusted and of unlabelled documents."""
    net, rng = Network(np.concatenate([good, unlabelled])), np.random.default_rng(4)
    moment = [[np.zeros_like(x), np.zeros_like(x)] for x in net.p]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(unlabelled))
        for i in range(0, len(order), batch):
            u, g = unlabelled[order[i:i + batch]], good[rng.integers(0, len(good), batch)]
            _, slope_g, slope_u = risk(net(g), net(u), prior)
            step += 1
            for x, own, a, b in zip(net.p, moment, net.back(g, slope_g), net.back(u, slope_u), strict=True):
                own[0] += 0.1 * (a + b - own[0])
                own[1] += 0.01 * ((a + b) ** 2 - own[1])
                x -= 0.01 * (1 - epoch / epochs) * (own[0] / (1 - 0.9**step)) / (np.sqrt(own[1] / (1 - 0.99**step)) + 1e-8)
    return net


def feature_rows(texts: DataFrame) -> np.ndarray:
    """The features of a bounded sample of texts, in order of ``doc_id``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            x = features(block.column("text"))
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.astype(np.float64).ravel())
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), lists], ["doc_id", "x"])

    rows = texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, x array<double>").toArrow().sort_by("doc_id")
    return np.array([x.values.to_numpy() for x in rows["x"]])


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, most: int = SAMPLE) -> Network | None:
    """A network for ``docs`` (``doc_id``, ``text``) and ``labels``
    (``doc_id``, ``quality``), from at most ``most`` documents marked 1 and as
    many of any kind. The share of good documents is that among all labels.
    None if ``docs`` hold no document marked good to learn from. Only features
    of the sampled texts reach the driver, whatever their length."""
    labelled = labels.select("doc_id", "quality").where("quality in (0, 1)")
    labelled = labelled if learn_from is None else labelled.where(learn_from)
    facts = labelled.agg(F.count("*").alias("n"), F.sum("quality").alias("good")).first()
    if not facts["good"]:
        return None
    good = feature_rows(sample_texts(docs, labelled.where("quality = 1"), "quality", most))
    web = docs.select("doc_id", F.lit(0).alias("any"))
    web = feature_rows(sample_texts(docs, web if learn_from is None else web.where(learn_from), "any", most))
    return train(good, web, (facts["good"] + 1) / (facts["n"] + 2)) if len(good) and len(web) else None


def scored(docs: DataFrame, net: Network | None) -> DataFrame:
    """``(doc_id, score)`` for each row of ``docs``. Null texts count as
    empty; without a network every text scores 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            logits = np.zeros(block.num_rows) if shared.value is None else shared.value(features(block.column("text")))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(sigmoid(logits))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document; a third of the ids is held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    net = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~in_fold("doc_id", 3, 1))
    return scored(docs, net).select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

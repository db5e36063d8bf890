"""Scoring documents by a language model, beside a plain word-count model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgold.llm.compression import distinct, gram_costs, grams, known_costs
from fleetgold.llm.sampling import in_fold
from fleetgold.llm.text import Words, blocks, fold_ascii, words_of
from fleetgold.runtime import materialize, run_folder

#: Words, and byte strings, that make up at least one in so many are known to
#: every task; there are no more of them than this. The others are joined.
COMMON = 1 << 20
COMMON_GRAMS = 1 << 21

_FOLD = fold_ascii()


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, c)``: how often each word, by its hash, stands in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, max_bytes=3 << 20):
            word, n = distinct(words_of(block.column("text")).hashes(_FOLD))
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "c"])

    return texts.select("text").mapInArrow(run, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))


def scored(docs: DataFrame, learn_from: Column) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for each
    row of ``docs`` (``doc_id``, ``text``); both models learn from the rows
    for which ``learn_from`` holds.

    Tokens are words with A-Z in lower case, then one end; null texts have the
    end alone. ``base_score`` gives a token that was seen c times among N
    tokens of V kinds the probability (c + 1) / (N + V + 1). ``score`` is the
    log10 probability of the whole text under prediction by partial matching.
    """
    spark = docs.sparkSession
    texts = (docs.select(F.col("doc_id").cast("long"), "text").withColumn("lesson", F.coalesce(learn_from, F.lit(False)))
             .withColumn("key", F.xxhash64("doc_id", "text")))
    lessons = texts.where("lesson")
    counts = materialize(word_counts(lessons), run_folder(spark, "likelihood"))
    facts = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    ends = lessons.count()
    total, kinds = facts["n"] + ends, facts["v"] + (ends > 0)
    costs = materialize(gram_costs(texts), run_folder(spark, "likelihood"))
    places = costs.agg(F.sum("places")).first()[0] or 0

    gains = counts.select(F.col("word").alias("item"), F.lit(False).alias("is_gram"), F.log10(F.col("c") + 1.0).alias("value"),
                          (F.col("c") * COMMON >= total).alias("common"))
    prices = costs.select(F.col("gram").alias("item"), F.lit(True).alias("is_gram"), F.col("cost").alias("value"),
                          (F.col("places") * COMMON_GRAMS >= places).alias("common"))

    def shared(values: DataFrame):
        table = values.where("common").select("item", "value").toArrow()
        item = table["item"].to_numpy().view(np.uint64)
        order = np.argsort(item)
        return spark.sparkContext.broadcast((item[order], table["value"].to_numpy()[order]))

    common_words, common_grams = shared(gains), shared(prices)

    def look_up(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        known, gain = common_words.value
        hashes = words.hashes(_FOLD)
        if not len(known):
            return hashes, np.zeros(len(hashes), bool), np.zeros(len(hashes))
        different, inverse = np.unique(hashes, return_inverse=True)
        at = np.minimum(np.searchsorted(known, different), len(known) - 1)
        found = known[at] == different
        return hashes, found[inverse], np.where(found, gain[at], 0)[inverse]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = words_of(block.column("text"))
            _, found, gain = look_up(words)
            per = lambda x: np.diff(np.append(0, np.cumsum(x))[words.first])
            gram, n = grams(block.column("text"))
            cost = np.nan_to_num(known_costs(gram, *common_grams.value), copy=False)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("key"), pa.array(words.counts + 1), pa.array(per(found.astype(np.int64))),
                 pa.array(per(gain)), pa.array(np.add.reduceat(cost, np.cumsum(n) - n))],
                ["doc_id", "key", "n_tokens", "known", "gain", "score"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            key = block.column("key").to_numpy()
            words = words_of(block.column("text"))
            hashes, found, _ = look_up(words)
            gram, n = grams(block.column("text"))
            rare = np.isnan(known_costs(gram, *common_grams.value))
            for items, keys, is_gram in ((hashes[~found], np.repeat(key, words.counts)[~found], False), (gram[rare], np.repeat(key, n)[rare], True)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(items.view(np.int64)), pa.array(np.full(len(keys), is_gram))], ["key", "item", "is_gram"])

    rows = materialize(texts.mapInArrow(judged, "doc_id long, key long, n_tokens long, known long, gain double, score double"),
                       run_folder(spark, "likelihood"))
    none = F.lit(0)
    of_words, of_grams = F.when(~F.col("is_gram"), F.col("value")), F.when(F.col("is_gram"), F.col("value"))
    # Rows that are equal in id and text have added up.
    share = lambda column: F.coalesce(F.col(column) / F.col("rows"), none)
    rare = (texts.mapInArrow(others, "key long, item long, is_gram boolean")
            .join(gains.unionByName(prices).where("not common"), ["item", "is_gram"]).groupBy("key")
            .agg(F.count(of_words).alias("rare_known"), F.sum(of_words).alias("rare_gain"), F.sum(of_grams).alias("rare_cost"))
            .join(rows.groupBy("key").agg(F.count("*").alias("rows")), "key"))
    base = (F.col("gain") + share("rare_gain") + float(np.log10(ends + 1))
            - F.col("n_tokens") * float(np.log10(total + kinds + 1)))
    return rows.join(rare, "key", "left").select(
        "doc_id", "n_tokens", (F.col("known") + share("rare_known").cast("long") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("score") + share("rare_cost")).alias("score"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The likelihood of every document; a seventh of the ids is held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return scored(docs, ~in_fold("doc_id", 7, 2)).select(
        "doc_id", in_fold("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

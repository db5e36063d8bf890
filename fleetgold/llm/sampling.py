"""Held-out folds and bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the checksum of its id as
    text; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def sample_texts(docs: DataFrame, labelled: DataFrame, label: str, most: int) -> DataFrame:
    """``(doc_id, label, text)`` of at most ``most`` ids of ``labelled``
    (``doc_id`` and a label column) for each label, picked by a hash of the id.
    An id that repeats counts once, with the smallest of its texts.

    The pick reads no texts, and what is joined with them has at most ``most``
    rows a label. Of a label with many rows only those with small hashes, about
    twice as many as are picked, reach the task that ranks them. Labels are
    few: a model has a column for each.
    """
    known = labelled.select("doc_id", F.col(label).alias("label"), F.xxhash64("doc_id").alias("hash")) \
        .where("doc_id is not null and label is not null").distinct()
    # Hashes are spread evenly over the 64-bit numbers.
    reach = known.groupBy("label").agg(((2.0 * most + 100) / F.count(F.lit(1)) * 2.0**64 - 2.0**63).alias("reach"))
    order = Window.partitionBy("label").orderBy("hash", "doc_id")
    picked = (known.join(F.broadcast(reach), "label").where(F.col("hash") <= F.col("reach"))
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= most).select("doc_id", "label"))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))

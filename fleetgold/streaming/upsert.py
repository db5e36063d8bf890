"""Keyed tables kept current from file streams.

A stream of input files is aggregated per key with Spark's state store
(checkpointed, so a restart resumes from the last committed micro-batch).
Each micro-batch's changed keys are appended under ``target/changes`` tagged
with their batch id; the table as read is, per key, the row of its newest
batch. Where reads get slow, write what is read as a plain table.
Nothing is ever rewritten or deleted, a micro-batch replayed after a crash
appends rows identical to the first attempt's, and readers collapse them.

All the merge rules used here (newest report, earliest arrival, sets of files,
sums) are order-independent aggregates, so late or repeated files change the
result exactly as the rules say and arrival order never matters.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"
CHANGES = "changes"
# State partitions per change file of a micro-batch.
FILES_PER_BATCH_DIVISOR = 16


def run_upsert_stream(stream: DataFrame, keys: Sequence[str | Column], aggs: Sequence[Column],
                      finalize: Callable[[DataFrame], DataFrame], target: str,
                      checkpoint: str, available_now: bool = True):
    """Aggregate ``stream`` per key and append changed keys to ``target``.

    ``finalize`` maps the aggregated columns to the published ones. Runs until
    the available input is consumed when ``available_now``; returns the
    finished (or running) query.
    """
    state = stream.groupBy(*keys).agg(*aggs)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Changed keys are a fraction of the state; they are dealt to fewer
        # files by a shuffle, which leaves the state one task a partition.
        files = max(1, batch.rdd.getNumPartitions() // FILES_PER_BATCH_DIVISOR)
        (finalize(batch).withColumn(BATCH, F.lit(batch_id).cast("long")).repartition(files)
         .write.mode("append").parquet(f"{target}/{CHANGES}"))

    writer = (state.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_upserted(spark: SparkSession, target: str, keys: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """The current table: per key, the row written by its newest batch."""
    payload = [c for c in columns if c not in keys]
    best = F.max(F.struct(F.col(BATCH), *[F.col(c) for c in payload])).alias("_row")
    return (spark.read.parquet(f"{target}/{CHANGES}").groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload]).select(*columns))

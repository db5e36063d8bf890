"""Ranks and exact percentiles that never send an oversized group to one task.

A ranked window over ``partitionBy(group)`` (or over nothing), or an exact
percentile aggregate, handles each group in a single task. Here the distinct
(group, value) pairs with their row counts are range-partitioned on (group,
value), so every task holds one contiguous slice; each task numbers its
slice, and a small table of per-slice counts (one row per slice and group)
gives every slice its offset. The slices are stored once (checkpoint) so both
uses see the same partitioning.

Group keys compare NULL-safe: NULL is a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranks per join bucket when looking values up by rank; bounds the rows any
# one join key can hold.
RANK_BUCKET = 1 << 20


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps the left keys."""
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                       for c in right.columns])
    cond: Column = reduce(lambda a, b: a & b,
                          [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def value_positions(df: DataFrame, value: str, groups: Sequence[str] = (),
                    descending: bool = True, slices: int | None = None) -> DataFrame:
    """Distinct (groups, value) with ``_c`` rows, ``_before`` = rows of the
    group ordered ahead of it and ``_dbefore`` = distinct values ahead of it."""
    groups = list(groups)
    order = F.desc(value) if descending else F.asc(value)
    hist = (df.where(F.col(value).isNotNull()).groupBy(*groups, value)
            .agg(F.count(F.lit(1)).alias("_c")))
    # Without a fixed count, adaptive execution may merge neighbouring
    # slices, which keeps every slice a contiguous range.
    cols = [*[F.col(g) for g in groups], order]
    ranged = ((hist.repartitionByRange(slices, *cols) if slices else hist.repartitionByRange(*cols))
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    per_slice = ranged.groupBy("_slice", *groups).agg(
        F.sum("_c").alias("_w"), F.count(F.lit(1)).alias("_dw"))
    ahead = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        "_slice", *groups,
        F.coalesce(F.sum("_w").over(ahead), F.lit(0)).alias("_off"),
        F.coalesce(F.sum("_dw").over(ahead), F.lit(0)).alias("_doff"))
    inside = Window.partitionBy("_slice", *groups).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.select(
        "_slice", *groups, value, "_c",
        F.coalesce(F.sum("_c").over(inside), F.lit(0)).alias("_lb"),
        F.coalesce(F.count(F.lit(1)).over(inside), F.lit(0)).alias("_ldb"))
    j = join_null_safe(local, offsets, ["_slice", *groups])
    return j.select(*groups, value, "_c", (F.col("_off") + F.col("_lb")).alias("_before"),
                    (F.col("_doff") + F.col("_ldb")).alias("_dbefore"))


def rank_desc(df: DataFrame, value: str, out: str, groups: Sequence[str] = (),
              dense: bool = False, slices: int | None = None) -> DataFrame:
    """``df`` with an int column ``out``: 1 + rows of the group with a greater
    value (``dense``: 1 + distinct greater values). NULL values rank after all
"""
    groups = list(groups)
    pos = value_positions(df, value, groups, True, slices)
    ahead = "_dbefore" if dense else "_before"
    ranks = pos.select(*groups, value, (F.col(ahead) + 1).cast("int").alias(out))
    totals = pos.groupBy(*groups).agg(
        ((F.count(F.lit(1)) if dense else F.sum("_c")) + 1).cast("int").alias("_null_rank"))
    keyed = join_null_safe(df, ranks, [*groups, value], "left")
    keyed = join_null_safe(keyed, totals, groups, "left") if groups else \
        keyed.withColumn("_null_rank", totals.select("_null_rank").scalar())
    null_rank = F.coalesce(F.col("_null_rank"), F.lit(1))
    return keyed.withColumn(out, F.when(F.col(value).isNull(), null_rank)
                            .otherwise(F.col(out))).drop("_null_rank")


def exact_percentiles(df: DataFrame, value: str, quantiles: Sequence[float],
                      groups: Sequence[str] = (), slices: int | None = None) -> DataFrame:
    """Continuous percentiles of ``value`` per group, exact, without any group
    in one task.

    For n non-NULL values v0 <= ... <= v(n-1) and position p = q * (n - 1),
    the result is (ceil(p) - p) * v_floor + (p - floor(p)) * v_ceil, or
    v_floor when both ranks hold the same value. Returns one row per group
    holding a non-NULL value, with columns ``_p0``, ``_p1``, ... in the order
    of ``quantiles``.

    The two ranks each quantile needs are looked up in buckets of
    ``RANK_BUCKET`` ranks: a value's row range is spread over the buckets it
    covers, so no join key holds more than one bucket of values.
    """
    groups = list(groups)
    pos = value_positions(df, value, groups, False, slices)
    sizes = pos.groupBy(*groups).agg(F.sum("_c").alias("_n"))
    qs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(q)).alias("q"))
                   for i, q in enumerate(quantiles)])
    targets = (sizes.select(*groups, "_n", F.explode(qs).alias("_t"))
               .select(*groups, F.col("_t.i").alias("_i"),
                       ((F.col("_n") - 1).cast("double") * F.col("_t.q")).alias("_pos")))
    targets = targets.withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos"))
    wanted = (targets.select(*groups, "_i", F.explode(F.array("_lo", "_hi")).alias("_r"))
              .distinct().withColumn("_b", F.floor(F.col("_r") / RANK_BUCKET)))
    spans = pos.withColumn("_b", F.explode(F.sequence(
        F.floor(F.col("_before") / RANK_BUCKET),
        F.floor((F.col("_before") + F.col("_c") - 1) / RANK_BUCKET))))
    hits = (join_null_safe(wanted, spans, [*groups, "_b"])
            .where((F.col("_r") >= F.col("_before"))
                   & (F.col("_r") < F.col("_before") + F.col("_c")))
            .select(*groups, "_i", "_r", F.col(value).alias("_v")))
    vals = join_null_safe(targets, hits, [*groups, "_i"], "left").groupBy(
        *groups, "_i", "_pos", "_lo", "_hi").agg(
        F.max(F.when(F.col("_r") == F.col("_lo"), F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_r") == F.col("_hi"), F.col("_v"))).alias("_vhi"))
    lo, hi = F.col("_vlo").cast("double"), F.col("_vhi").cast("double")
    interp = F.when((F.col("_lo") == F.col("_hi")) | (lo == hi), lo).otherwise(
        (F.col("_hi") - F.col("_pos")) * lo + (F.col("_pos") - F.col("_lo")) * hi)
    per_q = vals.select(*groups, "_i", interp.alias("_p"))
    return per_q.groupBy(*groups).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_p"))).alias(f"_p{i}")
          for i in range(len(quantiles))])

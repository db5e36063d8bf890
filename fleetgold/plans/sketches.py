"""Distinct vessels of any period from one small summary per catch day.

A summary is a HyperLogLog sketch of at most 16 KB. Sketches of several days
merge without counting a vessel twice, so a period never needs the landings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: 2**14 registers: the standard error is 0.8 percent.
LOG_REGISTERS = 14
DAY_SKETCHES = T.StructType([T.StructField("siste_fangstdato", T.DateType()), T.StructField("vessels", T.BinaryType())])


def day_sketches(landings: DataFrame) -> DataFrame:
    """One sketch of the vessel ids of each catch day; null ids are not counted."""
    # Sketches skip empty text, so ids get a first letter.
    ids = F.concat(F.lit("v"), F.col("fartoy_id"))
    return landings.groupBy("siste_fangstdato").agg(F.hll_sketch_agg(ids, LOG_REGISTERS).alias("vessels"))


def vessels_by_month(days: DataFrame, trailing: int = 12) -> DataFrame:
    """Estimated distinct vessels per month with catch, and over the
    ``trailing`` months that end with it."""
    months = (days.groupBy(F.trunc("siste_fangstdato", "month").alias("month"))
              .agg(F.hll_union_agg("vessels").alias("vessels")))
    own = months.select("month", F.hll_sketch_estimate("vessels").alias("n_vessels_month"))
    # Each month's sketch also counts for the months after it.
    spread = months.select(F.explode(F.sequence(
        "month", F.add_months("month", trailing - 1), F.expr("interval 1 month"))).alias("month"), "vessels")
    year = spread.groupBy("month").agg(F.hll_sketch_estimate(F.hll_union_agg("vessels")).alias(f"n_vessels_{trailing}m"))
    return own.join(year, "month")

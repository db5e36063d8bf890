"""Column expressions against exact decimal arithmetic in Python."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetgold.functions import (
    fixed_point,
    guarded_div,
    pad_orgnr,
    rnd,
    rounded_ratio,
    sorted_distinct_join,
)


def half_up(x: Decimal, places: int) -> float:
    return float(x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-10**12, 10**12), min_size=1, max_size=40),
       st.sampled_from([1, 10, 1000, 10**5, 10**6]), st.integers(0, 2))
def test_rounded_ratio_is_exact_half_away_from_zero(spark, nums, den, places):
    df = spark.createDataFrame([(n,) for n in nums], "n long")
    got = [r.r for r in df.select(rounded_ratio(F.col("n"), den, places).alias("r")).collect()]
    assert got == [half_up(Decimal(n) / Decimal(den), places) + 0.0 for n in nums]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-10**9, 10**9), min_size=1, max_size=40))
def test_fixed_point_sum_does_not_depend_on_order(spark, tenths):
    values = [t / 10 for t in tenths]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    total = df.repartition(7).agg(F.sum(fixed_point(F.col("v"), 1)).alias("s")).collect()[0].s
    assert total == sum(tenths)


def test_rnd_matches_binary_value_rounding(spark):
    cases = [(1.005, 2, 1.0), (2.5, 0, 3.0), (-2.5, 0, -3.0), (0.125, 2, 0.13),
             (-0.04, 1, 0.0), (12.45, 1, 12.5)]
    df = spark.createDataFrame([(x, p) for x, p, _ in cases], "x double, p int")
    got = [df.where(F.col("p") == p).select(rnd(F.col("x"), p).alias("r")).collect()
           for _, p, _ in cases]
    for (x, p, want), rows in zip(cases, got):
        assert any(r.r == want for r in rows), (x, p, [r.r for r in rows])


def test_guarded_division_and_padding_and_joining(spark):
    df = spark.createDataFrame(
        [(1.0, 0.0, 42.0, ["b", None, "a", "b"]), (1.0, -2.0, 1234567890.0, [None]),
         (3.0, 2.0, None, [])],
        "x double, d double, n double, xs array<string>")
    rows = df.select(guarded_div(F.col("x"), F.col("d")).alias("q"),
                     pad_orgnr(F.col("n")).alias("id"),
                     sorted_distinct_join(F.col("xs"), "/").alias("j")).collect()
    assert [(r.q, r.id, r.j) for r in rows] == [
        (None, "000000042", "a/b"), (None, "123456789", None), (1.5, None, None)]

"""Column expressions shared by the transforms.

All are built-in Spark expressions, so they stay inside whole-stage codegen.

Rounding is half away from zero on the binary value: ``round(x * 10^n) /
10^n``. Sums that feed a rounded figure are taken in fixed point (whole grams,
whole øre, or exact decimals), so the total is exact and does not depend on the
order in which partitions are added up; a float sum could land either side of a
rounding tie from one run to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgold.config import (
    SEGMENT_BOTH,
    SEGMENT_FOCAL_ONLY,
    SEGMENT_NEITHER,
    SEGMENT_OTHER_ONLY,
)


def rnd(col: Column, places: int) -> Column:
    """Round half away from zero to ``places`` decimals."""
    f = float(10 ** places)
    return F.round(col * F.lit(f), 0) / F.lit(f)


def rounded_ratio(num: Column, den, places: int) -> Column:
    """``num / den`` rounded half away from zero, computed in one division.

    ``num`` is an exact integer column (a fixed-point sum); the single division
    is correctly rounded, so a true tie stays a tie.
    """
    den_col = den if isinstance(den, Column) else F.lit(float(den))
    scaled = (num * F.lit(10 ** places)).cast("double")
    return F.round(scaled / den_col.cast("double"), 0) / F.lit(float(10 ** places))


def fixed_point(col: Column, scale: int) -> Column:
    """``col`` as a whole number of ``10^-scale`` units (grams, øre)."""
    return F.round(col * F.lit(float(10 ** scale)), 0).cast("long")


def guarded_div(num: Column, den: Column) -> Column:
    """``num / den`` only when ``den > 0``; NULL for zero, negative or NULL."""
    return F.when(den > 0, num / den)


def pad_orgnr(number: Column) -> Column:
    """Company number as 9-digit text: rounded half to even, zero-padded,
    cut to its first 9 characters when longer."""
    return F.lpad(F.bround(number, 0).try_cast("long").cast("string"), 9, "0")


def sorted_distinct_join(values: Column, sep: str) -> Column:
    """Distinct non-null values in code-point order joined by ``sep``; NULL
    when there are none. ``values`` is an array column."""
    arr = F.array_sort(F.array_distinct(F.filter(values, lambda x: x.isNotNull())))
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def bank_segment(is_focal: Column, is_other: Column) -> Column:
    """Lender segment label; NULL when the company has no lien row."""
    return (
        F.when((is_focal == 1) & (is_other == 0), F.lit(SEGMENT_FOCAL_ONLY))
        .when((is_focal == 1) & (is_other == 1), F.lit(SEGMENT_BOTH))
        .when((is_focal == 0) & (is_other == 1), F.lit(SEGMENT_OTHER_ONLY))
        .when((is_focal == 0) & (is_other == 0), F.lit(SEGMENT_NEITHER))
    )


def int_year(text: Column) -> Column:
    """A year stored as text, as an int; NULL when it is not an integer."""
    return text.try_cast("int")


def fingerprint(cols: Sequence[str]) -> Column:
    """The same for rows equal in all ``cols`` (NULLs equal), and different for
    others but for odds of one in 2**128: a short stand-in for whole rows where
    they are grouped. Hashes skip NULLs, so where these stand is kept beside."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in cols])
    return F.struct(F.conv(nulls, 2, 10).cast("long").alias("nulls"), F.xxhash64(*cols).alias("one"),
                    F.xxhash64(F.lit(1), *cols).alias("two"))

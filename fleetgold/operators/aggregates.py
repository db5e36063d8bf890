"""Domain-neutral aggregate operators.

``latest_per_key`` and ``pivot_latest`` pick the newest row per key with a
``max`` over a struct ordering key instead of a ranked window. Spark sorts
each task's rows for it and combines them there, so a key holding a third of
all rows is reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_key(time_col: str, tiebreak_col: str | None = None) -> list[Column]:
    """Struct fields that order rows newest first: greatest time with NULL
    times last, then the greatest tiebreak with NULL last."""
    fields = [F.col(time_col).isNotNull().alias("_has_time"), F.col(time_col).alias("_time")]
    if tiebreak_col:
        fields.append(F.col(tiebreak_col).alias("_tiebreak"))
    return fields


def max_struct(order: Sequence[Column], payload: Sequence[str],
               when: Column | None = None) -> Column:
    """Aggregate: the payload of the row with the greatest ``order`` struct.

    Struct comparison is field by field with NULL lowest, which is what
    "greatest, NULLs last" means for a descending choice.
    """
    s = F.struct(*order, *[F.col(c).alias(c) for c in payload])
    return F.max(s if when is None else F.when(when, s))


def latest_per_key(df: DataFrame, keys: Sequence[str], time_col: str,
                   tiebreak_col: str | None = None,
                   payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the newest by ``time_col`` (NULLs last), ties to the
    greatest ``tiebreak_col``."""
    payload = list(payload or [c for c in df.columns if c not in keys])
    order = newest_key(time_col, tiebreak_col)
    best = max_struct(order, [c for c in payload]).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col("_best")[c].alias(c) for c in payload])


def pivot_latest(df: DataFrame, key: str, source_col: str, time_col: str,
                 tiebreak_col: str, stems: Sequence[tuple[str, str | None]],
                 extra: Sequence[Column] = ()) -> DataFrame:
    """Long to wide: per key and source, the newest row's ``tiebreak_col``
    value and its time, in one aggregation.

    Produces ``latest_<stem>_event`` and ``latest_<stem>_event_ts`` in the
    order of ``stems``, then the ``extra`` aggregates; sources mapped to
    ``None`` get no column.
    """
    order = newest_key(time_col, tiebreak_col)
    named = [(source, stem) for source, stem in stems if stem is not None]
    aggs = [max_struct(order, [], F.col(source_col) == source).alias(f"_{stem}")
            for source, stem in named]
    out = df.groupBy(key).agg(*aggs, *extra)
    cols = [F.col(key)]
    for _, stem in named:
        cols += [F.col(f"_{stem}._tiebreak").alias(f"latest_{stem}_event"),
                 F.col(f"_{stem}._time").alias(f"latest_{stem}_event_ts")]
    extra_names = [c for c in out.columns if not c.startswith("_") and c != key]
    return out.select(*cols, *extra_names)


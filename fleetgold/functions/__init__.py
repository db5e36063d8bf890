"""Shared column expressions."""

from fleetgold.functions.expressions import (
    bank_segment,
    fingerprint,
    fixed_point,
    guarded_div,
    int_year,
    pad_orgnr,
    rnd,
    rounded_ratio,
    sorted_distinct_join,
)

__all__ = [
    "bank_segment", "fingerprint", "fixed_point", "guarded_div", "int_year",
    "pad_orgnr", "rnd", "rounded_ratio", "sorted_distinct_join",
]

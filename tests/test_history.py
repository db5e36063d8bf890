"""Catch and ownership over registry snapshots."""

from datetime import date

import pytest
from fleetgold.sources import sinks
from helpers import assert_same, rows_of

SEP, OCT, NOV = date(2026, 9, 30), date(2026, 10, 31), date(2026, 11, 30)


def vessel(vessel_id, day, orgnr, sign="LA1"):
    return {"vessel_id": vessel_id, "snapshot_date": day, "orgnr": orgnr, "radio_call_sign": sign, "length": 9.0}


def test_one_date_is_replaced_alone(spark, scratch):
    out, rows = str(scratch / "table"), "day date, n int"
    write = lambda data, days: sinks.replace_dates(spark.createDataFrame(data, rows), spark.createDataFrame([(d,) for d in days], "day date"), out, "day")
    write([(SEP, 1), (OCT, 2), (NOV, 3)], [SEP, OCT, NOV])
    write([(OCT, 20), (OCT, 21)], [OCT])
    write([], [NOV])  # nothing is left of this day
    got = sinks.read_dates(spark, out, spark.createDataFrame([], rows).schema, "day")
    assert rows_of(got) == [(SEP, 1), (OCT, 20), (OCT, 21)]

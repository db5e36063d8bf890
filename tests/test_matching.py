"""Matching lines to vessels and names to lenders, and counting from summaries."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from fleetgold import jobs
from fleetgold.plans import matching
from helpers import assert_same, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_owner_recovery_equals_sql(spark, data_dir, folder):
    if not (data_dir / folder).exists():
        pytest.skip("no copy with odd rows next to the scale folders")
    assert_same(jobs.landing_owner_recovery(spark, str(data_dir / folder)), data_dir / folder, matching.LANDING_OWNER_RECOVERY_SQL)


def test_names_borrow_an_id_only_if_it_is_the_only_one(spark):
    # Lenders made up for the test.
    rows = [("A", "d1", 10, "Havn Bank", "1"), ("B", "d2", 5, " havn  BANK", None), ("B", "d2", 5, " havn  BANK", None), ("C", "d3", None, None, "1"),
            ("A", "d4", 7, "Twin", "2"), ("A", "d5", 7, "TWIN", "3"), ("A", "d6", 1, "twin", None), (None, "d7", 2, "Twin ", " "),
            ("A", "d8", None, "Ola", None), ("A", "d9", 4, " ", None), ("D", "d1", 1, None, "4")]
    holders = spark.createDataFrame(rows, "orgnr string, dokumentnummer string, amount long, holder_name string, holder_id string")
    assert {tuple(r) for r in matching.lender_master(holders).collect()} == {
        ("1", " havn  BANK", 2, 3, 3, 20), ("2", "Twin", 1, 1, 1, 7), ("3", "TWIN", 1, 1, 1, 7), (None, "Twin ", 2, 1, 2, 3),
        (None, "Ola", 1, 1, 1, None), ("4", None, 0, 1, 1, 1)}
    shouted = matching.lender_master(holders.withColumn("holder_name", F.upper("holder_name")))
    counts = ["lender_id", "n_companies", "n_liens", "total_amount"]
    assert rows_of(shouted.select(counts)) == rows_of(matching.lender_master(holders).select(counts))


def test_summaries_count_distinct_vessels(spark, data_dir):
    root = str(data_dir / "sf0.01")
    lines = jobs.Inputs(spark, root).tables.landings()
    months = {}
    for day, vessel in lines.select("siste_fangstdato", "fartoy_id").distinct().collect():
        months.setdefault(day.year * 12 + day.month - 1, set()).add(vessel)
    got = {r.month.year * 12 + r.month.month - 1: (r.n_vessels_month, r.n_vessels_12m) for r in jobs.fleet_sketches(spark, root).collect()}
    assert got.keys() == months.keys()
    for m, estimates in got.items():
        year = set().union(*(months.get(k, ()) for k in range(m - 11, m + 1)))
        for estimate, exact in zip(estimates, (len(months[m] - {None}), len(year - {None})), strict=True):
            assert abs(estimate - exact) <= max(1, 0.05 * exact)

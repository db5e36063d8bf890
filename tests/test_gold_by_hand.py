"""The fleet panel, the vessel portfolio and reports on them, on a few made-up
rows with results worked out by hand: fan-out, empty keys and missing matches."""

from datetime import date

import pytest

from fleetgold import jobs
from fleetgold.plans import reports
from fleetgold.schemas import FLEET_PANEL_COLS
from fleetgold.sources import sinks
from helpers import rows_of


def test_a_second_run_replaces_the_table(spark, data_dir, scratch):
    out = str(scratch / "panel")
    jobs.fleet_panel(spark, str(data_dir / "sf0.001"), out)
    second = jobs.fleet_panel(spark, str(data_dir / "sf0.001"), out)
    stored = sinks.read_published(spark, out, "fleet_panel")
    assert stored.columns == FLEET_PANEL_COLS and rows_of(stored) == rows_of(second)

"""Physical plans: no Python evaluation, no cartesian products, filters and
column pruning reach the scans, top-k is limited before the shuffle."""

import pytest

from fleetgold import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["catch_agg", "fleet_panel", "portfolio_vessel",
                                  "capacity_utilization", "bank_segments", "latest_events",
                                  "top_vessels_by_catch", "landings_quality"])
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_catch_scan_pushes_year_filter_and_prunes_columns(spark, data_dir):
    df = jobs.catch_agg(spark, str(data_dir / "sf0.001"))
    plan = plan_of(df)
    assert "PushedFilters" in plan and "year" in plan
    scan = [line for line in plan.splitlines() if "landings" in line and "ReadSchema" in line]
    assert scan and "line_id" not in scan[0] and "registered_at" not in scan[0]


def test_top_k_is_limited_per_task(spark, data_dir):
    df = jobs.top_vessels_by_catch(spark, str(data_dir / "sf0.001"))
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()

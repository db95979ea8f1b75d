"""Physical plans have the shape large inputs need: pushed filters, pruned columns, broadcast
dimensions, partial aggregation before shuffles, a window group limit for the top-k and no Python
evaluation of rows."""

from __future__ import annotations

import contextlib
import io

import pytest

from cabgrid.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def trips_scan(plan: str) -> str:
    """The formatted details of the yellow trip scan."""
    blocks = plan.split("\n\n")
    return next(b for b in blocks if "Scan parquet" in b and "yellow_trips" in b)


def test_period_bounds_reach_the_scan(spark, small_dir):
    scan = trips_scan(plan_text(reports.hourly_zone_metrics(spark, small_dir)))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2025-01-01T00:00)" in scan
    assert "LessThan(tpep_pickup_datetime,2025-02-01T00:00)" in scan


def test_hourly_metrics_read_only_needed_columns(spark, small_dir):
    plan = plan_text(reports.hourly_zone_metrics(spark, small_dir))
    read = next(line for line in trips_scan(plan).splitlines() if line.startswith("ReadSchema"))
    for unused in ("tip_amount", "tolls_amount", "congestion_surcharge", "store_and_fwd_flag", "RatecodeID"):
        assert unused not in read


def test_dimensions_are_broadcast(spark, small_dir):
    plan = plan_text(reports.enrich_trips(spark, small_dir))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_dedup_combines_before_the_shuffle(spark, small_dir):
    plan = plan_text(reports.dedup_trips(spark, small_dir))
    assert "partial_min" in plan
    assert plan.index("partial_min") > plan.index("Exchange")  # the partial step sits below the exchange


def test_top_k_cuts_rows_before_the_window(spark, small_dir):
    assert "WindowGroupLimit" in plan_text(reports.top_zones_daily(spark, small_dir))


@pytest.mark.parametrize(
    "name",
    ["clean_trips", "enrich_trips", "hourly_zone_metrics", "hourly_duration_percentiles_exact", "rolling_7d_range",
     "top_zones_daily", "trip_rejects_by_reason", "rain_p95_uplift", "zone_monthly_summary", "od_daily_matrix"],
)
def test_no_python_evaluation(spark, small_dir, name):
    plan = plan_text(getattr(reports, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "name",
    ["rolling_7d_dense", "demand_spike_hours", "zone_hour_of_week_profile", "zone_monthly_summary", "zone_pair_duration_percentiles",
     "weekday_weekend_duration", "daily_rank_change", "data_quality_daily", "vendor_daily_feed_quality",
     "demand_report_all_levels"],
)
def test_trips_are_scanned_once(spark, small_dir, name):
    plan = plan_text(getattr(reports, name)(spark, small_dir))
    assert sum("Scan parquet" in b and "yellow_trips" in b for b in plan.split("\n\n")) == 1

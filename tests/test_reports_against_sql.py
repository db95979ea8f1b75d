"""Each report query equals its DuckDB SQL twin, run over the same Parquet tables."""

from __future__ import annotations

import pytest

from cabgrid.plans import report_sql, reports
from tests.compare import assert_same_rows

EXACT_QUERIES = [
    "read_yellow_trips",
    "read_green_trips",
    "filter_period",
    "filter_period_whole_days",
    "filter_anomalies",
    "dedup_trips",
    "clean_trips",
    "enrich_trips",
    "hourly_duration_percentiles_exact",
    "daily_zone_trips",
    "top_zones_daily",
    "rolling_7d_rows",
    "rolling_7d_range",
    "rolling_7d_dense",
    "daily_rank_change",
    "peak_hour_per_zone_day",
    "check_dimension_keys",
    "trip_rejects_by_reason",
    "out_of_period_trips",
    "duplicate_trip_groups",
    "data_quality_daily",
    "unmatched_location_trips",
    "vendor_daily_feed_quality",
    "rush_hour_duration",
    "rain_p95_uplift",
    "top_named_zones",
    "trip_distance_histogram",
    "payment_mix_daily",
    "revenue_refunds_daily",
    "od_daily_matrix",
    "zone_pair_duration_percentiles",
    "dropoff_hourly_counts",
    "zone_hour_of_week_profile",
    "weather_bucket_demand",
    "yellow_green_daily_zone",
    "zone_monthly_summary",
    "weather_gap_hours",
    "borough_speed_by_hour",
    "zone_daily_share",
    "city_hourly_demand_weather",
    "top_routes_daily",
    "demand_spike_hours",
    "weekday_weekend_duration",
    "borough_hourly_metrics",
    "shared_ride_potential_daily",
    "trip_local_weather",
    "rain_spell_traffic",
    "demand_report_all_levels",
    "trip_day_completeness",
    "revenue_restatement_history",
]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_small_scale(spark, small_dir, duck_small, name):
    actual = getattr(reports, name)(spark, small_dir).toPandas()
    expected = duck_small.execute(getattr(report_sql, name.upper() + "_SQL")).df()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_odd_rows(spark, odd_dir, duck_odd, name):
    actual = getattr(reports, name)(spark, odd_dir).toPandas()
    expected = duck_odd.execute(getattr(report_sql, name.upper() + "_SQL")).df()
    assert_same_rows(actual, expected)

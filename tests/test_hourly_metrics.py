"""Hourly zone metrics and the stored mart against DuckDB, with approximate percentiles
checked against the rank band they promise."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from cabgrid.plans import report_sql, reports, warehouse_reports
from tests.compare import assert_same_rows

EXACT_COLS = ["zone_id", "borough", "pickup_hour", "trips_cnt", "avg_duration_min", "avg_speed_kmh", "revenue_usd", "cash_share", "temp_c"]


@pytest.fixture(scope="module")
def bands(duck_small):
    return duck_small.execute(report_sql.HOURLY_ZONE_METRICS_BANDS_SQL).df()


def _check_band(merged: pd.DataFrame, tol: float = 1e-9):
    """Approximate percentiles lie in their rank band (``tol`` allows for stored rounding)."""
    for p in ("p50", "p95"):
        got = merged[f"{p}_duration_min"].astype(float)
        assert (got >= merged[f"{p}_lo"] - tol).all(), p
        assert (got <= merged[f"{p}_hi"] + tol).all(), p
    assert (merged["p50_duration_min"].astype(float) <= merged["p95_duration_min"].astype(float) + 1e-9).all()


def test_hourly_zone_metrics(spark, small_dir, bands):
    got = reports.hourly_zone_metrics(spark, small_dir).toPandas()
    assert list(got.columns) == [
        "zone_id", "borough", "pickup_hour", "dt", "trips_cnt", "avg_duration_min", "p50_duration_min",
        "p95_duration_min", "avg_speed_kmh", "revenue_usd", "cash_share", "temp_c", "precip_mm",
    ]
    assert_same_rows(got[EXACT_COLS + ["precip_mm"]], bands[EXACT_COLS + ["precip_mm"]])
    merged = got.merge(bands, on=["zone_id", "pickup_hour"], suffixes=("", "_ref"))
    assert len(merged) == len(got)
    _check_band(merged)


def test_observed_precipitation(spark, small_dir, bands):
    got = reports.hourly_zone_metrics_observed_precip(spark, small_dir).toPandas()
    expected = bands[EXACT_COLS + ["precip_reading"]].rename(columns={"precip_reading": "precip_mm"})
    assert_same_rows(got[EXACT_COLS + ["precip_mm"]], expected)


def _rounded(df: pd.DataFrame, cols) -> pd.DataFrame:
    out = df.copy()
    for c in cols:
        out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v))
    return out


def test_mart_load_matches_metrics(spark, small_dir, bands):
    stored = warehouse_reports.hourly_mart_load(spark, small_dir)
    assert [f.dataType.simpleString() for f in stored.schema.fields][4] == "decimal(18,4)"
    got = stored.toPandas()
    assert got.groupby(["zone_id", "pickup_hour"], dropna=False).size().max() == 1
    exp = bands.copy()
    exp["precip_mm"] = exp["precip_reading"]
    merged = got.merge(exp, on=["zone_id", "pickup_hour"], suffixes=("", "_ref"))
    assert len(merged) == len(got) == len(exp)
    for c in ["avg_duration_min", "avg_speed_kmh", "revenue_usd", "cash_share", "temp_c", "precip_mm"]:
        a = merged[c].map(lambda v: None if v is None else float(v))
        b = merged[c + "_ref"]
        both = a.notna() & b.notna()
        assert (a.isna() == b.isna()).all(), c
        assert ((a[both] - b[both]).abs() <= 0.0001 + 1e-9).all(), c
    assert (merged["dt"] == merged["pickup_hour"].dt.strftime("%Y-%m-%d")).all()
    _check_band(merged, tol=0.00005 + 1e-9)


def test_view_matches_leaderboard(spark, small_dir, duck_small):
    got = warehouse_reports.top_zones_daily_view(spark, small_dir).toPandas()
    expected = duck_small.execute(report_sql.TOP_ZONES_DAILY_SQL).df()
    assert_same_rows(got, expected)


def test_daily_increments_equal_one_load(spark, small_dir):
    once = warehouse_reports.hourly_mart_load(spark, small_dir).toPandas()
    daily = warehouse_reports.hourly_mart_daily_increments(spark, small_dir).toPandas()
    assert_same_rows(daily, once)

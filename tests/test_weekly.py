"""The weekly borough rollup of the stored mart against the same figures computed from the trips."""

from __future__ import annotations

import pandas as pd
import pytest

from cabgrid.plans import report_sql, warehouse_reports

# Largest error one stored 4-place value carries.
HALF_UNIT = 0.00005


@pytest.mark.parametrize("which", ["small", "odd"])
def test_weekly_rollup_matches_trip_level_figures(spark, small_dir, odd_dir, duck_small, duck_odd, which):
    folder, duck = (small_dir, duck_small) if which == "small" else (odd_dir, duck_odd)
    got = warehouse_reports.borough_weekly_summary(spark, folder).toPandas()
    exact = duck.execute(report_sql.BOROUGH_WEEKLY_FROM_TRIPS_SQL).df()
    for df in (got, exact):
        df["week_start"] = pd.to_datetime(df["week_start"])
        df["borough"] = df["borough"].fillna("<none>")
    m = got.merge(exact, on=["borough", "week_start"], suffixes=("", "_trips"))
    assert len(m) == len(got) == len(exact)
    assert (m["days"] == m["days_trips"]).all() and (m["trips"] == m["trips_trips"]).all()
    # Each stored row rounds its revenue once, and a week has at most as many rows as trips.
    assert ((m["revenue_usd"] - m["revenue_usd_trips"]).abs() <= HALF_UNIT * m["trips"] + 1e-6).all()
    for c in ("avg_duration_min", "avg_speed_kmh", "cash_share"):
        assert ((m[c] - m[f"{c}_trips"]).abs() <= HALF_UNIT + 1e-9).all(), c

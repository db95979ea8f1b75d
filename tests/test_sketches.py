"""Sketch estimates against exact DuckDB figures, and the stratified sample's promises."""

from __future__ import annotations

import pandas as pd
import pytest

from cabgrid.plans import report_sql, reports
from tests.conftest import duck_over


def _by_day(got: pd.DataFrame, exact: pd.DataFrame) -> pd.DataFrame:
    got, exact = got.copy(), exact.copy()
    got["dt"], exact["dt"] = pd.to_datetime(got["dt"]), pd.to_datetime(exact["dt"])
    return got.merge(exact, on="dt", suffixes=("", "_exact"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_routes_within_five_percent(spark, folder):
    got = reports.approx_distinct_routes_daily(spark, folder).toPandas()
    exact = duck_over(folder).execute(report_sql.DAILY_DISTINCT_ROUTES_EXACT_SQL).df()
    m = _by_day(got, exact)
    assert len(m) == len(got) == len(exact)
    assert (m["trips"] == m["trips_exact"]).all()
    for c in ("distinct_routes", "distinct_pickup_zones"):
        assert (m[c] >= 0).all()
        assert ((m[c] - m[f"{c}_exact"]).abs() <= 0.05 * m[f"{c}_exact"]).all(), c


def test_duration_quantiles_within_rank_band(spark, folder):
    got = reports.approx_duration_quantiles_daily(spark, folder).toPandas()
    bands = duck_over(folder).execute(report_sql.DAILY_DURATION_QUANTILE_BANDS_SQL).df()
    m = _by_day(got, bands)
    assert len(m) == len(got) == len(bands)
    assert (m["trips"] == m["trips_exact"]).all()
    for p in ("p50", "p90", "p99"):
        v = m[f"{p}_duration_min"]
        assert ((v >= m[f"{p}_lo"]) & (v <= m[f"{p}_hi"])).all(), p
    assert (m["p50_duration_min"] <= m["p90_duration_min"]).all()
    assert (m["p90_duration_min"] <= m["p99_duration_min"]).all()


def test_stratified_sample(spark, folder):
    from cabgrid.config import Period
    from cabgrid.operators.enrichment import join_zones
    from cabgrid.plans import pipeline
    from cabgrid.sources.tables import TripTables

    key = ["pickup_ts", "dropoff_ts", "pu_location_id", "do_location_id", "total_amount"]
    sample = reports.stratified_trip_sample(spark, folder)
    first = sample.toPandas()
    again = reports.stratified_trip_sample(spark, folder).toPandas()
    order = key + ["vendor_id", "trip_miles"]
    pd.testing.assert_frame_equal(
        first.sort_values(order, na_position="first").reset_index(drop=True),
        again.sort_values(order, na_position="first").reset_index(drop=True),
    )
    assert not first.duplicated(subset=key).any()
    tables = TripTables(spark, folder)
    clean = pipeline.cleaned(tables, Period.of("2025-01-01", "2025-01-31"))
    assert sample.exceptAll(clean.select(*sample.columns)).count() == 0

    def strata(df):
        return join_zones(df, tables.zones()).groupBy("borough", df["pickup_ts"].cast("date").alias("dt")).count()

    n = strata(clean).toPandas()
    k = strata(sample).toPandas().rename(columns={"count": "k"})
    m = n.merge(k, on=["borough", "dt"], how="left").fillna({"k": 0})
    assert (m["k"] - 0.01 * m["count"]).abs().le(5 * (0.01 * m["count"]).pow(0.5) + 2).all()

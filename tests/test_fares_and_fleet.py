"""Fare audits, revenue parts and cabs in progress against plain loops over the same cleaned trips."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from cabgrid.plans import pipeline, reports
from cabgrid.sources.tables import TripTables

HOUR = timedelta(hours=1)


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_fare_outliers(spark, folder):
    groups = defaultdict(list)
    for r in reports._clean_with(TripTables(spark, folder), ["fare_amount"]).where("fare_amount > 0").collect():
        groups[r.pu_location_id, r.do_location_id, r.pickup_ts.hour // 6].append(r)
    expected = {}
    for trips in groups.values():
        rates = sorted(r.fare_amount / r.trip_miles for r in trips)
        q1, q3 = (rates[math.ceil(len(rates) * p) - 1] for p in (0.25, 0.75))
        for r in trips:
            rate = r.fare_amount / r.trip_miles
            if rate < q1 - 3 * (q3 - q1) or rate > q3 + 3 * (q3 - q1):
                expected[r.pickup_ts, r.dropoff_ts, r.pu_location_id, r.do_location_id, r.total_amount] = (rate, len(trips))
    got = {tuple(r)[:5]: (r.fare_per_mile, r.group_trips) for r in reports.fare_per_mile_outliers(spark, folder).collect()}
    assert got == expected


def test_revenue_parts_add_up(spark, folder):
    rows = reports.revenue_components_daily(spark, folder).collect()
    clean = reports.clean_trips(spark, folder).collect()
    assert sum(r.trips for r in rows) == len(clean)
    assert sum(r.revenue_usd for r in rows) == pytest.approx(sum(r.total_amount or 0 for r in clean), abs=0.01 * len(rows))
    for r in rows:
        parts = sum(r[c] for c in r.asDict() if c.endswith("_usd") and c not in ("revenue_usd", "unexplained_usd"))
        assert r.revenue_usd - parts == pytest.approx(r.unexplained_usd, abs=0.06)
        assert r.mismatched_trips or abs(r.unexplained_usd) < 0.005


def test_trips_in_progress(spark, folder):
    rows = reports.trips_in_progress_hourly(spark, folder).collect()
    got = {(r.service, r.hour): (r.started_trips, r.peak_trips, r.occupied_min) for r in rows}
    assert len(rows) == len(got) == 2 * 31 * 24
    for service in ("yellow", "green"):
        touched = defaultdict(list)
        for r in pipeline.cleaned(TripTables(spark, folder), reports.JANUARY, service).collect():
            a, b = r.pickup_ts.replace(microsecond=0), r.dropoff_ts.replace(microsecond=0)
            hour = a.replace(minute=0, second=0)
            while hour < b:
                touched[hour].append((a, b))
                hour += HOUR
        for i in range(31 * 24):
            hour = datetime(2025, 1, 1) + i * HOUR
            trips = touched[hour]
            moments = {max(a, hour) for a, _ in trips}
            peak = max((sum(a <= m < b for a, b in trips) for m in moments), default=0)
            minutes = sum((min(b, hour + HOUR) - max(a, hour)).total_seconds() for a, b in trips) / 60
            started = sum(a >= hour for a, _ in trips)
            assert got[service, hour] == (started, peak, pytest.approx(minutes))


def test_percentiles_by_band_equal_plain_ones(spark):
    import random
    from math import ceil

    from cabgrid.functions.stats import exact_percentiles_by_band

    chance = random.Random(2)
    groups = {g: [chance.choice([0.1, 3.0, chance.lognormvariate(1, 2)]) for _ in range(n)] for g, n in (("a", 999), ("b", 4), (None, 50), ("c", 1))}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    probs = {"low": 0.25, "mid": 0.5, "high": 0.95}
    got = {r.g: (r.low, r.mid, r.high, r.n) for r in exact_percentiles_by_band(rows, ["g"], "v", probs, "n").collect()}
    assert got == {g: (*(sorted(v)[ceil(p * len(v)) - 1] for p in probs.values()), len(v)) for g, v in groups.items()}

"""Hand-worked cases for the cleaning rules, the hourly measures, rolling windows and rankings.

All trip rows here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabgrid.config import Period
from cabgrid.operators import cleaning, metrics, trends
from cabgrid.operators.enrichment import enrich_trips
from cabgrid.schemas import TRIP_COLUMNS

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_COLUMNS])
T0 = datetime(2025, 1, 10, 8, 0, 0)


def trip(pickup, seconds=600, miles=1.0, pu=1, do=2, amount=10.0, pay=1, vendor=1, pax=1):
    drop = None if seconds is None else pickup + timedelta(seconds=seconds)
    return (vendor, pickup, drop, pax, miles, pu, do, amount, pay)


def frame(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


@pytest.mark.parametrize(
    "seconds, miles, kept",
    [
        (-120, 1.0, False),
        (0, 1.0, False),
        (59, 0.1, False),
        (60, 0.1, True),
        (10800, 10.0, True),
        (10801, 10.0, False),
        (600, 0.0, False),
        (600, None, False),
        (None, 1.0, False),
        (3600, 74.56, True),
        (3600, 74.57, False),
    ],
)
def test_anomaly_rules(spark, seconds, miles, kept):
    out = cleaning.filter_anomalies(frame(spark, [trip(T0, seconds, miles)]))
    assert out.count() == (1 if kept else 0)


def test_duration_cuts_each_stamp_to_the_second(spark):
    row = trip(datetime(2025, 1, 10, 0, 0, 0, 900000))
    row = row[:2] + (datetime(2025, 1, 10, 0, 1, 0, 100000),) + row[3:]
    got = cleaning.with_duration_speed(frame(spark, [row])).first()
    assert got.duration_min == 1.0


def test_period_bounds(spark):
    rows = [trip(datetime(2025, 1, 15, 0, 0, 0)), trip(datetime(2025, 1, 15, 0, 0, 1)), trip(datetime(2025, 1, 16))]
    df = frame(spark, rows)
    assert cleaning.filter_period(df, "2025-01-01", "2025-01-15").count() == 1
    assert cleaning.filter_period_whole_days(df, Period.of("2025-01-01", "2025-01-15")).count() == 2


def test_survivor_is_shortest_whatever_the_partitioning(spark):
    rows = [trip(T0, miles=2.0), trip(T0, miles=1.0, pay=None), trip(T0, miles=1.0, pay=3), trip(T0, miles=None)]
    for parts in (1, 3, 7):
        got = cleaning.dedup_trips(frame(spark, rows).repartition(parts)).collect()
        assert len(got) == 1
        assert got[0].trip_miles == 1.0 and got[0].payment_type == 3


def test_rules_run_before_deduplication(spark):
    rows = [trip(T0, miles=0.0), trip(T0, miles=1.0)]
    got = cleaning.clean_trips(frame(spark, rows), Period.of("2025-01-01", "2025-01-31")).collect()
    assert [r.trip_miles for r in got] == [1.0]


def test_null_keys_compare_equal(spark):
    rows = [trip(T0, amount=None), trip(T0, amount=None), trip(T0, pu=None), trip(T0, pu=None)]
    assert cleaning.dedup_trips(frame(spark, rows)).count() == 2


def test_deduplication_is_idempotent(spark, small_dir):
    from cabgrid.sources.tables import TripTables

    raw = TripTables(spark, small_dir).yellow()
    once = cleaning.dedup_trips(raw)
    twice = cleaning.dedup_trips(once)
    assert once.count() == twice.count() == raw.select(*cleaning.BUSINESS_KEY).distinct().count()
    assert once.exceptAll(twice).count() == 0


def _dims(spark, weather_rows):
    zones = spark.createDataFrame([(1, "Northgate", "Zone One")], "zone_id int, borough string, zone_name string")
    weather = spark.createDataFrame(weather_rows, "pickup_hour timestamp, temp_c double, precip_mm double")
    return zones, weather


def test_one_zone_hour(spark):
    rows = [
        trip(T0, 600, 1.0, amount=10.0, pay=2),
        trip(T0 + timedelta(minutes=1), 1200, 2.0, amount=20.0, pay=1),
        trip(T0 + timedelta(minutes=2), 1800, 6.0, amount=-5.0, pay=None),
        trip(T0 + timedelta(minutes=3), 2400, 4.0, amount=None, pay=1),
    ]
    zones, weather = _dims(spark, [(T0, -2.0, 0.5)])
    clean = cleaning.clean_trips(frame(spark, rows), Period.of("2025-01-01", "2025-01-31"))
    got = metrics.hourly_zone_metrics(enrich_trips(clean, zones, weather)).first()
    assert got.trips_cnt == 4
    assert got.avg_duration_min == 25.0
    assert got.p50_duration_min == 20.0 and got.p95_duration_min == 40.0
    assert got.avg_speed_kmh == pytest.approx(12.07005, rel=1e-6)
    assert got.revenue_usd == 25.0 and got.cash_share == 0.25
    assert got.temp_c == -2.0 and got.precip_mm == 2.0
    observed = metrics.hourly_zone_metrics_observed(
        enrich_trips(clean, zones, weather).drop("temp_c", "precip_mm"), weather
    ).first()
    assert observed.precip_mm == 0.5


def test_unknown_pickups_share_one_null_zone(spark):
    rows = [trip(T0, pu=998), trip(T0 + timedelta(minutes=1), pu=999), trip(T0 + timedelta(minutes=2), pu=None)]
    zones, weather = _dims(spark, [(T0, 1.0, 0.0)])
    clean = cleaning.clean_trips(frame(spark, rows), Period.of("2025-01-01", "2025-01-31"))
    got = metrics.hourly_zone_metrics(enrich_trips(clean, zones, weather)).collect()
    assert len(got) == 1 and got[0].zone_id is None and got[0].trips_cnt == 3


def test_late_evening_trip_counts_on_its_pickup_hour(spark):
    start = datetime(2025, 1, 10, 23, 50)
    zones, weather = _dims(spark, [(datetime(2025, 1, 10, 23), 1.0, 0.0)])
    clean = cleaning.clean_trips(frame(spark, [trip(start, 1200)]), Period.of("2025-01-01", "2025-01-31"))
    got = enrich_trips(clean, zones, weather).first()
    assert got.pickup_hour == datetime(2025, 1, 10, 23) and got.dt == date(2025, 1, 10)


def test_approximate_percentiles_stay_in_their_band(spark):
    values = [(float(i),) for i in range(1, 10001)]
    df = spark.createDataFrame(values, "duration_min double").repartition(7).select(
        F.lit(1).alias("zone_id"), F.lit("b").alias("borough"), F.lit(T0).alias("pickup_hour"),
        F.lit(date(2025, 1, 10)).alias("dt"), "duration_min", F.lit(1.0).alias("speed_kmh"),
        F.lit(1.0).alias("total_amount"), F.lit(1).alias("payment_type"), F.lit(0.0).alias("temp_c"),
        F.lit(0.0).alias("precip_mm"),
    )
    got = metrics.hourly_zone_metrics(df).first()
    assert abs(got.p50_duration_min - 5000) <= 200
    assert abs(got.p95_duration_min - 9500) <= 200


def _hourly(spark, counts):
    rows = [(1, datetime(2025, 1, 1) + timedelta(hours=h), c) for h, c in counts]
    return spark.createDataFrame(rows, "zone_id int, pickup_hour timestamp, trips_cnt bigint")


def test_rolling_rows_and_range(spark):
    hourly = _hourly(spark, [(0, 10), (167, 20), (168, 60)])
    rows = [r.trips_cnt_roll7d for r in trends.rolling_7d_rows(hourly).orderBy("pickup_hour").collect()]
    rng = [r.trips_cnt_roll7d for r in trends.rolling_7d_range(hourly).orderBy("pickup_hour").collect()]
    assert rows == [10.0, 15.0, 30.0]
    assert rng == [10.0, 15.0, 40.0]


def test_dense_rolling_counts_empty_hours(spark):
    hourly = _hourly(spark, [(0, 24), (2, 12)])
    got = trends.rolling_7d_dense(hourly, Period.of("2025-01-01", "2025-01-01")).orderBy("pickup_hour").collect()
    assert len(got) == 24
    assert [r.trips_cnt_roll7d for r in got[:3]] == [24.0, 12.0, 12.0]
    assert got[-1].trips_cnt_roll7d == 36.0 / 24


def test_ties_keep_more_than_k(spark):
    counts = list(range(20, 11, -1)) + [5, 5, 1]
    daily = spark.createDataFrame(
        [(i, "b", date(2025, 1, 1), c) for i, c in enumerate(counts)], "zone_id int, borough string, dt date, trips_day bigint"
    )
    got = trends.top_zones_daily(daily).orderBy("rank", "zone_id").collect()
    assert [r.rank for r in got] == list(range(1, 10)) + [10, 10]


def test_dropped_copies_are_emitted_in_bounded_chunks(spark):
    from cabgrid.operators.quality import COPY_CHUNK, _dropped_copies

    # Three made-up versions: none dropped, one dropped, and more than two chunks' worth.
    big = 2 * COPY_CHUNK + 3
    rows = [trip(T0 + timedelta(minutes=i), pu=i + 1) + (n,) for i, n in enumerate([0, 1, big])]
    schema = T.StructType(TRIP_SCHEMA.fields + [T.StructField("_duplicates", T.LongType())])
    versions = spark.createDataFrame(rows, schema)
    cols = [f.name for f in TRIP_SCHEMA.fields]
    got = _dropped_copies(versions, cols).groupBy("pu_location_id", "reason").count().collect()
    assert {(r.pu_location_id, r.reason): r["count"] for r in got} == {(2, "duplicate"): 1, (3, "duplicate"): big}


def test_spike_is_measured_against_the_other_weeks(spark):
    from cabgrid.operators.insights import demand_spike_hours

    # Made-up counts at Wednesday 08:00 over January's five Wednesdays: 2, 3, 2, 3 and then 12.
    wednesdays = [1, 8, 15, 22, 29]
    counts = [(24 * (d - 1) + 8, c) for d, c in zip(wednesdays, [2, 3, 2, 3, 12])]
    got = demand_spike_hours(_hourly(spark, counts), Period.of("2025-01-01", "2025-01-31")).collect()
    assert len(got) == 1
    spike = got[0]
    assert spike.pickup_hour == datetime(2025, 1, 29, 8) and spike.trips_cnt == 12
    assert spike.expected_trips == 2.5 and abs(spike.z_score - 19.0) < 1e-9


def test_unmatched_locations_are_reported_per_side(spark):
    from cabgrid.operators.quality import unmatched_location_trips

    zones = spark.createDataFrame([(1, "Manhattan", "Alpha"), (2, "Queens", "Beta")], "zone_id int, borough string, zone_name string")
    # Made-up trips: two from an unknown pickup 999, one to an unknown drop-off 777, one fully known.
    rows = [trip(T0, pu=999, do=1, amount=10.0), trip(T0 + timedelta(minutes=5), pu=999, do=2, amount=5.0),
            trip(T0, pu=1, do=777, amount=7.0), trip(T0, pu=1, do=2, amount=3.0)]
    got = {(r.side, r.location_id): (r.trips, r.revenue_usd) for r in unmatched_location_trips(frame(spark, rows), zones).collect()}
    assert got == {("pickup", 999): (2, 15.0), ("dropoff", 777): (1, 7.0)}

"""Airport trips against the same counts made with pandas."""

from __future__ import annotations

import pandas as pd

from cabgrid.config import Period
from cabgrid.operators.cleaning import clean_trips
from cabgrid.plans import reports
from cabgrid.sources.tables import table_path
from cabgrid.sources.trips import normalize_trips


def test_airport_trips_count_both_ends(spark, small_dir):
    got = reports.airport_trips_daily(spark, small_dir).toPandas()
    zones = pd.read_parquet(table_path(small_dir, "taxi_zones"))
    airports = set(zones.loc[zones["service_zone"] == "Airports", "LocationID"])
    raw = spark.read.parquet(table_path(small_dir, "yellow_trips"))
    trips = clean_trips(normalize_trips(raw, keep=["fare_amount", "RatecodeID"]), Period.of()).toPandas()
    for direction, column in (("from", "pu_location_id"), ("to", "do_location_id")):
        there, mine = trips[trips[column].isin(airports)], got[got["direction"] == direction]
        assert mine["trips"].sum() == len(there) > 0
        assert abs((mine["trips"] * mine["avg_fare_usd"]).sum() - there["fare_amount"].sum()) < 1e-6 * len(there)
        assert round((mine["trips"] * mine["flat_rate_share"]).sum()) == (there["RatecodeID"] == 2).sum()
    assert not got.duplicated(["dt", "airport_id", "direction"]).any()

"""Entry points of the report queries, each a function of (spark, folder).

``folder`` holds the trip tables as ``<name>.parquet`` (see
:class:`cabgrid.sources.TripTables`).  Every function reads the whole tables
and returns a lazy DataFrame; nothing is collected.  The period is January
2025 in whole days unless a function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgrid.config import DEFAULT_FROM_DT, DEFAULT_TO_DT, Period
from cabgrid.operators import cleaning, metrics, trends
from cabgrid.plans import pipeline
from cabgrid.sources.tables import TripTables

JANUARY = Period.of(DEFAULT_FROM_DT, DEFAULT_TO_DT)


def _tables(spark: SparkSession, folder: str) -> TripTables:
    return TripTables(spark, folder)


def read_yellow_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow trips on the nine canonical columns."""
    return _tables(spark, folder).yellow()


def read_green_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Green trips on the nine canonical columns."""
    return _tables(spark, folder).green()


def filter_period(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips with pickups between the literal bounds of the original job."""
    return cleaning.filter_period(_tables(spark, folder).yellow(), DEFAULT_FROM_DT, DEFAULT_TO_DT)


def filter_period_whole_days(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips picked up on any day of January 2025."""
    return cleaning.filter_period_whole_days(_tables(spark, folder).yellow(), JANUARY)


def filter_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """All raw trips that pass the plausibility rules, with duration and speed."""
    return cleaning.filter_anomalies(_tables(spark, folder).yellow())


def dedup_trips(spark: SparkSession, folder: str) -> DataFrame:
    """All raw trips, one row per business key."""
    return cleaning.dedup_trips(_tables(spark, folder).yellow())


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned January trips, also stored partitioned by pickup date (see the warehouse sink)."""
    from cabgrid.sinks.warehouse import store_clean_trips
    from cabgrid.session import fresh_path

    tables = _tables(spark, folder)
    return store_clean_trips(pipeline.cleaned(tables, JANUARY), fresh_path(spark, "clean-trips"))


def enrich_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned January trips with pickup hour, date, zone and weather."""
    return pipeline.enriched(_tables(spark, folder), JANUARY)


def hourly_zone_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly zone metrics as the original job computes them."""
    return pipeline.hourly(_tables(spark, folder), JANUARY)


def hourly_zone_metrics_observed_precip(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly zone metrics with the hour's observed precipitation."""
    return pipeline.hourly_observed(_tables(spark, folder), JANUARY)


def hourly_duration_percentiles_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank p50 and p95 duration per zone and hour."""
    return metrics.hourly_duration_percentiles_exact(pipeline.zoned(_tables(spark, folder), JANUARY))


def daily_zone_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup zone and day."""
    return metrics.daily_zone_trips(pipeline.hourly(_tables(spark, folder), JANUARY))


def top_zones_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily top-10 pickup zones, ties kept."""
    return trends.top_zones_daily(metrics.daily_zone_trips(pipeline.hourly(_tables(spark, folder), JANUARY)))


def rolling_7d_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling mean over the current and 168 previous zone-hour rows."""
    return trends.rolling_7d_rows(pipeline.hourly(_tables(spark, folder), JANUARY))


def rolling_7d_range(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling mean over the zone's rows of exactly the last 168 hours."""
    return trends.rolling_7d_range(pipeline.hourly(_tables(spark, folder), JANUARY))


def rolling_7d_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day average of hourly demand, hours without trips counting as zero."""
    return trends.rolling_7d_dense(pipeline.hourly(_tables(spark, folder), JANUARY), JANUARY)


def daily_rank_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's daily rank and its move from the day before."""
    return trends.daily_rank_change(metrics.daily_zone_trips(pipeline.hourly(_tables(spark, folder), JANUARY)))


def peak_hour_per_zone_day(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest hour(s) of each zone and day."""
    return trends.peak_hour_per_zone_day(pipeline.hourly(_tables(spark, folder), JANUARY))


# Data quality -----------------------------------------------------------------------------------


def check_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of the zone lookup and weather keys; empty when a load may run."""
    from cabgrid.operators.quality import check_dimension_keys as check

    tables = _tables(spark, folder)
    return check(tables.raw("taxi_zones"), tables.weather_raw())


def trip_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows are written to a quarantine folder partitioned by reason, then counted."""
    from cabgrid.operators.quality import rejected_rows, rejects_by_reason
    from cabgrid.session import fresh_path
    from cabgrid.sinks.warehouse import store_quarantine

    rejected = rejected_rows(_tables(spark, folder).yellow(), JANUARY)
    stored = store_quarantine(rejected, fresh_path(spark, "quarantine"))
    return rejects_by_reason(stored)


def out_of_period_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows picked up outside January 2025, per pickup date."""
    from cabgrid.operators.quality import out_of_period_trips as report

    return report(_tables(spark, folder).yellow(), JANUARY)


def duplicate_trip_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Business keys repeated among raw rows."""
    from cabgrid.operators.quality import duplicate_trip_groups as report

    return report(_tables(spark, folder).yellow())


def data_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left after each cleaning stage, per pickup day."""
    from cabgrid.operators.quality import data_quality_daily as report

    return report(_tables(spark, folder).yellow(), JANUARY)


def unmatched_location_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips whose pickup or drop-off location is unknown to the zone lookup."""
    from cabgrid.operators.quality import unmatched_location_trips as report

    tables = _tables(spark, folder)
    return report(pipeline.cleaned(tables, JANUARY), tables.zones())


def vendor_daily_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor and day: rows received, rejected, resent, stored-and-forwarded, incomplete."""
    from cabgrid.operators.quality import vendor_daily_feed_quality as report
    from cabgrid.schemas import YELLOW_LAYOUT
    from cabgrid.sources.trips import normalize_trips

    raw = _tables(spark, folder).raw("yellow_trips")
    return report(normalize_trips(raw, YELLOW_LAYOUT, keep=["store_and_fwd_flag"]), JANUARY)


# Analytics --------------------------------------------------------------------------------------


def rush_hour_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Trip-weighted mean duration per borough, 17:00 to 19:00."""
    from cabgrid.operators.insights import rush_hour_duration as report

    return report(pipeline.hourly(_tables(spark, folder), JANUARY))


def rain_p95_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Exact p95 duration in wet against dry hours."""
    from cabgrid.operators.insights import rain_p95_uplift as report

    return report(pipeline.enriched(_tables(spark, folder), JANUARY))


def top_named_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The five busiest pickup zones by average trips per day, with names."""
    from cabgrid.operators.insights import top_named_zones as report

    tables = _tables(spark, folder)
    daily = metrics.daily_zone_trips(pipeline.hourly(tables, JANUARY))
    return report(daily, tables.zones(), JANUARY.n_days)


def trip_distance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, duration and fare per borough and distance bin."""
    from cabgrid.operators.insights import trip_distance_histogram as report

    return report(pipeline.zoned(_tables(spark, folder), JANUARY))


def payment_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Trip and revenue shares by payment type per borough and day."""
    from cabgrid.operators.insights import payment_mix_daily as report

    return report(pipeline.zoned(_tables(spark, folder), JANUARY))


def revenue_refunds_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Charges, refunds and net revenue per zone and day."""
    from cabgrid.operators.insights import revenue_refunds_daily as report

    return report(pipeline.zoned(_tables(spark, folder), JANUARY))


def od_daily_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Daily origin-destination matrix of clean trips."""
    from cabgrid.operators.insights import od_daily_matrix as report

    return report(pipeline.cleaned_by_day(_tables(spark, folder), JANUARY))


def zone_pair_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and 90th percentile travel time per location pair over January."""
    from cabgrid.operators.insights import zone_pair_duration_percentiles as report

    return report(pipeline.cleaned(_tables(spark, folder), JANUARY))


def dropoff_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals per drop-off zone and hour."""
    from cabgrid.operators.insights import dropoff_hourly_counts as report

    tables = _tables(spark, folder)
    return report(pipeline.cleaned(tables, JANUARY), tables.zones())


def zone_hour_of_week_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean trips per zone for each hour of the week."""
    from cabgrid.operators.insights import zone_hour_of_week_profile as report

    return report(pipeline.hourly(_tables(spark, folder), JANUARY), JANUARY)


def weather_bucket_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Demand, duration and speed by temperature band and rain."""
    from cabgrid.operators.insights import weather_bucket_demand as report

    return report(pipeline.enriched(_tables(spark, folder), JANUARY))


def yellow_green_daily_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow against green demand per zone and day."""
    from cabgrid.operators.insights import yellow_green_daily_zone as report

    tables = _tables(spark, folder)
    return report(pipeline.zoned(tables, JANUARY, "yellow"), pipeline.zoned(tables, JANUARY, "green"))


def zone_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per zone summarising the month."""
    from cabgrid.operators.insights import zone_monthly_summary as report

    return report(pipeline.zoned(_tables(spark, folder), JANUARY))


def weather_gap_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours with trips but no usable weather reading."""
    from cabgrid.operators.insights import weather_gap_hours as report

    tables = _tables(spark, folder)
    return report(pipeline.cleaned(tables, JANUARY), tables.weather())


def borough_speed_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Speed and duration per borough and hour of day, weekdays and weekends apart."""
    from cabgrid.operators.insights import borough_speed_by_hour as report

    return report(pipeline.zoned(_tables(spark, folder), JANUARY))


def zone_daily_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's share of the day's trips and revenue."""
    from cabgrid.operators.insights import zone_daily_share as report

    return report(pipeline.hourly(_tables(spark, folder), JANUARY))


def city_hourly_demand_weather(spark: SparkSession, folder: str) -> DataFrame:
    """City-wide demand per hour of January beside the weather."""
    from cabgrid.operators.insights import city_hourly_demand_weather as report

    tables = _tables(spark, folder)
    return report(pipeline.cleaned(tables, JANUARY), tables.weather_raw(), JANUARY)


def top_routes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest routes per day, ties kept."""
    from cabgrid.operators.insights import top_routes_daily as report

    tables = _tables(spark, folder)
    return report(pipeline.cleaned_by_day(tables, JANUARY), tables.zones())


def demand_spike_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Zone-hours far above the usual count for their hour of the week."""
    from cabgrid.operators.insights import demand_spike_hours as report

    return report(pipeline.hourly(_tables(spark, folder), JANUARY), JANUARY)


def weekday_weekend_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and exact median duration per borough, weekdays against weekends."""
    from cabgrid.operators.insights import weekday_weekend_duration as report

    return report(pipeline.zoned(_tables(spark, folder), JANUARY))


def borough_hourly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly metrics per borough."""
    from cabgrid.operators.insights import borough_hourly_metrics as report

    return report(pipeline.zoned(_tables(spark, folder), JANUARY))


def approx_distinct_routes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of distinct routes and pickup zones per day."""
    from cabgrid.operators.insights import approx_distinct_routes_daily as report

    return report(pipeline.cleaned_by_day(_tables(spark, folder), JANUARY))


def approx_duration_quantiles_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of the daily p50, p90 and p99 duration."""
    from cabgrid.operators.insights import approx_duration_quantiles_daily as report

    return report(pipeline.cleaned_by_day(_tables(spark, folder), JANUARY))


def stratified_trip_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible 1% sample of clean trips, the same rate in every borough and day."""
    from cabgrid.operators.sampling import stratified_sample
    from cabgrid.schemas import TRIP_COLUMN_NAMES

    return stratified_sample(pipeline.cleaned(_tables(spark, folder), JANUARY), 0.01, seed=42).select(
        *TRIP_COLUMN_NAMES
    )


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Locations ranked by weighted PageRank over January's pickup-to-drop-off trips."""
    from cabgrid.operators.flow_rank import zone_flow_rank as report

    tables = _tables(spark, folder)
    return report(pipeline.cleaned(tables, JANUARY), tables.zones())


# Models -------------------------------------------------------------------------------------------

# Held-out days of the model reports: the last week of January 2025.
HOLDOUT_FROM = "2025-01-25"


def zone_demand_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup zones grouped by the shape of their weekly demand."""
    from cabgrid.models.clusters import zone_demand_clusters as model

    tables = _tables(spark, folder)
    return model(pipeline.hourly(tables, JANUARY), tables.zones(), JANUARY)


def trip_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per held-out day, the duration model's error beside a route-mean baseline."""
    from datetime import date

    from cabgrid.models.duration import trip_duration_model as model

    _, _, daily = model(pipeline.enriched(_tables(spark, folder), JANUARY), date.fromisoformat(HOLDOUT_FROM))
    return daily


def zone_hour_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day hourly trip forecasts per zone over the held-out days."""
    from datetime import date

    from cabgrid.models.forecast import zone_hour_demand_forecast as model

    tables = _tables(spark, folder)
    return model(pipeline.hourly(tables, JANUARY), tables.weather(), JANUARY, date.fromisoformat(HOLDOUT_FROM))


def airport_trips_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Trips from and to each airport per day of January, with duration, distance and fare."""
    from cabgrid.operators.cleaning import clean_trips
    from cabgrid.operators.enrichment import with_pickup_buckets
    from cabgrid.operators.insights import airport_trips_daily as report
    from cabgrid.sources.trips import normalize_trips

    tables = _tables(spark, folder)
    trips = normalize_trips(tables.raw("yellow_trips"), keep=["fare_amount", "RatecodeID"])
    airports = tables.raw("taxi_zones").where("service_zone = 'Airports'")
    names = airports.select(F.col("LocationID").cast("int").alias("airport_id"), F.col("Zone").alias("airport_name"))
    return report(with_pickup_buckets(clean_trips(trips, JANUARY)), names)


def _clean_with(tables: TripTables, keep: list[str]) -> DataFrame:
    """Cleaned January trips that keep further source columns."""
    from cabgrid.operators.cleaning import clean_trips
    from cabgrid.sources.trips import normalize_trips

    return clean_trips(normalize_trips(tables.raw("yellow_trips"), keep=keep), JANUARY)


def fare_per_mile_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """January trips whose fare per mile is far outside their location pair's range, for fare audits."""
    from cabgrid.operators.fares import fare_per_mile_outliers as report

    return report(_clean_with(_tables(spark, folder), ["fare_amount"]))


def revenue_components_daily(spark: SparkSession, folder: str) -> DataFrame:
    """January revenue per day and borough, split into fares, tips, tolls, taxes and surcharges."""
    from cabgrid.operators.enrichment import enrich_trips_by_zone
    from cabgrid.operators.fares import FARE_PARTS
    from cabgrid.operators.fares import revenue_components_daily as report

    tables = _tables(spark, folder)
    return report(enrich_trips_by_zone(_clean_with(tables, list(FARE_PARTS)), tables.zones()))


def trips_in_progress_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow and green cabs occupied at once in each hour of January, for fleet sizing."""
    from cabgrid.operators.fleet import trips_in_progress_hourly as report

    tables = _tables(spark, folder)
    services = ["yellow", "green"]
    spans = [
        pipeline.cleaned(tables, JANUARY, s, without=pipeline.UNMEASURED).select(F.lit(s).alias("service"), "pickup_ts", "dropoff_ts")
        for s in services
    ]
    return report(spans[0].unionByName(spans[1]), services, JANUARY)


def shared_ride_potential_daily(spark: SparkSession, folder: str) -> DataFrame:
    """January rides that pooling two trips of the same journey within five minutes could have saved."""
    from cabgrid.operators.pooling import shared_ride_potential_daily as report

    return report(pipeline.cleaned_by_day(_tables(spark, folder), JANUARY))


def trip_local_weather(spark: SparkSession, folder: str) -> DataFrame:
    """January trips with the weather last observed in their pickup borough."""
    from cabgrid.operators.observed_weather import borough_readings
    from cabgrid.operators.observed_weather import trip_local_weather as report

    tables = _tables(spark, folder)
    readings = borough_readings(tables.raw("station_weather"), tables.zones())
    return report(pipeline.zoned(tables, JANUARY, without=pipeline.UNMEASURED), readings)


def rain_spell_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """January's spells of rain with the trips under way in them."""
    from cabgrid.operators.observed_weather import rain_spell_traffic as report

    tables = _tables(spark, folder)
    return report(pipeline.cleaned(tables, JANUARY, without=pipeline.UNMEASURED), tables.weather())


def demand_report_all_levels(spark: SparkSession, folder: str) -> DataFrame:
    """January demand of every zone, every borough and the city, by day and for the month."""
    from cabgrid.operators.levels import demand_report_all_levels as report

    return report(pipeline.zoned(_tables(spark, folder), JANUARY, without=pipeline.UNMEASURED))


def duration_percentiles_from_store(spark: SparkSession, folder: str) -> DataFrame:
    """Duration percentiles per borough for each day of January and the month, answered from a new store of sketches."""
    from cabgrid.session import fresh_path
    from cabgrid.sinks.duration_store import duration_percentiles, load_days

    path = fresh_path(spark, "durations")
    load_days(pipeline.zoned(_tables(spark, folder), JANUARY, without=pipeline.UNMEASURED), path, JANUARY)
    spans = [*((day, day) for day in JANUARY.days), (JANUARY.from_dt, JANUARY.to_dt)]
    return duration_percentiles(spark, path, spans, {"p50_min": 0.5, "p90_min": 0.9, "p99_min": 0.99})


def zone_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Travel times between all zones that January's well-travelled pairs connect."""
    from cabgrid.operators.travel_times import zone_travel_times as report

    tables = _tables(spark, folder)
    return report(pipeline.cleaned(tables, JANUARY, without=pipeline.UNMEASURED), tables.zones())


def _feed_versions(tables: TripTables) -> DataFrame:
    from cabgrid.sources.trips import normalize_trips
    from cabgrid.streaming.corrections import VERSION_COLUMNS

    return normalize_trips(tables.raw("trip_feed"), keep=VERSION_COLUMNS)


def trip_day_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How soon the rides of each day of January had arrived from the feed."""
    from cabgrid.operators.feed_history import trip_day_completeness as report

    return report(_feed_versions(_tables(spark, folder)), JANUARY)


def revenue_restatement_history(spark: SparkSession, folder: str) -> DataFrame:
    """How January's daily trips and revenue changed as the feed delivered corrections."""
    from cabgrid.operators.feed_history import revenue_restatement_history as report

    return report(_feed_versions(_tables(spark, folder)), JANUARY)
